"""Scalar functions implemented as column expressions.

None of them raises on malformed input or depends on the session time zone or ANSI mode.
"""
