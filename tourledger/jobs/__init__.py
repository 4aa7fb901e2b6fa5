"""Batch jobs that publish tables, refresh them from saved pages, apply feeds and write reports.

Every job that modifies a store holds the store's lock, commits transactions atomically, and is safe
to rerun after an interruption.
"""
