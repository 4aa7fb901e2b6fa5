r"""Render conversation turns as ChatML training text with a loss mask, and parse them back.

Each turn is rendered as `<|im_start|>ROLE\nTEXT<|im_end|>\n`. Text is escaped to prevent control token
injection: wherever `<` and `|` are separated by zero or more backslashes, one backslash is added, and parsing
removes it. All other text is unchanged. Roles are percent-encoded, which does not affect the standard roles.
"""

import re
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourledger.llm.chat_layouts import TURNS_SCHEMA
from tourledger.llm.columns import with_struct_fields

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"

_CONTROL = re.compile(r"<(\\*+\|)")
_ESCAPED_CONTROL = re.compile(r"<\\(\\*+\|)")
_TURN = re.compile(rf"{re.escape(TURN_START)}([^\n]*)\n(.*)", re.DOTALL)


def escape(text: str) -> str:
    """Escape every `<|` so that the text cannot contain a control token."""
    return _CONTROL.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """Restore text escaped by `escape`."""
    return _ESCAPED_CONTROL.sub(r"<\1", text)


def _render(turns: Sequence | None) -> tuple:
    if turns is None:
        return None, None
    segments, loss_spans, offset = [], [], 0
    for role, text in (turn or (None, None) for turn in turns):
        header = f"{TURN_START}{quote(role or '')}\n"
        body = escape(text or "")
        if role == LOSS_ROLE:
            loss_spans.append((offset + len(header), offset + len(header) + len(body)))
        segments.append(header + body + TURN_END)
        offset += len(segments[-1])
    return "".join(segments), loss_spans


def _parse(formatted: str | None, loss_spans: Sequence | None) -> tuple:
    *segments, trailing_text = (formatted or "").split(TURN_END)
    turns = [_TURN.fullmatch(segment) for segment in segments]
    if formatted is None or trailing_text or not all(turns):
        return None, None
    loss_text = "".join(
        unescape(formatted[start:stop]) for start, stop in loss_spans or ()
    )
    return [(unquote(turn[1]), unescape(turn[2])) for turn in turns], loss_text


def format_turns(chats: DataFrame) -> DataFrame:
    """Render `turns` as `formatted` text and add `loss_spans`, the code point range of each assistant message.

    Null `turns` yields nulls, and an empty list yields an empty string. A null role or text is treated as empty,
    and long text is not truncated. Rows are processed independently, so duplicates are preserved. Existing
    columns with these names are replaced.
    """
    schema = "formatted string, loss_spans array<struct<start: long, stop: long>>"
    return with_struct_fields(chats, F.udf(_render, schema, useArrow=True)("turns"))


def parse_formatted_turns(chats: DataFrame) -> DataFrame:
    """Parse `formatted` into `turns` and `loss_text`, the unescaped text in `loss_spans`; nulls if it is malformed."""
    schema = f"turns {TURNS_SCHEMA}, loss_text string"
    return with_struct_fields(
        chats, F.udf(_parse, schema, useArrow=True)("formatted", "loss_spans")
    )
