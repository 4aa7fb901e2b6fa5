"""Normalize conversation records from different dataset layouts into a common schema.

A record's schema *fingerprint* is a hash of its nested field paths, such as `messages[].role`. A layout
is selected from a declarative list the first time a fingerprint is seen, then cached for later records.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourledger.llm.columns import with_struct_fields
from tourledger.llm.tasks import as_objects, apply_text_udf

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class TurnSource:
    """The field mapping for one turn. Values at the `text` paths are joined by blank lines.

    The role is either a fixed `role` or read from `role_path`. A fixed-role turn with no text is skipped.
    Values at the `as_json` paths, such as tool calls, are appended to the text as JSON.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_path: str | None = None
    as_json: tuple[str, ...] = ()


@dataclass(frozen=True)
class Layout:
    """A schema mapping for records that have a scalar value at each of the `required` paths.

    `turns` are read from the record, then `item_turns` from each item at the `items` paths. `roles`
    maps source roles to `system`, `user` and `assistant`.
    """

    name: str
    required: tuple[str, ...]
    turns: tuple[TurnSource, ...] = ()
    items: tuple[str, ...] = ()
    item_turns: tuple[TurnSource, ...] = ()
    roles: Mapping[str, str] = field(default_factory=dict)

    def fits(self, paths: set[str]) -> bool:
        """Return whether `paths` match this layout. Each item list needs a known text field to avoid empty turns."""
        text_paths = [path for source in self.item_turns for path in source.text]
        has_texts = (
            any(f"{list_path}.{path}" in paths for path in text_paths)
            for list_path in self.items
        )
        return paths.issuperset(self.required) and all(has_texts)


_SYSTEM = TurnSource(("system", "system_prompt"), role="system")
_MESSAGE = TurnSource(
    ("content", "content[]", "content[].text", "text"),
    role_path="role",
    as_json=("tool_calls[]",),
)


def message_layout(name: str, *list_paths: str) -> Layout:
    """Build a layout for one or more message lists, keeping each message's `role` unchanged."""
    return Layout(
        name,
        tuple(f"{list_path}.role" for list_path in list_paths),
        (_SYSTEM,),
        list_paths,
        (_MESSAGE,),
    )


def exchange_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    """Build a layout for a single prompt and response. Prompt paths after the first are optional."""
    turns = (
        _SYSTEM,
        TurnSource(prompt_paths, role="user"),
        TurnSource((response_path,), role="assistant"),
    )
    return Layout(name, (prompt_paths[0], response_path), turns)


# Order matters: the first matching layout is used.
LAYOUTS = (
    message_layout("messages", "messages[]"),
    message_layout("bare_messages", "[]"),
    message_layout("conversation_messages", "conversations[]"),
    message_layout("completion_messages", "prompt[]", "completion[]"),
    Layout(
        "speakers",
        required=("conversations[].from",),
        turns=(_SYSTEM,),
        items=("conversations[]",),
        item_turns=(TurnSource(("value",), role_path="from"),),
        roles={"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    Layout(
        "parts",
        required=("contents[].role",),
        items=("contents[]",),
        item_turns=(TurnSource(("parts[].text",), role_path="role"),),
        roles={"model": "assistant"},
    ),
    Layout(
        "history",
        required=("history[].user", "history[].assistant"),
        turns=(_SYSTEM,),
        items=("history[]",),
        item_turns=(
            TurnSource(("user",), role="user"),
            TurnSource(("assistant",), role="assistant"),
        ),
    ),
    exchange_layout("instruction", ("instruction", "input"), "output"),
    exchange_layout("instruction_with_context", ("instruction", "context"), "response"),
    exchange_layout("completion", ("prompt",), "completion"),
    exchange_layout("prompt", ("prompt",), "response"),
    exchange_layout("preference", ("prompt",), "chosen"),
    exchange_layout("question", ("question",), "answer"),
)


def field_paths(value, prefix: str = "") -> Iterator[str]:
    """Yield the path of every scalar value. Nulls are skipped to support tables with columns from several layouts."""
    if isinstance(value, list):
        for item in value:
            yield from field_paths(item, f"{prefix}[]")
    elif isinstance(value, dict):
        for name, child in value.items():
            yield from field_paths(child, f"{prefix}.{name}" if prefix else name)
    elif value is not None:
        yield prefix


def _values_at(record, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        if name := segment.removesuffix("[]"):
            values = [value.get(name) for value in values if isinstance(value, dict)]
        if segment.endswith("[]"):
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _texts_at(
    record, paths: Sequence[str], allowed_types: tuple[type, ...] = (str, int, float)
) -> list[str]:
    """Return values of `allowed_types` at `paths` as text, JSON-encoding non-strings and replacing lone surrogates."""
    values = (
        value
        for path in paths
        for value in _values_at(record, path)
        if isinstance(value, allowed_types)
    )
    texts = (
        value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
        for value in values
    )
    return [text.encode(errors="replace").decode() for text in texts]


def _extract_turns(record: dict | list, layout: Layout) -> Iterator[tuple[str, str]]:
    items = [item for path in layout.items for item in _values_at(record, path)]
    for node, sources in [
        (record, layout.turns),
        *((item, layout.item_turns) for item in items),
    ]:
        for source in sources:
            texts = _texts_at(node, source.text) + _texts_at(
                node, source.as_json, (str, dict, list)
            )
            if texts or source.role_path:
                role = source.role or "".join(_texts_at(node, [source.role_path]))
                yield layout.roles.get(role, role), "\n\n".join(filter(None, texts))


def _convert_records(records: pa.Array, layouts: Sequence[Layout]) -> Iterator[tuple]:
    layout_cache: dict[str, Layout | None] = {}
    for raw_json in as_objects(records):
        try:
            record = json.loads(raw_json)
            paths = set(field_paths(record))
        except (ValueError, RecursionError):
            yield None, None, None
            continue
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            layout_cache[fingerprint] = next(
                (layout for layout in layouts if layout.fits(paths)), None
            )
        layout = layout_cache[fingerprint]
        yield (
            (fingerprint, layout.name, list(_extract_turns(record, layout)))
            if layout
            else (fingerprint, None, None)
        )


def to_turns(
    df: DataFrame, json_col: Column, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add each row's `fingerprint`, `layout` and `turns` of (role, text), without a shuffle.

    `json_col` holds JSON strings; for typed columns pass `to_json(struct(...))`. Records that match no
    layout get only a fingerprint, which can be used to count them and define a layout. Null, empty or
    invalid JSON yields null in all three columns. A list item's missing role or text becomes an empty
    string, unknown fields are ignored, and long text is not truncated. Duplicate rows are preserved, and
    existing columns with these names are replaced.
    """
    schema = f"fingerprint string, layout string, turns {TURNS_SCHEMA}"
    return with_struct_fields(
        df,
        apply_text_udf(
            json_col,
            schema,
            lambda records: list(zip(*_convert_records(records, layouts))),
        ),
    )


def group_turns(df: DataFrame, turns_per_piece: int = 256) -> DataFrame:
    """Aggregate per-turn rows (conv_id, turn, role, text) into rows of (conv_id, piece, turns).

    Long conversations are chunked rather than collected into one row: each `piece` covers `turns_per_piece`
    consecutive turn numbers, and concatenating the formatted pieces in order gives the formatted conversation.
    Turns with a null number go in the null piece, which belongs last. Ties are broken by role and text, with
    nulls replaced by empty strings. Duplicate rows become duplicate turns, and rows with a null id form one
    conversation. Other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", F.struct(role, text).alias("content")))
    )
    piece = F.floor(F.col("turn") / turns_per_piece).alias("piece")
    return df.groupBy("conv_id", piece).agg(sorted_turns["content"].alias("turns"))
