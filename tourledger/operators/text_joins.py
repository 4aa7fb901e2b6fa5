"""Substring and edit-distance joins, both implemented as equi-joins."""

import json
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourledger.operators.joins import lookup
from tourledger.operators.partitioning import repartition_across_cores

MAX_EDITS = 2

_ANCHOR_LENGTH = 3
_SEGMENTS = 5


def substring_join(df: DataFrame, text_col: str, terms: DataFrame) -> DataFrame:
    """Join each row to every distinct, non-empty `term` that its text contains, once per pair.

    Terms are indexed by prefix (`anchor`). Wherever a prefix occurs in a text, one candidate substring
    is extracted for each length of the terms with that prefix, and the candidates are joined to the
    terms. The cost per text depends on its length, not on the number of terms.
    """
    prefix_index = terms.groupBy(
        F.substring("term", 1, _ANCHOR_LENGTH).alias("anchor")
    ).agg(F.collect_set(F.length("term")).alias("lengths"))
    one, start = F.lit(1), F.col("start")
    remaining_chars = F.length(text_col) - start + 1
    substring = F.substr(text_col, start, "width")
    ngrams = (
        repartition_across_cores(df.filter(F.length(text_col) > 0), *df.columns)
        .withColumn("start", F.explode(F.sequence(one, F.length(text_col))))
        .withColumn(
            "width",
            F.explode(F.sequence(one, F.least(F.lit(_ANCHOR_LENGTH), remaining_chars))),
        )
        .withColumn("anchor", substring)
    )
    candidates = (
        lookup(ngrams, prefix_index, ["anchor"])
        .select(*df.columns, start, F.explode("lengths").alias("width"))
        .filter(F.col("width") <= remaining_chars)
        .select(*df.columns, start, substring.alias("term"))
    )
    first_occurrences = candidates.filter(F.position("term", text_col) == start).drop(
        "start"
    )
    return lookup(first_occurrences, terms.select("term"), ["term"], "left_semi")


class _EditLayout(NamedTuple):
    """The two edited segments, and the length change from the first edit (`shift`) and from both (`growth`)."""

    first: int
    second: int
    shift: int
    growth: int


def _enumerate_edit_layouts() -> list[_EditLayout]:
    """List every layout in which two edits turn a text into one that is at least as long."""
    layouts = set()
    for first, second in combinations(range(_SEGMENTS), 2):
        is_adjacent = second == first + 1
        for shift, growth in (
            (-1, 0),
            (0, 0),
            (1, 0),
            (0, 1),
            (1, 1),
            (0, 2),
            (1, 2),
            (2, 2),
        ):
            layouts.add(_EditLayout(first, second, 0 if is_adjacent else shift, growth))
    return sorted(layouts)


def _with_signatures(
    df: DataFrame, text_col: str, layouts: list[_EditLayout]
) -> DataFrame:
    """Emit each row once per layout, with a `signature` that hashes the layout's unedited segments."""
    layout_array = F.from_json(
        F.lit(json.dumps([layout._asdict() for layout in layouts])),
        "array<struct<first: int, second: int, shift: int, growth: int>>",
    )
    first = F.col("first")
    second = F.col("second")
    size = F.col("size")

    def segment_offset(segment: Column) -> Column:
        return (segment * size / _SEGMENTS).cast("int")

    middle_start = segment_offset(first + 1)
    prefix = F.left(text_col, segment_offset(first))
    middle = F.substr(
        text_col,
        middle_start + F.col("shift") + 1,
        segment_offset(second) - middle_start,
    )
    suffix = F.right(text_col, size - segment_offset(second + 1))
    return (
        df.select("*", F.inline(layout_array))
        .withColumn("size", F.length(text_col) - F.col("growth"))
        .filter(size >= 0)
        .select(
            *df.columns,
            F.xxhash64(size, first, second, prefix, middle, suffix).alias("signature")
        )
    )


def find_similar_text_pairs(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Find all unique pairs of different texts that share a blocking key and are at most two edits apart.

    Returns the blocking key, `text_a`, `text_b` and `edit_distance`. The shorter text is split into five
    segments, of which two edits leave at least three intact. Only texts that match on three whole
    segments are compared, which avoids a cross join within large blocks without missing any pair.
    """
    distinct_texts = repartition_across_cores(
        df.select(block_col, text_col).distinct(), text_col, block_col
    )
    layouts = _enumerate_edit_layouts()
    unshifted_layouts = [
        layout for layout in layouts if layout.shift == layout.growth == 0
    ]
    shorter = _with_signatures(
        distinct_texts, text_col, unshifted_layouts
    ).withColumnRenamed(text_col, "text_a")
    longer = _with_signatures(distinct_texts, text_col, layouts).withColumnRenamed(
        text_col, "text_b"
    )
    edit_distance = F.levenshtein("text_a", "text_b", MAX_EDITS).cast("bigint")
    # Force a sort-merge join: the planner's size estimates miss the row explosion from the signatures.
    return (
        longer.join(shorter.hint("merge"), ["signature", block_col])
        .filter("length(text_a) < length(text_b) OR text_a < text_b")
        .select(block_col, "text_a", "text_b", edit_distance.alias("edit_distance"))
        .filter("edit_distance > 0")
        .distinct()
    )
