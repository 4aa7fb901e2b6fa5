"""Exact byte-level substring deduplication using suffix arrays.

A *window* is any `min_bytes` consecutive bytes of a text. Merging all pairs of shards would take
quadratic time, so the data is sharded by content:

1. A window's *anchor* is the minimum hash of its shorter substrings (a minimizer), so equal windows have
   equal anchors. Consecutive windows with the same anchor form a *segment*.
2. A segment whose anchor occurs nowhere else cannot contain a duplicate. The rest are packed into shards
   by anchor. A skewed anchor with many segments is split into parts that go to different shards.
3. Each shard uses its suffix array and longest common prefix (LCP) array to find its duplicate windows.
4. For a split anchor, each shard emits the digests of its distinct windows as a sorted run. The runs are
   range-partitioned and merged within each range by binary search, which finds the remaining duplicates.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tourledger.llm.columns import let, row_key, text_or_empty, join_document_results
from tourledger.llm.suffix_arrays import window_classes
from tourledger.llm.tasks import as_objects, offsets, iter_batch_slices
from tourledger.llm.words import GOLDEN_GAMMA
from tourledger.operators.joins import lookup
from tourledger.scratch import materialize

# Long texts are scanned in blocks of this many windows, which also bounds the segment size.
_BLOCK_WINDOWS = 32 * 1024

# A run entry is much larger than the byte it represents, so runs are split into more ranges than parts.
_RANGES_PER_PART = 16

_SEGMENT_SCHEMA = pa.schema(
    {
        "row_key": pa.binary(),
        "anchor": pa.int64(),
        "start": pa.int32(),
        "size": pa.int32(),
        "periodic": pa.bool_(),
    }
)
_SPAN_SCHEMA = pa.schema(
    {"row_key": pa.binary(), "start": pa.int32(), "stop": pa.int32()}
)
# Each shard result row is either a span or a chunk of a run; the unused columns are null.
_SHARD_RESULT_SCHEMA = pa.schema(
    [
        *_SPAN_SCHEMA,
        ("anchor", pa.int64()),
        ("range_no", pa.int32()),
        ("run", pa.binary()),
    ]
)

_RUN_ENTRY_DTYPE = np.dtype([("digest", "S16"), ("row_key", "V16"), ("start", "<i4")])
_REPORTED = -1


def _segment_block(block: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Return each segment's anchor, start and size, and whether two of its own windows might be equal."""
    hashes = block.astype(np.uint64) * GOLDEN_GAMMA
    hash_width = 1
    while hash_width * 4 <= min_bytes:
        hashes = (
            hashes[:-hash_width] * pow(GOLDEN_GAMMA, hash_width, 2**64)
            + hashes[hash_width:]
        )
        hash_width *= 2
    anchors, covered = hashes, 1
    while step := min(covered, min_bytes - hash_width + 1 - covered):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered += step
    same_anchor = anchors[1:] == anchors[:-1]
    bounds = np.flatnonzero(np.concatenate(([True], ~same_anchor, [True])))
    # Between two equal windows, the anchor substring slides out on the left and another occurrence replaces it.
    anchor_recurs = np.append(
        same_anchor & (hashes[: same_anchor.size] == anchors[1:]), False
    )
    starts = bounds[:-1]
    return (
        anchors[starts],
        starts,
        bounds[1:] - starts + min_bytes - 1,
        np.logical_or.reduceat(anchor_recurs, starts),
    )


def _find_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch["content"])
    ):
        segments = []
        for row, content in enumerate(as_objects(texts["content"])):
            for offset in range(0, len(content) - min_bytes + 1, _BLOCK_WINDOWS):
                block = np.frombuffer(content, np.uint8)[
                    offset : offset + _BLOCK_WINDOWS + min_bytes - 1
                ]
                anchors, starts, sizes, periodic = _segment_block(block, min_bytes)
                segments.append(
                    (
                        np.full(len(starts), row),
                        anchors.view(np.int64),
                        starts + offset,
                        sizes,
                        periodic,
                    )
                )
        if segments:
            rows, *columns = map(np.concatenate, zip(*segments))
            yield pa.record_batch(
                [texts["row_key"].take(rows), *columns], schema=_SEGMENT_SCHEMA
            )


def _iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    return chain.from_iterable(
        zip(*(as_objects(batch[name]).tolist() for name in columns))
        for batch in batches
    )


@dataclass
class _AnchorPart:
    """One of an anchor's `parts` parts. `places` counts each distinct segment's occurrences by (row_key, start)."""

    anchor: int
    parts: int
    places: dict[bytes, Counter]


def _pack_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[_AnchorPart]]:
    """Pack segments into shards without splitting a part. The input must be sorted by anchor and part."""
    shard, size = [], 0
    rows = _iter_rows(batches, "anchor", "parts", "part", "content", "row_key", "start")
    for (anchor, n_parts, _), segments in groupby(rows, itemgetter(0, 1, 2)):
        occurrences = defaultdict(Counter)
        for *_, content, key, start in segments:
            occurrences[content][key, start] += 1
        shard.append(_AnchorPart(anchor, n_parts, occurrences))
        size += sum(map(len, occurrences))
        if size >= shard_bytes:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


class _Shard:
    """Concatenates the distinct segments of the given parts and finds the duplicate windows among them."""

    def __init__(self, parts: list[_AnchorPart], min_bytes: int):
        self._parts, self._min_bytes = parts, min_bytes
        segments = [content for part in parts for content in part.places]
        self._places = [
            occurrences for part in parts for occurrences in part.places.values()
        ]
        self._text = b"".join(segments)
        sizes = np.array([len(content) for content in segments])
        self._first_window = offsets(sizes - min_bytes + 1)
        # The arrays below have one element per window that lies within a segment. `_stretch` is the segment index.
        self._stretch = np.repeat(np.arange(len(sizes)), sizes - min_bytes + 1)
        self._offset = np.arange(len(self._stretch)) - self._first_window[self._stretch]
        self._position = offsets(sizes)[self._stretch] + self._offset
        self._class = window_classes(self._text, min_bytes)[self._position]
        counts = np.array([occurrences.total() for occurrences in self._places])[
            self._stretch
        ]
        self._repeated = np.bincount(self._class, counts)[self._class] > 1

    def spans(self) -> Iterator[dict]:
        """Yield the byte span of each sequence of consecutive duplicate windows, in every document containing it."""
        continues = self._repeated & np.roll(self._repeated, 1) & (self._offset > 0)
        is_first = self._repeated & ~continues
        is_last = self._repeated & ~np.roll(continues, -1)
        ranges = zip(
            self._stretch[is_first].tolist(),
            self._offset[is_first].tolist(),
            self._offset[is_last].tolist(),
        )
        for segment_id, first, last in ranges:
            for key, start in self._places[segment_id]:
                yield {
                    "row_key": key,
                    "start": start + first,
                    "stop": start + last + self._min_bytes,
                }

    def _sorted_run(self, first: int, stop: int) -> np.ndarray:
        """Return one entry per distinct window in segments [`first`, `stop`), sorted by digest."""
        windows = np.arange(self._first_window[first], self._first_window[stop])
        windows = windows[np.unique(self._class[windows], return_index=True)[1]]
        keys, starts = zip(
            *(next(iter(occurrences)) for occurrences in self._places[first:stop])
        )
        segment_ids = self._stretch[windows] - first
        width = self._min_bytes
        run = np.empty(len(windows), _RUN_ENTRY_DTYPE)
        run["digest"] = [
            xxhash.xxh3_128_digest(self._text[pos : pos + width])
            for pos in self._position[windows].tolist()
        ]
        run["row_key"] = np.frombuffer(b"".join(keys), "V16")[segment_ids]
        run["start"] = np.where(
            self._repeated[windows],
            _REPORTED,
            np.array(starts)[segment_ids] + self._offset[windows],
        )
        return run[np.argsort(run["digest"])]

    def runs(self) -> Iterator[dict]:
        """Yield each split anchor's run in equal-width digest ranges. All parts of an anchor use the same ranges."""
        for part, (first, stop) in zip(
            self._parts, pairwise(offsets([len(part.places) for part in self._parts]))
        ):
            if part.parts == 1:
                continue
            run = self._sorted_run(first, stop)
            n_ranges = part.parts * _RANGES_PER_PART
            range_nos = (
                np.frombuffer(run["digest"].astype("S4"), ">u4").astype(np.int64)
                * n_ranges
                >> 32
            )
            nonempty = np.unique(range_nos)
            for range_no, chunk in zip(
                nonempty.tolist(),
                np.split(run, np.searchsorted(range_nos, nonempty[1:])),
            ):
                yield {
                    "anchor": part.anchor,
                    "range_no": range_no,
                    "run": chunk.tobytes(),
                }


def _search_shards(
    batches: Iterator[pa.RecordBatch], min_bytes: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for parts in _pack_shards(batches, shard_bytes):
        shard = _Shard(parts, min_bytes)
        yield pa.RecordBatch.from_pylist(
            [*shard.spans(), *shard.runs()], _SHARD_RESULT_SCHEMA
        )


def _merge_last_two_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge the last two runs using binary search, and return the unreported entries whose digest is in both."""
    right, left = runs.pop(), runs.pop()
    positions = np.searchsorted(left["digest"], right["digest"])
    is_duplicate = (
        left["digest"][np.minimum(positions, len(left) - 1)] == right["digest"]
    )
    duplicates = np.concatenate((left[positions[is_duplicate]], right[is_duplicate]))
    left["start"][positions[is_duplicate]] = _REPORTED
    runs.append(np.insert(left, positions[~is_duplicate], right[~is_duplicate]))
    return duplicates[duplicates["start"] != _REPORTED]


def _find_cross_run_duplicates(chunks: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Yield duplicates across runs, merging similar-sized runs as they arrive so each entry moves O(log n) times."""
    runs = []
    for chunk in chunks:
        runs.append(np.frombuffer(chunk, _RUN_ENTRY_DTYPE).copy())
        while len(runs) > 1 and len(runs[-2]) <= 2 * len(runs[-1]):
            yield _merge_last_two_runs(runs)
    while len(runs) > 1:
        yield _merge_last_two_runs(runs)


def _merge_shards(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pass through the within-shard spans, which sort first, then yield the spans found by merging runs."""
    first_runs = []
    for batch in batches:
        span_count = batch["run"].null_count
        yield batch.select(_SPAN_SCHEMA.names).slice(0, span_count)
        if span_count < batch.num_rows:
            first_runs.append(batch.slice(span_count))
            break
    for _, rows in groupby(
        _iter_rows(chain(first_runs, batches), "anchor", "range_no", "run"),
        itemgetter(0, 1),
    ):
        for dups in filter(len, _find_cross_run_duplicates(map(itemgetter(2), rows))):
            yield pa.record_batch(
                [dups["row_key"].tolist(), dups["start"], dups["start"] + min_bytes],
                schema=_SPAN_SCHEMA,
            )


def _find_candidate_segments(
    docs: DataFrame, min_bytes: int, part_bytes: int
) -> DataFrame:
    """Return segments that may contain a duplicate, with their `content` and `part` out of the anchor's `parts`."""
    content = text_or_empty().cast("binary")
    texts = docs.select(row_key().alias("row_key"), content.alias("content"))
    find_segments = partial(_find_segments, min_bytes=min_bytes)
    segments = materialize(
        texts.mapInArrow(find_segments, from_arrow_schema(_SEGMENT_SCHEMA)), "stretches"
    )
    may_repeat = (F.count("*") > 1) | F.bool_or("periodic")
    n_parts = F.when(
        may_repeat, F.least(F.ceil(F.sum("size") / part_bytes), F.count("*"))
    ).cast("int")
    anchors = (
        segments.groupBy("anchor")
        .agg(n_parts.alias("parts"))
        .where("parts IS NOT NULL")
    )
    occurrences = F.collect_set(F.struct("anchor", "parts", "start", "size")).alias(
        "places"
    )
    candidates = materialize(
        lookup(segments, anchors, ["anchor"]).groupBy("row_key").agg(occurrences),
        "shared-stretches",
    )

    def add_content(segment: Column) -> Column:
        return segment.withField(
            "content", F.substring(content, segment["start"] + 1, segment["size"])
        ).dropFields("size")

    return (
        docs.select("doc_id", "text")
        .join(candidates, row_key() == F.col("row_key"))
        .select("row_key", F.inline(F.transform("places", add_content)))
        .withColumn("part", F.pmod(F.hash("row_key", "start"), "parts"))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. The spans must be sorted, and none may contain another."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > F.get(spans, i - 1)["stop"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["stop"] < F.get(spans, i + 1)["start"]),
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda first, last: first.withField("stop", last["stop"]),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.length(content))
    chunks = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(content, start + 1, stop - start).cast(
            "string"
        ),
    )
    kept_bytes = F.concat_ws("", chunks).cast("binary")
    n_bytes = F.length(content).cast("long")
    return F.struct(
        n_bytes.alias("n_bytes"),
        spans.alias("removed_spans"),
        kept_bytes.alias("kept_bytes"),
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 256 * 1024,
    part_bytes: int = 128 * 1024,
) -> DataFrame:
    """Remove every duplicate substring of at least `min_bytes` UTF-8 bytes, including its first occurrence.

    Adds `n_bytes`, `removed_spans` (sorted, maximal [`start`, `stop`) ranges) and `kept_bytes`, which may
    contain partial characters at span boundaries. Matches may overlap or occur within one document, but
    never cross document boundaries. Each suffix array covers about `shard_bytes`, and anchors are split
    into parts of about `part_bytes`; neither setting affects the result.

    Null or empty text has zero bytes, and long text is not truncated. Every row is treated as a separate
    document regardless of id, so duplicate rows match each other. Existing output columns are overwritten.
    """
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    segments = _find_candidate_segments(docs, min_bytes, part_bytes)
    sharded = segments.repartition("anchor", "part").sortWithinPartitions(
        "anchor", "part"
    )
    search = partial(_search_shards, min_bytes=min_bytes, shard_bytes=shard_bytes)
    spans = (
        sharded.mapInArrow(search, from_arrow_schema(_SHARD_RESULT_SCHEMA))
        .repartition("row_key", "anchor", "range_no")
        .sortWithinPartitions("anchor", "range_no")
        .mapInArrow(
            partial(_merge_shards, min_bytes=min_bytes), from_arrow_schema(_SPAN_SCHEMA)
        )
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
    spans_by_doc = spans.groupBy("row_key").agg(
        let(sorted_spans, _merge_spans).alias("spans")
    )

    def build_result(doc_spans: Column) -> Column:
        removed_spans = F.coalesce(doc_spans["spans"], F.array())
        return let(
            text_or_empty().cast("binary"),
            lambda content: _remove_spans(content, removed_spans),
        )

    return join_document_results(docs, spans_by_doc, build_result)
