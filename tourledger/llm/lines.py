"""Remove boilerplate lines shared by many documents, such as menus, licences and cookie notices.

An LSM-style index maps line hashes to the documents that contain them, stored as sorted runs in levels.
Each new batch is anti-joined against the runs with a sort-merge join, and the remaining entries become
a level 0 run. Two runs at one level are compacted into one at the next. All runs use the same bucketing,
so neither step shuffles them, and a batch shuffles only its own hashes. Only built-in functions are used.
"""

import json
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourledger.llm.columns import let, row_key, text_or_empty, join_document_results
from tourledger.operators.joins import broadcast_if_small
from tourledger.scratch import new_scratch_path
from tourledger.sources.files import Folder, AtomicPointer

_WHITE_SPACE = " \t\n\v\f\r"
_NO_ID = -(2**63)
_RUN_SCHEMA = "line_hash BINARY, holders ARRAY<BIGINT>"


@dataclass(frozen=True)
class LineRule:
    """A line is common if its key has at least `min_chars` code points and is in at least `min_documents` documents.

    The key is the line with ASCII whitespace trimmed and A to Z lowercased.
    """

    min_chars: int = 40
    min_documents: int = 5


def _hash_lines(docs: DataFrame, rule: LineRule) -> DataFrame:
    """Return (row_key, holder, line_no, line_hash) for each line that meets the minimum length."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    keyed_docs = docs.select(
        row_key().alias("row_key"),
        doc_id.alias("holder"),
        text_or_empty().alias("text"),
    )
    lines = keyed_docs.select(
        "row_key",
        "holder",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    trimmed = F.btrim("line", F.lit(_WHITE_SPACE))
    line_hash = F.unhex(
        F.md5(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))
    )
    return (
        lines.filter(F.length(trimmed) >= rule.min_chars)
        .withColumn("line_hash", line_hash)
        .drop("line")
    )


def _drop_lines(lines: Column, drop_indices: Column) -> Column:
    remaining = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop_indices),
        lambda i: lines[i],
    )
    return F.struct(
        F.when(drop_indices.isNull(), F.col("text"))
        .otherwise(F.array_join(remaining, "\n"))
        .alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.array_size(drop_indices), F.lit(0))
        .cast("long")
        .alias("n_dropped"),
    )


def _strip_common_lines(found: Column) -> Column:
    return let(
        F.split(text_or_empty(), "\n"),
        lambda lines: _drop_lines(lines, found["dropped"]),
    )


class LineIndex:
    """An incremental index of lines, persisted to a folder so that a later session can resume it.

    Each entry stores the largest ids of the documents containing a line, up to `min_documents` of them.
    This bounds the entry size however common the line is, and makes adding a batch idempotent. A manifest
    lists the live runs, so each batch is committed atomically. `buckets` is fixed when the index is
    created and defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: LineRule = LineRule(),
        buckets: int | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._rule = rule
        self._manifest = AtomicPointer(self._folder, "_manifest")
        state = json.loads(self._manifest.text or "{}")
        if state and LineRule(**state["rule"]) != rule:
            raise ValueError(
                f"the index at {path} was built for another rule: {state['rule']}"
            )
        self._buckets = (
            state.get("buckets")
            or buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.levels: dict[str, int] = state.get("levels", {})

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for a short-lived external table, since Spark supports bucketing only through its catalog."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _read(self, run: str) -> DataFrame:
        with self._table_name() as table:
            bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS"
            ddl = f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION {{path}}"
            self._spark.sql(ddl, path=f"{self._folder.uri}/{run}")
            return self._spark.table(table)

    def _write(self, entries: DataFrame) -> str:
        with self._table_name() as table:
            writer = entries.write.bucketBy(self._buckets, "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(
                table, format="parquet", path=f"{self._folder.uri}/{table}"
            )
            return table

    def _merged(self, runs: list[str]) -> DataFrame:
        """Combine runs with sort-merge joins. Grouping their union instead leaves duplicate keys in Spark 4.1."""
        all_ids = F.array_union(
            F.coalesce("holders", "more"), F.coalesce("more", "holders")
        )
        top_ids = F.slice(
            F.sort_array(all_ids, asc=False), 1, self._rule.min_documents
        ).alias("holders")

        def merge(entries: DataFrame, run: DataFrame) -> DataFrame:
            joined = entries.join(
                run.toDF("line_hash", "more").hint("merge"), "line_hash", "full"
            )
            return joined.select("line_hash", top_ids)

        return (
            reduce(merge, map(self._read, runs))
            if runs
            else self._spark.createDataFrame([], _RUN_SCHEMA)
        )

    def _news(self, lines: DataFrame) -> DataFrame:
        """Return the batch's entries that could change whether a line is common or which document retains it."""
        min_docs = self._rule.min_documents
        # Spark applies the rank limit in each task before the shuffle, so frequent lines don't cause skew.
        rank = F.dense_rank().over(
            Window.partitionBy("line_hash").orderBy(F.desc("holder"))
        )
        top_docs = lines.select("line_hash", "holder", rank.alias("rank")).filter(
            F.col("rank") <= min_docs
        )
        entries = top_docs.groupBy("line_hash").agg(
            F.sort_array(F.collect_set("holder"), asc=False).alias("holders")
        )
        batch_ids = F.col("holders")
        indexed_ids = F.col("known")
        is_dominated = (F.size(indexed_ids) >= min_docs) & (
            indexed_ids[0] >= batch_ids[0]
        )
        is_replay = F.size(F.array_except(batch_ids, indexed_ids)) == 0
        is_noop = (F.col("line_hash") == F.col("known_hash")) & (
            is_dominated | is_replay
        )
        for run in self.levels:
            entries = entries.join(
                self._read(run).toDF("known_hash", "known").hint("merge"),
                is_noop,
                "left_anti",
            )
        return entries

    def _add_lines(self, lines: DataFrame) -> None:
        levels, level = self.levels | {self._write(self._news(lines)): 0}, 0
        while len(to_compact := [run for run in levels if levels[run] == level]) > 1:
            level += 1
            levels = {run: levels[run] for run in levels if run not in to_compact} | {
                self._write(self._merged(to_compact)): level
            }
        self._manifest.advance(
            json.dumps(
                {"rule": asdict(self._rule), "buckets": self._buckets, "levels": levels}
            )
        )
        self.levels = levels

    def _strip_lines(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        common_lines = self._merged(list(self.levels)).filter(
            F.size("holders") >= self._rule.min_documents
        )
        canonical_docs = broadcast_if_small(
            common_lines.select("line_hash", F.col("holders")[0].alias("keeper"))
        )
        duplicates = lines.join(canonical_docs, "line_hash").filter("holder != keeper")
        lines_to_drop = duplicates.groupBy("row_key").agg(
            F.collect_set("line_no").alias("dropped")
        )
        return join_document_results(docs, lines_to_drop, _strip_common_lines)

    def add(self, docs: DataFrame) -> None:
        """Index the lines of a batch of documents. Batch order does not affect the result."""
        self._add_lines(_hash_lines(docs, self._rule))

    def strip(self, docs: DataFrame) -> DataFrame:
        """Remove common lines based on the current index contents. See `remove_common_lines`."""
        return self._strip_lines(docs, _hash_lines(docs, self._rule))

    def add_and_strip(self, docs: DataFrame, batches: int) -> DataFrame:
        """Index documents in roughly equal batches, then remove their common lines, hashing each line only once."""
        path = new_scratch_path(self._spark, "lines")
        batched = _hash_lines(docs, self._rule).withColumn(
            "batch", F.pmod(F.hash("holder"), F.lit(batches))
        )
        batched.write.partitionBy("batch").parquet(path)
        lines = self._spark.read.schema(batched.schema).parquet(path)
        for batch in range(batches):
            self._add_lines(lines.filter(F.col("batch") == batch))
        return self._strip_lines(docs, lines)


def remove_common_lines(
    docs: DataFrame, rule: LineRule = LineRule(), batches: int = 4
) -> DataFrame:
    """Remove each common line from `text`, except in the document with the largest `doc_id` that contains it.

    Documents are added to a new index in `batches` batches, which bounds the shuffle size without
    changing the result. Text is split on line feeds, and the remaining lines are rejoined with them.

    A null or empty text counts as one empty line and is unchanged. A text that loses all its lines becomes
    empty, and long texts are not truncated. Rows with the same id count as one document, but all are
    returned. Null ids count as one document that sorts below all others. Adds `n_lines` and `n_dropped`,
    replacing any existing columns with those names.
    """
    spark = docs.sparkSession
    return LineIndex(spark, new_scratch_path(spark, "line-index"), rule).add_and_strip(
        docs, batches
    )
