"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no further cost.
2. Each node's similarity sketch is split into LSH bands, and nodes with a matching band share a *bucket*.
3. Each bucket member is compared only with the bucket's most central member, using full shingle sets.
4. This resolves a bucket unless its members end up in multiple groups. For unresolved buckets, an exact
   similarity join finds cross-group edges by prefix filtering on the rarest shingles. Documents that only
   share a passage have different rare shingles, so they are never paired, however many there are.

Buckets are never capped or collected into a single task. Every table grows with the corpus, so none is broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourledger.llm.columns import row_key, unused_column_name, with_struct_fields
from tourledger.llm.sketches import (
    PARITY_WORDS,
    band_keys,
    parity_bits,
    compute_similarity_sketches,
)
from tourledger.llm.tasks import apply_text_udf, iter_batch_slices
from tourledger.llm.words import Words
from tourledger.operators.graphs import connected_components
from tourledger.operators.joins import lookup, shuffled
from tourledger.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent`%.

    Words are split on ASCII whitespace, with A to Z lowercased. The number of bands, of `band_bins` bins each,
    is chosen so that a pair exactly at the threshold shares no band with probability at most `miss_rate`.
    """

    percent: int = 80
    shingle_words: int = 5
    band_bins: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 50 <= self.percent <= 100:
            raise ValueError(
                "near copies share between 50 and 100 percent of their shingles"
            )

    @property
    def bands(self) -> int:
        """The number of bands in a sketch."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_bins
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted shingle hashes of each text, and the offsets that delimit them."""
        return Words.of(pc.ascii_lower(texts)).shingle_sets(self.shingle_words)

    def links(self, overlap, size_sum):
        """Check the Jaccard threshold given two sets' overlap and summed sizes. Accepts numbers or columns."""
        return 100 * overlap >= self.percent * (size_sum - overlap)


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> tuple:
    shingles, offsets = similarity.shingle_sets(texts)
    sketches = compute_similarity_sketches(
        shingles, offsets, similarity.bands * similarity.band_bins
    )
    set_keys = [
        xxhash.xxh3_128_digest(hashes) if hashes.size else None
        for hashes in np.split(shingles, offsets[1:-1])
    ]
    return np.diff(offsets), set_keys, list(band_keys(sketches, similarity.bands))


def _compute_shingle_sets(texts: pa.Array, similarity: SimilarityConfig) -> tuple:
    shingles, offsets = similarity.shingle_sets(texts)
    return pa.ListArray.from_arrays(offsets, shingles.view(np.int64)), list(
        parity_bits(shingles, offsets)
    )


def _filter_similar_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text_a"])
    )
    for pairs in (
        chunk[row_slice]
        for chunk in chunks
        for row_slice in iter_batch_slices(chunk["text_b"])
    ):
        texts = pa.concat_arrays([pairs["text_a"], pairs["text_b"]]).dictionary_encode()
        shingles, offsets = similarity.shingle_sets(texts.dictionary)
        sets = np.split(shingles, offsets[1:-1])
        is_similar = [
            similarity.links(
                np.intersect1d(sets[a], sets[b], assume_unique=True).size,
                sets[a].size + sets[b].size,
            )
            for a, b in zip(*np.split(texts.indices.to_numpy(), 2))
        ]
        yield pairs.drop_columns(["text_a", "text_b"]).filter(is_similar)


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the node pairs (a, b) whose full shingle sets meet the similarity threshold."""
    texts_a, texts_b = (shuffled(texts.toDF(side, f"text_{side}")) for side in "ab")
    with_texts = lookup(lookup(pairs, texts_a, ["a"]), texts_b, ["b"])
    projected = with_texts.select(*pairs.columns, "text_a", "text_b")
    edges = projected.mapInArrow(
        partial(_filter_similar_pairs, similarity=similarity), pairs.schema.toNullable()
    )
    return materialize(edges, "links")


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return (bucket, node, bucket_size, centrality) for multi-node buckets. Centrality sums a node's bucket sizes."""
    members = nodes.filter("n_shingles > 0").select(
        "node", F.explode("buckets").alias("bucket")
    )
    sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"))
        .filter("bucket_size > 1")
    )
    centrality = F.sum("bucket_size").over(Window.partitionBy("node"))
    return materialize(
        lookup(members, shuffled(sizes), ["bucket"]).withColumn(
            "centrality", centrality
        ),
        "buckets",
    )


def _pair_with_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each node `a` with the centre `b` of each of its buckets."""
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("b")
    )
    with_centres = lookup(members, shuffled(centres), ["bucket"])
    return (
        with_centres.select(F.col("node").alias("a"), "b").filter("a != b").distinct()
    )


def _assign_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `group` of each row's `node`. An isolated node forms its own group."""
    return lookup(df, shuffled(components), ["node"], "left").withColumn(
        "group", F.coalesce("component", "node")
    )


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return (node, group) for members of buckets spanning multiple groups. Two-node buckets are already verified."""
    grouped = materialize(
        _assign_groups(members.filter("bucket_size > 2"), components), "grouped-buckets"
    )
    mixed_buckets = (
        grouped.groupBy("bucket")
        .agg((F.min("group") != F.max("group")).alias("mixed"))
        .filter("mixed")
    )
    return (
        lookup(grouped, shuffled(mixed_buckets), ["bucket"])
        .select("node", "group")
        .distinct()
    )


def _rarest_shingles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each node's prefix: the shingles that could be the rarest it shares with a match in another group.

    `reach` is the upper bound on their overlap: this shingle plus the node's more frequent ones that occur
    in multiple groups (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
    """
    postings = sets.select("node", "group", F.explode("shingles").alias("shingle"))
    frequency = F.when(F.min("group") != F.max("group"), F.count("*")).alias("holders")
    shared_shingles = (
        postings.groupBy("shingle").agg(frequency).filter("holders IS NOT NULL")
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ].alias("by_rarity")
    ranked = (
        lookup(postings.drop("group"), shuffled(shared_shingles), ["shingle"])
        .groupBy("node")
        .agg(by_rarity)
    )
    sizes = sets.select(
        "node", "group", "parity", F.size("shingles").cast("long").alias("size")
    )
    with_sizes = ranked.join(shuffled(sizes), "node")
    slack = F.size("by_rarity") - F.ceil(F.col("size") * similarity.percent / 100)
    rarest = F.posexplode(
        F.slice("by_rarity", 1, F.greatest(slack + 1, F.lit(0)).cast("int"))
    ).alias("rank", "shingle")
    prefixes = with_sizes.select(
        "node",
        "group",
        "size",
        "parity",
        F.size("by_rarity").cast("long").alias("reach"),
        rarest,
    )
    return materialize(
        prefixes.withColumn("reach", F.col("reach") - F.col("rank")).drop("rank"),
        "rarest-shingles",
    )


def _seekers(rarest: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the join's probe side: each node with a shingle, as `one`, and every set `size` it could match on it.

    Only nodes outside the shingle's `largest` group probe, so that group is never joined with itself.
    Nodes with too much unique text, such as pages from one template, are not paired either.
    """
    counts = rarest.groupBy("shingle", "group").count()
    largest_groups = counts.groupBy("shingle").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest")
    )
    probes = lookup(rarest, shuffled(largest_groups), ["shingle"]).filter(
        F.col("group") != F.col("largest")
    )
    sizes = rarest.groupBy("shingle", "size").agg(F.max("reach").alias("reach"))
    probe = F.col("one")
    return (
        probes.select("shingle", F.struct("*").alias("one"))
        # A second lookup would reuse the first one's shuffle, so neither could split a skewed shingle's partition.
        .join(shuffled(sizes), "shingle")
        .filter(
            similarity.links(
                F.least(probe["reach"], "reach"), probe["size"] + F.col("size")
            )
        )
        .drop("reach")
    )


def _find_cross_group_candidates(
    rarest: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs (a, b) from different `groups` that no exact bound prunes, with a lower bound on `distance`."""
    left, right = F.col("one"), F.col("other")
    postings = rarest.select("shingle", "size", F.struct("*").alias("other"))
    joined = _seekers(rarest, similarity).join(shuffled(postings), ["shingle", "size"])
    size_sum = left["size"] + right["size"]
    distance = sum(
        F.bit_count(left["parity"][i].bitwiseXOR(right["parity"][i]))
        for i in range(PARITY_WORDS)
    )
    candidates = joined.filter(
        ((right["group"] == left["largest"]) | (right["group"] < left["group"]))
        & similarity.links(F.least(left["reach"], right["reach"]), size_sum)
        & similarity.links(size_sum - distance, 2 * size_sum)
    )
    return candidates.select(
        F.least(left["node"], right["node"]).alias("a"),
        F.greatest(left["node"], right["node"]).alias("b"),
        F.sort_array(F.array(left["group"], right["group"])).alias("groups"),
        distance.alias("distance"),
    ).distinct()


def _find_cross_group_edges(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find enough edges to merge all groups with matching unresolved nodes, verifying their closest pair first."""
    schema = "shingles array<long>, parity array<long>"
    shingle_struct = apply_text_udf(
        F.col("text"), schema, partial(_compute_shingle_sets, similarity=similarity)
    )
    sets = materialize(
        with_struct_fields(unresolved.join(shuffled(texts), "node"), shingle_struct),
        "shingle-sets",
    )
    node_texts = sets.select("node", "text")
    candidates = materialize(
        _find_cross_group_candidates(_rarest_shingles(sets, similarity), similarity),
        "bridges",
    )
    closest_pairs = candidates.groupBy("groups").agg(
        F.min(F.struct("distance", "a", "b")).alias("pair")
    )
    initial_edges = _verify_candidate_pairs(
        closest_pairs.select("pair.a", "pair.b", "groups"), node_texts, similarity
    )
    fallback_edges = _verify_candidate_pairs(
        candidates.join(shuffled(initial_edges), "groups", "left_anti").select(
            "a", "b"
        ),
        node_texts,
        similarity,
    )
    return initial_edges.select("a", "b").union(fallback_edges)


def _group_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (row_key, doc_id, n_shingles, first) per row. `first` holds the id and key of its group's first row."""
    texts = docs.select(row_key().alias("row_key"), "doc_id", "text")
    schema = "n_shingles long, set_key binary, buckets array<long>"
    sketched = with_struct_fields(
        texts,
        apply_text_udf(
            F.col("text"), schema, partial(_compute_sketches, similarity=similarity)
        ),
    )
    rows = materialize(
        sketched.withColumn("set_key", F.coalesce("set_key", "row_key")).drop("text"),
        "sketches",
    )
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row_key")
    ).alias("first")
    distinct_sets = rows.groupBy("set_key").agg(
        first_row, *(F.first(name).alias(name) for name in ("n_shingles", "buckets"))
    )
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    members = _bucket_members(nodes)
    candidate_nodes = nodes.join(shuffled(members), "node", "left_semi").select(
        "node", "first.row_key"
    )
    node_texts = materialize(
        _deduplicate_and_join(texts, candidate_nodes).select("node", "text"),
        "candidate-texts",
    )
    edges = _verify_candidate_pairs(
        _pair_with_bucket_centres(members), node_texts, similarity
    )
    cross_group_edges = _find_cross_group_edges(
        _find_unresolved_nodes(members, connected_components(edges)),
        node_texts,
        similarity,
    )

    grouped = _assign_groups(
        nodes, connected_components(edges.union(cross_group_edges))
    )
    sets = materialize(grouped.select("set_key", "group", "first"), "groups")
    representatives = lookup(
        sets.drop("first"),
        shuffled(sets.groupBy("group").agg(F.min("first").alias("first"))),
        ["group"],
    )
    return lookup(rows, shuffled(representatives), ["set_key"]).select(
        "row_key", "doc_id", "n_shingles", "first"
    )


def _deduplicate_and_join(
    left: DataFrame, right: DataFrame, key: str = "row_key"
) -> DataFrame:
    """Deduplicate `left` on `key` and join it to `right`. Spark drops duplicates in each task before the shuffle."""
    row_number_col = unused_column_name(left)
    numbered = left.withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return (
        numbered.filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
        .join(shuffled(right), key)
    )


def _matches_group_first(field: str) -> Column:
    return F.equal_null(field, F.col("first")[field])


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a group of near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that is its own id.

    A text shorter than a shingle counts as one shingle. A null text or one without words has no shingles
    and matches nothing. Long texts are not truncated. Each row is evaluated on its own text and returned,
    even if its id or the whole row is duplicated. `component_id` is null only if every id in the group is.
    Other columns are ignored.
    """
    component_id = F.col("first.doc_id").alias("component_id")
    is_kept = _matches_group_first("doc_id").alias("kept")
    return _group_documents(docs, similarity).select(
        "doc_id", "n_shingles", component_id, is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `group_near_duplicates`, with all its columns.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    key = unused_column_name(docs)
    retained_keys = (
        _group_documents(docs, similarity)
        .filter(_matches_group_first("row_key"))
        .select(F.col("row_key").alias(key))
        .distinct()
    )
    return _deduplicate_and_join(
        docs.withColumn(key, row_key()), retained_keys, key
    ).drop(key)
