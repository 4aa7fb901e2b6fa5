"""Recommend players for a visitor's next comparison.

Visitors with similar interests are grouped into *segments* by bipartite label propagation: each player
is assigned to the segment where they are most over-represented, and each visitor joins a segment by a
weighted vote of the players they charted. Recommendations come from the top players in the visitor's
segment or overall. All visitors and players are used, but no player pairs are generated, so the cost is linear.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourledger.analytics.requests import CHART_PATH, linked_player_ids
from tourledger.functions.dates import to_utc
from tourledger.functions.urls import UNKNOWN_CLIENT, client_key
from tourledger.operators.joins import lookup, union_all
from tourledger.operators.ordering import add_row_numbers, top_per_group
from tourledger.operators.partitioning import repartition_across_cores
from tourledger.scratch import checkpoint, checkpoint_and_count, materialize

logger = logging.getLogger(__name__)

# Smooth each segment's counts with this many pseudo-counts, distributed by global popularity.
_PRIOR_CHARTINGS = 20
# Where possible, seed a visitor's initial segment with a player charted by at least this many visitors.
_MIN_SEGMENT_SEED_VISITORS = 3

# A segment's ID is the 1-based `popularity` rank of its seed player, which leaves 0 unused.
_GLOBAL_SEGMENT = 0


@dataclass(frozen=True)
class Suggestions:
    """Recommendations as (client_key, place, player_id), with counts of visitors who later charted one of theirs."""

    rows: DataFrame
    model_hits: int
    baseline_hits: int


def _build_interactions(
    requests: DataFrame, players: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build one interaction row per identified visitor and known player they charted.

    `charted` flags a request before the cutoff, and `later` flags one at or after it.
    """
    before_cutoff = F.col("requested_at") < to_utc(cutoff)
    return (
        repartition_across_cores(
            requests.filter(F.col("url_path") == CHART_PATH), "request_id"
        )
        .select(
            client_key().alias("client_key"),
            "requested_at",
            F.explode(linked_player_ids()).alias("player_id"),
        )
        .filter(F.col("client_key") != UNKNOWN_CLIENT)
        .groupBy("client_key", "player_id")
        .agg(
            F.bool_or(before_cutoff).alias("charted"),
            F.bool_or(~before_cutoff).alias("later"),
        )
        .join(players, "player_id", "left_semi")
    )


def _max_struct(*cols: Column | str) -> Column:
    return F.max(F.struct(*cols))


def _segment_counts(history: DataFrame, members: DataFrame) -> DataFrame:
    """Count the visitors in each segment who charted each player."""
    return (
        lookup(history, members, ["client_key"])
        .groupBy("segment", "popularity", "audience")
        .count()
    )


def _assign_segments(
    history: DataFrame, history_count: int, iterations: int
) -> DataFrame:
    """Assign each visitor a `segment` by label propagation, seeded by the least popular player shared with others."""
    seed_player = _max_struct(
        F.col("audience") >= _MIN_SEGMENT_SEED_VISITORS, "popularity"
    )["popularity"]
    members = checkpoint(
        history.groupBy("client_key").agg(seed_player.alias("segment"))
    )
    # Leave one interaction out so visitors don't vote for a segment only because they belong to it.
    # Integer millionths make sums independent of order, which keeps tie-breaking deterministic.
    excess_share = (F.col("count") - 1) / F.col("audience") - F.col(
        "size"
    ) / history_count
    weight = F.greatest(F.floor(excess_share * 1_000_000), F.lit(0)).alias("pull")
    for _ in range(iterations):
        counts = _segment_counts(history, members)
        stats = lookup(
            counts,
            counts.groupBy("segment").agg(F.sum("count").alias("size")),
            ["segment"],
        )
        labels = (
            stats.groupBy("popularity")
            .agg(_max_struct(weight, "segment").alias("home"))
            .select("popularity", "home.*")
        )
        labelled_history = lookup(history, labels, ["popularity"])
        votes = labelled_history.groupBy("client_key", "segment").agg(
            F.sum("pull").alias("votes")
        )
        members = checkpoint(
            votes.groupBy("client_key").agg(
                _max_struct("votes", "segment")["segment"].alias("segment")
            )
        )
    return members


def _rank_segment_players(
    history: DataFrame, members: DataFrame, history_count: int
) -> DataFrame:
    """Compute each player's smoothed `score` and rank (`place`) per segment, including the global segment."""
    segment_count = F.when(
        F.col("segment") != _GLOBAL_SEGMENT, F.col("count")
    ).otherwise(0)
    score = segment_count + _PRIOR_CHARTINGS * F.col("audience") / history_count
    scored = checkpoint(
        _segment_counts(history, members).select(
            "segment", "popularity", score.alias("score")
        )
    )
    return add_row_numbers(
        scored, ["segment"], [F.desc("score"), "popularity"], "place"
    )


def _generate_candidates(
    history: DataFrame, members: DataFrame, ranked_players: DataFrame, count: int
) -> DataFrame:
    """Generate a superset of the top `count` uncharted players for each visitor and each of their segments.

    These players rank within `count` places of the top or after a charted player. Each charted player can
    therefore generate candidates independently, which avoids collecting a visitor's full history.
    """
    group_cols = ["client_key", "segment"]
    rank = F.col("place")
    ranked_history = lookup(
        lookup(history, members, ["client_key"]),
        ranked_players,
        ["segment", "popularity"],
    )
    history_lengths = ranked_history.groupBy(*group_cols).agg(
        F.count("*").alias("length")
    )
    top_history = lookup(ranked_history, history_lengths, group_cols).filter(
        rank < F.col("length") + count
    )
    start_ranks = union_all(
        [history_lengths.withColumn("place", F.lit(0)), top_history]
    )
    candidate_ranks = start_ranks.select(
        *group_cols, F.explode(F.sequence(rank + 1, rank + count)).alias("place")
    )
    return lookup(candidate_ranks, ranked_players, ["segment", "place"]).select(
        "client_key", "popularity", "score"
    )


def _rank_candidates(
    candidates: DataFrame, interactions: DataFrame, count: int
) -> DataFrame:
    """Return each visitor's top `count` uncharted players with their `popularity`, `place` and `later` flag."""
    # Interactions only flag existing candidates. They have no score, so held-out links can't leak in as candidates.
    eligible = (
        union_all([candidates, interactions])
        .groupBy("client_key", "popularity")
        .agg(
            F.max("score").alias("score"),
            *(F.bool_or(flag).alias(flag) for flag in ("charted", "later")),
        )
        .filter("score IS NOT NULL AND charted IS NOT TRUE")
        # A numeric hash sorts much faster than addresses with a common prefix.
        .withColumn("client_hash", F.xxhash64("client_key"))
    )
    return top_per_group(
        eligible, ["client_key", "client_hash"], [F.desc("score"), "popularity"], count
    )


def _count_baseline_hits(interactions: DataFrame, count: int) -> int:
    """Count visitors who later charted one of the `count` most popular players they hadn't charted before."""
    best_holdout = (
        interactions.filter("NOT charted")
        .groupBy("client_key")
        .agg(F.min("popularity").alias("best"))
    )
    visitors = lookup(
        interactions.filter("charted"), best_holdout, ["client_key"]
    ).groupBy("client_key", "best")
    charted_above = F.count_if(F.col("popularity") < F.col("best"))
    return (
        visitors.agg((F.col("best") - charted_above <= count).alias("hit"))
        .filter("hit")
        .count()
    )


def recommend_comparisons(
    requests: DataFrame,
    players: DataFrame,
    cutoff: datetime,
    count: int = 5,
    iterations: int = 4,
) -> Suggestions:
    """Recommend players from chart links before `cutoff`, and evaluate against links at or after it.

    Only the set of known players a visitor charted matters, not their order. More `iterations` give larger segments.
    """
    interactions = materialize(
        _build_interactions(requests, players, cutoff), "interests"
    )
    audiences = (
        interactions.filter("charted")
        .groupBy("player_id")
        .agg(F.count("*").alias("audience"))
    )
    # The popularity rank is both a tie-breaker and a surrogate player key while the candidate set is large.
    ranks = materialize(
        add_row_numbers(audiences, [], [F.desc("audience"), "player_id"], "popularity"),
        "popularity",
    )
    interactions = checkpoint(interactions.join(ranks, "player_id").drop("player_id"))
    history, history_count = checkpoint_and_count(
        interactions.filter("charted").select("client_key", "popularity", "audience")
    )

    segments = _assign_segments(history, history_count, iterations)
    members = segments.withColumn(
        "segment", F.explode(F.array("segment", F.lit(_GLOBAL_SEGMENT)))
    )
    candidates = _generate_candidates(
        history, members, _rank_segment_players(history, members, history_count), count
    )
    recommendations = checkpoint(_rank_candidates(candidates, interactions, count))
    model_hits = recommendations.filter("later").select("client_key").distinct().count()
    baseline_hits = _count_baseline_hits(interactions, count)
    logger.info(
        "visitors who took a suggestion: %d with the model, %d with the baseline",
        model_hits,
        baseline_hits,
    )
    result_df = recommendations.join(ranks, "popularity").select(
        "client_key", "place", "player_id"
    )
    return Suggestions(result_df, model_hits, baseline_hits)
