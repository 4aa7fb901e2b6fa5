"""Parse scraped text into typed columns. These row-wise transformations work on pages, feeds and streams.

`passthrough_cols` lists extra input columns to preserve, such as those used to order repeated fetches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourledger.functions import bios
from tourledger.functions.dates import event_dates
from tourledger.functions.numbers import parse_count, parse_digits, parse_rank
from tourledger.functions.text import blank_to_null
from tourledger.functions.urls import is_player_link, link_id, link_slug

_COUNT_CELLS = {
    "points": "points_text",
    "points_move": "move_text",
    "tournaments_played": "played_text",
    "dropping": "dropping_text",
    "next_best": "next_best_text",
}

# Map each bio field to its source page labels and parser function.
_BIO_RULES = {
    "birthdate": (("Age", "DOB"), bios.birthdate_text),
    "weight_kg": (("Weight",), bios.weight_kg),
    "height_cm": (("Height",), bios.height_cm),
    "turned_pro": (("Turned pro",), parse_digits),
    "country": (("Country",), bios.first_line),
    "birthplace": (("Birthplace",), blank_to_null),
    "handedness": (("Plays",), bios.handedness),
    "backhand": (("Plays",), bios.backhand),
    "coach": (("Coach",), blank_to_null),
}

BIO_LABELS = sorted({label for labels, _ in _BIO_RULES.values() for label in labels})


def normalize_ranking_rows(
    raw_rankings: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse raw table cells into ranking rows with the player's name and slug. Unparseable cells become null."""
    return raw_rankings.select(
        *passthrough_cols,
        link_id("player_href").alias("player_id"),
        "week_date",
        "ranking_type",
        parse_rank("rank_text").alias("player_rank"),
        *(
            parse_count(source_col).alias(target_col)
            for target_col, source_col in _COUNT_CELLS.items()
        ),
        blank_to_null("player_name").alias("player_name"),
        link_slug("player_href").alias("player_slug"),
    )


def extract_player_observations(
    df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Extract the player id, name and slug from raw ranking rows that have both a player URL and a name."""
    return df.filter(
        (F.col("player_name") != "") & is_player_link("player_href")
    ).select(
        *passthrough_cols,
        link_id("player_href").alias("player_id"),
        "player_name",
        link_slug("player_href").alias("player_slug"),
    )


def normalize_event_rows(
    events: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse archive events into tournament rows. Events with no winner are unfinished and are dropped."""
    start_date, end_date = event_dates("date_text")
    singles_id = link_id("singles_href")
    return events.filter(singles_id.isNotNull() | (F.size("doubles_hrefs") > 0)).select(
        *passthrough_cols,
        "season",
        "tournament_type",
        "tournament_name",
        "venue",
        "country_code",
        start_date.alias("start_date"),
        end_date.alias("end_date"),
        singles_id.alias("singles_winner_id"),
        F.col("singles_name").alias("singles_winner_name"),
        blank_to_null(F.array_join(F.transform("doubles_hrefs", link_id), ",")).alias(
            "doubles_winner_ids"
        ),
        blank_to_null(F.array_join("doubles_names", ",")).alias("doubles_winner_names"),
    )


def filter_known_bio_items() -> Column:
    """Filter `bio_items` to those whose label maps to a bio field."""
    return F.filter("bio_items", lambda item: item["item_label"].isin(BIO_LABELS))


def classify_fetch_outcome(item_count: Column) -> Column:
    """Classify a fetch by its usable item count: 'ok' if positive, 'empty' if zero and 'failed' if null."""
    return (
        F.when(item_count > 0, "ok").when(item_count == 0, "empty").otherwise("failed")
    )


def _last_item_text(labels: Sequence[str]) -> Column:
    matching_items = F.filter(
        "bio_items", lambda item: item["item_label"].isin(*labels)
    )
    return F.try_element_at(matching_items, F.lit(-1))["item_text"]


def parse_bio_fields(
    attempts: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse each fetch attempt's `bio_items` into one typed row with an `outcome` column.

    The last item for each field is used, even if it can't be parsed.
    """
    raw_bios = attempts.select(
        *passthrough_cols,
        "player_id",
        *(
            _last_item_text(labels).alias(field)
            for field, (labels, _) in _BIO_RULES.items()
        ),
        classify_fetch_outcome(F.array_size(filter_known_bio_items())).alias("outcome"),
    )
    return raw_bios.withColumns(
        {field: parser(field) for field, (_, parser) in _BIO_RULES.items()}
    )
