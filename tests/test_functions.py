"""Tests for scalar column functions. All malformed inputs are synthetic."""

import json
import random
import re
from datetime import date, datetime
from fractions import Fraction
from itertools import product
from urllib.parse import parse_qsl

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.helpers import at, create_inferred_df
from tests.odd_tables import COMBINING_ACUTE, NBSP
from tourledger.functions import bios, dates, numbers, text, urls
from tourledger.functions.strict_json import is_json_object

HREF = "https://tour.example/en/players/ana-lee/a1b2/overview"

EXAMPLES = {
    text.trimmed: {
        f"{NBSP}\n a b\N{IDEOGRAPHIC SPACE}": "a b",
        "\x1fa": "\x1fa",
        " ": "",
    },
    text.comma_pieces: {f" a b ,,{NBSP}, c,a b,": ["a b", "c", "a b"], "": []},
    numbers.parse_count: {
        "1,234": 1234,
        "T5": 5,
        " +12 ": 12,
        "-3": -3,
        "-": None,
        "--5": None,
        "12.5": None,
        "9" * 19: None,
    },
    numbers.parse_rank: {
        "7": 7,
        "T7": 7,
        "7T": 7,
        "1,204": None,
        "+3": None,
        " 7": None,
        "7\n": None,
        "": None,
    },
    numbers.size_text: {
        1023: "1023 B",
        1280: "1.2 KB",
        1792: "1.8 KB",
        1024**2: "1.0 MB",
        5 * 1024**4: "5120.0 GB",
    },
    dates.valid_date: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "2024-02-09\n": None,
    },
    dates.birth_date: {
        " 1987/05/22": date(1987, 5, 22),
        "1987-05/22": date(1987, 5, 22),
        "0000/00/00": None,
    },
    dates.utc_text: {at(hours=23, microseconds=5): "2025-06-01T23:00:00.000005"},
    urls.link_id: {
        HREF: "a1b2",
        "/players/ana-lee/a1b2": None,
        "/players//a1b2/": None,
    },
    urls.link_slug: {HREF: "ana-lee"},
    bios.birthdate_text: {"36 (1987/05/22)": "1987/05/22", "36": None},
    bios.weight_kg: {
        "170 lbs (78kg)": 78,
        "170 lbs": 77,
        "77 kg": None,
        f"170 lbs ({'9' * 30}kg)": None,
    },
    bios.height_cm: {"6'2\" (189cm)": 189, "6'2\"": 188, "6'3\"": 190, "2'1\"": 64},
    bios.first_line: {"Kethmark \nKEX": "Kethmark", "\nKEX": None},
    bios.handedness: {
        "Left-Handed, Two-Handed Backhand": "Left-Handed",
        "left-handed": None,
    },
    bios.backhand: {
        "Left-Handed, Two-Handed Backhand": "Two-Handed",
        "One-Handed": None,
    },
}


def evaluate(spark, expression: Column, values) -> list:
    df = spark.createDataFrame(pa.table({"x": list(values)}))
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", EXAMPLES, ids=lambda rule: rule.__name__)
def test_scalar_function_returns_expected_values(spark, settings, rule, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    examples = EXAMPLES[rule] | {None: None}
    assert evaluate(spark, rule("x"), examples) == list(examples.values())


def test_date_validation_matches_stdlib(spark):
    def is_iso_date(value: str) -> bool:
        try:
            return date.fromisoformat(value).isoformat() == value
        except ValueError:
            return False

    years = ("0000", "0001", "0999", "1900", "2000", "2023", "2024", "9999")
    date_strings = [
        f"{year}-{month:02}-{day:02}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    date_strings += [
        "2024-01-01 ",
        " 2024-01-01",
        "2024-01-1T",
        "2024-01-01\n",
        "+2024-1-01",
        "2024.01.01",
        "٢٠٢٤-01-01",
        "",
    ]
    checks = F.array(dates.is_valid_date("x"), dates.valid_date("x").isNotNull())
    assert evaluate(spark, checks, date_strings) == [
        [is_iso_date(value)] * 2 for value in date_strings
    ]


def test_parse_count_matches_reference_implementation(spark):
    cells = [
        "".join(chars)
        for length in range(6)
        for chars in product(f"1,T+-{NBSP}", repeat=length)
    ]
    cleaned = (cell.strip().replace(",", "").replace("T", "") for cell in cells)
    expected = [
        int(value) if re.fullmatch("[+-]?1+", value) else None for value in cleaned
    ]
    assert evaluate(spark, numbers.parse_count("x"), cells) == expected


def test_event_dates_parses_all_supported_formats(spark):
    examples = {
        "10 - 16 January, 2024": ["2024-01-10", "2024-01-16"],
        "28 January - 3 February, 2024": ["2024-01-28", "2024-02-03"],
        "30 December, 2023 - 5 January, 2024": ["2023-12-30", "2024-01-05"],
        "3-99 Sep 2024, indoors": ["2024-01-03", "2024-01-99"],
        "from 3 - 9 May, 2024": [None, None],
        "": [None, None],
    }
    assert evaluate(spark, F.array(*dates.event_dates("x")), examples) == list(
        examples.values()
    )


def test_slugify_strips_precomposed_and_combining_accents(spark):
    names = [
        "Müller",
        "João Sousa",
        "Élvo Dørn, Jr.",
        f"E{COMBINING_ACUTE}lvo  O'Dorn",
        "Банан",
    ]
    slugs = (
        create_inferred_df(spark, "x", [(name,) for name in names])
        .select(text.slugify("x"))
        .collect()
    )
    assert [row[0] for row in slugs] == [
        "muller",
        "joao-sousa",
        "elvo-drn-jr",
        "elvo--odorn",
        "",
    ]


def test_percentages_round_half_to_even(spark):
    expected = [
        float(round(Fraction(100 * numerator, 2000), 1)) for numerator in range(2001)
    ]
    assert (
        evaluate(spark, numbers.rounded_percent("x", F.lit(2000)), range(2001))
        == expected
    )
    assert evaluate(spark, numbers.rounded_percent("x", "x"), [0]) == [0]


def test_utc_text_handles_dst_gap_in_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    timestamp = datetime.fromisoformat("2025-03-09T02:30:00.12Z")
    assert evaluate(spark, dates.utc_text("x"), [timestamp]) == [
        "2025-03-09T02:30:00.120000"
    ]


@pytest.mark.parametrize(
    ("date_range", "now", "first_day"),
    [
        ("1Y", "2025-07-01T12:00", "2024-07-02"),
        ("1Y", "2025-07-01T00:00", "2024-07-01"),
        ("3Y", "2024-02-29T00:00", "2021-03-01"),
        ("YTD", "2025-01-01T01:00+02:00", "2024-01-01"),
        ("All", "2025-07-01T12:00", "1970-01-01"),
    ],
)
def test_range_start(date_range, now, first_day):
    assert str(dates.range_start(date_range, datetime.fromisoformat(now))) == first_day


def test_query_parameter_parsing_matches_stdlib(spark):
    tokens = "q %71 Q &q= &q= & = + % %2 %26 %zz %C3 %A9 %e2%82 %AC %ED%A0 %F0%9F%8E %BE %F4%90 %C0 é 𝒳 \n".split(
        " "
    )
    rng = random.Random(3)
    queries = ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(3000)]
    values = [
        [
            value
            for name, value in parse_qsl(query, keep_blank_values=True)
            if name == "q"
        ]
        for query in queries
    ]
    first_and_last = F.array(
        urls.first_parameter("x", "q"), urls.last_parameter("x", "q")
    )
    assert evaluate(spark, first_and_last, queries) == [
        [matches[0], matches[-1]] if matches else [None, None] for matches in values
    ]


def test_json_object_validation_matches_stdlib(spark):
    def is_object(document: str) -> bool:
        try:
            return isinstance(json.loads(document, parse_constant=int), dict)
        except ValueError:
            return False

    valid_json = '{"a": [1, -2.5e3, {"b": null}], "a": "x\\u00e9\\n", "c": true} '
    mutation_tokens = [
        "",
        "",
        ",",
        "]",
        "}",
        "{",
        '"',
        "'",
        "0",
        "NaN",
        "\\",
        "\t",
        " ",
        "/**/",
        "+",
        ".",
        ",1",
        "\x00",
    ]
    documents = [
        valid_json[:pos] + token + valid_json[pos + num_deleted :]
        for pos in range(len(valid_json))
        for token in mutation_tokens
        for num_deleted in (0, 1)
    ]
    assert dict(zip(documents, evaluate(spark, is_json_object("x"), documents))) == {
        d: is_object(d) for d in documents
    }
