"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourledger.llm.columns import let, text_or_empty, with_struct_fields
from tourledger.llm.words import STOP_WORDS

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]+"
_CAPITALS = r"\p{Lu}+"
_WINDOW_WORDS = 5

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_capitals",
    "n_text_lines",
)


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of `COUNTS`, optionally divided by the count named in `per`.

    Ratios are noisy for short texts, so the rule applies only to texts with at least `from_words` words.
    A ratio with a zero denominator never violates a rule.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def __post_init__(self):
        if unknown := {self.count, self.per} - {*COUNTS, None}:
            raise ValueError(
                f"rule {self.name} names unknown counts: {sorted(unknown)}"
            )

    def broken(self, counts: Column) -> Column:
        """Return whether a struct of counts violates the rule. Null means no violation."""
        value = (
            F.try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return (counts["n_words"] >= self.from_words) & (
            (value < F.lit(self.low)) | (value > F.lit(self.high))
        )


# Based on the filters in Rae et al., "Scaling language models", 2021, relaxed so that short prose passes.
DEFAULT_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", high=0.2),
    Rule("word_length", "word_chars", per="n_words", low=2, high=15),
    Rule("symbols", "n_symbols", per="n_words", high=0.1),
    Rule("capitals", "n_capitals", per="word_chars", high=0.4),
    Rule("stop_words", "n_stop_words", per="n_words", low=0.02, from_words=50),
    Rule("repeated_lines", "n_dup_lines", per="n_text_lines", high=0.5),
    Rule("short_lines", "n_words", per="n_text_lines", low=3, from_words=50),
)


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), ""))


def _repeated_window_starts(ordered: Column) -> Column:
    """Return the ascending start positions of duplicate windows, given a sorted array of (window, start) structs."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            F.get(ordered, i - 1)["window"], F.get(ordered, i + 1)["window"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Most texts have no duplicates and skip the O(n log n) sort."""
    indexed = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    n_covered = let(
        let(F.sort_array(indexed), _repeated_window_starts), _count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), n_covered
    ).otherwise(0)


def _compute_counts(text: Column, words: Column, lines: Column) -> Column:
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))),
        lambda word, start: F.concat_ws(
            " ", word, *(F.get(words, start + i) for i in range(1, _WINDOW_WORDS))
        ),
    )
    stop_words = sorted(
        {
            variant
            for word in STOP_WORDS
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _count_matching_chars(text, _SYMBOLS),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(windows, _count_words_in_repeats),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_words))),
        "n_capitals": _count_matching_chars(text, _CAPITALS),
        "n_text_lines": F.size(lines),
    }
    return F.struct(*(counts[name].cast("long").alias(name) for name in COUNTS))


def _evaluate_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    rule_names = F.array(
        *(F.when(rule.broken(counts), rule.name) for rule in rules)
    ).cast("array<string>")
    violations = F.array_compact(rule_names)
    count_cols = (counts[name].alias(name) for name in COUNTS)
    return F.struct(
        *count_cols,
        violations.alias("broken_rules"),
        (F.size(violations) == 0).alias("kept"),
    )


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add `COUNTS`, `broken_rules` (violated rule names) and `kept` (no violations), with no shuffle or Python UDF.

    Words are split on ASCII whitespace and lines on line feeds. `n_text_lines` counts non-blank lines, and
    `n_dup_lines` counts those that duplicate an earlier one. `n_symbols` counts the characters `#*$%&|<>`.
    `n_repeat_words` counts the words covered by a 5-gram that occurs more than once in the text.

    All counts are zero for a null or empty text, and long texts are not truncated. Bounds are inclusive.
    Rows with null ids and duplicate rows are evaluated normally. Existing columns with these names are replaced.
    """
    text = text_or_empty()
    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    text_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    all_counts = let(
        all_words,
        lambda words: let(
            text_lines, lambda lines: _compute_counts(text, words, lines)
        ),
    )
    return with_struct_fields(
        docs, let(all_counts, lambda counts: _evaluate_rules(counts, rules))
    )
