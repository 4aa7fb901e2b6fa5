"""Toxicity scoring based on fuzzy lexicon matches and their context.

Each match starts with its term's odds, discounted for each edit. The odds increase if the match
is directed at someone or is near other matches, and decrease if it is quoted, reported or negated.
A text's score is the probability that at least one match is abusive, calibrated when labels are
available.
"""

import math
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourledger.llm.columns import with_struct_fields
from tourledger.llm.fuzzy import FuzzyLexicon
from tourledger.llm.tasks import BoundedCache, WorkerLocal, as_objects, apply_text_udf

# Common English insults, treated as toxic unless the labelled data indicates otherwise.
SEED_TERMS = frozenset("""
    asshole bastard bitch cretin dickhead dimwit douchebag dumbass halfwit idiot imbecile jackass loser
    moron nitwit numbskull scum scumbag shithead stupid
    """.split())

# Context cues (second person, reported speech, negation) in English, German, French and Spanish, each with the
# odds multiplier it applies to a nearby term in the same sentence.
_CUES = (
    (
        frozenset(
            "you your yours yourself dich dir dein deine toi vous votre eres usted".split()
        ),
        4.0,
    ),
    (
        frozenset("""
            said says called wrote quote quoted quotes word words term slur insult means
            sagte nannte wort zitat dit mot citation dijo llamó palabra
            """.split()),
        0.01,
    ),
    (frozenset("not never isn aren wasn nicht kein keine jamais nunca".split()), 0.5),
)
_QUOTED_FACTOR = 0.002
_CLUSTER_FACTOR = 2.0
_WINDOW_WORDS = 5

# Odds multiplier per edit, since an isolated fuzzy match may just be an unknown harmless word.
_EDIT_FACTOR = 0.04

# Default odds for a term with no labelled evidence.
LISTED_ODDS = 9.0

# Reference word count for normalizing text length.
_TYPICAL_WORD_COUNT = 300

WORD = re.compile(r"[^\W_]+(?:[*@$!]+[^\W_]+)*")
_SENTENCE_END = re.compile(r"[.!?]\s|\n\s*?\n")
_QUOTATION = re.compile(
    r"""(?<!\w)(?:["“„«][^"“”„«»\n]{1,300}["”“»]|['‘][^'‘’\n]{1,300}['’](?!\w))"""
)
# Matches all but the first letter of a word like "w.o.r.d". Starting at a separator lets the search skip plain letters.
_SPELLED_OUT = re.compile(
    r"[._-](?<=(?<![^\W_])[^\W_].)[^\W_](?:[._-][^\W_]){2,}(?![^\W_])"
)
_REPEATED_CHARS = re.compile(r"(.)\1\1+")
# The soft hyphen and zero-width spaces, joiners and direction marks.
_INVISIBLE = re.compile(r"[\u00ad\u200b-\u200f\u2060\ufeff]")
# Maps leetspeak digits and symbols, and Cyrillic and Greek homoglyphs, to Latin letters.
_CHAR_SUBSTITUTIONS = str.maketrans(
    "013457@$!" + "асеіорѕху" + "αιο", "oieastasi" + "aceiopsxy" + "aio"
)
_OBFUSCATION = re.compile(
    f"[{''.join(map(chr, _CHAR_SUBSTITUTIONS))}]|{_REPEATED_CHARS.pattern}"
)
_LATIN_LETTER = re.compile("[a-z]")


def normalize_spelling(text: str) -> str:
    """NFKC-normalize and lowercase the text, removing invisible characters and separators in spelled-out words."""
    text = unicodedata.normalize("NFKC", _INVISIBLE.sub("", text)).lower()
    return _SPELLED_OUT.sub(lambda match: match[0][1::2], text)


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms with the `odds` that an occurrence is abusive, plus an allowlist of similar `harmless` words.

    A text's score is the sigmoid of its `ToxicityResult.signals` weighted by `calibration`.
    """

    odds: dict[str, float]
    harmless: frozenset[str] = frozenset()
    calibration: tuple[float, ...] = (1.0, 0.0, 0.0)

    @classmethod
    def of(cls, terms: Iterable[str] = SEED_TERMS) -> "Lexicon":
        """Build a lexicon with default odds, for use without labels."""
        return cls(dict.fromkeys(sorted(terms), LISTED_ODDS))


class ToxicityResult(NamedTuple):
    """A text's toxicity score, match count, quoted match count and distinct matched terms.

    `signals` holds the calibration features: the log-odds that any match is abusive, the evidence that relies
    on a single word, and the log text length. The last two indicate possible false positives.
    """

    toxicity: float = 0.0
    n_matches: int = 0
    n_quoted: int = 0
    terms: tuple[str, ...] = ()
    signals: tuple[float, ...] = ()


class ToxicityScorer:
    """Scores individual texts, caching whether each whitespace-delimited chunk contains a match."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._fuzzy = FuzzyLexicon(lexicon.odds)
        self._suspicious = BoundedCache(self._has_match, capacity=340_000)

    @cached_property
    def _look_alikes(self) -> Counter[str]:
        """The number of harmless words similar to each term. A high count suggests other fuzzy matches are harmless."""
        return Counter(
            term
            for word in self._lexicon.harmless
            for _, term in self._fuzzy.matches(word)
        )

    def _odds(self, edits: int, term: str) -> float:
        return self._lexicon.odds[term] * (
            _EDIT_FACTOR**edits / (1 + self._look_alikes[term]) if edits else 1
        )

    def _match(self, word: str) -> tuple[float, str] | None:
        """Return the odds and term of a word's best match, or None if there is no match."""
        if word in self._lexicon.harmless:
            return None
        matches = self._fuzzy.matches(word)
        if _OBFUSCATION.search(word):
            deobfuscated = (
                word.translate(_CHAR_SUBSTITUTIONS)
                if _LATIN_LETTER.search(word)
                else word
            )
            matches += self._fuzzy.matches(_REPEATED_CHARS.sub(r"\1", deobfuscated))
        return (
            max((self._odds(edits, term), term) for edits, term in matches)
            if matches
            else None
        )

    def _has_match(self, chunk: str) -> bool:
        """Return whether a chunk contains a lexicon match.

        The fast paths cover nearly every chunk: a plain word, or a cached word with trailing punctuation.
        """
        if chunk.isalpha() and unicodedata.is_normalized("NFKC", chunk):
            return self._match(chunk) is not None
        if (stripped := chunk.rstrip(".,;:?")) != chunk:
            return self._suspicious[stripped]
        return any(map(self._match, WORD.findall(normalize_spelling(chunk))))

    def _uses(
        self, text: str, words: list[re.Match]
    ) -> Iterator[tuple[str, float, str, int]]:
        """Yield the word, context-adjusted odds, lexicon term and quoted flag for each match."""
        hits = [
            i
            for i, word in enumerate(words)
            if self._suspicious[word[0]] and self._match(word[0])
        ]
        quote_bounds = [
            pos for quotation in _QUOTATION.finditer(text) for pos in quotation.span()
        ]
        sentence_bounds = [
            0,
            *(match.end() for match in _SENTENCE_END.finditer(text)),
            len(text),
        ]
        for hit in hits:
            odds, term = self._match(words[hit][0])
            sentence = bisect_right(sentence_bounds, words[hit].start())
            start, stop = sentence_bounds[sentence - 1 : sentence + 1]
            first, last = max(hit - _WINDOW_WORDS, 0), hit + _WINDOW_WORDS
            window = {
                word[0]
                for word in words[first : last + 1]
                if start <= word.start() < stop
            }
            nearby_matches = {
                words[other][0]
                for other in hits[bisect_left(hits, first) : bisect_right(hits, last)]
            }
            factors = [factor for cues, factor in _CUES if cues & window] + [
                _CLUSTER_FACTOR
            ] * (len(nearby_matches) > 1)
            quoted = bisect_right(quote_bounds, words[hit].start()) % 2
            yield words[hit][0], odds * (
                _QUOTED_FACTOR if quoted else math.prod(factors)
            ), term, quoted

    def score(self, text: str) -> ToxicityResult:
        """Score the toxicity of a single text."""
        if not any(map(self._suspicious.__getitem__, text.lower().split())):
            return ToxicityResult()
        text = normalize_spelling(text)
        words = list(WORD.finditer(text))
        if not (matches := sorted(self._uses(text, words))):
            return ToxicityResult()
        spellings, odds, terms, quoted = zip(*matches)
        # Repeats of a word are not independent evidence, so keep only its highest odds, which sort last.
        evidence = [
            math.log1p(max_odds) for max_odds in dict(zip(spellings, odds)).values()
        ]
        total = sum(evidence)
        uncorroborated = max(evidence) * math.exp(max(evidence) - sum(evidence))
        signals = (
            total + math.log(-math.expm1(-total)),
            uncorroborated,
            math.log1p(len(words) / _TYPICAL_WORD_COUNT),
        )
        toxicity = (
            1 + math.tanh(math.sumprod(signals, self._lexicon.calibration) / 2)
        ) / 2
        return ToxicityResult(
            toxicity, len(terms), sum(quoted), tuple(sorted(set(terms))), signals
        )


def score_text_column(text: Column, scorer: WorkerLocal) -> Column:
    """Score a text column with a broadcast `ToxicityScorer`, returning a struct of `ToxicityResult` fields."""
    schema = "toxicity double, n_matches long, n_quoted long, terms array<string>, signals array<double>"
    return apply_text_udf(
        text,
        schema,
        lambda texts: list(zip(*map(scorer.value.score, as_objects(texts)))),
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `toxicity` (0 to 1), `n_matches`, `n_quoted` and the matched `terms` from the text alone, without a shuffle.

    Null or empty text scores 0, and long text is not truncated. A word that matches several terms is
    assigned the one with the highest odds, with ties going to the last alphabetically. Rows with null ids
    and duplicate rows are processed normally. Existing output columns are overwritten.
    """
    scorer = WorkerLocal(docs.sparkSession, ToxicityScorer(lexicon))
    return with_struct_fields(
        docs, score_text_column(F.col("text"), scorer).dropFields("signals")
    )
