"""Regex pre-tokenization. Tokens never cross pre-token boundaries."""

import sys
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import regex

from tourledger.llm.tasks import as_objects

# Pre-tokenization pattern used by the public 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTER_OR_NUMBER = r"[\p{L}\p{N}]"


@cache
def too_new_for_tiktoken() -> frozenset[str]:
    """Return the letters and numbers that `regex` recognizes but tiktoken's older Unicode version does not.

    tiktoken doesn't expose its Unicode version, so this probes which characters its regex engine matches.
    The tiktoken package is only required on the driver.
    """
    import tiktoken

    regex_chars = regex.findall(
        _LETTER_OR_NUMBER, "".join(map(chr, range(sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve",
        pat_str=_LETTER_OR_NUMBER,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return frozenset(regex_chars).difference(
        bytes(encoding.encode_ordinary("".join(regex_chars))).decode()
    )


def _character_class(characters: frozenset[str]) -> str:
    code_points = set(map(ord, characters))
    starts, ends = (
        sorted(point for point in code_points if point + step not in code_points)
        for step in (-1, 1)
    )
    return (
        "["
        + "".join(
            rf"\x{{{first:x}}}-\x{{{last:x}}}" for first, last in zip(starts, ends)
        )
        + "]"
    )


class Splitter:
    """Splits texts into regex matches, treating `unassigned` characters as neither letters nor numbers."""

    def __init__(
        self, pattern: str = SPLIT_PATTERN, unassigned: frozenset[str] = frozenset()
    ):
        self._pattern = regex.compile(pattern)
        self._unassigned = _character_class(unassigned) if unassigned else None

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the list of pre-tokens for each text."""
        masked_texts = texts
        if self._unassigned:
            masked_texts = pc.replace_substring_regex(
                texts, self._unassigned, "\N{REPLACEMENT CHARACTER}"
            )
        for text, masked_text in zip(as_objects(texts), as_objects(masked_texts)):
            if text == masked_text:
                yield self._pattern.findall(text)
            else:
                yield [
                    text[match.start() : match.end()]
                    for match in self._pattern.finditer(masked_text)
                ]
