"""Brute-force reference implementations of the exact text operators."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

from tests.llm.texts import Row

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def _ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def remove_repeated_spans(rows: list[Row], width: int) -> list[dict]:
    contents = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        content[i : i + width]
        for content in contents
        for i in range(len(content) - width + 1)
    )
    results = []
    for (doc_id, _), content in zip(rows, contents):
        removal_mask = bytearray(len(content))
        for i in range(len(content) - width + 1):
            if window_counts[content[i : i + width]] > 1:
                removal_mask[i : i + width] = b"\1" * width
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(content)), removal_mask.__getitem__
            )
            if is_removed
        ]
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(content),
                "removed_spans": [
                    {"start": span[0], "stop": span[-1] + 1} for span in spans
                ],
                "kept_bytes": bytes(
                    byte
                    for byte, is_removed in zip(content, removal_mask)
                    if not is_removed
                ),
            }
        )
    return results


def without_common_lines(
    rows: list[Row], min_chars: int = 40, min_documents: int = 5
) -> list[dict]:
    def normalize(line: str) -> str:
        return _ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line: str, doc_id: int | None) -> bool:
        ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_chars
            or len(ids) < min_documents
            or doc_id == max(ids - {None}, default=None)
        )

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, doc_id)]
        counts = {"n_lines": len(lines), "n_dropped": len(lines) - len(retained_lines)}
        results.append(
            {"doc_id": doc_id, "text": text and "\n".join(retained_lines), **counts}
        )
    return results


def compute_text_stats(text: str | None) -> dict:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(5)
            }
        ),
    }


def shingles(text: str | None) -> set:
    words = WORD_PATTERN.findall(_ascii_lower(text or ""))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_near_duplicate_groups(rows: list[Row], threshold_percent: int) -> list[dict]:
    shingle_sets = [shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ):
            if 100 * overlap >= threshold_percent * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    results = []
    for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels):
        ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label and other_id is not None
        ]
        min_id = min(ids, default=None)
        results.append(
            {
                "doc_id": doc_id,
                "n_shingles": len(shingle_set),
                "component_id": min_id,
                "kept": doc_id == min_id,
            }
        )
    return results
