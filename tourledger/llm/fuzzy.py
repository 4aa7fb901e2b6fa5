"""Fuzzy matching of words against a lexicon within a bounded edit distance."""

from collections import defaultdict
from collections.abc import Iterable

# The automaton state cache is cleared when it reaches this size.
_MAX_STATES = 20_000


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms allow fewer edits to limit false positives."""
    return 0 if len(term) < 4 else 1 if len(term) < 9 else 2


class _State(dict):
    """A DFA state that maps each input character to the next state.

    `edits` holds the minimum edit distance from the input read so far to each trie node. A negative node
    id marks a pending transposition: its last character has been read, and the preceding one is expected next.
    """

    def __init__(
        self,
        lexicon: "FuzzyLexicon",
        edits: dict[int, int],
        matches: tuple[tuple[int, str], ...],
    ):
        self._lexicon = lexicon
        self.edits = edits
        self.matches = matches

    def __missing__(self, character: str) -> "_State":
        next_state = self[character] = self._lexicon.step(self, character)
        return next_state


class FuzzyLexicon:
    """The intersection of a term trie with a Levenshtein automaton, built lazily as a DFA.

    Matching follows only the trie branches that are still within their terms' maximum edit distance.
    Transposing adjacent characters, a very common typo, counts as one edit. Each transition is computed
    once and then cached in a dictionary.
    """

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        self._most_edits = [0]
        self._term_at: dict[int, str] = {}
        self._swaps: dict[tuple[int, str], set[int]] = defaultdict(set)
        self._awaited: dict[int, str] = {}
        self._states: dict[frozenset | None, _State] = {}
        for term in terms:
            self._insert(term)

    def _insert(self, term: str) -> None:
        path = [0]
        for character in term:
            if character not in self._children[path[-1]]:
                self._children[path[-1]][character] = len(self._children)
                self._children.append({})
                self._most_edits.append(0)
            path.append(self._children[path[-1]][character])
        self._term_at[path[-1]] = term
        for node in path:
            self._most_edits[node] = max(self._most_edits[node], allowed_edits(term))
        for node, grandchild, first, second in zip(path, path[2:], term, term[1:]):
            self._swaps[node, second].add(-grandchild)
            self._awaited[-grandchild] = first

    def _state(self, frontier: list[tuple[int, int]]) -> _State:
        """Get or create the state for the given (node, edits) pairs and all nodes reachable from them by deletions."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._most_edits[abs(node)] + 1):
                min_edits[node] = edits
                if node >= 0:
                    frontier.extend(
                        (child, edits + 1) for child in self._children[node].values()
                    )
        key = frozenset(min_edits.items())
        if key not in self._states:
            candidates = (
                (edits, self._term_at[node])
                for node, edits in min_edits.items()
                if node in self._term_at
            )
            matches = tuple(
                sorted(
                    (edits, term)
                    for edits, term in candidates
                    if edits <= allowed_edits(term)
                )
            )
            self._states[key] = _State(self, min_edits, matches)
        return self._states[key]

    def step(self, state: _State, character: str) -> _State:
        """Return the next state, consuming `character` as an insertion, match, substitution or half a transposition."""
        frontier = []
        for node, edits in state.edits.items():
            if node < 0:
                if character == self._awaited[node]:
                    frontier.append((-node, edits))
                continue
            frontier.append((node, edits + 1))
            frontier.extend(
                (pending_node, edits + 1)
                for pending_node in self._swaps.get((node, character), ())
            )
            frontier.extend(
                (child, edits + (label != character))
                for label, child in self._children[node].items()
            )
        return self._state(frontier)

    def matches(self, word: str) -> tuple[tuple[int, str], ...]:
        """Return (edit distance, term) for every term within its maximum edit distance of `word`, closest first."""
        if not 0 < len(self._states) < _MAX_STATES:
            self._states = {}
            self._states[None] = self._state([(0, 0)])
        state = self._states[None]
        for character in word:
            state = state[character]
            if not state.edits:
                break
        return state.matches
