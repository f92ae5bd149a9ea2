"""Word-level suffix automaton over a set of passages.

Follows Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985). For n
words, the automaton has at most 2n states and 3n edges.
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

# Per word: two states of three ints, three edges of two ints, and one vocabulary entry.
MAX_BYTES_PER_WORD = 4 * (3 * 2 + 2 * 3) + 8
END_OF_PASSAGE = -1


class SuffixAutomaton(NamedTuple):
    """Suffix automaton stored as flat arrays for compact serialization.

    Each state's edges are contiguous and sorted by symbol.
    """

    vocabulary: dict[bytes, int]
    link: array
    length: array
    first_edge: array
    symbols: array
    targets: array

    def matching_statistics(self, words: Sequence[bytes]) -> np.ndarray:
        """Return, for each word, the length of the longest match with a passage that ends there."""
        vocabulary, link, length, first_edge, symbols, targets = self
        state = match_length = 0
        statistics = []
        for symbol in map(vocabulary.get, words):
            if symbol is None:
                state = match_length = 0
            else:
                # Follow suffix links until the match can be extended. This terminates because the
                # root has an edge for every word in the vocabulary.
                while True:
                    end = first_edge[state + 1]
                    edge = bisect_left(symbols, symbol, first_edge[state], end)
                    if edge < end and symbols[edge] == symbol:
                        break
                    state = link[state]
                    match_length = length[state]
                state = targets[edge]
                match_length += 1
            statistics.append(match_length)
        return np.array(statistics, np.int32)


def build_automaton(passages: Iterable[bytes]) -> SuffixAutomaton:
    """Build an automaton that matches any contiguous word sequence within one of ``passages``."""
    vocabulary: dict[bytes, int] = {}
    word_ids = []
    for passage in passages:
        word_ids += [
            vocabulary.setdefault(word, len(vocabulary)) for word in passage.split()
        ]
        word_ids.append(END_OF_PASSAGE)
    edges, link, length = _build_states(word_ids)

    degrees = np.fromiter(map(len, edges), np.int64, len(edges))
    symbols = np.fromiter(chain.from_iterable(edges), np.int64)
    targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int64)
    order = np.argsort((np.repeat(np.arange(len(edges)), degrees) << 32) + symbols)
    columns = (
        link,
        length,
        np.append(0, degrees.cumsum()),
        symbols[order],
        targets[order],
    )
    packed = [array("i", np.asarray(column, np.intc).tobytes()) for column in columns]
    return SuffixAutomaton(vocabulary, *packed)


def _build_states(
    word_ids: Sequence[int],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Build each state's edges, suffix link and maximum length, adding one symbol at a time."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in word_ids:
        state, last = last, len(edges)
        edges.append({})
        link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = link[state]
        if state < 0:
            continue
        target = edges[state][symbol]
        if length[target] == length[state] + 1:
            link[last] = target
            continue
        clone = len(edges)
        edges.append(edges[target].copy())
        link.append(link[target])
        length.append(length[state] + 1)
        link[target] = link[last] = clone
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = link[state]
    return edges, link, length
