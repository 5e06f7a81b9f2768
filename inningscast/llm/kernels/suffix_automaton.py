"""Match passages against a word-level suffix automaton built from reference passages.

See Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable

import numpy as np
import pyarrow as pa

from inningscast.llm.kernels.arrays import concat_ranges, find_run_starts
from inningscast.llm.kernels.words import to_utf8_bytes

_POSITION_COLUMNS = ["doc", "variant", "start"]


class SuffixAutomaton:
    """Indexes every substring of a sequence with the end position of its first occurrence."""

    def __init__(self, symbols: Iterable[Hashable]) -> None:
        edges = [{}]
        link = [-1]
        length = [0]
        first_end = [-1]
        last = 0
        for position, symbol in enumerate(symbols):
            suffix, last = last, len(edges)
            edges.append({})
            link.append(0)
            length.append(position + 1)
            first_end.append(position)
            while suffix >= 0 and symbol not in edges[suffix]:
                edges[suffix][symbol] = last
                suffix = link[suffix]
            if suffix < 0:
                continue
            target = link[last] = edges[suffix][symbol]
            if length[target] > length[suffix] + 1:
                clone = len(edges)
                edges.append(edges[target].copy())
                link.append(link[target])
                length.append(length[suffix] + 1)
                first_end.append(first_end[target])
                link[target] = link[last] = clone
                while suffix >= 0 and edges[suffix][symbol] == target:
                    edges[suffix][symbol] = clone
                    suffix = link[suffix]
        self.edges = edges
        self.link = link
        self.length = length
        self.first_end = first_end

    def first_matches(self, symbols: Iterable[Hashable], width: int) -> list[int]:
        """Look up the sliding window of ``width`` symbols ending at each input symbol.

        Return the end position of each window's first occurrence in the indexed sequence, or -1.
        The matching statistics are capped at ``width`` so that the state represents the window
        itself: a longer match may first occur later than the window does.
        """
        edges = self.edges
        link = self.link
        length = self.length
        first_end = self.first_end
        state, match_length, ends = 0, 0, []
        for symbol in symbols:
            while state and symbol not in edges[state]:
                state = link[state]
                match_length = length[state]
            state = edges[state].get(symbol, 0)
            if match_length < width:
                match_length += state > 0
            elif length[link[state]] >= width:
                state = link[state]
            ends.append(first_end[state] if match_length == width else -1)
        return ends


class ReferenceShard:
    """A suffix automaton over passages in corpus order, with each word's source position."""

    def __init__(self, passages: pa.Table) -> None:
        sort_keys = [(name, "ascending") for name in _POSITION_COLUMNS]
        words, self.places = _flatten_passages(
            passages.sort_by(sort_keys), separator=None
        )
        self.automaton = SuffixAutomaton(words)

    def repeats(self, passages: pa.Table, width: int) -> pa.Table:
        """Return the maximal spans of ``passages`` whose windows all occur earlier in this shard.

        Each remaining window is returned as a separate row with its text in ``words``.
        """
        words, positions = _flatten_passages(passages, separator=b"")
        ends = np.array(self.automaton.first_matches(words, width), np.int64)
        matched = np.flatnonzero(ends >= 0)
        repeated = matched[
            _lexicographic_less(self.places[:, ends[matched]], positions[:, matched])
        ]
        run_starts = find_run_starts(repeated - np.arange(len(repeated)))
        run_lengths = np.diff(run_starts, append=len(repeated))

        sizes = passages["stop"].to_numpy() - passages["start"].to_numpy()
        window_ends = concat_ranges(
            np.cumsum(sizes + 1) - sizes - 2 + width, sizes - width + 1
        )
        unconfirmed = np.setdiff1d(window_ends, repeated, assume_unique=True)
        texts = [b" ".join(words[end - width + 1 : end + 1]) for end in unconfirmed]
        doc, variant, last_word_pos = positions[
            :, np.r_[repeated[run_starts], unconfirmed]
        ]
        columns = {
            "doc": doc,
            "variant": variant,
            "start": last_word_pos - width + 1,
            "stop": last_word_pos + np.r_[run_lengths, np.ones_like(unconfirmed)],
            "words": pa.array([None] * len(run_starts) + texts, pa.binary()),
        }
        return pa.table(columns)


def _flatten_passages(
    passages: pa.Table, separator: bytes | None
) -> tuple[list, np.ndarray]:
    """Flatten passages into a word list and a matrix of (doc, variant, offset) positions.

    ``separator`` is appended after each passage.
    """
    words: list = []
    for text in to_utf8_bytes(passages["passage"]):
        words += text.split()
        words.append(separator)
    doc, variant, start, stop = map(
        np.asarray, passages.select(_POSITION_COLUMNS + ["stop"]).columns
    )
    sizes = stop - start + 1
    return words, np.stack(
        [doc.repeat(sizes), variant.repeat(sizes), concat_ranges(start, sizes)]
    )


def _lexicographic_less(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the columns where ``left`` is lexicographically less than ``right``."""
    is_less = np.zeros(left.shape[1], bool)
    for left_row, right_row in zip(left[::-1], right[::-1]):
        is_less = (left_row < right_row) | (left_row == right_row) & is_less
    return is_less
