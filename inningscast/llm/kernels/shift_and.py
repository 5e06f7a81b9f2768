"""Match multiple glob patterns at once with a bit-parallel automaton.

Implements Shift-And (Baeza-Yates and Gonnet, "A new approach to text searching", 1992), with the
states of all patterns packed into one bit vector of 64-bit words.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

_TOKEN = re.compile(rb"\*+|\?|\\?(.)", re.DOTALL)
_STATE_WORDS = 2**18

_BYTES = np.arange(256)
_NO_BYTE = np.zeros(256, bool)
_NOT_SLASH = _BYTES != ord("/")
_UTF8_CONTINUATION = _BYTES >> 6 == 0b10


class GlobAutomaton:
    """Finds the first glob pattern that fully matches a text.

    ``**`` matches any characters, ``*`` any characters except ``/``, and ``?`` a single character
    except ``/``. A backslash escapes the next character. Each pattern has one start state bit and
    one bit for each byte it must consume; a wildcard adds a self-loop to the preceding state.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        transitions = [_NO_BYTE]
        self_loops = [_NO_BYTE]
        start_bits = []
        accept_bits = []
        for pattern in patterns:
            start_bits.append(len(transitions))
            transitions.append(_NO_BYTE)
            self_loops.append(_NO_BYTE)
            for token in _TOKEN.finditer(pattern.encode()):
                if token[1]:
                    transitions.append(_BYTES == token[1][0])
                    self_loops.append(_NO_BYTE)
                elif token[0] == b"?":
                    transitions.append(_NOT_SLASH & ~_UTF8_CONTINUATION)
                    self_loops.append(_UTF8_CONTINUATION)
                else:
                    self_loops[-1] = _NOT_SLASH if token[0] == b"*" else ~_NO_BYTE
            accept_bits.append(len(transitions) - 1)
        bits = np.arange(len(transitions))
        self.enter = _pack_bitmasks(np.transpose(transitions))
        self.stay = _pack_bitmasks(np.transpose(self_loops))
        self.start, self.accept = _pack_bitmasks(
            np.stack([np.isin(bits, start_bits), np.isin(bits, accept_bits)])
        )
        self.undecided = ~(self.accept & np.bitwise_and.reduce(self.stay))
        self.lasts = np.array(accept_bits)

    def first_matches(self, texts: list[bytes]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        chunk_size = max(_STATE_WORDS // len(self.start), 1)
        chunks = (
            texts[start : start + chunk_size]
            for start in range(0, len(texts), chunk_size)
        )
        return np.concatenate(
            [self._first_accepted(self._run(chunk)) for chunk in chunks]
        )

    def _run(self, texts: list[bytes]) -> np.ndarray:
        """Scan all texts in lockstep and return their final states.

        Scanning stops early for a text once its state can no longer change.
        """
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.cumsum([0, *map(len, texts)])
        rows, cursors, ends = np.arange(len(texts)), offsets[:-1], offsets[1:]
        state = np.tile(self.start, (len(texts), 1))
        final_states = np.empty_like(state)
        while len(rows):
            active = (cursors < ends) & (state & self.undecided).any(axis=1)
            if not active.all():
                final_states[rows[~active]] = state[~active]
                rows, cursors, ends, state = (
                    a[active] for a in (rows, cursors, ends, state)
                )
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state = (shifted & self.enter[data[cursors]]) | (
                state & self.stay[data[cursors]]
            )
            cursors = cursors + 1
        return final_states

    def _first_accepted(self, state: np.ndarray) -> np.ndarray:
        accepted = state & self.accept
        word_idx = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(state)), word_idx]
        lowest_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - np.uint64(1)))
        return np.where(bits != 0, np.searchsorted(self.lasts, lowest_bit), -1).astype(
            np.int32
        )


def _pack_bitmasks(flags: np.ndarray) -> np.ndarray:
    """Pack each row of booleans into 64-bit words, least significant bit first."""
    padded = np.pad(flags, ((0, 0), (0, -flags.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )
