"""Byte-pair encoding (BPE) with a SentencePiece vocabulary, using backtracking instead of merging.

A sequence of pieces is the BPE encoding if and only if every adjacent pair, re-encoded in
isolation, yields the same two pieces. The encoder therefore picks the longest piece compatible with
the previous one, and backtracks if there is none. Since each prefix has only one valid encoding,
failed positions are never retried, so the running time is linear in the text length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inningscast.llm.kernels.arrays import as_lists, mix_hash

# Piece types, as numbered in a SentencePiece model file, and the whitespace marker.
PIECE_TYPES = NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
SPACE_MARKER = "▁"

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), _REPLACEMENT_CHAR)
_NO_PIECE = -1
_LANE_BYTES = 256
_SMALL_SPAN_COUNT = 32
_PAIR_CACHE_SIZE = 2**22


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback, holding the text, merge score and type of each piece."""

    pieces: Sequence[str]
    scores: Sequence[float]
    kinds: Sequence[int]
    add_dummy_prefix: bool = True
    unknown_surface: str = " ⁇ "


class PieceCodec:
    """The encoder and decoder for a model. Lookup tables are built lazily on the worker."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.model)

    @cached_property
    def decoder(self) -> Decoder:
        return Decoder(self.model)


class LongestMatcher:
    """An Aho-Corasick automaton over reversed patterns that scans text from right to left."""

    def __init__(self, patterns: Mapping[bytes, int]) -> None:
        suffixes = {
            pattern[start:] for pattern in patterns for start in range(len(pattern))
        }
        states = {
            suffix: state
            for state, suffix in enumerate([b"", *sorted(suffixes, key=len)])
        }
        children: list[dict[int, int]] = [{} for _ in states]
        for suffix in suffixes:
            children[states[suffix[1:]]][suffix[0]] = states[suffix]

        self.moves = np.zeros((len(states), 256), np.int32)
        self.matches = np.array([patterns.get(suffix, _NO_PIECE) for suffix in states])
        failure_links = [0] * len(states)
        for state, failure_link in enumerate(failure_links):
            self.moves[state] = self.moves[failure_link]
            if self.matches[state] == _NO_PIECE:
                self.matches[state] = self.matches[failure_link]
            for byte, child in children[state].items():
                failure_links[child], self.moves[state, byte] = (
                    self.moves[state, byte],
                    child,
                )

    def longest(self, data: np.ndarray) -> np.ndarray:
        """Return the id of the longest pattern starting at each byte.

        The input is split into fixed-size lanes that are scanned in lockstep.
        """
        lanes = (
            np.pad(data, (0, -len(data) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        states = np.zeros((_LANE_BYTES + 1, lanes.shape[1]), np.int32)
        for step in reversed(range(_LANE_BYTES)):
            states[step] = self.moves[states[step + 1], lanes[step]]
        # Each lane must start from the next lane's final state. Rescanning converges quickly.
        while not np.array_equal(states[-1, :-1], states[0, 1:]):
            states[-1, :-1] = states[0, 1:]
            for step in reversed(range(_LANE_BYTES)):
                new_states = self.moves[states[step + 1], lanes[step]]
                if np.array_equal(new_states, states[step]):
                    break
                states[step] = new_states
        return self.matches.take(states[:-1].T.ravel()[: len(data)])


class Encoder:
    """Encodes texts as token ids. Per-piece tables end with a sentinel entry for ``_NO_PIECE``."""

    def __init__(self, model: PieceModel) -> None:
        self.prefix = " " if model.add_dummy_prefix else ""
        vocab = list(zip(model.pieces, model.kinds))
        self.texts = [
            piece.replace(SPACE_MARKER, " ") * (kind == NORMAL) for piece, kind in vocab
        ]
        self.texts.append("")
        self.scores = {
            text: score for text, score in zip(self.texts, model.scores) if text
        }
        ids = {
            text.encode(): piece_id for piece_id, text in enumerate(self.texts) if text
        }
        self.matcher = LongestMatcher(ids)

        self.lengths, self.shorter = np.ones(len(self.texts), int), np.full(
            len(self.texts), _NO_PIECE
        )
        self.can_part = np.ones((256, 256), bool)
        for piece, piece_id in ids.items():
            prefixes = (piece[:end] for end in reversed(range(len(piece))))
            self.shorter[piece_id] = next(
                (ids[p] for p in prefixes if p in ids), _NO_PIECE
            )
            self.lengths[piece_id] = len(piece)
            self.can_part[list(piece[:-1]), list(piece[1:])] = False
        self.byte_ids = np.full(256, _NO_PIECE)
        for piece_id, (piece, kind) in enumerate(vocab):
            if kind == BYTE and _parse_byte_piece(piece) != _SEPARATOR:
                self.byte_ids[ord(_parse_byte_piece(piece))] = piece_id
        self.remembered = np.full(_PAIR_CACHE_SIZE, -1)
        self.is_compatible = lru_cache(2**16)(self._merges_back)

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids for each UTF-8 text, without BOS or EOS tokens.

        Texts are split between bytes that are never adjacent within a piece, usually at the start
        of a word. The resulting spans are deduplicated so that each is encoded only once.
        """
        normalized = [
            t and (self.prefix + _decode_utf8(t).replace(SPACE_MARKER, " ")).encode()
            for t in texts
        ]
        text_offsets = np.cumsum([0, *map(len, normalized)])
        data = np.frombuffer(b"".join(normalized), np.uint8)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self.can_part.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        spans = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()

        distinct = _SEPARATOR.join(
            [b"", *spans.dictionary.to_numpy(zero_copy_only=False), b""]
        )
        encoded = self._backtrack(np.frombuffer(distinct, np.uint8)).take(spans.indices)
        offsets = encoded.offsets.take(splits.searchsorted(text_offsets))
        return pa.ListArray.from_arrays(offsets, encoded.values)

    def _backtrack(self, data: np.ndarray) -> pa.ListArray:
        """Encode separator-delimited spans, advancing all of them one step per iteration."""
        longest = self.matcher.longest(data)
        longest = np.where(longest == _NO_PIECE, self.byte_ids.take(data), longest)
        separators = np.flatnonzero(data == ord(_SEPARATOR))
        piece_by_end = np.full(len(data), _NO_PIECE)
        failed_bits = np.zeros(len(data) // 32 + 1, np.int64)
        position = separators[:-1] + 1
        piece = longest[position]
        while len(position) > _SMALL_SPAN_COUNT:
            end = position + self.lengths[piece]
            is_viable = failed_bits[end >> 5] >> (end & 31) & 1 == 0
            is_valid = is_viable & self._compatible(piece_by_end[position], piece)
            accepted = np.flatnonzero(is_valid)
            piece_by_end[end[accepted]], position[accepted] = (
                piece[accepted],
                end[accepted],
            )
            piece = np.where(is_valid, longest[end], self.shorter[piece])

            exhausted = np.flatnonzero(~is_valid & (piece == _NO_PIECE))
            while len(exhausted):
                failed_pos = position[exhausted]
                np.bitwise_or.at(failed_bits, failed_pos >> 5, 1 << (failed_pos & 31))
                prev_piece, piece_by_end[failed_pos] = (
                    piece_by_end[failed_pos],
                    _NO_PIECE,
                )
                position[exhausted] -= self.lengths[prev_piece]
                piece[exhausted] = self.shorter[prev_piece]
                exhausted = exhausted[piece[exhausted] == _NO_PIECE]
            active = np.flatnonzero(piece != _NO_PIECE)
            position, piece = position[active], piece[active]

        for span_state in zip(position.tolist(), piece.tolist()):
            self._finish(*span_state, tables=(longest, piece_by_end, failed_bits))
        ends = np.flatnonzero(piece_by_end != _NO_PIECE)
        counts = np.diff(ends.searchsorted(separators, "right"))
        return as_lists(piece_by_end[ends].astype(np.int32), counts)

    def _finish(
        self, position: int, piece: int, tables: tuple[np.ndarray, ...]
    ) -> None:
        """Finish encoding one long span with a scalar loop to avoid vectorisation overhead."""
        longest, piece_by_end, failed_bits = map(memoryview, tables)
        lengths = memoryview(self.lengths)
        shorter = memoryview(self.shorter)
        while piece != _NO_PIECE:
            end = position + lengths[piece]
            is_viable = failed_bits[end >> 5] >> (end & 31) & 1 == 0
            if is_viable and self.is_compatible(piece_by_end[position], piece):
                piece_by_end[end], position, piece = piece, end, longest[end]
                continue
            while shorter[piece] == _NO_PIECE:
                failed_bits[position >> 5] |= 1 << (position & 31)
                piece, piece_by_end[position] = piece_by_end[position], _NO_PIECE
                position -= lengths[piece]
            piece = shorter[piece]

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair of pieces can be adjacent, using a fixed-size result cache."""
        keys = (left + 1) * len(self.texts) + right
        slots = mix_hash(keys.view(np.uint64)).view(np.int64) & (_PAIR_CACHE_SIZE - 1)
        results = self.remembered[slots] - 2 * keys
        if len(misses := np.flatnonzero(results >> 1 != 0)):
            _, first_idx, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[first_idx]
            computed = map(
                self._merges_back,
                left[unique_misses].tolist(),
                right[unique_misses].tolist(),
            )
            results[misses] = np.fromiter(computed, bool)[inverse]
            self.remembered[slots[unique_misses]] = (
                2 * keys[unique_misses] + results[unique_misses]
            )
        return results == 1

    def _merges_back(self, left: int, right: int) -> bool:
        """Check whether running BPE on two concatenated pieces reproduces the same pair.

        Merges are applied highest score first, with ties broken by leftmost position.
        """
        pair = [text for text in (self.texts[left], self.texts[right]) if text]
        symbols, scores = list("".join(pair)), self.scores
        while merges := [
            (-scores[merged], index)
            for index, merged in enumerate(map(str.__add__, symbols, symbols[1:]))
            if merged in scores
        ]:
            _, index = min(merges)
            symbols[index] += symbols.pop(index + 1)
        return symbols == pair


class Decoder:
    """Decodes token ids to text."""

    def __init__(self, model: PieceModel) -> None:
        def decode_piece(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return _parse_byte_piece(piece).replace(
                    _SEPARATOR, _REPLACEMENT_CHAR.encode()
                )
            # Control tokens emit no text, but stop surrounding bytes decoding as one character.
            special_surfaces = {
                CONTROL: _SEPARATOR,
                UNKNOWN: model.unknown_surface.encode(),
            }
            return special_surfaces.get(kind, piece.replace(SPACE_MARKER, " ").encode())

        unprefixed = [
            p.removeprefix(SPACE_MARKER * model.add_dummy_prefix) for p in model.pieces
        ]
        surfaces = map(decode_piece, [*model.pieces, *unprefixed], [*model.kinds] * 2)
        self.surfaces = pa.array(surfaces, pa.binary())
        self.is_visible = np.array(model.kinds) != CONTROL

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each id list, returning null if it is null or has a null or out-of-range id."""
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(_NO_PIECE).to_numpy().copy()
        ends = np.cumsum(lengths)
        invalid = np.flatnonzero((ids < 0) | (ids >= len(self.is_visible)))
        is_null = id_lists.is_null().to_numpy(zero_copy_only=False)
        is_null[ends.searchsorted(invalid, "right")], ids[invalid] = True, 0

        visible = np.append(np.flatnonzero(self.is_visible.take(ids)), len(ids))
        first_visible = visible[visible.searchsorted(ends - lengths)]
        ids[first_visible[first_visible < ends]] += len(self.is_visible)
        joined = pc.binary_join(
            as_lists(self.surfaces.take(ids), lengths), b""
        ).to_pylist()
        texts = ["".join(map(_decode_utf8, text.split(_SEPARATOR))) for text in joined]
        return pa.array(texts, pa.string(), mask=is_null)


def _parse_byte_piece(piece: str) -> bytes:
    """Parse a byte fallback piece such as ``<0x0A>`` into its byte."""
    return bytes([int(piece[1:-1], 16)])


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8 with one replacement character for each invalid byte, as SentencePiece does."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)
