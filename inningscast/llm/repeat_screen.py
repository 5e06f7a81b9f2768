"""Find candidate duplicate spans in a corpus and locate their first occurrences.

Streaming every document through every reference shard would take quadratic time. This prefilter
routes each span to the one shard that can contain its first occurrence. It only compares hashes,
so collisions cause a few false positives.

A corpus has about one n-gram (sliding window) per word. One row per n-gram would be several times
the corpus size, so n-grams are shuffled in compressed batches, at about six bytes per n-gram.
Each packed record is four integers: a key whose upper 32 bits identify its group, the document,
its variant and the n-gram's start offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from inningscast.llm.kernels.arrays import mix_hash, find_run_starts
from inningscast.llm.kernels.words import TokenizedTexts, to_utf8_bytes, pieces

SPAN_SCHEMA = (
    "doc long, variant long, start long, stop long, unit long, is_probe boolean"
)

# Documents are sharded in units of this many n-grams, so long documents do not cause skew.
WINDOWS_PER_UNIT = 4096
_PACKED_BATCH_SCHEMA = "target int, records int, checksum long, parcel binary"
_HALF_BITS = np.uint64(32)
_RECORD_BYTES = 32

# Use one task per group up to this limit. Beyond it, a task processes several groups sequentially.
_MAX_TASKS = 2**16


@dataclass(frozen=True)
class RepeatPrefilter:
    """Compares the hashes of all ``width``-word n-grams in ``groups`` tasks of bounded size.

    Within a group, an n-gram is identified by ``tag_bits`` additional hash bits. Each task packs
    batches for at most ``fan_out`` targets; with more groups, extra shuffle stages split the
    batches further.
    """

    width: int
    groups: int
    batch_windows: int = 2**19
    tag_bits: int = 32
    fan_out: int = 2**14

    def stretches(self, texts: DataFrame) -> DataFrame:
        """Return the word spans in ``texts(doc, variant, text)`` with non-unique n-gram hashes.

        Every n-gram in a probe span has the same hash as an earlier n-gram in a reference span
        with the same ``unit``.
        """
        # A task's output depends on its batching, so sort to keep retries deterministic.
        sorted_texts = texts.sortWithinPartitions("doc", "variant")
        ngrams = sorted_texts.mapInArrow(self._hash_windows, _PACKED_BATCH_SCHEMA)
        matches = self._deliver(ngrams).applyInArrow(
            lambda packed_batches: self._mark_group(packed_batches),
            _PACKED_BATCH_SCHEMA,
        )
        return self._deliver(matches).applyInArrow(
            lambda packed_batches: self._join_marks(packed_batches), SPAN_SCHEMA
        )

    def _hash_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Hash and pack all n-grams, matching in-batch duplicates map-side to avoid hot keys."""
        for ngrams in self._window_batches(batches):
            matches, duplicate_mask = self._mark(ngrams)
            distinct_ngrams = ngrams[:, ~duplicate_mask]
            hashes = distinct_ngrams[0].view(np.uint64)
            distinct_ngrams[0] = self._group(hashes) << _HALF_BITS | hashes & np.uint64(
                2**self.tag_bits - 1
            )
            yield from _pack_records(
                np.hstack([distinct_ngrams, matches]), self._stride
            ).to_batches()

    def _window_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[np.ndarray]:
        buffer, count = [], 0
        for batch in batches:
            doc = batch["doc"].to_numpy()
            variant = batch["variant"].to_numpy()
            for chunk in pieces(batch["text"]):
                words = TokenizedTexts(to_utf8_bytes(batch["text"][chunk]))
                row_ids, starts, hashes = words.windows(words.hashes(), self.width)
                row_ids += chunk.start
                buffer.append(
                    np.stack(
                        [hashes.view(np.int64), doc[row_ids], variant[row_ids], starts]
                    )
                )
                count += len(starts)
                if count >= self.batch_windows:
                    ngrams, buffer, count = np.hstack(buffer), [], 0
                    yield ngrams
        if count:
            yield np.hstack(buffer)

    def _mark_group(self, packed_batches: pa.Table) -> pa.Table:
        """Convert a group's n-grams to match records. Targets >= ``groups`` already hold them."""
        records = _unpack_records(packed_batches)
        is_ngram_group = packed_batches["target"][0].as_py() < self.groups
        return _pack_records(
            self._mark(records)[0] if is_ngram_group else records, self._stride
        )

    def _mark(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a match record per n-gram with a non-unique key, and a mask of later occurrences.

        A match record's key encodes the group of its own unit, the unit of the first n-gram with
        the same hash, and whether it is a later occurrence.
        """
        order = np.argsort(ngrams[0])
        run_lengths = np.diff(find_run_starts(ngrams[0, order]), append=len(order))
        match_indices = order[(run_lengths > 1).repeat(run_lengths)]
        match_indices = match_indices[np.lexsort(ngrams[::-1, match_indices])]
        matches = ngrams[:, match_indices]
        run_starts = find_run_starts(matches[0])
        is_duplicate = np.ones(len(match_indices), bool)
        is_duplicate[run_starts] = False

        doc, variant, start = matches[1:].astype(np.uint64)
        units = mix_hash(
            mix_hash(
                mix_hash(mix_hash(doc) + variant) + start // np.uint64(WINDOWS_PER_UNIT)
            )
        )
        reference_units = units[run_starts].repeat(
            np.diff(run_starts, append=len(match_indices))
        ) & np.uint64(2**32 - 2)
        matches[0] = (
            (self._group(units) + np.uint64(self.groups)) << _HALF_BITS
            | reference_units
            | is_duplicate
        )
        duplicate_mask = np.zeros(len(order), bool)
        duplicate_mask[match_indices] = is_duplicate
        return matches[:, np.argsort(match_indices)], duplicate_mask

    def _join_marks(self, packed_batches: pa.Table) -> pa.Table:
        """Merge the match records of consecutive n-grams into spans."""
        matches = _unpack_records(packed_batches)
        key, doc, variant, start = matches[:, np.lexsort(matches[::-1])]
        run_starts = find_run_starts(key, doc, variant, start - np.arange(len(start)))
        columns = {
            "doc": doc[run_starts],
            "variant": variant[run_starts],
            "start": start[run_starts],
            "stop": start[run_starts]
            + np.diff(run_starts, append=len(start))
            + self.width
            - 1,
            "unit": key[run_starts] % 2**32 // 2,
            "is_probe": key[run_starts] % 2 == 1,
        }
        return pa.table(columns)

    def _group(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> _HALF_BITS) * np.uint64(self.groups) >> _HALF_BITS

    @property
    def _stride(self) -> int:
        """Number of groups per packed batch before any repacking."""
        stride = 1
        while stride * self.fan_out < self.groups:
            stride *= self.fan_out
        return stride

    def _deliver(self, packed_batches: DataFrame) -> GroupedData:
        """Shuffle packed batches to co-locate each group's records.

        Intermediate stages are salted by batch checksum, which is independent of record order.
        """
        stride = self._stride
        while stride > 1:
            salted_groups = packed_batches.groupBy(
                "target", F.pmod(F.xxhash64("checksum"), F.lit(stride))
            )
            stride //= self.fan_out
            packed_batches = salted_groups.applyInArrow(
                _make_repacker(stride), _PACKED_BATCH_SCHEMA
            )
        num_partitions = min(self.groups, _MAX_TASKS)
        return packed_batches.repartitionById(num_partitions, F.col("target")).groupBy(
            "target"
        )


def _make_repacker(stride: int) -> Callable[[pa.Table], pa.Table]:
    return lambda packed_batches: _pack_records(_unpack_records(packed_batches), stride)


def _pack_records(records: np.ndarray, stride: int) -> pa.Table:
    """Pack records into one batch per ``stride`` groups, byte-transposed for better compression."""
    targets = (records[0] >> 32) // stride
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    run_starts = find_run_starts(targets[order])
    codec = pa.Codec("zstd", 1)
    sizes = np.diff(run_starts, append=len(order))
    rows = np.ascontiguousarray(records.T).take(order, axis=0).view(np.uint8)
    payloads = [
        codec.compress(rows[start : start + size].T.tobytes(), asbytes=True)
        for start, size in zip(run_starts.tolist(), sizes.tolist())
    ]
    columns = {
        "target": targets[order[run_starts]].astype(np.int32),
        "records": sizes.astype(np.int32),
        "checksum": np.add.reduceat(records.sum(axis=0)[order], run_starts),
        "parcel": pa.array(payloads, pa.binary()),
    }
    return pa.table(columns)


def _unpack_records(packed_batches: pa.Table) -> np.ndarray:
    """Decompress packed batches into a matrix with one column per record."""
    sizes = packed_batches["records"].to_pylist()
    codec = pa.Codec("zstd")
    rows = np.empty((sum(sizes), _RECORD_BYTES), np.uint8)
    offset = 0
    for size, payload in zip(sizes, packed_batches["parcel"].to_pylist()):
        byte_planes = np.frombuffer(
            codec.decompress(payload, size * _RECORD_BYTES), np.uint8
        )
        rows[offset : offset + size] = byte_planes.reshape(_RECORD_BYTES, size).T
        offset += size
    return np.ascontiguousarray(rows.view(np.int64).T)
