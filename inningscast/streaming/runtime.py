"""Base class and shared utilities for streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from inningscast.session import default_settings, override_settings
from inningscast.sources.commits import CommitStore

# State is never evicted, so use RocksDB to keep it off the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# AQE does not resize stateful stages, and the partition count is fixed when a job first starts.
PARTITIONS_SETTING = "spark.inningscast.statePartitions"
DEFAULT_STATE_PARTITIONS = 64
_SHUFFLE_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its outputs and checkpoint in ``folder``.

    With a trigger ``interval``, such as ``"5 seconds"``, it runs until stopped. Without one, it
    processes all available input and terminates.
    """

    spark: SparkSession
    folder: str
    interval: str | None = field(default=None, kw_only=True)

    def _commits(self, name: str) -> CommitStore:
        return CommitStore(self.spark, f"{self.folder}/{name}")

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger)
        configured_counts = (
            self.spark.conf.get(key, None)
            for key in (PARTITIONS_SETTING, _SHUFFLE_SETTING)
        )
        shuffle_settings = {
            _SHUFFLE_SETTING: next(
                filter(None, configured_counts), DEFAULT_STATE_PARTITIONS
            )
        }
        # The query copies the session config at startup, so the overrides can be temporary.
        with (
            default_settings(self.spark, STATE_SETTINGS),
            override_settings(self.spark, shuffle_settings),
        ):
            return writer.start()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how late duplicates arrive.

    Streaming deduplication has no map-side combine, so every duplicate of a row would be shuffled
    to the same task. To limit skew, each task first drops local duplicates with a stateless filter.
    """

    @F.arrow_udf("boolean")
    def is_new_key(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_keys = None
        for keys in batches:
            is_first = pc.equal(pc.index_in(keys, keys), pa.array(np.arange(len(keys))))
            yield (
                pc.and_not(is_first, pc.is_in(keys, previous_keys))
                if previous_keys
                else is_first
            )
            previous_keys = keys

    return stream.filter(is_new_key.asNondeterministic()(key)).dropDuplicates([key])
