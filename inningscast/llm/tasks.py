"""Helpers for passing text columns and fitted objects to Python workers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from inningscast.llm.kernels.words import to_utf8_bytes, pieces

T = TypeVar("T")


def map_texts(
    text: Column, func: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to UTF-8 encoded texts in an Arrow UDF, in chunks of about 1 MB.

    Nulls are passed as empty texts. Only the text is sent to Python; other columns stay in the JVM.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in pieces(batch):
                yield func(to_utf8_bytes(batch[chunk]))

    return F.arrow_udf(process_batches, result_type)(text.cast("string"))


def broadcast_with_code(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a bounded-size object with its code. Each worker deserializes it only once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Serializes a value with cloudpickle, so its classes need not be installed on the workers."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
