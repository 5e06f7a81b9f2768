"""Shared storage for checkpoints and intermediate data that must survive executor loss."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_DIR_ENV_VAR = "INNINGSCAST_LOCAL_DIR"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a local session, whose tasks all see one disk, may leave that unset. It then uses the
    folder in ``$INNINGSCAST_LOCAL_DIR``, or else one inside its warehouse.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return (
        os.environ.get(LOCAL_DIR_ENV_VAR)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/work"
    )


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory without creating it."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the checkpoint directory to the shared directory if it is not already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage and return the checkpointed DataFrame."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in executor memory, spilling to disk, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
