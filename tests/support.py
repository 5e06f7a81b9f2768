"""Test helpers for building small tables, comparing results and inspecting Spark execution."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inningscast.schemas import TABLE_SCHEMAS


def make_arrow_table(name, records):
    """Build an Arrow table from dicts with the schema of table ``name``; omitted fields are null."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def make_df(spark, name, records):
    """Like :func:`make_arrow_table`, but return a Spark DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, records), TABLE_SCHEMAS[name])


def write_tables(data_dir, **tables):
    """Write each list of dicts as a Parquet table in ``data_dir`` and return the directory path."""
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_records(data_dir, name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual_df, expected, tolerance=1e-7):
    """Assert that a DataFrame's rows match the ``expected`` tuples, ignoring row order."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key)
        for rows in (actual_df.collect(), expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, but expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} differs from {expected_row}"


def assert_matches_sql(actual_df, data_dir, sql):
    """Assert that a DataFrame's columns and rows match DuckDB's result for ``sql``."""
    columns, rows = run_sql(data_dir, sql)
    assert actual_df.columns == columns, f"{actual_df.columns} differ from {columns}"
    assert_same_rows(actual_df, rows)


def executed_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def plans_since(spark, start_id=None):
    """Return the next SQL execution ID and the physical plans executed from ``start_id`` onward."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    latest = store.executionsList(max(store.executionsCount() - 1, 0), 1)
    next_id = 0 if latest.isEmpty() else latest.head().executionId() + 1
    executions = (
        store.execution(execution_id)
        for execution_id in range(next_id if start_id is None else start_id, next_id)
    )
    return next_id, [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for every stage run inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages += map(jvm_sc.statusStore().lastStageAttempt, tracked_stage_ids)


def _row_sort_key(row):
    """Sort by non-float values first so that rounding errors cannot misalign the compared rows."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
