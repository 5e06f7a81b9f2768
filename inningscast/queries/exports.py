"""Jobs that process the CSV exports stored line by line in the ``delivery_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast.frames import repartition_to_cores
from inningscast.models.forest import FOREST_DEPTH
from inningscast.operators.csv_records import infer_types
from inningscast.plans.ingestion import Archive, ingest_csv
from inningscast.plans.workflow import run_from_csv
from inningscast.queries.inputs import Inputs
from inningscast.rules import OK
from inningscast.schemas import DELIVERY_COLUMNS
from inningscast.sources.csv_files import LINE_ENDING, restore_files
from inningscast.streaming.exports import ExportLoader
from inningscast.workspace import new_temp_path


def csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the exports, mapping columns by header, and return every data line with its status."""
    export_dir = _restore_export_files(Inputs(spark, data_dir))
    result = ingest_csv(
        spark, export_dir, output or new_temp_path(spark, "ingest"), LINE_ENDING
    )
    lines = result.accepted.withColumn("status", F.lit(OK)).unionByName(
        result.quarantined, allowMissingColumns=True
    )
    return lines.select("file_id", "line_no", "status", *DELIVERY_COLUMNS)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export to detect schema drift before ingestion."""
    return infer_types(
        repartition_to_cores(Inputs(spark, data_dir).read("delivery_lines"))
    )


def merge_csv_into_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the exported innings into the archive and report the outcome for each."""
    inputs = Inputs(spark, data_dir)
    archive = Archive(output or new_temp_path(spark, "archive"), inputs.deliveries)
    return archive.merge_lines(repartition_to_cores(inputs.read("delivery_lines")))


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the export files into a cleaned table partitioned by season.

    Rerunning with the same ``output`` loads only the exports archived since the previous run.
    """
    inputs = Inputs(spark, data_dir)
    output = output or new_temp_path(spark, "export-loader")
    restore_files(inputs.read("delivery_lines"), f"{output}/exports")
    loader = ExportLoader(spark, output)
    loader.start(f"{output}/exports", inputs.rules, LINE_ENDING).awaitTermination()
    return loader.deliveries().accepted


def full_run_from_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    forest_depth: int | None = FOREST_DEPTH,
) -> DataFrame:
    """Run the end-to-end workflow on the exports and return each request's forecast range."""
    inputs = Inputs(spark, data_dir)
    forecasts = run_from_csv(
        _restore_export_files(inputs),
        inputs.read("forecast_requests"),
        inputs.rules,
        output or new_temp_path(spark, "full-run"),
        LINE_ENDING,
        forest_depth,
    )
    return forecasts.select("request_id", "score", "low", "high")


def _restore_export_files(inputs: Inputs) -> str:
    """Write the archived exports unchanged to compressed files and return their directory."""
    export_dir = new_temp_path(inputs.spark, "exports")
    restore_files(inputs.read("delivery_lines"), export_dir, compression="lz4")
    return export_dir
