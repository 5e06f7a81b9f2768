"""Read and write directories of CSV exports.

Every file has its own header. Its ``file_id`` is the date in its name or, failing that, the only
number in it. A higher ID means a newer export, and files with the same ID form a single export.
A large export may also be partitioned as ``file_id=7/line_offset=500000/<any name>``: each part
file repeats the header, and ``line_offset`` is added to its line numbers.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inningscast.functions.csv_text import parse_header_layout
from inningscast.functions.names import named
from inningscast.operators.columns import require_columns
from inningscast.operators.joins import join_lookup, materialize_with_size
from inningscast.schemas import CSV_HEADER
from inningscast.session import default_settings
from inningscast.sources.commits import exists
from inningscast.sources.tables import file_stream

LINES_PER_PART = 500_000
LINE_ENDING = "\r\n"
_BYTE_ORDER_MARK = "\ufeff"


def scan_csv(
    spark: SparkSession, path: str, schema: str | None = None, infer_types: bool = True
) -> DataFrame:
    """Read well-formed CSV files with identical headers using Spark's built-in reader.

    Columns in ``schema`` are resolved by name, so their order in the files does not matter.
    Without a schema, types are inferred or left as strings. A malformed line fails the job.
    """
    reader = spark.read.options(
        header=True, escape='"', nullValue="NA", mode="FAILFAST", enforceSchema=False
    )
    if schema is None:
        return reader.csv(path, inferSchema=infer_types)
    raw_df = reader.csv(path)
    fields = StructType.fromDDL(schema)
    require_columns(raw_df, fields.names)
    return raw_df.select(*(named(field.name).cast(field.dataType) for field in fields))


def read_text(
    spark: SparkSession, folder: str, line_ending: str | None = None
) -> DataFrame:
    """Read the raw lines of all files under ``folder``, as input for :func:`add_line_numbers`.

    If ``line_ending`` is not set, LF, CR and CRLF are all treated as line separators.
    """
    return _with_file_metadata(
        spark.read.text(folder, lineSep=line_ending, recursiveFileLookup=True)
    )


def stream_text(
    spark: SparkSession, folder: str, line_ending: str | None = None
) -> DataFrame:
    """Stream lines like :func:`read_text`. Files must be fully written before being moved in."""
    return _with_file_metadata(
        file_stream(spark).text(folder, lineSep=line_ending, recursiveFileLookup=True)
    )


def stable_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep file splits identical across scans in this context, even if executors scale."""
    parallelism = spark.sparkContext.defaultParallelism
    return default_settings(spark, {"spark.sql.files.minPartitionNum": parallelism})


def add_line_numbers(raw_lines: DataFrame, must_be_ordered: bool = False) -> DataFrame:
    """Add ``file_id``, ``line_no`` and the header ``layout`` to each raw line.

    Spark reads large files in multiple splits and does not number their lines. A first pass counts
    the lines in each split; a second adds the counts of preceding splits to each line's index in
    its own split. Each task reads only its own splits. Call this function and evaluate its result
    inside :func:`stable_file_splits`. With ``must_be_ordered``, a file without an ID is an error.
    """
    lines = raw_lines.withColumn("_id", F.monotonically_increasing_id())
    splits = materialize_with_size(
        _describe_splits(lines).withColumn("file_id", _file_id(must_be_ordered))
    )
    joined_df = join_lookup(lines, splits, ["file", "split_start"])
    line_index = F.col("_id") - F.col("first_id")
    is_header = (F.col("split_start") == 0) & (line_index == 0)
    line_no = (
        F.when(is_header, 1)
        .when(
            (line_index >= 0) & (line_index < F.col("line_count")),
            line_index + F.col("first_line"),
        )
        .otherwise(F.raise_error("The CSV files were split differently on rereading"))
    )
    return joined_df.select(
        "file", "file_id", line_no.cast("int").alias("line_no"), "line_text", "layout"
    )


def restore_files(
    lines: DataFrame,
    folder: str,
    lines_per_part: int = LINES_PER_PART,
    compression: str | None = None,
) -> None:
    """Reconstruct the files archived in a ``(file_id, line_no, line_text)`` table.

    Large files are written in parallel as part files; parts already in ``folder`` are skipped.
    Missing lines are left blank to preserve line numbers. Lines end in ``LINE_ENDING``. The table
    is scanned twice, with one scan collecting the headers to repeat in later parts.
    """
    line_no = F.col("line_no").cast("bigint")
    line_text = F.col("line_text")
    offset = F.floor((line_no - 2) / lines_per_part) * lines_per_part
    offset_lines = lines.withColumn(
        "line_offset", F.when(line_no == 1, 0).otherwise(offset)
    )
    partition_cols = ["file_id", "line_offset"]

    headers = (
        offset_lines.filter(~line_no.between(2, lines_per_part + 1))
        .groupBy("file_id")
        .agg(
            F.max(F.when(line_no == 1, line_text)).alias("line_text"),
            F.collect_set(F.nullifzero("line_offset")).alias("offsets"),
        )
        .selectExpr(
            "file_id", "explode(offsets) AS line_offset", "1 AS place", "line_text"
        )
    )
    output_df = headers.union(
        offset_lines.selectExpr(
            *partition_cols, "int(line_no - line_offset)", "line_text"
        )
    )
    if exists(lines.sparkSession, folder):
        reader = lines.sparkSession.read.format("binaryFile")
        existing_files = reader.load(folder, recursiveFileLookup=True)
        partition_exprs = [
            _extract_path_number(f"/{name}=(-?[0-9]+)/").alias(name)
            for name in partition_cols
        ]
        existing_parts = existing_files.withColumnRenamed("path", "file").select(
            *partition_exprs
        )
        output_df = join_lookup(
            output_df,
            materialize_with_size(existing_parts),
            partition_cols,
            "left_anti",
        )

    previous_position = F.lag("place", default=0).over(
        Window.partitionBy(*partition_cols).orderBy("place")
    )
    blank_lines = F.repeat(F.lit(LINE_ENDING), F.col("place") - previous_position - 1)
    # Readers strip one byte-order mark per file, so a header that starts with one needs a second.
    extra_bom = F.when(
        (F.col("place") == 1) & line_text.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    line_ending_error = F.raise_error("A line holds a line ending")
    validated_text = F.when(
        line_text.contains(LINE_ENDING), line_ending_error
    ).otherwise(line_text)
    (
        output_df.withColumn(
            "value", F.concat_ws("", blank_lines, extra_bom, validated_text)
        )
        .sortWithinPartitions(*partition_cols, "place")
        .select(*partition_cols, "value")
        .write.mode("append")
        .partitionBy(*partition_cols)
        .text(folder, compression, lineSep=LINE_ENDING)
    )


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def _describe_splits(lines: DataFrame) -> DataFrame:
    """Return one row per split with its line count, first line number and file header layout."""
    # Aggregating strings would make Spark sort all lines. Grouping by the few header candidates
    # keeps this pass a hash aggregation.
    header_candidate = F.when(
        F.col("line_text").contains(max(CSV_HEADER, key=len)), F.col("line_text")
    )
    splits = (
        lines.groupBy("file", "split_start", header_candidate.alias("opening"))
        .agg(F.min("_id").alias("first_id"), F.count("*").alias("line_count"))
        .repartition("file")
        .groupBy("file", "split_start")
        .agg(
            F.min_by("opening", "first_id").alias("opening"),
            F.min("first_id").alias("first_id"),
            F.sum("line_count").alias("line_count"),
        )
    )
    file_window = Window.partitionBy("file").orderBy("split_start")
    preceding_line_count = F.sum("line_count").over(file_window) - F.col("line_count")
    line_offset = F.coalesce(
        _extract_path_number(r"/line_offset=(-?[0-9]+)/[^/]*$"), F.lit(0)
    )
    return splits.withColumn("header", F.first("opening").over(file_window)).select(
        "file",
        "split_start",
        "first_id",
        "line_count",
        (line_offset + preceding_line_count + 1).alias("first_line"),
        parse_header_layout(F.col("header"), CSV_HEADER).alias("layout"),
    )


def _file_id(must_be_ordered: bool) -> Column:
    """Parse the file ID from the path, using a negative hash of the path as a fallback.

    With ``must_be_ordered``, a missing ID fails the job instead.
    """
    # The path is a URI. Ignore digits in escapes such as %20 and in extensions such as .bz2.
    file_name = F.regexp_replace("file", r"^.*/|%..|\.(bz2|lz4)$", "_")
    file_date = F.regexp_extract(file_name, r"^\D*(\d{4}-\d\d?-\d\d?)\D*$", 1).try_cast(
        "date"
    )
    error_message = F.format_string(
        "%s needs one number or one date in its name", "file"
    )
    fallback_id = -1 - F.shiftrightunsigned(F.xxhash64("file"), 1)
    return F.coalesce(
        _extract_path_number(r"/file_id=(-?[0-9]+)/"),
        F.year(file_date) * 10_000 + F.month(file_date) * 100 + F.day(file_date),
        F.regexp_extract(file_name, r"^\D*(\d+)\D*$", 1).try_cast("bigint"),
        F.raise_error(error_message) if must_be_ordered else fallback_id,
    )


def _extract_path_number(pattern: str) -> Column:
    return F.regexp_extract("file", pattern, 1).try_cast("bigint")
