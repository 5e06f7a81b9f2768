"""Parse numbered CSV lines into typed deliveries, recording a reason for each rejected line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast.functions.csv_text import (
    DECIMAL_PATTERN,
    parse_header_layout,
    is_missing,
    split_fields,
    cast_field,
    unescape,
)
from inningscast.functions.logic import all_of
from inningscast.operators.cleaning import in_scope, parse_dates
from inningscast.operators.columns import add_pushdown_barrier
from inningscast.operators.joins import join_lookup, materialize_with_size
from inningscast.rules import OK, Rules
from inningscast.schemas import CSV_HEADER, DELIVERY_COLUMNS, DELIVERY_TYPES

QUARANTINE_COLUMNS = ("file", "file_id", "line_no", "line_text", "status")

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")


def with_header_layouts(lines_df: DataFrame) -> DataFrame:
    """Join each ``(file_id, line_no, line_text)`` row to the ``layout`` of its file's header."""
    layout = parse_header_layout(F.col("header"), CSV_HEADER).alias("layout")
    return join_lookup(
        lines_df,
        materialize_with_size(_get_headers(lines_df).select("file_id", layout)),
        ["file_id"],
    )


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse the non-empty data lines, which must have a ``layout``, into the delivery columns.

    ``status`` is ``bad_header``, ``bad_shape``, ``bad_number`` or ``ok``, whichever applies first.
    The delivery columns are null unless the status is ``ok``.
    """
    passthrough_cols = [name for name in lines_df.columns if name != "layout"]
    split_df = lines_df.filter(
        (F.col("line_no") != 1) & (F.col("line_text") != "")
    ).withColumn("fields", split_fields(F.col("line_text")))
    extracted_df = split_df.selectExpr(
        *passthrough_cols,
        "layout IS NOT NULL AS has_layout",
        "array_size(fields) <=> layout.width AS has_shape",
        *(
            f"get(fields, layout.positions[{index}]) AS {name}_field"
            for index, name in enumerate(DELIVERY_COLUMNS)
        ),
    )
    fields = {name: F.col(f"{name}_field") for name in DELIVERY_COLUMNS}
    # Without a barrier, splitting and casting generate one method too large for the JVM to compile.
    typed_df = add_pushdown_barrier(extracted_df).withColumns(
        {
            name: cast_field(fields[name], sql_type)
            for name, sql_type in DELIVERY_TYPES.items()
        }
    )
    has_valid_numbers = all_of(
        F.col(name).isNotNull() | is_missing(fields[name])
        for name, sql_type in DELIVERY_TYPES.items()
        if sql_type != "string"
    )
    status = (
        F.when(~F.col("has_layout"), "bad_header")
        .when(~F.col("has_shape"), "bad_shape")
        .when(~has_valid_numbers, "bad_number")
        .otherwise(OK)
    )
    records_df = typed_df.withColumn("status", status).selectExpr(
        *passthrough_cols,
        "status",
        *(f"if(status = '{OK}', {name}, NULL) AS {name}" for name in DELIVERY_COLUMNS),
    )
    return add_pushdown_barrier(records_df)


def validate_dates(records_df: DataFrame, rules: Rules) -> DataFrame:
    """Parse dates and flag in-scope records with a missing or invalid date as ``bad_date``."""
    has_bad_date = in_scope(rules) & F.col("match_date").isNull()
    return parse_dates(records_df).withColumn(
        "status", F.when(has_bad_date, "bad_date").otherwise(F.col("status"))
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column per file, and count its present and missing values.

    Repeated headers and lines with malformed quoting or the wrong field count are skipped.
    """
    column_names = split_fields(F.col("header"))
    headers = materialize_with_size(
        _get_headers(lines_df).withColumn("width", F.array_size(column_names)).dropna()
    )
    data_df = join_lookup(lines_df, headers, ["file_id"], "inner").filter(
        "line_text != header"
    )
    fields_df = data_df.withColumn("fields", split_fields(F.col("line_text"))).select(
        "file_id",
        F.posexplode(F.expr("if(size(fields) = width, fields, NULL)")).alias(
            "ordinal", "field"
        ),
    )
    field = F.col("field")
    type_rank = (
        F.when(is_missing(field), None)
        .when(~field.rlike(DECIMAL_PATTERN), INFERRED_TYPES.index("string"))
        .when(field.contains("."), INFERRED_TYPES.index("double"))
        .when(field.try_cast("bigint").isNull(), INFERRED_TYPES.index("double"))
        .otherwise(INFERRED_TYPES.index("bigint"))
    )
    stats_df = (
        fields_df.withColumn("breadth", type_rank)
        .groupBy("file_id", "ordinal")
        .agg(
            F.get(F.lit(list(INFERRED_TYPES)), F.max("breadth")).alias("inferred_type"),
            F.count("breadth").alias("value_count"),
            F.count_if(F.col("breadth").isNull()).alias("missing_count"),
        )
    )
    columns_df = headers.rows.select(
        "file_id", F.posexplode(column_names).alias("ordinal", "column_name")
    )
    return (
        columns_df.withColumn("column_name", unescape(F.col("column_name")))
        .join(stats_df, ["file_id", "ordinal"], "left")
        .fillna(0, ["value_count", "missing_count"])
    )


def _get_headers(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.col("line_no") == 1).select(
        "file_id", F.col("line_text").alias("header")
    )
