"""Text and vector column expressions, and struct packing to avoid column name collisions."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def null_to_empty(text: Column) -> Column:
    """Cast to string and replace null with the empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null input returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words returned by :func:`split_words`."""
    return F.array_size(split_words(text)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse ASCII whitespace to single spaces and trim. Null becomes the empty string."""
    return F.trim(F.regexp_replace(null_to_empty(text), _IRREGULAR_WHITESPACE, " "))


def is_finite_vector(vector: Column) -> Column:
    """Check whether an array is non-empty and contains only finite numbers. Never returns null."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce((F.array_size(vector) > 0) & all_finite, F.lit(False))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, exact over the full range of a long."""
    return F.call_function("div", dividend, F.lit(divisor))


def add_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    struct_col = f"fields_{uuid.uuid4().hex}"
    return _flatten_struct(rows.withColumn(struct_col, fields), struct_col)


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``temp_columns`` at the top level."""
    return rows.select(
        F.struct("*").alias("row"),
        *(expr.alias(name) for name, expr in temp_columns.items()),
    )


def unpack_columns(
    packed_df: DataFrame, output_columns: dict[str, Column]
) -> DataFrame:
    """Reverse :func:`pack_columns`, adding ``output_columns`` and dropping temporary columns."""
    struct_col = f"fields_{uuid.uuid4().hex}"
    fields = F.struct(*(expr.alias(name) for name, expr in output_columns.items()))
    return _flatten_struct(
        packed_df.select("row.*", fields.alias(struct_col)), struct_col
    )


def _flatten_struct(rows: DataFrame, struct_col: str) -> DataFrame:
    names = rows.schema[struct_col].dataType.names
    return rows.withColumns({name: F.col(struct_col)[name] for name in names}).drop(
        struct_col
    )
