"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs broken quoting and accepts ``+7`` or ``1e3`` as numbers. Such lines
indicate a corrupt export, so these expressions return null and the line can be quarantined.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values treated as null, whether quoted or not.
NULL_MARKERS = ("", "NA")

INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD = r'[^",]*+'
_FIELD = rf'(?>"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_CONTENT_AFTER_COMMA = rf',"?((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?'


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes; null if it is empty or misquoted.

    Embedded quotes remain doubled; use :func:`unescape` to unescape them.
    """
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CONTENT_AFTER_COMMA)
    )
    return (
        F.when(line == "", None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(line.rlike(_LINE), fields)
    )


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def is_missing(field: Column) -> Column:
    """Check whether a field is a null marker."""
    return field.isin(*NULL_MARKERS)


def cast_field(field: Column, sql_type: str) -> Column:
    """Cast a field to string, double, int or bigint; null if missing or invalid for that type."""
    if sql_type == "string":
        return F.when(~is_missing(field), unescape(field))
    pattern = DECIMAL_PATTERN if sql_type == "double" else INTEGER_PATTERN
    return F.when(field.rlike(pattern), field.try_cast(sql_type))


def parse_header_layout(header: Column, column_names: Sequence[str]) -> Column:
    """Locate ``column_names`` in a header line; null unless each appears exactly once.

    Returns a struct of ``width`` (the header's field count) and zero-based ``positions``.
    """
    fields = split_fields(header)
    required = F.lit(list(column_names))
    matched = F.filter(fields, lambda field: F.array_contains(required, field))
    positions = F.transform(
        required, lambda name: (F.array_position(fields, name) - 1).cast("int")
    )
    layout = F.struct(F.size(fields).alias("width"), positions.alias("positions"))
    return F.when(F.sort_array(matched) == F.sort_array(required), layout)
