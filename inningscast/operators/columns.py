"""Column selection helpers that raise a clear error for missing columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from inningscast.functions.names import named


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Fail fast if any column in ``names`` is missing from ``rows``."""
    available = rows.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise MissingColumnsError(
            f"Missing columns {missing}; the table has {available}"
        )


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop ``names``. Unlike ``DataFrame.drop``, this raises if a column does not exist."""
    require_columns(rows, names)
    return rows.drop(*names)


def select_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select ``names`` in the given order. Names may contain dots, spaces and hyphens."""
    require_columns(rows, names)
    return rows.select(*map(named, names))


def numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def add_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown without changing the data, so all columns are computed first.

    Spark pushes a filter below a projection by inlining the projected expressions at every
    reference, which repeats expensive text parsing. Filters are not pushed through a generator.
    """
    return rows.select(F.inline(F.array(F.struct(*map(named, rows.columns)))))
