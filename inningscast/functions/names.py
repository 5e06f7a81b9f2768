"""Quoting for column names that contain spaces, dots or hyphens, such as indicator columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Backtick-quote ``name`` so that Spark SQL parses it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.col(quote_identifier(name))
