"""Column expressions for match dates and seasons."""

from datetime import MAXYEAR

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day with no surrounding text. Zero padding is optional; year 0 is rejected.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a ``yyyy-M-d`` date; null if invalid. Date values pass through.

    A plain cast would also accept ``2017-05``, surrounding whitespace and a time component.
    """
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def extract_season(text: Column) -> Column:
    """Extract the season (calendar year) from a match date; null if the date is invalid."""
    return F.year(parse_date(text))


def is_up_to_season(match_date: Column, season: int) -> Column:
    """Check whether a valid match date (date or string) falls in or before ``season``.

    Date strings start with a four-digit year, so they sort by year. Unlike a filter on
    ``year(match_date)``, this predicate can be pushed down to Parquet to skip later seasons.
    """
    return (
        match_date < f"{season + 1:04d}" if season < MAXYEAR else match_date.isNotNull()
    )
