"""Convert a prediction to an integer score with lower and upper bounds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from inningscast.functions.numbers import truncate
from inningscast.rules import Rules


def score_band(prediction: Column, rules: Rules) -> dict[str, Column]:
    """Return the ``score``, ``low`` and ``high`` columns for a prediction.

    The bounds are fixed offsets from the truncated prediction. They are not a confidence
    interval, and are not clamped to the runs already scored. All three columns are null if any of
    them would overflow a bigint.
    """
    truncated = truncate(prediction)
    fits_bigint = truncated.between(
        -(2**63) + rules.band_below, 2**63 - 1 - rules.band_above
    )
    score = F.when(fits_bigint, truncated)
    return {
        "score": score,
        "low": score - rules.band_below,
        "high": score + rules.band_above,
    }


def format_band(low: Column, high: Column) -> Column:
    """Format the band for display, e.g. ``159 to 174``; null if either bound is null."""
    return F.concat(low.cast("string"), F.lit(" to "), high.cast("string"))
