"""Arithmetic on ``over.ball`` notation, in which 9.2 is nine overs and two balls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from inningscast.rules import BALLS_PER_INNINGS, BALLS_PER_OVER, OVERS_PER_INNINGS


def over_number(overs: Column) -> Column:
    """Return the zero-based index of the current over."""
    return F.floor(overs)


def within_innings(overs: Column) -> Column:
    """Check whether the current over falls within a twenty-over innings."""
    return (overs >= 0) & (overs < OVERS_PER_INNINGS)


def balls_bowled(overs: Column) -> Column:
    """Convert non-negative ``overs`` to a count of legal balls; 4.6 and 5.0 both give 30."""
    tenths = F.floor(overs * 10 + 0.5)
    return BALLS_PER_OVER * F.floor(tenths / 10) + tenths % 10


def run_rate(runs: Column, balls: Column) -> Column:
    """Compute runs per over; null before the first ball."""
    return F.try_divide(runs.cast("double") * BALLS_PER_OVER, balls)


def progress(balls: Column) -> Column:
    """Return the fraction of a full innings that has been bowled."""
    return balls / BALLS_PER_INNINGS


def balls_left(balls: Column) -> Column:
    """Return the number of balls remaining; negative if ``balls`` exceeds a full innings."""
    return BALLS_PER_INNINGS - balls
