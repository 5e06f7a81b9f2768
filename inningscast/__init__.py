"""Forecast the final total of a twenty-over cricket innings from ball-by-ball data, on Spark."""

from inningscast.rules import Rules

__all__ = ["Rules"]
__version__ = "0.2.0"
