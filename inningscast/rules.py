"""Cricket constants and modelling configuration shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 20
BALLS_PER_INNINGS = BALLS_PER_OVER * OVERS_PER_INNINGS
RECENT_BALLS = 5 * BALLS_PER_OVER

# Delivery columns grouped by role. The order here determines the models' input order.
TEAM_COLUMNS = ("bat_team", "bowl_team")
COUNT_COLUMNS = ("runs", "wickets", "runs_last_5", "wickets_last_5")
STATE_COLUMNS = ("overs", *COUNT_COLUMNS)
CONTEXT_COLUMNS = ("venue", "batsman", "bowler")
UNUSED_COLUMNS = ("mid", "venue", "batsman", "bowler", "striker", "non_striker")
LABEL = "total"

TRAIN = "train"
TEST = "test"

# Status of a CSV line or forecast request that passes validation.
OK = "ok"

# Forecast request fields and the default values used when the caller omits them.
REQUEST_DEFAULTS = {
    "batting_team": "Ashvarn Comets",
    "bowling_team": "Elderquay Ferrymen",
    "overs": 5.1,
    "runs": 50,
    "wickets": 0,
    "runs_in_prev_5": 50,
    "wickets_in_prev_5": 0,
}

# Maps request fields to delivery table columns where the names differ.
REQUEST_TO_DELIVERY = {
    "batting_team": "bat_team",
    "bowling_team": "bowl_team",
    "runs_in_prev_5": "runs_last_5",
    "wickets_in_prev_5": "wickets_last_5",
}

# Team names become literals in query plans, and model fitting collects one row per team pair.
MAX_TEAMS = 256


@dataclass(frozen=True)
class Rules:
    """Configuration for training data selection and forecast ranges.

    Attributes:
        teams: Team allow-list, sorted by code point to fix the feature order.
        warmup_overs: Earlier deliveries are excluded because they are weak predictors of the total.
        last_training_season: Later seasons are held out for testing.
        band_below: Runs subtracted from the forecast score to get the range's lower bound.
        band_above: Runs added to the forecast score to get the range's upper bound.
    """

    teams: tuple[str, ...]
    warmup_overs: float = 5.0
    last_training_season: int = 2016
    band_below: int = 10
    band_above: int = 5

    def __post_init__(self) -> None:
        teams = tuple(sorted(set(self.teams)))
        if len(teams) > MAX_TEAMS:
            raise ValueError(f"The allow-list may hold at most {MAX_TEAMS} teams")
        object.__setattr__(self, "teams", teams)
