"""Brute-force reference implementations for verifying the library on small inputs."""

import json
import math
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd

from inningscast.rules import (
    COUNT_COLUMNS,
    REQUEST_DEFAULTS,
    REQUEST_TO_DELIVERY,
    STATE_COLUMNS,
    TEAM_COLUMNS,
)
from inningscast.schemas import CSV_HEADER, DELIVERY_TYPES
from tests.support import read_records


def allowed_teams(data_dir):
    return sorted(
        row["team"] for row in read_records(data_dir, "teams") if row["allowed"]
    )


def parse_date(text):
    match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text or "")
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def in_scope(row, teams):
    return (
        all(row[name] in teams for name in TEAM_COLUMNS)
        and 5 <= (row["overs"] or 0) < math.inf
    )


def usable(records, teams):
    """Return the valid, in-scope deliveries as a pandas DataFrame with a ``season`` column."""
    return pd.DataFrame(
        row | {"season": parse_date(row["match_date"]).year}
        for row in records
        if in_scope(row, teams)
        and parse_date(row["match_date"])
        and all(row[name] is not None for name in (*COUNT_COLUMNS, "total"))
    )


def split(data_dir):
    """Return the allowed teams, training set and test set from the tables in ``data_dir``."""
    teams = allowed_teams(data_dir)
    df = usable(read_records(data_dir, "deliveries"), teams)
    return teams, df[df.season <= 2016], df[df.season > 2016]


def valid_requests(records, teams):
    """Return deduplicated, scorable requests with columns renamed to the delivery schema."""
    df = pd.DataFrame(records).drop_duplicates().rename(columns=REQUEST_TO_DELIVERY)
    is_finite = np.isfinite(df[list(STATE_COLUMNS)].astype(float)).all(axis=1)
    return df[df.bat_team.isin(teams) & df.bowl_team.isin(teams) & is_finite]


def build_design_matrix(df, teams, numbers=STATE_COLUMNS):
    one_hot_columns = [df[name] == team for name in TEAM_COLUMNS for team in teams]
    return np.column_stack([*one_hot_columns, *(df[name] for name in numbers)]).astype(
        float
    )


def least_squares(x, y, weights=None):
    """Return the intercept followed by the minimum-norm slopes of the least-squares fit."""
    y = np.asarray(y, dtype=float)
    weights = np.ones(len(y)) if weights is None else weights
    x_mean = np.average(x, axis=0, weights=weights)
    y_mean = np.average(y, weights=weights)
    sqrt_weights = np.sqrt(weights / weights.mean())
    u, singular_values, vt = np.linalg.svd(
        (x - x_mean) * sqrt_weights[:, None], full_matrices=False
    )
    nonzero = singular_values > 1e-9
    slopes = vt[nonzero].T @ (
        u[:, nonzero].T @ ((y - y_mean) * sqrt_weights) / singular_values[nonzero]
    )
    return np.append(y_mean - x_mean @ slopes, slopes)


def exact_least_squares(df, teams, weights=None):
    """Compute the :func:`least_squares` fit at 700-digit precision with a tiny ridge penalty."""
    values = np.column_stack(
        [np.ones(len(df)), build_design_matrix(df, teams), df.total]
    )
    with localcontext() as context:
        context.prec = 700
        system = np.diag([Decimal(0), *[Decimal("1e-60")] * (values.shape[1] - 1)])
        for row, weight in zip(
            values, np.ones(len(df)) if weights is None else weights
        ):
            nonzero = np.flatnonzero(row)
            decimals = np.array([Decimal(value) for value in row[nonzero]])
            system[np.ix_(nonzero, nonzero)] += np.outer(
                decimals * Decimal(weight), decimals
            )
        for i in range(len(system) - 1):
            pivot_row = system[i] / system[i, i]
            system = system - np.outer(system[:, i], pivot_row)
            system[i] = pivot_row
    return system[:-1, -1].astype(float)


def predict(coefficients, x):
    return coefficients[0] + x @ coefficients[1:]


def rmse(actual, predicted):
    return float(np.sqrt(np.mean((actual - predicted) ** 2))) if len(actual) else None


def boosting_rounds(x, y, loss_threshold):
    """Run AdaBoost.R2 with materialized sample weights.

    Return a ``(coefficients, mean_loss, max_error)`` tuple for each round.
    """
    weights, rounds = np.ones(len(y)), []
    for _ in range(100):
        coefficients = least_squares(x, y, weights)
        errors = np.abs(y - predict(coefficients, x))
        losses = errors / errors.max()
        mean_loss = np.average(losses, weights=weights)
        rounds.append((coefficients, float(mean_loss), float(errors.max())))
        if mean_loss >= loss_threshold:
            break
        weights = weights * (mean_loss / (1 - mean_loss)) ** (1 - losses)
    return rounds


def fit_regression_tree(x, y, max_depth=math.inf):
    """Fit a greedy tree by exhaustive split search and return a single-row predict function."""
    best_gain, best_split = -1, None
    for feature in range(x.shape[1]) if max_depth > 0 and np.ptp(y) else ():
        values = np.unique(x[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            left_mask = x[:, feature] <= threshold
            mean_diff = y[left_mask].mean() - y[~left_mask].mean()
            gain = mean_diff * mean_diff * (left_mask.sum() * (~left_mask).sum())
            if gain > best_gain:
                best_gain = gain
                best_split = (feature, threshold, left_mask)
    if best_split is None:
        return lambda row: float(y.mean())
    feature, threshold, left_mask = best_split
    left_tree, right_tree = (
        fit_regression_tree(x[mask], y[mask], max_depth - 1)
        for mask in (left_mask, ~left_mask)
    )
    return lambda row: left_tree(row) if row[feature] <= threshold else right_tree(row)


def parse_csv_fields(line):
    """Split a CSV line with a state machine. Return ``None`` if it is empty or badly quoted."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "bare"
    return fields if line and state != "quoted" else None


def parse_csv_value(field, sql_type):
    """Parse a CSV field as ``sql_type``. Raise ``ValueError`` if it is invalid for that type."""
    if field in ("", "NA"):
        return None
    if sql_type == "string":
        return field
    if sql_type == "double" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", field):
        return float(field)
    limit = 2**31 if sql_type == "int" else 2**63
    if re.fullmatch(r"-?[0-9]+", field) and -limit <= int(field) < limit:
        return int(field)
    raise ValueError(field)


def read_csv_files(data_dir):
    """Return the archived CSV lines as ``{file_id: {line_no: line_text}}``."""
    files = defaultdict(dict)
    for row in read_records(data_dir, "delivery_lines"):
        files[row["file_id"]][row["line_no"]] = row["line_text"]
    return files


def read_csv_records(data_dir):
    """Return a record with the parse status and values of each non-empty data line."""
    records = []
    for file_id, lines in read_csv_files(data_dir).items():
        header = parse_csv_fields(lines.pop(1, "")) or []
        for line_no, text in lines.items():
            if text:
                status, values = _parse_csv_record(header, parse_csv_fields(text))
                metadata = {"file_id": file_id, "line_no": line_no, "status": status}
                records.append(metadata | dict.fromkeys(DELIVERY_TYPES) | values)
    return records


def _parse_csv_record(header, fields):
    if any(header.count(name) != 1 for name in CSV_HEADER):
        return "bad_header", {}
    if fields is None or len(fields) != len(header):
        return "bad_shape", {}
    try:
        return "ok", {
            column: parse_csv_value(fields[header.index(name)], sql_type)
            for name, (column, sql_type) in zip(CSV_HEADER, DELIVERY_TYPES.items())
        }
    except ValueError:
        return "bad_number", {}


def bound_call(payload):
    """Validate a JSON request and return its status and arguments, with defaults applied."""
    null_arguments = dict.fromkeys(REQUEST_DEFAULTS)
    try:
        pairs = json.loads(payload or "", object_pairs_hook=tuple, parse_constant=int)
    except ValueError:
        return "malformed", null_arguments
    if not isinstance(pairs, tuple):
        return "malformed", null_arguments
    if len(dict(pairs).keys() & REQUEST_DEFAULTS.keys()) != len(pairs):
        return "bad_key", null_arguments
    arguments = REQUEST_DEFAULTS | dict(pairs)
    if not all(
        _matches_type(arguments[name], type(value))
        for name, value in REQUEST_DEFAULTS.items()
    ):
        return "bad_value", null_arguments
    return "ok", arguments | {"overs": float(arguments["overs"])}


def _matches_type(value, expected_type):
    if expected_type is float:
        return type(value) in (int, float) and abs(value) < 1.79e308
    return type(value) is expected_type and (
        expected_type is str or -(2**31) <= value < 2**31
    )
