"""Tests for parsing and scoring forecast requests. The malformed payloads are synthetic."""

import math
import random

import pytest

from inningscast import Rules
from inningscast.functions.json_scan import parse_marked_members
from inningscast.models.features import FeatureSpace
from inningscast.models.linear import LinearModel
from inningscast.operators.requests import parse_request_payloads
from inningscast.queries import forecasts, streams
from inningscast.rules import REQUEST_DEFAULTS
from inningscast.sources.tables import Tables
from inningscast.streaming.scoring import MessageScorer
from tests import brute_force
from tests.support import assert_same_rows, make_df, read_records, write_tables

RULES = Rules(("Elderquay Ferrymen", "Ashvarn Comets"))
SPACE = FeatureSpace(RULES.teams)
PREDICTS_OVERS = LinearModel(SPACE, (0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0))


def requests(spark, *overrides):
    rows = [
        REQUEST_DEFAULTS | {"request_id": key} | override
        for key, override in enumerate(overrides)
    ]
    return make_df(spark, "forecast_requests", rows)


def expected_parsed_requests(data_dir):
    messages = read_records(data_dir, "request_messages")
    return {
        row["message_id"]: brute_force.bound_call(row["payload"]) for row in messages
    }


def test_request_parsing_matches_standard_json_parser(spark, data_dir):
    parsed = expected_parsed_requests(data_dir)
    expected = [
        (key, status, *fields.values()) for key, (status, fields) in parsed.items()
    ]
    assert_same_rows(forecasts.bind_request_defaults(spark, data_dir), expected)


def test_fuzzed_request_parsing_matches_standard_json_parser(spark):
    rng, payloads = random.Random(3), []
    mutations = ["", *'{}[]",:\\ \n\0\f-.eE01~\ufeff']
    for _ in range(20_000):
        chars = list('{"runs": 12, "overs":7.5,"batting_team":"a\\"b"}')
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(mutations)
        payloads.append("".join(chars))
    messages = [
        {"message_id": key, "payload": text} for key, text in enumerate(payloads)
    ]
    parsed_df = parse_request_payloads(
        make_df(spark, "request_messages", messages)
    ).drop("message_id", "sent_at")
    expected = map(brute_force.bound_call, payloads)
    assert_same_rows(
        parsed_df,
        [
            (text, status, *fields.values())
            for text, (status, fields) in zip(payloads, expected)
        ],
    )


def test_payloads_exceeding_fast_parser_limits_get_correct_status(spark, tmp_path):
    nested = "[" * 50_000 + '{"a": [1, {}]}' + "]" * 50_000
    statuses = {
        '{"overs": 9.' + "2" * 1200 + ', "batting_team": "Ashvarn\\u0020Comets"}': "ok",
        '{"runs": ' + "1" * 5000 + "}": "bad_value",
        '{"' + "k" * 60_000 + '": 1}': "bad_key",
        '{"extra": ' + nested + "}": "bad_key",
        '{"runs": ' + nested + ', "runs": 1}': "bad_key",
        '{"runs": ' + nested + "}": "bad_value",
        '{"extra": ' + nested[:-1] + "}": "malformed",
    }
    messages = [
        {"message_id": key, "payload": text} for key, text in enumerate(statuses)
    ]
    tables = Tables(spark, write_tables(tmp_path, request_messages=messages))
    parsed_df = forecasts.bind_request_defaults(spark, tables.folder)
    assert_same_rows(
        parsed_df.select("message_id", "status"), enumerate(statuses.values())
    )

    scorer = MessageScorer(spark, str(tmp_path / "job"))
    scorer.start(
        tables.stream("request_messages"), PREDICTS_OVERS, RULES
    ).awaitTermination()
    scored_df, quarantined_df = scorer.answers()
    assert_same_rows(scored_df, [(0, 9, -1, 14)])
    assert_same_rows(
        quarantined_df.drop("payload"), list(enumerate(statuses.values()))[1:]
    )


def test_fallback_parser_accepts_same_inputs_as_standard_json_parser():
    rng = random.Random(4)
    mutations = ["", *'{}[]",:\\ \n\0-.eE01', "null", "[]", '"k":']
    for _ in range(50_000):
        chars = list(
            '{"a": [1.5e3, {"b": null, "c": []}, "x"], "d":{}, "e": "\\u00e9"}'
        )
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 4)] = rng.choice(mutations)
        status, _ = brute_force.bound_call("".join(chars))
        assert (parse_marked_members("".join(chars), "~") is None) == (
            status == "malformed"
        )


def test_each_streamed_request_is_scored_or_quarantined(spark, data_dir, tmp_path):
    teams, train, _ = brute_force.split(data_dir)
    coefficients = brute_force.least_squares(
        brute_force.build_design_matrix(train, teams), train.total
    )
    parsed = expected_parsed_requests(data_dir)
    valid = brute_force.valid_requests(
        [{"key": key} | parsed[key][1] for key in parsed], teams
    )
    predictions = brute_force.predict(
        coefficients, brute_force.build_design_matrix(valid, teams)
    )
    scores = dict(zip(valid.key, map(int, predictions)))
    expected = [
        (
            (key, score, score - 10, score + 5)
            if abs(score) < 2**63
            else (key, None, None, None)
        )
        for key, score in scores.items()
    ]

    assert_same_rows(
        streams.stream_score_messages(spark, data_dir, str(tmp_path)), expected
    )

    quarantined_df = MessageScorer(spark, str(tmp_path)).answers().quarantined
    reasons = [
        (key, parsed[key][0].replace("ok", "unknown_team"))
        for key in parsed.keys() - scores
    ]
    assert_same_rows(quarantined_df.select("message_id", "reason"), reasons)
