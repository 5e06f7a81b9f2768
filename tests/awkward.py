"""Generate small test tables that cover edge cases. All names and values are synthetic.

The data is skewed: one innings, one venue, one file and one duplicated message each account for
about a third of their table.
"""

import json
import math
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from inningscast.rules import REQUEST_DEFAULTS
from inningscast.schemas import CSV_HEADER, DELIVERY_COLUMNS
from tests.support import make_arrow_table

ALLOWED_TEAMS = [
    "Ashvarn Comets",
    "Elderquay Ferrymen",
    "St. Dot's `XI`",
    'The "Quoted", Ltd',
    "back\\slash",
    "Île Corsairs",
    "Ｗide Letters",
    "\U0001f3cf Bats",
]
OTHER_TEAMS = ["Guests", "ashvarn comets", "Ashvarn Comets ", "I\u0302le Corsairs", ""]
BAD_DATES = [
    "2015-02-30",
    "18/04/2008",
    "2012-05",
    "2012-05-01 ",
    "0000-01-01",
    "",
    "２０１２-5-1",
]
EDGE_CASE_OVERS = [
    math.nan,
    math.inf,
    -math.inf,
    -1.0,
    -0.0,
    4.95,
    5.0,
    20.0,
    7.9,
    50.0,
]
MAX_INT = 2**31 - 1

BAD_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[{}]",
    "{},{}",
    "{} x",
    "{}]",
    '{},{"end":0}]',
    '{"runs":1,}',
    "{'runs':1}",
    "{runs:1}",
    '{"runs":01}',
    '{"runs":+1}',
    '{"runs":1 /* one */}',
    '{"overs":NaN}',
    '{"overs":.5}',
    '{"batting_team":"a\tb"}',
    '{"batting_team":"a\\qb"}',
    '{"runs":1,"b',
    '{"Runs":1}',
    '{"":1}',
    '{"~runs":1}',
    '{"runs":1,"runs":1}',
    '{"runs":1,"\\u0072uns":2}',
    '{"note":{"a":1,"a":[2,"]"]},"runs":null}',
    '{"note":"' + 'x\\"' * 30_000 + '"}',
    '{"runs":null}',
    '{"runs":"7"}',
    '{"runs":7.0}',
    '{"runs":7e0}',
    '{"runs":2147483648}',
    '{"runs":[7]}',
    '{"wickets":true}',
    '{"overs":"9.4"}',
    '{"overs":1e999}',
    '{"batting_team":3}',
    '{"batting_team":{"a":"b"}}',
]
EDGE_CASE_PAYLOADS = [
    "{}",
    ' {\n"\\u0072uns" :\t-0 }\r\n',
    '{"runs":-2147483648,"overs":12}',
    '{"overs":1.25E1}',
    '{"overs":123456789012345678901234567890}',
    '{"batting_team":""}',
    '{"batting_team":"Guests","bowling_team":"\\\\"}',
    '{"bowling_team":"\\ud83c\\udfcf Bats"}',
]


def write_edge_case_tables(output_dir):
    """Write each table as a directory of three Parquet part files."""
    rng = random.Random(11)
    tables = {
        "teams": [
            {"team": team, "allowed": team in ALLOWED_TEAMS}
            for team in [*ALLOWED_TEAMS, "Guests"]
        ],
        "deliveries": _generate_deliveries(rng, range(150)),
        "delivery_lines": _generate_csv_lines(rng),
        "ball_events": _generate_events(rng),
        "fixtures": [
            _drop_random_fields(rng, _generate_match(rng, mid), keep=["mid"])
            for mid in range(-2, 28)
        ],
        "forecast_requests": _generate_requests(rng),
        "request_messages": _generate_messages(rng),
        "innings_results": _with_duplicates(
            rng,
            [{"mid": mid, "final_runs": mid % 7 * 30 or None} for mid in range(1, 25)],
        ),
    }
    for name, records in tables.items():
        rng.shuffle(records)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(make_arrow_table(name, records[part::3]), path)


def _drop_random_fields(rng, record, keep=()):
    return {
        key: value
        for key, value in record.items()
        if key in keep or rng.random() > 0.02
    }


def _with_duplicates(rng, records):
    return (
        records
        + rng.sample(records, len(records) // 10)
        + records[:1] * (len(records) // 2)
    )


def _random_team(rng):
    return rng.choice(ALLOWED_TEAMS if rng.random() < 0.93 else OTHER_TEAMS)


def _generate_match(rng, mid):
    match_date = f"{rng.choice([2012, 2012, 2013, 2016, 2017, 2019])}-{rng.randint(1, 12)}-0{mid % 9 + 1}"
    return {
        "mid": mid,
        "match_date": match_date if rng.random() < 0.92 else rng.choice(BAD_DATES),
        "venue": rng.choice(
            ["Hot Oval", 'The "Pot", East', f"Ground {rng.randint(1, 40)}"]
        ),
        "bat_team": _random_team(rng),
        "bowl_team": _random_team(rng),
    }


def _generate_deliveries(rng, match_ids):
    rows = []
    for mid in match_ids:
        match = _generate_match(rng, -7 if mid % 3 == 0 else mid)
        runs_per_ball = rng.uniform(0.9, 1.8)
        total = int(runs_per_ball * 120) + rng.randint(-12, 12)
        for ball in sorted(rng.sample(range(120), rng.choice([1, 3, 20, 40]))):
            row = match | {
                "batsman": f"Batter {rng.randint(1, 60)}",
                "bowler": f"Bowler {rng.randint(1, 40)}",
                "runs": int(runs_per_ball * ball) + rng.randint(-3, 3),
                "wickets": ball // rng.randint(14, 18),
                "overs": ball // 6 + (ball % 6 + 1) / 10,
                "runs_last_5": int(runs_per_ball * 30) + rng.randint(-9, 9),
                "wickets_last_5": rng.randint(0, 3),
                "striker": rng.choice([0, 17, MAX_INT]),
                "non_striker": 0,
                "total": total + (rng.random() < 0.02),
            }
            if rng.random() < 0.04:
                row["overs"] = rng.choice(EDGE_CASE_OVERS)
            rows += [_drop_random_fields(rng, row)] * rng.choice([1] * 20 + [2])
    return [row | {"row_id": 3 * index - 50} for index, row in enumerate(rows)]


def _format_csv_field(rng, value):
    text = rng.choice(["", "NA"]) if value is None else str(value)
    needs_quotes = "," in text or '"' in text or rng.random() < 0.05
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _corrupt_line(rng, line):
    """Return a randomly corrupted copy of a CSV line."""
    invalid_value = rng.choice(
        ["+7", " 7", "7.", "1e3", "٣", "7.5", "2147483648", "9" * 25, 'a"b', '"a"b']
    )
    invalid_value_line = f"{line.rpartition(',')[0]},{invalid_value}"
    malformed_lines = [
        "",
        line[:30],
        line + ",",
        line.replace(",", ";"),
        '"' + line,
        line + "\r",
    ]
    return rng.choice(malformed_lines + [invalid_value_line] * 6)


def _generate_csv_lines(rng):
    shuffled_header = rng.sample([*CSV_HEADER, 'odd, "name"', "extra", "extra"], 18)
    file_specs = {
        1: (CSV_HEADER, range(100, 190)),
        2: (shuffled_header, range(180, 240)),
        5: (CSV_HEADER[::-1], range(230, 250)),
        6: (CSV_HEADER[:-1], range(250, 253)),
        7: ([*CSV_HEADER, "runs"], range(253, 256)),
        8: (CSV_HEADER, []),
        9: (CSV_HEADER, range(256, 259)),
    }
    header_to_column = dict(zip(CSV_HEADER, DELIVERY_COLUMNS))
    records = []
    for file_id, (header, match_ids) in file_specs.items():
        lines = [",".join(_format_csv_field(rng, name) for name in header)]
        for row in _generate_deliveries(rng, match_ids):
            line = ",".join(
                _format_csv_field(rng, row.get(header_to_column.get(name)))
                for name in header
            )
            lines.append(
                rng.choices([line, _corrupt_line(rng, line), lines[0]], [92, 7, 1])[0]
            )
        for line_no, text in enumerate(lines, start=1):
            is_dropped = file_id == 9 if line_no == 1 else rng.random() < 0.02
            if not is_dropped:
                records.append(
                    {"file_id": file_id, "line_no": line_no, "line_text": text}
                )
    return records


def _generate_events(rng):
    sparse_seqs = [
        *range(4000, 4200),
        *range(-9000, 400_000, 1500),
        -MAX_INT - 1,
        MAX_INT,
    ]
    seqs_by_match = {
        mid: rng.sample(range(1, 126), rng.choice([2, 35])) for mid in range(1, 32)
    }
    ball_keys = [
        (mid, seq)
        for mid, seqs in (seqs_by_match | {0: sparse_seqs}).items()
        for seq in seqs
    ]
    ball_keys += rng.sample(ball_keys, 150) + ball_keys[:1] * 100
    events = [
        {
            "event_id": event_id,
            "mid": mid,
            "seq": seq,
            "overs": rng.choice([abs(seq) % 120 // 6 + 0.1] * 30 + EDGE_CASE_OVERS[:5]),
            "batsman": f"Batter {rng.randint(1, 60)}",
            "bowler": f"Bowler {rng.randint(1, 40)}",
            "ball_runs": MAX_INT if mid == 31 else rng.choice([0, 1, 1, 4, 6]),
            "ball_wicket": int(rng.random() < 0.1),
            "received_at": datetime(2019, 4, 1) + timedelta(hours=rng.randint(0, 2000)),
        }
        for event_id, (mid, seq) in enumerate(ball_keys)
    ]
    required_fields = ["event_id", "mid", "seq", "received_at"]
    return _with_duplicates(
        rng, [_drop_random_fields(rng, event, required_fields) for event in events]
    )


def _generate_request_args(rng):
    return {
        "batting_team": _random_team(rng),
        "bowling_team": _random_team(rng),
        "overs": rng.randint(0, 19) + 0.3,
        "runs": rng.choice([rng.randint(0, 200)] * 20 + [-5, MAX_INT]),
        "wickets": rng.randint(0, 10),
        "runs_in_prev_5": rng.randint(10, 70),
        "wickets_in_prev_5": rng.randint(0, 4),
    }


def _generate_requests(rng):
    requests = []
    for request_id in range(400):
        request = _generate_request_args(rng) | {
            "request_id": request_id,
            "mid": rng.choice([5, rng.randint(1, 30), rng.randint(1, 30)]),
            "requested_at": datetime(2019, 4, 1, 23, 59)
            + timedelta(hours=rng.randint(0, 200)),
        }
        if rng.random() < 0.1:
            request["overs"] = rng.choice(EDGE_CASE_OVERS)
        requests.append(_drop_random_fields(rng, request, keep=["request_id"]))
    return _with_duplicates(rng, requests)


def _generate_messages(rng):
    valid_payloads = [
        json.dumps(
            {
                name: _generate_request_args(rng)[name]
                for name in rng.sample(list(REQUEST_DEFAULTS), 4)
            }
        )
        for _ in range(60)
    ]
    payloads = enumerate([*valid_payloads, *BAD_PAYLOADS, *EDGE_CASE_PAYLOADS])
    return _with_duplicates(
        rng, [{"message_id": key, "payload": text} for key, text in payloads]
    )
