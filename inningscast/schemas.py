"""Schemas for the input tables and CSV exports."""

# Delivery columns and their SQL types, in storage order.
DELIVERY_TYPES = {
    "mid": "bigint",
    "match_date": "string",
    "venue": "string",
    "bat_team": "string",
    "bowl_team": "string",
    "batsman": "string",
    "bowler": "string",
    "runs": "int",
    "wickets": "int",
    "overs": "double",
    "runs_last_5": "int",
    "wickets_last_5": "int",
    "striker": "int",
    "non_striker": "int",
    "total": "int",
}
DELIVERY_COLUMNS = tuple(DELIVERY_TYPES)
DELIVERY_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in DELIVERY_TYPES.items()
)

# Delivery column names as they appear in the header of a CSV export.
_CSV_COLUMN_ALIASES = {"match_date": "date", "non_striker": "non-striker"}
CSV_HEADER = tuple(_CSV_COLUMN_ALIASES.get(name, name) for name in DELIVERY_COLUMNS)

# Timestamps are in UTC and are stored without a time zone.
TABLE_SCHEMAS = {
    "deliveries": f"row_id bigint, {DELIVERY_SCHEMA}",
    "delivery_lines": "file_id bigint, line_no int, line_text string",
    "teams": "team string, allowed boolean",
    "ball_events": (
        "event_id bigint, mid bigint, seq int, overs double, batsman string, bowler string, "
        "ball_runs int, ball_wicket int, remark string, bowled_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "fixtures": "mid bigint, match_date string, venue string, bat_team string, bowl_team string",
    "forecast_requests": (
        "request_id bigint, mid bigint, requested_at timestamp_ntz, batting_team string, "
        "bowling_team string, overs double, runs int, wickets int, runs_in_prev_5 int, "
        "wickets_in_prev_5 int"
    ),
    "request_messages": "message_id bigint, sent_at timestamp_ntz, payload string",
    "innings_results": "mid bigint, final_runs int, final_wickets int, declared_at timestamp_ntz",
}
