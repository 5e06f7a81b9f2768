"""DuckDB batch queries that reproduce the final results of :mod:`inningscast.queries.streams`."""

from inningscast.queries.inputs_sql import (
    ANSWERS,
    ARCHIVE,
    BALLS,
    COEFFICIENTS,
    FORECAST,
    LINEAR_MODEL,
)

_STATES = f"""{BALLS},
states AS (
    SELECT mid, count(*) OVER innings AS ball_count, seq AS last_seq,
           max(overs) FILTER (isfinite(overs)) OVER innings AS overs,
           runs, wickets, runs_last_5, wickets_last_5
    FROM ball_totals WINDOW innings AS (PARTITION BY mid) QUALIFY seq = max(seq) OVER innings
)"""

STREAM_SCORE_REQUESTS = f"""{LINEAR_MODEL}, {ANSWERS}
SELECT request_id, score, low, high FROM answers
"""

STREAM_BALL_UPSERT = f"""
WITH {BALLS} SELECT mid, seq, event_id, overs, batsman, bowler, ball_runs, ball_wicket FROM balls
"""

STREAM_LIVE_SCOREBOARD = f"WITH {_STATES} SELECT * FROM states"

STREAM_LIVE_FORECAST = f"""{LINEAR_MODEL}, {_STATES}
SELECT mid, overs, runs, wickets, score, low, high
FROM (SELECT states.*, {FORECAST} FROM states JOIN fixtures USING (mid), models)
WHERE valid AND overs >= 5
"""

STREAM_BACKTEST_DAILY = f"""{LINEAR_MODEL}, {ANSWERS}
SELECT requested_at::DATE AS request_day, count(*) AS pairs,
       avg(abs(final_runs - prediction)) AS mae,
       count(*) FILTER (final_runs BETWEEN low AND high) AS in_band
FROM answers JOIN (SELECT DISTINCT * FROM innings_results) USING (mid)
WHERE valid AND final_runs IS NOT NULL AND requested_at IS NOT NULL GROUP BY ALL
"""

STREAM_MODEL_REFRESH = f"""{ARCHIVE},
fitted_rows AS (SELECT 0 AS model, * FROM usable),
{COEFFICIENTS}
SELECT term, coefficient, (SELECT count(*) FROM usable) AS rows_seen FROM coefficients
"""
