"""DuckDB reference queries for :mod:`inningscast.queries.evaluation`, where expressible in SQL."""

from inningscast.queries.inputs_sql import (
    ARCHIVE,
    COEFFICIENTS,
    ERRORS,
    LINEAR_MODEL,
    METRICS,
    PREDICTION,
)

LINEAR_METRICS = f"{LINEAR_MODEL} SELECT side, {METRICS} FROM predicted GROUP BY side"

RUN_RATE_BASELINE_METRICS = f"""{ARCHIVE},
rates AS (
    SELECT *, unnest(['current_rate', 'recent_rate']) AS baseline,
           unnest([runs / balls, runs_last_5 / 30]) AS rate
    FROM usable
)
SELECT baseline, season, {METRICS}
FROM (SELECT *, total - (runs + greatest(120 - balls, 0) * rate) AS miss FROM rates)
GROUP BY baseline, season
"""

PREDICTED_VS_ACTUAL = f"""{LINEAR_MODEL}
SELECT 10 * floor(prediction / 10)::BIGINT AS bucket_start, count(*) AS row_count,
       avg(prediction) AS mean_prediction, avg(total) AS mean_actual, min(total) AS min_actual,
       max(total) AS max_actual
FROM tested GROUP BY ALL
"""

ERROR_BREAKDOWN = f"""{LINEAR_MODEL}
SELECT dimension, group_value, count(*) AS row_count, {ERRORS}
FROM (SELECT miss, unnest(['over_no', 'wickets', 'bat_team', 'bowl_team', 'venue']) AS dimension,
             unnest([over_no::VARCHAR, wickets::VARCHAR, bat_team, bowl_team, venue]) AS group_value
      FROM tested)
GROUP BY ALL
"""

BAND_COVERAGE = f"""{LINEAR_MODEL}
SELECT over_no, count(*) FILTER (total < low) AS below,
       count(*) FILTER (total BETWEEN low AND high) AS inside,
       count(*) FILTER (total > high) AS above, inside / count(*) AS coverage
FROM tested GROUP BY over_no
"""

BAND_RECALIBRATION = f"""{LINEAR_MODEL},
ranked AS (
    SELECT over_no, total - score AS gap, count(*) OVER (PARTITION BY over_no) AS n,
           row_number() OVER (PARTITION BY over_no ORDER BY gap) AS place
    FROM predicted WHERE side = 'train'
),
offsets AS (
    SELECT over_no, min(gap) FILTER (10 * place >= n) AS low_offset,
           min(gap) FILTER (10 * place >= 9 * n) AS high_offset, count(*) AS train_rows
    FROM ranked GROUP BY over_no
)
SELECT offsets.*, count(row_id) AS test_rows,
       avg((total - score BETWEEN low_offset AND high_offset)::INT) AS test_coverage
FROM offsets LEFT JOIN tested USING (over_no) GROUP BY ALL
"""

WORST_FORECAST_INNINGS = f"""{LINEAR_MODEL}
SELECT mid, (row_number() OVER (ORDER BY avg(abs(miss)) DESC, mid))::INT AS place,
       count(*) AS row_count, avg(abs(miss)) AS mae, max(abs(miss)) AS max_error
FROM tested WHERE mid IS NOT NULL GROUP BY mid QUALIFY place <= 20
"""

FORECAST_SWINGS = f"""{LINEAR_MODEL}
SELECT mid, count(*) AS row_count, first(prediction ORDER BY overs, row_id) AS first_prediction,
       last(prediction ORDER BY overs, row_id) AS last_prediction,
       min(prediction) AS min_prediction, max(prediction) AS max_prediction,
       max(abs(prediction - previous)) AS largest_step
FROM (SELECT *, lag(prediction) OVER (PARTITION BY mid ORDER BY overs, row_id) AS previous
      FROM tested WHERE mid IS NOT NULL)
GROUP BY mid
"""

WALK_FORWARD_VALIDATION = f"""{ARCHIVE},
fitted_rows AS (FROM usable JOIN (SELECT DISTINCT season AS model FROM usable) ON season < model),
{COEFFICIENTS}
SELECT season, train_rows, count(*) AS test_rows, {ERRORS}
FROM (SELECT season, total - ({PREDICTION}) AS miss FROM usable JOIN models ON model = season)
JOIN (SELECT model AS season, count(*) AS train_rows FROM fitted_rows GROUP BY model) USING (season)
GROUP BY ALL
"""

MATCH_CROSS_VALIDATION = f"""{ARCHIVE},
folded AS (
    SELECT *, ((mid % 5 + 5) % 5)::INT AS fold FROM usable WHERE side = 'train' AND mid IS NOT NULL
),
fitted_rows AS (FROM folded JOIN (SELECT DISTINCT fold AS model FROM folded) ON fold <> model),
{COEFFICIENTS}
SELECT fold, (SELECT count(*) FROM folded) - count(*) AS fit_rows, count(*) AS validation_rows,
       {ERRORS}
FROM (SELECT fold, total - ({PREDICTION}) AS miss FROM folded LEFT JOIN models ON model = fold)
GROUP BY fold
"""

WARMUP_FORECAST_ERRORS = f"""{LINEAR_MODEL}
SELECT floor(overs)::BIGINT AS over_no, {METRICS}
FROM (SELECT overs, total, total - ({PREDICTION}) AS miss FROM flagged, models
      WHERE side = 'test' AND has_teams AND overs >= 0 AND overs < 5)
WHERE miss IS NOT NULL GROUP BY over_no
"""
