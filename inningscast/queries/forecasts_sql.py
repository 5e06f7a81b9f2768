"""DuckDB SQL equivalents, where possible, of :mod:`inningscast.queries.forecasts` queries."""

from inningscast.queries.inputs_sql import (
    ALLOWED,
    ANSWERS,
    ARCHIVE,
    BOTH_ALLOWED,
    COEFFICIENTS,
    FORECAST,
    LINEAR_MODEL,
    REQUESTS,
)

_NAMES = "['overs', 'runs', 'wickets', 'runs_last_5', 'wickets_last_5']"
_NUMBERS = "[overs, runs, wickets, runs_last_5, wickets_last_5]"

FORECAST_TEST_SEASONS = f"""{LINEAR_MODEL}
SELECT row_id, mid, overs, total, prediction, score, low, high FROM tested
"""

SCORE_REQUESTS = f"""{LINEAR_MODEL}, {ANSWERS}
SELECT request_id, valid, score, low, high, low || ' to ' || high AS band FROM answers
"""

SCENARIO_BACKTEST = f"""{LINEAR_MODEL}, {ANSWERS}
SELECT request_id, mid, score, low, high, final_runs AS actual,
       final_runs BETWEEN low AND high AS in_band
FROM answers LEFT JOIN (SELECT DISTINCT * FROM innings_results) USING (mid) WHERE valid
"""

ENCODE_REQUESTS = f"""
WITH {ALLOWED}, {REQUESTS}
SELECT request_id, unnest(range(2 * len(names) + 5))::INT AS slot,
       unnest(['bat_team_' || t FOR t IN names] || ['bowl_team_' || t FOR t IN names] || {_NAMES})
           AS feature,
       unnest([(bat_team = t)::DOUBLE FOR t IN names] || [(bowl_team = t)::DOUBLE FOR t IN names]
              || {_NUMBERS}) AS feature_value
FROM requests, allow_list
WHERE {BOTH_ALLOWED} AND isfinite(overs + runs + wickets + runs_last_5 + wickets_last_5)
"""

REQUEST_RANGE_CHECK = f"""{ARCHIVE}, {REQUESTS},
ranges AS (
    SELECT feature, min(v) AS train_min, max(v) AS train_max
    FROM (SELECT unnest({_NAMES}) AS feature, unnest({_NUMBERS}) AS v
          FROM usable WHERE side = 'train')
    GROUP BY feature
)
SELECT *
FROM (SELECT request_id, unnest({_NAMES}) AS feature, unnest({_NUMBERS}) AS request_value
      FROM requests)
JOIN ranges USING (feature)
WHERE NOT isnan(request_value) AND (request_value < train_min OR request_value > train_max)
"""

REQUEST_DRIFT = f"""{ARCHIVE}, {REQUESTS},
observed AS (
    SELECT true AS trains, NULL::DATE AS request_month, bat_team, bowl_team, {_NUMBERS} AS numbers
    FROM usable WHERE side = 'train'
    UNION ALL
    SELECT false, date_trunc('month', requested_at)::DATE, bat_team, bowl_team, {_NUMBERS}
    FROM requests, allow_list
    WHERE {BOTH_ALLOWED} AND isfinite(overs + runs + wickets + runs_last_5 + wickets_last_5)
),
stacked AS (
    SELECT trains, months.request_month, unnest(['bat_team', 'bowl_team'] || {_NAMES}) AS feature,
           unnest([list_position(names, bat_team), list_position(names, bowl_team)] || numbers) AS v
    FROM allow_list, observed, (SELECT DISTINCT request_month FROM observed WHERE NOT trains) months
    WHERE trains OR months.request_month IS NOT DISTINCT FROM observed.request_month
),
gaps AS (
    SELECT *, trained / nullif(sum(trained) OVER own, 0) - asked / sum(asked) OVER own AS gap
    FROM (SELECT request_month, feature, v, count_if(trains) AS trained,
                 count_if(NOT trains) AS asked
          FROM stacked GROUP BY ALL)
    WINDOW own AS (PARTITION BY request_month, feature)
)
SELECT request_month, feature, sum(trained)::BIGINT AS train_rows,
       sum(asked)::BIGINT AS request_count,
       if(feature LIKE '%team', sum(abs(gap)) / 2, max(abs(so_far))) AS distance
FROM (SELECT *, sum(gap) OVER (PARTITION BY request_month, feature ORDER BY v) AS so_far FROM gaps)
GROUP BY request_month, feature
"""

RETRAIN_AND_PROMOTE = f"""{ARCHIVE},
fitted_rows AS (FROM (VALUES (2016), (2017)) cutoffs(model) JOIN usable ON season <= model),
{COEFFICIENTS}, {REQUESTS},
errors AS (
    SELECT mid, avg(abs(prediction - final_runs)) FILTER (model = 2016) AS held,
           avg(abs(prediction - final_runs)) FILTER (model = 2017) AS refitted
    FROM (SELECT mid, model, {FORECAST} FROM requests, models)
    JOIN (SELECT DISTINCT * FROM innings_results) USING (mid)
    WHERE valid AND final_runs IS NOT NULL GROUP BY mid
)
SELECT count(*) AS matches, avg(held) AS current_mae, avg(refitted) AS candidate_mae,
       stddev_samp(held - refitted) / sqrt(matches) AS standard_error,
       matches > 1 AND current_mae - candidate_mae > greatest(1e-6, 2 * standard_error) AS promoted
FROM errors
"""
