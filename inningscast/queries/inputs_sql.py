"""DuckDB common table expressions shared by the other ``*_sql`` modules."""


def parse_date_sql(column: str) -> str:
    """Return a SQL expression that parses ``column`` as a date, or yields null if it is invalid."""
    return f"""
        CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
              AND {column} NOT LIKE '0000%'
        THEN try_strptime({column}, '%Y-%m-%d')::DATE END"""


ALLOWED = """
allowed_teams AS (SELECT team FROM teams WHERE allowed),
allow_list AS (SELECT list(team ORDER BY team) AS names FROM allowed_teams)"""

BOTH_ALLOWED = "list_contains(names, bat_team) AND list_contains(names, bowl_team)"

# The archive at each stage of cleaning.
ARCHIVE = f"""
WITH RECURSIVE {ALLOWED},
flagged AS (
    SELECT deliveries.*, {parse_date_sql("match_date")} AS match_day, year(match_day)::INT AS season,
           CASE WHEN season <= 2016 THEN 'train' WHEN season > 2016 THEN 'test' END AS side,
           coalesce({BOTH_ALLOWED}, false) AS has_teams,
           has_teams AND coalesce(isfinite(overs) AND overs >= 5, false) AS in_scope,
           in_scope AND match_day IS NOT NULL AS is_clean,
           is_clean AND runs IS NOT NULL AND wickets IS NOT NULL AND runs_last_5 IS NOT NULL
                    AND wickets_last_5 IS NOT NULL AND total IS NOT NULL AS is_usable
    FROM deliveries, allow_list
),
cleaned AS (FROM flagged WHERE is_clean),
usable AS (
    SELECT *, floor(overs)::BIGINT AS over_no, round(overs * 10)::BIGINT AS tenths,
           6 * (tenths // 10) + tenths % 10 AS balls
    FROM flagged WHERE is_usable
)"""

# Solve least squares for each ``model`` in ``fitted_rows`` by Gauss-Jordan elimination. Adding 1
# to the Gram matrix entries within a team block constrains that block's coefficients to sum to 0.
COEFFICIENTS = """
design AS (
    SELECT model, row_id,
           unnest(['intercept', 'bat_team_' || bat_team, 'bowl_team_' || bowl_team, 'overs', 'runs',
                   'wickets', 'runs_last_5', 'wickets_last_5', '~total']) AS term,
           unnest([1, 1, 1, overs, runs, wickets, runs_last_5, wickets_last_5, total]) AS x
    FROM fitted_rows
),
terms AS (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY term) AS place,
           count(*) OVER (PARTITION BY model) AS width,
           regexp_extract(term, '^(bat|bowl)_team_') AS block
    FROM (SELECT DISTINCT model, term FROM design)
),
products AS (
    SELECT model, a.term AS one, b.term AS other, fsum(a.x * b.x) AS v
    FROM design a JOIN design b USING (model, row_id) GROUP BY ALL
),
elimination(model, width, step, i, j, v) AS (
    SELECT a.model, a.width, 1, a.place, b.place,
           coalesce(p.v, 0) + (a.block = b.block AND a.block <> '')::INT
    FROM terms a JOIN terms b USING (model)
    LEFT JOIN products p ON p.model = a.model AND p.one = a.term AND p.other = b.term
    WHERE a.place < a.width
    UNION ALL
    SELECT model, width, step + 1, i, j, if(i = step, v / corner, v - beside * above / corner)
    FROM (
        SELECT *, max(if(i = step AND j = step, v, NULL)) OVER (PARTITION BY model) AS corner,
               max(if(j = step, v, NULL)) OVER (PARTITION BY model, i) AS beside,
               max(if(i = step, v, NULL)) OVER (PARTITION BY model, j) AS above
        FROM elimination WHERE step < width
    )
),
coefficients AS (
    SELECT e.model, term, v AS coefficient
    FROM elimination e JOIN terms t ON t.model = e.model AND t.place = e.i
    WHERE step = e.width AND j = e.width
),
models AS (
    SELECT model, names, map(list(term), list(coefficient)) AS c
    FROM coefficients, allow_list GROUP BY ALL
)"""

PREDICTION = """
    c['intercept'] + coalesce(c['bat_team_' || bat_team], 0)
    + coalesce(c['bowl_team_' || bowl_team], 0) + c['overs'] * overs + c['runs'] * runs
    + c['wickets'] * wickets + c['runs_last_5'] * runs_last_5 + c['wickets_last_5'] * wickets_last_5
"""

FORECAST = f"""
    coalesce({BOTH_ALLOWED} AND isfinite(overs + runs + wickets + runs_last_5 + wickets_last_5),
             false) AS valid,
    if(valid, {PREDICTION}, NULL) AS prediction,
    try_cast(trunc(prediction) AS BIGINT) AS score, score - 10 AS low, score + 5 AS high
"""

# The linear model fitted on the training seasons, and its forecast for every usable row.
LINEAR_MODEL = f"""{ARCHIVE},
fitted_rows AS (SELECT 0 AS model, * FROM usable WHERE side = 'train'),
{COEFFICIENTS},
predicted AS (SELECT usable.*, {FORECAST}, total - prediction AS miss FROM usable, models),
tested AS (FROM predicted WHERE side = 'test')"""

REQUESTS = """
requests AS (
    SELECT DISTINCT request_id, mid, requested_at, batting_team AS bat_team,
           bowling_team AS bowl_team, overs, runs, wickets, runs_in_prev_5 AS runs_last_5,
           wickets_in_prev_5 AS wickets_last_5
    FROM forecast_requests
)"""

ANSWERS = (
    f"{REQUESTS}, answers AS (SELECT requests.*, {FORECAST} FROM requests, models)"
)

# The latest version of each ball in the feed, and the totals at that ball.
BALLS = """
balls AS (
    FROM ball_events QUALIFY row_number() OVER (PARTITION BY mid, seq ORDER BY event_id DESC) = 1
),
ball_totals AS (
    SELECT *, (sum(coalesce(ball_runs, 0)) OVER so_far)::BIGINT AS runs,
           (sum(coalesce(ball_wicket, 0)) OVER so_far)::BIGINT AS wickets,
           (sum(coalesce(ball_runs, 0)) OVER recent)::BIGINT AS runs_last_5,
           (sum(coalesce(ball_wicket, 0)) OVER recent)::BIGINT AS wickets_last_5,
           (count(*) OVER recent)::INT AS span_balls,
           (sum(coalesce(ball_runs, 0)) OVER (PARTITION BY mid))::BIGINT AS total
    FROM balls
    WINDOW so_far AS (PARTITION BY mid ORDER BY seq),
           recent AS (PARTITION BY mid ORDER BY seq ROWS 29 PRECEDING)
)"""

ERRORS = "avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse"

METRICS = """
    count(*) AS row_count, avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(mse) AS rmse,
    1 - mse / nullif(var_pop(total), 0) AS r2
"""
