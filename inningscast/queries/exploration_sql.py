"""DuckDB SQL equivalents of the queries in :mod:`inningscast.queries.exploration`."""

from inningscast.queries.inputs_sql import ARCHIVE

_NUMBERS = f"""{ARCHIVE},
numbers AS (
    SELECT row_id,
           unnest(['runs', 'wickets', 'overs', 'runs_last_5', 'wickets_last_5', 'total']) AS name,
           unnest([runs, wickets, overs, runs_last_5, wickets_last_5, total]) AS v
    FROM cleaned
)"""

_INNINGS = f"""{ARCHIVE},
outcomes AS (
    FROM flagged WHERE mid IS NOT NULL AND total IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mid ORDER BY row_id DESC) = 1
)"""

TABLE_PROFILE = """
WITH described AS (
    SELECT column_name, (row_number() OVER () - 1)::INT AS ordinal,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(column_type) END AS data_type,
           (count(*) OVER ())::INT AS column_count
    FROM (DESCRIBE deliveries)
),
known AS (
    SELECT * REPLACE (if(isnan(overs), NULL, if(overs = 0, 0, overs)) AS overs) FROM deliveries
),
cells AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM known) ON * INTO NAME column_name VALUE v)
SELECT column_name, ordinal, data_type, (SELECT count(*) FROM deliveries) AS row_count,
       column_count, (SELECT count(*) FROM deliveries) - count(v) AS missing_count,
       count(DISTINCT v) AS distinct_count
FROM described LEFT JOIN cells USING (column_name)
GROUP BY column_name, ordinal, data_type, column_count
"""

PREVIEW_ROWS = "SELECT * FROM deliveries ORDER BY row_id LIMIT 5"

DISTINCT_TEAMS = f"""{ARCHIVE}
SELECT stage, (row_number() OVER (PARTITION BY stage ORDER BY min(row_id)) - 1)::INT AS ordinal,
       bat_team, min(row_id) AS first_row_id, count(*) AS row_count
FROM (SELECT 'raw' AS stage, * FROM flagged
      UNION ALL SELECT 'filtered', * FROM flagged WHERE has_teams)
GROUP BY stage, bat_team
"""

STAGE_AUDIT = f"""{ARCHIVE},
counted AS (
    SELECT [count(*), count(*), count(*) FILTER (has_teams), count(*) FILTER (in_scope),
            count(*) FILTER (is_clean), count(*) FILTER (is_usable), count(*) FILTER (is_usable),
            count(*) FILTER (is_usable AND side = 'train'),
            count(*) FILTER (is_usable AND side = 'test')] AS counts,
           (SELECT 2 * count(*)::INT FROM allowed_teams) AS flags
    FROM flagged
)
SELECT unnest(['loaded', 'pruned', 'teams', 'warmup', 'dated', 'complete', 'encoded', 'train',
               'test']) AS stage,
       unnest(range(1, 10))::INT AS stage_no, unnest(counts) AS row_count,
       unnest([15, 9, 9, 9, 9, 9, flags + 7, flags + 5, flags + 5]) AS column_count
FROM counted
"""

DATE_CHECK = f"""{ARCHIVE}
SELECT match_date AS date_text, match_day AS parsed, count(*) AS row_count,
       count(*) FILTER (in_scope) AS kept_rows, parsed IS NULL AND kept_rows > 0 AS blocks_strict
FROM flagged GROUP BY match_date, match_day
"""

SEASON_SUMMARY = f"""{ARCHIVE}
SELECT season, coalesce(side, 'neither') AS side, count(*) AS row_count,
       count(*) FILTER (is_usable) AS usable_rows, count(DISTINCT mid) AS innings,
       min(match_day) AS first_day, max(match_day) AS last_day
FROM flagged GROUP BY ALL
"""

TEAM_CONTINUITY = f"""{ARCHIVE},
roles AS (
    SELECT mid, season, unnest([bat_team, bowl_team]) AS team, unnest([true, false]) AS bats
    FROM flagged WHERE season IS NOT NULL
)
SELECT team, min(season) AS first_season, max(season) AS last_season,
       count(DISTINCT season)::INT AS seasons, count(DISTINCT mid) FILTER (bats) AS innings_batted,
       count(DISTINCT mid) FILTER (NOT bats) AS innings_bowled,
       seasons = (SELECT count(DISTINCT season) FROM flagged) AS every_season, allowed
FROM roles LEFT JOIN teams USING (team) WHERE team IS NOT NULL GROUP BY team, allowed
"""

INNINGS_CONSISTENCY_CHECK = """
WITH steps AS (
    SELECT row_id, runs < lag(runs) OVER play OR wickets < lag(wickets) OVER play AS fell
    FROM deliveries WHERE isfinite(overs) AND runs IS NOT NULL AND wickets IS NOT NULL
    WINDOW play AS (PARTITION BY mid ORDER BY overs, runs, wickets)
)
SELECT mid, count(*) AS row_count,
       count(DISTINCT [bat_team, bowl_team])
           FILTER (bat_team IS NOT NULL AND bowl_team IS NOT NULL) AS team_pairs,
       count(DISTINCT total) AS totals, max(runs) AS max_runs, count(*) FILTER (fell) AS falls,
       coalesce(team_pairs = 1 AND totals = 1 AND max(total) = max_runs AND falls = 0, false)
           AS consistent
FROM deliveries LEFT JOIN steps USING (row_id) WHERE mid IS NOT NULL GROUP BY mid
"""

NUMERIC_SUMMARY = f"""{_NUMBERS}
SELECT name AS column_name, count(v) AS value_count, count(*) - count(v) AS missing_count,
       avg(v) AS mean_value, stddev_samp(v) AS std_dev, min(v) AS min_value, max(v) AS max_value
FROM numbers GROUP BY name
"""

VALUE_HISTOGRAM = """
SELECT column_name, (floor(v / width) * width)::BIGINT AS bin_start, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM (SELECT unnest(['runs', 'overs']) AS column_name, unnest([runs, overs]) AS v,
             unnest([10, 1]) AS width FROM deliveries)
WHERE isfinite(v) GROUP BY column_name, bin_start
"""

CORRELATION_PAIRS = f"""{_NUMBERS}
SELECT a.name AS x, b.name AS y, count(a.v + b.v) AS pair_count, nullif(corr(a.v, b.v), 'NaN') AS r
FROM numbers a JOIN numbers b USING (row_id) GROUP BY ALL
"""

CORRELATION_GRID = f"""
PIVOT ({CORRELATION_PAIRS})
ON y IN ('runs', 'wickets', 'overs', 'runs_last_5', 'wickets_last_5', 'total')
USING max(r) GROUP BY x
"""

CORRELATION_BY_OVER = f"""{ARCHIVE}
SELECT over_no, feature, count(v::DOUBLE + total) AS pair_count, nullif(corr(v, total), 'NaN') AS r
FROM (SELECT floor(overs)::INT AS over_no, total,
             unnest(['runs', 'wickets', 'runs_last_5', 'wickets_last_5']) AS feature,
             unnest([runs, wickets, runs_last_5, wickets_last_5]) AS v
      FROM flagged WHERE has_teams AND isfinite(overs) AND overs >= 0 AND overs < 20)
GROUP BY ALL
"""

CORRELATED_FEATURE_RANKING = f"""{ARCHIVE},
encoded AS (
    SELECT side, total, unnest(['bat_team_' || team, 'bowl_team_' || team]) AS feature,
           unnest([bat_team = team, bowl_team = team])::DOUBLE AS v
    FROM usable, allowed_teams
    UNION ALL
    SELECT side, total, unnest(['overs', 'runs', 'wickets', 'runs_last_5', 'wickets_last_5']),
           unnest([overs, runs, wickets, runs_last_5, wickets_last_5])
    FROM usable
)
SELECT feature, nullif(corr(v, total), 'NaN') AS r,
       (row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature))::INT AS place
FROM encoded WHERE side = 'train' GROUP BY feature
"""

SCORE_BY_GROUP = f"""{_INNINGS}
SELECT dimension, group_value, count(*) AS innings, avg(total) AS mean_total,
       min(total) AS min_total, quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.5) AS q2,
       quantile_cont(total, 0.75) AS q3, max(total) AS max_total
FROM (SELECT total, unnest(['bat_team', 'bowl_team', 'venue']) AS dimension,
             unnest([bat_team, bowl_team, venue]) AS group_value FROM outcomes)
GROUP BY ALL
"""

PAR_SCORE_TABLE = f"""{ARCHIVE}
SELECT over_no::INT AS over_no, wickets, count(*) AS row_count, count(DISTINCT mid) AS innings,
       avg(runs) AS mean_runs, avg(total) AS mean_total,
       median(total::DOUBLE - runs) AS median_to_come
FROM usable WHERE overs < 20 GROUP BY ALL
"""

VENUE_SEASON_TREND = f"""{_INNINGS}
SELECT venue, season, count(*) AS innings, avg(total) AS mean_total,
       sum(sum(total)) OVER (PARTITION BY season) / sum(count(*)) OVER (PARTITION BY season)
           AS season_mean,
       lag(season) OVER history AS previous_season, lag(avg(total)) OVER history AS previous_mean
FROM outcomes WHERE venue IS NOT NULL AND season IS NOT NULL GROUP BY venue, season
WINDOW history AS (PARTITION BY venue ORDER BY season)
"""
