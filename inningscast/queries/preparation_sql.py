"""DuckDB SQL equivalents of the queries in :mod:`inningscast.queries.preparation`."""

from inningscast.queries.inputs_sql import ARCHIVE, BALLS
from inningscast.rules import (
    CONTEXT_COLUMNS,
    COUNT_COLUMNS,
    STATE_COLUMNS,
    TEAM_COLUMNS,
)

_KEPT = "bat_team, bowl_team, runs, wickets, overs, runs_last_5, wickets_last_5, total"

_TEAM_FLAGS = ", ".join(
    f"({role}_team = names[{i + 1}])::INT AS {role}_{i}"
    for role in ("bat", "bowl")
    for i in range(8)
)
_MEAN_FILLS = ", ".join(
    f"if(isfinite({name}), {name}, avg({name}) FILTER (side = 'train' AND isfinite({name})) "
    f"OVER ()) AS {name}"
    for name in STATE_COLUMNS
)
_GAPS = " + ".join(f"if(isfinite({name}), 0, 1)" for name in STATE_COLUMNS)
_MODE_FILLS = ", ".join(
    f"coalesce({name}, (SELECT {name} FROM flagged WHERE side = 'train' AND {name} IS NOT NULL "
    f"GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {name}"
    for name in ("venue", *TEAM_COLUMNS)
)
_MEDIAN_FILLS = ", ".join(
    f"coalesce({name}, (SELECT median({name}::DOUBLE) FROM flagged WHERE side = 'train')) AS {name}"
    for name in COUNT_COLUMNS
)
_CODES = ", ".join(
    f"if({name} IS NULL, NULL, dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1)::INT "
    f"AS {name}_code"
    for name in ("venue", *TEAM_COLUMNS, "batsman", "bowler")
)

CLEAN_DELIVERIES = (
    f"{ARCHIVE} SELECT row_id, match_day AS match_date, {_KEPT} FROM cleaned"
)

PREPARE_MODEL_TABLE = f"""{ARCHIVE}
SELECT row_id, side, match_day AS match_date, {_TEAM_FLAGS},
       overs, runs, wickets, runs_last_5, wickets_last_5, total
FROM usable, allow_list
"""

MISSING_VALUES_DROP = f"""
SELECT * FROM (SELECT row_id, match_date, {_KEPT} FROM deliveries)
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(overs)
"""

MISSING_VALUES_FILL_MEAN = f"""{ARCHIVE}
SELECT row_id, {_MEAN_FILLS}, total, {_GAPS} AS missing_count FROM flagged
"""

MISSING_VALUES_FILL_TYPICAL = f"""{ARCHIVE}
SELECT row_id, {_MODE_FILLS}, {_MEDIAN_FILLS} FROM flagged
"""

ONE_HOT_LEARNED = """
WITH levels AS (
    SELECT list_sort(list_distinct(list(bat_team))) AS batting,
           list_sort(list_distinct(list(bowl_team))) AS bowling
    FROM deliveries
)
SELECT row_id, array_to_string([if(bat_team = t, '1', '0') FOR t IN batting], '') AS bat_bits,
       array_to_string([if(bowl_team = t, '1', '0') FOR t IN bowling], '') AS bowl_bits
FROM deliveries, levels
"""

LABEL_ENCODE = f"SELECT row_id, {_CODES} FROM deliveries"

SPARSE_CONTEXT_ENCODING = f"""{ARCHIVE},
slots AS (
    SELECT block, name, (row_number() OVER (ORDER BY block, name) - 1)::INT AS slot
    FROM (SELECT DISTINCT unnest([1, 2, 3]) AS block, unnest([venue, batsman, bowler]) AS name
          FROM usable WHERE side = 'train')
    WHERE name IS NOT NULL
)
SELECT row_id, side, (SELECT slot FROM slots WHERE block = 1 AND name = venue) AS venue_slot,
       (SELECT slot FROM slots WHERE block = 2 AND name = batsman) AS batsman_slot,
       (SELECT slot FROM slots WHERE block = 3 AND name = bowler) AS bowler_slot,
       (SELECT count(*)::INT FROM slots) AS width
FROM usable
"""

RUN_RATE_AND_PROGRESS = """
SELECT row_id, 6 * (tenths // 10) + tenths % 10 AS balls,
       6 * runs::DOUBLE / nullif(balls, 0) AS run_rate, balls / 120 AS progress,
       120 - balls AS balls_left
FROM (SELECT *, round(if(isfinite(overs) AND overs BETWEEN 0 AND 20, overs, NULL) * 10)::INT
                AS tenths
      FROM deliveries)
"""

RUNNING_TOTALS = f"WITH {BALLS} SELECT mid, seq, runs, wickets FROM ball_totals"

TRAILING_TOTALS = f"""
WITH {BALLS} SELECT mid, seq, runs_last_5, wickets_last_5, span_balls FROM ball_totals
"""

FINAL_TOTAL_LABEL = f"""
WITH {BALLS} SELECT mid, seq, total, total - runs AS runs_to_come FROM ball_totals
"""

BUILD_DELIVERIES_FROM_FEED = f"""
WITH {BALLS}
SELECT mid, seq, match_date, venue, bat_team, bowl_team, batsman, bowler, runs, wickets, overs,
       runs_last_5, wickets_last_5, total
FROM ball_totals JOIN fixtures USING (mid)
"""

_FORM = ", ".join(
    f"(SELECT {agg_expr} FROM innings past WHERE past.match_day < innings.match_day AND past.mid IN "
    f"(SELECT mid FROM deliveries other WHERE other.{role} = deliveries.{role})) AS {role}_{name}"
    for role in CONTEXT_COLUMNS
    for name, agg_expr in (("innings", "count(*)"), ("mean", "avg(past.total)"))
)

PRIOR_FORM_FEATURES = f"""{ARCHIVE},
innings AS (
    SELECT mid, match_day, total FROM flagged WHERE match_day IS NOT NULL AND total IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY mid)
)
SELECT row_id, {_FORM} FROM deliveries JOIN innings USING (mid)
"""
