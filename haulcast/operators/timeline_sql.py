"""Plain SQL statements of what the timeline jobs return.

They run on any engine with DuckDB's dialect over views named ``daily_log``,
``entries`` and ``plans``, and serve as an independent statement of each
job's result in the test suite.  Shared steps are common table expressions,
so each statement is self-contained.
"""

from __future__ import annotations

_DOUBLES = ["production_kg", "backlog_kg", "relay_pct", "rain_mm", "weigh_hour", "kg_per_trip"]


def _nan_free(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


CLEAN_LOG_CTE = f"""
log_nan_free AS (
  SELECT site_id, day,
         {_nan_free("production_kg")} AS production_kg,
         {_nan_free("backlog_kg")} AS backlog_kg,
         harvesters, trips,
         {_nan_free("relay_pct")} AS relay_pct,
         {_nan_free("rain_mm")} AS rain_mm,
         {_nan_free("weigh_hour")} AS weigh_hour,
         {_nan_free("kg_per_trip")} AS kg_per_trip
  FROM daily_log
),
clean_log AS (
  SELECT *,
         CASE WHEN weigh_hour > 0 AND weigh_hour < 3 THEN weigh_hour + 24 ELSE weigh_hour END AS weigh_hour_adj,
         CAST(CASE WHEN rain_mm > 0 THEN 1 ELSE 0 END AS INTEGER) AS rain_flag
  FROM log_nan_free
  WHERE NOT (coalesce(production_kg = 0, false) AND coalesce(harvesters = 0, false))
)"""

DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?$"

CHECKED_CTE = rf"""
typed AS (
  SELECT *, regexp_replace(day, '^\s+|\s+$', '', 'g') AS day_trim FROM entries
),
text_day AS (
  SELECT *,
         CASE WHEN regexp_matches(day_trim, '{DAY_PATTERN}')
              THEN CAST(try_strptime(substr(day_trim, 1, 10), '%Y-%m-%d') AS DATE) END AS day_parsed
  FROM typed
),
checked_raw AS (
  SELECT seq, site_id, submitted_at,
         CASE WHEN day IS NULL THEN CAST(submitted_at AS DATE) + 1 ELSE day_parsed END AS day,
         day IS NOT NULL AND day_parsed IS NULL AS bad_day,
         coalesce({_nan_free("rain_mm")}, 0.0) AS rain_mm,
         coalesce(harvesters, 90) AS harvesters,
         coalesce(trips, 20) AS trips,
         coalesce({_nan_free("relay_pct")}, 37.0) AS relay_pct,
         coalesce({_nan_free("weigh_hour")}, 13.5) AS weigh_hour,
         coalesce({_nan_free("production_kg")}, 0.0) AS production_kg,
         coalesce({_nan_free("backlog_kg")}, 0.0) AS backlog_kg
  FROM text_day
),
checked AS (
  SELECT seq, site_id, submitted_at, day, rain_mm, harvesters, trips, relay_pct, weigh_hour, production_kg, backlog_kg,
         list_filter([
           CASE WHEN bad_day THEN 'day' END,
           CASE WHEN rain_mm < 0 THEN 'rain_mm' END,
           CASE WHEN harvesters < 0 THEN 'harvesters' END,
           CASE WHEN trips < 0 THEN 'trips' END,
           CASE WHEN relay_pct < 0 OR relay_pct > 100 THEN 'relay_pct' END,
           CASE WHEN weigh_hour < 0 OR weigh_hour > 24 THEN 'weigh_hour' END,
           CASE WHEN production_kg < 0 THEN 'production_kg' END,
           CASE WHEN backlog_kg < 0 THEN 'backlog_kg' END
         ], lambda x: x IS NOT NULL) AS violations
  FROM checked_raw
),
current_entries AS (
  SELECT site_id, day, max(seq) AS seq, min(seq) AS first_seq,
         arg_max(rain_mm, seq) AS rain_mm, arg_max(harvesters, seq) AS harvesters,
         arg_max(trips, seq) AS trips, arg_max(relay_pct, seq) AS relay_pct,
         arg_max(weigh_hour, seq) AS weigh_hour, arg_max(production_kg, seq) AS production_kg,
         arg_max(backlog_kg, seq) AS backlog_kg
  FROM checked
  WHERE len(violations) = 0
  GROUP BY site_id, day
)"""

_LOG_ORDER = ", ".join(
    f"{c} NULLS FIRST"
    for c in ["production_kg", "backlog_kg", "harvesters", "trips", "relay_pct", "rain_mm", "weigh_hour", "kg_per_trip"]
)


def _timeline_cte(name: str, corrected: bool) -> str:
    entry_filter = "WHERE production_kg > 0" if corrected else ""
    hour = "CASE WHEN weigh_hour > 0 AND weigh_hour < 3 THEN weigh_hour + 24 ELSE weigh_hour END" if corrected else "weigh_hour"
    return f"""
{name}_stack AS (
  SELECT site_id, day, production_kg, backlog_kg, harvesters, trips, relay_pct, rain_mm, weigh_hour, kg_per_trip,
         weigh_hour_adj, rain_flag, 0 AS source_rank
  FROM clean_log
  UNION ALL
  SELECT site_id, day, production_kg, backlog_kg, harvesters, trips, relay_pct, rain_mm,
         CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), {hour},
         CAST(CASE WHEN rain_mm > 0 THEN 1 ELSE 0 END AS INTEGER), 1
  FROM current_entries {entry_filter}
),
{name} AS (
  SELECT site_id, day, production_kg, backlog_kg, harvesters, trips, relay_pct, rain_mm, weigh_hour, kg_per_trip,
         weigh_hour_adj, rain_flag, CASE WHEN source_rank = 0 THEN 'log' ELSE 'entry' END AS source
  FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, day ORDER BY source_rank, {_LOG_ORDER}) AS rn
    FROM {name}_stack
  ) WHERE rn = 1
)"""


TIMELINE_CTES = "WITH " + ",".join([CLEAN_LOG_CTE, CHECKED_CTE, _timeline_cte("timeline", False)])
BOTH_TIMELINES_CTES = "WITH " + ",".join(
    [CLEAN_LOG_CTE, CHECKED_CTE, _timeline_cte("timeline", False), _timeline_cte("timeline_corrected", True)]
)
CORRECTED_TIMELINE_CTES = "WITH " + ",".join([CLEAN_LOG_CTE, CHECKED_CTE, _timeline_cte("timeline_corrected", True)])

DROP_IDLE_DAYS_SQL = """
SELECT * FROM daily_log
WHERE NOT (coalesce(production_kg = 0, false) AND coalesce(harvesters = 0, false))
"""

ADJUST_WEIGH_HOUR_SQL = """
SELECT site_id, day, weigh_hour,
       CASE WHEN isnan(weigh_hour) THEN NULL
            WHEN weigh_hour > 0 AND weigh_hour < 3 THEN weigh_hour + 24 ELSE weigh_hour END AS weigh_hour_adj
FROM daily_log
"""

FLAG_RAIN_SQL = """
SELECT site_id, day, rain_mm, CAST(CASE WHEN rain_mm > 0 AND NOT isnan(rain_mm) THEN 1 ELSE 0 END AS INTEGER) AS rain_flag
FROM daily_log
"""

CLEAN_DAILY_LOG_SQL = "WITH " + CLEAN_LOG_CTE + "\nSELECT * FROM clean_log"

PARSE_DAY_SQL = rf"""
WITH one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM entries) WHERE rn = 1
), typed AS (
  SELECT seq, day AS day_text, submitted_at, regexp_replace(day, '^\s+|\s+$', '', 'g') AS t FROM one
), parsed AS (
  SELECT *, CASE WHEN regexp_matches(t, '{DAY_PATTERN}')
                 THEN CAST(try_strptime(substr(t, 1, 10), '%Y-%m-%d') AS DATE) END AS text_day
  FROM typed
)
SELECT seq, day_text,
       CASE WHEN day_text IS NULL THEN CAST(submitted_at AS DATE) + 1 ELSE text_day END AS day,
       day_text IS NULL AS defaulted,
       day_text IS NULL OR text_day IS NOT NULL AS parsed
FROM parsed
"""

VALIDATE_ENTRIES_SQL = (
    "WITH "
    + CHECKED_CTE
    + """
SELECT seq, any_value(site_id) AS site_id, any_value(submitted_at) AS submitted_at, any_value(day) AS day,
       any_value(rain_mm) AS rain_mm, any_value(harvesters) AS harvesters, any_value(trips) AS trips,
       any_value(relay_pct) AS relay_pct, any_value(weigh_hour) AS weigh_hour,
       any_value(production_kg) AS production_kg, any_value(backlog_kg) AS backlog_kg,
       any_value(violations) AS violations, len(any_value(violations)) = 0 AS valid
FROM checked GROUP BY seq
"""
)

UPSERT_ENTRIES_SQL = "WITH " + CHECKED_CTE + "\nSELECT * FROM current_entries"

NEWEST_ENTRIES_FIRST_SQL = (
    "WITH "
    + CHECKED_CTE
    + """
SELECT site_id, day, first_seq, seq,
       CAST(row_number() OVER (PARTITION BY site_id ORDER BY first_seq DESC) AS INTEGER) AS position
FROM current_entries
"""
)

CONFORM_ENTRIES_SQL = (
    "WITH "
    + CHECKED_CTE
    + """
SELECT site_id, day, production_kg, backlog_kg, harvesters, trips, relay_pct, rain_mm,
       CAST(NULL AS DOUBLE) AS weigh_hour, CAST(NULL AS DOUBLE) AS kg_per_trip, weigh_hour AS weigh_hour_adj,
       CAST(CASE WHEN rain_mm > 0 THEN 1 ELSE 0 END AS INTEGER) AS rain_flag
FROM current_entries
"""
)

STACK_SOURCES_SQL = (
    "WITH "
    + ",".join([CLEAN_LOG_CTE, CHECKED_CTE])
    + """
SELECT site_id, day, production_kg, backlog_kg, harvesters, trips, relay_pct, rain_mm, weigh_hour, kg_per_trip,
       weigh_hour_adj, rain_flag, 0 AS source_rank
FROM clean_log
UNION ALL
SELECT site_id, day, production_kg, backlog_kg, harvesters, trips, relay_pct, rain_mm,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), weigh_hour,
       CAST(CASE WHEN rain_mm > 0 THEN 1 ELSE 0 END AS INTEGER), 1
FROM current_entries
"""
)

BUILD_TIMELINE_SQL = TIMELINE_CTES + "\nSELECT * FROM timeline"
BUILD_TIMELINE_CORRECTED_SQL = CORRECTED_TIMELINE_CTES + "\nSELECT * FROM timeline_corrected"

SEQUENCE_DAYS_SQL = (
    TIMELINE_CTES + "\nSELECT site_id, day, row_number() OVER (PARTITION BY site_id ORDER BY day) - 1 AS row_index FROM timeline"
)

DATE_LABEL_SQL = (
    "WITH "
    + CHECKED_CTE
    + """
SELECT site_id, day, strftime(day, '%d %b %Y') AS day_label, strftime(day, '%A, %d %b %Y') AS long_label,
       strftime(CAST(TIMESTAMP '2027-01-09 12:00:00' AS DATE) + 1, '%A, %d %b %Y') AS target_label
FROM current_entries
"""
)
