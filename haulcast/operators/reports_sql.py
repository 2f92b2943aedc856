"""Plain SQL statements of what the report jobs return (DuckDB dialect).

``as_of`` is 2027-01-09 12:00:00; a day is in the trailing window when its
midnight is at or after ``as_of`` minus 30 days.
"""

from __future__ import annotations

from haulcast.operators.timeline_sql import CHECKED_CTE, TIMELINE_CTES
from haulcast.plans.haulage_sql import CAPACITY_CTE

_IN_WINDOW = "CAST(day AS TIMESTAMP) >= TIMESTAMP '2027-01-09 12:00:00' - INTERVAL 30 DAY"

PERIOD_CTES = (
    TIMELINE_CTES
    + f""",
period AS (
  SELECT site_id, day, production_kg, backlog_kg FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY day DESC) AS rn,
           max(CASE WHEN {_IN_WINDOW} THEN 1 ELSE 0 END) OVER (PARTITION BY site_id) AS has_recent
    FROM timeline
  ) WHERE {_IN_WINDOW} OR (has_recent = 0 AND rn <= 30)
),
summary AS (
  SELECT site_id,
         count(*) FILTER (WHERE production_kg > 0) AS productive_days,
         coalesce(avg(production_kg) FILTER (WHERE production_kg > 0), 0.0) AS mean_production_kg,
         coalesce(sum(production_kg) FILTER (WHERE production_kg > 0), 0.0) AS total_production_kg,
         count(*) FILTER (WHERE production_kg > 0 AND backlog_kg = 0) AS zero_backlog_days,
         CASE WHEN count(*) FILTER (WHERE production_kg > 0) = 0 THEN 0.0
              ELSE count(*) FILTER (WHERE production_kg > 0 AND backlog_kg = 0) / count(*) FILTER (WHERE production_kg > 0) * 100 END
           AS zero_backlog_pct,
         avg(backlog_kg) FILTER (WHERE production_kg > 0) AS mean_backlog_kg
  FROM period GROUP BY site_id
)"""
)

TRAILING_DAYS_SQL = TIMELINE_CTES + f"\nSELECT site_id, day, production_kg, backlog_kg FROM timeline WHERE {_IN_WINDOW}"
LAST_ROWS_SQL = (
    TIMELINE_CTES
    + """
SELECT site_id, day, production_kg, backlog_kg FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY day DESC) AS rn FROM timeline
) WHERE rn <= 30
"""
)
RECENT_PERIOD_SQL = PERIOD_CTES + "\nSELECT * FROM period"
PRODUCTIVE_DAYS_SQL = PERIOD_CTES + "\nSELECT * FROM period WHERE production_kg > 0"
PERIOD_SUMMARY_SQL = PERIOD_CTES + "\nSELECT * FROM summary"
MEAN_PRODUCTION_SQL = PERIOD_CTES + "\nSELECT site_id, mean_production_kg FROM summary"
ZERO_BACKLOG_DAYS_SQL = PERIOD_CTES + "\nSELECT site_id, zero_backlog_days, zero_backlog_pct FROM summary"
MEAN_BACKLOG_SQL = PERIOD_CTES + "\nSELECT site_id, mean_backlog_kg FROM summary"
TOTAL_PRODUCTION_SQL = PERIOD_CTES + "\nSELECT site_id, total_production_kg FROM summary"
HAS_BACKLOG_DATA_SQL = PERIOD_CTES + "\nSELECT site_id, count(backlog_kg) > 0 AS has_backlog FROM period GROUP BY site_id"
BACKLOG_TRACKER_SQL = (
    PERIOD_CTES
    + """
SELECT p.site_id, p.day, p.production_kg / 1000 AS production_t,
       CASE WHEN h.has THEN p.backlog_kg / 1000 END AS backlog_t, h.has AS has_backlog,
       0.0 AS zero_line_t, 10.0 AS warn_line_t, 25.0 AS critical_line_t
FROM period p JOIN (SELECT site_id, count(backlog_kg) > 0 AS has FROM period GROUP BY site_id) h USING (site_id)
"""
)
TO_TONNES_SQL = (
    PERIOD_CTES
    + """
SELECT t.site_id, t.day, t.production_kg / 1000 AS production_t, t.backlog_kg / 1000 AS backlog_t,
       s.total_production_kg / 1000000 AS total_kt
FROM timeline t JOIN summary s USING (site_id)
"""
)
NUMBER_LABEL_SQL = (
    PERIOD_CTES
    + ","
    + CAPACITY_CTE.replace("FROM clean_log", "FROM clean_log")
    + """
SELECT s.site_id,
       format('{:.1f}', s.mean_production_kg / 1000) AS mean_production_label,
       format('{:.0f}', s.zero_backlog_pct) || '%' AS zero_pct_label,
       CASE WHEN s.mean_backlog_kg IS NULL THEN NULL ELSE format('{:.1f}', s.mean_backlog_kg / 1000) END AS mean_backlog_label,
       format('{:.2f}', s.total_production_kg / 1000000) AS total_label,
       CASE WHEN c.capacity_kg IS NULL THEN NULL ELSE format('{:,.0f}', c.capacity_kg) END AS capacity_label
FROM summary s LEFT JOIN capacity c USING (site_id)
"""
)

ENTRY_REPORT_SQL = (
    "WITH "
    + CHECKED_CTE
    + """
SELECT site_id AS "Site Id",
       CAST(row_number() OVER (PARTITION BY site_id ORDER BY first_seq DESC) AS INTEGER) AS "Position",
       strftime(day, '%d %b %Y') AS "Day", rain_mm AS "Rain Mm", harvesters AS "Harvesters", trips AS "Trips",
       relay_pct AS "Relay Pct", weigh_hour AS "Weigh Hour", production_kg AS "Production Kg", backlog_kg AS "Backlog Kg"
FROM current_entries
"""
)

WEEKLY_BACKLOG_TREND_SQL = (
    TIMELINE_CTES
    + """
SELECT site_id, CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(weekofyear(day) AS INTEGER) AS iso_week,
       min(day) AS first_day, count(*) FILTER (WHERE source = 'log' OR production_kg > 0) AS days,
       count(*) FILTER (WHERE production_kg > 0) AS productive_days,
       coalesce(sum(production_kg) FILTER (WHERE production_kg > 0), 0.0) AS production_kg,
       count(*) FILTER (WHERE (source = 'log' OR production_kg > 0) AND backlog_kg <= 0) AS zero_backlog_days,
       count(*) FILTER (WHERE (source = 'log' OR production_kg > 0) AND backlog_kg > 0 AND backlog_kg < 10000) AS safe_days,
       count(*) FILTER (WHERE (source = 'log' OR production_kg > 0) AND backlog_kg >= 10000 AND backlog_kg < 25000) AS attention_days,
       count(*) FILTER (WHERE (source = 'log' OR production_kg > 0) AND backlog_kg >= 25000) AS critical_days,
       max(backlog_kg) AS max_backlog_kg
FROM timeline GROUP BY 1, 2, 3
"""
)

SITE_RANKING_SQL = (
    TIMELINE_CTES
    + """,
weekly AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, site_id, count(*) AS productive_days,
         count(*) FILTER (WHERE backlog_kg = 0) AS zero_backlog_days
  FROM timeline WHERE production_kg > 0 GROUP BY 1, 2
)
SELECT *, zero_backlog_days / productive_days * 100 AS zero_backlog_pct,
       rank() OVER (PARTITION BY week_start ORDER BY zero_backlog_days / productive_days) AS visit_rank
FROM weekly
"""
)

RAIN_IMPACT_SQL = (
    TIMELINE_CTES
    + """
SELECT site_id,
       CASE WHEN coalesce(rain_mm > 0, false) = false THEN 'dry' WHEN rain_mm <= 10 THEN 'light'
            WHEN rain_mm <= 30 THEN 'heavy' ELSE 'storm' END AS rain_band,
       count(*) FILTER (WHERE source = 'log' OR production_kg > 0) AS days,
       count(*) FILTER (WHERE production_kg > 0) AS productive_days,
       avg(production_kg) FILTER (WHERE production_kg > 0) AS mean_production_kg,
       avg(backlog_kg) FILTER (WHERE production_kg > 0) AS mean_backlog_kg
FROM timeline GROUP BY 1, 2
"""
)
