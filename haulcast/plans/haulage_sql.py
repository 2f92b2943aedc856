"""Plain SQL statements of what the planning jobs return (DuckDB dialect).

``as_of`` is 2027-01-09 12:00:00, so the target day is 2027-01-10.
"""

from __future__ import annotations

from haulcast.operators.timeline_sql import CLEAN_LOG_CTE, TIMELINE_CTES

DEFAULT_PLAN_CTE = """
default_plan AS (
  SELECT site_id, 0.0 AS rain_mm,
         CAST(trunc(median(harvesters)) AS BIGINT) AS harvesters,
         CAST(trunc(median(trips)) AS BIGINT) AS trips,
         median(relay_pct) AS relay_pct,
         median(weigh_hour_adj) AS weigh_hour
  FROM clean_log GROUP BY site_id
)"""

CAPACITY_CTE = """
capacity AS (
  SELECT site_id, median(kg_per_trip) FILTER (WHERE kg_per_trip > 0) AS capacity_kg FROM clean_log GROUP BY site_id
)"""

# Appended after a WITH list that already defines clean_log.
RESOLVE_PLAN_CTES = (
    ","
    + DEFAULT_PLAN_CTE
    + """,
latest_plan AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY planned_at DESC, plan_id DESC) AS rn
    FROM plans WHERE target_day = CAST(TIMESTAMP '2027-01-09 12:00:00' AS DATE) + 1
  ) WHERE rn = 1
),
resolved AS (
  SELECT s.site_id, CAST(TIMESTAMP '2027-01-09 12:00:00' AS DATE) + 1 AS target_day,
         coalesce(p.rain_mm, d.rain_mm) AS rain_mm,
         coalesce(p.harvesters, d.harvesters) AS harvesters,
         coalesce(p.trips, d.trips) AS trips,
         coalesce(p.relay_pct, d.relay_pct) AS relay_pct,
         coalesce(p.weigh_hour, d.weigh_hour) AS weigh_hour,
         p.site_id IS NOT NULL AS from_plan
  FROM (SELECT DISTINCT site_id FROM daily_log) s
  LEFT JOIN default_plan d USING (site_id)
  LEFT JOIN latest_plan p USING (site_id)
)"""
)

DEFAULT_PLAN_SQL = "WITH " + CLEAN_LOG_CTE + "," + DEFAULT_PLAN_CTE + "\nSELECT * FROM default_plan"
TRIP_CAPACITY_SQL = "WITH " + CLEAN_LOG_CTE + "," + CAPACITY_CTE + "\nSELECT * FROM capacity"
RESOLVE_PLAN_SQL = "WITH " + CLEAN_LOG_CTE + RESOLVE_PLAN_CTES + "\nSELECT * FROM resolved"

_FLEET = (
    TIMELINE_CTES
    + ","
    + CAPACITY_CTE
    + """,
fleet AS (
  SELECT t.*, c.capacity_kg,
         CASE WHEN t.production_kg IS NULL THEN NULL
              WHEN c.capacity_kg > 0 THEN CAST(ceil(t.production_kg / c.capacity_kg) AS BIGINT)
              ELSE CAST(0 AS BIGINT) END AS trips_needed
  FROM timeline t LEFT JOIN capacity c USING (site_id)
)"""
)

TRIPS_NEEDED_SQL = _FLEET + "\nSELECT site_id, day, production_kg, capacity_kg, trips_needed FROM fleet"
TRIP_GAP_SQL = _FLEET + "\nSELECT site_id, day, trips, trips_needed, trips - trips_needed AS trip_gap, trips - trips_needed >= 0 AS enough FROM fleet"
EXPECTED_BACKLOG_SQL = (
    _FLEET
    + """
SELECT site_id, day, trips_needed,
       CASE WHEN production_kg IS NULL OR trips IS NULL THEN NULL
            WHEN capacity_kg > 0 THEN greatest(0.0, (trips_needed - trips) * capacity_kg)
            ELSE 0.0 END AS expected_backlog_kg
FROM fleet
"""
)

BACKLOG_STATUS_SQL = (
    TIMELINE_CTES
    + """,
b AS (SELECT site_id, day, backlog_kg, CASE WHEN isnan(backlog_kg) THEN NULL ELSE backlog_kg END AS v FROM timeline)
SELECT site_id, day, backlog_kg,
       CASE WHEN v IS NULL THEN NULL WHEN v <= 0 THEN 'zero' WHEN v < 10000 THEN 'safe' WHEN v < 25000 THEN 'attention' ELSE 'critical' END AS level,
       CASE WHEN v IS NULL THEN NULL WHEN v <= 0 THEN 'green' WHEN v < 10000 THEN 'green' WHEN v < 25000 THEN 'yellow' ELSE 'red' END AS color,
       CASE WHEN v IS NULL THEN NULL WHEN v <= 0 THEN 'All fruit hauled'
            WHEN v < 10000 THEN format('{:,.0f}', v) || ' kg - within limits'
            WHEN v < 25000 THEN format('{:,.0f}', v) || ' kg - consider more trucks'
            ELSE format('{:,.0f}', v) || ' kg - act now' END AS message
FROM b
"""
)

WEEKLY_FLEET_CHECK_SQL = (
    _FLEET
    + """,
day_plans AS (
  SELECT site_id, target_day AS day, trips AS planned_trips FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, target_day ORDER BY planned_at DESC, plan_id DESC) AS rn FROM plans
  ) WHERE rn = 1
)
SELECT f.site_id, CAST(isoyear(f.day) AS INTEGER) AS iso_year, CAST(weekofyear(f.day) AS INTEGER) AS iso_week,
       count(*) AS days, count(p.planned_trips) AS planned_days, sum(f.trips) AS trips_run,
       sum(p.planned_trips) AS trips_planned, sum(f.trips_needed) AS trips_needed,
       count(*) FILTER (WHERE p.planned_trips < f.trips_needed) AS short_days
FROM fleet f LEFT JOIN day_plans p ON f.site_id = p.site_id AND f.day = p.day
WHERE f.production_kg IS NOT NULL AND (f.source = 'log' OR f.production_kg > 0)
GROUP BY 1, 2, 3
"""
)

PLAN_ACCURACY_SQL = (
    TIMELINE_CTES
    + """,
day_plans AS (
  SELECT site_id, target_day AS day, harvesters AS plan_harvesters, trips AS plan_trips FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, target_day ORDER BY planned_at DESC, plan_id DESC) AS rn FROM plans
  ) WHERE rn = 1
),
j AS (SELECT t.*, p.plan_harvesters, p.plan_trips FROM timeline t JOIN day_plans p ON t.site_id = p.site_id AND t.day = p.day
      WHERE t.source = 'log')
SELECT site_id, count(*) AS planned_days,
       avg(abs(plan_harvesters - harvesters)) AS harvesters_mae,
       avg(abs(plan_trips - trips)) AS trips_mae,
       CASE WHEN count(*) FILTER (WHERE plan_trips IS NOT NULL AND trips IS NOT NULL) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE plan_trips >= trips)
                 / count(*) FILTER (WHERE plan_trips IS NOT NULL AND trips IS NOT NULL) * 100 END AS trips_met_pct
FROM j GROUP BY site_id
"""
)
