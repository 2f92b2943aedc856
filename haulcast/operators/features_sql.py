"""Plain SQL statements of what the feature jobs return (DuckDB dialect).

See :mod:`haulcast.operators.timeline_sql` for the shared steps.
"""

from __future__ import annotations

from haulcast.operators.timeline_sql import BOTH_TIMELINES_CTES, CORRECTED_TIMELINE_CTES, TIMELINE_CTES
from haulcast.plans.haulage_sql import RESOLVE_PLAN_CTES

_W = "PARTITION BY site_id ORDER BY day"


def _lag(col: str, k: int) -> str:
    return f"lag({col}, {k}) OVER ({_W})"


def _mean(col: str, first: int, last: int, n: int) -> str:
    frame = f"({_W} ROWS BETWEEN {_bound(first)} AND {_bound(last)})"
    return f"CASE WHEN count({col}) OVER {frame} = {n} THEN avg({col}) OVER {frame} END"


def _bound(k: int) -> str:
    if k == 0:
        return "CURRENT ROW"
    return f"{-k} PRECEDING" if k < 0 else f"{k} FOLLOWING"


LAG_COLUMNS = ",\n".join(
    f"{_lag(src, k)} AS {name}_lag{k}" for name, src in [("production", "production_kg"), ("backlog", "backlog_kg")] for k in (1, 2, 3)
)
ROLL_COLUMNS = ",\n".join(
    f"{_mean(src, -n, -1, n)} AS {name}_roll{n}" for name, src in [("production", "production_kg"), ("backlog", "backlog_kg")] for n in (3, 7)
)
CALENDAR_COLUMNS = "CAST(month(day) AS INTEGER) AS month, CAST(weekofyear(day) AS INTEGER) AS iso_week, CAST(isodow(day) - 1 AS INTEGER) AS weekday"


def _features_cte(name: str, source: str, corrected: bool) -> str:
    log = f"ln(1 + {_lag('production_kg', 1)})" if corrected else "ln(1 + production_kg)"
    return f""",
{name} AS (
  SELECT *, {LAG_COLUMNS}, {ROLL_COLUMNS}, {CALENDAR_COLUMNS}, {log} AS log_production
  FROM {source}
)"""


FEATURE_TABLE_CTES = TIMELINE_CTES + _features_cte("features", "timeline", False)
FEATURE_TABLE_CORRECTED_CTES = CORRECTED_TIMELINE_CTES + _features_cte("features", "timeline_corrected", True)

FEATURE_TABLE_SQL = FEATURE_TABLE_CTES + "\nSELECT * FROM features"
FEATURE_TABLE_CORRECTED_SQL = FEATURE_TABLE_CORRECTED_CTES + "\nSELECT * FROM features"

ADD_LAGS_SQL = TIMELINE_CTES + f"\nSELECT site_id, day, {LAG_COLUMNS} FROM timeline"
ADD_TRAILING_MEANS_SQL = TIMELINE_CTES + f"\nSELECT site_id, day, {ROLL_COLUMNS} FROM timeline"
ADD_CALENDAR_SQL = TIMELINE_CTES + f"\nSELECT site_id, day, {CALENDAR_COLUMNS} FROM timeline"
ADD_LOG_PRODUCTION_SQL = (
    TIMELINE_CTES
    + f"\nSELECT site_id, day, ln(1 + production_kg) AS log_production, ln(1 + {_lag('production_kg', 1)}) AS log_production_prev FROM timeline"
)

LATEST_ROW_SQL = (
    TIMELINE_CTES
    + """
SELECT site_id, day, production_kg, backlog_kg, source FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY day DESC) AS rn FROM timeline
) WHERE rn = 1
"""
)

FEATURE_NAMES = [
    "harvesters", "relay_pct", "rain_mm", "trips", "weigh_hour_adj", "rain_flag",
    "production_lag1", "production_lag2", "production_lag3", "backlog_lag1", "backlog_lag2", "backlog_lag3",
    "production_roll3", "production_roll7", "backlog_roll3", "backlog_roll7",
    "month", "iso_week", "weekday", "log_production",
]
_ALL_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in ["day", *FEATURE_NAMES, "production_kg"])

TRAINING_ROWS_CTE = f""",
training AS (
  SELECT site_id, day, {", ".join(FEATURE_NAMES)}, production_kg FROM features WHERE {_ALL_PRESENT}
)"""

TRAINING_ROWS_SQL = FEATURE_TABLE_CTES + TRAINING_ROWS_CTE + "\nSELECT * FROM training"

TRAINING_READINESS_SQL = (
    FEATURE_TABLE_CTES
    + TRAINING_ROWS_CTE
    + """
SELECT t.site_id, t.n AS timeline_rows, CAST(coalesce(c.n, 0) AS BIGINT) AS complete_rows, coalesce(c.n, 0) >= 20 AS ready
FROM (SELECT site_id, count(*) AS n FROM timeline GROUP BY site_id) t
LEFT JOIN (SELECT site_id, count(*) AS n FROM training GROUP BY site_id) c USING (site_id)
"""
)

R2_BY_GROUP_SQL = (
    FEATURE_TABLE_CTES
    + TRAINING_ROWS_CTE
    + """
SELECT site_id, n,
       CASE WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2
FROM (
  SELECT t.site_id, count(*) AS n, sum((production_kg - production_roll7) ^ 2) AS sse,
         sum((production_kg - m) ^ 2) AS sst
  FROM training t JOIN (SELECT site_id, avg(production_kg) AS m FROM training GROUP BY site_id) a USING (site_id)
  GROUP BY t.site_id
)
"""
)

TIME_FOLDS_SQL = (
    FEATURE_TABLE_CTES
    + TRAINING_ROWS_CTE
    + """,
days AS (SELECT day, row_number() OVER (ORDER BY day) - 1 AS i FROM (SELECT DISTINCT day FROM training)),
size AS (SELECT count(*) AS n, count(*) // 6 AS t FROM days),
folds AS (SELECT CAST(f AS INTEGER) AS fold FROM range(0, 5) r(f))
SELECT tr.site_id, tr.day, folds.fold,
       CASE WHEN d.i < size.n - (5 - folds.fold) * size.t THEN 'train' ELSE 'test' END AS role
FROM training tr JOIN days d USING (day) CROSS JOIN size CROSS JOIN folds
WHERE d.i < size.n - (4 - folds.fold) * size.t
"""
)

STANDARDIZE_SQL = (
    FEATURE_TABLE_CTES
    + TRAINING_ROWS_CTE
    + """,
long AS (
  UNPIVOT (SELECT site_id, day, """
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURE_NAMES)
    + """ FROM training)
  ON """
    + ", ".join(FEATURE_NAMES)
    + """ INTO NAME feature VALUE value
),
stats AS (SELECT feature, avg(value) AS m, stddev_pop(value) AS s FROM long GROUP BY feature)
SELECT site_id, day, feature, value, CASE WHEN s = 0 THEN 0.0 ELSE (value - m) / s END AS z
FROM long JOIN stats USING (feature)
"""
)


def _scoring_sql(corrected: bool) -> str:
    target = "CAST(TIMESTAMP '2027-01-09 12:00:00' AS DATE) + 1"
    if corrected:
        state = f"""
state AS (
  SELECT * FROM (
    SELECT site_id, day,
           production_kg AS production_lag1, {_lag('production_kg', 1)} AS production_lag2, {_lag('production_kg', 2)} AS production_lag3,
           backlog_kg AS backlog_lag1, {_lag('backlog_kg', 1)} AS backlog_lag2, {_lag('backlog_kg', 2)} AS backlog_lag3,
           {_mean('production_kg', -2, 0, 3)} AS production_roll3, {_mean('production_kg', -6, 0, 7)} AS production_roll7,
           {_mean('backlog_kg', -2, 0, 3)} AS backlog_roll3, {_mean('backlog_kg', -6, 0, 7)} AS backlog_roll7,
           ln(1 + production_kg) AS log_production,
           row_number() OVER (PARTITION BY site_id ORDER BY day DESC) AS rn
    FROM timeline_corrected WHERE day < {target}
  ) WHERE rn = 1
)"""
        hour = "CASE WHEN p.weigh_hour > 0 AND p.weigh_hour < 3 THEN p.weigh_hour + 24 ELSE p.weigh_hour END"
        ctes = CORRECTED_TIMELINE_CTES
    else:
        state = """
state AS (
  SELECT * FROM (
    SELECT site_id, day,
           production_kg AS production_lag1, production_lag1 AS production_lag2, production_lag2 AS production_lag3,
           backlog_kg AS backlog_lag1, backlog_lag1 AS backlog_lag2, backlog_lag2 AS backlog_lag3,
           production_roll3, production_roll7, backlog_roll3, backlog_roll7, log_production,
           row_number() OVER (PARTITION BY site_id ORDER BY day DESC) AS rn
    FROM features
  ) WHERE rn = 1
)"""
        hour = "p.weigh_hour"
        ctes = FEATURE_TABLE_CTES
    return (
        ctes
        + RESOLVE_PLAN_CTES
        + ","
        + state
        + f"""
SELECT p.site_id, p.target_day, p.harvesters, p.relay_pct, p.rain_mm, p.trips, {hour} AS weigh_hour_adj,
       CAST(CASE WHEN p.rain_mm > 0 THEN 1 ELSE 0 END AS INTEGER) AS rain_flag,
       s.production_lag1, s.production_lag2, s.production_lag3, s.backlog_lag1, s.backlog_lag2, s.backlog_lag3,
       s.production_roll3, s.production_roll7, s.backlog_roll3, s.backlog_roll7,
       CAST(month(p.target_day) AS INTEGER) AS month, CAST(weekofyear(p.target_day) AS INTEGER) AS iso_week,
       CAST(isodow(p.target_day) - 1 AS INTEGER) AS weekday, s.log_production
FROM resolved p LEFT JOIN state s USING (site_id)
"""
    )


NEXT_DAY_FEATURES_SQL = _scoring_sql(corrected=False)
NEXT_DAY_FEATURES_CORRECTED_SQL = _scoring_sql(corrected=True)

ATTACH_LATEST_SQL = (
    BOTH_TIMELINES_CTES
    + RESOLVE_PLAN_CTES
    + """
SELECT r.site_id, r.target_day, a.last_day, b.last_day_before,
       CAST(r.target_day - b.last_day_before AS INTEGER) AS days_back
FROM resolved r
LEFT JOIN (SELECT site_id, max(day) AS last_day FROM timeline GROUP BY site_id) a USING (site_id)
LEFT JOIN (SELECT site_id, max(day) AS last_day_before FROM timeline_corrected
           WHERE day < CAST(TIMESTAMP '2027-01-09 12:00:00' AS DATE) + 1 GROUP BY site_id) b USING (site_id)
"""
)
