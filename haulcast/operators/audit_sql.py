"""Plain SQL statements of what the audit jobs return, in DuckDB's dialect (see ``timeline_sql``)."""

from __future__ import annotations

from haulcast.operators.timeline_sql import CHECKED_CTE, CLEAN_LOG_CTE
from haulcast.schema import LOG_VALUE_COLUMNS


def _listed(condition: str) -> str:
    """The value columns for which ``condition``, written with {c}, holds."""
    cases = ", ".join(f"CASE WHEN {condition.format(c=c)} THEN '{c}' END" for c in LOG_VALUE_COLUMNS)
    return f"list_filter([{cases}], lambda x: x IS NOT NULL)"


AUDIT_DAILY_LOG_SQL = f"""
WITH {CLEAN_LOG_CTE},
by_day AS (
  SELECT site_id, day,
         {_listed("count(DISTINCT {c}) + (count({c}) < count(*))::INT > 1")} AS differing,
         {_listed("count({c}) < count(*)")} AS missing,
         {_listed("bool_or({c} < 0 OR ('{c}' = 'relay_pct' AND {c} > 100) OR ('{c}' = 'weigh_hour' AND {c} > 24))")} AS beyond
  FROM log_nan_free GROUP BY site_id, day
),
typical AS (SELECT site_id, median(production_kg) AS typical FROM log_nan_free WHERE production_kg > 0 GROUP BY site_id),
spans AS (SELECT site_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily_log GROUP BY site_id)
SELECT site_id, day, 'missing_day' AS problem, []::VARCHAR[] AS affected FROM spans ANTI JOIN daily_log USING (site_id, day)
UNION ALL
SELECT DISTINCT site_id, day, 'repeated_row', []::VARCHAR[] FROM (
  SELECT site_id, day FROM log_nan_free GROUP BY site_id, day, {", ".join(LOG_VALUE_COLUMNS)} HAVING count(*) > 1)
UNION ALL SELECT site_id, day, 'conflicting_rows', differing FROM by_day WHERE len(differing) > 0
UNION ALL SELECT site_id, day, 'missing_value', missing FROM by_day WHERE len(missing) > 0
UNION ALL SELECT site_id, day, 'out_of_limits', beyond FROM by_day WHERE len(beyond) > 0
UNION ALL
SELECT DISTINCT site_id, day, 'suspect_production', ['production_kg']
FROM log_nan_free JOIN typical USING (site_id) WHERE production_kg > 5 * typical
"""

RECONCILE_ACTUALS_SQL = f"""
WITH {CLEAN_LOG_CTE}, {CHECKED_CTE},
entered AS (
  SELECT site_id, day, nullif(production_kg, 0) AS entry_production_kg,
         CASE WHEN production_kg <> 0 THEN backlog_kg END AS entry_backlog_kg
  FROM current_entries WHERE day < DATE '2027-01-09'
),
logged AS (
  SELECT site_id, day, min(production_kg) AS log_production_kg, min(backlog_kg) AS log_backlog_kg
  FROM log_nan_free GROUP BY site_id, day
)
SELECT site_id, day, entry_production_kg, log_production_kg,
       entry_production_kg - log_production_kg AS production_diff_kg, entry_backlog_kg, log_backlog_kg,
       CASE WHEN coalesce(entry_production_kg, log_production_kg) IS NULL THEN 'open'
            WHEN entry_production_kg IS NULL THEN 'log_only'
            WHEN log_production_kg IS NULL THEN 'entry_only'
            WHEN entry_production_kg = log_production_kg AND coalesce(entry_backlog_kg = log_backlog_kg, true) THEN 'agree'
            ELSE 'differ' END AS status
FROM entered LEFT JOIN logged USING (site_id, day)
"""
