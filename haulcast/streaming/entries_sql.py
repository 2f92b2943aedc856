"""Plain SQL statements of what the streaming jobs store (DuckDB dialect).

The stream's final tables do not depend on how submissions were split into
batches, so each equals a batch statement over the whole entries table.
"""

from __future__ import annotations

from haulcast.operators.reports_sql import PERIOD_SUMMARY_SQL
from haulcast.operators.timeline_sql import CHECKED_CTE, UPSERT_ENTRIES_SQL

# Final current-entry table of the stream.
STREAM_ENTRIES_SQL = UPSERT_ENTRIES_SQL

# Submissions that trigger a retrain: valid, with positive actual production, once per seq.
RETRAIN_TRIGGERS_SQL = (
    "WITH "
    + CHECKED_CTE
    + """
SELECT seq, any_value(site_id) AS site_id, any_value(day) AS day, any_value(production_kg) AS production_kg
FROM checked WHERE len(violations) = 0 AND production_kg > 0 GROUP BY seq
"""
)

# Final stored summary after every batch has been refreshed.
REFRESHED_SUMMARY_SQL = PERIOD_SUMMARY_SQL
