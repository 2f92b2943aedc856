"""Plain SQL statements of the retrain-registry reports (DuckDB dialect)."""

from __future__ import annotations

RUN_SCORES_CTES = """
WITH scored AS (
  SELECT run_id, sc.model AS model, CASE WHEN isnan(sc.r2) THEN NULL ELSE sc.r2 END AS r2
  FROM (SELECT run_id, unnest(scores) AS sc FROM model_runs)
  WHERE sc IS NOT NULL
),
best AS (
  SELECT run_id, model, r2 FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id
      ORDER BY r2 DESC, CASE model WHEN 'ridge' THEN 0 WHEN 'forest' THEN 1 WHEN 'boosted' THEN 2 ELSE 3 END, model
    ) AS rn
    FROM scored WHERE r2 IS NOT NULL
  ) WHERE rn = 1
)"""

PICK_BEST_SQL = (
    RUN_SCORES_CTES
    + """
SELECT m.run_id, b.model AS best_model, b.r2 AS best_r2 FROM model_runs m LEFT JOIN best b USING (run_id)
"""
)

MODEL_LEADERBOARD_SQL = (
    RUN_SCORES_CTES
    + """,
per_model AS (SELECT run_id, model, max(r2) AS r2 FROM scored GROUP BY run_id, model)
SELECT p.run_id, p.model, p.r2, coalesce(p.model = b.model, false) AS active,
       strftime(m.trained_at, '%Y-%m-%dT%H:%M') AS trained_label
FROM per_model p JOIN model_runs m USING (run_id) LEFT JOIN best b USING (run_id)
"""
)
