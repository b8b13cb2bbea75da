"""DuckDB reference queries for the prediction checks."""

from gapfold.phone_use import LABEL, BEST_RUN_ID


def _join_expected_ids_sql(test_table: str) -> str:
    """Build a subquery that full-outer-joins stored predictions with the expected ids on run, split and id."""
    return f"""(
    SELECT * FROM (SELECT run_id, split, id, prediction, count(*) AS copies FROM run_predictions GROUP BY ALL)
    FULL JOIN (
        SELECT run_id, split, id, true AS due FROM (SELECT DISTINCT run_id, split FROM run_predictions)
        JOIN (SELECT 'oof' AS split, id FROM survey_train UNION ALL SELECT 'test', id FROM {test_table}) USING (split)
    ) USING (run_id, split, id))"""


CHECK_PREDICTIONS_SQL = f"""
SELECT run_id, split, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_duplicates,
       count(*) FILTER (NOT isfinite(prediction)) AS n_not_finite,
       count(*) FILTER (isfinite(prediction) AND (prediction < 0 OR prediction > 1)) AS n_out_of_range,
       count(*) FILTER (copies IS NULL) AS n_missing_ids, count(*) FILTER (due IS NULL) AS n_extra_ids,
       n_duplicates + n_not_finite + n_out_of_range + n_missing_ids + n_extra_ids = 0 AS valid
FROM {_join_expected_ids_sql("submission_template")} GROUP BY run_id, split
"""

ID_SET_DIFF_SQL = f"""
SELECT run_id, split, count(*) FILTER (copies IS NULL) AS n_missing, count(*) FILTER (due IS NULL) AS n_extra,
       coalesce(min(id, 5) FILTER (copies IS NULL), []) AS first_missing,
       coalesce(min(id, 5) FILTER (due IS NULL), []) AS first_extra
FROM {_join_expected_ids_sql("survey_test")} GROUP BY run_id, split HAVING n_missing + n_extra > 0
"""

RUN_COMPATIBILITY_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM run_predictions), lead AS (SELECT * FROM p WHERE run_id = '{BEST_RUN_ID}'),
counts AS (
    SELECT p.run_id, count(lead.id) AS n_common, (SELECT count(*) FROM lead) - count(lead.id) AS n_only_first,
           count(*) - count(lead.id) AS n_only_other, count(*) FILTER (p.{LABEL} <> lead.{LABEL}) AS n_label_conflicts,
           count(lead.id) FILTER (NOT isfinite(p.prediction) OR NOT isfinite(lead.prediction)) AS n_not_finite
    FROM p LEFT JOIN lead ON lead.split = p.split AND lead.id = p.id
    WHERE p.run_id <> '{BEST_RUN_ID}' GROUP BY p.run_id)
SELECT *, n_common > 0 AND n_only_first + n_only_other + n_label_conflicts + n_not_finite = 0 AS compatible FROM counts
"""
