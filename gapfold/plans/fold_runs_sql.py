"""DuckDB reference queries for the jobs that process stored fold predictions."""

from gapfold.phone_use import LABEL
from gapfold.plans.shared_sql import LATEST_FOLD_PREDICTIONS, FOLDS, LABELS, MANIFESTS

FINALIZE_RUNS_SQL = f"""
WITH current_rows AS {LATEST_FOLD_PREDICTIONS},
announced AS (
    SELECT run_id, count(DISTINCT random_state) AS n_states,
           list([random_state, fold] ORDER BY random_state, fold) AS folds
    FROM (SELECT *, unnest(range(n_splits))::INT AS fold
          FROM (SELECT run_id, n_splits, unnest(random_states) AS random_state FROM {MANIFESTS}))
    GROUP BY ALL),
stored AS (SELECT run_id, list_sort(list(DISTINCT [random_state, fold])) AS folds FROM current_rows GROUP BY ALL),
per_id AS (
    SELECT run_id, split, id, label, avg(prediction) AS mean,
           bool_and(isfinite(prediction)) AND if(split = 'valid',
               label IS NOT NULL AND count(*) = n_states AND count(DISTINCT random_state) = n_states,
               count(*) = max(len(folds))) AS sound
    FROM current_rows JOIN (SELECT * FROM announced JOIN stored USING (run_id, folds)) USING (run_id)
    LEFT JOIN {LABELS} USING (id) GROUP BY run_id, split, id, label, n_states)
SELECT run_id, if(split = 'valid', 'oof', 'test') AS split, id, if(split = 'valid', label, NULL) AS {LABEL},
       mean AS prediction
FROM per_id QUALIFY bool_and(sound) OVER (PARTITION BY run_id)
"""

STORE_FOLD_PREDICTIONS_SQL = f"""
SELECT run_id, random_state, fold, written_at, count(*) FILTER (split = 'valid') AS n_valid,
       count(*) FILTER (split = 'test') AS n_test, count(*) FILTER (NOT isfinite(prediction)) AS n_not_finite,
       avg(prediction) FILTER (isfinite(prediction)) AS mean_prediction
FROM {LATEST_FOLD_PREDICTIONS} GROUP BY ALL
"""

RESUME_PLAN_SQL = f"""
WITH folds AS (
    SELECT run_id, random_state, fold,
           coalesce(list_contains(completed_folds, 'state' || random_state || '-fold' || fold), false) AS listed
    FROM (SELECT *, unnest(random_states) AS random_state FROM {MANIFESTS}
          WHERE n_splits = 5 AND status IN ('running', 'interrupted', 'failed')), {FOLDS}),
stored AS (
    SELECT run_id, random_state, fold, bool_and(isfinite(prediction)) AS finite,
           list(id ORDER BY id) FILTER (split = 'valid') AS valid_ids,
           list(id ORDER BY id) FILTER (split = 'test') AS test_ids
    FROM {LATEST_FOLD_PREDICTIONS} GROUP BY ALL),
due AS (
    SELECT random_state, fold, list(id ORDER BY id) AS due_ids FROM fold_assignments
    WHERE fold_set = 'classifier' GROUP BY ALL),
actions AS (
    SELECT run_id, random_state, fold, listed, coalesce(len(valid_ids), 0) AS n_valid,
           coalesce(len(test_ids), 0) AS n_test,
           CASE WHEN NOT listed THEN 'train'
                WHEN finite IS NULL THEN 'refuse_absent'
                WHEN valid_ids IS DISTINCT FROM due_ids
                  OR test_ids IS DISTINCT FROM (SELECT list(id ORDER BY id) FROM survey_test) THEN 'refuse_ids'
                WHEN NOT finite THEN 'refuse_values' ELSE 'keep' END AS action
    FROM folds LEFT JOIN stored USING (run_id, random_state, fold) LEFT JOIN due USING (random_state, fold))
SELECT *, bool_and(action NOT LIKE 'refuse%') OVER (PARTITION BY run_id) AS resumable FROM actions
"""
