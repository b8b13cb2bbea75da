"""DuckDB reference queries for the run metrics."""

from gapfold.plans.shared_sql import MANIFESTS, SCORED_OOF, TEST_PATTERNS, auc

RUN_AUC_SUMMARY_SQL = f"""
WITH scored AS {SCORED_OOF},
finite AS (
    SELECT run_id, count(*) AS n_finite, min(prediction) AS pred_min, max(prediction) AS pred_max,
           avg(prediction) AS pred_mean, stddev_pop(prediction) AS pred_std
    FROM scored WHERE isfinite(prediction) GROUP BY ALL)
SELECT run_id, n, n / (SELECT count(*) FROM survey_train) AS coverage, n - coalesce(n_finite, 0) AS n_not_finite, auc,
       if(n = n_finite, COLUMNS('^pred_'), NULL)
FROM {auc("scored", "run_id")} LEFT JOIN finite USING (run_id)
"""

_SLICES = "['overall', 'core_complete', 'core_incomplete', 'top3_incomplete']"

COMPLETENESS_SLICE_AUC_SQL = f"""
WITH tagged AS (
    SELECT *, unnest({_SLICES}) AS slice,
           unnest([true, pattern = '11111', pattern <> '11111', NOT starts_with(pattern, '111')]) AS belongs
    FROM {SCORED_OOF})
SELECT run_id, slice, coalesce(n, 0) AS n, auc
FROM (SELECT DISTINCT run_id, slice FROM tagged)
LEFT JOIN {auc("(SELECT * FROM tagged WHERE belongs)", "run_id, slice")} USING (run_id, slice)
"""

OBSERVED_COUNT_AUC_SQL = f"""
WITH scored AS (SELECT *, length(replace(pattern, '0', ''))::INT AS observed_count FROM {SCORED_OOF})
SELECT run_id, observed_count, coalesce(n, 0) AS n, auc
FROM (SELECT run_id, unnest(range(6))::INT AS observed_count FROM (SELECT DISTINCT run_id FROM scored))
LEFT JOIN {auc("scored", "run_id, observed_count")} USING (run_id, observed_count)
"""

PATTERN_AUC_SQL = (
    f"SELECT run_id, pattern, n, auc FROM {auc(SCORED_OOF, 'run_id, pattern')}"
)

PATTERN_WEIGHTED_AUC_SQL = f"""
SELECT run_id, count(n_test)::INT AS n_patterns, coalesce(sum(n_test), 0)::BIGINT AS n_test,
       sum(n_test * auc) / sum(n_test) AS weighted_auc
FROM ({PATTERN_AUC_SQL}) a LEFT JOIN {TEST_PATTERNS} t ON t.pattern = a.pattern AND auc IS NOT NULL
GROUP BY run_id
"""

LOG_LOSS_SQL = f"""
SELECT run_id, count(*) AS n,
       if(bool_and(isfinite(prediction) AND prediction BETWEEN 0 AND 1),
          avg(-ln(greatest(if(label = 1, prediction, 1 - prediction), 1e-15))), NULL) AS log_loss
FROM {SCORED_OOF} GROUP BY ALL
"""

CLASSIFICATION_GATE_SQL = f"""
SELECT run_id,
       CASE WHEN slug LIKE '%-smoke' THEN 'smoke' WHEN only_fold IS NOT NULL THEN 'probe' ELSE 'full' END AS mode,
       coverage, auc,
       CASE mode WHEN 'smoke' THEN ['smoke']
                 WHEN 'probe' THEN if(auc + 1e-12 >= 0.965, [], ['auc'])
                 ELSE if(coverage + 1e-12 >= 1, [], ['coverage']) || if(auc + 1e-12 >= 0.968, [], ['auc'])
                      || if(n_splits >= 5, [], ['folds']) END AS reasons,
       len(reasons) = 0 AS passed
FROM ({RUN_AUC_SUMMARY_SQL}) JOIN {MANIFESTS} USING (run_id)
"""
