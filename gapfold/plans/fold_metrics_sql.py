"""DuckDB SQL reference queries for the fold metric and ranking jobs."""

from gapfold.phone_use import BASELINE_RUN_ID
from gapfold.plans.shared_sql import (
    COMPLETED,
    LATEST_FOLD_PREDICTIONS,
    LABELS,
    TEST_PATTERNS,
    auc,
)

_SCORED_CTES = f"""
WITH scored AS (
    SELECT *, pattern = '11111' AS complete FROM {LATEST_FOLD_PREDICTIONS} JOIN {LABELS} USING (id) WHERE split = 'valid'),
means AS (SELECT run_id, id, label, pattern, complete, avg(prediction) AS prediction FROM scored GROUP BY ALL),
by_fold AS {auc("scored", "run_id, random_state, fold")},
by_seed AS {auc("scored", "run_id, random_state")},
by_run AS (
    SELECT * FROM (SELECT run_id, n AS n_ids, auc AS oof_auc FROM {auc("means", "run_id")})
    JOIN (SELECT run_id, avg(auc) AS seed_auc_mean, stddev_pop(auc) AS seed_auc_std
          FROM by_seed GROUP BY ALL) USING (run_id))
"""

FOLD_AUC_SQL = f"{_SCORED_CTES} SELECT run_id, random_state, fold, n AS n_valid, n_positive, auc FROM by_fold"

FOLD_AUC_STATS_SQL = f"""{_SCORED_CTES}
SELECT run_id, scope, count(*)::INT AS n_folds, avg(auc) AS auc_mean,
       if(scope = 'all', stddev_pop(auc), stddev_samp(auc)) AS auc_std, min(auc) AS auc_min,
       quantile_cont(auc, 0.25) AS auc_q1, median(auc) AS auc_median, quantile_cont(auc, 0.75) AS auc_q3,
       max(auc) AS auc_max
FROM (SELECT *, unnest([random_state::VARCHAR, 'all']) AS scope FROM by_fold WHERE auc IS NOT NULL)
GROUP BY run_id, scope
"""

SEED_STABILITY_SQL = f"""{_SCORED_CTES}
SELECT run_id, random_state, n, auc AS seed_auc, seed_auc_mean, seed_auc_std, oof_auc
FROM by_seed JOIN by_run USING (run_id)
"""

RUN_SCORECARD_SQL = f"""{_SCORED_CTES}
SELECT run_id, slug, n_ids AS n, oof_auc, core_complete_auc, core_incomplete_auc, test_pattern_weighted_auc,
       seed_auc_mean, seed_auc_std, fold_auc_mean, fold_auc_std
FROM by_run JOIN {COMPLETED} USING (run_id)
JOIN (SELECT run_id, avg(auc) AS fold_auc_mean, stddev_pop(auc) AS fold_auc_std
      FROM by_fold GROUP BY ALL) USING (run_id)
JOIN (SELECT run_id, max(auc) FILTER (complete) AS core_complete_auc,
             max(auc) FILTER (NOT complete) AS core_incomplete_auc
      FROM {auc("means", "run_id, complete")} GROUP BY ALL) USING (run_id)
LEFT JOIN (SELECT run_id, sum(n_test * auc) / sum(n_test) AS test_pattern_weighted_auc
           FROM {auc("means", "run_id, pattern")} JOIN {TEST_PATTERNS} USING (pattern)
           WHERE auc IS NOT NULL GROUP BY ALL) USING (run_id)
"""

TOP_TRIALS_SQL = f"""{_SCORED_CTES}
SELECT study, (row_number() OVER (PARTITION BY study ORDER BY auc DESC, trial_number, run_id))::INT AS candidate_rank,
       run_id, trial_number, n, auc, depth, learning_rate
FROM {auc("scored", "run_id")} JOIN {COMPLETED} USING (run_id)
WHERE study IS NOT NULL AND trial_number IS NOT NULL AND auc IS NOT NULL QUALIFY candidate_rank <= 3
"""

RANK_CANDIDATES_SQL = f"""{_SCORED_CTES},
candidates AS (
    SELECT run_id, try_cast(regexp_extract(slug, '-candidate([0-9]+)$', 1) AS INT) AS rank_search,
           oof_auc, seed_auc_mean, seed_auc_std
    FROM by_run JOIN {COMPLETED} USING (run_id) WHERE regexp_matches(slug, '-candidate[0-9]+$'))
SELECT *, (row_number() OVER (ORDER BY oof_auc DESC NULLS LAST, rank_search, run_id))::INT AS rank_oof,
       rank_oof = 1 AS selected
FROM candidates
"""

CHALLENGER_PROMOTION_SQL = f"""{_SCORED_CTES},
tagged AS (
    SELECT *, unnest(['all', if(complete, 'complete', 'incomplete'), 'fold' || fold]) AS part
    FROM scored WHERE random_state = 42),
aucs AS {auc("tagged", "run_id, part")},
gains AS (
    SELECT a.run_id, max(a.auc - b.auc) FILTER (a.part = 'all') AS auc_gain,
           max(a.auc - b.auc) FILTER (a.part = 'complete') AS complete_gain,
           max(a.auc - b.auc) FILTER (a.part = 'incomplete') AS incomplete_gain,
           (count(*) FILTER (a.part LIKE 'fold%' AND a.auc > b.auc))::INT AS folds_improved
    FROM aucs a LEFT JOIN aucs b ON b.part = a.part AND b.run_id = '{BASELINE_RUN_ID}' GROUP BY ALL)
SELECT *, coalesce(auc_gain >= 0.0003 AND folds_improved >= 3 AND incomplete_gain >= 0.001
                   AND complete_gain >= -0.0002 AND coverage = 1, false) AS promoted
FROM (SELECT run_id, count(DISTINCT id) / (SELECT count(*) FROM survey_train) AS coverage FROM tagged GROUP BY run_id)
JOIN gains USING (run_id)
WHERE run_id <> '{BASELINE_RUN_ID}' AND run_id IN (SELECT run_id FROM {COMPLETED} WHERE slug LIKE '%-dev')
"""
