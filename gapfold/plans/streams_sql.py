"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from gapfold.phone_use import CORE_COLUMNS
from gapfold.plans.features_sql import RECIPE_COLUMNS, with_features
from gapfold.plans.ledger_sql import last
from gapfold.plans.shared_sql import LATEST_FOLD_PREDICTIONS, RESPONDENTS, TEST, pattern

STREAM_FEATURES_SQL = f"SELECT id, {RECIPE_COLUMNS} FROM {with_features(TEST)}"

STREAM_MISSINGNESS_DRIFT_SQL = f"""
SELECT *, n_train / sum(n_train) OVER () AS train_share, n_test / sum(n_test) OVER () AS test_share,
       test_share / greatest(train_share, 0.5::DOUBLE / sum(n_train) OVER ()) AS ratio
FROM (SELECT {pattern(CORE_COLUMNS)} AS pattern, count(*) FILTER (split = 'train') AS n_train,
             count(*) FILTER (split = 'test') AS n_test
      FROM {RESPONDENTS} GROUP BY ALL)
"""

STREAM_RUN_PROGRESS_SQL = f"""
SELECT run_id, count(DISTINCT (random_state, fold))::INT AS n_folds, count(*) FILTER (split = 'valid') AS n_valid,
       count(*) FILTER (split = 'test') AS n_test, count(*) FILTER (NOT isfinite(prediction)) AS n_not_finite,
       avg(prediction) FILTER (split = 'valid' AND isfinite(prediction)) AS valid_mean,
       max(written_at) AS last_written_at
FROM {LATEST_FOLD_PREDICTIONS} GROUP BY ALL
"""

STREAM_LEADERBOARD_SQL = f"""
SELECT l.run_id, coalesce({last("e.public_lb", "kind = 'scored'")}, l.public_lb) AS public_lb,
       coalesce({last("e.private_lb", "kind = 'scored'")}, l.private_lb) AS private_lb,
       {last("e.submission_csv", "kind = 'built' AND e.submission_csv <> ''")} AS submission_csv,
       count(*) FILTER (kind = 'built' AND e.submission_csv <> '') > 0 AS has_submission
FROM experiment_ledger l LEFT JOIN ledger_events e ON e.run_id = l.run_id GROUP BY l.run_id, l.public_lb, l.private_lb
"""
