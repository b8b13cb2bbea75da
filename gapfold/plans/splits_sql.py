"""DuckDB reference queries for the fold validation jobs."""

from gapfold.plans.shared_sql import FOLDS, LABELS, STORED_FOLDS

FOLD_AGREEMENT_SQL = f"""
SELECT fold_set, random_state, count(*) FILTER (fold = own_fold) AS n_same,
       count(*) FILTER (fold <> own_fold) AS n_different,
       (SELECT count(*) FROM {STORED_FOLDS}) - count(own_fold) AS n_missing,
       count(*) - count(own_fold) AS n_extra,
       count(*) = n_same AND n_same = (SELECT count(*) FROM {STORED_FOLDS}) AS agrees
FROM fold_assignments LEFT JOIN {STORED_FOLDS} USING (id)
WHERE NOT (fold_set = 'classifier' AND random_state = 42) GROUP BY fold_set, random_state
"""

FOLD_SPLIT_ROWS_SQL = f"""
SELECT fold_set, random_state, f.fold, count(*) FILTER (a.fold = f.fold) AS n_assigned,
       count(label) FILTER (a.fold = f.fold) AS n_valid,
       count(*) FILTER (a.fold = f.fold AND label = 1) AS n_valid_positive,
       count(label) FILTER (a.fold <> f.fold) AS n_train,
       count(*) FILTER (a.fold <> f.fold AND label = 1) AS n_train_positive,
       n_assigned > 0 AND n_assigned = n_valid AS covered
FROM fold_assignments a LEFT JOIN {LABELS} USING (id), {FOLDS} f GROUP BY fold_set, random_state, f.fold
"""
