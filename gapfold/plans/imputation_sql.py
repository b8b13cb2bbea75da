"""DuckDB reference queries for the jobs that evaluate stored imputer runs."""

from gapfold.phone_use import SPEC
from gapfold.plans.encoding_sql import FIT_STANDARDIZER_SQL
from gapfold.plans.shared_sql import CORE_FIELDS, average_rank, correlation

FIELD_METRICS_SQL = f"""
WITH cells AS (
    SELECT run_id, field, unnest([fold::VARCHAR, 'oof']) AS fold, y_true, y_pred, median_baseline
    FROM (SELECT DISTINCT * FROM reconstruction_cells)
    WHERE isfinite(y_true) AND isfinite(y_pred) AND isfinite(median_baseline)),
ranked AS (
    SELECT *, {average_rank("y_true", "run_id, field, fold")} AS a,
           {average_rank("y_pred", "run_id, field, fold")} AS b,
           y_true - avg(y_true) OVER (PARTITION BY run_id, field, fold) AS deviation
    FROM cells),
sums AS (
    SELECT run_id, field, fold, count(*) AS n, avg(abs(y_pred - y_true)) AS mae, sum((y_pred - y_true) ** 2) AS sse,
           sum(deviation ** 2) AS sst, sqrt(avg((median_baseline - y_true) ** 2)) AS median_rmse,
           {correlation("a", "b")} AS rho
    FROM ranked GROUP BY ALL),
grid AS (
    SELECT *, unnest(['0', '1', '2', '3', '4', 'oof']) AS fold
    FROM (SELECT DISTINCT run_id FROM reconstruction_cells), {CORE_FIELDS})
SELECT run_id, field, fold, coalesce(n, 0) AS n_eval, mae, sqrt(sse / n) AS rmse,
       if(sqrt(sst / n) > 1e-12, sqrt(sse / sst), NULL) AS nrmse, if(sst > 1e-12, 1 - sse / sst, NULL) AS r2,
       if(n >= 3, rho, NULL) AS spearman, median_rmse,
       if(median_rmse > 1e-12, 1 - rmse / median_rmse, NULL) AS rmse_improvement
FROM grid LEFT JOIN sums USING (run_id, field, fold)
"""

RECONSTRUCTION_GATE_SQL = f"""
WITH pooled AS (
    SELECT run_id, field, r2, spearman, rmse_improvement,
           (count(*) FILTER (fold <> 'oof' AND rmse_improvement > 0)
            OVER (PARTITION BY run_id, field))::INT AS positive_folds
    FROM ({FIELD_METRICS_SQL}) QUALIFY fold = 'oof'),
checked AS (
    SELECT *, if(r2 >= 0.1, [], ['r2']) || if(spearman >= 0.3, [], ['spearman'])
              || if(rmse_improvement >= 0.1, [], ['rmse_improvement'])
              || if(positive_folds >= 3, [], ['positive_folds']) AS failed_checks,
           len(failed_checks) = 0 AS field_passed
    FROM pooled)
SELECT *, count(*) FILTER (field_passed) OVER run >= 3
          AND count(*) FILTER (field_passed AND field IN {SPEC.leading}) OVER run >= 2 AS run_passed
FROM checked WINDOW run AS (PARTITION BY run_id)
"""

MASKED_HUBER_LOSS_SQL = f"""
SELECT run_id, fold, count(*) AS n_cells, avg(if(e <= 1, e * e / 2, e - 0.5)) AS loss
FROM (SELECT run_id, c.fold, abs(y_pred - y_true) / coalesce(std, 1) AS e
      FROM (SELECT DISTINCT * FROM reconstruction_cells) c
      LEFT JOIN ({FIT_STANDARDIZER_SQL}) s ON s.fold = c.fold AND s.feature = c.field
      WHERE isfinite(y_true) AND isfinite(y_pred))
GROUP BY ALL
"""
