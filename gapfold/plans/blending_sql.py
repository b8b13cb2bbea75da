"""DuckDB reference queries for the blending jobs."""

from gapfold.phone_use import LABEL, BEST_RUN_ID, BLEND_PARTNER_RUN_ID
from gapfold.plans.shared_sql import (
    COMPLETED,
    LABELS,
    SCORED_OOF,
    auc,
    average_rank,
    correlation,
    percentile_rank,
)

_FINITE_PREDICTIONS = (
    "(SELECT DISTINCT * FROM run_predictions WHERE isfinite(prediction))"
)

PERCENTILE_RANKS_SQL = f"""
SELECT run_id, split, id, prediction, {percentile_rank("prediction", "run_id, split")} AS pct_rank FROM {_FINITE_PREDICTIONS}
"""

PREDICTION_CORRELATION_SQL = f"""
WITH runs AS (
    SELECT run_id FROM run_predictions GROUP BY ALL HAVING bool_or(split = 'oof') AND bool_or(split = 'test')),
scores AS (SELECT * FROM {_FINITE_PREDICTIONS} JOIN runs USING (run_id) WHERE split = 'oof'),
shared AS (
    SELECT a.run_id AS first_run, b.run_id AS second_run, a.prediction AS x, b.prediction AS y
    FROM scores a JOIN scores b ON a.id = b.id AND a.run_id < b.run_id),
ranked AS (
    SELECT *, {average_rank("x", "first_run, second_run")} AS rx, {average_rank("y", "first_run, second_run")} AS ry
    FROM shared)
SELECT first_run, second_run, count(x) AS n, if(count(x) = 1, 0, {correlation("x", "y")}) AS pearson,
       if(count(x) >= 3, {correlation("rx", "ry")}, NULL) AS spearman
FROM (SELECT a.run_id AS first_run, b.run_id AS second_run FROM runs a JOIN runs b ON a.run_id < b.run_id)
LEFT JOIN ranked USING (first_run, second_run) GROUP BY ALL
"""

_PREDICTION_PAIRS = f"""(
    SELECT split, id, a.{LABEL}, a.prediction AS x, b.prediction AS y
    FROM {_FINITE_PREDICTIONS} a JOIN {_FINITE_PREDICTIONS} b USING (split, id)
    WHERE a.run_id = '{BEST_RUN_ID}' AND b.run_id = '{BLEND_PARTNER_RUN_ID}')"""


def _with_percentile_ranks(pairs_sql: str) -> str:
    return f"(SELECT *, {percentile_rank('x', 'split')} AS rx, {percentile_rank('y', 'split')} AS ry FROM {pairs_sql})"


_LABELLED_PAIRS = _with_percentile_ranks(
    f"(SELECT * FROM {_PREDICTION_PAIRS} JOIN {LABELS} USING (id) WHERE split = 'oof')"
)
_WEIGHT_GRID = """(
    SELECT unnest(['probability', 'rank']) AS method, range::INT AS step_no, range::DOUBLE / 20 AS w FROM range(21))"""
_BLEND_EXPR = "if(method = 'rank', w * rx + (1 - w) * ry, w * x + (1 - w) * y)"

RANK_BLEND_SQL = f"""
SELECT split, id, rx AS first_rank, ry AS second_rank, 0.4::DOUBLE * rx + 0.6::DOUBLE * ry AS prediction
FROM {_with_percentile_ranks(_PREDICTION_PAIRS)}
"""

BLEND_GRID_SQL = f"""
WITH blends AS (SELECT *, {_BLEND_EXPR} AS prediction FROM {_LABELLED_PAIRS}, {_WEIGHT_GRID})
SELECT method, step_no, w AS first_weight, coalesce(n, 0) AS n, auc,
       row_number() OVER (ORDER BY auc DESC NULLS LAST, method, step_no) = 1 AS best
FROM {_WEIGHT_GRID} LEFT JOIN {auc("blends", "method, step_no")} USING (method, step_no)
"""

FIXED_BLEND_REPORT_SQL = f"""
SELECT max(n) AS n, max(auc) FILTER (step_no = 20) AS first_auc, max(auc) FILTER (step_no = 0) AS second_auc,
       max(auc) FILTER (step_no = 12 AND method = 'probability') AS probability_auc,
       max(auc) FILTER (step_no = 12 AND method = 'rank') AS rank_auc,
       (SELECT if(count(*) = 1, 0, {correlation("x", "y")}) FROM {_LABELLED_PAIRS}) AS correlation
FROM ({BLEND_GRID_SQL})
"""

_SOURCE_PREDICTIONS = f"(SELECT DISTINCT * FROM run_predictions WHERE run_id IN ('{BEST_RUN_ID}', '{BLEND_PARTNER_RUN_ID}'))"
_BLENDABLE_CONDITION = f"""
    (SELECT count(*) FROM {COMPLETED} WHERE run_id IN ('{BEST_RUN_ID}', '{BLEND_PARTNER_RUN_ID}')) = 2
    AND (SELECT count(*) FROM {_SOURCE_PREDICTIONS}) = 2 * (SELECT count(*) FROM {_PREDICTION_PAIRS})
    AND NOT EXISTS (SELECT id FROM {_SOURCE_PREDICTIONS} GROUP BY id HAVING count(DISTINCT {LABEL}) > 1)"""

BLEND_RUNS_SEARCHED_SQL = f"""
WITH blends AS (SELECT *, {_BLEND_EXPR} AS prediction FROM {_with_percentile_ranks(_PREDICTION_PAIRS)}, {_WEIGHT_GRID}),
labelled AS (SELECT * FROM blends JOIN {LABELS} USING (id) WHERE split = 'oof'),
best AS (
    SELECT * FROM {auc("labelled", "method, step_no")} WHERE auc IS NOT NULL
    ORDER BY auc DESC, method, step_no LIMIT 1)
SELECT split, id, prediction, method, w AS first_weight, auc AS oof_auc
FROM blends JOIN best USING (method, step_no) WHERE {_BLENDABLE_CONDITION}
"""

BLEND_RUNS_FIXED_SQL = f"""
SELECT split, id, {LABEL}, x AS first_prediction, y AS second_prediction,
       0.6::DOUBLE * x + 0.4::DOUBLE * y AS prediction
FROM {_PREDICTION_PAIRS} WHERE {_BLENDABLE_CONDITION}
"""


def _placement_value_sql(score_col: str) -> str:
    """Build SQL for the fraction of the opposite class that a row is correctly ranked against. Ties count as 0.5."""
    partition_clause = "PARTITION BY run_id, slice"
    placement_exprs = [
        f"(sum({is_opposite}) OVER ({partition_clause} ORDER BY {score_col} {direction}) - sum({is_opposite}) OVER ({partition_clause}, {score_col}) / 2)"
        f" / nullif(sum({is_opposite}) OVER ({partition_clause}), 0)"
        for is_opposite, direction in (("1 - label", "ASC"), ("label", "DESC"))
    ]
    return f"if(label = 1, {placement_exprs[0]}, {placement_exprs[1]})"


def _standard_error_sql(placement_expr: str) -> str:
    variances = [
        f"var_samp({placement_expr}) FILTER (label = {label}) / count(*) FILTER (label = {label})"
        for label in (0, 1)
    ]
    return f"sqrt({' + '.join(variances)})"


GAIN_SIGNIFICANCE_SQL = f"""
WITH scores AS (SELECT * FROM {SCORED_OOF} WHERE isfinite(prediction)),
pairs AS (
    SELECT a.run_id, a.label, a.prediction AS x, b.prediction AS y,
           unnest(['overall', if(a.pattern = '11111', 'core_complete', 'core_incomplete')]) AS slice
    FROM scores a JOIN scores b USING (id) WHERE b.run_id = '{BEST_RUN_ID}' AND a.run_id <> b.run_id),
shares AS (SELECT *, {_placement_value_sql("x")} AS sx, {_placement_value_sql("y")} AS sy FROM pairs)
SELECT run_id, slice, count(*) AS n, avg(sx) AS auc, {_standard_error_sql("sx")} AS auc_error, avg(sy) AS baseline_auc,
       avg(sx - sy) AS gain, {_standard_error_sql("sx - sy")} AS gain_error,
       CASE WHEN gain >= 0.0003 AND gain > 1.959963984540054 * gain_error THEN 'advance'
            WHEN gain >= 0.00015 THEN 'confirm' ELSE 'stop' END AS decision
FROM shares GROUP BY run_id, slice
"""


def _selection_round_sql(number: int) -> str:
    blends_sql = f"""(
        SELECT run_id, label, (total + prediction) / {number} AS prediction
        FROM scores JOIN after{number - 1} USING (split, id) WHERE split = 'oof')"""
    return f"""
after{number} AS MATERIALIZED (
    SELECT split, id, total + prediction AS total, list_append(members, run_id) AS members, best.auc
    FROM scores JOIN after{number - 1} USING (split, id)
    JOIN (FROM {auc(blends_sql, "run_id")} WHERE auc IS NOT NULL ORDER BY auc DESC, run_id LIMIT 1) best USING (run_id))"""


BLEND_MANY_RUNS_SQL = f"""
WITH due AS (SELECT 'oof' AS split, id, label FROM {LABELS} UNION ALL SELECT 'test', id, NULL FROM survey_test),
scores AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT run_id, split, id, prediction FROM run_predictions) JOIN due USING (split, id)
    WHERE prediction BETWEEN 0 AND 1 AND run_id IN (SELECT run_id FROM {COMPLETED})
    QUALIFY count(*) OVER (PARTITION BY run_id) = (SELECT count(*) FROM due)),
after0 AS (SELECT split, id, 0::DOUBLE AS total, []::VARCHAR[] AS members FROM due),
{",".join(map(_selection_round_sql, range(1, 6)))}
SELECT split, id, total / len(members) AS prediction, list_unique(members)::INT AS n_runs, auc AS oof_auc
FROM ({" UNION ALL ".join(f"FROM after{number}" for number in range(1, 6))})
QUALIFY rank() OVER (ORDER BY auc DESC, len(members)) = 1
"""
