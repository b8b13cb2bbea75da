"""Test that jobs over fold predictions scale the number of score-sorting tasks with the row count."""

import math

import pytest

from gapfold.operators import predictions
from gapfold.plans import fold_metrics, ledger
from tests.support import read_parquet_rows


@pytest.mark.parametrize(
    "module, job, step",
    [
        (ledger, "publish_full_summary", "scorecard"),
        (fold_metrics, "fold_auc_stats", "roc_auc"),
    ],
)
def test_sort_task_count_scales_with_row_count(
    spark, odd, monkeypatch, module, job, step
):
    requested_tasks = {}

    def capture_args_and_abort(_scored_df, group_cols, *args):
        requested_tasks[group_cols[0]] = args[-1:]
        raise InterruptedError

    monkeypatch.setattr(predictions, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(module, step, capture_args_and_abort)
    with pytest.raises(InterruptedError):
        getattr(module, job)(spark, odd)
    assert requested_tasks["run_no"] == (
        math.ceil(len(read_parquet_rows(odd, "fold_predictions")) / 2),
    )
