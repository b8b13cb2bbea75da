"""Deduplicate, align and average stored predictions.

Run predictions have one score per ``(run_id, split, id)``. Fold predictions have one per
``(run_id, random_state, fold, split, id)`` and write; a fold's latest write fully supersedes its earlier
ones. Both tables may contain duplicate rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapfold.functions.numeric import is_finite
from gapfold.operators.lookups import LookupTable, join_lookup
from gapfold.operators.reshape import (
    summarize,
    summarize_partial,
    union_with_source,
    with_sql,
)
from gapfold.operators.validation import (
    require_no_violations,
    require_empty,
    run_checks,
)
from gapfold.runtime import checkpoint_df, materialized, get_shuffle_partitions

FOLD_KEY = ["run_id", "random_state", "fold"]
WRITE_KEY = [*FOLD_KEY, "written_at"]

# Target number of predictions aggregated per task, regardless of table size.
ROWS_PER_TASK = 1_000_000
# Below this share of distinct rows, duplicates of a single row could overload a task.
MIN_DISTINCT_SHARE = 0.9


def deduplicate_predictions(run_predictions: DataFrame) -> DataFrame:
    """Keep one row per run, split and id. Rows are deduplicated map-side before the shuffle."""
    return run_predictions.dropDuplicates(["run_id", "split", "id"])


def get_labelled_oof(run_predictions: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Join each run's deduplicated out-of-fold predictions with ``labels_df``, dropping unmatched ids."""
    oof_df = run_predictions.filter(F.col("split") == "oof").select(
        "run_id", "id", "prediction"
    )
    return oof_df.dropDuplicates(["run_id", "id"]).join(labels_df, "id")


def get_latest_writes(fold_predictions: DataFrame, **aggregates: str) -> DataFrame:
    """Return each fold's latest ``written_at``, plus any ``aggregates`` computed over all of its writes."""
    return summarize(
        fold_predictions, FOLD_KEY, written_at="max(written_at)", **aggregates
    )


def _repartition_by_id(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` by id into bounded partitions, so grouping and joining on id need no further shuffle.

    Rows with the same ``key`` are duplicates. Deduplicating first costs an extra shuffle, so it is done only when
    there are many. The result may still contain duplicates.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(*key))
    n_rows, n_distinct = rows.agg(F.count("*"), F.hll_sketch_estimate(sketch)).first()
    n_partitions = max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(n_rows / ROWS_PER_TASK)
    )
    if n_distinct < MIN_DISTINCT_SHARE * n_rows:
        if n_distinct <= ROWS_PER_TASK:
            return rows.dropDuplicates(list(key)).repartition(
                get_shuffle_partitions(rows.sparkSession), "id"
            )
        non_key_aggs = {
            name: f"first({name})" for name in rows.columns if name not in key
        }
        rows = summarize_partial(rows, key, n_partitions, **non_key_aggs)
    return rows.repartition(n_partitions, "id")


class LatestWrites:
    """The latest write of each fold, optionally restricted to ``runs``.

    ``run_id`` accounts for most of a row's size, so rows are shuffled and sorted with a compact surrogate key,
    ``run_no``, and :meth:`named` restores ``run_id`` on the result. A checkpoint keeps the surrogate keys stable.
    """

    def __init__(self, fold_predictions: DataFrame, runs: DataFrame | None = None):
        writes_df = get_latest_writes(fold_predictions)
        if runs is not None:
            writes_df = writes_df.join(runs, "run_id", "left_semi")
        indexed_df = writes_df.repartition("run_id").withColumn(
            "run_no", F.monotonically_increasing_id()
        )
        keyed_df = indexed_df.withColumn(
            "run_no", F.min("run_no").over(Window.partitionBy("run_id"))
        )
        self._facts = LookupTable(keyed_df)
        self._fold_predictions = fold_predictions
        self.table = self._facts.table

    def rows(self, condition: str = "true") -> DataFrame:
        """Return the rows of the latest writes that match the SQL ``condition``, including duplicates."""
        return self._facts.onto(
            self._fold_predictions.filter(condition), WRITE_KEY
        ).drop("run_id", "written_at")

    def scored(self, labels_df: DataFrame) -> DataFrame:
        """Join the deduplicated validation rows with ``labels_df``, dropping unmatched ids."""
        key = ["run_no", "random_state", "fold", "id"]
        validation_df = _repartition_by_id(
            self.rows("split = 'valid'").drop("split"), key
        )
        return validation_df.dropDuplicates(key).join(labels_df, "id")

    @property
    def n_tasks(self) -> int | None:
        """Number of tasks for sorting these predictions, or None if the data is small enough to let Spark decide."""
        required_tasks = math.ceil(self._fold_predictions.count() / ROWS_PER_TASK)
        return (
            max(required_tasks, get_shuffle_partitions(self.table.sparkSession))
            if required_tasks > 1
            else None
        )

    def runs(self) -> DataFrame:
        return self.table.select("run_id", "run_no").distinct()

    def named(self, summary: DataFrame) -> DataFrame:
        """Replace ``run_no`` with ``run_id`` in a table with a few rows per run."""
        return self.runs().join(summary, "run_no").drop("run_no")


def with_mean_rows(scored_df: DataFrame) -> DataFrame:
    """Append a row with the mean prediction for each run and id, with null ``random_state`` and ``fold``.

    Each id has one row per seed. These are already co-located after the join with the labels, so no shuffle is needed.
    """
    model_cols = ("random_state", "fold", "prediction")
    key_cols = [name for name in scored_df.columns if name not in model_cols]
    id_window = Window.partitionBy(
        "id", *[name for name in key_cols if name != "id"]
    ).orderBy("random_state", "fold")
    mean = F.avg("prediction").over(
        id_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered_df = scored_df.select(
        "*", mean.alias("_mean"), F.row_number().over(id_window).alias("_place")
    )
    model_row_sql = f"struct({', '.join(model_cols)})"
    mean_row_sql = (
        "struct(int(NULL) AS random_state, int(NULL) AS fold, _mean AS prediction)"
    )
    return numbered_df.selectExpr(
        *key_cols,
        f"inline(IF(_place = 1, array({model_row_sql}, {mean_row_sql}), array({model_row_sql})))",
    )


def _average_per_id(writes: LatestWrites) -> DataFrame:
    """Compute each id's mean ``prediction``, whether all its scores are ``finite``, and its number of ``models``.

    Validation rows are first grouped without their fold, which removes duplicates and also detects ids held out
    in multiple folds of the same seed. For those ids, ``models`` is 0.
    """
    predictions_df = _repartition_by_id(
        writes.rows(), ["run_no", "random_state", "fold", "split", "id"]
    )
    per_model_df = summarize(
        with_sql(predictions_df, {"test_fold": "IF(split = 'valid', NULL, fold)"}),
        ["run_no", "split", "id", "random_state", "test_fold"],
        prediction="first(prediction)",
        twice="min(fold) < max(fold)",
    )
    return summarize(
        per_model_df,
        ["run_no", "split", "id"],
        prediction="avg(prediction)",
        finite=F.bool_and(is_finite("prediction")),
        models="IF(bool_or(twice), 0, count(*))",
    )


def _get_rejection_reasons(
    writes: LatestWrites, manifests_df: DataFrame, per_id_df: DataFrame
) -> DataFrame:
    """Return each run's first failed check as ``reason``, or null if the run is complete and valid."""
    fold_stats_df = summarize(
        writes.table.join(
            manifests_df.withColumn("readable", F.lit(True)), "run_id", "left"
        ),
        ["run_id", "run_no"],
        readable="first(readable)",
        n_states="first(array_size(array_distinct(random_states)))",
        n_splits="first(n_splits)",
        n_stored="count(*)",
        n_announced="count_if(array_contains(random_states, random_state) AND fold >= 0 AND fold < n_splits)",
    )
    prediction_stats_df = summarize(
        per_id_df,
        ["run_no"],
        finite="bool_and(finite)",
        unknown_ids="bool_or(split = 'valid' AND label IS NULL)",
        fewest_valid="min(IF(split = 'valid', models, NULL))",
        fewest_test="min(IF(split = 'valid', NULL, models))",
    )
    reason_sql = """
        CASE WHEN readable IS NULL THEN 'manifest'
             WHEN n_announced != n_stored OR n_states * bigint(n_splits) != n_stored THEN 'folds'
             WHEN NOT finite THEN 'not_finite'
             WHEN unknown_ids THEN 'unknown_ids'
             WHEN fewest_valid < n_states OR fewest_test < n_stored THEN 'coverage'
        END AS reason
    """
    return fold_stats_df.join(prediction_stats_df, "run_no").selectExpr(
        "run_id", "run_no", reason_sql
    )


def average_runs(
    fold_predictions: DataFrame, manifests_df: DataFrame, labels_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Average each complete, valid run into one 'oof' and one 'test' prediction per id.

    Returns the predictions and the rejected runs with a ``reason``: 'manifest' (missing or unreadable), 'folds'
    (stored folds differ from the manifest), 'not_finite' (a non-finite score), 'unknown_ids' (validation ids
    without a label), or 'coverage' (ids not scored by exactly the expected models).
    """
    writes = LatestWrites(fold_predictions)
    per_id_df = materialized(
        _average_per_id(writes).join(labels_df.select("id", "label"), "id", "left")
    )
    run_status_df = checkpoint_df(
        _get_rejection_reasons(writes, manifests_df, per_id_df)
    )
    predictions_df = join_lookup(
        per_id_df, run_status_df.filter("reason IS NULL"), ["run_no"]
    ).selectExpr(
        "run_id",
        "IF(split = 'valid', 'oof', split) AS split",
        "id",
        "IF(split = 'valid', label, NULL) AS label",
        "prediction",
    )
    return predictions_df, run_status_df.select("run_id", "reason").dropna()


def require_same_ids(base: DataFrame, other: DataFrame, error_message: str) -> None:
    """Raise an error unless both tables contain the same non-null ids, each exactly once."""
    combined_df = union_with_source(
        {"base": base.select("id"), "other": other.select("id")}, "side"
    )
    id_counts_df = summarize(
        combined_df,
        ["id"],
        in_base="count_if(side = 'base')",
        in_other="count_if(side = 'other')",
    )
    checks = {
        ("null_id", "id"): "count_if(id IS NULL)",
        ("duplicate_id", "id"): "count_if(in_base > 1 OR in_other > 1)",
        ("missing_id", "id"): "count_if(in_other = 0)",
        ("extra_id", "id"): "count_if(in_base = 0)",
    }
    require_no_violations(run_checks(id_counts_df, checks), error_message)


def align_predictions(base: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Join ``predictions_df`` to ``base`` by id. Raise unless ids match one-to-one and all predictions are finite."""
    require_same_ids(base, predictions_df, "predictions do not align")
    require_empty(
        predictions_df.filter(~is_finite("prediction")), "predictions are not finite"
    )
    return base.join(predictions_df, "id")
