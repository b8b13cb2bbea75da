"""Monitoring tables that are updated incrementally from a stream.

Each tracking function processes the data received since its last call and returns the updated table. The
result does not depend on batch boundaries, order or restarts. Arbitrarily late rows are accepted, so a
watermark could never evict anything from a state store; the stored table itself serves as the state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.operators.ledger import (
    get_timestamped_updates,
    merge_timestamped_updates,
    drop_timestamps,
)
from gapfold.operators.lookups import join_lookup
from gapfold.operators.merges import apply_patch
from gapfold.operators.missingness import count_patterns, compute_pattern_drift
from gapfold.operators.reshape import summarize
from gapfold.runtime import checkpoint_df
from gapfold.sources.fold_store import (
    FoldStore,
    finite_mean,
    not_finite,
    split_row_count,
)
from gapfold.sources.versions import Output, Version
from gapfold.streaming.arrivals import publish_each_batch


def track_pattern_drift(
    stream_df: DataFrame, train_df: DataFrame, fields: Sequence[str], output: Output
) -> DataFrame:
    """Compare the missingness patterns of all rows streamed so far with those of ``train_df``."""
    train_counts = checkpoint_df(count_patterns(train_df, fields))

    def update_drift(
        batch_df: DataFrame, previous: Version | None
    ) -> dict[str, DataFrame]:
        counts = count_patterns(batch_df, fields)
        if previous:
            previous_counts = (
                previous.read("drift")
                .filter("n_test > 0")
                .selectExpr("bits", "n_test AS rows")
            )
            counts = summarize(
                counts.union(previous_counts), ["bits"], rows="sum(rows)"
            )
        return {"drift": compute_pattern_drift(train_counts, checkpoint_df(counts))}

    latest = publish_each_batch(stream_df, output, update_drift)
    return (
        latest.read("drift")
        if latest
        else compute_pattern_drift(train_counts, train_counts.filter("false"))
    )


def run_progress(store: FoldStore) -> DataFrame:
    """Summarize each run's folds, rows, non-finite values and last write time, using only the store's index."""
    return summarize(
        store.index(),
        ["run_id"],
        n_folds="int(count(DISTINCT random_state, fold))",
        n_valid=split_row_count("valid"),
        n_test=split_row_count("test"),
        n_not_finite=not_finite(),
        valid_mean=finite_mean(F.col("split") == "valid"),
        last_written_at="max(written_at)",
    )


def track_run_progress(
    stream_df: DataFrame, store: FoldStore, output: Output
) -> DataFrame:
    """Load streamed fold predictions into ``store``, which ignores duplicates, and maintain a progress table."""

    def update_progress(
        batch_df: DataFrame, _previous: Version | None
    ) -> dict[str, DataFrame]:
        store.load(batch_df)
        return {"progress": run_progress(store)}

    latest = publish_each_batch(stream_df, output, update_progress)
    return latest.read("progress") if latest else run_progress(store)


def track_leaderboard(
    events_df: DataFrame, summary_df: DataFrame, output: Output
) -> DataFrame:
    """Maintain a stored copy of ``summary_df`` with each run's latest scores and export.

    Every value is stored with its event time, so a late event cannot overwrite a newer one. Events
    for runs missing from the summary go to a rejects table; see :func:`rejected_events`.
    """

    def update_leaderboard(
        batch_df: DataFrame, previous: Version | None
    ) -> dict[str, DataFrame]:
        updates_df = checkpoint_df(get_timestamped_updates(batch_df))
        unknown_runs_df = updates_df.select("run_id").join(
            summary_df, "run_id", "left_anti"
        )
        state_df = updates_df.join(summary_df, "run_id", "left_semi")
        if previous:
            state_df = merge_timestamped_updates(previous.read("facts"), state_df)
        return {
            "facts": state_df,
            "summary": apply_patch(summary_df, drop_timestamps(state_df), ["run_id"]),
            "rejects": join_lookup(batch_df, unknown_runs_df, ["run_id"], "left_semi"),
        }

    latest = publish_each_batch(events_df, output, update_leaderboard)
    return latest.read("summary") if latest else summary_df


def rejected_events(output: Output) -> DataFrame:
    """Return the distinct events rejected by :func:`track_leaderboard` across all micro-batches."""
    return output.read_all("rejects").distinct()
