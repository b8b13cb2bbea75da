"""Streams give the batch answer however their rows arrive and however often they are stopped."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gapfold.plans import streams, streams_sql
from gapfold.sources.versions import Output
from gapfold.streaming.monitors import rejected_events
from tests.support import assert_matches_sql, read_parquet_rows

STREAM_CASES = [
    (streams.stream_features, streams_sql.STREAM_FEATURES_SQL, "survey_test"),
    (
        streams.stream_missingness_drift,
        streams_sql.STREAM_MISSINGNESS_DRIFT_SQL,
        "survey_test",
    ),
    (
        streams.stream_run_progress,
        streams_sql.STREAM_RUN_PROGRESS_SQL,
        "fold_predictions",
    ),
    (streams.stream_leaderboard, streams_sql.STREAM_LEADERBOARD_SQL, "ledger_events"),
]
RECENCY_COLUMNS = {
    "survey_test": "id",
    "fold_predictions": "written_at",
    "ledger_events": "utc_time",
}


def _write_input_batch(tables: str, name: str, arrivals: Path, part: int) -> None:
    """Land one half of a table; the newer rows come first."""
    rows = pq.read_table(f"{tables}/{name}.parquet").sort_by(
        [(RECENCY_COLUMNS[name], "descending")]
    )
    half = len(rows) // 2
    arrivals.mkdir(exist_ok=True)
    pq.write_table(
        rows.slice(half) if part else rows.slice(0, half), arrivals / f"{part}.parquet"
    )


@pytest.mark.parametrize(
    "job, sql, table", STREAM_CASES, ids=[job.__name__ for job, _, _ in STREAM_CASES]
)
def test_restarts_neither_lose_nor_double_rows(spark, odd, tmp_path, job, sql, table):
    def run():
        return job(spark, odd, str(tmp_path / "out"), arrivals_dir=str(tmp_path / "in"))

    for part in (0, 1):
        _write_input_batch(odd, table, tmp_path / "in", part)
        run()
    assert_matches_sql(run(), sql, odd)


@pytest.mark.parametrize(
    "job, sql, table",
    STREAM_CASES[1:],
    ids=[job.__name__ for job, _, _ in STREAM_CASES[1:]],
)
def test_a_batch_replayed_after_a_crash_counts_once(
    spark, odd, tmp_path, monkeypatch, job, sql, table
):
    publish = Output.publish

    def crash(*_arguments, **_details):
        raise RuntimeError("lost before the batch was acknowledged")

    def publish_then_crash(*arguments, **details):
        crash(publish(*arguments, **details))

    for failure in (crash, publish_then_crash):
        with monkeypatch.context() as crashing, pytest.raises(StreamingQueryException):
            crashing.setattr(Output, "publish", failure)
            job(spark, odd, str(tmp_path))
    assert_matches_sql(job(spark, odd, str(tmp_path)), sql, odd)


def test_events_of_unknown_runs_are_set_aside(spark, odd, tmp_path):
    streams.stream_leaderboard(spark, odd, str(tmp_path))
    rejects = rejected_events(Output(spark, str(tmp_path / "leaderboard"))).collect()
    unknown = {
        row["event_id"]
        for row in read_parquet_rows(odd, "ledger_events")
        if row["run_id"] == "unknown"
    }
    assert {row.event_id for row in rejects} == unknown != set()
    assert (
        len(list((tmp_path / "leaderboard" / "checkpoint" / "commits").glob("[0-9]*")))
        >= 2
    )
