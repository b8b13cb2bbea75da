"""Tests for published job outputs and for job behavior on reruns, rejected input and interrupted writes."""

import csv
import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gapfold.errors import DataError, SettingsError, StorageError
from gapfold.operators import ledger as ledger_operators
from gapfold.operators.merges import conform_to_schema, apply_patch, upsert
from gapfold.operators.predictions import align_predictions
from gapfold.phone_use import (
    BASELINE_RUN_ID,
    LABEL,
    BEST_RUN_ID,
    BLEND_PARTNER_RUN_ID,
    SPEC,
)
from gapfold.plans import (
    blending,
    deliveries,
    fold_metrics,
    fold_runs,
    ledger,
    run_checks,
)
from gapfold.sources.deliveries import read_delivery_folders
from gapfold.sources.delivery_store import DeliveryStore
from gapfold.sources.fold_store import FoldStore
from gapfold.sources.manifests import parse_manifests
from gapfold.sources.tables import SCHEMAS, Tables
from gapfold.sources.versions import Output
from gapfold.sources.workspace import Workspace
from tests.odd_tables import START, make_delivery, delivery_lines
from tests.support import (
    assert_rows_equal,
    create_df,
    settings,
    read_parquet_rows,
    write_tables,
)


def read_published_table(spark, output_dir, name, table=None):
    return Output(spark, f"{output_dir}/{name}").current().read(table or name)


def test_readers_skip_uncommitted_versions(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with pytest.raises(StorageError):
        output.current()
    output.publish({"rows": spark.range(1)})
    output.draft().write("rows", spark.range(2))
    assert output.current().read("rows").count() == 1
    assert output.publish({"rows": spark.range(3)}).name == "v000003"
    with pytest.raises(StorageError):
        output.draft(supersede=False)


def test_workspace_rejects_path_traversal_in_output_names(spark, tmp_path):
    with pytest.raises(SettingsError):
        Workspace(spark, str(tmp_path)).output("runs", "../elsewhere")


def test_csv_line_numbers_are_continuous_across_input_splits(spark, tmp_path):
    ids = range(300)
    files = make_delivery(
        [f"{id},{{}},1" for id in ids],
        ["", *[f"{id},{{}}" for id in ids]],
        [f"{id},0.5" for id in ids],
    )
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert_rows_equal(
            read_delivery_folders(spark, {4: str(tmp_path)}), delivery_lines({4: files})
        )
    assert (
        deliveries.validate_deliveries(
            spark, "", csv_folders={4: str(tmp_path)}, strict=True
        ).count()
        == 3
    )


def test_ingestion_is_idempotent_and_rejected_delivery_leaves_data_unchanged(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    valid_dir = write_tables(
        tmp_path / "sound",
        delivery_lines=delivery_lines({1: make_delivery(), 2: make_delivery()}),
    )
    first_result = deliveries.ingest_deliveries(spark, valid_dir, output_dir).collect()
    resent_lines = delivery_lines(
        {1: make_delivery(), 2: make_delivery(train=["1,{},7"])}
    )
    resent_dir = write_tables(tmp_path / "later", delivery_lines=resent_lines)
    assert_rows_equal(
        deliveries.ingest_deliveries(spark, resent_dir, output_dir), first_result
    )
    assert read_published_table(spark, output_dir, "deliveries", "train").count() == 0
    rejected_df = read_published_table(
        spark, output_dir, "deliveries", "refused"
    ).select("delivery_id", "file_name", "faults")
    assert_rows_equal(rejected_df, [(2, "train.csv", ["bad_labels"])])
    with pytest.raises(DataError, match="bad_labels"):
        deliveries.validate_deliveries(spark, resent_dir, strict=True)


def test_corrected_delivery_replaces_previous_rows(spark, tmp_path):
    store = DeliveryStore(Output(spark, str(tmp_path)), SPEC)
    for batch in (
        {1: make_delivery(), 2: make_delivery()},
        {2: make_delivery(train=["9,{},1"])},
    ):
        store.load(create_df(spark, SCHEMAS["delivery_lines"], delivery_lines(batch)))
    tables = store.tables()
    assert_rows_equal(
        tables["train"].select("delivery_id", "id"), [(1, 1), (1, 2), (2, 9)]
    )
    assert tables["template"].count() == 4


def test_invalid_predictions_raise_when_strict(spark, odd):
    with pytest.raises(DataError):
        run_checks.check_predictions(spark, odd, strict=True)


def test_predictions_align_by_id(spark):
    base_df = create_df(spark, "id int", zip([10, 20, 30]))
    valid_rows = [(30, 0.3), (10, 0.1), (20, 0.2)]
    assert_rows_equal(
        align_predictions(
            base_df, create_df(spark, "id int, prediction double", valid_rows)
        ),
        valid_rows,
    )
    for invalid_rows in (
        valid_rows[1:],
        [*valid_rows, (40, 0.4)],
        [*valid_rows, valid_rows[0]],
        [*valid_rows[1:], (30, float("nan"))],
    ):
        with pytest.raises(DataError):
            align_predictions(
                base_df, create_df(spark, "id int, prediction double", invalid_rows)
            )


def test_rejected_runs_are_listed_with_reason(spark, odd, tmp_path):
    fold_runs.finalize_runs(spark, odd, str(tmp_path))
    reasons = dict(
        read_published_table(spark, tmp_path, "finalized_runs", "refused").collect()
    )
    expected = {
        "cut off": "manifest",
        "no manifest": "manifest",
        "short": "folds",
        "not-finite": "not_finite",
    }
    expected |= {
        "stranger": "unknown_ids",
        "twice": "coverage",
        "half a test": "coverage",
    }
    assert expected.items() <= reasons.items() and BASELINE_RUN_ID not in reasons


def test_fold_store_replaces_updated_fold_and_skips_duplicate_and_stale_rows(
    spark, tmp_path
):
    def make_rows(fold, hour, ids):
        return [
            ("run", 42, fold, "valid", id, hour / 10, START + timedelta(hours=hour))
            for id in ids
        ]

    def load(rows):
        store.load(create_df(spark, SCHEMAS["fold_predictions"], rows))

    def read_store(predicate="true"):
        return store.read(predicate).select(
            "run_id", "random_state", "fold", "split", "id", "prediction", "written_at"
        )

    output = Output(spark, str(tmp_path))
    store = FoldStore(output)
    load(make_rows(0, 1, [1, 2, 2]) + make_rows(1, 1, [3]))
    load(make_rows(0, 5, [7]))
    assert output.current().read("rows").count() == 1
    load(make_rows(0, 5, [7, 8]) + make_rows(0, 3, [9]) + make_rows(1, 1, [3]))
    assert_rows_equal(read_store(), make_rows(0, 5, [7, 8]) + make_rows(1, 1, [3]))
    assert_rows_equal(read_store(F.col("fold") == 1), make_rows(1, 1, [3]))
    assert read_store("fold = 9").count() == 0


def test_searched_blend_is_recorded_as_run_in_summary(spark, tiny, tmp_path):
    best_blend = blending.blend_runs_searched(spark, tiny, str(tmp_path)).first()
    (entry,) = read_published_table(spark, tmp_path, "summary").collect()
    result = Workspace(spark, str(tmp_path)).output("runs", entry.run_id).current()
    assert (entry.profile, entry.blend_method, entry.oof_auc) == (
        "blend",
        best_blend.method,
        best_blend.oof_auc,
    )
    assert (
        entry.source_runs == f"{BEST_RUN_ID};{BLEND_PARTNER_RUN_ID}"
        and entry.core_incomplete_auc
    )
    assert result.manifest["selection_mode"] == "searched_in_sample"
    assert best_blend.oof_auc >= max(
        result.read("source_metrics").select("first_auc", "second_auc").first()
    )
    with pytest.raises(StorageError):
        blending.blend_runs_searched(spark, tiny, str(tmp_path))


@pytest.mark.parametrize(
    "spoil",
    [
        lambda row: [],
        lambda row: [row | {"prediction": float("nan")}],
        lambda row: [row | {LABEL: 1 - row[LABEL]}],
    ],
    ids=["missing id", "nan", "other label"],
)
def test_misaligned_runs_are_not_blended(spark, tiny, tmp_path, spoil):
    rows = [
        output_row
        for row in read_parquet_rows(tiny, "run_predictions")
        for output_row in (
            spoil(row)
            if (row["run_id"], row["id"]) == (BLEND_PARTNER_RUN_ID, 0)
            else [row]
        )
    ]
    tables_dir = write_tables(tmp_path / "in", like=tiny, run_predictions=rows)
    assert (
        blending.blend_runs_searched(spark, tables_dir, str(tmp_path / "out")).count()
        == 0
    )
    with pytest.raises(DataError):
        blending.blend_runs_fixed(spark, tables_dir, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_incomplete_run_is_not_blended(spark, odd):
    result_df = blending.blend_runs_fixed(spark, odd, runs=("constant", "signed zeros"))
    assert (
        result_df.count() == 0
        and result_df.dtypes == blending.blend_runs_fixed(spark, odd).dtypes
    )


def test_upsert_patch_and_conform_work_on_any_keyed_table(spark):
    schema = "k int, a string, b string"
    target_df = create_df(spark, schema, [(1, "x", "y"), (2, "x", "y")])
    source_df = create_df(spark, schema, [(2, None, None), (3, "n", None)])
    merged_df = upsert(target_df, source_df, ["k"], preserve=["b"])
    assert_rows_equal(
        merged_df,
        [(1, "x", "y", "kept"), (2, None, "y", "updated"), (3, "n", None, "inserted")],
    )
    patch_df = create_df(spark, schema, [(2, "p", None), (3, "n", "n")])
    assert_rows_equal(
        apply_patch(target_df, patch_df, ["k"]), [(1, "x", "y"), (2, "p", "y")]
    )
    assert_rows_equal(
        conform_to_schema(
            target_df.filter("k = 1"), "a string, c string, d int", {"a": "b", "c": "b"}
        ),
        [("x", "y", None)],
    )


def test_conform_summary_is_idempotent(spark, odd):
    conformed_df = ledger.conform_ledger(spark, odd)
    assert_rows_equal(ledger_operators.conform_summary(conformed_df), conformed_df)


@pytest.mark.parametrize(
    "job",
    [
        ledger.sync_experiment_summary,
        ledger.record_leaderboard_scores,
        ledger.record_submissions,
        ledger.publish_full_summary,
    ],
)
def test_ledger_jobs_are_idempotent(spark, odd, tmp_path, job):
    first_result = job(spark, odd, str(tmp_path)).drop("action").collect()
    first_summary = read_published_table(spark, tmp_path, "summary").collect()
    assert_rows_equal(job(spark, odd, str(tmp_path)).drop("action"), first_result)
    assert_rows_equal(read_published_table(spark, tmp_path, "summary"), first_summary)


def test_sync_upserts_only_selected_runs(spark, odd):
    actions_df = ledger.sync_experiment_summary(
        spark, odd, run_ids=[BEST_RUN_ID, "constant", "cut off"]
    )
    upserted_df = actions_df.filter("action != 'kept'").select("run_id", "action")
    assert_rows_equal(upserted_df, [(BEST_RUN_ID, "updated"), ("constant", "inserted")])


def test_recording_scores_preserves_other_columns_and_applies_or_rejects_every_event(
    spark, odd, tmp_path
):
    n_applied = (
        ledger.record_leaderboard_scores(spark, odd, str(tmp_path))
        .agg(F.sum("n_applied"))
        .first()[0]
    )
    score_cols = ["public_lb", "private_lb", "notes"]
    before_df = ledger_operators.migrate_summary(
        Tables(spark, odd)["experiment_ledger"]
    )
    assert_rows_equal(
        read_published_table(spark, tmp_path, "summary").drop(*score_cols),
        before_df.drop(*score_cols),
    )
    rejected_rows = read_published_table(spark, tmp_path, "rejected_events").collect()
    assert {row.reason for row in rejected_rows} == {"no_score", "unknown_run"}
    score_event_ids = {
        row["event_id"]
        for row in read_parquet_rows(odd, "ledger_events")
        if row["kind"] == "scored"
    }
    assert n_applied + len(rejected_rows) == len(score_event_ids)


def test_full_summary_combines_scorecard_legacy_metrics_and_events(spark, small):
    summary_df = ledger.publish_full_summary(spark, small)
    scorecard_df = fold_metrics.run_scorecard(spark, small).drop("slug", "n")
    assert (
        len(summary_df.columns) == 29
        and summary_df.count() == ledger.sync_experiment_summary(spark, small).count()
    )
    assert_rows_equal(
        summary_df.join(scorecard_df, "run_id", "left_semi").select(
            *scorecard_df.columns
        ),
        scorecard_df,
    )
    scores_df = ledger.record_leaderboard_scores(spark, small).select(
        "run_id", "public_lb", "private_lb"
    )
    assert_rows_equal(
        summary_df.join(scores_df, "run_id", "left_semi").select(*scores_df.columns),
        scores_df,
    )
    unscored_df = summary_df.filter("oof_path IS NULL").join(
        Tables(spark, small)["experiment_ledger"], "run_id"
    )
    assert unscored_df.count() > 0
    assert_rows_equal(
        unscored_df.select("run_id", "oof_auc"),
        unscored_df.select("run_id", "oof_auc_mean"),
    )


def test_sync_preserves_metrics_it_does_not_compute(spark, tiny, tmp_path):
    columns = ["run_id", *ledger_operators.METRIC_COLUMNS[1:]]
    before_df = ledger.publish_full_summary(spark, tiny, str(tmp_path)).select(*columns)
    ledger.sync_experiment_summary(spark, tiny, str(tmp_path))
    assert not before_df.dropna().isEmpty()
    assert_rows_equal(
        read_published_table(spark, tmp_path, "summary").select(*columns), before_df
    )


def test_runs_without_predictions_are_not_blended(spark, tiny, tmp_path):
    tables_dir = write_tables(tmp_path / "in", like=tiny, run_predictions=[])
    with pytest.raises(DataError, match="no predictions"):
        blending.blend_runs_fixed(spark, tables_dir, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_parse_manifests_skips_malformed_json(spark):
    suffixes = [
        "}",
        "} \n",
        "",
        '},"x":1',
        "}}",
        "} {}",
        '},"checksum":"x"} rest',
        '},"document":{}',
    ]
    documents = [(suffix, '{"status":"completed"' + suffix) for suffix in suffixes]
    assert_rows_equal(
        parse_manifests(create_df(spark, SCHEMAS["run_manifests"], documents)).select(
            "run_id"
        ),
        zip(suffixes[:2]),
    )


def test_fold_store_prunes_files_by_fold_and_splits_large_folds(
    spark, tmp_path, as_if_large, monkeypatch
):
    def make_fold_df(fold, ids):
        return create_df(
            spark,
            SCHEMAS["fold_predictions"],
            [("run", 42, fold, "valid", id, 0.5, START) for id in ids],
        )

    store = FoldStore(Output(spark, str(tmp_path)))
    store.load(
        make_fold_df(0, range(100))
        .union(make_fold_df(1, range(4_000)))
        .union(make_fold_df(2, range(100)))
    )
    scanned_dfs, original_rows_at = [], store._rows_at
    monkeypatch.setattr(
        store,
        "_rows_at",
        lambda entries: scanned_dfs.append(original_rows_at(entries))
        or scanned_dfs[-1],
    )
    assert [store.read(f"fold = {fold}").count() for fold in (0, 1)] == [100, 4_000]
    store.load(make_fold_df(2, range(50, 150)))
    store.load(make_fold_df(3, range(10)))
    assert [len(df.inputFiles()) for df in scanned_dfs] == [1, 8, 1, 0]
    assert store.read("fold = 2").count() == 150
