from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from gapfold.errors import DataError, SettingsError, StorageError
from gapfold.operators.fingerprints import collect_fingerprints
from gapfold.phone_use import AGE, DAILY, LABEL, SLEEP, SPEC
from gapfold.plans import features, profiling
from gapfold.sources.feature_store import (
    load_features,
    publish_features,
    verify_features,
)
from gapfold.sources.tables import Tables
from gapfold.sources.versions import Output
from tests.support import create_df, read_parquet_rows, write_tables


@pytest.fixture(scope="module")
def sources(spark, tiny):
    return Tables(spark, tiny).as_stored()


@pytest.fixture(scope="module")
def published(spark, sources, tmp_path_factory):
    return publish_features(
        Output(spark, str(tmp_path_factory.mktemp("features"))), sources, SPEC
    )


def _override_first_row(column, value):
    return {column: F.when(F.col("id") == 0, value).otherwise(F.col(column))}


def test_fingerprints_depend_on_content_but_not_row_order(spark):
    rows = [(1, "a", None), (2, "", 0.0), (3, None, 2.5)]
    schema = "id int, text string, number double"
    variants = {
        "base": create_df(spark, schema, rows),
        "same: reordered": create_df(spark, schema, rows[::-1]).repartition(3),
        "same: nan for null": create_df(
            spark, schema, [(1, "a", float("nan")), *rows[1:]]
        ),
        "same: wider id": create_df(spark, schema.replace("int", "bigint"), rows),
        "zero for null": create_df(spark, schema, [(1, "a", 0.0), *rows[1:]]),
        "null and empty swapped": create_df(
            spark, schema, [rows[0], (2, None, 0.0), (3, "", 2.5)]
        ),
        "row twice more": create_df(spark, schema, rows + rows[:1] * 2),
        "renamed": create_df(spark, schema.replace("text", "word"), rows),
        "null left": create_df(spark, "a int, b int", [(None, 1)]),
        "null right": create_df(spark, "a int, b int", [(1, None)]),
    }
    fingerprints = {
        name: result["fingerprint"]
        for name, result in collect_fingerprints(variants).items()
    }
    equivalent_variants = {name for name in fingerprints if name.startswith("same")}
    assert {fingerprints[name] for name in equivalent_variants} == {
        fingerprints["base"]
    }
    assert len(set(fingerprints.values())) == len(fingerprints) - len(
        equivalent_variants
    )


def test_identical_fold_tables_share_a_fingerprint(spark, odd):
    rows_by_dataset = {
        row.dataset: row for row in profiling.table_fingerprints(spark, odd).collect()
    }
    assert {
        name: row.same_as
        for name, row in rows_by_dataset.items()
        if row.same_as != name
    } == {"folds/imputer/42": "folds/classifier/42"}
    assert rows_by_dataset["survey_test"].n_rows == len(
        read_parquet_rows(odd, "survey_test")
    )


@pytest.mark.parametrize(
    "verdict, tamper",
    [
        ("ok", lambda train_df: train_df.orderBy(F.desc("id"))),
        ("row_count", lambda train_df: train_df.filter("id != 0")),
        ("columns", lambda train_df: train_df.select(*reversed(train_df.columns))),
        (
            "content",
            lambda train_df: train_df.withColumns(
                _override_first_row("missing_ratio", 2.0)
            ),
        ),
    ],
)
def test_verification_detects_tampered_tables(
    spark, sources, published, tmp_path, verdict, tamper
):
    tables = {"train": tamper(published.read("train")), "test": published.read("test")}
    draft = Output(spark, str(tmp_path)).draft()
    draft.write_all(tables)
    assert verify_features(draft, sources, SPEC) == "manifest"
    assert verify_features(draft.commit(**published.manifest), sources, SPEC) == verdict


def test_verification_detects_changed_definitions_and_sources(sources, published):
    flipped_df = sources["train"].withColumns(
        _override_first_row(LABEL, 1 - F.col(LABEL))
    )
    assert (
        verify_features(published, sources, replace(SPEC, min_denominator=1e-6))
        == "definition"
    )
    assert verify_features(published, sources | {"train": flipped_df}, SPEC) == "source"


@pytest.mark.parametrize(
    "spoil",
    [
        lambda train_df: train_df.union(train_df.limit(1)),
        lambda train_df: train_df.withColumns(_override_first_row("id", None)),
        lambda train_df: train_df.withColumns(_override_first_row(LABEL, 2)),
        lambda train_df: train_df.withColumns(_override_first_row(AGE, float("-inf"))),
        lambda train_df: train_df.withColumns(
            _override_first_row(DAILY, 1e308) | _override_first_row(SLEEP, 1e-9)
        ),
        lambda train_df: train_df.withColumn(AGE, F.col(AGE).cast("string")),
        lambda train_df: train_df.select(*reversed(train_df.columns)),
    ],
    ids=[
        "repeated id",
        "null id",
        "label 2",
        "infinite",
        "ratio overflows",
        "wrong type",
        "wrong order",
    ],
)
def test_failed_publish_keeps_previous_version_loadable(
    spark, sources, published, spoil
):
    store = Output(spark, published.path.removesuffix(f"/{published.name}"))
    with pytest.raises(DataError):
        publish_features(store, sources | {"train": spoil(sources["train"])}, SPEC)
    assert load_features(store, sources, SPEC).path == published.path


def test_recipe_rejects_stale_or_incomplete_feature_stores(spark, tiny, tmp_path):
    output_dir = str(tmp_path / "out")
    features_df = features.build_feature_tables(
        spark, tiny, output_dir, groups=["log_counts"]
    )
    assert features_df.columns == [
        "split",
        "id",
        *SPEC.raw,
        "log_notifications",
        "log_app_opens",
        LABEL,
    ]
    with pytest.raises(DataError, match="lacks"):
        features.load_recipe_features(spark, tiny, output_dir)
    truncated_dir = write_tables(
        tmp_path / "in",
        like=tiny,
        survey_test=read_parquet_rows(tiny, "survey_test")[1:],
    )
    with pytest.raises(StorageError, match="source"):
        features.load_recipe_features(spark, truncated_dir, output_dir)
    with pytest.raises(SettingsError):
        features.build_feature_tables(spark, tiny, output_dir, groups=["astrology"])


def test_profile_stores_fingerprints_and_sorted_drift(spark, tiny, sources, tmp_path):
    profiling.profile_report(spark, tiny, str(tmp_path))
    version = Output(spark, str(tmp_path / "profile")).current()
    differences = [
        float(row.difference)
        for row in spark.read.csv(f"{version.path}/mean_drift", header=True).collect()
    ]
    assert len(differences) == len(SPEC.numeric) and differences == sorted(
        differences, reverse=True
    )
    assert version.manifest["inputs"] == collect_fingerprints(sources)


def test_invalid_dataset_reports_violations_and_fails_profiling(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, survey_train=[{"id": 1, LABEL: 2}, {"id": 1, AGE: float("inf")}]
    )
    failed_checks = {
        row.check
        for row in profiling.validate_dataset(spark, input_dir).collect()
        if row.n_violations == 1
    }
    assert failed_checks == {
        "duplicate_id",
        "null_label",
        "non_binary_label",
        "infinite",
    }
    with pytest.raises(DataError):
        profiling.validate_dataset(spark, input_dir, strict=True)
    with pytest.raises(DataError):
        profiling.profile_report(spark, input_dir)


def test_ids_without_encoder_output_are_reported(spark, odd, tmp_path):
    with pytest.raises(DataError, match="no encoder output"):
        features.join_latent_features(spark, odd, str(tmp_path), strict=True)
    uncovered_df = (
        Output(spark, str(tmp_path / "uncovered_ids")).current().read("uncovered_ids")
    )
    assert (
        uncovered_df.count()
        == features.join_latent_features(spark, odd).filter("n_encoders = 0").count()
        > 0
    )
