import math

import pytest

from gapfold.errors import DataError, SettingsError
from gapfold.operators import sampling
from gapfold.phone_use import LABEL
from gapfold.plans import splits
from tests.support import (
    assert_balanced_folds,
    create_df,
    local,
    settings,
    stored,
    write_tables,
)


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_folds_are_balanced_overall_and_per_class(spark, folder):
    folds = local(splits.stratified_folds(spark, folder))
    assert sorted(folds.random_state.unique()) == [42, 2026, 3407]
    for _, seed_folds in folds.groupby("random_state"):
        assert sorted(seed_folds.id) == sorted(stored(folder, "survey_train").id)
        assert_balanced_folds(seed_folds, 5)


def test_fold_assignments_are_independent_across_seeds_and_adjacent_ids(spark, small):
    folds_by_seed = local(splits.stratified_folds(spark, small)).pivot(
        index="id", columns="random_state", values="fold"
    )
    assert 0.15 < (folds_by_seed[42] == folds_by_seed[2026]).mean() < 0.25
    assert 0.15 < (folds_by_seed[42] == folds_by_seed[42].shift()).mean() < 0.25


@pytest.mark.parametrize("labels", [[1] * 10, [0, 1, 0, 1], []])
def test_too_few_rows_or_single_class_yields_no_folds(spark, tmp_path, labels):
    tables_dir = write_tables(
        tmp_path,
        survey_train=[{"id": id, LABEL: label} for id, label in enumerate(labels)],
    )
    assert splits.stratified_folds(spark, tables_dir).count() == 0
    with pytest.raises(DataError):
        splits.stratified_folds(spark, tables_dir, strict=True)


def test_stratified_sample_has_exact_size_and_preserves_class_proportions(
    spark, folder
):
    result = local(splits.stratified_sample(spark, folder, rows=101))
    n_train = len(stored(folder, "survey_train"))
    for request_type, expected_size in {"fraction": n_train // 2, "rows": 101}.items():
        rows = result[result.request == request_type]
        assert (len(rows), rows.selected.sum()) == (n_train, expected_size)
        for _, class_rows in rows.groupby(LABEL):
            assert (
                abs(
                    class_rows.selected.sum()
                    - expected_size * len(class_rows) / n_train
                )
                <= 0.5
            )


def test_sample_size_above_row_count_selects_all_rows(spark, odd):
    assert local(
        splits.stratified_sample(spark, odd).filter("request = 'rows'")
    ).selected.all()


@pytest.mark.parametrize("job", [splits.random_holdout, splits.stratified_holdout])
def test_holdout_is_exactly_ten_percent_of_each_training_fold(spark, folder, job):
    result = local(job(spark, folder))
    assignments = stored(folder, "fold_assignments").query(
        "fold_set == 'classifier' and random_state == 42"
    )
    for fold, rows in result.groupby("fold"):
        assert set(rows.id) == set(assignments.id[assignments.fold != fold])
        assert set(rows.n_holdout) == {rows.holdout.sum()} == {round(len(rows) / 10)}
        for _, class_rows in rows.groupby(LABEL) if LABEL in rows else []:
            assert (
                abs(
                    class_rows.holdout.sum()
                    - rows.holdout.sum() * len(class_rows) / len(rows)
                )
                < 1
            )
    assert result.groupby("id").holdout.all().mean() < 0.02


def test_holdout_size_rounds_half_to_even_and_leaves_training_rows(spark):
    sizes_df = create_df(spark, "n bigint", zip([1, 2, 5, 15, 25, 35, 10**13 + 5]))
    actual = [
        row[0]
        for row in sizes_df.select(
            sampling.holdout_size(0.1, keep_at_least=1)
        ).collect()
    ]
    assert actual == [0, 1, 1, 2, 2, 4, 10**12]


@pytest.mark.parametrize(
    "request_",
    [
        {},
        {"fraction": 0.0},
        {"rows": 0},
        {"fraction": 0.5, "rows": 3},
        {"fraction": math.inf},
    ],
)
def test_invalid_or_ambiguous_sample_sizes_are_rejected(request_):
    with pytest.raises(SettingsError):
        sampling.sample_size(**request_)
