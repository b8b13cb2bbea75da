"""Tests for mask augmentation and cell masking, checked against reference values computed in plain Python."""

import math
from collections import Counter
from itertools import combinations, permutations

import pandas as pd
import pytest

from gapfold.operators import augmentation
from gapfold.phone_use import CORE_COLUMNS, DAILY, LABEL, TOP8_COLUMNS
from gapfold.plans import missingness
from tests.support import local, stored, write_tables


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def patterns(pdf: pd.DataFrame, columns) -> pd.Series:
    return pdf[list(columns)].notna().astype(int).astype(str).agg("".join, axis=1)


def assert_counts_within_tolerance(actual: Counter, expected: dict) -> None:
    """Assert that no unexpected outcome occurs and each count is within five standard deviations plus 3 of its mean."""
    assert set(actual) <= set(expected)
    for outcome, mean in expected.items():
        assert abs(actual[outcome] - mean) <= 5 * math.sqrt(mean) + 3, outcome


def read_training_rows(folder, fold) -> pd.DataFrame:
    assignments = stored(folder, "fold_assignments").query(
        "fold_set == 'classifier' and random_state == 42"
    )
    return (
        stored(folder, "survey_train")
        .set_index("id")
        .loc[assignments.id[assignments.fold != fold]]
    )


def compute_importance_weights(train, test, columns) -> dict:
    train_counts = Counter(patterns(train, columns))
    test_counts = Counter(
        pattern for pattern in patterns(test, columns) if "0" in pattern
    )
    return {
        pattern: count / len(test) / (max(train_counts[pattern], 0.5) / len(train))
        for pattern, count in test_counts.items()
    }


def assert_copies_match_sources(copies, train, columns) -> None:
    sources = train.loc[copies.id].reset_index()
    copies = copies.reset_index()
    assert list(patterns(copies, columns)) == list(copies.pattern)
    assert copies[LABEL].equals(sources[LABEL])
    assert copies[list(columns)].equals(
        sources[list(columns)].where(copies[list(columns)].notna())
    )


def test_copies_come_from_complete_training_rows_and_follow_importance_weights(
    spark, folder
):
    all_copies = local(missingness.mask_augment(spark, folder))
    for fold in range(5):
        copies, train = all_copies[all_copies.fold == fold], read_training_rows(
            folder, fold
        )
        assert sorted(copies.copy_no) == list(range(1, round(len(train) / 5) + 1))
        assert set(patterns(train.loc[copies.id], CORE_COLUMNS)) == {"11111"}
        assert_copies_match_sources(copies, train, CORE_COLUMNS)
        assert copies[f"{DAILY}_is_missing"].eq(copies[DAILY].isna()).all()
        assert copies.weekend_minus_daily[copies[DAILY].isna()].isna().all()
        weights = compute_importance_weights(
            train, stored(folder, "survey_test"), CORE_COLUMNS
        )
        expected = {
            pattern: len(copies) * weight / sum(weights.values())
            for pattern, weight in weights.items()
        }
        assert_counts_within_tolerance(Counter(copies.pattern), expected)


def test_weighted_training_sets(spark, folder):
    result = local(missingness.mask_augment_weighted(spark, folder))
    for fold in range(5):
        train = read_training_rows(folder, fold)
        originals, copies = (
            result[(result.fold == fold) & (result.is_copy == flag)]
            for flag in (False, True)
        )
        assert sorted(originals.row_key) == sorted(train.index) and set(
            originals.weight
        ) == {1}
        assert sorted(copies.row_key) == list(range(1, round(len(train) / 5) + 1))
        assert_copies_match_sources(copies, train, TOP8_COLUMNS)
        importance = copies.pattern.map(
            compute_importance_weights(
                train, stored(folder, "survey_test"), TOP8_COLUMNS
            )
        )
        expected = (
            importance / importance.mean() * len(train) / (len(train) + len(copies))
        )
        assert list(copies.weight) == pytest.approx(list(expected))


def _tables(tmp_path, train_patterns, test_patterns):
    def build_rows(row_patterns):
        return [
            {"id": id, LABEL: id % 2}
            | {name: 1.0 for name, bit in zip(TOP8_COLUMNS, pattern) if bit == "1"}
            for id, pattern in enumerate(row_patterns)
        ]

    folds = [("classifier", 42, id, id % 5) for id in range(len(train_patterns))]
    train = build_rows(train_patterns)
    test = build_rows(test_patterns)
    return write_tables(
        tmp_path, survey_train=train, survey_test=test, fold_assignments=folds
    )


@pytest.mark.parametrize(
    "block", [100, 1 << 16], ids=["many blocks and salts", "one block"]
)
def test_compatible_sources_are_sampled_uniformly_across_pools(
    spark, tmp_path, monkeypatch, block
):
    monkeypatch.setattr(augmentation, "_COPIES_PER_BLOCK", block)
    source_patterns = ["11111110"] * 2 + ["11000000"] * 18 + ["00000000"] * 4980
    tables_dir = _tables(tmp_path, source_patterns, ["10000000", "00000001"])
    copies = local(
        missingness.mask_augment_weighted(spark, tables_dir, fraction=1.0).where(
            "is_copy AND fold = 4"
        )
    )
    assert set(copies.pattern) == {"10000000"} and sorted(copies.row_key) == list(
        range(1, 4001)
    )
    assert_counts_within_tolerance(
        Counter(copies.id), {id: 4000 / 16 for id in range(20) if id % 5 != 4}
    )


@pytest.mark.parametrize(
    "train, test", [("01111111", "10111111"), ("11111111", "11111111")]
)
def test_no_copies_without_eligible_source_or_incomplete_pattern(
    spark, tmp_path, train, test
):
    assert (
        missingness.mask_augment(spark, _tables(tmp_path, [train] * 20, [test])).count()
        == 0
    )


def _make_mask_pattern(masked_indices) -> str:
    return "".join("0" if index in masked_indices else "1" for index in range(5))


def compute_mask_probabilities(observed_pattern: str, test: pd.DataFrame) -> Counter:
    observed = [index for index, bit in enumerate(observed_pattern) if bit == "1"]
    test_counts = Counter(
        pattern
        for pattern in patterns(test, CORE_COLUMNS)
        if 1 <= pattern.count("0") <= 3
    )
    probs = Counter()
    for pattern, count in test_counts.items():
        masked = [index for index in observed if pattern[index] == "0"]
        sizes = range(1, min(3, len(observed)) + 1)
        if masked or not observed:
            probs[_make_mask_pattern(masked)] += count / test_counts.total()
            continue
        for size in sizes:
            for subset in combinations(observed, size):
                probs[_make_mask_pattern(subset)] += (
                    count
                    / test_counts.total()
                    / len(sizes)
                    / math.comb(len(observed), size)
                )
    return probs


def assert_matches_test_missingness(masks: pd.DataFrame, folder: str) -> None:
    test = stored(folder, "survey_test")
    expected = Counter()
    for observed, count in Counter(masks.observed_pattern).items():
        probs = compute_mask_probabilities(observed, test)
        assert set(masks.mask_pattern[masks.observed_pattern == observed]) <= set(probs)
        expected.update({mask: count * prob for mask, prob in probs.items()})
    assert_counts_within_tolerance(Counter(masks.mask_pattern), expected)


def test_training_masks_match_test_set_missingness(spark, folder):
    masks = (
        local(missingness.sample_cell_masks(spark, folder)).set_index("id").sort_index()
    )
    assert masks.observed_pattern.equals(
        patterns(
            stored(folder, "survey_train").set_index("id").sort_index(), CORE_COLUMNS
        )
    )
    assert masks.n_hidden.eq(masks.mask_pattern.str.count("0")).all()
    assert_matches_test_missingness(masks, folder)


def test_no_masks_without_eligible_test_pattern(spark, tmp_path):
    assert (
        missingness.sample_cell_masks(
            spark, _tables(tmp_path, ["11111111"] * 9, ["00000000"])
        ).count()
        == 0
    )


def test_large_validation_bank_is_not_topped_up(spark, small):
    bank = local(missingness.validation_mask_bank(spark, small))
    assert (
        len(bank) == 3 * len(stored(small, "survey_train")) and not bank.topped_up.any()
    )
    assert_matches_test_missingness(bank, small)


@pytest.mark.parametrize("min_cells", [25, 50])
def test_small_validation_bank_is_topped_up_to_min_cells_where_possible(
    spark, odd, min_cells
):
    key = ["id", "repeat_no"]
    baseline = (
        local(missingness.validation_mask_bank(spark, odd, min_cells=0))
        .set_index(key)
        .sort_index()
    )
    bank = (
        local(missingness.validation_mask_bank(spark, odd, min_cells=min_cells))
        .set_index(key)
        .sort_index()
    )
    assert bank.topped_up.any() and bank.topped_up.equals(
        bank.mask_pattern != baseline.mask_pattern
    )
    assert set(bank[bank.topped_up].reset_index().repeat_no) == {0}
    for index in range(5):
        before, after = (
            baseline.mask_pattern.str[index] == "0",
            bank.mask_pattern.str[index] == "0",
        )
        eligible = (
            (baseline.observed_pattern.str[index] == "1")
            & ~before
            & (baseline.index.get_level_values("repeat_no") == 0)
        )
        assert (after >= before).all() and (after <= (before | eligible)).all()
        n_before, n_after, n_eligible = (
            flags.groupby(bank.fold).sum() for flags in (before, after, eligible)
        )
        assert n_after.equals(
            (n_before + n_eligible).clip(upper=min_cells).clip(lower=n_before)
        )


def test_balanced_masks_favor_least_masked_fields(spark, tmp_path):
    tables_dir = _tables(
        tmp_path,
        ["11111111"] * 6000,
        ["01111111"] * 6 + ["00111111"] * 3 + ["11011111"],
    )
    bank = local(missingness.balanced_mask_bank(spark, tables_dir))
    assert_matches_test_missingness(bank[~bank.balanced], tables_dir)
    counts = [1] * 5
    for _, masks in bank.groupby("repeat_no"):
        assert {tuple(actual) for actual in masks.field_counts} == {tuple(counts)}
        assert_counts_within_tolerance(
            Counter(masks.balanced), {True: 1200, False: 4800}
        )
        expected = Counter()
        for order in (
            order for size in (1, 2, 3) for order in permutations(range(5), size)
        ):
            prob = 1 / 3
            remaining_weight = sum(1 / count for count in counts)
            for index in order:
                prob = prob / counts[index] / remaining_weight
                remaining_weight = remaining_weight - 1 / counts[index]
            expected[_make_mask_pattern(order)] += prob * masks.balanced.sum()
        assert_counts_within_tolerance(
            Counter(masks.mask_pattern[masks.balanced]), expected
        )
        counts = [
            count + (masks.mask_pattern.str[index] == "0").sum()
            for index, count in enumerate(counts)
        ]
