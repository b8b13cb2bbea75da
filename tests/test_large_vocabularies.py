"""Test that every distinct training value of a high-cardinality feature gets its own one-hot index."""

import pytest

from gapfold.errors import DataError
from gapfold.models import indicators
from gapfold.models.folds import FitKey, Folds
from gapfold.models.imputer import ImputerInputs
from gapfold.operators.vocabularies import (
    VocabularyEncoder,
    category_levels,
    exact_value_exprs,
)
from gapfold.spec import TableSpec
from tests.support import settings

SPEC = TableSpec(
    label="outcome",
    numeric=("amount",),
    categorical=("shop",),
    core=("amount",),
    leading=("amount",),
)
FIT = FitKey(1, 1)


def make_folds(spark, n_values: int) -> Folds:
    """Build folds where fold 1 trains on ``n_values`` distinct shops and amounts and validates on one unseen pair."""
    ids_df = spark.range(n_values + 1)
    df = ids_df.selectExpr(
        "id",
        "double(id) AS amount",
        "lpad(string(id), 6, '0') AS shop",
        "int(id < 900) AS outcome",
    )
    return Folds(
        df,
        ids_df.selectExpr("id", "1 AS random_state", f"int(id = {n_values}) AS fold"),
        SPEC,
        [1],
        2,
    )


@pytest.fixture(scope="module")
def folds(spark):
    return make_folds(spark, 2_000)


def test_imputers_have_an_indicator_for_every_level(folds):
    encoder = folds.encoders(folds.rows, category_levels(SPEC))[FIT]
    slots_df = (
        ImputerInputs(SPEC.core, {"amount": (0.0, 1.0)}, encoder)
        .assemble(folds.rows, "0")
        .select("_slots")
    )
    assert len({slots[-1] for (slots,) in slots_df.collect()}) == 2_001


def test_token_indices_do_not_collide_and_oversized_vocabulary_is_rejected(
    spark, tmp_path, monkeypatch
):
    folds = make_folds(spark, 70_000)
    folds.encoders(folds.rows, {"amount": exact_value_exprs(SPEC)["amount"]})[FIT].save(
        str(tmp_path)
    )
    encoder = VocabularyEncoder.load(spark, str(tmp_path))
    tokens_df = encoder.tokens(folds.rows)
    vectors = (
        indicators.with_one_hot_vector(tokens_df, "slots", encoder.token_counts())
        .select("id", "slots")
        .collect()
    )
    assert {id: list(vector.indices) for id, vector in vectors} == {
        id: [id + 2] for id in range(70_000)
    } | {70_000: [1]}
    monkeypatch.setattr(indicators, "MAX_MODEL_INPUTS", 70_001)
    with pytest.raises(DataError):
        indicators.with_one_hot_vector(tokens_df, "slots", encoder.token_counts())
