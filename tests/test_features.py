import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from gapfold.errors import DataError, SettingsError
from gapfold.functions import sql
from gapfold.functions.numeric import cross_entropy, logit_cross_entropy
from gapfold.functions.patterns import string_to_bitmask
from gapfold.operators.features import (
    derive_features,
    mask_fields,
    restore_raw,
    select_features,
)
from gapfold.phone_use import (
    DAILY,
    GAMING,
    GENDER,
    LABEL,
    NOTIFICATIONS,
    OPENS,
    RECIPE_FEATURES,
    SLEEP,
    SOCIAL,
    SPEC,
    STRESS,
    TOP8_COLUMNS,
    WEEKEND,
    WORK,
)
from gapfold.sources.tables import Tables
from gapfold.spec import Formula, Ratio, TableSpec
from tests.support import assert_rows_equal, create_df

ROW = {
    "id": 1,
    DAILY: 4.0,
    SOCIAL: 2.0,
    GAMING: 1.0,
    WORK: 5.0,
    SLEEP: 2.0,
    WEEKEND: 6.0,
}
ROW |= {
    NOTIFICATIONS: 80.0,
    OPENS: 40.0,
    STRESS: "High",
    "academic_work_impact": "None",
    LABEL: 1,
}


def _rows(spark, *rows):
    return create_df(spark, SPEC.schema(labelled=True), rows)


def test_derived_features_match_hand_computed_values(spark):
    features = (
        derive_features(_rows(spark, ROW | {"age": float("nan")}), SPEC)
        .first()
        .asDict()
    )
    expected = {
        "age": None,
        GENDER: "__MISSING__",
        "academic_work_impact": "__MISSING__",
        "academic_work_impact_is_missing": 0,
        "missing_count": 2,
        "missing_pattern": "age|gender",
        "entertainment_hours": 3,
        "work_minus_entertainment": 2,
        "known_usage_hours": 8,
        "unaccounted_screen_time": -4,
        "screen_to_sleep_ratio": 2,
        "opens_per_notification": 0.5,
        "weekend_minus_daily": 2,
        "log_notifications": math.log(81),
        "gender_x_stress": "__MISSING___High",
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_safe_division(spark):
    cases = [
        ("4", 2.0),
        ("2", 0.0),
        (None, 1.0),
        ("1", 1e-13),
        ("x", 1.0),
        ("1", math.nan),
    ]
    df = create_df(spark, "a string, b double", cases)
    assert [row[0] for row in df.selectExpr(sql.safe_divide("a", "b")).collect()] == [
        2.0
    ] + [None] * 5


@pytest.mark.parametrize(
    "value",
    [
        "",
        "it's",
        "back\\slash",
        "${env:HOME}",
        "line\nbreak",
        "女",
        -0.1,
        1e-300,
        math.inf,
        7,
    ],
)
def test_sql_literal_round_trips(spark, value):
    assert spark.range(1).selectExpr(sql.literal(value)).first()[0] == value


def test_logit_and_probability_losses_match_and_stay_finite(spark):
    df = create_df(
        spark, "z double, y int", [(0.3, 1), (-2.0, 1), (4.0, 0), (900.0, 0)]
    )
    z, y = F.col("z"), F.col("y")
    losses = df.select(
        logit_cross_entropy(z, y), cross_entropy(1 / (1 + F.exp(-z)), y)
    ).collect()
    assert all(
        logit_loss == pytest.approx(probability_loss)
        for logit_loss, probability_loss in losses[:3]
    )
    assert tuple(losses[3]) == pytest.approx((900, -math.log(1e-15)))


def test_masking_propagates_to_derived_features(spark):
    masked_df = mask_fields(
        _rows(spark, ROW), TOP8_COLUMNS, string_to_bitmask(F.lit("11111011"))
    )
    features = derive_features(masked_df, SPEC).first()
    assert features.notifications_per_day_is_missing == 1
    dependent_features = [
        name
        for name in SPEC.features()
        if "notification" in name and "missing" not in name
    ]
    assert [features[name] for name in dependent_features] == [None] * 5


def test_raw_columns_can_be_restored_from_features(spark, odd):
    features_df = derive_features(Tables(spark, odd).train, SPEC)
    assert_rows_equal(
        derive_features(restore_raw(features_df, SPEC), SPEC), features_df
    )


def test_feature_group_selection():
    assert (len(SPEC.features()), len(RECIPE_FEATURES)) == (45, 34)
    assert SPEC.features(["log_counts"]) == [
        *SPEC.raw,
        "log_notifications",
        "log_app_opens",
    ]


@pytest.mark.parametrize(
    "groups, exclude",
    [([], []), (["nope"], []), (["raw"], ["missing_count"]), (["raw"], SPEC.raw)],
)
def test_invalid_feature_selections_are_rejected(groups, exclude):
    with pytest.raises(SettingsError):
        SPEC.features(groups, exclude)


def test_selecting_an_unbuilt_feature_group_raises(spark):
    with pytest.raises(DataError, match="log_app_opens"):
        select_features(
            derive_features(_rows(spark, ROW), SPEC, SPEC.raw), SPEC, ["log_counts"]
        )


@pytest.mark.parametrize(
    "change", [{"label": "age"}, {"label": "two words"}, {"core": (GENDER,)}]
)
def test_invalid_specs_are_rejected(change):
    with pytest.raises(SettingsError):
        replace(SPEC, **change)


def test_operators_support_a_custom_schema(spark):
    derived = {
        "shape": {"area": Formula("width * height"), "aspect": Ratio("width", "height")}
    }
    spec = TableSpec(
        "sold",
        ("width", "height"),
        ("color",),
        ("width", "height"),
        ("width",),
        derived,
    )
    df = create_df(
        spark,
        spec.schema(labelled=True),
        [(1, 2.0, 4.0, None, 1), (2, 3.0, 0.0, "red", 0)],
    )
    features_df = derive_features(df, spec).select(
        "id", "area", "aspect", "missing_pattern"
    )
    assert_rows_equal(features_df, [(1, 8.0, 0.5, "color"), (2, 0.0, None, "")])
