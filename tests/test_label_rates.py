"""Test label rates (target encoding) against a reference implementation and for target leakage."""

import random

import pytest
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.operators.label_rates import RateSettings, LabelRates
from gapfold.operators.lookups import BROADCAST_SETTING
from gapfold.streaming.arrivals import append_to_table
from tests.support import assert_rows_equal, create_df, settings

SCHEMA = "random_state int, id bigint, fold int, shop string, outcome int"


def make_shop_rows(rate_settings: RateSettings, n_rows: int = 120) -> list[tuple]:
    rng = random.Random(1)
    customers = [
        (id, rng.choice(["a", "A", " a", "", f"rare {id}"]), rng.randint(0, 1))
        for id in range(n_rows)
    ]
    return [
        (seed, id, rng.randrange(rate_settings.n_folds), *rest)
        for seed in rate_settings.seeds
        for id, *rest in customers
    ]


def compute_smoothed_rate(rows, level: str) -> float:
    prior = sum(row.outcome for row in rows) / len(rows) if rows else 0.5
    level_labels = [row.outcome for row in rows if row.shop == level]
    return (sum(level_labels) + 20 * prior) / (len(level_labels) + 20)


def get_rates_for_fit(df, rate_settings: RateSettings, fit_no: int):
    """Return the rows for the fit's seed with a ``rate`` column, which is cross-fitted for training rows."""
    rates, (seed, fold) = (
        LabelRates.fit(df, ["shop"], "outcome", rate_settings),
        rate_settings.fits[fit_no],
    )
    seed_df = df.filter(f"random_state = {seed}").withColumn("own_fold", F.col("fold"))
    rate_expr = f"IF(fold = {fold}, {rates.rate('shop', fit_no)}, {rates.cross_fitted_rate('shop', fit_no)}) AS rate"
    return rates.with_evidence(rates.looked_up(seed_df, ["shop"]), ["shop"]).selectExpr(
        "*", "_group AS part", rate_expr
    )


@pytest.mark.parametrize(
    "evidence, fit_no, n_groups",
    [(RateSettings([7], 5), 2, 5), (RateSettings([7, -3], 2), 3, 8)],
)
def test_rate_uses_only_training_rows_from_other_groups(
    spark, as_if_large, evidence, fit_no, n_groups
):
    rows = get_rates_for_fit(
        create_df(spark, SCHEMA, make_shop_rows(evidence)), evidence, fit_no
    ).collect()
    fold = evidence.fits[fit_no][1]
    assert (
        len({row.part for row in rows})
        == len({(row.fold, row.part) for row in rows})
        == n_groups
    )
    for row in rows:
        out_of_group_rows = [
            other for other in rows if other.fold != fold and other.part != row.part
        ]
        assert row.rate == pytest.approx(
            compute_smoothed_rate(out_of_group_rows, row.shop)
        )


def test_validation_labels_and_own_label_do_not_leak_into_rate(spark):
    rate_settings = RateSettings([7], 3)
    df = create_df(spark, SCHEMA, make_shop_rows(rate_settings))
    train_id = df.filter("fold = 1 AND shop = 'a'").first().id

    def get_rates_with_flipped_labels(condition: str) -> dict:
        flipped_df = df.withColumn(
            "outcome", F.expr(f"IF({condition}, 1 - outcome, outcome)")
        )
        return dict(
            get_rates_for_fit(flipped_df, rate_settings, 0)
            .select("id", "rate")
            .collect()
        )

    baseline_rates = get_rates_with_flipped_labels("false")
    flipped_rates = get_rates_with_flipped_labels(f"id = {train_id}")
    assert get_rates_with_flipped_labels("fold = 0") == baseline_rates
    assert (
        flipped_rates[train_id] == baseline_rates[train_id]
        and flipped_rates != baseline_rates
    )


def test_rate_defaults_to_one_half_without_training_data(spark):
    rates = LabelRates.fit(
        create_df(spark, SCHEMA, []), ["shop"], "outcome", RateSettings([1], 2)
    )
    joined_df = rates.looked_up(
        create_df(spark, "id bigint, shop string", [(1, "a")]), ["shop"]
    )
    assert_rows_equal(joined_df.selectExpr(rates.rate("shop", 0)), [(0.5,)])
    with pytest.raises(SettingsError):
        RateSettings([1], 1)


def test_streaming_lookup_on_large_vocabulary_spreads_hot_key_across_partitions(
    spark, as_if_large, tmp_path
):
    shop_expr = "IF(id < 3000, 'hot', string(id)) AS shop"
    columns = [
        "id",
        "1 AS random_state",
        "int(id % 2) AS fold",
        shop_expr,
        "1 AS outcome",
    ]
    df = spark.range(4_000).selectExpr(*columns)
    df.write.parquet(str(tmp_path / "rows"))
    LabelRates.fit(df, ["shop"], "outcome", RateSettings([1], 2)).save(str(tmp_path))
    stream_df = spark.readStream.schema(df.schema).parquet(str(tmp_path / "rows"))
    with settings(spark, {BROADCAST_SETTING: "0"}):
        joined_df = LabelRates.load(spark, str(tmp_path)).looked_up(stream_df, ["shop"])
    output_df = append_to_table(
        joined_df.select("shop", F.spark_partition_id().alias("task")),
        str(tmp_path / "streamed"),
    )
    partition_sizes = [
        row["count"] for row in output_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 1_000


def test_counts_are_summed_exactly_as_doubles(spark):
    counts_df = spark.sql(f"SELECT array({2**50}L, 1L, 2L, 3L, 4L) AS n")
    total_df = counts_df.selectExpr(RateSettings([1], 5).summed("n", seed=1, fold=1))
    assert total_df.dtypes[0][1] == "double" and total_df.first()[0] == 2**50 + 9
