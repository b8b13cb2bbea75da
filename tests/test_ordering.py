import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gapfold.functions.draws import uniform
from gapfold.operators import ordering
from gapfold.operators.lookups import is_hot_key, join_lookup, salted_join
from tests.support import assert_rows_equal, create_df, local, settings

rng = random.Random(5)
VALUES = [0.0, -0.0, -3.5, 5e-324, 1e300, 0.5, 0.5, 0.5, 0.5, 0.5000000000000001]
ROWS = [
    (
        rng.choice(["hot", "hot", "hot", f"g{id % 40}"]),
        id,
        rng.choice([rng.choice(VALUES), rng.random()]),
    )
    for id in range(3000)
]
SCHEMA = "run string, id bigint, value double"


def test_percentile_ranks_average_ties(spark):
    df = create_df(
        spark,
        SCHEMA,
        [("a", id, value) for id, value in enumerate([1.0, 2.0, 2.0, 3.0])],
    )
    ranked = ordering.with_percentile_ranks(df, ["run"], {"rank": "value"})
    assert_rows_equal(
        ranked.select("id", "rank"), [(0, 0.25), (1, 0.625), (2, 0.625), (3, 1.0)]
    )


@pytest.mark.parametrize("partitions", [1, 8, 50])
def test_average_ranks_match_pandas_with_skewed_groups_and_values(
    spark, as_if_large, partitions
):
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        ranked = local(
            ordering.with_average_ranks(
                create_df(spark, SCHEMA, ROWS), ["run"], {"rank": "value"}
            )
        )
    assert len(ranked) == len(ROWS)
    assert ranked["rank"].equals(ranked.groupby("run").value.rank())
    assert ranked.n.equals(ranked.groupby("run").id.transform("count"))


def test_prefix_sum_matches_exclusive_cumulative_sum(spark, as_if_large):
    df = create_df(spark, SCHEMA, ROWS).withColumn("id", F.col("id") + 2**60)
    totals = local(
        ordering.with_prefix_sum(df, "before", ["run"], ["id"], F.col("id") % 7)
    ).sort_values("id")
    weights = totals.id % 7
    assert totals.before.equals(weights.groupby(totals.run).cumsum() - weights)


def test_string_positions_follow_code_point_order(spark, as_if_large):
    texts = [
        "",
        "B",
        "a",
        "～",
        "\U0001f600",
        'q"\\',
        *[f"same prefix {number}" for number in range(900)],
    ]
    numbered = ordering.with_position(
        create_df(spark, "text string", zip(texts)), "position", [], ["text"]
    )
    assert_rows_equal(
        numbered.select("position", "text"), list(enumerate(sorted(texts)))
    )


def test_line_positions_are_contiguous_across_buckets(spark):
    lines = [2, 3, 9, 10, 500, 501, 70000]
    df = create_df(spark, "line bigint", zip(lines))
    numbered = ordering.with_line_position(df, "at", [], "line", lines_per_bucket=4)
    assert_rows_equal(numbered.select("at", "line"), list(enumerate(lines)))


def test_shuffled_positions_are_independent_of_partition_count(spark):
    def compute_positions(partitions: int) -> pd.DataFrame:
        with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
            df = create_df(spark, SCHEMA, ROWS).repartition(partitions)
            numbered = ordering.with_shuffled_position(
                df, "position", ["run"], uniform("test", 1, "id")
            )
            return local(numbered).sort_values("id", ignore_index=True)

    baseline = compute_positions(2)
    assert baseline.equals(compute_positions(19))
    assert all(
        sorted(group) == list(range(len(group)))
        for _, group in baseline.groupby("run").position
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_joins_match_plain_join(spark, as_if_large, how):
    df = create_df(
        spark,
        "run string, id bigint",
        [("hot" if id % 3 else f"cold{id}", id) for id in range(9000)],
    )
    lookup_df = create_df(
        spark,
        "run string, fact int",
        [("hot", -1), *[(f"cold{id}", id) for id in range(0, 12000, 2)]],
    )
    expected = df.join(lookup_df, "run", how).collect()
    assert_rows_equal(join_lookup(df, lookup_df, ["run"], how), expected)
    assert_rows_equal(
        salted_join(df, lookup_df, ["run"], how, F.lit(5), "id"), expected
    )


def test_detects_bounded_number_of_hot_keys(spark):
    df = spark.range(30000).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    hot_keys = {
        row.key for row in df.where(is_hot_key(df, ["key"])).distinct().collect()
    }
    assert -1 in hot_keys and len(hot_keys) <= 1000
