from pathlib import Path

from pyspark.sql import functions as F

from gapfold.llm.frames import salted_join, keeping_only_result, stored
from gapfold.runtime import new_scratch_dir


def test_operator_cleans_up_only_its_own_intermediate_tables(spark):
    input_df = stored(spark.range(3))
    scratch_root = Path(new_scratch_dir(spark).removeprefix("file:")).parent
    paths_before = set(scratch_root.iterdir())
    result_df = keeping_only_result(lambda df: stored(stored(df)).filter("id > 0"))(
        input_df
    )
    assert (input_df.count(), result_df.count()) == (3, 2)
    assert (
        paths_before < set(scratch_root.iterdir())
        and len(set(scratch_root.iterdir()) - paths_before) == 1
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(9_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(
        skewed_df,
        spark.range(6_000).selectExpr("id AS key", "-id AS fact"),
        ["key"],
        "left",
        spread_by="id",
    )
    actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(actual) == 9_000 and all(
        row.fact == (-row.key if row.key < 6_000 else None) for row in actual
    )
    assert len({row.task for row in actual if row.key == 0}) > 1
