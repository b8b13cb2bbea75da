from pathlib import Path

import pytest

from gapfold.runtime import (
    checkpoint_df,
    map_concurrently,
    materialized,
    releasing_tables,
    new_scratch_dir,
)
from gapfold.sources.workspace import Workspace


def list_scratch_entries(spark) -> set[Path]:
    return set(Path(new_scratch_dir(spark).removeprefix("file:")).parent.iterdir())


def test_releasing_tables_cleans_up_only_its_own_tables_across_threads(spark):
    existing_df = materialized(spark.range(3))
    entries_before = list_scratch_entries(spark)
    with releasing_tables():
        first_df, second_df = map_concurrently(
            spark, materialized, [existing_df, existing_df]
        )
        with releasing_tables():
            materialized(first_df)
        assert len(list_scratch_entries(spark) - entries_before) == 2
        published_df = Workspace(spark).publish("both", first_df.union(second_df))
    assert (existing_df.count(), published_df.count()) == (3, 6)
    assert len(list_scratch_entries(spark) - entries_before) == 1


def test_releasing_tables_cleans_up_on_exception(spark):
    existing_df = materialized(spark.range(3))
    entries_before = list_scratch_entries(spark)
    with pytest.raises(ZeroDivisionError), releasing_tables():
        materialized(existing_df).count() / 0
    assert list_scratch_entries(spark) == entries_before


def test_releasing_tables_cleans_up_its_checkpoints(spark):
    existing_df = checkpoint_df(spark.range(3))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    entries_before = set(checkpoint_dir.iterdir())
    with releasing_tables():
        assert (
            checkpoint_df(existing_df).count() == 3
            and len(set(checkpoint_dir.iterdir()) - entries_before) == 1
        )
    assert set(checkpoint_dir.iterdir()) == entries_before and existing_df.count() == 3
