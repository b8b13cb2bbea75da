"""Test that large loads of fold predictions, which are packed for the shuffle, are stored like small loads."""

from datetime import datetime

from gapfold.operators import new_rows
from gapfold.sources import fold_store
from gapfold.sources.fold_store import FoldStore
from gapfold.sources.tables import SCHEMAS
from gapfold.sources.versions import Output
from tests.support import assert_rows_equal, create_df


def test_packed_loads_deduplicate_keep_latest_rows_and_split_large_folds(
    spark, tmp_path, monkeypatch
):
    def make_rows(fold, hour, ids, split="valid"):
        return [
            ("run", 42, fold, split, id, id / 1000, datetime(2024, 1, 1, hour))
            for id in ids
        ]

    monkeypatch.setattr(fold_store, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(fold_store, "_added_in_ranges", None)
    monkeypatch.setattr(new_rows, "ROWS_PER_CHUNK", 64)
    store = FoldStore(Output(spark, str(tmp_path)))
    batches = [
        make_rows(0, 1, range(400))
        + make_rows(0, 1, [7] * 300)
        + make_rows(1, 1, [1, 2])
        + make_rows(2, 5, [3, 4]),
        make_rows(0, 1, range(300, 500))
        + make_rows(0, 1, [7], "test")
        + make_rows(1, 2, [9])
        + make_rows(2, 4, [5]),
    ]
    for rows in [*batches, batches[0]]:
        store.load(create_df(spark, SCHEMAS["fold_predictions"], rows))
    expected = (
        make_rows(0, 1, range(500))
        + make_rows(0, 1, [7], "test")
        + make_rows(1, 2, [9])
        + make_rows(2, 5, [3, 4])
    )
    columns = [
        "run_id",
        "random_state",
        "fold",
        "split",
        "id",
        "prediction",
        "written_at",
    ]
    assert_rows_equal(store.read().select(*columns), expected)
    index_entries = store.index().collect()
    assert sum(entry.n for entry in index_entries) == len(expected)
    assert (
        max(entry.n for entry in index_entries) <= 100
        and sum(entry.fold == 2 for entry in index_entries) == 1
    )
