import hashlib

from gapfold.llm import jobs, jobs_sql
from gapfold.llm.exact_duplicates import exact_duplicate_groups
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    documents,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, read_parquet_rows


def test_duplicate_groups_match_brute_force(spark, as_if_large):
    long_text = "é" * 100_000
    boundary_texts = ["x" * length for length in (63, 64, 64, 65, 576, 576, 577)]
    same_suffix_texts = [char * 64 + "tail" for char in "aabb"]
    hot_key_texts = ["the same text " * 10] * 400
    rows = with_edge_case_rows(
        [
            long_text,
            long_text,
            long_text + "a",
            long_text + "b",
            *boundary_texts,
            *same_suffix_texts,
            *hot_key_texts,
        ]
    )
    actual = exact_duplicate_groups(
        documents(spark, rows), first_digit_bytes=64
    ).collect()

    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    ranked_groups = [
        sorted(ids, key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        for ids in ids_by_text.values()
    ]
    expected = [
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ranked_groups
        for rank, doc_id in enumerate(ids)
    ]
    assert_rows_equal(
        [(row.doc_id, row.keep_id, row.group_size, row.kept) for row in actual],
        expected,
    )
    assert_colliding_columns_preserved(actual)


def test_keeps_exactly_one_of_identical_rows(spark):
    result_df = exact_duplicate_groups(
        documents(spark, [(1, "a"), (1, "a"), (None, "b"), (None, "b")])
    )
    expected = [(1, 1, True), (1, 1, False), (None, None, True), (None, None, False)]
    assert_rows_equal(result_df.select("doc_id", "keep_id", "kept"), expected)


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicate_groups(documents(spark, [])).collect() == []


def test_job_matches_sql(spark, small):
    assert_matches_sql(
        jobs.exact_duplicates(spark, small), jobs_sql.EXACT_DUPLICATES_SQL, small
    )


def test_job_matches_in_memory_grouping_by_text(spark, small):
    ids_by_text = {}
    for row in read_parquet_rows(small, "documents"):
        ids_by_text.setdefault(row["text"].encode(), []).append(row["doc_id"])
    expected = [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    assert_rows_equal(jobs.exact_duplicates(spark, small), expected)
