import zlib

from gapfold.llm import jobs, jobs_sql
from gapfold.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, read_parquet_rows


def test_shards_are_contiguous_balanced_and_gapless(spark, as_if_large):
    rows = with_edge_case_rows([generate_text(seed % 90, seed) for seed in range(400)])
    actual = sorted(
        assign_shards(documents(spark, rows), 7).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert_rows_equal(
        [(row.doc_id, row.size) for row in actual],
        [(i, len((text or "").encode()) + 1) for i, text in rows],
    )
    ids = [-1 if row.doc_id is None else row.doc_id for row in actual]
    assert ids == sorted(ids)
    sizes = [row.size for row in actual]
    for shard in range(7):
        shard_rows = [row for row in actual if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 7) <= max(sizes)
    assert_colliding_columns_preserved(actual, replaced=["Size"])


def test_oversized_document_is_written_to_shard_containing_its_midpoint(
    spark, tmp_path
):
    sharded_df = assign_shards(
        documents(spark, [(1, "a"), (2, "b" * 1_000_000), (3, None)]), 5
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).selectExpr(
        "doc_id", "length(text)", "shard", "slot"
    )
    assert_rows_equal(written_df, [(1, 1, 0, 0), (2, 1_000_000, 2, 0), (3, None, 4, 0)])


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_job_matches_sql(spark, small):
    result_df = jobs.shard_documents(spark, small)
    assert_matches_sql(result_df, jobs_sql.SHARD_DOCUMENTS_SQL, small)
    docs = read_parquet_rows(small, "documents")
    checksums = [
        (row["doc_id"], zlib.crc32(row["text"].encode()), "bytes", None) for row in docs
    ]
    assert_rows_equal(
        result_df.select("doc_id", "text_crc32", "law", "grown_shard"), checksums
    )


def test_job_matches_sequential_shard_assignment(spark, small):
    sizes = sorted(
        (row["doc_id"], len(row["text"].encode()) + 1)
        for row in read_parquet_rows(small, "documents")
    )
    total_size = sum(size for _, size in sizes)
    offset = 0
    shard_counts = [0] * 16
    expected = []
    for doc_id, size in sizes:
        shard = (2 * offset + size) * 16 // (2 * total_size)
        expected.append((doc_id, size, shard, shard_counts[shard]))
        offset, shard_counts[shard] = offset + size, shard_counts[shard] + 1
    assert_rows_equal(
        jobs.shard_documents(spark, small).select("doc_id", "size", "shard", "slot"),
        expected,
    )
