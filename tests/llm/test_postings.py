from collections import Counter, defaultdict

import pytest

from gapfold.llm import frames, postings
from gapfold.llm.near_duplicates import near_duplicate_groups
from gapfold.llm.postings import N_HASH_SLICES, count_unique_shingles, shared_shingles
from tests.llm.corpus import mutate_text, generate_text
from tests.llm.test_near_duplicates import shingles
from tests.support import assert_rows_equal, create_df, collect_plan_metrics


def build_reference_postings(rows):
    inverted_index = defaultdict(list)
    for doc_id, text in rows:
        for shingle in shingles(text, 5):
            inverted_index[shingle].append(doc_id)
    return inverted_index.values()


def generate_overlapping_texts():
    return [
        *[
            mutate_text(generate_text(80, seed % 7), seed % 5, seed)
            for seed in range(40)
        ],
        generate_text(50, 99),
        "one",
        "",
    ]


def test_unique_shingle_counts_match_brute_force(spark):
    rows = [
        *enumerate(generate_overlapping_texts()),
        (None, generate_text(30, 99)),
        (None, generate_text(30, 98)),
        (-(2**62), generate_text(9, 97)),
    ]
    docs_df = create_df(spark, "doc_id bigint, text string", rows).repartition(3)
    expected = Counter(
        doc_ids[0]
        for doc_ids in build_reference_postings(rows)
        if len(doc_ids) == 1 and doc_ids[0] is not None
    )
    assert_rows_equal(
        count_unique_shingles(docs_df, 5, range(N_HASH_SLICES), 4_000),
        list(expected.items()),
    )


@pytest.mark.parametrize("most", [0, 190, 10_000])
def test_shared_shingles_match_brute_force_for_any_bucket_size_limit(
    spark, monkeypatch, most
):
    monkeypatch.setattr(postings, "MAX_BUCKET_POSTINGS", most)
    rows = list(enumerate(generate_overlapping_texts()))
    points_df = create_df(spark, "point bigint, text string", rows).repartition(3)
    even_df, odd_df = (
        shared_shingles(points_df, 5, range(first_slice, N_HASH_SLICES, 2), 4_000)
        for first_slice in (0, 1)
    )
    expected = Counter(
        (point, len(point_ids), min(point_ids))
        for point_ids in build_reference_postings(rows)
        if len(point_ids) > 1
        for point in point_ids
    )
    result_df = (
        even_df.union(odd_df).groupBy("point", "n_rows", "anchor").sum("n_alike")
    )
    assert_rows_equal(
        result_df, [(*key, n_shingles) for key, n_shingles in expected.items()]
    )


def test_large_duplicate_groups_do_not_explode_to_one_row_per_shingle(
    spark, monkeypatch
):
    row_counts = []
    original_materialized = frames.materialized

    def materialized_spy(df):
        row_counts.extend(collect_plan_metrics(df, "Generate", "numOutputRows"))
        row_counts.extend(
            collect_plan_metrics(df.select("*"), "Exchange", "shuffleRecordsWritten")
        )
        return original_materialized(df)

    monkeypatch.setattr(frames, "materialized", materialized_spy)
    base_text = generate_text(1_000, 1)
    texts = [
        *[generate_text(1_000, 2)] * 200,
        *[f"{base_text} {number}" for number in range(200)],
    ]
    groups_df = near_duplicate_groups(
        create_df(spark, "doc_id bigint, text string", list(enumerate(texts)))
    )
    assert_rows_equal(
        groups_df.groupBy("component_id", "n_links").count(),
        [(0, 199, 200), (200, 199, 200)],
    )
    assert max(row_counts) < 50 * len(texts)
