import itertools
import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gapfold.llm import frames, jobs, jobs_sql, near_duplicates, voronoi
from gapfold.llm.components import connected_components
from gapfold.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from gapfold.llm.shingles import ShingleSets, SimilaritySettings
from gapfold.runtime import new_scratch_dir
from tests.llm.corpus import (
    WORD_PATTERN,
    assert_colliding_columns_preserved,
    assert_matches_sql,
    documents,
    mutate_text,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, create_df, read_parquet_rows

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, n_words):
    words = WORD_PATTERN.findall((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def brute_force_similar_pairs(texts, similarity):
    shingle_sets = [shingles(text, similarity.n_words) for text in texts]
    return [
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= similarity.percent * len(left | right)
    ]


def find_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for i, j in edges:
        if components[i] is not components[j]:
            components[i] |= components[j]
            for node in list(components[j]):
                components[node] = components[i]
    return components


def expected_groups(rows, similarity):
    edges = brute_force_similar_pairs([text for _, text in rows], similarity)
    endpoints = [node for edge in edges for node in edge]
    return [
        (
            doc_id,
            len(shingles(text, similarity.n_words)),
            min(
                (
                    rows[member][0]
                    for member in component
                    if rows[member][0] is not None
                ),
                default=None,
            ),
            endpoints.count(index),
        )
        for index, ((doc_id, text), component) in enumerate(
            zip(rows, find_connected_components(len(rows), edges))
        )
    ]


def generate_similar_texts():
    """Return a dense cluster, a long chain of overlapping texts, texts that share only one passage, and short texts."""
    base_text = generate_text(120, 1)
    passage = generate_text(40, 2)
    chain_words = generate_text(400, 3).split()
    return [
        *[mutate_text(base_text, seed % 4, seed) for seed in range(70)],
        *[" ".join(chain_words[start : start + 60]) for start in range(0, 300, 4)],
        *[f"{passage} {generate_text(seed, seed)}" for seed in range(1, 30)],
        *["a b", "A  B", "a b c", "É", "é", "x " * 50, "x " * 9],
    ]


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_local_recursive_join_finds_each_similar_pair_once(percent, monkeypatch):
    monkeypatch.setattr(voronoi, "TILE_POINTS", 16)
    texts = generate_similar_texts()
    similarity = SimilaritySettings(4, percent)
    indices = np.arange(len(texts))
    batches = voronoi._Region(indices, indices).links(
        ShingleSets.of_texts(pa.array(texts), 4), similarity
    )
    assert sorted(
        tuple(sorted(pair)) for batch in batches for pair in zip(*batch)
    ) == brute_force_similar_pairs(texts, similarity)


@pytest.fixture
def comparisons(monkeypatch) -> list[tuple[int, int]]:
    """Record the number of sets on each side of every ``ShingleSets.compare`` call."""
    calls, original_compare = [], ShingleSets.compare

    def compare_spy(left, right):
        calls.append((len(left), len(right)))
        return original_compare(left, right)

    monkeypatch.setattr(ShingleSets, "compare", compare_spy)
    return calls


def find_similar_pairs_locally(texts, similarity):
    indices = np.arange(len(texts))
    shingle_sets = ShingleSets.of_texts(pa.array(texts), similarity.n_words)
    batches = voronoi._Region(indices, indices).links(shingle_sets, similarity)
    return sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))


def test_pivots_prune_most_comparisons_between_and_within_clusters(comparisons):
    texts = [
        mutate_text(generate_text(200, cluster), 1, seed)
        for cluster in range(4)
        for seed in range(50)
    ]
    assert find_similar_pairs_locally(
        texts, SimilaritySettings()
    ) == brute_force_similar_pairs(texts, SimilaritySettings())
    assert (
        sum(n_left * n_right for n_left, n_right in comparisons)
        < 0.25 * len(texts) ** 2 / 2
    )


@pytest.mark.parametrize("n_points, n_pivots", [(2, 2), (5, 3), (18, 5), (100, 8)])
def test_region_of_any_size_is_partitioned_by_pivots(comparisons, n_points, n_pivots):
    texts = [
        mutate_text(generate_text(150, 1), seed % 5, seed) for seed in range(n_points)
    ]
    assert find_similar_pairs_locally(
        texts, SimilaritySettings()
    ) == brute_force_similar_pairs(texts, SimilaritySettings())
    assert comparisons[0] == (n_points, n_pivots)


def test_groups_match_brute_force_when_spark_splits_regions(spark, as_if_large):
    long_text = generate_text(60_000, 4)
    rows = with_edge_case_rows(
        [
            *generate_similar_texts(),
            long_text,
            mutate_text(long_text, 300, 5),
            long_text[: len(long_text) // 2],
        ]
    )
    actual = near_duplicate_groups(
        documents(spark, rows), SimilaritySettings(), max_load=5_000
    ).collect()
    assert_rows_equal(
        [row[:4] for row in actual], expected_groups(rows, SimilaritySettings())
    )
    edges = brute_force_similar_pairs([text for _, text in rows], SimilaritySettings())
    assert sum(row.is_first for row in actual) == len(
        {min(component) for component in find_connected_components(len(rows), edges)}
    )


def test_cluster_core_boundary_and_outer_points_match_brute_force(spark, as_if_large):
    base_text = generate_text(400, 1)
    suffix_words = generate_text(300, 2).split()
    core_texts = [mutate_text(base_text, 1 + seed % 4, seed) for seed in range(150)]
    boundary_texts = [mutate_text(base_text, 5 + seed % 6, seed) for seed in range(40)]
    diverging_texts = [
        " ".join([base_text, *suffix_words[:length]]) for length in range(0, 300, 22)
    ]
    rows = with_edge_case_rows(
        [
            *core_texts,
            *core_texts[:9],
            *boundary_texts,
            *boundary_texts[:3],
            *diverging_texts,
        ]
    )
    actual = near_duplicate_groups(
        documents(spark, rows), SimilaritySettings()
    ).collect()
    assert_rows_equal(
        [row[:4] for row in actual], expected_groups(rows, SimilaritySettings())
    )


@pytest.mark.parametrize("centre", [set(), {1, 2, 3, 4}, {2, 9}, set(range(50))])
def test_delta_encoding_preserves_intersection_and_union_sizes(centre):
    sets = [{1, 2, 3, 4}, {1, 2, 3}, {2, 3, 4, 5, 6}, {7}]
    deltas = pa.array(
        [list(shingle_set ^ centre) for shingle_set in sets], pa.list_(pa.int64())
    )
    points = ShingleSets.of_points(
        pa.table({"shingles": deltas, "n_shingles": list(map(len, sets))})
    )
    intersection_sizes, union_sizes = points.compare(points.take(np.array([2, 0])))
    assert intersection_sizes.tolist() == [
        [len(shingle_set & sets[index]) for index in (2, 0)] for shingle_set in sets
    ]
    assert union_sizes.tolist() == [
        [len(shingle_set | sets[index]) for index in (2, 0)] for shingle_set in sets
    ]


def test_sparse_cluster_replicates_only_deltas_to_boundary_partitions(
    spark, as_if_large, monkeypatch
):
    split_metrics, original_split = [], voronoi._split

    def split_spy(*args, **kwargs):
        split_df = original_split(*args, **kwargs)
        split_metrics.append(
            split_df.selectExpr(
                "count(*) AS n_rows", "sum(size(shingles)) / sum(n_shingles) AS share"
            ).first()
        )
        return split_df

    monkeypatch.setattr(voronoi, "_split", split_spy)
    base_text = generate_text(300, 1)
    rows = with_edge_case_rows(
        [base_text, *[mutate_text(base_text, 5, seed % 280) for seed in range(300)]]
    )
    actual = near_duplicate_groups(
        documents(spark, rows), SimilaritySettings(), max_load=60_000
    ).collect()
    assert_rows_equal(
        [row[:4] for row in actual], expected_groups(rows, SimilaritySettings())
    )
    ((n_rows, shingle_fraction),) = split_metrics
    assert len(rows) < n_rows <= 2 * len(rows) and shingle_fraction < 0.2


def test_large_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_on_join(region, similarity):
        raise AssertionError(f"a task was given {len(region)} points to join")

    monkeypatch.setattr(voronoi, "_join_in_task", fail_on_join)
    docs_df = spark.range(40_000).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit(generate_text(60, 1)), "id").alias("text"),
    )
    groups_df = (
        near_duplicate_groups(docs_df).groupBy("component_id", "n_links").count()
    )
    assert_rows_equal(groups_df, [(0, 39_999, 40_000)])


def test_near_duplicate_shingle_sets_are_never_all_on_disk_at_once(spark, monkeypatch):
    scratch_dir = Path(new_scratch_dir(spark).removeprefix("file:")).parent
    disk_usage = []
    original_materialized = frames.materialized
    existing_files = set(scratch_dir.glob("*/*.parquet"))

    def materialized_spy(df):
        materialized_df = original_materialized(df)
        disk_usage.append(
            sum(
                file.stat().st_size
                for file in set(scratch_dir.glob("*/*.parquet")) - existing_files
            )
        )
        return materialized_df

    monkeypatch.setattr(frames, "materialized", materialized_spy)
    monkeypatch.setattr(near_duplicates, "MIN_PASS_SHINGLES", 1, raising=False)
    texts = [
        " ".join(random.Random(seed).choices(string.ascii_lowercase, k=2_000))
        for seed in range(60)
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            *[
                mutate_text(text, 30 + seed % 30, seed)
                for seed, text in enumerate(texts)
            ],
        ]
    )
    actual = near_duplicate_groups(
        documents(spark, rows), SimilaritySettings()
    ).collect()
    assert_rows_equal(
        [row[:4] for row in actual], expected_groups(rows, SimilaritySettings())
    )
    assert max(disk_usage) < 8 * sum(row.n_shingles for row in actual)


def test_each_pass_fetches_only_its_batch_of_candidate_texts(spark, monkeypatch):
    row_counts = []
    original_stored = near_duplicates.stored

    def stored_spy(df):
        stored_df = original_stored(df)
        if "text" in stored_df.columns:
            row_counts.append(stored_df.count())
        return stored_df

    def interrupt(*_args):
        raise InterruptedError

    monkeypatch.setattr(near_duplicates, "stored", stored_spy)
    monkeypatch.setattr(near_duplicates, "_links", interrupt)
    monkeypatch.setattr(near_duplicates, "MIN_PASS_SHINGLES", 1)
    rows = [(doc_id, f"{generate_text(200, 1)} end{doc_id}") for doc_id in range(120)]
    with pytest.raises(InterruptedError):
        near_duplicate_groups(documents(spark, rows), SimilaritySettings())
    assert sum(row_counts) == len(rows) and max(row_counts) < len(rows) / 3


def test_deduplication_keeps_one_row_per_group_and_threshold_is_inclusive(spark):
    words = generate_text(24, 1).split()
    other_words = generate_text(23, 2).split()
    at_threshold = [
        (5, " ".join(words)),
        (3, " ".join(words[:20])),
        (3, " ".join(words[:20])),
        (None, " ".join(words)),
    ]
    below_threshold = [(7, " ".join(other_words)), (8, " ".join(other_words[:19]))]
    deduplicated = drop_near_duplicates(
        documents(spark, [*at_threshold, *below_threshold, (9, None), (10, "")])
    ).collect()
    assert sorted(row.doc_id for row in deduplicated) == [3, 7, 8, 9, 10]
    assert_colliding_columns_preserved(deduplicated)


def test_connected_components_handles_shuffled_chain_and_high_degree_node(
    spark, as_if_large
):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *[(2_000, node) for node in range(1_000, 2_000)],
        (5_000, 5_000),
    ]
    roots_df = connected_components(
        create_df(spark, "one bigint, other bigint", edges).repartition(8)
    )
    assert_rows_equal(
        roots_df,
        [(node, 0) for node in range(1, 300)]
        + [(node, 1_000) for node in range(1_001, 2_001)],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_job_matches_sql_and_brute_force(spark, small):
    result_df = jobs.near_duplicate_components(spark, small)
    assert_matches_sql(result_df, jobs_sql.NEAR_DUPLICATE_COMPONENTS_SQL, small)
    rows = [
        (row["doc_id"], row["text"]) for row in read_parquet_rows(small, "documents")
    ]
    assert_rows_equal(
        result_df, expected_groups(rows, SimilaritySettings(n_words=4, percent=85))
    )
