from collections import Counter
from dataclasses import replace

from gapfold.llm import jobs, jobs_sql
from gapfold.llm.boilerplate import BoilerplateSettings, drop_boilerplate_lines
from gapfold.llm.shingles import SimilaritySettings
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    documents,
)
from tests.support import assert_rows_equal, create_df, read_parquet_rows

SCHEMA = "doc_id bigint, source string, text string"
MAJORITY_BOILERPLATE = BoilerplateSettings(ratio=0.5, min_pages=2)


def test_drops_line_only_on_hosts_where_it_exceeds_ratio(spark, as_if_large):
    cases = [
        ((1, "a", "menu\nfirst\n\nhalf\n  menu\r"), "first\n\nhalf", 2),
        ((2, "a", "menu\n\nhalf\nown\nown\nown"), "\nhalf\nown\nown\nown", 1),
        ((None, "a", "menu"), "", 1),
        ((4, "a", None), None, 0),
        ((5, "b", "menu\nsolo"), "menu\nsolo", 0),
        ((6, None, "footer\nx"), "", 2),
        ((6, None, "footer\nx"), "", 2),
        ((6, None, "y\nfooter"), "y", 1),
        ((7, "c", ""), "", 0),
        ((8, "c", ""), "", 0),
    ]
    pages_df = documents(spark, [page for page, *_ in cases], SCHEMA)
    actual = drop_boilerplate_lines(pages_df, "source", MAJORITY_BOILERPLATE).collect()
    expected = [(page[0], text, n_dropped) for page, text, n_dropped in cases]
    assert_rows_equal(
        [(row.doc_id, row.text, row.n_dropped_lines) for row in actual], expected
    )
    assert_colliding_columns_preserved(actual)


def test_removes_very_long_boilerplate_entirely(spark):
    boilerplate = "\n".join(f"line {i}" for i in range(100_000))
    pages_df = documents(
        spark,
        [(1, "a", f"{boilerplate}\nend"), (2, "a", f"start\n{boilerplate}")],
        SCHEMA,
    )
    assert_rows_equal(
        drop_boilerplate_lines(pages_df, "source", MAJORITY_BOILERPLATE).select(
            "doc_id", "text"
        ),
        [(1, "end"), (2, "start")],
    )


def test_counting_duplicate_pages_once_preserves_their_content(spark):
    stories = ["story", "story", "story", "story", "own", "other"]
    pages_df = documents(
        spark,
        [(i // 2, "a", f"menu\n\n{story}") for i, story in enumerate(stories)],
        SCHEMA,
    )
    result_df = drop_boilerplate_lines(
        pages_df, "source", replace(MAJORITY_BOILERPLATE, copies=SimilaritySettings())
    )
    assert_rows_equal(
        result_df.select("text", "n_dropped_lines"),
        [(f"\n{story}", 1) for story in stories],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_boilerplate_lines(documents(spark, [], SCHEMA), "source").collect() == []
    )


def test_job_matches_sql(spark, small):
    assert_matches_sql(
        jobs.strip_source_boilerplate(spark, small),
        jobs_sql.STRIP_SOURCE_BOILERPLATE_SQL,
        small,
    )


def test_job_matches_brute_force(spark, small):
    docs = [
        (row["doc_id"], row["source"], row["text"].split("\n"))
        for row in read_parquet_rows(small, "documents")
    ]
    n_pages = Counter(source for _, source, _ in docs)
    keys_per_doc = [
        {(source, line.strip()) for line in lines if line.strip()}
        for _, source, lines in docs
    ]
    doc_freq = Counter(key for keys in keys_per_doc for key in keys)
    frequent_keys = {
        key
        for key, count in doc_freq.items()
        if count >= 5 and count / n_pages[key[0]] > 0.02
    }
    expected = [
        (
            doc_id,
            "\n".join(
                line for line in lines if (source, line.strip()) not in frequent_keys
            ),
        )
        for doc_id, source, lines in docs
    ]
    assert frequent_keys
    assert_rows_equal(
        jobs.strip_source_boilerplate(spark, small).select("doc_id", "text"), expected
    )


def test_strips_markup_repeated_within_host(spark, tmp_path):
    urls = [f"https://Shop.example.com:8080/{page_id}?q=1" for page_id in range(5)]
    urls += ["http://example.org/", "no url", None]
    pages = [
        (page_id, url, f"<nav>Home</nav><p>Story {page_id}</p>")
        for page_id, url in enumerate(urls)
    ]
    create_df(spark, "page_id bigint, url string, html string", pages).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = [
        (page_id, "shop.example.com", f"\n<p>Story {page_id}</p>", 1)
        for page_id in range(5)
    ]
    for page_id, host in [(5, "example.org"), (6, None), (7, None)]:
        expected.append(
            (page_id, host, f"\n<nav>Home</nav>\n<p>Story {page_id}</p>", 0)
        )
    assert_rows_equal(jobs.strip_page_boilerplate(spark, tmp_path), expected)
