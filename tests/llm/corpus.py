"""Small test corpora. All texts, names, numbers and credentials in this directory are synthetic."""

import random
import re

import duckdb

from tests.support import assert_rows_equal, create_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Columns whose names collide with the operators' output or temporary columns, or that need quoting.
COLLIDING_COLUMNS = {
    "row": "r",
    "Size": 7,
    "key": "k",
    "salt": 1,
    "content": "c",
    "a.b": "dotted",
    "result": "x",
}
_COLLIDING_SCHEMA = "row string, Size int, key string, salt int, content string, `a.b` string, result string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "  leading and   trailing  ",
    "no break space 　 wide\x85 \x1c next",
    "Grüße 😀 漢字 é İ \x00 nul ▁ �",
    "line\n\nline\r\nline\nline\n",
    "123 456 !!! ###",
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate random lowercase words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def mutate_text(text: str, n_changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = "".join(rng.choices("bcfgjkmpqvwxyz", k=6))
    return " ".join(words)


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a three-partition DataFrame from ``rows``, with :data:`COLLIDING_COLUMNS` appended."""
    return create_df(
        spark,
        f"{schema}, {_COLLIDING_SCHEMA}",
        [(*row, *COLLIDING_COLUMNS.values()) for row in rows],
    ).repartition(3)


def with_edge_case_rows(texts) -> list[tuple]:
    """Enumerate ``texts`` and :data:`EDGE_CASE_TEXTS`, then add a duplicate row, a duplicate ID and null-ID rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text(30, seed=-1)),
        (None, rows[0][1]),
        (None, None),
    ]


def assert_colliding_columns_preserved(rows, replaced=()) -> None:
    assert all(
        row[name] == value
        for row in rows
        for name, value in COLLIDING_COLUMNS.items()
        if name not in replaced
    )


def assert_matches_sql(result_df, sql: str, data_dir: str) -> None:
    """Run ``sql`` in DuckDB on the documents in ``data_dir`` and assert ``result_df`` matches on the query's columns."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        assert_rows_equal(result_df.select(*expected.columns), expected.fetchall())
