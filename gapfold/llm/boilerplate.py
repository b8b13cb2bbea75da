"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and notices."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.llm.frames import bind_once, stored, unwrap_rows, wrap_rows
from gapfold.llm.near_duplicates import near_duplicate_groups
from gapfold.llm.shingles import SimilaritySettings
from gapfold.operators.lookups import LookupTable, join_lookup
from gapfold.operators.reshape import summarize

_WHITESPACE = " \t\r\v\f"


@dataclass(frozen=True)
class BoilerplateSettings:
    """Thresholds for boilerplate detection. A line is boilerplate if it is on more than ``ratio`` of a host's pages.

    It must also appear on at least ``min_pages`` pages, since on a small site every line exceeds the ratio. Lines of a
    heavily duplicated page also look like boilerplate, and removing them would leave only fragments. If ``copies`` is
    set, near-duplicate pages at that similarity count as one page and are left intact for later deduplication.
    """

    ratio: float = 0.02
    min_pages: int = 5
    copies: SimilaritySettings | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.ratio <= 1 or self.min_pages < 2:
            raise SettingsError(f"boilerplate settings out of range: {self}")


def _line_hash(line: Column) -> Column:
    return bind_once(
        F.btrim(line, F.lit(_WHITESPACE)),
        lambda trimmed: F.when(trimmed != "", F.xxhash64(trimmed)),
    )


def _find_frequent_lines(pages: DataFrame, settings: BoilerplateSettings) -> DataFrame:
    """Return the ``host`` and ``line`` hash of each boilerplate line. Map-side aggregation avoids hot keys."""
    host_counts = summarize(pages, ["host"], n_host_pages="count(*)")
    page_lines = pages.select(
        "host", F.explode(F.array_distinct("lines")).alias("line")
    ).filter("line IS NOT NULL")
    repeated_lines = summarize(page_lines, ["host", "line"], n_pages="count(*)").filter(
        F.col("n_pages") >= settings.min_pages
    )
    page_ratio = F.col("n_pages") / F.col("n_host_pages")
    return (
        join_lookup(repeated_lines, host_counts, ["host"])
        .filter(page_ratio > settings.ratio)
        .select("host", "line")
    )


def _find_positions_to_drop(
    hashed_pages: DataFrame, reference_pages: DataFrame, settings: BoilerplateSettings
) -> DataFrame:
    """Find the lines of each ``page`` that are frequent in ``reference_pages``.

    Returns one row per affected page, with the line positions (``dropped``) and their fraction of its size (``share``).
    """
    sized_pages = hashed_pages.withColumn(
        "page_size", F.expr("aggregate(sizes, 0L, (total, size) -> total + size)")
    )
    lines = sized_pages.selectExpr("*", "posexplode(lines) AS (position, line)").dropna(
        subset="line"
    )
    lines = lines.selectExpr(
        "page", "host", "position", "line", "sizes[position] / page_size AS share"
    )
    frequent_lines = join_lookup(
        lines,
        _find_frequent_lines(reference_pages, settings),
        ["host", "line"],
        "left_semi",
    )
    return summarize(
        frequent_lines, ["page"], dropped="collect_set(position)", share="sum(share)"
    )


def _recount_without_duplicates(
    texts: DataFrame,
    hashed_pages: DataFrame,
    to_drop: DataFrame,
    settings: BoilerplateSettings,
) -> DataFrame:
    """Recompute ``to_drop``, counting each group of near duplicates once per host.

    Only pages that would lose a larger fraction of their text than the similarity radius are checked for duplicates.
    The other pages remain detectable as near duplicates after their boilerplate is removed.
    """
    candidates = LookupTable(
        to_drop.filter(F.col("share") > settings.copies.radius).select("page")
    )
    if candidates.table.isEmpty():
        return to_drop
    doc_id = F.xxhash64("page").alias("doc_id")
    groups = near_duplicate_groups(
        stored(candidates.onto(texts, ["page"]).select(doc_id, "text")), settings.copies
    )
    components = groups.select("doc_id", "component_id").distinct()
    members = (
        candidates.onto(hashed_pages, ["page"])
        .dropDuplicates(["page"])
        .select("*", doc_id)
        .join(components, "doc_id")
    )
    representatives = summarize(
        members, ["host", "component_id"], lines="min_by(lines, page)"
    )
    other_pages = candidates.onto(hashed_pages, ["page"], "left_anti")
    return _find_positions_to_drop(
        hashed_pages,
        other_pages.select("host", "lines").union(
            representatives.select("host", "lines")
        ),
        settings,
    )


def _remove_lines(lines: Column, dropped_positions: Column) -> Column:
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    return F.array_join(
        F.transform(retained_positions, lambda position: lines[position]), "\n"
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    host_col: str,
    settings: BoilerplateSettings = BoilerplateSettings(),
    page_id: str = "doc_id",
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and add an ``n_dropped_lines`` column.

    Text is split on line feeds, and lines are trimmed and compared by a 64-bit hash. A line counts once per page, and
    every occurrence of a boilerplate line on the host's pages is removed. Blank lines and line order are preserved.
    Only line hashes are aggregated and joined; texts are shuffled once, without skew, to join the positions to drop.

    No rows are dropped, even if their text becomes empty, and null text stays null. Every row counts as a page,
    including duplicates. Rows with no value in ``host_col`` are treated as one site. A line exactly at the ratio is
    kept. Other columns pass through unless an output column overwrites them. Empty input returns no rows.
    """
    host_key = F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    page_key = F.struct(
        F.col(page_id).alias("id"), F.xxhash64(host_key, "text").alias("content")
    )
    line_hashes, line_sizes = (
        F.transform(F.split("text", "\n"), func)
        for func in (_line_hash, F.octet_length)
    )
    hashed_pages = stored(
        pages.select(
            page_key.alias("page"),
            host_key.alias("host"),
            line_hashes.alias("lines"),
            line_sizes.alias("sizes"),
        )
    )
    to_drop = _find_positions_to_drop(hashed_pages, hashed_pages, settings)
    if settings.copies:
        to_drop = _recount_without_duplicates(
            pages.select(page_key.alias("page"), "text"),
            hashed_pages,
            stored(to_drop),
            settings,
        )

    text = F.col("row.text")
    dropped = F.col("dropped")
    return unwrap_rows(
        wrap_rows(pages, page=page_key).join(
            to_drop.hint("shuffle_hash"), "page", "left"
        ),
        text=F.when(dropped.isNull(), text).otherwise(
            bind_once(F.split(text, "\n"), lambda lines: _remove_lines(lines, dropped))
        ),
        n_dropped_lines=F.coalesce(F.array_size(dropped), F.lit(0)).cast("bigint"),
    )
