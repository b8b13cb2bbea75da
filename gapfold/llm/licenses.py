"""Licence scanning for file trees: match file contents against templates, then inherit from parent directories."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.llm.arrays import (
    TokenizedWords,
    as_binary,
    as_numpy,
    as_struct,
    to_byte_buffers,
    flatten_lists,
    list_sums,
    offsets_to_parent_indices,
)
from gapfold.llm.frames import (
    stored,
    unwrap_rows,
    valid_utf8_text,
    with_struct_fields,
    wrap_rows,
)
from gapfold.llm.license_templates import ALL_RIGHTS_RESERVED, SPDX_TAG, TEMPLATES
from gapfold.llm.workers import make_arrow_udf
from gapfold.operators.lookups import join_lookup
from gapfold.operators.reshape import summarize

MIN_COSINE = 0.8
MAX_TEMPLATE_BYTES = 8 << 20
# Minimum fraction of a line's words that must be in the template vocabulary for it to be part of a header.
HEADER_SHARE = 0.7
# A template with the stated version is still accepted if its cosine is within this margin of the best match.
_VERSION_MARGIN = 0.02

# Matches licence files that apply to their directory, such as LICENSE, COPYING.LESSER and MIT-LICENSE.txt.
LICENSE_FILE_NAME = r"(?i)^([a-z0-9]+[-_])?((un)?licen[cs]e|copying)([-_][\w-]+(\.[0-9])?)?(\.(txt|md|rst|lesser))?$"
# Placeholder for a licence with no template: an unknown licence file or tag, or another version of a known licence.
UNRECOGNIZED = "NOASSERTION"

# Byte lookup table: lower-cases letters, keeps digits and line feeds, and maps other ASCII characters to spaces.
_NORMALIZATION_TABLE = np.frombuffer(
    bytes(
        code if code > 127 or code == 10 or chr(code).isalnum() else 32
        for code in range(256)
    ).lower(),
    np.uint8,
)
_UNICODE_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{FEFF}]"
_SPDX_IDENTIFIER = r"[A-Za-z0-9]++(?:[-.][A-Za-z0-9]++)*+\+?"
_SPDX_TAG_PATTERN = re.compile(
    rf"{SPDX_TAG}[ \t]*(\(*{_SPDX_IDENTIFIER}\)*(?: (?:AND|OR|WITH) \(*{_SPDX_IDENTIFIER}\)*)*)"
)
# Matches the licence identifiers in an SPDX expression, skipping operators and the exception after WITH.
_SPDX_OPERAND_PATTERN = re.compile(
    rf"(?<![^ (])(?<!WITH )(?!(?:AND|OR|WITH) ){_SPDX_IDENTIFIER}"
)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lower-case texts and strip punctuation. A version number becomes a single token, without any trailing '.0'."""
    texts = pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")
    texts = pc.replace_substring_regex(texts, r"([0-9])\.0\b", r"\1")
    data, offsets = to_byte_buffers(
        pc.replace_substring_regex(texts, r"([0-9])\.([0-9])", r"\1dot\2")
    )
    return as_binary(_NORMALIZATION_TABLE[data], offsets).view(pa.large_string())


def _term_frequencies(
    passage_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse term frequencies as (passage id, word code, 1 + log(count)) arrays, sorted by passage."""
    keys, counts = np.unique(passage_ids << 32 | codes, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, 1 + np.log(counts, dtype=np.float32)


class TemplateIndex:
    """L2-normalized TF-IDF vectors of the licence templates.

    IDF is computed from the templates only, and out-of-vocabulary words get the highest weight. Each file's result
    is therefore independent of other files.
    """

    def __init__(self, templates: Sequence[tuple[str, str]], min_cosine: float):
        self._licenses = [identifier for identifier, _ in templates]
        self._min_cosine = min_cosine
        words = TokenizedWords.of(
            _normalize_texts(pa.array([text for _, text in templates], pa.string()))
        )
        if not templates or not words.counts.all() or not 0 < min_cosine <= 1:
            raise SettingsError(
                "licence scans need templates with words and a cosine above 0 and up to 1"
            )
        template_ids, terms, frequencies = _term_frequencies(
            offsets_to_parent_indices(words.offsets), words.codes
        )
        self._vocabulary = words.distinct
        # The last entry is the weight for out-of-vocabulary words.
        self._idf = 1 + np.log(
            (1 + len(templates))
            / (1 + np.bincount(terms, minlength=len(words.distinct) + 1))
        )
        vectors = np.zeros((len(self._idf), len(templates)), np.float32)
        vectors[terms, template_ids] = frequencies * self._idf[terms]
        self._sizes = np.linalg.norm(vectors, axis=0)
        self._vectors = vectors / self._sizes
        # A template's version tokens are the numbers that also appear in its licence identifier.
        normalized_ids = _normalize_texts(
            pa.array(self._licenses, pa.string())
        ).to_pylist()
        numbers = [
            word if word[:1].isdigit() else None for word in words.distinct.to_pylist()
        ] + [None]
        self._versions = (vectors > 0) & np.array(
            [[number in name.split() for name in normalized_ids] for number in numbers]
        )
        self._tags = {
            text.removeprefix(SPDX_TAG).strip().lower(): name
            for name, text in templates
            if text.startswith(SPDX_TAG)
        }

    def _matches(
        self, passage_ids: np.ndarray, words: TokenizedWords, terms: np.ndarray
    ) -> Iterator[tuple[int, str, float, float]]:
        """Yield (passage id, licence, cosine, template norm) for each passage that meets the similarity threshold.

        A passage must contain the template's version tokens. If it matches only other versions, it is unrecognized.
        """
        passage_ids, codes, frequencies = _term_frequencies(
            np.repeat(passage_ids, words.counts), words.codes
        )
        terms = terms[codes]
        weights = frequencies * self._idf[terms]
        sq_norms = np.bincount(passage_ids, weights**2)
        vocab_sq_norms = np.bincount(
            passage_ids, weights**2 * (terms < len(self._vocabulary))
        )
        # Prune with an upper bound: the cosine cannot exceed the ratio of the in-vocabulary norm to the full norm.
        for passage_id in np.flatnonzero(
            (vocab_sq_norms >= self._min_cosine**2 * sq_norms) & (sq_norms > 0)
        ):
            span = slice(*np.searchsorted(passage_ids, [passage_id, passage_id + 1]))
            cosines = (
                weights[span]
                @ self._vectors[terms[span]]
                / np.sqrt(sq_norms[passage_id])
            ).round(5)
            if cosines.max() >= self._min_cosine:
                version_cosines = cosines * (
                    self._versions[terms[span]].sum(axis=0)
                    == self._versions.sum(axis=0)
                )
                is_known = version_cosines.max() >= max(
                    self._min_cosine, cosines.max() - _VERSION_MARGIN
                )
                nearest = (version_cosines if is_known else cosines).argmax()
                identifier = self._licenses[nearest] if is_known else UNRECOGNIZED
                yield passage_id, identifier, cosines[nearest], self._sizes[nearest]

    def _declared(self, text: str) -> str | None:
        """Return the expression in the first SPDX tag, with each licence mapped to its template's identifier."""
        tag = _SPDX_TAG_PATTERN.search(text)
        return tag and _SPDX_OPERAND_PATTERN.sub(
            lambda match: self._tags.get(match[0].lower().rstrip("+"), UNRECOGNIZED),
            tag[1],
        )

    def match(self, texts: pa.Array) -> pa.Array:
        """Return the ``detected`` licence and its ``cosine`` similarity for each text."""
        lines, line_offsets = flatten_lists(
            pc.split_pattern(_normalize_texts(texts), "\n")
        )
        words = TokenizedWords.of(lines)
        line_text_ids = offsets_to_parent_indices(line_offsets)
        terms = as_numpy(
            pc.index_in(words.distinct, self._vocabulary).fill_null(
                len(self._vocabulary)
            )
        )
        is_first_line = np.diff(line_text_ids, prepend=-1) > 0
        is_non_header = (
            list_sums(terms[words.codes] < len(self._vocabulary), words.offsets)
            < HEADER_SHARE * words.counts
        )
        passage_starts = {
            "lines": np.ones(len(lines), bool),
            "paragraphs": is_first_line | (words.counts == 0),
            "headers": is_first_line | is_non_header | np.roll(is_non_header, 1),
            "texts": is_first_line,
        }
        best: dict[int, tuple] = {}
        for starts in passage_starts.values():
            passage_text_ids = line_text_ids[starts]
            for passage_id, identifier, cosine, norm in self._matches(
                np.cumsum(starts) - 1, words, terms
            ):
                candidate = (
                    identifier != ALL_RIGHTS_RESERVED,
                    cosine * norm,
                    identifier,
                    cosine,
                )
                best[passage_text_ids[passage_id]] = max(
                    best.get(passage_text_ids[passage_id], candidate), candidate
                )
        for text_id in np.flatnonzero(as_numpy(pc.match_substring(texts, SPDX_TAG))):
            if declared := self._declared(texts[text_id].as_py()):
                best[text_id] = declared, 1.0
        results = [
            best.get(text_id, (None, None))[-2:] for text_id in range(len(texts))
        ]
        return as_struct(
            detected=pa.array([identifier for identifier, _ in results], pa.string()),
            cosine=pa.array([cosine for _, cosine in results], pa.float64()),
        )


def read_templates(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Read full licence texts from files named ``<identifier>.txt``, the layout used by the SPDX licence list."""
    texts_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt").select(
        "_metadata.file_name", "value"
    )
    if (
        texts_df.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    ) > MAX_TEMPLATE_BYTES:
        raise SettingsError(
            f"the templates in {folder} exceed {MAX_TEMPLATE_BYTES} bytes"
        )
    templates = sorted(
        (name.removesuffix(".txt"), text) for name, text in texts_df.collect()
    )
    return [
        *templates,
        *[(identifier, f"{SPDX_TAG} {identifier}") for identifier, _ in templates],
    ]


def detect_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Add ``detected`` and ``cosine`` columns for the licence stated in each ``text``, or nulls if there is none.

    Four kinds of passage, anywhere in the text, are compared with the templates by TF-IDF cosine similarity: lines,
    paragraphs, headers (runs of lines made mostly of template words) and the whole text. Case, punctuation and
    comment markers are ignored. The match covering the most template text is selected, with ties going to the last
    identifier alphabetically. A match that differs only in version yields 'NOASSERTION'. An SPDX tag overrides all
    other matches and yields its full expression. The templates are broadcast as a vocabulary-by-templates matrix.

    Null and empty texts have no licence. Rows are matched independently, without a shuffle. Other columns are
    preserved unless an output column overwrites them.
    """
    spark = files.sparkSession
    index = spark.sparkContext.broadcast(TemplateIndex(templates, min_cosine))
    match_udf = make_arrow_udf(
        spark, lambda texts: index.value.match(texts), "detected string, cosine double"
    )
    return with_struct_fields(files, match_udf(valid_utf8_text()))


def _nearest_licensed_ancestors(files: DataFrame) -> DataFrame:
    """Return the nearest ``ancestor`` with licence files, if any, and its ``grants`` per ``tree`` and ``folder``."""
    license_expr = F.array_join(
        F.array_sort(F.collect_set(F.coalesce("detected", F.lit(UNRECOGNIZED)))),
        " AND ",
    )
    licensed_dirs = summarize(
        files.filter("is_license_file"), ["tree", "folder"], grants=license_expr
    )
    ancestors = (
        files.filter("folder IS NOT NULL")
        .select("tree", "folder")
        .distinct()
        .withColumn("steps", F.array_remove(F.split("folder", "/"), ""))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("steps"))))
        .selectExpr(
            "tree",
            "folder",
            "depth",
            "array_join(slice(steps, 1, depth), '/') AS ancestor",
        )
    )
    matched_df = join_lookup(
        ancestors,
        licensed_dirs.withColumnRenamed("folder", "ancestor"),
        ["tree", "ancestor"],
    )
    return summarize(
        matched_df,
        ["tree", "folder"],
        ancestor="max_by(ancestor, depth)",
        grants="max_by(grants, depth)",
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Resolve the effective ``license`` for each row of ``files`` (``repo``, ``path``, ``text``) and drop ``text``.

    A licence stated in the file takes precedence (see :func:`detect_licenses`). Otherwise the file inherits from the
    nearest directory in its repo, including its own, that has a licence file; ``inherited_from`` holds that
    directory, or '' for the root. Licences from several files in one directory are sorted and joined by ' AND '. A
    licence file that matches no template yields 'NOASSERTION', so a parent's licence never masks unknown terms.
    Ancestors are joined once per directory, not per file.

    If no licence applies, ``license`` is null. Files with a null repo form one tree, and files with a null path
    inherit nothing. Duplicate rows are retained. Other columns are preserved unless an output column overwrites
    them. Empty input returns no rows.
    """
    segments = F.filter(F.split("path", "/"), lambda segment: ~segment.isin("", "."))
    scanned_df = stored(
        wrap_rows(
            detect_licenses(files, templates, min_cosine).drop("text"),
            tree=F.coalesce(F.col("repo").cast("string"), F.lit("")),
            folder=F.array_join(
                F.slice(segments, 1, F.greatest(F.array_size(segments) - 1, F.lit(0))),
                "/",
            ),
            is_license_file=F.try_element_at(segments, F.lit(-1)).rlike(
                LICENSE_FILE_NAME
            ),
            detected=F.col("detected"),
        )
    )
    return unwrap_rows(
        join_lookup(
            scanned_df,
            _nearest_licensed_ancestors(scanned_df),
            ["tree", "folder"],
            "left",
        ),
        license=F.coalesce("detected", "grants"),
        inherited_from=F.when(F.isnull("detected"), F.col("ancestor")),
    )
