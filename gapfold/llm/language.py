"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.errors import DataError, SettingsError
from gapfold.llm.arrays import as_numpy, as_struct
from gapfold.llm.frames import valid_utf8_text, with_struct_fields
from gapfold.llm.workers import make_arrow_udf, configure_executors

UNDETERMINED = "und"

# N-grams are counted in blocks of this many characters. A padded text has at least two characters, so its index
# within a block and a hash bucket can be packed into one 32-bit key.
_BLOCK_SIZE = 30_000
_MAX_HASH_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageSettings:
    """N-grams of 1 to ``max_n`` lower-cased characters are hashed into ``2 ** hash_bits`` buckets.

    The model stores one value per bucket and language, so ``max_languages`` caps the broadcast size (64 MB).
    """

    max_n: int = 3
    hash_bits: int = 16
    smoothing: float = 0.5
    max_languages: int = 256

    def __post_init__(self) -> None:
        if (
            self.max_n < 1
            or not 1 <= self.hash_bits <= _MAX_HASH_BITS
            or self.smoothing <= 0
        ):
            raise SettingsError(f"language settings out of range: {self}")


def ngram_counts(
    texts: pa.Array, settings: LanguageSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sparse (row, bucket, count) arrays per block, sorted by row. A long text spans several blocks."""
    padded = [f" {text} " if text else "" for text in pc.utf8_lower(texts).to_pylist()]
    nonempty_rows = np.flatnonzero([bool(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_ids = np.repeat(
        np.arange(len(nonempty_rows), dtype=np.uint32),
        [len(padded[row]) for row in nonempty_rows],
    )
    bits = np.uint32(settings.hash_bits)
    for start in range(0, len(code_points), _BLOCK_SIZE):
        block_slice = slice(start, start + _BLOCK_SIZE + settings.max_n - 1)
        block = code_points[block_slice]
        local_ids = text_ids[block_slice] - text_ids[start]
        hashes, keys = np.ones(_BLOCK_SIZE, np.uint32), []
        for offset in range(min(settings.max_n, len(block))):
            size = min(_BLOCK_SIZE, len(block) - offset)
            hashes = (hashes[:size] + block[offset : offset + size]) * _HASH_MULTIPLIER
            in_same_text = local_ids[:size] == local_ids[offset : offset + size]
            keys.append(
                ((local_ids[:size] << bits) | (hashes >> (32 - bits)))[in_same_text]
            )
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        yield nonempty_rows[(unique_keys >> bits) + text_ids[start]], unique_keys & (
            (1 << bits) - 1
        ), counts


def _count_ngrams_by_language(
    labelled_df: DataFrame, languages: Sequence[str], settings: LanguageSettings
) -> np.ndarray:
    """Return n-gram counts as a buckets-by-languages matrix. Each task emits one partial aggregate."""
    n_cells = len(languages) << settings.hash_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_cells, np.int64)
        for batch in batches:
            language_ids = as_numpy(
                pc.index_in(batch["lang"], pa.array(languages, pa.string()))
            )
            for rows, buckets, counts in ngram_counts(batch["text"], settings):
                np.add.at(
                    totals,
                    buckets.astype(np.int64) * len(languages) + language_ids[rows],
                    counts,
                )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "n": totals[cells]})

    configure_executors(labelled_df.sparkSession)
    cell_counts = (
        labelled_df.mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    matrix = np.zeros(n_cells)
    matrix[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return matrix.reshape(1 << settings.hash_bits, len(languages))


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: per-language log priors and a buckets-by-languages matrix of log-likelihoods."""

    settings: LanguageSettings
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> LanguageModel:
        """Train on the full ``text`` of every row with a non-null ``lang``, including duplicate rows.

        Languages without any text are excluded. Raises ``DataError`` for more than ``max_languages`` languages.
        """
        labelled_df = docs.filter(F.col("lang").isNotNull()).select(
            "lang", valid_utf8_text().alias("text")
        )
        doc_counts = dict(
            sorted(labelled_df.groupBy("lang").count().take(settings.max_languages + 1))
        )
        if len(doc_counts) > settings.max_languages:
            raise DataError(
                f"the documents have more than {settings.max_languages} languages"
            )
        counts = _count_ngrams_by_language(labelled_df, list(doc_counts), settings)
        has_ngrams = counts.any(axis=0)
        n_docs = np.array(list(doc_counts.values()))[has_ngrams]
        smoothed = counts[:, has_ngrams] + settings.smoothing
        return cls(
            settings,
            tuple(language for language, seen in zip(doc_counts, has_ngrams) if seen),
            np.log(n_docs / n_docs.sum()),
            np.ascontiguousarray(np.log(smoothed / smoothed.sum(axis=0)), np.float32),
        )

    def _classify(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return as_struct(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        log_joint = np.tile(self.log_priors, (len(texts), 1))
        for rows, buckets, counts in ngram_counts(texts, self.settings):
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            log_joint[rows[starts]] += np.add.reduceat(
                self.log_likelihoods.take(buckets, 0) * counts[:, None], starts
            )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        best = pa.array(self.languages).take(log_joint.argmax(axis=1))
        return as_struct(
            lang_pred=pc.if_else(has_letter, best, UNDETERMINED),
            score=posterior * as_numpy(has_letter),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score`` to ``docs``, using only the full ``text``.

        Null texts and texts without letters get 'und' and 0, as do all texts if the model has no languages. Ties go
        to the first language alphabetically. Rows are scored independently, without a shuffle, so duplicate rows and
        empty input need no special handling. Other columns are preserved unless an output column overwrites them.
        """
        spark = docs.sparkSession
        model = spark.sparkContext.broadcast(self)
        classify = make_arrow_udf(
            spark,
            lambda texts: model.value._classify(texts),
            "lang_pred string, score double",
        )
        return with_struct_fields(docs, classify(valid_utf8_text()))
