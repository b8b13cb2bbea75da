"""Corpus jobs: each applies one operator to a full table in ``tables_dir`` and returns row-level results."""

from __future__ import annotations

import hashlib
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfold.errors import SettingsError
from gapfold.llm.arrays import (
    as_numpy,
    as_struct,
    to_byte_buffers,
    flatten_lists,
    list_sums,
)
from gapfold.llm.boilerplate import BoilerplateSettings, drop_boilerplate_lines
from gapfold.llm.conversations import repair_conversations
from gapfold.llm.exact_duplicates import exact_duplicate_groups
from gapfold.llm.frames import stored, text_bytes, with_struct_fields
from gapfold.llm.language import LanguageModel, LanguageSettings
from gapfold.llm.license_templates import TEMPLATES
from gapfold.llm.licenses import read_templates, scan_licenses
from gapfold.llm.near_duplicates import near_duplicate_groups
from gapfold.llm.packing import pack_pieces, tokenize_into_pieces
from gapfold.llm.piece_encoding import PieceModel
from gapfold.llm.pii import Candidates, SpanModel
from gapfold.llm.pii_kinds import RULE_BASED_KINDS, KINDS
from gapfold.llm.quality import (
    STATISTICS,
    ForestSettings,
    QualityFilter,
    compute_quality_statistics,
)
from gapfold.llm.repeated_passages import RepeatSettings, remove_repeated_passages
from gapfold.llm.sharding import assign_shards, record_size
from gapfold.llm.shingles import SimilaritySettings
from gapfold.llm.spellings import SpellingSettings, group_spellings, extract_words
from gapfold.llm.workers import make_arrow_udf

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Matches the position before an HTML tag that a browser renders on a new line.
_BLOCK_TAG = (
    r"(?i)(?=<(?:article|aside|br|div|footer|h[1-6]|header|li|nav|p|section|tr)\b)"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingsError(
            "pass the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def _read_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and then by start."""
    kind_order = F.lit([kind.name for kind in KINDS])
    ranked = F.transform(
        spans,
        lambda span: F.struct(
            F.array_position(kind_order, span.kind), span.alias("span")
        ),
    )
    parts = F.transform(
        F.array_sort(ranked)["span"],
        lambda span: F.concat_ws(":", span.kind, span.start, span.end),
    )
    return F.array_join(parts, ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect personally identifiable information (PII) in each document.

    Returns the span count for each rule-based kind, a digest of those spans, and the list of all ``spans``.
    """
    candidates = Candidates.of(_read_document_texts(spark, tables_dir)).stored(
        with_text=False
    )

    def count_spans(name: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == name))
            .cast("bigint")
            .alias(f"n_{name}")
        )

    detections = SpanModel.fit(candidates).find(candidates)
    return detections.select(
        "doc_id",
        *[count_spans(kind.name) for kind in RULE_BASED_KINDS],
        F.sha2(_format_spans(F.filter("spans", lambda span: span.checked)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )


def pack_documents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token training sequences, returning each document piece's position and checksum."""
    tokenizer_file = tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    pieces = tokenize_into_pieces(
        _read_document_texts(spark, tables_dir),
        tokenizer_file,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def file_licenses(
    spark: SparkSession, tables_dir: str, templates_dir: str | None = None
) -> DataFrame:
    """Detect the declared or inherited license of each row in the ``files`` table (``repo``, ``path``, ``text``).

    ``templates_dir`` may contain full license texts, named ``<identifier>.txt``, to supplement the built-in templates.
    """
    custom_templates = read_templates(spark, templates_dir) if templates_dir else []
    return scan_licenses(
        read_table(spark, tables_dir, "files"), [*TEMPLATES, *custom_templates]
    )


def quality_verdicts(
    spark: SparkSession, tables_dir: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Compute quality statistics per document and decide whether to keep it using fixed rules and an isolation forest."""
    stats = stored(
        compute_quality_statistics(_read_document_texts(spark, tables_dir)).drop("text")
    )
    scored = QualityFilter.fit(
        stats, read_table(spark, tables_dir, "labels"), forest
    ).judge(stats)
    return scored.select("doc_id", *STATISTICS[:5], "base_failed", "kept", "anomaly")


def shard_documents(
    spark: SparkSession, tables_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign documents, ordered by id, to shards of roughly equal size in bytes."""
    records = _read_document_texts(spark, tables_dir).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    sharded = assign_shards(
        records, n_shards, order=["doc_id", "text_crc32"], size=F.col("size")
    )
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def near_duplicate_components(
    spark: SparkSession,
    tables_dir: str,
    similarity: SimilaritySettings = SimilaritySettings(n_words=4, percent=85),
) -> DataFrame:
    """Group near-duplicate documents into connected components and count each document's similarity links."""
    groups = near_duplicate_groups(_read_document_texts(spark, tables_dir), similarity)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def _sha256_digests(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(values[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ],
        pa.string(),
    )


def _summarize_round_trips(encoded: pa.StructArray) -> pa.StructArray:
    (ids, offsets), (starts, _), (ends, _) = (
        flatten_lists(encoded.field(name)) for name in ("ids", "starts", "ends")
    )
    return as_struct(
        n_tokens=np.diff(offsets),
        ids_sha256=_sha256_digests(as_numpy(ids).astype("<u4"), offsets),
        decoded_sha256=_sha256_digests(*to_byte_buffers(encoded.field("decoded"))),
        spanned_bytes=list_sums(as_numpy(ends) - as_numpy(starts), offsets),
    )


def piece_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of the token ids and the decoded text.

    ``spanned_bytes`` is the number of bytes of the original text covered by the token spans.
    """
    model = PieceModel(spark, tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    summary_schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string, spanned_bytes bigint"
    # Directly nested Arrow UDFs run in the same Python worker, so the token ids avoid a round trip through the JVM.
    summary = make_arrow_udf(spark, _summarize_round_trips, summary_schema)(
        model.encoded(with_decoded=True)
    )
    return with_struct_fields(_read_document_texts(spark, tables_dir), summary).drop(
        "text"
    )


def strip_source_boilerplate(
    spark: SparkSession,
    tables_dir: str,
    settings: BoilerplateSettings = BoilerplateSettings(),
) -> DataFrame:
    """Remove site-level boilerplate lines from each document, using ``source`` to identify the site."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs, "source", settings)


def strip_page_boilerplate(
    spark: SparkSession,
    tables_dir: str,
    settings: BoilerplateSettings = BoilerplateSettings(),
) -> DataFrame:
    """Remove boilerplate lines of HTML from each raw web page, grouping pages by URL host.

    Each block-level tag starts a new line. The output is intended for a text extractor and may not be well-formed HTML.
    """
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id",
        F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"),
        F.regexp_replace("html", _BLOCK_TAG, "\n").alias("text"),
    )
    return drop_boilerplate_lines(
        pages, "host", settings, page_id="page_id"
    ).withColumnRenamed("text", "html")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id as kept. The digest is informational."""
    docs = _read_document_texts(spark, tables_dir).withColumn(
        "text_sha256", F.sha2(text_bytes(), 256)
    )
    return exact_duplicate_groups(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def identify_languages(
    spark: SparkSession,
    tables_dir: str,
    settings: LanguageSettings = LanguageSettings(),
) -> DataFrame:
    """Predict the language of each document. About a third are ``held_out`` from training to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = LanguageModel.fit(docs.filter(~F.col("held_out")), settings)
    return model.predict(docs.drop("lang")).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def spelling_variants(
    spark: SparkSession,
    tables_dir: str,
    settings: SpellingSettings = SpellingSettings(),
) -> DataFrame:
    """Find the similar spellings, dominant form and variant group root of each frequent word in the documents."""
    return group_spellings(
        extract_words(_read_document_texts(spark, tables_dir), settings.min_length),
        settings,
    )


def repeated_passages(
    spark: SparkSession, tables_dir: str, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove passages that appear in an earlier document, returning removal counts and a digest of the remaining text."""
    return remove_repeated_passages(
        _read_document_texts(spark, tables_dir), settings
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair each conversation with the minimum-cost edits that make user and assistant turns alternate."""
    return repair_conversations(read_table(spark, tables_dir, "conversations")).turns
