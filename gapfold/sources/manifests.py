"""Parsing of run manifests: JSON documents that a crash may have left empty or truncated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MANIFEST_SCHEMA = """
    slug string, status string, git_sha string, git_dirty boolean, config_hash string,
    started_at string, ended_at string, duration_seconds double, error string, artifact_type string,
    random_states array<int>, n_splits int, n_features int, only_fold int,
    completed_folds array<string>, source_runs array<string>,
    study string, trial_number int, params struct<depth: int, learning_rate: double>
"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_manifests(documents: DataFrame) -> DataFrame:
    """Parse ``(run_id, manifest)`` rows into typed columns, dropping documents that are not valid JSON.

    ``from_json`` returns partial results on error and ignores trailing text, so a truncated file could pass as
    completed. Each document is therefore wrapped in an object that ends with its checksum, which the document itself
    cannot contain. The checksum is read only if the whole document parses, and must be the wrapper's only other key.
    """
    checksum = F.md5("manifest")
    wrapped_json = F.concat(
        F.lit('{"document":'), "manifest", F.lit(',"checksum":"'), checksum, F.lit('"}')
    )
    checksum_matches = (
        F.from_json(wrapped_json, "checksum string", _STRICT_JSON_OPTIONS)["checksum"]
        == checksum
    )
    is_valid = checksum_matches & (F.size(F.json_object_keys(wrapped_json)) == 2)
    fields = F.from_json("manifest", MANIFEST_SCHEMA, _STRICT_JSON_OPTIONS)
    return documents.select("run_id", F.inline(F.when(is_valid, F.array(fields))))


def completed(manifests: DataFrame) -> DataFrame:
    """Filter parsed manifests to completed runs."""
    return manifests.filter(F.col("status") == "completed")
