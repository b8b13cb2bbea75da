"""Stored feature tables, with a manifest that lets readers detect stale data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from gapfold.errors import StorageError
from gapfold.functions import sql
from gapfold.operators.features import derive_features
from gapfold.operators.fingerprints import collect_fingerprints
from gapfold.operators.reshape import union_all
from gapfold.operators.validation import (
    require_no_violations,
    require_valid_dataset,
    run_checks,
)
from gapfold.runtime import run_concurrently
from gapfold.sources.versions import Output, Version
from gapfold.spec import TableSpec, digest

STATUS_OK = "ok"


def _get_feature_rules(spec: TableSpec) -> dict:
    return {
        "numeric": spec.numeric,
        "categorical": spec.categorical,
        "min_denominator": spec.min_denominator,
        "missing_level": sql.MISSING_LEVEL,
        "blank_texts": sql.BLANK_VALUES,
        "derived": [
            [name, repr(rule)]
            for group in spec.derived.values()
            for name, rule in group.items()
        ],
    }


def compute_definition_digest(spec: TableSpec) -> str:
    """Hash the feature definitions. The digest changes whenever the same raw row would yield different features."""
    return digest(_get_feature_rules(spec))


def _require_finite(tables: Iterable[DataFrame]) -> None:
    df = union_all(tables)
    has_infinite = " OR ".join(
        sql.is_infinite(name) for name, dtype in df.dtypes if dtype == "double"
    )
    require_no_violations(
        run_checks(df, {("infinite", "any feature"): f"count_if({has_infinite})"}),
        "features are infinite",
    )


def publish_features(
    store: Output,
    sources: Mapping[str, DataFrame],
    spec: TableSpec,
    groups: Iterable[str] | None = None,
) -> Version:
    """Validate the raw 'train' and 'test' tables, derive their features and publish them."""
    selected_groups = spec.groups(groups)
    features = spec.features(selected_groups)
    _, source_fingerprints = run_concurrently(
        store.spark,
        lambda: require_valid_dataset(sources, spec),
        lambda: collect_fingerprints(sources),
    )
    version = store.draft()
    version.write_all(
        {split: derive_features(df, spec, features) for split, df in sources.items()}
    )
    stored_tables = {split: version.read(split) for split in sources}
    _, content_fingerprints = run_concurrently(
        store.spark,
        lambda: _require_finite(stored_tables.values()),
        lambda: collect_fingerprints(stored_tables),
    )
    return version.commit(
        groups=selected_groups,
        columns={split: df.columns for split, df in stored_tables.items()},
        rules=_get_feature_rules(spec),
        definition=compute_definition_digest(spec),
        source=source_fingerprints,
        content=content_fingerprints,
    )


def verify_features(
    version: Version | None, sources: Mapping[str, DataFrame], spec: TableSpec
) -> str:
    """Return 'ok' or the first failing check: manifest, definition, source, row_count, columns, content."""
    if version is None or not version.committed:
        return "manifest"
    manifest = version.manifest
    if manifest.get("definition") != compute_definition_digest(spec):
        return "definition"
    stored_tables = {
        split: version.spark.read.parquet(f"{version.path}/{split}")
        for split in manifest["content"]
    }
    source_fingerprints, content_fingerprints = run_concurrently(
        version.spark,
        lambda: collect_fingerprints(sources),
        lambda: collect_fingerprints(stored_tables),
    )
    checks = {
        "source": source_fingerprints == manifest["source"],
        "row_count": all(
            content_fingerprints[split]["n_rows"]
            == manifest["content"][split]["n_rows"]
            for split in stored_tables
        ),
        "columns": {split: df.columns for split, df in stored_tables.items()}
        == manifest["columns"],
        "content": content_fingerprints == manifest["content"],
    }
    return next((name for name, passed in checks.items() if not passed), STATUS_OK)


def load_features(
    store: Output, sources: Mapping[str, DataFrame], spec: TableSpec
) -> Version:
    """Return the published features, raising ``StorageError`` unless they match their manifest and ``sources``."""
    version = store.latest()
    status = verify_features(version, sources, spec)
    if status != STATUS_OK:
        raise StorageError(
            f"the features in {store.folder} fail the {status} check; build them again"
        )
    return version
