"""Maintain the experiment summary and the submissions ledger.

Events record an export ('built') or leaderboard scores ('scored'). They are applied in ``(utc_time, event_id)``
order, regardless of arrival order. The result of a sequential replay is computed from each run's first and
last events, so runs with very many events benefit from map-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfold.operators.lookups import join_lookup
from gapfold.operators.merges import conform_to_schema, upsert, empty_strings_to_null
from gapfold.operators.reshape import summarize

# Published schemas of the summary and the submissions ledger.
SUMMARY_SCHEMA = """
    run_id string, model string, feature_groups string, profile string, config_hash string,
    feature_code_digest string, seeds string, folds int,
    oof_auc double, core_complete_auc double, core_incomplete_auc double, test_pattern_weighted_auc double,
    seed_auc_mean double, seed_auc_std double, fold_auc_mean double, fold_auc_std double,
    duration_seconds double, git_sha string, status string, oof_path string, test_pred_path string,
    blend_method string, blend_weights string, source_runs string,
    has_submission string, submission_csv string, public_lb double, private_lb double, notes string
"""
SUBMISSIONS_SCHEMA = """
    run_id string, submission_csv string, utc_time timestamp, local_oof_auc double,
    public_lb double, private_lb double, notes string
"""

LEGACY_COLUMN_NAMES = {
    "oof_auc": "oof_auc_mean",
    "seed_auc_std": "oof_auc_std",
    "seeds": "random_states",
}
PROFILES = ("smoke", "dev", "final", "base")
_EVENT_SOURCED_COLUMNS = ("public_lb", "private_lb", "notes", "submission_csv")

METRIC_COLUMNS = (
    "oof_auc",
    "core_complete_auc",
    "core_incomplete_auc",
    "test_pattern_weighted_auc",
    "seed_auc_mean",
    "seed_auc_std",
    "fold_auc_mean",
    "fold_auc_std",
)

# Columns set manually or by downstream jobs. A sync preserves them unless it supplies a new value.
PRESERVED_COLUMNS = (
    "feature_groups",
    "feature_code_digest",
    "oof_path",
    "test_pred_path",
    "blend_weights",
    "has_submission",
    "submission_csv",
    "public_lb",
    "private_lb",
    "notes",
)


def migrate_summary(summary: DataFrame) -> DataFrame:
    """Migrate a summary from any earlier schema to the current one without changing its values."""
    return conform_to_schema(summary, SUMMARY_SCHEMA, LEGACY_COLUMN_NAMES)


def conform_summary(summary: DataFrame) -> DataFrame:
    """Migrate a summary and convert its empty strings to null."""
    return empty_strings_to_null(migrate_summary(summary))


def build_summary_rows(runs: DataFrame) -> DataFrame:
    """Build summary rows from parsed manifests, carrying over any metric columns present in ``runs``."""
    slug = F.col("slug")
    suffix = F.substring_index(slug, "-", -1)
    profile = F.when((slug == "blend") | slug.startswith("blend-"), "blend").when(
        slug.contains("-") & suffix.isin(*PROFILES), suffix
    )
    derived_cols = {
        "model": slug,
        "profile": profile,
        "seeds": F.array_join(F.col("random_states").cast("array<string>"), ","),
        "folds": F.col("n_splits"),
        "blend_method": F.regexp_extract(slug, r"\Ablend-(probability|rank)\z", 1),
        "source_runs": F.array_join("source_runs", ";"),
    }
    return conform_summary(runs.withColumns(derived_cols))


def sync_summary(summary: DataFrame, runs: DataFrame) -> DataFrame:
    """Upsert ``runs`` (see :func:`build_summary_rows`) into a summary of any schema version and add ``action``.

    Metrics with no column in ``runs`` were not recomputed, so they keep their stored values.
    """
    missing_metrics = [name for name in METRIC_COLUMNS if name not in runs.columns]
    return upsert(
        conform_summary(summary),
        build_summary_rows(runs),
        ["run_id"],
        [*PRESERVED_COLUMNS, *missing_metrics],
    )


def _empty_to_null(name: str) -> Column:
    return F.nullif(name, F.lit(""))


def is_export_event() -> Column:
    """Return a predicate matching 'built' events with a non-empty file path."""
    return (F.col("kind") == "built") & _empty_to_null("submission_csv").isNotNull()


def is_score_event() -> Column:
    """Return a predicate matching 'scored' events with at least one score."""
    return (F.col("kind") == "scored") & F.coalesce(
        "public_lb", "private_lb"
    ).isNotNull()


def _event_order_key() -> Column:
    return F.struct("utc_time", "event_id")


def _latest_value_agg(value: Column, condition: Column) -> Column:
    """Return an aggregate for the latest non-null ``value`` matching ``condition``, with its order key ``moment``."""
    return F.max(
        F.when(
            condition & value.isNotNull(),
            F.struct(_event_order_key().alias("moment"), value.alias("value")),
        )
    )


def _latest_score_aggs() -> dict[str, Column]:
    score_cols = {
        "public_lb": F.col("public_lb"),
        "private_lb": F.col("private_lb"),
        "notes": _empty_to_null("notes"),
    }
    return {
        name: _latest_value_agg(value, is_score_event())
        for name, value in score_cols.items()
    }


def get_timestamped_updates(events: DataFrame) -> DataFrame:
    """Return each run's latest ``value`` and its ``moment`` for every event-sourced summary column."""
    return summarize(
        events,
        ["run_id"],
        **_latest_score_aggs(),
        submission_csv=_latest_value_agg(F.col("submission_csv"), is_export_event()),
    )


def merge_timestamped_updates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two sets of timestamped updates, keeping the latest value per run and column."""
    return summarize(
        left.unionByName(right),
        ["run_id"],
        **{name: f"max({name})" for name in _EVENT_SOURCED_COLUMNS},
    )


def drop_timestamps(updates: DataFrame) -> DataFrame:
    """Convert timestamped updates to a summary patch, with null where no event supplies a value."""
    values = [f"{name}.value AS {name}" for name in _EVENT_SOURCED_COLUMNS]
    return updates.selectExpr(
        "run_id", *values, "IF(submission_csv IS NULL, NULL, 'yes') AS has_submission"
    )


def build_summary_patch(events: DataFrame) -> DataFrame:
    """Build a summary patch from the events. Duplicate events do not affect the result."""
    return drop_timestamps(get_timestamped_updates(events))


def find_rejected_scores(events: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the distinct 'scored' events that cannot be applied, with ``reason`` 'no_score' or 'unknown_run'."""
    score_events = events.filter(F.col("kind") == "scored")
    unknown_runs = (
        score_events.select("run_id").distinct().join(summary, "run_id", "left_anti")
    )
    flagged = join_lookup(
        score_events,
        unknown_runs.withColumn("reason", F.lit("unknown_run")),
        ["run_id"],
        "left",
    )
    reason = F.when(~is_score_event(), "no_score").otherwise(F.col("reason"))
    return flagged.withColumn("reason", reason).dropna(subset="reason").distinct()


def replay_submissions(events: DataFrame, summary: DataFrame) -> DataFrame:
    """Rebuild the submissions ledger from the events of the runs in ``summary``.

    An export creates a row for its path. A score updates all existing rows of its run, or creates a
    row with an empty path if there are none. A row therefore holds its run's latest score if and only if
    that score was recorded at or after the row's creation.
    """
    runs = (
        events.groupBy("run_id")
        .agg(
            F.min(F.when(is_export_event(), _event_order_key())).alias("first_export"),
            F.min(F.when(is_score_event(), _event_order_key())).alias("first_score"),
            *[agg.alias(name) for name, agg in _latest_score_aggs().items()],
        )
        .join(
            summary.select("run_id", F.col("oof_auc").alias("local_oof_auc")), "run_id"
        )
    )
    exports = (
        events.filter(is_export_event())
        .groupBy("run_id", "submission_csv")
        .agg(
            F.min(_event_order_key()).alias("opened"),
            _latest_value_agg(_empty_to_null("notes"), is_export_event()).alias(
                "export_notes"
            ),
        )
    )
    scored_before_export = runs.filter(
        F.col("first_score") == F.least("first_score", "first_export")
    ).select(
        "run_id",
        F.lit("").alias("submission_csv"),
        F.col("first_score").alias("opened"),
    )
    submissions = exports.unionByName(scored_before_export, allowMissingColumns=True)

    def update_since_creation(name: str) -> Column:
        return F.when(F.col(name)["moment"] >= F.col("opened"), F.col(name))

    return join_lookup(submissions, runs, ["run_id"]).select(
        "run_id",
        "submission_csv",
        F.col("opened")["utc_time"].alias("utc_time"),
        "local_oof_auc",
        update_since_creation("public_lb")["value"].alias("public_lb"),
        update_since_creation("private_lb")["value"].alias("private_lb"),
        F.greatest(update_since_creation("notes"), "export_notes")["value"].alias(
            "notes"
        ),
    )
