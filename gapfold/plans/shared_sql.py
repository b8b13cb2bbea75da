"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They deliberately use plain window functions and joins, so they verify the distributed operators independently.
"""

from collections.abc import Sequence

from gapfold.phone_use import CORE_COLUMNS, LABEL, SPEC


def nan_to_null(table: str) -> str:
    """Return a subquery over ``table`` that replaces NaN with null in the numeric columns."""
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in SPEC.numeric
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def pattern(fields: Sequence[str]) -> str:
    return "(" + " || ".join(f"if({name} IS NULL, '0', '1')" for name in fields) + ")"


def auc(relation: str, keys: str) -> str:
    """Return a subquery computing ``n``, ``n_positive`` and the rank-sum AUC of ``relation``, grouped by ``keys``."""
    return f"""(
    SELECT {keys}, count(*) AS n, sum(label)::BIGINT AS n_positive,
           CASE WHEN bool_and(isfinite(prediction)) AND sum(label) BETWEEN 1 AND count(*) - 1
                THEN (sum(label * double_rank) - sum(label) * (sum(label) + 1))::DOUBLE
                     / (2 * sum(label) * (count(*) - sum(label)))::DOUBLE END AS auc
    FROM (SELECT *, rank() OVER w + count(*) OVER w AS double_rank
          FROM {relation} WINDOW w AS (PARTITION BY {keys} ORDER BY prediction))
    GROUP BY {keys})"""


def average_rank(value: str, keys: str) -> str:
    window = f"OVER (PARTITION BY {keys} ORDER BY {value})"
    return f"((rank() {window} + count(*) {window})::DOUBLE / 2)"


def percentile_rank(value: str, keys: str) -> str:
    return f"({average_rank(value, keys)} / count(*) OVER (PARTITION BY {keys}))"


def correlation(col1: str, col2: str) -> str:
    return f"CASE WHEN min({col1}) < max({col1}) AND min({col2}) < max({col2}) THEN corr({col1}, {col2}) END"


TRAIN = nan_to_null("survey_train")
TEST = nan_to_null("survey_test")
RESPONDENTS = f"(SELECT 'train' AS split, * FROM {TRAIN} UNION ALL BY NAME SELECT 'test' AS split, * FROM {TEST})"
LABELS = (
    f"(SELECT id, {LABEL} AS label, {pattern(CORE_COLUMNS)} AS pattern FROM {TRAIN})"
)
TEST_PATTERNS = f"(SELECT {pattern(CORE_COLUMNS)} AS pattern, count(*) AS n_test FROM {TEST} GROUP BY 1)"

FOLDS = "(SELECT range::INT AS fold FROM range(5))"
CORE_FIELDS = f"(SELECT unnest({list(CORE_COLUMNS)}) AS field)"
STORED_FOLDS = "(SELECT id, fold AS own_fold FROM fold_assignments WHERE fold_set = 'classifier' AND random_state = 42)"
TRAINING_ROWS = f"(SELECT * FROM {TRAIN} JOIN {STORED_FOLDS} USING (id) JOIN {FOLDS} ON fold <> own_fold)"

MANIFESTS = """(
    SELECT run_id, m ->> 'slug' AS slug, m ->> 'status' AS status, m ->> 'git_sha' AS git_sha,
           m ->> 'study' AS study, (m ->> 'trial_number')::INT AS trial_number,
           (m ->> 'n_splits')::INT AS n_splits, (m ->> 'only_fold')::INT AS only_fold,
           (m ->> 'duration_seconds')::DOUBLE AS duration_seconds,
           (m ->> '$.params.depth')::INT AS depth, (m ->> '$.params.learning_rate')::DOUBLE AS learning_rate,
           (m -> 'random_states')::INT[] AS random_states,
           (m -> 'completed_folds')::VARCHAR[] AS completed_folds, (m -> 'source_runs')::VARCHAR[] AS source_runs
    FROM (SELECT run_id, CASE WHEN json_valid(manifest) THEN manifest::JSON END AS m FROM run_manifests)
    WHERE m IS NOT NULL)"""
COMPLETED = f"(SELECT * FROM {MANIFESTS} WHERE status = 'completed')"

LATEST_FOLD_PREDICTIONS = """(
    SELECT DISTINCT * FROM fold_predictions
    QUALIFY written_at = max(written_at) OVER (PARTITION BY run_id, random_state, fold))"""
SCORED_OOF = f"""(
    SELECT * FROM (SELECT DISTINCT run_id, id, prediction FROM run_predictions WHERE split = 'oof')
    JOIN {LABELS} USING (id))"""
