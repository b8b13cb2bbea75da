"""DuckDB SQL reference queries for the per-fold encoding jobs."""

from gapfold.phone_use import CORE_COLUMNS, IMPUTER_RUN_ID, LABEL, SPEC
from gapfold.plans.features_sql import with_features
from gapfold.plans.shared_sql import FOLDS, STORED_FOLDS, TEST, TRAIN, TRAINING_ROWS

_ENCODED_ROWS = f"""(
    SELECT 'valid' AS split, own_fold AS fold, * FROM {TRAIN} JOIN {STORED_FOLDS} USING (id)
    UNION ALL BY NAME SELECT 'test' AS split, * FROM {TEST}, {FOLDS})"""


def _cells(relation: str, columns: tuple[str, ...]) -> str:
    return f"(SELECT *, unnest({list(columns)}) AS feature, unnest([{', '.join(columns)}]) AS x FROM {relation})"


def _pivot_features_sql(value_expr: str, aliases: dict[str, str]) -> str:
    return ", ".join(
        f"max({value_expr}) FILTER (feature = '{feature}') AS {alias}"
        for feature, alias in aliases.items()
    )


CATEGORY_CODES_SQL = f"""
WITH levels AS (
    SELECT *, row_number() OVER (PARTITION BY fold, feature ORDER BY x) - 1 AS code
    FROM (SELECT DISTINCT fold, feature, x FROM {_cells(with_features(TRAINING_ROWS), SPEC.text_features)}))
SELECT fold, split, id,
       {_pivot_features_sql("coalesce(code, k, 0)::INT", {name: f"{name}_code" for name in SPEC.text_features})}
FROM {_cells(with_features(_ENCODED_ROWS), SPEC.text_features)}
LEFT JOIN levels USING (fold, feature, x)
LEFT JOIN (SELECT fold, feature, count(*) AS k FROM levels GROUP BY ALL) USING (fold, feature)
GROUP BY ALL
"""

FIT_STANDARDIZER_SQL = f"""
SELECT fold, feature, count(x) AS n_observed, coalesce(avg(x), 0) AS mean,
       if(stddev_pop(x) >= 1e-6, stddev_pop(x), 1) AS std, coalesce(median(x), 0) AS median
FROM (SELECT fold, unnest({list(SPEC.numeric)}) AS feature FROM {FOLDS})
LEFT JOIN {_cells(TRAINING_ROWS, SPEC.numeric)} USING (fold, feature)
GROUP BY ALL
"""

ENCODE_MODEL_INPUTS_SQL = f"""
WITH numbers AS (
    SELECT fold, split, id,
           {_pivot_features_sql("coalesce((x - mean) / std, 0)", {name: f"z_{name}" for name in SPEC.numeric})},
           list(x IS NOT NULL ORDER BY list_position({list(SPEC.numeric)}, feature)) AS observed
    FROM {_cells(_ENCODED_ROWS, SPEC.numeric)} JOIN ({FIT_STANDARDIZER_SQL}) USING (fold, feature) GROUP BY ALL),
levels AS (
    SELECT *, row_number() OVER (PARTITION BY fold, feature ORDER BY x) + 1 AS code
    FROM (SELECT DISTINCT fold, feature, x FROM {_cells(TRAINING_ROWS, SPEC.categorical)}
          WHERE x NOT IN ('', 'nan', 'None', '__MISSING__'))),
indices AS (
    SELECT *, if(x NOT IN ('', 'nan', 'None', '__MISSING__'), coalesce(code, 1), 0)::INT AS index
    FROM {_cells(_ENCODED_ROWS, SPEC.categorical)} LEFT JOIN levels USING (fold, feature, x))
SELECT * FROM numbers JOIN (
    SELECT fold, split, id, {_pivot_features_sql("index", {name: f"{name}_index" for name in SPEC.categorical})}
    FROM indices GROUP BY ALL) USING (fold, split, id)
"""


def _exact_values_sql(relation: str) -> str:
    whitespace_regex = r"[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]+"
    return f"""(
    SELECT * EXCLUDE (x), x AS number_value FROM {_cells(relation, SPEC.numeric)}
    UNION ALL BY NAME
    SELECT * EXCLUDE (x), regexp_replace(x, '^{whitespace_regex}|{whitespace_regex}$', '', 'g') AS trimmed,
           if(trimmed IN ('', 'nan', 'None', '<NA>'), NULL, trimmed) AS text_value
    FROM {_cells(relation, SPEC.categorical)})"""


_VOCABULARY_SOURCES = f"""(
    SELECT *, unnest([false, true]) AS with_test FROM {TRAINING_ROWS}
    UNION ALL BY NAME SELECT *, true AS with_test FROM {TEST}, {FOLDS})"""

EXACT_VALUE_VOCAB_SQL = f"""
SELECT fold, with_test, feature,
       row_number() OVER (PARTITION BY fold, with_test, feature ORDER BY number_value, text_value) + 1 AS token,
       number_value, text_value
FROM (SELECT DISTINCT fold, with_test, feature, number_value, text_value FROM {_exact_values_sql(_VOCABULARY_SOURCES)}
      WHERE number_value IS NOT NULL OR text_value IS NOT NULL)
"""

EXACT_VALUE_ENCODE_SQL = f"""
SELECT c.fold, split, id,
       list(if(c.number_value IS NULL AND c.text_value IS NULL, 0, coalesce(token, 1))
            ORDER BY list_position({list(SPEC.raw)}, c.feature)) AS tokens
FROM {_exact_values_sql(_ENCODED_ROWS)} c
LEFT JOIN (SELECT * FROM ({EXACT_VALUE_VOCAB_SQL}) WHERE NOT with_test) v
  ON v.fold = c.fold AND v.feature = c.feature
 AND v.number_value IS NOT DISTINCT FROM c.number_value AND v.text_value IS NOT DISTINCT FROM c.text_value
GROUP BY ALL
"""

HIDE_CELLS_SQL = f"""
SELECT id, repeat_no, c.feature AS field, fold,
       if(list_contains(hidden, c.feature), 0, coalesce((x - mean) / std, 0)) AS input_value,
       x IS NOT NULL AND NOT list_contains(hidden, c.feature) AS available,
       x IS NOT NULL AND list_contains(hidden, c.feature) AS loss_mask,
       coalesce((x - mean) / std, 0) AS target
FROM (SELECT id, repeat_no, list(field) AS hidden FROM reconstruction_cells WHERE run_id = '{IMPUTER_RUN_ID}' GROUP BY ALL)
JOIN {STORED_FOLDS} USING (id) JOIN {_cells(TRAIN, CORE_COLUMNS)} c USING (id)
JOIN ({FIT_STANDARDIZER_SQL}) s ON s.fold = own_fold AND s.feature = c.feature
"""

_TARGET_ENCODING_ROWS = f"(SELECT * FROM {_ENCODED_ROWS} UNION ALL BY NAME SELECT 'train' AS split, * FROM {TRAINING_ROWS})"

CATEGORY_LABEL_RATES_SQL = f"""
WITH evidence AS (
    SELECT fold, left_out, feature, x, {LABEL} AS label
    FROM {_cells(with_features(TRAINING_ROWS), SPEC.text_features)}
    JOIN (SELECT fold AS left_out FROM {FOLDS}) ON left_out <> own_fold),
levels AS (SELECT fold, left_out, feature, x, count(*) AS n, sum(label) AS s FROM evidence GROUP BY ALL),
overall AS (SELECT fold, left_out, avg(label) AS p FROM evidence GROUP BY ALL),
rated AS (
    SELECT *, (coalesce(s, 0) + 20 * coalesce(p, 0.5)) / (coalesce(n, 0) + 20) AS rate
    FROM (SELECT *, coalesce(own_fold, fold) AS left_out FROM {_cells(with_features(_TARGET_ENCODING_ROWS), SPEC.text_features)})
    LEFT JOIN levels USING (fold, left_out, feature, x) LEFT JOIN overall USING (fold, left_out))
SELECT fold, split, id, {_pivot_features_sql("rate", {name: f"{name}_rate" for name in SPEC.text_features})}
FROM rated GROUP BY ALL
"""
