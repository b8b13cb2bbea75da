"""DuckDB reference queries for the missingness pattern jobs."""

from gapfold.phone_use import FIELD_SETS, LABEL
from gapfold.plans.shared_sql import RESPONDENTS, TEST_PATTERNS, pattern

_PATTERN_COLUMNS = ", ".join(
    f"{pattern(fields)} AS {name}_pattern, ('0b' || {name}_pattern)::INT AS {name}_bits,"
    f" length(replace({name}_pattern, '0', ''))::INT AS {name}_observed"
    for name, fields in FIELD_SETS.items()
)

PRESENCE_PATTERNS_SQL = f"SELECT split, id, {_PATTERN_COLUMNS} FROM {RESPONDENTS}"

_PATTERNS = f"""(
    SELECT split, {LABEL} AS label, unnest({list(FIELD_SETS)}) AS field_set,
           unnest([{", ".join(map(pattern, FIELD_SETS.values()))}]) AS pattern
    FROM {RESPONDENTS})"""

PATTERN_SHIFT_SQL = f"""
WITH counts AS (
    SELECT field_set, pattern, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
    FROM {_PATTERNS} WHERE contains(pattern, '0') GROUP BY ALL HAVING n_test > 0),
weighed AS (
    SELECT *, (n_test / (SELECT count(*) FROM survey_test))
              / (greatest(n_train::DOUBLE, 0.5) / (SELECT count(*) FROM survey_train)) AS importance
    FROM counts)
SELECT *, importance / sum(importance) OVER (PARTITION BY field_set) AS probability FROM weighed
"""

PATTERN_DISTRIBUTION_SQL = f"""
SELECT pattern, length(replace(pattern, '1', ''))::INT AS n_missing, n_test, n_test / sum(n_test) OVER () AS probability
FROM {TEST_PATTERNS} WHERE length(replace(pattern, '1', '')) BETWEEN 1 AND 3
"""

ELIGIBLE_SOURCES_SQL = f"""
WITH p AS (SELECT *, ('0b' || pattern)::INT AS bits FROM {_PATTERNS})
SELECT t.field_set, t.pattern, count(s.bits) AS n_compatible, count(*) FILTER (s.label = 1) AS n_compatible_positive,
       count(*) FILTER (NOT contains(s.pattern, '0')) AS n_complete
FROM (SELECT DISTINCT field_set, pattern, bits FROM p WHERE split = 'test' AND contains(pattern, '0')) t
LEFT JOIN p s ON s.split = 'train' AND s.field_set = t.field_set AND s.bits & t.bits = t.bits
GROUP BY ALL
"""
