"""DuckDB reference queries for the profiling jobs."""

from gapfold.phone_use import LABEL, SPEC
from gapfold.plans.shared_sql import RESPONDENTS, TRAIN


def _cells(table: str, columns: tuple[str, ...]) -> str:
    return f"(SELECT *, unnest({list(columns)}) AS column_name, unnest([{', '.join(columns)}]) AS x FROM {table})"


VALIDATE_DATASET_SQL = f"""
WITH r AS {RESPONDENTS}
SELECT split, 'null_id' AS "check", 'id' AS column_name, count(*) - count(id) AS n_violations FROM r GROUP BY ALL
UNION ALL SELECT split, 'duplicate_id', 'id', count(id) - count(DISTINCT id) FROM r GROUP BY ALL
UNION ALL SELECT 'train', 'null_label', '{LABEL}', count(*) - count({LABEL}) FROM survey_train
UNION ALL SELECT 'train', 'non_binary_label', '{LABEL}', count(*) FILTER ({LABEL} NOT IN (0, 1)) FROM survey_train
UNION ALL SELECT split, 'infinite', column_name, count(*) FILTER (isinf(x))
          FROM {_cells("r", SPEC.numeric)} GROUP BY ALL
"""

PROFILE_REPORT_SQL = f"""
WITH r AS (SELECT *, count(*) OVER (PARTITION BY split) AS size FROM {RESPONDENTS}),
numbers AS {_cells("r", SPEC.numeric)},
texts AS {_cells("r", SPEC.categorical)},
counted AS (
    SELECT 'label' AS section, split, '{LABEL}' AS column_name, {LABEL}::VARCHAR AS item, size, count(*) AS n
    FROM r WHERE split = 'train' GROUP BY ALL
    UNION ALL SELECT 'missing', split, column_name, '', size, count(*) - count(x) FROM numbers GROUP BY ALL
    UNION ALL SELECT 'missing', split, column_name, '', size, count(*) - count(x) FROM texts GROUP BY ALL
    UNION ALL SELECT 'category', split, column_name, coalesce(x, '__MISSING__'), size, count(*) FROM texts GROUP BY ALL)
SELECT section, split, column_name, item, n, n / size AS value FROM counted
UNION ALL SELECT 'rows', split, '', '', count(*), NULL FROM r GROUP BY split
UNION ALL SELECT 'mean', split, column_name, '', count(x), avg(x) FROM numbers GROUP BY ALL
UNION ALL SELECT 'mean_drift', '', column_name, '', NULL,
                 abs(avg(x) FILTER (split = 'train') - avg(x) FILTER (split = 'test')) FROM numbers GROUP BY column_name
"""

NUMERIC_HISTOGRAMS_SQL = f"""
WITH cells AS (SELECT column_name AS feature, x FROM {_cells(TRAIN, SPEC.numeric)} WHERE x IS NOT NULL),
ranges AS (
    SELECT feature, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM cells GROUP BY ALL),
counts AS (
    SELECT feature, least(39, floor((x - lo) * 40 / (hi - lo)))::INT AS bin, count(*) AS n
    FROM cells JOIN ranges USING (feature) GROUP BY ALL)
SELECT feature, bin, lo + bin * (hi - lo) / 40 AS lower_edge, lo + (bin + 1) * (hi - lo) / 40 AS upper_edge,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(40))::INT AS bin FROM ranges) LEFT JOIN counts USING (feature, bin)
"""

VALIDATE_DATASET_REPORT_SQL = f"""
WITH loaded AS (
    SELECT 'train' AS split, * FROM unchecked_train UNION ALL BY NAME SELECT 'test' AS split, * FROM unchecked_test),
splits AS (SELECT unnest(['train', 'test']) AS split),
rules(split, rule, column_name) AS (
    SELECT split, unnest(['missing_id', 'duplicate_id']), 'id' FROM splits
    UNION ALL SELECT split, 'infinite', unnest({list(SPEC.numeric)}) FROM splits
    UNION ALL VALUES ('train', 'missing_label', '{LABEL}'), ('train', 'bad_label', '{LABEL}'),
                     ('test', 'not_in_template', 'id'), ('template', 'not_in_test', 'id')),
faults(split, rule, column_name, record_no) AS (
    SELECT split, 'missing_id', 'id', record_no FROM loaded WHERE id IS NULL
    UNION ALL (SELECT split, 'duplicate_id', 'id', record_no FROM loaded WHERE id IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY split, id ORDER BY record_no) > 1)
    UNION ALL SELECT split, 'infinite', column_name, record_no FROM {_cells("loaded", SPEC.numeric)} WHERE isinf(x)
    UNION ALL SELECT 'train', 'missing_label', '{LABEL}', record_no FROM unchecked_train WHERE {LABEL} IS NULL
    UNION ALL SELECT 'train', 'bad_label', '{LABEL}', record_no FROM unchecked_train WHERE {LABEL} NOT IN (0, 1)
    UNION ALL SELECT 'test', 'not_in_template', 'id', record_no
              FROM unchecked_test ANTI JOIN submission_template USING (id) WHERE id IS NOT NULL
    UNION ALL SELECT 'template', 'not_in_test', 'id', NULL FROM submission_template ANTI JOIN unchecked_test USING (id))
SELECT split, rule, column_name, count(found) AS n_violations, min(record_no) AS first_record_no,
       (SELECT count(*) = 0 FROM faults) AS accepted
FROM rules LEFT JOIN (SELECT *, true AS found FROM faults) USING (split, rule, column_name)
GROUP BY split, rule, column_name
"""
