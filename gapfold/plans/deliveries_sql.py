"""DuckDB SQL reference queries for the delivery jobs."""

from gapfold.functions.cells import MISSING_MARKERS
from gapfold.phone_use import LABEL, SPEC

_FEATURE_HEADER = ",".join(SPEC.raw)

_VALIDATION_CTES = rf"""
WITH layouts(file_name, header, width) AS (VALUES
    ('train.csv', 'id,{_FEATURE_HEADER},{LABEL}', 14),
    ('test.csv', 'id,{_FEATURE_HEADER}', 13),
    ('sample_submission.csv', 'id,{LABEL}', 2)),
unquoted AS (
    SELECT delivery_id, file_name, line_no, width,
           [if(regexp_full_match(cell, '"([^"]|"")*"'), replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS texts
    FROM delivery_lines JOIN layouts USING (file_name) WHERE line_no > 1 AND line_text <> ''),
marked AS (
    SELECT *, [if(list_contains({list(MISSING_MARKERS)}, cell), NULL, cell) FOR cell IN texts] AS cells
    FROM unquoted),
named AS (
    SELECT *, if(width > 2, cells[2:10], []) AS numbers, if(width <> 13, cells[width], NULL) AS label,
           CASE WHEN regexp_full_match(cells[1], '[+-]?[0-9]+') THEN try_cast(cells[1] AS BIGINT) END AS id
    FROM marked),
parsed AS (
    SELECT *, len(cells) = width AND (cells[1] IS NULL OR id IS NOT NULL)
              AND len([cell FOR cell IN list_append(numbers, label)
                       IF NOT regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf')]) = 0
              AS sound
    FROM named),
counts AS (
    SELECT delivery_id, file_name, count(*) AS n_rows, count(*) FILTER (NOT sound) AS n_malformed,
           count(*) FILTER (sound AND id IS NULL) AS n_missing_ids,
           count(id) FILTER (sound) - count(DISTINCT id) FILTER (sound) AS n_duplicate_ids,
           count(*) FILTER (sound AND width = 14 AND coalesce(try_cast(label AS DOUBLE), 2) NOT IN (0, 1))
               AS n_bad_labels,
           count(*) FILTER (sound AND len([x FOR x IN numbers IF isinf(try_cast(x AS DOUBLE))]) > 0) AS n_infinite,
           list(id ORDER BY line_no) AS ids
    FROM parsed GROUP BY ALL),
files AS (
    SELECT delivery_id, file_name, coalesce(line_text = header, false) AS header_ok, coalesce(ids, []) AS ids,
           if(header_ok, coalesce(COLUMNS('^n_'), 0), NULL)
    FROM (SELECT * FROM (SELECT DISTINCT delivery_id FROM delivery_lines), layouts)
    LEFT JOIN (SELECT * FROM delivery_lines WHERE line_no = 1) USING (delivery_id, file_name)
    LEFT JOIN counts USING (delivery_id, file_name)),
verdicts AS (
    SELECT delivery_id,
           bool_and(header_ok AND n_malformed + n_missing_ids + n_duplicate_ids + n_bad_labels + n_infinite = 0)
           AND count(DISTINCT ids) FILTER (file_name <> 'train.csv') = 1 AS accepted
    FROM files GROUP BY ALL)
"""

VALIDATE_DELIVERIES_SQL = f"{_VALIDATION_CTES} SELECT * EXCLUDE (ids) FROM files JOIN verdicts USING (delivery_id)"

_TYPED_FEATURES = ", ".join(
    f"try_cast(cells[{index}] AS {'DOUBLE' if name in SPEC.numeric else 'VARCHAR'}) AS {name}"
    for index, name in enumerate(SPEC.raw, start=2)
)

INGEST_DELIVERIES_SQL = f"""{_VALIDATION_CTES}
SELECT delivery_id, replace(file_name, '.csv', '') AS split, line_no, id, {_TYPED_FEATURES},
       try_cast(try_cast(label AS DOUBLE) AS INT) AS {LABEL}
FROM parsed JOIN verdicts USING (delivery_id) WHERE accepted AND width > 2
"""

ADOPT_DELIVERY_SQL = f"""{_VALIDATION_CTES}
SELECT CASE file_name WHEN 'train.csv' THEN 'survey_train' WHEN 'test.csv' THEN 'survey_test'
                      ELSE 'submission_template' END AS table_name,
       delivery_id, n_rows
FROM files
WHERE delivery_id = (SELECT max(delivery_id) FROM files JOIN verdicts USING (delivery_id)
                     WHERE accepted AND file_name = 'train.csv' AND n_rows > 0)
"""

CHECK_ID_ORDER_SQL = """
WITH lists AS (
    SELECT delivery_id,
           coalesce(list(id ORDER BY line_no) FILTER (is_row AND file_name = 'test.csv'), []) AS a,
           coalesce(list(id ORDER BY line_no) FILTER (is_row AND file_name = 'sample_submission.csv'), []) AS b
    FROM (SELECT *, split_part(line_text, ',', 1) AS id, line_no > 1 AND line_text <> '' AS is_row FROM delivery_lines)
    GROUP BY ALL)
SELECT delivery_id, len(a) AS n_test, len(b) AS n_template,
       CASE WHEN len(a) = 0 OR len(b) = 0 THEN 'absent'
            WHEN list_unique(a) < len(a) OR list_unique(b) < len(b) THEN 'duplicate_ids'
            WHEN len(a) <> len(b) THEN 'row_count'
            WHEN list_sort(a) <> list_sort(b) THEN 'id_set'
            WHEN a <> b THEN 'id_order' ELSE 'ok' END AS verdict,
       list_position([pair[1] IS DISTINCT FROM pair[2] FOR pair IN list_zip(a, b)], true)::BIGINT AS first_difference
FROM lists
"""
