"""DuckDB reference query for the submission export job."""

from gapfold.phone_use import LABEL
from gapfold.plans.shared_sql import COMPLETED

BUILD_SUBMISSION_SQL = f"""
SELECT run_id, row_no, id, prediction AS {LABEL}
FROM (SELECT DISTINCT run_id, id, prediction FROM run_predictions WHERE split = 'test')
JOIN {COMPLETED} USING (run_id) LEFT JOIN submission_template USING (id)
WINDOW run AS (PARTITION BY run_id)
QUALIFY bool_and(row_no IS NOT NULL AND isfinite(prediction) AND prediction BETWEEN 0 AND 1) OVER run
    AND count(*) OVER run = (SELECT count(*) FROM submission_template)
"""
