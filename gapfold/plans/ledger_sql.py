"""DuckDB reference queries for the summary and ledger jobs."""

from gapfold.plans.shared_sql import COMPLETED, SCORED_OOF, auc


def last(expr: str, condition: str = "true") -> str:
    """Build a SQL aggregate for the latest non-null ``expr`` among the events (alias ``e``) matching ``condition``."""
    return f"last({expr} ORDER BY e.utc_time, e.event_id) FILTER ({expr} IS NOT NULL AND {condition})"


CONFORM_LEDGER_SQL = """
SELECT nullif(run_id, '') AS run_id, nullif(model, '') AS model, nullif(feature_groups, '') AS feature_groups,
       nullif(profile, '') AS profile, NULL::VARCHAR AS config_hash, NULL::VARCHAR AS feature_code_digest,
       nullif(random_states, '') AS seeds, folds, oof_auc_mean AS oof_auc, NULL::DOUBLE AS core_complete_auc,
       NULL::DOUBLE AS core_incomplete_auc, NULL::DOUBLE AS test_pattern_weighted_auc, NULL::DOUBLE AS seed_auc_mean,
       oof_auc_std AS seed_auc_std, NULL::DOUBLE AS fold_auc_mean, NULL::DOUBLE AS fold_auc_std, duration_seconds,
       nullif(git_sha, '') AS git_sha, nullif(status, '') AS status, NULL::VARCHAR AS oof_path,
       NULL::VARCHAR AS test_pred_path, NULL::VARCHAR AS blend_method, NULL::VARCHAR AS blend_weights,
       NULL::VARCHAR AS source_runs, NULL::VARCHAR AS has_submission, NULL::VARCHAR AS submission_csv,
       public_lb, private_lb, nullif(notes, '') AS notes
FROM experiment_ledger
"""

SYNC_EXPERIMENT_SUMMARY_SQL = f"""
WITH summary AS ({CONFORM_LEDGER_SQL}), runs AS {COMPLETED}
SELECT r.run_id, if(s.run_id IS NULL, 'inserted', 'updated') AS action, nullif(slug, '') AS model,
       if(slug = 'blend' OR slug LIKE 'blend-%', 'blend',
          nullif(regexp_extract(slug, '-(smoke|dev|final|base)$', 1), '')) AS profile,
       nullif(array_to_string(random_states, ','), '') AS seeds, n_splits AS folds, auc AS oof_auc, r.duration_seconds,
       nullif(r.git_sha, '') AS git_sha, nullif(array_to_string(r.source_runs, ';'), '') AS source_runs,
       public_lb, private_lb, notes
FROM runs r LEFT JOIN {auc(SCORED_OOF, "run_id")} a ON a.run_id = r.run_id LEFT JOIN summary s ON s.run_id = r.run_id
UNION ALL
SELECT run_id, 'kept', model, profile, seeds, folds, oof_auc, duration_seconds, git_sha, NULL,
       public_lb, private_lb, notes
FROM summary ANTI JOIN runs USING (run_id)
"""

RECORD_LEADERBOARD_SCORES_SQL = f"""
SELECT l.run_id, coalesce({last("e.public_lb")}, l.public_lb) AS public_lb,
       coalesce({last("e.private_lb")}, l.private_lb) AS private_lb,
       coalesce({last("e.notes", "e.notes <> ''")}, l.notes) AS notes, count(event_id) AS n_applied
FROM experiment_ledger l LEFT JOIN (SELECT DISTINCT * FROM ledger_events) e
  ON e.run_id = l.run_id AND kind = 'scored' AND coalesce(e.public_lb, e.private_lb) IS NOT NULL
GROUP BY l.run_id, l.public_lb, l.private_lb, l.notes
"""

RECORD_SUBMISSIONS_SQL = f"""
WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY utc_time, event_id) AS step
    FROM (SELECT DISTINCT * FROM ledger_events)
    WHERE kind = 'built' AND submission_csv <> '' OR kind = 'scored' AND coalesce(public_lb, private_lb) IS NOT NULL),
opened AS (
    SELECT run_id, if(kind = 'built', submission_csv, '') AS path, min(step) AS step, min(utc_time) AS utc_time
    FROM events WHERE kind = 'built' OR step = 1 GROUP BY ALL)
SELECT o.run_id, path AS submission_csv, o.utc_time, oof_auc_mean AS local_oof_auc,
       {last("e.public_lb", "kind = 'scored'")} AS public_lb, {last("e.private_lb", "kind = 'scored'")} AS private_lb,
       {last("e.notes", "e.notes <> ''")} AS notes
FROM opened o JOIN experiment_ledger l ON l.run_id = o.run_id
JOIN events e ON e.run_id = o.run_id AND e.step >= o.step AND (kind = 'scored' OR e.submission_csv = path)
GROUP BY o.run_id, path, o.utc_time, oof_auc_mean
"""
