"""DuckDB SQL reference queries for the feature jobs."""

from gapfold.phone_use import CORE_COLUMNS, IMPUTER_RUN_ID, LABEL, RECIPE_FEATURES, SPEC
from gapfold.plans.shared_sql import RESPONDENTS, TRAIN
from gapfold.sources.tables import LATENT_COLUMNS, RECONSTRUCTION_COLUMNS

RECIPE_COLUMNS = ", ".join(RECIPE_FEATURES)


def with_features(relation: str) -> str:
    """Build a subquery that fills missing categories and adds all derived features. ``relation`` must not contain NaN."""

    def fill_missing(name: str) -> str:
        return f"if({name} IS NULL OR {name} IN ('', 'nan', 'None'), '__MISSING__', {name})"

    def safe_divide_by(name: str) -> str:
        return f"/ if(abs({name}) < 1e-12, NULL, {name})"

    screen_time_col = "daily_screen_time_hours"
    return f"""(
    SELECT * REPLACE ({", ".join(f"{fill_missing(name)} AS {name}" for name in SPEC.categorical)}),
           {", ".join(f"({name} IS NULL)::TINYINT AS {flag}" for name, flag in SPEC.flags.items())},
           ({" + ".join(SPEC.flags.values())})::SMALLINT AS missing_count,
           missing_count::DOUBLE / 12 AS missing_ratio,
           concat_ws('|', {", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in SPEC.raw)}) AS missing_pattern,
           social_media_hours + gaming_hours AS entertainment_hours,
           work_study_hours - entertainment_hours AS work_minus_entertainment,
           entertainment_hours + work_study_hours AS known_usage_hours,
           {screen_time_col} - known_usage_hours AS unaccounted_screen_time,
           {screen_time_col} {safe_divide_by("sleep_hours")} AS screen_to_sleep_ratio,
           entertainment_hours {safe_divide_by(screen_time_col)} AS entertainment_to_screen_ratio,
           work_study_hours {safe_divide_by(screen_time_col)} AS work_to_screen_ratio,
           weekend_screen_time {safe_divide_by(screen_time_col)} AS weekend_to_daily_ratio,
           notifications_per_day {safe_divide_by(screen_time_col)} AS notifications_per_screen_hour,
           app_opens_per_day {safe_divide_by(screen_time_col)} AS opens_per_screen_hour,
           app_opens_per_day {safe_divide_by("notifications_per_day")} AS opens_per_notification,
           weekend_screen_time - {screen_time_col} AS weekend_minus_daily,
           notifications_per_day - app_opens_per_day AS notifications_minus_opens,
           ln(1 + if(notifications_per_day > -1, notifications_per_day, NULL)) AS log_notifications,
           ln(1 + if(app_opens_per_day > -1, app_opens_per_day, NULL)) AS log_app_opens,
           {fill_missing("gender")} || '_' || {fill_missing("stress_level")} AS gender_x_stress,
           {fill_missing("gender")} || '_' || {fill_missing("academic_work_impact")} AS gender_x_impact,
           {fill_missing("stress_level")} || '_' || {fill_missing("academic_work_impact")} AS stress_x_impact
    FROM {relation})"""


_ALL_COLUMNS = ", ".join(SPEC.features())

BUILD_FEATURE_TABLES_SQL = (
    f"SELECT split, id, {_ALL_COLUMNS}, {LABEL} FROM {with_features(RESPONDENTS)}"
)

LOAD_RECIPE_FEATURES_SQL = (
    f"SELECT split, id, {RECIPE_COLUMNS}, {LABEL} FROM {with_features(RESPONDENTS)}"
)

_MASKED_COLUMNS = ", ".join(
    f"if(mask_pattern[{index}] = '0', NULL, {name}) AS {name}"
    for index, name in enumerate(CORE_COLUMNS, start=1)
)
_MASKED_ROWS = f"""(
    SELECT * REPLACE ({_MASKED_COLUMNS})
    FROM (SELECT DISTINCT id, repeat_no, mask_pattern FROM reconstruction_cells WHERE run_id = '{IMPUTER_RUN_ID}')
    JOIN {TRAIN} USING (id))"""

APPLY_PATTERN_MASK_SQL = f"""
SELECT id, repeat_no, mask_pattern, {_ALL_COLUMNS}, {LABEL} FROM {with_features(_MASKED_ROWS)}
"""

_MEAN_AGGREGATES = ", ".join(
    f"avg({name}) AS {name}" for name in LATENT_COLUMNS + RECONSTRUCTION_COLUMNS
)

JOIN_LATENT_FEATURES_SQL = f"""
SELECT split, id, {LABEL}, count(encoder_fold)::INT AS n_encoders, {_MEAN_AGGREGATES}
FROM {RESPONDENTS} LEFT JOIN encoder_outputs USING (id) GROUP BY split, id, {LABEL}
"""

_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, recon_{name}) AS imputed_{name}, ({name} IS NULL)::TINYINT AS {name}_is_imputed"
    for name in CORE_COLUMNS
)

IMPUTE_MISSING_ONLY_SQL = f"""
SELECT split, id, encoder_fold, {_IMPUTED_COLUMNS} FROM {RESPONDENTS} JOIN encoder_outputs USING (id)
"""
