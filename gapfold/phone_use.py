"""Schema, features and defaults for the phone-use survey dataset used by the jobs in :mod:`gapfold.plans`."""

from gapfold.spec import Formula, Interaction, LogCount, Ratio, TableSpec

LABEL = "addicted_label"

AGE = "age"
DAILY = "daily_screen_time_hours"
SOCIAL = "social_media_hours"
GAMING = "gaming_hours"
WORK = "work_study_hours"
SLEEP = "sleep_hours"
NOTIFICATIONS = "notifications_per_day"
OPENS = "app_opens_per_day"
WEEKEND = "weekend_screen_time"
GENDER = "gender"
STRESS = "stress_level"
IMPACT = "academic_work_impact"

# Column sets whose presence is encoded as a bitmask, most significant bit first.
CORE_COLUMNS = (DAILY, WEEKEND, SOCIAL, WORK, GAMING)
TOP8_COLUMNS = (*CORE_COLUMNS, NOTIFICATIONS, SLEEP, OPENS)
FIELD_SETS = {"core5": CORE_COLUMNS, "top8": TOP8_COLUMNS}

_ENTERTAINMENT = f"({SOCIAL} + {GAMING})"
_KNOWN_USAGE = f"({SOCIAL} + {GAMING} + {WORK})"

SPEC = TableSpec(
    label=LABEL,
    numeric=(AGE, DAILY, SOCIAL, GAMING, WORK, SLEEP, NOTIFICATIONS, OPENS, WEEKEND),
    categorical=(GENDER, STRESS, IMPACT),
    core=CORE_COLUMNS,
    leading=(DAILY, WEEKEND, SOCIAL),
    derived={
        "behavioral_totals": {
            "entertainment_hours": Formula(_ENTERTAINMENT),
            "work_minus_entertainment": Formula(f"{WORK} - {_ENTERTAINMENT}"),
            "known_usage_hours": Formula(_KNOWN_USAGE),
            "unaccounted_screen_time": Formula(f"{DAILY} - {_KNOWN_USAGE}"),
        },
        "behavioral_ratios": {
            "screen_to_sleep_ratio": Ratio(DAILY, SLEEP),
            "entertainment_to_screen_ratio": Ratio(_ENTERTAINMENT, DAILY),
            "work_to_screen_ratio": Ratio(WORK, DAILY),
            "weekend_to_daily_ratio": Ratio(WEEKEND, DAILY),
            "notifications_per_screen_hour": Ratio(NOTIFICATIONS, DAILY),
            "opens_per_screen_hour": Ratio(OPENS, DAILY),
            "opens_per_notification": Ratio(OPENS, NOTIFICATIONS),
        },
        "behavioral_deltas": {
            "weekend_minus_daily": Formula(f"{WEEKEND} - {DAILY}"),
            "notifications_minus_opens": Formula(f"{NOTIFICATIONS} - {OPENS}"),
        },
        "log_counts": {
            "log_notifications": LogCount(NOTIFICATIONS),
            "log_app_opens": LogCount(OPENS),
        },
        "categorical_interactions": {
            "gender_x_stress": Interaction(GENDER, STRESS),
            "gender_x_impact": Interaction(GENDER, IMPACT),
            "stress_x_impact": Interaction(STRESS, IMPACT),
        },
    },
)

# The 34 features of the best recipe, which excludes ratios, interactions and missing_pattern.
RECIPE_GROUPS = (
    "raw",
    "missingness",
    "behavioral_totals",
    "behavioral_deltas",
    "log_counts",
)
RECIPE_EXCLUDE = ("missing_pattern",)
RECIPE_FEATURES = tuple(SPEC.features(RECIPE_GROUPS, RECIPE_EXCLUDE))

# Cross-validation settings: five folds, one seed for development and three for final runs.
N_FOLDS = 5
SEED = 42
FINAL_SEEDS = (42, 2026, 3407)

# Default run ids for comparisons and blends; callers can override them.
BEST_RUN_ID = "20250106T090000Z-leafwise-final-3fa91c2"
BLEND_PARTNER_RUN_ID = "20250108T101520Z-imputed-dev-dde095d"
BASELINE_RUN_ID = "20250122T190240Z-leafwise-dev-3164e9a"
IMPUTER_RUN_ID = "20250521T195200Z-imputer-09f67b8"
