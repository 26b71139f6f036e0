"""Column names and constants shared by all jobs."""

from datetime import date

MEASURES = ("aquifer", "pe", "tmax", "sun", "wvrain", "kerburnrain")
NUMERIC_COLUMNS = (*MEASURES, "stat")
PREDICTORS = (*NUMERIC_COLUMNS, "restriction_level")

# Raw climate files store these measures as millimetres multiplied by these factors.
RAW_UNIT_FACTORS = {"aquifer": 5, "wvrain": 21}

# An area has at most ten sites. In wide tables, a site's slot number is its column suffix.
SLOTS = range(1, 11)
STAT_COLUMNS = tuple(f"stat_{slot}" for slot in SLOTS)
SITE_COLUMNS = tuple(f"site_{slot}" for slot in SLOTS)

PERIODS = ("historical", "training", "post_training")
TRAINING_START = date(2006, 1, 1)
TRAINING_END = date(2024, 8, 31)
SPLIT_DATE = date(2019, 12, 31)

# Restrictions up to this level are assumed not to affect demand.
LIGHT_RESTRICTION = 1

# Only scenarios whose name contains this marker are eligible for scoring.
FINAL_MARKER = "Final_"

SEED = 42
FOLDS = 5
MIN_MODEL_ROWS = 100
LEARNERS = (
    "linear",
    "forest",
    "boosting",
    "deep_boosting",
    "symmetric_boosting",
    "extra_trees",
    "neural",
)

# Lag features: name -> (source column, lag in rows).
CLIMATE_LAGS = {
    "lagapi": ("api", 1),
    "storagelag1": ("storage", 1),
    "tmaxlag1": ("tmax", 1),
    "sunlag1": ("sun", 1),
    **{f"rainlag{lag}": ("aquifer", lag) for lag in (1, 2, 3)},
    **{f"pelag{lag}": ("pe", lag) for lag in (1, 2, 3)},
}
STUDY_LAGS = {
    **{f"targetlag{lag}": ("demand", lag) for lag in (1, 2, 3)},
    **{f"statlag{lag}": ("stat", lag) for lag in (1, 2, 3)},
    **{f"tmaxlag{lag}": ("tmax", lag) for lag in (2, 3)},
    **{f"sunlag{lag}": ("sun", lag) for lag in (2, 3)},
    **{f"storagelag{lag}": ("storage", lag) for lag in (2, 4)},
    **{f"lag{lag}api": ("api", lag) for lag in (2, 4)},
}

# Rolling rain sums: name -> window size in rows. The size includes the current row, but the sum excludes it.
RAIN_SUMS = {f"rain_l{window_size}days": window_size for window_size in range(2, 8)}

CLIMATE_FEATURES = (
    *("doy", "month", "mday", "wday", "season", "is_holiday"),
    *MEASURES,
    *("api", "lagapi", "storage", "storagelag1", "tmaxlag1", "sunlag1"),
    *("rainlag1", "rainlag2", "rainlag3", "pelag1", "pelag2", "pelag3"),
    *RAIN_SUMS,
    "ancyc",
)
SITE_FEATURES = ("ftemp", "fprecp", "cm", "stat", "restriction_level")
SCORING_FEATURES = (*CLIMATE_FEATURES, *SITE_FEATURES)
INTEGER_FEATURES = (
    "doy",
    "month",
    "mday",
    "wday",
    "season",
    "is_holiday",
    "restriction_level",
)

# In a training table, every other feature is either fully populated or entirely null for a given site.
PARTLY_MISSING_FEATURES = ("cm",)
