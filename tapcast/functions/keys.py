"""Site name normalization and object store key patterns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    md5,
    regexp_extract,
    regexp_replace,
    substring,
    translate,
    when,
)

UPLOAD_PREFIX = "uploads/"
OUTPUT_PREFIX = "TransformedOutputs/"

# Object key patterns. Where present, group 1 captures the scenario and group 2 the site key.
SCENARIO_FILE_PATTERN = r"^scenarios/(?=[^/]+\.csv\z)([^.]*)"
SCORING_INPUT_PATTERN = r"^Simulation/([^/]+)/([^/]+)/[^/]+\.csv\z"
SCORING_OUTPUT_PATTERN = r"^TransformedOutputs/Simulation/([^/]+)/([^/]+)/[^/]+\.csv\z"
CHUNK_OUTPUT_PATTERN = (
    r"^TransformedOutputs/Simulation/([^/]+)/([^/]+)/[^/]+\.csv\.out\z"
)
NUMBERED_CHUNK_OUTPUT_PATTERN = (
    r"^TransformedOutputs/Simulation/([^/]+)/([^/]+)/[^/]+_(\d+)\.csv\.out\z"
)
SCENARIO_RESULT_PATTERN = r"(?s)^Simulation/results/(.*)_full_results\.csv\z"

# Scoring outputs for the current uploads are stored under the pseudo-scenario `InferenceData`.
UPLOAD_CHUNK_OUTPUT_PATTERN = (
    r"^TransformedOutputs/(InferenceData)/([^/]+)/[^/]+_(\d+)\.csv\.out\z"
)

# Group 1 captures the version number of a scenario file, if its name has one.
SCENARIO_VERSION_PATTERN = r"\.v(\d+)\.csv\z"

# Per-site file patterns. Group 1 captures the site label and the site name, respectively.
TRAINING_FILE_PATTERN = r"(?s)^TrainingData/(?:.*/)?([^/]*)\.csv\z"
COEFFICIENT_FILE_PATTERN = r"^data/([^/]+) xpARA\.csv\z"

# Patterns for wide-format CSV files with one column per site.
CLIMATE_FILE_PATTERN = r"(?s)^uploads/.*\.csv\z"
DEMAND_FILE_PATTERN = r"(?s)^observed/.*\.csv\z"
FACTOR_FILE_PATTERN = r"(?s)^data/(?:.*/)?cm\.csv\z"


def key_matches(pattern: str) -> Column:
    """Check whether `object_key` matches `pattern`."""
    return col("object_key").rlike(pattern)


def extract_key_part(pattern: str, group: int = 1) -> Column:
    """Extract a capture group of `pattern` from `object_key`."""
    return regexp_extract("object_key", pattern, group)


def site_label(site_name: Column | str) -> Column:
    """Return the site name as used in file names, with parentheses removed."""
    return translate(site_name, "()", "")


def site_key(site_name: Column | str) -> Column:
    """Return the site name as used in folder names, with parentheses and spaces removed."""
    return translate(site_name, "() ", "")


def sanitize_folder_name(name: Column) -> Column:
    """Return a filesystem-safe name. Safe names are unchanged; others are sanitized and get a hash suffix."""
    sanitized = substring(regexp_replace(name, r"[^\w.-]", "_"), 1, 100)
    return when(name.rlike(r"^[a-zA-Z0-9][\w .-]{0,119}\z"), name).otherwise(
        concat_ws("~", sanitized, md5(name))
    )
