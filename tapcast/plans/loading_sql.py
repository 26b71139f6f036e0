"""SQL equivalents of the `loading` jobs."""

from tapcast.domain import MEASURES, NUMERIC_COLUMNS, SLOTS
from tapcast.plans.ingest_sql import SCENARIO_FILE_INGEST, TRAINING_FILE_INGEST
from tapcast.plans.shared_sql import expand_template, number
from tapcast.sources.site_files import MEASURE_HEADERS

_SITE_LABEL_JOIN = (
    "JOIN sites ON site_label = regexp_replace(site_name, '[()]', '', 'g')"
)

SCENARIO_TABLE_LOAD = rf"""
WITH both_stores AS (
    SELECT object_key, body_text FROM bucket_objects UNION ALL
    SELECT object_key, string_agg(line_text, chr(10) ORDER BY line_no) FROM (SELECT DISTINCT * FROM scenario_lines)
    GROUP BY 1),
placed AS (SELECT * FROM ({SCENARIO_FILE_INGEST.replace("bucket_objects", "both_stores")}) {_SITE_LABEL_JOIN}),
chosen AS (
    SELECT scenario, object_key, area_id FROM placed GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY scenario ORDER BY
        try_cast(regexp_extract(object_key, '\.v(\d+)\.csv$', 1) AS BIGINT) DESC NULLS LAST, object_key DESC,
        count(DISTINCT slot) DESC, area_id) = 1)
SELECT scenario, area_id, replicate, day_of_year, year(date)::INT AS year_no, {expand_template("max(@) AS @", MEASURES)},
    {expand_template("max(stat) FILTER (WHERE slot = @) AS stat_@", SLOTS)}
FROM placed JOIN chosen USING (scenario, object_key, area_id) GROUP BY 1, 2, 3, 4, 5"""

TRAINING_TABLE_LOAD = f"""
SELECT site_id, date AS obs_date, {", ".join(NUMERIC_COLUMNS)},
    try_cast(trunc(restriction_level) AS INT) AS restriction_level, demand
FROM ({TRAINING_FILE_INGEST}) {_SITE_LABEL_JOIN}
QUALIFY row_number() OVER (PARTITION BY site_id, date ORDER BY len(string_split(object_key, '/')), object_key) = 1"""


def _cell_by_header(header: str) -> str:
    return f"cells[list_position(header, '{header}')]"


def _sheet_lines_cte(key_pattern: str, predicate: str) -> str:
    """Build the `usable` CTE: data lines that satisfy `predicate`, from sheets whose key matches `key_pattern`.

    Each line includes its area and, in `places`, the column position of each slot.
    """
    return rf"""split AS (
        SELECT file_id, object_key, modified_at, line_no, [trim(cell, ' ') FOR cell IN string_split(line, ',')] AS cells
        FROM (
            SELECT file_id, object_key, modified_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (SELECT *, regexp_split_to_array(body_text, '\r?\n') AS lines FROM delivered_files)
            WHERE regexp_full_match(object_key, '{key_pattern}'))
        WHERE trim(line, ' ') <> ''),
    headers AS (SELECT file_id, min(line_no) AS header_no, arg_min(cells, line_no) AS header FROM split GROUP BY 1),
    matched AS (
        SELECT file_id, area_id, slot,
            list_position([translate(name, '()', '') FOR name IN header], translate(site_name, '()', '')) AS place
        FROM headers, sites WHERE place > 0),
    areas AS (
        SELECT file_id, area_id, [{expand_template("min(place) FILTER (WHERE slot = @)", SLOTS)}] AS places FROM matched
        GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY count(*) DESC, area_id) = 1),
    usable AS (
        SELECT * FROM split JOIN headers USING (file_id) JOIN areas USING (file_id)
        WHERE line_no > header_no AND {predicate})"""


_HAS_DATE_HEADER = "list_contains(header, 'Date')"
_IS_LATEST = (
    "rank() OVER (PARTITION BY area_id ORDER BY modified_at DESC, file_id DESC) = 1"
)

CLIMATE_SHEET_LOAD = rf"""
WITH {_sheet_lines_cte("uploads/.*[.]csv", _HAS_DATE_HEADER)}
SELECT file_id AS upload_id, line_no, area_id, object_key AS file_key, modified_at AS uploaded_at,
    nullif({_cell_by_header("Date")}, '') AS date_text,
    try_cast(regexp_extract({_cell_by_header("Day of Year")}, '^\d\d?\d?$') AS INT) AS day_of_year,
    {", ".join(f"{number(_cell_by_header(header))} AS {name}" for name, header in MEASURE_HEADERS.items())},
    {expand_template(f"{number('cells[places[@]]')} AS stat_@", SLOTS)}
FROM usable"""

DEMAND_SHEET_LOAD = f"""
WITH {_sheet_lines_cte("observed/.*[.]csv", _HAS_DATE_HEADER)}
SELECT area_id, line_no, nullif({_cell_by_header("Date")}, '') AS date_text,
    {expand_template(f"{number('cells[places[@]]')} AS site_@", SLOTS)}
FROM usable QUALIFY {_IS_LATEST}"""

FACTOR_SHEET_LOAD = f"""
WITH {_sheet_lines_cte("data/(.*/)?cm[.]csv", f"regexp_full_match({_cell_by_header('month')}, '0?[1-9]|10|11|12')")},
newest AS (SELECT *, try_cast({_cell_by_header("month")} AS INT) AS month_no FROM usable QUALIFY {_IS_LATEST})
SELECT site_id, month_no, {number("cells[places[slot]]")} AS cm
FROM newest JOIN sites USING (area_id) WHERE places[slot] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, month_no ORDER BY line_no DESC) = 1"""
