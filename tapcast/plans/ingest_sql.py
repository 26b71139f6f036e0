"""SQL equivalents of the `ingest` jobs."""

from tapcast.plans import shared_sql as shared
from tapcast.plans.shared_sql import day, number, ordinal_day
from tapcast.sources.scenario_files import MEASURE_NAMES
from tapcast.sources.site_files import COEFFICIENT_HEADERS, MEASURE_HEADERS


def _select_by_header(header_map: dict[str, str], offset: int = 0) -> str:
    field_exprs = {
        name: f"fields[list_position(header, '{header}') + {offset}]"
        for name, header in header_map.items()
    }
    return ", ".join(f"{number(expr)} AS {name}" for name, expr in field_exprs.items())


CLIMATE_INGEST = f"""
WITH {shared.UPLOAD_DAYS}
SELECT upload_id, area_id, line_no, date, day_of_year, aquifer / 5 AS aquifer, pe, tmax, sun,
    wvrain / 21 AS wvrain, kerburnrain,
    CASE WHEN date < DATE '2006-01-01' THEN 'historical' WHEN date <= DATE '2024-08-31' THEN 'training'
        ELSE 'post_training' END AS period_name
FROM upload_days"""

UPLOAD_CHECKS = f"""
WITH {shared.UPLOAD_DAYS},
checks AS (
    SELECT upload_id, area_id, uploaded_at, count(date) AS n_days,
        concat_ws(', ', {shared.expand_template("if(count(@) = 0, '@', NULL)", MEASURE_NAMES)}) AS lacking,
        CASE WHEN n_days = 0 THEN 'no line has a usable date' WHEN lacking <> '' THEN 'no values for ' || lacking
            WHEN max(date) < DATE '2024-09-01' THEN 'no day after 2024-08-31' END AS problem
    FROM (SELECT DISTINCT upload_id, area_id, uploaded_at FROM climate_days)
    LEFT JOIN upload_days USING (upload_id, area_id, uploaded_at) GROUP BY 1, 2, 3)
SELECT upload_id, area_id, n_days, problem, problem IS NULL
    AND row_number() OVER (PARTITION BY area_id, problem ORDER BY uploaded_at DESC, upload_id DESC) = 1 AS is_current
FROM checks"""

SCENARIO_FILE_INGEST = rf"""
WITH files AS (
    SELECT object_key, lines, [trim(split_part(line, ',', 1), ' ') FOR line IN lines[7:50]] AS header
    FROM (SELECT object_key, regexp_split_to_array(body_text, '\r?\n') AS lines FROM bucket_objects)
    WHERE regexp_full_match(object_key, 'scenarios/[^/]+\.csv')),
split AS (
    SELECT object_key, header, line_no, string_split(line, ',') AS fields
    FROM (SELECT object_key, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
    WHERE line_no > 50 AND regexp_matches(line, '^( *[+-]?\d+ *,){{3}}')),
keyed AS (
    SELECT *, try_cast(fields[1] AS BIGINT) AS replicate, try_cast(fields[2] AS INT) AS day_of_year,
        {ordinal_day("try_cast(fields[3] AS INT)", "try_cast(fields[2] AS INT)")} AS date
    FROM split WHERE len(fields) = 47),
winners AS (
    SELECT * FROM keyed WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_key, replicate, date ORDER BY line_no DESC) = 1),
labelled AS (
    SELECT object_key, replace(name[5:], '_', ' ') AS site_label, min(place) + 3 AS place
    FROM (SELECT object_key, unnest(header) AS name, generate_subscripts(header, 1) AS place FROM files)
    WHERE starts_with(name, 'PCD_') GROUP BY 1, 2)
SELECT object_key, split_part(object_key[11:], '.', 1) AS scenario, replicate, date, site_label, day_of_year,
    {_select_by_header(MEASURE_NAMES, 3)}, {number("fields[place]")} AS stat
FROM winners JOIN labelled USING (object_key)"""

TRAINING_FILE_INGEST = f"""
WITH {shared.TRAINING_FILES},
split AS (
    SELECT object_key, site_label, header, string_split(unnest(lines), ',') AS fields,
        generate_subscripts(lines, 1) AS line_no
    FROM training_files)
SELECT object_key, site_label, date, {_select_by_header(MEASURE_HEADERS)},
    {number("fields[list_position(header, site_label || ' stat')]")} AS stat,
    {_select_by_header({"restriction_level": "Restriction level"})},
    {number("fields[list_position(header, site_label)]")} AS demand
FROM (SELECT *, {day("fields[list_position(header, 'Date')]")} AS date FROM split) WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY object_key, date ORDER BY line_no DESC) = 1"""

COEFFICIENT_FILE_INGEST = f"""
WITH files AS (
    SELECT object_key[6:-11] AS site_name, string_split(replace(lines[2], '"', ''), ',') AS fields,
        [trim(name, ' ') FOR name IN string_split(replace(lines[1], '"', ''), ',')] AS header
    FROM (SELECT object_key, {shared.NON_BLANK_LINES} AS lines FROM bucket_objects)
    WHERE regexp_full_match(object_key, 'data/[^/]+ xpARA[.]csv'))
SELECT *, c1 + c2 + c3 + c4 + cp1 + cp2 IS NOT NULL AS is_complete FROM (
    SELECT site_name, regexp_replace(site_name, '[()]', '', 'g') AS site_label,
        regexp_replace(site_name, '[() ]', '', 'g') AS site_key, {_select_by_header(COEFFICIENT_HEADERS)}
    FROM files)"""

REFITTED_SITES = f"""
SELECT site_id, area_id, slot, site_name, {shared.expand_template("if(is_complete, c@, x@) AS x@", range(1, 5))}, x5, x6,
    if(is_complete, cp1, x7) AS x7, if(is_complete, cp2, x8) AS x8, coalesce(is_complete, false) AS is_refitted
FROM sites LEFT JOIN ({COEFFICIENT_FILE_INGEST}) USING (site_name)"""

OBSERVED_DEMAND_UNPIVOT = f"""
WITH {shared.DEMAND_SHEETS}
SELECT site_id, area_id, date, line_no, {shared.SLOT_DEMAND} AS demand
FROM sheets JOIN sites USING (area_id) WHERE demand IS NOT NULL"""
