"""SQL fragments shared by the jobs' reference queries.

Each `*_sql` module reimplements the jobs of its sibling module in DuckDB SQL, favouring simplicity over
scalability. The tests compare the two implementations. The input tables must be registered as views of the same name.
"""

from tapcast.domain import MEASURES, SITE_COLUMNS, STAT_COLUMNS


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Render `template` once per name, substituting the name for `@`, and join the results with `separator`."""
    return separator.join(template.replace("@", str(name)) for name in names)


def day(text: str) -> str:
    """Return a SQL expression that parses a day-first or ISO date string, or yields NULL if it is invalid."""
    return rf"""(CASE
        WHEN regexp_full_match({text}, ' *\d\d?/\d\d?/\d\d\d\d *') THEN try_strptime(trim({text}), '%d/%m/%Y')
        WHEN regexp_full_match({text}, ' *\d\d\d\d-\d\d-\d\d *') THEN try_strptime(trim({text}), '%Y-%m-%d')
    END)::DATE"""


def number(text: str) -> str:
    """Return a SQL expression that parses a finite decimal number, or yields NULL if it is invalid."""
    return rf"""(CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END)"""


def ordinal_day(year: str, day_of_year: str) -> str:
    """Return a SQL expression that converts a year and day of year to a date, or yields NULL if out of range."""
    date_expr = f"(make_date({year}, 1, 1) + ({day_of_year} - 1)::INT)"
    return f"try(CASE WHEN {year} BETWEEN 1 AND 9999 AND year({date_expr}) = {year} THEN {date_expr} END)"


NON_BLANK_LINES = r"[line FOR line IN regexp_split_to_array(body_text, '\r?\n') IF trim(line, ' ') <> '']"
SLOT_DEMAND = f"[{', '.join(SITE_COLUMNS)}][slot]"
SLOT_STAT = f"[{', '.join(STAT_COLUMNS)}][slot]"

_NAN_TO_NULL = expand_template(
    "CASE WHEN NOT isnan(@) THEN @ END AS @", MEASURES + STAT_COLUMNS
)

UPLOAD_DAYS = f"""upload_days AS (
    SELECT * REPLACE ({_NAN_TO_NULL})
    FROM (SELECT *, {day("date_text")} AS date FROM climate_days) WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upload_id, date ORDER BY line_no DESC) = 1)"""

REPLICATE_DAYS = f"""replicate_days AS (
    SELECT DISTINCT * REPLACE ({_NAN_TO_NULL})
    FROM (SELECT *, {ordinal_day("year_no", "day_of_year")} AS date FROM scenario_days) WHERE date IS NOT NULL)"""

SITE_DAYS = "site_days AS (SELECT DISTINCT * FROM training_days)"

DEMAND_SHEETS = f"""sheets AS (
    SELECT * FROM (SELECT *, {day("date_text")} AS date FROM observed_demand) WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id, date ORDER BY line_no DESC) = 1)"""

RESTRICTION_LEVELS = f"""levels AS (
    SELECT {day("date_text")} AS date, max(restriction_level) AS level FROM restrictions GROUP BY 1)"""

TRAINING_FILES = f"""training_files AS (
    SELECT object_key, regexp_extract(object_key, '([^/]*)[.]csv$', 1) AS site_label, lines[2:] AS lines,
        [trim(name, ' ') FOR name IN string_split(lines[1], ',')] AS header
    FROM (SELECT object_key, {NON_BLANK_LINES} AS lines FROM bucket_objects)
    WHERE starts_with(object_key, 'TrainingData/') AND ends_with(object_key, '.csv') AND len(lines) > 0)"""


def outlier_flags_cte(source_sql: str) -> str:
    """Return the CTEs that define `judged`: the rows of `source_sql` with an `is_outlier` flag.

    `source_sql` must select `site_id`, `column_name` and `value`.
    """
    return f"""knots AS (
        SELECT *, quantile_cont(value, 0.05) OVER w AS low, median(value) OVER w AS median,
            quantile_cont(value, 0.95) OVER w AS high
        FROM ({source_sql}) WINDOW w AS (PARTITION BY site_id, column_name)),
    judged AS (
        SELECT *, abs(value - median) > 5 * robust_std AS is_outlier FROM (
            SELECT *, stddev_pop(CASE WHEN value < low THEN low WHEN value > high THEN high ELSE value END)
                OVER (PARTITION BY site_id, column_name) AS robust_std FROM knots))"""


def unpivot_sql(table: str, columns) -> str:
    """Return a query that unpivots `columns` of `table` into `column_name` and `value` pairs."""
    select_template = (
        f"SELECT site_id, obs_date, '@' AS column_name, @::DOUBLE AS value FROM {table}"
    )
    return expand_template(select_template, columns, " UNION ALL ")
