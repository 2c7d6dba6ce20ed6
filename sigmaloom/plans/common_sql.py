"""DuckDB SQL fragments shared by the `_sql` modules.

The SQL is deliberately naive, using windows over entire series and all-pairs joins. It defines the expected
results as directly as possible and is intended for small tables only.
"""

from collections.abc import Callable

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
ALERT_COLUMNS = "anomaly_type, target_time, measured_value, upper_limit, lower_limit, baseline_ref, product_id"
PLANT_ARRIVAL = "(arrived_utc + INTERVAL 9 HOUR)"


def finite(number: str) -> str:
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def parse_double(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}') THEN {finite(f'try_cast({text} AS DOUBLE)')} END"


def whole(text: str) -> str:
    return f"CASE WHEN {parse_double(text)} % 1 = 0 THEN try_cast({parse_double(text)} AS INTEGER) END"


def parse_timestamp(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} THEN {parsed} END"
    )


def format_date(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d')"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def round_four_decimals(number: str) -> str:
    return f"printf('%.4f', {number})::DOUBLE"


def outside(value: str, lower: str, upper: str) -> str:
    return f"coalesce({value} > {upper} + 1e-9 OR {value} < {lower} - 1e-9, false)"


def json_object(text: str) -> str:
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT' THEN try_cast({text} AS JSON) END"


def json_text(key: str) -> str:
    return f"json_extract_string(doc, '$.\"{key}\"')"


def csv_field(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def measurement_columns(get_field: Callable[[str], str]) -> str:
    """Build the select list for the seven measurement columns, `event_time` and `date_key`.

    `get_field` is either `json_text` or `csv_field`.
    """
    return f"""
        {get_field("timestamp")} AS time_text, {get_field("machine_id")} AS machine_id, {get_field("product_id")} AS product_id,
        {parse_double(get_field("md_length (m)"))} AS md_length, {whole(get_field("td_position (mm)"))} AS td_position,
        coalesce({parse_double(get_field("thickness (µm)"))}, {parse_double(get_field("thickness"))}) AS thickness,
        coalesce({parse_double(get_field("line_speed (m/min)"))}, {parse_double(get_field("line_speed"))}) AS line_speed,
        {parse_timestamp("time_text")} AS event_time, {format_date("event_time")} AS date_key"""


TIMED_READINGS = f"""(
    SELECT * REPLACE ({finite("md_length")} AS md_length, {finite("thickness")} AS thickness,
                      {finite("line_speed")} AS line_speed),
           {parse_timestamp("time_text")} AS event_time, {format_date("event_time")} AS date_key
    FROM readings WHERE event_time IS NOT NULL)"""
PRODUCT_READINGS = f"(FROM {TIMED_READINGS} WHERE product_id IS NOT NULL)"
PRODUCT_VALUES = f"(FROM {PRODUCT_READINGS} WHERE thickness IS NOT NULL)"

_LIMIT_NUMERIC_COLUMNS = ("mean", "std_dev", "ucl_i_d", "lcl_i_d", "ucl_d", "lcl_d")
PUBLISHED_LIMITS = f"""(
    SELECT product_id, date_key, {", ".join(f"{finite(name)} AS {name}" for name in _LIMIT_NUMERIC_COLUMNS)}
    FROM day_limits)"""
LOGGED_LIMITS = f"""(
    SELECT file_name, {json_text("product_id")} AS product_id, {json_text("date_key")} AS date_key,
           {", ".join(f"{parse_double(json_text(name))} AS {name}" for name in _LIMIT_NUMERIC_COLUMNS)}, written_utc
    FROM (SELECT *, {json_object("line_text")} AS doc FROM limit_lines)
    WHERE product_id IS NOT NULL AND date_key IS NOT NULL)"""

STREAM_READINGS = f"""(
    SELECT seq_no, {measurement_columns(json_text)}
    FROM (SELECT seq_no, {json_object("try(decode(payload))")} AS doc FROM stream_records) WHERE doc IS NOT NULL)"""
ARCHIVE_READINGS = f"""(
    SELECT datehour, line_text, {measurement_columns(json_text)}
    FROM (SELECT *, {json_object("line_text")} AS doc FROM archive_lines) WHERE doc IS NOT NULL)"""

CSV_LINES = """(
    WITH lines AS (
        SELECT file_id, folder, file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, string_split(replace(replace(csv_text, chr(65279), ''), chr(13), ''), chr(10)) AS parts
              FROM gauge_files)
    ), cells AS (
        SELECT *, [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
                   FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
        FROM lines WHERE trim(line) <> ''
    )
    SELECT file_id, folder, file_name, names, cells <> names AND len(cells) <= len(names) AS is_record,
           [CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN cell END FOR cell IN cells] AS fields
    FROM (SELECT *, first(cells) OVER (PARTITION BY file_id ORDER BY line_no) AS names FROM cells))"""
CSV_READINGS = (
    f"(SELECT *, {measurement_columns(csv_field)} FROM {CSV_LINES} WHERE is_record)"
)


def _json_string(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN {json_text(key)} END"


def _json_number(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') <> 'VARCHAR' THEN {parse_double(json_text(key))} END"


ALERT_RECORDS = f"""(
    WITH records AS (
        SELECT envelope_id, received_utc, generate_subscripts(records, 1)::INTEGER AS record_no,
               unnest([record.kinesis.data FOR record IN records]) AS data
        FROM alert_envelopes
    ), decoded AS (
        SELECT *, regexp_full_match(data, '([A-Za-z0-9+/]{{4}})*([A-Za-z0-9+/]{{2}}[A-Za-z0-9+/=]=)?') AS is_base64,
               CASE WHEN is_base64 THEN try(decode(from_base64(data))) END AS body, {json_object("body")} AS doc
        FROM records
    )
    SELECT *, CASE WHEN data IS NULL THEN 'missing' WHEN NOT is_base64 THEN 'base64'
                   WHEN body IS NULL THEN 'utf8' WHEN doc IS NULL THEN 'json' END AS error,
           {_json_string("AnomalyType")} AS anomaly_type, {parse_timestamp(_json_string("TargetTime"))} AS target_time,
           {_json_number("MeasuredValue")} AS measured_value, {_json_number("UpperLimit")} AS upper_limit,
           {_json_number("LowerLimit")} AS lower_limit, {_json_string("BaselineRef")} AS baseline_ref,
           {_json_string("ProductId")} AS product_id,
           doc IS NOT NULL AND (measured_value IS NOT NULL OR NOT json_exists(doc, '$.MeasuredValue'))
               AND (upper_limit IS NOT NULL OR NOT json_exists(doc, '$.UpperLimit'))
               AND (lower_limit IS NOT NULL OR NOT json_exists(doc, '$.LowerLimit')) AS renderable
    FROM decoded)"""

SIGMA = (
    "CASE WHEN min(thickness) < max(thickness) THEN stddev_samp(thickness) ELSE 0 END"
)
GUARDED_SIGMA = f"coalesce(nullif({SIGMA}, 0), 1e-6)"
LIMIT_AGGREGATES = f"""
    {round_four_decimals("printf('%.12f', favg(thickness))::DOUBLE")} AS mean,
    {round_four_decimals(f"printf('%.12f', {SIGMA})::DOUBLE")} AS std_dev,
    {round_four_decimals(f"avg(thickness) + 3 * {GUARDED_SIGMA}")} AS ucl_i_d,
    {round_four_decimals(f"avg(thickness) - 3 * {GUARDED_SIGMA}")} AS lcl_i_d,
    {round_four_decimals(f"avg(thickness) + 3 * {GUARDED_SIGMA} / sqrt(5)")} AS ucl_d,
    {round_four_decimals(f"avg(thickness) - 3 * {GUARDED_SIGMA} / sqrt(5)")} AS lcl_d"""
ALERT_COUNTS = """
    count(*) FILTER (anomaly_type = 'Provisional') AS provisional_count,
    count(*) FILTER (anomaly_type = 'Confirmed') AS confirmed_count"""


def baseline_rows(readings: str) -> str:
    """Build a subquery that replicates each row for the following three days, with each day as `date_key`."""
    return f"""(
        SELECT r.* REPLACE ({format_date("r.date_key::DATE + days::INTEGER")} AS date_key)
        FROM {readings} r, range(1, 4) later(days))"""


def learned_limits(readings: str, keys: str = "product_id") -> str:
    return f"""(
        SELECT {keys}, date_key, {LIMIT_AGGREGATES}
        FROM {baseline_rows(readings)} WHERE thickness IS NOT NULL GROUP BY {keys}, date_key)"""


def chart_series(
    readings: str, keys: str = "product_id", tiebreak: str = "seq_no"
) -> str:
    return f"""(
        SELECT *, avg(thickness) OVER (PARTITION BY {keys}, date_key ORDER BY row_num ROWS 4 PRECEDING) AS moving_avg
        FROM (SELECT *, row_number() OVER (PARTITION BY {keys}, date_key ORDER BY event_time, {tiebreak}) AS row_num
              FROM {readings}))"""


def classify_points(points_with_limits: str) -> str:
    return f"""(
        SELECT *, event_time AS target_time, date_key AS baseline_ref,
               if(row_num % 5 = 0, moving_avg, thickness) AS measured_value,
               if(row_num % 5 = 0, ucl_d, ucl_i_d) AS upper_limit, if(row_num % 5 = 0, lcl_d, lcl_i_d) AS lower_limit,
               CASE WHEN NOT {outside("measured_value", "lower_limit", "upper_limit")} THEN 'Normal'
                    WHEN row_num % 5 = 0 THEN 'Confirmed' ELSE 'Provisional' END AS anomaly_type
        FROM {points_with_limits})"""


def classify_readings(
    readings: str, limits: str, keys: str = "product_id", tiebreak: str = "seq_no"
) -> str:
    return classify_points(
        f"{chart_series(readings, keys, tiebreak)} JOIN {limits} USING ({keys}, date_key)"
    )


def alerts(
    readings: str, limits: str, keys: str = "product_id", tiebreak: str = "seq_no"
) -> str:
    return f"(FROM {classify_readings(readings, limits, keys, tiebreak)} WHERE anomaly_type <> 'Normal')"


CLASSIFIED_READINGS = classify_readings(PRODUCT_READINGS, PUBLISHED_LIMITS)
ALERTS = alerts(PRODUCT_READINGS, PUBLISHED_LIMITS)
