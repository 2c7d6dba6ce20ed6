"""DuckDB reference SQL for the final output of the streaming queries in `live`."""

from sigmaloom.plans import common_sql as sql

PARSE_STREAM_RECORDS = f"SELECT * FROM {sql.STREAM_READINGS}"

ARCHIVE_STREAM_BY_HOUR = r"""
    SELECT strftime(arrived_utc, '%Y/%m/%d/%H') AS datehour, count(*) AS line_count,
           count(DISTINCT line) AS distinct_lines, sum(octet_length(line::BLOB))::BIGINT AS byte_count
    FROM (SELECT arrived_utc, unnest(string_split(payload::VARCHAR, '\x0A')) AS line FROM stream_records)
    WHERE line <> '' GROUP BY 1"""

STREAM_CHART_SERIES = f"""
    WITH on_time AS (
        FROM {sql.PRODUCT_READINGS}
        QUALIFY event_time + INTERVAL 5 SECOND
                >= max(event_time) OVER (PARTITION BY product_id, date_key ORDER BY arrived_utc, seq_no)
    )
    SELECT seq_no, date_key, product_id, event_time, row_num, moving_avg FROM {sql.chart_series("on_time")}"""

DETECT_ALERTS_STREAM = f"""
    WITH used AS (FROM {sql.STREAM_READINGS} WHERE event_time IS NOT NULL)
    SELECT seq_no, {sql.ALERT_COLUMNS} FROM {sql.alerts("used", sql.PUBLISHED_LIMITS)}"""

_ARRIVALS = f"""
    arrivals AS (
        FROM {sql.STREAM_READINGS} JOIN (SELECT seq_no, arrived_utc FROM stream_records) USING (seq_no)
        WHERE event_time IS NOT NULL AND product_id IS NOT NULL
    ), rated AS (
        SELECT *, EXISTS (
            FROM arrivals other
            WHERE other.product_id = own.product_id AND other.date_key = own.date_key
              AND (other.arrived_utc, other.seq_no) < (own.arrived_utc, own.seq_no)
              AND (other.event_time > own.event_time + INTERVAL 5 SECOND
                   OR other.event_time > own.event_time AND other.arrived_utc < own.arrived_utc - INTERVAL 60 SECOND)
        ) AS is_late
        FROM arrivals own
    ), on_time AS (FROM rated WHERE NOT is_late)"""

# Expected output of `stream_to_notifications`, excluding the free-text message body.
LIVE_MESSAGES = f"""
    WITH {_ARRIVALS}
    SELECT seq_no, row_num, {sql.ALERT_COLUMNS}, if(measured_value > upper_limit, 'above', 'below') AS breach,
           '【異常検知アラート】製品ID: ' || product_id AS subject
    FROM {sql.alerts("on_time", sql.PUBLISHED_LIMITS, tiebreak="arrived_utc, seq_no")}"""

STREAM_DAILY_CYCLE = f"""
    WITH {_ARRIVALS}, learned AS (
        SELECT product_id, date_key, count(*) AS value_count, {sql.LIMIT_AGGREGATES}
        FROM {sql.baseline_rows("arrivals")}
        WHERE thickness IS NOT NULL AND {sql.PLANT_ARRIVAL} < date_key::DATE
          AND date_key::DATE <= (SELECT max{sql.PLANT_ARRIVAL} FROM stream_records)
        GROUP BY 1, 2
    ), facts AS (
        SELECT date_key, product_id, is_late FROM rated
        UNION ALL BY NAME FROM learned
        UNION ALL BY NAME SELECT date_key, product_id, anomaly_type
        FROM {sql.alerts("on_time", "learned", tiebreak="arrived_utc, seq_no")}
    )
    SELECT date_key, product_id, count(is_late) AS reading_count, count(*) FILTER (is_late) AS late_count,
           coalesce(max(value_count), 0) AS baseline_count, max(ucl_i_d) AS ucl_i_d, max(lcl_i_d) AS lcl_i_d,
           max(ucl_d) AS ucl_d, max(lcl_d) AS lcl_d, {sql.ALERT_COUNTS}
    FROM facts GROUP BY 1, 2"""

STREAM_DETECT_LIMIT_REFRESH = f"""
    WITH versions AS (SELECT DISTINCT file_name, written_utc FROM limit_lines),
    points AS (
        SELECT *, date_key || '.json' AS file_name,
               (SELECT coalesce(max(if(written_utc <= arrived_utc, written_utc, NULL)), min(written_utc))
                FROM versions WHERE versions.file_name = date_key || '.json') AS written_utc
        FROM {sql.chart_series(sql.PRODUCT_READINGS)}
    )
    SELECT seq_no, product_id, anomaly_type, measured_value, upper_limit, lower_limit, written_utc
    FROM {sql.classify_points(f"points JOIN {sql.LOGGED_LIMITS} USING (file_name, written_utc, product_id, date_key)")}
    WHERE anomaly_type <> 'Normal'"""

STREAM_DROP_RESENDS = """
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY time_text, machine_id, product_id, md_length, td_position, thickness,
                               line_speed ORDER BY arrived_utc, seq_no) = 1"""

STREAM_WINDOW_STATS = f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(minutes) AS window_start, machine_id, product_id,
           count(*) AS row_count, count(thickness) AS value_count, avg(thickness) AS mean_thickness,
           min(thickness) AS min_thickness, max(thickness) AS max_thickness, avg(line_speed) AS mean_speed
    FROM {sql.PRODUCT_READINGS}, (VALUES (0), (5)) earlier(minutes) WHERE machine_id IS NOT NULL GROUP BY 1, 2, 3"""

STREAM_LIMITS_UPSERT = f"""
    SELECT product_id, date_key, {sql.LIMIT_AGGREGATES}, count(*) AS value_count
    FROM {sql.baseline_rows(sql.PRODUCT_VALUES)} GROUP BY 1, 2"""

STREAM_MACHINE_STATUS = f"""
    SELECT machine_id, seq_no, event_time, product_id, thickness,
           CASE WHEN ucl_i_d + lcl_i_d IS NULL THEN 'unknown' WHEN thickness > ucl_i_d THEN 'above'
                WHEN thickness < lcl_i_d THEN 'below' ELSE 'within' END AS status,
           count(*) OVER (PARTITION BY machine_id) AS reading_count
    FROM {sql.PRODUCT_VALUES} LEFT JOIN {sql.PUBLISHED_LIMITS} USING (product_id, date_key)
    WHERE machine_id IS NOT NULL AND event_time <= {sql.PLANT_ARRIVAL} + INTERVAL 60 SECOND
    QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY event_time DESC, seq_no DESC) = 1"""

STREAM_SILENT_MACHINES = f"""
    SELECT machine_id, last_seen_utc, resumed_utc,
           {sql.seconds_between("last_seen_utc", "coalesce(resumed_utc, now_utc)")} AS silent_seconds
    FROM (SELECT machine_id, arrived_utc AS last_seen_utc, max(arrived_utc) OVER () AS now_utc,
                 lead(arrived_utc) OVER (PARTITION BY machine_id ORDER BY arrived_utc) AS resumed_utc
          FROM readings)
    WHERE machine_id IS NOT NULL AND silent_seconds > 1800"""

# Expected output of `notify_alerts`, excluding the free-text message body.
NOTIFICATION_TEXTS = f"""
    SELECT *, '【異常検知アラート】製品ID: ' || product_id AS subject FROM (
        SELECT envelope_id, record_no, coalesce({sql.json_text("AnomalyType")}, '不明') AS anomaly_type,
               coalesce({sql.json_text("TargetTime")}, '不明') AS target_text,
               coalesce({sql.json_text("BaselineRef")}, '不明') AS baseline_ref,
               coalesce({sql.json_text("ProductId")}, '不明') AS product_id,
               CASE WHEN tested > high THEN 'above' WHEN tested < low THEN 'below' ELSE 'within' END AS breach,
               printf('%.2f', tested) AS value_text, printf('%.2f', high) AS upper_text,
               printf('%.2f', low) AS lower_text,
               strftime(received_utc + INTERVAL 9 HOUR, '%Y-%m-%d %H:%M:%S') AS sent_text
        FROM (SELECT *, coalesce(measured_value, 0) AS tested, coalesce(upper_limit, 0) AS high,
                     coalesce(lower_limit, 0) AS low
              FROM {sql.ALERT_RECORDS} WHERE renderable))"""

STREAM_ALERT_CONTEXT = f"""
    SELECT envelope_id, record_no, alert.product_id, target_time, count(thickness) AS reading_count,
           count(DISTINCT machine_id) AS machine_count, avg(thickness) AS mean_thickness,
           min(thickness) AS min_thickness, max(thickness) AS max_thickness
    FROM {sql.ALERT_RECORDS} alert LEFT JOIN {sql.PRODUCT_VALUES} reading
      ON reading.product_id = alert.product_id AND event_time BETWEEN target_time - INTERVAL 60 SECOND AND target_time
    WHERE alert.product_id IS NOT NULL AND target_time IS NOT NULL GROUP BY 1, 2, 3, 4"""
