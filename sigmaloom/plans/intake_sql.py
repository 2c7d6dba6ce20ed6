"""DuckDB reference SQL for the queries in `intake`."""

from sigmaloom.plans import common_sql as sql

_COLUMN_TYPE_EXPR = """
    CASE WHEN column_name IN ('machine_id', 'product_id') OR NOT bool_and(is_number) THEN 'string'
         WHEN bool_and(is_integer) THEN 'bigint' ELSE 'double' END"""

INFER_CSV_COLUMN_TYPES = f"""
    WITH cells AS (
        SELECT file_id, column_name, is_record, if(is_record, fields[list_position(names, column_name)], NULL) AS cell,
               regexp_full_match(cell, '{sql.NUMBER_PATTERN}') AS is_number,
               CASE WHEN cell IS NOT NULL
                    THEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
               END AS is_integer
        FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM {sql.CSV_LINES})
    ), files AS (
        SELECT file_id, column_name, count(cell) AS value_count,
               count(*) FILTER (is_record AND cell IS NULL) AS null_count,
               count(*) FILTER (NOT is_number) AS text_count, {_COLUMN_TYPE_EXPR} AS file_type
        FROM cells GROUP BY 1, 2
    )
    SELECT * FROM files
    JOIN (SELECT column_name, {_COLUMN_TYPE_EXPR} AS table_type FROM cells GROUP BY 1) USING (column_name)"""

DECODE_ALERT_ENVELOPES = f"SELECT envelope_id, record_no, error, {sql.ALERT_COLUMNS} FROM {sql.ALERT_RECORDS}"

SQL_VIEWS_DAILY_OVERVIEW = f"""
    SELECT date_key, product_id,
           count(*) FILTER (origin = 1) AS archive_rows, count(*) FILTER (origin = 2) AS stream_rows,
           count(*) FILTER (origin = 3) AS limit_rows, count(*) FILTER (origin = 4) AS alert_rows
    FROM (SELECT date_key, product_id, 1 AS origin FROM {sql.ARCHIVE_READINGS}
          UNION ALL SELECT date_key, product_id, 2 FROM {sql.TIMED_READINGS}
          UNION ALL SELECT date_key, product_id, 3 FROM day_limits
          UNION ALL SELECT {sql.format_date("target_time")}, product_id, 4 FROM {sql.ALERT_RECORDS})
    WHERE date_key IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2"""

COMPACT_ARCHIVE = f"""
    SELECT date_key, count(*) FILTER (kept) AS kept_count, count(*) FILTER (NOT kept) AS copy_count,
           count(DISTINCT datehour) FILTER (kept) AS folder_count, count(thickness) FILTER (kept) AS value_count,
           avg(thickness) FILTER (kept) AS mean_thickness
    FROM (SELECT *, row_number() OVER (PARTITION BY line_text ORDER BY datehour) = 1 AS kept
          FROM {sql.ARCHIVE_READINGS})
    WHERE date_key IS NOT NULL GROUP BY 1"""

_RECONCILIATION_KEYS = "date_key, machine_id, time_text, product_id, thickness"
RECONCILE_FILES_WITH_ARCHIVE = f"""
    WITH logged AS (SELECT {_RECONCILIATION_KEYS} FROM {sql.CSV_READINGS}),
         archived AS (SELECT {_RECONCILIATION_KEYS} FROM {sql.ARCHIVE_READINGS})
    SELECT date_key, machine_id, count(*) FILTER (fate = 'matched') AS matched_count,
           count(*) FILTER (fate = 'lost') AS lost_count, count(*) FILTER (fate = 'surplus') AS surplus_count
    FROM (SELECT *, 'matched' AS fate FROM (FROM logged INTERSECT ALL FROM archived)
          UNION ALL SELECT *, 'lost' FROM (FROM logged EXCEPT ALL FROM archived)
          UNION ALL SELECT *, 'surplus' FROM (FROM archived EXCEPT ALL FROM logged))
    WHERE date_key IS NOT NULL AND machine_id IS NOT NULL GROUP BY 1, 2"""

VALIDATE_READINGS = f"""
    SELECT {sql.format_date(sql.PLANT_ARRIVAL)} AS arrival_day, machine_id,
           CASE WHEN event_time IS NULL THEN 'bad_time'
                WHEN event_time < TIMESTAMP '2024-01-01' THEN 'too_old'
                WHEN event_time > {sql.PLANT_ARRIVAL} + INTERVAL 60 SECOND THEN 'future'
                WHEN product_id IS NULL OR product_id = '' THEN 'no_product'
                WHEN thickness IS NULL OR isnan(thickness) THEN 'no_value'
                WHEN isinf(thickness) OR thickness <= 0 THEN 'impossible_value' ELSE 'ok' END AS status,
           count(*) AS row_count
    FROM (SELECT *, {sql.parse_timestamp("time_text")} AS event_time FROM readings) GROUP BY 1, 2, 3"""

WATERMARK_LOSS = f"""
    WITH stream AS (
        SELECT *, max(event_time) OVER earlier AS newest,
               max(if(event_time <= {sql.PLANT_ARRIVAL}, event_time, NULL)) OVER earlier AS newest_plausible
        FROM {sql.TIMED_READINGS}
        WINDOW earlier AS (ORDER BY arrived_utc, seq_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT {sql.format_date(sql.PLANT_ARRIVAL)} AS arrival_day, delay_seconds, count(*) AS reading_count,
           count(*) FILTER (date_diff('second', event_time, newest) > delay_seconds) AS late_count,
           count(*) FILTER (date_diff('second', event_time, newest_plausible) > delay_seconds) AS guarded_late_count
    FROM stream, (VALUES (0), (5), (30), (300), (3600)) delays(delay_seconds) GROUP BY 1, 2"""

STUCK_GAUGE_RUNS = f"""
    SELECT machine_id, first(seq_no ORDER BY event_time, seq_no) AS first_seq_no, min(event_time) AS started_at,
           max(event_time) AS ended_at, thickness, count(*) AS reading_count
    FROM (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY event_time, seq_no)
                    - row_number() OVER (PARTITION BY machine_id, thickness ORDER BY event_time, seq_no) AS run
          FROM {sql.TIMED_READINGS} WHERE machine_id IS NOT NULL AND thickness IS NOT NULL)
    GROUP BY machine_id, thickness, run HAVING reading_count >= 8"""

NOTIFICATION_LATENCY = f"""
    SELECT {sql.format_date("target_time")} AS date_key, anomaly_type, count(*) AS alert_count,
           sum(repeats)::BIGINT AS repeat_count, median(latency) AS median_seconds, max(latency) AS max_seconds,
           count(*) FILTER (latency > 60) AS slow_count
    FROM (SELECT anomaly_type, target_time, count(*) - 1 AS repeats,
                 {sql.seconds_between("target_time", "min(received_utc) + INTERVAL 9 HOUR")} AS latency
          FROM {sql.ALERT_RECORDS} WHERE anomaly_type IS NOT NULL AND target_time IS NOT NULL
          GROUP BY data, anomaly_type, target_time)
    GROUP BY 1, 2"""

PAYLOAD_KEY_CENSUS = f"""
    WITH entries AS (
        SELECT *, json_extract_string(doc, '$."' || json_key || '"') AS given,
               CASE WHEN json_key = 'timestamp' THEN 'time_text'
                    WHEN json_key IN ('machine_id', 'product_id', 'md_length (m)', 'td_position (mm)', 'thickness',
                                      'thickness (µm)', 'line_speed', 'line_speed (m/min)')
                    THEN split_part(json_key, ' ', 1) END AS feeds
        FROM (SELECT *, unnest(json_keys(doc)) AS json_key
              FROM (SELECT arrived_utc, {sql.json_object("try(decode(payload))")} AS doc FROM stream_records))
    )
    SELECT {sql.format_date(sql.PLANT_ARRIVAL)} AS arrival_day, json_key, feeds, count(*) AS record_count,
           count(*) - count(given) AS null_count,
           count(given) FILTER (feeds IN ('md_length', 'thickness', 'line_speed') AND {sql.parse_double("given")} IS NULL
                                OR feeds = 'td_position' AND {sql.whole("given")} IS NULL) AS unusable_count,
           count(DISTINCT {sql.json_text("machine_id")}) AS machine_count
    FROM entries GROUP BY 1, 2, 3"""

REPAIR_CLOCK_TIMES = f"""
    WITH rated AS (
        SELECT *, date_trunc('second', {sql.PLANT_ARRIVAL}) AS arrival, {sql.parse_timestamp("time_text")} AS event_time,
               CASE WHEN event_time IS NULL THEN 'bad_time' WHEN event_time < TIMESTAMP '2024-01-01' THEN 'too_old'
                    WHEN event_time > {sql.PLANT_ARRIVAL} + INTERVAL 60 SECOND THEN 'future' END AS fault
        FROM readings
    ), delays AS (
        SELECT machine_id, floor(median({sql.seconds_between("event_time", "arrival")}))::BIGINT AS delay_seconds
        FROM rated WHERE fault IS NULL GROUP BY 1
    )
    SELECT seq_no, machine_id, time_text, fault, delay_seconds,
           arrival - to_seconds(coalesce(delay_seconds, 0)) AS repaired_time
    FROM rated LEFT JOIN delays USING (machine_id) WHERE fault IS NOT NULL"""

RESEND_ALERT_IMPACT = f"""
    WITH firsts AS (
        SELECT first(seq_no ORDER BY arrived_utc, seq_no) AS seq_no FROM readings
        GROUP BY time_text, machine_id, product_id, md_length, td_position, thickness, line_speed
    ), kept AS (
        FROM {sql.PRODUCT_READINGS} SEMI JOIN firsts USING (seq_no)
    ), clean (product_id, date_key, clean_reading_count, clean_provisional_count, clean_confirmed_count) AS (
        SELECT product_id, date_key, count(*), {sql.ALERT_COUNTS}
        FROM {sql.classify_readings("kept", sql.PUBLISHED_LIMITS)} GROUP BY 1, 2
    )
    FROM (SELECT product_id, date_key, count(*) AS reading_count, {sql.ALERT_COUNTS} FROM {sql.CLASSIFIED_READINGS} GROUP BY 1, 2)
    JOIN clean USING (product_id, date_key) WHERE reading_count > clean_reading_count"""
