"""DuckDB reference SQL for the queries in `limits`."""

from sigmaloom.plans import common_sql as sql

WINDOW_PROCESS_STATS = f"""
    SELECT product_id, avg(thickness) AS mu, CASE WHEN count(thickness) > 1 THEN {sql.SIGMA} END AS sigma,
           count(*) AS row_count, count(thickness) AS value_count
    FROM {sql.TIMED_READINGS}
    WHERE event_time >= TIMESTAMP '2024-02-27 13:30:00' AND event_time < TIMESTAMP '2024-03-01 13:30:00'
    GROUP BY product_id"""

BACKFILL_DAILY_LIMITS = f"SELECT * FROM {sql.learned_limits(sql.PRODUCT_READINGS)}"

HOURLY_ROLLING_LIMITS = f"""
    SELECT product_id, date_trunc('hour', event_time) + to_hours(hours) AS as_of, count(*) AS value_count,
           {sql.LIMIT_AGGREGATES}
    FROM {sql.PRODUCT_VALUES}, range(1, 73) later(hours) GROUP BY product_id, as_of"""

LATE_DATA_LIMIT_RESTATEMENT = f"""
    SELECT product_id, date_key, count(*) FILTER (late) AS late_count, count(*) FILTER (NOT late) AS on_time_count,
           avg(thickness) FILTER (NOT late) AS old_mean, {sql.LIMIT_AGGREGATES}
    FROM (SELECT *, {sql.PLANT_ARRIVAL} >= date_key::TIMESTAMP AS late FROM {sql.baseline_rows(sql.PRODUCT_VALUES)})
    GROUP BY product_id, date_key HAVING late_count > 0"""

REPLACE_LIMIT_FILES = f"""
    SELECT * EXCLUDE (file_name) FROM {sql.LOGGED_LIMITS} logged
    WHERE written_utc = (SELECT max(written_utc) FROM limit_lines WHERE file_name = logged.file_name)"""

LIMIT_DRIFT = f"""
    SELECT product_id, date_key, lag(date_key) OVER history AS previous_day,
           (date_key::DATE - lag(date_key::DATE) OVER history)::INTEGER AS gap_days,
           (mean - lag(mean) OVER history) / lag(std_dev) OVER history AS step_sigmas,
           std_dev / lag(std_dev) OVER history AS spread_ratio,
           (mean - first(mean) OVER history) / first(std_dev) OVER history AS total_sigmas
    FROM {sql.PUBLISHED_LIMITS}
    WHERE mean IS NOT NULL AND std_dev > 0 AND {sql.format_date("try_cast(date_key AS DATE)")} = date_key
    WINDOW history AS (PARTITION BY product_id ORDER BY date_key) QUALIFY previous_day IS NOT NULL"""

LIMITS_COVERAGE_GAPS = f"""
    WITH rated AS (
        SELECT product_id, date_key,
               CASE WHEN ucl_i_d + lcl_i_d + ucl_d + lcl_d IS NULL THEN 'incomplete'
                    WHEN ucl_i_d <= lcl_i_d OR ucl_d <= lcl_d THEN 'collapsed' ELSE 'usable' END AS rating
        FROM {sql.PUBLISHED_LIMITS}
    ), produced AS (
        SELECT date_key, product_id, count(*) AS reading_count, min(event_time) AS first_time,
               max(event_time) AS last_time
        FROM {sql.PRODUCT_READINGS} GROUP BY date_key, product_id
    )
    SELECT date_key, product_id, coalesce(rating, 'missing') AS reason, reading_count, first_time, last_time,
           (SELECT max(earlier.date_key) FROM rated earlier
            WHERE earlier.product_id = produced.product_id AND earlier.date_key < produced.date_key
              AND earlier.rating = 'usable') AS last_usable_day
    FROM produced LEFT JOIN rated USING (date_key, product_id) WHERE reason <> 'usable'"""

BASELINE_NORMALITY = f"""
    SELECT product_id, date_key, count(*) AS value_count, avg(gap ** 3) / avg(gap ** 2) ** 1.5 AS skewness,
           avg(gap ** 4) / avg(gap ** 2) ** 2 - 3 AS excess_kurtosis,
           value_count / 6 * (skewness ** 2 + excess_kurtosis ** 2 / 4) AS jarque_bera,
           if(value_count >= 30, jarque_bera <= 11.829, NULL) AS looks_normal
    FROM (SELECT *, CASE WHEN min(thickness) OVER baseline < max(thickness) OVER baseline
                         THEN thickness - avg(thickness) OVER baseline END AS gap
          FROM {sql.baseline_rows(sql.PRODUCT_VALUES)} WINDOW baseline AS (PARTITION BY product_id, date_key))
    GROUP BY 1, 2"""

LIMIT_FILE_AUDIT = f"""
    WITH products AS (
        SELECT file_name, written_utc, product_id, count(*) AS lines,
               list_sort(list(DISTINCT [ucl_i_d, lcl_i_d, ucl_d, lcl_d]::VARCHAR)) AS limits
        FROM {sql.LOGGED_LIMITS} WHERE file_name = date_key || '.json' GROUP BY 1, 2, 3
    ), versions AS (
        SELECT file_name, written_utc, line_count, line_count - coalesce(sum(lines), 0) AS unusable_count,
               count(*) FILTER (len(limits) > 1) AS conflict_count, list_distinct(list(product_id)) AS names,
               list_distinct(list(product_id || limits::VARCHAR)) AS entries
        FROM (SELECT file_name, written_utc, count(*) AS line_count FROM limit_lines GROUP BY 1, 2)
        LEFT JOIN products USING (file_name, written_utc) GROUP BY 1, 2, 3
    ), compared AS (
        SELECT *, row_number() OVER history AS version_no, len(lag(names, 1, []) OVER history) AS inherited,
               len(list_intersect(names, lag(names, 1, []) OVER history)) AS kept,
               len(list_intersect(entries, lag(entries, 1, []) OVER history)) AS unchanged
        FROM versions WINDOW history AS (PARTITION BY file_name ORDER BY written_utc)
    )
    SELECT file_name, written_utc, line_count, unusable_count::BIGINT AS unusable_count, len(names) AS product_count,
           conflict_count, len(names) - kept AS added_count, inherited - kept AS removed_count,
           kept - unchanged AS changed_count, version_no::INTEGER AS version_no,
           {sql.seconds_between("file_name[:10]::TIMESTAMP", "written_utc + INTERVAL 9 HOUR")} AS seconds_late
    FROM compared"""
