"""DuckDB reference SQL for the queries in `alerts`."""

from sigmaloom.plans import common_sql as sql

ALERT_RATES_ROLLUP = f"""
    SELECT * REPLACE (coalesce(date_key, 'ALL') AS date_key, coalesce(product_id, 'ALL') AS product_id),
           (provisional_count + confirmed_count) / judged_count AS alert_rate
    FROM (
        SELECT ['day_product', 'day', 'product', 'all'][grouping(date_key, product_id) + 1] AS level,
               date_key, product_id, count(*) AS judged_count, {sql.ALERT_COUNTS}
        FROM {sql.CLASSIFIED_READINGS} GROUP BY CUBE (date_key, product_id) HAVING judged_count > 0)"""

ALERT_EPISODES = f"""
    WITH marked AS (
        SELECT *, event_time > lag(event_time) OVER (PARTITION BY product_id ORDER BY event_time, seq_no)
                               + INTERVAL 600 SECOND AS after_pause
        FROM {sql.ALERTS}
    ), numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY product_id ORDER BY event_time) AS episode
        FROM marked
    )
    SELECT product_id, min(event_time) AS started_at, max(event_time) AS ended_at, {sql.ALERT_COUNTS},
           count(DISTINCT machine_id) AS machine_count
    FROM numbered GROUP BY product_id, episode"""

PROVISIONAL_ESCALATION = f"""
    WITH alerts AS {sql.ALERTS}
    SELECT warning.seq_no, warning.product_id, warning.target_time, drift.seq_no AS confirmed_seq_no,
           date_diff('second', warning.target_time, drift.target_time) AS lead_seconds
    FROM alerts warning LEFT JOIN alerts drift
      ON drift.product_id = warning.product_id AND drift.anomaly_type = 'Confirmed'
     AND (drift.target_time, drift.seq_no) > (warning.target_time, warning.seq_no)
     AND drift.target_time <= warning.target_time + INTERVAL 600 SECOND
    WHERE warning.anomaly_type = 'Provisional'
    QUALIFY row_number() OVER (PARTITION BY warning.seq_no ORDER BY drift.target_time, drift.seq_no) = 1"""

MASKED_SPIKES = f"""
    SELECT seq_no, product_id, event_time, thickness, moving_avg AS subgroup_mean,
           ucl_i_d AS upper_limit, lcl_i_d AS lower_limit
    FROM {sql.CLASSIFIED_READINGS}
    WHERE row_num % 5 = 0 AND anomaly_type = 'Normal' AND {sql.outside("thickness", "lcl_i_d", "ucl_i_d")}"""

TOP_ALERTING_MACHINES = f"""
    WITH pairs AS (
        SELECT date_key, machine_id, product_id, count(*) AS alerts
        FROM {sql.ALERTS} WHERE machine_id IS NOT NULL GROUP BY 1, 2, 3
    ), machines AS (
        SELECT date_key, machine_id, sum(alerts)::BIGINT AS alert_count,
               first(product_id ORDER BY alerts DESC, product_id) AS top_product
        FROM pairs GROUP BY 1, 2
    )
    SELECT date_key,
           (row_number() OVER (PARTITION BY date_key ORDER BY alert_count DESC, machine_id))::INTEGER AS place,
           machine_id, alert_count, alert_count / sum(alert_count) OVER (PARTITION BY date_key) AS share, top_product
    FROM machines QUALIFY place <= 10"""

ALERTS_VERSUS_INSPECTIONS = f"""
    WITH points AS (
        SELECT used.*, anomaly_type FROM {sql.PRODUCT_READINGS} used LEFT JOIN {sql.ALERTS} USING (seq_no)
    ), rolls AS (
        SELECT inspection_id, rejected, count(seq_no) AS reading_count, {sql.ALERT_COUNTS}
        FROM roll_inspections roll LEFT JOIN points
          ON points.machine_id = roll.machine_id AND points.product_id = roll.product_id
         AND event_time BETWEEN started_at AND ended_at
        GROUP BY 1, 2
    )
    SELECT * EXCLUDE (rejected),
           CASE WHEN rejected IS NULL THEN 'pending'
                WHEN provisional_count + confirmed_count > 0 THEN if(rejected, 'hit', 'false_alarm')
                ELSE if(rejected, 'miss', 'quiet') END AS outcome
    FROM rolls"""
