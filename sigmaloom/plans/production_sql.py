"""DuckDB SQL equivalents of the queries in `production`."""

from sigmaloom.plans import common_sql as sql
from sigmaloom.plans.intake_sql import REPAIR_CLOCK_TIMES

PROCESS_CAPABILITY = f"""
    SELECT date_key, product_id, value_count, mean_thickness, out_of_spec_count,
           (upper_spec - lower_spec) / (6 * sigma) AS pp, if(abs(raw_ppk) < 1e-9, 0, raw_ppk) AS ppk
    FROM (
        SELECT date_key, product_id, lower_spec, upper_spec, count(*) AS value_count, avg(thickness) AS mean_thickness,
               count(*) FILTER (thickness < lower_spec OR thickness > upper_spec) AS out_of_spec_count,
               nullif({sql.SIGMA}, 0) AS sigma,
               least(upper_spec - mean_thickness, mean_thickness - lower_spec) / (3 * sigma) AS raw_ppk
        FROM {sql.PRODUCT_VALUES} JOIN product_specs USING (product_id)
        WHERE lower_spec < upper_spec OR (lower_spec IS NULL) <> (upper_spec IS NULL) GROUP BY 1, 2, 3, 4)"""

_VALID_READINGS = "(FROM readings WHERE machine_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(thickness))"

CROSS_WEB_PROFILE = f"""
    SELECT machine_id, product_id, td_position, count(*) AS value_count, avg(thickness) AS mean_thickness,
           median(thickness) AS median_thickness, 100 * median(thickness) / any_value(typical) AS profile_percent
    FROM (SELECT *, median(thickness) OVER (PARTITION BY machine_id, product_id) AS typical
          FROM {_VALID_READINGS} WHERE td_position IS NOT NULL AND thickness > 0)
    GROUP BY 1, 2, 3"""


def _with_run_ids(relation: str, run_key: str) -> str:
    return f"""(
        SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (
                      PARTITION BY machine_id ORDER BY event_time, md_length, seq_no) AS run
        FROM (SELECT *, md_length >= lag(md_length) OVER film AND product_id = lag(product_id) OVER film
                        AND {run_key} = lag({run_key}) OVER film AS continues
              FROM {relation} WHERE machine_id IS NOT NULL AND md_length IS NOT NULL
              WINDOW film AS (PARTITION BY machine_id ORDER BY event_time, md_length, seq_no)))"""


ROLL_SUMMARIES = f"""
    SELECT machine_id, run AS roll_no, product_id, min(event_time) AS started_at, max(event_time) AS ended_at,
           max(md_length) - min(md_length) AS length_m, count(*) AS reading_count, avg(thickness) AS mean_thickness,
           min(thickness) AS min_thickness, max(thickness) AS max_thickness
    FROM {_with_run_ids(sql.PRODUCT_READINGS, "machine_id")} GROUP BY 1, 2, 3"""

OUT_OF_LIMIT_STRETCHES = f"""
    WITH sided AS (
        SELECT *, CASE WHEN thickness > ucl_i_d THEN 'above' WHEN thickness < lcl_i_d THEN 'below' END AS side
        FROM {sql.PRODUCT_VALUES} LEFT JOIN {sql.PUBLISHED_LIMITS} USING (product_id, date_key)
    )
    SELECT machine_id, product_id, side, first(seq_no ORDER BY event_time, md_length, seq_no) AS first_seq_no,
           min(event_time) AS started_at, count(*) AS reading_count, min(md_length) AS from_m, max(md_length) AS to_m,
           min(td_position) AS from_mm, max(td_position) AS to_mm
    FROM {_with_run_ids("sided", "side")} WHERE side IS NOT NULL GROUP BY machine_id, product_id, side, run"""

MACHINE_VARIANCE_SPLIT = f"""
    WITH sums AS (
        SELECT product_id, count(DISTINCT machine_id) AS machine_count, count(*) AS value_count,
               sum((machine_mean - product_mean) ** 2) AS raw_between,
               sum((thickness - machine_mean) ** 2) AS raw_within
        FROM (SELECT *, avg(thickness) OVER (PARTITION BY product_id, machine_id) AS machine_mean,
                     avg(thickness) OVER (PARTITION BY product_id) AS product_mean
              FROM {_VALID_READINGS})
        GROUP BY 1 HAVING machine_count > 1
    )
    SELECT product_id, machine_count, value_count, if(raw_between < 1e-9, 0, raw_between) AS between_ss,
           if(raw_within < 1e-9, 0, raw_within) AS within_ss,
           (between_ss / (machine_count - 1)) / (nullif(within_ss, 0) / (value_count - machine_count)) AS f_ratio
    FROM sums"""

_MACHINE_WINDOW = "PARTITION BY machine_id ORDER BY event_time, md_length, seq_no"

ROLL_VARIATION_SPLIT = f"""
    WITH placed AS (
        SELECT *, (row_number() OVER (PARTITION BY machine_id, run ORDER BY event_time, md_length, seq_no) - 1) // 10
                  AS stretch
        FROM {_with_run_ids(sql.PRODUCT_READINGS, "machine_id")}
    ), levelled AS (
        SELECT *, avg(thickness) OVER (PARTITION BY machine_id, run) AS roll_mean,
               avg(thickness) OVER (PARTITION BY machine_id, run, td_position) AS lane_mean
        FROM placed WHERE thickness IS NOT NULL AND td_position IS NOT NULL
    )
    SELECT machine_id, run AS roll_no, product_id, count(*) AS value_count, count(DISTINCT td_position) AS lane_count,
           sum((lane_mean - roll_mean) ** 2) AS across_ss, sum(swing ** 2) AS along_ss,
           sum((thickness - lane_mean - swing) ** 2) AS noise_ss
    FROM (SELECT *, avg(thickness - lane_mean) OVER (PARTITION BY machine_id, run, stretch) AS swing FROM levelled)
    GROUP BY 1, 2, 3"""

_CLOCK_CORRECTED_VALUES = f"""(
    SELECT seq_no, machine_id, product_id, thickness, {sql.finite("md_length")} AS md_length,
           coalesce(repaired_time, {sql.parse_timestamp("time_text")}) AS event_time, repaired_time IS NOT NULL AS retimed
    FROM readings LEFT JOIN (SELECT seq_no, repaired_time FROM ({REPAIR_CLOCK_TIMES})) USING (seq_no)
    WHERE product_id IS NOT NULL AND isfinite(thickness))"""


def _with_spec_status(relation: str) -> str:
    return f"""(
    SELECT *, if(listed, NOT coalesce(thickness < lower_spec OR thickness > upper_spec, false), NULL) AS good,
           row_number() OVER film AS place, lag(product_id) OVER film AS last_product,
           lag(event_time) OVER film AS last_time, md_length - lag(md_length) OVER film AS metres
    FROM {relation} LEFT JOIN (
        SELECT *, true AS listed FROM product_specs
        WHERE lower_spec < upper_spec OR (lower_spec IS NULL) <> (upper_spec IS NULL)) USING (product_id)
    WHERE machine_id IS NOT NULL AND md_length IS NOT NULL WINDOW film AS ({_MACHINE_WINDOW}))"""


CHANGEOVER_LOSSES = f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (product_id <> last_product) OVER ({_MACHINE_WINDOW}) AS changeover_no
        FROM {_with_spec_status(_CLOCK_CORRECTED_VALUES)}
    ), watched AS (
        SELECT *, 5 = count(*) FILTER (good) OVER (
                      PARTITION BY machine_id, changeover_no ORDER BY place ROWS 4 PRECEDING) AS steady
        FROM numbered WHERE changeover_no > 0
    )
    SELECT machine_id, changeover_no, product_id, arg_min(last_product, place) AS from_product,
           min(event_time) AS started_at, {sql.seconds_between("min(last_time)", "started_at")} AS idle_seconds,
           count(*) AS reading_count, min(place) FILTER (steady) - min(place) + 1 AS settle_readings,
           {sql.seconds_between("started_at", "min(event_time) FILTER (steady)")} AS settle_seconds,
           count(*) FILTER (retimed) AS retimed_count, count(*) = 1 AS stray
    FROM watched GROUP BY 1, 2, 3"""

COATING_YIELD = f"""
    SELECT date_key, product_id, machine_id, sum(metres) AS made_m, sum(metres * good::INTEGER) AS good_m,
           good_m / made_m AS good_share,
           sum(metres * 100 * (thickness / nullif(nominal, 0) - 1)) FILTER (good) / good_m AS excess_percent
    FROM {_with_spec_status(sql.PRODUCT_VALUES)} WHERE product_id = last_product AND metres > 0 GROUP BY 1, 2, 3"""

PROCESS_STABILITY = f"""
    SELECT product_id, machine_id, date_key, count(*) AS value_count, stddev_samp(thickness) AS overall_sigma,
           avg(abs(step)) / 1.128 AS short_term_sigma,
           1 - nullif(sum(step ** 2), 0) / (2 * var_pop(thickness) * value_count) AS autocorrelation,
           CASE WHEN value_count >= 10
                THEN autocorrelation > 3 * sqrt((value_count - 2) / (value_count ** 2 - 1)) END AS wandering
    FROM (SELECT *, thickness - lag(thickness) OVER (
                        PARTITION BY product_id, machine_id, date_key ORDER BY event_time, seq_no) AS step
          FROM {sql.PRODUCT_VALUES} WHERE machine_id IS NOT NULL)
    GROUP BY 1, 2, 3"""
