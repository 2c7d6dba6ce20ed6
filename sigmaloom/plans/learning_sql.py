"""DuckDB reference SQL for the queries in `learning`."""

from sigmaloom.plans import common_sql as sql

JOINT_OUTLIERS = f"""
    WITH used AS (FROM {sql.PRODUCT_VALUES} WHERE line_speed IS NOT NULL),
    baselines AS (
        SELECT product_id, date_key, count(*) AS baseline_count, corr(thickness, line_speed) AS r,
               avg(thickness) AS mean_a, stddev_samp(thickness) AS sigma_a,
               avg(line_speed) AS mean_b, stddev_samp(line_speed) AS sigma_b
        FROM {sql.baseline_rows("used")} GROUP BY 1, 2
        HAVING baseline_count >= 30 AND count(DISTINCT thickness) > 1 AND count(DISTINCT line_speed) > 1
           AND abs(r) < 0.999
    )
    SELECT seq_no, product_id, event_time, thickness, line_speed,
           (a * a - 2 * r * a * b + b * b) / (1 - r * r) AS t_squared, baseline_count
    FROM (SELECT *, (thickness - mean_a) / sigma_a AS a, (line_speed - mean_b) / sigma_b AS b
          FROM used JOIN baselines USING (product_id, date_key))
    WHERE t_squared > 11.829"""

# Holdout rolls scored by `roll_reject_model`, with a naive benchmark score and ground-truth labels.
HOLDOUT_ROLLS = f"""
    SELECT inspection_id, count(*) AS reading_count, stddev_samp(thickness) / avg(thickness) AS variation, rejected
    FROM roll_inspections JOIN {sql.PRODUCT_VALUES} USING (machine_id, product_id)
    WHERE event_time BETWEEN started_at AND ended_at AND started_at >= TIMESTAMP '2024-03-02'
    GROUP BY inspection_id, rejected HAVING reading_count >= 5"""

# Holdout subgroups scored by `drift_early_warning`, with a naive benchmark score and ground-truth labels.
HOLDOUT_SUBGROUPS = f"""
    WITH subgroups AS (
        SELECT date_key, product_id, row_num // 5 AS subgroup_no,
               abs(moving_avg - (ucl_d + lcl_d) / 2) / ((ucl_d - lcl_d) / 2) AS distance
        FROM {sql.CLASSIFIED_READINGS}
        WHERE row_num % 5 = 0 AND moving_avg IS NOT NULL AND lcl_d < ucl_d AND date_key >= '2024-03-02'
    )
    SELECT this.*, following.distance > 1 AS next_alerts
    FROM subgroups this LEFT JOIN subgroups following
      ON (following.date_key, following.product_id) = (this.date_key, this.product_id)
     AND following.subgroup_no = this.subgroup_no + 1"""

# Expected output of `profile_clusters`, excluding the cluster assignment.
MACHINE_PROFILES = """
    SELECT machine_id, median(share) FILTER (3 * inset < width) AS left_percent,
           median(share) FILTER (3 * inset BETWEEN width AND 2 * width) AS middle_percent,
           median(share) FILTER (3 * inset > 2 * width) AS right_percent
    FROM (SELECT machine_id, 100 * thickness / median(thickness) OVER (PARTITION BY machine_id, product_id) AS share,
                 td_position - min(td_position) OVER web AS inset,
                 max(td_position) OVER web - min(td_position) OVER web AS width
          FROM readings
          WHERE machine_id IS NOT NULL AND product_id IS NOT NULL AND td_position IS NOT NULL
            AND isfinite(thickness) AND thickness > 0
          WINDOW web AS (PARTITION BY machine_id))
    GROUP BY machine_id HAVING left_percent + middle_percent + right_percent IS NOT NULL"""
