"""DuckDB reference SQL for the queries in `detection`."""

from sigmaloom.plans import common_sql as sql

REPLAY_DETECTION = f"SELECT seq_no, {sql.ALERT_COLUMNS} FROM {sql.ALERTS}"

BACKTEST_ALERTS = f"""
    WITH used AS {sql.PRODUCT_READINGS}
    SELECT seq_no, {sql.ALERT_COLUMNS} FROM {sql.alerts("used", sql.learned_limits("used"))}"""

CONTROL_CHART_POINTS = f"""
    SELECT seq_no, points.date_key, points.product_id, points.row_num, points.moving_avg, upper_limit, lower_limit,
           coalesce(anomaly_type, 'Unjudged') AS verdict
    FROM {sql.chart_series(sql.PRODUCT_READINGS)} points LEFT JOIN {sql.CLASSIFIED_READINGS} USING (seq_no)"""

DETECT_WITH_FALLBACK_LIMITS = f"""
    WITH complete AS (FROM {sql.PUBLISHED_LIMITS} WHERE ucl_i_d + lcl_i_d + ucl_d + lcl_d IS NOT NULL),
    matched AS (
        SELECT points.*, ucl_i_d, lcl_i_d, ucl_d, lcl_d, complete.date_key AS limits_day
        FROM {sql.chart_series(sql.PRODUCT_READINGS)} points
        JOIN complete ON points.product_id = complete.product_id AND points.date_key >= complete.date_key
        QUALIFY limits_day = max(limits_day) OVER (PARTITION BY seq_no)
    )
    SELECT seq_no, anomaly_type, target_time, measured_value, upper_limit, lower_limit, limits_day AS baseline_ref,
           product_id, limits_day <> date_key AS stale
    FROM {sql.classify_points("matched")} WHERE anomaly_type <> 'Normal'"""

_MACHINE_KEYS = "product_id, machine_id"
MACHINE_LEVEL_ALERTS = f"""
    WITH used AS (FROM {sql.PRODUCT_READINGS} WHERE machine_id IS NOT NULL)
    SELECT seq_no, {sql.ALERT_COLUMNS}, machine_id
    FROM {sql.alerts("used", sql.learned_limits("used", _MACHINE_KEYS), _MACHINE_KEYS)}"""

CHART_ANY_SERIES = f"""
    WITH used AS (
        SELECT event_type, event_id, date_trunc('second', ts) AS event_time, {sql.format_date("ts")} AS date_key,
               {sql.finite("value")} AS thickness
        FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL
    )
    SELECT event_type, baseline_ref, row_num, event_id, target_time, anomaly_type, measured_value,
           upper_limit, lower_limit
    FROM {sql.alerts("used", sql.learned_limits("used", "event_type"), "event_type", "event_id, thickness NULLS FIRST")}
    """

_MARGIN = "sigmas * sigma / sqrt(if(closes, subgroup_size, 1))"
CHART_PARAMETER_SWEEP = f"""
    WITH grid AS (
        FROM (VALUES (24), (72), (168)) a(lookback_hours), (VALUES (2), (3), (4)) b(sigmas),
             (VALUES (3), (5), (10)) c(subgroup_size)
    ), baselines AS (
        SELECT product_id, {sql.format_date("event_time + to_days(days)")} AS date_key, lookback_hours,
               avg(thickness) AS mu, {sql.GUARDED_SIGMA} AS sigma
        FROM {sql.PRODUCT_VALUES}, range(1, 8) later(days), (SELECT DISTINCT lookback_hours FROM grid)
        WHERE 24 * days <= lookback_hours GROUP BY 1, 2, 3
    ), points AS (
        SELECT *, row_num % subgroup_size = 0 AS closes,
               avg(thickness) OVER (PARTITION BY product_id, date_key, lookback_hours, sigmas, subgroup_size,
                                    (row_num - 1) // subgroup_size) AS subgroup_mean
        FROM {sql.chart_series(sql.PRODUCT_READINGS)} JOIN baselines USING (product_id, date_key)
        JOIN grid USING (lookback_hours)
    ), tested AS (
        SELECT *, if(closes, subgroup_mean, thickness) AS tested_value,
               {sql.round_four_decimals(f"mu - {_MARGIN}")} AS low, {sql.round_four_decimals(f"mu + {_MARGIN}")} AS high,
               {sql.outside("tested_value", "low", "high")} AS breach
        FROM points
    )
    SELECT lookback_hours, sigmas, subgroup_size, count(seq_no) AS judged_count,
           count(*) FILTER (breach AND NOT closes) AS provisional_count,
           count(*) FILTER (breach AND closes) AS confirmed_count
    FROM grid LEFT JOIN tested USING (lookback_hours, sigmas, subgroup_size) GROUP BY 1, 2, 3"""

SUBGROUP_RANGE_CHART = f"""
    WITH subgroups AS (
        SELECT date_key, product_id, (row_num + 4) // 5 AS subgroup_no, max(event_time) AS closed_at,
               avg(thickness) AS subgroup_mean, max(thickness) - min(thickness) AS subgroup_range
        FROM {sql.chart_series(sql.PRODUCT_READINGS)} GROUP BY 1, 2, 3 HAVING count(thickness) = 5
    ), limits AS (
        SELECT date_key, product_id, 2.114 * avg(subgroup_range) AS range_limit
        FROM {sql.baseline_rows("subgroups")} GROUP BY 1, 2
    )
    SELECT *, coalesce(subgroup_range > range_limit + 1e-9, false) AS too_wide
    FROM subgroups LEFT JOIN limits USING (date_key, product_id)"""

_WITH_BASELINE = f"""(
    FROM {sql.PRODUCT_VALUES} JOIN {sql.PUBLISHED_LIMITS} USING (product_id, date_key)
    WHERE mean IS NOT NULL AND std_dev > 0)"""


def _same_side_condition(min_count: int, of: int, sigmas: int) -> str:
    comparisons = (
        f"> mean + {sigmas} * std_dev + 1e-9",
        f"< mean - {sigmas} * std_dev - 1e-9",
    )
    conditions = (
        f"(thickness {comparison} AND len([x FOR x IN recent[-{of}:] IF x {comparison}]) >= {min_count})"
        for comparison in comparisons
    )
    return f"len(recent) >= {of} AND ({' OR '.join(conditions)})"


RUN_RULE_VIOLATIONS = f"""
    WITH points AS (
        SELECT *, list(thickness) OVER (PARTITION BY product_id, date_key ORDER BY event_time, seq_no
                                        ROWS 7 PRECEDING) AS recent
        FROM {_WITH_BASELINE}
    )
    SELECT seq_no, rule_name, product_id, event_time, thickness
    FROM points, (VALUES ('two_of_three'), ('four_of_five'), ('eight_one_side'), ('six_trend')) rules(rule_name)
    WHERE CASE rule_name
        WHEN 'two_of_three' THEN {_same_side_condition(2, of=3, sigmas=2)}
        WHEN 'four_of_five' THEN {_same_side_condition(4, of=5, sigmas=1)}
        WHEN 'eight_one_side' THEN {_same_side_condition(8, of=8, sigmas=0)}
        ELSE list_unique(recent[-6:]) = 6
             AND (recent[-6:] = list_sort(recent[-6:]) OR recent[-6:] = list_reverse_sort(recent[-6:])) END"""

EWMA_CHART = f"""
    WITH points AS (
        SELECT *, row_number() OVER series AS point_no, list(thickness) OVER series AS history
        FROM {_WITH_BASELINE} WINDOW series AS (PARTITION BY product_id, date_key ORDER BY event_time, seq_no)
    ), smoothed AS (
        SELECT seq_no, date_key, product_id, point_no,
               list_reduce(list_prepend(mean, history), lambda smooth, x: 0.2 * x + 0.8 * smooth) AS ewma,
               mean + std_dev * sqrt(1 - pow(0.64, point_no)) AS upper_limit,
               mean - std_dev * sqrt(1 - pow(0.64, point_no)) AS lower_limit
        FROM points
    )
    SELECT *, {sql.outside("ewma", "lower_limit", "upper_limit")} AS out_of_control FROM smoothed"""
