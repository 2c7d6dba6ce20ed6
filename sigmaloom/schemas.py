"""Table schemas and the field names used in CSV and JSON. Timestamps are timezone-naive."""

MEASUREMENT = (
    "time_text string, machine_id string, product_id string, "
    "md_length double, td_position int, thickness double, line_speed double"
)
READINGS = f"seq_no bigint, arrived_utc timestamp_ntz, {MEASUREMENT}"
STREAM_RECORDS = (
    "seq_no bigint, arrived_utc timestamp_ntz, routing_key string, payload binary"
)
GAUGE_FILES = "file_id bigint, folder string, file_name string, closed_utc timestamp_ntz, csv_text string"
ARCHIVE_LINES = "datehour string, line_text string"
LIMITS = (
    "product_id string, date_key string, mean double, std_dev double, "
    "ucl_i_d double, lcl_i_d double, ucl_d double, lcl_d double"
)
LIMIT_LINES = "file_name string, written_utc timestamp_ntz, line_text string"
ALERT_ENVELOPES = "envelope_id bigint, received_utc timestamp_ntz, records array<struct<kinesis: struct<data: string>>>"
PRODUCT_SPECS = (
    "product_id string, nominal double, lower_spec double, upper_spec double"
)
ROLL_INSPECTIONS = (
    "inspection_id bigint, machine_id string, product_id string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, rejected boolean"
)
ROLL_TRACES = (
    "trace_id bigint, machine_id string, product_id string, "
    "started_at timestamp_ntz, step_m double, thickness array<double>"
)
MACHINE_ROLLERS = "machine_id string, roller string, circumference_m double"
GAUGE_FILE_APPENDS = "file_id bigint, appended_utc timestamp_ntz, byte_count bigint"
EVENTS = "event_id bigint, ts timestamp_ntz, event_type string, value double"

# Maps each measurement column to its gauge field names, in order of preference. The µ is U+00B5.
SOURCE_FIELD_ALIASES = {
    "time_text": ("timestamp",),
    "machine_id": ("machine_id",),
    "product_id": ("product_id",),
    "md_length": ("md_length (m)",),
    "td_position": ("td_position (mm)",),
    "thickness": ("thickness (µm)", "thickness"),
    "line_speed": ("line_speed (m/min)", "line_speed"),
}
MEASUREMENT_COLUMNS = tuple(SOURCE_FIELD_ALIASES)
DOUBLE_COLUMNS = ("md_length", "thickness", "line_speed")
INTEGER_COLUMNS = ("td_position",)
ID_COLUMNS = ("machine_id", "product_id")

# Upper and lower control limits for individual readings, then for subgroup means.
LIMIT_COLUMNS = ("ucl_i_d", "lcl_i_d", "ucl_d", "lcl_d")
LIMIT_NUMERIC_COLUMNS = ("mean", "std_dev", *LIMIT_COLUMNS)

# Maps each alert column to its JSON field name.
ALERT_FIELDS = {
    "anomaly_type": "AnomalyType",
    "target_time": "TargetTime",
    "measured_value": "MeasuredValue",
    "upper_limit": "UpperLimit",
    "lower_limit": "LowerLimit",
    "baseline_ref": "BaselineRef",
    "product_id": "ProductId",
}
ALERT_COLUMNS = tuple(ALERT_FIELDS)
ALERT_NUMERIC_COLUMNS = ("measured_value", "upper_limit", "lower_limit")
