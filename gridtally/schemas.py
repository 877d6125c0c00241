"""Column names, table schemas and market constants."""

MARKET_ZONE = "America/New_York"
MARKET_TYPE = "day-ahead"
HUB_NAME = "HUB.CENTRAL"
SPIKE_PRICE = 100

PRICE_TYPE = "decimal(38,9)"

# Maps vendor report headers, in file order, to raw column names.
VENDOR_COLUMNS = {
    "Date": "market_date",
    "Hour Ending": "hour_ending",
    "Location ID": "location_id",
    "Location Name": "location_name",
    "Location Type": "location_type",
    "Locational Marginal Price": "locational_marginal_price",
    "Energy Component": "energy_component",
    "Congestion Component": "congestion_component",
    "Marginal Loss Component": "marginal_loss_component",
}
REPORT_VALUE_COLUMNS = tuple(VENDOR_COLUMNS.values())
LOCATION_COLUMNS = ("location_id", "location_name", "location_type")
COMPONENTS = ("energy_component", "congestion_component", "marginal_loss_component")

# Normalized event fields, in the order used by the intermediate CSV files and the JSON messages.
EVENT_FIELDS = (
    "market_date",
    "hour_ending",
    *LOCATION_COLUMNS,
    "lmp_total",
    *COMPONENTS,
    "market_timestamp_utc",
    "market_type",
    "source_file",
    "ingest_run_id",
)

# Contract between the publisher and consumers: the end-of-replay marker, window size and watermark delay.
CONTROL_FIELD = "replay_control"
FLUSH_MARKER = "watermark_flush"
WINDOW_MINUTES = 60
WATERMARK_DELAY_SECONDS = 5


def build_string_schema(*columns: str) -> str:
    """Return a DDL schema in which every column is a string."""
    return ", ".join(f"{column} string" for column in columns)


LANDED_COLUMNS = (
    *REPORT_VALUE_COLUMNS,
    "source_file",
    "source_row_number",
    "load_id",
    "row_id",
)
RAW_SCHEMA = build_string_schema("file_path", *LANDED_COLUMNS)

REJECTION_SCHEMA = "file_path string, reason string, record_number bigint"

MESSAGE_SCHEMA = (
    "message_id bigint, topic_partition bigint, message_offset bigint, published_at timestamp, "
    "run_id bigint, payload string"
)

HOURLY_SCHEMA = (
    "location_name string, window_start timestamp, window_end timestamp, "
    f"avg_lmp_total {PRICE_TYPE}, max_lmp_total {PRICE_TYPE}, row_count bigint"
)

DAILY_SCHEMA = (
    f"market_date date, location_name string, avg_lmp_total_day {PRICE_TYPE}, peak_hourly_lmp_total {PRICE_TYPE}, "
    "peak_window_start timestamp, peak_window_end timestamp, hours_included bigint, "
    "source_rows_included bigint"
)

WINDOW_SCHEMA = (
    "location_name string not null, window_start timestamp not null, window_end timestamp not null, "
    "avg_lmp_total double, max_lmp_total double, row_count bigint not null"
)
