"""Column names and input table schemas. All timestamps are UTC instants."""

FEEDS = ("intensity", "generation")

# Stored fuel types, and the column holding each fuel's percentage share of generation.
FUELS = ("gas", "nuclear", "wind", "solar")
SHARE_COLUMN_BY_FUEL = {fuel: f"fuel_{fuel}_perc" for fuel in FUELS}
SHARE_COLUMNS = tuple(SHARE_COLUMN_BY_FUEL.values())
INTENSITY = "overall_intensity"
METRICS = (INTENSITY, *SHARE_COLUMNS)

# Run log statuses, and the subset that counts as failed.
STATUSES = ("success", "skipped", "partial", "failure")
FAILED_STATUSES = ("partial", "failure")

POLL_KEY = ["area_id", "poll_id"]
# Poll IDs are not unique across sources, so the run key also includes the fetch time.
RUN_KEY = [*POLL_KEY, "fetched_at"]
HOUR_KEY = ["area_id", "hour_ts"]

# Metadata key on the `utc_day` column of a DataFrame read from a store. Its value is the store's latest day.
LATEST_DAY = "newest_day"

# Packed predictions have one row per origin. This array column replaces `target_ts`, `horizon` and `predicted`, and
# holds the values for horizons 1 to 24, with null where there is no forecast.
PACKED_FORECASTS = "forecasts"

AREAS_SCHEMA = "area_id bigint, area_name string, zone_name string, feed_url string, is_watched boolean"

POLLS_SCHEMA = (
    "poll_id bigint, area_id bigint, fetched_at timestamp, intensity_body string, generation_body string, "
    "intensity_error string, generation_error string"
)

FEED_RESPONSES_SCHEMA = (
    "response_id bigint, poll_id bigint, area_id bigint, feed string, requested_at timestamp, "
    "http_status int, elapsed_ms int, body string, transport_error string"
)

STAGED_READINGS_SCHEMA = (
    "record_id bigint, area_id bigint, received_at timestamp, ts timestamp, intensity double, "
    "gas double, nuclear double, wind double, solar double"
)

TELEMETRY_SCHEMA = (
    "id bigint, area_id bigint, ts timestamp, overall_intensity int, fuel_gas_perc double, "
    "fuel_nuclear_perc double, fuel_wind_perc double, fuel_solar_perc double"
)

ETL_RUNS_SCHEMA = (
    "id bigint, area_id bigint, run_timestamp timestamp, status string, rows_inserted int, "
    "execution_time_ms int, error_message string"
)

PREDICTIONS = (
    "prediction_id bigint, area_id bigint, metric string, model string, origin_ts timestamp, "
    "target_ts timestamp, horizon int, predicted double"
)

FEED_ANSWERS = (
    "answer_id bigint, feed_url string, feed string, attempt int, http_status int, elapsed_ms int, body string, "
    "transport_error string"
)

FORECAST_MODELS = "model_id bigint, model_name string, model_file binary"
