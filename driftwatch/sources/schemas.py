"""Declared schemas of the input tables. Nothing is inferred, so opening a table starts no job."""

_PATH = (
    "sending_region string, receiving_region string, sending_zone string, receiving_zone string,"
    " machine_type string, ip_type string"
)
_SETUP = (
    f"{_PATH}, vm_1_gce_egress_bandwidth_tier string, vm_1_gce_nic_type string,"
    " network_tier string, vm_1_placement_group_style string, vm_1_mtu bigint,"
    " sending_thread_count string"
)
_BASELINE = "test string, metric string, hist_avg double, std_dev double, hist_range_days bigint"
_MEASUREMENT = "sample_uri string, run_uri string, test string, metric string, value double, unit string"

SERIES = f"test string, metric string, {_PATH}, sending_thread_count string"
WIDE_SERIES = f"{_SETUP}, test string, metric string, unit string"

SAMPLES = f"{_MEASUREMENT}, timestamp double, labels string"
WIDE_SAMPLES = f"{_MEASUREMENT}, date_time timestamp, {_SETUP}"
ALERTS = (
    "s_reg string, r_reg string, s_zone string, r_zone string, hist_avg double,"
    " threshhold double, sample_value double, alert boolean, sample_date string, test string,"
    " metric string, hist_entry_date string, std_dev double, alert_condition string,"
    " run_uri string, sample_uri string, sample_timestamp double, labels string"
)
GENERIC_ALERTS = (
    "sending_region string, receiving_region string, sending_zone string, receiving_zone string,"
    " test string, metric string, machine_type string, hist_range_days bigint, mtu string,"
    " egress_bandwidth_tier string, nic_type string, network_tier string,"
    " placement_group_style string, hist_avg double, sample_value double, sample_date timestamp,"
    " sample_date_str string, run_uri string, sample_uri string, threshhold double,"
    " alert boolean, alert_condition string, table_name string, sending_thread_count string"
)

# Tables that others deliver.
SOURCE_TABLES = {
    "raw_samples": SAMPLES,
    "provider_samples": (
        "sample_uri string, provider string, timestamp double, test string, metric string,"
        " labels string, value double, run_uri string"
    ),
    "wide_samples": WIDE_SAMPLES,
    "result_lines": "file_path string, line_no int, uploaded_at timestamp, body string",
    "alert_log": "entry_id bigint, logged_at timestamp, payload string",
    "alert_reviews": "review_id bigint, sample_uri string, reviewed_at timestamp, is_real int",
    "alert_rules": (
        "rule_id bigint, test string, metric string, threshhold bigint,"
        " percentage_threshhold double, hist_range_days bigint, machine_type string,"
        " function_on string"
    ),
}

# Tables that the jobs keep. A new installation does not have them yet.
MAINTAINED_TABLES = {
    "historic_latency": f"entry_date date, {_PATH}, {_BASELINE}",
    "historic_throughput": f"entry_date date, {_PATH}, sending_thread_count string, {_BASELINE}",
    "prior_alerts": ALERTS,
    "prior_generic_alerts": GENERIC_ALERTS,
}

INPUT_TABLES = SOURCE_TABLES | MAINTAINED_TABLES
