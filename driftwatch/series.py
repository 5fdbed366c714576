"""Metric definitions and the key columns that identify a series.

Operators pack the key columns into a single struct named ``series``. Struct fields are compared
null-safely, so latency series still match even though their thread count is null.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class MetricKind:
    """A metric that has stored baselines."""

    name: str
    test: str
    metric: str
    unit: str
    baseline_table: str


LATENCY = MetricKind("latency", "ping", "Average Latency", "ms", "historic_latency")
THROUGHPUT = MetricKind(
    "throughput", "iperf", "Throughput", "Mbits/sec", "historic_throughput"
)
KINDS = (LATENCY, THROUGHPUT)

PATH_COLUMNS = (
    "sending_region",
    "receiving_region",
    "sending_zone",
    "receiving_zone",
    "machine_type",
    "ip_type",
)
SERIES_COLUMNS = ("test", "metric", *PATH_COLUMNS, "sending_thread_count")

NETWORK_SETTINGS = (
    "vm_1_gce_egress_bandwidth_tier",
    "vm_1_gce_nic_type",
    "network_tier",
    "vm_1_placement_group_style",
    "vm_1_mtu",
    "sending_thread_count",
)
SETUP_COLUMNS = (*PATH_COLUMNS, *NETWORK_SETTINGS)
WIDE_SERIES_COLUMNS = (*SETUP_COLUMNS, "test", "metric", "unit")

# The metrics that the generic check monitors in a wide sample table.
GENERIC_METRICS = ("TCP_RR_Latency_p50", "TCP_STREAM_Throughput", "Throughput")
