"""Group stored alerts into bursts and incidents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.components import connected_components
from driftwatch.operators.joins import lookup_join
from driftwatch.operators.samples import with_time
from driftwatch.operators.sessions import with_session_start
from driftwatch.sources.scratch import stage

LINK_COLUMNS = ("test", "metric", "s_zone", "r_zone")


def alerts_with_valid_time(alerts: DataFrame) -> DataFrame:
    """Add ``time`` and ``day``, dropping alerts whose sample timestamp is implausible."""
    return with_time(alerts, "sample_timestamp").filter(F.isnotnull("time"))


def bursts(alerts: DataFrame, gap_seconds: int) -> DataFrame:
    """Return one row per session of a link's timestamped alerts, split at gaps over the limit."""
    return (
        with_session_start(alerts, LINK_COLUMNS, gap_seconds)
        .groupBy(*LINK_COLUMNS, F.col("session_start").alias("started_at"))
        .agg(
            F.max("time").alias("ended_at"),
            F.count_distinct("sample_uri").alias("alerts"),
            F.min("sample_value").alias("min_value"),
            F.max("sample_value").alias("max_value"),
        )
    )


def assign_incidents(alerts: DataFrame, gap_seconds: int) -> DataFrame:
    """Assign each timestamped alert to an incident, a connected component of linked alerts.

    Two alerts are linked if they share a zone and are at most ``gap_seconds`` apart. To avoid
    materializing those pairs, each zone's alerts are first grouped into sessions, which are
    connected by construction. Components are then computed on the much smaller graph whose nodes
    are sessions and whose edges are shared alerts.
    """
    zone = F.explode(F.array("s_zone", "r_zone")).alias("zone")
    alert_zones = alerts.select("sample_uri", "time", zone).distinct()
    alert_sessions = stage(
        with_session_start(alert_zones, ["zone"], gap_seconds).select(
            "sample_uri", "time", F.struct("session_start", "zone").alias("session")
        )
    )
    alert_nodes = alert_sessions.groupBy("sample_uri").agg(
        F.min("session").alias("node"),
        F.min("time").alias("first"),
        F.max("time").alias("last"),
    )
    edges = lookup_join(alert_sessions, alert_nodes, ["sample_uri"]).selectExpr(
        "node AS a", "session AS b"
    )
    members = stage(
        lookup_join(
            alert_nodes, connected_components(edges), ["node"], "left"
        ).selectExpr(
            "sample_uri", "first", "last", "coalesce(component, node) AS component"
        )
    )
    summaries = members.groupBy("component").agg(
        F.min("sample_uri").alias("incident_id"),
        F.count("*").alias("incident_alerts"),
        F.min("first").alias("incident_start"),
        F.max("last").alias("incident_end"),
    )
    return lookup_join(members, summaries, ["component"]).drop(
        "component", "first", "last"
    )
