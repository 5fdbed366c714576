"""Network performance reports by region pair, direction, network setting and series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.days import ALL_DAYS
from driftwatch.functions.kinds import is_latency
from driftwatch.operators.generic import watched_samples
from driftwatch.operators.groups import aggregate_by
from driftwatch.operators.joins import lookup_join, anti_join
from driftwatch.operators.quantiles import exact_median, exact_quantiles
from driftwatch.operators.samples import deduplicate_samples, flatten_series
from driftwatch.series import LATENCY, NETWORK_SETTINGS, WIDE_SERIES_COLUMNS
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sizing import SAMPLES, WIDE_SAMPLES, auto_partition
from driftwatch.sources.scratch import stage
from driftwatch.workspace import Workspace

ASYMMETRY_FACTOR = 1.1
PERCENTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


@auto_partition(SAMPLES)
def region_pair_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact median and tail latency and throughput per region pair and IP type."""
    group_keys = ["sending_region", "receiving_region", "ip_type"]
    samples = deduplicate_samples(
        Workspace(spark, data_dir, settings).samples(),
        *(f"series.{name}" for name in group_keys),
        is_latency().alias("latency"),
        "value",
    )
    quantiles = exact_quantiles(
        samples, [*group_keys, "latency"], {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    )
    is_latency_row = F.col("latency")
    return (
        quantiles.groupBy(group_keys)
        .agg(
            _value_where(is_latency_row, "samples").alias("latency_samples"),
            _value_where(is_latency_row, "p50").alias("latency_p50"),
            _value_where(is_latency_row, "p95").alias("latency_p95"),
            _value_where(~is_latency_row, "samples").alias("throughput_samples"),
            _value_where(~is_latency_row, "p50").alias("throughput_p50"),
            _value_where(~is_latency_row, "p05").alias("throughput_p05"),
        )
        .fillna(0, ["latency_samples", "throughput_samples"])
    )


@auto_partition(SAMPLES)
def direction_asymmetry(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each link's forward and backward medians to detect asymmetric performance."""
    zone_columns = ("series.sending_zone", "series.receiving_zone")
    link_key = F.struct(
        "series.test",
        "series.metric",
        F.least(*zone_columns).alias("zone_a"),
        F.greatest(*zone_columns).alias("zone_b"),
        "series.machine_type",
        "series.ip_type",
        "series.sending_thread_count",
    )
    samples = Workspace(spark, data_dir, settings).samples()
    samples = deduplicate_samples(
        samples.filter("value > 0 AND series.sending_zone != series.receiving_zone"),
        link_key.alias("link"),
        F.expr("series.sending_zone < series.receiving_zone AS forward"),
        "value",
    )
    is_forward = F.col("forward")
    median_columns = ("forward_median", "backward_median")
    return (
        exact_median(samples, ["link", "forward"], "median")
        .groupBy("link")
        .agg(
            _value_where(is_forward, "samples").alias("forward_samples"),
            _value_where(~is_forward, "samples").alias("backward_samples"),
            _value_where(is_forward, "median").alias("forward_median"),
            _value_where(~is_forward, "median").alias("backward_median"),
        )
        .dropna(subset=["forward_samples", "backward_samples"])
        .select(
            "link.*",
            "*",
            F.try_divide(*median_columns).alias("ratio"),
            (
                F.greatest(*median_columns)
                > ASYMMETRY_FACTOR * F.least(*median_columns)
            ).alias("asymmetric"),
        )
        .drop("link")
    )


@auto_partition(WIDE_SAMPLES)
def setting_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the values of each network setting pairwise, holding everything else constant.

    Each series is first aggregated to its median, then joined only to series that differ in exactly
    one setting. The join fan-out is therefore bounded by the number of other values of that setting.
    """
    samples = watched_samples(
        Workspace(spark, data_dir, settings).wide_samples(), ALL_DAYS
    )
    medians = stage(exact_median(samples.filter("value > 0"), ["series"], "median"))
    split_keys = F.array(*map(_split_series_key, NETWORK_SETTINGS))
    setting_medians = medians.select("median", F.inline(split_keys)).filter(
        F.isnotnull("choice")
    )

    def with_suffix(suffix: str) -> DataFrame:
        return setting_medians.withColumnsRenamed(
            {"choice": f"value_{suffix}", "median": f"of_{suffix}"}
        )

    # Force a sort-merge join: the staged medians look small enough to broadcast, but are far
    # larger once exploded by setting.
    ratios = (
        lookup_join(
            with_suffix("a"), with_suffix("b").hint("merge"), ["setting", "rest"]
        )
        .filter("value_a < value_b")
        .selectExpr("*", "rest.test", "rest.metric", "of_b / of_a AS value")
    )
    group_keys = ["setting", "value_a", "value_b", "test", "metric"]
    quantile_levels = {"median_ratio": 0.5, "min_ratio": 0.0, "max_ratio": 1.0}
    return exact_quantiles(ratios, group_keys, quantile_levels).withColumnRenamed(
        "samples", "pairs"
    )


def approx_series_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate full-history percentiles per series, as thresholds for skewed distributions."""
    estimates = F.percentile_approx(
        "value", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentiles = aggregate_by(
        Workspace(spark, data_dir, settings).samples(),
        ["series"],
        F.count("*").alias("samples"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )
    return flatten_series(percentiles)


@auto_partition([*SAMPLES, "provider_samples"])
def provider_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each provider's latency measurements with those in ``raw_samples``.

    Provider samples are evaluated against the shared baselines, so a provider that is biased high
    raises false alerts. Each ratio compares the two sources' means for one series and day. The
    internal side excludes samples that came from a provider or are not in milliseconds.
    """
    workspace = Workspace(spark, data_dir, settings)
    provider_samples = workspace.read("provider_samples")

    def get_latency_samples(source: DataFrame, *extra_keys: str) -> DataFrame:
        samples = workspace.samples(kinds=[LATENCY], source=source).filter("value > 0")
        return deduplicate_samples(samples, "series", "day", *extra_keys, "value")

    internal_latency = get_latency_samples(
        workspace.read("raw_samples").filter(F.col("unit") == LATENCY.unit)
    )
    internal_latency = anti_join(
        internal_latency, provider_samples, ["sample_uri"]
    ).groupBy("series", "day")
    provider_latency = get_latency_samples(provider_samples, "provider").groupBy(
        "series", "day", "provider"
    )
    ratios = lookup_join(
        provider_latency.agg(F.avg("value").alias("theirs")),
        internal_latency.agg(F.avg("value").alias("ours")),
        ["series", "day"],
    ).withColumn("value", F.expr("theirs / ours"))
    quantile_levels = {"low_ratio": 0.05, "median_ratio": 0.5, "high_ratio": 0.95}
    return exact_quantiles(ratios, ["provider"], quantile_levels).withColumnRenamed(
        "samples", "series_days"
    )


def _value_where(condition: Column, column: str) -> Column:
    """Return an aggregate that takes ``column`` from the group's only row matching ``condition``."""
    return F.max(F.when(condition, F.col(column)))


def _split_series_key(setting: str) -> Column:
    """Split a wide series key into one ``setting``, its value (``choice``) and the ``rest``."""
    other_fields = (
        (
            f"cast(series.{name} AS string) AS {name}"
            if name != setting
            else f"'' AS {name}"
        )
        for name in WIDE_SERIES_COLUMNS
    )
    return F.expr(
        f"struct('{setting}' AS setting, cast(series.{setting} AS string) AS choice,"
        f" struct({', '.join(other_fields)}) AS rest)"
    )
