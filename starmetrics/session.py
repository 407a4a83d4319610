"""Spark session setup with defaults tuned for star-schema jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance tuning only; results do not depend on these. Values set by the cluster take precedence.
DEFAULTS = {
    # Split skewed join partitions even if the next stage could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting the facts when all lookup partitions fit this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    app_name: str = "starmetrics", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. The master and resources come from ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
