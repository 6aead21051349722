"""Session settings the engine relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC so load times never reorder across clock
# changes, adaptive execution for runtime re-planning and skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "closebook", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the engine's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime-modifiable recommended settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
