"""A SparkSession configured the way the desk jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on.  UTC because every feed time is UTC and day cutoffs are UTC
# midnights; AQE so joins against small derived tables (grids, spines, marks) become broadcast
# joins from runtime sizes and skewed shuffle partitions are split.
DESK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def desk_session(master: str | None = None, app: str = "lockdesk", **conf) -> SparkSession:
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DESK_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()
