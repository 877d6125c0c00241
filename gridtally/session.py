"""Spark session setup and default job settings.

The library works in any session: no result depends on the session time zone, on ANSI mode or on the
settings here, and the caller's session is left unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

JOB_DEFAULTS = {
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Reports arrive as many small files. The default open cost of 4 MB per file would create many tiny tasks.
    "spark.sql.files.openCostInBytes": str(128 * 1024),
}


def build_session(
    app_name: str = "gridtally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session whose time zone defaults to UTC. ``settings`` override the defaults."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_missing_defaults(
        spark, {"spark.sql.session.timeZone": "UTC", **JOB_DEFAULTS}
    )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


@contextmanager
def job_settings(
    spark: SparkSession, more: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply ``JOB_DEFAULTS`` and ``more`` for any keys not already set in the session."""
    # By default, parallel file listing uses one task per path, up to 10,000. One task per core is much faster.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    applied_keys = _apply_missing_defaults(
        spark, {**JOB_DEFAULTS, **listing_conf, **(more or {})}
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_missing_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys
