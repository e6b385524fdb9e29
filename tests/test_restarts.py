"""Reruns and restarts add nothing twice and lose nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from dimflow.functions.columns import format_ts
from dimflow.operators import audit


def parted_copy(spark, folder: str) -> str:
    """The tables with the streamed ones as folders of three part files."""
    import os
    parts = tempfile.mkdtemp(prefix="parts-")
    for name in ("brand_changes", "brand_history", "audit_log", "change_files"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        table.repartition(1 if name == "brand_history" else 3).write.parquet(os.path.join(parts, f"{name}.parquet"))
    return parts


def test_timestamps_as_text_do_not_depend_on_the_session_zone(spark):
    times = spark.sql("select timestamp_ntz'2024-03-10 02:30:00' a, timestamp_ntz'2024-03-10 02:30:00.0012' b, cast(null as timestamp_ntz) c")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York"):  # New York has no such time on that day
            spark.conf.set("spark.sql.session.timeZone", other)
            assert tuple(times.select(*map(format_ts, "abc")).first()) == ("2024-03-10 02:30:00.000000", "2024-03-10 02:30:00.001200", None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
