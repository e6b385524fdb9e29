"""Current-table queries that depend on the current job's watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimflow.operators import batches as B
from dimflow.operators import current as C
from dimflow.sources.tables import read_table
from dimflow.spec import CURRENT_JOB


def watermark_value(audit: DataFrame, job: str) -> int:
    """A job's watermark as a number (one aggregated row reaches the driver)."""
    return int(B.batch_watermark(audit, job).first()["watermark"])


def _mark(spark, tables_dir, mark: int | None) -> int:
    if mark is not None:
        return int(mark)
    return watermark_value(read_table(spark, tables_dir, "audit_log"), CURRENT_JOB)


def current_delta(spark, tables_dir, mark: int | None = None) -> DataFrame:
    """Open versions made after the mark: the rows a refresh inserts."""
    return C.current_delta(read_table(spark, tables_dir, "brand_history"),
                           _mark(spark, tables_dir, mark))


def scd1_refresh(spark, tables_dir, mark: int | None = None) -> DataFrame:
    """The current table upserted from history by surrogate key."""
    return C.scd1_refresh(read_table(spark, tables_dir, "brand_current"),
                          read_table(spark, tables_dir, "brand_history"),
                          _mark(spark, tables_dir, mark))


def revised_rows_with_delta(spark, tables_dir, mark: int | None = None) -> DataFrame:
    """The legacy staging job's current-table rows, defects included."""
    return C.revised_rows_with_delta(read_table(spark, tables_dir, "brand_current"),
                                     read_table(spark, tables_dir, "brand_history"),
                                     _mark(spark, tables_dir, mark))
