"""Typed readers for the warehouse tables stored as Parquet.

Each reader pins the column order and types of its table, so projections
made later prune the scan down to the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampNTZType()

RAW_SCHEMA = T.StructType([
    T.StructField("dw_id", T.LongType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("ups_account_number", T.StringType()),
    T.StructField("deleted_at", TS),
    T.StructField("short_code", T.IntegerType()),
    T.StructField("round_msrp", T.ShortType()),
    T.StructField("show_brand_code", T.ShortType()),
    T.StructField("admin_vendor_id", T.IntegerType()),
    T.StructField("dw_batch_id", T.IntegerType()),
    T.StructField("created_at", TS),
    T.StructField("updated_at", TS),
    T.StructField("archived_at", TS),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("brand_hist_id", T.LongType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("ops_brand_id", T.IntegerType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("ups_account_number", T.StringType()),
    T.StructField("deleted_at", TS),
    T.StructField("short_code", T.IntegerType()),
    T.StructField("round_msrp", T.ShortType()),
    T.StructField("show_brand_code", T.ShortType()),
    T.StructField("ops_admin_vendor_id", T.IntegerType()),
    T.StructField("from_time", TS),
    T.StructField("to_time", TS),
    T.StructField("dw_batch_id", T.IntegerType()),
    T.StructField("created_at", TS),
    T.StructField("updated_at", TS),
    T.StructField("archived_at", TS),
])

CURRENT_SCHEMA = T.StructType([f for f in HISTORY_SCHEMA.fields
                               if f.name not in ("brand_hist_id", "from_time", "to_time")])

AUDIT_SCHEMA = T.StructType([
    T.StructField("id_batch", T.IntegerType()),
    T.StructField("transname", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("lines_read", T.LongType()),
    T.StructField("line_written", T.LongType()),
    T.StructField("line_updated", T.LongType()),
    T.StructField("line_input", T.LongType()),
    T.StructField("line_output", T.LongType()),
    T.StructField("errors", T.LongType()),
    T.StructField("startdate", TS),
    T.StructField("enddate", TS),
    T.StructField("logdate", TS),
    T.StructField("depdate", TS),
    T.StructField("replaydate", TS),
    T.StructField("log_field", T.StringType()),
])

CHANGE_FILES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "brand_changes": RAW_SCHEMA,
    "brand_history": HISTORY_SCHEMA,
    "legacy_history": HISTORY_SCHEMA,
    "brand_current": CURRENT_SCHEMA,
    "audit_log": AUDIT_SCHEMA,
    "change_files": CHANGE_FILES_SCHEMA,
}


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind a frame to a schema by column name, with explicit casts."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one warehouse table stored as ``<folder>/<name>.parquet``."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return conform_schema(df, schema)

