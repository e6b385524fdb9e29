"""Column roles, job names and constants of the brand dimension.

A dimension is described once by a frozen :class:`DimensionSpec`; every
operator reads column names from it, so the same code can maintain another
dimension with the same Type 1 / Type 2 layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DimensionSpec:
    """Names and rules of one slowly changing dimension."""

    # Raw change feed: one row per captured image of a source record.
    raw_columns: tuple[str, ...]
    raw_version: str  # capture id; orders the captures of an entity
    raw_key: str  # natural key in the source
    raw_batch: str  # batch that captured the row
    raw_name: str  # free-text name, normalized before comparison
    # raw column -> history column, for columns whose name changes
    raw_to_history: dict[str, str]

    # Type 2 history: one row per version.
    history_columns: tuple[str, ...]
    version_id: str
    surrogate_key: str
    natural_key: str
    name_column: str
    tracked: tuple[str, ...]
    valid_from: str
    valid_to: str
    batch: str
    created: str
    updated: str

    # Type 1 current table: one row per entity.
    current_columns: tuple[str, ...]

    # Run log.
    audit_columns: tuple[str, ...]
    extract_job: str
    history_job: str
    current_job: str
    rollback_job: str

    open_end: str = "3000-01-01 00:00:00"  # to_time of the open version
    tick_micros: int = 1  # gap between one version's end and the next start
    extra: dict = field(default_factory=dict)

    def open_end_lit(self) -> Column:
        """The open-version sentinel as a TIMESTAMP_NTZ literal."""
        return F.lit(self.open_end).cast("timestamp_ntz")

    def is_open(self, prefix: str = "") -> Column:
        return F.col(prefix + self.valid_to) == self.open_end_lit()

    def tick(self) -> Column:
        return F.expr(f"INTERVAL {self.tick_micros} MICROSECOND")


# Column orders of the four warehouse tables and the raw feed.
RAW_COLUMNS = (
    "dw_id", "id", "name", "ups_account_number", "deleted_at", "short_code",
    "round_msrp", "show_brand_code", "admin_vendor_id", "dw_batch_id",
    "created_at", "updated_at", "archived_at",
)
HISTORY_COLUMNS = (
    "brand_hist_id", "brand_id", "ops_brand_id", "brand_name", "ups_account_number",
    "deleted_at", "short_code", "round_msrp", "show_brand_code", "ops_admin_vendor_id",
    "from_time", "to_time", "dw_batch_id", "created_at", "updated_at", "archived_at",
)
CURRENT_COLUMNS = (
    "brand_id", "ops_brand_id", "brand_name", "ups_account_number", "deleted_at",
    "short_code", "round_msrp", "show_brand_code", "ops_admin_vendor_id", "dw_batch_id",
    "created_at", "updated_at", "archived_at",
)
AUDIT_COLUMNS = (
    "id_batch", "transname", "status", "lines_read", "line_written", "line_updated",
    "line_input", "line_output", "errors", "startdate", "enddate", "logdate",
    "depdate", "replaydate", "log_field",
)
# The eight tracked attributes, in the order reports list them.
TRACKED = (
    "brand_name", "ups_account_number", "deleted_at", "short_code", "round_msrp",
    "show_brand_code", "ops_admin_vendor_id", "archived_at",
)

# Job names as they appear in the run log.
EXTRACT_JOB = "ops#set_time_bounds#raw_inc##"
HISTORY_JOB = "raw_inc_ops#dim_brands_hist#dimension#dw.dim_brands_hist"
CURRENT_JOB = "raw_inc_ops#dim_brands#dimension#dw.dim_brands"
ROLLBACK_JOB = "dim_brands#rollback"

BRAND = DimensionSpec(
    raw_columns=RAW_COLUMNS,
    raw_version="dw_id",
    raw_key="id",
    raw_batch="dw_batch_id",
    raw_name="name",
    raw_to_history={"dw_id": "brand_hist_id", "id": "ops_brand_id", "name": "brand_name",
                    "admin_vendor_id": "ops_admin_vendor_id"},
    history_columns=HISTORY_COLUMNS,
    version_id="brand_hist_id",
    surrogate_key="brand_id",
    natural_key="ops_brand_id",
    name_column="brand_name",
    tracked=TRACKED,
    valid_from="from_time",
    valid_to="to_time",
    batch="dw_batch_id",
    created="created_at",
    updated="updated_at",
    current_columns=CURRENT_COLUMNS,
    audit_columns=AUDIT_COLUMNS,
    extract_job=EXTRACT_JOB,
    history_job=HISTORY_JOB,
    current_job=CURRENT_JOB,
    rollback_job=ROLLBACK_JOB,
)
