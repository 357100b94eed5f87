"""Definitions of the warehouse tables shared by multiple jobs."""

from tallydock.functions.service import SERVICE_FLAGS
from tallydock.sources.staging import SCHEMAS, TYPED_LINE_SCHEMA, columns_ddl
from tallydock.sources.warehouse import Table

FLAGGED_LINE_SCHEMA = f"{TYPED_LINE_SCHEMA}, {columns_ddl(SERVICE_FLAGS, 'boolean')}"
CLEAN_LINE_SCHEMA = f"{FLAGGED_LINE_SCHEMA}, loaded_at timestamp_ntz, month date"
FLAGGED_ORDER_SCHEMA = f"order_id string, customer_id string, order_placement_date date, {columns_ddl(SERVICE_FLAGS, 'boolean')}"
REJECTED_LINE_SCHEMA = f"{SCHEMAS['stg_fact_order_line']}, bad_columns string"
REJECTED_ORDER_SCHEMA = f"{SCHEMAS['stg_fact_aggregate']}, bad_columns string"

LINE_FACT = Table(
    "fact_order_line",
    f"order_line_id bigint, {CLEAN_LINE_SCHEMA}",
    by_month=True,
    rebalance=False,
)
ORDER_FACT = Table(
    "fact_aggregate",
    f"{FLAGGED_ORDER_SCHEMA}, loaded_at timestamp_ntz, versions bigint, month date, day date",
    by_month=True,
    by_day=True,
    sort_by="order_id",
)
UPLOADED_LINES = Table("uploaded_order_line", CLEAN_LINE_SCHEMA, by_month=True)
LINE_QUARANTINE = Table("fact_order_line_set_aside", REJECTED_LINE_SCHEMA)
ORDER_QUARANTINE = Table("fact_aggregate_set_aside", REJECTED_ORDER_SCHEMA)

REJECTED_FILES = Table(
    "refused_uploads", f"{SCHEMAS['csv_uploads']}, status string, header_feed string"
)
MALFORMED_LINES = Table(
    "broken_upload_lines", "upload_id bigint, feed string, line_number int, line string"
)
