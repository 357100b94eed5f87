"""The input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallydock.sources.files import HadoopFileSystem, configure_file_stream

LINE_IDS = ("order_id", "customer_id", "product_id")
LINE_DATES = ("order_placement_date", "agreed_delivery_date", "actual_delivery_date")
LINE_QUANTITIES = ("order_qty", "delivery_qty")
LINE_COLUMNS = LINE_IDS + LINE_DATES + LINE_QUANTITIES
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_placement_date",
    "on_time",
    "in_full",
    "otif",
)
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "city", "currency")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "price_inr", "price_usd")
TARGET_COLUMNS = (
    "customer_id",
    "ontime_target_pct",
    "infull_target_pct",
    "otif_target_pct",
)


def columns_ddl(columns: tuple[str, ...], data_type: str = "string") -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in columns)


TYPED_LINE_SCHEMA = f"{columns_ddl(LINE_IDS)}, {columns_ddl(LINE_DATES, 'date')}, {columns_ddl(LINE_QUANTITIES, 'decimal(18,4)')}"

SCHEMAS = {
    "stg_fact_order_line": f"{columns_ddl(LINE_COLUMNS)}, loaded_at timestamp_ntz",
    "stg_fact_aggregate": f"{columns_ddl(ORDER_COLUMNS)}, loaded_at timestamp_ntz",
    "stg_dim_customers": columns_ddl(CUSTOMER_COLUMNS),
    "stg_dim_products": columns_ddl(PRODUCT_COLUMNS),
    "stg_dim_targets_orders": columns_ddl(TARGET_COLUMNS),
    "stg_target_changes": f"{columns_ddl(TARGET_COLUMNS)}, loaded_at timestamp_ntz",
    "hosted_order_line": f"order_line_id bigint, {TYPED_LINE_SCHEMA}, {columns_ddl(('in_full_flag', 'on_time_flag', 'otif_flag'))}",
    "csv_uploads": "upload_id bigint, feed string, file_name string, uploaded_at timestamp_ntz, content string",
}


@dataclass(frozen=True)
class Staging:
    """Reader for staging tables stored as ``<name>.parquet``, either a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def __contains__(self, name: str) -> bool:
        return HadoopFileSystem(self.spark, self.folder).exists(
            f"{self.folder}/{name}.parquet"
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        path = f"{self.folder}/{name}.parquet"
        if HadoopFileSystem(self.spark, path).is_file(path):
            # The file stream source requires a folder or a glob, so pass a single file as a glob pattern.
            path = f"{self.folder}/{{{name}}}.parquet"
        return configure_file_stream(
            self.spark.readStream.schema(SCHEMAS[name]), files_per_batch
        ).parquet(path)
