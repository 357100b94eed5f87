"""Validate uploaded CSV files against their feed and parse them into staging rows.

A file is accepted if its header has exactly the feed's column names, ignoring order and ASCII case. Fields are then
mapped by name, and a malformed line is rejected without affecting the rest of the file.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.csv_text import (
    field_value,
    header_line,
    split_csv_line,
    text_lines,
)
from tallydock.operators.columns import compute_once
from tallydock.sources import staging
from tallydock.sources.warehouse import Table


@dataclass(frozen=True)
class Feed:
    """An upload type and its target staging table."""

    name: str
    staging_name: str
    columns: tuple[str, ...]

    @property
    def headers(self) -> Mapping[str, str]:
        """The lowercase CSV header name for each column. Headers use ``%`` in place of ``_pct``."""
        return {column: column.replace("_pct", "%") for column in self.columns}

    @property
    def table(self) -> Table:
        schema = f"upload_id bigint, {staging.columns_ddl(self.columns)}, loaded_at timestamp_ntz"
        return Table(self.staging_name, schema, rebalance=False)


LINE_FEED = Feed("order_lines", "stg_fact_order_line", staging.LINE_COLUMNS)
FACT_FEEDS = (LINE_FEED, Feed("orders", "stg_fact_aggregate", staging.ORDER_COLUMNS))
DIMENSION_FEEDS = (
    Feed("customers", "stg_dim_customers", staging.CUSTOMER_COLUMNS),
    Feed("products", "stg_dim_products", staging.PRODUCT_COLUMNS),
    Feed("targets", "stg_dim_targets_orders", staging.TARGET_COLUMNS),
)
FEEDS = {feed.name: feed for feed in FACT_FEEDS + DIMENSION_FEEDS}


def inspect_uploads(uploads: DataFrame) -> DataFrame:
    """Add each file's parsed ``header``, the ``header_feed`` it matches, and its validation ``status``."""
    feed_cases = " ".join(
        f"WHEN array{tuple(sorted(feed.headers.values()))} THEN '{feed.name}'"
        for feed in FEEDS.values()
    )
    status_sql = "CASE WHEN _first_line = '' THEN 'empty' WHEN header_feed = feed THEN 'accepted' ELSE 'bad_header' END"
    files = compute_once(uploads, {"_first_line": header_line("content")})
    return (
        compute_once(files, {"header": split_csv_line("_first_line")})
        .withColumn("header_feed", F.expr(f"CASE sort_array(header) {feed_cases} END"))
        .withColumn("status", F.expr(status_sql))
        .drop("_first_line")
    )


def content_digest() -> Column:
    """Return the SHA-256 hash of a file's content, for detecting identical files."""
    return F.sha2("content", 256)


def split_files(validated_uploads: DataFrame) -> DataFrame:
    """Explode each accepted file into one row per line, with its ``fields`` and a ``well_formed`` flag.

    A rejected file produces a single row with its full content in ``line``. ``well_formed`` is null for that row
    and for header rows.
    """
    line_array = F.when(F.col("status") == "accepted", text_lines("content")).otherwise(
        F.array("content")
    )
    lines = validated_uploads.select(
        "*", F.posexplode(line_array).alias("line_number", "line")
    ).drop("content")
    well_formed = F.expr(
        "IF(line_number > 0, array_size(fields) <=> array_size(header), NULL)"
    )
    fields = F.when(F.col("line_number") > 0, split_csv_line("line"))
    return compute_once(lines, {"fields": fields}).withColumn(
        "well_formed", well_formed
    )


def route_lines(validated_uploads: DataFrame) -> DataFrame:
    """Split each file once and assign every row a ``route``: its feed name, 'broken' or 'refused'.

    Well-formed lines have their values in the feed's column order. Other rows keep their raw text in ``fault.line``.
    """
    position_cases = " ".join(
        f"WHEN '{feed.name}' THEN transform(array{tuple(feed.headers.values())}, name -> array_position(header, name))"
        for feed in FEEDS.values()
    )
    lines = split_files(
        compute_once(
            validated_uploads, {"positions": F.expr(f"CASE feed {position_cases} END")}
        )
    )
    max_columns = max(len(feed.columns) for feed in FEEDS.values())
    return lines.where("status <> 'accepted' OR line_number > 0").select(
        F.expr(
            "CASE WHEN well_formed THEN feed WHEN status = 'accepted' THEN 'broken' ELSE 'refused' END AS route"
        ),
        "upload_id",
        "uploaded_at",
        F.expr(
            "IF(well_formed, NULL, struct(feed, file_name, status, header_feed, line_number, line)) AS fault"
        ),
        *(
            field_value("fields", f"get(positions, {i})").alias(f"value_{i}")
            for i in range(max_columns)
        ),
    )


def get_rejected_files(routed: DataFrame) -> DataFrame:
    """Return the files that are empty or have the wrong header for their feed."""
    return routed.where("route = 'refused'").selectExpr(
        "upload_id", "uploaded_at", "fault.*", "fault.line AS content"
    )


def get_malformed_lines(routed: DataFrame) -> DataFrame:
    """Return the data lines with invalid quoting or the wrong number of fields."""
    return routed.where("route = 'broken'").select("upload_id", "fault.*")


def to_staging_rows(routed: DataFrame, feed: Feed) -> DataFrame:
    """Convert the well-formed lines of a feed's accepted files to rows of its staging table."""
    value_exprs = [f"value_{i} AS {column}" for i, column in enumerate(feed.columns)]
    return routed.where(F.col("route") == feed.name).selectExpr(
        "upload_id", *value_exprs, "uploaded_at AS loaded_at"
    )
