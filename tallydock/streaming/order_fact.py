"""Incrementally update the order fact table as the carrier's reports arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallydock.model.tables import ORDER_FACT
from tallydock.plans.facts import add_to_order_fact, skip_rebuilt_files
from tallydock.sources.warehouse import Warehouse
from tallydock.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_order_fact_upsert(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each order's top-ranked carrier report into the order fact table, regardless of arrival order.

    Incoming and stored rows are ranked by the same rule as in a full rebuild, so both paths produce the same table.
    """
    store = Warehouse.at(spark, warehouse)
    stream_source = pace.follow(
        spark,
        source,
        "stg_fact_aggregate",
        prepare=partial(skip_rebuilt_files, store, ORDER_FACT),
    )
    run_stream(store, "order_upsert", stream_source, add_to_order_fact, pace)
    return store.read(ORDER_FACT).drop("month", "day")
