"""Shortage analysis: product co-occurrence within orders, and incidents that span days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.model.inputs import Inputs
from tallydock.model.lines import trim_and_filter_ids
from tallydock.operators.components import connected_components
from tallydock.operators.cooccurrence import count_marked_pairs
from tallydock.operators.joins import choose_join_strategy
from tallydock.session import run_in_parallel
from tallydock.sources.files import materialize

_PRODUCT_DAY_KEYS = ["product_id", "agreed_delivery_date"]


def find_co_occurring_shortages(lines: DataFrame) -> DataFrame:
    """Return product pairs that were both short in at least two orders. A ``lift`` above 1 means more often than chance."""
    valid_lines = trim_and_filter_ids(lines.where("order_id IS NOT NULL"), "product_id")
    basket_items = valid_lines.groupBy("order_id", "product_id").agg(
        F.expr("bool_or(NOT in_full)")
    )
    return count_marked_pairs(basket_items.toDF("basket", "item", "marked")).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "together AS orders_together",
        "a_marked AS a_short",
        "b_marked AS b_short",
        "both_marked AS both_short",
        "1D * both_marked * together / (1D * a_marked * b_marked) AS lift",
    )


def find_shortage_days(lines: DataFrame) -> DataFrame:
    """Return the days on which more than half of a product's due lines were short.

    ``spell`` identifies a product's run of consecutive shortage days by its start date, so those days need no graph edges.
    """
    row_number = F.row_number().over(
        Window.partitionBy("product_id").orderBy("agreed_delivery_date")
    )
    run_start = F.min("agreed_delivery_date").over(
        Window.partitionBy("product_id", "run")
    )
    return (
        lines.groupBy(*_PRODUCT_DAY_KEYS)
        .agg(
            F.expr("count_if(NOT in_full) AS short_lines"),
            F.expr("count(*) AS n_lines"),
        )
        .where("2 * short_lines > n_lines")
        .withColumn("run", F.unix_date("agreed_delivery_date") - row_number)
        .select(
            *_PRODUCT_DAY_KEYS,
            "short_lines",
            F.struct(run_start.alias("start"), "product_id").alias("spell"),
        )
    )


def group_shortage_incidents(lines: DataFrame) -> DataFrame:
    """Assign each shortage day to an incident: a connected component of shortage runs linked by shared short orders.

    Each of an order's runs gets an edge to the minimum ``spell``, which connects them without generating all pairs.
    That window partition holds only an order's distinct products on one day, not its individual lines.
    """
    lines = trim_and_filter_ids(lines, "product_id")
    short_lines = lines.where("NOT in_full AND order_id IS NOT NULL").select(
        "order_id", *_PRODUCT_DAY_KEYS
    )
    days, short_lines = run_in_parallel(
        lines.sparkSession,
        lambda: materialize(find_shortage_days(lines)),
        lambda: materialize(short_lines),
    )
    join = choose_join_strategy(days)
    order_runs = (
        join(short_lines, days, _PRODUCT_DAY_KEYS, "inner")
        .select("order_id", "agreed_delivery_date", "spell")
        .distinct()
    )
    min_run = F.min("spell").over(
        Window.partitionBy("order_id", "agreed_delivery_date")
    )
    components = connected_components(
        order_runs.select("spell", min_run.alias("hub"))
    ).toDF("spell", "incident")
    incident_days = days.join(components, "spell", "left").withColumn(
        "incident", F.coalesce("incident", "spell")
    )
    incident_stats = incident_days.groupBy("incident").agg(
        F.expr("max(agreed_delivery_date) AS incident_end"),
        F.expr("count(*) AS incident_size"),
    )
    return join(incident_days, incident_stats, ["incident"], "inner").selectExpr(
        *_PRODUCT_DAY_KEYS,
        "short_lines",
        "incident.start AS incident_start",
        "incident.product_id AS incident_product",
        "incident_end",
        "incident_size",
    )


def co_shorted_products(spark: SparkSession, source: str) -> DataFrame:
    """Return product pairs that are delivered short in the same orders, with their lift over chance."""
    return find_co_occurring_shortages(Inputs(spark, source).lines())


def shortage_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Return product shortage days, grouped into incidents that span days and products."""
    return group_shortage_incidents(Inputs(spark, source).lines())
