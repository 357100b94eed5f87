"""One-line executive summaries of monthly service performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.periods import month_label
from tallydock.functions.service import SERVICE_FLAGS, flag_rate, sum_columns
from tallydock.functions.wording import format_customer, format_percent
from tallydock.model.inputs import Inputs
from tallydock.model.lines import drop_null_months
from tallydock.operators.joins import join_dimension
from tallydock.reports.targets import standings
from tallydock.sources.warehouse import Table, Warehouse

SUMMARIES = Table(
    "executive_summary",
    """month date, customers bigint, meeting_on_time bigint, meeting_in_full bigint, meeting_otif bigint,
    total_order_lines bigint, otif_pct decimal(10,4), worst_customer_id string, worst_customer_name string,
    worst_otif_pct decimal(10,4), summary string""",
)


def monthly_summaries(
    lines: DataFrame, customers: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return monthly OTIF, counts of customers meeting each target, the lowest-OTIF customer and a text summary."""
    worst_customer_sql = """min(struct(otif_pct, -total_order_lines AS larger_first, customer_id))
        FILTER (WHERE customer_id IS NOT NULL) AS worst"""
    monthly_metrics = (
        standings(drop_null_months(lines), targets)
        .groupBy("month")
        .agg(
            F.expr("count(*) AS customers"),
            *(
                F.expr(f"count_if(meet_{flag}) AS meeting_{flag}")
                for flag in SERVICE_FLAGS
            ),
            *sum_columns("total_order_lines", "otif_lines"),
            F.expr(worst_customer_sql),
        )
        .select(
            "*",
            flag_rate("otif"),
            "worst.customer_id",
            F.col("worst.otif_pct").alias("worst_otif_pct"),
        )
    )
    overall_text = F.format_string(
        "In %s, OTIF was %s and %d of %d customers met their OTIF target",
        month_label("month"),
        format_percent("otif_pct"),
        "meeting_otif",
        "customers",
    )
    customer_label = format_customer("customer_id", "customer_name")
    worst_customer_text = F.format_string(
        "; the worst served was %s at %s.",
        customer_label,
        format_percent("worst_otif_pct"),
    )
    return (
        join_dimension(monthly_metrics, customers, "customer_id", "customer_name")
        .withColumn(
            "summary",
            F.concat(
                overall_text,
                F.when(F.isnotnull("worst"), worst_customer_text).otherwise("."),
            ),
        )
        .withColumnsRenamed(
            {"customer_id": "worst_customer_id", "customer_name": "worst_customer_name"}
        )
        .selectExpr(*SUMMARIES.columns)
    )


def executive_summary(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the monthly executive summary table for distribution and return its contents."""
    inputs = Inputs(spark, source)
    store = Warehouse.at(spark, warehouse)
    with store.load() as load:
        load.replace(
            SUMMARIES,
            monthly_summaries(inputs.lines(), inputs.customers(), inputs.targets()),
        )
    return store.read(SUMMARIES)
