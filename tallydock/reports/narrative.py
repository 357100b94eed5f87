"""Monthly service narratives in three paragraphs: KPI changes, target gaps and likely causes.

Sentences are rendered from templates using each month's metrics, and omitted when they do not apply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.periods import month_label
from tallydock.functions.service import (
    SERVICE_FLAGS,
    AGGREGATE_EXPRS,
    service_rates,
    sum_columns,
)
from tallydock.functions.wording import (
    format_customer,
    format_rate_change,
    format_percent,
)
from tallydock.model.inputs import Inputs
from tallydock.model.lines import drop_null_months
from tallydock.operators.joins import join_dimension
from tallydock.reports.targets import OTIF_DEFICIT, standings
from tallydock.sources.files import materialize


def _aggregate_customer_months(
    lines: DataFrame, customers: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute totals and target attainment per month and customer, reusing ``standings`` to match other reports."""
    target_attainment = standings(drop_null_months(lines), targets)
    return join_dimension(
        target_attainment,
        customers,
        "customer_id",
        "customer_name",
        "nullif(city, '') AS city",
    ).select(
        "month",
        "city",
        format_customer("customer_id", "customer_name").alias("customer"),
        *AGGREGATE_EXPRS,
        *(f"meet_{flag}" for flag in SERVICE_FLAGS),
        "otif_pct",
        "otif_target",
        F.expr(f"try_cast(greatest(ceil{OTIF_DEFICIT}, 0) AS BIGINT) AS lines_needed"),
    )


def _with_monthly_changes(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Add the month-over-month change in each flag's rate, or null if the previous calendar month had no lines."""
    rates = {flag: f"{flag}_lines / total_order_lines" for flag in SERVICE_FLAGS}
    previous_rates = counts.selectExpr(
        *group_cols,
        "add_months(month, 1) AS month",
        *(f"{r} AS was_{f}" for f, r in rates.items()),
    )
    changes = {
        f"{flag}_change": F.expr(f"{rate} - was_{flag}") for flag, rate in rates.items()
    }
    return counts.join(previous_rates, [*group_cols, "month"], "left").withColumns(
        changes
    )


def _find_top_movers(customer_months: DataFrame, group_col: str) -> DataFrame:
    """Find the cities or customers with each month's largest OTIF rate gain and loss, weighted by line count."""
    counts = (
        customer_months.where(F.isnotnull(group_col))
        .groupBy("month", group_col)
        .agg(*sum_columns(*AGGREGATE_EXPRS))
    )
    mover_sql = f"struct(otif_change * total_order_lines AS lines_gained, {group_col} AS name, otif_change)"
    agg_exprs = [
        F.expr(
            f"max({mover_sql}) FILTER (WHERE otif_change > 0) AS rising_{group_col}"
        ),
        F.expr(
            f"min({mover_sql}) FILTER (WHERE otif_change < 0) AS falling_{group_col}"
        ),
    ]
    return _with_monthly_changes(counts, group_col).groupBy("month").agg(*agg_exprs)


def _compute_monthly_metrics(customer_months: DataFrame) -> DataFrame:
    totals = customer_months.groupBy("month").agg(
        *sum_columns(*AGGREGATE_EXPRS),
        *(
            F.expr(f"count_if(NOT meet_{flag}) AS below_{flag}")
            for flag in SERVICE_FLAGS
        ),
        F.expr("count(meet_otif) AS with_target"),
        F.expr("try_sum(lines_needed) FILTER (WHERE NOT meet_otif) AS lines_needed"),
        F.expr(
            "max(struct(lines_needed, customer, otif_pct, otif_target)) FILTER (WHERE NOT meet_otif) AS widest_gap"
        ),
    )
    return (
        _with_monthly_changes(totals)
        .withColumns(service_rates())
        .join(_find_top_movers(customer_months, "city"), "month", "left")
        .join(_find_top_movers(customer_months, "customer"), "month", "left")
    )


def _conditional_sentence(
    condition: str, template: str, *values: Column | str
) -> Column:
    """Return the formatted sentence if the SQL condition is true, otherwise null."""
    return F.when(F.expr(condition), F.format_string(template, *values))


def _movement_paragraph() -> Column:
    return F.concat_ws(
        " ",
        F.format_string(
            "In %s, %s of %,d order lines arrived on time and in full: %s were on time and %s were complete.",
            month_label("month"),
            format_percent("otif_pct"),
            "total_order_lines",
            format_percent("on_time_pct"),
            format_percent("in_full_pct"),
        ),
        _conditional_sentence(
            "volume_fill_rate >= 0",
            "By volume, %s of goods were supplied.",
            format_percent("volume_fill_rate"),
        ),
        _conditional_sentence(
            "otif_change IS NOT NULL",
            "On the month before, OTIF was %s, with punctuality %s and completeness %s.",
            *(
                format_rate_change(f"{flag}_change")
                for flag in ("otif", "on_time", "in_full")
            ),
        ).otherwise("The month before has no orders to compare with."),
    )


def _gap_paragraph() -> Column:
    return F.concat_ws(
        " ",
        _conditional_sentence(
            "with_target > 0",
            "Of %,d customers with an OTIF target, %,d fell short of it; %,d missed their on-time target and %,d "
            "their in-full target.",
            "with_target",
            "below_otif",
            "below_on_time",
            "below_in_full",
        ).otherwise("No customer that ordered has an OTIF target."),
        _conditional_sentence(
            "widest_gap.lines_needed > 0",
            "Closing every OTIF gap would have taken %,d more good lines, %,d of them for %s, which got %s against %s.",
            "lines_needed",
            "widest_gap.lines_needed",
            "widest_gap.customer",
            format_percent("widest_gap.otif_pct"),
            format_percent("widest_gap.otif_target"),
        ),
    )


def _reason_paragraph() -> Column:
    non_otif_count_sql = "nullif(total_order_lines - otif_lines, 0)"
    mover_templates = {
        "falling_city": "The city that pulled OTIF down most was %s, %s.",
        "falling_customer": "The heaviest loss at one customer was at %s, %s.",
        "rising_city": "The city that lifted OTIF most was %s, %s.",
        "rising_customer": "The largest gain at one customer was at %s, %s.",
    }
    return F.concat_ws(
        " ",
        _conditional_sentence(
            "otif_lines < total_order_lines",
            "Of the lines that missed, %s were late or undelivered, %s were short and %s were both.",
            format_percent(f"(in_full_lines - otif_lines) / {non_otif_count_sql}"),
            format_percent(f"(on_time_lines - otif_lines) / {non_otif_count_sql}"),
            format_percent(
                f"(total_order_lines - on_time_lines - in_full_lines + otif_lines) / {non_otif_count_sql}"
            ),
        ).otherwise("No line missed."),
        _conditional_sentence(
            "abs(otif_change) >= 0.0005 AND on_time_change <> in_full_change",
            "The %s most likely comes from %s.",
            F.expr("IF(otif_change > 0, 'rise', 'fall')"),
            F.expr(
                "IF((on_time_change > in_full_change) = (otif_change > 0), 'punctuality', 'product availability')"
            ),
        ),
        *(
            _conditional_sentence(
                f"{mover_col} IS NOT NULL",
                template,
                f"{mover_col}.name",
                format_rate_change(f"{mover_col}.otif_change"),
            )
            for mover_col, template in mover_templates.items()
        ),
    )


def monthly_narratives(
    lines: DataFrame, customers: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return one row per month with its key metrics and ``narrative`` text."""
    return _compute_monthly_metrics(
        materialize(_aggregate_customer_months(lines, customers, targets))
    ).select(
        "month",
        "total_order_lines",
        "otif_pct",
        F.expr("CAST(otif_change AS DECIMAL(10,4)) AS otif_change"),
        F.col("below_otif").alias("customers_below_target"),
        F.concat_ws(
            "\n\n", _movement_paragraph(), _gap_paragraph(), _reason_paragraph()
        ).alias("narrative"),
    )


def executive_narrative(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each month's KPI changes, target gaps and likely causes in a few paragraphs."""
    inputs = Inputs(spark, source)
    return monthly_narratives(inputs.lines(), inputs.customers(), inputs.targets())
