"""Detect gradual drift below target with a cumulative sum (CUSUM) chart of each customer's daily OTIF deficit."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.model.inputs import Inputs
from tallydock.model.lines import drop_null_months, trim_and_filter_ids
from tallydock.operators.joins import join_dimension

# Rates up to SLACK below target are tolerated. A further cumulative deficit of ALARM_THRESHOLD OTIF lines raises an alarm.
SLACK = Decimal("0.05")
ALARM_THRESHOLD = 10

# The CUSUM state holds the current run (the days since the score was last zero) and the runs that ended in an alarm.
_CUSUM_RUN_SCHEMA = "struct<alarm_date: date, score: decimal(38,6), since_date: date, run_lines: bigint>"
_CUSUM_STATE_SCHEMA = (
    f"struct<run: {_CUSUM_RUN_SCHEMA}, alarms: array<{_CUSUM_RUN_SCHEMA}>>"
)


def _update_cusum_state(
    state: Column, day: Column, tolerated_rate: Column, alarm_score: int
) -> Column:
    """Advance the CUSUM state by one day. A run ends when its score falls to zero or raises an alarm."""
    run = F.struct(
        day["placed"],
        F.zeroifnull(state["run"]["score"])
        + tolerated_rate * day["n_lines"]
        - day["n_otif"],
        F.coalesce(state["run"]["since_date"], day["placed"]),
        F.zeroifnull(state["run"]["run_lines"]) + day["n_lines"],
    ).cast(_CUSUM_RUN_SCHEMA)
    is_alarm = run["score"] >= alarm_score
    active_run = F.when((run["score"] > 0) & ~is_alarm, run)
    alarms = F.when(is_alarm, F.array_append(state["alarms"], run)).otherwise(
        state["alarms"]
    )
    return F.struct(active_run.alias("run"), alarms.alias("alarms"))


def detect_drift_alarms(
    lines: DataFrame, targets: DataFrame, slack: Decimal, alarm_score: int
) -> DataFrame:
    """Return one row per customer and day on which the cumulative deficit reached ``alarm_score`` and was reset.

    The score is floored at zero. Because an alarm resets it, a window function cannot compute it; instead it is
    folded over an array of each customer's daily totals, whose size is bounded by the number of calendar days.
    """
    histories = (
        trim_and_filter_ids(drop_null_months(lines), "customer_id")
        .groupBy("customer_id", F.col("order_placement_date").alias("placed"))
        .agg(F.expr("count(*) AS n_lines"), F.expr("count_if(otif) AS n_otif"))
        .groupBy("customer_id")
        .agg(
            F.expr("sort_array(collect_list(struct(placed, n_lines, n_otif))) AS days")
        )
    )
    with_targets = join_dimension(
        histories,
        targets.where("otif_target IS NOT NULL"),
        "customer_id",
        "otif_target",
        how="inner",
    )
    tolerated_rate = F.col("otif_target") - slack
    final_state = F.aggregate(
        "days",
        F.expr("struct(NULL, array())").cast(_CUSUM_STATE_SCHEMA),
        lambda state, day: _update_cusum_state(state, day, tolerated_rate, alarm_score),
    )
    alarms = with_targets.select("customer_id", F.inline(final_state["alarms"]))
    return alarms.withColumn("score", F.col("score").try_cast("decimal(18,6)"))


def otif_drift_alarms(
    spark: SparkSession,
    source: str,
    slack: Decimal = SLACK,
    alarm_score: int = ALARM_THRESHOLD,
) -> DataFrame:
    """Return alarms for customers whose OTIF is persistently below target, with the start date of each run."""
    inputs = Inputs(spark, source)
    return detect_drift_alarms(inputs.lines(), inputs.targets(), slack, alarm_score)
