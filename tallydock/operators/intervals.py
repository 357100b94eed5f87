"""Time-window aggregation of events without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.running import add_grouped_running_totals
from tallydock.operators.skew import HOT_KEY_ROW_THRESHOLD


def aggregate_nearby_events(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    tolerance_seconds: int,
    count_columns: Sequence[str],
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Aggregate the events that share a probe's key and fall within ``tolerance_seconds`` of its timestamp.

    Returns one row per distinct probe, with the sums of ``count_columns`` and the ``first_event`` timestamp.

    A range join would produce probes x events rows for a hot key. Instead, each probe's window boundaries are unioned
    with the events and running totals are computed in descending time order. A window's total is the running total
    at its start minus the one at its end, and its first event is the running minimum timestamp at its start.
    """
    tolerance = f"INTERVAL {tolerance_seconds} SECONDS"
    bounds = probes.selectExpr(
        key,
        time_col,
        f"stack(2, {time_col} + {tolerance}, -1, {time_col} - {tolerance}, 1) AS (at, side)",
    )
    event_points = events.selectExpr(
        key, f"{time_col} AS at", "0 AS side", *count_columns
    )
    timeline = bounds.unionByName(event_points, allowMissingColumns=True)
    sum_exprs = {f"later_{name}": f"zeroifnull({name})" for name in count_columns}
    min_exprs = {"next_event": "IF(side = 0, at, NULL)"}
    return (
        add_grouped_running_totals(
            timeline,
            [key],
            [F.desc("at"), "side"],
            sum_exprs,
            min_exprs,
            hot_key_threshold,
        )
        .where("side <> 0")
        .groupBy(key, time_col)
        .agg(
            *(
                F.expr(f"max(later_{name}) - min(later_{name}) AS {name}")
                for name in count_columns
            ),
            F.expr(
                f"min(next_event) FILTER (WHERE next_event <= {time_col} + {tolerance}) AS first_event"
            ),
        )
    )
