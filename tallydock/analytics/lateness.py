"""Predict the probability that a newly placed order line is delivered late.

The model is a scorecard: the log-odds of lateness are an intercept plus one effect per factor. Factors are fitted
sequentially, each on the residual of the earlier ones and in a single aggregation. Effects are stored as DataFrames,
so there is no limit on the number of customers, and an unseen or null value contributes zero.
"""

import logging
import math
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.periods import REPORTING_DATE, month_start
from tallydock.functions.service import LEAD_DAYS, ON_TIME
from tallydock.model.inputs import Inputs
from tallydock.operators.joins import JoinFunction, choose_join_strategy
from tallydock.operators.running import assign_range_blocks, add_running_totals
from tallydock.sources.files import materialize

_log = logging.getLogger(__name__)

# Features known at order placement, each with its prior strength: the line count at which a raw effect is shrunk by half.
# The largest effects table comes last, so that fitting never has to join it.
FACTORS = {
    "lead_days": (LEAD_DAYS, 1000),
    "due_weekday": ("weekday(agreed_delivery_date)", 1000),
    "product": ("trim(product_id)", 1000),
    "customer": ("trim(customer_id)", 25),
}
HALF_LIFE_DAYS = 730

_MIN_WEIGHT = 1e-6
_MAX_LOG_ODDS = 12
_QUARTER_START = month_start(REPORTING_DATE, -2)


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _build_features(lines: DataFrame) -> DataFrame:
    factor_exprs = [f"{expr} AS {name}" for name, (expr, _) in FACTORS.items()]
    return lines.selectExpr(
        "order_line_id",
        "order_placement_date",
        *factor_exprs,
        f"int(NOT {ON_TIME}) AS late",
    )


@dataclass
class LatenessModel:
    """Scorecard model holding the training set's late delivery rate and an effects table per factor."""

    late_share: float
    effects: dict[str, tuple[DataFrame, JoinFunction]] = field(default_factory=dict)

    @classmethod
    def fit(cls, lines: DataFrame, before: date) -> "LatenessModel":
        """Fit the model on delivered lines placed before the given date, weighting recent lines more heavily."""
        train = _build_features(lines).where(
            (F.col("order_placement_date") < before) & F.isnotnull("late")
        )
        model = cls(
            train.selectExpr("(count_if(late = 1) + 1) / (count(*) + 2)").collect()[0][
                0
            ]
        )
        age_days = F.datediff(F.lit(before), "order_placement_date")
        weight = F.greatest(F.pow(0.5, age_days / HALF_LIFE_DAYS), F.lit(_MIN_WEIGHT))
        for name, (_, prior_lines) in FACTORS.items():
            expected = F.sum(weight * F.col("late_probability")) / F.sum(weight)
            observed = (F.sum(weight * F.col("late")) + prior_lines * expected) / (
                F.sum(weight) + prior_lines
            )
            fitted = (
                model._predict(train)
                .groupBy(name)
                .agg((_log_odds(observed) - _log_odds(expected)).alias("effect"))
            )
            effects = materialize(fitted.toDF(name, f"{name}_effect"))
            model.effects[name] = (effects, choose_join_strategy(effects))
        return model

    def _predict(self, features: DataFrame) -> DataFrame:
        log_odds = F.lit(math.log(self.late_share / (1 - self.late_share)))
        for name, (effects, join) in self.effects.items():
            features = join(features, effects, [name], "left")
            log_odds += F.zeroifnull(f"{name}_effect")
        clipped = F.least(
            F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS)
        )
        return features.withColumn("late_probability", 1 / (1 + F.exp(-clipped)))

    def score(self, lines: DataFrame) -> DataFrame:
        """Return each line's ``late_probability`` and its ``late`` label (1 or 0) where the outcome is known."""
        return self._predict(_build_features(lines)).select(
            "order_line_id", "late_probability", "late"
        )

    def quality(self, scored: DataFrame) -> DataFrame:
        """Return one row of metrics over the labelled lines: ROC AUC, log loss and a constant baseline's log loss."""

        def total_log_loss(probability: str) -> Column:
            return F.expr(f"-sum(ln(IF(late = 1, {probability}, 1 - {probability})))")

        per_score = materialize(
            scored.where("late IS NOT NULL")
            .groupBy("late_probability")
            .agg(
                F.expr("sum(double(late)) AS n_late"),
                F.expr("sum(1D - late) AS n_punctual"),
                total_log_loss("late_probability").alias("loss"),
                total_log_loss(f"{self.late_share!r}D").alias("constant_loss"),
            )
        )
        order_by = ["late_probability"]
        return add_running_totals(
            assign_range_blocks(per_score, order_by),
            order_by,
            {"punctual_so_far": "n_punctual"},
        ).selectExpr(
            "bigint(zeroifnull(sum(n_late + n_punctual))) AS judged_lines",
            "try_divide(sum(n_late * (punctual_so_far - n_punctual / 2)), sum(n_late) * sum(n_punctual)) AS roc_auc",
            "sum(loss) / sum(n_late + n_punctual) AS log_loss",
            "sum(constant_loss) / sum(n_late + n_punctual) AS constant_log_loss",
        )


def _fit_and_score(
    spark: SparkSession, source: str, cutoff: date
) -> tuple[LatenessModel, DataFrame]:
    lines = (
        Inputs(spark, source).hosted_lines().where("agreed_delivery_date IS NOT NULL")
    )
    model = LatenessModel.fit(lines, before=cutoff)
    return model, model.score(lines.where(F.col("order_placement_date") >= cutoff))


def late_delivery_risk(
    spark: SparkSession, source: str, cutoff: date = _QUARTER_START
) -> DataFrame:
    """Train on hosted lines placed before ``cutoff``, score those placed on or after it, and log evaluation metrics."""
    model, scored = _fit_and_score(spark, source, cutoff)
    _log.info("late delivery risk: %s", model.quality(scored).collect()[0].asDict())
    return scored.drop("late")


def late_delivery_risk_quality(
    spark: SparkSession, source: str, cutoff: date = _QUARTER_START
) -> DataFrame:
    """Evaluate the lateness model on the scored lines that have since been delivered."""
    model, scored = _fit_and_score(spark, source, cutoff)
    return model.quality(scored)
