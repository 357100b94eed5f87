"""Learn an ordered list of threshold rules by sequential covering and compile it to a Spark expression.

Each rule is grown on two thirds of the remaining examples by FOIL gain and pruned on the other third, as in
Cohen's "Fast Effective Rule Induction" (1995). The examples it covers are then removed from the training set.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPARISON_OPERATORS = {">": operator.gt, "<=": operator.le}


@dataclass(frozen=True)
class Condition:
    feature: str
    comparison: str
    threshold: float

    def holds_for(self, values):
        """Evaluate the condition on a NumPy array or Spark column of feature values."""
        return _COMPARISON_OPERATORS[self.comparison](values, self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    verdict: bool

    def applies(self) -> Column:
        return reduce(
            operator.and_,
            (
                condition.holds_for(F.col(condition.feature))
                for condition in self.conditions
            ),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules where the first match determines the prediction. A condition never matches a null value."""

    rules: tuple[Rule, ...]
    default: bool

    def _first_of(self, outcomes: Sequence, default_value) -> Column:
        case_expr = None
        for rule, outcome in zip(self.rules, outcomes):
            case_expr = (F if case_expr is None else case_expr).when(
                rule.applies(), outcome
            )
        return (
            F.lit(default_value)
            if case_expr is None
            else case_expr.otherwise(default_value)
        )

    def verdict(self) -> Column:
        return self._first_of([rule.verdict for rule in self.rules], self.default)

    def reason(self) -> Column:
        """Return a column with the text of the first matching rule, or ``"default"`` if none matches."""
        return self._first_of([str(rule) for rule in self.rules], "default")

    def sql(self) -> str:
        """Render the decision list as a SQL expression for review, version control or use with ``expr``."""
        when_clauses = "".join(
            f"\n  WHEN {rule} THEN {rule.verdict}" for rule in self.rules
        )
        return (
            f"CASE{when_clauses}\n  ELSE {self.default}\nEND"
            if self.rules
            else str(self.default)
        )


@dataclass(frozen=True)
class Examples:
    """Labelled training data: an array of finite values per feature, and the ground-truth labels."""

    features: dict[str, np.ndarray]
    verdicts: np.ndarray

    def __len__(self) -> int:
        return len(self.verdicts)

    def where(self, mask: np.ndarray) -> "Examples":
        return Examples(
            {name: values[mask] for name, values in self.features.items()},
            self.verdicts[mask],
        )

    def covered_by(self, conditions: Sequence[Condition]) -> np.ndarray:
        masks = (
            condition.holds_for(self.features[condition.feature])
            for condition in conditions
        )
        return reduce(operator.and_, masks, np.ones(len(self), bool))

    def right_and_wrong(self, rule: Rule) -> tuple[int, int]:
        is_correct = self.verdicts[self.covered_by(rule.conditions)] == rule.verdict
        return int(is_correct.sum()), int((~is_correct).sum())


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    candidates = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            x
            for x in candidates
            if abs(2 * x - low - high) <= (high - low) / 2 and x < high
        ),
        float(low),
    )


def _find_best_condition(examples: Examples, target_label: bool) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by the widest gap around the threshold."""
    is_positive = examples.verdicts == target_label
    best_condition, best_score = None, (0.0, np.inf)
    for name, values in examples.features.items():
        uniques, inverse = np.unique(values, return_inverse=True)
        if len(uniques) < 2:
            continue
        positives_below = np.bincount(inverse, is_positive).cumsum()[:-1]
        total_below = np.bincount(inverse).cumsum()[:-1]
        split_counts = {
            "<=": (positives_below, total_below),
            ">": (is_positive.sum() - positives_below, len(examples) - total_below),
        }
        gaps = np.diff(uniques) / values.std()
        for comparison, (positives, covered) in split_counts.items():
            gains = np.round(
                positives
                * np.log2(np.maximum(positives, 1) / covered / is_positive.mean()),
                9,
            )
            split = np.where(gains == gains.max(), gaps, -1).argmax()
            if (gains[split], gaps[split]) > best_score:
                best_condition = Condition(
                    name,
                    comparison,
                    _round_number_between(uniques[split], uniques[split + 1]),
                )
                best_score = gains[split], gaps[split]
    return best_condition


def _grow_rule(examples: Examples, target_label: bool) -> tuple[Condition, ...]:
    """Greedily add conditions until the rule covers no negative examples or no condition has a positive gain."""
    conditions = []
    while 0 < (examples.verdicts == target_label).sum() < len(examples) and (
        condition := _find_best_condition(examples, target_label)
    ):
        conditions.append(condition)
        examples = examples.where(examples.covered_by([condition]))
    return tuple(conditions)


def _prune_rule(
    conditions: tuple[Condition, ...], target_label: bool, holdout: Examples
) -> Rule:
    """Drop trailing conditions that do not improve the rule's accuracy on the holdout set."""
    candidates = (
        Rule(conditions[:length], target_label)
        for length in range(1, len(conditions) + 1)
    )
    best_rule = max(
        candidates, key=lambda rule: operator.sub(*holdout.right_and_wrong(rule))
    )
    tightest_bounds = {
        (condition.feature, condition.comparison): condition
        for condition in best_rule.conditions
    }
    return Rule(tuple(tightest_bounds.values()), target_label)


def _learn_next_rule(
    examples: Examples, target_label: bool, min_support: int, min_precision: float
) -> Rule | None:
    rank_in_class = np.where(
        examples.verdicts, examples.verdicts.cumsum(), (~examples.verdicts).cumsum()
    )
    holdout_mask = rank_in_class % 3 == 0
    conditions = _grow_rule(examples.where(~holdout_mask), target_label)
    if not conditions:
        return None
    holdout = examples.where(holdout_mask)
    rule = _prune_rule(conditions, target_label, holdout)
    n_correct, n_incorrect = examples.right_and_wrong(rule)
    passes_holdout = operator.ge(*holdout.right_and_wrong(rule))
    return (
        rule
        if passes_holdout
        and n_correct >= max(min_support, min_precision * (n_correct + n_incorrect))
        else None
    )


def learn_decision_list(
    examples: Examples, min_share: float = 0.001, min_precision: float = 0.75
) -> DecisionList:
    """Learn rules for the minority class, defaulting to the majority class (true if there are no examples).

    Learning stops at the first rule that correctly classifies fewer than two examples or ``min_share`` of them, has
    precision below ``min_precision``, or makes more incorrect than correct predictions on its holdout set.
    """
    default = bool(2 * examples.verdicts.sum() >= len(examples))
    min_support = max(2, round(min_share * len(examples)))
    rules = []
    while rule := _learn_next_rule(examples, not default, min_support, min_precision):
        rules.append(rule)
        examples = examples.where(~examples.covered_by(rule.conditions))
    return DecisionList(tuple(rules), default)
