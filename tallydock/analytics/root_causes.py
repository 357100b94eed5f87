"""Find the combinations of city, chain, product, week and promised lead time that best explain OTIF misses.

Lines are aggregated once into cells, which are searched level by level, adding one factor at a time. The most
statistically significant combination is selected, its lines are subtracted from all counts, and the search repeats on
the remainder. This avoids reporting an underperforming chain again under its city, or once for each of its products.

A refinement has no more misses than its parent combination and at best contains only misses, which bounds its score.
A combination is refined only if that upper bound beats the best known score, so pruning never discards the optimum.
"""

import math
import operator
from bisect import bisect_left
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.ratios import rate
from tallydock.functions.service import LEAD_DAYS, sum_columns
from tallydock.model.inputs import Inputs
from tallydock.operators.joins import KeySet, fits_broadcast, join_dimension
from tallydock.sources.files import materialize

FACTORS = ("city", "chain", "product_id", "week", "lead_days")

# Significance threshold for a root cause. Across millions of combinations, the ratio reaches 15 by chance alone.
MIN_LOG_LIKELIHOOD_RATIO = 20

# Combinations are expanded in this order. High-cardinality factors come first because they prune the most.
_FACTOR_BITS = {
    factor: 1 << i
    for i, factor in enumerate(("product_id", "chain", "week", "city", "lead_days"))
}
_MASKED_FACTOR_EXPRS = [
    f"IF(chosen & {_FACTOR_BITS[factor]} > 0, {factor}, NULL)" for factor in FACTORS
]
_COUNT_COLUMNS = ("n_lines", "misses")
_SEARCH_MARGIN = 8


def _aggregate_by_factors(lines: DataFrame, customers: DataFrame) -> DataFrame:
    features = lines.selectExpr(
        "customer_id",
        "trim(product_id) AS product_id",
        "trunc(order_placement_date, 'week') AS week",
        f"{LEAD_DAYS} AS lead_days",
        "1L AS n_lines",
        "IF(otif, 0L, 1L) AS misses",
    )
    if not fits_broadcast(customers):
        features = features.groupBy(
            "customer_id", "product_id", "week", "lead_days"
        ).agg(*sum_columns(*_COUNT_COLUMNS))
    enriched = join_dimension(
        features, customers, "customer_id", "city", "customer_name AS chain"
    )
    return enriched.groupBy(*FACTORS).agg(*sum_columns(*_COUNT_COLUMNS))


def _expand_combinations(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per later non-null factor, adding that factor to the ``chosen`` bitmask."""
    next_masks = ", ".join(
        f"IF({bit} > chosen AND {name} IS NOT NULL, chosen + {bit}, 0)"
        for name, bit in _FACTOR_BITS.items()
    )
    return cells.selectExpr(
        *FACTORS, *_COUNT_COLUMNS, f"explode(array({next_masks})) AS chosen"
    ).where("chosen > 0")


def _aggregate_combinations(cells: DataFrame) -> DataFrame:
    """Sum lines and misses per combination of ``chosen`` factor values. Null acts as a wildcard."""
    masked_factors = (
        F.expr(f"{expr} AS {factor}")
        for expr, factor in zip(_MASKED_FACTOR_EXPRS, FACTORS)
    )
    return cells.groupBy("chosen", *masked_factors).agg(*sum_columns(*_COUNT_COLUMNS))


def _filter_by_combinations(cells: DataFrame, combinations: DataFrame) -> DataFrame:
    """Keep the cells whose ``chosen`` factor values match one of the combinations."""
    join_key = F.expr(
        f"xxhash64(chosen, {', '.join(_MASKED_FACTOR_EXPRS)}) AS combination"
    )
    return KeySet(combinations.select(join_key), ["combination"]).among(
        cells.select("*", join_key)
    )


def _search(cells: DataFrame, depth: int, min_misses: int) -> DataFrame:
    """Return every combination of up to ``depth`` factors with at least ``min_misses`` misses."""
    frontier = cells.withColumn("chosen", F.lit(0))
    levels = []
    while len(levels) < depth and not (levels and levels[-1].isEmpty()):
        frontier = _expand_combinations(frontier)
        levels.append(
            materialize(
                _aggregate_combinations(frontier).where(F.col("misses") >= min_misses)
            )
        )
        frontier = _filter_by_combinations(frontier, levels[-1])
    return reduce(DataFrame.union, levels)


def _subtract_cell_counts(candidates: DataFrame, cells: DataFrame) -> DataFrame:
    """Subtract the cells' counts from the matching candidates, dropping candidates left with no misses."""
    masks = [row.chosen for row in candidates.select("chosen").distinct().collect()]
    removed = _aggregate_combinations(
        _filter_by_combinations(
            cells.withColumn("chosen", F.explode(F.lit(masks))), candidates
        )
    )
    signed_counts = candidates.union(
        removed.selectExpr("chosen", *FACTORS, "-n_lines", "-misses")
    )
    return (
        signed_counts.groupBy("chosen", *FACTORS)
        .agg(*sum_columns(*_COUNT_COLUMNS))
        .where("misses > 0")
    )


def _log_likelihood_sql(misses: str, lines: str) -> str:
    """Build the SQL expression for the log-likelihood of a group's outcomes under its own miss rate."""
    terms = [
        f"IF({n} > 0, {n} * ln({n} / ({lines})), 0)"
        for n in (f"({misses})", f"({lines} - ({misses}))")
    ]
    return f"({' + '.join(terms)})"


def _min_required_misses(target_ratio: float, n_lines: int, n_misses: int) -> int:
    """Return a lower bound on the misses a combination needs to reach a log-likelihood ratio, given the totals."""

    def log_likelihood(n_removed: int) -> float:
        return sum(
            n * math.log(n / (n_lines - n_removed))
            for n in (n_misses - n_removed, n_lines - n_misses)
            if n
        )

    min_misses = bisect_left(
        range(n_misses + 1),
        target_ratio,
        key=lambda k: log_likelihood(k) - log_likelihood(0),
    )
    # Subtract one to guard against rounding error.
    return max(min_misses - 1, 1)


def _select_top_candidate(
    candidates: DataFrame, n_lines: int, n_misses: int
) -> DataFrame:
    """Return the significant candidate with the highest log-likelihood ratio, given the unexplained lines' totals."""
    other_lines = f"{n_lines}L - n_lines"
    other_misses = f"{n_misses}L - misses"
    split_log_likelihood = f"{_log_likelihood_sql('misses', 'n_lines')} + {_log_likelihood_sql(other_misses, other_lines)}"
    scored = candidates.withColumns(
        {
            "miss_rate": rate("misses", "n_lines"),
            "miss_rate_elsewhere": rate(other_misses, other_lines),
            "excess_misses": F.expr(
                f"misses - n_lines * try_divide({other_misses}, {other_lines})"
            ),
            "evidence": F.expr(
                f"{split_log_likelihood} - {_log_likelihood_sql(f'{n_misses}L', f'{n_lines}L')}"
            ),
        }
    )
    significant = scored.where(
        f"excess_misses > 0 AND evidence >= {MIN_LOG_LIKELIHOOD_RATIO}"
    )
    return materialize(
        significant.orderBy(F.desc("evidence"), F.bit_count("chosen"), *FACTORS)
        .limit(1)
        .drop("chosen")
    )


def find_root_causes(
    lines: DataFrame, customers: DataFrame, products: DataFrame, count: int, depth: int
) -> DataFrame:
    """Return up to ``count`` root causes, strongest first. Each row's metrics exclude lines covered by earlier rows."""
    unexplained = materialize(_aggregate_by_factors(lines, customers))
    lines_left, misses_left = unexplained.selectExpr(
        *(f"zeroifnull(sum({name}))" for name in _COUNT_COLUMNS)
    ).collect()[0]
    total_misses, causes = misses_left, []
    candidates = _search(unexplained, 1, 1)
    min_support = math.inf
    for rank in range(1, count + 1):
        top_candidate = _select_top_candidate(candidates, lines_left, misses_left)
        cause = top_candidate.first()
        min_misses = _min_required_misses(
            cause.evidence if cause else MIN_LOG_LIKELIHOOD_RATIO,
            lines_left,
            misses_left,
        )
        if min_misses < min_support:
            # Search with a lower threshold than needed, so later, weaker causes can usually reuse these candidates.
            min_support = max(
                min_misses // _SEARCH_MARGIN,
                _min_required_misses(MIN_LOG_LIKELIHOOD_RATIO, lines_left, misses_left),
            )
            candidates = _search(unexplained, depth, min_support)
            top_candidate = _select_top_candidate(candidates, lines_left, misses_left)
            cause = top_candidate.first()
        causes.append(top_candidate.select(F.lit(rank).alias("row_position"), "*"))
        if cause is None or rank == count:
            break
        matches_cause = reduce(
            operator.and_,
            (F.col(f).eqNullSafe(cause[f]) for f in FACTORS if cause[f] is not None),
        )
        candidates = materialize(
            _subtract_cell_counts(candidates, unexplained.where(matches_cause))
        )
        unexplained = unexplained.where(~matches_cause)
        lines_left = lines_left - cause.n_lines
        misses_left = misses_left - cause.misses
    enriched = join_dimension(
        reduce(DataFrame.union, causes), products, "product_id", "product_name"
    )
    leading_cols = ["row_position", *FACTORS, "product_name"]
    reordered = enriched.selectExpr(
        *leading_cols, f"* EXCEPT ({', '.join(leading_cols)})"
    )
    return reordered.withColumn(
        "share_of_misses", rate("misses", f"{total_misses}L")
    ).orderBy("row_position")


def otif_root_causes(
    spark: SparkSession, source: str, count: int = 5, depth: int = len(FACTORS)
) -> DataFrame:
    """Return the factor combinations that best explain OTIF misses. By default, any number of factors may be combined."""
    inputs = Inputs(spark, source)
    return find_root_causes(
        inputs.lines(), inputs.customers(), inputs.products(), count, depth
    )
