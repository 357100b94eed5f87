"""Exact co-occurrence counts for item pairs that are marked together in multiple baskets.

Pairs in narrow baskets are enumerated and partially aggregated before the shuffle. This is quadratic in basket size,
so wide baskets (over 1,000 items by default) use bitmasks instead: each item has one mask for the wide baskets that
contain it and one for those that mark it. Only pairs marked together at least once are counted against the masks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.service import sum_columns
from tallydock.operators.joins import skew_aware_join, choose_join_strategy
from tallydock.operators.running import assign_range_blocks, add_running_totals
from tallydock.sources.files import materialize

MAX_NARROW_BASKET_SIZE = 1000

PAIR_COLUMNS = ("item_a", "item_b")
COUNT_COLUMNS = ("together", "a_marked", "b_marked", "both_marked")

_ITEMS_PER_SLICE = 256


def _generate_narrow_pairs(items: DataFrame) -> DataFrame:
    """Return one row per item pair per narrow basket, with its contribution to each count."""
    return (
        items.groupBy("basket")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(item, CAST(marked AS INT) AS mark))) AS contents"
            )
        )
        .selectExpr("contents", "posexplode(contents) AS (earlier, b)")
        .selectExpr("b", "explode(slice(contents, 1, earlier)) AS a")
        .selectExpr("a.item", "b.item", "1", "a.mark", "b.mark", "a.mark * b.mark")
        .toDF(*PAIR_COLUMNS, *COUNT_COLUMNS)
    )


def _get_wide_baskets(items: DataFrame, max_narrow_size: int) -> DataFrame:
    """Return baskets larger than ``max_narrow_size``, numbered in ascending order of marked item count."""
    basket_sizes = items.groupBy("basket").agg(
        F.expr("count(*) AS width"), F.expr("count_if(marked) AS n_marked")
    )
    wide_baskets = basket_sizes.where(F.col("width") > max_narrow_size).drop("width")
    order_by = ["n_marked", "basket"]
    return add_running_totals(
        assign_range_blocks(wide_baskets, order_by), order_by, {"number": "1L"}
    )


def _generate_wide_candidates(wide_items: DataFrame) -> DataFrame:
    """Return a superset of the pairs marked together in at least two wide baskets.

    Such a pair must co-occur before either item's last basket, so each item's last basket is skipped and the basket
    with the most marked items generates no pairs. The self-join on the remaining baskets is salted to reduce skew.
    """
    marked = wide_items.where("marked")
    last_baskets = marked.groupBy("item").agg(F.expr("max(number) AS last_number"))
    prefixes = skew_aware_join(marked, last_baskets, ["item"]).where(
        "number < last_number"
    )
    num_buckets = f"ceil(n_marked / {_ITEMS_PER_SLICE})"
    left = prefixes.selectExpr(
        "number", "item AS item_a", f"pmod(xxhash64(item), {num_buckets}) AS slice"
    )
    right = prefixes.selectExpr(
        "number", "item AS item_b", f"explode(sequence(0L, {num_buckets} - 1)) AS slice"
    )
    return (
        left.join(right, ["number", "slice"])
        .where("item_a < item_b")
        .selectExpr(*PAIR_COLUMNS, "true AS is_lead")
    )


def _add_wide_counts(pairs: DataFrame, wide_items: DataFrame) -> DataFrame:
    """Add the wide baskets' contribution to each pair's counts, using bitmasks of 64 baskets per word."""
    basket_bit = "shiftleft(1L, CAST(number % 64 AS INT))"
    masks = wide_items.groupBy("item", F.expr("number DIV 64 AS word")).agg(
        F.expr(f"bit_or({basket_bit}) AS held"),
        F.expr(f"bit_or(IF(marked, {basket_bit}, 0L)) AS marks"),
    )
    join_fn = choose_join_strategy(masks)
    with_a_masks = join_fn(
        pairs, masks.toDF("item_a", "word", "held_a", "marks_a"), ["item_a"], "left"
    )
    with_both_masks = join_fn(
        with_a_masks,
        masks.toDF("item_b", "word", "held_b", "marks_b"),
        ["item_b", "word"],
        "left",
    )
    intersections = (
        "held_a & held_b",
        "marks_a & held_b",
        "held_a & marks_b",
        "marks_a & marks_b",
    )
    return with_both_masks.groupBy(*PAIR_COLUMNS).agg(
        *(
            F.expr(
                f"zeroifnull(max({name})) + zeroifnull(sum(bit_count({intersection}))) AS {name}"
            )
            for name, intersection in zip(COUNT_COLUMNS, intersections)
        )
    )


def count_marked_pairs(
    items: DataFrame, max_narrow_size: int = MAX_NARROW_BASKET_SIZE
) -> DataFrame:
    """Return co-occurrence counts for item pairs marked together in at least two baskets.

    Expects distinct rows of ``basket``, ``item`` and ``marked``. ``together`` is the number of baskets containing both
    items, and the other counts are restricted to those baskets. ``max_narrow_size`` only affects performance.
    """
    items = materialize(items)
    wide_baskets = materialize(_get_wide_baskets(items, max_narrow_size))
    if wide_baskets.isEmpty():
        return (
            _generate_narrow_pairs(items)
            .groupBy(*PAIR_COLUMNS)
            .agg(*sum_columns(*COUNT_COLUMNS))
            .where("both_marked >= 2")
        )
    join_fn = choose_join_strategy(wide_baskets)
    wide_items = materialize(
        join_fn(items, wide_baskets, ["basket"], "inner").drop("basket")
    )
    candidates = (
        _generate_narrow_pairs(join_fn(items, wide_baskets, ["basket"], "anti"))
        .unionByName(_generate_wide_candidates(wide_items), allowMissingColumns=True)
        .groupBy(*PAIR_COLUMNS)
        .agg(*sum_columns(*COUNT_COLUMNS), F.expr("bool_or(is_lead) AS is_lead"))
        .where("both_marked > 0 OR is_lead")
    )
    return _add_wide_counts(candidates, wide_items).where("both_marked >= 2")
