"""Compare the generic operators with brute-force implementations on skewed data."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallydock.operators.columns import add_missing_columns, retype_columns
from tallydock.operators.components import connected_components
from tallydock.operators.cooccurrence import count_marked_pairs
from tallydock.operators.intervals import aggregate_nearby_events
from tallydock.operators.joins import (
    KeySet,
    fits_broadcast,
    sliced_join,
    build_range_filter,
)
from tallydock.operators.keys import (
    KeyConstraintError,
    DuplicateKeyFilter,
    validate_primary_key,
)
from tallydock.operators.running import assign_range_blocks, add_grouped_running_totals
from tallydock.operators.skew import HotKeys
from tallydock.operators.upsert import upsert
from tallydock.sources.warehouse import Table, Warehouse
from tests.support import (
    LARGE_INPUT_CONF,
    assert_tables_equal,
    find_connected_components,
    rows_of,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows are exact duplicates of a single row."""
    df = spark.range(0, 3000, numPartitions=32).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id"
    )
    return df.selectExpr("id", "IF(id % 50 = 1, NULL, id % 200) AS key")


@pytest.fixture
def keyed(spark):
    return spark.range(0, 150).selectExpr("id AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_sliced_join_matches_regular_join(skewed, keyed, how):
    assert_tables_equal(
        sliced_join(skewed, keyed, ["key"], how, rows_per_slice=50),
        skewed.join(keyed, "key", how),
    )


def test_sliced_join_rejects_mismatched_join_key_types(skewed, keyed):
    with pytest.raises(TypeError):
        sliced_join(skewed, keyed.selectExpr("int(key) AS key"), ["key"])


def test_sliced_join_spreads_hot_key_across_partitions(with_settings, skewed, keyed):
    with with_settings(LARGE_INPUT_CONF):
        joined_rows = (
            sliced_join(skewed, keyed, ["key"], rows_per_slice=20)
            .select("key", F.spark_partition_id())
            .collect()
        )
    assert (
        max(
            Counter(
                partition_id for key, partition_id in joined_rows if key == 0
            ).values()
        )
        < 300
    )


def test_fits_broadcast_uses_actual_size_when_estimate_is_too_high(
    spark, with_settings
):
    wide_df = spark.range(5000).selectExpr(
        "id", "struct(repeat('x', 1000) || id) AS payload"
    )
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert fits_broadcast(wide_df.where("id % 1000 = 0"))
        assert not fits_broadcast(wide_df.where("id % 100 = 0"))


def test_fits_broadcast_rejects_large_table_with_small_compressed_files(
    spark, with_settings, tmp_path
):
    spark.range(0, 2000, 1, 1).selectExpr("repeat('x', 500) AS payload").write.parquet(
        str(tmp_path / "dense")
    )
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert not fits_broadcast(spark.read.parquet(str(tmp_path / "dense")))


@pytest.mark.parametrize(
    "wanted", ["false", "id % 4000 = 0", "id > 19000 OR id % 4000 = 0", "id % 7 = 0"]
)
def test_range_filter_keeps_all_matches_with_bounded_false_positives(spark, wanted):
    key_expr = "CASE id WHEN 0 THEN NULL WHEN 4000 THEN '' ELSE 'o-' || (100000 + id) END AS key"
    df = spark.range(20_000).selectExpr("id", key_expr)
    filtered_df = df.where(build_range_filter(df.where(wanted), "key"))
    match_count = df.where(wanted).count()
    assert (
        filtered_df.where(wanted).count() == match_count
        and filtered_df.count() <= 7 * match_count
    )


@pytest.mark.parametrize(("words", "most_mistaken"), [(1, 300), (1 << 20, 0)])
def test_duplicate_key_filter_has_no_false_negatives(spark, words, most_mistaken):
    duplicate_keys = [None, *range(9)]
    df = spark.createDataFrame(
        [(key,) for key in [None, *range(1000), *duplicate_keys]], "key int"
    )
    unique_df, possible_duplicates_df = DuplicateKeyFilter(df, ["key"], words).split(df)
    assert rows_of(unique_df.union(possible_duplicates_df)) == rows_of(df)
    assert not {key for (key,) in rows_of(unique_df)} & set(duplicate_keys)
    assert possible_duplicates_df.count() <= 2 * len(duplicate_keys) + most_mistaken


def test_key_set_matching_is_null_safe(spark):
    df = spark.createDataFrame([(1, None), (1, "a"), (None, None)], "x int, y string")
    keys = KeySet(df.where("y IS NULL"), ["x", "y"])
    assert rows_of(keys.among(df)) == [(1, None), (None, None)]
    assert rows_of(keys.outside(df)) == [(1, "a")]


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_null_and_duplicate_primary_keys_are_rejected(spark, keys):
    with pytest.raises(KeyConstraintError):
        validate_primary_key(
            spark.createDataFrame([(key,) for key in keys], "key int"),
            "key",
            "some_table",
        )


@pytest.mark.parametrize("hot_rows", [1, 100, 10_000])
def test_running_totals_are_independent_of_hot_key_threshold(
    spark, as_if_large, hot_rows
):
    rows = [
        ("hot" if position % 2 else f"g{position % 7}", position, (position * 37) % 101)
        for position in range(600)
    ]
    df = spark.createDataFrame(rows, "key string, at int, value int")
    result_df = add_grouped_running_totals(
        df, ["key"], ["at"], {"total": "value"}, {"lowest": "value"}, hot_rows
    )
    prefixes = {
        (key, position): [v for k, p, v in rows if k == key and p <= position]
        for key, position, _ in rows
    }
    expected = [
        (*row_key, sum(prefix), min(prefix))
        for row_key, prefix in sorted(prefixes.items())
    ]
    assert rows_of(result_df, "key", "at", "total", "lowest") == expected


def test_range_blocks_are_balanced_despite_key_skew(as_if_large, skewed):
    assert (
        max(
            Counter(
                rows_of(
                    assign_range_blocks(
                        skewed.withColumn("id", F.rand(1)), ["key", "id"]
                    ),
                    "block",
                )
            ).values()
        )
        < 600
    )


def test_sampling_detects_only_the_hot_key(spark):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, -1, id % 1000) AS key")
    [(key, estimated_count)] = rows_of(
        HotKeys(df, ["key"]).mark(df).dropna().distinct()
    )
    assert key == -1 and estimated_count == pytest.approx(100_000, rel=0.2)


@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_CONF])
def test_connected_components_on_path_star_and_random_graphs(
    spark, with_settings, settings
):
    rng = random.Random(3)
    path = list(itertools.pairwise(rng.sample(range(100), 100)))
    star = [(299, leaf) for leaf in range(100, 299)]
    edges = (
        path
        + star
        + [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
        + [(600, 600)]
    )
    with with_settings(settings):
        actual = rows_of(
            connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
    assert actual == sorted(
        (node, min(component))
        for component in find_connected_components(edges)
        for node in component - {min(component)}
    )


@pytest.mark.parametrize("narrow_width", [0, 4, 100])
def test_marked_pair_counts_are_independent_of_basket_size_threshold(
    spark, narrow_width
):
    rng = random.Random(5)
    basket_sizes = [rng.choice([1, 2, 3, 5, 8]) for _ in range(300)] + [40, 40, 35]
    baskets = [
        {item: rng.random() < 0.4 for item in rng.sample(range(40), size)}
        for size in basket_sizes
    ]
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for basket in baskets:
        for a, b in itertools.combinations(sorted(basket), 2):
            for i, increment in enumerate(
                [True, basket[a], basket[b], basket[a] and basket[b]]
            ):
                expected[a, b][i] += increment
    items = [
        (basket_id, item, marked)
        for basket_id, basket in enumerate(baskets)
        for item, marked in basket.items()
    ]
    result_df = count_marked_pairs(
        spark.createDataFrame(items, "basket int, item int, marked boolean"),
        narrow_width,
    )
    assert rows_of(result_df) == sorted(
        (*pair, *counts) for pair, counts in expected.items() if counts[3] >= 2
    )


def test_oversized_basket_is_not_exploded_into_pairs(spark):
    oversized_basket_df = spark.range(60_000).selectExpr(
        "-1L AS basket", "id AS item", "true AS marked"
    )
    two_item_baskets_df = spark.range(60_000).selectExpr(
        "id DIV 2 AS basket", "id AS item", "true AS marked"
    )
    assert rows_of(
        count_marked_pairs(oversized_basket_df.union(two_item_baskets_df))
    ) == [(a, a + 1, 2, 2, 2, 2) for a in range(0, 60_000, 2)]


@pytest.mark.parametrize("hot_rows", [100, 10_000])
def test_aggregate_nearby_events_uses_inclusive_bounds_and_deduplicates_probes(
    spark, as_if_large, hot_rows
):
    rng = random.Random(7)

    def random_timestamp():
        return datetime(2024, 3, 1) + timedelta(
            seconds=rng.randrange(60) * 5, microseconds=rng.choice([0, 0, 1, -1])
        )

    probes = {(rng.choice("aaabcd"), random_timestamp()) for _ in range(150)}
    events = [
        (rng.choice("aaabce"), random_timestamp(), rng.randrange(100))
        for _ in range(200)
    ]
    result_df = aggregate_nearby_events(
        spark.createDataFrame([*probes] * 2, "key string, moment timestamp_ntz"),
        spark.createDataFrame(events, "key string, moment timestamp_ntz, n long"),
        "key",
        "moment",
        10,
        ["n"],
        hot_rows,
    )
    events_by_probe = {
        p: [
            e
            for e in events
            if e[0] == p[0] and abs(e[1] - p[1]) <= timedelta(seconds=10)
        ]
        for p in probes
    }
    expected = [
        (*p, sum(e[2] for e in matches), min((e[1] for e in matches), default=None))
        for p, matches in events_by_probe.items()
    ]
    assert rows_of(result_df) == sorted(expected)


def test_upsert_moves_rows_between_partitions_without_rewriting_others(
    spark, warehouse
):
    table = Table("things", "key int, value string, month date", by_month=True)
    store = Warehouse(spark, warehouse)
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))

    def upsert_rows(*rows):
        with store.load() as load:
            upsert(
                load, table, spark.createDataFrame(list(rows), table.schema), ["key"]
            )
        return store.snapshot().folders(table, {"2024-02-01"})

    february_folders_before = upsert_rows(
        (1, "old", january), (2, "old", february), (3, "old", None)
    )
    february_folders_after = upsert_rows(
        (1, "new", march), (3, "new", march), (4, "new", None)
    )
    assert rows_of(store.read(table)) == [
        (1, "new", march),
        (2, "old", february),
        (3, "new", march),
        (4, "new", None),
    ]
    assert february_folders_after == february_folders_before


def test_adding_and_casting_columns_is_idempotent(spark):
    df = spark.createDataFrame([(1,)], "kept int")
    for _ in range(2):
        df = retype_columns(
            add_missing_columns(df, {"kept": "int", "added": "int"}),
            ["kept", "added"],
            "string",
        )
    assert df.dtypes == [("kept", "string"), ("added", "string")] and rows_of(df) == [
        ("1", None)
    ]
