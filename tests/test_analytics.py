"""Test estimates and models against brute-force results, error bounds and holdout months."""

import bisect
import itertools
import logging
import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallydock.analytics.demand import product_demand_errors, product_demand_forecast
from tallydock.analytics.effects import L2_PENALTY, TOLERANCE, customer_product_effects
from tallydock.analytics.lateness import late_delivery_risk, late_delivery_risk_quality
from tallydock.analytics.outlook import otif_forecast
from tallydock.analytics.root_causes import FACTORS, otif_root_causes
from tallydock.analytics.segments import customer_service_segments
from tallydock.analytics.shortages import shortage_incidents
from tallydock.analytics.summaries import (
    approx_distinct_rollup,
    approx_shortfall_quantiles,
)
from tallydock.model.inputs import Inputs
from tallydock.quality.samples import audit_sample, stratified_sample
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    LARGE_INPUT_CONF,
    assert_tables_equal,
    find_connected_components,
    line,
    rows_of,
    run_staging_sql,
    write_staging_tables,
)

TRIMMED_LINES_SQL = """SELECT * REPLACE (trim(customer_id, ' ') AS customer_id, trim(product_id, ' ') AS product_id)
    FROM clean_lines"""


@pytest.fixture(params=["odd", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(
    params=[("odd", {}), ("odd", LARGE_INPUT_CONF), ("sample", {})],
    ids=["odd", "unbroadcast", "sample"],
)
def folder_any_plan(request, with_settings):
    fixture_name, spark_conf = request.param
    with with_settings(spark_conf):
        yield request.getfixturevalue(fixture_name)


def query_order_lines(folder, select_list: str, clauses: str = ""):
    return run_staging_sql(
        folder, f"SELECT {select_list} FROM ({TRIMMED_LINES_SQL}) {clauses}"
    )


def test_approx_distinct_counts_are_within_tolerance_and_line_counts_are_exact(
    spark, folder
):
    approx_rows = rows_of(approx_distinct_rollup(spark, folder))
    exact_rows = rows_of(run_staging_sql(folder, "exact_distinct_rollup"))
    assert [row[:4] for row in approx_rows] == [row[:4] for row in exact_rows]
    approx, exact = (
        np.array([row[4:] for row in rows]) for rows in (approx_rows, exact_rows)
    )
    assert (abs(approx - exact) <= np.maximum(0.15 * exact, 3)).all() and not approx[
        exact == 0
    ].any()
    assert (
        (abs(approx - exact) <= np.maximum(0.05 * exact, 1)).mean(axis=0) >= 0.95
    ).all()


def test_shortfall_quantiles_are_observed_values_within_rank_error(spark, folder):
    shortfalls_sql = (
        "product_id, list_sort(list(order_qty - delivery_qty)) AS shortfalls"
    )
    shortfalls = dict(
        rows_of(
            query_order_lines(folder, shortfalls_sql, "WHERE NOT in_full GROUP BY 1")
        )
    )
    for product, count, *estimates, max_shortfall in rows_of(
        approx_shortfall_quantiles(spark, folder)
    ):
        values = shortfalls.pop(product)
        assert (count, max_shortfall) == (
            len(values),
            values[-1],
        ) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert bisect.bisect_left(values, estimate) <= (quantile + 0.01) * count + 1
            assert (
                bisect.bisect_right(values, estimate) >= (quantile - 0.01) * count - 1
            )
    assert not shortfalls


def test_audit_sample_is_uniform_weighted_and_deterministic(spark, folder):
    strata_sql = "SELECT month, otif, list_sort(list(order_line_id)) AS ids FROM hosted_lines GROUP BY ALL"
    strata = {
        (month, otif): ids
        for month, otif, ids in rows_of(run_staging_sql(folder, strata_sql))
    }
    sampled_rows = rows_of(audit_sample(spark, folder))
    draws_by_stratum = defaultdict(list)
    ranks = []
    for month, otif, draw_no, line_id, stratum_size, weight in sampled_rows:
        ids = strata[month, otif]
        assert stratum_size == len(ids) and weight == pytest.approx(
            stratum_size / min(stratum_size, 25)
        )
        draws_by_stratum[month, otif].append(draw_no)
        ranks.append((ids.index(line_id) + 0.5) / stratum_size)
    assert draws_by_stratum == {
        key: list(range(1, min(len(ids), 25) + 1)) for key, ids in strata.items()
    }
    assert (
        len({row[3] for row in sampled_rows}) == len(sampled_rows)
        and 0.45 < np.mean(ranks) < 0.55
    )
    reordered_df = (
        Inputs(spark, folder)
        .hosted_lines()
        .repartition(5)
        .sortWithinPartitions(F.desc("order_line_id"))
    )
    assert (
        rows_of(stratified_sample(reordered_df, 25, seed=1))
        == sampled_rows
        != rows_of(stratified_sample(reordered_df, 25, seed=2))
    )


def test_shortage_incidents_match_brute_force_connected_components(
    spark, folder_any_plan
):
    group_keys = "agreed_delivery_date, product_id"
    majority_short_sql = (
        "WHERE product_id IS NOT NULL GROUP BY ALL HAVING 2 * n_short > count(*)"
    )
    shortage_days = query_order_lines(
        folder_any_plan,
        f"{group_keys}, count(*) FILTER (NOT in_full) AS n_short",
        majority_short_sql,
    )
    short_counts = {
        (due_date, product): count
        for due_date, product, count in rows_of(shortage_days)
    }
    edges = [(node, node) for node in short_counts]
    edges += [
        ((due_date, product), (due_date - timedelta(1), product))
        for due_date, product in short_counts
    ]
    same_order_sql = "WHERE NOT in_full AND order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, 1"
    for due_date, products in rows_of(
        query_order_lines(
            folder_any_plan,
            "agreed_delivery_date, list(product_id) AS ids",
            same_order_sql,
        )
    ):
        edges += [((due_date, a), (due_date, b)) for a in products for b in products]
    expected = []
    for component in find_connected_components(
        edge for edge in edges if set(edge) <= short_counts.keys()
    ):
        incident_summary = (*min(component), max(component)[0], len(component))
        expected += [
            (product, due_date, short_counts[due_date, product], *incident_summary)
            for due_date, product in component
        ]
    assert rows_of(shortage_incidents(spark, folder_any_plan)) == sorted(expected)


def assert_effects_solve_the_ridge_problem(spark, folder):
    pair_counts_pdf = query_order_lines(
        folder,
        "customer_id, product_id, count(*) AS n, count(*) FILTER (otif IS NOT TRUE) AS misses",
        "WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL",
    ).to_pandas()
    entities = sorted(
        {
            (kind, key)
            for kind in ("customer", "product")
            for key in pair_counts_pdf[f"{kind}_id"]
        }
    )
    entity_index = {entity: i for i, entity in enumerate(entities)}
    overall_rate = pair_counts_pdf.misses.sum() / pair_counts_pdf.n.sum()
    gram = np.zeros((len(entities), len(entities)))
    misses = np.zeros(len(entities))
    for pair in pair_counts_pdf.itertuples():
        indices = [
            entity_index["customer", pair.customer_id],
            entity_index["product", pair.product_id],
        ]
        gram[np.ix_(indices, indices)] += pair.n
        misses[indices] += pair.misses
    effects = np.linalg.solve(
        gram + L2_PENALTY * np.eye(len(entities)),
        misses - overall_rate * gram.diagonal(),
    )

    result = rows_of(customer_product_effects(spark, folder))
    assert [row[:3] for row in result] == [
        (*entity, n) for entity, n in zip(entities, gram.diagonal())
    ]
    assert [float(row[3]) for row in result] == pytest.approx(
        misses / gram.diagonal(), abs=0.000051
    )
    assert [row[4] for row in result] == pytest.approx(
        overall_rate + effects, abs=TOLERANCE
    )


def test_effects_match_closed_form_ridge_solution(spark, folder_any_plan):
    assert_effects_solve_the_ridge_problem(spark, folder_any_plan)


@pytest.mark.parametrize("short_lines", [0, 3000])
def test_effects_converge_when_customers_share_no_products(spark, source, short_lines):
    disjoint_lines = [line()] * 5000 + [
        line(customer_id="8", product_id="p2", delivery_qty="1")
    ] * short_lines
    assert_effects_solve_the_ridge_problem(
        spark, write_staging_tables(source, stg_fact_order_line=disjoint_lines)
    )


def assert_valid_segments(spark, folder):
    segments_df = customer_service_segments(spark, folder)
    rates_sql = ", ".join(
        f"CAST((20000 * count(*) FILTER ({flag}) + count(*)) // (2 * count(*)) * 0.0001 AS DECIMAL(10,4)) AS {flag}_pct"
        for flag in ("on_time", "in_full")
    )
    min_lines_sql = "WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 20"
    expected = query_order_lines(
        folder,
        f"customer_id, count(*) AS total_order_lines, {rates_sql}",
        min_lines_sql,
    )
    assert_tables_equal(segments_df.drop("segment"), expected)

    segments_pdf = segments_df.toPandas()
    points = segments_pdf[["on_time_pct", "in_full_pct"]].astype(float)
    centroids = points.groupby(segments_pdf.segment).mean()
    assert list(centroids.index) == list(
        range(1, min(4, len(points.drop_duplicates())) + 1)
    )
    assert centroids.on_time_pct.is_monotonic_increasing
    sq_distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), segments_pdf.segment - 1
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.98
    quadrants = [points[axis] > points[axis].median() for axis in points]
    assert (
        assigned_sq_distances.sum()
        <= ((points - points.groupby(quadrants).transform("mean")) ** 2).values.sum()
        + 1e-12
    )


def test_segments_converge_and_are_no_worse_than_median_split(spark, folder):
    assert_valid_segments(spark, folder)


@pytest.mark.parametrize("late_lines", [[3], [3, 3, 7], [0, 0, 0, 0, 0, 1, 2, 9]])
def test_segments_use_all_possible_labels_with_duplicate_points(
    spark, source, late_lines
):
    lines = [
        line(
            customer_id=str(customer),
            **({"actual_delivery_date": None} if i < late_count else {}),
        )
        for customer, late_count in enumerate(late_lines)
        for i in range(21)
    ]
    assert_valid_segments(
        spark, write_staging_tables(source, stg_fact_order_line=lines)
    )


def test_lateness_model_beats_chance_on_holdout_and_reports_metrics(
    spark, sample, caplog
):
    with caplog.at_level(logging.INFO, "tallydock"):
        scores_pdf = late_delivery_risk(spark, sample).toPandas()
    labels_sql = "SELECT order_line_id, actual_delivery_date > agreed_delivery_date AS late FROM hosted_order_line"
    eval_pdf = scores_pdf.merge(
        run_staging_sql(sample, labels_sql).drop_null().to_pandas()
    )
    late_scores, on_time_scores = (
        eval_pdf.late_probability[eval_pdf.late == label].values
        for label in (True, False)
    )
    auc = np.mean(np.sign(late_scores[:, None] - on_time_scores) + 1) / 2
    log_loss = -(np.log(late_scores).sum() + np.log(1 - on_time_scores).sum()) / len(
        eval_pdf
    )

    (metrics,) = late_delivery_risk_quality(spark, sample).collect()
    assert auc >= 0.58 and log_loss < 0.98 * metrics.constant_log_loss
    assert metrics[:3] == pytest.approx((len(eval_pdf), auc, log_loss), abs=1e-9)
    assert "roc_auc" in caplog.text


def test_lateness_model_scores_every_holdout_line_without_label_leakage(
    spark, odd, source
):
    hosted_rows = generate_edge_case_tables()["hosted_order_line"]
    holdout_ids = {
        row[0]
        for row in hosted_rows
        if row[4] and row[4] >= date(2025, 10, 1) and row[5]
    }
    masked_rows = [
        (
            (*row[:6], None, row[7], None, None, None, None)
            if row[0] in holdout_ids
            else row
        )
        for row in hosted_rows
    ]
    scores_df = late_delivery_risk(spark, odd)
    assert [(key, 0 < probability < 1) for key, probability in rows_of(scores_df)] == [
        (key, True) for key in sorted(holdout_ids)
    ]
    assert_tables_equal(
        late_delivery_risk(
            spark, write_staging_tables(source, hosted_order_line=masked_rows)
        ),
        scores_df,
    )


def test_lateness_model_scores_without_training_data(spark, source):
    new_line = {
        "order_line_id": 1,
        "order_placement_date": date(2025, 11, 1),
        "agreed_delivery_date": date(2025, 11, 3),
    }
    assert rows_of(
        late_delivery_risk(
            spark, write_staging_tables(source, hosted_order_line=[new_line])
        )
    ) == [(1, 0.5)]


def test_demand_forecast_beats_baseline_and_reports_both_errors(spark, sample):
    forecast_pdf = (
        product_demand_forecast(spark, sample)
        .toPandas()
        .astype({"baseline_qty": float})
    )
    demand_pdf = query_order_lines(
        sample, "product_id, month, sum(order_qty)::DOUBLE AS demand", "GROUP BY ALL"
    ).to_pandas()
    eval_pdf = forecast_pdf.merge(demand_pdf, how="left").fillna(0)
    errors = [
        abs(eval_pdf[column] - eval_pdf.demand).sum()
        for column in ("forecast_qty", "baseline_qty")
    ]
    assert errors[0] < errors[1]
    reported_errors = (
        product_demand_errors(spark, sample)
        .selectExpr("sum(forecast_error)", "sum(baseline_error)")
        .first()
    )
    assert list(reported_errors) == pytest.approx(errors)


def test_forecasts_cover_all_training_entities_without_future_leakage(
    spark, odd, source
):
    future_lines = [
        line(order_placement_date="01-12-2025", customer_id=key, product_id=key)
        for key in ("7", "p1", "new")
    ]
    tables = generate_edge_case_tables()
    write_staging_tables(
        source,
        **tables
        | {"stg_fact_order_line": tables["stg_fact_order_line"] + future_lines * 50},
    )

    demand_forecast_df = product_demand_forecast(spark, odd)
    recent_demand_sql = "product_id, coalesce(sum(order_qty) FILTER (month >= DATE '2025-07-01'), 0) AS recent"
    recent_demand = query_order_lines(
        odd,
        recent_demand_sql,
        "WHERE month < DATE '2025-10-01' AND product_id IS NOT NULL GROUP BY 1",
    )
    assert [
        (*row[:3], 0 <= row[3] < float("inf")) for row in rows_of(demand_forecast_df)
    ] == [
        (product, date(2025, month, 1), (total / 3).quantize(Decimal("0.0001")), True)
        for product, total in rows_of(recent_demand)
        for month in (10, 11, 12)
    ]
    assert_tables_equal(product_demand_forecast(spark, source), demand_forecast_df)

    otif_forecast_df = otif_forecast(spark, odd)
    otif_count_sql = "count(*) FILTER (otif)"
    latest_otif = query_order_lines(
        odd,
        f"customer_id, CAST((20000 * {otif_count_sql} + count(*)) // (2 * count(*)) * 0.0001 AS DECIMAL(10,4)) AS last_otif_pct",
        """WHERE month < DATE '2025-12-01' AND customer_id IS NOT NULL GROUP BY customer_id, month
        QUALIFY month = max(month) OVER (PARTITION BY customer_id)""",
    )
    assert_tables_equal(
        otif_forecast_df.select("customer_id", "last_otif_pct"), latest_otif
    )
    for forecast, target, at_risk in rows_of(
        otif_forecast_df, "forecast_otif", "otif_target", "at_risk"
    ):
        assert 0 <= forecast <= 1 and at_risk == (
            None if target is None else forecast < target
        )
    assert_tables_equal(otif_forecast(spark, source), otif_forecast_df)


def test_otif_forecast_beats_last_month_and_overall_rate_baselines(spark, sample):
    forecast_pdf = (
        otif_forecast(spark, sample).toPandas().astype({"last_otif_pct": float})
    )
    otif_rate_sql = "count(*) FILTER (otif) / count(*) AS share"
    december_actuals = query_order_lines(
        sample,
        f"customer_id, count(*) AS n, {otif_rate_sql}",
        "WHERE month = DATE '2025-12-01' GROUP BY 1",
    )
    eval_pdf = forecast_pdf.merge(december_actuals.to_pandas())
    [(overall_rate,)] = rows_of(
        query_order_lines(
            sample,
            otif_rate_sql,
            "WHERE month < DATE '2025-12-01' AND customer_id IS NOT NULL",
        )
    )
    predictions = eval_pdf.forecast_otif, eval_pdf.last_otif_pct, overall_rate
    model_error, *baseline_errors = (
        (eval_pdf.n * (eval_pdf.share - prediction) ** 2).sum()
        for prediction in predictions
    )
    assert len(eval_pdf) >= 100 and model_error < min(baseline_errors)


def test_injected_root_causes_are_each_detected_once(spark, source):
    rng, lines = random.Random(11), []
    for _ in range(6000):
        customer = rng.randrange(12)
        product = rng.randrange(8)
        week = rng.randrange(6)
        lead_days = rng.randrange(1, 4)
        order_date = date(2024, 3, 4) + timedelta(weeks=week, days=rng.randrange(7))
        is_affected = customer % 4 == 1 or (product, week) == (3, 2)
        lines.append(
            line(
                customer_id=str(customer),
                product_id=f"p{product}",
                order_placement_date=f"{order_date:%d-%m-%Y}",
                agreed_delivery_date=f"{order_date + timedelta(lead_days):%d-%m-%Y}",
                actual_delivery_date=(
                    None
                    if rng.random() < (0.8 if is_affected else 0.1)
                    else "01-03-2024"
                ),
            )
        )
    customers = [
        (str(key), f"Chain {key % 4}", f"City {key % 3}", "USD") for key in range(12)
    ]
    write_staging_tables(
        source,
        stg_fact_order_line=lines,
        stg_dim_customers=customers,
        stg_dim_products=[("p3", "Milk")],
    )
    assert rows_of(
        otif_root_causes(spark, source), "row_position", *FACTORS, "product_name"
    ) == [
        (1, None, "Chain 1", None, None, None, None),
        (2, None, None, "p3", date(2024, 3, 18), None, "Milk"),
    ]


def test_three_factor_root_cause_is_detected_as_single_cause(spark, source):
    rng, lines = random.Random(5), []
    for _ in range(8000):
        customer = rng.randrange(12)
        product = rng.randrange(5)
        week = rng.randrange(4)
        is_missed = rng.random() < (
            0.9 if (customer % 3, product, week) == (1, 2, 3) else 0.1
        )
        order_date = f"{date(2024, 2, 5) + timedelta(weeks=week, days=rng.randrange(7)):%d-%m-%Y}"
        overrides = {
            "customer_id": str(customer),
            "product_id": f"p{product}",
            "order_placement_date": order_date,
        }
        lines.append(line(**overrides, delivery_qty="1" if is_missed else "10"))
    customers = [(str(key), f"Chain {key % 4}", f"City {key % 3}") for key in range(12)]
    causes_df = otif_root_causes(
        spark,
        write_staging_tables(
            source, stg_fact_order_line=lines, stg_dim_customers=customers
        ),
    )
    assert rows_of(causes_df, *FACTORS) == [
        ("City 1", None, "p2", date(2024, 2, 26), None)
    ]


def compute_max_log_likelihood_ratio(lines_pdf: pd.DataFrame) -> float:
    """Return the maximum log-likelihood ratio over all factor combinations, without pruning."""

    def log_likelihood(misses, total):
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(total, 1))
            for n in (misses, total - misses)
        )

    subsets = (
        list(subset)
        for size in range(1, 6)
        for subset in itertools.combinations(FACTORS, size)
    )
    misses, total = np.vstack(
        [lines_pdf.groupby(subset).missed.agg(["sum", "size"]) for subset in subsets]
    ).T
    split_log_likelihood = log_likelihood(misses, total) + log_likelihood(
        lines_pdf.missed.sum() - misses, len(lines_pdf) - total
    )
    return split_log_likelihood[
        misses / total > lines_pdf.missed.mean()
    ].max() - log_likelihood(lines_pdf.missed.sum(), len(lines_pdf))


def test_root_causes_exclude_lines_covered_by_earlier_causes(spark, folder):
    line_factors_sql = f"""SELECT city, customer_name AS chain, product_id, otif IS NOT TRUE AS missed,
        date_trunc('week', order_placement_date)::DATE AS week, agreed_delivery_date - order_placement_date AS lead_days
        FROM ({TRIMMED_LINES_SQL}) AS l LEFT JOIN customers AS c ON c.customer_id::VARCHAR = l.customer_id"""
    remaining_pdf = pd.DataFrame(run_staging_sql(folder, line_factors_sql).to_pylist())
    for cause in sorted(otif_root_causes(spark, folder).collect()):
        is_covered = np.logical_and.reduce(
            [remaining_pdf[f] == cause[f] for f in FACTORS if cause[f] is not None]
        )
        assert cause.evidence == pytest.approx(
            compute_max_log_likelihood_ratio(remaining_pdf)
        )
        assert (cause.n_lines, cause.misses) == (
            is_covered.sum(),
            remaining_pdf.missed[is_covered].sum(),
        )
        remaining_pdf = remaining_pdf[~is_covered]
        assert cause.miss_rate > cause.miss_rate_elsewhere
        assert float(cause.miss_rate_elsewhere) == pytest.approx(
            remaining_pdf.missed.mean(), abs=0.0001
        )
