import numpy as np
from pyspark.sql import functions as F

from tallydock.llm.corpus import read_table
from tallydock.llm.decision_lists import (
    Condition,
    DecisionList,
    Examples,
    Rule,
    learn_decision_list,
)
from tallydock.llm.quality_rules import (
    filter_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tallydock.llm.queries import quality_verdicts
from tests.llm.support import (
    collect_row_counts,
    to_dataframe,
    make_edge_case_documents,
    generate_text,
    run_reference_sql,
)
from tests.support import assert_tables_equal

SYMBOL_RATIO_FILTER = DecisionList(
    (Rule((Condition("symbols_per_word", ">", 0.5),), False),), True
)


def test_text_counts_match_reference_sql(spark, corpus):
    results = quality_verdicts(spark, corpus).toArrow()
    assert_tables_equal(
        results.drop_columns(["kept", "reason"]),
        run_reference_sql(corpus, "text_counts"),
    )
    assert not any(row["kept"] for row in results.to_pylist() if row["base_failed"])


def test_rules_are_accurate_on_holdout_set(spark, sample):
    documents_df, labels_df = (
        read_table(spark, sample, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(documents_df, labels_df.where("doc_id % 3 > 0"))
    holdout_df = (
        evaluate_quality(documents_df, rules)
        .join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .where("n_words >= 50")
    )
    confusion = collect_row_counts(holdout_df, "quality", "kept")
    assert (
        confusion[1, True] > 50 * confusion[1, False]
        and confusion[0, False] > 5 * confusion[0, True]
    )


def test_learns_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    x, y, z, noise = rng.random((4, 4000))
    is_negative = (x > 0.7) & (y <= 0.4) | (z > 0.9)
    examples = Examples(
        {"x": x, "y": y, "z": z, "noise": noise},
        ~is_negative ^ (rng.random(4000) < 0.03),
    )
    model = learn_decision_list(examples)
    conjunctions = {
        frozenset(
            (cond.feature, cond.comparison, round(cond.threshold, 1))
            for cond in rule.conditions
        )
        for rule in model.rules
    }
    assert conjunctions == {
        frozenset({("x", ">", 0.7), ("y", "<=", 0.4)}),
        frozenset({("z", ">", 0.9)}),
    }
    assert model.default


def test_constant_features_produce_no_rules():
    examples = Examples({"x": np.ones(9)}, np.array([True, False, False] * 3))
    assert learn_decision_list(examples) == DecisionList((), False)


def test_first_matching_rule_applies_in_column_and_sql_expressions(spark):
    rules = DecisionList(
        (
            Rule((Condition("id", ">", 3.5),), True),
            Rule((Condition("id", ">", 1.5),), False),
        ),
        True,
    )
    results = (
        spark.range(0, 6, 2)
        .select(rules.verdict(), F.expr(rules.sql()), rules.reason())
        .collect()
    )
    assert list(map(tuple, results)) == [
        (True, True, "default"),
        (False, False, "id > 1.5"),
        (True, True, "id > 3.5"),
    ]


def test_ignores_null_labels_and_treats_conflicts_as_low_quality(spark):
    rows = [
        (i, generate_text(i, 60).replace(" ", " ## " if i < 6 else " "))
        for i in range(20)
    ]
    labels = [
        *((i, int(i >= 6)) for i in range(20)),
        *((i, 1) for i in range(6)),
        (7, None),
        (None, 0),
    ]
    rules = learn_quality_rules(
        to_dataframe(spark, rows),
        spark.createDataFrame(labels, "doc_id long, quality int"),
    )
    assert set(
        collect_row_counts(filter_quality(to_dataframe(spark, rows), rules), "doc_id")
    ) == {(i,) for i in range(6, 20)}


def test_filter_preserves_row_contents_without_shuffle_or_python_udf(spark):
    documents_df = to_dataframe(spark, make_edge_case_documents())
    filtered_df = filter_quality(documents_df, SYMBOL_RATIO_FILTER)
    assert (
        filtered_df.columns == documents_df.columns
        and collect_row_counts(filtered_df) < collect_row_counts(documents_df)
        and collect_row_counts(filtered_df, "doc_id")[10,] == 3
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not any(node in plan for node in ("Exchange", "Python", "InArrow"))
        and plan.count("sort_array") == 1
    )
