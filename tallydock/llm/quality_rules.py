"""Quality filtering with interpretable rules that are learned from labels and run as plain SQL."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.decision_lists import DecisionList, Examples, learn_decision_list
from tallydock.llm.text_statistics import RATIOS, with_statistics

MAX_EXAMPLES = 20_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> DecisionList:
    """Learn quality rules from at most ``max_examples`` labelled documents, sampled by id hash.

    A label of 1 or true means keep. Null labels and ids are ignored, and conflicting labels resolve to negative.
    If there are no labelled documents, the rules keep everything.
    """
    labels_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("boolean").alias("good")
    ).dropna()
    sample_df = (
        labels_df.groupBy("id")
        .agg(F.min("good").alias("good"))
        .orderBy(F.xxhash64("id"))
        .limit(max_examples)
    )
    texts_df = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    features_df = with_statistics(texts_df.join(F.broadcast(sample_df), "id")).select(
        "id", "good", *RATIOS
    )
    rows = features_df.orderBy(F.xxhash64("id"), *RATIOS).limit(max_examples).collect()
    features = {name: np.array([row[name] for row in rows]) for name in RATIOS}
    return learn_decision_list(
        Examples(features, np.array([row.good for row in rows], bool))
    )


def evaluate_quality(
    documents: DataFrame,
    rules: DecisionList,
    *,
    text_column: str = "text",
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add text statistics and the ``base_failed``, ``kept`` and ``reason`` columns, without a shuffle.

    A text fails the base checks if it has fewer than ``min_words`` words (including null and empty texts), or if more
    than ``max_repeat_percent`` of its words are in repeated trigrams. The remaining texts are classified by ``rules``.
    Rows are evaluated independently, regardless of id. Existing columns with the same names are overwritten.
    """
    base_failed = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    return with_statistics(documents, text_column).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & rules.verdict(),
            "reason": F.when(base_failed, "too short or repetitive").otherwise(
                rules.reason()
            ),
        }
    )


def filter_quality(
    documents: DataFrame, rules: DecisionList, *, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged."""
    nested_df = documents.select(
        F.struct("*").alias("original"), F.col(text_column).alias("text")
    )
    return evaluate_quality(nested_df, rules).where("kept").select("original.*")
