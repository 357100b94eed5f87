import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from tallydock.llm.katz import ORDER, KatzModel
from tallydock.llm.katz_tables import NgramPartition, good_turing_discounts
from tallydock.llm.queries import katz_scores
from tests.llm.support import documents_in, to_dataframe, generate_text


def tokenize(text: str) -> list:
    return [*text.encode().lower().split(), "end"]


def extract_ngrams(text: str, order: int) -> list[tuple]:
    padded = ["start"] * (order - 1) + tokenize(text)
    return list(zip(*(padded[i:] for i in range(order))))


def build_reference_scorer(texts: list[str], order: int):
    """Build a dictionary-based reference implementation of Katz backoff scoring."""
    counts_by_context = defaultdict(dict)
    discounts = {}
    for n in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text, n))
        discounts[n - 1] = good_turing_discounts(Counter(counts.values()))
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def discounted_probabilities(context: tuple) -> dict:
        counts = counts_by_context[context]
        discounted_counts = {
            word: count * discounts[len(context)][min(count, 6)]
            for word, count in counts.items()
        }
        total = sum(counts.values()) + (discounted_counts == counts)
        return {word: count / total for word, count in discounted_counts.items()}

    @cache
    def backoff_weight(context: tuple) -> float:
        lower_order_mass = (
            sum(
                probability((*context[1:], word))
                for word in discounted_probabilities(context)
            )
            if context
            else 0
        )
        return (1 - sum(discounted_probabilities(context).values())) / (
            1 - lower_order_mass
        )

    def probability(ngram: tuple) -> float:
        return (
            discounted_probabilities(ngram[:-1]).get(ngram[-1])
            or backoff_weight(ngram[:-1]) * probability(ngram[1:])
            if ngram
            else 1.0
        )

    return lambda text: sum(
        math.log10(probability(ngram)) for ngram in extract_ngrams(text, order)
    )


TRAINING_DOCUMENTS = [
    (i, f"{generate_text(i % 90, 100)} of the same old {generate_text(-i, 5)} of the")
    for i in range(100)
]


@pytest.fixture(scope="module")
def scattered(spark):
    """Fit a model with many partitions, contexts split across partitions, and most words outside the broadcast vocabulary."""
    return KatzModel.fit(
        to_dataframe(spark, TRAINING_DOCUMENTS),
        partition_tokens=1500,
        frequent_words=100,
    )


def test_scores_match_reference_implementation(spark, corpus):
    documents = documents_in(corpus)
    rows = [
        (id_, id_ is not None and zlib.crc32(str(id_).encode()) % 5 == 1, text)
        for id_, text in documents
    ]
    training_texts = [text for _, held_out, text in rows if not held_out]
    counts = Counter(token for text in training_texts for token in tokenize(text))
    score = build_reference_scorer(training_texts, ORDER)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for id_, held_out, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                id_,
                held_out,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                unigram_score,
                score(text),
            )
        )
    actual = sorted(katz_scores(spark, corpus).collect(), key=lambda row: str(row[:5]))
    expected.sort(key=lambda row: str(row[:5]))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5:] for row in actual] == [
        pytest.approx(row[5:], rel=1e-9) for row in expected
    ]


def test_reloaded_model_scores_are_independent_of_partitioning(spark, scattered):
    texts = [
        TRAINING_DOCUMENTS[0][1],
        generate_text("new", 300),
        "of the never seen words of the same",
        "",
    ]
    scores_df = (
        KatzModel.load(spark, scattered.folder)
        .score(to_dataframe(spark, list(enumerate(texts))))
        .orderBy("doc_id")
    )
    expected = map(
        build_reference_scorer([text for _, text in TRAINING_DOCUMENTS], ORDER), texts
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        list(expected), rel=1e-9
    )
    assert all(
        table.partitions > 5 and len(table.spread) > 1 for table in scattered.tables[1:]
    )


def test_stored_probabilities_sum_to_one_per_context(scattered):
    partitions = [
        [
            NgramPartition(table, partition_id)
            for partition_id in range(table.partitions)
        ]
        for table in scattered.tables
    ]

    def compute_probabilities(ngrams: np.ndarray) -> np.ndarray:
        if not len(ngrams):
            return np.ones(ngrams.shape[1])
        result = compute_probabilities(ngrams[1:])
        partition_ids = scattered.tables[len(ngrams) - 1].partition_of(ngrams)
        for partition_id, partition in enumerate(partitions[len(ngrams) - 1]):
            partition_ngrams = np.ascontiguousarray(
                ngrams[:, partition_ids == partition_id]
            )
            stored_probs = partition.probabilities(partition_ngrams)
            backoff_probs = (
                partition.backoff_weights(partition_ngrams[:-1])
                * result[partition_ids == partition_id]
            )
            result[partition_ids == partition_id] = np.where(
                stored_probs, stored_probs, backoff_probs
            )
        return result

    unknown_id = -1
    word_ids = np.append(
        np.hstack([partition.grams for partition in partitions[0]]), unknown_id
    )
    for context in [
        (0, 0),
        (unknown_id, unknown_id),
        (unknown_id, 1),
        *partitions[-1][0].grams[:-1, ::60].T,
    ]:
        ngrams = np.vstack(
            [np.repeat(np.array(context)[:, None], len(word_ids), axis=1), word_ids]
        )
        assert compute_probabilities(ngrams).sum() == pytest.approx(1, abs=1e-12)


def test_discounts_match_hand_computed_values():
    # The Katz cutoff correction is 6 * 5 / 120 = 1/4, so the first factor is (2 * 40 / 120 - 1/4) / (3/4).
    factors = good_turing_discounts({1: 120, 2: 40, 3: 20, 4: 12, 5: 8, 6: 5})
    assert factors == pytest.approx([1, 5 / 9, 2 / 3, 11 / 15, 7 / 9, 2 / 3, 1])
    assert good_turing_discounts({}) == good_turing_discounts({1: 3}) == [1] * 7
