"""Distributed training, storage and scoring for a Katz backoff language model.

The probability of a seen n-gram is its Good-Turing discounted count divided by its context count. For an unseen n-gram,
it is the context's backoff weight times the lower-order probability. The weights normalize every distribution to sum
to exactly one. The remaining unigram probability mass is assigned to the unknown word. No n-grams are pruned.
"""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.arrays import factorize, mix64, offsets_to_row_indices
from tallydock.llm.corpus import with_surrogate_key
from tallydock.llm.exchange import (
    CELL_SCHEMA,
    SHARD_ENTRIES,
    Exchange,
    compress_entries,
)
from tallydock.llm.katz_tables import (
    MAX_DISCOUNTED_COUNT,
    NgramPartition,
    NgramTable,
    good_turing_discounts,
    hash_ngrams,
)
from tallydock.llm.tasks import (
    Columns,
    map_blocks,
    map_partitions,
    choose_num_partitions,
)
from tallydock.llm.vocabulary import (
    WORD_COUNT_SCHEMA,
    MAX_FREQUENT_WORDS,
    START,
    Vocabulary,
    count_words,
)
from tallydock.sources.files import HadoopFileSystem, new_scratch_path
from tallydock.sources.scratch import Store, create_folder, scratch, stored

ORDER = 3
MAX_SALTED_CONTEXTS = 100_000

# Shuffle scores as fixed-point integers split into high and low parts: they compress well and sum order-independently.
_FIXED_POINT_UNIT = 2.0**-36
_SCORE_SPLIT_BASE = 1 << 24
_TYPICAL_TOKEN_COUNT = 1000
_COUNTS_SCHEMA = (
    "partition int, counts binary, common array<struct<gram: long, times: long>>, "
    "tally array<struct<context: long, level: long, grams: long, times: long>>"
)
_COVERED_MASS_SCHEMA = (
    "partition int, covered binary, spread array<struct<context: long, share: double>>"
)


def _merged(ngrams: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Deduplicate n-grams and append their summed counts as the last row."""
    group_ids, unique_indices = factorize(hash_ngrams(ngrams))
    return np.vstack(
        [
            ngrams.take(unique_indices, axis=1),
            np.bincount(group_ids, counts).astype(np.int64),
        ]
    )


def _send_counts(
    vocabulary: Vocabulary, table: NgramTable, block: pa.RecordBatch
) -> Columns:
    if table.order == 1:
        entries = np.array(
            [vocabulary.ids_of(block["word"].to_numpy()), block["count"].to_numpy()]
        )
    else:
        entries = _merged(vocabulary.ngrams(block["text"], table.order)[0])
    return table.exchange.send(entries, table.partition_of(entries[:-1]))


def _count_partition(
    table: NgramTable, common_from: int, number: int, arrived: np.ndarray
) -> Columns:
    """Aggregate a partition's counts, list its frequent n-grams and build a count histogram by salted context."""
    entries = _merged(arrived[:-1], arrived[-1])
    # Sort approximately by word ids and delta-encode the first id so that the stored columns compress well.
    truncated_ids = np.minimum(entries[:-1][:3], entries[:-1][:3] & 0xFFFFF | 0x100000)
    entries = entries.take(
        np.argsort(reduce(lambda key, ids: key << 21 | ids, truncated_ids)), axis=1
    )
    ngrams = entries[:-1]
    counts = entries[-1]
    n_levels = MAX_DISCOUNTED_COUNT + 3
    frequent_indices = np.flatnonzero(counts >= common_from)
    bins = (
        table.spread_index.get_indexer(hash_ngrams(ngrams[:-1])) + 1
    ) * n_levels + np.minimum(counts, n_levels - 1)
    n_distinct = np.bincount(bins)
    n_occurrences = np.bincount(bins, counts).astype(np.int64)
    return {
        "partition": [number],
        "counts": [
            compress_entries(np.vstack([np.diff(ngrams[0], prepend=0), entries[1:]]))
        ],
        "common": [
            list(
                zip(
                    hash_ngrams(ngrams[:, frequent_indices]).view(np.int64),
                    counts[frequent_indices],
                )
            )
        ],
        "tally": [
            [
                (i // n_levels - 1, i % n_levels, n_distinct[i], n_occurrences[i])
                for i in np.flatnonzero(n_distinct)
            ]
        ],
    }


def _store_ngram_counts(
    texts_df: DataFrame, vocabulary: Vocabulary, table: NgramTable
) -> tuple[NgramTable, list[int]]:
    """Write one order's counts. Return the table with its discounts, and the hot contexts to salt in the next order."""
    source_df = vocabulary.counts if table.order == 1 else texts_df
    cells = map_blocks(source_df, partial(_send_counts, vocabulary, table), CELL_SCHEMA)
    count_func = partial(
        _count_partition, table, vocabulary.n_tokens // (8 * table.partitions) + 1
    )
    partitions_df = table.exchange.gather(
        cells, table.order + 1, count_func, _COUNTS_SCHEMA
    )
    counts_df = stored(
        partitions_df, f"{table.folder}/counts", partition_by="partition"
    )
    histogram = (
        counts_df.select(F.inline("tally"))
        .groupBy("context", "level")
        .sum("grams", "times")
        .collect()
    )
    count_of_counts = Counter()
    for _, level, n_distinct, _ in histogram:
        count_of_counts[level] += n_distinct
    discounts = good_turing_discounts(count_of_counts)
    context_counts = [0.0] * len(table.spread)
    reserved_counts = [0.0] * len(table.spread)
    for context, level, _, n_occurrences in sorted(histogram):
        if context >= 0:
            context_counts[context] += n_occurrences
            reserved_counts[context] += n_occurrences * (
                1 - discounts[min(level, MAX_DISCOUNTED_COUNT + 1)]
            )
    hot_contexts = (
        counts_df.select(F.inline("common"))
        .orderBy(F.desc("times"), "gram")
        .limit(MAX_SALTED_CONTEXTS)
        .collect()
    )
    return replace(
        table,
        discounts=discounts,
        spread_seen=context_counts,
        spread_freed=reserved_counts,
    ), [row.gram for row in hot_contexts]


def _request_suffix_probabilities(
    table: NgramTable, lower: NgramTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for partition_id in (
        partition_id for batch in batches for partition_id in batch["id"].to_pylist()
    ):
        suffixes = NgramPartition(table, partition_id).grams[1:]
        unique_suffixes = suffixes.take(factorize(hash_ngrams(suffixes))[1], axis=1)
        suffix_ids = np.arange(unique_suffixes.shape[1])
        yield lower.exchange.send(
            [*unique_suffixes, suffix_ids, np.full_like(suffix_ids, partition_id)],
            lower.partition_of(unique_suffixes),
        )


def _lookup_suffix_probabilities(
    table: NgramTable, lower: NgramTable, number: int, chunks: Iterator[np.ndarray]
) -> Iterator[Columns]:
    partition = NgramPartition(lower, number)
    for requests in chunks:
        yield table.exchange.send(
            [requests[-2], partition.probabilities(requests[:-2]).view(np.int64)],
            requests[-1],
        )


def _sum_covered_mass(table: NgramTable, number: int, answers: np.ndarray) -> Columns:
    partition = NgramPartition(table, number)
    suffix_ids, unique_indices = factorize(hash_ngrams(partition.grams[1:]))
    probabilities = np.zeros(len(unique_indices))
    probabilities[answers[0]] = answers[1].view(np.float64)
    covered_mass = partition.per_context(probabilities[suffix_ids])
    salted_indices = np.flatnonzero(partition.spread_number >= 0)
    return {
        "partition": [number],
        "covered": [covered_mass.tobytes()],
        "spread": [
            list(
                zip(
                    partition.spread_number[salted_indices],
                    covered_mass[salted_indices],
                )
            )
        ],
    }


def _store_backoff_mass(
    spark: SparkSession, table: NgramTable, lower: NgramTable | None
) -> NgramTable:
    """Write, for each context, the probability mass that the ``lower`` table assigns to the words seen after it."""
    responses_df = spark.createDataFrame([], CELL_SCHEMA).limit(0)
    if lower:
        partition_ids_df = spark.range(0, table.partitions, 1, table.partitions)
        requests_df = map_partitions(
            partition_ids_df,
            partial(_request_suffix_probabilities, table, lower),
            CELL_SCHEMA,
        )
        responses_df = lower.exchange.stream(
            requests_df,
            partial(_lookup_suffix_probabilities, table, lower),
            CELL_SCHEMA,
        )
    covered_mass_df = table.exchange.gather(
        responses_df, 2, partial(_sum_covered_mass, table), _COVERED_MASS_SCHEMA
    )
    partial_sums_df = stored(
        covered_mass_df, f"{table.folder}/covered", "partition"
    ).select(F.inline("spread"))
    mass_by_context = dict(partial_sums_df.groupBy("context").sum("share").collect())
    return replace(
        table,
        spread_covered=[
            mass_by_context.get(context, 0.0) for context in range(len(table.spread))
        ],
    )


def _send_tokens(
    vocabulary: Vocabulary, table: NgramTable, block: pa.RecordBatch
) -> Columns:
    ngrams, offsets = vocabulary.ngrams(block["text"], table.order)
    return table.exchange.send(
        [*ngrams, block["key"].to_numpy()[offsets_to_row_indices(offsets)]],
        table.partition_of(ngrams),
    )


def _score_tokens(
    table: NgramTable,
    lower: NgramTable | None,
    home: Exchange,
    number: int,
    chunks: Iterator[np.ndarray],
) -> Iterator[Columns]:
    """Score seen n-grams. For unseen ones, apply the backoff weight, drop the first word and forward to ``lower``.

    Partial scores are summed per document and routed by document key through the ``home`` exchange.
    """
    partition = NgramPartition(table, number)
    for tokens in chunks:
        factors = partition.probabilities(tokens[:-1])
        unseen_indices = np.flatnonzero(factors == 0)
        backoff_tokens = tokens.take(unseen_indices, axis=1)
        factors[unseen_indices] = partition.backoff_weights(backoff_tokens[:-2])
        doc_indices, unique_indices = factorize(tokens[-1])
        keys = tokens[-1, unique_indices]
        neg_log_probs = np.bincount(
            doc_indices, np.rint(np.log10(factors) / -_FIXED_POINT_UNIT)
        )
        scores = home.send(
            [keys, *np.divmod(neg_log_probs, _SCORE_SPLIT_BASE)],
            home.shard_of(mix64(keys)),
        )
        yield {"home": scores["shard"], "scores": scores["cell"]}
        if lower:
            yield lower.exchange.send(
                backoff_tokens[1:], lower.partition_of(backoff_tokens[1:-1])
            )


def _compute_partial_scores(
    tokens_df: DataFrame, tables: list[NgramTable], home: Exchange, store: Store
) -> DataFrame:
    """Compute partial document scores from the highest-order table, recursing into lower orders for backoff."""
    *lower_tables, table = tables
    score_func = partial(
        _score_tokens, table, lower_tables[-1] if lower_tables else None, home
    )
    result_df = store(
        table.exchange.stream(
            tokens_df, score_func, f"home int, scores binary, {CELL_SCHEMA}"
        )
    )
    scores_df = result_df.where("home IS NOT NULL").selectExpr(
        "home AS shard", "scores AS cell"
    )
    if not lower_tables:
        return scores_df
    return scores_df.union(
        _compute_partial_scores(
            result_df.where("shard IS NOT NULL"), lower_tables, home, store
        )
    )


def _sum_partial_scores(_: int, parts: np.ndarray) -> Columns:
    doc_indices, unique_indices = factorize(parts[0])
    high, low = (np.bincount(doc_indices, units) for units in parts[1:])
    return {
        "key": parts[0, unique_indices],
        "score": 0.0 - (high * _SCORE_SPLIT_BASE + low) * _FIXED_POINT_UNIT,
    }


@dataclass(frozen=True)
class KatzModel:
    """A persisted Katz model: a vocabulary and one n-gram table per order, starting with unigrams."""

    folder: str
    vocabulary: Vocabulary
    tables: list[NgramTable]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        *,
        order: int = ORDER,
        text_column: str = "text",
        partition_tokens: int = SHARD_ENTRIES,
        frequent_words: int = MAX_FREQUENT_WORDS,
    ) -> "KatzModel":
        """Fit a model on all documents and write it to a new ``folder``, by default under the shared scratch folder.

        Null texts are treated as empty, and rows are not deduplicated. With empty input, every word is unknown and has
        probability 1. ``partition_tokens`` and ``frequent_words`` set task and broadcast size without affecting scores.
        """
        spark = documents.sparkSession
        texts_df = documents.select(F.col(text_column).alias("text"))
        folder = create_folder(spark, folder or new_scratch_path(spark, "katz"))
        vocabulary = Vocabulary.of(
            count_words(texts_df, f"{folder}/words"), frequent_words
        )
        n_partitions = choose_num_partitions(
            spark, vocabulary.n_tokens, partition_tokens
        )
        tables = []
        hot_contexts = []
        for n in range(1, order + 1):
            start_context = (
                hash_ngrams(np.full((n - 1, 1), START)).view(np.int64).tolist()
            )
            table_spec = NgramTable(
                n,
                f"{folder}/order-{n}",
                n_partitions,
                spread=start_context + hot_contexts,
            )
            table, hot_contexts = _store_ngram_counts(texts_df, vocabulary, table_spec)
            tables.append(
                _store_backoff_mass(spark, table, tables[-1] if tables else None)
            )
        metadata = {
            "frequent_words": frequent_words,
            "tables": [asdict(table) for table in tables],
        }
        HadoopFileSystem(spark, folder).create_text(
            f"{folder}/model.json", json.dumps(metadata)
        )
        return cls(folder, vocabulary, tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        metadata = json.loads(
            HadoopFileSystem(spark, folder).read_text(f"{folder}/model.json")
        )
        vocabulary = Vocabulary.of(
            spark.read.schema(WORD_COUNT_SCHEMA).parquet(f"{folder}/words"),
            metadata["frequent_words"],
        )
        tables = [
            NgramTable(**table | {"folder": f"{folder}/order-{table['order']}"})
            for table in metadata["tables"]
        ]
        return cls(folder, vocabulary, tables)

    def score(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each row's id, ``n_tokens``, ``n_known``, unigram ``base_score`` and model ``score``.

        Scores are log10 probabilities of the full text, including the end token. Null texts are treated as empty. Rows
        with null or duplicate ids are scored independently, and other columns are ignored.
        """
        corpus_df = with_surrogate_key(documents, id_column, text_column)
        send_func = partial(_send_tokens, self.vocabulary, self.tables[-1])
        tokens_df = map_blocks(corpus_df.select("key", "text"), send_func, CELL_SCHEMA)
        partials_per_doc = min(
            sum(table.partitions for table in self.tables), _TYPICAL_TOKEN_COUNT
        )
        score_exchange = Exchange(
            choose_num_partitions(
                documents.sparkSession,
                corpus_df.count() * partials_per_doc,
                SHARD_ENTRIES,
            )
        )
        with scratch(documents.sparkSession) as store:
            partial_scores_df = _compute_partial_scores(
                tokens_df, self.tables, score_exchange, store
            )
            scores_df = store(
                score_exchange.gather(
                    partial_scores_df, 3, _sum_partial_scores, "key long, score double"
                )
            )
            baseline_df = self.vocabulary.baseline(corpus_df, store)
            result_df = stored(
                corpus_df.select("key", "id")
                .join(baseline_df, "key")
                .join(scores_df, "key")
            )
        return result_df.drop("key").withColumnRenamed("id", id_column)
