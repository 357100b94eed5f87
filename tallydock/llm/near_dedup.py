"""Cluster near-duplicates using Order MinHash for candidate generation and banded shingle alignment for verification.

Texts with identical words are grouped first. Distinct texts that share a sketch form a bucket, and no match is missed
compared with all-pairs alignment within each bucket, although few pairs are actually aligned. Each pass aligns a
bucket's members only against its pivots, skipping pairs already in the same class, and then removes the pivots. A
bucket is resolved once it contains a single class. Buckets still unresolved after the first pass are narrowed to texts
that share a rare shingle. As a result, a large near-duplicate cluster costs about one alignment per text, as do texts
that only share boilerplate.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.alignment import is_similar
from tallydock.llm.corpus import (
    BROADCAST_BYTES,
    join_with_auto_broadcast,
    with_surrogate_key,
)
from tallydock.llm.order_minhash import OrderMinHash
from tallydock.llm.rare_shingles import build_rare_shingle_buckets
from tallydock.llm.tasks import Columns, map_blocks
from tallydock.operators.components import connected_components
from tallydock.sources.scratch import Store, scratch, stored

SIMILARITY_THRESHOLD = 0.8

_EXTRA_PIVOTS_PER_PASS = 64


def _compute_sketches(hasher: OrderMinHash, block: pa.RecordBatch) -> Columns:
    shingled_texts = list(hasher.shingles(block["text"]))
    buckets = np.concatenate(
        [hasher.sketch(shingles) for shingles in shingled_texts]
    ).view(np.int64)
    return {
        "key": block["key"],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingled_texts],
        "length": [len(shingles) for shingles in shingled_texts],
        "buckets": pa.FixedSizeListArray.from_arrays(buckets, hasher.sketches),
    }


def _verify_candidate_pairs(
    hasher: OrderMinHash, threshold: float, block: pa.RecordBatch
) -> Columns:
    pairs = zip(hasher.shingles(block["text"]), hasher.shingles(block["pivot_text"]))
    matches = block.filter([is_similar(a, b, threshold) for a, b in pairs])
    return {"key": matches["key"], "pivot": matches["pivot"]}


def _with_class_labels(
    df: DataFrame, classes_df: DataFrame, by: str = "key"
) -> DataFrame:
    """Look up each row's ``class`` using ``by`` as the join key. Unmatched rows use that key as their class."""
    joined_df = df.join(classes_df.toDF(by, "linked_class"), by, "left")
    return joined_df.withColumn("class", F.coalesce("linked_class", by)).drop(
        "linked_class"
    )


class _BucketClusterer:
    """Clusters a corpus in iterative passes over its candidate buckets.

    ``members_df`` has one row per bucket and text, with the key, class, length in shingles and bucket size. Both sides
    of every join on a bucket or pivot are materialized so that Spark can split skewed keys across tasks.
    """

    def __init__(self, hasher: OrderMinHash, threshold: float, store: Store):
        self._hasher = hasher
        self._threshold = threshold
        self._store = store

    def _in_mixed_buckets(self, members_df: DataFrame) -> DataFrame:
        """Filter to members of buckets with multiple classes, deduplicating buckets with identical membership."""
        fingerprint = F.struct(
            *(F.bit_xor(F.xxhash64("key", F.lit(salt))) for salt in range(2))
        ).alias("roster")
        is_mixed = (F.min("class") < F.max("class")).alias("is_mixed")
        mixed_buckets_df = (
            members_df.groupBy("bucket")
            .agg(F.count("*").alias("size"), fingerprint, is_mixed)
            .where("is_mixed")
        )
        unique_buckets_df = (
            mixed_buckets_df.groupBy("roster", "size")
            .agg(F.min("bucket").alias("bucket"))
            .drop("roster")
        )
        return self._store(
            join_with_auto_broadcast(
                members_df.drop("size"), self._store(unique_buckets_df), on="bucket"
            )
        )

    def _pivots(self, members_df: DataFrame, max_pivots: int) -> DataFrame:
        """Select up to ``max_pivots`` pivots per bucket.

        For a single pivot, pick the text with the largest total bucket size, which is typical of the source of many
        copies. For multiple pivots, pick the outliers, since they are what keeps a bucket unresolved.
        """
        ranks_df = members_df.groupBy("key").agg(
            (F.sum("size") * (-1 if max_pivots == 1 else 1)).alias("rank")
        )
        pivot_slot = F.when(F.col("size") <= max_pivots, F.col("key")).otherwise(
            F.pmod(F.xxhash64("key"), F.lit(max_pivots))
        )
        top_ranked = F.min(F.struct("rank", "key", "class", "length")).alias("best")
        pivots_df = (
            members_df.join(ranks_df, "key")
            .groupBy("bucket", pivot_slot.alias("lane"))
            .agg(top_ranked)
        )
        return self._store(
            pivots_df.select("bucket", "best.key", "best.class", "best.length")
        )

    def _links(
        self, members_df: DataFrame, pivots_df: DataFrame, texts_df: DataFrame
    ) -> DataFrame:
        pairs_df = (
            members_df.join(
                pivots_df.toDF("bucket", "pivot", "pivot_class", "pivot_length"),
                "bucket",
            )
            .where(F.col("class") != F.col("pivot_class"))
            .where(
                F.least("length", "pivot_length") / F.greatest("length", "pivot_length")
                >= self._threshold - 1e-9
            )
            .select(
                F.greatest("key", "pivot").alias("key"),
                F.least("key", "pivot").alias("pivot"),
            )
        )
        pairs_df = self._store(pairs_df.distinct())
        pivot_texts_df = join_with_auto_broadcast(
            texts_df.toDF("pivot", "pivot_text"),
            pairs_df.select("pivot"),
            "semi",
            on="pivot",
        )
        text_pairs_df = join_with_auto_broadcast(texts_df, pairs_df).join(
            pivot_texts_df, "pivot"
        )
        return self._store(
            map_blocks(
                text_pairs_df,
                partial(_verify_candidate_pairs, self._hasher, self._threshold),
                "key long, pivot long",
            )
        )

    def _by_rare_shingle(self, members_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        unresolved_df = self._store(
            join_with_auto_broadcast(
                texts_df, members_df.select("key", "class", "length").distinct()
            )
        )
        return self._in_mixed_buckets(
            self._store(
                build_rare_shingle_buckets(unresolved_df, self._hasher, self._threshold)
            )
        )

    def classes(self, sketches_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
        """Map the key of each matched text to the minimum key in its class."""
        exploded_df = sketches_df.select(
            F.explode("buckets").alias("bucket"),
            "key",
            F.col("key").alias("class"),
            "length",
        )
        shared_buckets_df = self._store(
            exploded_df.groupBy("bucket").count().where("count > 1").select("bucket")
        )
        members_df = self._in_mixed_buckets(
            self._store(
                join_with_auto_broadcast(
                    exploded_df, shared_buckets_df, "semi", on="bucket"
                )
            )
        )
        candidates_df = self._store(members_df.select("key").distinct())
        texts_df = self._store(
            join_with_auto_broadcast(
                corpus_df.select("key", "text"), candidates_df, "semi"
            )
        )
        classes_df = members_df.select("key", "class").limit(0)
        max_pivots = 1
        while not members_df.isEmpty():
            pivots_df = self._pivots(members_df, max_pivots)
            edges_df = self._links(members_df, pivots_df, texts_df)
            if not edges_df.isEmpty():
                classes_df = connected_components(
                    edges_df.union(classes_df), BROADCAST_BYTES
                )
            unresolved_df = members_df.where(F.col("size") > max_pivots)
            if unresolved_df.isEmpty():
                break
            non_pivots_df = unresolved_df.join(pivots_df, ["bucket", "key"], "anti")
            members_df = self._in_mixed_buckets(
                self._store(_with_class_labels(non_pivots_df, classes_df))
            )
            if max_pivots == 1 and not members_df.isEmpty():
                members_df = self._by_rare_shingle(members_df, texts_df)
            max_pivots *= _EXTRA_PIVOTS_PER_PASS
        return classes_df


def _compute_duplicate_classes(
    corpus_df: DataFrame, threshold: float, hasher: OrderMinHash
) -> DataFrame:
    """Map every ``key`` to its ``class``, identified by the minimum key in that class."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    with scratch(corpus_df.sparkSession) as store:
        schema = "key long, digest binary, length long, buckets array<long>"
        sketches_df = store(
            map_blocks(
                corpus_df.select("key", "text"),
                partial(_compute_sketches, hasher),
                schema,
            )
        )
        canonical_keys_df = store(
            sketches_df.groupBy("digest").agg(F.min("key").alias("first"))
        )
        deduplicated_df = join_with_auto_broadcast(
            sketches_df, canonical_keys_df.select(F.col("first").alias("key")), "semi"
        )
        classes_df = _BucketClusterer(hasher, threshold, store).classes(
            deduplicated_df, corpus_df
        )
        return stored(
            _with_class_labels(
                sketches_df.join(canonical_keys_df, "digest"), classes_df, by="first"
            ).select("key", "class")
        )


def find_near_duplicate_classes(
    documents: DataFrame,
    *,
    threshold: float = SIMILARITY_THRESHOLD,
    hasher: OrderMinHash = OrderMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, its ``class_id`` (the minimum id in its class) and an ``is_first`` flag.

    Two texts match if the edit similarity of their shingle sequences is at least ``threshold``, and a class is a
    connected component of matches. Whitespace and ASCII case are ignored, so null, empty and blank texts form one
    class. Null ids sort last, and exactly one row per class is flagged as first, even among identical rows. Other
    columns are ignored.
    """
    corpus_df = with_surrogate_key(documents, id_column, text_column)
    ids_df = corpus_df.select("key", "id")
    labelled_df = (
        _compute_duplicate_classes(corpus_df, threshold, hasher)
        .join(ids_df, "key")
        .join(ids_df.toDF("class", "class_id"), "class")
    )
    return labelled_df.select(
        F.col("id").alias(id_column),
        "class_id",
        (F.col("key") == F.col("class")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    threshold: float = SIMILARITY_THRESHOLD,
    hasher: OrderMinHash = OrderMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the first row of each class from ``find_near_duplicate_classes``, preserving all columns."""
    corpus_df = with_surrogate_key(documents, id_column, text_column)
    duplicates_df = (
        _compute_duplicate_classes(corpus_df, threshold, hasher)
        .where("key <> class")
        .select("key")
    )
    return join_with_auto_broadcast(corpus_df, duplicates_df, "anti").select("row.*")
