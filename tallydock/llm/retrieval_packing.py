"""Pack related documents into the same training sequence using lexical retrieval.

Each sequence starts with a seed document and is filled with the unused documents, from the whole corpus, that have the
highest BM25 scores for that seed. A document that overflows is split, and its remainder seeds the next sequence in the
same *chain*. Many chains are built at once so that one pass over the corpus handles many seeds. The number of chains is
reduced towards the end so that only a few sequences need padding.

Documents are numbered in order of their token MinHashes. This order is only used to pick new seeds and break score
ties, so a seed with no related documents left is still packed with similar ones.
"""

from array import array
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import from_binary, mix64, to_binary
from tallydock.llm.bm25 import Bm25Index, CorpusStatistics
from tallydock.llm.corpus import join_with_auto_broadcast, with_surrogate_key, type_of
from tallydock.llm.neighbours import CorpusSearch, CompactingSearch
from tallydock.llm.tasks import Columns, map_blocks, choose_num_partitions
from tallydock.llm.tokenizing import DocumentEncoder
from tallydock.sources.scratch import scratch, stored

SEQUENCE_LENGTH = 4096
SHARD_TOKENS = 1 << 20

_SHARDS_PER_LAST_CHAIN = 8
_SEEDS_PER_PASS = 2048
_NEIGHBOURS_PER_PASS = 1 << 21

_PIECE_COLUMNS = ("number", "start", "length", "offset")

# Takes seeds, a mask of unused documents and a depth k, and returns the top k unused documents for each seed.
Search = Callable[[list[int], np.ndarray, int], np.ndarray]

# The multipliers are odd, so each defines a permutation of the 32-bit integers.
_PERMUTATIONS = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)


def _encode_documents(encoder: DocumentEncoder, block: pa.RecordBatch) -> Columns:
    """Tokenize each document and compute its ``place`` sort key.

    The sort key is two MinHashes followed by a hash of the document key, which spreads out even exact duplicates.
    """
    ids, offsets = encoder.encode(block["text"])
    minhash_a, minhash_b = (
        np.minimum.reduceat(ids * factor + factor, offsets[:-1]) >> 18
        for factor in _PERMUTATIONS
    )
    sort_keys = (minhash_a << 14 | minhash_b).astype(np.uint64) << 24 | mix64(
        block["key"].to_numpy()
    ) >> 40
    encoded_columns = {
        "place": sort_keys,
        "doc_tokens": np.diff(offsets),
        "ids": to_binary(ids, offsets),
    }
    return {"key": block["key"], "id": block["id"]} | encoded_columns


def retrieval_order(
    index: Bm25Index, lengths: list[int], sequence_length: int
) -> list[int]:
    """Return the order in which to pack the documents of one index into a single chain of sequences."""
    order, used_penalty = [], np.zeros(index.size)
    scores, offset = None, 0
    for _ in range(index.size):
        best_doc = int(
            (used_penalty if scores is None else scores + used_penalty).argmax()
        )
        order.append(best_doc)
        used_penalty[best_doc] = -np.inf
        n_completed, offset = divmod(offset + lengths[best_doc], sequence_length)
        if offset == 0:
            scores = None
        elif n_completed or scores is None:
            scores = index.scores(best_doc)
    return order


@dataclass
class _Chain:
    """The pieces of a chain's full sequences, as a flat array of fields, and of its open sequence, seed first."""

    full: array = field(default_factory=partial(array, "q"))
    open: list[tuple[int, int, int, int]] = field(default_factory=list)


class _Layout:
    """The positions of the documents packed so far. Stores a few integers per document and no tokens."""

    def __init__(self, lengths: np.ndarray, sequence_length: int, n_chains: int):
        self.chains = [_Chain() for _ in range(n_chains)]
        self.unused = np.ones(len(lengths), bool)
        self.sequences_left = int(lengths.sum()) // sequence_length
        self._lengths = lengths
        self._starts = np.zeros_like(lengths)
        self._sequence_length = sequence_length

    def place(self, chain: _Chain, doc_index: int) -> bool:
        """Append an unused document to a chain and return whether it completed a sequence."""
        start = int(self._starts[doc_index])
        end = int(self._lengths[doc_index])
        n_left_before = self.sequences_left
        self.unused[doc_index] = False
        while start < end:
            offset = sum(chain.open[-1][2:]) if chain.open else 0
            length = min(end - start, self._sequence_length - offset)
            chain.open.append((doc_index, start, length, offset))
            start += length
            if offset + length == self._sequence_length:
                chain.full.extend(value for piece in chain.open for value in piece)
                chain.open, self.sequences_left = [], self.sequences_left - 1
        return self.sequences_left < n_left_before

    def fill(self, chain: _Chain, seed: int, neighbours: np.ndarray) -> bool:
        """Fill a seed's sequence with its unused neighbours in rank order and return whether it was completed."""
        if not chain.open:
            if not self.unused[seed]:
                return False
            if self.place(chain, seed) and not chain.open:
                return True
        return any(
            self.place(chain, int(doc_index))
            for doc_index in neighbours[self.unused[neighbours]]
        )

    def stop(self, chain: _Chain) -> None:
        """Release the pieces in a chain's open sequence so that other chains can use them."""
        for doc_index, start, *_ in chain.open:
            self.unused[doc_index], self._starts[doc_index] = True, start
        chain.open = []

    def pieces(self) -> pa.Table:
        """Return all pieces with a ``sequence_id`` that is consecutive within each chain."""
        parts = [
            np.array(part, np.int64).ravel()
            for chain in self.chains
            for part in (chain.full, chain.open)
        ]
        columns = dict(
            zip(
                _PIECE_COLUMNS, np.concatenate(parts).reshape(-1, len(_PIECE_COLUMNS)).T
            )
        )
        return pa.table(
            columns | {"sequence_id": np.cumsum(columns["offset"] == 0) - 1}
        )


def _pack_seed_sequences(
    layout: _Layout,
    search: Search,
    chains_by_seed: dict[int, _Chain],
    max_depth: int,
    estimated_depth: int,
) -> tuple[int, int]:
    """Fill each seed's sequence from its top ``max_depth`` neighbours.

    Only the top ``estimated_depth`` neighbours are retrieved until a seed exhausts its list. Returns the number of
    seeds that completed a sequence and the greatest depth to which any neighbour list was consumed.
    """
    seeds = list(chains_by_seed)
    unused = layout.unused.copy()
    n_completed = 0
    consumed_depth = 0
    max_depth = min(max_depth, int(unused.sum()))
    neighbours = dict(
        zip(seeds, search(seeds, unused, min(estimated_depth, max_depth)))
    )
    for i, (seed, chain) in enumerate(chains_by_seed.items()):
        is_complete = layout.fill(chain, seed, neighbours[seed])
        if not is_complete and chain.open and len(neighbours[seed]) < max_depth:
            neighbours = dict(zip(seeds[i:], search(seeds[i:], unused, max_depth)))
            is_complete = layout.fill(chain, seed, neighbours[seed])
        n_completed += is_complete
        if not layout.unused[neighbours[seed][:consumed_depth]].any():
            consumed_depth = int(
                np.append(layout.unused[neighbours[seed]], True).argmax()
            )
    return n_completed, consumed_depth


def plan_sequence_layout(
    search: Search,
    lengths: np.ndarray,
    sequence_length: int,
    n_final_chains: int,
    seeds_per_pass: int = _SEEDS_PER_PASS,
    neighbours_per_pass: int = _NEIGHBOURS_PER_PASS,
) -> pa.Table:
    """Assign all documents to sequences and return the pieces. At most ``n_final_chains`` sequences are incomplete.

    Seeds are processed sequentially within a pass. If other seeds have consumed a seed's neighbours, it is retried in
    the next pass, so it always gets the best documents still unused. When most seeds need a retry, later passes use
    fewer seeds and longer neighbour lists.
    """
    layout = _Layout(lengths, sequence_length, seeds_per_pass)
    n_chains, estimated_depth = seeds_per_pass, neighbours_per_pass
    while (
        layout.unused.any()
        or sum(bool(chain.open) for chain in layout.chains) > n_final_chains
    ):
        n_chains = min(
            n_chains, seeds_per_pass, max(layout.sequences_left // 2, n_final_chains)
        )
        if not layout.unused.any():
            n_chains = min(n_chains, n_final_chains)
        for chain in layout.chains[n_chains:]:
            layout.stop(chain)
        # Space new seeds far apart so that they rarely compete for the same neighbours.
        unused_indices = np.flatnonzero(layout.unused)
        new_seeds = iter(
            unused_indices[:: max(len(unused_indices) // n_chains, 1)].tolist()
        )
        chains_by_seed = {
            chain.open[0][0] if chain.open else next(new_seeds, None): chain
            for chain in layout.chains[:n_chains]
        }
        chains_by_seed.pop(None, None)
        max_depth = max(neighbours_per_pass // len(chains_by_seed), 1)
        n_completed, consumed_depth = _pack_seed_sequences(
            layout, search, chains_by_seed, max_depth, estimated_depth
        )
        # Underestimating the depth costs a second search, so keep a wide margin and decay the estimate slowly.
        estimated_depth = max(
            2 * consumed_depth, 3 * min(estimated_depth, max_depth) // 4, 1
        )
        n_chains = max(2 * n_completed, n_chains // 2, 1)
    return layout.pieces()


def _plan_single_shard_layout(
    encoded_df: DataFrame, dtype: np.dtype, lengths: np.ndarray, sequence_length: int
) -> pa.Table:
    """Plan the layout of a corpus that fits in one shard, using one index and one chain instead of multiple passes."""
    layout = _Layout(lengths, sequence_length, 1)
    if len(lengths):
        ids = (
            encoded_df.coalesce(1)
            .sortWithinPartitions("place", "key")
            .select("ids")
            .toArrow()[0]
            .combine_chunks()
        )
        for doc_index in retrieval_order(
            Bm25Index(*from_binary(ids, dtype)), lengths.tolist(), sequence_length
        ):
            layout.place(layout.chains[0], doc_index)
    return layout.pieces()


def _cast_ids_to_uint32(dtype: np.dtype, block: pa.RecordBatch) -> Columns:
    ids, offsets = from_binary(block["ids"], dtype)
    return dict(zip(block.column_names, block.columns)) | {
        "ids": to_binary(ids.astype("<u4"), offsets)
    }


def pack_by_retrieval(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_tokens: int = SHARD_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack all token ids of each text, followed by ``end_id``, into sequences and return one row per piece.

    Each row has the document's id and ``doc_tokens``; the piece's ``start`` in the document and its ``length``; its
    ``sequence_id`` (consecutive from 0) and ``offset`` in that sequence; and its ``ids`` as little-endian unsigned
    32-bit integers. Every token belongs to exactly one piece. Neighbours are retrieved from the whole corpus, indexed
    in shards of about ``shard_tokens`` tokens, and ties go to the earlier document. Null texts are treated as empty,
    rows with null or duplicate ids are all packed, and other columns are ignored.
    """
    spark = documents.sparkSession
    corpus = with_surrogate_key(documents, id_column, text_column).select(
        "key", "id", "text"
    )
    encoder = DocumentEncoder.load(spark, tokenizer_path, end_id)
    id_field = f"id {type_of(corpus, 'id')}"
    schema = f"key long, {id_field}, place long, doc_tokens long, ids binary"
    dtype = encoder.dtype
    encoded_df = stored(map_blocks(corpus, partial(_encode_documents, encoder), schema))
    doc_metadata = encoded_df.select("place", "key", "doc_tokens").toArrow()
    doc_metadata = doc_metadata.sort_by([("place", "ascending"), ("key", "ascending")])
    keys = doc_metadata["key"].to_numpy()
    lengths = doc_metadata["doc_tokens"].to_numpy()
    if lengths.sum() <= shard_tokens:
        pieces = _plan_single_shard_layout(encoded_df, dtype, lengths, sequence_length)
    else:
        with scratch(spark) as store:
            doc_indices = store(
                spark.createDataFrame(
                    pa.table({"key": keys, "number": np.arange(len(keys))})
                )
            )
            statistics = CorpusStatistics.of(encoded_df, dtype)
            search = CorpusSearch.of(
                join_with_auto_broadcast(encoded_df, doc_indices),
                statistics,
                dtype,
                shard_tokens,
                store,
            )
            n_final_chains = choose_num_partitions(
                spark, statistics.n_tokens, shard_tokens * _SHARDS_PER_LAST_CHAIN
            )
            pieces = plan_sequence_layout(
                CompactingSearch(search, store).best,
                lengths,
                sequence_length,
                n_final_chains,
            )
    pieces = pieces.append_column(
        "key", pa.array(keys[pieces["number"].to_numpy()])
    ).drop_columns("number")
    pieces_df = join_with_auto_broadcast(
        encoded_df, stored(spark.createDataFrame(pieces))
    ).drop("key", "place")
    sliced_ids = F.substring(
        "ids", F.col("start") * dtype.itemsize + 1, F.col("length") * dtype.itemsize
    )
    schema = f"{id_field}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return map_blocks(
        pieces_df.withColumn("ids", sliced_ids),
        partial(_cast_ids_to_uint32, dtype),
        schema,
    ).withColumnRenamed("id", id_column)


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens``, piece start ``offsets`` and ``ids``.

    Sequences are padded to ``sequence_length`` unless their length is already a power of two.
    """
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(sequence_length - F.col("n_tokens"))
        .cast("int")
    )
    parts = F.concat(
        F.col("pieces.ids"),
        F.array_repeat(F.lit(pad_id.to_bytes(4, "little")), pad_length),
    )
    ids = F.array_join(parts.cast("array<string>"), "").cast("binary")
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )
