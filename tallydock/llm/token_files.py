"""Read and write token ids as fixed-length sequences in Arrow files that training data loaders can memory-map.

Each file is an Arrow IPC stream followed by a footer of batch offsets. Its two columns, ``input_ids`` and
``attention_mask``, are uncompressed fixed-size lists, and all batches except the last have the same length. Any
sequence or token can therefore be located by division and read zero-copy. Documents are packed across sequence
boundaries; only a file's last sequence is padded.
"""

import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import lengths_to_offsets, run_offsets, to_binary
from tallydock.llm.corpus import with_surrogate_key, type_of
from tallydock.llm.ranges import RANGE_BYTES, Ranges, with_range_prefix_sum
from tallydock.llm.tasks import Columns, blocks, locate, map_partitions
from tallydock.llm.tokenizing import DocumentEncoder
from tallydock.sources.scratch import create_folder, scratch, stored

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256

_TOKENS_PER_READ = 1 << 21


def _iter_sequence_batches(
    chunks: Iterator[np.ndarray], sequence_length: int
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of token ids into batches of fixed-length sequences."""

    def build_batch(ids: np.ndarray) -> pa.RecordBatch:
        padded = np.pad(ids, (0, -len(ids) % sequence_length))
        columns = {
            "input_ids": padded,
            "attention_mask": np.arange(len(padded)) < len(ids),
        }
        arrays = [
            pa.FixedSizeListArray.from_arrays(values, sequence_length)
            for values in columns.values()
        ]
        return pa.record_batch(arrays, names=list(columns))

    tokens_per_batch = sequence_length * SEQUENCES_PER_BATCH
    buffer = next(chunks)
    for chunk in itertools.chain([buffer[:0]], chunks):
        buffer = np.concatenate([buffer, chunk])
        while len(buffer) > tokens_per_batch:
            yield build_batch(buffer[:tokens_per_batch])
            buffer = buffer[tokens_per_batch:]
    yield build_batch(buffer)


def _write_file(location: str, batches: Iterator[pa.RecordBatch]) -> None:
    (fs, path), first_batch = locate(location), next(batches)
    with fs.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in itertools.chain([first_batch], batches):
            writer.write_batch(batch)


class TokenFile:
    """Random-access token file reader. Local files are memory-mapped; remote files are read one batch at a time."""

    def __init__(self, location: str):
        fs, path = locate(location)
        source = (
            pa.memory_map(path)
            if isinstance(fs, LocalFileSystem)
            else fs.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(source)
        self._number, self._batch = 0, self._reader.get_batch(0)
        self._batch_sequences = len(self._batch)
        self.sequence_length = self._batch["input_ids"].type.list_size

    def _batch_at(self, index: int) -> pa.RecordBatch:
        if index != self._number:
            self._number, self._batch = index, self._reader.get_batch(index)
        return self._batch

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return last_index * self._batch_sequences + len(self._batch_at(last_index))

    def sequence(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return views of a sequence's token ids and attention mask, which is false for padding."""
        batch_index, row_index = divmod(index, self._batch_sequences)
        return tuple(
            column[row_index].values for column in self._batch_at(batch_index).columns
        )

    def tokens(self, start: int, count: int) -> Iterator[np.ndarray]:
        """Yield views that together cover ``count`` token ids, beginning at token offset ``start`` in the file."""
        tokens_per_batch = self._batch_sequences * self.sequence_length
        for batch_index in range(
            start // tokens_per_batch, (start + count - 1) // tokens_per_batch + 1
        ):
            ids = self._batch_at(batch_index).column(0).values.to_numpy()
            yield ids[
                max(start - batch_index * tokens_per_batch, 0) : start
                + count
                - batch_index * tokens_per_batch
            ]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    text_bytes_per_file: int = RANGE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write each document's untruncated token ids and ``end_id`` to files in a new folder, by ascending document id.

    Returns the index, which is also saved under ``index``. It holds each row's id, ``start`` (global token offset),
    ``n_tokens``, ``file`` and ``file_start``. Each task attempt uses a unique file name, so only files listed in the
    index are valid. Token ids are 16-bit if the vocabulary fits, otherwise 32-bit. Null text is treated as empty, null
    ids sort last, and rows with duplicate ids are all written, ordered by text. Other columns are ignored, and empty
    input produces no token files.
    """
    spark = documents.sparkSession
    folder, encoder = create_folder(spark, folder), DocumentEncoder.load(
        spark, tokenizer_path, end_id
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_batch = next(batches, None)
        metadata_batches = []
        lengths = []

        def encode_blocks() -> Iterator[np.ndarray]:
            for block in blocks(itertools.chain([first_batch], batches)):
                ids, offsets = encoder.encode(block["text"])
                metadata_batches.append(
                    block.drop_columns("text").take(np.arange(len(block)))
                )
                lengths.append(np.diff(offsets))
                yield ids

        if first_batch is not None:
            file_name = f"tokens-{first_batch['block'][0].as_py():06d}-{uuid.uuid4().hex[:12]}.arrow"
            _write_file(
                f"{folder}/{file_name}",
                _iter_sequence_batches(encode_blocks(), sequence_length),
            )
            metadata = pa.concat_batches(metadata_batches)
            n_tokens = np.concatenate(lengths)
            locations = {
                "n_tokens": n_tokens,
                "file": pa.repeat(file_name, len(metadata)),
                "file_start": lengths_to_offsets(n_tokens)[:-1],
            }
            yield dict(zip(metadata.column_names, metadata.columns)) | locations

    corpus_df = with_surrogate_key(documents, id_column, text_column).select(
        "key", "id", "text"
    )
    ranges = Ranges.of(
        corpus_df, "key", F.octet_length("text") + 1, text_bytes_per_file
    )
    schema = f"block int, key long, id {type_of(corpus_df, 'id')}, n_tokens long, file string, file_start long"
    with scratch(spark) as store:
        written_df = store(
            map_partitions(
                ranges.deal(ranges.label(corpus_df)).sortWithinPartitions("key"),
                write_partition,
                schema,
            )
        )
        offsets_df = with_range_prefix_sum(written_df, F.sum("n_tokens"), "before")
        start = (F.col("before") + F.col("file_start")).alias("start")
        index_df = offsets_df.select(
            F.col("id").alias(id_column), start, "n_tokens", "file", "file_start"
        )
        return stored(index_df, f"{folder}/index")


def read_documents(index_df: DataFrame, folder: str) -> DataFrame:
    """Read the tokens for any subset of a folder's index into an ``ids`` column of little-endian uint32 values."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, end in itertools.pairwise(
                run_offsets(batch["stretch"].to_numpy())
            ):
                entries = batch["entry"].slice(start, end - start)
                token_file = TokenFile(f"{folder}/{entries.field('file')[0]}")
                starts = entries.field("file_start").to_pylist()
                counts = entries.field("n_tokens").to_pylist()
                ids = np.concatenate(
                    list(itertools.chain(*map(token_file.tokens, starts, counts))),
                    dtype="<u4",
                )
                yield {
                    "entry": entries,
                    "ids": to_binary(ids, lengths_to_offsets(counts)),
                }

    split_key = F.xxhash64("file", F.expr(f"file_start DIV {_TOKENS_PER_READ}"))
    entries_df = index_df.select(
        F.struct("*").alias("entry"), split_key.alias("stretch")
    )
    num_partitions = max(
        index_df.sparkSession.sparkContext.defaultParallelism,
        entries_df.select("entry.file").distinct().count(),
    )
    partitioned_df = entries_df.repartition(
        num_partitions, "stretch"
    ).sortWithinPartitions("stretch", "entry.file_start")
    return map_partitions(
        partitioned_df,
        read_partition,
        f"entry {type_of(entries_df, 'entry')}, ids binary",
    ).select("entry.*", "ids")
