"""Shuffle small per-token integer records, which as individual Spark rows would be many times the corpus size.

Each task packs its entries for a shard into a compressed binary *cell*, and Spark shuffles the cells. With more than
``FAN_OUT`` shards, the shuffle runs in multiple hops, each splitting a cell at most ``FAN_OUT`` ways, so cells stay
large regardless of the shard count. Routing is independent of row order, so task retries are safe.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import run_offsets
from tallydock.llm.tasks import Columns, map_partitions
from tallydock.session import get_shuffle_partitions

CELL_SCHEMA = "shard int, cell binary"
FAN_OUT = 256
SHARD_ENTRIES = 1 << 20

_UINT32_MAX = 0xFFFFFFFF
_CHUNK_ENTRIES = 1 << 19

CellReader = Callable[[int, Iterator[bytes]], Iterable[Columns]]


def _create_compressor() -> zstandard.ZstdCompressor:
    """Create a zstd compressor with minimal match search, as field bytes have a skewed distribution but few repeats."""
    return zstandard.ZstdCompressor(
        compression_params=zstandard.ZstdCompressionParameters.from_level(1, hash_log=6)
    )


def compress_entries(
    entries: np.ndarray, compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Compress an int64 matrix with one row per field and one column per entry.

    Each byte plane of each field is encoded separately, which suits small values. Values that overflow 32 bits are
    appended at full width.
    """
    entries_u32 = np.minimum(entries.view(np.uint64), _UINT32_MAX).astype(
        "<u4", order="C"
    )
    stream = (compressor or _create_compressor()).compressobj()
    parts = [stream.compress(np.array(entries.shape, "<i8").tobytes())]
    for field in entries_u32.view(np.uint8):
        for byte in range(4):
            parts += stream.compress(field[byte::4].copy()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join(
        [
            *parts,
            stream.compress(entries[entries_u32 == _UINT32_MAX].tobytes()),
            stream.flush(),
        ]
    )


def decompress_entries(cell: bytes) -> np.ndarray:
    payload = zstandard.ZstdDecompressor().decompressobj().decompress(cell)
    n_fields, n_entries = np.frombuffer(payload, "<i8", 2)
    byte_planes = np.frombuffer(
        payload, np.uint8, 4 * n_fields * n_entries, 16
    ).reshape(n_fields, 4, n_entries)
    entries_u32 = np.stack([byte_planes[:, byte] for byte in range(4)], axis=2).view(
        "<u4"
    )[:, :, 0]
    entries = entries_u32.astype(np.int64)
    entries[entries_u32 == _UINT32_MAX] = np.frombuffer(
        payload, "<i8", offset=16 + byte_planes.size
    )
    return entries


def shards_per_hop(n_shards: int, fan_out: int = FAN_OUT) -> list[int]:
    """Return the number of shards a cell spans at each hop. The last hop always has a span of one."""
    spans = [1]
    while spans[0] * fan_out < n_shards:
        spans.insert(0, spans[0] * fan_out)
    return spans


def _read_cells(
    partitioned_df: DataFrame, reader: CellReader, schema: str
) -> DataFrame:
    def read_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (shard, _), group in itertools.groupby(rows, itemgetter("shard", "lane")):
            yield from reader(shard, (row["cell"] for row in group))

    return map_partitions(
        partitioned_df.sortWithinPartitions("shard", "lane"), read_groups, schema
    )


def map_cells_by_shard(
    cells: DataFrame, reader: CellReader, schema: str, lanes: int = 1
) -> DataFrame:
    """Group cells by shard and apply ``reader`` to each group, salting each shard into up to ``lanes`` groups."""
    salted_df = cells.select(
        "shard",
        "cell",
        (F.spark_partition_id() % lanes if lanes > 1 else F.lit(0)).alias("lane"),
    )
    return _read_cells(salted_df.repartition("shard", "lane"), reader, schema)


def _to_cells(entries: np.ndarray, shard_ids: np.ndarray, span: int) -> Columns:
    """Pack entries into one cell per ``span`` shards. Until the last hop, the shard id is kept as an extra field."""
    if span > 1:
        entries, shard_ids = np.vstack([entries, shard_ids]), shard_ids // span
    # A hop's target ids are few and consecutive, so their low 16 bits are unique, which allows a radix sort.
    order = np.argsort(shard_ids.astype(np.uint16), kind="stable")
    shard_ids = shard_ids[order]
    compressor = _create_compressor()
    offsets = run_offsets(shard_ids)
    cells = [
        compress_entries(entries.take(order[start:end], axis=1), compressor)
        for start, end in itertools.pairwise(offsets)
    ]
    return {"shard": shard_ids[offsets[:-1]], "cell": cells}


def _forward_cells(span: int, _: int, cells: Iterator[bytes]) -> Iterator[Columns]:
    entries = np.hstack([decompress_entries(cell) for cell in cells])
    yield _to_cells(entries[:-1], entries[-1], span)


def _chunks(cells: Iterator[bytes]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for cell in cells:
        buffer.append(decompress_entries(cell))
        n_buffered += buffer[-1].shape[1]
        if n_buffered >= _CHUNK_ENTRIES:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.hstack(buffer)


@dataclass(frozen=True)
class Exchange:
    """Routes entries of integer fields from any task to one of ``shards`` target shards."""

    shards: int
    fan_out: int = FAN_OUT

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.uint64) % np.uint64(self.shards)).view(np.int64)

    def send(self, fields: Sequence[np.ndarray], shard_ids: np.ndarray) -> Columns:
        """Pack entries into ``CELL_SCHEMA`` rows routed to their target shards. Call this inside a task."""
        return _to_cells(
            np.asarray(fields, np.int64),
            shard_ids,
            shards_per_hop(self.shards, self.fan_out)[0],
        )

    def _relayed(self, cells: DataFrame) -> DataFrame:
        for span, next_span in itertools.pairwise(
            shards_per_hop(self.shards, self.fan_out)
        ):
            cells = map_cells_by_shard(
                cells, partial(_forward_cells, next_span), CELL_SCHEMA, lanes=span
            )
        return cells.select("shard", "cell")

    def gather(
        self,
        cells: DataFrame,
        n_fields: int,
        func: Callable[[int, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` once per shard with all of its entries, including for empty shards."""
        empty_cell = F.lit(compress_entries(np.empty((n_fields, 0), np.int64)))
        placeholders_df = cells.sparkSession.range(0, self.shards, 1, 1).select(
            F.col("id").cast("int"), empty_cell
        )

        def read_shard(shard: int, shard_cells: Iterator[bytes]) -> Iterator[Columns]:
            yield func(
                shard, np.hstack([decompress_entries(cell) for cell in shard_cells])
            )

        return map_cells_by_shard(
            self._relayed(cells).union(placeholders_df), read_shard, schema
        )

    def stream(
        self,
        cells: DataFrame,
        func: Callable[[int, Iterator[np.ndarray]], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Stream each shard's entries to ``func`` in bounded chunks. Spark splits skewed shards across tasks."""
        # Over-partition so that shards rarely share a partition and splitting a skewed one does not split the others.
        n_partitions = max(
            get_shuffle_partitions(cells.sparkSession),
            8 * min(self.shards, self.fan_out),
        )
        partitioned_df = (
            self._relayed(cells)
            .hint("rebalance", n_partitions, "shard")
            .withColumn("lane", F.lit(0))
        )
        return _read_cells(
            partitioned_df,
            lambda shard, shard_cells: func(shard, _chunks(shard_cells)),
            schema,
        )
