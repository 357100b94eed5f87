"""SentencePiece encoding with reproducible sampled segmentations, and lossless decoding."""

from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import lengths_to_offsets, to_binary
from tallydock.llm.corpus import type_of
from tallydock.llm.piece_lattice import PieceLattice
from tallydock.llm.tasks import BLOCK_BYTES, Columns, map_blocks

ALPHA = 0.5


@lru_cache(maxsize=1)
def _get_cached_lattice(model: bytes, alpha: float) -> PieceLattice:
    """Return the model's lattice, building it once per Python worker."""
    return PieceLattice(model, alpha)


def sample_pieces(
    documents: DataFrame,
    model_path: str,
    *,
    alpha: float = ALPHA,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample one segmentation per row and return the id, ``piece_ids`` and a ``lossless`` round-trip flag.

    Sampling is determined by the id, text and ``seed``, regardless of partitioning or task retries. Duplicate rows get
    the same pieces, and null is a valid id. Use a different ``seed`` for each epoch. A smaller ``alpha`` gives more
    varied segmentations. Texts are not normalized. Null text yields null pieces, and empty text yields an empty array.
    Other columns are ignored, and no shuffle is required.
    """
    model = documents.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def sample_block(block: pa.RecordBatch) -> Columns:
        lattice = _get_cached_lattice(model.value, alpha)
        texts = block["text"]
        ids, offsets = lattice.sample(texts, block["seed"].to_numpy())
        is_lossless = pc.equal(
            to_binary(*lattice.decode(ids, offsets)), texts.cast(pa.large_binary())
        )
        pieces = pa.LargeListArray.from_arrays(offsets, ids, mask=texts.is_null())
        return {
            "id": block["id"],
            "piece_ids": pieces,
            "lossless": is_lossless.fill_null(True),
        }

    seeded_df = documents.select(
        id_column, text_column, F.xxhash64(F.lit(seed), id_column)
    ).toDF("id", "text", "seed")
    schema = f"id {type_of(seeded_df, 'id')}, piece_ids array<int>, lossless boolean"
    return map_blocks(
        seeded_df, sample_block, schema, BLOCK_BYTES // 2
    ).withColumnRenamed("id", id_column)


def decode_pieces(
    df: DataFrame,
    model_path: str,
    *,
    id_column: str = "doc_id",
    pieces_column: str = "piece_ids",
) -> DataFrame:
    """Return each row's id and decoded ``text``. Output of ``sample_pieces`` decodes to exactly the original text.

    Null pieces yield null text. Null and control ids are skipped, invalid UTF-8 is replaced with U+FFFD, and an
    out-of-vocabulary id raises an error.
    """
    model = df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def decode_block(block: pa.RecordBatch) -> Columns:
        pieces = block["pieces"]
        offsets = lengths_to_offsets(pieces.value_lengths().fill_null(0).to_numpy())
        content = to_binary(
            *_get_cached_lattice(model.value, ALPHA).decode(
                pieces.flatten().to_numpy(), offsets
            )
        )
        return {
            "id": block["id"],
            "content": pc.if_else(pieces.is_valid(), content, None),
        }

    input_df = df.select(id_column, F.array_compact(pieces_column)).toDF("id", "pieces")
    decoded_df = map_blocks(
        input_df, decode_block, f"id {type_of(input_df, 'id')}, content binary"
    )
    return decoded_df.selectExpr("id", "make_valid_utf8(string(content))").toDF(
        id_column, "text"
    )
