import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tallydock.llm.piece_lattice import LOCKSTEP_BYTES, PieceLattice
from tallydock.llm.piece_sampling import decode_pieces, sample_pieces
from tallydock.llm.queries import PIECE_MODEL, sampled_pieces
from tallydock.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    collect_row_counts,
    documents_in,
    to_dataframe,
    sort_documents,
    make_edge_case_documents,
)

MODEL = resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def enumerate_segmentations(processor, text: str) -> list[tuple]:
    if not text:
        return [()]
    splits = (
        (processor.piece_to_id(text[:end]), text[end:])
        for end in range(1, len(text) + 1)
    )
    valid_splits = (
        (piece_id, suffix)
        for piece_id, suffix in splits
        if piece_id != processor.unk_id()
    )
    return [
        (piece_id, *suffix_ids)
        for piece_id, suffix in valid_splits
        for suffix_ids in enumerate_segmentations(processor, suffix)
    ]


def test_sentencepiece_decodes_samples_to_original_text(spark, library, corpus):
    rows = sampled_pieces(spark, corpus).collect()
    assert sort_documents(
        (row.doc_id, library.decode(row.piece_ids or [])) for row in rows
    ) == documents_in(corpus)
    assert all(row.lossless for row in rows)


def test_round_trip_preserves_nulls_and_all_characters(spark):
    decoded_df = decode_pieces(
        sample_pieces(to_dataframe(spark, make_edge_case_documents()), MODEL), MODEL
    )
    assert collect_row_counts(decoded_df) == Counter(make_edge_case_documents())


def test_decoding_skips_control_ids_and_replaces_invalid_bytes(spark, library):
    ids = [
        library.bos_id(),
        *library.encode("so be"),
        None,
        library.piece_to_id("<0xFF>"),
        library.eos_id(),
    ]
    df = spark.createDataFrame([(1, ids)], "doc_id long, piece_ids array<int>")
    assert decode_pieces(df, MODEL).first().text == "so be�"


def test_samples_match_exact_segmentation_distribution(library):
    lattice = PieceLattice(Path(MODEL).read_bytes(), 0.1)
    n_samples = 200_000
    weights = {
        ids: math.exp(lattice.weights[list(ids)].sum())
        for ids in enumerate_segmentations(library, "▁thé▁▁and")
    }
    ids, offsets = lattice.sample(
        pa.array(["thé  and"] * n_samples), np.arange(n_samples)
    )
    observed = Counter(tuple(row.tolist()) for row in np.split(ids, offsets[1:-1]))
    assert set(observed) <= set(weights) and len(observed) > 50
    for segmentation, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[segmentation] - expected) < 5 * math.sqrt(expected) + 1


def test_very_long_words_round_trip_without_byte_fallback(library):
    texts = ["a" * 2_000_000, "", "x" + "на" * 100_000]
    ids, offsets = PieceLattice(Path(MODEL).read_bytes(), 0.5).sample(
        pa.array(texts), np.arange(3)
    )
    assert [
        library.decode(row.tolist()) for row in np.split(ids, offsets[1:-1])
    ] == texts
    assert not any(map(library.is_byte, np.unique(ids).tolist()))


def test_samples_are_independent_of_lockstep_threshold(monkeypatch):
    texts = pa.array(
        [
            *(text for _, text in make_edge_case_documents()),
            "a" * 9000,
            "x" + "на" * 3000,
            "a" * 9000,
        ]
    )
    lattice = PieceLattice(Path(MODEL).read_bytes(), 0.5)
    samples = []
    for threshold in (0, 5, LOCKSTEP_BYTES, 1 << 30):
        monkeypatch.setattr("tallydock.llm.piece_lattice.LOCKSTEP_BYTES", threshold)
        samples.append(
            [array.tolist() for array in lattice.sample(texts, np.arange(len(texts)))]
        )
    assert all(sample == samples[0] for sample in samples)


def test_long_words_have_no_forced_piece_boundaries(library):
    lattice = PieceLattice(Path(MODEL).read_bytes(), 0.5)
    text = "a" * (2 * LOCKSTEP_BYTES + 100)
    ids, offsets = lattice.sample(pa.array([text] * 40), np.arange(40))
    boundaries = (
        np.cumsum(list(map(len, library.id_to_piece(row.tolist()))))
        for row in np.split(ids, offsets[1:-1])
    )
    # Ignore the boundary after the very common word "a", which starts nearly every sample.
    assert set.intersection(*map(set, boundaries)) - {len(" a")} == {len(text) + 1}


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark):
    def collect_samples(df, seed=0):
        samples = sample_pieces(df, MODEL, seed=seed).collect()
        return Counter((row.doc_id, tuple(row.piece_ids or ())) for row in samples)

    documents_df = to_dataframe(spark, make_edge_case_documents())
    assert (
        collect_samples(documents_df)
        == collect_samples(
            to_dataframe(spark, make_edge_case_documents()[::-1]).coalesce(1)
        )
        != collect_samples(documents_df, seed=1)
    )
