import itertools
import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallydock.llm import tokenizing
from tallydock.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tallydock.llm.tokenizing import _WordEncoder, resolve_tokenizer_path
from tests.llm.support import get_reference_token_ids

# Synthetic test vocabulary.
WORDS = list(
    map(
        "".join, itertools.product(["ta", "Lly", "dö", "ck", "é", "жу", "海"], repeat=4)
    )
)


def encode_to_id_lists(
    texts: list[str], tokenizer_name: str = WORD_TOKENIZER
) -> list[list[int]]:
    encoder = _WordEncoder(
        Path(resolve_tokenizer_path(tokenizer_name)).read_text(encoding="utf-8"),
        np.dtype("<u2"),
    )
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


def test_uncached_words_are_concatenated_before_tokenizing(monkeypatch):
    texts = [" ".join(WORDS), "\n".join(WORDS[::3])]
    tokenizer_inputs = []
    original_encode = Tokenizer.encode_batch_fast
    expected = [ids[:-1] for ids in get_reference_token_ids(WORD_TOKENIZER, texts)]

    def spy_encode(tokenizer, batch, **kwargs):
        tokenizer_inputs.extend(batch)
        return original_encode(tokenizer, batch, **kwargs)

    monkeypatch.setattr(Tokenizer, "encode_batch_fast", spy_encode)
    assert encode_to_id_lists(texts) == expected
    assert len(tokenizer_inputs) < len(WORDS) / 20


@pytest.mark.parametrize(
    "odd",
    [
        "İzmir",
        "a\u0958b",
        "ΟΔΟΣ",
        "e\u0301a",
        "it's",
        "b2b",
        "<|endoftext|>",
        "\u00a0",
        "",
    ],
)
def test_words_split_by_tokenizer_match_full_text_encoding(odd):
    texts = [
        f"{a} {odd} {b}\n{odd}{a}. {odd}" for a, b in itertools.pairwise(WORDS[:20])
    ] + [odd]
    assert encode_to_id_lists(texts) == [
        ids[:-1] for ids in get_reference_token_ids(WORD_TOKENIZER, texts)
    ]


def test_encodes_word_once_across_punctuation_and_skips_redundant_normalization(
    monkeypatch,
):
    texts = [" tide; tide! tide) tide** tide's"]
    normalizers = []
    original_encode = Tokenizer.encode_batch_fast
    expected = [ids[:-1] for ids in get_reference_token_ids(WORD_TOKENIZER, texts)]

    def spy_encode(tokenizer, batch, **kwargs):
        normalizers.extend([tokenizer.normalizer] * "".join(batch).count("tide"))
        return original_encode(tokenizer, batch, **kwargs)

    monkeypatch.setattr(Tokenizer, "encode_batch_fast", spy_encode)
    assert encode_to_id_lists(texts) == expected
    assert normalizers == [None]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_splitting_before_punctuation_matches_full_text_encoding(name):
    fragments = [
        *string.punctuation,
        *"asT'  \n7é\u0301\u0338Σ" * 3,
        "ll",
        "re",
        "<|endoftext|>",
        "</s>",
        "<mask>",
    ]
    texts = ["".join(random.Random(i).choices(fragments, k=60)) for i in range(500)]
    assert encode_to_id_lists(texts, name) == [
        ids[:-1] for ids in get_reference_token_ids(name, texts)
    ]


@pytest.mark.parametrize(("slot_bits", "remembered"), [(2, 1000), (16, 20)])
def test_word_cache_returns_correct_ids_on_collision_or_when_full(
    monkeypatch, slot_bits, remembered
):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", slot_bits)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", remembered)
    cache, miss_counts = tokenizing._WordCache(), []
    for words in (WORDS[:50], WORDS[:50][::-1], WORDS[25:90], []):
        batch = pa.array([word.encode() for word in words], pa.large_binary())
        assert (
            cache.ids_of(
                batch, lambda misses: miss_counts.append(len(misses)) or misses
            )
            == batch
        )
    assert 0 < miss_counts[1] < miss_counts[0]
