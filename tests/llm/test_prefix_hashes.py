import itertools
import random
from collections import Counter
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from tallydock.llm.__main__ import main
from tallydock.llm.prefix_hashes import (
    PrefixHashes,
    compute_common_extensions,
    fingerprint_texts,
)
from tests.llm.support import (
    collect_row_counts,
    to_dataframe,
    sort_documents,
    make_edge_case_documents,
)


def test_spans_and_extensions_match_direct_comparison():
    a, b = (
        "".join(random.Random(seed).choices("\x00\U0010ffff", [4, 1], k=30))
        for seed in (1, 2)
    )
    left, right = PrefixHashes(a), PrefixHashes(b)
    for i, j in itertools.product(range(31), repeat=2):
        assert left.common_extension(i, right, j) == len(commonprefix([a[i:], b[j:]]))
        assert left.common_ending(i, right, j) == len(
            commonprefix([a[:i][::-1], b[:j][::-1]])
        )
        assert (left.fingerprint(i, i + 4) == right.fingerprint(j, j + 4)) == (
            a[i : i + 4] == b[j : j + 4]
        )


def test_thue_morse_strings_do_not_collide():
    text, complement = (
        "".join(letters[i.bit_count() % 2] for i in range(4096))
        for letters in ("ab", "ba")
    )
    assert PrefixHashes(text).fingerprint() != PrefixHashes(complement).fingerprint()


def test_span_at_large_offset_matches_short_text():
    long_hashes = PrefixHashes("é" * 1_000_000 + "needle!")
    short_hashes = PrefixHashes("needle?")
    assert (
        long_hashes.common_extension(1_000_000, short_hashes, 0) == 6
        and long_hashes.common_extension(0, long_hashes, 1) == 999_999
    )
    assert (
        long_hashes.fingerprint(1_000_000, -1) == PrefixHashes("needle").fingerprint()
    )


@pytest.mark.parametrize(
    ("a", "b", "likeness"),
    [
        ("", "", 1),
        ("", "a", 0),
        ("abcd", "abcd", 1),
        ("abcd", "abxd", 0.75),
        ("aa", "aaaa", 0.5),
    ],
)
def test_similarity_score(a, b, likeness):
    assert PrefixHashes(a).likeness(PrefixHashes(b)) == likeness


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []])
def test_fingerprints_full_text_of_each_row(spark, rows):
    df = to_dataframe(spark, rows).withColumn("twice", F.repeat("text", 2))
    result = collect_row_counts(
        fingerprint_texts(df, compare_with=["twice"]),
        "doc_id",
        "n_chars",
        "fingerprint",
        "near_twice",
    )
    documents = sort_documents(rows)
    expected = [
        (id_, len(text), PrefixHashes(text).fingerprint(), 0.5 if text else 1.0)
        for id_, text in documents
    ]
    assert sorted(result.elements(), key=str) == sorted(expected, key=str)


def test_cli_writes_one_fingerprint_per_row(spark, odd_corpus, tmp_path):
    main(
        [
            "document_fingerprints",
            "--source",
            odd_corpus,
            "--parquet",
            str(tmp_path / "out"),
        ]
    )
    fingerprint_counts = collect_row_counts(
        spark.read.parquet(str(tmp_path / "out")), "fingerprint"
    )
    assert sorted(fingerprint_counts.values()) == sorted(
        Counter(text or "" for _, text in make_edge_case_documents()).values()
    )


def test_computes_common_extensions_at_given_positions(spark):
    rows = [
        (
            1,
            "banana",
            "ananas",
            [[1, 0], [3, 0], [0, 0], [9, 0], [-1, 0], [None, 0], None],
        ),
        (2, None, "a", None),
    ]
    pairs_df = spark.createDataFrame(
        rows, "doc_id long, a string, b string, at array<array<int>>"
    )
    assert dict(compute_common_extensions(pairs_df, "a", "b", "at").collect()) == {
        1: [5, 3, 0, 0, 0, 0, 0],
        2: [],
    }
