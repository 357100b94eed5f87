import hashlib
import itertools
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from tallydock.llm.queries import repeated_passages
from tallydock.llm.string_sort import (
    front_encode,
    merge_runs,
    merge_sort,
    read_run,
    sort_block,
)
from tallydock.llm.suffix_dedup import find_repeats, remove_repeats
from tests.llm.support import (
    collect_row_counts,
    documents_in,
    apply_random_edits,
    to_dataframe,
    generate_text,
)


def find_reference_repeats(rows: list[tuple], window_size: int):
    """Yield (ID, content bytes, duplicate spans, retained bytes) per row using a brute-force sliding window."""
    seen = set()
    for id_, text in rows:
        content = text.encode()
        keep_mask = bytearray(b"\x01" * len(content))
        for start in range(len(content) - window_size + 1):
            if content[start : start + window_size] in seen:
                keep_mask[start : start + window_size] = bytes(window_size)
            seen.add(content[start : start + window_size])
        spans = [run.span() for run in re.finditer(b"\x00+", keep_mask)]
        yield id_, content, spans, bytes(itertools.compress(content, keep_mask))


def test_results_match_sliding_window_reference(spark, corpus):
    expected = Counter(
        (
            id_,
            len(content),
            len(content) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for id_, content, spans, retained in find_reference_repeats(
            documents_in(corpus), 100
        )
    )
    assert collect_row_counts(repeated_passages(spark, corpus)) == expected


@pytest.mark.parametrize(
    ("size", "range_strings"), [(20, 500), (100, 200), (100, 10**7)]
)
def test_skewed_and_periodic_text_matches_reference_across_partition_sizes(
    spark, size, range_strings
):
    rng = random.Random(size)
    passage = generate_text("hot", 40)
    texts = [
        *(f"{rng.random()}{passage[:99]}{rng.random()}" for _ in range(3500)),
        *(
            apply_random_edits(generate_text("base", 300), 4, seed)
            for seed in range(40)
        ),
        *[passage] * 300,
        *(
            "".join(rng.choices(["ab", "\x00", "é"], [30, 2, 1], k=400))
            for _ in range(20)
        ),
    ]
    rows = list(enumerate(rng.sample(texts, len(texts)), -100))
    actual = (
        find_repeats(
            to_dataframe(spark, rows), min_bytes=size, range_strings=range_strings
        )
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        (id_, spans, retained)
        for id_, _, spans, retained in find_reference_repeats(rows, size)
    ]
    assert [
        (row.doc_id, list(map(tuple, row.spans)), row.kept) for row in actual
    ] == expected


def test_removal_respects_utf8_boundaries_and_preserves_unaffected_rows(spark):
    shared = generate_text("shared", 40)
    rows = [
        (1, f"é{shared}日"),
        (2, f"aĩ{shared}旦b"),
        (3, shared),
        (4, None),
        (5, ""),
        (6, shared[:40]),
    ]
    deduplicated_df = remove_repeats(to_dataframe(spark, rows))
    assert collect_row_counts(deduplicated_df) == collect_row_counts(
        to_dataframe(spark, [rows[0], (2, "ab"), *rows[3:]])
    )


@pytest.mark.parametrize("runs", [1, 2, 7, 32])
def test_merging_front_coded_runs_yields_sorted_strings_with_lcp_lengths(runs):
    rng = np.random.default_rng(runs)
    strings = rng.permutation(
        np.unique(rng.choice([0, 1, 255], (900, 9)).astype(np.uint8), axis=0)
    )
    merged = merge_runs(
        [
            read_run(front_encode(*sort_block(block)))
            for block in np.array_split(strings, runs)
        ]
    )
    sorted_strings = sorted(row.tobytes() for row in strings)
    assert list(merged) == [
        (len(commonprefix(pair)), pair[1])
        for pair in itertools.pairwise([b"", *sorted_strings])
    ]


def test_multi_level_sort_produces_contiguous_ranges(spark):
    def generate_strings(block):
        yield np.array(
            [list(hashlib.md5(b"%d" % n).digest()) for n in block["id"].to_pylist()],
            np.uint8,
        )

    def read_range(partition):
        yield {
            "before": [partition.before or b""],
            "strings": [[string for _, string in partition.strings]],
        }

    schema = "before binary, strings array<binary>"
    partitions = sorted(
        merge_sort(
            spark.range(3000),
            generate_strings,
            3000,
            read_range,
            schema,
            100,
            fan_out=4,
        ).collect()
    )
    assert [s for partition in partitions for s in partition.strings] == sorted(
        hashlib.md5(b"%d" % n).digest() for n in range(3000)
    )
    assert len(partitions) > 16 and all(
        curr.before == prev.strings[-1] for prev, curr in itertools.pairwise(partitions)
    )
