import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallydock.llm.alignment import banded_edit_distance, is_similar
from tallydock.llm.near_dedup import drop_near_duplicates, find_near_duplicate_classes
from tallydock.llm.order_minhash import OrderMinHash
from tallydock.llm.queries import near_duplicates
from tests.llm.support import (
    collect_row_counts,
    documents_in,
    apply_random_edits,
    to_dataframe,
    generate_text,
)
from tests.support import find_connected_components


def edit_distance(a, b) -> int:
    offsets = row = np.arange(len(b) + 1)
    for item in a:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (np.asarray(b) != item))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def compute_reference_classes(rows: list[tuple]) -> Counter:
    """Compute each row's id, class id and first-in-class flag by fully aligning every pair that shares a shingle."""
    padded = [
        words + [b""] * (5 - len(words))
        for words in (text.encode().lower().split() for _, text in rows)
    ]
    shingles = [
        np.array([hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)])
        for words in padded
    ]
    shingle_sets = [set(hashes.tolist()) for hashes in shingles]
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingles), 2)
        if not shingle_sets[i].isdisjoint(shingle_sets[j])
        and 5 * edit_distance(a, b) <= max(len(a), len(b))
    ]
    representatives = {
        member: min(component)
        for component in find_connected_components(edges)
        for member in component
    }
    return Counter(
        (id_, rows[representatives.get(i, i)][0], representatives.get(i, i) == i)
        for i, (id_, _) in enumerate(rows)
    )


def test_classes_match_brute_force_alignment(spark, corpus):
    assert collect_row_counts(
        near_duplicates(spark, corpus)
    ) == compute_reference_classes(documents_in(corpus))


def test_finds_all_near_duplicates_with_chains_large_groups_and_shared_passage(spark):
    passage = generate_text("passage", 40)
    texts = [
        *itertools.accumulate(
            range(25),
            lambda text, seed: apply_random_edits(text, 2, seed),
            initial=generate_text("chain", 80),
        ),
        *(
            apply_random_edits(generate_text("group", 80), 1 + seed % 7, seed)
            for seed in range(60)
        ),
        *(
            apply_random_edits(
                f"{passage} {generate_text(seed // 2, 2 + seed // 2)}", seed % 2, seed
            )
            for seed in range(60)
        ),
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    assert collect_row_counts(
        find_near_duplicate_classes(to_dataframe(spark, rows))
    ) == compute_reference_classes(rows)


def test_keeps_one_complete_row_per_class(spark):
    text = generate_text(1, 100)
    uppercase_text = text.encode().upper().decode()
    rows = [
        (3, text),
        (3, text),
        (4, uppercase_text),
        (None, apply_random_edits(text, 2, 0)),
        (5, None),
        (6, " "),
    ]
    assert collect_row_counts(
        drop_near_duplicates(to_dataframe(spark, rows))
    ) == collect_row_counts(to_dataframe(spark, [(3, text), (5, None)]))


def test_banded_edit_distance_is_exact_within_band_and_exceeds_band_otherwise():
    rng = random.Random(0)
    for _ in range(1500):
        shorter, longer = sorted(
            (rng.choices(range(3), k=rng.randrange(25)) for _ in range(2)), key=len
        )
        band = rng.randrange(20)
        expected = edit_distance(longer, shorter)
        actual = banded_edit_distance(longer, shorter, band)
        assert actual == expected if expected <= band else actual > band


@pytest.mark.parametrize(("changes", "similar"), [(400, True), (401, False)])
def test_similarity_threshold_is_inclusive_with_large_passage_shift(changes, similar):
    a = np.arange(2000, dtype=np.uint64)
    b = np.roll(a, 200)
    b[1000 : 1000 + changes - 400] += 5000
    assert is_similar(a, b, 0.8) == similar


def test_sketches_are_sensitive_to_order_and_repetition():
    hasher = OrderMinHash(words=1, sketches=2000)
    words = [f"w{i}" for i in range(300)]
    variants = [words, words[:240], words[150:] + words[:150], words * 2]
    base_sketch, *variant_sketches = map(
        hasher.sketch, hasher.shingles(pa.array(map(" ".join, variants)))
    )
    shortened, swapped, doubled = (
        (base_sketch == sketch).mean() for sketch in variant_sketches
    )
    assert (shortened, swapped, doubled) == pytest.approx(
        (0.8**3, 2 * 0.5**3, 0.5**3), abs=0.05
    )
