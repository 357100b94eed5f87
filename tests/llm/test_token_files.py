import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tallydock.llm.queries import (
    BYTE_TOKENIZER,
    END_ID,
    WORD_TOKENIZER,
    token_file_contents,
)
from tallydock.llm.token_files import TokenFile, read_documents, write_token_files
from tallydock.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from tests.llm.support import (
    collect_row_counts,
    documents_in,
    to_dataframe,
    generate_text,
    get_reference_token_ids,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎   　.,'sAΣé1à̸́<",
    "'ll",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    path = resolve_tokenizer_path(name)
    encoder = DocumentEncoder.load(spark, path, END_ID)
    tokenizer = Tokenizer.from_file(path)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
            | st.text(),
            min_size=1,
            max_size=8,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
            for text in texts
        ]
        assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected

    assert_matches_reference()


def test_custom_tokenizer_uses_full_text_encoding_and_supports_32_bit_ids(
    spark, tmp_path
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "other.json"))
    ids, _ = DocumentEncoder.load(spark, str(tmp_path / "other.json"), 70_000).encode(
        pa.array(["one.\ntwo"])
    )
    assert ids.tolist() == [*tokenizer.encode("one.\ntwo").ids, 70_000]


def test_token_file_contents_match_reference_tokenizer(spark, corpus):
    documents = documents_in(corpus)
    encoded = get_reference_token_ids(BYTE_TOKENIZER, [text for _, text in documents])
    offsets = itertools.accumulate(map(len, encoded), initial=0)
    expected = Counter(
        (id_, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (id_, _), offset, ids in zip(documents, offsets, encoded)
    )
    assert collect_row_counts(token_file_contents(spark, corpus)) == expected


def test_multiple_files_form_one_masked_stream_with_zero_copy_reads(spark, tmp_path):
    rows = [(i, generate_text(i, 5 * i)) for i in range(60)]
    output_dir = str(tmp_path / "tokens")
    encoded = get_reference_token_ids(BYTE_TOKENIZER, [text for _, text in rows])
    index_df = write_token_files(
        to_dataframe(spark, rows[::-1]),
        output_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        END_ID,
        sequence_length=7,
        text_bytes_per_file=9000,
    )
    files = [
        TokenFile(f"{output_dir}/{name}")
        for (name,) in sorted(collect_row_counts(index_df, "file"))
    ]
    baseline_bytes = pa.total_allocated_bytes()
    sequences = [
        file.sequence(sequence_index)
        for file in files
        for sequence_index in range(len(file))
    ]
    assert (
        pa.total_allocated_bytes() <= baseline_bytes
        and len(files) > 4
        and {len(ids) for ids, _ in sequences} == {7}
    )
    assert [
        id_ for ids, mask in sequences for id_ in ids.filter(mask).to_pylist()
    ] == list(itertools.chain(*encoded))
    selected_rows = read_documents(
        index_df.where("doc_id IN (0, 41)"), output_dir
    ).collect()
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in selected_rows
    } == {0: encoded[0], 41: encoded[41]}
    with pytest.raises(FileExistsError):
        write_token_files(
            to_dataframe(spark, rows),
            output_dir,
            resolve_tokenizer_path(BYTE_TOKENIZER),
            END_ID,
        )
