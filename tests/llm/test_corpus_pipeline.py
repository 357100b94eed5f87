from collections import Counter

import pytest

from corpus_pipeline import PIPELINE_STAGES, run
from tallydock.llm.corpus import read_table
from tallydock.llm.queries import WORD_TOKENIZER
from tallydock.sources.scratch import stored
from tests.llm.support import (
    collect_row_counts,
    apply_random_edits,
    get_reference_token_ids,
)


def test_each_stage_processes_previous_stage_output(
    spark, sample, as_if_large, monkeypatch
):
    monkeypatch.setattr("tallydock.llm.corpus.BROADCAST_BYTES", -1)
    documents_df = read_table(spark, sample, "documents")
    high_quality_df = documents_df.join(
        read_table(spark, sample, "labels").where("quality = 1"), "doc_id"
    ).where("n_chars > 3000")
    a, b, c = (row.text for row in high_quality_df.orderBy("doc_id").take(3))
    # Rows 2 to 5 have deliberate defects: a null, low-quality text, a near-duplicate and a duplicated passage.
    texts = {
        1: a,
        2: None,
        3: b.replace(" ", "### "),
        4: apply_random_edits(a, 3, 0),
        5: f"{b}~{a[500:1200]}~",
        6: c,
    }
    rows = [(id_, text, "en", "test", len(text or "")) for id_, text in texts.items()]
    df, ids_per_stage = (
        spark.createDataFrame([*rows, rows[-1]], documents_df.schema),
        [],
    )
    for _, stage in PIPELINE_STAGES[:-1]:
        df = stored(stage(spark, df, sample))
        assert df.dtypes == documents_df.dtypes
        ids_per_stage.append(
            sorted(id_ for (id_,) in collect_row_counts(df, "doc_id").elements())
        )
    assert ids_per_stage == [[1, 4, 5, 6, 6], [1, 5, 6], [1, 5, 6]]
    expected_texts = {1: a, 5: f"{b}~~", 6: c}
    assert collect_row_counts(df, "doc_id", "text", "n_chars") == Counter(
        (id_, text, len(text)) for id_, text in expected_texts.items()
    )
    token_counts_df = (
        PIPELINE_STAGES[-1][1](spark, df, sample).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == dict(
        zip(
            expected_texts,
            map(
                len,
                get_reference_token_ids(WORD_TOKENIZER, list(expected_texts.values())),
            ),
        )
    )


@pytest.mark.parametrize(
    ("tables", "packed"),
    [("odd_corpus", {None: 1, -(2**63): 1, 0: 1, 10: 2}), ("empty_corpus", {})],
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, tables, packed):
    first_segments_df = run(spark, request.getfixturevalue(tables)).where("start = 0")
    assert Counter(row.doc_id for row in first_segments_df.collect()) == packed
