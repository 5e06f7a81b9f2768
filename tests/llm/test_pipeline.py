"""Tests for the corpus pipeline. Each stage is validated against the previous stage's output."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm import corpora
from tests.support import read_records


def test_each_stage_produces_expected_output(spark, corpus_dir, library, tmp_path):
    corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path))
    docs = {row["doc_id"]: row for row in read_records(corpus_dir, "documents")}
    filtered, deduped, span_deduped, mixed, tokenized = (
        pq.read_table(tmp_path / name).to_pylist() for name, _ in corpus_pipeline.STAGES
    )
    input_dtypes = spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert spark.read.parquet(str(tmp_path / name)).dtypes == input_dtypes

    retained_ids = {row["doc_id"] for row in filtered}
    labels = [
        row for row in read_records(corpus_dir, "labels") if None not in row.values()
    ]
    assert all(row == docs[row["doc_id"]] for row in filtered + deduped)
    assert sum(
        (row["doc_id"] in retained_ids) == row["quality"] for row in labels
    ) >= 0.93 * len(labels)

    components = corpora.hamming_components(
        {r["doc_id"]: corpora.simhash(r["text"]) for r in filtered}, 3
    )
    assert sorted(row["doc_id"] for row in deduped) == sorted(set(components.values()))

    expected_words = corpora.remove_duplicate_spans(
        {row["doc_id"]: row["text"] for row in deduped}, 20
    )
    assert {
        row["doc_id"]: (row["text"] or "").encode().split() for row in span_deduped
    } == expected_words
    assert all(
        row == docs[row["doc_id"]] or row["n_chars"] == len(row["text"])
        for row in span_deduped
    )

    assert {tuple(row.values()) for row in mixed} <= {
        tuple(row.values()) for row in span_deduped
    }
    corpora.assert_fills_quotas([row["doc_id"] for row in mixed], span_deduped)

    texts = {row["doc_id"]: row["text"] or "" for row in mixed}
    assert Counter(row["doc_id"] for row in tokenized) == Counter(
        row["doc_id"] for row in mixed
    )
    assert all(
        row["token_ids"] == library.encode(texts[row["doc_id"]]) for row in tokenized
    )


def test_stages_preserve_extra_columns_and_handle_nulls_and_duplicates(spark, odd_dir):
    valid_row = tuple(read_records(odd_dir, "documents")[0].values())
    rows = [valid_row, valid_row, (None,) * 5, (None, "", None, "hot", 0)]
    extra_columns = (
        "score",
        "predicted",
        "fingerprint",
        "kept",
        "n_words",
        "epoch",
        "token_ids",
    )
    docs_df = corpora.with_conflicting_columns(
        corpora.make_df(spark, rows, corpora.DOCUMENT_SCHEMA), *extra_columns
    )
    *upstream_stages, (_, tokenize_stage) = corpus_pipeline.STAGES
    for _, stage in upstream_stages:
        result_df = stage(spark, docs_df, odd_dir)
        result_rows = result_df.collect()
        assert result_df.dtypes == docs_df.dtypes
        assert all(row[name] == name for row in result_rows for name in extra_columns)
        corpora.assert_conflicting_columns_preserved(result_rows)
    assert sorted(
        row.n_tokens > 0 for row in tokenize_stage(spark, docs_df, odd_dir).collect()
    ) == [0, 0, 1, 1]
