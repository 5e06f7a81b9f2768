"""Tests for the Feistel permutation and shard assignment."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from inningscast.llm import queries
from inningscast.llm.permutation import permute, unpermute
from inningscast.llm.sharding import assign_shards, row_number_at, write_shards
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_df,
    with_conflicting_columns,
)
from tests.support import executed_plan, read_records


def assert_shards_balanced(rows, num_shards):
    assert sorted(row.slot * num_shards + row.shard for row in rows) == list(
        range(len(rows))
    )
    assert all(0 <= row.shard < num_shards for row in rows)


def test_query_shards_every_document_without_python_udfs(spark, corpus_dir):
    result_df = queries.document_shards(spark, corpus_dir)
    texts = {
        r["doc_id"]: (r["text"] or "").encode()
        for r in read_records(corpus_dir, "documents")
    }
    rows = result_df.collect()
    assert_shards_balanced(rows, 24)
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    } == {
        doc_id: (len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
    assert not any(
        keyword in executed_plan(result_df) for keyword in ("Python", "Arrow", "Window")
    )


def test_permutation_is_bijective_and_round_trips_for_each_size(spark):
    sizes_df = spark.range(1, 131).select(F.col("id").alias("size"))
    size, key = F.col("size"), F.lit(7)
    rows = (
        sizes_df.withColumn("number", F.explode(F.sequence(F.lit(0), size - 1)))
        .withColumn("place", permute(F.col("number"), size, key))
        .withColumn("back", unpermute(F.col("place"), size, key))
        .collect()
    )
    assert Counter((r.size, r.place) for r in rows) == Counter(
        (r.size, r.number) for r in rows
    )
    assert all(row.back == row.number for row in rows)


def test_permutation_supports_trillion_row_domain(spark):
    size, key = F.lit(10**12 + 1), F.lit(0)
    permuted_df = spark.range(0, 10**12 + 1, 10**9).withColumn(
        "place", permute(F.col("id"), size, key)
    )
    rows = permuted_df.withColumn(
        "back", unpermute(F.col("place"), size, key)
    ).collect()
    assert all(row.back == row.id and 0 <= row.place <= 10**12 for row in rows)


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    docs_df = spark.range(5000).select((F.col("id") * 3).alias("doc_id"))
    assigned_df = assign_shards(docs_df, 7)
    rows = sorted(assigned_df.collect())
    assert [row.row_number for row in rows] == list(range(5000))
    assert rows == sorted(assign_shards(docs_df.repartition(13), 7).collect())
    assert rows != sorted(assign_shards(docs_df, 7, seed=1).collect())
    assert (
        abs(np.corrcoef([(row.doc_id, row.slot) for row in rows], rowvar=False)[0, 1])
        < 0.05
    )
    recovered_row_number = row_number_at(F.col("shard"), F.col("slot"), 5000, 7)
    assert assigned_df.filter(recovered_row_number != F.col("row_number")).isEmpty()


def test_null_and_duplicate_keys_get_unique_slots(spark):
    docs_df = make_df(
        spark, [(None,)] * 40 + [(5,)] * 60 + [(i,) for i in range(11)], "doc_id long"
    )
    rows = assign_shards(with_conflicting_columns(docs_df, "shard"), 4).collect()
    assert len(rows) == 111
    assert {row.row_number for row in rows if row.doc_id is None} == set(range(40))
    assert_shards_balanced(rows, 4)
    assert_conflicting_columns_preserved(rows)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(spark.range(100), 3, ["id"]), str(tmp_path / "shards"))
    for shard, row_count in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(row_count))
