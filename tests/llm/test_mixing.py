"""Tests for temperature-based source mixing: exponent selection and document sampling."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from inningscast.llm import queries
from inningscast.llm.mixing import TemperatureWeights, mix_sources
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_fills_quotas,
    make_df,
    with_conflicting_columns,
)
from tests.support import executed_plan, read_records

SCHEMA = "doc_id long, text string, source string"


def test_query_fills_quotas_without_python_udfs(spark, corpus_dir):
    mixed_df = queries.source_mixture(spark, corpus_dir)
    samples = mixed_df.collect()
    sampled_ids = [row.doc_id for row in samples]
    weights = assert_fills_quotas(sampled_ids, read_records(corpus_dir, "documents"))
    assert {row.source: row.weight for row in samples} == pytest.approx(weights)
    assert all(
        row.epoch < sampled_ids.count(row.doc_id) and 0 < row.position < 1
        for row in samples
    )
    assert not any(
        keyword in executed_plan(mixed_df) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    # At exponent 1/2 the weights are 3/4 and 1/4, which gives 0.8113 bits of entropy
    # and 2.5 epochs over the smaller source.
    temperature = TemperatureWeights({900: 1, 100: 1})
    assert temperature.exponent(0.8112781245, 9, 1000) == pytest.approx(0.5)
    assert temperature.exponent(0.99, 2.5, 1000) == pytest.approx(0.5)
    assert temperature.exponent(1.0, 9, 1000) == pytest.approx(0, abs=1e-6)
    assert (
        temperature.exponent(0.2, 9, 1000)
        == TemperatureWeights({7: 1}).exponent(1.0, 1, 7)
        == 1
    )
    with pytest.raises(ValueError, match="epochs"):
        temperature.exponent(0.9, 2, 2001)


def test_skewed_source_downsampling_is_independent_of_partitioning(
    spark, nothing_is_small
):
    rng = random.Random(0)
    sources = ["hot"] * 3000 + ["warm"] * 500 + [None] * 200
    docs = [
        (i, "w " * rng.randrange(1, 20), source) for i, source in enumerate(sources)
    ]
    docs += [(-1, None, "silent"), (-2, "", "hot")]
    df = make_df(spark, docs, SCHEMA)
    samples = mix_sources(df, 0.99, 3.5, 30_000).collect()
    assert_fills_quotas(
        [row.doc_id for row in samples], df.collect(), 30_000, 0.99, 3.5
    )
    assert max(row.epoch for row in samples) == 3
    assert Counter(samples) == Counter(
        mix_sources(df.repartition(7), 0.99, 3.5, 30_000).collect()
    )
    assert Counter(samples) != Counter(
        mix_sources(df, 0.99, 3.5, 30_000, seed=1).collect()
    )

    first_half_counts = Counter(row.source for row in samples if row.position < 0.5)
    for source, count in Counter(row.source for row in samples).items():
        assert first_half_counts[source] / count == pytest.approx(0.5, abs=0.08)


def test_handles_duplicate_rows_null_ids_and_custom_token_counts(spark):
    docs = [
        (1, "x", "a", 5),
        (1, "x", "a", 5),
        (None, "y", "a", 2),
        (2, "z", "b", None),
    ]
    df = with_conflicting_columns(make_df(spark, docs, SCHEMA + ", size int"), "epoch")
    samples = mix_sources(df, budget=24, tokens=F.col("size")).collect()
    sample_counts = Counter((row.doc_id, row.epoch) for row in samples)
    assert sample_counts == {(1, 0): 2, (1, 1): 2, (None, 0): 1, (None, 1): 1}
    assert_conflicting_columns_preserved(samples)
    assert mix_sources(df, budget=0).isEmpty()
