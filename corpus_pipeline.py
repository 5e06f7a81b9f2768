"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All but the last preserve the input columns. Null and empty texts have a word count of zero, long
texts are never truncated, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast.frames import repartition_to_cores
from inningscast.llm.columns import pack_columns, unpack_columns
from inningscast.llm.mixing import mix_sources
from inningscast.llm.quality import fit_quality_model, score_quality
from inningscast.llm.queries import load_tokenizer, token_digests, load_training_labels
from inningscast.llm.simhash_dedup import drop_near_duplicates
from inningscast.llm.substring_dedup import remove_repeated_substrings
from inningscast.llm.tokenization import encode_texts
from inningscast.sources.tables import Tables
from inningscast.workspace import new_temp_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents with a quality score below 0.7. Rows are scored independently.

    The classifier is trained on the labelled documents in ``sf_dir``, so ``docs`` needs no labels.
    """
    training_docs = Tables(spark, sf_dir).read("documents")
    model = fit_quality_model(training_docs, load_training_labels(spark, sf_dir))
    scored_df = score_quality(
        pack_columns(repartition_to_cores(docs), text=F.col("text")), model
    )
    return scored_df.filter("predicted = 1").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 3), keeping the smallest id in each cluster.

    Null ids sort last, and identical rows are reduced to one.
    """
    return drop_near_duplicates(
        repartition_to_cores(docs), shingle_words=3, max_distance=3
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of any 20-word span after its first occurrence, and update ``n_chars``.

    No rows are dropped, even if their text becomes empty. Rows without repeats are unchanged.
    """
    row_without_text = F.col("row").withField("text", F.lit(""))
    packed_df = pack_columns(
        repartition_to_cores(docs), doc_id=F.col("doc_id"), text=F.col("text")
    )
    deduped_df = remove_repeated_substrings(
        packed_df.withColumn("row", row_without_text), min_words=20
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unpack_columns(deduped_df, {"text": F.col("text"), "n_chars": n_chars})


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources within the same word budget. Upsampled documents appear as repeated rows.

    Documents with a null source are treated as a separate source.
    """
    input_columns = {name: F.col(name) for name in ("doc_id", "text", "source")}
    return mix_sources(pack_columns(docs, **input_columns)).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and of the decoded text."""
    text_df = repartition_to_cores(docs.select("doc_id", "lang", "source", "text"))
    encoded_df = encode_texts(text_df, load_tokenizer(), round_trip=True)
    return encoded_df.select("doc_id", *token_digests(), "lang", "source", "token_ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", balance_sources),
    ("sentencepiece_encoding", tokenise),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet and reading it back.

    Results are written under ``output``, which defaults to a new path in the shared workspace.
    """
    output_dir = output or new_temp_path(spark, "corpus")
    docs = Tables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
