"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inningscast.frames import repartition_to_cores
from inningscast.llm.columns import null_to_empty, normalize_whitespace, word_count
from inningscast.llm.embedding_dedup import group_embeddings
from inningscast.llm.kernels.piece_model import PieceModel
from inningscast.llm.mixing import mix_sources
from inningscast.llm.quality import fit_quality_model, score_quality
from inningscast.llm.search import quantise, top_inner_products
from inningscast.llm.sharding import assign_shards
from inningscast.llm.simhash_dedup import add_fingerprints, group_fingerprints
from inningscast.llm.substring_dedup import remove_repeated_substrings
from inningscast.llm.tokenization import encode_texts, load_piece_model
from inningscast.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from inningscast.llm.warc import ORIGINAL_PAGE_FIELD, PAGE_FIELD, read_warc, write_warc
from inningscast.sources.tables import Tables
from inningscast.workspace import truncate_lineage, new_temp_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
SHARDS = 24
TOKENIZER_FILE = "piece_bpe_32k.model"
SEARCH_SCALE = 256
SEARCH_EVERY = 50
SEARCH_RESULTS = 5


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    pages = Tables(spark, data_dir).read("pages")
    return apply_url_rules(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.95."""
    vectors = Tables(spark, data_dir).read("embeddings").select("vec_id", "embedding")
    is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return group_embeddings(vectors).select(
        "vec_id", "n_links", "component_id", is_canonical.alias("kept")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans; return each document's word counts and remaining-text digest."""
    text_digest = F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256")
    return remove_repeated_substrings(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", text_digest
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources at the original corpus size, with a row per sampled document and epoch."""
    # Mixing scans its input several times, so precompute word counts and text hashes once.
    doc_stats = (
        Tables(spark, data_dir)
        .read("documents")
        .select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("words"),
            F.xxhash64("text").alias("text_hash"),
        )
    )
    mixed = mix_sources(
        truncate_lineage(doc_stats),
        tokens=F.col("words"),
        key_cols=["doc_id", "text_hash"],
    )
    return mixed.select("doc_id", "source", "n_tokens", "weight", "epoch", "position")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot by a deterministic shuffle into 24 equal shards."""
    payload = null_to_empty(F.col("text")).cast("binary")
    docs = (
        Tables(spark, data_dir)
        .read("documents")
        .select(
            "doc_id",
            (F.length(payload).cast("long") + 8).alias("size"),
            F.crc32(payload).alias("text_crc32"),
        )
    )
    return assign_shards(docs, SHARDS, order_by=docs.columns).select(
        *docs.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component at Hamming distance <= 3."""
    grouped = group_fingerprints(
        add_fingerprints(_read_texts(spark, data_dir)).drop("text")
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and read them back."""
    warc_dir = output or new_temp_path(spark, "warc")
    write_warc(Tables(spark, data_dir).read("pages"), warc_dir)
    headers = F.col("headers")
    content_length = F.col("http_headers")["content-length"].cast("long")
    return read_warc(spark, warc_dir).select(
        headers[PAGE_FIELD.lower()].cast("long").alias("page_id"),
        F.coalesce(F.length("payload").cast("long"), content_length).alias(
            "payload_bytes"
        ),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        headers[ORIGINAL_PAGE_FIELD.lower()].cast("long").alias("refers_to"),
        "status",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = encode_texts(
        _read_texts(spark, data_dir), load_tokenizer(model_path), round_trip=True
    )
    return encoded.select("doc_id", *token_digests())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the 25% holdout set."""
    docs = _read_texts(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_model(docs, load_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each id that is a multiple of 50."""
    vectors = (
        Tables(spark, data_dir)
        .read("embeddings")
        .select("vec_id", quantise(F.col("embedding"), SEARCH_SCALE).alias("embedding"))
    )
    queries = vectors.filter(F.col("vec_id") % SEARCH_EVERY == 0)
    return top_inner_products(queries, vectors, SEARCH_RESULTS)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding those held out for evaluating the classifier."""
    return Tables(spark, data_dir).read("labels").filter(~_is_held_out())


def load_tokenizer(model_path: str | None = None) -> PieceModel:
    """Load the tokenizer at ``model_path``, or the default model in ``$TOKENIZER_DIR``."""
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return load_piece_model(
        model_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the digests of ``token_ids`` and ``decoded``."""
    token_ids_csv = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return [
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(
        Tables(spark, data_dir).read("documents").select("doc_id", "text")
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
