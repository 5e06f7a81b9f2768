"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inningscast.functions.names import named
from inningscast.llm.kernels.additive import AdditiveModel, fit_additive
from inningscast.llm.kernels.text_features import FEATURES, extract_text_features
from inningscast.llm.tasks import map_texts
from inningscast.operators.joins import join_lookup, materialize_with_size


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = 40_000,
    rounds: int = 40,
    pairs: int = 6,
) -> AdditiveModel:
    """Fit an additive model on text-only features, with ``pairs`` pairwise interaction terms.

    Up to ``max_examples`` labelled documents are sampled by id hash. Features are extracted from
    the full texts on the executors, and only the feature vectors are collected for boosting.

    Labels that are null or outside [0, 1] are ignored, as are labels and documents with a null or
    unmatched id. Multiple labels for one id are averaged, and documents are deduplicated.
    With no training examples, every text scores 0.5.
    """
    texts = docs.select(named(id_col).alias("id"), named(text_col).alias("text"))
    matched_labels = materialize_with_size(
        labels.select(
            named(id_col).alias("id"), named(label_col).cast("double").alias("label")
        )
        .filter("label BETWEEN 0 AND 1")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    sample_key = F.pmod(F.xxhash64("id"), F.lit(max(matched_labels.row_count, 1)))
    packed_features = map_texts(F.col("text"), _extract_packed_features, "binary")
    examples = (
        join_lookup(
            texts,
            materialize_with_size(
                matched_labels.rows.filter(sample_key < max_examples)
            ),
            ["id"],
            "inner",
        )
        .select("id", "label", packed_features.alias("features"))
        .distinct()
        .orderBy(sample_key, "id", "features")
        .limit(max_examples)
        .toArrow()
    )
    features = np.frombuffer(b"".join(examples["features"].to_pylist()), np.float32)
    return fit_additive(
        features.reshape(-1, len(FEATURES)), examples["label"].to_numpy(), rounds, pairs
    )


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    text_col: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``>= threshold``, else 0).

    Each row is scored independently on its full text, with no truncation or shuffle. Null text is
    scored as an empty string. Empty input produces empty output.
    """

    def predict_proba(texts: list[bytes]) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    scored = docs.withColumn(
        "score", map_texts(named(text_col), predict_proba, "double")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def model_to_json(model: AdditiveModel) -> str:
    """Serialize bin edges and lookup tables with their feature names, for inspection or storage."""
    terms = [
        {
            "features": [FEATURES[feature] for feature in term],
            "log_odds": table.tolist(),
        }
        for term, table in model.terms.items()
    ]
    edges = {
        name: bin_edges.tolist()
        for name, bin_edges in zip(FEATURES, model.edges, strict=True)
    }
    return json.dumps({"intercept": model.intercept, "edges": edges, "terms": terms})


def model_from_json(text: str) -> AdditiveModel:
    """Deserialize a model written by :func:`model_to_json`."""
    model_dict = json.loads(text)
    terms = {
        tuple(map(FEATURES.index, term["features"])): np.array(term["log_odds"])
        for term in model_dict["terms"]
    }
    edges = [np.array(model_dict["edges"][name]) for name in FEATURES]
    return AdditiveModel(edges, model_dict["intercept"], terms)


def _extract_packed_features(texts: list[bytes]) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in extract_text_features(texts)], pa.binary()
    )
