"""Shared tokenizer and edge-case corpus fixtures for the corpus operator tests."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece

from inningscast.llm.queries import TOKENIZER_FILE
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EMBEDDING_SCHEMA,
    LABEL_SCHEMA,
    PAGE_SCHEMA,
    make_arrow_table,
    generate_low_quality_text,
    generate_text,
)


@pytest.fixture(scope="session")
def model_path():
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


@pytest.fixture(scope="session")
def library(model_path):
    """Return the reference tokenizer from the SentencePiece library."""
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return the path to synthetic tables with nulls, empty and very long texts, duplicates and ties."""
    rng = random.Random(1)
    normal = np.random.default_rng(1).normal
    shared_passage = generate_text(rng, 60)
    texts = [generate_text(rng, rng.randrange(30, 300)) for _ in range(160)]
    texts += [generate_low_quality_text(rng) for _ in range(60)]
    texts += [
        f"{generate_text(rng, 80)}\n{shared_passage} {generate_text(rng, 25)}"
        for _ in range(10)
    ]
    texts += [texts[0]] * 80 + [
        texts[1].upper(),
        texts[2].replace(" ", " \t"),
        texts[3] + " end",
    ]
    texts += [
        None,
        "",
        " \n\t",
        "one",
        "two words",
        "É ü\u00a0ß 漢字 🙂 \0",
        "la " * 300,
    ]
    texts += [generate_text(rng, 70_000) + " " + shared_passage, "x" * 50_000]
    sources = ["hot", "hot", "hot", "cold", None, ""]
    documents = [
        (i, t, "en", rng.choice(sources), len(t or "")) for i, t in enumerate(texts)
    ]
    labels = [(i, int(i < 160), 0) for i in range(220)] + [
        (5, 1, 0),
        (None, 1, 0),
        (7, None, None),
    ]

    vectors = normal(size=(130, 16)).tolist()
    vectors += [vectors[0]] * 60 + [
        (vectors[1] + normal(size=16) / 20).tolist() for _ in range(10)
    ]
    vectors += [
        None,
        [0.0] * 16,
        *([invalid] + [1.0] * 15 for invalid in (None, np.nan, -np.inf)),
    ]

    urls = [
        None,
        "",
        "example.net/en/",
        "HTTP://A.Example.NET/en/X?q#f",
        "http://example.net",
    ]
    urls += [
        "http://xnet/",
        "http://net/",
        "a://É.org/fr/b://c",
        "http://example.com#/de/",
        "://",
    ]
    urls += [
        "http://notexample.net/en/",
        "http://a.org/fr/\r\nb: c",
        "a://b.net/" + "p" * 50_000,
    ]
    bodies = [
        None,
        "",
        "<p>é</p>",
        "<p>é</p>",
        "\r\n\r\nWARC/1.1\r\n\0",
        "<b>" * 50_000,
    ]
    pages = [(99 - i, url, bodies[i % len(bodies)]) for i, url in enumerate(urls)]

    embeddings = [(i, vector, i % 3) for i, vector in enumerate(vectors)]
    return _write_tables(
        tmp_path_factory.mktemp("odd"), documents, labels, embeddings, pages
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return _write_tables(tmp_path_factory.mktemp("empty"), [], [], [], [])


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir", "empty_dir"])
def corpus_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


def _write_tables(output_dir, *tables):
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": LABEL_SCHEMA,
        "embeddings": EMBEDDING_SCHEMA,
        "pages": PAGE_SCHEMA,
    }
    for (name, schema), rows in zip(schemas.items(), tables):
        pq.write_table(make_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)
