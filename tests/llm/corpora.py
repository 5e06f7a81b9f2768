"""Synthetic data generators and reference implementations for the corpus operator tests."""

from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from inningscast.llm.mixing import TemperatureWeights

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"
PAGE_SCHEMA = "page_id long, url string, html string"

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
    "array<long>": pa.list_(pa.int64()),
}
# Temporary column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row id node parent serial leader copies content vector tile is_probe doc variant spans cut "
    "start key number part place outcome tokens draw block blocks step page payload sha1 a.b"
).split()
_SYLLABLES = "an be ci do er fa gu hi jo ka le mi no pu ra se ti vo".split()


def make_arrow_table(rows, schema):
    fields = [field.split() for field in schema.split(",")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.table(
        {
            name: pa.array(c, _ARROW_TYPES[sql_type])
            for (name, sql_type), c in zip(fields, columns)
        }
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(list(rows), schema), schema)


def with_conflicting_columns(df, *extra_columns):
    """Add string columns that collide with internal column names, each set to its own name."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)),
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def generate_text(rng, num_words):
    """Generate random sentences with ``num_words`` words in total."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]) for start in range(0, num_words, 11)
    )
    return " ".join(sentence.capitalize() + "." for sentence in sentences)


def generate_low_quality_text(rng):
    """Generate text that is symbol-heavy, all uppercase or a single repeated word."""
    words = generate_text(rng, rng.randrange(30, 300)).split()
    return rng.choice(
        ["$$$ ".join(words), "!! ".join(words).upper(), f"{words[0]} " * len(words)]
    )


def connected_component_labels(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    adjacency, labels = defaultdict(list), {}
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack += adjacency[node]
    return labels


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle, seed=42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hash_bits)),
        2,
    )


def hamming_components(fingerprints, max_distance):
    """Map each ID to its component, linking unsigned fingerprints within ``max_distance`` bits."""
    pairs = combinations(fingerprints.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]
    return connected_component_labels(fingerprints, edges)


def remove_duplicate_spans(texts, window_size):
    """Map each document ID in ``texts`` to the words not covered by a previously seen n-gram."""
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = (texts[doc_id] or "").encode().split(), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(ngram)
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return remaining_words


def assert_fills_quotas(sampled_ids, docs, budget=None, entropy=0.95, max_epochs=4.0):
    """Assert that each source is sampled evenly and to within one document of its token quota.

    Return the expected mixture weight of each source.
    """
    token_counts = defaultdict(dict)
    sample_counts = Counter(sampled_ids)
    for doc in docs:
        if size := len((doc["text"] or "").encode().split()):
            token_counts[doc["source"]][doc["doc_id"]] = size
    totals = {
        source: sum(doc_sizes.values()) for source, doc_sizes in token_counts.items()
    }
    budget = budget or sum(totals.values())
    exponent = TemperatureWeights(Counter(totals.values())).exponent(
        entropy, max_epochs, budget
    )
    raw_weights = {source: total**exponent for source, total in totals.items()}
    weights = {
        source: weight / sum(raw_weights.values())
        for source, weight in raw_weights.items()
    }
    for source, doc_sizes in token_counts.items():
        shortfall = round(weights[source] * budget) - sum(
            sample_counts[i] * size for i, size in doc_sizes.items()
        )
        assert (
            0 <= shortfall < max(doc_sizes.values())
        ), f"{source} is {shortfall} tokens short"
        assert (
            max(sample_counts[i] for i in doc_sizes)
            - min(sample_counts[i] for i in doc_sizes)
            <= 1
        )
    return weights
