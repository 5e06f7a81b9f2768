"""Exact substring deduplication within and across documents."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inningscast.functions.names import named, quote_identifier
from inningscast.llm.columns import pack_columns, unpack_columns, split_words
from inningscast.llm.kernels.arrays import split_tile
from inningscast.llm.kernels.suffix_automaton import ReferenceShard
from inningscast.llm.kernels.words import TokenizedTexts, to_utf8_bytes, pieces
from inningscast.llm.repeat_screen import RepeatPrefilter
from inningscast.llm.tasks import broadcast_with_code
from inningscast.llm.tiles import assign_tiles
from inningscast.operators.joins import join_lookup, materialize_with_size
from inningscast.workspace import truncate_lineage

# An automaton uses about 400 bytes of worker memory per word.
SHARD_WORDS = 2**16
BROADCAST_WORDS = 2**18
SCREEN_GROUP_BYTES = 2**22

_MAX_ID = 2**63 - 1
_PROBE_WORDS_PER_SHARD_WORD = 4
_MATCH_SCHEMA = "doc long, variant long, start long, stop long, words binary"
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start long, stop long>>"


def remove_repeated_substrings(
    docs: DataFrame,
    min_words: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_words: int = SHARD_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
    screen: RepeatPrefilter | None = None,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs earlier in the corpus.

    An occurrence is earlier if, in the input, it is in a document with a smaller integer id or
    starts at a lower offset in the same document. Each span is removed from the text along with its
    trailing whitespace; everything else is unchanged. Adds ``n_words``, ``n_removed`` and
    ``removed_spans``, where a span is a 0-based, half-open word range ``[start, stop)``.

    Passages that may be repeated later are partitioned into reference shards of ``shard_words``
    words, and a task builds each shard's suffix automaton. Candidate duplicates are streamed
    through their source's automaton, whose matching statistics give the spans. The automata are
    broadcast if they total at most ``broadcast_words`` words. Otherwise candidates are shuffled by
    shard, and a hot shard is rebuilt in as many tasks as its candidates require. Both strategies
    give the same result. ``screen`` overrides the default prefilter, which is sized to the corpus.

    Every input row is returned once. A null text stays null and has no words; texts are never
    truncated. Null ids sort last. Rows with the same id and text are treated as one document and
    get the same result; different texts sharing an id are ordered by hash. Empty input produces
    empty output.
    """
    if min_words < 1 or screen and screen.width != min_words:
        raise ValueError("min_words must be at least 1, and the width of the screen")
    doc_id = F.coalesce(named(id_col).cast("long"), F.lit(_MAX_ID))
    text = named(text_col).cast("string")
    corpus_bytes, max_rows_per_id = (
        docs.select(doc_id.alias("doc"), F.octet_length(text).alias("size"))
        .groupBy("doc")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .agg(F.sum("size"), F.max("rows"))
        .first()
    )
    has_duplicate_ids = (max_rows_per_id or 0) > 1
    keys = {
        "doc": doc_id,
        "variant": F.xxhash64(text) if has_duplicate_ids else F.lit(0).cast("long"),
    }
    packed_df = pack_columns(docs, text=text, **keys)
    texts_df = packed_df.select(*keys, "text")
    texts_df = texts_df.dropDuplicates(list(keys)) if has_duplicate_ids else texts_df

    screen = screen or RepeatPrefilter(
        min_words, math.ceil((corpus_bytes or 1) / SCREEN_GROUP_BYTES)
    )
    candidate_spans_df = truncate_lineage(screen.stretches(texts_df))
    spans_df = _find_repeated_spans(
        _match_spans(
            texts_df, candidate_spans_df, min_words, shard_words, broadcast_words
        )
    )

    metadata_df = packed_df.select(
        *keys,
        F.col("row").withField(quote_identifier(text_col), F.lit("")).alias("row"),
    )
    if has_duplicate_ids:
        # This join order lets adaptive query execution split the skew from heavily duplicated rows.
        joined_df = join_lookup(
            metadata_df,
            materialize_with_size(texts_df.join(spans_df, list(keys), "left")),
            list(keys),
        )
    else:
        # Keep texts_df as its own join input, as in _extract_passages, so the shuffle is reused.
        joined_df = texts_df.join(
            metadata_df.join(spans_df, list(keys), "left"), list(keys)
        )
    deduplicated_df = joined_df.withColumn(
        "cut", F.arrow_udf(_remove_spans, _REMOVAL_SCHEMA)("text", "spans")
    )
    output_columns = {
        text_col: F.coalesce("cut.text", "text"),
        "n_words": F.col("cut.n_words"),
        "n_removed": F.col("cut.n_removed"),
        "removed_spans": F.col("cut.spans"),
    }
    return unpack_columns(deduplicated_df, output_columns)


def _match_spans(
    texts_df: DataFrame,
    spans_df: DataFrame,
    min_words: int,
    shard_words: int,
    broadcast_words: int,
) -> DataFrame:
    """Match each probe span against its shard's suffix automaton."""
    reference_words = (
        spans_df.filter("NOT is_probe").agg(F.sum(_span_length())).first()[0] or 0
    )
    num_shards = max(math.ceil(reference_words / shard_words), 1)
    spans_df = spans_df.withColumn("shard", F.col("unit") % num_shards).drop("unit")
    if reference_words <= broadcast_words:
        return _match_by_broadcast(texts_df, spans_df, min_words)

    def match_tile(tile: pa.Table) -> pa.Table:
        references, probes = split_tile(tile)
        return ReferenceShard(references).repeats(probes, min_words)

    max_probe_words = _PROBE_WORDS_PER_SHARD_WORD * shard_words
    id_cols = ["doc", "variant", "start"]
    tiles_df = assign_tiles(
        spans_df, ["shard"], id_cols, None, max_probe_words, _span_length()
    )
    return (
        _extract_passages(texts_df, tiles_df)
        .groupBy("shard", "tile")
        .applyInArrow(match_tile, _MATCH_SCHEMA)
    )


def _match_by_broadcast(
    texts_df: DataFrame, spans_df: DataFrame, min_words: int
) -> DataFrame:
    def build_automaton(references: pa.Table) -> pa.Table:
        automaton = cloudpickle.dumps(ReferenceShard(references))
        return pa.table({"shard": references["shard"][:1], "automaton": [automaton]})

    references_df = _extract_passages(texts_df, spans_df.filter("NOT is_probe"))
    automata_df = references_df.groupBy("shard").applyInArrow(
        build_automaton, "shard long, automaton binary"
    )
    automata = broadcast_with_code(
        texts_df.sparkSession,
        {shard: pickle.loads(data) for shard, data in automata_df.collect()},
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["passage"]):
                probes = pa.table(batch[chunk])
                shard_ids = batch["shard"][chunk].to_numpy()
                for shard in np.unique(shard_ids).tolist():
                    matches = automata.value[shard].repeats(
                        probes.filter(shard_ids == shard), min_words
                    )
                    yield from matches.to_batches()

    return _extract_passages(texts_df, spans_df.filter("is_probe")).mapInArrow(
        match_batches, _MATCH_SCHEMA
    )


def _extract_passages(texts_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add the words of each span as ``passage``, tokenizing each text only once."""
    keys = ["doc", "variant"]
    span_struct = F.struct(*spans_df.drop(*keys).columns)
    doc_spans_df = spans_df.groupBy(*keys).agg(
        F.collect_list(span_struct).alias("stretches")
    )
    passage = F.slice(
        "words", (F.col("start") + 1).cast("int"), _span_length().cast("int")
    )
    return (
        texts_df.join(doc_spans_df, keys)
        .select(*keys, "stretches", split_words(F.col("text")).alias("words"))
        .select(*keys, "words", F.inline("stretches"))
        .select(*spans_df.columns, F.concat_ws(" ", passage).alias("passage"))
    )


def _find_repeated_spans(matches_df: DataFrame) -> DataFrame:
    """Collect the duplicate spans of each document.

    An n-gram that its automaton did not confirm has a hash collision with a different, earlier one.
    Collisions can mask true duplicates, so these n-grams are compared with each other by content.
    """
    salt = F.when(F.col("words").isNull(), F.xxhash64("doc", "variant", "start"))
    occurrence_window = Window.partitionBy("words", salt).orderBy(
        "doc", "variant", "start"
    )
    return (
        matches_df.withColumn("turn", F.row_number().over(occurrence_window))
        .filter("words IS NULL OR turn > 1")
        .groupBy("doc", "variant")
        .agg(F.sort_array(F.collect_list(F.array("start", "stop"))).alias("spans"))
    )


def _span_length() -> Column:
    return F.col("stop") - F.col("start")


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Count the words in each text and remove its spans. Unchanged texts are returned as null."""
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    for texts, spans in batches:
        for chunk in pieces(texts):
            tokenized = TokenizedTexts(to_utf8_bytes(texts[chunk]))
            merged_spans = [
                _merge(row_spans or ()) for row_spans in spans[chunk].to_pylist()
            ]
            cleaned_texts = [
                _text_without_spans(tokenized, i, row_spans) if row_spans else None
                for i, row_spans in enumerate(merged_spans)
            ]
            fields = {
                "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
                "n_words": tokenized.counts,
                "n_removed": [
                    sum(stop - start for start, stop in row_spans)
                    for row_spans in merged_spans
                ],
                "spans": pa.array(merged_spans, spans_type),
            }
            yield pa.record_batch(fields).to_struct_array()


def _merge(spans: list[list[int]]) -> list[tuple[int, int]]:
    """Merge sorted spans that are adjacent or overlapping."""
    merged: list[tuple[int, int]] = []
    for start, stop in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged


def _text_without_spans(
    tokenized: TokenizedTexts, row_index: int, spans: list[tuple[int, int]]
) -> bytes:
    text_start = tokenized.offsets[row_index]
    text_end = tokenized.offsets[row_index + 1] - 1
    word_starts = np.append(
        tokenized.starts[tokenized.firsts[row_index] :][: tokenized.counts[row_index]],
        text_end,
    )
    boundaries = [text_start, *word_starts[np.ravel(spans)], text_end]
    return b"".join(
        tokenized.data[start:stop]
        for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
