"""Temperature sampling of sources to a token budget, implemented in pure Spark SQL."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inningscast.functions.names import named
from inningscast.llm.columns import (
    pack_columns,
    integer_divide,
    unpack_columns,
    word_count,
)
from inningscast.llm.permutation import permute
from inningscast.operators.joins import (
    MaterializedTable,
    join_lookup,
    materialize_with_size,
)
from inningscast.workspace import truncate_lineage

_BISECTION_STEPS = 40


@dataclass(frozen=True)
class TemperatureWeights:
    """Source weights proportional to ``tokens ** exponent``: natural at 1 and uniform at 0.

    ``sources`` maps each positive token count to the number of sources with that count. The
    distinct counts sum to at most the corpus total, so there are fewer than ``sqrt(2 * total)``.
    """

    sources: Mapping[int, int]

    @property
    def total(self) -> int:
        """Total token count across all sources."""
        return sum(tokens * count for tokens, count in self.sources.items())

    def normaliser(self, exponent: float) -> float:
        """Return the normalization constant that makes the weights sum to 1."""
        return math.fsum(
            count * tokens**exponent for tokens, count in self.sources.items()
        )

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights, normalized by that of a uniform distribution."""
        max_entropy = math.log(sum(self.sources.values()))
        normaliser = self.normaliser(exponent)
        weights = (
            (tokens**exponent / normaliser, count)
            for tokens, count in self.sources.items()
        )
        return (
            -math.fsum(count * w * math.log(w) for w, count in weights) / max_entropy
            if max_entropy
            else 1.0
        )

    def most_epochs(self, exponent: float, budget: int) -> float:
        """Return the number of epochs the smallest source needs to fill its share of ``budget``."""
        return budget * min(self.sources) ** (exponent - 1) / self.normaliser(exponent)

    def exponent(self, target_entropy: float, max_epochs: float, budget: int) -> float:
        """Find the largest exponent meeting ``target_entropy``, increased to fit ``max_epochs``."""
        if not self.sources:
            return 1.0
        if budget > max_epochs * self.total:
            raise ValueError(
                f"{budget} tokens take more than {max_epochs} epochs of {self.total}"
            )
        entropy_exponent = _bisect(
            lambda x: self.entropy(x) >= target_entropy, safe=0.0, wanted=1.0
        )
        return _bisect(
            lambda x: self.most_epochs(x, budget) <= max_epochs, 1.0, entropy_exponent
        )


def mix_sources(
    docs: DataFrame,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    budget: int | None = None,
    source_col: str = "source",
    tokens: Column | None = None,
    key_cols: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Downsample large sources and upsample small ones, with a row per sampled document and epoch.

    The token distribution is flattened until its normalized entropy reaches ``target_entropy``,
    subject to a limit of ``max_epochs`` epochs per source. Each source's quota is its ``weight``
    times ``budget``, which defaults to the corpus token count. Its documents are hashed into
    blocks, the blocks are reshuffled every ``epoch``, and the last epoch stops before the first
    document that would exceed the quota. Sorting by ``position``, which ranges from 0 to 1 within
    each source, interleaves the sources evenly. ``tokens`` defaults to the word count of ``text``
    and is returned as ``n_tokens``.

    A source with n documents has about sqrt(n) blocks of sqrt(n) documents. Each window partition
    holds only one source's block totals or one block's document totals, never the text itself.

    Null is treated as a source of its own. Null or negative ``tokens`` count as 0; such documents
    are sampled with their blocks, but a source with no tokens has no weight and produces no rows.
    Documents are never truncated. Rows with equal ``key_cols`` are kept or dropped together.
    Empty input produces empty output.
    """
    if not 0 <= target_entropy <= 1 or max_epochs <= 0 or (budget or 0) < 0:
        raise ValueError(
            "The entropy is a share from 0 to 1; epochs and budget must be positive"
        )
    tokens = word_count(F.col("text")) if tokens is None else tokens
    packed_docs = pack_columns(
        docs,
        source=F.coalesce(
            F.concat(F.lit("="), named(source_col).cast("string")), F.lit("")
        ),
        tokens=F.greatest(tokens.cast("long"), F.lit(0)),
        draw=F.xxhash64(F.lit(seed), *map(named, key_cols)),
    )
    block = F.pmod("draw", "blocks").alias("block")
    block_counts = materialize_with_size(
        packed_docs.groupBy("source").agg(F.ceil(F.sqrt(F.count("*"))).alias("blocks"))
    )
    block_totals = truncate_lineage(
        join_lookup(packed_docs, block_counts, ["source"])
        .groupBy("source", "blocks", block)
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    source_totals = block_totals.groupBy("source").agg(F.sum("tokens").alias("total"))
    source_weights = TemperatureWeights(
        dict(source_totals.groupBy("total").count().collect())
    )
    budget = source_weights.total if budget is None else budget
    exponent = source_weights.exponent(target_entropy, max_epochs, budget)
    weight = F.pow("total", exponent) / (source_weights.normaliser(exponent) or 1.0)

    cutoff_blocks = materialize_with_size(
        _find_cutoff_blocks(block_totals, weight, budget, seed)
    )
    cutoffs = materialize_with_size(
        cutoff_blocks.rows.join(
            _find_cutoff_documents(packed_docs, cutoff_blocks, block), "source", "left"
        )
    )
    sampled_docs = (
        join_lookup(packed_docs, cutoffs, ["source"], "inner")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("last_epoch"))))
        .withColumn("step", _block_read_position(block, F.col("epoch"), seed))
        .filter("step < last_step OR step = last_step AND draw <= last_draw")
    )
    return unpack_columns(
        sampled_docs,
        {
            "n_tokens": F.col("tokens"),
            "weight": F.col("weight"),
            "epoch": F.col("epoch"),
            "position": (F.col("step") + 0.5) / (F.col("last_step") + 1),
        },
    )


def _block_read_position(block: Column, epoch: Column, seed: int) -> Column:
    """Return the block's zero-based position in its source's read order, counting prior epochs."""
    permutation_key = F.xxhash64(F.lit(seed), "source", epoch)
    return epoch * F.col("blocks") + permute(block, F.col("blocks"), permutation_key)


def _find_cutoff_blocks(
    block_totals: DataFrame, weight: Column, budget: int, seed: int
) -> DataFrame:
    """Find each source's final epoch and block, and the token quota remaining for that block."""
    source_window = Window.partitionBy("source")
    preceding_tokens = F.sum("tokens").over(source_window.orderBy("last_step")) - F.col(
        "tokens"
    )
    return (
        block_totals.withColumn("total", F.sum("tokens").over(source_window))
        .withColumns({"weight": weight, "quota": F.round(weight * budget).cast("long")})
        .filter("quota > 0")
        .withColumn(
            "last_epoch", integer_divide(F.col("quota") - 1, F.col("total")).cast("int")
        )
        .withColumn(
            "last_step", _block_read_position(F.col("block"), F.col("last_epoch"), seed)
        )
        .withColumn(
            "room",
            F.col("quota") - F.col("last_epoch") * F.col("total") - preceding_tokens,
        )
        .filter("0 < room AND room <= tokens")
        .withColumnRenamed("block", "last_block")
        .select(
            "source",
            "blocks",
            "weight",
            "last_epoch",
            "last_step",
            "last_block",
            "room",
        )
    )


def _find_cutoff_documents(
    docs: DataFrame, cutoff_blocks: MaterializedTable, block: Column
) -> DataFrame:
    """Find the last document in each source's cutoff block that fits the remaining quota."""
    block_docs = join_lookup(docs, cutoff_blocks, ["source"], "inner").filter(
        block == F.col("last_block")
    )
    return (
        block_docs.groupBy("source", "room", "draw")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "filled", F.sum("tokens").over(Window.partitionBy("source").orderBy("draw"))
        )
        .filter("filled <= room")
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"))
    )


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Find the value nearest ``wanted`` satisfying a monotonic predicate that holds at ``safe``."""
    if predicate(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe
