"""Exact maximum inner product search over integer vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inningscast.functions.names import named
from inningscast.llm.columns import is_finite_vector
from inningscast.llm.kernels.segment_bounds import search_tile
from inningscast.llm.tiles import assign_tiles
from inningscast.workspace import truncate_lineage

TILE_COMPONENTS = 2**20
_MIN_ROW_WEIGHT = 64


def quantise(vector: Column, scale: float) -> Column:
    """Quantise each component to ``floor(scale * x)``, clamped to the range of a long.

    Returns null if the vector is null or empty, or contains a null or non-finite component.
    """
    quantised = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite_vector(vector), quantised)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own: bool = True,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, 1-based ``rank``, id and ``score``.

    Ids and components must be integers; see :func:`quantise`. Both inputs can be arbitrarily large:
    they are split into blocks of ``tile_components`` values, each pair of query and candidate
    blocks (a tile) is scored in one task, and only the per-tile top ``k`` are merged. Within a
    tile, bounds from segment means and deviations prune candidates. The result is exact.

    Ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns all of
    them. ``exclude_own`` excludes candidates with the same id as the query. Rows with a null id or
    a null, empty or partly null vector are ignored, and only vectors of the same dimension are
    compared. Duplicate candidates are retained, while duplicate queries are dropped. Scores are
    clamped to the range of a long. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def prepare_vectors(df: DataFrame, is_probe: bool) -> DataFrame:
        if df.select(named(vector_col)).dtypes[0][1] in (
            "array<float>",
            "array<double>",
        ):
            raise TypeError(f"{vector_col} must hold integers; quantise it first")
        ids = named(id_col).cast("long")
        vectors = named(vector_col).cast("array<long>")
        return (
            df.select(
                ids.alias("id"),
                vectors.alias("vector"),
                F.lit(is_probe).alias("is_probe"),
            )
            .filter(F.col("id").isNotNull() & is_finite_vector(F.col("vector")))
            .withColumns(
                {"dimension": F.array_size("vector"), "content": F.xxhash64("vector")}
            )
        )

    vectors_df = prepare_vectors(candidates, False).unionByName(
        prepare_vectors(queries, True).distinct()
    )
    weight = F.greatest("dimension", F.lit(_MIN_ROW_WEIGHT))
    tiles_df = assign_tiles(
        truncate_lineage(
            vectors_df.withColumn("serial", F.monotonically_increasing_id())
        ),
        ["dimension"],
        ["serial"],
        tile_components,
        tile_components,
        weight,
    )
    scores_df = tiles_df.groupBy("dimension", "tile").applyInArrow(
        lambda tile: search_tile(tile, k, exclude_own),
        "query_id long, content long, id long, score long",
    )
    rank_window = Window.partitionBy("query_id", "content").orderBy(
        F.desc("score"), "id"
    )
    ranked_df = scores_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", F.col("id").alias(id_col), "score")
