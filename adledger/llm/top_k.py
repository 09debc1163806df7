"""Exact search for the highest inner products, as a nearest-neighbour join over Voronoi cells.

With one more component that fills each vector up to the length of the
longest, the highest inner product is the smallest distance. Every vector
belongs to the cell of its nearest pivot. From a summary of each cell follows
how far the k-th neighbour of a group of queries can be at most, and so which
cells the group can skip. Queries are the smaller side: they are what is
copied, and only to cells that may hold one of their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adledger.llm.frames import settled

# Products of whole numbers are exact in floating point up to here.
_EXACT = 2**53
# Cells there are at least and at most, and how many rows one should hold between these bounds.
FEWEST_CELLS, MOST_CELLS, CELL_ROWS = 48, 512, 20_000


def whole_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` for every component; null if the vector or a component is null or not finite."""
    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    doubles = vector.cast("array<double>")
    return F.when(F.coalesce(F.exists(doubles, bad), F.lit(True)), F.lit(None)).otherwise(
        F.transform(doubles, lambda x: F.floor(x * scale)))


def _matrix(column: pd.Series, width: int, kind: type = float) -> np.ndarray:
    """Vectors as rows, shorter ones filled with zeros."""
    out = np.zeros((len(column), width), kind)
    for i, vector in enumerate(column):
        out[i, : len(vector)] = vector
    return out


def _lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    return np.column_stack([rows, np.sqrt(np.maximum(0, longest**2 - (rows**2).sum(axis=1)))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(0, squares))


def search_plan(asked: pd.DataFrame, size: pd.DataFrame, near: pd.DataFrame, between: np.ndarray, k: int, block: int, slack: float) -> pd.DataFrame:
    """Which cells the queries of each region must search, and how each cell is dealt out.

    ``asked`` has a region's ``reach`` and number of queries (``asks``), ``size``
    a cell's ``rows`` and ``radius``, ``near`` the smallest distances (``away``)
    within each cell, ``between`` the distances of all pivots. A cell is split
    into ``blocks`` of its rows and ``shares`` of the queries that need it.
    Its rows are copied once a share, so queries elsewhere cost it nothing.
    """
    found = []
    for region, reach, asks in zip(asked["region"], asked["reach"], asked["asks"], strict=True):
        far = np.sort(between[region, near["cell"]] + near["away"].to_numpy() + reach)
        bound = far[k] if len(far) > k else np.inf
        needed = size[between[region, size["cell"]] - reach - size["radius"].to_numpy() <= bound + slack]
        found.append(needed.assign(region=region, asks=asks))
    plan = pd.concat(found)
    plan["blocks"] = -(-plan["rows"] // block)
    plan["shares"] = -(-plan.groupby("cell")["asks"].transform("sum") // (4 * block))
    return plan[["region", "cell", "blocks", "shares"]].astype(int)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int | None = None, block: int = 4096,
                       id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """For each query row its ``k`` highest inner products with other rows.

    ``vectors`` holds whole numbers. Returns ``query_id``, ``rank`` from 1,
    the id column and ``score``; ties go to the smaller id, and a query with
    fewer than ``k`` other rows gets them all. A query is never its own
    neighbour, nor is a row with the same id. Null vectors take no part;
    shorter vectors count as filled with zeros. An empty table gives an empty
    result. Pivots are a bounded sample of the rows, by default one for every
    20,000 rows, but 48 at least and 512 at most; summaries have a few rows for
    each pivot, and no task compares more than ``block`` rows at a time.
    """
    spark = vectors.sparkSession
    out_type = f"query_id long, `{id_column}` long, score long"
    rows = vectors.filter(F.col(vector_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<long>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("query"))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    shape = rows.agg(F.max(F.size("vector")).alias("width"), F.max(square).alias("square"), F.count(F.lit(1)).alias("rows")).first()
    width, longest = shape["width"] or 0, float(shape["square"] or 0) ** 0.5
    exact = longest**2 < _EXACT
    pivots = pivots or min(MOST_CELLS, max(FEWEST_CELLS, shape["rows"] // CELL_ROWS))
    sample = rows.orderBy(F.xxhash64("id", "vector")).limit(pivots).select("vector").toPandas()
    centres = np.unique(_lifted(_matrix(sample["vector"], width), longest), axis=0) if len(sample) else np.zeros((1, width + 1))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            plain = _matrix(batch["vector"], width)
            away = _distances(_lifted(plain, longest), centres)
            flat = np.column_stack([plain, np.full(len(plain), 0.0)])
            asks = _distances(flat, centres)
            yield batch.assign(cell=away.argmin(axis=1), away=away.min(axis=1), region=asks.argmin(axis=1), reach=asks.min(axis=1))

    cells = settled(rows.mapInPandas(place, "id long, vector array<long>, query boolean, cell int, away double, region int, reach double"), "top_k_cells")

    # Summaries: per cell its size, radius and k + 1 smallest distances (a query may be one of them).
    nearest = Window.partitionBy("cell").orderBy("away")
    near = cells.select("cell", "away").withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= k + 1).toPandas()
    size = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"), F.max("away").alias("radius")).toPandas()
    asked = cells.filter("query").groupBy("region").agg(F.max("reach").alias("reach"), F.count(F.lit(1)).alias("asks")).toPandas()
    if asked.empty:
        return spark.createDataFrame([], f"query_id long, rank int, `{id_column}` long, score long")
    needs = search_plan(asked, size, near, _distances(centres, centres), k, block, slack=1e-6 * (1 + longest))

    # A large cell is searched in blocks of rows, and many queries in shares.
    dealt = needs[["cell", "blocks", "shares"]].drop_duplicates()
    plan = F.broadcast(spark.createDataFrame(list(needs.itertuples(index=False, name=None)), "region int, cell int, blocks int, shares int"))
    parts = F.broadcast(spark.createDataFrame(list(dealt.itertuples(index=False, name=None)), "cell int, blocks int, shares int"))
    group = ["cell", "block", "share"]
    columns = [*group, "id", "vector"]
    data = cells.join(parts, "cell").select(
        "cell", F.pmod(F.xxhash64("id", "vector"), "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), "id", "vector")
    queries = cells.filter("query").drop("cell").join(plan, "region").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("id"), "shares").cast("int").alias("share"), "id", "vector")

    def search(asks: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("id", kind="stable")
        ids, found = held["id"].to_numpy(), []
        kind = float if exact else np.int64
        there = _matrix(held["vector"], width, kind)
        for at in range(0, len(asks) if len(held) else 0, 1024):
            part = asks.iloc[at : at + 1024]
            scores = (_matrix(part["vector"], width, kind) @ there.T).astype(np.int64)
            for query, line in zip(part["id"], scores, strict=True):
                other = np.flatnonzero(ids != query)
                line = line[other]
                if len(line) > k:  # all that reach the k-th score; ids are in order, so ties keep the smaller
                    least = np.partition(line, len(line) - k)[len(line) - k]
                    keep = np.flatnonzero(line >= least)
                    keep = keep[np.argsort(-line[keep], kind="stable")][:k]
                else:
                    keep = np.arange(len(line))
                found.append(pd.DataFrame({"query_id": query, id_column: ids[other[keep]], "score": line[keep]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], id_column: [], "score": []}, dtype="int64")

    # New column identities: both sides come from the same table.
    queries = queries.select(*[F.col(c).alias(c) for c in columns])
    local = queries.groupBy(*group).cogroup(data.groupBy(*group)).applyInPandas(search, out_type)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    return local.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", id_column, "score")
