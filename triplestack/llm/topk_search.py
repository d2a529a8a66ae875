"""Exact top-k search by distributed histogram selection.

All scores are integers.  Histograms over all candidates narrow down, pass by pass,
where each query's k-th best score lies; then only candidates that reach it are output.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplestack.session import stored

#: Vectors in a block.
BLOCK = 4096
#: Queries of a block that are scored at once.
SLICE = 128
BINS = 512
#: The most groups that candidates are dealt into; each group meets all queries.
TILES = 64


def _narrowed(vectors: np.ndarray) -> bytes:
    """Vectors of integers as the smallest type that holds them."""
    low, high = vectors.min(), vectors.max()
    kind = next((t for t in (np.int8, np.int16, np.int32) if np.iinfo(t).min <= low and high <= np.iinfo(t).max), np.float64)
    return vectors.astype(kind).tobytes()


def _matrix(values: bytes, n: int, size: int) -> np.ndarray:
    """The ``n`` vectors of ``size`` components that :func:`_narrowed` packed, one a row."""
    kind = {1: np.int8, 2: np.int16, 4: np.int32, 8: np.float64}[len(values) // (n * size)]
    return np.frombuffer(values, kind).astype(np.float64).reshape(n, size)


def _pack(rows: DataFrame, columns: list[str], n_blocks: int) -> DataFrame:
    """Blocks of vectors of one length, with their other columns, as bytes."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, own in frame.groupby(frame["vector"].map(len)):
                for at in range(0, len(own), BLOCK):
                    part = own.iloc[at : at + BLOCK]
                    values = {c: part[c].to_numpy(np.int64).tobytes() for c in columns}
                    yield pd.DataFrame([{"size": size, "vectors": _narrowed(np.stack(part["vector"])), **values}])

    schema = "size int, vectors binary, " + ", ".join(f"{c} binary" for c in columns)
    return rows.select("vector", *columns).repartition(n_blocks).mapInPandas(pack, schema)


def _numbers(values: bytes) -> np.ndarray:
    return np.frombuffer(values, np.int64)


def _tiles(queries: DataFrame, candidates: DataFrame, n_tiles: int) -> DataFrame:
    """Each block of queries beside each block of candidates with vectors of the same length.

    Blocks are much larger than Spark expects of their files, so neither side may be broadcast.
    """
    every = queries.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))))
    return every.join(candidates.hint("merge"), ["size", "tile"])


def _scores(tile: pd.Series) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(queries, their integer scores, which of them count) for slices of a tile's queries."""
    ids, own = _numbers(tile["candidate"]), _numbers(tile["query"])
    candidates = _matrix(tile["candidates"], len(ids), tile["size"])
    vectors = _matrix(tile["vectors"], len(own), tile["size"])
    for at in range(0, len(own), SLICE):
        some = slice(at, at + SLICE)
        yield some, (vectors[some] @ candidates.T).astype(np.int64), own[some, None] != ids


def _histograms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    tiles = (tile for frame in frames for _, tile in frame.iterrows())
    # A block of queries meets a group's blocks of candidates one after another.
    for query, group in groupby(tiles, key=lambda tile: tile["query"]):
        own = _numbers(query)
        total = np.zeros((len(own), BINS), np.int64)
        for tile in group:
            low, span = _numbers(tile["low"]), _numbers(tile["span"])
            width = -(-span // BINS)
            for some, scores, counted in _scores(tile):
                scores -= low[some, None]
                at = np.flatnonzero(counted & (scores >= 0) & (scores < span[some, None]))
                rows = at // scores.shape[1]
                bins = scores.ravel()[at] // width[some][rows]
                total[some] += np.bincount(rows * BINS + bins, minlength=len(scores) * BINS).reshape(-1, BINS)
        for at in range(0, len(own), SLICE):
            rows, bins = np.nonzero(total[at : at + SLICE])
            yield pd.DataFrame({"query": own[at + rows], "bin": bins, "n": total[at + rows, bins]})


def _reaching(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for _, tile in frame.iterrows():
            ids, own = _numbers(tile["candidate"]), _numbers(tile["query"])
            low, ties = _numbers(tile["low"]), _numbers(tile["missing"])
            order = np.argsort(ids, kind="stable")
            for some, scores, counted in _scores(tile):
                scores, counted = scores[:, order], counted[:, order]
                equal = counted & (scores == low[some, None])
                equal &= equal.cumsum(axis=1) <= ties[some, None]  # of equal scores the smallest ids suffice
                rows, columns = np.nonzero(equal | (counted & (scores > low[some, None])))
                yield pd.DataFrame(
                    {"query": own[some][rows], "candidate": ids[order][columns], "score": scores[rows, columns]}
                )


def _bins_of_kth(histograms: DataFrame) -> DataFrame:
    """(query, bin, above): the bin that holds the k-th best score, and the scores in higher bins."""
    down = Window.partitionBy("query").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    above = F.coalesce(F.sum("n").over(down), F.lit(0))
    return (
        histograms.withColumn("above", above)
        .where(F.col("above") < F.col("missing"))
        .groupBy("query")
        .agg(F.min("bin").alias("bin"), F.max("above").alias("above"))
    )


def top_k(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, id_col, score): the ``k`` best candidates of each query, by inner product.

    ``vector`` is an array of integers; ``is_query`` tells which rows are queries.
    Candidates are all rows but those with the query's own id.  Equal scores are
    ranked by the smaller id.  A query with fewer than ``k`` candidates gets them
    all.  Vectors that are null, empty or hold nulls, and rows without id, take no
    part; vectors of different lengths are not compared.  Repeated rows count as
    often as they occur.  Scores must lie below 2**53.
    """
    whole = F.size(vector) > 0
    rows = stored(
        vectors.where(F.col(id_col).isNotNull() & whole & ~F.exists(vector, lambda x: x.isNull())).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"), is_query.alias("asks")
        ),
        "vectors",
    )
    norm = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    n_rows, n_queries, reach = rows.agg(F.count("*"), F.count_if("asks"), F.max(norm)).first()
    n_candidate_blocks = -(-n_rows // BLOCK) or 1
    n_tiles = min(n_candidate_blocks, TILES)
    candidates = _pack(rows.withColumnRenamed("id", "candidate"), ["candidate"], n_candidate_blocks)
    candidates = stored(
        candidates.select(
            "size",
            "candidate",
            F.col("vectors").alias("candidates"),
            F.pmod(F.xxhash64("candidate"), F.lit(n_tiles)).cast("int").alias("tile"),
        ),
        "vector-blocks",
    )
    reach = reach or 0
    span = 2 * reach + 1
    state = rows.where("asks").dropDuplicates(["id"]).select(
        F.col("id").alias("query"),
        "vector",
        F.lit(-reach).cast("long").alias("low"),
        F.lit(span).cast("long").alias("span"),
        F.lit(k).cast("long").alias("missing"),
    )
    n_blocks = -(-n_queries // BLOCK) or 1
    columns = ["query", "low", "span", "missing"]
    while span > 1:
        width = -(-span // BINS)
        tiles = _tiles(_pack(state, columns, n_blocks), candidates, n_tiles)
        counted = tiles.mapInPandas(_histograms, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        found = _bins_of_kth(counted.join(state.select("query", "missing"), "query"))
        state = stored(
            state.join(found, "query", "left").select(
                "query",
                "vector",
                (F.col("low") + F.coalesce("bin", F.lit(0)) * width).alias("low"),
                F.lit(width).cast("long").alias("span"),
                (F.col("missing") - F.coalesce("above", F.lit(0))).alias("missing"),
            ),
            "kth-scores",
        )
        span = width
    reaching = _tiles(_pack(state, columns, n_blocks), candidates, n_tiles).mapInPandas(
        _reaching, "query long, candidate long, score long"
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "candidate")
    return (
        reaching.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select(F.col("query").alias("query_id"), "rank", F.col("candidate").alias(id_col), "score")
    )
