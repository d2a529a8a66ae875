"""Short codes for vectors: product quantization, fitted by Lloyd's rounds over two trees.

Every vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position.  All arithmetic is on integers, so the
result does not depend on how the rows are spread.

A round compares trees: one over the parts of each block of vectors, built once and
stored with the sums of its nodes, and one over the entries.  Bounds on the distance
between a node of one and a node of the other rule out most combinations.  Where one
entry is left, the node's stored sum goes to it as a whole; the parts of leaves that
stay undecided are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as TY

from triplestack.session import stored

N_PARTS = 8
N_ENTRIES = 16
ROUNDS = 6
#: Vectors that share a tree, and parts in a leaf of it.
BLOCK = 4096
LEAF = 16


class Tree:
    """Nested halves of a set of points, level by level from the root.

    ``order`` sorts the points so that every node is a run of them.  A level has the
    runs' ``starts``, with the number of points at the end, and the corners ``low``
    and ``high`` of the box around each.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        n = len(points)
        self.order = np.arange(n)
        self.starts = [np.array([0, n])]
        while n >= leaf << len(self.starts):
            starts = self.starts[-1]
            own = points[self.order]
            spread = np.maximum.reduceat(own, starts[:-1]) - np.minimum.reduceat(own, starts[:-1])
            node = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            along = own[np.arange(n), spread.argmax(axis=1)[node]]  # cut where the box is longest
            self.order = self.order[np.lexsort((along, node))]
            level = len(self.starts)
            self.starts.append((n * np.arange((1 << level) + 1)) >> level)
        if leaf == 1:
            self.starts.append(np.arange(n + 1))
        own = points[self.order]
        self.low = [np.minimum.reduceat(own, starts[:-1]) for starts in self.starts]
        self.high = [np.maximum.reduceat(own, starts[:-1]) for starts in self.starts]

    @staticmethod
    def children(starts: list[np.ndarray], level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``nodes`` its first child on the next level and their number."""
        first = np.searchsorted(starts[level + 1], starts[level][nodes])
        return first, np.searchsorted(starts[level + 1], starts[level][nodes + 1]) - first


def _runs(first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers ``first``, ``first + 1``, ... of runs of the given sizes, and each one's run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return first[run] + np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes), run


def nearest_entries(parts: dict, entries: np.ndarray) -> Iterator[tuple[int | None, np.ndarray, np.ndarray]]:
    """Each part's nearest entry, by squared distance and then by the entry's number.

    ``parts`` holds a tree's ``points`` in its order, ``starts``, ``low`` and ``high``.
    Yields (level, nodes, entries) for nodes that belong to one entry as a whole and
    (None, points, entries) for the parts of undecided leaves; together these cover
    every part once.
    """
    tree = Tree(entries, 1)
    nodes = near = np.zeros(1, np.int64)
    level = depth = 0
    last, deepest = len(parts["starts"]) - 1, len(tree.starts) - 1
    while True:
        low, high = parts["low"][level][nodes], parts["high"][level][nodes]
        above, below = tree.low[depth][near] - high, low - tree.high[depth][near]
        least = (np.maximum(np.maximum(above, below), 0) ** 2).sum(axis=1)
        across = np.maximum(tree.high[depth][near] - low, high - tree.low[depth][near])
        most = (across**2).sum(axis=1)
        starts = np.flatnonzero(np.diff(nodes, prepend=-1))
        sizes = np.diff(starts, append=len(nodes))
        kept = least <= np.repeat(np.minimum.reduceat(most, starts), sizes)
        nodes, near = nodes[kept], near[kept]
        if depth == deepest:
            alone = np.bincount(nodes)[nodes] == 1
            yield level, nodes[alone], tree.order[near[alone]]
            nodes, near = nodes[~alone], near[~alone]
            if level == last or not len(nodes):
                break
        if level < last:
            nodes, run = _runs(*Tree.children(parts["starts"], level, nodes))
            near, level = near[run], level + 1
        if depth < deepest:
            near, run = _runs(*Tree.children(tree.starts, depth, near))
            nodes, depth = nodes[run], depth + 1
        order = np.argsort(nodes, kind="stable")
        nodes, near = nodes[order], near[order]
    bounds = parts["starts"][last]
    points, run = _runs(bounds[nodes], bounds[nodes + 1] - bounds[nodes])
    entry = tree.order[near[run]]
    distance = ((parts["points"][points] - entries[entry]) ** 2).sum(axis=1)
    order = np.lexsort((entry, distance, points))
    best = order[np.flatnonzero(np.diff(points[order], prepend=-1))]
    yield None, points[best], entry[best]


_NODES = TY.StructType([TY.StructField(name, TY.BinaryType()) for name in ("order", "points", "low", "high", "sums")])


def _tree_row(points: np.ndarray) -> dict[str, bytes]:
    tree = Tree(points, LEAF)
    own = points[tree.order]
    sums = [np.add.reduceat(own, starts[:-1]) for starts in tree.starts]
    return {
        "order": tree.order.astype(np.int32).tobytes(),
        "points": own.astype(np.int32).tobytes(),
        "low": np.concatenate(tree.low).astype(np.int32).tobytes(),
        "high": np.concatenate(tree.high).astype(np.int32).tobytes(),
        "sums": np.concatenate(sums).tobytes(),
    }


def _read_tree(row: dict[str, bytes], size: int) -> dict:
    """A stored tree; ``size`` is the number of components in a part."""
    points = np.frombuffer(row["points"], np.int32).reshape(-1, size).astype(np.int64)
    n = len(points)
    starts = [np.array([0, n])]
    while n >= LEAF << len(starts):
        starts.append((n * np.arange((1 << len(starts)) + 1)) >> len(starts))
    cuts = np.cumsum([len(s) - 1 for s in starts])[:-1]

    def levels(name: str, kind: type) -> list[np.ndarray]:
        return np.split(np.frombuffer(row[name], kind).reshape(-1, size).astype(np.int64), cuts)

    return {
        "order": np.frombuffer(row["order"], np.int32),
        "points": points,
        "starts": starts,
        "low": levels("low", np.int32),
        "high": levels("high", np.int32),
        "sums": levels("sums", np.int64),
    }


def _blocks(rows: DataFrame, n_parts: int) -> DataFrame:
    """Blocks of rows (``kept``, ``vector``): the kept columns as a list, and a tree for each part position."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                some = batch.slice(at, BLOCK)
                vectors = some.column("vector").flatten().to_numpy().reshape(len(some), n_parts, -1)
                trees = [_tree_row(vectors[:, part]) for part in range(n_parts)]
                kept = some.column("kept")
                yield pa.record_batch(
                    {
                        "rows": pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), pa.concat_arrays([kept])),
                        "trees": pa.array([trees], pa.list_(pa.struct([(f.name, pa.binary()) for f in _NODES]))),
                    }
                )

    schema = TY.StructType(
        [TY.StructField("rows", TY.ArrayType(rows.schema["kept"].dataType)), TY.StructField("trees", TY.ArrayType(_NODES))]
    )
    return rows.select("kept", "vector").mapInArrow(build, schema)


def _sums(codebooks: np.ndarray) -> Callable:
    """For blocks of vectors: sums and number of the parts that are nearest to each entry, by place in an array."""
    n_parts, n_entries, size = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts, n_entries, size + 1), np.int64)
        for batch in batches:
            for trees in batch.column("trees"):
                for part, row in enumerate(trees.as_py()):
                    tree = _read_tree(row, size)
                    for level, found, entry in nearest_entries(tree, codebooks[part]):
                        if level is None:
                            sums, counts = tree["points"][found], 1
                        else:
                            sums, counts = tree["sums"][level][found], np.diff(tree["starts"][level])[found]
                        np.add.at(totals[part, :, :size], entry, sums)
                        np.add.at(totals[part, :, size], entry, counts)
        yield pa.record_batch({"place": np.arange(totals.size, dtype=np.int64), "total": totals.ravel()})

    return add


def _codes(codebooks: np.ndarray) -> Callable:
    """For blocks of vectors: every row's code and its squared distance from what the code stands for."""
    n_parts, _, size = codebooks.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kept, trees in zip(batch.column("rows"), batch.column("trees"), strict=True):
                n = len(kept.values)
                codes, errors = np.zeros((n, n_parts), np.uint8), np.zeros(n, np.int64)
                for part, row in enumerate(trees.as_py()):
                    tree = _read_tree(row, size)
                    own = np.zeros(n, np.int64)
                    for level, found, entry in nearest_entries(tree, codebooks[part]):
                        if level is not None:
                            starts = tree["starts"][level]
                            found, run = _runs(starts[found], np.diff(starts)[found])
                            entry = entry[run]
                        own[found] = entry
                    codes[tree["order"], part] = own
                    errors[tree["order"]] += ((tree["points"] - codebooks[part][own]) ** 2).sum(axis=1)
                yield pa.record_batch(
                    {"kept": kept.values, "code": pa.array([c.tobytes() for c in codes], pa.binary()), "error": errors}
                )

    return encode


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector: str = "vector",
    kept: tuple[str, ...] = (),
    n_parts: int = N_PARTS,
    n_entries: int = N_ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that they refer to.

    The codes have the columns ``id_col``, ``kept``, ``code`` (a byte for each part)
    and ``error`` (the squared distance from the entries, over all parts).  The
    codebooks are an array of part, entry and component.

    ``vector`` is an array of integers.  The codebooks start as the vectors with the
    smallest ids (null ids last, equal ones by vector); each round replaces every
    entry by the mean of its parts, rounded down, and leaves unused entries as they
    are.  Fewer vectors than ``n_entries`` give as many entries.  Vectors that are null
    or hold nulls take no part, nor do those of another length than most (the longer,
    if equally many) or of one that ``n_parts`` doesn't divide.  Repeated rows count as
    often as they occur.  Squared distances must fit in 64 bits; larger components are
    an error.  ``n_entries`` is 256 at most.
    """
    spark = vectors.sparkSession
    whole = F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull())
    usable = vectors.where(whole & (F.size(vector) > 0) & (F.size(vector) % n_parts == 0))
    names = list(dict.fromkeys([id_col, *kept]))
    output = TY.StructType([vectors.schema[name] for name in names])
    common = usable.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if common is None:
        none = spark.createDataFrame([], output).withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")})
        return none, np.zeros((n_parts, 0, 0), np.int64)
    size = common["n"] // n_parts
    largest = int((2**62 / size) ** 0.5 / 2)
    checked = F.transform(
        vector, lambda x: F.when(F.abs(x) > min(largest, 2**31 - 1), F.raise_error(F.lit("vector component too large"))).otherwise(x)
    )
    rows = usable.where(F.size(vector) == common["n"]).select(
        F.struct(*names).alias("kept"), checked.cast("array<long>").alias("vector")
    )
    first = rows.orderBy(F.col("kept")[id_col].asc_nulls_last(), "vector").limit(n_entries).collect()
    codebooks = np.array([r["vector"] for r in first], np.int64).reshape(len(first), n_parts, size).transpose(1, 0, 2)

    blocks = stored(_blocks(rows, n_parts), "vector-trees")
    for _ in range(rounds):
        added = blocks.select("trees").mapInArrow(_sums(codebooks), "place long, total long")
        totals = np.zeros(codebooks.shape[:2] + (size + 1,), np.int64)
        for row in added.groupBy("place").agg(F.sum("total").alias("total")).collect():  # one row for each codebook number
            totals.flat[row["place"]] = row["total"]
        counts = totals[..., size:]
        codebooks = np.where(counts > 0, totals[..., :size] // np.maximum(counts, 1), codebooks)

    schema = TY.StructType(
        [TY.StructField("kept", output), TY.StructField("code", TY.BinaryType()), TY.StructField("error", TY.LongType())]
    )
    coded = blocks.mapInArrow(_codes(codebooks), schema)
    return coded.select(*(F.col("kept")[name].alias(name) for name in names), "code", "error"), codebooks
