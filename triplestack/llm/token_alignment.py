"""Alignment of the tokens that two tokenizers cut the same texts into.

Both token sequences are laid along a text's bytes.  Where a token of each ends, the
text can be cut: a common end is located near the middle of an interval by bisecting
the other sequence, and both halves are searched in the same way.  An interval without
such a cut is a group of tokens that only match as a whole.

The two tokens that end at a cut are linked.  The links of all texts tell how often
two ids correspond.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as TY

from triplestack.llm.batches import text_lists
from triplestack.llm.pretokens import WORDS, byte_characters

#: Characters whose tokens are aligned at once; a longer text makes a list of its own.
LIST_CHARS = 300_000
#: Aligned texts whose links are looked up at once.
LIST_TEXTS = 500
#: Gives the ids of each text, as a list array.
Encoder = Callable[[list[str]], pa.ListArray]


@lru_cache(2)
def byte_level_tokenizer(path: str) -> tuple[Encoder, pa.Array]:
    """An encoder by a byte-level BPE ``.json`` file, and the bytes of each id.

    Strings of special tokens are ordinary text.  The file's merges must be in the
    order of the ids that they give.
    """
    import tiktoken

    with open(path, encoding="utf-8") as description:
        model = json.load(description)["model"]
    values = {character: value for value, character in enumerate(byte_characters())}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ranks = {bytes(values[c] for c in token): model["vocab"][token] for token in [*values, *merged]}
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(ids):
        raise ValueError(f"{path}: merges are not in the order of their ids")
    encoding = tiktoken.Encoding(path, pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, number in ranks.items():
        pieces[number] = piece

    def encode(texts: list[str]) -> pa.ListArray:
        found = [encoding.encode_to_numpy(text, disallowed_special=()) for text in texts]
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(found).astype(np.int32))

    return encode, pa.array(pieces, pa.binary())


@lru_cache(2)
def piece_tokenizer(path: str) -> tuple[Encoder, pa.Array]:
    """An encoder by a SentencePiece ``.model`` file, and the bytes of each id."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def spell(number: int) -> bytes:
        piece = model.id_to_piece(number)
        return bytes([int(piece[1:-1], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()

    def encode(texts: list[str]) -> pa.ListArray:
        return pa.array(model.encode(texts, num_threads=1), pa.list_(pa.int32()))

    return encode, pa.array([spell(number) for number in range(model.vocab_size())], pa.binary())


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the ends that ``b`` has too; both ascend and share the last one.

    All intervals of a depth are worked on together.  Each looks outwards from its
    middle for an end that bisecting finds in ``b``; its halves leave out what it has
    looked at, so that every end is looked up once.
    """
    cuts = [np.array([len(a) - 1])]
    low, high = np.array([0]), np.array([len(a) - 1])
    while len(low):
        halves = []
        for step in count():
            before, after = step // 2, (step + 1) // 2
            middle = (low + high) // 2
            at = middle + (after if step % 2 else -before)
            ends = a[at.clip(low, high - 1)]
            shared = (at >= low) & (at < high) & (b[np.searchsorted(b, ends)] == ends)
            cuts.append(at[shared])
            left, right = middle - before, middle + after + 1
            halves += [(low[shared], left[shared]), (right[shared], high[shared])]
            open_ = ~shared & ((left > low) | (right < high))
            low, high = low[open_], high[open_]
            if not len(low):
                break
        low, high = (np.concatenate(side) for side in zip(*halves, strict=True))
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(cuts))


def _spelled(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pieces.take(ids.values)), b"")


def _ends(ids: np.ndarray, pieces: pa.Array) -> np.ndarray:
    return np.cumsum(pc.binary_length(pieces).to_numpy()[ids], dtype=np.int64)


def _labels(n: int, end: str) -> list[str]:
    """Every id as it stands within a group and, after all these, at the end of its part of the group."""
    return [f"{i}," for i in range(n)] + [f"{i}{end}" for i in range(n)]


class Aligner:
    """Aligns the tokens of lists of texts by two tokenizers; see :func:`align_tokens`."""

    def __init__(self, byte_level_file: str, piece_file: str):
        self.encode_a, self.pieces_a = byte_level_tokenizer(byte_level_file)
        self.encode_b, self.pieces_b = piece_tokenizer(piece_file)
        self.labels = pa.array(_labels(len(self.pieces_a), "|") + _labels(len(self.pieces_b), ";"))

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        spaced = [f" {text}" for text in texts]
        a, b = self.encode_a(spaced), self.encode_b(texts)
        bytes_ = pa.array([text.encode() if len(text) > 1 else None for text in spaced], pa.binary())
        same = pc.and_(pc.equal(_spelled(a, self.pieces_a), bytes_), pc.equal(_spelled(b, self.pieces_b), bytes_))
        nothing = pa.scalar([], pa.list_(pa.int32()))
        a, b = (pc.if_else(pc.fill_null(same, False), ids, nothing) for ids in (a, b))
        n_a, n_b = (pc.list_value_length(ids).to_numpy() for ids in (a, b))
        ids_a, ids_b = (ids.flatten().to_numpy() for ids in (a, b))
        if len(ids_a):
            ends_a, ends_b = _ends(ids_a, self.pieces_a), _ends(ids_b, self.pieces_b)
            cut_a = common_ends(ends_a, ends_b)
            cut_b = np.searchsorted(ends_b, ends_a[cut_a])
        else:
            cut_a = cut_b = np.zeros(0, np.int64)
        n_groups = np.bincount(np.repeat(np.arange(len(texts)), n_a)[cut_a], minlength=len(texts))
        offsets = pa.array(np.cumsum([0, *n_groups]), pa.int32())
        return {
            "n_a": pa.array(n_a, pa.int64()),
            "n_b": pa.array(n_b, pa.int64()),
            "n_groups": pa.array(n_groups, pa.int64()),
            "groups": self._written(ids_a, ids_b, cut_a, cut_b, n_a + n_b),
            "linked_a": pa.ListArray.from_arrays(offsets, ids_a[cut_a]),
            "linked_b": pa.ListArray.from_arrays(offsets, ids_b[cut_b]),
        }

    def _written(
        self, ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, sizes: np.ndarray
    ) -> pa.Array:
        """The groups of each text, whose tokens by both tokenizers are ``sizes`` together, as text."""
        groups = np.arange(len(cut_a))
        own_a, own_b = np.repeat(groups, np.diff(cut_a, prepend=-1)), np.repeat(groups, np.diff(cut_b, prepend=-1))
        labels = np.empty(len(ids_a) + len(ids_b), np.int64)
        label_a, label_b = ids_a.astype(np.int64), ids_b + 2 * len(self.pieces_a)
        label_a[cut_a] += len(self.pieces_a)
        label_b[cut_b] += len(self.pieces_b)
        labels[np.arange(len(ids_a)) + np.concatenate(([0], cut_b + 1))[own_a]] = label_a
        labels[np.arange(len(ids_b)) + cut_a[own_b] + 1] = label_b
        offsets = pa.array(np.cumsum([0, *sizes]), pa.int32())
        return pc.utf8_rtrim(pc.binary_join(pa.ListArray.from_arrays(offsets, self.labels.take(pa.array(labels))), ""), ";")


@lru_cache(1)
def _aligner(byte_level_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_level_file, piece_file)


def align_tokens(
    docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """How the tokens A of a byte-level BPE and B of a SentencePiece model match in every text.

    The texts are encoded whole, with the space before them that B's model adds, and
    without special tokens.  Columns: ``id_col``; ``n_a``, ``n_b`` and ``n_groups``;
    ``groups``, written like ``a1,a2|b1;a3|b2,b3`` with the ids of A and B;
    ``linked_a`` and ``linked_b``, the last ids of each group.  A text that is null or
    empty, or that a tokenizer does not give back byte for byte, has no tokens.  Both
    files must be readable on every worker.  One row comes out for every row.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level_file, piece_file)
        for batch in batches:
            at = 0
            for texts in text_lists((x.as_py() for x in batch.column("text")), LIST_CHARS):
                yield pa.record_batch({"id": batch.column("id").slice(at, len(texts)), **aligner.align(texts)})
                at += len(texts)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    counts = [TY.StructField(name, TY.LongType()) for name in ("n_a", "n_b", "n_groups")]
    linked = [TY.StructField(name, TY.ArrayType(TY.IntegerType())) for name in ("linked_a", "linked_b")]
    schema = TY.StructType([rows.schema["id"], *counts, TY.StructField("groups", TY.StringType()), *linked])
    return rows.mapInArrow(align, schema).withColumnRenamed("id", id_col)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, LIST_TEXTS) for batch in batches for at in range(0, len(batch), LIST_TEXTS))


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    """The two ids of each link as one number."""
    a, b = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("linked_a", "linked_b"))
    return a << 32 | b


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, n): how many links of all texts join two ids.

    Of two linked tokens one ends with all bytes of the other.  So there are at most
    as many pairs as the tokens of both vocabularies have bytes, however many texts.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            pairs, n = np.unique(_pairs(batch), return_counts=True)
            yield pa.record_batch({"a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "n": n})

    return aligned.select("linked_a", "linked_b").mapInArrow(add, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its links.

    ``counts`` is a result of :func:`pair_counts`, whose size the vocabularies bound.
    ``n_best`` counts the links whose pair is the most frequent one of its B id, ties
    included; ``count_sum`` adds up the counts of all links' pairs.
    """
    known = counts.select((F.shiftleft("a", 32) + F.col("b")).alias("pair"), "b", "n").toArrow().to_pandas().sort_values("pair")
    pairs, n = known["pair"].to_numpy(), known["n"].to_numpy()
    best = (known.groupby("b")["n"].transform("max") == known["n"]).to_numpy()
    kept = [field for field in aligned.schema if field.name not in ("linked_a", "linked_b")]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            at = np.searchsorted(pairs, _pairs(batch))
            ends = np.cumsum(pc.list_value_length(batch.column("linked_a")).to_numpy())
            columns = {f.name: batch.column(f.name) for f in kept}
            for name, values in (("n_best", best), ("count_sum", n)):
                sums = np.concatenate(([0], np.cumsum(values[at], dtype=np.int64)))
                columns[name] = np.diff(sums[ends], prepend=0)
            yield pa.record_batch(columns)

    schema = TY.StructType([*kept, TY.StructField("n_best", TY.LongType()), TY.StructField("count_sum", TY.LongType())])
    return aligned.mapInArrow(rate, schema)
