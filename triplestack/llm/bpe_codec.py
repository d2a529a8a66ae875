"""Byte-level BPE encoding and decoding by the ranks of a vocabulary.

Texts are cut into words; a worker encodes each distinct word by folding ranked merges
over its bytes with a rank map.  Decoding looks the ids up in a literal array of byte
pieces and joins these, within Spark's own functions.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from triplestack.llm.batches import text_lists
from triplestack.llm.expressions import literal
from triplestack.llm.pretokens import KEPT_WORDS, PieceResults, words

#: Bytes from which on a word's pairs are kept in a queue.
LONG_WORD = 500
#: By vocabulary file: what a worker has encoded, kept from task to task.
_encoders: dict[str, PieceResults] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of every byte string in a ``.tiktoken`` vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (x.split() for x in lines if x.strip())}


def fold_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: its bytes, with the lowest-ranked neighbours joined until no pair has a rank."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return fold_long_word(word, ranks)
    never = len(ranks)
    rank = ranks.get
    pieces = [word[i : i + 1] for i in range(len(word))]
    pairs = [rank(word[i : i + 2], never) for i in range(len(word) - 1)]
    while pairs and (lowest := min(pairs)) < never:
        at = pairs.index(lowest)
        joined = pieces[at] + pieces.pop(at + 1)
        pieces[at] = joined
        del pairs[at]
        if at:
            pairs[at - 1] = rank(pieces[at - 1] + joined, never)
        if at < len(pairs):
            pairs[at] = rank(joined + pieces[at + 1], never)
    return [ranks[piece] for piece in pieces]


def fold_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """:func:`fold_word` with a queue of the pairs, whose time grows little more than the word's length."""
    n = len(word)
    # By the first byte of a piece: where the next one starts (0 once it is part of another) and the one before.
    after, before = list(range(1, n + 1)), list(range(-1, n))
    queue: list[tuple[int, int, int]] = []

    def offer(at: int) -> None:
        if at >= 0 and after[at] < n:
            end = after[after[at]]
            if (rank := ranks.get(word[at:end])) is not None:
                heappush(queue, (rank, at, end))

    for at in range(n):
        offer(at)
    while queue:
        _, at, end = heappop(queue)
        middle = after[at]
        if at < middle < end and after[middle] == end:  # else one of the two has been joined to another
            after[at], after[middle], before[end] = end, 0, at
            offer(at)
            offer(before[at])
    starts = [at for at in range(n) if after[at]]
    return [ranks[word[at : after[at]]] for at in starts]


def _encoder(path: str) -> PieceResults:
    if path not in _encoders:
        ranks = read_ranks(path)

        @lru_cache(KEPT_WORDS)
        def encode_word(word: str) -> bytes:
            return array("i", fold_word(word.encode("utf-8", "surrogatepass"), ranks)).tobytes()

        _encoders[path] = PieceResults(lambda pieces: (b"".join(map(encode_word, words(x))) for x in pieces))
    return _encoders[path]


def encode_text(text: Column, ranks_file: str) -> Column:
    """Token ids of whole texts, as an array of int; none for null and empty texts.

    ``ranks_file`` is a ``.tiktoken`` file that every worker can read.  Strings of
    special tokens are ordinary text.
    """

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        results = _encoder(ranks_file)
        for batch in batches:
            found = [b"".join(own) for texts in text_lists(x.as_py() for x in batch) for own in results.of(texts)]
            offsets = np.cumsum([0, *map(len, found)]) // 4
            yield pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(found), np.int32))

    return encode(text)


def decode_ids(ids: Column, ranks_file: str) -> Column:
    """The bytes that an array of ids stands for; null for null.

    An id that the vocabulary lacks, or a null one, is an error.
    """
    ranks = read_ranks(ranks_file)
    pieces: list[str | None] = [None] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.decode("latin-1")  # a character for each byte
    known = literal(SparkSession.active().createDataFrame([(pieces,)], "pieces array<string>"))
    unknown = F.raise_error(F.lit("token id outside the vocabulary"))
    return F.encode(F.array_join(F.transform(ids, lambda x: F.coalesce(F.get(known, x), unknown)), ""), "ISO-8859-1")
