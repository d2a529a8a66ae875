"""Token counts by rank-synchronous byte-level BPE over ragged arrays."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from triplestack.llm.batches import text_lists
from triplestack.llm.pretokens import WORDS, PieceResults, byte_characters

#: Pre-tokens that are merged at once.
BATCH_WORDS = 100_000
#: By tokenizer file: what a worker has counted, kept from task to task.
_counters: dict[str, PieceResults] = {}


class TokenCounter:
    """Counts tokens as a byte-level BPE ``tokenizer.json`` describes them."""

    def __init__(self, description: dict):
        vocabulary = description["model"]["vocab"]
        self.byte_ids = np.array([vocabulary[c] for c in byte_characters()], np.int64)
        self.size = len(vocabulary)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in description["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        special = [regex.escape(t["content"]) for t in description.get("added_tokens") or []]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self.size + right
        at = np.searchsorted(self.keys, pairs).clip(max=len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], len(self.merged))

    def count_symbols(self, words: list[bytes]) -> np.ndarray:
        """Symbols that are left of each word when no more merges apply.

        The words lie behind each other in one array.  Each pass applies to every
        word the merge of lowest rank that it has, at all places where it fits.
        """
        counts = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owners = np.repeat(np.arange(len(words)), counts)
        while len(symbols) > 1:
            ranks = self._rank(symbols[:-1], symbols[1:])
            ranks[owners[:-1] != owners[1:]] = len(self.merged)
            lowest = np.full(len(words), len(self.merged))
            starts = np.flatnonzero(np.diff(owners[:-1], prepend=-1))
            lowest[owners[starts]] = np.minimum.reduceat(ranks, starts)
            chosen = (ranks == lowest[owners[:-1]]) & (ranks < len(self.merged))
            places = np.arange(len(chosen))
            run = places - np.maximum.accumulate(np.where(chosen, -1, places))
            at = np.flatnonzero(chosen & (run % 2 == 1))  # of overlapping places, the first and every other
            if not len(at):
                break
            symbols[at] = self.merged[ranks[at]]
            counts -= np.bincount(owners[at], minlength=len(words))
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            active = np.zeros(len(words), bool)
            active[owners[at]] = True
            kept &= active[owners]
            symbols, owners = symbols[kept], owners[kept]
        return counts

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; strings of special tokens within a text are one token each."""
        totals = np.zeros(len(texts), np.int64)
        words: list[list[bytes]] = []
        for n, text in enumerate(texts):
            parts = [text]
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                totals[n] = len(parts) - 1
            words.append([w.encode("utf-8", "surrogatepass") for part in parts for w in WORDS.findall(part)])
        owners = np.repeat(np.arange(len(texts)), [len(own) for own in words])
        flat = list(chain.from_iterable(words))
        for at in range(0, len(flat), BATCH_WORDS):
            counted = self.count_symbols(flat[at : at + BATCH_WORDS])
            totals += np.bincount(owners[at : at + BATCH_WORDS], counted, len(texts)).astype(np.int64)
        return totals


def _counter(tokenizer_file: str) -> PieceResults:
    if tokenizer_file not in _counters:
        with open(tokenizer_file, encoding="utf-8") as description:
            counter = TokenCounter(json.load(description))
        _counters[tokenizer_file] = PieceResults(lambda pieces: counter.count(pieces).tolist())
    return _counters[tokenizer_file]


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of whole texts, 0 for null, by a ``tokenizer.json`` that every worker can read."""

    @pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer_file)
        for texts in batches:
            yield pd.Series([sum(own) for batch in text_lists(texts) for own in counter.of(batch)], dtype="int64")

    return count(text)
