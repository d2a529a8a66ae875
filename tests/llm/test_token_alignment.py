"""Token alignment against the tokenizer libraries and a plain search for common ends."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from triplestack.llm import token_alignment as T

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "a", "Straightforwardness isn't uninteresting.", "a   b\n\n  c\t", "<|endoftext|> <s> ", "▁x",
    "日本語 😀😀 ñandú", "same text", "same text", "word " * 20_000, "x" * 3000, "\x00\x01\x85", "ﬁx ①", "12 34.5",
]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 60), min_size=1), st.lists(st.integers(0, 60), min_size=1))
def test_common_ends(a, b):
    a, b = np.unique([*a, 61]), np.unique([*b, 61])
    assert T.common_ends(a, b).tolist() == [i for i, end in enumerate(a) if end in b]


def plain(text):
    """(ids of A, ids of B, groups) of one text."""
    import sentencepiece
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BYTE_LEVEL)
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    if not text:
        return [], [], []
    a = library.encode(f" {text}", add_special_tokens=False).ids
    b = model.encode(text)
    _, bytes_a = T.byte_level_tokenizer(BYTE_LEVEL)
    _, bytes_b = T.piece_tokenizer(PIECES)
    spelled_a, spelled_b = [bytes_a[i].as_py() for i in a], [bytes_b[i].as_py() for i in b]
    if not b"".join(spelled_a) == b"".join(spelled_b) == f" {text}".encode():
        return [], [], []
    ends_a, ends_b = (np.cumsum([len(x) for x in own]).tolist() for own in (spelled_a, spelled_b))
    shared = sorted(set(ends_a) & set(ends_b))
    groups, i, j = [], 0, 0
    for end in shared:
        k, m = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
        groups.append((a[i:k], b[j:m]))
        i, j = k, m
    return a, b, groups


@pytest.fixture(scope="module")
def want():
    return {i: plain(text) for i, text in enumerate(TEXTS)}


def test_alignment_equals_the_libraries(spark, want):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    aligned = T.align_tokens(docs.repartition(3), BYTE_LEVEL, PIECES)
    counts = Counter((a[-1], b[-1]) for _, _, groups in want.values() for a, b in groups)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    found = T.rate_links(aligned, T.pair_counts(aligned)).collect()
    assert len(found) == len(TEXTS)
    assert sum(r["n_groups"] > 0 for r in found) >= 10
    for r in found:
        a, b, groups = want[r["doc_id"]]
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert (r["n_a"], r["n_b"], r["n_groups"], r["groups"]) == (len(a), len(b), len(groups), text)
        assert r["count_sum"] == sum(counts[link] for link in links)
        assert r["n_best"] == sum(counts[link] == highest[link[1]] for link in links)


def test_empty_table(spark):
    none = T.align_tokens(spark.createDataFrame([], "doc_id string, text string"), BYTE_LEVEL, PIECES)
    assert T.rate_links(none, T.pair_counts(none)).count() == 0
