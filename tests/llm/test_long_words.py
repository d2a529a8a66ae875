"""Words without a break of any length are encoded as by the library, in good time."""

from __future__ import annotations

import os
import random
import time

from triplestack.llm import bpe_codec


def test_long_words_equal_short_ones():
    ranks = bpe_codec.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    choice = random.Random(3)
    for letters in ("ab", "etaoinshr", "é日x"):
        for size in (1, 2, 7, 400):
            word = "".join(choice.choices(letters, k=size)).encode()[: bpe_codec.LONG_WORD]
            assert bpe_codec.fold_long_word(word, ranks) == bpe_codec.fold_word(word, ranks)
    start = time.perf_counter()
    ids = bpe_codec.fold_word("".join(choice.choices("etaoinshr", k=300_000)).encode(), ranks)
    assert len(ids) > 50_000
    assert time.perf_counter() - start < 30
