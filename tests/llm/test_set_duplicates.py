"""Near-duplicates by word sets, and components, against brute force."""

from __future__ import annotations

import random

from triplestack.llm import minhash_dedup
from triplestack.llm.star_components import star_components


def components(nodes, links):
    """The least node that each node reaches."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


def test_star_components(spark):
    choice = random.Random(1)
    links = [(n, n + 1) for n in range(0, 60)] + [(100, n) for n in range(101, 160)]
    links += [(choice.randrange(200, 400), choice.randrange(200, 400)) for _ in range(90)]
    choice.shuffle(links)
    table = spark.createDataFrame([*links, *links[:9], (5, None), (None, 500), (600, 600)], "a long, b long")
    want = components({n for link in links for n in link}, links)
    alone = {a for a, b in links if a == b} - {n for a, b in links if a != b for n in (a, b)}
    found = star_components(table).collect()
    assert len(found) == len(want) - len(alone)
    assert {r["node"]: r["component"] for r in found} == {n: c for n, c in want.items() if n not in alone}
    assert star_components(table.limit(0)).count() == 0


def shingle_set(text, n_words):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32}).split(" ")
    words = [w for w in words if w]
    n = min(n_words, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def test_groups_equal_brute_force(spark):
    choice = random.Random(7)
    vocabulary = [f"w{n}" for n in range(300)]
    texts = [None, "", " \n", "one", "ONE", "two words", "Two\tWords", "É b", "é b", "\x1cx y", "x y"]
    for size in (12, 40, 90):
        for _ in range(5):
            base = choice.choices(vocabulary, k=size)
            texts.append(" ".join(base))
            for _ in range(14):
                words = list(base)
                for _ in range(choice.randrange(1, 2 + size // 14)):
                    words[choice.randrange(size)] = choice.choice(vocabulary)
                texts.append(" ".join(words))
    choice.shuffle(texts)
    rows = [(n, text, "x") for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[5:9] + [(None, "none but this", "x")], "doc_id long, text string, same string")
    sets = [shingle_set(text, 2) for text in texts]
    links = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= 80 * len(a | b)
    ]
    want = components(range(len(texts)), links)
    found = minhash_dedup.near_duplicates(docs.repartition(3), shingle_words=2).collect()
    assert len(found) == len(texts) + 5
    named = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found}
    assert named.pop(None) == (2, None)
    assert named == {n: (len(sets[n]), want[n]) for n in range(len(texts))}
    assert minhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_rare_shingles_find_every_similar_pair(spark):
    choice = random.Random(11)
    vocabulary = [f"w{n}" for n in range(2000)]
    texts = ["one", "ONE", "a b", "a b c", "a b c d e f", "a b c d e f g"]
    for size in (25, 60, 130):
        base = choice.choices(vocabulary, k=size)
        for _ in range(60):
            words = list(base)
            for _ in range(choice.randrange(0, 2 + size // 8)):
                at = choice.randrange(len(words))
                words[at : at + choice.choice((0, 1, 1, 2))] = choice.choices(vocabulary, k=choice.choice((0, 1, 1, 3)))
            texts.append(" ".join(words))
    sets = [shingle_set(text, 2) for text in texts]
    # Every fifth text is in a group of its own, the others in one large group.
    group = [n if n % 5 == 0 else 1 for n in range(len(texts))]
    want = {
        (i, j)
        for j, b in enumerate(sets)
        for i, a in enumerate(sets[:j])
        if group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b)
    }
    members = spark.createDataFrame(list(enumerate(group)), "node long, component long")
    table = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    found = {tuple(r) for r in minhash_dedup._rare_pairs(members, table, 2, 80).collect()}
    assert len(want) > 200 and want <= found
    apart = sum(group[i] != group[j] for j in range(len(texts)) for i in range(j))
    assert len(found) < apart / 4


def test_only_texts_of_wanted_nodes_are_passed_on(spark):
    every = [0, 1, 7, 8, 9, 32767, 32768, 32769, 2**33, 2**33 + 5, 2**34 + 1]
    texts = spark.createDataFrame([(n, f"text {n}") for n in every], "node long, text string")
    nodes = spark.createDataFrame([(n,) for n in [*every[::2], every[0], 3]], "node long")
    found = minhash_dedup._texts_of(nodes, texts)
    assert sorted(map(tuple, found.collect())) == [(n, f"text {n}") for n in every[::2]]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_texts_reach_python_in_small_batches(spark, monkeypatch):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before, used, stored = spark.conf.get(setting), [], minhash_dedup.stored

    def noted(table, name):
        used.append(int(spark.conf.get(setting)))
        return stored(table, name)

    monkeypatch.setattr(minhash_dedup, "stored", noted)
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, None)], "doc_id long, text string")
    found = minhash_dedup.near_duplicates(docs)
    assert used and max(used) <= 8 << 20
    assert spark.conf.get(setting) == before
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {1: 1, 2: 1, 3: 3}
