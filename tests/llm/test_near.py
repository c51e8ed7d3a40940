"""Near-duplicate groups against comparing every pair, and connected components."""

import random

import numpy as np
import pyarrow as pa

from renewscope.llm import near
from renewscope.llm.components import components

rng = random.Random(5)


def made_up_texts():
    """Copies, near copies in chains, a shared passage, short and odd texts, all made up for the test."""
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = " ".join(word() for _ in range(60))
    texts = [None, "", " \n", "one", "One", "one two three", "one two three four", "a b c d e f g h i j"] + ["same text again and again"] * 30
    for size in (12, 40, 150, 600):
        text = [word() for _ in range(size)]
        for _ in range(25):
            text = list(text)
            for _ in range(max(1, size // 90)):
                text[rng.randrange(size)] = word()
            texts.append(" ".join(text))
        texts += [passage + " " + " ".join(word() for _ in range(size)) for _ in range(15)]
    return texts


def brute_force(texts, part, whole, width):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    low = list(range(len(texts)))
    for _ in texts:
        before = list(low)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if low[i] != low[j] and a and b and whole * len(a & b) >= part * len(a | b):
                    low = [min(low[i], low[j]) if x in (low[i], low[j]) else x for x in low]
        if low == before:
            return {i: (len(s), x) for i, (s, x) in enumerate(zip(sets, low))}


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, set_id int").repartition(7)
    for rule in (near.Similarity(), near.Similarity(part=80, width=5)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_groups(docs, rule).collect()}
        assert got == brute_force(texts, rule.part, rule.whole, rule.width)


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "x y z"), (3, "x y z"), (3, "x y z")], "doc_id long, text string")
    assert near.near_groups(docs.limit(0)).count() == 0
    assert sorted((r.doc_id or 0, r.component_id) for r in near.near_groups(docs).collect()) == [(0, 3), (3, 3), (3, 3)]


def test_tree_keeps_every_similar_pair():
    maker = np.random.default_rng(2)
    sets = [np.unique(maker.integers(0, 400, maker.integers(20, 60))) for _ in range(30)]
    sets += [np.unique(np.append(s[2:], 999)) for s in sets]
    sets.sort(key=len)
    bits = np.zeros((len(sets), 2048), bool)
    for i, s in enumerate(sets):
        bits[i, s % 128] = True
    tree = near.Tree(np.packbits(bits, axis=1).view(np.uint64), np.array([len(s) for s in sets]))
    found = {tuple(p) for a, b in tree.pairs(near.Similarity()) for p in zip(a, b)}
    shared = lambda a, b: len(np.intersect1d(a, b))
    similar = {(i, j) for j in range(len(sets)) for i in range(j) if 100 * (n := shared(sets[i], sets[j])) >= 85 * (len(sets[i]) + len(sets[j]) - n)}
    assert similar and similar <= found and len(found) < len(sets) ** 2 / 4


def test_tree_skips_pairs_within_a_group():
    # 30,000 copies of one made-up text and an outsider: all pairs of copies would take hours.
    bits, groups = np.full((30_001, 8), 2**40 - 1, np.uint64), np.append(np.zeros(30_000, np.int64), 1)
    tree = near.Tree(bits, np.full(len(bits), 320), groups)
    found = [p for a, b in tree.pairs(near.Similarity()) for p in zip(a.tolist(), b.tolist())]
    assert sorted(found) == [(i, 30_000) for i in range(30_000)]


def test_large_runs_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_BYTES", 20_000)
    rows = [(1, i, 0 if i < 900 else i, 100) for i in range(1000)] + [(2, i, i, 100) for i in range(5)]
    cells = {}
    for r in near.dealt(spark.createDataFrame(rows, "run long, set_id long, low long, n_shingles long")).collect():
        cells.setdefault((r.run, r.left, r.right), []).append((r.set_id, r.low, r.block))
    assert max(map(len, cells.values())) < 100 and len(cells[2, 0, 0]) == 5
    met = [(run, *sorted((a[0], b[0]))) for (run, left, right), own in cells.items() for a in own for b in own
           if a[0] != b[0] and a[1] != b[1] and (a[2], b[2]) == (left, right) and (left < right or a[0] < b[0])]
    assert len(met) == len(set(met)) == 900 * 100 + 100 * 99 // 2 + 10

    monkeypatch.setattr(near, "BLOCK_BYTES", 3000)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_groups(docs).collect()}
    assert got == brute_force(texts, 85, 100, 4)


def test_components_of_chains(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.u: r.low for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_a_pair_counts_in_the_first_run_it_shares():
    earlier = near.Earlier(pa.array([[3, 5], [5], [], [7, 3]], pa.list_(pa.int64())))
    a, b = np.array([0, 0, 0, 1, 2]), np.array([1, 2, 3, 3, 3])
    assert earlier.met(a, b).tolist() == [True, False, True, False, False]
    assert not near.Earlier(pa.array([[], []], pa.list_(pa.int64()))).met(a[:1], b[:1]).any()


def test_texts_that_share_a_passage_hardly_meet(spark):
    # Made-up texts: each has the same passage among words of its own; the last is a near copy of the first.
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    passage = [word() for _ in range(80)]
    texts = [[word() for _ in range(300)] + passage for _ in range(40)]
    texts.append(texts[0][:200] + [word()] + texts[0][201:])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    described = near.describe(docs, near.Similarity(), "doc_id", "text").cache()
    ids = {r.set_id: r.key for r in described.select("set_id", "key").collect()}
    pairs = {tuple(sorted((ids[r.low], ids[r.other]))) for r in near.met(near.rare(described)).collect()}
    assert (0, 40) in pairs and len(pairs) < 10


def test_runs_are_counted_across_batches(spark, monkeypatch):
    monkeypatch.setattr(near, "COMMON", 50)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        sizes = {1: 1, 2: 2, 3: 20, 4: 120, 5: 49, 6: 3}
        rows = [(run, i, 0) for run, n in sizes.items() for i in range(n)] * 2
        got = near.common(spark.createDataFrame(rows, "run long, set_id long, spare long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r.run, r.n) for r in got} == {(run, min(n, 50)) for run, n in sizes.items() if n > 1}
    assert {(r.run, r.set_id) for r in got} == {(run, i) for run, n in sizes.items() if n > 1 for i in range(n)}


def test_a_set_is_sent_once_for_all_runs_with_the_same_lowest_set(spark):
    runs = spark.createDataFrame([(10, 1, 2), (10, 1, 3), (11, 1, 2), (11, 1, 3), (11, 1, 4)], "run long, low long, other long")
    bitmaps = spark.createDataFrame([(i, 5, b"") for i in range(1, 5)], "set_id long, n_shingles long, bitmap binary")
    sent = near.open_runs(runs, spark.createDataFrame([], "u long, low long"), bitmaps).collect()
    assert sorted((r.run, r.set_id) for r in sent) == [(1, i) for i in range(1, 5)]
