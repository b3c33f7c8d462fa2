"""Near duplicates that are hard to find: deep trees, and many texts that share half of theirs."""

import itertools
import random

import numpy as np

from shoal.llm import near_duplicates
from shoal.llm.common import mix
from shoal.llm.components import components


def test_pairs_at_the_threshold_are_found_at_any_depth():
    rng = np.random.default_rng(4)
    tokens = rng.integers(0, 2**32, (600, 2, near_duplicates.COORDINATES), np.uint64).astype(np.uint32)
    tokens[:, 1] = np.where(rng.random(tokens[:, 1].shape) < 0.8, tokens[:, 0], tokens[:, 1])
    least = tokens.reshape(-1, near_duplicates.COORDINATES)
    node = np.tile(mix(np.arange(1, near_duplicates.TREES + 1, dtype=np.uint64)), len(least))
    owner = np.repeat(np.arange(len(least)), near_duplicates.TREES)
    for level in range(12):
        node, owner = near_duplicates.branch(node, owner, least, level)
    places = set(zip(node.tolist(), owner.tolist()))
    found = {who // 2 for at, who in places if (at, who ^ 1) in places}
    assert len(found) >= 0.99 * len(tokens)


def test_texts_that_share_half_of_theirs(spark):
    rng = random.Random(6)

    def words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    passage = words(60)
    texts = [words(30) + passage + words(30) for _ in range(400)]
    for text in texts[:40]:  # a near copy each, with one to six words changed
        copy = list(text)
        for at in rng.sample(range(120), rng.randrange(1, 7)):
            copy[at] = "changed"
        texts.append(copy)
    sets = [set(zip(t, t[1:])) for t in texts]
    want = list(range(len(texts)))
    for a, b in itertools.combinations(want, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            want[b] = want[a]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs, words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(want))
    assert sum(i != c for i, c in enumerate(want)) >= 30


def test_many_texts_just_under_the_threshold_are_settled_at_once(spark, monkeypatch):
    rng = random.Random(8)

    def words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    passage = words(90)
    texts = [passage + words(12) for _ in range(110)]
    for text in [*texts[:9], *texts[:1] * 110]:  # near copies: few of some texts, many of one
        copy = list(text)
        copy[rng.randrange(102)] = words(1)[0]
        texts.append(copy)
    sets = [set(zip(t, t[1:])) for t in texts]
    want = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if want[a] != want[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((want[a], want[b]))
            want = [low if home == high else home for home in want]
    assert len(set(want)) == 110
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(0, None), (1, " "), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept, labels = near_duplicates.keep, []
    monkeypatch.setattr(near_duplicates, "keep", lambda df, label: (
        labels.append(label), kept(df, label))[1])
    monkeypatch.setattr(near_duplicates, "FEW_BLOCK", 64)
    for few in (near_duplicates.FEW, 200):  # all at once, and after branching on
        monkeypatch.setattr(near_duplicates, "FEW", few)
        labels.clear()
        got = near_duplicates.near_duplicates(docs, words=2).collect()
        assert {r.doc_id: r.component_id for r in got} == dict(enumerate(want))
        assert (labels.count("nodes") == 1) == (few > len(texts))


def test_components_of_links_in_many_tasks(spark, monkeypatch):
    rng = random.Random(7)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(90)]
    home = {x: x for pair in links for x in pair}
    for a, b in links:
        low, high = sorted((home[a], home[b]))
        home = {k: low if v == high else v for k, v in home.items()}
    table = spark.createDataFrame(links, "a long, b long").repartition(8)
    for at_once in (10**6, 20):
        monkeypatch.setattr("shoal.llm.components.LINKS_A_TASK", at_once)
        got = {r.id: r.component for r in components(table).collect()}
        assert {k: got.get(k, k) for k in home} == home


def test_only_large_nodes_carry_a_pivot(spark, monkeypatch):
    kept, columns = near_duplicates.keep, {}
    monkeypatch.setattr(near_duplicates, "keep", lambda df, label: (
        columns.setdefault(label, df.columns), kept(df, label))[1])
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d e")], "doc_id long, text string")
    near_duplicates.near_duplicates(docs, words=2)
    assert sorted(columns["shared"]) == ["b0", "b1", "home", "n", "node", "rep"]
