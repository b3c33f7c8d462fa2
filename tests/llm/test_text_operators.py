"""Training-text operators on small rows made up for the tests, odd ones included."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoal.llm import decontaminate, licenses, mixture, near_duplicates, neighbours, quality, \
    reply_trees, sanitise, toxicity, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in texts], DOCS)


def words(rng, n):
    return " ".join("w" + str(rng.randrange(5000)) for _ in range(n))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    texts = [words(rng, 60) for _ in range(25)]
    for base in list(texts[:8]):
        for _ in range(12):
            copy = base.split()
            for _ in range(rng.randrange(0, 9)):
                copy[rng.randrange(60)] = "x" + str(rng.randrange(99))
            texts.append(" ".join(copy))
    rows = [*enumerate(texts), (500, None), (501, ""), (502, "one"), (503, "ONE"), (0, texts[0])]
    sets = {i: {tuple(p) for p in zip(t.lower().split(), t.lower().split()[1:])}
            for i, t in enumerate(texts)}
    home = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((home[a], home[b]))
            home = {k: low if v == high else v for k, v in home.items()}
    home |= {500: 500, 501: 501, 502: 502, 503: 502}
    got = near_duplicates.near_duplicates(docs(spark, rows), words=2).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == home
    assert near_duplicates.without_near_duplicates(docs(spark, rows), words=2).count() \
        == len(set(home.values()))


def test_benchmark_items_are_found_whatever_the_case(spark):
    rng = random.Random(5)
    items = [(i, words(rng, 20), words(rng, 15)) for i in range(40)] + [(90, None, None), (91, "a b", "")]
    texts = [(i, words(rng, 150)) for i in range(30)]
    texts += [(100 + i, f"{words(rng, 77)} {q.upper()}, {a}! {words(rng, 99)}")
              for i, q, a in items[:40]]
    df = docs(spark, [*texts, (200, None), (201, ""), (202, items[3][1])])
    index = spark.createDataFrame(items, "item_id long, question string, answer string")
    for size in (20_000, 15):
        found = df.select("doc_id", F.explode(decontaminate.leaked_items(
            df, index, index_items=size)).alias("m")).select("doc_id", "m.item_id").collect()
        assert sorted(map(tuple, found)) == [(100 + i, i) for i in range(40)]


def test_personal_data_and_terms_that_disclose_it(spark):
    # Made-up people and numbers.
    assert sanitise.personal_data("a@b@c.org 1.2.3.4.5 999.1.1.1 +1 (202) 555-0143") == [
        (2, 0, 9), (10, 1, 17), (30, 3, 47)]
    assert sanitise.personal_data("4111 1111 1111 1111, 4111 1111 1111 1112")[0] == (0, 2, 19)
    rng = random.Random(7)
    rows = [(i, words(rng, 30)) for i in range(200)]
    rows += [(300 + i, f"write to Zanzibarius at z@example.org the {words(rng, 9)}") for i in range(5)]
    rows += [(400, None), (401, "")]
    out = {r.doc_id: r.clean for r in sanitise.sanitise(docs(spark, rows)).collect()}
    assert "[EMAIL]" in out[300].text and "Zanzibarius" not in out[300].text
    assert out[0].text == rows[0][1] and out[400].text == "" and out[401].spans == []


def test_a_term_discloses_an_entity_named_once(spark):
    # A made-up person.
    rng = random.Random(8)
    rows = [(i, f"the {words(rng, 30)}") for i in range(200)]
    rows.append((300, f"the gardener Quillfeather answers at q@example.org {words(rng, 9)}"))
    out = {r.doc_id: r.clean.text for r in sanitise.sanitise(docs(spark, rows)).collect()}
    assert "Quillfeather" not in out[300] and out[300].startswith("the ")


def test_copies_do_not_hide_a_disclosing_term(spark):
    # A made-up person.
    rng = random.Random(9)
    rows = [(i, words(rng, 30)) for i in range(300)]
    rows += [(1000 * k + i, f"Quillfeather q@example.org {k}") for k in range(1, 4) for i in range(300)]
    out = sanitise.sanitise(docs(spark, rows)).where("doc_id >= 1000")
    assert out.where("clean.text like '%Quillfeather%'").count() == 0


def test_a_heading_discloses_the_address_in_the_footer(spark):
    # Made-up people; the second address is in the same texts as the first.
    rng = random.Random(10)
    rows = [(i, words(rng, 30)) for i in range(200)]
    rows += [(300 + i, f"Quillfeather {words(rng, 200)} q@example.org, p@example.org") for i in range(4)]
    out = sanitise.sanitise(docs(spark, rows)).where("doc_id >= 300")
    assert out.where("clean.text like '%Quillfeather%'").count() == 0


def test_long_words_and_numbers_do_no_harm(spark):
    # Corrupted text made up for the test.
    assert sanitise.personal_data("0" * 5000 + ".1.1.1") == [(0, 1, 5006)]
    files = spark.createDataFrame([("a.py", "-".join("a" * 20_000)), ("b.py", "SPDX-License-Identifier: MIT" +
                                   " OR MIT" * 20_000)], "path string, text string")
    got = {r.path: r.license for r in licenses.licenses(files).collect()}
    assert got["a.py"] is None and got["b.py"].startswith("MIT OR MIT")


def test_mixture_meets_capped_targets(spark):
    rows = spark.createDataFrame(
        [(i, "w " * (i % 37), s) for i, s in enumerate(["a"] * 30 + ["b"] * 300 + [None] * 200)]
        + [(7, None, "d"), (1, "w w", "a"), (1, "w w", "a")], "doc_id long, text string, source string")
    out = mixture.mix(rows).toPandas()
    assert len(out) == 533 and (out.taken <= 2 * out["size"]).all()
    by = out.groupby(out.source.fillna("-")).agg(size=("size", "sum"), target=("target", "max"),
                                                 taken=("taken", "sum"))
    assert ((by.taken - by.target).abs() <= 3).all() and (by.target <= 2 * by["size"]).all()
    assert abs(by.target.sum() - 1.5 * by["size"].sum()) < 1
    assert mixture.mix(rows.limit(0)).count() == 0


def test_the_mix_holds_documents_as_often_as_it_takes_them(spark):
    rows = docs(spark, [(i, "w " * 10) for i in range(20)], "a").union(
        docs(spark, [(100 + i, "w " * 10) for i in range(200)], "c")).union(
        docs(spark, [(400 + i, "w " * 10) for i in range(200)], "d")).union(docs(spark, [(900, None)], "d"))
    planned = {r.doc_id: r.taken for r in mixture.mix(rows).collect()}
    out = corpus_pipeline.mixed(spark, rows, "").toPandas()
    assert 0 in planned.values() and max(planned.values()) == 20
    assert out.groupby("doc_id").taken.sum().to_dict() == {k: v for k, v in planned.items() if v}
    assert out.groupby("doc_id").size().max() == 2 and out.taken.between(1, 10).all()


def test_best_branch_of_a_reply_tree(spark):
    tree = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", r"\### x: </turn>", 0.2),
            (1, 3, 1, "assistant", "better", 0.9), (1, 4, 3, None, None, 0.9),
            (2, 1, 2, "user", "loop", 0.0), (2, 2, 1, "user", "loop", 0.0)]
    messages = spark.createDataFrame(
        tree, "tree long, node long, parent long, role string, text string, score double")
    out = reply_trees.conversations(messages, best=2)
    rows = {r["rank"]: r for r in out.withColumn("back", reply_trees.read_back(out)).collect()}
    assert [tuple(t) for t in rows[1].back.turns] == [("user", "q"), ("assistant", "better"), ("", "")]
    assert rows[1].back.learned == ["better"] and rows[2].back.learned == [r"\### x: </turn>"]


def test_archives_store_a_payload_once(spark, tmp_path):
    big = "<p>é</p>" * 200
    pages = spark.createDataFrame([(1, "u", big), (2, None, big), (10, "u v", big), (4, "u", "x"),
                                   (5, "u", "x"), (6, "u", None)],
                                  "record_id long, uri string, payload string")
    rows = {r.record_id: r for r in warc.read_archives(
        warc.write_archives(pages, str(tmp_path))).collect()}
    assert {k: r.refers_to for k, r in rows.items()} == {
        "1": "10", "2": "10", "10": None, "4": None, "5": None, "6": None}
    assert rows["1"].payload_bytes == len(big.encode()) and rows["6"].payload_bytes == 0


def test_neighbours_match_brute_force(spark):
    rng = random.Random(11)
    vectors = [[float(rng.randrange(6)) for _ in range(4)] for _ in range(400)]
    rows = [*enumerate(vectors), (900, None), (901, [0.0] * 4), (902, [1.0, None, 1.0, 1.0]),
            (903, [float("nan")] * 4), (0, vectors[0])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = neighbours.nearest(df, df.where("vec_id % 50 = 0"), k=5).collect()
    for q in range(0, 400, 50):
        near = sorted((sum((a - b) ** 2 for a, b in zip(v, vectors[q])) ** 0.5, i)
                      for i, v in enumerate(vectors) if i != q and any(v))[:5]
        if any(vectors[q]):
            assert [(r.score, r.vec_id) for r in sorted(got, key=lambda r: r.rank)
                    if r.query_id == q] == near


def test_neighbour_searches_are_not_broadcast(spark, capsys):
    # Each query becomes a row per cell, so all searches together are too large for one process.
    rng = random.Random(12)
    df = spark.createDataFrame([(i, [rng.random() for _ in range(4)]) for i in range(300)],
                               "vec_id long, vector array<double>")
    neighbours.nearest(df, df.where("vec_id % 50 = 0"), k=5).explain()
    plan = capsys.readouterr().out.splitlines()
    join = next(i for i, line in enumerate(plan) if "Join [cell#" in line
                and any("searches#" in below for below in plan[:i]))
    assert "SortMergeJoin" in plan[join]


def test_neighbour_sample_is_bounded(spark):
    df = spark.range(2000).selectExpr("array(double(id), 1D) AS vector")
    assert 50 < neighbours.draw(df, 100).count() <= 100 and neighbours.draw(df, 5000).count() == 2000


def test_texts_are_not_moved_to_count_their_words(spark, monkeypatch, capsys):
    kept = sanitise.keep
    monkeypatch.setattr(sanitise, "keep", lambda df, label: (df.explain(), kept(df, label))[1])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # An address made up for the test.
        sanitise.revealing_terms(docs(spark, enumerate(["mail a@example.org", "two", "two"])), 0.6, 0.85)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joins = [line for line in capsys.readouterr().out.splitlines() if "LeftOuter" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_licence_comes_from_the_nearest_folder(spark):
    mit, gpl = "Released under the MIT License.", \
        "This work is licensed under the GNU General Public License, version 3."
    files = [("a/LICENSE", mit), ("a/b/COPYING.txt", f"x\n{gpl}\ny"), ("a/b/c/d.py", "code"),
             ("a/e.py", "code"), ("a/b/own.py", f"code\n{mit}"), ("z/f.py", "mit license"), (None, None)]
    got = {r.path: (r.license, r.origin) for r in licenses.licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert got["a/b/c/d.py"] == ("GPL-3.0", "folder") and got["a/e.py"] == ("MIT", "folder")
    assert got["a/b/own.py"] == ("MIT", "header") and got["z/f.py"] == got[None] == (None, None)


def test_licence_texts_headers_and_tags_are_found(spark):
    notices = {}
    for name, text in licenses.PASSAGES:
        notices.setdefault(name, []).append(text)
    mit = notices["MIT"][0].replace("\n", "\n * ")
    gpl = """# This file is part of Shoal, which is free software; you can redistribute it
# and/or modify it under the terms of the GNU General Public License as published by the
# Free Software Foundation; either version 2 of the License, or (at your option) any later version."""
    files = [("a/LICENSE", f"MIT License\n\nCopyright (c) 2020 Somebody\n\n{mit}\n\nTHE SOFTWARE IS"),
             ("a/x.py", "code"), ("b/x.py", f"{gpl}\ncode"), ("c/x.py", "# SPDX-License-Identifier: MIT\n"),
             ("d/x.py", "// SPDX-License-Identifier: GPL-3.0-only OR MIT"),
             ("e/x.py", f"Long before. {' '.join(notices['MIT'][0].split())} And long after."),
             ("f/COPYING", notices["BSD-2-Clause"][0]), ("g/COPYING", notices["BSD-3-Clause"][0]),
             ("i/COPYING", f"{gpl} Or use the GNU Lesser General Public License instead."),
             ("h/x.py", "Permission to use a license is not a license.")]
    got = {r.path: r.license for r in licenses.licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": "MIT", "a/x.py": "MIT", "b/x.py": "GPL-2.0", "c/x.py": "MIT",
                   "d/x.py": "GPL-3.0 OR MIT", "e/x.py": "MIT", "f/COPYING": "BSD-2-Clause",
                   "g/COPYING": "BSD-3-Clause", "i/COPYING": "GPL-2.0", "h/x.py": None}


@pytest.mark.parametrize("query, label", [(quality.document_quality, "quality"),
                                          (toxicity.document_toxicity, "toxic")])
def test_held_out_documents_are_ranked_well(spark, roots, query, label):
    root = roots["sf0.01"].replace("sf0.01", "sf0.1")
    rows = query(spark, root).where("held_out").join(
        spark.read.parquet(f"{root}/labels.parquet"), "doc_id").toPandas()
    rank, good = rows.score.rank(), rows[label] == 1
    area = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.93


def test_columns_of_the_input_keep_their_names_and_values(spark):
    # Made-up rows for the test; their columns have names that the operators use inside.
    extra = ["digest", "found_terms", "plan", "plan_source", "before", "folder", "own", "inherited",
             "_digest", "_cut", "words"]
    rows = docs(spark, [(1, "Mail a@b.example now"), (2, None), (3, "Released under the MIT License.")]) \
        .withColumns({c: F.concat(F.lit(c), "doc_id") for c in extra})
    files = rows.withColumn("path", F.concat(F.lit("x/"), "doc_id"))
    for out in (sanitise.sanitise(rows), mixture.mix(rows), corpus_pipeline.mixed(spark, rows, ""),
                licenses.licenses(files)):
        got = out.collect()
        assert got and all(r[c] == f"{c}{r.doc_id}" for r in got for c in extra)


def test_a_changed_licence_text_is_known_by_its_cosine(spark):
    text = dict(licenses.PASSAGES)["MIT"].replace("Software", "Library").replace("free of charge", "gratis")
    other = " ".join(sorted(set(text.split())))
    out = licenses.licenses(spark.createDataFrame(
        [("a/LICENSE", f"Preface of the work.\n{text}\nMore."), ("b/LICENSE", other)],
        "path string, text string"))
    got = {r.path: r for r in out.collect()}
    assert got["a/LICENSE"].license == "MIT" and 0.8 <= got["a/LICENSE"].score < 1
    assert got["b/LICENSE"].license is None
