"""URL rules, vector search and learned scores on small tables made up for these tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pairforge.llm.near_vectors import near_vector_links, unit
from pairforge.llm.nearest import nearest_vectors
from pairforge.llm.quality import fit_quality
from pairforge.llm.toxicity import LexiconAutomaton
from pairforge.llm.url_rules import judge_urls


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow")], "host string, path string, verdict string"
    )
    urls = ["http://WWW.Example.com/en/a?x", "http://m.example.com/en/", "http://example.com", "http://notexample.com/en/#a", "example.com/en/", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert got == {
        0: ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        1: ("m.example.com", "/en/", "example.com/en/", "block"),
        2: ("example.com", "", None, "allow"),
        3: ("notexample.com", "/en/", "com/", "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
    }
    assert judge_urls(pages.limit(0), rules).count() == 0


def vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    rows = [(i, (base[i % 40] + 0.02 * rng.standard_normal(16)).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, rows[0][1], None)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_vectors_match_brute_force(spark):
    rows, table = vectors(spark)
    fit = [r for r in rows if r[1] is not None and np.isfinite(r[1]).all() and any(r[1])]
    cosines = unit(np.array([r[1] for r in fit])) @ unit(np.array([r[1] for r in fit])).T
    ids = np.array([r[0] for r in fit])
    labels = np.array([-i - 1 if r[2] is None else r[2] for i, r in enumerate(fit)])
    linked = (cosines >= 0.98) & (labels[:, None] == labels[None, :])
    want = sorted([(int(i), int(n)) for i, n in zip(ids, linked.sum(axis=1) - 1)] + [(201, 0), (202, 0), (203, 0)])
    got = near_vector_links(table).collect()
    assert sorted((r["vec_id"], r["n_links"]) for r in got) == want
    assert {r["component_id"] for r in got if r["vec_id"] in (0, 40, 80, 200)} == {0}

    near = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest_vectors(table, F.col("vec_id") % 50 == 0).filter("query_id < 200").collect()}
    for q in (0, 50, 100):
        at = int(np.flatnonzero(ids == q)[0])
        scores = (unit(np.array([fit[at][1]])) * unit(np.array([r[1] for r in fit]))).sum(axis=1)
        scores[at] = -9
        assert [near[q, k] for k in range(1, 6)] == ids[np.lexsort((ids, -scores))[:5]].tolist()


def test_nearest_of_vectors_of_different_lengths(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.1, 0.0]), (2, [1.0]), (3, [0.0, 0.0, 1.0]), (4, None), (5, [])], "vec_id long, embedding array<double>")
    got = nearest_vectors(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [2, 1, 3] and got[0]["score"] == 1.0
    assert nearest_vectors(table.limit(0), F.col("vec_id") == 0).collect() == []


def test_automaton_allows_few_edits():
    find = LexiconAutomaton(["stupid", "scum"], ["vequ"]).distance
    assert [find(w) for w in ("stupid", "stpid", "stoopid", "scum", "scam", "vequabc", "veqabc", "")] == [0, 1, -1, 0, -1, 0, -1, -1]


def test_quality_separates_made_up_noise(spark):
    rng = np.random.default_rng(2)
    good = [" ".join(rng.choice(["the", "river", "runs", "to", "sea", "and", "hills"], 80)) for _ in range(60)]
    bad = [" ".join(f"{w}###" for w in rng.choice(["BUY", "NOW", "WIN"], 80)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"))
    model = fit_quality(docs, labels)
    scores = [r[0] for r in docs.orderBy("doc_id").select(model.score(F.col("text"))).collect()]
    assert min(scores[:60]) > 0.5 > max(scores[60:])
    empty = fit_quality(docs, labels.limit(0))
    assert {round(r[0], 3) for r in docs.limit(3).select(empty.score(F.col("text"))).collect()} == {0.5}
