"""Quality votes, importance resampling and the conversation trie against plain versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from pairforge.llm import resampling
from pairforge.llm.prefix_trie import conversation_trie, turn_lists
from pairforge.llm.quality_rules import estimate_weights, judge_quality, keep_good_texts
from pairforge.llm.resampling import draw_documents, resample, word_slices

CLASHING = "doc_id long, text string, words string, weight string, id int, rank int"


def frame(spark, texts, ids=None):
    """Documents with extra columns named like working and result columns."""
    return spark.createDataFrame([(i, t, "x", "y", 0, 1) for i, t in zip(ids or range(len(texts)), texts)], CLASHING)


def prose(rng: random.Random, n: int) -> str:
    return " ".join(("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) + rng.choice(["", "", "", ",", "."])).capitalize() if k % 9 == 0 else "".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for k in range(n))


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_and_votes(spark):
    rng = random.Random(2)
    good = [prose(rng, rng.randint(60, 200)) for _ in range(60)]
    loud = [prose(rng, 80).upper().replace(" ", "!! ") for _ in range(5)]
    marked = [prose(rng, 80).replace(" ", "### ") for _ in range(5)]
    odd = [None, "", " \t\r\n", "a b c a b c a b c", "x\n\nx\n x\nx\r", "é😀 z\x0by\x0c|<", "a a a a", "word " * 30_000]
    texts = good + loud + marked + odd
    rows = {r["doc_id"]: r for r in judge_quality(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r, (words, *_, repeated) = rows[i], plain_counts(text)
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == plain_counts(text)
        assert r["base_failed"] == (words < 50 or 100 * repeated > 50 * words)
        assert r["kept"] == (i < len(good)), text
    left = keep_good_texts(frame(spark, texts))
    assert left.columns == [c.split()[0] for c in CLASHING.split(", ")] and left.count() == len(good)
    assert judge_quality(frame(spark, ["a"]).limit(0)).count() == 0 and estimate_weights({}) == []


def plain_draw(docs: dict[int, str | None], target: list[str | None], percent: int) -> dict[int, tuple]:
    def features(text):
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    found = {i: features(t) for i, t in docs.items()}
    corpus, wanted = Counter(b for _, f in found.values() for b in f), Counter(b for t in target for b in features(t)[1])
    s_all, t_all = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in range(10_000)]
    out = {}
    for i, (words, buckets) in found.items():
        part = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        out[i] = [words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((part + 0.5) / 2**32)))]
    order = sorted((i for i in out if out[i][0] >= 20), key=lambda i: (-out[i][3], i))
    ranks = {i: k + 1 for k, i in enumerate(order[: percent * len(order) // 100])}
    return {i: (*v, ranks.get(i)) for i, v in out.items()}


def test_drawn_documents_match_a_plain_version(spark, monkeypatch):
    rng = random.Random(4)
    common = ["the", "of", "and", "Été", "x1"]
    texts = [" ".join(rng.choice(common) if rng.random() < 0.6 else "".join(rng.choices("abcé", k=4)) for _ in range(rng.randint(1, 120))) for _ in range(80)]
    texts += [None, "", "One", "one TWO", "a" * 3000 + "-b_c d\x00e", texts[0], "word " * 5000]
    target = [texts[3], "the of the of", None]
    want = plain_draw(dict(enumerate(texts)), target, 20)
    got = draw_documents(frame(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"), percent=20)
    assert {r["doc_id"]: (r["n_words"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in got.collect()} == want
    taken = resample(frame(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"), percent=20)
    assert {r["doc_id"] for r in taken.collect()} == {i for i, v in want.items() if v[4]} and len(taken.columns) == 6
    assert draw_documents(frame(spark, ["a"]).limit(0), spark.createDataFrame([], "text string")).count() == 0
    monkeypatch.setattr(resampling, "SLICE", 7)
    hasher = resampling.FeatureHasher({b"the": crc32(b"the")}, {})
    cut = Counter(b for _, buckets in hasher("the cat and the dog saw a bird") for b in buckets.tolist())
    assert len(list(word_slices("the cat and the dog saw a bird"))) > 2
    monkeypatch.undo()
    assert cut == Counter(b for _, buckets in hasher("the cat and the dog saw a bird") for b in buckets.tolist())


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
        ends[tuple(turns)].append(i)
    children = Counter(node[:-1] for node in members if node)
    saved, leaves = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:depth]] += not children[node]
    digest = {node: hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest() for node in members}
    return sorted(
        (min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), children[node], leaves[node], saved[node], digest[node])
        for node, ids in members.items()
    )


@pytest.mark.parametrize("container", [1, 4, 256])
def test_trie_matches_a_plain_version(spark, container):
    # Chat turns made up for this test; a third of the conversations are equal.
    rng = random.Random(6)
    rows, want = [], {}
    for i in range(150):
        texts = ["hot", "hot", "hot"] if i % 3 == 0 else [rng.choice(["hi", "héllo", "", "what now"]) for _ in range(rng.randint(1, 6))]
        want[i] = [("user" if k % 2 else "", t) for k, t in enumerate(texts)]
        rows += [(i, None if k == 0 else k, role or None, text or None, "x") for k, (role, text) in enumerate(want[i])]
    rows += [(None, 0, "user", "no id", "x")]
    rng.shuffle(rows)
    lists = turn_lists(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string"))
    silent = lists.filter("conv_id < 2").select((F.col("conv_id") + 1000).alias("conv_id"), F.slice("turns", 1, 0).alias("turns"))
    want |= {1000: [], 1001: []}
    got = conversation_trie(lists.union(silent), container).fillna(-1, ["parent_conv_id"])
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(tuple(r) for r in got.select(*names).collect()) == plain_trie(want)
    assert conversation_trie(lists.limit(0), container).count() == 0
