"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the
shares, 0 makes all sources equal.  The exponent is bisected until no source
repeats more often than allowed, or the weights reach a target entropy.  Each
source then gives its weight's part of the token budget: whole passes over its
documents, and a last pass over as many blocks of a keyed permutation as the
budget still holds.  All of it runs as built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairforge.llm.common import broadcast_if_small, materialise, with_plain_names
from pairforge.llm.shingles import SPACELESS

#: Blocks that a source's documents are dealt into; a pass ends between blocks.
BLOCKS = 16_384


def word_tokens(text: Column) -> Column:
    """A text's length in words: its runs of white space, its letters of scripts without spaces, and one."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), rf"[^\s{SPACELESS}]+|(?<=\s)\s+", "")) + 1


def _bisect(meets: Callable[[float], bool]) -> float:
    """The largest exponent from 0 to 1 that meets the target, or 0."""
    low, high = 0.0, 1.0
    if meets(high):
        return high
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if meets(middle) else (low, middle)
    return low


def temperature(sizes: list[tuple[float, float]], max_repeats: float | None, min_entropy: float | None) -> float:
    """The exponent nearest to 1 whose weights meet the limits.

    ``sizes`` holds (tokens of a source, sources of that size).  Repeats count
    against the source that repeats least, and entropy is relative: 1 for equal
    weights.  A larger exponent repeats less; a smaller one has more entropy.
    """
    sources = sum(n for _, n in sizes)
    largest, smallest = max(t for t, _ in sizes), min(t for t, _ in sizes)

    def entropy(a: float) -> float:
        parts = [(exp(a * log(t / largest)), n) for t, n in sizes]
        total = sum(w * n for w, n in parts)
        return -sum(n * w / total * log(w / total) for w, n in parts) / log(sources)

    if min_entropy is not None and sources > 1:
        return _bisect(lambda a: entropy(a) >= min_entropy)
    if max_repeats is None:
        return 1.0
    # Repeats fall as the exponent grows, so the smallest that keeps the limit is sought from the other end.
    return 1.0 - _bisect(lambda a: (largest / smallest) ** a <= max_repeats)


def mixing_plan(
    docs: DataFrame, max_repeats: float | None = 2.0, min_entropy: float | None = None, budget: int | None = None,
    source_col: str = "source", text_col: str = "text", seed: int = 42, id_col: str = "doc_id",
) -> DataFrame:
    """(of_source, tokens, weight, passes, last_block): how often each source's documents are taken.

    Every document is taken ``passes`` times, and once more if its block's
    place in the permutation is at most ``last_block``.  Without a ``budget``
    the mix is the smallest in which no source loses a document.
    """
    place = block_place(docs, id_col, source_col, seed)
    blocks = materialise(
        docs.select(F.col(source_col).alias("of_source"), place.alias("place"), word_tokens(F.col(text_col)).alias("tokens"))
        .groupBy("of_source", "place").agg(F.sum("tokens").alias("tokens")),
        "source-blocks",
    )
    totals = materialise(blocks.groupBy("of_source").agg(F.sum("tokens").alias("tokens")), "source-totals")
    # Sources of nearly equal size share a row, so that few rows reach the driver however many sources there are.
    near = totals.groupBy(F.round(F.log("tokens"), 2).alias("size")).agg(F.avg("tokens").alias("tokens"), F.count(F.lit(1)).alias("n"))
    sizes = [(float(r["tokens"]), float(r["n"])) for r in near.collect()]
    exponent = temperature(sizes, max_repeats, min_entropy) if sizes else 1.0
    raised = totals.withColumn("raised", F.pow("tokens", F.lit(exponent)))
    total = raised.agg(F.sum("raised").alias("all"), F.max(F.col("tokens") / F.col("raised")).alias("least")).first()
    weight = F.col("raised") / F.lit(total["all"] or 1.0)
    whole = float(budget) if budget is not None else (total["all"] or 0.0) * (total["least"] or 0.0)
    wanted = raised.withColumn("weight", weight).withColumn("repeats", F.lit(whole) * weight / F.col("tokens") + 1e-9)
    plan = materialise(
        wanted.select("of_source", "tokens", "weight", F.floor("repeats").alias("passes"), ((F.col("repeats") % 1) * F.col("tokens")).alias("rest")), "source-weights"
    )
    before = Window.partitionBy("of_source").orderBy("place")
    running = blocks.select("of_source", "place", F.sum("tokens").over(before).alias("so_far"), (F.col("tokens") / 2).alias("half"))
    same = F.col("of_source").eqNullSafe(F.col("planned"))
    last = (
        running.join(broadcast_if_small(plan.select(F.col("of_source").alias("planned"), "rest")), same)
        .filter(F.col("so_far") - F.col("half") <= F.col("rest"))
        .groupBy(F.col("of_source").alias("planned")).agg(F.max("place").alias("last_block"))
    )
    return plan.join(last, same, "left").select("of_source", "tokens", "weight", "passes", F.coalesce("last_block", F.lit(-1)).alias("last_block"))


def block_place(docs: DataFrame, id_col: str, source_col: str, seed: int) -> Column:
    """The place of a document's block in its source's permutation."""
    return F.pmod(F.xxhash64(docs[id_col], docs[source_col], F.lit(seed)), F.lit(BLOCKS))


def mix_sources(
    docs: DataFrame, max_repeats: float | None = 2.0, min_entropy: float | None = None, budget: int | None = None,
    source_col: str = "source", text_col: str = "text", seed: int = 42, id_col: str = "doc_id", with_plan: bool = False,
) -> DataFrame:
    """``docs`` with each row as often as its source's weight asks for.

    ``with_plan`` adds ``copy`` (from 1), ``weight`` and ``mix_order``, by which
    sorting gives the training order.  A null source is a source of its own;
    null texts count one token; repeated rows stay together; an empty table
    gives an empty result.
    """

    def mixed(plain: DataFrame, source: str, text: str, own: str) -> DataFrame:
        return _mix(plain, mixing_plan(plain, max_repeats, min_entropy, budget, source, text, seed, own), source, own, seed, with_plan)

    return with_plain_names(docs, (source_col, text_col, id_col), mixed)


def _mix(docs: DataFrame, plan: DataFrame, source_col: str, id_col: str, seed: int, with_plan: bool) -> DataFrame:
    plan = materialise(plan, "mixing-plan")
    plan = plan.select(F.col("of_source").alias("of_source__"), F.col("weight").alias("weight__"), "passes", "last_block")
    place = block_place(docs, id_col, source_col, seed)
    times = F.col("passes") + F.when(place <= F.col("last_block"), 1).otherwise(0)
    taken = docs.join(broadcast_if_small(plan), docs[source_col].eqNullSafe(F.col("of_source__"))).withColumn("times__", times).filter("times__ > 0")
    taken = taken.withColumn("copy__", F.explode(F.sequence(F.lit(1), F.col("times__").cast("int"))))
    columns = [docs[c] for c in docs.columns]
    if with_plan:
        order = F.xxhash64(docs[id_col], F.col("copy__"), F.lit(seed))
        columns += [F.col("copy__").alias("copy"), F.col("weight__").alias("weight"), order.alias("mix_order")]
    return taken.select(*columns)
