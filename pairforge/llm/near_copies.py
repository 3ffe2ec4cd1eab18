"""Near-duplicate documents by Order MinHash and banded alignment.

Each text becomes a sequence of five-word shingles, and each shingle carries
its occurrence number, so repeated passages count.  An Order MinHash sketch
samples the two smallest labelled shingles under one hash function and keeps
the order in which they stand in the text: two texts share a sketch only if
they share both shingles in the same order.  Texts that agree on both sketches
of any band become candidates, and an alignment of their shingles decides.

Work is arranged so that no task depends on the size of a group of copies:
equal texts are collapsed before anything is compared; candidate groups are
cut into blocks; a block returns links that connect its similar texts, not all
pairs; components join the links.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from pairforge.llm.common import broadcast_if_small, in_blocks, map_groups, materialise, with_plain_names
from pairforge.llm.components import connected_components
from pairforge.llm.shingles import mix, occurrences, shingle_hashes, word_hashes

SIMILARITY = 0.8
SHINGLE_WORDS = 5
#: Bands of two sketches: a pair at 0.8 shares a band with probability 0.998.
BANDS = 12
#: Texts and words that one side of a block comparison holds at most, on average.
BLOCK_TEXTS, BLOCK_WORDS = 256, 2_000_000

_SEEDS = mix(np.arange(1, 2 * BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """Shingle hashes that also tell the first, second, ... occurrence apart."""
    shingles = shingle_hashes(words, SHINGLE_WORDS)
    return mix(shingles + occurrences(shingles) * np.uint64(0xD1B54A32D192ED03)) if len(shingles) else shingles


def order_minhash(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of two ordered sketches."""
    sketches = np.empty(len(_SEEDS), np.uint64)
    step = max(1, 500_000 // len(shingles))
    for at in range(0, len(_SEEDS), step):
        seeds = _SEEDS[at : at + step, None]
        ranks = (shingles[None, :] ^ seeds) * (seeds | np.uint64(1))
        ranks ^= ranks >> np.uint64(31)
        rows = np.arange(len(ranks))
        first = ranks.argmin(axis=1)
        ranks[rows, first] = np.iinfo(np.uint64).max
        second = ranks.argmin(axis=1)
        early, late = np.minimum(first, second), np.maximum(first, second)
        sketches[at : at + step] = mix(shingles[early] * np.uint64(3) + shingles[late])
    return mix(sketches[0::2] * np.uint64(5) + sketches[1::2] + np.arange(BANDS, dtype=np.uint64))


def text_key(words: np.ndarray) -> bytes:
    """The same 16 bytes for texts of the same words."""
    return blake2b(words.tobytes(), digest_size=16).digest()


def aligned_share(a: np.ndarray, b: np.ndarray, threshold: float = SIMILARITY) -> float:
    """Shingles that align in order, as a share of both texts' shingles together.

    ``a`` and ``b`` are labelled shingles, so each value occurs once a text and
    the longest common subsequence is a longest increasing run of positions.
    Texts that reach ``threshold`` shift by no more than the shingles they may
    lack, which sets the width of the band.
    """
    band = int((1 - threshold) / (1 + threshold) * (len(a) + len(b))) + 1
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    at_b = at_b[near][np.argsort(at_a[near])]
    if len(at_b) > 1 and not (np.diff(at_b) > 0).all():
        tails: list[int] = []
        for x in at_b.tolist():
            k = bisect_left(tails, x)
            tails[k : k + 1] = [x]
        aligned = len(tails)
    else:
        aligned = len(at_b)
    return aligned / max(1, len(a) + len(b) - aligned)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share, as one matrix product in slices."""
    n = len(sets)
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    shared = counts > 1
    column = np.cumsum(shared) - 1
    keep = shared[inverse]
    owner, column = owner[keep], column[inverse[keep]]
    total = np.zeros((n, n), np.float32)
    width = max(1, 4_000_000 // n)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(shared.sum()), width):
        start, end = np.searchsorted(column, [low, low + width])
        part = np.zeros((n, width), np.float32)
        part[owner[start:end], column[start:end] - low] = 1
        total += part @ part.T
    return total


def _links(threshold: float):
    def work(group: pd.DataFrame) -> tuple | None:
        group = group.drop_duplicates("node")
        low, high = int(group["lo"].iloc[0]), int(group["hi"].iloc[0])
        block = group["block"].to_numpy()
        if len(group) < 2 or low != high and (block == block[0]).all():
            return None
        nodes = group["node"].tolist()
        texts = [labelled_shingles(np.frombuffer(w, np.uint32).astype(np.uint64)) for w in group["words"]]
        sizes = np.array([len(t) for t in texts], np.float32)
        both = shared_counts(texts)
        likely = both >= threshold * (sizes[:, None] + sizes[None, :] - both) - 1e-3
        if low != high:
            likely &= block[:, None] != block[None, :]
        label = np.arange(len(nodes))
        for i in range(len(nodes)):
            # Texts that are connected already need no further link.
            for j in np.flatnonzero(likely[i] & (label != label[i])):
                if label[i] != label[j] and aligned_share(texts[i], texts[j], threshold) >= threshold:
                    label[label == label[j]] = label[i]
        first: dict[int, bytes] = {}
        for node, k in zip(nodes, label.tolist()):
            first[k] = min(node, first.get(k, node))
        # Each text is linked to the first of its connected texts, which other bands often name too.
        links = [(node, first[k]) for node, k in zip(nodes, label.tolist()) if node != first[k]]
        return tuple(np.array(side, object) for side in zip(*links)) if links else None

    return work


def near_copy_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = SIMILARITY
) -> DataFrame:
    """(id, text_key, class_id, kept): one row for each input row.

    ``class_id`` is the smallest id among the documents linked to this one,
    directly or through others; ``kept`` marks the text that stands for the
    class, on every row that repeats it under the same id.  Texts link when their aligned five-word
    shingles make up ``threshold`` of both texts' shingles; letter case and
    white space don't count.  Texts under five words link only if equal, and
    null or blank texts are equal to one another.  Rows that repeat an id are
    classed by their own texts; a null id ranks after all others.  Other columns are ignored; an empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keys, bands, sizes = [], [], []
            for text in pdf["text"]:
                words = word_hashes(text)
                keys.append(text_key(words))
                bands.append(order_minhash(labelled_shingles(words)).view(np.int64) if len(words) >= SHINGLE_WORDS else [])
                sizes.append(len(words))
            yield pd.DataFrame({"id": pdf["id"], "node": keys, "bands": bands, "n_words": sizes})

    id_type = source.schema["id"].dataType.simpleString()
    rows = materialise(source.mapInPandas(sketch, f"id {id_type}, node binary, bands array<long>, n_words long"), "sketches")
    texts = materialise(
        rows.groupBy("node").agg(F.min("id").alias("id"), F.max("n_words").alias("n_words"), F.first("bands").alias("bands")),
        "distinct-texts",
    )
    banded = texts.select("node", "id", "n_words", F.explode("bands").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_words").alias("n_words"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("members")
    )
    # Bands that hold the same texts are compared once.
    buckets = materialise(
        sizes.filter("n > 1").groupBy("n", "members").agg(F.min("bucket").alias("bucket"), F.max("n_words").alias("n_words")).select(
            "bucket",
            F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.least("n", F.ceil(F.col("n_words") / BLOCK_WORDS))).cast("int").alias("blocks"),
        ),
        "buckets",
    )
    members = materialise(banded.join(broadcast_if_small(buckets), "bucket").select("bucket", "blocks", "node", "id"), "members")

    def words_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            words = [word_hashes(t) for t in pdf["text"]]
            yield pd.DataFrame(
                {"node": [text_key(w) for w in words], "words": [(w >> np.uint64(32)).astype(np.uint32).tobytes() for w in words]}
            )

    wanted = materialise(members.select(F.col("id").alias("wanted")).distinct(), "compared-ids")
    compared = source.join(broadcast_if_small(wanted), F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
    words = compared.mapInPandas(words_of, "node binary, words binary").groupBy("node").agg(F.first("words").alias("words"))
    pairs = in_blocks(members.select("bucket", "blocks", "node").join(words, "node"), "bucket", "blocks", F.xxhash64("node"))
    links = map_groups(
        pairs.select("pair_key", "lo", "hi", "block", "node", "words"), "pair_key", _links(threshold), "a binary, b binary", ("a", "b")
    )
    classes = connected_components(links)
    rank = F.struct(F.col("id").isNull().alias("none"), "id", "node")
    linked = texts.join(classes, "node").select("node", "component", rank.alias("rank"))
    first = linked.groupBy("component").agg(F.min("rank").alias("first"))
    of_linked = materialise(linked.join(first, "component").select(F.col("node").alias("text_key"), "first"), "classes")
    alone = texts.select("node", rank.alias("own"))
    first = F.coalesce("first", "own")
    return (
        rows.select("id", "node")
        .join(alone, "node")
        .join(broadcast_if_small(of_linked), F.col("node") == F.col("text_key"), "left")
        .select(
            F.col("id").alias(id_col),
            F.col("node").alias("text_key"),
            first["id"].alias("class_id"),
            (F.col("id").eqNullSafe(first["id"]) & (F.col("node") == first["node"])).alias("kept"),
        )
    )


@F.pandas_udf(BinaryType())
def _text_key(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: text_key(word_hashes(t)))


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = SIMILARITY
) -> DataFrame:
    """``docs`` with one row for each class of near copies, all columns kept.

    The document with the smallest id stays; of rows that repeat both its id
    and its words, one.  See :func:`near_copy_classes` for nulls and blanks.
    """
    return with_plain_names(docs, (id_col, text_col), lambda d, i, t: _drop(d, i, t, threshold))


def _drop(docs: DataFrame, id_col: str, text_col: str, threshold: float) -> DataFrame:
    classes = near_copy_classes(docs, id_col, text_col, threshold)
    per_id = materialise(
        classes.groupBy(F.col(id_col).alias("of_id")).agg(
            F.count(F.lit(1)).alias("rows"), F.max("kept").alias("stays"), F.collect_set(F.when(F.col("kept"), F.col("text_key"))).alias("texts")
        ),
        "kept-ids",
    )
    columns = [docs[c] for c in docs.columns]
    same = docs[id_col].eqNullSafe(F.col("of_id"))
    once = docs.join(broadcast_if_small(per_id.filter("rows > 1 or not stays").select("of_id")), same, "left_anti")
    again = docs.join(broadcast_if_small(per_id.filter("rows > 1 and stays").select("of_id", "texts")), same)
    again = again.withColumn("text_key__", _text_key(F.col(text_col).cast("string"))).filter(F.array_contains("texts", F.col("text_key__")))
    return once.unionByName(again.dropDuplicates([id_col, "text_key__"]).select(*columns))
