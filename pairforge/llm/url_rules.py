"""Allow and block rules for web addresses, matched by a sorted sweep.

A host with its labels reversed (``com.example.www.``) turns "this host and its
subdomains" into an interval of sorted keys.  Pages are range-partitioned and
sorted by this key; each rule joins the partitions that its interval touches.
A sweep over the merged order keeps a stack of the rules whose intervals are
open, which are nested, and picks the longest whose path fits.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.llm.common import materialise


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a full stop."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict): the longest fitting rule for each page, or ``default``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains where the page's path starts with its own.  Of two fitting
    rules equally long, the one with the longer host wins; of rules repeated
    with different verdicts, ``block``.  Null addresses and those without
    ``://`` have an empty host and path, which no rule fits.
    """
    spark = pages.sparkSession
    url = F.col(url_col)
    keyed = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path")).withColumn("key", host_key(F.col("host")))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Path and id split a host, or an address, that holds a large share of all pages.
    ranged = materialise(
        keyed.withColumn("spread", F.xxhash64("id", F.monotonically_increasing_id()))
        .repartitionByRange(parts, "key", "path", "spread")
        .drop("spread")
        .withColumn("part", F.spark_partition_id()),
        "ranged-pages",
    )
    # One row for each partition.
    bounds = sorted((r["low"], r["high"], r["part"]) for r in ranged.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).collect())
    lows, highs = [b[0] for b in bounds], [b[1] for b in bounds]

    def touched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for host, path, verdict, key in zip(pdf["host"], pdf["path"], pdf["verdict"], pdf["key"]):
                # "/" follows "." in the alphabet, so it ends the interval of keys that start with this one.
                first, last = bisect_left(highs, key), bisect_right(lows, key[:-1] + "/")
                rows += [(bounds[i][2], key, 0, None, host, path, verdict) for i in range(first, last)]
            yield pd.DataFrame(rows, columns=["part", "key", "kind", "id", "host", "path", "verdict"])

    id_type = ranged.schema["id"].dataType.simpleString()
    schema = f"part int, key string, kind int, id {id_type}, host string, path string, verdict string"
    open_rules = rules.filter("host != ''").select("host", "path", "verdict", host_key(F.col("host")).alias("key")).mapInPandas(touched, schema)
    merged = ranged.select("part", "key", F.lit(1).alias("kind"), "id", "host", "path", F.lit(None).cast("string").alias("verdict")).unionByName(open_rules)

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, stack = None, []  # of (key, host, {path: verdict}, lengths of these paths)
        for pdf in batches:
            rows = []
            for at, key, kind, own, host, path, verdict in zip(*(pdf[c] for c in ("part", "key", "kind", "id", "host", "path", "verdict"))):
                if at != part:
                    part, stack = at, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if kind == 0:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, host, {}, set()))
                    paths = stack[-1][2]
                    paths[path] = "block" if "block" in (verdict, paths.get(path)) else verdict
                    stack[-1][3].add(len(path))
                    continue
                best = (-1, -1, None, default)
                for rule_key, rule_host, paths, lengths in stack:
                    fits = [n for n in lengths if path[:n] in paths and len(path) >= n]
                    if fits:
                        n = max(fits)
                        best = max(best, (len(rule_host) + n, len(rule_host), rule_host + path[:n], paths[path[:n]]), key=lambda b: b[:2])
                rows.append((own, host, path, best[2], best[3]))
            yield pd.DataFrame(rows, columns=["id", "host", "path", "rule", "verdict"])

    return (
        merged.repartition(parts, "part")
        .sortWithinPartitions("part", "key", "kind")
        .mapInPandas(sweep, f"id {id_type}, host string, path string, rule string, verdict string")
        .withColumnRenamed("id", id_col)
    )
