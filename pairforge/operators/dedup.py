"""Exact deduplication: keep the first row per key in a given order.

``dropDuplicates`` keeps an arbitrary row, so first-wins dedup is an
aggregation of ``min(struct(order..., payload...))`` per key instead.  The
aggregate runs map-side first, so a hot key that holds a large share of the
rows is collapsed inside each input partition before anything is shuffled.
Keys are compared by their SHA-256 digest, so long texts are not shuffled as keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.functions.text import dedup_key


def first_per_key(
    df: DataFrame,
    key: Column | str,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """One row per ``(within..., key)``: the first in ``order_by`` order.

    ``order_by`` must end with a unique column so the winner is unique.  The
    result has ``columns`` (default: all columns of ``df``) unchanged.  With
    ``where``, only rows meeting it compete, and keys with none give no row;
    the condition is evaluated inside the aggregate, next to the
    projection that feeds it, so expressions it shares with that projection
    are computed once.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.unhex(F.sha2(key_col.cast("string").cast("binary"), 256))
    payload = [c for c in cols if c not in order_by]
    candidate = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in payload])
    if where is not None:
        candidate = F.when(where, candidate)
    grouped = df.groupBy(*[F.col(w) for w in within], digest.alias("__pf_key")).agg(
        F.min(candidate).alias("__pf_best")
    )
    if where is not None:
        grouped = grouped.filter(F.col("__pf_best").isNotNull())
    return grouped.select(*[F.col("__pf_best")[c].alias(c) for c in cols])


def dedup_exact(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str = "output",
    within: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the first row per stripped, lower-cased output (per ``within`` group)."""
    return first_per_key(df, dedup_key(output_col), order_by, within=within, columns=columns)
