"""Dense positions, seeded shuffles and exact-size splits without a
single-partition window.

List positions drive batches, previews and splits.  A plain
``row_number() over (order by ...)`` funnels every row through one task, so
instead the key columns are range-partitioned on the sort key, sorted inside
each partition and checkpointed once; rows are counted per partition, and
the running partition offsets (one row per partition, a proven-small table)
are broadcast back.  Per-group positions
subtract each group's first global position, taken from a side table with at
most ``partitions + groups`` rows, so a hot group spread over many partitions
never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairforge.functions.hashing import DEFAULT_SEED, seeded_hash
from pairforge.session import checkpoint_root

_PID = "__pf_pid"
_LIDX = "__pf_lidx"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    position_col: str = "position",
    size_col: str | None = None,
    id_cols: Sequence[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based dense position in ``order_by`` order, restarting per group.

    ``order_by`` must be a total order (end it with a unique key).  With
    ``size_col`` the group's row count is added as well.  When the frame
    carries columns beyond the keys, give its unique ``id_cols``: positions
    are computed on the narrow key frame and joined back on the id.
    """
    n = _partitions(df, num_partitions)
    group_cols = list(group_by)
    key_names: list[str] = []
    key_exprs: list[Column] = []
    for i, c in enumerate(order_by):
        if isinstance(c, str):
            key_names.append(c)
            key_exprs.append(F.col(c))
        else:
            key_names.append(f"__pf_k{i}")
            key_exprs.append(c.alias(f"__pf_k{i}"))
    narrow_cols = group_cols + [k for k in key_names if k not in group_cols]
    extra = [c for c in df.columns if c not in narrow_cols]
    ids = list(id_cols or [])
    if extra and not ids:
        raise ValueError("with_position needs id_cols when the frame has non-key columns")
    if any(i not in key_names for i in ids):
        raise ValueError("id_cols must be plain columns of order_by")
    # Only the key columns are ranked; other columns are joined back by id.
    narrow = df.select(*[F.col(g) for g in group_cols], *[e for e, k in zip(key_exprs, key_names) if k not in group_cols])
    carried = [k for k in key_names if k not in group_cols]
    keys = [F.col(g) for g in group_cols] + [F.col(k) for k in carried]
    # The range shuffle runs once and its sorted output, with partition ids
    # and in-partition indexes, is checkpointed to the shared checkpoint
    # folder.  Both passes then read the same partitions: range bounds are
    # sampled from input whose order is not stable after a shuffle, so two
    # separate range exchanges could disagree.
    checkpoint_root(df.sparkSession)
    ranged = (
        narrow.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(
            _LIDX,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33),
        )
        .checkpoint(eager=True)
    )
    # One row per (partition, group) slice: at most partitions + groups rows.
    per_part = ranged.groupBy(_PID, *group_cols).agg(
        F.min(_LIDX).alias("__pf_first"),
        F.count(F.lit(1)).alias("__pf_n"),
    )
    slice_order = Window.orderBy(_PID, *group_cols).rowsBetween(Window.unboundedPreceding, -1)
    side = per_part.withColumn(
        "__pf_before", F.coalesce(F.sum("__pf_n").over(slice_order), F.lit(0)).cast("long")
    ).withColumn("__pf_poff", F.col("__pf_before") - F.col("__pf_first"))
    if group_cols:
        gw = Window.partitionBy(*group_cols)
        side = side.withColumn("__pf_gstart", F.min("__pf_before").over(gw)).withColumn(
            "__pf_gsize", F.sum("__pf_n").over(gw)
        )
    else:
        side = side.withColumn("__pf_gstart", F.lit(0).cast("long")).withColumn(
            "__pf_gsize", F.sum("__pf_n").over(Window.partitionBy(F.lit(1)))
        )
    side_keys = [f"__pf_g{i}" for i in range(len(group_cols))]
    side = side.select(
        F.col(_PID).alias("__pf_spid"),
        *[F.col(g).alias(k) for g, k in zip(group_cols, side_keys)],
        "__pf_poff",
        "__pf_gstart",
        "__pf_gsize",
    )
    cond = F.col(_PID) == F.col("__pf_spid")
    for g, k in zip(group_cols, side_keys):
        cond = cond & F.col(g).eqNullSafe(F.col(k))
    gsize = size_col or "__pf_gsize"
    positions = ranged.join(side, cond).select(
        *group_cols,
        *carried,
        (F.col("__pf_poff") + F.col(_LIDX) - F.col("__pf_gstart")).alias(position_col),
        F.col("__pf_gsize").alias(gsize),
    )
    positions = positions.drop(*[k for k in carried if k.startswith("__pf_k")])
    if extra:
        positions = df.join(positions.select(*ids, position_col, gsize), on=ids)
    if not size_col:
        positions = positions.drop(gsize)
    return positions


def shuffle_order(key_cols: Sequence[str], seed: int = DEFAULT_SEED, purpose: str = "shuffle") -> list[Column | str]:
    """Sort keys for a seeded random permutation, ties broken by the keys."""
    return [seeded_hash(*key_cols, seed=seed, purpose=purpose), *key_cols]


def with_shuffle_position(
    df: DataFrame,
    key_cols: Sequence[str],
    group_by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    position_col: str = "position",
    size_col: str | None = None,
) -> DataFrame:
    """Random, partition-independent permutation positions (per group)."""
    return with_position(
        df,
        shuffle_order(key_cols, seed=seed),
        group_by=group_by,
        position_col=position_col,
        size_col=size_col,
        id_cols=list(key_cols),
    )


def train_count(n: Column, valid_share: Column | float) -> Column:
    """Rows that go to train: max(1, floor(n * (1 - v))), computed in double."""
    v = valid_share if isinstance(valid_share, Column) else F.lit(float(valid_share))
    return F.greatest(F.lit(1).cast("long"), F.floor(n.cast("double") * (F.lit(1.0) - v.cast("double"))).cast("long"))


def split_positions(
    df: DataFrame,
    valid_share: Column | float,
    position_col: str = "position",
    size_col: str = "group_size",
    split_col: str = "split",
    share_single: bool = True,
) -> DataFrame:
    """Cut positioned rows into train and valid of exact sizes.

    If the share is positive and the group has more than one row, the first
    ``max(1, floor(n * (1 - v)))`` positions are train and the rest valid.
    Otherwise every row appears in both splits, or
    in train alone without ``share_single``.
    """
    v = valid_share if isinstance(valid_share, Column) else F.lit(float(valid_share))
    n = F.col(size_col)
    cut = (v > 0) & (n > 1)
    splits = F.when(
        cut,
        F.array(F.when(F.col(position_col) < train_count(n, v), F.lit("train")).otherwise(F.lit("valid"))),
    ).otherwise(F.array(*[F.lit(s) for s in (("train", "valid") if share_single else ("train",))]))
    return df.withColumn(split_col, F.explode(splits))
