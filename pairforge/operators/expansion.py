"""Seed expansion: k samples per seed, plain or through paraphrase templates,
numbered in plan order and cut into batches.

Template draws are seeded hashes of the seed line and sample index, so the
choice never depends on partitioning or reruns.  Per seed, a random
permutation of the templates (an ``array_sort`` over hashed indexes) gives
distinct templates for the first ``min(k, 6)`` samples; later samples draw
any template.  Everything is a generator expression inside one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.functions.hashing import DEFAULT_SEED
from pairforge.operators.ordering import with_position

# Paraphrase templates, in their fixed order; {seed} is replaced literally.
TEMPLATES = (
    "{seed}",
    "Can you explain: {seed}",
    "In simple terms, {seed}",
    "I'd like to understand {seed}",
    "Help me understand this: {seed}",
    "What's the best way to think about {seed}?",
)

SEED_MARKER = "{seed}"


def fill_template(template: Column, seed: Column) -> Column:
    """Insert the seed text literally (no regex or format escapes)."""
    return F.replace(template, F.lit(SEED_MARKER), seed)


def template_permutation(key: Column, n_templates: int, seed: int = DEFAULT_SEED) -> Column:
    """A seeded random permutation of 0..n-1 for each key."""
    idx = F.sequence(F.lit(0), F.lit(n_templates - 1))
    keyed = F.transform(
        idx, lambda t: F.struct(F.xxhash64(F.lit(seed), F.lit("template"), key, t).alias("h"), t.alias("t"))
    )
    return F.transform(F.array_sort(keyed), lambda s: s["t"])


def expand_seeds(
    seeds: DataFrame,
    samples: Column | int,
    augment: Column | bool = True,
    seed_col: str = "seed",
    key_col: str = "seed_line_id",
    templates: Sequence[str] = TEMPLATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Emit ``samples`` rows per seed with ``sample_idx`` and ``instruction``.

    Templates apply only when ``augment`` is on and k > 1; k <= 0 gives no
    rows.  The first ``min(k, len(templates))`` samples use distinct
    templates, the rest any template.
    """
    k = samples if isinstance(samples, Column) else F.lit(int(samples))
    aug = augment if isinstance(augment, Column) else F.lit(bool(augment))
    n = len(templates)
    tmpl = F.array(*[F.lit(t) for t in templates])
    key = F.col(key_col)
    exploded = seeds.select(
        "*",
        F.posexplode(F.array_repeat(F.lit(0), F.greatest(k, F.lit(0)))).alias("sample_idx", "__pf_unused"),
    ).drop("__pf_unused")
    perm = template_permutation(key, n, seed)
    later = F.pmod(F.xxhash64(F.lit(seed), F.lit("template-extra"), key, F.col("sample_idx")), F.lit(n)).cast("int")
    choice = F.when(F.col("sample_idx") < n, F.element_at(perm, F.col("sample_idx") + 1)).otherwise(later)
    use_templates = aug & (k > 1)
    instruction = F.when(use_templates, fill_template(F.element_at(tmpl, choice + 1), F.col(seed_col))).otherwise(
        F.col(seed_col)
    )
    return exploded.withColumn("sample_idx", F.col("sample_idx").cast("int")).withColumn(
        "instruction", instruction
    )


def template_of(instruction: Column, seed: Column, templates: Sequence[str] = TEMPLATES) -> Column:
    """The first template that reproduces the instruction from the seed, else 'other'."""
    expr = None
    for t in templates:
        cond = fill_template(F.lit(t), seed) == instruction
        expr = F.when(cond, F.lit(t)) if expr is None else expr.when(cond, F.lit(t))
    return expr.otherwise(F.lit("other"))


def plan_positions(
    seeds: DataFrame,
    order_by: Sequence[str],
    samples: Column | int,
    group_by: Sequence[str] = (),
    id_col: str = "seed_line_id",
) -> DataFrame:
    """Number seeds in plan order; a sample's position is seed_pos * k + sample_idx.

    Positions are computed on seeds, before expansion, so the ranking shuffle
    moves seeds, not k times as many rows.  Seeds with k <= 0 give no rows
    and take no positions.
    """
    k = samples if isinstance(samples, Column) else F.lit(int(samples))
    live = seeds.filter(k > 0)
    return with_position(live, list(order_by), group_by=group_by, position_col="seed_position", id_cols=[id_col])


def assign_batches(expanded: DataFrame, batch_size: Column | int, samples: Column | int) -> DataFrame:
    """position = seed_position * k + sample_idx; batch_id = position div batch_size."""
    k = samples if isinstance(samples, Column) else F.lit(int(samples))
    b = batch_size if isinstance(batch_size, Column) else F.lit(int(batch_size))
    pos = F.col("seed_position") * k.cast("long") + F.col("sample_idx").cast("long")
    return expanded.withColumn("position", pos).withColumn(
        "batch_id", F.floor(F.col("position") / b.cast("long")).cast("long")
    )
