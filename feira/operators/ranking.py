"""Gap-free positions in a sort order without a single-partition window.

`row_number()` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted across all tasks instead; each
task's rows get consecutive ids; a small table of (task, group) blocks gives
each block its starting offset; position = offset + index in block. The
sorted, id-carrying rows are checkpointed first so a retried stage cannot
reorder them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.sources.workspace import freeze

_POS_BITS = 33

#: Up to so many blocks, their table goes to every task, which saves an exchange of all ranked rows.
_BROADCAST_BLOCKS = 200_000


def positions(
    df: DataFrame, order: list[Column | str], group: list[str] | tuple[str, ...] = (), name: str = "rank"
) -> DataFrame:
    """Add `name`: the 1-based position of each row in `order` within each `group` (all rows if empty).

    `order` must make the order total (end with a unique key).
    """
    group = list(group)
    sorted_rows = freeze(
        df.orderBy(*[F.asc_nulls_first(g) for g in group], *order).withColumn("_mid", F.monotonically_increasing_id())
    )
    rows = sorted_rows.withColumns(
        {
            "_part": F.shiftright("_mid", _POS_BITS),
            "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
        }
    )
    blocks = rows.groupBy("_part", *group).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    # One block per (task, group): at most tasks + groups rows, ordered by task inside each group.
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    renamed = {"_part": "_b_part", **{g: f"_b_g{i}" for i, g in enumerate(group)}}
    blocks = blocks.select(*[F.col(a).alias(b) for a, b in renamed.items()], "_start", "_offset")
    if blocks.count() <= _BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    cond = [rows[a].eqNullSafe(blocks[b]) for a, b in renamed.items()]
    joined = rows.join(blocks, cond, "inner")
    return joined.select(
        *[rows[c] for c in df.columns],
        (F.col("_offset") + F.col("_pos") - F.col("_start") + 1).cast("int").alias(name),
    )
