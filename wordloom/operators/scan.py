"""Running totals and carried values along an order, without one task per group.

A running count of headings, a line number or a word offset is a prefix scan
over the lines of a work. ``Window.partitionBy(work)`` would send every line of
a work to one task, and one work may hold a third of the corpus. Instead the
scan runs in two levels:

1. rows are cut into blocks of consecutive order values (``order >> bits``);
   each block is scanned by its own task, giving in-block running values;
2. one small row per block carries the block totals; a window over those rows
   per group gives each block's offset, which is joined back.

The shuffle on ``(group, block)`` is shared by the in-block window, the block
totals and the join, so the whole scan costs one exchange of the rows plus one
exchange of the (tiny) block table. Spark shares it when all of them read the
same rows and columns, so rows without a group or place are dropped before it
and the join keys cannot be null: otherwise each branch would get its own filter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 12


def ordered_scan(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    *,
    block_of: Column,
    row_number: str | None = None,
    sums: Mapping[str, Column] | None = None,
    exclusive_sums: Mapping[str, Column] | None = None,
    carry_last: Mapping[str, Column] | None = None,
    drop_repeats_of: str | None = None,
    block_levels: int = 2,
    upper_bits: int = BLOCK_BITS,
    tasks: int | None = None,
    with_blocks: bool = False,
) -> DataFrame:
    """Add prefix columns along ``order`` within each ``group``.

    ``block_of`` must be non-decreasing in ``order`` (e.g. the first order
    column shifted right). Outputs, each computed over the rows of the group
    in order:

    * ``row_number``: 1-based position;
    * ``sums[name]``: running sum of the expression, current row included;
    * ``exclusive_sums[name]``: the same, current row excluded (0 for the first);
    * ``carry_last[name]``: last non-null value of the expression among the
      earlier rows, or null.

    ``drop_repeats_of`` names a key whose repeated rows are exact copies; all
    but one are dropped before numbering, without a shuffle of their own.

    Rows whose group or block is null have no place in any order and are left out.

    ``block_levels`` is how many times the scan is cut into blocks. With two
    levels the block table itself is scanned in blocks of blocks, so even a
    group holding a third of all rows leaves only a few thousand rows for the
    one per-group window at the top. ``upper_bits`` sets how many blocks go
    into one block of the level above.

    ``tasks`` is the number of tasks that share the rows; without it the session's number of shuffle
    partitions holds, so that a task's memory grows with the rows. With ``with_blocks`` each row also gets
    its ``block`` and that block's first and last row number, ``block_first`` and ``block_last``. The
    rows of a block are in one task, so that grouping by group and block exchanges nothing.
    """
    sums = dict(sums or {})
    exclusive_sums = dict(exclusive_sums or {})
    carry_last = dict(carry_last or {})
    group = list(group)
    order = list(order)
    blk = f"_scan_block{block_levels}"

    placed = df.filter(block_of.isNotNull())
    for name in group:
        placed = placed.filter(F.col(name).isNotNull())
    x = placed.withColumn(blk, F.coalesce(block_of, F.lit(0)))
    x = x.repartition(*group, blk) if tasks is None else x.repartition(tasks, *group, blk)
    in_block = Window.partitionBy(*group, blk).orderBy(*order)
    upto_here = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_here = in_block.rowsBetween(Window.unboundedPreceding, -1)

    if drop_repeats_of is not None:
        x = (
            x.withColumn("_scan_prev", F.lag(drop_repeats_of).over(in_block))
            .filter(F.col("_scan_prev").isNull() | (F.col("_scan_prev") != F.col(drop_repeats_of)))
            .drop("_scan_prev")
        )

    # Per-row inputs are materialised once so that both levels see the same value.
    value_cols = {}
    for i, (name, expr) in enumerate({**sums, **exclusive_sums}.items()):
        value_cols[name] = f"_scan_v{i}"
        x = x.withColumn(f"_scan_v{i}", expr.cast("bigint"))
    carry_cols = {}
    for i, (name, expr) in enumerate(carry_last.items()):
        carry_cols[name] = f"_scan_c{i}"
        x = x.withColumn(f"_scan_c{i}", expr)

    local = []
    if row_number is not None:
        x = x.withColumn("_scan_rn", F.row_number().over(in_block).cast("bigint"))
        local.append("_scan_rn")
    for name in sums:
        x = x.withColumn(f"_scan_s_{name}", F.sum(value_cols[name]).over(upto_here))
    for name in exclusive_sums:
        x = x.withColumn(
            f"_scan_e_{name}", F.coalesce(F.sum(value_cols[name]).over(before_here), F.lit(0))
        )
    for name in carry_cols:
        x = x.withColumn(
            f"_scan_l_{name}", F.last(carry_cols[name], ignorenulls=True).over(before_here)
        )

    # Block level: totals per block, then offsets from all earlier blocks.
    aggs = [F.count(F.lit(1)).alias("_blk_rows")]
    aggs += [F.sum(value_cols[n]).alias(f"_blk_sum_{n}") for n in value_cols]
    aggs += [F.last(carry_cols[n], ignorenulls=True).alias(f"_blk_last_{n}") for n in carry_cols]
    # ``last`` inside a plain aggregate has no order; order the block rows explicitly.
    if carry_cols:
        ordered = x.select(
            *group,
            blk,
            *[F.col(c) for c in value_cols.values()],
            F.struct(*[F.col(o) for o in order]).alias("_scan_ord"),
            *[F.col(c) for c in carry_cols.values()],
        )
        aggs = [F.count(F.lit(1)).alias("_blk_rows")]
        aggs += [F.sum(value_cols[n]).alias(f"_blk_sum_{n}") for n in value_cols]
        aggs += [
            F.max_by(carry_cols[n], F.when(F.col(carry_cols[n]).isNotNull(), F.col("_scan_ord")))
            .alias(f"_blk_last_{n}")
            for n in carry_cols
        ]
        blocks = ordered.groupBy(*group, blk).agg(*aggs)
    else:
        blocks = x.groupBy(*group, blk).agg(*aggs)

    if block_levels > 1:
        # Offsets of the blocks are themselves a scan along the blocks.
        upper = ordered_scan(
            blocks,
            group,
            [blk],
            block_of=F.shiftright(F.col(blk), upper_bits),
            exclusive_sums={
                "_up_rows": F.col("_blk_rows"),
                **{f"_up_sum_{n}": F.col(f"_blk_sum_{n}") for n in value_cols},
            },
            carry_last={f"_up_last_{n}": F.col(f"_blk_last_{n}") for n in carry_cols},
            block_levels=block_levels - 1,
            upper_bits=upper_bits,
        )
        offs = upper.select(
            *group,
            blk,
            F.col("_blk_rows").alias("_own_rows"),
            F.col("_up_rows").alias("_off_rows"),
            *[F.col(f"_up_sum_{n}").alias(f"_off_sum_{n}") for n in value_cols],
            *[F.col(f"_up_last_{n}").alias(f"_off_last_{n}") for n in carry_cols],
        )
    else:
        earlier = Window.partitionBy(*group).orderBy(blk).rowsBetween(
            Window.unboundedPreceding, -1
        )
        offs = blocks.select(
            *group,
            blk,
            F.col("_blk_rows").alias("_own_rows"),
            F.coalesce(F.sum("_blk_rows").over(earlier), F.lit(0)).alias("_off_rows"),
            *[
                F.coalesce(F.sum(f"_blk_sum_{n}").over(earlier), F.lit(0)).alias(f"_off_sum_{n}")
                for n in value_cols
            ],
            *[
                F.last(f"_blk_last_{n}", ignorenulls=True).over(earlier).alias(f"_off_last_{n}")
                for n in carry_cols
            ],
        )

    y = x.join(offs, on=[*group, blk], how="inner")
    outs = []
    if row_number is not None:
        outs.append((F.col("_off_rows") + F.col("_scan_rn")).alias(row_number))
    for name in sums:
        outs.append((F.col(f"_off_sum_{name}") + F.col(f"_scan_s_{name}")).alias(name))
    for name in exclusive_sums:
        outs.append((F.col(f"_off_sum_{name}") + F.col(f"_scan_e_{name}")).alias(name))
    for name in carry_cols:
        outs.append(F.coalesce(F.col(f"_scan_l_{name}"), F.col(f"_off_last_{name}")).alias(name))
    if with_blocks:
        outs += [F.col(blk).alias("block"), (F.col("_off_rows") + 1).alias("block_first")]
        outs.append((F.col("_off_rows") + F.col("_own_rows")).alias("block_last"))
    return y.select(*df.columns, *outs)


def block_by(col: str, bits: int = BLOCK_BITS) -> Column:
    """Block of consecutive values of a bigint order column."""
    return F.shiftright(F.col(col), bits)
