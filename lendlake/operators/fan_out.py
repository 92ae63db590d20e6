"""Left join several one-to-many tables on one key and number the combinations.

A base row yields one row for each combination of its key's rows in the sides, so a few busy keys
can yield most of the result. `numbered_join` is the plain form, for input that has no such key, as
`Crowding` can tell. `spread_numbered_join` returns the same rows and numbers for any input.

Apart from the key, the frames must not share column names.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from lendlake.operators.joins import count_rows_per_key, union_all
from lendlake.operators.numbering import repeat_rows, with_running_total
from lendlake.session import map_concurrently, get_shuffle_partitions
from lendlake.sources.scratch import materialize, materialize_all

ROW_NO = "row_no"
MAX_ROWS_PER_KEY = 250_000


@dataclass(frozen=True)
class KeySkewStats:
    """How many rows single keys hold, which decides how tables can be joined.

    `peaks` has, for each table, the most rows that share a key. `worst_case` bounds the rows that
    a plain join of the tables sends through one key.
    """

    peaks: Mapping[str, int]
    worst_case: float

    @classmethod
    def measure(
        cls, main_key: str, base: str | None = None, **keyed: tuple[DataFrame, str]
    ) -> KeySkewStats:
        """Count the rows of named tables, each given with its key column, in one pass.

        The tables that meet on `main_key` are multiplied key by key. Every other table is assumed
        to add its own peak to the busiest of those keys. A key that the table named as `base` lacks
        is joined with nothing, so its rows only count as they are.
        """
        meeting = [name for name, (_, key) in keyed.items() if key == main_key]
        product = " * ".join(
            f"greatest({name}, {int(name != base)}d)" for name in meeting
        )
        busiest, *most_rows = (
            count_rows_per_key(keyed)
            .selectExpr(*(f"greatest(max({rows}), 1)" for rows in (product, *keyed)))
            .first()
        )
        peaks = dict(zip(keyed, most_rows))
        joined = busiest * math.prod(
            peaks[name] for name in keyed if name not in meeting
        )
        return cls(peaks, max(joined, *most_rows))

    def joined_with(self, other: KeySkewStats) -> KeySkewStats:
        return KeySkewStats(
            {**self.peaks, **other.peaks}, self.worst_case * other.worst_case
        )

    def is_unique(self, *names: str) -> bool:
        return all(self.peaks[name] == 1 for name in names)


def join_with_row_numbers(
    base: DataFrame,
    sides: Sequence[DataFrame],
    key: str,
    group: str,
    *,
    unique_groups: bool,
    fixed: Collection[str] = (),
) -> DataFrame:
    """Join the sides to `base` and number the rows of each `group` from 1 in `row_no`.

    Rows are numbered in the order of their columns, from left to right. `group` must not be null.
    If no two base rows share it, say so with `unique_groups`: the numbering then reuses the
    partitioning of the join, and the wide result is never shuffled. Nor does it then compare the
    base's columns or those that are `fixed` for each key, so a job need not compute them.

    Base rows with a null key match nothing, so they go round the join instead of into one task.
    """
    keyless = base.filter(isnull(key))
    keyed = base.filter(isnotnull(key))
    joined = reduce(lambda rows, side: rows.join(side, key, "left"), sides, keyed)
    partition = [key, group] if unique_groups else [group]
    equal_in_group = {*base.columns, *fixed} if unique_groups else {group}
    order = [name for name in joined.columns if name not in equal_in_group] or partition
    number = (
        row_number().over(Window.partitionBy(*partition).orderBy(*order)).cast("bigint")
    )
    if unique_groups:
        return union_all(
            [joined.withColumn(ROW_NO, number), keyless.withColumn(ROW_NO, lit(1))]
        )
    return union_all([joined, keyless]).withColumn(ROW_NO, number)


def spread_numbered_join(
    base: DataFrame,
    sides: Sequence[DataFrame],
    key: str,
    group: str,
    *,
    unique_groups: bool,
    max_rows: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """`numbered_join`, with each key or group of more than `max_rows` rows spread over many tasks.

    The frames are read several times and should be stored tables.
    """
    sides = [side.filter(isnotnull(key)) for side in sides]
    sizes = materialize(_sizes([base, *sides], key))
    too_many = col("_rows") > max_rows
    sized, busy_keys = materialize_all(
        _null_safe_join(base, sizes, key),
        sizes.filter(too_many).select(col("_key").alias(key)),
    )
    group_rows = greatest(F.max("_rows"), F.sum("_fan_out")).alias("_rows")
    busy_groups = materialize(
        sized.groupBy(group).agg(group_rows).filter(too_many).select(group)
    )

    calm_sides = [side.join(busy_keys, key, "left_anti") for side in sides]
    if busy_groups.isEmpty():
        return join_with_row_numbers(
            base, calm_sides, key, group, unique_groups=unique_groups
        )

    in_busy_groups = sized.join(busy_groups, group, "left_semi").select(sized.columns)
    calm_base, busy_base, needed_keys = materialize_all(
        base.join(busy_groups, group, "left_anti").select(base.columns),
        in_busy_groups,
        in_busy_groups.select(key).distinct(),
    )
    calm = join_with_row_numbers(
        calm_base, calm_sides, key, group, unique_groups=unique_groups
    )
    busy_sides = materialize_all(
        *(side.join(needed_keys, key, "left_semi") for side in sides)
    )
    busy = _salted_join(busy_base, busy_sides, key, group, max_rows)
    return calm.unionByName(busy.select(calm.columns))


def _sizes(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """For each key: its rows in each frame, and the joined rows of one base row and of all."""
    names = [f"_frame_{index}" for index in range(len(frames))]
    counts = count_rows_per_key(
        {name: (frame, key) for name, frame in zip(names, frames)}
    )
    factors = [greatest(name, lit(1)) for name in names]
    return counts.select(
        "_key",
        array(*names).alias("_counts"),
        math.prod(factors[1:], start=lit(1)).alias("_fan_out"),
        math.prod(factors).alias("_rows"),
    )


def _null_safe_join(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    return rows.join(per_key, col(key).eqNullSafe(col("_key"))).drop("_key")


def _salted_join(
    base: DataFrame, sides: Sequence[DataFrame], key: str, group: str, max_rows: int
) -> DataFrame:
    """Join in cells of about `max_rows` rows, and work out row numbers instead of sorting for them.

    Copies of a row travel as one row with a count. For each key, the frame with the most distinct
    rows is dealt out over the key's cells, and the other frames go to every cell.
    """

    def prepared(index: int) -> DataFrame:
        within, weight = (key, lit(1)) if index else (group, col("_fan_out"))
        return materialize(
            _deduplicate_with_offsets([base, *sides][index], index, key, within, weight)
        )

    frames = map_concurrently(base.sparkSession, prepared, range(1 + len(sides)))
    largest = array_max("_counts")
    layout = materialize(
        _sizes(frames, key).select(
            "_key",
            least(ceil(col("_rows") / max_rows), largest).alias("_cells"),
            (array_position("_counts", largest) - 1).alias("_dealt"),
        )
    )

    joined = _partition_by_cell(frames[0], 0, layout, key)
    for index, side in enumerate(frames[1:], start=1):
        # A cell that was dealt none of a side's rows must not pass for a key that has none.
        truthful = isnotnull(f"_copies_{index}") | (col("_counts")[index] == 0)
        in_cells = _partition_by_cell(side, index, layout, key)
        joined = joined.join(in_cells, [key, "_cell"], "left").filter(truthful)

    copies = [coalesce(f"_copies_{index}", lit(1)) for index in range(len(frames))]
    placed = joined.withColumn("_earlier", _preceding_row_count(copies))
    repeated = repeat_rows(placed, math.prod(copies), "_copy")
    return repeated.withColumn(ROW_NO, col("_earlier") + col("_copy"))


def _deduplicate_with_offsets(
    rows: DataFrame, index: int, key: str, within: str, weight: Column
) -> DataFrame:
    """The distinct rows, each with its copies and the weight of all rows that sort before it."""
    columns = [key, *(name for name in rows.columns if name != key)]
    copies = f"_copies_{index}"
    distinct = rows.groupBy(columns).agg(count("*").alias(copies))
    order = [name for name in columns if name != within] or [within]
    return with_running_total(
        distinct, within, order, col(copies) * weight, f"_before_{index}"
    )


def _partition_by_cell(
    rows: DataFrame, index: int, layout: DataFrame, key: str
) -> DataFrame:
    own_cell = array(pmod(xxhash64(*rows.columns), "_cells"))
    cells = when(col("_dealt") == index, own_cell).otherwise(
        expr("sequence(0L, _cells - 1)")
    )
    return (
        _null_safe_join(rows, layout, key)
        .select(*rows.columns, explode(cells).alias("_cell"))
        .repartition(get_shuffle_partitions(rows.sparkSession), key, "_cell")
    )


def _preceding_row_count(copies: Sequence[Column]) -> Column:
    """How many rows of the group sort before a combination: a number with one digit per frame."""
    earlier, span = lit(0), lit(1)
    for index in range(len(copies) - 1, 0, -1):
        earlier = zeroifnull(f"_before_{index}") * span + copies[index] * earlier
        span *= greatest(col("_counts")[index], lit(1))
    return col("_before_0") + copies[0] * earlier
