"""Skew-aware joins and ordered windows that stay parallel when the data has hot keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from gridseries.session import materialize, materialize_with_metric

# Session config keys and their defaults. `MIN_TASKS_CONF` defaults to the current number of cores.
HOT_GROUP_ROWS_CONF = "spark.gridseries.hotGroupRows"
BROADCAST_BYTES_CONF = "spark.gridseries.broadcastBytes"
MIN_TASKS_CONF = "spark.gridseries.minTasks"
TASK_BYTES_CONF = "spark.gridseries.taskBytes"
_DEFAULT_LIMITS = {
    HOT_GROUP_ROWS_CONF: 100_000,
    BROADCAST_BYTES_CONF: 64 << 20,
    TASK_BYTES_CONF: 64 << 20,
}

# Size of one fixed-width field in a broadcast table, including index overhead.
FIELD_BYTES = 16

_BLOCK_COLUMN = "_block"
# Salt grid cells are hash-partitioned, so several per task are needed to balance the load.
_CELLS_PER_TASK = 8


def limit(spark: SparkSession, conf_key: str) -> int:
    """Return the session's value for one of the config keys above, or its default."""
    default = _DEFAULT_LIMITS.get(conf_key) or spark.sparkContext.defaultParallelism
    return int(spark.conf.get(conf_key, str(default)))


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small batch to at least `MIN_TASKS_CONF` partitions before costly per-row work.

    Spark creates about one input split per core, but splits without a row group are empty. Never
    reduces the partition count. Streams are returned as is; repartition each micro-batch instead.
    """
    if df.isStreaming:
        return df
    min_partitions = limit(df.sparkSession, MIN_TASKS_CONF)
    n_partitions = df.rdd.getNumPartitions()
    return (
        df.repartition(max(min_partitions, n_partitions), *keys)
        if n_partitions < 2 * min_partitions
        else df
    )


def repartition_by_size(df: DataFrame, key: str, growth: int) -> DataFrame:
    """Like `ensure_min_partitions`, but also cap each task's output at about `TASK_BYTES_CONF`.

    `growth` is the expansion factor of parsing. The data is measured, as file sizes are unreliable.
    """
    if df.isStreaming:
        return df
    n_partitions = estimate_partitions(df, growth)
    is_large = n_partitions > max(
        limit(df.sparkSession, MIN_TASKS_CONF), df.rdd.getNumPartitions()
    )
    return (
        df.repartition(n_partitions, key)
        if is_large
        else ensure_min_partitions(df, key)
    )


def estimate_partitions(df: DataFrame, growth: int) -> int:
    """Estimate how many `TASK_BYTES_CONF`-sized partitions `df` needs at `growth` times its size."""
    n_bytes = (
        df.agg(F.sum(_estimate_bytes(struct(*df.columns), df.schema))).first()[0] or 0
    )
    return n_bytes * growth // limit(df.sparkSession, TASK_BYTES_CONF) + 1


def repartition_by_keys(df: DataFrame, n_partitions: int, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` with an explicit partition count that AQE will not coalesce.

    Up to `MIN_TASKS_CONF`, Spark chooses the count, so small inputs produce few tasks and files.
    """
    is_large = n_partitions > limit(df.sparkSession, MIN_TASKS_CONF)
    return df.repartition(n_partitions, *keys) if is_large else df.repartition(*keys)


def hot_group_filter(
    df: DataFrame, keys: Sequence[str], size: Column | None = None
) -> Column | None:
    """Return a predicate on `keys` for groups too large for one task, or None if there are none.

    `size` is the aggregate that measures a group, by default its row count. Hot groups are kept in
    a DataFrame, so the predicate is planned as a join and scales to any number of them.
    """
    group_hash = xxhash64(*keys)
    hot_groups, n_bytes = _materialize_with_size(
        df.groupBy(group_hash.alias("hot_group"))
        .agg((count("*") if size is None else size).alias("size"))
        .filter(col("size") > limit(df.sparkSession, HOT_GROUP_ROWS_CONF))
        .drop("size")
    )
    return (
        group_hash.isin(_apply_broadcast_hint(hot_groups, n_bytes)) if n_bytes else None
    )


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its estimated broadcast size in bytes."""
    return materialize_with_metric(
        df, F.sum(_estimate_bytes(struct(*df.columns), df.schema))
    )


def _apply_broadcast_hint(df: DataFrame, n_bytes: int) -> DataFrame:
    return (
        broadcast(df) if n_bytes <= limit(df.sparkSession, BROADCAST_BYTES_CONF) else df
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    fixed_bytes = lit(FIELD_BYTES).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        total = F.aggregate(
            value,
            fixed_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return coalesce(total, fixed_bytes)
    if isinstance(data_type, StringType | BinaryType):
        return fixed_bytes + zeroifnull(octet_length(value))
    return fixed_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join, adding a broadcast hint if its measured size fits the limit.

    Otherwise it is shuffled, and AQE splits the skewed partitions of the other side.
    """
    return _apply_broadcast_hint(*_materialize_with_size(df))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table that has at most one row per join key.

    The lookup table is broadcast if its measured size fits the limit. Otherwise only its hot keys
    are broadcast, which avoids shuffling the skewed rows, and the other keys use a shuffle join.
    """
    keys = list(keys)
    lookup_df, n_bytes = _materialize_with_size(lookup_df)
    if n_bytes <= limit(lookup_df.sparkSession, BROADCAST_BYTES_CONF):
        return df.join(broadcast(lookup_df), keys, how)
    is_hot = hot_group_filter(df, keys)
    if is_hot is None:
        return df.join(lookup_df, keys, how)
    hot_joined_df = df.filter(is_hot).join(
        broadcast_if_small(lookup_df.filter(is_hot)), keys, how
    )
    return df.filter(~is_hot).join(lookup_df, keys, how).unionByName(hot_joined_df)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt: str
) -> DataFrame:
    """Perform an inner join, salting keys that are skewed on either or both sides.

    A key with too many output rows for one task is split into a grid of salt buckets, shaped to
    minimise row replication. Other keys are not replicated. The `salt` column distinguishes the
    rows on each side and is dropped from the result.
    """
    spark = left.sparkSession
    sides = {"left": left, "right": right}
    tagged = [df.select(*keys, lit(side).alias("side")) for side, df in sides.items()]
    n_left, n_right = (count_if(col("side") == side).cast("double") for side in sides)
    max_cells = lit(
        _CELLS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    n_cells = least(
        ceil(n_left * n_right / limit(spark, HOT_GROUP_ROWS_CONF)), max_cells
    )
    left_buckets = least(ceil(sqrt(try_divide(n_cells * n_left, n_right))), n_cells)
    salt_grids = broadcast_if_small(
        DataFrame.unionByName(*tagged)
        .groupBy(*keys)
        .agg(
            left_buckets.alias("left_parts"),
            ceil(try_divide(n_cells, left_buckets)).alias("right_parts"),
        )
        .filter(col("left_parts") * col("right_parts") > 1)
    )

    def salt_side(this_side: str, other_side: str) -> DataFrame:
        this_buckets, other_buckets = (
            coalesce(f"{side}_parts", lit(1)) for side in (this_side, other_side)
        )
        return (
            sides[this_side]
            .join(salt_grids, list(keys), "left")
            .withColumn(f"{this_side}_part", pmod(xxhash64(salt), this_buckets))
            .withColumn(
                f"{other_side}_part", explode(sequence(lit(0), other_buckets - 1))
            )
            .drop(salt, "left_parts", "right_parts")
        )

    salt_keys = ["left_part", "right_part"]
    return (
        salt_side("left", "right")
        .join(salt_side("right", "left"), [*keys, *salt_keys])
        .drop(*salt_keys)
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate up to the current row, with a function to merge partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Build a running sum that treats nulls as 0."""
    return RunningAggregate(
        zeroifnull(value), F.sum, lambda current, prior: current + zeroifnull(prior)
    )


def running_min(value: Column) -> RunningAggregate:
    """Build a running minimum."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum."""
    return RunningAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-aware lag, lead and running aggregates over groups of any size.

    Non-skewed groups use a plain window. Hot groups are range-partitioned into blocks, one per
    task, and one summary row per block propagates values across block boundaries. There are
    at most as many summary rows as hot groups plus shuffle partitions.

    Keys must not be null. For lag and lead, `order` must be unique within each group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    blocked: DataFrame | None

    @classmethod
    def split(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        is_hot: Column | None,
    ) -> OrderedGroups:
        """Split `df` on a `hot_group_filter` predicate and range-partition the hot groups."""
        if is_hot is None:
            return cls(keys, order, df, None)
        n_blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot_df = df.filter(is_hot).repartitionByRange(n_blocks, *keys, *order)
        # Range boundaries are sampled, so checkpoint to keep them stable in downstream steps.
        blocked_df = materialize(hot_df.withColumn(_BLOCK_COLUMN, spark_partition_id()))
        return cls(
            keys,
            order,
            df.filter(~is_hot),
            blocked_df.repartitionById(n_blocks, col(_BLOCK_COLUMN)),
        )

    def in_tasks(self, n_partitions: int) -> OrderedGroups:
        """Repartition the non-skewed groups by their first key, replacing the window shuffle."""
        return replace(
            self,
            ordinary=repartition_by_keys(self.ordinary, n_partitions, self.keys[0]),
        )

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including any added columns."""
        if self.blocked is None:
            return self.ordinary
        return self.ordinary.unionByName(self.blocked.drop(_BLOCK_COLUMN))

    def with_previous(self, output_col: str, column: str) -> OrderedGroups:
        """Add the previous row's value of `column` (lag)."""
        return self._with_neighbour(output_col, column, lag, max_by)

    def with_next(self, output_col: str, column: str) -> OrderedGroups:
        """Add the next row's value of `column` (lead)."""
        return self._with_neighbour(output_col, column, lead, min_by)

    def with_running(
        self, *, backwards: bool = False, **aggregates: RunningAggregate
    ) -> OrderedGroups:
        """Add a column for each running aggregate, in reverse order if `backwards` is set."""
        direction = desc if backwards else asc

        def accumulate(agg: RunningAggregate, *extra_keys: str) -> Column:
            window = Window.partitionBy(*self.keys, *extra_keys).orderBy(
                *map(direction, self.order)
            )
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return agg.aggregate(agg.value).over(frame)

        non_skewed_df = self.ordinary.withColumns(
            {name: accumulate(agg) for name, agg in aggregates.items()}
        )
        if self.blocked is None:
            return replace(self, ordinary=non_skewed_df)
        block_window = Window.partitionBy(*self.keys).orderBy(direction(_BLOCK_COLUMN))
        preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = {
            name: agg.aggregate(agg.aggregate(agg.value)).over(preceding_blocks)
            for name, agg in aggregates.items()
        }
        combined = {
            name: agg.combine(accumulate(agg, _BLOCK_COLUMN), col(name))
            for name, agg in aggregates.items()
        }
        return replace(
            self,
            ordinary=non_skewed_df,
            blocked=self._carry(prefix_aggs).withColumns(combined),
        )

    def with_sums(self, **values: Column) -> OrderedGroups:
        """Add each value's sum over the whole group."""
        window = Window.partitionBy(*self.keys)
        non_skewed_df = self.ordinary.withColumns(
            {n: F.sum(v).over(window) for n, v in values.items()}
        )
        if self.blocked is None:
            return replace(self, ordinary=non_skewed_df)
        blocked_df = self._carry(
            {name: F.sum(F.sum(v)).over(window) for name, v in values.items()}
        )
        return replace(self, ordinary=non_skewed_df, blocked=blocked_df)

    def _with_neighbour(
        self,
        output_col: str,
        column: str,
        offset_fn: Callable[..., Column],
        boundary_agg: Callable[..., Column],
    ) -> OrderedGroups:
        non_skewed_df = self.ordinary.withColumn(
            output_col, offset_fn(column).over(self._window())
        )
        if self.blocked is None:
            return replace(self, ordinary=non_skewed_df)
        block_window = Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)
        boundary_value = offset_fn(boundary_agg(column, struct(*self.order))).over(
            block_window
        )
        # Wrap in a struct to distinguish a null value from having no adjacent row in the block.
        adjacent_row = offset_fn(struct(column)).over(self._window(_BLOCK_COLUMN))
        adjacent_value = when(adjacent_row.isNull(), col(output_col)).otherwise(
            adjacent_row[column]
        )
        blocked_df = self._carry({output_col: boundary_value}).withColumn(
            output_col, adjacent_value
        )
        return replace(self, ordinary=non_skewed_df, blocked=blocked_df)

    def _carry(self, block_aggs: Mapping[str, Column]) -> DataFrame:
        block_keys = [*self.keys, _BLOCK_COLUMN]
        columns = [value.alias(name) for name, value in block_aggs.items()]
        return self.blocked.join(
            broadcast_if_small(self.blocked.groupBy(*block_keys).agg(*columns)),
            block_keys,
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)
