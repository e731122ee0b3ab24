"""Distributed window and cumulative operations for series that are too long for a single task.

Rows are range-partitioned by series and time into blocks of roughly equal size, so a series with a third of the
rows spans a third of the blocks. A segment is the part of a series within one block. Cumulative operations use a
parallel prefix scan: scan each segment independently, scan the segment summaries across the series, then join the
result back.

Block boundaries come from sampling, so blocks are checkpointed before being read twice. There are at most
``spark.sql.shuffle.partitions`` blocks and only the first and last series in a block can cross its boundaries, so
the state carried between segments is small. Its size is still checked before it is broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tidewick.columns import quoted
from tidewick.functions.numeric import null_to_zero
from tidewick.kernels.ewm import (
    CARRY_COLUMNS,
    STATE_COLUMN,
    INFORMATIVE_COLUMN,
    Ewm,
    propagate_segment_states,
)
from tidewick.operators.series import IS_REQUIRED, FrameStep, Series, mark_required_rows
from tidewick.operators.skew import salted_join
from tidewick.workspace import checkpoint_and_count, checkpoint_df

DEFAULT_TILE_ROWS = 10_000

BLOCK, ROW, TILE = "_block", "_row", "_tile"


@dataclass(frozen=True)
class LongSeries(Series):
    """A ``Series`` whose rows may span any number of tasks.

    ``tile_rows`` is the number of rows per tile, the chunk over which window functions are evaluated. ``blocks``
    sets the number of range partitions; by default Spark adapts it to the data.
    """

    tile_rows: int = DEFAULT_TILE_ROWS
    blocks: int | None = None

    def framed(
        self, df: DataFrame, step: FrameStep, before: int, after: int = 0
    ) -> DataFrame:
        numbered = self.numbered(df, "_place", "_rows")
        return self.tiled(numbered, step, before, after, position="_place").drop(
            "_place", "_rows"
        )

    def tiled(
        self,
        numbered: DataFrame,
        step: FrameStep,
        before: int,
        after: int,
        position: str,
    ) -> DataFrame:
        """Apply ``step`` as in ``framed``, reusing an existing ``position`` column."""
        return self._in_tiles(numbered, step, before, after, position).drop(TILE)

    def framed_and_compounded(
        self, df: DataFrame, step: FrameStep, before: int, **curves: str
    ) -> DataFrame:
        """Compound the returns computed by ``step``, reusing its tiles as segments to avoid two shuffles."""
        tiles = self._in_tiles(
            self.numbered(df, "_place", "_rows"), step, before, 0, "_place"
        )
        return self._compounded_segments(
            tiles.drop("_place", "_rows").withColumnRenamed(TILE, BLOCK), curves
        )

    def _in_tiles(
        self,
        numbered: DataFrame,
        step: FrameStep,
        before: int,
        after: int,
        position: str,
    ) -> DataFrame:
        """Apply ``step`` per tile, replicating boundary rows into every tile whose window frames include them."""
        size = self.tile_rows
        tile_ids_sql = f"sequence(greatest({position} - {after}, 0) div {size}, ({position} + {before}) div {size})"
        replicated = numbered.withColumn(TILE, F.explode(F.expr(tile_ids_sql)))
        return step(replicated, Series((*self.by, TILE), (position,)).window).filter(
            f"{position} div {size} = {TILE}"
        )

    def numbered(
        self, df: DataFrame, position: str = "position", length: str = "length"
    ) -> DataFrame:
        blocks = checkpoint_df(
            self._with_row_ids(self._ranged(df).sortWithinPartitions(*self.keys))
        )
        return self._placed(blocks, blocks, position, length)

    def tail(self, df: DataFrame, n_rows: int) -> DataFrame:
        candidates = self._within_segment.tail(self._blocked(df), n_rows)
        return super().tail(candidates.drop(BLOCK), n_rows)

    def joined(self, df: DataFrame, per_series: DataFrame) -> DataFrame:
        return self._with_totals(df, lambda blocks, by: per_series)

    def annotated(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self._with_totals(
            df, lambda blocks, by: blocks.groupBy(*by).agg(*agg_exprs)
        )

    def with_medians(self, df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
        return self._with_totals(
            df, lambda blocks, by: replace(self, by=by).medians(blocks, exprs)
        )

    def medians(self, df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
        """Return one row per series with the exact median of each named SQL expression.

        Value counts are computed first; a cumulative count over the sorted values then finds the middle one or two.
        """
        long_df = df.selectExpr(
            *map(quoted, self.by),
            f"posexplode(array({', '.join(f'double({sql})' for sql in exprs.values())})) AS (_column, _value)",
        )
        counts = (
            long_df.filter("_value IS NOT NULL")
            .groupBy(*self.by, "_column", "_value")
            .count()
        )
        by_value = replace(self, by=(*self.by, "_column"), order=("_value",))
        middle = by_value.accumulated(counts, "count").filter(
            "2 * running >= total AND 2 * (running - count) <= total"
        )
        agg_exprs = (
            f"avg(_value) FILTER (WHERE _column = {i}) AS {quoted(name)}"
            for i, name in enumerate(exprs)
        )
        return middle.groupBy(*self.by).agg(*map(F.expr, agg_exprs))

    def accumulated(
        self, df: DataFrame, column: str, running: str = "running", total: str = "total"
    ) -> DataFrame:
        local_sums = checkpoint_df(
            self._within_segment.accumulated(self._blocked(df), column, running, total)
        )
        carry_df = self._spanning(local_sums, F.sum(column).alias("_sum")).select(
            *self._segment,
            F.sum("_sum").over(self._earlier_segments).alias("_earlier"),
            F.sum("_sum").over(Window.partitionBy(*self.by)).alias("_total"),
        )
        updates = {
            running: F.col(running) + F.coalesce("_earlier", F.lit(0)),
            total: F.coalesce("_total", total),
        }
        return self._inherit(local_sums, carry_df, updates).drop(BLOCK)

    def compounded(self, df: DataFrame, **curves: str) -> DataFrame:
        return self._compounded_segments(self._blocked(df), curves)

    def _compounded_segments(
        self, blocks: DataFrame, curves: Mapping[str, str]
    ) -> DataFrame:
        """Compound returns within each segment, then scale by the equity carried over from earlier segments.

        A negative starting equity turns the segment's trough into its peak, so both are tracked.
        """
        per_segment = self._within_segment
        df = per_segment.compounded(blocks, **curves)
        df = checkpoint_df(
            df.withColumns(
                {
                    f"{name}_trough": F.min(name).over(per_segment.so_far)
                    for name in curves
                }
            )
        )

        summaries = []
        start_equity = {}
        prior_peaks = {}
        updates = {}
        for name in curves:
            peak = f"{name}_peak"
            trough = f"{name}_trough"
            end = f"{name}_end"
            start = F.coalesce(f"{name}_start", F.lit(1.0))
            scaled_peak = F.greatest(start * F.col(peak), start * F.col(trough))
            summaries += [F.max_by(name, F.struct(*self.order)).alias(end)]
            summaries += [F.max(name).alias(peak), F.min(name).alias(trough)]
            start_equity[f"{name}_start"] = F.product(end).over(self._earlier_segments)
            prior_peaks[f"{name}_record"] = F.max(scaled_peak).over(
                self._earlier_segments
            )
            updates |= {
                name: start * F.col(name),
                peak: F.greatest(f"{name}_record", scaled_peak),
            }
        carry_df = (
            self._spanning(df, *summaries)
            .withColumns(start_equity)
            .withColumns(prior_peaks)
        )
        result = self._inherit(
            df, carry_df.select(*self._segment, *start_equity, *prior_peaks), updates
        )
        return result.drop(BLOCK, *(f"{name}_trough" for name in curves))

    def smoothed(self, df: DataFrame, means: Sequence[Ewm]) -> DataFrame:
        return self._smoothed_blocks(df, means)[0].drop(BLOCK, ROW) if means else df

    def with_history(
        self,
        df: DataFrame,
        step: FrameStep,
        before: int,
        means: Sequence[Ewm],
        only: str | None = None,
    ) -> DataFrame:
        """Add exponential moving averages and apply ``step``, reusing the sorted blocks to derive row positions."""
        if not means:
            return self.framed(df, step, before).filter(only or "true")
        numbered = self._placed(*self._smoothed_blocks(df, means), "_place", "_rows")

        def apply_filtered_step(tiles: DataFrame, window: str) -> DataFrame:
            return step(
                mark_required_rows(tiles, window, only, before)
                .filter(IS_REQUIRED)
                .drop(IS_REQUIRED),
                window,
            ).filter(only)

        return self.tiled(
            numbered, apply_filtered_step if only else step, before, 0, "_place"
        ).drop("_place", "_rows")

    def _smoothed_blocks(
        self, df: DataFrame, means: Sequence[Ewm]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows with their exponential moving averages, and the underlying checkpointed blocks.

        Each segment is computed without prior state, then corrected with the state carried over from earlier
        segments. The correction decays at the same rate as the weight of the segment's first value.
        """
        blocks = checkpoint_df(
            self._with_row_ids(self._append_means(self._ranged(df), means, traced=True))
        )

        def build_ewm_array(template: str, suffix: str = "") -> Column:
            return F.expr(
                f"array({', '.join(template.format(quoted(mean.name + suffix)) for mean in means)})"
            )

        not_null_filter = "FILTER (WHERE {0} IS NOT NULL)"
        last_value_sql = f"max_by({{0}}, {ROW})"
        summaries = self._spanning(
            blocks.filter(INFORMATIVE_COLUMN),
            build_ewm_array(
                f"coalesce(min({ROW}) {not_null_filter}, max({ROW}) + 1) - min({ROW})"
            ).alias("lead"),
            build_ewm_array(f"min_by({{0}}, {ROW}) {not_null_filter}").alias("first"),
            build_ewm_array(last_value_sql).alias("mean"),
            build_ewm_array(last_value_sql, "_age").alias("age"),
            build_ewm_array(last_value_sql, "_weight").alias("weight"),
        )
        keys = self._segment
        carry_fields = [
            StructField(name, ArrayType(DoubleType())) for name in CARRY_COLUMNS
        ]
        carry_df = summaries.groupBy(*self.by).applyInArrow(
            lambda segments: propagate_segment_states(segments, keys, means),
            StructType([blocks.schema[name] for name in keys] + carry_fields),
        )
        updates = {
            mean.name: F.expr(
                f"coalesce({quoted(mean.name)} + nvl(shift[{i}], 0) * {quoted(mean.name + '_weight')}, incoming[{i}])"
            )
            for i, mean in enumerate(means)
        }
        if STATE_COLUMN in df.columns:
            # Built from arrays, because repeating the expressions above doubles Spark's planning time with each mean.
            local_means, weights, ages = (
                build_ewm_array("{0}", suffix) for suffix in ("", "_weight", "_age")
            )
            incoming, incoming_age, shift = map(F.col, CARRY_COLUMNS)
            global_means = F.transform(
                local_means,
                lambda y, i: F.coalesce(
                    y + null_to_zero(shift[i]) * weights[i], incoming[i]
                ),
            )
            global_ages = F.transform(
                ages,
                lambda age, i: age
                + null_to_zero(F.when(local_means[i].isNull(), incoming_age[i] + 1)),
            )
            updates[STATE_COLUMN] = F.when(
                F.isnotnull(STATE_COLUMN), F.concat(global_means, global_ages)
            )
        temp_cols = (
            mean.name + suffix for mean in means for suffix in ("_age", "_weight")
        )
        return (
            self._inherit(blocks, carry_df, updates).drop(
                INFORMATIVE_COLUMN, *temp_cols
            ),
            blocks,
        )

    def _placed(
        self, df: DataFrame, blocks: DataFrame, position: str, length: str
    ) -> DataFrame:
        """Convert row IDs to positions within each series. ``df`` must be derived from the sorted ``blocks``."""
        segments = blocks.groupBy(*self._segment).agg(
            F.min(ROW).alias("_first"), F.count("*").alias("_size")
        )
        offsets = segments.select(
            *self._segment,
            (
                F.coalesce(F.sum("_size").over(self._earlier_segments), F.lit(0))
                - F.col("_first")
            ).alias("_offset"),
            F.sum("_size").over(Window.partitionBy(*self.by)).alias("_total"),
        )
        position_cols = {
            position: F.col(ROW) + F.col("_offset"),
            length: F.col("_total"),
        }
        joined = df.join(checkpoint_and_count(offsets).for_join, self._segment)
        return joined.withColumns(position_cols).drop(BLOCK, ROW, "_offset", "_total")

    def _with_totals(
        self,
        df: DataFrame,
        aggregate_fn: Callable[[DataFrame, tuple[str, ...]], DataFrame],
    ) -> DataFrame:
        """Join per-series aggregates to each segment, using a constant join key if there are no grouping columns."""
        blocks = checkpoint_df(self._blocked(df).withColumn("_all", F.lit(True)))
        join_keys = self.by or ("_all",)
        return salted_join(
            blocks, aggregate_fn(blocks, join_keys), join_keys, F.col(BLOCK), "left"
        ).drop(BLOCK, "_all")

    @property
    def _segment(self) -> list[str]:
        return [*self.by, BLOCK]

    @property
    def _within_segment(self) -> Series:
        return Series((*self.by, BLOCK), self.order)

    @property
    def _earlier_segments(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.by)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _ranged(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(
            *([self.blocks] if self.blocks else []), *self.keys
        )

    def _blocked(self, df: DataFrame) -> DataFrame:
        return self._ranged(df).withColumn(BLOCK, F.spark_partition_id())

    @staticmethod
    def _with_row_ids(sorted_df: DataFrame) -> DataFrame:
        """Add the block ID and a row ID that is consecutive within each block."""
        return sorted_df.withColumns(
            {BLOCK: F.spark_partition_id(), ROW: F.monotonically_increasing_id()}
        )

    def _spanning(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one summary row per segment, only for series that span multiple segments."""
        segments = df.groupBy(*self._segment).agg(*aggregates)
        counted = segments.withColumn(
            "_segments", F.count("*").over(Window.partitionBy(*self.by))
        )
        return counted.filter("_segments > 1").drop("_segments")

    def _inherit(
        self, df: DataFrame, carry_df: DataFrame, updates: Mapping[str, Column]
    ) -> DataFrame:
        """Join each segment's carried-over state to its rows and apply the column ``updates``."""
        joined = df.join(
            checkpoint_and_count(carry_df).for_join, self._segment, "left"
        ).withColumns(updates)
        return joined.drop(
            *(name for name in carry_df.columns if name not in self._segment)
        )


# Treats all rows as a single unordered series, for pooled medians.
GLOBAL_SERIES = LongSeries(by=(), order=())
