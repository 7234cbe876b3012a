"""Skew-resistant running aggregates and lag/lead over each key's ordered rows.

A window partitioned by symbol sends the hottest symbol, perhaps a third of all rows, through
a single task. A `Series` splits each key's rows into consecutive slices and evaluates its
windows within each slice. State from earlier slices is joined in from a summary with one row
per slice, so the results are identical to those of a plain window.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from barwright.functions import folds
from barwright.functions.clock import floor_div
from barwright.functions.folds import MergeableAggregate
from barwright.session import materialize

SLICE_COLUMN = "_slice"
MAX_SLICE_ROWS_KEY = "spark.barwright.maxSliceRows"
DEFAULT_MAX_SLICE_ROWS = 2_000_000

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing
# exp(-745) is the smallest positive double; smaller weights underflow to zero.
_UNDERFLOW_EXPONENT = 745


def get_max_slice_rows(spark: SparkSession) -> int:
    """Return the configured maximum number of rows for a single task to sort."""
    return int(spark.conf.get(MAX_SLICE_ROWS_KEY, str(DEFAULT_MAX_SLICE_ROWS)))


@dataclass(frozen=True)
class Series:
    """A DataFrame with non-null `keys` and a slice number that is non-decreasing along `order`.

    `order` must be unique within a key wherever the result depends on row order.
    If `divided` is false, every key is known to have a single slice.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    divided: bool = True

    @classmethod
    def cut(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], by: Column
    ) -> "Series":
        """Slice by a column that inherently bounds slice size, such as the day of minute bars."""
        return cls(df.withColumn(SLICE_COLUMN, by), tuple(keys), tuple(order))

    @classmethod
    def balanced(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], by: Column
    ) -> "Series":
        """Slice by `by`, unless row counts show an oversized slice or a key with too many slices.

        In that case, fall back to evenly sized range partitions. This costs an extra shuffle,
        but splits even a group in which only the last order column varies.
        """
        series = cls.cut(df, keys, order, by)
        max_slice_size, max_slices_per_key, total_rows = (
            series.sliced.groupBy(*keys, SLICE_COLUMN)
            .count()
            .groupBy(*keys)
            .agg(
                F.max("count").alias("largest"),
                F.count("*").alias("slices"),
                F.sum("count").alias("total"),
            )
            .agg(F.max("largest"), F.max("slices"), F.sum("total"))
            .fillna(0)
            .first()
        )
        row_limit = get_max_slice_rows(df.sparkSession)
        if max(max_slice_size, max_slices_per_key) <= row_limit:
            return replace(series, divided=max_slices_per_key > 1)
        repartitioned_df = df.repartitionByRange(
            math.ceil(2 * total_rows / row_limit), *keys, *order
        )
        # Range bounds are sampled, so materialize to keep partition IDs stable across reads.
        return replace(
            series,
            sliced=materialize(
                repartitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())
            ),
        )

    @classmethod
    def by_number(cls, df: DataFrame, keys: Sequence[str], order_col: str) -> "Series":
        """Order and slice by an integer column of unknown spacing, such as an offset or ID."""
        min_value, max_value, total_rows = df.agg(
            F.min(order_col), F.max(order_col), F.count("*")
        ).first()
        row_limit = get_max_slice_rows(df.sparkSession)
        num_slices = max(64, 16 * total_rows // row_limit)
        slice_id = floor_div(
            order_col, (max_value - min_value) // num_slices + 1 if total_rows else 1
        )
        return (cls.cut if total_rows <= row_limit else cls.balanced)(
            df, keys, [order_col], slice_id
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns and without the internal slice column."""
        return self.sliced.drop(SLICE_COLUMN)

    def running(
        self,
        cumulative: Mapping[str, MergeableAggregate] | None = None,
        *,
        before: Mapping[str, MergeableAggregate] | None = None,
        overall: Mapping[str, MergeableAggregate] | None = None,
        ties_together: bool = False,
    ) -> "Series":
        """Add running and overall aggregates per key.

        `cumulative` includes the current row, `before` excludes it, and `overall` covers all of
        the key's rows. With `ties_together`, a range frame is used, so tied rows are treated as
        peers; `order` must then be a single integer column.
        """
        cumulative, before, overall = cumulative or {}, before or {}, overall or {}

        def aggregate_within_slice(
            aggregates: Mapping[str, MergeableAggregate], frame_end: int
        ) -> dict[str, Column]:
            window = self._within()
            frame = (window.rangeBetween if ties_together else window.rowsBetween)(
                _START, frame_end
            )
            return {
                name: agg.aggregate(agg.value).over(frame)
                for name, agg in aggregates.items()
            }

        local_cols = aggregate_within_slice(cumulative, 0) | aggregate_within_slice(
            before, -1
        )
        if not self.divided:
            return replace(
                self,
                sliced=self.sliced.withColumns(
                    local_cols | aggregate_within_slice(overall, _END)
                ),
            )

        prior_slices_window = self._across().rowsBetween(_START, -1)
        all_slices_window = self._across().rowsBetween(_START, _END)
        summary_df = self._per_slice(
            self.sliced, folds.build_row_aggregates({**cumulative, **before, **overall})
        )
        carry_df = summary_df.select(
            *self._slice_key,
            F.struct(
                *[
                    agg.aggregate(name).over(prior_slices_window).alias(name)
                    for name, agg in {**cumulative, **before}.items()
                ],
                *[
                    agg.aggregate(name).over(all_slices_window).alias(name)
                    for name, agg in overall.items()
                ],
            ).alias("_carried"),
        )

        merged_cols = {
            name: agg.join(F.col("_carried")[name], F.col(name))
            for name, agg in {**cumulative, **before}.items()
        }
        merged_cols.update({name: F.col("_carried")[name] for name in overall})
        joined_df = self.sliced.withColumns(local_cols).join(
            carry_df, self._slice_key, "left"
        )
        return replace(self, sliced=joined_df.withColumns(merged_cols).drop("_carried"))

    def numbered(self, name: str) -> "Series":
        """Add a 1-based row number within each key."""
        return self.running({name: folds.count()})

    def previous(self, **columns: str) -> "Series":
        """Add the given columns' values from the key's previous row (lag), or null if none."""
        return self._neighbour(columns, F.lag, F.max_by)

    def following(self, **columns: str) -> "Series":
        """Add the given columns' values from the key's next row (lead), or null if none."""
        return self._neighbour(columns, F.lead, F.min_by)

    def decayed(
        self,
        sums: Mapping[str, tuple[Column, float]],
        *,
        previous: Mapping[str, str] | None = None,
        inputs: Sequence[str] = (),
        settled: int = 0,
    ) -> "Series":
        """Add a decayed sum `y = decay * previous y + term` per `(term, decay)`, starting from 0.

        Also adds each row's `position` and the lagged columns in `previous`. Terms may use these
        if the other columns they read are listed in `inputs`. After the first `settled` rows, a
        term must not depend on the position. All outputs share a single per-slice summary.

        Within a slice this is a running sum of terms scaled by `decay ** -step`, so slices
        must not exceed `max_slice_rows_for_decay` rows, to avoid overflow.
        """
        previous, step = previous or {}, F.col("_step")
        lag_cols = {
            name: F.lag(source).over(self._within())
            for name, source in previous.items()
        }
        local_df = self.sliced.withColumns(
            {"_step": F.row_number().over(self._within()), **lag_cols}
        )
        scaled_terms = {
            name: term * F.pow(decay, -step) for name, (term, decay) in sums.items()
        }
        summary_df = self._decay_summary(
            local_df, scaled_terms, previous, inputs, max(settled, len(lag_cols))
        )

        lookback_rows = math.ceil(
            _UNDERFLOW_EXPONENT / -math.log(max(d for _, d in sums.values()))
        )
        lookback_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_reached")
            .rangeBetween(-lookback_rows, 0)
        )
        slice_sums = [
            (F.col(name) * F.pow(decay, step)).alias(name)
            for name, (_, decay) in sums.items()
        ]
        summary_df = summary_df.withColumn(
            "_recent",
            F.collect_list(F.struct("_reached", *slice_sums)).over(lookback_window),
        )

        def build_slice_end_value(name: str, decay: float) -> Column:
            def add_decayed(acc: Column, slice_sum: Column) -> Column:
                return acc + slice_sum[name] * F.pow(
                    decay, F.col("_reached") - slice_sum["_reached"]
                )

            return F.aggregate("_recent", F.lit(0.0), add_decayed).alias(name)

        slice_end_values = F.struct(
            *[build_slice_end_value(name, decay) for name, (_, decay) in sums.items()]
        )
        carry_df = summary_df.select(
            *self._slice_key,
            F.lag(slice_end_values).over(self._across()).alias("_carried"),
            F.struct((F.col("_reached") - step).alias("_rows"), *previous).alias(
                "_before"
            ),
        )

        prior_state = F.col("_before")
        filled_lag_cols = {
            name: F.when(step == 1, prior_state[name]).otherwise(F.col(name))
            for name in previous
        }
        cumulative_window = self._within().rowsBetween(_START, 0)
        decayed_cols = {
            name: (
                F.coalesce(F.col("_carried")[name], F.lit(0.0))
                + F.sum(term).over(cumulative_window)
            )
            * F.pow(sums[name][1], step)
            for name, term in scaled_terms.items()
        }
        joined_df = local_df.join(carry_df, self._slice_key, "left")
        numbered_df = joined_df.withColumns(
            {"position": prior_state["_rows"] + step, **filled_lag_cols}
        )
        return replace(
            self,
            sliced=numbered_df.withColumns(decayed_cols).drop(
                "_carried", "_before", "_step"
            ),
        )

    def _decay_summary(
        self,
        local_df: DataFrame,
        scaled_terms: Mapping[str, Column],
        previous: Mapping[str, str],
        inputs: Sequence[str],
        num_leading_rows: int,
    ) -> DataFrame:
        """Return each slice's size `_step`, cumulative row count `_reached`, lag values and sums.

        Terms in a slice's first `num_leading_rows` rows may depend on earlier slices, so those
        rows enter the summary individually. The remaining rows are pre-aggregated.
        """
        step = F.col("_step")
        source_cols = dict.fromkeys([*inputs, *previous.values()])
        partials_df = (
            local_df.withColumn("position", step)
            .groupBy(
                *self._slice_key,
                F.least(step, F.lit(num_leading_rows + 1)).alias("_part"),
            )
            .agg(
                F.count("*").alias("_rows"),
                F.max(step).alias("_step"),
                *[F.max_by(name, step).alias(name) for name in source_cols],
                *[F.sum(term).alias(name) for name, term in scaled_terms.items()],
            )
        )
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN, "_part")
        lag_cols = {
            name: F.lag(source).over(key_window) for name, source in previous.items()
        }
        partials_df = partials_df.withColumns(
            {"position": F.sum("_rows").over(key_window), **lag_cols}
        )
        if num_leading_rows:
            is_leading_row = F.col("_part") <= num_leading_rows
            recomputed_terms = {
                name: F.when(is_leading_row, term).otherwise(F.col(name))
                for name, term in scaled_terms.items()
            }
            partials_df = partials_df.withColumns(recomputed_terms)
        slice_aggregates = [
            F.max(step).alias("_step"),
            F.max("position").alias("_reached"),
            *[F.min_by(name, step).alias(name) for name in previous],
            *[F.sum(name).alias(name) for name in scaled_terms],
        ]
        return self._per_slice(partials_df, slice_aggregates)

    def _neighbour(
        self, columns: Mapping[str, str], shift_fn, boundary_agg_fn
    ) -> "Series":
        values = F.struct(
            *[F.col(source).alias(name) for name, source in columns.items()]
        )
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        # Aggregate each column separately so Spark can use a hash aggregate where types allow.
        boundary_values = [
            boundary_agg_fn(source, sort_key).alias(name)
            for name, source in columns.items()
        ]
        carry_df = self._per_slice(self.sliced, boundary_values).select(
            *self._slice_key,
            shift_fn(F.struct(*columns)).over(self._across()).alias("_carried"),
        )
        local_df = self.sliced.withColumn(
            "_neighbour", shift_fn(values).over(self._within())
        )
        shifted_values = F.coalesce("_neighbour", "_carried")
        joined_df = local_df.join(carry_df, self._slice_key, "left")
        result_df = joined_df.withColumns(
            {name: shifted_values[name] for name in columns}
        )
        return replace(self, sliced=result_df.drop("_neighbour", "_carried"))

    @property
    def _slice_key(self) -> list[str]:
        return [*self.keys, SLICE_COLUMN]

    def _per_slice(self, df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
        return df.groupBy(*self._slice_key).agg(*aggregates)

    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_key).orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)


def max_slice_rows_for_decay(decay: float) -> int:
    """Return the largest row count that keeps `decay ** -rows` under 1e150, far from overflow."""
    return int(150 / -math.log10(decay))
