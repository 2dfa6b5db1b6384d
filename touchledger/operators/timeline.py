"""Skew-safe window operations on per-key timelines.

A window partitioned by user sorts all of that user's rows in one task, and a single account may hold a third
of the table. `along` therefore splits the timelines of hot keys into slices of a few thousand rows, regardless
of their distribution over time. Each operation first runs within the slices. One or two boundary rows per slice
are then combined in a window over the whole key, while all other rows stay partitioned by slice. Non-skewed
keys skip these steps and get the same result from a single shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchledger.operators import hot_keys
from touchledger.operators.hot_keys import HotKeys

_SLICE = "_slice"
# Partition column for the cross-slice window: the row's slice id, or null for a boundary row.
_LANE = "_lane"


@dataclass(frozen=True)
class Timeline:
    """A window definition: rows are partitioned by `keys` and ordered by the non-null `time`, then by `ties`.

    The ordering must break all ties between distinct rows so that a retried task picks the same boundary rows.
    """

    keys: Sequence[str]
    time: str
    ties: Sequence[str]
    is_sliced: bool = False

    @property
    def order(self) -> list[str]:
        return [self.time, *self.ties]

    def window(self, *extra_keys: str, reverse: bool = False) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *(map(F.desc, self.order) if reverse else self.order)
        )


def along(
    rows: DataFrame,
    timeline: Timeline,
    hot: HotKeys | None,
    operation: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply `operation` to each key's timeline, slicing only the `hot` keys. If `hot` is None, slice all keys."""

    def apply_sliced(df: DataFrame) -> DataFrame:
        # Range partition boundaries are sampled. This is safe because every operation reads its input only once.
        sort_columns = [*timeline.keys, *timeline.order]
        sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        sliced_df = sorted_df.withColumn(
            _SLICE, F.expr(f"monotonically_increasing_id() div {hot_keys.SLICE_ROWS}")
        )
        return operation(sliced_df, replace(timeline, is_sliced=True)).drop(_SLICE)

    if hot is None:
        return apply_sliced(rows)
    if not hot.hashes:
        return operation(rows, timeline)
    return operation(rows.filter(~hot.is_hot()), timeline).unionByName(
        apply_sliced(rows.filter(hot.is_hot()))
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that supports partial aggregation.

    `scan(column, order, frame)` aggregates a frame that begins at the start of the ordered window, and accepts
    its own results as input. `combine` merges the partial aggregates of two segments; the earlier may be null.
    """

    value: Column
    scan: Callable[[Column, WindowSpec, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    reverse: bool = False


def running_count() -> RunningAggregate:
    return RunningAggregate(
        F.lit(1), _make_window_scan(F.sum), lambda acc, x: F.coalesce(acc, F.lit(0)) + x
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, _make_window_scan(F.max), F.greatest)


def next_non_null(value: Column) -> RunningAggregate:
    """Build a backward-fill aggregate: the first non-null `value` at or after each row."""
    return RunningAggregate(
        value,
        _make_window_scan(_last_non_null),
        lambda acc, x: F.coalesce(x, acc),
        reverse=True,
    )


def run_start(label: Column, value: Column) -> RunningAggregate:
    """Build an aggregate that yields a struct of the latest non-null `label` and the `value` of its run's first row.

    `is_only_run` means that the segment has no other label, so its run may continue from an earlier segment.
    """

    def build_state(label: Column, value: Column, is_only_run: Column) -> Column:
        return F.struct(
            label.alias("label"), value.alias("value"), is_only_run.alias("is_only_run")
        )

    def continues_run(state: Column, prev_label: Column) -> Column:
        return state.isNull() | (
            state["is_only_run"] & state["label"].eqNullSafe(prev_label)
        )

    def scan(state: Column, order: WindowSpec, frame: WindowSpec) -> Column:
        prev_label = _last_non_null(state["label"]).over(_preceding_frame(order))
        start_state = build_state(
            state["label"], state["value"], state["is_only_run"] & prev_label.isNull()
        )
        return _last_non_null(
            F.when(~continues_run(state, prev_label), start_state)
        ).over(frame)

    def combine(prev_state: Column, state: Column) -> Column:
        return F.when(continues_run(state, prev_state["label"]), prev_state).otherwise(
            state
        )

    return RunningAggregate(
        F.when(label.isNotNull(), build_state(label, value, F.lit(True))), scan, combine
    )


def running(
    rows: DataFrame,
    timeline: Timeline,
    keep: Column | None = None,
    **folds: RunningAggregate,
) -> DataFrame:
    """Add each aggregate in `folds` as `<name>` (through the current row) and `<name>_overall` (over the whole key).

    Rows that fail the `keep` predicate contribute to the aggregates but are filtered out as early as possible.
    """
    keep = F.lit(True) if keep is None else keep
    values_df = rows.withColumns({name: agg.value for name, agg in folds.items()})
    if not timeline.is_sliced:
        return values_df.withColumns(
            _build_scan_columns(
                folds,
                timeline,
                {"{}": _cumulative_frame, "{}_overall": _unbounded_frame},
            )
        ).filter(keep)

    # Compute partial aggregates within each slice. The first row is the boundary row and holds the slice total.
    slice_window = timeline.window(_SLICE)
    is_boundary = F.col(_LANE).isNull()
    helper_columns = {
        _LANE: F.when(F.row_number().over(slice_window) > 1, F.col(_SLICE)),
        "_wanted": keep | F.bool_or(keep).over(_unbounded_frame(slice_window)),
    }
    partial_df = values_df.withColumns(
        _build_scan_columns(
            folds,
            timeline,
            {"{}": _cumulative_frame, "{}_total": _unbounded_frame},
            _SLICE,
        )
        | helper_columns
    )
    slice_totals = {
        f"{name}_total": F.when(is_boundary, F.col(f"{name}_total")) for name in folds
    }

    # Scan the slice totals across each key's boundary rows to get the aggregate of all preceding slices.
    frames = {"{}_before": _preceding_frame, "{}_overall": _unbounded_frame}
    prefix_df = partial_df.filter(keep | is_boundary).withColumns(slice_totals)
    prefix_df = prefix_df.withColumns(
        _build_scan_columns(folds, timeline, frames, _LANE, source="{}_total")
    ).filter("_wanted")

    # Propagate each boundary row's results to the rest of its slice.
    def get_boundary_value(column: str) -> Column:
        return F.first(column, ignorenulls=True).over(
            Window.partitionBy(*timeline.keys, _SLICE)
        )

    results = [
        agg.combine(get_boundary_value(f"{name}_before"), F.col(name)).alias(name)
        for name, agg in folds.items()
    ]
    results += [
        get_boundary_value(f"{name}_overall").alias(f"{name}_overall") for name in folds
    ]
    return prefix_df.select(*rows.columns, *results).filter(keep)


def with_previous(
    rows: DataFrame, timeline: Timeline, column: str, name: str
) -> DataFrame:
    """Add `name`, the value of `column` in the key's previous row."""
    if not timeline.is_sliced:
        return rows.withColumn(name, F.lag(column).over(timeline.window()))
    slice_window = timeline.window(_SLICE)
    is_first, is_last = (
        window_fn(timeline.time).over(slice_window).isNull()
        for window_fn in (F.lag, F.lead)
    )
    partition_key = F.when(~is_first & ~is_last, F.col(_SLICE))
    lagged_df = rows.withColumns(
        {
            name: F.lag(column).over(slice_window),
            "_first": is_first,
            _LANE: partition_key,
        }
    )
    prev_value = F.when(
        F.col("_first"), F.lag(column).over(timeline.window(_LANE))
    ).otherwise(F.col(name))
    return lagged_df.select(*rows.columns, prev_value.alias(name))


def label_runs(
    rows: DataFrame, timeline: Timeline, label: str, sums: Sequence[str] = ()
) -> DataFrame:
    """Collapse each run of a key's consecutive rows with the same non-null `label` into one row (gaps and islands).

    Return each run's first row, with the non-null integer columns in `sums` summed, plus `run_length`,
    `last_at` (its last row's time), `prev_label` (the previous run's label) and `next_at` (the next run's start).
    """
    segments = rows.withColumns(
        {
            "run_length": F.lit(1),
            "last_at": F.col(timeline.time),
            "prev_label": F.lit(None).cast(rows.schema[label].dataType),
            "next_at": F.lit(None).cast(rows.schema[timeline.time].dataType),
        }
    )
    sum_columns = ["run_length", *sums]
    if not timeline.is_sliced:
        return _merge_run_segments(
            segments, timeline.window(), timeline.time, label, sum_columns
        )
    segments = _merge_run_segments(
        segments, timeline.window(_SLICE), timeline.time, label, sum_columns
    )
    is_complete = F.col("prev_label").isNotNull() & F.col("next_at").isNotNull()
    segments = segments.withColumn(_LANE, F.when(is_complete, F.col(_SLICE)))
    return _merge_run_segments(
        segments, timeline.window(_LANE), timeline.time, label, sum_columns
    ).drop(_SLICE, _LANE)


def _merge_run_segments(
    segments: DataFrame,
    order: WindowSpec,
    time_column: str,
    label: str,
    sum_columns: Sequence[str],
) -> DataFrame:
    """Merge adjacent segments of the same run, preserving `prev_label` and `next_at` values that are already set.

    Only each run's first segment is kept. Its end-of-run values come from the `_before_*` columns of the next
    run's first segment or, for the last run, from the end of the window.
    """
    preceding = {
        name: F.sum(name).over(_cumulative_frame(order)) - F.col(name)
        for name in sum_columns
    }
    final_values = {
        name: F.sum(name).over(_unbounded_frame(order)) for name in sum_columns
    }
    for name in ("last_at", "next_at"):
        preceding[name] = F.lag(name).over(order)
        final_values[name] = F.last(name).over(_unbounded_frame(order))
    helper_columns = {f"_before_{name}": value for name, value in preceding.items()}
    helper_columns |= {f"_final_{name}": value for name, value in final_values.items()}
    run_starts = segments.withColumns(
        {
            "prev_label": F.coalesce("prev_label", F.lag(label).over(order)),
            **helper_columns,
        }
    )
    run_starts = run_starts.filter(~F.col("prev_label").eqNullSafe(F.col(label)))

    next_start = F.lead(time_column).over(order)
    is_last_run = next_start.isNull()
    run_end_values = {
        name: F.when(is_last_run, F.col(f"_final_{name}")).otherwise(
            F.lead(f"_before_{name}").over(order)
        )
        for name in final_values
    }
    run_columns = {
        name: run_end_values[name] - F.col(f"_before_{name}") for name in sum_columns
    }
    run_columns |= {
        "last_at": run_end_values["last_at"],
        "next_at": F.coalesce(run_end_values["next_at"], next_start),
    }
    return run_starts.withColumns(run_columns).drop(*helper_columns)


def _build_scan_columns(
    folds: dict[str, RunningAggregate],
    timeline: Timeline,
    frames: dict[str, Callable],
    *extra_keys: str,
    source: str = "{}",
) -> dict[str, Column]:
    """Build one column per aggregate and frame over `source`. '{}' is a placeholder for the aggregate's name."""
    columns = {}
    for name, agg in folds.items():
        window = timeline.window(*extra_keys, reverse=agg.reverse)
        for target, frame_fn in frames.items():
            columns[target.format(name)] = agg.scan(
                F.col(source.format(name)), window, frame_fn(window)
            )
    return columns


def _make_window_scan(
    aggregate: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec, WindowSpec], Column]:
    return lambda value, order, frame: aggregate(value).over(frame)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _preceding_frame(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
