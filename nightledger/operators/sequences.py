"""Window functions over a key's rows in time order, without giving a hot key to one task.

``Window.partitionBy(key)`` sorts all of a key's rows in one task, and a corporate card can hold a
third of all transactions. The operators here cut every key's rows into slices of time, work on
the slices in parallel, and bring together only the few rows at their edges. Their results equal
those of the plain window. For jobs over all facts, ``by_weight`` spares the light keys that detour.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nightledger.functions.times import to_ticks
from nightledger.functions.values import all_of
from nightledger.operators.joins import gathered, with_salt_factor
from nightledger.session import get_shuffle_partitions

# The least time over which a job meets a hot key's transactions, and its versions.
TRANSACTION_SPREAD = timedelta(days=1)
VERSION_SPREAD = timedelta(days=7)

# Slices within that time: of a day, from a quarter of an hour down to five seconds.
_FEWEST_SLICES, _MOST_SLICES = 96, 17_280


@dataclass(frozen=True)
class SequenceSpec:
    """Rows grouped by ``keys`` and sorted by ``order``, whose first column is a non-null timestamp.

    Null keys form one group. Later columns that are ``opposed`` run the other way. ``spread``, the
    number of ``partitions`` and whether the keys are ``light`` enough to be one slice each only decide
    how the work is split.
    """

    keys: Sequence[str]
    order: Sequence[str]
    backwards: bool = False
    spread: timedelta = TRANSACTION_SPREAD
    opposed: Collection[str] = ()
    light: bool = False
    partitions: int | None = None

    def window(self, *within: str) -> WindowSpec:
        """The rows of a key that agree in ``within``, in order."""
        # Sorts compare a row's first eight bytes first, and those of card and account numbers are all alike.
        return Window.partitionBy(*reversed(within), *self.keys).orderBy(
            *map(self._directed, self.order)
        )

    def slices_window(self, *within: str, then: Sequence[str] = ()) -> WindowSpec:
        """The same rows in the order of their slices."""
        return Window.partitionBy(*reversed(within), *self.keys).orderBy(
            self._directed("_slice"), *then
        )

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Number the slices and bring each together.

        More slices are smaller but have more edges, so there are a few per shuffle partition.
        """
        if self.light:
            return rows.withColumn("_slice", F.xxhash64(*self.keys))
        slices = min(
            max(4 * get_shuffle_partitions(rows.sparkSession), _FEWEST_SLICES),
            _MOST_SLICES,
        )
        rows = rows.withColumn(
            "_slice", to_ticks(F.col(self.order[0]), self.spread / slices)
        )
        # Explicit, since rows that are already partitioned by the key alone would satisfy a window.
        return self.gathered(rows, "_slice")

    def gathered(self, rows: DataFrame, *within: str) -> DataFrame:
        """Bring together the rows of a key that agree in ``within``."""
        return gathered(rows, [*self.keys, *within], self.partitions)

    def _directed(self, name: str) -> Column | str:
        return F.desc(name) if self.backwards != (name in self.opposed) else name


@dataclass(frozen=True)
class LagSpec:
    """Asks for ``value`` of the ``depth`` rows before each row, as ``<name>_1`` to ``<name>_<depth>``.

    ``within`` narrows the ordering's groups by further columns.
    """

    name: str
    value: Column
    depth: int = 1
    within: Sequence[str] = ()

    @property
    def columns(self) -> dict[int, str]:
        return {
            distance: f"{self.name}_{distance}" for distance in range(1, self.depth + 1)
        }

    @property
    def position(self) -> str:
        """The working column with a row's number in its slice."""
        return f"_{self.name}_position"

    @property
    def followed(self) -> str:
        """The working column that tells whether ``depth`` more rows follow in the slice."""
        return f"_{self.name}_followed"


def apply_with_skew_handling(
    rows: DataFrame,
    ordering: SequenceSpec,
    counts: DataFrame,
    work: Callable[[DataFrame, SequenceSpec], DataFrame],
) -> DataFrame:
    """Do ``work`` in slices on the keys that are hot by their ``counts``, and after one shuffle on all others."""
    weighed = with_salt_factor(rows, counts, ordering.partitions)
    light, hot = (
        weighed.filter(F.isnull("_pieces") == is_light).drop("_pieces")
        for is_light in (True, False)
    )
    return work(ordering.gathered(light), replace(ordering, light=True)).unionByName(
        work(hot, ordering)
    )


def with_lags(
    rows: DataFrame, ordering: SequenceSpec, *lookbacks: LagSpec
) -> DataFrame:
    """``lag`` in two shuffles, which all the lookbacks share.

    The first finds the previous rows inside each slice. Only a slice's first ``depth`` rows lack
    some, and those are among the last ``depth`` rows of earlier slices. So the second gathers just
    these edge rows per key, and deals the others out by slice again.
    """
    rows = ordering.sliced(rows)
    for lookback in lookbacks:
        window = ordering.window(*lookback.within, "_slice")
        lags = {
            name: F.lag(lookback.value, back) for back, name in lookback.columns.items()
        }
        places = {
            lookback.position: F.row_number(),
            lookback.followed: F.lead(F.lit(True), lookback.depth, False),
        }
        rows = rows.withColumns(
            {name: function.over(window) for name, function in (lags | places).items()}
        )
    if not ordering.light:
        rows = _lag_across_slices(rows, ordering, lookbacks)
    return rows.drop(
        "_slice",
        *(
            name
            for lookback in lookbacks
            for name in (lookback.position, lookback.followed)
        ),
    )


def with_running_sum(
    rows: DataFrame, ordering: SequenceSpec, name: str, value: Column
) -> DataFrame:
    """Add the sum of a non-null ``value`` from the key's first row up to each row."""
    return with_running_sums(rows, ordering, {name: value})


def with_running_sums(
    rows: DataFrame, ordering: SequenceSpec, values: Mapping[str, Column]
) -> DataFrame:
    return _with_running_aggregate(
        rows, ordering, values, F.sum, lambda own, earlier: own + F.zeroifnull(earlier)
    )


def with_forward_fill(
    rows: DataFrame, ordering: SequenceSpec, name: str, value: Column
) -> DataFrame:
    """Add the last non-null ``value`` at or before each row."""
    return _with_running_aggregate(
        rows, ordering, {name: value}, lambda known: F.last(known, True), F.coalesce
    )


def _lag_across_slices(
    rows: DataFrame, ordering: SequenceSpec, lookbacks: Sequence[LagSpec]
) -> DataFrame:
    # Inner rows keep their slice as their lane; all edge rows of a key share the null lane.
    is_inner = all_of(
        (F.col(lookback.position) > lookback.depth) & F.col(lookback.followed)
        for lookback in lookbacks
    )
    rows = ordering.gathered(
        rows.withColumn("_lane", F.when(is_inner, F.col("_slice"))), "_lane"
    )
    for lookback in lookbacks:
        position = F.col(lookback.position)
        window = ordering.slices_window(
            *lookback.within, "_lane", then=[lookback.position]
        )
        completed = {
            name: F.when(position > back, F.col(name)).otherwise(
                F.lag(lookback.value, back).over(window)
            )
            for back, name in lookback.columns.items()
        }
        rows = rows.withColumns(completed)
    return rows.drop("_lane")


def _with_running_aggregate(
    rows: DataFrame,
    ordering: SequenceSpec,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Run ``aggregate`` inside the slices, then over their last rows, and ``combine`` the two."""
    in_slice = ordering.window("_slice")
    so_far = in_slice.rowsBetween(Window.unboundedPreceding, 0)
    running = {name: aggregate(value).over(so_far) for name, value in values.items()}
    if ordering.light:
        return ordering.sliced(rows).withColumns(running).drop("_slice")

    # The lane is null for a slice's last row, which holds the slice's total.
    rows = ordering.sliced(rows).withColumns(
        {**running, "_lane": F.lead("_slice").over(in_slice)}
    )
    earlier_slices = ordering.slices_window("_lane").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = F.struct(
        *(aggregate(F.col(name)).over(earlier_slices).alias(name) for name in values)
    )
    rows = ordering.gathered(rows, "_lane").withColumn(
        "_carry", F.when(F.isnull("_lane"), totals)
    )
    rows = ordering.gathered(rows, "_slice")
    rows = rows.withColumn(
        "_carry",
        F.last("_carry", True).over(Window.partitionBy("_slice", *ordering.keys)),
    )
    combined = {name: combine(F.col(name), F.col("_carry")[name]) for name in values}
    return rows.withColumns(combined).drop("_slice", "_lane", "_carry")
