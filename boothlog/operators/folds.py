"""Folds over an ordered group: running totals, forward fills and lags.

A fold defines a window expression for the per-row result, and an aggregate that reduces a block of
rows to one equivalent row. The aggregate lets :mod:`boothlog.operators.units` process a large group
in parallel across many tasks.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag, last, lit, max_by, when


@dataclass(frozen=True, eq=False)
class Fold(ABC):
    """A fold of ``value`` over preceding rows, plus the current row and ties if ``inclusive``."""

    value: Column
    inclusive: bool = True
    finish: Callable[[Column], Column] = lambda result: result

    @abstractmethod
    def advance(self, value: Column, window: WindowSpec) -> Column:
        """Return the window expression that computes each row's result."""

    @abstractmethod
    def collapse(self, value: Column, position: Column) -> Column:
        """Return the aggregate that summarizes a set of rows, regardless of their input order."""

    def then(self, func: Callable[[Column], Column]) -> Fold:
        """Return a copy of this fold that applies ``func`` to each row's result."""
        return replace(self, finish=lambda result: func(self.finish(result)))

    def _frame(self, window: WindowSpec) -> WindowSpec:
        if self.inclusive:
            return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True, eq=False)
class _RunningAggregate(Fold):
    function: Callable[[Column], Column] = F.sum

    def advance(self, value, window):
        return self.function(value).over(self._frame(window))

    def collapse(self, value, position):
        return self.function(value)


class _LastNonNull(Fold):
    def advance(self, value, window):
        return last(value, ignorenulls=True).over(self._frame(window))

    def collapse(self, value, position):
        return max_by(value, when(value.isNotNull(), position))


class _Lag(Fold):
    def advance(self, value, window):
        return lag(value).over(window)

    def collapse(self, value, position):
        return max_by(value, position)


def running_count(condition: Column, inclusive: bool = True) -> Fold:
    """Return a fold for the running count of rows that match the condition."""
    flag = when(condition, 1).otherwise(0).cast("long")
    return _RunningAggregate(flag, inclusive).then(
        lambda count: coalesce(count, lit(0))
    )


def running_max(value: Column, inclusive: bool = True) -> Fold:
    """Return a fold for the running maximum."""
    return _RunningAggregate(value, inclusive, function=F.max)


def forward_fill(value: Column, inclusive: bool = True) -> Fold:
    """Return a fold that forward-fills the last non-null value."""
    return _LastNonNull(value, inclusive)


def previous_value(value: Column) -> Fold:
    """Return a fold for the previous row's value, even if it is null."""
    return _Lag(value, inclusive=False)
