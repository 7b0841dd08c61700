"""Trailing windows anchored at an observation date.

The observation date ``T`` means its midnight: an event at 08:00 on day ``T``
is invisible.  Windows are built from ``T`` minus a span of days or calendar
months (clamped to month end, as ``add_months`` does) and come in the three
closedness flavours the features use:

* ``W(n) = (T-n, T]``  trailing window of the payment features,
* ``C(n) = [T-n, T]``  closed window of the credit features,
* ``H(n) = [T-n, T)``  half-open window of the rejection mix,

plus prior periods of equal length and the same window a year earlier.

Every window bound is a midnight, so a window can be evaluated either on raw
rows (:meth:`Window.rows`) or on a daily rollup that keeps rows timed exactly
at midnight apart from the rest of the day (:meth:`Window.day_total`).  Both
give identical results, which lets one daily rollup serve many windows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def midnight(day: Column) -> Column:
    """The first instant of a date, as TIMESTAMP_NTZ."""
    return day.cast("timestamp_ntz")


@dataclass(frozen=True)
class Span:
    """A length of time: ``n`` days (``unit='d'``) or calendar months (``'m'``).

    ``Span.month_to_date()`` is the span from the first day of ``T``'s month.
    """

    n: int
    unit: str = "d"

    @staticmethod
    def parse(text: str) -> "Span":
        if text == "month":
            return Span(0, "month")
        return Span(int(text[:-1]), text[-1])

    @staticmethod
    def month_to_date() -> "Span":
        return Span(0, "month")

    @property
    def label(self) -> str:
        return "month" if self.unit == "month" else f"{self.n}{self.unit}"

    def back(self, day: Column, times: int = 1) -> Column:
        """``day`` minus ``times`` spans, shifting once so month clamping is exact."""
        if self.unit == "d":
            return F.date_sub(day, self.n * times)
        if self.unit == "m":
            return F.add_months(day, -self.n * times)
        if self.unit == "month":
            return F.trunc(day, "month")
        raise ValueError(f"unknown span unit {self.unit!r}")

    def days(self, as_of: Column) -> Column:
        """Calendar length ``datediff(T, T - span)``."""
        return F.datediff(as_of, self.back(as_of))


def spans(*texts: str) -> list[Span]:
    return [Span.parse(t) for t in texts]


@dataclass(frozen=True)
class Window:
    """An interval of instants between two midnights, each end open or closed."""

    lo: Column
    hi: Column
    lo_closed: bool
    hi_closed: bool

    def rows(self, t: Column) -> Column:
        """Whether an instant ``t`` lies in the window."""
        lo, hi = midnight(self.lo), midnight(self.hi)
        left = t >= lo if self.lo_closed else t > lo
        right = t <= hi if self.hi_closed else t < hi
        return left & right

    def at_midnight(self, day: Column) -> Column:
        """Whether the instant ``day 00:00`` lies in the window."""
        left = day >= self.lo if self.lo_closed else day > self.lo
        right = day <= self.hi if self.hi_closed else day < self.hi
        return left & right

    def within_day(self, day: Column) -> Column:
        """Whether the open interval ``(day 00:00, day+1 00:00)`` lies in the window."""
        return (day >= self.lo) & (day < self.hi)

    def day_total(self, day: Column, at_midnight: Column, rest: Column) -> Column:
        """A daily bucket's contribution to the window.

        ``at_midnight`` aggregates the day's rows timed exactly at 00:00 and
        ``rest`` the others; a bucket half in the window contributes only its
        inside half.
        """
        first, others = self.at_midnight(day), self.within_day(day)
        return (F.when(first & others, at_midnight + rest).when(first, at_midnight).when(others, rest)
                .otherwise(F.lit(0)))

    def shifted_months(self, months: int) -> "Window":
        """The same window with both bounds moved back ``months`` calendar months."""
        return Window(F.add_months(self.lo, -months), F.add_months(self.hi, -months),
                      self.lo_closed, self.hi_closed)


def trailing(as_of: Column, span: Span) -> Window:
    """``W(n) = (T-n, T]``; the month-to-date span is closed at its first day."""
    if span.unit == "month":
        return Window(span.back(as_of), as_of, True, True)
    return Window(span.back(as_of), as_of, False, True)


def closed(as_of: Column, span: Span) -> Window:
    """``C(n) = [T-n, T]``."""
    return Window(span.back(as_of), as_of, True, True)


def half_open(as_of: Column, span: Span) -> Window:
    """``H(n) = [T-n, T)``."""
    return Window(span.back(as_of), as_of, True, False)


def prior_trailing(as_of: Column, span: Span) -> Window:
    """``PW(n) = (T-2n, T-n]``."""
    return Window(span.back(as_of, 2), span.back(as_of), False, True)


def prior_closed(as_of: Column, span: Span) -> Window:
    """``PC(n) = [T-2n, T-n)``."""
    return Window(span.back(as_of, 2), span.back(as_of), True, False)


def up_to(as_of: Column) -> Window:
    """Everything visible at ``T``: all instants up to and including its midnight."""
    return Window(F.lit("0001-01-01").cast("date"), as_of, True, True)
