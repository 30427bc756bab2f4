"""Date and date range helpers."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, date_add, lit, weekday, when

from comeback.functions.columns import as_column, indicator

# A job's date argument: a date, an ISO string, or None for unbounded.
Day = date | str | None

SATURDAY = 5


def as_date(day: Day) -> date | None:
    """Parse an ISO string as a date. Dates and None are returned unchanged."""
    return date.fromisoformat(day) if isinstance(day, str) else day


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. None leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self):
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"The first day {self.first} is after the last day {self.last}"
            )

    @classmethod
    def of(cls, first: Day, last: Day) -> "DayRange":
        """Create a range from dates or ISO strings."""
        return cls(as_date(first), as_date(last))

    def __str__(self) -> str:
        return f"{self.first or 'start'}_{self.last or 'end'}"

    def __contains__(self, day: date) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    def shifted(self, days: int) -> "DayRange":
        """Return the range shifted forward by ``days``."""
        offset = timedelta(days)
        return DayRange(
            self.first and self.first + offset, self.last and self.last + offset
        )

    def covers(self, column: Column | str) -> Column:
        """Build a predicate that checks whether a date or timestamp column is within the range.

        The column is never wrapped in a function, which allows predicate pushdown and
        partition pruning.
        """
        value, condition = as_column(column), lit(True)
        if self.first:
            condition &= value >= lit(self.first)
        if self.last:
            condition &= value < date_add(lit(self.last), 1)
        return condition


ALL_DAYS = DayRange()


def is_weekend(day: Column | str) -> Column:
    """Return 1 for Saturday or Sunday, otherwise 0."""
    return indicator(weekday(day) >= SATURDAY)


def value_by_day(values: Mapping[date, int], default: int) -> Column:
    """Look up each row's ``cohort_date`` in ``values``, falling back to ``default``."""
    days_by_value = {
        value: [day for day in values if values[day] == value]
        for value in {*values.values()} - {default}
    }
    return coalesce(
        *(
            when(col("cohort_date").isin(days_by_value[value]), value)
            for value in days_by_value
        ),
        lit(default),
    )
