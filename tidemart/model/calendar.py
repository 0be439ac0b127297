"""The date range covered by the star schema."""

from dataclasses import dataclass
from datetime import date
from typing import Self

# Default annual holidays, as (month, day) pairs.
YEARLY_HOLIDAYS = ((1, 1), (12, 25))


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range. Lines ordered outside it are excluded from the star schema."""

    first_day: date
    last_day: date
    holidays: tuple[date, ...] = ()

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"The calendar ends on {self.last_day}, before {self.first_day}"
            )

    @classmethod
    def of_years(cls, first_year: int, last_year: int) -> Self:
        """Create a calendar of full years, with New Year's Day and Christmas Day as holidays."""
        years = range(first_year, last_year + 1)
        holidays = tuple(
            date(year, *holiday) for year in years for holiday in YEARLY_HOLIDAYS
        )
        return cls(date(first_year, 1, 1), date(last_year, 12, 31), holidays)

    @property
    def day_count(self) -> int:
        return (self.last_day - self.first_day).days + 1
