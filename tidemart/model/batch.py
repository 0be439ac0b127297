"""Load batches and their timestamps."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta


@dataclass(frozen=True)
class Batch:
    """A single load, with the batch ID written to its rows and their effective time in UTC.

    Jobs use `process_time` instead of the system clock so that retries are deterministic.
    """

    id: int
    process_time: datetime


def end_of(day: date) -> datetime:
    """Return the exclusive end of `day`, which is midnight at the start of the next day."""
    return datetime.combine(day + timedelta(days=1), time.min)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching the warehouse's timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)
