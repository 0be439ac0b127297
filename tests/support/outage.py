"""Fault injection helpers."""

from contextlib import contextmanager
from unittest import mock

from tidemart.sources.published import PublishedTable


class SimulatedFailure(Exception):
    """A failure that the job can catch and log."""


class SimulatedCrash(BaseException):
    """A crash that stops the job before it can log anything, such as a node failure."""


@contextmanager
def outage_at_publishing(name, kill_after=False):
    """Inject a failure just before a table is published, or a crash just after if `kill_after`."""
    original_publish = PublishedTable.publish

    def publish_with_failure(table, *args, **kwargs):
        if table.name != name:
            return original_publish(table, *args, **kwargs)
        if kill_after:
            original_publish(table, *args, **kwargs)
            raise SimulatedCrash
        raise SimulatedFailure("made-up outage")

    with mock.patch.object(PublishedTable, "publish", publish_with_failure):
        yield
