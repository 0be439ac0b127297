"""CDC sources for bronze ingestion: Parquet feeds and database change tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame

from tidemart.model.feeds import FEEDS, Feed
from tidemart.operators.changes import extract_range, get_max_lsn
from tidemart.sources.database import Database


class ChangeSource(Protocol):
    """Interface to one source system's change tables, which share a transaction log."""

    def end_of_log(self) -> bytes | None:
        """Return the maximum LSN across all feeds, or None if there are no changes."""

    def read(self, feed: Feed, from_lsn: bytes | None, to_lsn: bytes) -> DataFrame:
        """Read the deletes, inserts and updates in `(from_lsn, to_lsn]` with the feed's schema."""


@dataclass(frozen=True)
class FrameSource:
    """A change source backed by DataFrames that use the source system's column names."""

    changes: Mapping[Feed, DataFrame]

    def end_of_log(self) -> bytes | None:
        return get_max_lsn(
            rename_source_columns(df, feed) for feed, df in self.changes.items()
        )

    def read(self, feed: Feed, from_lsn: bytes | None, to_lsn: bytes) -> DataFrame:
        return _conform_to_schema(
            extract_range(
                rename_source_columns(self.changes[feed], feed), from_lsn, to_lsn
            ),
            feed,
        )


@dataclass(frozen=True)
class DatabaseSource:
    """A change source backed by a database's change tables.

    Attributes:
        tables: Maps feed names to tables or views. Unlisted feeds default to the feed name.
        feeds: All feeds that share the transaction log.
    """

    database: Database
    tables: Mapping[str, str] = field(default_factory=dict)
    feeds: Sequence[Feed] = FEEDS

    def end_of_log(self) -> bytes | None:
        max_lsns = (
            self.database.extremes(self._table(feed), feed.source_name("start_lsn"))[1]
            for feed in self.feeds
        )
        return max(filter(None, max_lsns), default=None)

    def read(self, feed: Feed, from_lsn: bytes | None, to_lsn: bytes) -> DataFrame:
        changes = self.database.read_changes(
            self._table(feed), from_lsn, to_lsn, feed.source_names
        )
        return _conform_to_schema(changes, feed)

    def _table(self, feed: Feed) -> str:
        return self.tables.get(feed.name, feed.name)


def rename_source_columns(changes: DataFrame, feed: Feed) -> DataFrame:
    """Rename source columns to their warehouse names."""
    return changes.withColumnsRenamed(
        {source: target for target, source in feed.source_names.items()}
    )


def _conform_to_schema(changes: DataFrame, feed: Feed) -> DataFrame:
    """Select the feed's columns and cast them to their declared types.

    A missing `ingest_date` is omitted here and later defaults to the day of ingestion.
    """
    columns = (
        c for c in feed.schema if c.name != "ingest_date" or c.name in changes.columns
    )
    return changes.selectExpr(
        *(f"cast({c.name} AS {c.dataType.simpleString()})" for c in columns)
    )
