"""The audit trail and the error log.

Each row is one small JSON file under its batch's folder. Writes don't need a Spark job, so
concurrent steps don't conflict, and failures can be logged even when the cluster itself has failed.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemart.model import schemas
from tidemart.model.batch import utc_now
from tidemart.sources.frames import create_empty_df
from tidemart.sources.location import Location

logger = logging.getLogger(__name__)

SUCCESS, FAILED = "SUCCESS", "FAILED"

_ERROR_LOGGED_NOTE = "Recorded in the warehouse's error log."


@dataclass
class AuditStep:
    """Audit metrics for a running step. The job sets the counts that apply to it."""

    batch_id: int | None
    process_name: str
    table_name: str | None
    rows_read: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0
    rows_closed: int = 0
    rows_rejected: int = 0
    rows_total: int | None = None
    total_sales: Decimal | None = None
    audit_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_time: datetime = field(default_factory=utc_now)

    def __str__(self) -> str:
        metrics = (
            f"{k}={v}" for k, v in vars(self).items() if isinstance(v, int) and v
        )
        return " ".join(filter(None, [self.process_name, self.table_name, *metrics]))

    def audit_row(
        self, status: str = SUCCESS, error_message: str | None = None
    ) -> dict[str, Any]:
        """Build the step's JSON-serializable audit row, with the current time as its end time."""
        end_time = utc_now()
        return asdict(self) | {
            "total_sales": None if self.total_sales is None else str(self.total_sales),
            "start_time": self.start_time.isoformat(),
            "end_time": end_time.isoformat(),
            "duration_seconds": (end_time - self.start_time).total_seconds(),
            "audit_status": status,
            "error_message": error_message,
        }


@dataclass(frozen=True)
class LogTable:
    """An append-only table of rows that have an `audit_id` and a `batch_id`."""

    folder: Location
    schema: StructType

    def append(self, row: Mapping[str, Any]) -> None:
        """Append a row, unless one with the same `audit_id` already exists."""
        file = self._batch_folder(row["batch_id"]) / f"{row['audit_id']}.json"
        if not file.exists():
            file.write_text(json.dumps(row) + "\n")

    def read(self) -> DataFrame:
        return self._read(self.folder)

    def read_batch(self, batch_id: int | None) -> DataFrame:
        """Read one batch's rows without listing the files of other batches."""
        return self._read(self._batch_folder(batch_id))

    def batch_ids(self) -> list[int]:
        """Return the IDs of all logged batches, parsed from the folder names."""
        return [
            int(name.removeprefix("batch-")) for name in self.folder.glob("batch-*")
        ]

    def _batch_folder(self, batch_id: int | None) -> Location:
        return self.folder / ("unbatched" if batch_id is None else f"batch-{batch_id}")

    def _read(self, folder: Location) -> DataFrame:
        if not folder.exists():
            return create_empty_df(folder.spark, self.schema)
        return folder.spark.read.json(
            folder.path, self.schema, recursiveFileLookup=True, mode="FAILFAST"
        )


class AuditTrail:
    """Records every step in `entries` and the details of failures in `errors`."""

    def __init__(self, folder: Location) -> None:
        self.entries = LogTable(folder / "audit", schemas.AUDIT)
        self.errors = LogTable(folder / "errors", schemas.ERROR)

    @contextmanager
    def step(
        self, batch_id: int | None, process: str, table: str | None = None
    ) -> Iterator[AuditStep]:
        """Audit the enclosed block, logging and re-raising any exception.

        Steps can be nested: every step that an exception propagates through is audited as failed,
        and only the innermost writes the error row.
        """
        step = AuditStep(batch_id, process, table)
        try:
            yield step
        except Exception as error:
            self._log_failure(step, error)
            raise
        self.entries.append(step.audit_row())
        logger.info("Finished %s", step)

    def _log_failure(self, step: AuditStep, error: Exception) -> None:
        row = step.audit_row(FAILED, str(error))
        if _ERROR_LOGGED_NOTE not in getattr(error, "__notes__", ()):
            details = row | {
                "error_type": type(error).__name__,
                "error_time": row["end_time"],
            }
            self.errors.append({name: details[name] for name in schemas.ERROR.names})
            error.add_note(_ERROR_LOGGED_NOTE)
        self.entries.append(row)
