"""The audit dimension: one row per load, referenced by the rows that the load writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import functions as F

from gridmart.sources.store import TableStore
from gridmart.tables import create_small_df

AUDIT_TABLE = "dim_audit"

RUNNING = "Running"
SUCCEEDED = "Succeeded"
FAILED = "Failed"

_SCHEMA = (
    "audit_key int, batch_name string, source_system string, load_time timestamp_ntz, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, batch_status string, rows_inserted bigint, "
    "error_message string"
)


@dataclass
class Batch:
    """Audit record for one load. ``load_time`` is its logical time; the others are wall-clock."""

    audit_key: int
    batch_name: str
    source_system: str | None
    load_time: datetime
    started_at: datetime
    ended_at: datetime | None = None
    batch_status: str = RUNNING
    rows_inserted: int | None = None
    error_message: str | None = None


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the warehouse."""
    return datetime.now(UTC).replace(tzinfo=None)


@contextmanager
def audited(
    warehouse: TableStore,
    batch_name: str,
    load_time: datetime,
    source_system: str | None = None,
) -> Iterator[Batch]:
    """Record a batch as Running, then mark it Succeeded, or mark it Failed and re-raise the error.

    The caller sets ``rows_inserted``. A row left as Running means that the load was killed.
    """
    last_key = 0
    if AUDIT_TABLE in warehouse:
        last_key = warehouse[AUDIT_TABLE].orderBy(F.desc("audit_key")).first().audit_key
    batch = Batch(
        last_key + 1, batch_name, source_system, load_time, started_at=utc_now()
    )
    _upsert_batch(warehouse, batch)
    try:
        yield batch
        batch.batch_status = SUCCEEDED
    except BaseException as error:
        batch.batch_status = FAILED
        batch.error_message = f"{type(error).__name__}: {error}"
        raise
    finally:
        batch.ended_at = max(utc_now(), batch.started_at)
        _upsert_batch(warehouse, batch)


def was_interrupted(warehouse: TableStore, batch_name: str) -> bool:
    """Return whether a batch with this name was killed and none has succeeded since."""
    if AUDIT_TABLE not in warehouse:
        return False
    batches = warehouse[AUDIT_TABLE].filter(F.col("batch_name") == batch_name)
    latest = (
        batches.filter(F.col("batch_status") != FAILED)
        .orderBy(F.desc("audit_key"))
        .first()
    )
    return latest is not None and latest.batch_status == RUNNING


def _upsert_batch(warehouse: TableStore, batch: Batch) -> None:
    audit_df = create_small_df(warehouse.spark, [astuple(batch)], _SCHEMA)
    if AUDIT_TABLE in warehouse:
        audit_df = (
            warehouse[AUDIT_TABLE]
            .filter(F.col("audit_key") != batch.audit_key)
            .unionByName(audit_df)
        )
    warehouse.replace(AUDIT_TABLE, audit_df.coalesce(1))
