"""Update the race progress snapshot. This load needs no dimensions, so it can run at any time."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from gridmart.operators.changes import merge_snapshot
from gridmart.sources.store import TableStore
from gridmart.tables import Tables
from gridmart.warehouse.weekend import summarize_race_progress

PROGRESS_TABLE = "race_progress"

_log = logging.getLogger(__name__)


def update_race_progress(source: Tables, store: TableStore, audit_key: int) -> int:
    """Upsert source races into the stored snapshot and return the number inserted or updated."""
    stored_df = store.get(PROGRESS_TABLE)
    merged_df = merge_snapshot(
        stored_df, summarize_race_progress(source), ["race_id"], audit_key
    )
    if merged_df is not stored_df:
        store.replace(PROGRESS_TABLE, merged_df)
    upserted_count = (
        store[PROGRESS_TABLE].filter(F.col("audit_key") == audit_key).count()
    )
    _log.info("load %d inserted or updated %d races", audit_key, upserted_count)
    return upserted_count
