"""List and selectively overwrite the partitions of stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart.files import BACKUP_SUFFIX, FileSystem
from gridmart.sources.store import Partitioning, TableStore
from gridmart.tables import Tables


def list_partition_folders(store: TableStore, table: str) -> list[str]:
    """List the table's current leaf partition folders, relative to the store root."""
    fs, folders = FileSystem(store.spark, store.root), store.batches(table)
    batch_prefixes = tuple(f"{batch}/" for batch in folders)
    pattern = f"{folders[0].rpartition('/')[0]}/*/*=*"
    while subfolders := [
        folder for folder in fs.glob(pattern) if folder.startswith(batch_prefixes)
    ]:
        folders, pattern = subfolders, f"{pattern}/*=*"
    return folders


def partition_path_expr(columns: Sequence[str]) -> Column:
    """Build a row's Hive-style partition path. The columns must be non-null integers."""
    return F.format_string("/".join(f"{column}=%d" for column in columns), *columns)


@contextmanager
def replacing_partitions(
    store: TableStore,
    updates: Tables,
    stale_partitions: Mapping[str, Collection[str]],
    partitioning: Partitioning,
) -> Iterator[None]:
    """Replace each table's partitions named in ``stale_partitions`` with the rows in ``updates``.

    This works like Spark's dynamic partition overwrite, except that old folders are backed up under
    ``_earlier`` and all tables are rolled back if a write, a move or the ``with`` body fails. Old
    partitions are removed only after all new rows are written, so a killed job loses no data but
    may leave both old and new rows. Queries reading a replaced folder must be rerun.
    """
    fs = FileSystem(store.spark, store.root)
    backup_folder = f"{BACKUP_SUFFIX}/{uuid.uuid4().hex}"
    old_batches = {table: store.batches(table) for table in updates}
    stale_folders = (
        f"{b}/{name}"
        for table in updates
        for b in old_batches[table]
        for name in stale_partitions[table]
    )

    def roll_back_new_batches() -> None:
        for table in updates:
            for batch in set(store.batches(table)).difference(old_batches[table]):
                fs.move(batch, f"{backup_folder}/{batch}")
                # Leave a tombstone so the batch number is not reused.
                fs.write_text(f"{batch}/_WITHDRAWN", "")

    with ExitStack() as rollback:
        rollback.callback(roll_back_new_batches)
        store.append_all(updates, partitioning)
        for folder in filter(fs.exists, stale_folders):
            fs.move(folder, f"{backup_folder}/{folder}")
            rollback.callback(fs.move, f"{backup_folder}/{folder}", folder)
        yield
        rollback.pop_all()
