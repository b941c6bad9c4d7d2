"""Export tables as CSV files for downstream tools, with one fixed folder per table."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from gridmart.files import BACKUP_SUFFIX, FileSystem
from gridmart.session import run_in_parallel
from gridmart.tables import Tables

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# With the default nullValue (the empty string), Spark would also read "" as null.
_READ_OPTIONS = {**_WRITE_OPTIONS, "multiLine": "true", "nullValue": "\0"}


def export_csv(spark: SparkSession, tables: Tables, folder: str) -> Tables:
    """Overwrite ``<folder>/<table>`` with each table's rows, then read back and return the tables.

    The files are UTF-8 with a header and RFC 4180 quoting. Nulls are written as empty fields and
    empty strings as ``""``, so both survive a round trip.

    The previous export stays in place until all tables are written. Its tables are then all moved
    to ``_earlier`` before any new one is moved in, so readers never see a mix of the two exports.
    """
    fs = FileSystem(spark, folder)
    run_id = uuid.uuid4().hex
    staging_folder = f"_incoming-{run_id}"

    def write_table(name: str) -> None:
        tables[name].write.options(**_WRITE_OPTIONS).csv(
            f"{folder}/{staging_folder}/{name}"
        )

    run_in_parallel(spark, write_table, tables)
    for name in filter(fs.exists, tables):
        fs.move(name, f"{BACKUP_SUFFIX}/{run_id}/{name}")
    for name in tables:
        fs.move(f"{staging_folder}/{name}", name)
    fs.remove_folder(staging_folder)
    return {
        name: spark.read.options(**_READ_OPTIONS).csv(f"{folder}/{name}", df.schema)
        for name, df in tables.items()
    }
