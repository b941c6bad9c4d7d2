"""Collections of named tables, used as the inputs and outputs of the library's jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Tables = Mapping[str, DataFrame]


class MissingTableError(Exception):
    """Raised when a table can't be built because a table it depends on is missing."""


class LazyTables(Mapping[str, DataFrame]):
    """A mapping that builds each table on first access, so unused tables cost nothing."""

    def __init__(self, definitions: Mapping[str, Callable[[], DataFrame]]) -> None:
        self._definitions = dict(definitions)
        self._defined: dict[str, DataFrame] = {}
        self._locks = {name: threading.Lock() for name in definitions}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._defined:
                try:
                    self._defined[name] = self._definitions[name]()
                except KeyError as error:
                    # Callers would interpret a KeyError as this table itself being missing.
                    raise MissingTableError(
                        f"{name} lacks its input: {error}"
                    ) from error
            return self._defined[name]

    def __contains__(self, name: object) -> bool:
        return name in self._definitions

    def __iter__(self) -> Iterator[str]:
        return iter(self._definitions)

    def __len__(self) -> int:
        return len(self._definitions)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as a log entry or a job summary.

    Passing them as Arrow embeds them in the query plan; a list would start Python workers.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
