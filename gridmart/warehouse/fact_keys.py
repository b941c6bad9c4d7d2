"""Lookups that resolve a fact table's source ids to dimension keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.dates import date_key
from gridmart.operators.keys import UNKNOWN_KEY, Dimension
from gridmart.operators.lookups import OnMiss, look_up_key
from gridmart.operators.skew import HOT_KEY_ROW_THRESHOLD, find_hot_keys
from gridmart.tables import Tables
from gridmart.warehouse.dimensions import CIRCUIT, DATE, GROWING_DIMENSIONS, RACE

_GROWING_IDS = tuple(dimension.id for dimension in GROWING_DIMENSIONS)


@dataclass(frozen=True)
class FactKeys:
    """A warehouse's dimension tables and key lookup settings.

    If ``calendar`` is set, races outside that date range are treated as unknown. ``versioned``
    dimensions use a point-in-time lookup as of the race date. A dimension missing from
    ``dimensions`` is treated as empty and its join is skipped. With ``known_races_only``, rows
    for unknown races are dropped regardless of ``on_miss``.

    In a view, where keys are source ids, one dimension's lookup can be ``deferred``: the id is
    used as the key without validation, and its attributes are null. This is intended for reports
    that inner-join the dimension themselves after aggregating the facts.
    """

    dimensions: Tables
    on_miss: OnMiss
    calendar: tuple[date, date] | None = None
    versioned: tuple[Dimension, ...] = ()
    known_races_only: bool = False
    deferred: Dimension | None = None
    hot: Mapping[str, Sequence[int | None]] = field(default_factory=dict)

    def spreading(
        self, *tables: DataFrame, hot_rows: int = HOT_KEY_ROW_THRESHOLD
    ) -> FactKeys:
        """Return a copy that mitigates join skew for the hot keys in these source tables.

        Detecting hot keys scans the id columns, which is worthwhile for a load but not for a view.
        """
        return replace(self, hot=find_hot_keys(tables, _GROWING_IDS, hot_rows))

    def attach(
        self,
        df: DataFrame,
        *selected_dimensions: Dimension,
        attributes: Mapping[Dimension, Sequence[str]] | None = None,
    ) -> DataFrame:
        """Add the season, the date and race keys, and the keys of ``selected_dimensions``.

        ``attributes`` lists additional columns to include from each dimension.
        """
        attributes = attributes or {}
        race_attributes = ["season", "race_date", CIRCUIT.id, *attributes.get(RACE, ())]
        df = self._look_up(df, RACE, [RACE.key, DATE.key], race_attributes)
        for dimension in selected_dimensions:
            df = self._look_up(
                df, dimension, [dimension.key], attributes.get(dimension, ())
            )
        return df

    def _look_up(
        self,
        df: DataFrame,
        dimension: Dimension,
        key_columns: Sequence[str],
        attributes: Sequence[str],
    ) -> DataFrame:
        if dimension == self.deferred:
            null_attributes = dict.fromkeys(attributes, F.lit(None))
            return df.withColumns(
                {dimension.key: F.col(dimension.id), **null_attributes}
            )
        dimension_df = self.dimensions.get(dimension.table)
        if dimension_df is None:
            return self._all_missing(df, key_columns, attributes)
        on_miss = self.on_miss
        if dimension == RACE:
            dimension_df = self._dated(dimension_df)
            on_miss = OnMiss.DROP_ROW if self.known_races_only else on_miss
        as_of_column = "race_date" if dimension in self.versioned else None
        hot_keys = self.hot.get(dimension.id, ())
        return look_up_key(
            df,
            dimension_df,
            dimension.id,
            key_columns,
            on_miss,
            attributes,
            as_of_column,
            hot_keys,
        )

    def _dated(self, races: DataFrame) -> DataFrame:
        if self.calendar:
            races = races.filter(
                "race_date BETWEEN DATE '{}' AND DATE '{}'".format(*self.calendar)
            )
        return races.withColumn(DATE.key, date_key("race_date"))

    def _all_missing(
        self, df: DataFrame, key_columns: Sequence[str], attributes: Sequence[str]
    ) -> DataFrame:
        default_key = F.lit(
            UNKNOWN_KEY if self.on_miss is OnMiss.UNKNOWN_MEMBER else None
        )
        columns = {
            key: default_key.cast("int" if key == DATE.key else "bigint")
            for key in key_columns
        }
        df = df.withColumns({**columns, **dict.fromkeys(attributes, F.lit(None))})
        return df.filter("false") if self.on_miss is OnMiss.DROP_ROW else df
