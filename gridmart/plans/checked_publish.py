"""Full reload of the constellation schema that validates fact constraints before publishing."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.operators.checks import count_table_rows
from gridmart.operators.cleanse import union_tagged
from gridmart.plans.full_load import LoadValidationError, write_warehouse
from gridmart.quality.constraints import CONSTRAINTS, FAULTS
from gridmart.session import run_in_parallel, materialize
from gridmart.sources.store import TableStore
from gridmart.tables import Tables, create_small_df
from gridmart.warehouse.constellation import FACT_TABLES, build_constellation

RUNS_TABLE = "checked_runs"

_REPORT_SCHEMA = "run_no int, table_name string, " + ", ".join(
    f"{category}_rows bigint" for category in (*FAULTS, "clean")
)


def publish_checked(
    source: Tables,
    warehouse: TableStore,
    quarantine: TableStore,
    strict: bool = False,
    by_season: bool = False,
) -> DataFrame:
    """Rebuild the constellation from valid fact rows and return counts by table and violation type.

    Invalid rows are appended to the table of the same name in ``quarantine`` with their ``run_no``
    and ``fault``, and the counts are appended to its ``checked_runs`` table. If any row is invalid,
    a ``strict`` run raises ``LoadValidationError`` with those counts and leaves the warehouse
    unchanged.

    Fact tables are written directly to a staged load that is published only after validation.
    """
    tables = build_constellation(source, shuffle_large=False)
    with warehouse.reload() as staging:

        def write_valid_rows(fact: str) -> DataFrame:
            flagged_df = CONSTRAINTS[fact].with_fault(tables[fact])
            if not by_season:
                return staging.sort_out(fact, flagged_df, "fault")
            flagged_df = materialize(flagged_df)
            valid_df = flagged_df.filter("fault IS NULL").drop("fault")
            staging.create(fact, valid_df.hint("rebalance", "season"), ["season"])
            return flagged_df.filter("fault IS NOT NULL")

        rejected_tables = dict(
            zip(
                FACT_TABLES,
                run_in_parallel(warehouse.spark, write_valid_rows, FACT_TABLES),
            )
        )
        report_df, failed_facts = _record_run(staging, rejected_tables, quarantine)
        if strict and failed_facts:
            raise LoadValidationError(
                f"faulty rows in {', '.join(failed_facts)}; see {quarantine.root}",
                report_df,
            )
        write_warehouse(tables, staging, facts=())
    return report_df


def _record_run(
    valid_tables: Tables, rejected_tables: Tables, quarantine: TableStore
) -> tuple[DataFrame, list[str]]:
    """Quarantine rejected rows and return the run report and the affected fact table names."""
    violations_df = union_tagged(
        {fact: df.select("fault") for fact, df in rejected_tables.items()}, "fact"
    )
    violation_counts = Counter(
        {
            row[:2]: row[2]
            for row in violations_df.groupBy("fact", "fault").count().collect()
        }
    )
    valid_counts = dict(
        count_table_rows(
            {fact: valid_tables[fact] for fact in rejected_tables}
        ).collect()
    )

    run_no = len(quarantine.batches(RUNS_TABLE)) + 1
    report_rows = [
        (run_no, t, *(violation_counts[t, fault] for fault in FAULTS), valid_counts[t])
        for t in rejected_tables
    ]
    report_df = create_small_df(quarantine.spark, report_rows, _REPORT_SCHEMA)
    quarantine_tables = {
        fact: df.withColumn("run_no", F.lit(run_no))
        for fact, df in rejected_tables.items()
        if any(violation_counts[fact, fault] for fault in FAULTS)
    }
    quarantine.append_all({RUNS_TABLE: report_df.coalesce(1), **quarantine_tables})
    return report_df, list(quarantine_tables)
