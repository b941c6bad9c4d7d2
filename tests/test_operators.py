"""Tests for the generic DataFrame operators, using synthetic rows."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridmart.operators import checks, groups, ranking, sequences
from gridmart.operators.aggregation import ROW_COUNT, Measure, aggregate_fact
from gridmart.operators.changes import detect_changes, merge_snapshot, filter_new_rows
from gridmart.operators.cleanse import TRIMMED, VERBATIM, clean_and_cast, union_tagged
from gridmart.operators.keys import add_row_numbers
from gridmart.operators.lookups import (
    OnMiss,
    look_up_key,
    point_in_time_join,
    point_in_time_join_by_day,
)
from gridmart.session import overriding
from gridmart.tables import LazyTables, MissingTableError, create_small_df
from tests.comparison import collect_sorted_rows
from tests.made_up import LARGE_TABLE_CONF


def test_clean_and_cast_preserves_rows_and_counts_failed_casts(spark):
    staged_df = create_small_df(
        spark, [(" 7 ", " \\N "), ("abc", ""), (" \\N", "NA")], "n string, t string"
    )
    column_types = {"n": "int", "t": "string"}
    trimmed_df = clean_and_cast(staged_df, column_types, TRIMMED, count_bad_as="bad")
    assert collect_sorted_rows(trimmed_df) == [
        (None, "", 1),
        (None, "NA", 0),
        (7, None, 0),
    ]
    verbatim_df = clean_and_cast(staged_df, column_types, VERBATIM)
    assert collect_sorted_rows(verbatim_df) == [
        (None, None),
        (None, "NA"),
        (7, " \\N "),
    ]


def test_union_tagged_fills_missing_columns_with_null(spark):
    tables = {
        1: create_small_df(spark, [(5, 6)], "a int, b int"),
        2: create_small_df(spark, [(7,)], "b int"),
    }
    assert collect_sorted_rows(union_tagged(tables, "tag")) == [(1, 5, 6), (2, None, 7)]


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 1, 1, 1, 2]), i)
        for i in rng.sample(range(-(2**60), 2**60), 3000)
    ]
    with overriding(spark, LARGE_TABLE_CONF):
        df = create_small_df(spark, rows, "g int, id bigint").repartition(5)
        numbered_df = add_row_numbers(df, ["g", "id"], "key", start=2**31 - 10)
        assert len(numbered_df.inputFiles()) > 4
    sorted_rows = sorted(rows, key=lambda row: (row[0] or 0, row[1]))
    assert collect_sorted_rows(numbered_df) == [
        (key, *row) for key, row in enumerate(sorted_rows, start=2**31 - 10)
    ]


@pytest.mark.parametrize("size", [0, 1, 3])
def test_add_row_numbers_handles_empty_and_small_inputs(spark, size):
    with overriding(spark, LARGE_TABLE_CONF):
        numbered_df = add_row_numbers(spark.range(size), [F.desc("id")], "key")
    assert numbered_df.dtypes == [("key", "bigint"), ("id", "bigint")]
    assert collect_sorted_rows(numbered_df) == [
        (key + 1, size - key - 1) for key in range(size)
    ]


def test_latest_and_first_rows_preserve_nulls(spark):
    rows = [(1, 1, None), (1, 2, "b"), (2, 1, "c"), (2, 2, None), (2, 2, None)]
    df = create_small_df(spark, rows, "id int, sent int, text string")
    assert collect_sorted_rows(groups.get_latest_rows(df, ["id"], "sent")) == [
        (1, "b"),
        (2, None),
    ]
    assert collect_sorted_rows(groups.get_first_rows(df, ["id"], "sent")) == [
        (1, None),
        (2, "c"),
    ]


def test_child_joins_do_not_duplicate_or_drop_parent_rows(spark):
    parent_df = create_small_df(spark, [(1,), (2,)], "id int")
    child_df = create_small_df(
        spark, [(1, 5, "x"), (1, 4, None), (1, 3, "y")], "id int, n int, t string"
    )
    first_match = groups.first_match_expr("n > 3", "n", "t")
    joined_df = groups.attach_aggregates(
        parent_df, child_df, ["id"], total="sum(n)", first=first_match
    )
    assert collect_sorted_rows(joined_df, "id", "total", "first.n") == [
        (1, 12, 4),
        (2, None, None),
    ]
    assert collect_sorted_rows(
        groups.add_exists_flag(parent_df, child_df, ["id"], "has")
    ) == [(1, 1), (2, 0)]


def test_null_key_group_gets_last_flag_but_is_dropped_by_max_filter(spark):
    df = create_small_df(
        spark, [(None, 1), (None, 2), (1, None), (1, 5), (1, 5)], "g int, n int"
    )
    assert collect_sorted_rows(
        groups.mark_last_in_group(df, ["g"], "n", "top", "is_last")
    ) == [
        (None, 1, 2, 0),
        (None, 2, 2, 1),
        (1, None, 5, 0),
        (1, 5, 5, 1),
        (1, 5, 5, 1),
    ]
    assert collect_sorted_rows(groups.filter_to_group_max(df, ["g"], "n")) == [
        (1, 5),
        (1, 5),
    ]


def test_add_gap_to_best_computes_absolute_and_percentage_gaps(spark):
    rows = [(None, 5), (1, None), (1, 80000), (1, 81000), (2, 0), (2, 7)]
    gaps_df = groups.add_gap_to_best(
        create_small_df(spark, rows, "g int, ms int"), ["g"], "ms", "gap", "pct"
    )
    assert collect_sorted_rows(gaps_df) == [
        (None, 5, None, None),
        (1, None, None, None),
        (1, 80000, 0, Decimal(0)),
        (1, 81000, 1000, Decimal("1.25")),
        (2, 0, 0, None),
        (2, 7, 7, None),
    ]


def test_rankings_and_shares(spark):
    df = create_small_df(
        spark,
        [(1, "a", 3), (1, "b", 3), (1, "c", 2), (2, "d", 1)],
        "g int, t string, n int",
    )
    order_by = [F.desc("n"), "t"]
    assert collect_sorted_rows(ranking.top_n(df, 2, order_by), "place", "t") == [
        (1, "a"),
        (2, "b"),
    ]
    assert collect_sorted_rows(ranking.rank_all(df, order_by), "place", "t") == list(
        enumerate("abcd", 1)
    )
    assert collect_sorted_rows(
        ranking.get_top_per_group(df, ["g"], [F.desc("n")]), "t"
    ) == [*zip("abd")]
    shares = collect_sorted_rows(
        ranking.add_share_of_parent(df, ["g"], "n", "pct"), "t", "pct"
    )
    assert shares == [
        ("a", Decimal("37.5")),
        ("b", Decimal("37.5")),
        ("c", 25),
        ("d", 100),
    ]


def test_aggregate_fact_groups_by_attribute_value_and_applies_filters(spark):
    rows = [
        (1, 1, 7, 10),
        (2, 1, 7, None),
        (2, 2, 7, 99),
        (3, 1, 8, None),
        (None, 1, 7, 99),
    ]
    fact_df = create_small_df(spark, rows, "a_key int, b_key int, own int, n int")
    names_df = create_small_df(
        spark, [(1, "x"), (2, "x"), (3, None)], "a_key int, name string"
    )
    filter_df = create_small_df(spark, [(1,)], "b_key int")
    totals_df = aggregate_fact(
        fact_df,
        [names_df, filter_df, "own"],
        {"rows": ROW_COUNT, "n": Measure("sum", "n")},
    )
    assert collect_sorted_rows(totals_df, "name", "own", "rows", "n") == [
        (None, 8, 1, None),
        ("x", 7, 2, 10),
    ]


@pytest.mark.parametrize(
    ("on_miss", "expected"),
    [
        (OnMiss.DROP_ROW, [(1, 10)]),
        (OnMiss.NULL_KEY, [(None, None), (1, 10), (2, None)]),
        (OnMiss.UNKNOWN_MEMBER, [(None, -1), (1, 10), (2, -1)]),
    ],
)
def test_look_up_key_applies_on_miss_policy(spark, on_miss, expected):
    df = create_small_df(spark, [(1,), (2,), (None,)], "id int")
    dimension_df = create_small_df(spark, [(1, 10), (None, -1)], "id int, key int")
    assert (
        collect_sorted_rows(look_up_key(df, dimension_df, "id", ["key"], on_miss))
        == expected
    )


@pytest.mark.parametrize("join", [point_in_time_join, point_in_time_join_by_day])
def test_point_in_time_join_matches_version_valid_on_date(spark, join):
    may = [None, *(date(2020, 5, day) for day in range(1, 10))]
    periods = [
        (1, "old", may[2], may[4]),
        (1, "void", may[5], may[4]),
        (1, "new", may[5], may[8]),
    ]
    versions_df = create_small_df(
        spark, periods, "id int, v string, effective_date date, expiration_date date"
    )
    df = create_small_df(
        spark,
        [(1, may[day]) for day in (0, 1, 2, 4, 5, 5, 8, 9)],
        "id int, on_day date",
    )
    joined_rows = collect_sorted_rows(
        join(df, versions_df, "id", "on_day", ["v"]), "on_day", "v"
    )
    assert [row[1] for row in joined_rows] == [
        None,
        None,
        "old",
        "old",
        "new",
        "new",
        "new",
        None,
    ]


def test_detect_changes_uses_null_safe_comparison(spark):
    schema = "id int, a string, b string"
    stored_df = create_small_df(
        spark, [(1, None, None), (2, "x", None), (3, None, "y"), (9, "z", "z")], schema
    )
    incoming_df = create_small_df(
        spark, [(1, None, None), (2, None, "x"), (3, "", "y"), (4, None, None)], schema
    )
    changes_df = detect_changes(incoming_df, stored_df, ["id"], ["a", "b"])
    assert collect_sorted_rows(changes_df, "id", "change_type", "changed_columns") == [
        (2, "changed", ["a", "b"]),
        (3, "changed", ["a"]),
        (4, "new", []),
    ]


def test_filter_new_rows_keeps_duplicate_keys_within_batch(spark):
    incoming_df = create_small_df(
        spark, [("a", 1), ("b", 2), ("c", 2)], "t string, id int"
    )
    stored_df = create_small_df(spark, [("other", 1)], "t string, id int")
    assert collect_sorted_rows(filter_new_rows(incoming_df, stored_df, ["id"])) == [
        ("b", 2),
        ("c", 2),
    ]


def test_merge_snapshot_sets_audit_key_only_on_new_and_changed_rows(spark):
    schema = "id int, n int"
    initial_df = merge_snapshot(
        None, create_small_df(spark, [(1, None), (2, 5), (3, 5)], schema), ["id"], 1
    )
    incoming_df = create_small_df(spark, [(1, None), (2, None), (4, None)], schema)
    merged_df = merge_snapshot(initial_df, incoming_df, ["id"], 2)
    assert collect_sorted_rows(merged_df) == [
        (1, None, 1),
        (2, None, 2),
        (3, 5, 1),
        (4, None, 2),
    ]


def test_duplicates_are_removed_and_counted_across_block_boundaries(spark):
    sequence_numbers = [-(2**31), -65, -64, -1, 0, 1, 63, 64, 128, 2**31 - 1]
    distinct_rows = [
        (run, number, None) for run in (1, 2) for number in sequence_numbers
    ]
    duplicate_rows = [(1, -1, None), (1, 63, None), (1, 63, None)]
    df = create_small_df(spark, distinct_rows + duplicate_rows, "run int, n int, v int")
    assert (
        collect_sorted_rows(
            sequences.deduplicate_events(df, ["run"], "n"), "run", "n", "v"
        )
        == distinct_rows
    )
    assert collect_sorted_rows(
        sequences.count_duplicates_per_block(df, ["run"], "n")
    ) == [(1, -1, 1), (1, 0, 2)]


def test_bitmap_filter_is_equivalent_to_anti_join(spark):
    sequence_numbers = [-(2**31), -65, -64, -1, 0, 1, 62, 63, 64, 127, 2**31 - 1]
    rows = [(run, number) for run in (1, 2) for number in sequence_numbers]
    bitmaps_df = sequences.build_sequence_bitmaps(
        create_small_df(spark, rows[:11:2], "run int, n int"), ["run"], "n"
    )
    events_df = sequences.with_block(
        create_small_df(spark, rows, "run int, n int"), "n"
    )
    new_df = sequences.join_per_block(events_df, bitmaps_df, ["run"], "left").filter(
        sequences.is_absent_from_bitmap("n")
    )
    assert collect_sorted_rows(new_df, "run", "n") == sorted(
        set(rows) - set(rows[:11:2])
    )


def test_counts_violations_per_column_rule(spark):
    df = create_small_df(
        spark, [(None, None), ("", 0), ("ééé", 9), ("ab  ", 10)], "t string, n int"
    )
    rules = [
        *checks.not_null("t"),
        checks.max_width("t", 3),
        checks.in_range("n", 0, 9),
    ]
    expected = [("n", "range", 4, 1), ("t", "not_null", 4, 1), ("t", "width", 4, 1)]
    assert collect_sorted_rows(checks.count_column_violations(df, rules)) == expected
    assert (
        collect_sorted_rows(
            checks.count_column_violations(df.limit(0), rules), "violations"
        )
        == [(0,)] * 3
    )


def test_find_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(spark):
    rows = [(1, None), (1, None), (2, None), (2, 5), (3, 5), (None, 1), (None, 1)]
    duplicates_df = checks.find_duplicate_keys(
        create_small_df(spark, rows, "id int, n int"), ["id"]
    )
    assert collect_sorted_rows(duplicates_df) == [(1, 2, 1), (2, 2, 2)]


def test_reports_orphan_keys_and_orphan_row_counts(spark):
    child_tables = {
        "c": create_small_df(
            spark, [(1, None), (7, 1), (7, 8), (None, None)], "a int, b int"
        )
    }
    parent_tables = {
        name: create_small_df(spark, [(1,)], f"{name} int") for name in "ab"
    }
    assert collect_sorted_rows(
        checks.find_orphan_keys(child_tables, parent_tables)
    ) == [("c", "a", 7, 2), ("c", "b", 8, 1)]
    assert collect_sorted_rows(checks.count_orphans(child_tables, parent_tables)) == [
        ("c", 4, 2)
    ]


def test_multi_parent_check_counts_null_as_distinct_parent(spark):
    rows = [
        ("a", "x"),
        ("a", "x"),
        ("a", None),
        ("b", "x"),
        ("b", "x"),
        (None, "x"),
        (None, "y"),
    ]
    hierarchy_df = create_small_df(spark, rows, "city string, country string")
    assert collect_sorted_rows(
        checks.find_multi_parent_members(hierarchy_df, "city", "country")
    ) == [("a", 2, 3)]


def test_row_counts_include_empty_tables(spark):
    tables = {"none": spark.range(0), "some": spark.range(5)}
    counts_df = checks.count_table_rows(
        tables, large={"none": "id > 2", "some": "id > 2"}, other={}
    )
    assert collect_sorted_rows(counts_df) == [
        ("none", 0, 0, None),
        ("some", 5, 2, None),
    ]
    reconciliation_df = checks.reconcile_counts(
        tables, {"none": spark.range(0), "some": spark.range(4)}
    )
    assert collect_sorted_rows(reconciliation_df) == [
        ("none", 0, 0, "OK"),
        ("some", 5, 4, "MISMATCH"),
    ]


def test_lazy_tables_distinguish_missing_dependency_from_unknown_table():
    tables = LazyTables({"derived": lambda: {}["input"]})
    assert tables.get("other") is None
    with pytest.raises(MissingTableError, match="input"):
        tables.get("derived")
