"""Rules as data: their counts against SQL, and the rows that are set aside."""

from __future__ import annotations

import pytest

from casavista.operators.constraints import Rule, count_violations, set_aside
from casavista.plans import constraints
from tests.compare import assert_same_rows, duckdb_over

RULES = [Rule(("id",), "required"), Rule(("name",), "length", 3), Rule(("name",), "allowed", ("ab", "é日本", "long name")),
         Rule(("size",), "above", 0), Rule(("id", "name"), "unique")]
ROWS = [(1, "ab", 1), (1, "ab", 2), (1, "ab", 0), (None, "ab", 1), (None, "ab", 1), (2, "é日本", None),
        (3, "long name", 5), (4, None, 1), (4, None, 1), (5, "xy", -1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_counts_match_sql(spark, request, scratch, folder):
    tables = request.getfixturevalue(folder)
    result = constraints.check_table_constraints(spark, tables, f"{scratch}/aside")
    assert result.count() == 25
    assert_same_rows(result, duckdb_over(tables), constraints.CHECK_TABLE_CONSTRAINTS_SQL)


def test_every_rule_counts_its_own_rows(spark):
    rows = spark.createDataFrame(ROWS, "id int, name string, size int")
    found = {(r.column_name, r.rule): (r.row_count, r.violations) for r in count_violations(rows, RULES).collect()}
    assert found == {("id", "required"): (10, 2), ("name", "length"): (10, 1), ("name", "allowed"): (10, 1),
                     ("size", "minimum"): (10, 2), ("id,name", "unique"): (10, 2)}


def test_offending_rows_are_set_aside_with_their_rules(spark, scratch):
    rows = spark.createDataFrame(ROWS, "id int, name string, size int")
    aside = set_aside(rows, RULES, f"{scratch}/aside").collect()
    assert sum("id,name unique" in r.broken_rules for r in aside) == 2
    others = sorted((str(r.id), r.name, [b for b in r.broken_rules if b != "id,name unique"]) for r in aside)
    assert [o for o in others if o[2]] == [("1", "ab", ["size minimum"]), ("3", "long name", ["name length"]),
                                           ("5", "xy", ["name allowed", "size minimum"]),
                                           ("None", "ab", ["id required"]), ("None", "ab", ["id required"])]


def test_empty_tables_break_nothing(spark, scratch):
    rows = spark.createDataFrame([], "id int, name string, size int")
    assert {(r.row_count, r.violations) for r in count_violations(rows, RULES).collect()} == {(0, 0)}
    assert set_aside(rows, RULES, f"{scratch}/aside").count() == 0
