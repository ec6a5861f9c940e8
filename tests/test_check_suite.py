"""Checks that a caller declares, on tables made up for the test."""

import pytest

from dimloom.operators.check_suite import Check, count_where, run_checks


def test_each_check_is_reported_and_faulty_ones_do_not_stop_others(spark):
    tables = {
        "orders": spark.createDataFrame([(1, "5"), (1, "x"), (2, None)], "id int, amount string"),
        "empty": spark.createDataFrame([], "id int"),
    }
    checks = [
        Check(1, "Duplicates", "repeated", "Low", "orders", "count(*) - count(distinct id)"),
        Check(2, "NULL Checks", "no_amount", "High", "orders", count_where("amount is null"), expected=1),
        Check(3, "Data Quality", "misspelt", "Low", "orders", count_where("amuont is null")),
        Check(4, "Data Quality", "not_a_number", "Low", "orders", "sum(cast(amount as int))"),
        Check(5, "Row Counts", "rows", "Critical", "empty", "count(*)"),
        Check(6, "Row Counts", "no_table", "Critical", "missing", "count(*)"),
        Check(7, "Data Quality", "nothing_to_add", "Low", "empty", "sum(id)"),
    ]
    got = {r["check_number"]: (r["observed"], r["passed"]) for r in run_checks(tables, checks).collect()}
    assert got == {1: (1, False), 2: (1, True), 3: (None, False), 4: (None, False), 5: (0, True), 6: (None, False), 7: (None, False)}


def test_wrong_declarations_are_refused(spark):
    with pytest.raises(ValueError):
        Check(1, "Row Counts", "rows", "Urgent", "t", "count(*)")
    twice = [Check(1, "Row Counts", "rows", "Low", "t", "count(*)")] * 2
    with pytest.raises(ValueError):
        run_checks({"t": spark.range(1)}, twice)
