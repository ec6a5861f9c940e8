"""Health checks see the faults they are meant to find; a restarted refresh repeats nothing."""

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from dimloom.jobs.contract import observe_checks
from dimloom.operators.checks import check_row_counts
from dimloom.operators.runlog import run_log
from dimloom.plans.refresh import DimensionRefresh
from dimloom.sources.snapshots import SnapshotStopped
from dimloom.sources.tables import read_table
from dimloom.workspace import new_work_dir


@pytest.fixture(scope="module")
def stopped(spark):
    """A refresh stopped at three points, and restarted until it was done."""
    root = new_work_dir(spark, "test-stopped")
    snapshots = read_table(spark, data_dir("sf0.001"), "crm_snapshots")
    stops = ["extracted", "dimension_written", "extracted"]

    def stopper(point):
        if stops and point == stops[0]:
            stops.pop(0)
            raise SnapshotStopped(point)

    while True:
        refresh = DimensionRefresh(spark, root)
        try:
            refresh.refresh(snapshots, stop=stopper)
            return DimensionRefresh(spark, root)
        except SnapshotStopped:
            # What the killed run had begun is in the log and still open.
            assert run_log(refresh.log.events()).filter("status = 'Started'").count() >= 1


def test_restart_stages_and_quarantines_each_extract_once(spark, stopped):
    staged = [s.last_batch for s in stopped.staging.snapshots()]
    refused = [s.last_batch for s in stopped.quarantine.snapshots()]
    every = read_table(spark, data_dir("sf0.001"), "crm_snapshots").select("extract_id").distinct()
    assert sorted(staged + refused) == sorted(r[0] for r in every.collect())


def test_each_health_check_finds_its_fault(spark, stopped):
    newest = stopped.staging.latest()
    staged = stopped.staging.read(newest)
    as_of = dt.datetime.fromisoformat(newest.details["extracted_at"])
    dim = stopped.current_dimension()
    log = spark.createDataFrame([("Success",)], "status string")
    before = observe_checks(staged, staged, dim, log, as_of)
    assert [before[n] for n in (1, 2, 3, 4, 5, 6, 8, 9)] == [0] * 8

    key, other = (r["customer_key"] for r in dim.join(staged.select("customer_id"), "customer_id").orderBy("customer_key").limit(2).collect())
    one, id_of = F.col("customer_key") == key, dim.filter(F.col("customer_key") == other).first()["customer_id"]

    def counts(source=staged, kept=staged, dimension=dim, steps=log):
        now = observe_checks(source, kept, dimension, steps, as_of)
        return {n for n in now if now[n] > before[n]}

    def changed(column, value):
        return dim.withColumn(column, F.when(one, value).otherwise(F.col(column)))

    assert counts(kept=staged.filter(F.col("customer_id") != id_of)) == {1}
    assert counts(dimension=dim.filter(~one)) == {2}
    assert 3 in counts(dimension=changed("customer_id", F.lit(id_of.upper() + " ")))
    assert counts(dimension=changed("customer_key", F.lit(other))) == {4}
    assert 5 in counts(dimension=changed("customer_id", F.lit(None)))
    assert counts(dimension=changed("load_date", F.lit(None))) == {6}
    assert counts(dimension=changed("full_name", F.lit("planted"))) == {7}
    assert counts(steps=spark.createDataFrame([("Failed",), ("Started",)], "status string")) == {8, 9}
    assert 10 in counts(dimension=dim.withColumn("account_status", F.lit("planted")))


def test_row_counts_fail_for_lost_rows_and_keys(spark):
    schema = "load int, customer_id string"
    source = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "c"), (3, "a")], schema)
    staged = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "c")], schema)
    dim = spark.createDataFrame([(1, "A "), (1, "b"), (1, "z"), (2, "a")], schema)
    got = sorted(map(tuple, check_row_counts(source, staged, dim, "load").collect()))
    assert got == [(1, 2, 2, 0, True), (2, 2, 2, 1, False), (3, 1, 0, 0, False)]
