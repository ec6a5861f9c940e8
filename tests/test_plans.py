"""Physical plans: no Python UDFs, pruned dimension reads, restartable refresh and streams."""

import pytest
from conftest import data_dir

from dimloom.jobs import changelog, customer, documents, runlog
from dimloom.plans.refresh import DimensionRefresh
from dimloom.sources.snapshots import SnapshotStopped
from dimloom.sources.tables import read_table
from dimloom.workspace import new_work_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    customer.classify_changes, customer.derive_dimension_columns, changelog.latest_customer_versions,
    documents.resolve_fields, runlog.run_log, documents.render_markdown_tables,
])
def test_no_python_in_plan(spark, fn):
    text = plan(fn(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_scans_read_only_needed_columns(spark):
    df = customer.full_name(spark, data_dir("sf0.001"))
    text = plan(df)
    assert "ReadSchema: struct<extract_id:int,customer_id:string,first_name:string,last_name:string>" in text


@pytest.fixture(scope="module")
def refreshed(spark):
    r = DimensionRefresh(spark, new_work_dir(spark, "test-refresh"))
    r.refresh(read_table(spark, data_dir("sf0.001"), "crm_snapshots"))
    return r


def test_slice_reads_only_matching_folders(spark, refreshed):
    from pyspark.sql import functions as F

    dim = refreshed.dimension.read(refreshed.dimension.latest())
    df = dim.filter((F.col("customer_segment") == "Gold") & F.col("is_active"))
    text = plan(df)
    assert "PartitionFilters: [isnotnull(customer_segment" in text
    assert df.count() == dim.filter("customer_segment = 'Gold' and is_active").count()


def test_refresh_equals_replay_and_rerun_changes_nothing(spark, refreshed):
    snaps = read_table(spark, data_dir("sf0.001"), "crm_snapshots")
    from dimloom.plans.extracts import ExtractHistory

    a = refreshed.current_dimension()
    b = ExtractHistory(snaps).final_dimension()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    before = refreshed.dimension.latest().version
    refreshed.run(None, skip_extract=True, skip_unchanged_write=True)
    assert refreshed.dimension.latest().version == before


def test_stopped_refresh_resumes_to_the_same_result(spark, refreshed):
    snaps = read_table(spark, data_dir("sf0.001"), "crm_snapshots")
    root = new_work_dir(spark, "test-resume")
    stops = ["dimension_written", "staging_written", "extracted", "dimension_written"]

    def stopper(point):
        if stops and point == stops[0]:
            stops.pop(0)
            raise SnapshotStopped(point)

    attempts = 0
    while True:
        attempts += 1
        try:
            DimensionRefresh(spark, root).refresh(snaps, stop=stopper)
            break
        except SnapshotStopped:
            continue
    assert attempts == 5
    done = DimensionRefresh(spark, root).current_dimension()
    want = refreshed.current_dimension()
    assert done.exceptAll(want).count() == 0 and want.exceptAll(done).count() == 0
    # Stopped runs leave open steps in the log.
    from dimloom.operators.runlog import run_log

    log = run_log(DimensionRefresh(spark, root).log.events())
    assert log.filter("status = 'Started'").count() >= 4


def test_refused_extract_keeps_previous_staging(spark, refreshed):
    from dimloom.operators.runlog import run_log

    staged = [s.last_batch for s in refreshed.staging.snapshots()]
    verdicts = customer.extract_verdicts(spark, data_dir("sf0.001")).collect()
    assert staged == sorted(r["extract_id"] for r in verdicts if r["accepted"])
    failed = run_log(refreshed.log.events()).filter("status = 'Failed'").count()
    assert failed == 3 * sum(1 for r in verdicts if not r["accepted"])


def test_streaming_run_log_restart_applies_each_event_once(spark):
    from dimloom.jobs import streaming

    a = streaming.streaming_run_log(spark, data_dir("sf0.001"))
    b = runlog.run_log(spark, data_dir("sf0.001"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streaming_change_upsert_newest_image_wins(spark):
    from pyspark.sql import functions as F

    from dimloom.jobs import streaming
    from dimloom.operators.changes import latest_versions
    from dimloom.plans.incremental import split_quarantine

    dim = streaming.streaming_change_upsert(spark, data_dir("sf0.001"))
    valid, _ = split_quarantine(read_table(spark, data_dir("sf0.001"), "crm_changes"))
    want = latest_versions(valid).select("change_id")
    assert dim.select("change_id").exceptAll(want).count() == 0
    assert want.exceptAll(dim.select("change_id")).count() == 0
    assert dim.groupBy("customer_key").count().filter(F.col("count") > 1).count() == 0
