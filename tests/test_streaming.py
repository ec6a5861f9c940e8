"""Streaming jobs: restarting on the same progress folder neither repeats nor loses work."""

from conftest import data_dir

from dimloom.jobs.streaming import _stream
from dimloom.streaming.intake import intake_scripts, unwrap_replies
from dimloom.streaming.runlog import fold_run_log_stream
from dimloom.streaming.upsert import upsert_change_stream
from dimloom.workspace import new_work_dir


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_change_upsert_restart(spark):
    root = new_work_dir(spark, "test-upsert")
    first = upsert_change_stream(_stream(spark, data_dir("sf0.001"), "crm_changes"), root)
    rows = first.collect()
    again = upsert_change_stream(_stream(spark, data_dir("sf0.001"), "crm_changes"), root)
    assert same(spark.createDataFrame(rows, first.schema), again)


def test_run_log_restart(spark):
    root = new_work_dir(spark, "test-runlog")
    first = fold_run_log_stream(_stream(spark, data_dir("sf0.001"), "etl_log_events"), root).collect()
    again = fold_run_log_stream(_stream(spark, data_dir("sf0.001"), "etl_log_events"), root)
    assert sorted(map(tuple, first)) == sorted(map(tuple, again.collect()))


def test_intake_and_unwrap_restart(spark):
    root = new_work_dir(spark, "test-intake")
    n = intake_scripts(_stream(spark, data_dir("sf0.001"), "script_files"), root).count()
    assert intake_scripts(_stream(spark, data_dir("sf0.001"), "script_files"), root).count() == n
    root = new_work_dir(spark, "test-unwrap")
    replies, errors = unwrap_replies(_stream(spark, data_dir("sf0.001"), "mapping_replies"), root)
    n, e = replies.count(), errors.count()
    replies, errors = unwrap_replies(_stream(spark, data_dir("sf0.001"), "mapping_replies"), root)
    assert (replies.count(), errors.count()) == (n, e)
    assert replies.filter("error is not null").count() == e


def test_change_upsert_over_several_batches_and_a_restart(spark, tmp_path):
    """The change log split by arrival time into four landed files (a split made for the test)."""
    from pyspark.sql import functions as F

    from dimloom.operators.changes import latest_versions
    from dimloom.plans.incremental import split_quarantine
    from dimloom.sources.tables import read_table
    from dimloom.streaming.sources import read_landing

    changes = read_table(spark, data_dir("sf0.001"), "crm_changes")
    days = sorted(r[0] for r in changes.select(F.to_date("received_at")).distinct().collect())
    cut = [days[len(days) * i // 4] for i in range(1, 4)]
    parts = [
        changes.filter(F.to_date("received_at") < cut[0]),
        changes.filter((F.to_date("received_at") >= cut[0]) & (F.to_date("received_at") < cut[1])),
        changes.filter((F.to_date("received_at") >= cut[1]) & (F.to_date("received_at") < cut[2])),
        changes.filter(F.to_date("received_at") >= cut[2]),
    ]
    landing = tmp_path / "landing"
    root = new_work_dir(spark, "test-upsert-batches")
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(str(landing / f"part{i}"))
    upsert_change_stream(read_landing(spark, str(landing / "part*"), changes.schema, max_files=1), root, complete_every=2)
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(str(landing / f"part{i}"))
    dim = upsert_change_stream(read_landing(spark, str(landing / "part*"), changes.schema, max_files=1), root, complete_every=2)
    valid, _ = split_quarantine(changes)
    want = latest_versions(valid).select("change_id")
    assert same(dim.select("change_id"), want)
    assert dim.groupBy("customer_key").count().filter("count > 1").count() == 0
    keys = sorted(r[0] for r in dim.select("customer_key").collect())
    assert keys == list(range(1, len(keys) + 1))
