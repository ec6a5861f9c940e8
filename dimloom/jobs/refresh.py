"""Jobs that run the operational refresh of the customer dimension.

Each job runs in a fresh folder under ``spark.checkpoint.dir``: staging and
dimension snapshots, the quarantine table and the run log all live there, so
the jobs can be rerun without touching earlier results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.operators.runlog import run_log
from dimloom.plans import repairs
from dimloom.plans.refresh import DimensionRefresh, NoStagingSnapshot
from dimloom.sources.snapshots import SnapshotStopped
from dimloom.sources.tables import read_table
from dimloom.spec import CUSTOMER, LOCATION
from dimloom.workspace import new_work_dir

SNAPSHOTS = "crm_snapshots"


def refreshed(spark: SparkSession, data_dir: str, name: str) -> DimensionRefresh:
    return _refresh_with_results(spark, data_dir, name)[0]


def _refresh_with_results(spark: SparkSession, data_dir: str, name: str, skip_load: bool = False):
    r = DimensionRefresh(spark, new_work_dir(spark, name))
    results = r.refresh(read_table(spark, data_dir, SNAPSHOTS), skip_load=skip_load)
    return r, results


def refresh_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract in order through validate, stage, merge and log; the final dimension."""
    return refreshed(spark, data_dir, "refresh_dimension").current_dimension()


def refresh_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension of customer locations after every extract: another spec, the same validation, load and log."""
    r = DimensionRefresh(spark, new_work_dir(spark, "refresh_location_dimension"), LOCATION, staged=CUSTOMER)
    r.refresh(read_table(spark, data_dir, SNAPSHOTS))
    return r.current_dimension()


def withdraw_load(spark: SparkSession, data_dir: str, extract_id: int | None = None) -> DataFrame:
    """The dimension without one extract's load, by default the second accepted one; all other customers keep their key."""
    r = refreshed(spark, data_dir, "withdraw_load")
    if extract_id is None:
        extract_id = next(iter(sorted(s.last_batch for s in r.staging.snapshots())[1:]), None)
    if extract_id is not None:
        repairs.withdraw_load(r, extract_id)
    return r.current_dimension()


def catch_up_from_change_log(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2026, 4, 2)) -> DataFrame:
    """The dimension of all full extracts, brought up to date with newer images of the change log."""
    r = refreshed(spark, data_dir, "catch_up_from_change_log")
    repairs.catch_up_from_changes(r, read_table(spark, data_dir, "crm_changes"), as_of)
    return r.current_dimension()


def write_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest dimension snapshot read back (laid out by segment, active flag, band)."""
    return refreshed(spark, data_dir, "write_dimension").current_dimension()


def slice_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active Gold customers, read from the matching folders of the newest snapshot only."""
    r = refreshed(spark, data_dir, "slice_dimension")
    from dimloom.operators.checks import slice_dimension as lookup

    dim = r.current_dimension()
    cols = ["customer_key", "customer_id", "full_name", "email", "income_category"]
    return lookup(dim, cols, customer_segment="Gold", is_active=True)


def stage_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """All staging snapshots read back, tagged with their extract."""
    r, _ = _refresh_with_results(spark, data_dir, "stage_snapshot", skip_load=True)
    return r.staging.read_all("extract_id").select("extract_id", *r.spec.source_names)


def rows_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each accepted extract wrote to staging, as counted during the write."""
    r, _ = _refresh_with_results(spark, data_dir, "rows_loaded", skip_load=True)
    rows = [(int(s.last_batch), int(s.rows)) for s in r.staging.snapshots()]
    return spark.createDataFrame(rows, "extract_id int, rows_loaded bigint")


def extract_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract, what its run did: accepted or not, rows staged and the violations that refused it."""
    _, results = _refresh_with_results(spark, data_dir, "extract_to_staging", skip_load=True)
    rows = [(x.extract_id, x.accepted, x.rows_staged, x.violations) for x in results]
    return spark.createDataFrame(rows, "extract_id int, accepted boolean, rows_staged bigint, violations array<string>")


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table after all extracts: every offending row of a refused extract, with its reasons."""
    r, _ = _refresh_with_results(spark, data_dir, "quarantine_invalid_rows", skip_load=True)
    return r.quarantine.read_all("extract_id").select("extract_id", "customer_id", "reasons")


def load_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted extract, the counts its load step logged as ``Inserts: n, Updates: m``."""
    r, results = _refresh_with_results(spark, data_dir, "load_dimension")
    loaded = {res.run_id: res for res in results if res.accepted}
    steps = run_log(r.log.events()).filter((F.col("procedure_name") == r.load_procedure) & (F.col("status") == "Success"))
    rows = [
        (loaded[s["run_id"]].extract_id, loaded[s["run_id"]].inserts, loaded[s["run_id"]].updates,
         int(s["rows_affected"]), s["step_name"], s["status"])
        for s in steps.collect()
        if s["run_id"] in loaded
    ]
    return spark.createDataFrame(
        rows, "extract_id int, inserts bigint, updates bigint, rows_affected bigint, step_name string, status string"
    )


def refresh_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a full refresh, one more run that skips the extract and reloads the newest staging."""
    r = refreshed(spark, data_dir, "refresh_from_staging")
    try:
        r.run(None, skip_extract=True, skip_unchanged_write=True)
    except NoStagingSnapshot:
        # Nothing was ever staged: the run is logged as failed and the
        # dimension stays as it is.
        pass
    return r.current_dimension()


def resume_refresh_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A refresh stopped at several points (one mid-write) and restarted until done."""
    snapshots = read_table(spark, data_dir, SNAPSHOTS)
    root = new_work_dir(spark, "resume_refresh_after_stop")
    stops = ["extracted", "dimension_written", "staging_written"]

    def stopper(point: str) -> None:
        if stops and point == stops[0]:
            stops.pop(0)
            raise SnapshotStopped(f"stopped at {point}")

    while True:
        r = DimensionRefresh(spark, root)
        try:
            r.refresh(snapshots, stop=stopper)
            break
        except SnapshotStopped:
            continue
    return DimensionRefresh(spark, root).current_dimension()
