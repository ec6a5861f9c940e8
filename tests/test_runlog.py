"""Run-log fold and durations on hand-built events (made up for the tests)."""

import datetime as dt

from dimloom.operators import runlog as R

SCHEMA = ("event_id long, log_id long, run_id long, procedure_name string, step_name string, status string, "
          "rows_affected long, error_message string, event_time timestamp_ntz")


def t(s):
    return dt.datetime.fromisoformat(s)


def test_fold_handles_repeats_late_rows_and_open_steps(spark):
    ev = [
        (1, 10, 1, "p", "Start", "Started", None, None, t("2026-03-01 10:00:00.900")),
        (2, 10, 1, "p", "Inserts: 1, Updates: 0", "Success", 1, None, t("2026-03-01 10:00:01.100")),
        (2, 10, 1, "p", "Inserts: 1, Updates: 0", "Success", 1, None, t("2026-03-01 10:00:01.100")),
        (3, 11, 1, "p", "Truncate Staging", "Started", None, None, t("2026-03-01 10:00:02")),
        (5, 12, 1, "p", "Step", "Failed", None, "boom", t("2026-03-01 10:00:05")),
        (4, 12, 1, "p", "Step", "Started", None, None, t("2026-03-01 10:00:01.100")),
    ]
    log = R.run_log(spark.createDataFrame(ev, SCHEMA))
    rows = {r["log_id"]: r for r in log.collect()}
    assert rows[10]["status"] == "Success" and rows[10]["rows_affected"] == 1
    assert rows[11]["status"] == "Started" and rows[11]["end_time"] is None
    assert rows[12]["status"] == "Failed" and rows[12]["error_message"] == "boom"
    d = {r["log_id"]: r for r in R.run_durations(log).collect()}
    assert d[10]["elapsed_seconds"] == 1
    assert d[10]["start_text"] == "2026-03-01 10:00:00"
    assert d[11]["elapsed_seconds"] is None
    assert d[12]["elapsed_seconds"] == 4
