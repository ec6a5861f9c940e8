"""The daily-batch upsert of the change log equals a batch-by-batch fold."""

import decimal

import pandas as pd
import pytest
from conftest import data_dir

import brute
from dimloom.plans.incremental import ChangeLogHistory
from dimloom.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_incremental_matches_fold(spark, scale):
    changes = read_table(spark, data_dir(scale), "crm_changes")
    dim, _ = brute.fold(brute.change_batches(changes.toPandas()))
    got = {brute.norm(r["customer_id"]): r.asDict() for r in ChangeLogHistory(changes).final_dimension().collect()}
    assert set(got) == set(dim)
    for k, want in dim.items():
        for c, v in want.items():
            g = got[k][c]
            if isinstance(v, decimal.Decimal) or isinstance(g, decimal.Decimal):
                g, v = (float(g) if g is not None else None), (float(v) if v is not None else None)
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            assert g == v, (k, c, g, v)


def test_daily_job_matches_backfill(spark):
    from pyspark.sql import functions as F

    from dimloom.plans.incremental import DailyChangeLoad
    from dimloom.workspace import new_work_dir

    changes = read_table(spark, data_dir("sf0.001"), "crm_changes")
    days = sorted(r[0] for r in changes.select(F.to_date("received_at")).distinct().collect())[:4]
    part = changes.filter(F.to_date("received_at").isin(days))
    job = DailyChangeLoad(spark, new_work_dir(spark, "test-daily"))
    for day in days:
        job.apply_day(part, day)
    got = job.dimension.read(job.dimension.latest())
    want = ChangeLogHistory(part).final_dimension()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
