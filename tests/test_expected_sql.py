"""Every job with a DuckDB statement returns exactly the statement's rows."""

import pytest
from conftest import data_dir
from oracle import compare
# Jobs that run the full operational refresh: checked on the smallest scale only.
SLOW = {"refresh_dimension", "write_dimension", "refresh_from_staging", "resume_refresh_after_stop",
        "stage_snapshot", "rows_loaded", "load_dimension", "extract_to_staging", "slice_dimension"}


@pytest.mark.parametrize("name", sorted(SLOW))
def test_refresh_jobs_when_every_extract_is_refused(spark, name):
    """In the odd copy every extract breaks a rule: nothing is staged or loaded."""
    ok, msg = compare(spark, data_dir("odd"), name)
    assert ok, msg
