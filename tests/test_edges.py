"""Cases at the edge of a rule: times without a zone, text after a JSON value, the late hour, line ends."""

import os
import subprocess
import sys
from datetime import datetime

import pytest

from dimloom.operators.changes import late_change_report
from dimloom.operators.checks import EMAIL_PATTERN
from dimloom.operators.documents import is_single_json
from pyspark.sql import functions as F

ZONES = """
from datetime import datetime
from pyspark.sql import SparkSession
from dimloom.functions.time import ntz_literal
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate()
times = [datetime(2026, 3, 7, 22), datetime(2026, 3, 8, 2, 30)]
print([str(spark.range(1).select(ntz_literal(t)).first()[0]) for t in times])
"""


def test_load_time_is_kept_as_written_in_any_zone():
    """02:30 on 8 March 2026 does not exist in New York."""
    env = os.environ | {"TZ": "America/New_York", "PYTHONPATH": os.pathsep.join(sys.path)}
    out = subprocess.run([sys.executable, "-c", ZONES], env=env, capture_output=True, text=True, timeout=120)
    assert "['2026-03-07 22:00:00', '2026-03-08 02:30:00']" in out.stdout


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' [1, 2] ', True), ('{"a":1}] junk', False), ('{"a":1}],[2', False), ('{"a":1}} x', False), ('1,2', False), ("", False),
])
def test_only_one_whole_json_value_is_valid(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(is_single_json("t")).first()[0] is valid


def test_an_image_is_late_just_after_an_hour(spark):
    made = datetime(2026, 3, 1, 10)
    rows = [(i, made, made.replace(hour=11, microsecond=late)) for i, late in enumerate((0, 500_000))]
    changes = spark.createDataFrame(rows, "change_id bigint, last_modified_date timestamp_ntz, received_at timestamp_ntz")
    assert late_change_report(changes).first()["late_images"] == 1


def test_an_email_that_ends_in_a_line_break_breaks_the_rule(spark):
    rows = spark.createDataFrame([("a@b.example",), ("a@b.example\n",)], "email string")
    assert [r[0] for r in rows.select(F.col("email").rlike(EMAIL_PATTERN)).collect()] == [True, False]
