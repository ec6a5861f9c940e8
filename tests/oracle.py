"""Compare a job's rows with its DuckDB statement, as multisets of normalised values."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
from collections import Counter

import duckdb

from dimloom.jobs.expected_sql import expected_statements

TABLES = ("crm_snapshots", "crm_changes", "etl_log_events", "script_files", "mapping_replies", "layout_samples")
JOB_MODULES = ("customer", "contract", "refresh", "runlog", "changelog", "documents", "streaming")


def job(name: str):
    for m in JOB_MODULES:
        mod = importlib.import_module(f"dimloom.jobs.{m}")
        fn = getattr(mod, name, None)
        if fn is not None and getattr(fn, "__module__", None) == mod.__name__:
            return fn
    raise KeyError(name)


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, bytes):
        return v.decode("utf-8", "replace")
    return v


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(spark, data_dir: str, name: str) -> tuple[bool, str]:
    cols, want = duck_rows(data_dir, expected_statements()[name])
    df = job(name)(spark, data_dir)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        return False, f"columns missing: {missing}"
    got = df.select(*cols).collect()
    a = Counter(tuple(norm_value(x) for x in r) for r in got)
    b = Counter(tuple(norm_value(x) for x in r) for r in want)
    if a == b:
        return True, f"{len(got)} rows"
    extra, lack = a - b, b - a
    return False, f"spark {len(got)} vs duckdb {len(want)}; only spark {list(extra.items())[:2]}; only duckdb {list(lack.items())[:2]}"
