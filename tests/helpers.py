"""Comparing a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
import pkgutil
from pathlib import Path

import duckdb

import ledgerflow.jobs


def job_functions() -> dict:
    """Every job entry point in ``ledgerflow.jobs``, by function name."""
    found = {}
    for mod in pkgutil.iter_modules(ledgerflow.jobs.__path__):
        m = importlib.import_module(f"ledgerflow.jobs.{mod.name}")
        for name, fn in vars(m).items():
            if callable(fn) and getattr(fn, "__module__", "") == m.__name__ and not name.startswith("_"):
                found.setdefault(name, fn)
    return found


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='America/New_York'")  # results must not depend on the session zone
    for p in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalised(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_cols, spark_rows, duck_cols, duck_rows, rel=1e-6):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    a, b = normalised(spark_rows), normalised(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for ca, va, vb in zip(spark_cols, ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                assert math.isclose(va, vb, rel_tol=rel, abs_tol=1e-6), (ca, ra, rb)
            else:
                assert va == vb, (ca, ra, rb)
