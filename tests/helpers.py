"""Shared helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

PACKAGE = Path(__file__).resolve().parents[1] / "driftcheck"


def reference_sql(relative: str) -> str:
    return (PACKAGE / relative).read_text()


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(value):
    if isinstance(value, Decimal):
        return ("num", round(float(value), 6))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 6))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", round(float(value), 6))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("list", tuple(norm(v) for v in value))
    return value


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm(v) for v in tuple(r)) for r in rows)


def assert_same_rows(spark_rows, duck_result, ordered: bool = False):
    got = [tuple(norm(v) for v in tuple(r)) for r in spark_rows]
    want = [tuple(norm(v) for v in tuple(r)) for r in duck_result]
    if ordered:
        assert got == want
        return
    cg, cw = Counter(got), Counter(want)
    missing = cw - cg
    extra = cg - cw
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
