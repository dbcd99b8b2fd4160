"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if hasattr(v, "asDict"):
        return repr({k: _norm(x) for k, x in v.asDict().items()})
    if isinstance(v, (list, tuple)):
        return repr([_norm(x) for x in v])
    if isinstance(v, dict):
        return repr({k: _norm(x) for k, x in v.items()})
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v
    return v


def _key(row):
    return tuple(
        ("0", "") if v is None else (("1", round(v, 6)) if isinstance(v, float) else ("2", str(v)))
        for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> int:
    cols, expected = duckdb_rows(folder, sql)
    assert [c for c in df.columns] == cols, f"columns differ: {df.columns} vs {cols}"
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = [tuple(_norm(r[i]) for i in keep) for r in df.collect()]
    exp = [tuple(_norm(r[i]) for i in keep) for r in expected]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs duckdb {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e)), f"row differs:\n spark  {g}\n duckdb {e}"
    return len(got)
