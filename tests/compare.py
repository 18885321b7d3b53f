"""Comparing a DataFrame with the rows of a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import json
import math
import os

import duckdb


def data_root(scale: str) -> str:
    """The folder of one set of test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str):
    """A DuckDB connection with every table of root registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dict):
        return {str(k): _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_tol) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    return json.dumps([("" if v is None else v) if not isinstance(v, float) else round(v, 6) for v in row],
                      default=str, sort_keys=True)


def diff_rows(actual_df, con, sql: str, rel: float = 1e-6, abs_tol: float = 0.011,
              json_columns=()) -> list[str]:
    """Differences between the DataFrame's rows and the query's rows, matched as multisets on all columns.

    Column names must agree; numbers compare within tolerance (2-decimal rounding of values near a
    midpoint may differ by one unit in the last place).
    """
    cols = actual_df.columns
    got = [[_norm(r[c]) for c in cols] for r in actual_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    if names != cols:
        return [f"columns differ: {cols} vs {names}"]
    want = [[_norm(v) for v in r] for r in res.fetchall()]
    for i, c in enumerate(cols):
        if c in json_columns:
            for rows in (got, want):
                for r in rows:
                    r[i] = None if r[i] is None else json.loads(r[i])
    problems = []
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    got.sort(key=_key)
    want.sort(key=_key)
    for a, b in zip(got, want):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) > 5:
                break
    return problems
