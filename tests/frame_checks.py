"""Order-insensitive frame comparison with float tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _null(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def _norm(v):
    if _null(v):
        return None
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10] if type(v).__name__ in ("date", "Timestamp", "datetime") else v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-7,
                        ordered: bool = False) -> None:
    cols = list(want.columns)
    assert [c for c in cols if c not in got.columns] == [], (list(got.columns), cols)
    a, b = rows(got, cols), rows(want, cols)
    assert len(a) == len(b), f"{len(a)} rows, want {len(b)}"
    if not ordered:
        key = lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in r)
        a, b = sorted(a, key=key), sorted(b, key=key)
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(cols, x, y):
            if u is None or v is None:
                assert u is None and v is None, (i, c, u, v)
            elif isinstance(u, float) or isinstance(v, float):
                assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9), (i, c, u, v)
            else:
                assert u == v, (i, c, u, v)
