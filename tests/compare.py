"""Comparing a Spark result with an expected pandas frame by key."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = ["telemetry", "payloads", "station_feed", "sites", "ledger_files", "forecast_archive", "live_payloads", "live_feed"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (pd.Timestamp, dt.date)):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, dict, str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def assert_same(got: pd.DataFrame, exp: pd.DataFrame, key: list[str], tol: float = 1e-6, columns=None):
    """Same key set, and equal values per key (floats within ``tol``)."""
    columns = columns or [c for c in exp.columns]
    assert set(columns) <= set(got.columns), f"missing columns {set(columns) - set(got.columns)}"
    g = {tuple(_norm(r[k]) for k in key): r for _, r in got.iterrows()}
    e = {tuple(_norm(r[k]) for k in key): r for _, r in exp.iterrows()}
    assert len(g) == len(got), "duplicate keys in result"
    missing = set(e) - set(g)
    extra = set(g) - set(e)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]} ({len(missing)}, {len(extra)})"
    bad = []
    for k, er in e.items():
        gr = g[k]
        for c in columns:
            a, b = _norm(gr[c]), _norm(er[c])
            if a is None or b is None:
                if not (a is None and b is None):
                    bad.append((k, c, a, b))
            elif isinstance(a, float) or isinstance(b, float):
                if not math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol):
                    bad.append((k, c, a, b))
            elif hasattr(a, "isoformat") and hasattr(b, "isoformat"):
                if str(a)[:19] != str(b)[:19] and a != b:
                    bad.append((k, c, a, b))
            elif a != b:
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:5]}"
