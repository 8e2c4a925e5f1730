"""Independent pandas/NumPy versions of the forecast and calibration rules,
written from the formulas rather than from the Spark plans, used as oracles
for the jobs whose results SQL cannot state conveniently."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd


def readings(tel: pd.DataFrame, as_of=None, received_by=None) -> pd.DataFrame:
    t = tel.drop_duplicates("seq")
    if as_of is not None:
        t = t[t.ts <= pd.Timestamp(as_of)]
    if received_by is not None:
        t = t[t.received_at <= pd.Timestamp(received_by)]
    t = t.sort_values("seq").drop_duplicates(["sensor_id", "ts"], keep="last")
    t = t.copy()
    t.loc[~np.isfinite(t.temp.astype(float)), "temp"] = np.nan
    return t


def hourly(r: pd.DataFrame) -> pd.DataFrame:
    u = r[r.temp.notna()].copy()
    u["hour_ts"] = u.ts.dt.floor("h")
    return u.groupby(["sensor_id", "hour_ts"], as_index=False).agg(temp=("temp", "mean"))


def feats(ts: pd.Series) -> np.ndarray:
    h = ts.dt.hour.to_numpy()
    d = ts.dt.dayofyear.to_numpy()
    return np.column_stack(
        [np.sin(2 * np.pi * h / 24), np.cos(2 * np.pi * h / 24), np.sin(2 * np.pi * d / 365), np.cos(2 * np.pi * d / 365)]
    )


def knn_one(hours: pd.DataFrame, as_of, k=5, horizon=48):
    """Neighbours and predictions of one sensor; ``hours`` sorted by hour_ts."""
    X = feats(hours.hour_ts)
    mu = X.mean(axis=0)
    sd = X.std(axis=0)
    sd[sd < 1e-12] = 1.0
    Z = (X - mu) / sd
    start = pd.Timestamp(as_of).floor("h")
    fts = pd.Series([start + pd.Timedelta(hours=s + 1) for s in range(horizon)])
    F = (feats(fts) - mu) / sd
    out = []
    y = hours.temp.to_numpy()
    hts = hours.hour_ts.to_numpy()
    for s in range(horizon):
        d = np.round(np.sqrt(((Z - F[s]) ** 2).sum(axis=1)), 9)
        order = sorted(range(len(d)), key=lambda i: (d[i], -hts[i].astype("int64")))[:k]
        dd, yy = d[order], y[order]
        if (dd == 0).any():
            pred = yy[dd == 0].mean()
        else:
            pred = (yy / dd).sum() / (1 / dd).sum()
        out.append((s, fts[s], pred, [(r + 1, hts[i], d[i], y[i]) for r, i in enumerate(order)]))
    return out


def forecast(tel: pd.DataFrame, as_of, bias: dict, k=5, horizon=48, received_by=None) -> pd.DataFrame:
    r = readings(tel, as_of=as_of, received_by=received_by)
    h = hourly(r)
    rows = []
    for sid, g in h.groupby("sensor_id"):
        if len(g) < k:
            continue
        g = g.sort_values("hour_ts")
        res = knn_one(g, as_of, k, horizon)
        u = r[(r.sensor_id == sid) & r.temp.notna()].sort_values("ts")
        live = u.temp.iloc[-1]
        b = bias.get(sid, 0.0)
        gap = live - (res[0][2] - b)
        for s, ts, pred, _ in res:
            c = pred - b + (gap * (3 - s) / 4 if s < 3 else 0.0)
            rows.append((sid, s, ts, pred, np.rint(c * 100) / 100))
    return pd.DataFrame(rows, columns=["sensor_id", "step", "forecast_ts", "temp_knn", "corrected_temp"])


def ewma(errors: list[float]) -> float:
    if not errors:
        return 0.0
    e = errors[0]
    for x in errors[1:]:
        e = 0.2 * x + 0.8 * e
    return float(np.rint(e * 100) / 100)


def ledger_entries(body):
    """Entries of a stored ledger with a finite error, or [] when unreadable."""
    try:
        data = json.loads(body) if body is not None else None
    except (ValueError, TypeError):
        return []
    if not isinstance(data, list):
        return []
    out = []
    for e in data:
        if not isinstance(e, dict):
            continue
        try:
            err = float(e.get("error"))
        except (TypeError, ValueError):
            continue
        if math.isfinite(err):
            out.append((e.get("date"), err))
    return out


_OBS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?$"
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def distance_km(lat1, lon1, lat2, lon2) -> float:
    p1, l1, p2, l2 = map(math.radians, (lat1, lon1, lat2, lon2))
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))


def num(v):
    if v is None:
        return None
    t = str(v).strip()
    import re

    if not re.match(_NUM, t):
        return None
    x = float(t)
    return x if math.isfinite(x) else None


def obs_time(date, time, tz):
    import re

    text = " ".join(p for p in (date, time) if p is not None).strip()
    if not re.match(_OBS, text):
        return None
    t = pd.to_datetime(text, errors="coerce")
    if pd.isna(t):
        return None
    return t.tz_localize("UTC").tz_convert(tz).tz_localize(None)


def nearest(r: pd.DataFrame, t):
    """Nearest row of ``r`` (sorted by ts) to ``t``; earlier wins a tie."""
    d = (r.ts - t).abs()
    best = d.min()
    return r[d == best].sort_values("ts").iloc[0]


def calibrate(sites, feed, tel, ledgers, as_of, retained=15):
    as_of = pd.Timestamp(as_of)
    recs = feed[feed.fetched_at <= as_of]
    recs = recs[recs.poll_id == recs.poll_id.max()]
    r = readings(tel, as_of=as_of)
    r = r[r.temp.notna()]
    out = {}
    for s in sites.itertuples():
        body = ledgers[ledgers.sensor_id == s.sensor_id].body
        entries = ledger_entries(body.iloc[0]) if len(body) else []
        entries = [(pd.to_datetime(d, format="%Y-%m-%d %H:%M", errors="coerce") if d else None, e) for d, e in entries]
        appended = False
        m = recs[recs.ID == s.station_id].sort_values("pos") if s.station_id is not None else recs.iloc[0:0]
        if len(m):
            o = m.iloc[0]
            t = obs_time(o.DATE, o.TIME, s.tz or "Asia/Kolkata")
            st = num(o.CURR_TEMP)
            rs = r[r.sensor_id == s.sensor_id]
            if t is not None and st is not None and len(rs):
                local = nearest(rs, t).temp
                err = float(np.rint((local - st) * 100) / 100)
                minute = t.floor("min")
                if not any(d == minute for d, _ in entries):
                    entries = (entries + [(minute, err)])[-retained:]
                    appended = True
        errs = [e for _, e in entries]
        out[s.sensor_id] = (ewma(errs), errs[-1] if errs else 0.0, len(errs), appended)
    return out


def current_observations(sites, feed, as_of) -> dict:
    """The record of each site's station in the newest download: poll, position, time, temperature and humidity."""
    recs = feed[feed.fetched_at <= pd.Timestamp(as_of)]
    recs = recs[recs.poll_id == recs.poll_id.max()].sort_values("pos").drop_duplicates("ID").set_index("ID")
    out = {}
    for s in sites.itertuples():
        if isinstance(s.station_id, str) and s.station_id in recs.index:
            o = recs.loc[s.station_id]
            t = obs_time(o.DATE, o.TIME, s.tz or "Asia/Kolkata")
            out[s.sensor_id] = (int(o.poll_id), int(o.pos), t, num(o.CURR_TEMP), num(o.RH))
    return out


def status(t: dict, as_of) -> dict:
    """The status row of each site, without its id."""
    r = readings(t["telemetry"], as_of=as_of)
    live = r[r.temp.notna()].sort_values("ts").drop_duplicates("sensor_id", keep="last").set_index("sensor_id")
    station = current_observations(t["sites"], t["station_feed"], as_of)
    ledgers = t["ledger_files"].set_index("sensor_id").body
    made = t["forecast_archive"]
    made = made[made.snapshot_ts <= pd.Timestamp(as_of)]
    made = made[(made.snapshot_ts == made.groupby("sensor_id").snapshot_ts.transform("max")) & (made.step == 0)]
    ahead = made.drop_duplicates("sensor_id").set_index("sensor_id").corrected_temp
    out = {}
    for s in t["sites"].sensor_id:
        errors = [e for _, e in ledger_entries(ledgers.get(s))]
        now = (live.ts[s], live.temp[s]) if s in live.index else (None, None)
        step = ahead.get(s)
        out[s] = (*now, *station.get(s, (None,) * 5)[2:4], errors[-1] if errors else 0.0, ewma(errors), None if pd.isna(step) else step)
    return out


def advance(sites, poll, tel, ledgers, as_of):
    """Ledger bodies after one calibration with ``poll``."""
    out = []
    r = readings(tel, as_of=as_of)
    r = r[r.temp.notna()]
    for s in sites.itertuples():
        body = ledgers[ledgers.sensor_id == s.sensor_id].body
        data = []
        if len(body):
            try:
                raw = json.loads(body.iloc[0])
                data = [e for e in raw if isinstance(e, dict) and num(e.get("error")) is not None] if isinstance(raw, list) else []
            except (ValueError, TypeError):
                data = []
        m = poll[poll.ID == s.station_id].sort_values("pos") if s.station_id is not None else poll.iloc[0:0]
        if len(m):
            o = m.iloc[0]
            t = obs_time(o.DATE, o.TIME, s.tz or "Asia/Kolkata")
            st = num(o.CURR_TEMP)
            rs = r[r.sensor_id == s.sensor_id]
            if t is not None and st is not None and len(rs):
                local = nearest(rs, t).temp
                minute = t.floor("min").strftime("%Y-%m-%d %H:%M")
                if not any(e.get("date") == minute for e in data):
                    data = (data + [{"date": minute, "error": float(np.rint((local - st) * 100) / 100)}])[-15:]
        out.append((s.sensor_id, json.dumps(data)))
    return pd.DataFrame(out, columns=["sensor_id", "body"])
