"""Straightforward single-machine implementations of the movement rules, used only as a
test oracle for the Spark plans. Written from the rules, row by row, with no Spark."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import numpy as np
import pyarrow.parquet as pq

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:?\d{2})?$")
UTC = dt.timezone.utc


def parse_iso(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    t = text.replace("Z", "+00:00")
    try:
        d = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if d.tzinfo is None:
        d = d.replace(tzinfo=UTC)
    return d.astimezone(UTC)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def load(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def parse_movements(base):
    out = {}
    for r in load(base, "move_messages"):
        if r["seq"] in out:
            continue
        row = dict(seq=r["seq"], publish_ts=r["publish_ts"], player_id=None, ts=None, latitude=None,
                   longitude=None, steps_delta=None, reason=None, payload=r["payload"])
        try:
            msg = json.loads(r["payload"])
        except ValueError:
            row["reason"] = "json_decode"
            out[r["seq"]] = row
            continue
        if not isinstance(msg, dict):
            row["reason"] = "invalid_field"
            out[r["seq"]] = row
            continue
        pid = msg.get("player_id")
        row["player_id"] = None if pid is None else (pid if isinstance(pid, str) else str(pid))
        ts = None
        for k in ("timestamp", "ts"):
            v = msg.get(k)
            if isinstance(v, str) and v != "":
                ts = parse_iso(v)
                break
        row["ts"] = ts or r["publish_ts"]
        for k in ("latitude", "longitude"):
            v = msg.get(k)
            row[k] = float(v) if _is_num(v) else None
        if "steps_delta" in msg:
            sv = msg["steps_delta"]
        elif "steps" in msg:
            sv = msg["steps"]
        else:
            sv = 0
        if pid is None or pid == "" or (_is_num(pid) and pid == 0):
            row["reason"] = "missing_player_id"
        elif not (_is_int(sv) and sv >= 0):
            row["reason"] = "invalid_field"
        else:
            row["steps_delta"] = sv
        out[r["seq"]] = row
    return out


def parse_environment(base):
    out = {}
    for r in load(base, "env_messages"):
        if r["seq"] in out:
            continue
        row = dict(seq=r["seq"], publish_ts=r["publish_ts"], type=None, ts=r["publish_ts"], multiplier=None,
                   reason=None, payload=r["payload"])
        try:
            msg = json.loads(r["payload"])
        except ValueError:
            msg = None
        if not isinstance(msg, dict):
            row["reason"] = "json_decode"
            out[r["seq"]] = row
            continue
        t = msg.get("type")
        row["type"] = t if isinstance(t, str) else None
        v = msg.get("ts")
        if isinstance(v, str) and v != "":
            row["ts"] = parse_iso(v) or r["publish_ts"]
        if t not in ("weather", "air_quality"):
            row["reason"] = "unsupported_type"
        else:
            m = msg.get("indice_multiplicador_tiempo" if t == "weather" else "indice_multiplicador_aire")
            if not _is_num(m):
                row["reason"] = "missing_multiplier"
            else:
                row["multiplier"] = float(m)
        out[r["seq"]] = row
    return out


def haversine(lat1, lon1, lat2, lon2, r=6_371_000.0):
    dphi = math.radians(lat2 - lat1)
    dlam = math.radians(lon2 - lon1)
    a = math.sin(dphi / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(dlam / 2) ** 2
    return 2 * r * math.asin(math.sqrt(a))


def _us(d):
    return int(d.timestamp() * 1_000_000) if d.microsecond == 0 else (
        int(d.replace(microsecond=0).timestamp()) * 1_000_000 + d.microsecond)


def multiplier_arrays(envs):
    by_type = {}
    for r in envs.values():
        if r["reason"] is None:
            by_type.setdefault(r["type"], []).append((_us(r["ts"]), r["seq"], _us(r["publish_ts"]), r["multiplier"]))
    arrays = {}
    for t, rows in by_type.items():
        a = np.array(rows, dtype=object)
        arrays[t] = (np.array([x[0] for x in rows], np.int64), np.array([x[1] for x in rows], np.int64),
                     np.array([x[2] for x in rows], np.int64), np.array([x[3] for x in rows], np.float64))
        del a
    return arrays


def lookup(arrays, t, ts_us, pub_us=None):
    if t not in arrays:
        return 1.0
    rts, rseq, rpub, rm = arrays[t]
    mask = rts <= ts_us
    if pub_us is not None:
        mask &= rpub <= pub_us
    if not mask.any():
        return 1.0
    idx = np.flatnonzero(mask)
    best = max(idx, key=lambda i: (rts[i], rseq[i]))
    return float(rm[best])


def score(base, cap=30000, army_cap=50, limit=15.0):
    moves = parse_movements(base)
    envs = parse_environment(base)
    arrays = multiplier_arrays(envs)
    events = [r for r in moves.values() if r["reason"] is None]
    events.sort(key=lambda r: (r["player_id"], r["publish_ts"], r["seq"]))
    gate, hist = {}, {}
    state = {}
    for e in events:
        st = state.setdefault(e["player_id"], dict(anchor=None, last=None, U=0, A=0))
        ts = _us(e["ts"])
        lat, lon = e["latitude"], e["longitude"]
        a = st["anchor"]
        if a is None or lat is None or lon is None or a[1] is None or a[2] is None:
            d, s = 0.0, 0.0
        else:
            d = haversine(a[1], a[2], lat, lon)
            s = d / max(1e-6, (ts - a[0]) / 1e6) * 3.6
        acc = s <= limit
        gate[e["seq"]] = (e["player_id"], d, s, acc)
        if not acc:
            continue
        st["anchor"] = (ts, lat, lon)
        if st["last"] is None or ts - st["last"] >= 24 * 3600 * 1_000_000:
            st["U"], st["A"] = 0, 0
        st["last"] = ts
        m = lookup(arrays, "air_quality", ts, _us(e["publish_ts"])) * lookup(arrays, "weather", ts, _us(e["publish_ts"]))
        steps = e["steps_delta"]
        allowed = min(steps, max(0, cap - st["U"]))
        raw = math.trunc((allowed // 500) * m)
        rem = max(0, army_cap - st["A"])
        earned = min(raw, rem)
        st["U"] += allowed
        st["A"] += earned
        hist[e["seq"]] = dict(seq=e["seq"], player_id=e["player_id"], ts=e["ts"], steps_delta=allowed,
                              distance_m=d, speed_kmh=s, env_multiplier=m, armies_earned=earned,
                              armies_today_after=st["A"], capped=allowed < steps or raw > rem)
    return moves, envs, gate, hist
