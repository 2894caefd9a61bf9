"""Plain-Python statements of what the jobs compute, for brute-force comparison.

Each function reads rows as dicts and follows the rules record by record,
with no Spark involved, so a disagreement points at the Spark plan.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

INT_TEXT = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
LINE_INT = re.compile(r"^[+-]?[0-9]+$")


class Bad(Exception):
    pass


def one_per_seq(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return list(seen.values())


def _int(v, bits=32):
    if v is None:
        return None
    if isinstance(v, bool):
        raise Bad()
    if isinstance(v, int):
        n = v
    elif isinstance(v, float):
        n = int(v)
    elif isinstance(v, str) and INT_TEXT.match(v):
        n = int(v.split(".")[0])
    else:
        raise Bad()
    if not -(2 ** (bits - 1)) <= n < 2 ** (bits - 1):
        raise Bad()
    return n


def _bool(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v != 0
    if isinstance(v, float) and v.is_integer():
        return v != 0
    if v == "true":
        return True
    if v == "false":
        return False
    raise Bad()


def _str(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, str)):
        return str(v)
    raise Bad()


def _obj(v):
    if v is None:
        return False
    if not isinstance(v, dict):
        raise Bad()
    return True


def _envelope(value):
    text = value.strip()
    if not (text.startswith("{") and text.endswith("}")):
        return None
    try:
        doc = json.loads(value)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def decode_shot(value):
    """(fields, error) for one shot value."""
    doc = _envelope(value)
    if doc is None:
        return None, "malformed_json"
    try:
        has_data = _obj(doc.get("data"))
        data = doc.get("data") if has_data else {}
        has_origin = _obj(data.get("origin"))
        origin = data.get("origin") if has_origin else {}
        out = {
            "envelope_ts": _int(doc.get("ts"), 64),
            "cluster": _str(doc.get("cluster")),
            "game": _str(data.get("game")),
            "attacker": _str(data.get("attacker")),
            "score_delta": _int(data.get("scoreDelta")),
            "hit": _bool(data.get("hit")),
            "x": _int(origin.get("x")),
            "y": _int(origin.get("y")),
            "has_data": has_data,
            "has_origin": has_origin,
        }
        _str(data.get("match"))
        _str(data.get("destroyed"))
    except Bad:
        return None, "bad_type"
    return out, None


def decode_player(value):
    if value is None:
        return {"deleted": True}, None
    doc = _envelope(value)
    if doc is None:
        return None, "malformed_json"
    try:
        has_data = _obj(doc.get("data"))
        data = doc.get("data") if has_data else {}
        out = {
            "deleted": False,
            "uuid": _str(data.get("uuid")),
            "username": _str(data.get("username")),
            "human": _bool(data.get("human")),
            "has_data": has_data,
        }
        _int(doc.get("ts"), 64)
        _str(doc.get("cluster"))
    except Bad:
        return None, "bad_type"
    return out, None


def readable_players(player_rows):
    out = defaultdict(list)
    for r in one_per_seq(player_rows):
        p, err = decode_player(r["value"])
        if err is None:
            out[r["key"]].append((r["ts_ms"], r["seq"], p))
    return out


def enrich_asof(shot_rows, player_rows):
    """The enriched line log: {seq: (key, value, ts_ms)}."""
    players = readable_players(player_rows)
    lines = {}
    for r in one_per_seq(shot_rows):
        if r["key"] is None or r["value"] is None:
            continue
        s, err = decode_shot(r["value"])
        if err or not s["has_data"]:
            continue
        pkey = f"{s['game'] if s['game'] is not None else 'null'}:{s['attacker'] if s['attacker'] is not None else 'null'}"
        versions = [v for v in players.get(pkey, []) if v[0] <= r["ts_ms"]]
        if not versions:
            continue
        p = max(versions, key=lambda v: (v[0], v[1]))[2]
        if p["deleted"] or s["hit"] is None or not s["has_origin"] or not p["has_data"] or p["human"] is None:
            continue
        cell = "null" if s["x"] is None or s["y"] is None else f"{s['x']},{s['y']}"
        side = "ai" if p["human"] is False else "human"
        name = p["username"] if p["username"] is not None else "null"
        lines[r["seq"]] = (r["key"], f"{side}:{'hit' if s['hit'] else 'miss'}:{cell}:{name}", r["ts_ms"])
    return lines


def split_line(value):
    parts = value.split(":")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def distribution(line_rows):
    """{game: {cell: [ai_miss, ai_hit, human_miss, human_hit]}}."""
    out = defaultdict(lambda: defaultdict(lambda: [0, 0, 0, 0]))
    for r in one_per_seq(line_rows):
        if r["key"] is None or r["value"] is None:
            continue
        parts = split_line(r["value"])
        if len(parts) < 3:
            continue
        ai, hit = parts[0] == "ai", parts[1] == "hit"
        idx = (0 if ai else 2) + (1 if hit else 0)
        out[r["key"].split(":", 1)[0]][parts[2]][idx] += 1
    return {g: {c: tuple(v) for c, v in cells.items()} for g, cells in out.items()}


def _cell_ints(cell):
    pieces = cell.split(",")
    if len(pieces) < 2 or not LINE_INT.match(pieces[0]) or not LINE_INT.match(pieces[1]):
        return None
    x, y = int(pieces[0]), int(pieces[1])
    if not all(-(2**31) <= n < 2**31 for n in (x, y)):
        return None
    return x, y


def replays(line_rows):
    """{key: (shots as (hit, ai, x, y) tuples, ai_name, human_name)}."""
    per_key = defaultdict(list)
    for r in one_per_seq(line_rows):
        if r["key"] is None or r["value"] is None:
            continue
        parts = split_line(r["value"])
        if len(parts) < 4:
            continue
        xy = _cell_ints(parts[2])
        if xy is None:
            continue
        per_key[r["key"]].append((r["seq"], parts[1] == "hit", parts[0] == "ai", xy[0], xy[1], parts[3]))
    out = {}
    for key, recs in per_key.items():
        recs.sort()
        ai_names = [r[5] for r in recs if r[2]]
        human_names = [r[5] for r in recs if not r[2]]
        out[key] = (
            [(r[1], r[2], r[3], r[4]) for r in recs],
            ai_names[-1] if ai_names else None,
            human_names[-1] if human_names else None,
        )
    return out


def late_records(rows):
    """{seq: (key, ts_ms, lateness)} for one log."""
    per_key = defaultdict(list)
    for r in one_per_seq(rows):
        if r["key"] is not None:
            per_key[r["key"]].append((r["seq"], r["ts_ms"]))
    out = {}
    for key, recs in per_key.items():
        recs.sort()
        best = None
        for seq, ts in recs:
            if best is not None and best > ts:
                out[seq] = (key, ts, best - ts)
            best = ts if best is None else max(best, ts)
    return out
