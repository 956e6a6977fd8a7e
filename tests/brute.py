"""Plain-Python decoders used as independent references in the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from zoneinfo import ZoneInfo

import duckdb

from stratus.schemas import MEASURES

TIME_RE = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}")


def _is_number(x):
    return x is None or (isinstance(x, (int, float)) and not isinstance(x, bool))


def triage_one(payload: str, hourly: list[str] | None):
    """(status, reason, entries) of one landed payload."""
    try:
        env = json.loads(payload)
    except ValueError:
        return None, "invalid_json", None
    status = env.get("status") if isinstance(env, dict) else None
    status = status if isinstance(status, int) and not isinstance(status, bool) else None
    if status != 200:
        return status, "http_error", None
    body_text = env.get("body")
    body = None
    if body_text is not None:
        try:
            body = json.loads(body_text)
        except ValueError:
            return status, "invalid_json", None
    h = body.get("hourly") if isinstance(body, dict) else None
    if not isinstance(h, dict):
        return status, "missing_hourly", None
    if hourly is None or not isinstance(h.get("time"), list) or any(not isinstance(h.get(v), list) for v in hourly):
        return status, "missing_variable", None
    n = len(h["time"])
    if any(len(h[v]) != n for v in hourly):
        return status, "length_mismatch", None
    if any(not _is_number(x) for v in hourly for x in h[v]):
        return status, "invalid_json", None
    for t in h["time"]:
        if not (isinstance(t, str) and TIME_RE.fullmatch(t)):
            return status, "invalid_time", None
        try:
            dt.datetime.strptime(t, "%Y-%m-%dT%H:%M")
        except ValueError:
            return status, "invalid_time", None
    return status, None, n


def local_to_utc(text: str, zone: str) -> dt.datetime:
    """The earliest instant whose local wall clock is at or after ``text``.

    That is the instant itself for ordinary times, the earlier instant for a
    repeated autumn time, and the transition instant for a time inside a gap.
    """
    tz = ZoneInfo(zone)
    wall = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M")
    utc = dt.timezone.utc
    t = (wall - dt.timedelta(hours=16)).replace(tzinfo=utc)
    step = dt.timedelta(hours=1)
    while t.astimezone(tz).replace(tzinfo=None) < wall:
        t += step
    t -= step
    while t.astimezone(tz).replace(tzinfo=None) < wall:
        t += dt.timedelta(minutes=1)
    return t.replace(tzinfo=None)


def load(folder: str, sql: str):
    con = duckdb.connect()
    return con.execute(sql.format(folder=folder)).fetchall()


def triage_table(folder: str) -> dict[int, tuple]:
    rows = load(
        folder,
        "SELECT r.response_id, r.request_id, r.payload, q.hourly FROM '{folder}/api_responses.parquet' r "
        "LEFT JOIN '{folder}/fetch_requests.parquet' q USING (request_id)",
    )
    return {rid: (req, *triage_one(p, h)) for rid, req, p, h in rows}


def json_hourly_rows(folder: str) -> list[tuple]:
    rows = load(
        folder,
        "SELECT r.response_id, r.payload, q.hourly, q.timezone FROM '{folder}/api_responses.parquet' r "
        "JOIN '{folder}/fetch_requests.parquet' q USING (request_id)",
    )
    out = []
    for rid, payload, hourly, zone in rows:
        _, reason, _ = triage_one(payload, hourly)
        if reason is not None:
            continue
        h = json.loads(json.loads(payload)["body"])["hourly"]
        for i, t in enumerate(h["time"]):
            vals = [float(h[m][i]) if m in hourly and h[m][i] is not None else None for m in MEASURES]
            out.append((rid, i, local_to_utc(t, zone), *vals))
    return out


def is_nan(x):
    return isinstance(x, float) and math.isnan(x)
