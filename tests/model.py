"""A row-by-row model of the session rule, used to check the Spark jobs."""

from __future__ import annotations

import math


def sessions_by_walk(rows: list[dict], gap_seconds: float, walk_key, last_ties: str = "earliest") -> list[dict]:
    """Apply the rule to one key's rows: returns session summaries.

    Each row has ``clock`` and ``ts`` (seconds, float), ``status``, ``meter``
    and ``pax``. Sessions are listed in opening order.
    """
    out = []
    cur = None
    for r in sorted(rows, key=walk_key):
        if cur is not None and r["clock"] > math.floor(cur["max_ts"]) + gap_seconds:
            cur["reason"] = "GARBAGE_COLLECTION"
            out.append(cur)
            cur = None
        if cur is None:
            cur = {"start": r["ts"], "end": r["ts"], "n": 0, "max_ts": r["ts"], "last": r, "rows": []}
        cur["n"] += 1
        cur["rows"].append(r)
        cur["start"] = min(cur["start"], r["ts"])
        cur["end"] = max(cur["end"], r["ts"])
        if r["ts"] > cur["last"]["ts"] or (last_ties == "latest" and r["ts"] == cur["last"]["ts"]):
            cur["last"] = r
        cur["max_ts"] = max(cur["max_ts"], r["ts"])
        if r["status"] == "dropoff":
            cur["reason"] = "DROPOFF"
            out.append(cur)
            cur = None
    if cur is not None:
        cur["reason"] = "GARBAGE_COLLECTION"
        out.append(cur)
    return out
