"""Brute-force model of the two history jobs, in plain Python over small inputs.

It follows the job rules literally (dictionaries and loops), so it can check the
Spark jobs row for row on test-sized data.
"""

from __future__ import annotations

import calendar
from collections import defaultdict

KEY, DATE, NOTE = "Employee_ID", "Effective_Date", "Note"


def prepare(rows: list[dict], cols: list[str]) -> dict:
    distinct = {tuple(r[c] for c in cols) for r in rows if r[KEY] is not None}
    by_key = defaultdict(list)
    for t in distinct:
        by_key[t[0]].append(t)
    return {k: dict(zip(cols, v[0])) for k, v in by_key.items() if len(v) == 1}


def _rank(note: str) -> int:
    if note.startswith("Original/2 - Added columns: "):
        return 1
    return 2 if note == "Original/1" else 0


def _dedupe(rows: list[dict], cols: list[str]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        t = tuple(r.get(c) for c in cols)
        if t not in seen:
            seen.add(t)
            out.append(r)
    return out


def _changes(snap: dict, latest: dict, data: set, as_of) -> list[dict]:
    out = []
    for k, r in snap.items():
        if k not in latest:
            out.append({**r, DATE: as_of, NOTE: "New Employee"})
            continue
        diffs = sorted(c for c in data if r.get(c) != latest[k].get(c))
        if diffs:
            out.append({**r, DATE: as_of, NOTE: ", ".join(f"Changed {c}" for c in diffs)})
    return out


def rewrite_job(snapshots: list[tuple[list[dict], list[str], object]]) -> tuple[list[dict], list[str]]:
    hist: list[dict] = []
    seen_cols: set = set()
    for rows, cols, as_of in snapshots:
        snap = prepare(rows, cols)
        data = set(cols) - {KEY}
        if not hist:
            hist = [{**r, DATE: as_of, NOTE: "Original/1"} for r in snap.values()]
            seen_cols = set(data)
        else:
            latest = {}
            for r in hist:
                k = r[KEY]
                if k not in latest or (r[DATE], -_rank(r[NOTE])) > (latest[k][DATE], -_rank(latest[k][NOTE])):
                    latest[k] = r
            added = sorted(data - seen_cols)
            new = []
            if added:
                note = "Original/2 - Added columns: " + ", ".join(added)
                new += [{**{c: v for c, v in r.items() if c not in (DATE, NOTE)},
                         DATE: as_of, NOTE: note} for r in latest.values()]
            new += _changes(snap, latest, data | seen_cols, as_of)
            seen_cols |= data
            hist = hist + new
        all_cols = [KEY, *sorted(seen_cols), DATE, NOTE]
        hist = _dedupe(hist, all_cols)
        newest = defaultdict(lambda: None)
        for r in hist:
            if newest[r[KEY]] is None or r[DATE] > newest[r[KEY]]:
                newest[r[KEY]] = r[DATE]
        hist = [r for r in hist if r[DATE].day == calendar.monthrange(r[DATE].year, r[DATE].month)[1]
                or r[DATE] == newest[r[KEY]]]
    cols = [KEY, *sorted(seen_cols), DATE, NOTE]
    return hist, cols


def append_job(snapshots: list[tuple[list[dict], list[str], object]]) -> tuple[list[dict], list[str]]:
    store: list[tuple[int, dict]] = []
    seen_cols: set = set()
    for run, (rows, cols, as_of) in enumerate(snapshots):
        snap = prepare(rows, cols)
        data = set(cols) - {KEY}
        if not store:
            # nothing stored yet (or only empty snapshots so far): a first run
            delta = [{**r, DATE: as_of, NOTE: "Original/1"} for r in snap.values()]
            seen_cols = set()
        elif data - seen_cols:
            note = "Original/2 - Added columns: " + ", ".join(sorted(data - seen_cols))
            delta = [{**r, DATE: as_of, NOTE: note} for r in snap.values()]
        else:
            latest = {}
            for rn, r in store:
                k = r[KEY]
                if k not in latest or (rn, r[DATE]) > latest[k][0]:
                    latest[k] = ((rn, r[DATE]), r)
            delta = _changes(snap, {k: v[1] for k, v in latest.items()}, data | seen_cols, as_of)
        delta = _dedupe(delta, [KEY, *sorted(seen_cols | data), DATE, NOTE])
        if delta:
            # the stored columns grow only when rows are stored
            seen_cols |= data
        store += [(run, r) for r in delta]
    cols = [KEY, *sorted(seen_cols), DATE, NOTE]
    return [r for _, r in store], cols
