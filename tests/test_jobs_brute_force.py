"""Jobs without reference SQL against plain-Python brute-force versions.

The brute-force versions read the same Parquet files with pyarrow and apply
the job's rules row by row; they run on the small folder and on the folder of
odd rows (NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from liftpulse.plans import ingest, maintenance
from tests.compare import assert_same_rows, rows_of, spark_rows

FOLDERS = ["sf0.001", "odd"]
UTC = dt.timezone.utc


def table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _iso(text):
    if text is None or not isinstance(text, str) or not text.strip():
        return None
    try:
        t = dt.datetime.fromisoformat(text.strip().replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=UTC)
    return t.astimezone(UTC).replace(tzinfo=None)


def _utc_naive(t):
    return t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t


def _ids(root):
    return {r["name"]: r["id"] for r in table(root, "lifts")}


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _truthy(v):
    return bool(v)


def brute_errors(root):
    ids = _ids(root)
    cand = []
    for p in table(root, "controller_payloads"):
        if p["feed"] != "events" or p["elevator_name"] not in ids:
            continue
        try:
            items = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        for pos, e in enumerate(items):
            if not isinstance(e, dict):
                continue
            t = _iso(e.get("date"))
            if t is None:
                continue
            cand.append(((_utc_naive(p["received_at"]), pos), (
                t, ids[p["elevator_name"]], _text(e.get("id")),
                "ERROR" if _truthy(e.get("fstId")) else "EVENT", e.get("category"),
                e.get("floor"), e.get("posMM"), _text(e.get("e4Id")), _text(e.get("fstId")),
                _text(e.get("details")) if e.get("details") is not None else "{}")))
    best = {}
    out = []
    for order, row in sorted(cand, key=lambda c: c[0]):
        if row[2] is None:
            out.append(row)
            continue
        key = row[:3]
        if key not in best:
            best[key] = row
    return out + list(best.values())


ERROR_COLUMNS = ["time", "elevator_id", "api_event_id", "event_type", "category", "floor",
                 "pos_mm", "e4_id", "fst_id", "details"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_controller_events_match_brute_force(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = ingest.controller_event_ingest(spark, root)
    # compare details as JSON, not as text
    cols, got = spark_rows(df)
    import pandas as pd
    want = rows_of(pd.DataFrame(brute_errors(root), columns=ERROR_COLUMNS), cols)
    assert_same_rows(_json_last(got), _json_last(want), f"controller_event_ingest@{folder}")


def _json_last(rows):
    """Rows with their last column (a JSON text) in a canonical form."""
    return sorted((r[:-1] + (json.dumps(json.loads(r[-1]), sort_keys=True),) for r in rows),
                  key=repr)


def brute_counts(root):
    ids = _ids(root)
    best = {}
    for p in sorted(table(root, "controller_payloads"), key=lambda r: r["received_at"]):
        if p["feed"] != "counts" or p["elevator_name"] not in ids:
            continue
        items = json.loads(p["body"])
        for rec in items if isinstance(items, list) else []:
            t = _iso(rec.get("timestamp"))
            if t is None:
                continue
            key = (t, ids[p["elevator_name"]])
            if key in best:
                continue
            c, a = rec.get("count") or {}, rec.get("avg") or {}
            best[key] = key + (c.get("carCalls"), c.get("landingCalls"), c.get("standardDrives"),
                               c.get("parkDrives"), c.get("motorStartUpwards"),
                               c.get("motorStartDownwards"), rec.get("totalDistanceDriven"),
                               a.get("carCallsLeavingMain"), a.get("carLoading"))
    return list(best.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_count_stats_match_brute_force(spark, folder):
    import pandas as pd
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cols, got = spark_rows(ingest.count_stats_ingest(spark, root))
    want = rows_of(pd.DataFrame(brute_counts(root), columns=cols), cols)
    assert_same_rows(got, want, f"count_stats_ingest@{folder}")


def g(d, k):
    return d.get(k) if isinstance(d, dict) else None


def brute_availability(root):
    ids = _ids(root)
    out = []
    for p in table(root, "controller_payloads"):
        if p["feed"] != "overview" or p["elevator_name"] not in ids:
            continue
        try:
            o = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(o, dict):
            continue
        out.append((_utc_naive(p["received_at"]), ids[p["elevator_name"]],
                    g(g(o, "availability"), "percentage"),
                    g(g(o, "availability"), "availabilityLevel"), g(o, "condition"),
                    g(g(o, "running"), "operatingCategory"), g(g(o, "connection"), "online")))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_availability_matches_brute_force(spark, folder):
    import pandas as pd
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cols, got = spark_rows(ingest.availability_ingest(spark, root))
    want = rows_of(pd.DataFrame(brute_availability(root), columns=cols), cols)
    assert_same_rows(got, want, f"availability_ingest@{folder}")


INT_TEXT = re.compile(r"^[+-]?[0-9]+$")


def brute_csv(root):
    lifts = {r["name"]: r for r in table(root, "lifts")}
    sensors = {}
    for s in table(root, "lift_sensors"):
        if s["type"] == "csv_import":
            sensors[s["elevator_id"]] = min(sensors.get(s["elevator_id"], s["id"]), s["id"])
    kept = {}
    for line in table(root, "floor_csv_lines"):
        if line["line_no"] == 1 or ";" not in line["line"]:
            continue
        t_text, f_text = (x.strip() for x in line["line"].split(";", 1))
        try:
            t = dt.datetime.strptime(t_text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        if not INT_TEXT.match(f_text) or int(f_text) < 0:
            continue
        key = (line["file_path"], t, int(f_text))
        kept[key] = min(kept.get(key, line["line_no"]), line["line_no"])
    stored = {(_utc_naive(e["time"]), e["elevator_id"]): e for e in table(root, "lift_events")}
    out = [(k[0], k[1], e["floor"], e["source"], e["sensor_id"], e["attributes"],
            e["quality_flag"]) for k, e in stored.items()]
    new = {}
    for (path, t, floor), line_no in sorted(kept.items(), key=lambda kv: (kv[0][0], kv[1])):
        name = path.rsplit("/", 1)[-1]
        name = name[:-4] if name.endswith(".csv") else name
        if name not in lifts or floor > 100:
            continue
        lift = lifts[name]
        key = (t, lift["id"])
        if key in stored or key in new:
            continue
        new[key] = (t, lift["id"], floor, "csv", sensors.get(lift["id"]), "{}",
                    1 if floor <= lift["max_floor"] else 2)
    return out + list(new.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_floor_csv_import_matches_brute_force(spark, folder):
    import pandas as pd
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = maintenance.floor_csv_import(spark, root)
    cols, got = spark_rows(df)
    want = rows_of(pd.DataFrame(brute_csv(root), columns=cols), cols)
    assert_same_rows(got, want, f"floor_csv_import@{folder}")


@pytest.mark.parametrize("folder", FOLDERS)
def test_import_report_adds_up(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = maintenance.import_report(spark, root).collect()
    lines = table(root, "floor_csv_lines")
    per_file = {}
    for line in lines:
        if line["line_no"] != 1:
            per_file[line["file_path"]] = per_file.get(line["file_path"], 0) + 1
    for r in rows:
        assert r.data_lines == per_file.get(r.file_path, 0)
        assert r.offered == r.data_lines - r.discarded - r.duplicates - r.quarantined >= 0
        assert (r.suspect is None) == (not r.lift_known)


@pytest.mark.parametrize("folder", FOLDERS)
def test_dead_letters_for_unknown_lifts(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    dl = maintenance.unknown_lift_dead_letters(spark, root)
    names = set(_ids(root))
    rows = dl.collect()
    assert len({r.id for r in rows}) == len(rows)
    for r in rows:
        payload = json.loads(r.payload)
        assert set(payload) == {"elevator_name", "floor"}
        assert payload["elevator_name"] not in names
        assert r.error_msg == ("Unbekannter Aufzug: " + payload["elevator_name"])[:500]
        assert r.retry_count == 0 and r.resolved_at is None
    backlog = maintenance.dead_letter_backlog(spark, root).first().open_entries
    assert backlog == len(rows)
