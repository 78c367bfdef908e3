"""Capture statistics and lake consistency checks against plain-Python versions of their rules."""

import datetime as dt
import json
import re
import unicodedata
from urllib.parse import unquote_to_bytes
from changelake.plans.lake_quality import time_field_consistency, uri_title_consistency
from changelake.tables import read_table

LINE = re.compile(r"\r\n|\r|\n")


def _data_values(frame):
    out = []
    for line in LINE.split(frame):
        if line == "data" or line.startswith("data:"):
            v = line[5:]
            out.append(v[1:] if v.startswith(" ") else v)
    return out


def _standard_json(text):
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


ISO = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def _instant(text):
    m = ISO.match(text or "")
    if not m:
        return None
    try:
        base = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    frac = m.group(2) or ""
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    offset = m.group(3)
    delta = dt.timedelta(0) if offset == "Z" else (1 if offset[0] == "+" else -1) * dt.timedelta(
        hours=int(offset[1:3]), minutes=int(offset[4:6]))
    return (base - delta).replace(microsecond=micros)


def test_time_field_consistency_matches_python(spark, odd_tables_dir):
    lake = read_table(spark, odd_tables_dir, "lake_changes")
    want = []
    for r in lake.collect():
        dt_time = _instant(r.meta.dt if r.meta else None)
        ts = r.timestamp
        if dt_time is None or ts is None:
            status, diff = "missing", None
        else:
            diff = ts - int((dt_time - dt.datetime(1970, 1, 1)).total_seconds() // 1)
            status = "match" if diff == 0 else "mismatch"
        want.append((r.meta.id if r.meta else None, status, diff))
    got = [(r.meta_id, r.status, r.diff_seconds) for r in time_field_consistency(lake).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_uri_title_consistency_matches_python(spark, odd_tables_dir):
    lake = read_table(spark, odd_tables_dir, "lake_changes")
    want = []
    for r in lake.collect():
        uri = r.meta.uri if r.meta else None
        matches = None if uri is None or r.title_url is None else uri == r.title_url
        if r.title_url is None or r.server_url is None or r.title is None:
            decodes = None
        else:
            prefix = r.server_url + "/wiki/"
            decodes = False
            if r.title_url.startswith(prefix):
                try:
                    text = unquote_to_bytes(r.title_url[len(prefix):].replace("_", " ")).decode("utf-8")
                    decodes = text == r.title
                except UnicodeDecodeError:
                    decodes = False
        nfc = None if r.title is None else unicodedata.is_normalized("NFC", r.title)
        want.append((r.meta.id if r.meta else None, matches, decodes, nfc))
    got = [(r.meta_id, r.uri_matches, r.decodes, r.nfc) for r in uri_title_consistency(lake).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
