"""Revisits against a plain search through invented captures."""

from __future__ import annotations

import datetime as dt
import random

from changelake.llm.revisits import resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, digest string, __x int"


def test_latest_earlier_response_is_found(spark):
    random.seed(1)
    start, rows = dt.datetime(2026, 1, 1), []
    for i in range(600):
        page = random.choice(["a", "a", "a", "b", "c"])
        url = random.choice([f"http://www.Ex.com:80/{page}", f"https://ex.com/{page}/#top", f"https://EX.com/{page}"])
        at = start + dt.timedelta(minutes=random.randrange(0, 20_000, 7))
        kind, tag = random.choice(["response", "revisit", "revisit"]), random.choice(['"1"', 'W/"1"', '"2"', None])
        headers = {"ETag": tag, "Date": str(i), "Content-Length": str(i)} if tag else {"date": str(i)}
        rows.append((i, url, at, kind, random.choice([200, 200, 404]), headers, None, 1))
    rows += [(900, None, start, "revisit", 304, None, None, 1), (901, "http://ex.com/a", None, "revisit", 304, None, None, 1)]
    got = {r["record_id"]: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {r[0] for r in rows if r[3] == "revisit"}
    for i, url, at, kind, _, headers, _, _ in rows:
        if kind != "revisit":
            continue
        page = url and url.split(".com")[1].lstrip(":80/")[0]
        earlier = [r for r in rows if url and at and r[3] == "response" and r[4] == 200 and r[1].split(".com")[1].lstrip(":80/")[0] == page and r[2] < at]
        base = max(earlier, key=lambda r: (r[2], r[0]), default=None)
        assert got[i]["response_id"] == (base and base[0])
        if not base:
            assert got[i]["outcome"] == "missing" and got[i]["headers"] is None
            continue
        tags = [(h or {}).get("ETag") for h in (headers, base[5])]
        changed = all(tags) and tags[0].removeprefix("W/") != tags[1].removeprefix("W/")
        assert got[i]["outcome"] == ("changed" if changed else "resolved")
        if not changed:
            assert got[i]["headers"]["date"] == str(i)
            assert got[i]["headers"].get("content-length") == base[5].get("Content-Length")


def test_empty_table(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).collect() == []
