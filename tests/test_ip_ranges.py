"""Undone revisions per network range against a plain count with the system's own address parser."""

from __future__ import annotations

import datetime as dt
import random
import socket
from collections import defaultdict

from changelake.plans.ip_ranges import ip_range_damage, run_ip_range_damage
from changelake.schema import PAGE_REVISION_SCHEMA
from tests.compare import norm, spark_rows


def range_of(user):
    """(address bytes, range) or None."""
    for family, kept, bits in ((socket.AF_INET, 3, 24), (socket.AF_INET6, 8, 64)):
        try:
            raw = socket.inet_pton(family, user or "")
        except (OSError, ValueError):
            continue
        return raw, f"{socket.inet_ntop(family, raw[:kept] + bytes(len(raw) - kept))}/{bits}"
    return None


def brute_force(revisions):
    pages = defaultdict(list)
    for r in revisions:
        pages[r["wiki"], r["page_id"]].append(r)
    undone = set()
    for history in pages.values():
        history.sort(key=lambda r: (r["timestamp"], r["rev_id"]))
        latest = {}
        for k, r in enumerate(history):
            if r["sha1"] is None:
                continue
            if r["sha1"] in latest and r["length"] != 0:
                undone |= {x["rev_id"] for x in history[latest[r["sha1"]] + 1 : k]}
            latest[r["sha1"]] = k
    found = defaultdict(list)
    for r in revisions:
        if at := range_of(r["user"]):
            found[at[1]].append((at[0], r["rev_id"] in undone, (r["wiki"], r["page_id"]), r["timestamp"]))
    return {
        norm((name, len({x[0] for x in rows}), len(rows), sum(x[1] for x in rows), len({x[2] for x in rows}), max(x[3] for x in rows)))
        for name, rows in found.items()
    }


def test_given_revisions(spark, tables_dir, odd_tables_dir):
    for folder in (tables_dir, odd_tables_dir):
        revisions = spark.read.parquet(f"{folder}/page_revisions.parquet").collect()
        assert set(spark_rows(run_ip_range_damage(spark, folder))) == brute_force(revisions)


def test_forms_of_addresses(spark):
    # Made-up editors: addresses in several forms, and names that only look like addresses.
    users = [
        "198.51.100.7", "198.51.100.8", "198.51.101.8", "198.51.100.07", "198.51.100", "198.51.100.256", " 198.51.100.7", "198.51.100.7\n",
        "2001:db8:1:2::1", "2001:DB8:1:2:0:0:0:1", "2001:0db8:0001:0002::0.0.0.1", "2001:db8:1:3::1", "2001:db8::1", "::", "::1", ":::", "fe80::1%eth0",
        "1::2::3", "abc", "Ann", "", None, "٣.1.1.1",
    ]
    random.seed(5)
    start = dt.datetime(2026, 1, 1)
    rows = [
        (k, None, "enpedia", k % 7, "T", start + dt.timedelta(minutes=random.randrange(900)), random.choice(users), random.choice([0, 5, None]), random.choice("abcd"))
        for k in range(600)
    ]
    revisions = spark.createDataFrame(rows, PAGE_REVISION_SCHEMA)
    found = set(spark_rows(ip_range_damage(revisions)))
    assert found == brute_force(revisions.collect())
    assert {"198.51.100.0/24", "2001:db8:1:2::/64", "2001:db8::/64", "::/64"} <= {r[0] for r in found}


def test_no_revisions(spark):
    assert ip_range_damage(spark.createDataFrame([], PAGE_REVISION_SCHEMA)).count() == 0
