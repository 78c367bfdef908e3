"""Approximate and iterative jobs checked against exact brute-force answers on sf0.01."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from changelake.plans.approx_reports import approx_distinct_editors, heavy_hitter_pages
from changelake.plans.graphs import editor_page_components, link_graph, page_rank
from changelake.plans.similarity import near_duplicate_comments
from changelake.plans.topic_reports import payload_size_quantiles
from changelake.tables import read_table


def lake(spark, folder):
    return read_table(spark, folder, "lake_changes")


def test_heavy_hitters_meet_their_bounds(spark, odd_tables_dir):
    rows = lake(spark, odd_tables_dir).where(F.col("title_url").isNotNull()).select("title_url").collect()
    exact = Counter(r.title_url for r in rows)
    n = sum(exact.values())
    got = {r.title_url: r.est_changes for r in heavy_hitter_pages(lake(spark, odd_tables_dir)).collect()}
    for page, c in exact.items():
        if c >= 0.01 * n:
            assert page in got
    for page, est in got.items():
        assert exact[page] >= 0.005 * n
        assert abs(est - exact[page]) <= 0.005 * n


def test_approx_distinct_editors_within_five_percent(spark, tables_dir):
    rows = lake(spark, tables_dir).where("wiki IS NOT NULL AND timestamp IS NOT NULL AND user IS NOT NULL").collect()
    exact = defaultdict(set)
    for r in rows:
        exact[(r.wiki, r.timestamp // 86400)].add(r.user)
    got = approx_distinct_editors(lake(spark, tables_dir)).collect()
    assert len(got) == len(exact)
    for r in got:
        true = len(exact[(r.wiki, (r.event_date.toordinal() - 719163))])
        assert abs(r.est_editors - true) <= max(1, 0.05 * true)


def test_size_quantiles_rank_error(spark, tables_dir):
    records = read_table(spark, tables_dir, "topic_records")
    got = {r.wiki: r for r in payload_size_quantiles(records).collect()}
    sizes = defaultdict(list)
    import json

    for r in records.where("value IS NOT NULL").select("value").collect():
        try:
            doc = json.loads(bytes(r.value).decode("utf-8"))
            wiki = doc.get("wiki") if isinstance(doc, dict) and isinstance(doc.get("wiki"), str) else None
        except ValueError:
            wiki = None
        sizes[wiki].append(len(r.value))
    for wiki, values in sizes.items():
        if wiki not in got:
            continue
        values.sort()
        assert got[wiki].records == len(values)
        for q, v in ((0.5, got[wiki].p50), (0.9, got[wiki].p90), (0.99, got[wiki].p99)):
            target = math.ceil(q * len(values))
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * len(values))


def test_components_match_union_find(spark, tables_dir):
    rows = lake(spark, tables_dir).where("user IS NOT NULL AND title_url IS NOT NULL").select("user", "title_url")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows.collect():
        a, b = find(("u", r.user)), find(("p", r.title_url))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        pages = sorted(n[1] for n in nodes if n[0] == "p")
        users = [n[1] for n in nodes if n[0] == "u"]
        for u in users:
            expected[u] = (pages[0], len(users), len(pages))
    got = {r.user: (r.component, r.component_users, r.component_pages)
           for r in editor_page_components(lake(spark, tables_dir)).collect()}
    assert got == expected


def test_page_rank_matches_power_iteration(spark, small_tables_dir):
    nodes, edges = link_graph(lake(spark, small_tables_dir))
    got = {(r.wiki, r.title): r.rank for r in page_rank(nodes, edges).collect()}
    index = {k: i for i, k in enumerate(sorted(got))}
    n = len(index)
    out = defaultdict(list)
    for e in edges.collect():
        out[index[(e.wiki, e.src)]].append(index[(e.wiki, e.dst)])
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        new = np.full(n, 0.15 / n)
        dangling = sum(r[i] for i in range(n) if not out[i])
        new += 0.85 * dangling / n
        for i, targets in out.items():
            for j in targets:
                new[j] += 0.85 * r[i] / len(targets)
        r = new
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for k, i in index.items():
        assert abs(got[k] - r[i]) < 1e-7


def test_near_duplicates_against_brute_force(spark):
    # Made-up edit summaries: templated bot summaries and unrelated ones.
    base = "Bot: replacing category {} with category {} per discussion at the village pump today"
    rows = [("xwiki", base.format(a, b)) for a in range(6) for b in range(2)]
    rows += [("xwiki", "fixed typo in the lead section"), ("xwiki", "fixed typo in the lead section please"),
             ("ywiki", base.format(0, 0)), ("xwiki", "a b"), ("xwiki", None)]
    df = spark.createDataFrame(rows, "wiki string, comment string")

    def shingles(text):
        w = text.split()
        return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}

    exact = {}
    by_wiki = defaultdict(set)
    for wiki, c in rows:
        if c is not None and len(c.split()) >= 3:
            by_wiki[wiki].add(c)
    for wiki, texts in by_wiki.items():
        texts = sorted(texts)
        for i, a in enumerate(texts):
            for b in texts[i + 1:]:
                sa, sb = shingles(a), shingles(b)
                exact[(wiki, a, b)] = len(sa & sb) / len(sa | sb)
    got = {(r.wiki, r.comment_a, r.comment_b): r.similarity for r in near_duplicate_comments(df).collect()}
    high = [k for k, s in exact.items() if s >= 0.8]
    assert high and sum(k in got for k in high) >= 0.95 * len(high)
    for k, s in got.items():
        assert abs(s - exact[k]) < 1e-12 and s >= 0.6


def test_components_of_a_long_chain(spark):
    # Made-up chain: editor i edited pages i and i+1, so all 40 editors form one component.
    rows = [(f"user{i:02d}", f"https://x/wiki/P{j:02d}") for i in range(40) for j in (i, i + 1)]
    rows.append(("loner", "https://x/wiki/Q"))
    lake = spark.createDataFrame(rows, "user string, title_url string")
    got = {r.user: (r.component, r.component_users, r.component_pages) for r in editor_page_components(lake).collect()}
    assert got["loner"] == ("https://x/wiki/Q", 1, 1)
    assert {v for k, v in got.items() if k != "loner"} == {("https://x/wiki/P00", 40, 41)}


def test_lateness_quantiles_rank_error(spark, tables_dir):
    from changelake.operators.records import typed_events
    from changelake.plans.topic_reports import approx_lateness_quantiles

    records = read_table(spark, tables_dir, "topic_records")
    rows = typed_events(records, keep=["timestamp"]).toDF("record_time", *typed_events(records).columns)
    late = defaultdict(list)
    for r in rows.where("timestamp IS NOT NULL").select("wiki", "record_time", "timestamp").collect():
        stamp = r.record_time.replace(tzinfo=None) - dt.datetime(1970, 1, 1)
        late[r.wiki].append(stamp.total_seconds() - r.timestamp)
    got = {r.wiki: r for r in approx_lateness_quantiles(records).collect()}
    assert set(got) == set(late)
    for wiki, values in late.items():
        values.sort()
        assert got[wiki].records == len(values)
        for q, v in ((0.5, got[wiki].p50), (0.95, got[wiki].p95), (0.99, got[wiki].p99)):
            target = math.ceil(q * len(values))
            positions = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * len(values))
