"""Text expressions: HTML to text, wiki links, addresses, instants and URL decoding."""

import datetime as dt
import ipaddress

from pyspark.sql import functions as F

from changelake.functions.text import html_to_text, is_ip_address, iso_instant, link_targets, percent_decode


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_html_to_text_decodes_in_one_pass(spark):
    values = [
        '<a href="/wiki/X" title="X">X</a> &amp;quot; &lt;b&gt; &#39;q&#39; &#233;&#xE9;',
        "a < b and c",
        "",
        None,
        "&bogus; &#xZZ; &amp;&amp;",
    ]
    got = one_col(spark, values, html_to_text)
    assert got == ["X &quot; <b> 'q' éé", "a < b and c", "", None, "&bogus; &#xZZ; &&"]


def test_link_targets(spark):
    values = ["[[ :Foo_bar |label]] and [[Baz]] [[]] [[a[b]] [[Qux|x]]x]] [[ ]] [[x[[Inner]]"]
    assert one_col(spark, values, link_targets) == [["Foo bar", "Baz", "Qux", "Inner"]]


def test_ip_addresses_match_python(spark):
    values = ["198.51.100.7", "256.1.1.1", "01.2.3.4", "2001:db8:936e:7922::78e3", "::1", "fe80::1:2:3:4:5:6",
              "2001:DB8:0:0:8:800:200C:417A", "Kafenis", "1.2.3", "::ffff:1.2.3.4", "1::2::3"]

    def is_ip(v):
        try:
            ipaddress.ip_address(v)
            return True
        except ValueError:
            return False

    assert one_col(spark, values, is_ip_address) == [is_ip(v) for v in values]


def test_iso_instant(spark):
    values = ["2026-03-01T02:16:57Z", "2026-03-01T02:16:57.5+01:00", "2026-03-01 02:16:57", "x", None]
    got = one_col(spark, values, iso_instant)
    assert got[0] == dt.datetime(2026, 3, 1, 2, 16, 57)
    assert got[1] == dt.datetime(2026, 3, 1, 1, 16, 57, 500000)
    assert got[2:] == [None, None, None]


def test_percent_decode_keeps_plus(spark):
    assert one_col(spark, ["A%C3%A9+b", "bad%ZZ"], percent_decode) == ["Aé+b", None]
