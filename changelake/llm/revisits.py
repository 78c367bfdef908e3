"""Web-archive revisits resolved to the response that they repeat.

A crawler that gets "not modified" stores a revisit record without content. It
stands for the latest earlier full response of the same page. Pages are matched
by canonical URL. The revisit's validators must agree with that response, and
its header fields update the stored ones, except fields that describe the
stored content or a single connection.

The lookup is an as-of join. Each URL's records are cut into time buckets: a
window finds the latest response within a bucket, and a small per-bucket
summary carries it on to later ones, so a URL with most of the records still
spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Fields of a "not modified" answer that do not replace stored ones.
NOT_MERGED = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
]
BUCKET_SECONDS = 6 * 3600


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, ``www.``, default port, fragment and closing slash; the host in lower case, query sorted."""
    rest = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\d?\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: p != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def header_fields(headers: Column) -> Column:
    """Header fields by lower-case name; of repeated names the last counts. Null is an empty map."""
    entries = F.transform(
        F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>")),
        lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")),
    )
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)["value"]))


def _differ(name: str) -> Column:
    """Whether both records have a validator and its values disagree; a weak mark does not matter."""
    value = lambda headers: F.regexp_replace(F.element_at(headers, name), "^W/", "")
    return F.coalesce(value(F.col("__fields")) != value(F.col("__base.fields")), F.lit(False))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row for each revisit, with the response it stands for.

    ``captures`` has record_id, url, captured_at (timestamp), kind ("response"
    or "revisit"), status (int), headers (map) and digest. Only responses of
    status 200 are full. A response of the same instant is not earlier; of
    several at one instant the largest record_id counts. ``outcome`` is
    "resolved", "changed" (a validator disagrees; nothing is merged) or
    "missing" (no earlier response, or no URL or time).
    """
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    rows = captures.select(
        "record_id", canonical_url(F.col("url")).alias("__url"), "captured_at", "kind", "digest", "status", header_fields(F.col("headers")).alias("__fields")
    ).where(full | (F.col("kind") == "revisit"))
    rows = rows.withColumn("__bucket", F.floor(F.unix_timestamp("captured_at") / BUCKET_SECONDS)).withColumn(
        "__full", F.when(full, F.struct("captured_at", "record_id", "digest", F.col("__fields").alias("fields")))
    )
    within = Window.partitionBy("__url", "__bucket").orderBy("captured_at", full.cast("int"), "record_id")
    here = rows.withColumn("__here", F.last("__full", ignorenulls=True).over(within)).where("kind = 'revisit'")
    latest = rows.groupBy("__url", "__bucket").agg(F.max_by("__full", F.when(full, F.struct("captured_at", "record_id"))).alias("__last"))
    before = Window.partitionBy("__url").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("__url", "__bucket", F.last("__last", ignorenulls=True).over(before).alias("__earlier"))
    found = here.join(carried, ["__url", "__bucket"], "left").withColumn("__base", F.coalesce("__here", "__earlier"))
    missing = F.col("__base").isNull() | F.col("__url").isNull() | F.col("captured_at").isNull()
    digests_differ = F.coalesce(F.col("digest") != F.col("__base.digest"), F.lit(False))
    outcome = F.when(missing, "missing").when(_differ("etag") | _differ("last-modified") | digests_differ, "changed").otherwise("resolved")
    new = F.map_filter("__fields", lambda name, _: ~name.isin(NOT_MERGED))
    kept = F.map_filter("__base.fields", lambda name, _: ~F.array_contains(F.map_keys(new), name))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", F.col("__url").alias("canonical_url"), "captured_at", "outcome",
        F.when(~missing, F.col("__base.record_id")).alias("response_id"),
        F.when(resolved, F.col("__base.digest")).alias("digest"),
        F.when(resolved, F.map_concat(kept, new)).alias("headers"),
    )
