"""How much of the anonymous work from each network range was undone, as evidence for or against a range block."""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.plans.page_history import with_undone
from changelake.tables import PAGE_REVISIONS, read_table

#: Leading bits that addresses of one range share, by IP version.
RANGE_BITS = {4: 24, 6: 64}
MAYBE_ADDRESS = r"\A[0-9A-Fa-f:.]+\z"


def _parsed(text: str) -> tuple[str | None, str | None]:
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None, None
    return str(address), str(ipaddress.ip_network((address, RANGE_BITS[address.version]), strict=False))


@F.pandas_udf(StructType().add("address", "string").add("ip_range", "string"))
def parsed_address(users: pd.Series) -> pd.DataFrame:
    """The canonical text of an IP address, in whatever form it was written, and its range; nulls for other text."""
    known = {text: _parsed(text) for text in users.unique()}
    return pd.DataFrame([known[text] for text in users], columns=["address", "ip_range"])


def ip_range_damage(revisions: DataFrame) -> DataFrame:
    """Per network range: its addresses, their revisions, how many of those were undone, pages touched, and the latest time.

    Only revisions whose whole user text is an address count. One that several reverts undid counts once.
    """
    anonymous = with_undone(revisions).where(F.col("user").rlike(MAYBE_ADDRESS))
    placed = anonymous.select("wiki", "page_id", "timestamp", "undone", parsed_address("user").alias("at")).where("at.address IS NOT NULL")
    return placed.groupBy(F.col("at.ip_range").alias("ip_range")).agg(
        F.count_distinct("at.address").alias("addresses"),
        F.count(F.lit(1)).alias("revisions"),
        F.count_if("undone").alias("undone"),
        F.count_distinct("wiki", "page_id").alias("pages"),
        F.max("timestamp").alias("last_seen"),
    )


def run_ip_range_damage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undone anonymous revisions per network range."""
    return ip_range_damage(read_table(spark, tables_dir, PAGE_REVISIONS))
