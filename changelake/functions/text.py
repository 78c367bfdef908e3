"""Text expressions for change-event fields: addresses, wiki links, HTML, URLs, times."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from changelake.functions.shipping import ship_by_value
from changelake.functions.records import ColumnOrName, _col

ship_by_value(__name__)

# Dotted-quad IPv4 address, each part 0-255 without leading zeros.
IPV4_PATTERN = r"^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}$"
# IPv6 address in full or '::'-compressed form, optionally ending in a dotted IPv4.
_H = "[0-9A-Fa-f]{1,4}"
_V4 = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}"
IPV6_PATTERN = (
    "^("
    f"({_H}:){{7}}{_H}"
    f"|({_H}:){{1,7}}:"
    f"|({_H}:){{1,6}}:{_H}"
    f"|({_H}:){{1,5}}(:{_H}){{1,2}}"
    f"|({_H}:){{1,4}}(:{_H}){{1,3}}"
    f"|({_H}:){{1,3}}(:{_H}){{1,4}}"
    f"|({_H}:){{1,2}}(:{_H}){{1,5}}"
    f"|{_H}:(:{_H}){{1,6}}"
    f"|:((:{_H}){{1,7}}|:)"
    f"|({_H}:){{6}}{_V4}"
    f"|::(ffff(:0{{1,4}})?:)?{_V4}"
    f"|({_H}:){{1,5}}:{_V4}"
    ")$"
)


def is_ip_address(c: ColumnOrName) -> Column:
    """True when the text is an IPv4 or IPv6 address (an anonymous editor)."""
    x = _col(c)
    return x.rlike(IPV4_PATTERN) | x.rlike(IPV6_PATTERN)


# A wiki link: '[[', a target without '[', ']' or '|', an optional '|label', ']]'.
WIKI_LINK_PATTERN = r"\[\[([^\[\]|]+)(?:\|[^\]]*)?\]\]"


def clean_link_target(t: Column) -> Column:
    """Trim spaces, drop one leading ':', read '_' as a space."""
    trimmed = F.regexp_replace(t, r"^ +| +$", "")
    no_colon = F.when(trimmed.startswith(":"), F.substring(trimmed, 2, 1 << 30)).otherwise(trimmed)
    return F.replace(no_colon, F.lit("_"), F.lit(" "))


def link_targets(comment: ColumnOrName) -> Column:
    """Cleaned, non-empty link targets of wiki markup, left to right, repeats kept."""
    raw = F.regexp_extract_all(_col(comment), F.lit(WIKI_LINK_PATTERN), 1)
    return F.filter(F.transform(raw, clean_link_target), lambda t: t != F.lit(""))


# Character references decoded in HTML edit summaries.
NAMED_ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'"}
_TOKEN_PATTERN = r"&(amp|lt|gt|quot|#39|#[0-9]+|#[xX][0-9a-fA-F]+);|[^&]+|&"


def _code_point_text(n: Column) -> Column:
    """The character with code point ``n`` (via its UTF-32 bytes)."""
    return F.decode(F.unhex(F.lpad(F.hex(n), 8, "0")), "UTF-32")


def _valid_code_point(cp: Column) -> Column:
    return (cp <= 0x10FFFF) & ((cp < 0xD800) | (cp > 0xDFFF))


def _decode_token(tok: Column) -> Column:
    expr = None
    for entity, char in NAMED_ENTITIES.items():
        expr = (F.when(tok == F.lit(entity), F.lit(char)) if expr is None
                else expr.when(tok == F.lit(entity), F.lit(char)))
    dec = F.regexp_extract(tok, r"^&#([0-9]+);$", 1)
    hexa = F.regexp_extract(tok, r"^&#[xX]([0-9a-fA-F]+);$", 1)
    dec_cp = dec.try_cast("bigint")
    hex_cp = F.conv(hexa, 16, 10).try_cast("bigint")
    return (
        expr.when((dec != "") & _valid_code_point(dec_cp), _code_point_text(dec_cp))
        .when((hexa != "") & _valid_code_point(hex_cp), _code_point_text(hex_cp))
        .otherwise(tok)
    )


def html_to_text(html: ColumnOrName) -> Column:
    """Remove tags ('<' to the next '>'), then decode character references in one pass."""
    h = _col(html)
    untagged = F.regexp_replace(h, r"<[^>]*>", "")
    tokens = F.regexp_extract_all(untagged, F.lit(_TOKEN_PATTERN), 0)
    return F.when(h.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(tokens, _decode_token), "")
    )


def percent_decode(c: ColumnOrName) -> Column:
    """Percent-decoding as UTF-8 ('+' stays '+'); null when a sequence is invalid."""
    return F.try_url_decode(F.replace(_col(c), F.lit("+"), F.lit("%2B")))


# Percent-escapes of one well-formed UTF-8 character, by its number of bytes.
_ESCAPED_CHARACTER = "|".join([
    "%[0-7]H",
    "%(?:C[2-9A-F]|DH)%T",
    "%(?:E0%[AB]H|E[1-9A-CEF]%T|ED%[89]H)%T",
    "%(?:F0%[9AB]H|F[1-3]%T|F4%8H)%T%T",
]).replace("T", "[89AB]H").replace("H", "[0-9A-F]")
_ESCAPES_PATTERN = f"(?i)(?:{_ESCAPED_CHARACTER})+"


def percent_decode_lenient(c: ColumnOrName) -> Column:
    """Percent-decoding as UTF-8 in which malformed escapes stay as they are."""
    x = _col(c)
    pieces = F.regexp_extract_all(x, F.lit(f"{_ESCAPES_PATTERN}|[^%]+|%"), 0)
    decoded = F.transform(
        pieces,
        lambda p: F.when(p.startswith("%") & (F.length(p) > 1), F.unhex(F.replace(p, F.lit("%"))).cast("string")).otherwise(p),
    )
    return F.when(x.contains("%"), F.array_join(decoded, "")).otherwise(x)


@F.pandas_udf(BooleanType())
def is_nfc(texts: pd.Series) -> pd.Series:
    """True when the text equals its Unicode NFC form (no built-in Spark expression says this)."""
    return texts.map(lambda t: None if t is None else unicodedata.is_normalized("NFC", t)).astype("boolean")


# ISO-8601 instant: date 'T' time, optional fraction, then 'Z' or a +hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def iso_instant(c: ColumnOrName) -> Column:
    """ISO-8601 text as a timestamp, or null when it is null or unreadable."""
    x = _col(c)
    parsed = F.try_to_timestamp(x, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    return F.when(x.rlike(ISO_INSTANT_PATTERN), parsed)


def iso_date_prefix(c: ColumnOrName) -> Column:
    """Date in the first 10 characters when they form a valid YYYY-MM-DD date."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
