"""Column rules for notification records: ids, flags, routing, URLs."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from avisos.functions.text import strip_ws

# The three feeds, in sync order, and the flag value each one stores.
DATASETS = ("financial", "not_financial", "not_classified")
LABELLED_DATASETS = ("financial", "not_financial")

# Query parameters the feed client manages itself.
MANAGED_URL_PARAMS = ("p", "size", "isft")

_INT_TEXT = r"^[+-]?[0-9]+$"


def id_text(col: Column | str) -> Column:
    """The id text with surrounding white space removed."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_ws(c.cast("string"))


def parse_id(col: Column | str) -> Column:
    """Base-10 integer id (optional sign) within 64 bits, else null."""
    t = id_text(col)
    return F.when(t.rlike(_INT_TEXT), t.try_cast("bigint"))


def id_status(col: Column | str) -> Column:
    """'blank' for null or empty, 'valid' for a 64-bit integer, else 'invalid'."""
    c = F.col(col) if isinstance(col, str) else col
    t = id_text(c)
    return (F.when(c.isNull() | (t == ""), F.lit("blank"))
            .when(parse_id(c).isNotNull(), F.lit("valid"))
            .otherwise(F.lit("invalid")))


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def serialize_flag(col: Column | str) -> Column:
    """Three-state flag as stored text: 'true', 'false' or ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit("")).when(c, F.lit("true")).otherwise(F.lit("false"))


def route_dataset(flag: Column | str) -> Column:
    """Dataset of a record by its financial flag."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return (F.when(c.isNull(), F.lit("not_classified"))
            .when(c, F.lit("financial"))
            .otherwise(F.lit("not_financial")))


def empty_if_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def sanitize_url(col: Column | str) -> Column:
    """URL without the managed paging parameters; the rest kept as written.

    The fragment is split off first, then the query. Parameters keep their
    order and spelling; empty segments are dropped; the '?' goes when no
    parameter is left.
    """
    url = F.col(col) if isinstance(col, str) else col
    before_frag = F.regexp_extract(url, r"^([^#]*)", 1)
    fragment = F.regexp_extract(url, r"^[^#]*(#.*)?$", 1)
    head = F.regexp_extract(before_frag, r"^([^?]*)", 1)
    query = F.regexp_extract(before_frag, r"^[^?]*\??(.*)$", 1)
    params = F.split(query, "&")
    kept = F.filter(params, lambda p: (p != "") & ~F.regexp_extract(p, r"^([^=]*)", 1).isin(*MANAGED_URL_PARAMS))
    rebuilt = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(F.lit(""))
    return F.when(url.isNull(), F.lit(None).cast("string")).otherwise(F.concat(head, rebuilt, fragment))
