"""Landed raw feed pages: JSON bodies parsed into notification records.

A page is usable when its HTTP status is 200 and its body is exactly one JSON
array of objects; any other page is quarantined whole with a reason. Each element
keeps its 0-based position. Records whose id is not a JSON integer, or a string
holding a base-10 integer, are quarantined on their own.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from avisos.functions.records import id_status, parse_id

RECORD_COLUMNS = ["page_file_id", "feed", "page", "pos", "id", "app_name", "text", "is_financial_transaction"]


def _typed(element: Column, path: str, kind: str) -> Column:
    """The value at ``path`` as text if it has the JSON type ``kind``, else null."""
    value = F.try_variant_get(element, path, "variant")
    return F.when(F.schema_of_variant(value) == kind, F.try_variant_get(element, path, "string"))


def _last_keys(body: str | None) -> str | None:
    """The JSON ``body`` with only the last value of each repeated key; null if it isn't one valid value."""

    def refuse(constant: str) -> None:
        raise ValueError(constant)  # NaN and infinities aren't JSON

    try:
        return None if body is None else json.dumps(json.loads(body, parse_constant=refuse), allow_nan=False)
    except (ValueError, RecursionError):
        return None


@F.pandas_udf(StringType())
def without_repeated_keys(body: pd.Series) -> pd.Series:
    return body.map(_last_keys, na_action="ignore")


def _parsed(body: Column) -> Column:
    """The body as a variant; null if it isn't exactly one JSON value, or repeats a key."""
    # The parser ignores what follows a value. Inside other JSON nothing can follow it.
    wrapped = F.try_parse_json(F.concat(F.lit('[{"body":'), body, F.lit('},"end"]')))
    whole = F.try_variant_get(wrapped, "$[1]", "string") == "end"
    alone = F.size(F.try_variant_get(wrapped, "$[0]", "map<string,variant>")) == 1
    return F.when(whole & alone, F.try_variant_get(wrapped, "$[0].body", "variant"))


def judge_pages(pages: DataFrame) -> DataFrame:
    """Every page and record with its ``reason`` for quarantine, null if it is good.

    kind 'page' has one row for each bad page, kind 'record' one for each element
    of the others. app_name and text that aren't JSON strings become ''.
    """
    # A repeated key is valid JSON, the last value counts. Only bodies that the parser refuses are read again for it.
    read = pages.select("page_file_id", "feed", "page", "fetched_at", "http_status", "body", _parsed(F.col("body")).alias("first"))
    again = without_repeated_keys(F.when(F.col("first").isNull() & (F.col("http_status") == 200), F.col("body")))
    staged = (read.withColumn("again", again)
              .select("page_file_id", "feed", "page", "fetched_at", "http_status", F.coalesce("first", _parsed(F.col("again"))).alias("parsed")))
    elements = F.try_variant_get("parsed", "$", "array<variant>")
    objects = F.forall(elements, lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status")).when(F.col("parsed").isNull(), F.lit("bad_json"))
              .when(~F.coalesce(objects, F.lit(False)), F.lit("not_records")))
    judged = staged.withColumns({"page_reason": reason, "elements": F.when(reason.isNull(), elements)})
    rows = (judged.select("page_file_id", "feed", "page", "fetched_at", "page_reason", F.posexplode_outer("elements").alias("pos", "element"))
            .where("page_reason is not null or element is not null"))
    number, text = _typed(F.col("element"), "$.id", "BIGINT"), _typed(F.col("element"), "$.id", "STRING")
    given = F.schema_of_variant(F.try_variant_get("element", "$.id", "variant"))
    missing = given.isNull() | (given == "VOID") | ((given == "STRING") & (id_status(text) == "blank"))
    read = rows.withColumn("id", parse_id(F.coalesce(number, text)))
    return read.select(
        F.when(F.col("page_reason").isNull(), "record").otherwise("page").alias("kind"), "page_file_id", "feed", "page", "fetched_at", "pos", "id",
        F.coalesce(_typed(F.col("element"), "$.app_name", "STRING"), F.lit("")).alias("app_name"),
        F.coalesce(_typed(F.col("element"), "$.text", "STRING"), F.lit("")).alias("text"),
        _typed(F.col("element"), "$.is_financial_transaction", "BOOLEAN").cast("boolean").alias("is_financial_transaction"),
        F.coalesce("page_reason", F.when(F.col("id").isNull(), F.when(missing, "missing_id").otherwise("invalid_id"))).alias("reason"))
