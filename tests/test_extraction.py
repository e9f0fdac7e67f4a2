"""Extraction rules on made-up notifications with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from avisos.functions.extraction import transaction_fields
from avisos.functions.text import compact_ws, normalize_text, padded
from avisos.plans import extraction

# text: value, direction, is_completed, is_pix, card_type, card_last4, card_label
NOTICES = {
    "Pix recebido: R$ 2.040,50 de Ana.": (2040.5, "income", "true", True, None, None, None),
    "Compra aprovada no d\u00e9bito, cart\u00e3o final 0042, R$ 7,30": (7.3, "expense", "true", False, "debit", "0042", None),
    "Bom dia! Seu pedido chega hoje.": (None, None, "unknow", False, None, None, None),
    None: (None, None, "unknow", False, None, None, None),
    " \t\n": (None, None, "unknow", False, None, None, None),
}
AMOUNTS = {"R$ 3.500": 3.5, "R$ 80": None, "valor 4,321.09": 4321.09, "valor 4.321,09": 4321.09, "77777,123": None, "r$9,99 e 5,00": 9.99}


def fields_of(spark, texts):
    fields = transaction_fields(F.col("t"))
    rows = spark.createDataFrame([*enumerate(texts)], "i int, text string").withColumn("t", padded(normalize_text("text")))
    return [tuple(r)[1:] for r in rows.select("i", *[c.alias(n) for n, c in fields.items()]).orderBy("i").collect()]


def test_fields_of_notifications(spark):
    assert dict(zip(NOTICES, fields_of(spark, NOTICES))) == NOTICES


def test_amount_formats(spark):
    assert dict(zip(AMOUNTS, [r[0] for r in fields_of(spark, AMOUNTS)])) == AMOUNTS


@pytest.mark.parametrize("text, expected", [("  \u00c7A\u00a0 va\t", "ca va"), ("C\u0327a va", "ca va"), ("\ufb01nal", "final"), (None, "")])
def test_normalised_text(spark, text, expected):
    assert spark.createDataFrame([(text,)], "text string").select(normalize_text("text")).first()[0] == expected


def test_compact_keeps_case_and_accents(spark):
    rows = spark.createDataFrame([("  Ol\u00e1 \tMUNDO  ",), (None,)], "text string")
    assert [r[0] for r in rows.select(compact_ws("text")).collect()] == ["Ol\u00e1 MUNDO", ""]


def test_transactions_job_keeps_every_row(spark, small_root):
    assert extraction.transactions(spark, small_root).count() == spark.read.parquet(f"{small_root}/feed_records.parquet").count()
