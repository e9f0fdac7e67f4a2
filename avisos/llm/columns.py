"""Small helpers shared by the column-expression operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with column ``name``, computed once however often it is used.

    A plain projected column is copied into every later expression by the
    optimiser; a generated one isn't.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def word_array(text: Column) -> Column:
    """The words of a text: runs without space and the controls 0x09-0x0D."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")
