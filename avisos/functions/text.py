"""Text normalisation of notification bodies.

``normalize_text`` is the one place where Python runs per value: Spark has no
Unicode compatibility decomposition, and its ``lower`` differs from Python's
(Greek final sigma, for one). It is an Arrow-batched pandas UDF with an ASCII
fast path; every rule that reads the normalised text afterwards is a native
column expression. Normalise once into a column and derive all fields from it.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

try:
    from pyspark import cloudpickle

    # Ship this module's code with the UDF so executors need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass


def _python_whitespace() -> list[str]:
    """Every character Python counts as white space (``str.isspace``)."""
    return [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]


WHITESPACE_CHARS = _python_whitespace()


def _java_class(chars: list[str]) -> str:
    parts = []
    for ch in chars:
        parts.append("\\x{%x}" % ord(ch))
    return "[" + "".join(parts) + "]"


# Java regex character class equal to Python's ``\s`` for str patterns.
WS_CLASS = _java_class(WHITESPACE_CHARS)

_WS_RUN = re.compile(r"\s+")


def normalize_text_value(text: str | None) -> str:
    """Python form of the rule: NFKD, drop combining marks, lower, collapse."""
    if not text:
        return ""
    if text.isascii():
        return _WS_RUN.sub(" ", text.lower()).strip()
    decomposed = unicodedata.normalize("NFKD", text)
    kept = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _WS_RUN.sub(" ", kept.lower()).strip()


@pandas_udf(T.StringType())
def _normalize_text_udf(texts: pd.Series) -> pd.Series:
    return pd.Series([normalize_text_value(t) for t in texts], dtype=object)


def normalize_text(col: Column | str) -> Column:
    """Normalised text: NFKD, combining marks removed, lower case, white space
    runs collapsed to one space, trimmed; null or empty gives ''."""
    return _normalize_text_udf(F.col(col) if isinstance(col, str) else col)


def padded(norm: Column) -> Column:
    """The normalised text with one space on each side, as the rules expect."""
    return F.concat(F.lit(" "), norm, F.lit(" "))


def compact_ws(col: Column | str) -> Column:
    """White space runs collapsed to one space and trimmed; case kept; null → ''."""
    c = F.col(col) if isinstance(col, str) else col
    collapsed = F.regexp_replace(F.coalesce(c, F.lit("")), WS_CLASS + "+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def strip_ws(col: Column | str) -> Column:
    """Leading and trailing white space removed (Python ``str.strip``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "^" + WS_CLASS + "+|" + WS_CLASS + "+$", "")
