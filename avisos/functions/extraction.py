"""Rule-based extraction of payment details from normalised notification text.

All rules are native column expressions over ``t``, the space-padded
normalised text (see :func:`avisos.functions.text.padded`). Digits are matched
as Unicode decimal digits, as Python's ``\\d`` does, and mapped to ASCII before
a number is parsed.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

# --- values that define the rules --------------------------------------------

# Phrases that mark a PIX transfer, matched on the space-padded text.
PIX_KEYWORDS = (
    " pix ",
    "chave pix",
    "transferencia pix",
    "transferencia via pix",
    "pix enviado",
    "pix recebido",
)

# Weighted keywords for money coming in.
INCOME_KEYWORDS = {
    "recebeu": 3,
    "recebido": 3,
    "recebemos": 2,
    "creditado": 3,
    "deposito": 2,
    "deposito recebido": 4,
    "estorno": 2,
    "reembolso": 2,
    "entrada": 1,
}

# Weighted keywords for money going out.
EXPENSE_KEYWORDS = {
    "pagamento": 3,
    "pagou": 3,
    "compra": 3,
    "debito": 2,
    "saque": 2,
    "transferencia enviada": 4,
    "pix enviado": 4,
    "transacao aprovada": 3,
    "gasto": 2,
    "fatura": 2,
}

# Weighted keywords for a completed transaction.
COMPLETED_KEYWORDS = {
    "aprovada": 4,
    "aprovado": 4,
    "concluida": 4,
    "concluido": 4,
    "efetuada": 3,
    "efetuado": 3,
    "realizada": 3,
    "realizado": 3,
    "confirmada": 3,
    "confirmado": 3,
    "sucesso": 3,
    "recebeu": 3,
    "recebido": 3,
    "creditado": 3,
}

# Weighted keywords for a failed transaction.
FAILED_KEYWORDS = {
    "recusada": 5,
    "recusado": 5,
    "negada": 5,
    "negado": 5,
    "rejeitada": 5,
    "rejeitado": 5,
    "cancelada": 4,
    "cancelado": 4,
    "falhou": 4,
    "falha": 3,
    "nao aprovada": 5,
    "nao aprovado": 5,
    "nao autorizada": 5,
    "nao autorizado": 5,
    "nao concluida": 5,
    "nao concluido": 5,
    "limite insuficiente": 2,
}

# Card type keywords: credit is checked before debit.
CREDIT_KEYWORDS = ("credito", "cartao de credito", "fatura", "parcelado")
DEBIT_KEYWORDS = ("debito", "cartao de debito", "funcao debito")

# Words that are never a card label.
IGNORED_CARD_LABELS = ("final", "cartao", "card", "credito", "debito")

# Number token: 1-3 digits with thousand groups and two decimals, or digits
# and two decimals.
_D = r"\p{Nd}"
AMOUNT_TOKEN = rf"{_D}{{1,3}}(?:[.,]{_D}{{3}})*(?:[.,]{_D}{{2}})|{_D}+(?:[.,]{_D}{{2}})"
# Pattern 1: after 'r$'; pattern 2: a bare number with no digit around it.
AMOUNT_PATTERN_CURRENCY = rf"r\$\s*({AMOUNT_TOKEN})"
AMOUNT_PATTERN_BARE = rf"(?<!{_D})({AMOUNT_TOKEN})(?!{_D})"

# Last four digits: after '**', after 'xx', or after 'final' / 'terminado em'.
CARD_LAST4_PATTERNS = (
    rf"\*{{2,}}\s*({_D}{{4}})",
    rf"x{{2,}}\s*({_D}{{4}})",
    rf"(?:final|terminad[oa]\s+em)[^\p{{Nd}}]{{0,12}}({_D}{{4}})",
)

# Card label: a short run after 'cartao'/'card' or 'credito'/'debito' that
# ends before 'final', masked digits or four digits.
_LABEL_END = rf"(?:\s+final|\s+\*{{2,}}|\s+x{{2,}}|\s+{_D}{{4}})"
CARD_LABEL_PATTERNS = (
    rf"(?:cartao|card)\s+([a-z0-9 ]{{2,40}}?){_LABEL_END}",
    rf"(?:credito|debito)\s+([a-z0-9 ]{{2,40}}?){_LABEL_END}",
)


def _non_ascii_digits() -> tuple[str, str]:
    """Unicode decimal digits outside ASCII and their ASCII values."""
    src, dst = [], []
    for c in range(0x80, sys.maxunicode + 1):
        ch = chr(c)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _non_ascii_digits()

TRANSACTION_TYPE = T.StructType([
    T.StructField("value", T.DoubleType()),
    T.StructField("direction", T.StringType()),
    T.StructField("is_completed", T.StringType()),
    T.StructField("is_pix", T.BooleanType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("card_last4", T.StringType()),
    T.StructField("card_label", T.StringType()),
])


# --- amounts -----------------------------------------------------------------

def ascii_digits(col: Column) -> Column:
    """Unicode decimal digits replaced by their ASCII digit."""
    return F.translate(col, _DIGITS_FROM, _DIGITS_TO)


def amount_plain(raw: Column) -> Column:
    """Separator rules on a matched token, giving plain decimal text.

    Both ',' and '.': the later one is the decimal point, the other is removed.
    Only ',': every ',' becomes '.'. Two or more '.': all but the last removed.
    """
    has_comma = F.instr(raw, ",") > 0
    has_dot = F.instr(raw, ".") > 0
    rev = F.reverse(raw)
    comma_last = F.instr(rev, ",") < F.instr(rev, ".")
    dots = F.length(raw) - F.length(F.regexp_replace(raw, r"\.", ""))
    return (F.when(raw.isNull(), F.lit(None).cast("string"))
            .when(has_comma & has_dot,
                  F.when(comma_last, F.replace(F.replace(raw, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))
                  .otherwise(F.replace(raw, F.lit(","), F.lit(""))))
            .when(has_comma, F.replace(raw, F.lit(","), F.lit(".")))
            .when(dots >= 2, F.regexp_replace(raw, r"\.(?=.*\.)", ""))
            .otherwise(raw))


def amount_value(plain: Column) -> Column:
    """Plain decimal text as a number rounded to 2 places; null if invalid."""
    return F.round(ascii_digits(plain).try_cast("double"), 2)


def amount_token_currency(t: Column) -> Column:
    """First token after 'r$', or null."""
    return F.nullif(F.regexp_extract(t, AMOUNT_PATTERN_CURRENCY, 1), F.lit(""))


def amount_token_bare(t: Column) -> Column:
    """First bare number token, or null."""
    return F.nullif(F.regexp_extract(t, AMOUNT_PATTERN_BARE, 1), F.lit(""))


def extract_amount(t: Column) -> Column:
    """Amount in reais: the 'r$' token if it parses, else the bare one."""
    return F.coalesce(amount_value(amount_plain(amount_token_currency(t))),
                      amount_value(amount_plain(amount_token_bare(t))))


# --- keyword rules -----------------------------------------------------------

def keyword_score(t: Column, weights: dict[str, int]) -> Column:
    """Sum of the weights of the keywords contained in ``t`` (each once)."""
    total = F.lit(0)
    for keyword, weight in weights.items():
        total = total + F.when(t.contains(keyword), F.lit(weight)).otherwise(F.lit(0))
    return total.cast("int")


def contains_any(t: Column, keywords: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for keyword in keywords:
        cond = cond | t.contains(keyword)
    return cond


def direction_from_scores(income: Column, expense: Column) -> Column:
    return (F.when(income > expense, F.lit("income"))
            .when(expense > income, F.lit("expense"))
            .otherwise(F.lit(None).cast("string")))


def completion_from_scores(completed: Column, failed: Column) -> Column:
    return (F.when(failed > completed, F.lit("false"))
            .when(completed > failed, F.lit("true"))
            .otherwise(F.lit("unknow")))


def direction(t: Column) -> Column:
    """'income', 'expense' or null on a tie."""
    return direction_from_scores(keyword_score(t, INCOME_KEYWORDS),
                                 keyword_score(t, EXPENSE_KEYWORDS))


def completion(t: Column) -> Column:
    """'true', 'false' or 'unknow' on a tie."""
    return completion_from_scores(keyword_score(t, COMPLETED_KEYWORDS),
                                  keyword_score(t, FAILED_KEYWORDS))


def is_pix(t: Column) -> Column:
    return contains_any(t, PIX_KEYWORDS)


def card_type(t: Column) -> Column:
    return (F.when(contains_any(t, CREDIT_KEYWORDS), F.lit("credit"))
            .when(contains_any(t, DEBIT_KEYWORDS), F.lit("debit"))
            .otherwise(F.lit(None).cast("string")))


# --- card digits and label ---------------------------------------------------

def card_last4(t: Column) -> Column:
    """Four digits of the first card pattern that matches, else null."""
    return F.coalesce(*[F.nullif(F.regexp_extract(t, p, 1), F.lit("")) for p in CARD_LAST4_PATTERNS])


def _label_candidate(t: Column, pattern: str) -> Column:
    run = F.regexp_extract(t, pattern, 1)
    label = F.regexp_replace(F.regexp_replace(run, " +", " "), "^ | $", "")
    bad = (label == "") | label.isin(*IGNORED_CARD_LABELS)
    return F.when(bad, F.lit(None).cast("string")).otherwise(label)


def card_label(t: Column) -> Column:
    """Label after 'cartao'/'card', else after 'credito'/'debito', else null."""
    return F.coalesce(*[_label_candidate(t, p) for p in CARD_LABEL_PATTERNS])


# --- all fields --------------------------------------------------------------

def transaction_fields(t: Column) -> dict[str, Column]:
    """Every transaction field of the padded normalised text ``t``."""
    ctype = card_type(t)
    last4 = card_last4(t)
    label = F.when(ctype.isNotNull() | last4.isNotNull(), card_label(t))
    return {
        "value": extract_amount(t),
        "direction": direction(t),
        "is_completed": completion(t),
        "is_pix": is_pix(t),
        "card_type": ctype,
        "card_last4": last4,
        "card_label": label,
    }


def transaction_struct(t: Column) -> Column:
    fields = transaction_fields(t)
    return F.struct(*[c.alias(name) for name, c in fields.items()]).cast(TRANSACTION_TYPE)
