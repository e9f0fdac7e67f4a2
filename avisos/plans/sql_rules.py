"""SQL text of the record rules, for the reference queries kept beside the jobs.

The jobs are written with DataFrame functions; several also carry a reference
query in plain SQL (DuckDB dialect, tables as views under their names) that
states the same result independently. These fragments spell the shared rules
once: Python's 29 white-space characters and the id rule.
"""

from __future__ import annotations

# Python's white-space characters (str.isspace) as an RE2 character class.
WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip(expr: str) -> str:
    """``expr`` without leading and trailing white space."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def valid_id(expr: str) -> str:
    """The trimmed id as BIGINT when it is a base-10 integer within 64 bits."""
    t = strip(f"CAST({expr} AS VARCHAR)")
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def _split_value(v: float) -> tuple[float, float]:
    c = v * 134217729.0
    high = c - (c - v)
    return high, v - high


def round_half_even(expr: str, places: int = 4) -> str:
    """``expr`` (DOUBLE) rounded half-even by its exact binary value: the
    product with 10^places is split into p + err without error (Dekker), and
    a product exactly on a half is settled by the sign of err."""
    scale = float(10 ** places)
    sh, sl = _split_value(scale)
    x = f"CAST(({expr}) AS DOUBLE)"
    p = f"({x} * {scale!r})"
    xh = f"(({x} * 134217729.0) - (({x} * 134217729.0) - {x}))"
    xl = f"({x} - {xh})"
    err = f"((({xh} * {sh!r} - {p}) + {xh} * {sl!r} + {xl} * {sh!r}) + {xl} * {sl!r})"
    n = f"floor({p})"
    frac = f"({p} - {n})"
    up = (f"CASE WHEN {frac} > 0.5 THEN 1 WHEN {frac} < 0.5 THEN 0 WHEN {err} > 0 THEN 1 "
          f"WHEN {err} < 0 THEN 0 WHEN {n} % 2 <> 0 THEN 1 ELSE 0 END")
    return f"(({n} + {up}) / {scale!r})"


def ratio(num: str, den: str) -> str:
    """num/den rounded half-even to 4 places, 0.0 when den is 0."""
    return f"(CASE WHEN ({den}) = 0 THEN 0.0 ELSE {round_half_even(f'CAST({num} AS DOUBLE) / ({den})')} END)"


# Newest sync state row per dataset, defaults for missing fields.
SYNC_STATE_LATEST = """
WITH d AS (SELECT * FROM (VALUES ('financial'), ('not_financial'), ('not_classified')) AS t(dataset)),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY batch_id DESC) AS rn FROM sync_state)
SELECT d.dataset,
       CAST(coalesce(r.highest_synced_id, 0) AS BIGINT) AS highest_synced_id,
       CAST(coalesce(r.terminal_page_last_id, 0) AS BIGINT) AS terminal_page_last_id,
       CAST(coalesce(r.last_page_synced, 0) AS INTEGER) AS last_page_synced,
       CAST(coalesce(r.holdout_remainder, 0.0) AS DOUBLE) AS holdout_remainder,
       r.updated_at
FROM d LEFT JOIN r ON r.dataset = d.dataset AND r.rn = 1
"""
