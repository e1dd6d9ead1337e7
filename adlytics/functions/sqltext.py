"""Shared fragments for the plain-SQL statements of what each table holds.

These statements restate the reports in portable SQL over the raw tables (as
views under their own names) and are used to cross-check the DataFrame code.
Fragments mirror the column builders: explicit whitespace class, half-away
rounding, number-text patterns.
"""

from __future__ import annotations

from adlytics.functions import vocab
from adlytics.functions.text import WS

START_DATE = "DATE '2024-01-01'"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def collapse(x: str) -> str:
    return strip(f"regexp_replace({x}, '{WS}+', ' ', 'g')")


def parse_double(x: str) -> str:
    pattern = f"{WS}*[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?{WS}*"
    return f"(CASE WHEN regexp_full_match({x}, '{pattern}') THEN TRY_CAST({strip(x)} AS DOUBLE) END)"


def parse_long(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{WS}*[+-]?[0-9]+{WS}*') THEN TRY_CAST({strip(x)} AS BIGINT) END)"


def round_away(x: str, places: int) -> str:
    scale = f"{10 ** places}.0"
    return f"(sign({x}) * floor(abs({x}) * {scale} + 0.5) / {scale} + 0.0)"


def ratio(num: str, den: str, scale: str = "", zero: str = "NULL") -> str:
    value = f"CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE){scale}"
    return f"(CASE WHEN {den} > 0 THEN {value} ELSE {zero} END)"


def objective_label(x: str, codes=vocab.FACT_OBJECTIVES) -> str:
    code = f"upper({strip(f'coalesce({x}, {chr(39)}{chr(39)})')})"
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in codes.items())
    return f"(CASE {code} {whens} ELSE coalesce({x}, 'Unknown') END)"


def status_class(x: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in vocab.STATUS_CLASSES.items())
    return f"(CASE upper({strip(x)}) {whens} ELSE 'UNKNOWN' END)"


def looks_like_test(x: str) -> str:
    return "(" + " OR ".join(f"coalesce(contains(lower({x}), '{w}'), false)" for w in vocab.TEST_WORDS) + ")"


def tier(ctr: str, cvr: str, roas: str, spend: str) -> str:
    whens = " ".join(f"WHEN {ctr} >= {a} AND {cvr} >= {b} AND {roas} >= {c} THEN '{label}'"
                     for label, a, b, c in vocab.TIER_THRESHOLDS)
    return f"(CASE {whens} WHEN {spend} > 0 THEN '{vocab.POOR}' ELSE '{vocab.NO_SPEND}' END)"


def currency_list() -> str:
    return ", ".join(f"'{c}'" for c in vocab.SUPPORTED_CURRENCIES)


def exact_sum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(38,9))) AS DOUBLE)"
