"""Cleansing and standardisation rules applied when bronze becomes silver.

Each rule is a Column expression, so a whole table is cleansed in one
projection that runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridgeline.functions.text import col_of, normalized_code


def decode(value: Column, mapping: Mapping[str | tuple[str, ...], str],
           default: Column | str | None) -> Column:
    """Map normalised codes to labels; the first matching entry wins.

    A key may be a single code or a tuple of synonyms.  Values that match no
    entry (NULL included) get ``default``; pass a Column to pass them through.
    """
    expr = None
    for codes, label in mapping.items():
        codes = (codes,) if isinstance(codes, str) else tuple(codes)
        cond = value == codes[0] if len(codes) == 1 else value.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


# Marital status codes of the CRM system and their labels.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
# CRM gender codes and their labels.
CRM_GENDER = {"M": "Male", "F": "Female"}
# ERP gender words, each with its accepted spellings.
ERP_GENDER = {("M", "MALE"): "Male", ("F", "FEMALE"): "Female"}
# CRM product line codes and their labels.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Country codes standardised to names; other values pass through trimmed.
COUNTRY = {"DE": "Germany", ("US", "USA"): "United States"}

NOT_AVAILABLE = "N/A"


def decode_marital_status(c: Column | str) -> Column:
    """'M' married, 'S' single, ignoring case and trailing (not leading) spaces."""
    return decode(F.upper(F.rtrim(col_of(c))), MARITAL_STATUS, NOT_AVAILABLE)


def decode_crm_gender(c: Column | str) -> Column:
    """Single-letter CRM gender; anything else (even 'Male') is 'N/A'."""
    return decode(normalized_code(c), CRM_GENDER, NOT_AVAILABLE)


def decode_erp_gender(c: Column | str) -> Column:
    """ERP gender letters or words, any case and padding."""
    return decode(normalized_code(c), ERP_GENDER, NOT_AVAILABLE)


def decode_product_line(c: Column | str) -> Column:
    """Product line code to its name; unknown codes give lower-case 'n/a'."""
    return decode(normalized_code(c), PRODUCT_LINE, "n/a")


def normalize_country(c: Column | str) -> Column:
    """Country codes to names; blank or NULL is 'N/A'; others trimmed, case kept."""
    t = F.trim(col_of(c))
    coded = decode(F.upper(t), COUNTRY, t)
    return F.when(t.isNull() | (t == F.lit("")), F.lit(NOT_AVAILABLE)).otherwise(coded)


def split_category_id(prd_key: Column | str) -> Column:
    """Characters 1-5 of a raw product key with '-' as '_', e.g. 'BK-RD'."""
    return F.translate(F.substring(col_of(prd_key), 1, 5), "-", "_")


def split_product_number(prd_key: Column | str) -> Column:
    """The raw product key from its seventh character; empty when shorter."""
    return F.substr(col_of(prd_key), F.lit(7))


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` matched in any case."""
    c = col_of(c)
    return F.when(F.upper(c).startswith(prefix.upper()),
                  F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def remove_all(c: Column | str, text: str) -> Column:
    return F.replace(col_of(c), F.lit(text), F.lit(""))


def null_after(c: Column | str, cutoff: Column) -> Column:
    """Keep a date on or before ``cutoff``; later dates become NULL."""
    c = col_of(c)
    return F.when(c <= cutoff, c)


def prefer_known(primary: Column | str, fallback: Column | str,
                 unknown: str = NOT_AVAILABLE) -> Column:
    """``primary`` unless it is NULL or the unknown marker, then ``fallback``."""
    return F.coalesce(F.nullif(col_of(primary), F.lit(unknown)), col_of(fallback),
                      F.lit(unknown))


def repaired_sales(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Sales amount replaced by quantity x |price| when missing, non-positive or
    inconsistent.  A NULL price makes the consistency test unknown, so a
    positive raw amount is kept then."""
    sales, qty, price = col_of(sales), col_of(qty), col_of(price)
    expected = qty.cast("long") * F.abs(price.cast("long"))
    bad = sales.isNull() | (sales <= 0) | (sales.cast("long") != expected)
    return F.when(bad, expected.cast("int")).otherwise(sales)


def repaired_price(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Unit price replaced by raw sales / quantity, truncated toward zero, when
    missing or non-positive.  A zero quantity gives NULL."""
    sales, qty, price = col_of(sales), col_of(qty), col_of(price)
    derived = F.call_function("div", sales, F.nullif(qty, F.lit(0))).cast("int")
    return F.when(price.isNull() | (price <= 0), derived).otherwise(price)


def in_values(c: Column | str, values: Iterable) -> Column:
    return col_of(c).isin(*list(values))
