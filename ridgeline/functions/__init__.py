"""Column-level rules built from ``pyspark.sql.functions``."""

from ridgeline.functions.cleanse import (
    decode, decode_crm_gender, decode_erp_gender, decode_marital_status,
    decode_product_line, normalize_country, null_after, prefer_known, remove_all,
    repaired_price, repaired_sales, split_category_id, split_product_number,
    strip_prefix,
)
from ridgeline.functions.dates import (
    age_band, as_date_literal, as_timestamp_literal, month_start,
    months_between_calendar, parse_int_date, whole_years,
)
from ridgeline.functions.text import (
    is_blank, is_untrimmed, match_key, normalized_code, trim_spaces,
)

__all__ = [
    "decode", "decode_crm_gender", "decode_erp_gender", "decode_marital_status",
    "decode_product_line", "normalize_country", "null_after", "prefer_known",
    "remove_all", "repaired_price", "repaired_sales", "split_category_id",
    "split_product_number", "strip_prefix", "age_band", "as_date_literal",
    "as_timestamp_literal", "month_start", "months_between_calendar", "parse_int_date",
    "whole_years", "is_blank", "is_untrimmed", "match_key", "normalized_code",
    "trim_spaces",
]
