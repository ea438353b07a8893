"""Column -> Column functions: each applies to a whole column inside the JVM."""

from civiq.functions.dates import DEFAULT_DATE_PATTERNS, parse_mixed_timestamp
from civiq.functions.formatting import fixed_decimals, thousands_label, zero_pad
from civiq.functions.numbers import coerce_number, is_number_like
from civiq.functions.similarity import jaro_winkler
from civiq.functions.text import NULL_TOKENS, clean_label, null_if_token, nullify_tokens, strip_space

__all__ = [
    "DEFAULT_DATE_PATTERNS", "NULL_TOKENS", "clean_label", "coerce_number", "fixed_decimals",
    "is_number_like", "jaro_winkler", "null_if_token", "nullify_tokens", "parse_mixed_timestamp",
    "strip_space", "thousands_label", "zero_pad",
]
