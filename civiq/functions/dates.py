"""Mixed-format date parsing without a time zone and without session parser settings.

Each pattern (in the familiar ``yyyy-M-d`` letter syntax) becomes an anchored regular
expression. The captured fields are put in ISO order and read by one cast, which yields null for
impossible calendar dates such as 2022-02-30. Patterns are tried in order and the first
that gives a valid date wins, so '03/04/2023' reads month first and '13/04/2023' falls
through to day first. Everything stays a JVM expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns tried in order: ISO-like, slash and dash forms month first then day first,
# month names, then date-times with a space or a 'T' separator.
DEFAULT_DATE_PATTERNS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "M-d-yyyy",
    "d-M-yyyy",
    "d MMM yyyy",
    "d-MMM-yyyy",
    "MMMM d, yyyy",
    "yyyy-M-d H:m:s",
    "yyyy-M-d'T'H:m:s",
)

# English month names and their three-letter abbreviations, matched case-insensitively.
MONTH_NUMBERS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}

_TOKEN = re.compile(r"'[^']*'|y+|M+|d+|H+|m+|s+|.", re.DOTALL)
_FIELD_REGEX = {"y": r"([0-9]{4})", "M": r"([0-9]{1,2})", "N": r"([A-Za-z]{3,9})", "d": r"([0-9]{1,2})",
                "H": r"([0-9]{1,2})", "m": r"([0-9]{1,2})", "s": r"([0-9]{1,2})"}
# Field values that make a real date in any combination.
_SAFE_FIELD_REGEX = {"y": r"[1-9][0-9]{3}", "M": r"(?:0?[1-9]|1[0-2])", "d": r"(?:0?[1-9]|1[0-9]|2[0-8])",
                     "N": "(?i:" + "|".join(MONTH_NUMBERS) + ")",
                     "H": r"(?:[01]?[0-9]|2[0-3])", "m": r"[0-5]?[0-9]", "s": r"[0-5]?[0-9]"}
# Patterns whose values a cast reads as they are.
_ISO_PATTERNS = ("yyyy-M-d", "yyyy-M-d H:m:s", "yyyy-M-d'T'H:m:s")
# Characters that only some patterns have. A value that holds one can match only those.
_MARKS = ":/, "


def pattern_regex(pattern: str, field_regex: dict[str, str] = _FIELD_REGEX) -> tuple[str, list[str]]:
    """Translate a date pattern into an anchored regex and the field of each capture group.

    Fields are 'y', 'M' (month number), 'N' (month name), 'd', 'H', 'm' and 's'; quoted text
    and any other character are literals.
    """
    parts, fields = ["^"], []
    for token in _TOKEN.findall(pattern):
        if token.startswith("'"):
            parts.append(re.escape(token[1:-1]))
        elif token[0] == "M" and len(token) >= 3:
            parts.append(field_regex["N"])
            fields.append("N")
        elif token[0] in _FIELD_REGEX:
            parts.append(field_regex[token[0]])
            fields.append(token[0])
        else:
            parts.append(re.escape(token))
    # Unlike $, \z does not match before a final newline.
    parts.append(r"\z")
    return "".join(parts), fields


def _month_lookup(name: Column) -> Column:
    months = F.create_map(*[x for k, v in MONTH_NUMBERS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(months, F.lower(name))


def parse_with_pattern(col: Column, pattern: str) -> Column:
    """Timestamp (without zone) when the whole value matches ``pattern`` and is a real date."""
    regex, fields = pattern_regex(pattern)

    def group(field: str, missing: str = "") -> str:
        return f"${fields.index(field) + 1}" if field in fields else missing

    # One replacement for all fields costs a fraction of an extraction for each.
    time = f" {group('H', '0')}:{group('m', '0')}:0" if set(fields) & set("Hms") else ""
    if "N" in fields:
        month = _month_lookup(F.regexp_extract(col, regex, fields.index("N") + 1)).cast("string")
        iso = F.concat(F.regexp_replace(col, regex, group("y") + "-"), month,
                       F.regexp_replace(col, regex, f"-{group('d')}{time}"))
    else:
        iso = F.regexp_replace(col, regex, f"{group('y')}-{group('M')}-{group('d')}{time}")
    ts = iso.try_cast("timestamp_ntz")
    if "s" in fields:
        # A leap second, 60, is the start of the next minute.
        seconds = F.regexp_extract(col, regex, fields.index("s") + 1).cast("int")
        ts = F.when(seconds <= 60, ts + F.make_dt_interval(secs=seconds.cast("decimal(18,6)")))
    if pattern in _ISO_PATTERNS:
        ts = F.coalesce(col.try_cast("timestamp_ntz"), ts)
    return F.when(col.rlike(regex), ts)


def _first_reading(col: Column, patterns: Sequence[str], marks: str = _MARKS) -> Column:
    """First valid reading, trying only the patterns that have the same ``marks`` as the value."""
    if not patterns:
        return F.lit(None).cast("timestamp_ntz")
    if not marks:
        return F.coalesce(*[parse_with_pattern(col, p) for p in patterns])
    mark, others = marks[0], marks[1:]
    marked = [p for p in patterns if mark in p]
    plain = _first_reading(col, [p for p in patterns if mark not in p], others)
    return F.when(col.contains(mark), _first_reading(col, marked, others)).otherwise(plain) if marked else plain


def is_plain_date(col: Column, patterns: Sequence[str] = DEFAULT_DATE_PATTERNS) -> Column:
    """True for most values that :func:`parse_mixed_timestamp` can read, and for no others.

    It looks at the fields alone: days after the 28th, which not every month has, are left to the parsing.
    """
    return col.rlike("|".join(pattern_regex(p, _SAFE_FIELD_REGEX)[0] for p in patterns))


def parse_mixed_timestamp(col: Column, patterns: Sequence[str] = DEFAULT_DATE_PATTERNS) -> Column:
    """First valid reading of the value under the given patterns, else null.

    Date-only values get midnight. No time zone is applied (the result is TIMESTAMP_NTZ).
    """
    # Inlined into a query's generated code, all patterns together make a method too long for the JVM to
    # compile, which then takes several times as long. A function over an array stays out of that code.
    read = F.transform(F.array(col), lambda value: _first_reading(value, patterns))
    return F.get(read, F.lit(0))
