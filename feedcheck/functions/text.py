"""Text handling as Spark Column expressions: CSV fields, number and date tests.

Everything here compiles to built-in Catalyst expressions (regular expressions,
higher-order array functions, ``try_*`` conversions), so it runs inside
whole-stage code generation with no Python on the data path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field per match, each preceded by a comma (one is prepended to the
# line). A quoted field must end at a comma or at the end of the line; anything
# else is read as plain text up to the next comma.
# The possessive quantifiers never step back, so a long field needs no deep stack.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"\z'

# A number: optional sign, digits with an optional fraction or a fraction
# alone, and an optional exponent.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
NUMBER_PATTERN = rf"^{NUMBER}\z"
# A date: yyyy-MM-dd, optionally followed by a space or 'T' and HH:mm:ss with
# an optional fraction.
DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?)?\z"
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"

# Rule texts that switch a rule off, compared in lower case.
OFF_VALUES = ("", " ", "na", "null")
FAMILIES = ("number", "text", "date")


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(line: Column) -> Column:
    """The line without a leading byte-order mark."""
    return F.regexp_replace(line, "^\ufeff", "")


def split_csv_raw(line: Column) -> Column:
    """Raw CSV fields of a line, quotes kept: k commas outside quotes give k+1 fields."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)


def unquote(field: Column) -> Column:
    """Undo CSV quoting of one field; an empty field, quoted or not, becomes null."""
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.rlike(_QUOTED), inner).otherwise(field), F.lit(""))


def unquote_keep_empty(field: Column) -> Column:
    """Undo CSV quoting of one header cell; empty cells stay empty strings."""
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(_QUOTED), inner).otherwise(field)


def parse_csv_line(line: Column) -> Column:
    """Parsed fields of a data line: quotes undone, empty fields null, nothing trimmed."""
    return F.transform(split_csv_raw(line), unquote)


def parse_csv_header(line: Column) -> Column:
    """Parsed cells of a header line (byte-order mark and carriage return removed)."""
    return F.transform(split_csv_raw(strip_bom(strip_cr(line))), unquote_keep_empty)


def is_blank(text: Column) -> Column:
    """True for an empty or white-space-only text."""
    return text.rlike(r"^\s*\z")


def is_number_text(value: Column) -> Column:
    return value.rlike(NUMBER_PATTERN)


def number_of_text(value: Column) -> Column:
    """The number written in ``value``, or null when it fails the number test."""
    return F.when(is_number_text(value), value.try_cast("double"))


def date_of_text(value: Column) -> Column:
    """The calendar date of a ``yyyy-MM-dd[( |T)HH:mm:ss[.f]]`` text, else null.

    Impossible dates and times (``2024-02-30``, ``25:00:00``) give null.
    """
    day = F.regexp_extract(value, DATE_PATTERN, 1)
    clock = F.regexp_extract(value, DATE_PATTERN, 2)
    stamp = F.try_to_timestamp(
        F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock)),
        F.lit("yyyy-MM-dd HH:mm:ss"),
    )
    return F.when(value.rlike(DATE_PATTERN), F.to_date(stamp))


def is_date_text(value: Column) -> Column:
    return date_of_text(value).isNotNull()


def iso_day_of_text(value: Column) -> Column:
    """The date of an exact ``yyyy-MM-dd`` text that names a real day, else null."""
    return F.when(
        value.rlike(ISO_DAY_PATTERN), F.to_date(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")))
    )


def rule_text(text: Column) -> Column:
    """A dictionary rule text, or null when the rule is switched off."""
    return F.when(text.isNull() | F.lower(text).isin(*OFF_VALUES), F.lit(None).cast("string")).otherwise(text)


def stripped(text: Column | str) -> Column:
    """A text without the white space around it, tabs and line ends included."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def trimmed_order(text: Column) -> Column:
    """A run order: the trimmed text read as a whole number, else 1."""
    trimmed = stripped(text)
    return F.coalesce(
        F.when(trimmed.rlike(WHOLE_NUMBER_PATTERN), trimmed.try_cast("int")), F.lit(1)
    )


# ---------------------------------------------------------------------------
# Declared value formats. A dictionary holds few distinct formats, so each one
# is turned into a literal regular expression on the driver and the per-row
# work stays a plain compiled pattern match.

# Date-pattern letters and the number of digits each stands for.
DATE_FORMAT_FIELDS = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2}
_FIELD_ORDER = ("yyyy", "MM", "dd", "HH", "mm", "ss")
_DEFAULTS = {"yyyy": "2000", "MM": "01", "dd": "01", "HH": "00", "mm": "00", "ss": "00"}


def date_format_regex(pattern: str) -> tuple[str, list[str]]:
    """A regular expression for a date pattern and the letter group of each capture."""
    regex, groups, i = "^", [], 0
    while i < len(pattern):
        for token in ("yyyy", "MM", "dd", "HH", "mm", "ss"):
            if pattern.startswith(token, i):
                regex += "([0-9]{%d})" % DATE_FORMAT_FIELDS[token]
                groups.append(token)
                i += len(token)
                break
        else:
            regex += re.escape(pattern[i])
            i += 1
    return regex + r"\z", groups


def matches_date_format(value: Column, pattern: str) -> Column:
    """True when ``value`` wholly matches the date pattern and forms a real date and time."""
    regex, groups = date_format_regex(pattern)
    parts = {}
    for idx, token in enumerate(groups, start=1):
        parts.setdefault(token, F.regexp_extract(value, regex, idx))
    pieces = [parts.get(t, F.lit(_DEFAULTS[t])) for t in _FIELD_ORDER]
    canonical = F.concat(
        pieces[0], F.lit("-"), pieces[1], F.lit("-"), pieces[2], F.lit(" "),
        pieces[3], F.lit(":"), pieces[4], F.lit(":"), pieces[5],
    )
    consistent = F.lit(True)
    # A letter group used twice must carry the same digits both times.
    for token in set(groups):
        positions = [i for i, g in enumerate(groups, start=1) if g == token]
        for other in positions[1:]:
            consistent = consistent & (
                F.regexp_extract(value, regex, positions[0]) == F.regexp_extract(value, regex, other)
            )
    real = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return value.rlike(regex) & consistent & real


def number_format_regex(pattern: str) -> str:
    """A regular expression for a number pattern; ``#0`` is an optional '-' and digits."""
    if pattern == "#0":
        return r"^-?[0-9]+\z"
    body = ""
    for ch in pattern:
        if ch in "#0":
            body += "[0-9]"
        elif ch == ",":
            body += ",?"
        else:
            body += re.escape(ch)
    body = re.sub(r"(\[0-9\])+", "[0-9]+", body)
    return "^-?" + body + r"\z"


def matches_format(value: Column, data_type: str | None, pattern: str) -> Column:
    """True when a text value matches the declared format of its column."""
    if data_type == "date":
        return matches_date_format(value, pattern)
    if data_type == "number":
        return value.rlike(number_format_regex(pattern))
    return value.rlike("^(?:" + pattern + r")\z")


def parse_with_date_format(value: Column, pattern: str) -> Column:
    """The timestamp a text names under a date pattern, or null when it does not fit."""
    regex, groups = date_format_regex(pattern)
    parts = {}
    for idx, token in enumerate(groups, start=1):
        parts.setdefault(token, F.regexp_extract(value, regex, idx))
    pieces = [parts.get(t, F.lit(_DEFAULTS[t])) for t in _FIELD_ORDER]
    canonical = F.concat(
        pieces[0], F.lit("-"), pieces[1], F.lit("-"), pieces[2], F.lit(" "),
        pieces[3], F.lit(":"), pieces[4], F.lit(":"), pieces[5],
    )
    return F.when(matches_date_format(value, pattern), F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ss")))


def timestamp_of_text(value: Column) -> Column:
    """The moment a ``yyyy-MM-dd[( |T)HH:mm:ss[.f]]`` text names, else null."""
    day = F.regexp_extract(value, DATE_PATTERN, 1)
    # Spark keeps microseconds; further digits are cut.
    rest = F.regexp_extract(value, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]?([0-9:]*(?:\.[0-9]{1,6})?)", 1)
    stamp = F.try_to_timestamp(
        F.concat(day, F.lit(" "), F.when(rest == "", F.lit("00:00:00")).otherwise(rest)),
        F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]"),
    )
    return F.when(is_date_text(value), F.coalesce(stamp, date_of_text(value).cast("timestamp")))
