"""Numbers rewritten from one notation to another as text, so that nothing is rounded.

A format shows a number: ``#.##0,00`` has thousands grouped by ``.`` and two decimals after ``,``. ``0``
stands for a digit that is always written and ``#`` for one that may be missing; the digits before the
decimal mark end in ``0``, and there may be more of them than shown.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Digits that a number may have before its decimal mark: as many as a double keeps exactly.
MAX_DIGITS = 15

_FORMAT = re.compile(r"(?P<whole>#+(?P<group>[^#0\w])(?:###(?P=group))*##0|#*0+)"
                     r"(?:(?P<mark>[^#0\w])(?P<decimals>0*#+|0+))?")


class NumberFormat(NamedTuple):
    """Marks, and the least digits before and the least and most digits after the decimal mark."""

    group: str
    mark: str
    whole: int
    least: int
    most: int


def number_format(pattern: str) -> NumberFormat | None:
    """The format that ``pattern`` shows, or None if it isn't one of numbers."""
    found = _FORMAT.fullmatch(pattern)
    if found is None or found["group"] is not None and found["group"] == found["mark"]:
        return None
    decimals = found["decimals"] or ""
    return NumberFormat(found["group"] or "", found["mark"] or "", found["whole"].count("0"), decimals.count("0"), len(decimals))


def reformat_number(value: Column, existing: NumberFormat, required: NumberFormat) -> Column:
    """A text in the ``existing`` format rewritten in the ``required`` one.

    Null if the whole text doesn't fit, or if the required format would lose decimals other than zeros.
    """
    group = re.escape(existing.group)
    whole = rf"[0-9]{{1,3}}(?:{group}[0-9]{{3}})*" if existing.group else "[0-9]+"
    decimals = rf"{re.escape(existing.mark)}([0-9]{{{max(existing.least, 1)},{existing.most}}})" if existing.most else "()"
    pattern = rf"^(-?)({whole})(?:{decimals}){'' if existing.least or not existing.most else '?'}\z"
    sign, digits, fraction = (F.regexp_extract(value, pattern, i) for i in (1, 2, 3))
    if existing.group:
        digits = F.replace(digits, F.lit(existing.group), F.lit(""))
    fits = value.rlike(pattern) & (F.length(digits) <= MAX_DIGITS)
    digits, fraction = F.regexp_replace(digits, "^0+", ""), F.regexp_replace(fraction, r"0+\z", "")
    sign = F.when((digits == "") & (fraction == ""), "").otherwise(sign)
    fits = fits & (F.length(fraction) <= required.most)
    digits = F.when(F.length(digits) < required.whole, F.lpad(digits, required.whole, "0")).otherwise(digits)
    if required.group:
        digits = F.regexp_replace(digits, r"(?<=[0-9])(?=(?:[0-9]{3})+\z)", required.group.replace("$", r"\$"))
    fraction = F.when(F.length(fraction) < required.least, F.rpad(fraction, required.least, "0")).otherwise(fraction)
    fraction = F.when(fraction == "", "").otherwise(F.concat(F.lit(required.mark), fraction))
    return F.when(fits, F.concat(sign, digits, fraction))
