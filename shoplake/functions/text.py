"""Casts from text as received: plain decimals, whole numbers and calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shoplake.functions.money import MONEY

# A plain decimal number: optional sign, digits, and optionally a point with digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A non-empty run of ASCII digits.
DIGITS = r"^[0-9]+\z"
# Calendar date layouts accepted from text.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SLASH_DATE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"


def cut_decimal(text: Column) -> Column:
    """A decimal number without the digits after its tenth place.

    They are cut, not rounded, so that a later rounding to fewer places is the only one.
    """
    cut = F.when(F.length(text) > 11, F.regexp_replace(text, r"(\.[0-9]{10})[0-9]+\z", "$1")).otherwise(text)
    return cut.try_cast(DecimalType(38, 10))


def plain_decimal(text: Column, scale_to: DecimalType = MONEY) -> Column:
    """The text, surrounding spaces ignored, as a decimal rounded half away from zero; else null."""
    t = F.trim(text)
    exact = F.when(t.rlike(PLAIN_DECIMAL), cut_decimal(t))
    return F.round(exact, scale_to.scale).try_cast(scale_to)


def plain_whole_number(text: Column) -> Column:
    """The text, surrounding spaces ignored, as a plain decimal rounded half away to an int; else null."""
    t = F.trim(text)
    exact = F.when(t.rlike(PLAIN_DECIMAL), cut_decimal(t))
    return F.round(exact, 0).try_cast("int")


def iso_date_prefix(text: Column) -> Column:
    """The date written in the first ten characters as yyyy-MM-dd, or null when not a valid date."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(ISO_DATE), head.try_cast("date"))


def written_date(text: Column) -> Column:
    """A valid calendar date written yyyy-MM-dd or yyyy/MM/dd, else null."""
    iso = F.when(text.rlike(ISO_DATE), text).when(text.rlike(SLASH_DATE), F.translate(text, "/", "-"))
    return F.try_to_date(iso, "yyyy-MM-dd")
