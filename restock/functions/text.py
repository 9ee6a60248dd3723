"""Derive keys from item codes and parse exported text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_replace,
    replace,
    substring,
    translate,
    trim,
    when,
)

BRAND_CODE_LENGTH = 4

# Date and number formats used in sales register exports.
_DAY_FIRST_DATE_PATTERN = r"\d\d?([-/.])\d\d?\1(?!0000)(?:\d{4}|\d\d)"
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
_DATE_PATTERN = (
    rf"\A(?:{_DAY_FIRST_DATE_PATTERN}|{_ISO_DATE_PATTERN})(?: {_TIME_PATTERN})?\z"
)
_NUMBER_PATTERN = r"\A *[+-]?\d+(?:\.\d+)? *\z"


def brand_code() -> Column:
    """Extract the brand prefix from ``item_code``."""
    return substring("item_code", 1, BRAND_CODE_LENGTH)


def sanitize_document_id(code: Column | str) -> Column:
    """Make a code safe as a document id by replacing ``/``, which would start a subcollection."""
    return replace(code, lit("/"), lit("-"))


def normalized_header(name: Column | str) -> Column:
    """Normalize a header to a snake_case column name: ``VAT 5% Rate`` becomes ``vat_5_rate``."""
    trimmed = regexp_replace(name, r"(?U)\A\s+|\s+\z", "")
    return regexp_replace(translate(lower(trimmed), " ", "_"), "[^a-z0-9_]", "")


def parse_day_first(text: Column) -> Column:
    """Parse a day-first or ISO date, with an optional time, as ``timestamp_ntz``. Invalid input yields null.

    Two-digit years are interpreted as 20xx.
    """
    text = trim(text)
    year_first = regexp_replace(text, r"\A(\d\d?)\D(\d\d?)\D(\d{4})", "$3-$2-$1")
    year_first = regexp_replace(year_first, r"\A(\d\d?)\D(\d\d?)\D(\d\d)", "20$3-$2-$1")
    return when(text.rlike(_DATE_PATTERN), year_first.try_cast("timestamp_ntz"))


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number as a double. Anything else, such as ``NaN`` or ``1,200``, yields null."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
