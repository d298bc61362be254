"""Parse percentages and fees from free-text model output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unsigned number with an optional decimal point or comma. The quantifiers are possessive so
# that a pattern built on it cannot backtrack and match only part of a number.
NUMBER_PATTERN = r"[0-9]++(?:[.,][0-9]++)?+"

# Percent markers used in calls and replies: the sign and the Russian word.
PERCENT_SIGN = "%"
PERCENT_WORD = "процент"

_BARE_NUMBER_OR_RANGE = rf"\A *{NUMBER_PATTERN} *(?:- *{NUMBER_PATTERN} *)?\z"

# Matches a percent marker directly after a number, or at the end of the range the number starts.
_PERCENT_SUFFIX = (
    rf"(?: *(?:[-–—]|до) *{NUMBER_PATTERN})? *(?:{PERCENT_SIGN}|{PERCENT_WORD})"
)

_THOUSANDS_SEPARATORS = " \N{NO-BREAK SPACE}"


def is_finite(number: Column) -> Column:
    """Return whether a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def extract_numbers(text: Column) -> Column:
    """Extract all numbers from the text as strings, in order of appearance."""
    return F.regexp_extract_all(text, F.lit(NUMBER_PATTERN), 0)


def contains_percentage(text: Column) -> Column:
    """Return whether the text contains a digit followed by a percent marker."""
    return _contains_percent_marker(text) & text.rlike(
        f"[0-9] *(?:{PERCENT_SIGN}|{PERCENT_WORD})"
    )


def parse_commission_percent(text: Column) -> Column:
    """Parse a commission percentage: a single number or the mean of two, otherwise null.

    Requires a percent marker or a bare number or range, so "850 руб." is not parsed as 850%.
    Signs are ignored, and any two numbers are treated as a range, even in "1% + 300 руб.".
    """
    numbers = extract_numbers(text)
    first = _to_double(F.get(numbers, 0))
    second = _to_double(F.get(numbers, 1))
    count = F.array_size(numbers)
    value = F.when(count == 1, first).when(count == 2, (first + second) / 2)
    return F.when(
        _contains_percent_marker(text) | text.rlike(_BARE_NUMBER_OR_RANGE), value
    )


def extract_percentages(text: Column) -> Column:
    """Extract percentages from the text; return an empty array if it has more than two numbers.

    A number is a percentage if a percent marker follows it or the range it starts, or if the text
    is a bare number or range. Unlike ``parse_commission_percent``, this excludes the flat fee in
    "1% + 300 руб.".
    """
    # Other numbers are matched too, yielding '', so that no match starts inside one of them.
    matches = F.regexp_extract_all(
        text, F.lit(f"({NUMBER_PATTERN})(?={_PERCENT_SUFFIX})|{NUMBER_PATTERN}"), 1
    )
    percentages = (
        F.when(text.rlike(_BARE_NUMBER_OR_RANGE), extract_numbers(text))
        .when(F.array_size(matches) <= 2, F.array_remove(matches, ""))
        .otherwise(F.array())
    )
    return F.transform(percentages, _to_double)


def parse_fee_percent(text: Column) -> Column:
    """Return the first number in the fee text that is followed by a percent sign."""
    terms = F.filter(_extract_fee_terms(text), lambda term: term.endswith(PERCENT_SIGN))
    return _to_double(F.rtrim(F.get(terms, 0), F.lit(PERCENT_SIGN)))


def parse_fee_amount(text: Column) -> Column:
    """Return the first number in the fee text that is not followed by a percent sign."""
    terms = F.filter(
        _extract_fee_terms(text), lambda term: ~term.endswith(PERCENT_SIGN)
    )
    return _to_double(F.get(terms, 0))


def _extract_fee_terms(text: Column) -> Column:
    cleaned_text = F.translate(text, _THOUSANDS_SEPARATORS, "")
    return F.regexp_extract_all(
        cleaned_text, F.lit(f"{NUMBER_PATTERN}{PERCENT_SIGN}?"), 0
    )


def _contains_percent_marker(text: Column) -> Column:
    return text.contains(PERCENT_SIGN) | text.contains(PERCENT_WORD)


def _to_double(number: Column) -> Column:
    return F.replace(number, F.lit(","), F.lit(".")).try_cast("double")
