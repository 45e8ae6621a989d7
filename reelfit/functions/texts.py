"""Column expressions for parsing raw input lines, titles and genre lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "::"

# Captures the sign, integer part, fractional part and exponent. The mantissa must contain a digit.
_DECIMAL_PATTERN = (
    r"\A *([+-]?)(?=\.?[0-9])([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))? *\z"
)
_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
_MAX_LONG_DIGITS = 19


def split_fixed(line: Column, n_fields: int) -> list[Column]:
    """Split a line into exactly `n_fields` fields, padding with ''. The last gets the remainder."""
    fields = F.split(line, FIELD_SEPARATOR, n_fields)
    return [F.coalesce(F.get(fields, index), F.lit("")) for index in range(n_fields)]


def whole_number(text: Column) -> Column:
    """Parse text such as '7', ' 7.0 ' or '1e+05' as a 64-bit integer; null if it is not one.

    The decimal point is shifted with string operations, because casting through floating point
    would lose precision for ids above 2**53.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL_PATTERN, group) for group in range(1, 5)
    )
    raw_digits = F.concat(integer_part, fraction)
    digits = F.ltrim(raw_digits, F.lit("0"))
    significant = F.rtrim(digits, F.lit("0"))
    power = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    n_zeros = power - F.length(fraction) + F.length(digits) - F.length(significant)
    shifted = F.concat(sign, significant, F.repeat(F.lit("0"), n_zeros.cast("int")))
    return (
        F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))
        .when(raw_digits == "", None)
        .when(digits == "", 0)
        .when(n_zeros.between(0, _MAX_LONG_DIGITS), shifted.try_cast("long"))
    )


def genre_names(genres: Column) -> Column:
    """Split a '|'-delimited list into distinct non-empty names, preserving case and whitespace."""
    return F.array_remove(F.array_distinct(F.split(genres, r"\|")), "")


def release_year(title: Column) -> Column:
    """Extract the four-digit year in parentheses at the very end of a title; null if absent."""
    digits = F.regexp_extract(title, r"\(([0-9]{4})\)\z", 1)
    return F.nullif(digits, F.lit("")).cast("int")
