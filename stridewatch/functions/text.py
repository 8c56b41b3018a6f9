"""String helpers for UTF-8 and base64 conversion, number parsing, normalization and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridewatch.functions.numbers import is_finite

_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_PHONE_NUMBER_PATTERN = r"\A(?!0{10})[0-9]{10}\z"
_EMAIL_PATTERN = r"\A[^@ \t\r\n]+@[^@ \t\r\n]+\z"


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def decode_base64(text: Column) -> Column:
    """Decode base64 to a string, or null if invalid. Padding is optional and whitespace is ignored."""
    base64 = F.lit("base64")
    # Spark already ignores whitespace except around the padding, so few values need stripping.
    stripped = F.regexp_replace(text, r"\s", "")
    return decode_utf8(
        F.coalesce(F.try_to_binary(text, base64), F.try_to_binary(stripped, base64))
    )


def encode_base64(text: Column) -> Column:
    """Encode the text's UTF-8 bytes as padded base64 without line breaks."""
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"))


def as_number(text: Column) -> Column:
    """Parse the whole string as a finite decimal number, or null if invalid. Negative zero becomes zero."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number + 0.0)


def folded(text: Column) -> Column:
    """Trim leading and trailing spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def is_email(text: Column) -> Column:
    """Check whether the text has exactly one ``@``, a non-empty local part and domain, and no whitespace."""
    return text.rlike(_EMAIL_PATTERN)


def is_phone_number(text: Column) -> Column:
    """Check whether the text is exactly ten digits that are not all zero."""
    return text.rlike(_PHONE_NUMBER_PATTERN)


def phone_number(text: Column) -> Column:
    """Strip non-digits and return the result if it is a valid phone number, otherwise null."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(is_phone_number(digits), digits)
