"""Extract customer profiles from the change feed.

A *profile write* is a record, under any store key, whose first entry contains a customer with an email
and a birthday. The *current profile* is the latest profile write per email. Emails are matched exactly.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridewatch import schemas
from stridewatch.functions.numbers import floor_to_multiple
from stridewatch.functions.payloads import parse_json_fields
from stridewatch.functions.times import parse_date
from stridewatch.operators.latest import get_latest_per_key
from stridewatch.records.changes import parse_envelopes, first_member

CUSTOMER_SET = "Customer"
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)


def is_complete() -> Column:
    """Check that the parsed email and birthday are non-null. Empty strings count as present."""
    return F.col("email").isNotNull() & F.col("birthDay").isNotNull()


def birth_year_text() -> Column:
    """Return ``birthYear`` as the feed publishes it: ``birthDay`` up to the first dash, unvalidated."""
    return F.substring_index("birthDay", "-", 1).alias("birthYear")


def birth_date() -> Column:
    """Parse the birthday; null unless it is a valid date after the placeholder and not after the write."""
    parsed_date = parse_date(F.col("birthDay"))
    is_plausible = (parsed_date > PLACEHOLDER_BIRTH_DATE) & (
        parsed_date <= F.col("record_time").cast("date")
    )
    return F.when(is_plausible, parsed_date).alias("birth_date")


def birth_decade() -> Column:
    """Round ``birth_year`` down to its decade, such as 1950."""
    return floor_to_multiple(F.col("birth_year"), 10).alias("birth_decade")


def with_customer_fields(df: DataFrame, member: Column) -> DataFrame:
    """Add the decoded ``member`` and its parsed customer fields. Missing fields are null."""
    # Skip plain-text members, which are common and trigger an expensive exception in the JSON parser.
    return _with_customer_fields_if(df, member, F.col("member").contains("{"))


def with_complete_customers(df: DataFrame, member: Column) -> DataFrame:
    """A faster ``with_customer_fields`` that may leave the fields of incomplete customers null."""
    # Most members are not customers. A complete customer must contain this field name, literal or escaped.
    member_text = F.col("member")
    return _with_customer_fields_if(
        df, member, member_text.contains("birthDay") | member_text.contains("\\u")
    )


def profile_writes(change_records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return all profile writes, including duplicates, with their log position and any ``extra_cols``."""
    return (
        with_complete_customers(
            parse_envelopes(change_records, "zSetEntries"), first_member()
        )
        .where(is_complete())
        .select(*schemas.LOG_ORDER, *extra_cols, *schemas.CUSTOMER.names)
    )


def get_current_profiles(change_records: DataFrame, *fields: str) -> DataFrame:
    """Return the latest write per email with its log position, ``birthDay`` and any additional ``fields``."""
    writes = profile_writes(change_records).select(
        "email", *schemas.LOG_ORDER, "birthDay", *fields
    )
    return get_latest_per_key(writes, ["email"], schemas.LOG_ORDER)


def birth_years(change_records: DataFrame) -> DataFrame:
    """Return the numeric ``birth_year`` of each ``customer`` whose current profile has a valid birth date."""
    return (
        get_current_profiles(change_records)
        .select(
            F.col("email").alias("customer"), F.year(birth_date()).alias("birth_year")
        )
        .where(F.col("birth_year").isNotNull())
    )


def _with_customer_fields_if(
    df: DataFrame, member: Column, should_parse: Column
) -> DataFrame:
    fields = parse_json_fields(F.when(should_parse, F.col("member")), schemas.CUSTOMER)
    return df.withColumn("member", member).select("*", fields)
