"""Explicit schemas for all inputs and payloads. Schemas are never inferred and all fields are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()


def struct_of(**fields: DataType) -> StructType:
    """Build a StructType from keyword arguments, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Table schemas. Timestamps are UTC, stored without a time zone.
TOPIC_RECORD = struct_of(
    record_offset=LongType(),
    partition_no=LongType(),
    record_time=TimestampNTZType(),
    record_key=BinaryType(),
    record_value=BinaryType(),
)
STEP = struct_of(step_id=LongType(), customer=TEXT, ts=TimestampNTZType())
SET_MEMBER = struct_of(set_key=TEXT, member=TEXT, score=DoubleType())
SET_WRITE = struct_of(
    write_id=LongType(),
    set_key=TEXT,
    entries=ArrayType(struct_of(member=TEXT, score=DoubleType())),
)
RANGE_REQUEST = struct_of(
    request_id=LongType(), set_key=TEXT, start_rank=LongType(), stop_rank=LongType()
)

# JSON payload schemas. Field names match the wire format.
ENTRY_LIST = ArrayType(struct_of(element=TEXT, score=TEXT))
ENVELOPE = struct_of(
    key=TEXT,
    value=TEXT,
    expiredType=TEXT,
    expiredValue=TEXT,
    existType=TEXT,
    ch=TEXT,
    incr=BooleanType(),
    zSetEntries=ENTRY_LIST,
)
BOTH_ENTRY_LISTS = struct_of(zSetEntries=ENTRY_LIST, zsetEntries=ENTRY_LIST)
CUSTOMER = struct_of(customerName=TEXT, email=TEXT, phone=TEXT, birthDay=TEXT)
RISK_EVENT = struct_of(customer=TEXT, score=TEXT, riskDate=TEXT)
FEED_ROW = struct_of(customer=TEXT, score=TEXT, email=TEXT, birthYear=TEXT)

# The unique key of a topic record, and the sort key that puts records in write order.
RECORD_ID = ("partition_no", "record_offset")
LOG_ORDER = ("record_time", *RECORD_ID)
LOG_POSITION_DDL = "record_time timestamp_ntz, partition_no long, record_offset long"
RAW_BYTES = ("record_key", "record_value")
