"""Size check to run before broadcasting any table that can grow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 128 * 2**20
BYTES_PER_HASHED_ROW = 48


def fits_in_broadcast(table: DataFrame) -> bool:
    """Return whether a staged table is small enough to broadcast, skipping the scan if it has too many rows."""
    remaining_bytes = MAX_BROADCAST_BYTES - table.count() * BYTES_PER_HASHED_ROW
    data_bytes = F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    return remaining_bytes >= 0 and table.agg(data_bytes).first()[0] <= remaining_bytes
