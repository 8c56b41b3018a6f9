"""Small numeric helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Null input yields null."""
    return F.abs(number) < math.inf


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return number - F.pmod(number, step)
