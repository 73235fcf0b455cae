"""Small aggregate expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, shiftleft, shiftright

_LOW_BITS = 32


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that meet the condition."""
    return count_if(condition) / count("*")


def pack_pair(high: Column, low: Column) -> Column:
    """Pack a pair into one bigint, preserving sort order. Requires ``0 <= high < 2**31`` and ``0 <= low < 2**32``."""
    return shiftleft(high.cast("bigint"), _LOW_BITS) + low


def unpack_pair(packed: Column) -> tuple[Column, Column]:
    return shiftright(packed, _LOW_BITS), packed.bitwiseAND(2**_LOW_BITS - 1)


def max_pair(high: Column, low: Column) -> tuple[Column, Column]:
    """Return a group's maximum pair. Uses hash aggregation, whereas ``max(struct(...))`` would sort the input."""
    return unpack_pair(F.max(pack_pair(high, low)))
