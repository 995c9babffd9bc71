"""Helpers for passing input rows through a job without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    floor,
    getbit,
    lit,
    pmod,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    xxhash64,
)

ROW = "row"

_BITS_PER_KEY = 32
_PAGE_BITS = 2**15
_MOST_PAGES = 2**13


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def content_hash() -> Column:
    """Return the first 128 bits of the SHA-256 of ``text``, treating null as an empty string."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def pack_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack each row into a struct so its column names cannot collide with ``extra_cols``."""
    return df.select(
        struct("*").alias(ROW),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the ``pack_rows`` struct and append ``extra_cols``, replacing columns of the same name."""
    original_cols = [
        name for name in df.schema[ROW].dataType.names if name.lower() not in extra_cols
    ]
    return df.select(
        *(col(ROW)[name].alias(name) for name in original_cols), *extra_cols
    )


def split_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows that can skip the join shuffle.

    The filter is a broadcast bitmap of key hashes, capped at 32 MB. Beyond about eight million keys
    the false positive rate rises instead. With more keys than bits, the filter is not selective
    enough to be worth building, so all rows are returned as possible matches.
    """
    num_keys = keys_df.count()
    if num_keys > _MOST_PAGES * _PAGE_BITS:
        return df, df.limit(0)
    num_pages = min(num_keys * _BITS_PER_KEY // _PAGE_BITS + 1, _MOST_PAGES)
    position = pmod(xxhash64(key), lit(num_pages * _PAGE_BITS))
    page = floor(position / _PAGE_BITS)
    bit = (position % _PAGE_BITS).cast("int")
    bitmap = keys_df.groupBy(page.alias("page")).agg(
        bitmap_construct_agg(bit).alias("bits")
    )
    byte = conv(F.hex(substring("bits", shiftright(bit, 3) + 1, 1)), 16, 10).cast("int")
    is_set = (page == col("page")) & (getbit(byte, bit % 8) == 1)
    return df.join(broadcast(bitmap), is_set, "semi"), df.join(
        broadcast(bitmap), is_set, "anti"
    )
