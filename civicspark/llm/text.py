"""Column helpers and table reading shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.session import table_path

# Words are separated by the ASCII white-space characters: space, tab, line feed, vertical tab,
# form feed and carriage return. ``bytes.split`` without arguments separates at exactly these.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table of the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def text_bytes(column: str | Column = "text") -> Column:
    """UTF-8 bytes of a text column; a missing text counts as an empty one."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column, F.lit("")).cast("binary")


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a fixed split that ignores row order."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
