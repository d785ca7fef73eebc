"""Pick rows by their number without a shuffle: one bit for every number travels to the tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_marked(rows: DataFrame, chosen: DataFrame, number: Column) -> DataFrame:
    """The rows whose ``number`` some row of ``chosen`` has too.

    Both tables have the columns that ``number`` is made of. Numbers should lie close
    together, as those of ``monotonically_increasing_id`` or a hash modulo the number of bits do:
    every stretch of 32,768 that holds one takes 4 KB.
    """
    stretch, bit = F.bitmap_bucket_number(number), F.bitmap_bit_position(number)
    marks = chosen.select(stretch.alias("_stretch"), bit.alias("_bit")).groupBy("_stretch").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = rows.withColumn("_stretch", stretch).join(F.broadcast(marks), "_stretch")
    return placed.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*[F.col(f"`{c}`") for c in rows.columns])
