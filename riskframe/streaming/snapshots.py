"""Output of streaming aggregations as a folder of changes, read as the newest row per key.

In update mode every micro-batch delivers the running totals of the keys that it touched.
They are appended under ``batch=<id>/``; nothing written before is read or rewritten, so a
batch costs as much as its changes, however large the output has become. Readers take each
key's row from the latest batch. A batch that is repeated after a failure adds the same
rows again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.tables import path_exists


def append_changes(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Add the rows that a micro-batch changed."""
    batch.write.mode("append").parquet(f"{folder}/batch={batch_id}")


def read_latest(spark: SparkSession, folder: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key (NULL is a key like any other); without a folder an empty table."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    changes = spark.read.schema(f"{schema}, batch bigint").parquet(folder)
    row = F.struct(*[c for c in changes.columns if c != "batch"])
    return changes.groupBy(*keys).agg(F.max_by(row, "batch").alias("newest")).select("newest.*")
