"""Streaming jobs over a folder of credit tables.

Each job streams one history table's files through its roll-up, runs until
every available file is processed (``availableNow``), and returns the
features read back from the published output. Progress (source offsets and
aggregation state) is saved in the folder ``run``: a job that is given the same
folder again continues where it left off and reads only new files. Without one,
a job starts afresh in a new folder under the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import checkpoint_root
from riskframe.sources.tables import read_table, table_path
from riskframe.streaming import rollups


def run_instalment_stream(spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int = rollups.FILES_PER_BATCH) -> DataFrame:
    """Process every available instalment file; return the current features."""
    schema = spark.read.option("recursiveFileLookup", "true").parquet(source).schema
    stream = rollups.file_stream(spark, source, schema, max_files)
    query = rollups.start(rollups.instalment_partials(stream), output, checkpoint)
    query.awaitTermination()
    return rollups.read_instalment_features(spark, output)


def run_bureau_balance_stream(
    spark: SparkSession, source: str, bureau: DataFrame, output: str, checkpoint: str, max_files: int = rollups.FILES_PER_BATCH
) -> DataFrame:
    """Process every available bureau-balance file; return the current features."""
    schema = spark.read.option("recursiveFileLookup", "true").parquet(source).schema
    stream = rollups.file_stream(spark, source, schema, max_files)
    query = rollups.start(rollups.bureau_balance_partials(stream, bureau), output, checkpoint)
    query.awaitTermination()
    return rollups.read_bureau_balance_features(spark, output)


def streaming_installment_features(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The instalment features of all files that have arrived; ``run`` names the folder to continue from."""
    run = run or f"{checkpoint_root(spark)}/streams/installment_features/{uuid.uuid4().hex}"
    return run_instalment_stream(
        spark, table_path(folder, "installments_payments"), f"{run}/output", f"{run}/checkpoint"
    )


def streaming_bureau_balance_features(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The bureau-balance features of all files that have arrived; ``run`` names the folder to continue from."""
    run = run or f"{checkpoint_root(spark)}/streams/bureau_balance_features/{uuid.uuid4().hex}"
    return run_bureau_balance_stream(
        spark,
        table_path(folder, "bureau_balance"),
        read_table(spark, folder, "bureau"),
        f"{run}/output",
        f"{run}/checkpoint",
    )
