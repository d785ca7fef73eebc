"""Streaming roll-ups equal the batch roll-ups, across batches, order and restarts."""

import tempfile

from pyspark.sql import functions as F

from compare import assert_same
from riskframe.plans import features as feat
from riskframe.plans import streaming_jobs as sj
from riskframe.sources.tables import read_table
from riskframe.streaming import snapshots


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files, reversed order of a hash so arrival is shuffled."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.parquet(f"{folder}/part-{parts - i:03d}")


def test_instalment_stream_with_restart(spark, sf0001):
    inst = read_table(spark, sf0001, "installments_payments")
    run = tempfile.mkdtemp(prefix="riskframe-stream-test-")
    src = f"{run}/source"
    split_into_files(inst.where(F.col("SK_ID_CURR") % 2 == 0), f"{src}/first", 3)
    first = sj.run_instalment_stream(spark, f"{src}/first", f"{run}/out", f"{run}/ckpt", max_files=1)
    assert first.count() > 0
    # The other rows arrive later as new files; the query restarts from its saved progress.
    split_into_files(inst.where(F.col("SK_ID_CURR") % 2 == 1), f"{src}/first/later", 2)
    sj.run_instalment_stream(spark, f"{src}/first", f"{run}/out", f"{run}/ckpt", max_files=1)
    again = sj.run_instalment_stream(spark, f"{src}/first", f"{run}/out", f"{run}/ckpt", max_files=1)
    expected = feat.installment_features(inst).toPandas()
    assert_same(again, expected, ["SK_ID_CURR"], rel=1e-9)


def test_bureau_balance_stream(spark, sf0001):
    bb = read_table(spark, sf0001, "bureau_balance")
    bureau = read_table(spark, sf0001, "bureau")
    run = tempfile.mkdtemp(prefix="riskframe-stream-test-")
    split_into_files(bb, f"{run}/source", 4)
    got = sj.run_bureau_balance_stream(spark, f"{run}/source", bureau, f"{run}/out", f"{run}/ckpt", max_files=1)
    expected = feat.bureau_balance_features(bb, bureau).toPandas()
    assert_same(got, expected, ["SK_ID_CURR"], rel=1e-9)


def test_job_continues_from_a_named_run(spark, sf0001):
    inst = read_table(spark, sf0001, "installments_payments")
    folder = tempfile.mkdtemp(prefix="riskframe-stream-test-")
    source = f"{folder}/installments_payments.parquet"
    early = F.pmod(F.xxhash64("NUM_INSTALMENT_NUMBER"), F.lit(2)) == 0
    split_into_files(inst.where(early), f"{source}/early", 2)
    sj.streaming_installment_features(spark, folder, run=f"{folder}/run")
    split_into_files(inst.where(~early), f"{source}/late", 2)
    got = sj.streaming_installment_features(spark, folder, run=f"{folder}/run")
    assert_same(got, feat.installment_features(inst).toPandas(), ["SK_ID_CURR"], rel=1e-9)
    batches = spark.read.parquet(f"{folder}/run/output").select("batch").distinct().count()
    assert batches == 2  # the second call read only the late files


def test_latest_row_wins_also_for_null_keys_and_repeated_batches(spark):
    folder = tempfile.mkdtemp(prefix="riskframe-stream-test-") + "/output"
    schema = "a long, b long, total long"
    assert snapshots.read_latest(spark, folder, schema, ["a", "b"]).count() == 0
    for batch_id, rows in ((0, [(1, None, 5), (2, 2, 1)]), (1, [(1, None, 9)]), (1, [(1, None, 9)])):
        snapshots.append_changes(spark.createDataFrame(rows, schema), batch_id, folder)
    assert sorted(map(tuple, snapshots.read_latest(spark, folder, schema, ["a", "b"]).collect())) == [(1, None, 9), (2, 2, 1)]
