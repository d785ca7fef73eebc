"""Score new applicants with a saved model, as a table or as a stream.

A scoring bundle holds everything that was learned from the labelled applicants: the
medians that fill gaps, the vocabularies of the text columns and the boosted trees. New
applicants get the features of the applicant matrix from their own row, their history and
the bundle alone, so a score depends neither on who else applies nor on when they do.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import models as mdl
from riskframe.plans import features as feat
from riskframe.session import checkpoint_root, materialize
from riskframe.sources.tables import path_exists, read_tables, table_path
from riskframe.streaming.rollups import FILES_PER_BATCH, file_stream

KEY, LABEL = "SK_ID_CURR", "TARGET"
SEED = 42


@dataclass
class ScoringBundle:
    """Fill values, input columns with their vocabularies, and the fitted model."""

    medians: dict[str, float]
    inputs: mdl.ModelInput
    model: mdl.BoostedTrees

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the bundle to a new folder."""
        if self.inputs.indexer is not None:
            self.inputs.indexer.write().save(f"{folder}/vocabularies")
        self.model.save(spark, f"{folder}/model")
        settings = {"medians": self.medians, "numeric": self.inputs.numeric, "text": self.inputs.text}
        spark.createDataFrame([(json.dumps(settings),)], "settings string").coalesce(1).write.text(f"{folder}/settings")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ScoringBundle:
        settings = json.loads(spark.read.text(f"{folder}/settings").first()[0])
        indexer = StringIndexerModel.load(f"{folder}/vocabularies") if settings["text"] else None
        inputs = mdl.ModelInput(settings["numeric"], settings["text"], indexer)
        return cls(settings["medians"], inputs, mdl.BoostedTrees.load(spark, f"{folder}/model"))

    def history(self, tables: dict[str, DataFrame]) -> DataFrame:
        """The history features of every applicant that has any, one row each."""
        first, *others = feat.history_blocks(tables, self.medians)
        for block in others:
            first = first.join(block, KEY, "full")
        return first

    def score(self, applicants: DataFrame, history: DataFrame) -> DataFrame:
        """``(SK_ID_CURR, score)`` for a table or a stream of applicants; labels unseen in training count as missing."""
        rows = feat.applicant_rows(applicants, self.medians).join(history, KEY, "left")
        return mdl.predict_proba(self.model, self.inputs.prepare(rows, KEY), self.inputs.features, [KEY])


def fit_bundle(tables: dict[str, DataFrame], preset: mdl.Preset = mdl.PRESETS["shallow"]) -> ScoringBundle:
    """Learn everything from the labelled applicants and the history tables."""
    train = tables["application_train"]
    labelled_only = tables | {"application_test": train.drop(LABEL).where(F.lit(False))}
    medians = feat.fill_medians(labelled_only).first().asDict()
    rows = feat.attach_features(feat.applicant_rows(train, medians), feat.history_blocks(tables, medians))
    rows = materialize(rows)
    inputs = mdl.model_input(rows, [c for c in rows.columns if c not in (KEY, LABEL)])
    model = mdl.fit_gbt(materialize(inputs.prepare(rows, KEY, LABEL)), inputs.features, preset, seed=SEED)
    return ScoringBundle(medians, inputs, model)


def score_stream(spark: SparkSession, source: str, history: DataFrame, bundle: ScoringBundle, run: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Score every applicant file of ``source`` that has not been scored yet; returns all scores written so far.

    ``run`` holds the progress and the output. Spark's file sink lists a batch's files only
    once the batch is complete, so a stopped and restarted stream neither loses nor repeats
    an applicant, and readers never see half a batch.
    """
    schema = spark.read.option("recursiveFileLookup", "true").parquet(source).schema
    scores = bundle.score(file_stream(spark, source, schema, max_files), history)
    writer = scores.writeStream.format("parquet").option("checkpointLocation", f"{run}/progress").trigger(availableNow=True)
    writer.start(f"{run}/scores").awaitTermination()
    return spark.read.schema(scores.schema).parquet(f"{run}/scores")


def streaming_applicant_scores(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Score the test applicants as they arrive: ``(SK_ID_CURR, score)``.

    The model is fitted once and saved; the stream only ever uses the saved copy. A job that
    is given the folder ``run`` of an earlier one goes on with its model and its progress.
    """
    tables = read_tables(spark, folder)
    run = run or f"{checkpoint_root(spark)}/streams/applicant_scores/{uuid.uuid4().hex}"
    if not path_exists(spark, f"{run}/bundle/settings/_SUCCESS"):
        fit_bundle(tables).save(spark, f"{run}/bundle")
    bundle = ScoringBundle.load(spark, f"{run}/bundle")
    # Every micro-batch joins the history, which is therefore worked out once.
    history = materialize(bundle.history(tables))
    return score_stream(spark, table_path(folder, "application_test"), history, bundle, run)
