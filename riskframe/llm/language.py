"""Language identification with averaged subword embeddings and a linear softmax.

A text is the mean of the embeddings of its hashed byte n-grams; a linear layer gives
one score per language. Both are trained together by stochastic gradient descent in
numpy on a bounded sample of labelled texts. As everything after the hashing is linear,
the trained embeddings and the layer collapse into one table of scores per n-gram, and a
text costs one look-up per n-gram.

Scores are calibrated on texts kept out of the training: one temperature makes the
stated probability agree with the observed accuracy. A text whose best language is more
likely wrong than right is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.textscan import LOWER_CASE, MULTIPLIER, U64, hand_over_texts, slices

SIZES = (2, 3, 4)  # bytes per n-gram
BUCKET_BITS = 15
DIMENSION = 16
UNKNOWN = "und"
# Characters with the Unicode property of letters (category L).
LETTER_PATTERN = r"\p{L}"


def ngram_buckets(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte; digits and ASCII signs count as one symbol."""
    n = max(0, len(data) - size + 1)
    folded = FOLD[data].astype(U64)
    value = np.full(n, size, U64)
    for k in range(size):
        value = (value << U64(8)) | folded[k : k + n]
    return ((value * MULTIPLIER) >> U64(64 - BUCKET_BITS)).astype(np.int32)


FOLD = LOWER_CASE.copy()
FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


@dataclass
class LanguageModel:
    """A trained model: the languages, their scores per n-gram bucket, and the calibration."""

    languages: list[str]
    table: np.ndarray  # (buckets, languages)
    temperature: float = 1.0
    least_score: float = 0.5

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean score per text and language over all n-grams of the whole text."""
        totals = np.zeros((len(offsets) - 1, len(self.languages)))
        number = np.zeros(len(offsets) - 1)
        for size in SIZES:
            buckets = ngram_buckets(data, size)
            starts = np.minimum(offsets[:-1], len(buckets))
            ends = np.clip(offsets[1:] - size + 1, starts, len(buckets))
            for k in range(len(self.languages)):
                running = np.concatenate([[0.0], np.cumsum(self.table[:, k][buckets])])
                totals[:, k] += running[ends] - running[starts]
            number += ends - starts
        return totals / np.maximum(number, 1)[:, None]

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = logits / self.temperature
        scores = np.exp(scaled - scaled.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def _features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text, np.uint8)
    buckets, counts = np.unique(np.concatenate([ngram_buckets(data, s) for s in SIZES]), return_counts=True)
    return buckets, counts / max(1, counts.sum())


def train(texts: list[bytes], labels: list[str], epochs: int = 3, rate: float = 0.1, seed: int = 1) -> LanguageModel:
    """Fit embeddings and softmax; every tenth text is kept out to set the temperature.

    Each text is seen whole and as a random passage of 20 to 200 bytes, so that short
    texts are known too.
    """
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSION))
    layer = np.zeros((DIMENSION, len(languages)))
    index = {name: k for k, name in enumerate(languages)}

    def passage(text: bytes) -> bytes:
        start = random.integers(0, max(1, len(text) - 20))
        return text[start : start + random.integers(20, 200)]

    kept_out = [k for k in range(len(texts)) if k % 10 == 9]
    examples = [(_features(part), index[label]) for k, (text, label) in enumerate(zip(texts, labels, strict=True)) if k % 10 != 9 for part in (text, passage(text))]
    steps, step = max(1, epochs * len(examples)), 0
    for _ in range(epochs):
        for k in random.permutation(len(examples)):
            (buckets, weight), label = examples[k]
            now = rate * (1 - step / steps)
            step += 1
            if not len(buckets):
                continue
            mean = weight @ embedding[buckets]
            score = mean @ layer
            error = np.exp(score - score.max())
            error /= error.sum()
            error[label] -= 1
            back = layer @ error
            layer -= now * np.outer(mean, error)
            embedding[buckets] -= now * np.outer(weight * len(buckets), back)
    model = LanguageModel(languages, (embedding @ layer).astype(np.float64))

    checks = [(part, index[labels[k]]) for k in kept_out for part in (texts[k], passage(texts[k]))]
    if checks:
        offsets = np.concatenate([[0], np.cumsum([len(p) for p, _ in checks])])
        logits = model.logits(np.frombuffer(b"".join(p for p, _ in checks), np.uint8), offsets)
        truth = np.array([label for _, label in checks])

        doubt = 1 / (len(truth) + 2)  # without an error in n checks, one in n + 2 is still to be expected

        def loss(temperature: float) -> float:
            model.temperature = temperature
            logs = np.log(np.maximum(model.probabilities(logits), 1e-300))
            right = logs[np.arange(len(truth)), truth]
            return -((1 - doubt) * right + doubt * (logs.sum(axis=1) - right) / max(1, len(languages) - 1)).mean()

        model.temperature = min(2.0 ** np.arange(-6, 6.5, 0.5), key=loss)
    return model


def labelled_sample(labelled: DataFrame, per_language: int) -> tuple[list[bytes], list[str]]:
    """Whole texts with their language: about ``per_language`` of each, chosen by a hash of the text.

    Copies of a text count once. The chance to be taken follows from the number of different
    texts of each language, so rare languages are taken in full. Never more than twice the
    intended number is collected of any language.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r.lang: r.texts for r in labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not counts:
        return [], []
    chance = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1 << 20)) / float(1 << 20)
    rows = labelled.select("text", "lang", draw.alias("draw")).where(F.col("draw") < chance[F.col("lang")])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    rows = rows.distinct().withColumn("place", place).where(F.col("place") <= 2 * per_language).orderBy("draw", "text", "lang").collect()
    return [r.text.encode() for r in rows], [r.lang for r in rows]


def train_language_model(labelled: DataFrame, per_language: int = 300, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Train on a sample of labelled texts; None if no row has both a text and a language."""
    texts, labels = labelled_sample(labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")), per_language)
    return train(texts, labels) if texts else None


def identify_language(documents: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_accepted`` to every row, judged by its whole text.

    A NULL text or one without a letter is ``und`` with score 0 and not accepted; so is
    every text if there is no model. Other texts get the best language and its
    calibrated probability; they are accepted from ``model.least_score`` on. Columns of
    the same names are replaced.
    """

    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            names, scores = [], []
            for _, _, data, offsets in slices(column):
                chances = model.probabilities(model.logits(data, offsets))
                best = chances.argmax(axis=1)
                names += [model.languages[k] for k in best]
                scores.append(chances[np.arange(len(best)), best])
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))], ["lang", "score"])

    hand_over_texts(documents.sparkSession)
    has_letter = F.coalesce(F.col(text).rlike(LETTER_PATTERN), F.lit(False))
    columns = [F.col(c) for c in documents.columns if c not in ("lang_pred", "score", "lang_accepted")]
    if model is None:
        return documents.select(*columns, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("lang_accepted"))
    judge = F.arrow_udf(judged, "lang string, score double")
    found = documents.select(*columns, has_letter.alias("_letter"), judge(F.col(text)).alias("_found"))
    score = F.when(F.col("_letter"), F.col("_found.score")).otherwise(0.0)
    names = [F.col(c) for c in found.columns if c not in ("_letter", "_found")]
    return found.select(
        *names,
        F.when(F.col("_letter"), F.col("_found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        score.alias("score"),
        (F.col("_letter") & (score >= model.least_score)).alias("lang_accepted"),
    )
