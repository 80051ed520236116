"""Learn from labelled documents which texts are good, and score all of them.

Every text becomes a few statistics of its characters, words and repetitions.
Random Fourier features turn them into a space where a linear model acts like
kernel ridge regression with a Gaussian kernel.  Workers sum the model's normal
equations over their rows, and only these sums, of fixed size, reach the driver.
Isotonic regression on labelled rows that the fit did not use turns the ridge
scores into probabilities.

The labelled rows that are used are bounded by ``MOST_LABELLED``, taken by hash of
their key.  Every document is read once and scored, labelled or not.

Defined results: a null or empty text has all statistics 0 and a score as any
other.  Repeated rows get equal scores.  A document with contradictory labels is not
learned from.  If the rows to fit on, or to calibrate on, lack one kind of label, all
labelled rows serve both ends.  With a single kind of label, every score is the share of
good labels, or 0.5 without any.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.llm.storage import read_table
from aerotrace.llm.words import sequence_hashes, text_bytes, text_slices, word_hashes
from aerotrace.staging import keep

FOLDS = 5
MOST_LABELLED = 200_000
FEATURES = 256
BLOCK_WORDS = 200
RIDGE = 1e-3
BINS = 1000
GOOD = 0.3

# Bytes whose share of a text is a statistic each.
BYTE_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n",
               b".,;:", b"!?", b"#*$%&", b"|<>", bytes(range(128, 256)))
STATISTICS = len(BYTE_GROUPS) + 6


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS numbers per text."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    filled = np.flatnonzero(sizes)
    out = np.zeros((len(texts), STATISTICS))
    for column, group in enumerate(BYTE_GROUPS):
        member = np.zeros(256, np.int64)
        member[list(group)] = 1
        if len(filled):
            out[filled, column] = np.add.reduceat(member[data], offsets[filled]) / sizes[filled]
    owner, words = word_hashes(texts)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for row, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        count = end - begin
        if count:
            own = words[begin:end]
            runs = sequence_hashes(own, 5)
            # Distinct within each block, so that a text's length doesn't matter.
            distinct = sum(len(np.unique(own[at: at + BLOCK_WORDS])) for at in range(0, count, BLOCK_WORDS))
            out[row, len(BYTE_GROUPS):] = (
                np.log1p(count), np.log1p(sizes[row] / count),
                distinct / count, len(np.unique(own)) / count ** 0.8,
                np.count_nonzero(own[1:] == own[:-1]) / count, len(np.unique(runs)) / len(runs) if len(runs) else 1)
    return out


@dataclass
class Model:
    """Ridge weights over random Fourier features, with a calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    probability: np.ndarray | None = None

    @classmethod
    def untrained(cls, mean, scale, features: int = FEATURES, seed: int = 1) -> Model:
        random = np.random.default_rng(seed)
        directions = random.normal(size=(len(mean), features)) / np.sqrt(len(mean))
        return cls(mean, scale, directions, random.uniform(0, 2 * np.pi, features))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        angles = np.clip((statistics - self.mean) / self.scale, -8, 8) @ self.directions + self.phases
        return np.hstack([np.sqrt(2 / len(self.phases)) * np.cos(angles), np.ones((len(statistics), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.score(statistics), self.raw, self.probability)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to ``values`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, size = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += size
    return np.repeat([block[0] for block in blocks], [int(block[2]) for block in blocks])


def as_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_model(rows: DataFrame) -> Model | None:
    """Fit on ``rows`` (``statistics``, ``good`` 0.0/1.0, ``calibrate`` boolean);
    None if they lack one kind of label."""
    kinds = {(row["calibrate"], row["good"]) for row in rows.select("calibrate", "good").distinct().collect()}
    if len({good for _, good in kinds}) < 2:
        return None
    both = len(kinds) == 4
    fitting, calibrating = (rows.where("not calibrate"), rows.where("calibrate")) if both else (rows, rows)

    def sums(function):
        """Partition-wise sums of ``function(statistics, good)``, added up."""
        def add(batches):
            total = sum(function(as_matrix(batch["statistics"]), batch["good"].to_numpy())
                        for batch in batches if len(batch))
            if not np.isscalar(total):
                yield pa.RecordBatch.from_pydict({"total": [total.ravel()]})
        return sum(np.array(row["total"]) for row in fitting.mapInArrow(add, "total array<double>").toLocalIterator())

    moments = sums(lambda x, _: np.stack([np.full(x.shape[1], float(len(x))), x.sum(0), (x * x).sum(0)])).reshape(3, -1)
    mean = moments[1] / moments[0]
    scale = np.sqrt(np.maximum(moments[2] / moments[0] - mean ** 2, 0)) + 1e-3
    model = Model.untrained(mean, scale)

    def equations(x, y):
        z = model.features(x)
        return z.T @ np.column_stack([z, y])

    normal = sums(equations).reshape(FEATURES + 1, FEATURES + 2)
    penalty = RIDGE * moments[0, 0] * np.eye(FEATURES + 1)
    penalty[-1, -1] = 0
    model.weights = np.linalg.solve(normal[:, :-1] + penalty / FEATURES, normal[:, -1])

    def histogram(batches):
        for batch in batches:
            raw = np.clip(model.score(as_matrix(batch["statistics"])), -0.5, 1.5)
            yield pa.RecordBatch.from_pydict({"bin": ((raw + 0.5) * BINS / 2).astype(np.int64), "good": batch["good"]})

    held = (calibrating.mapInArrow(histogram, "bin long, good double").groupBy("bin")
            .agg(F.count("*").alias("rows"), F.avg("good").alias("good")).orderBy("bin").collect())
    # One good and one bad row at the ends keep probabilities off 0 and 1.
    bins = np.array([-1, *(row["bin"] for row in held), BINS + 1])
    shares = np.array([0, *(row["good"] for row in held), 1.0])
    rises = isotonic(shares, np.array([1, *(row["rows"] for row in held), 1]))
    model.raw = (bins + 0.5) * 2 / BINS - 0.5
    # A slight slope inside level stretches keeps the order of the ridge scores.
    model.probability = 0.998 * rises + 0.002 * np.linspace(0, 1, len(rises))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", most_labelled: int = MOST_LABELLED) -> DataFrame:
    """``key``, ``held_out`` (never learned from) and ``score`` of every document."""
    kind = docs.schema[key].dataType.simpleString()

    def describe(batches):
        for batch in batches:
            for part in text_slices(batch, text):
                statistics = text_statistics(part.column(text))
                yield pa.RecordBatch.from_arrays([part.column(key), pa.array(list(statistics), pa.list_(pa.float64()))],
                                                 [key, "statistics"])

    described = docs.select(key, text).mapInArrow(describe, f"`{key}` {kind}, statistics array<double>")
    fold = F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS
    described = keep(described, "statistics").withColumn("fold", F.coalesce(fold, F.lit(0)))

    known = labels.select(key, F.col(label).cast("double").alias("good")).where("good is not null")
    known = known.groupBy(key).agg(F.min("good").alias("good"), F.max("good").alias("most")).where("good = most")
    known = described.where("fold <> 0").join(known.drop("most"), key)
    share = min(1.0, most_labelled / max(1, known.count()))
    sampled = F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20))
    rows = keep(known.where(sampled).select("statistics", "good", (F.col("fold") == 1).alias("calibrate"))
                .repartition(16), "labelled")
    model = fit_model(rows)
    if model is None:
        mean = rows.agg(F.avg("good")).first()[0]
        return described.select(key, (F.col("fold") == 0).alias("held_out"),
                                F.lit(0.5 if mean is None else mean).alias("score"))

    def predict(batches):
        for batch in batches:
            score = model.predict(as_matrix(batch["statistics"]))
            yield pa.RecordBatch.from_arrays(
                [batch[key], batch["held_out"], pa.array(score)], [key, "held_out", "score"])

    return described.select(key, (F.col("fold") == 0).alias("held_out"), "statistics").mapInArrow(
        predict, f"`{key}` {kind}, held_out boolean, score double")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, and whether to predict so."""
    scores = score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
