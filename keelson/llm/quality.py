"""Quality of texts on an ordinal scale by cumulative-link regression.

One set of weights over hashed text features gives each text a place on a line; ordered
thresholds cut the line into grades.  From both follow the probability of each grade, the
expected grade, and the probability of reaching a given grade, by which texts are selected.
The model is fitted with numpy on a bounded sample of rated texts and has a fixed size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.annotate import annotate
from keelson.llm.words import FIRST, eight_bytes, mix, slices, text_bytes, word_beginnings, word_spans

BUCKETS = 1 << 16
REPEATED = 0  # bucket of words that repeat the one before
RESULT = "struct<expected:double,tail:double>"

# what kind of byte: lower case, capital, digit, other scripts; punctuation stands for itself
KIND = np.arange(256, dtype=np.uint8)
KIND[0x61:0x7B], KIND[0x41:0x5B], KIND[0x30:0x3A], KIND[0x80:] = 0x61, 0x41, 0x30, 0x80


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket, value) of all features: whole words and their beginnings, the shapes of
    their first and last bytes, and repeats.  A value is the square root of the feature's share
    of its kind.  Text without blanks is read in overlapping pieces that cover all of it."""
    raw, at = text_bytes(texts)
    starts, ends, firsts = word_spans(raw, at)
    ends_size, text = np.minimum(ends - starts, 2), np.repeat(np.arange(len(at) - 1), np.diff(firsts))
    kinds = eight_bytes(KIND[raw])[1]
    shape = (kinds[starts] & FIRST[ends_size]) + ((kinds[ends - ends_size] & FIRST[ends_size]) << np.uint64(32))
    pieces, first_pieces = word_beginnings(texts, (4,))
    owner = np.repeat(np.arange(len(at) - 1), np.diff(first_pieces))
    again = np.flatnonzero((pieces[1:, -1] == pieces[:-1, -1]) & (owner[1:] == owner[:-1]))
    bucket = lambda x, salt: (mix(x + np.uint64(salt << 56)) >> np.uint64(48)).astype(np.int64)
    found = []
    for owners, buckets, firsts in ((text, bucket(shape, 2), firsts), (owner, bucket(pieces[:, 0], 1), first_pieces),
                                    (owner, bucket(pieces[:, 1], 3), first_pieces),
                                    (owner[again], np.full(len(again), REPEATED), first_pieces)):
        key, times = np.unique(owners * BUCKETS + buckets, return_counts=True)
        found.append((key // BUCKETS, key % BUCKETS, np.sqrt(times / np.diff(firsts)[key // BUCKETS])))
    return tuple(map(np.concatenate, zip(*found)))


def sample_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of many texts, found for a few at a time and kept in small numbers."""
    found, before = [], 0
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 1 << 20):
        text, bucket, value = features(part.column("text"))
        found.append(((text + before).astype(np.int32), bucket.astype(np.int32), value.astype(np.float32)))
        before += part.num_rows
    return tuple(map(np.concatenate, zip(*found))) if found else features(texts)


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # rising; one fewer than grades

    def places(self, texts: pa.Array) -> np.ndarray:
        text, bucket, value = features(texts)
        return np.bincount(text, self.weights[bucket] * value, len(texts))

    def reaches(self, places: np.ndarray) -> np.ndarray:
        """Probability of each grade from the second on, or a higher one."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - places[:, None], -30, 30)))


def fit(texts: pa.Array, grades: np.ndarray, steps: int = 150, rate: float = 0.3, decay: float = 1e-5) -> GradeModel:
    """Fit weights and thresholds by descent on the likelihood of the grades 0, 1, 2 ..."""
    top = max(1, int(grades.max(initial=0)))
    model = GradeModel(np.zeros(BUCKETS), np.linspace(-1.0, 1.0, top) if top > 1 else np.zeros(1))
    text, bucket, value = sample_features(texts)
    squares, limit_squares = np.full(BUCKETS, 1e-8), np.full(top, 1e-8)
    for _ in range(steps if len(texts) else 0):
        above = model.reaches(np.bincount(text, model.weights[bucket] * value, len(texts)))
        above = np.concatenate([np.ones((len(texts), 1)), above, np.zeros((len(texts), 1))], 1)
        slope, row = above * (1 - above), np.arange(len(texts))
        own = np.maximum(above[row, grades] - above[row, grades + 1], 1e-9)
        pull = (slope[row, grades] - slope[row, grades + 1]) / own / len(texts)
        gradient = decay * model.weights - np.bincount(bucket, pull[text] * value, BUCKETS)
        squares += gradient ** 2
        model.weights -= rate * gradient / np.sqrt(squares)
        limits = np.zeros(top + 2)
        np.add.at(limits, grades, slope[row, grades] / own / len(texts))
        np.add.at(limits, grades + 1, -slope[row, grades + 1] / own / len(texts))
        limit_squares += limits[1:-1] ** 2
        moved = model.thresholds - rate * limits[1:-1] / np.sqrt(limit_squares)
        model.thresholds = np.maximum.accumulate(moved + 1e-3 * np.arange(top))
    return model


def fit_grades(docs: DataFrame, ratings: DataFrame, rows_per_grade: int = 3000, longest: int = 20_000) -> GradeModel:
    """Fit a model to ``ratings`` (doc_id, grade from 0 on), on at most ``rows_per_grade``
    documents of each grade, chosen by a hash of their id.

    Rated documents longer than ``longest`` characters aren't used for fitting, so the
    sample has a size limit.  Rows with a null id, grade or text teach nothing; of several
    grades for one document the highest counts."""
    rated = ratings.filter("doc_id is not null and grade >= 0").groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
    top = rated.agg(F.max("grade")).first()[0] or 0
    chosen = None
    for grade in range(top + 1):
        part = rated.filter(F.col("grade") == grade).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_grade)
        chosen = part if chosen is None else chosen.unionByName(part)
    sample = (docs.filter(F.length("text") <= longest).select("doc_id", "text")
              .join(F.broadcast(chosen), "doc_id").toArrow().to_pandas())
    sample = sample.sort_values(["doc_id", "text"]).drop_duplicates("doc_id")
    texts, grades = pa.array(sample.text, pa.string()), sample.grade.to_numpy(np.int64)
    del sample  # the texts are held once
    return fit(texts, grades)


def grade_texts(docs: DataFrame, model: GradeModel, least_grade: int = 1, text_column: str = "text") -> DataFrame:
    """``docs`` with expected_grade, tail_probability (of ``least_grade`` or more) and selected.

    A text is selected when that is likelier than not.  A null text is graded like an empty
    one, which has no features.  All other columns stay."""
    kind = pa.struct([("expected", pa.float64()), ("tail", pa.float64())])

    def work(texts: pa.Array) -> pa.Array:
        above = model.reaches(model.places(texts))
        rows = zip(above.sum(1).tolist(), above[:, least_grade - 1].tolist())
        return pa.array([{"expected": e, "tail": t} for e, t in rows], kind)

    graded = annotate(docs, text_column, "graded text", RESULT, lambda: work)
    return graded.withColumns({
        "expected_grade": F.col("graded text")["expected"], "tail_probability": F.col("graded text")["tail"],
        "selected": F.col("graded text")["tail"] >= 0.5}).drop("graded text")
