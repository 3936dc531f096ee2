"""Toxicity of texts by a small convolutional network.

Every word is the sum of hashed embeddings of its beginnings and its whole; filters one, two and three
words wide slide over the whole text, and the strongest answer of each filter decides.
The network has a fixed size, so each task gets a copy.  It learns from all labelled rows: tasks
train copies on their own slices, and the copies are averaged.  The score that counts as toxic is
calibrated for each language; the language is told from the text itself."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.annotate import annotate, free_name
from keelson.llm.near_copies import likely
from keelson.llm.store import written
from keelson.llm.words import slices, word_beginnings

BEGINNINGS = (3, 4, 5, 6, 8)  # bytes
BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
TOGETHER = 200  # labelled texts that are scored at a time
SLICE = 4000  # labelled texts in a file; a copy of the network learns from one or two files
SLICE_WORDS = 1 << 22  # a slice with more words than this ends early
BLOCKS = 64  # into which the weights are cut to be averaged
STEPS = 50  # to which an answer of the network is rounded when limits are chosen, for each unit
GAP = 3  # empty words after each text, so that no filter spans two texts


def buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of each word, and for each text the number of its first word."""
    hashes, firsts = word_beginnings(texts, BEGINNINGS)
    return (hashes >> np.uint64(48)).astype(np.int32), firsts


@dataclass
class Network:
    """Weights; ``languages`` has for each bucket how typical it is of each language."""
    size: int = 8
    filters: int = 12
    seed: int = 1
    languages: np.ndarray | None = None
    limits: np.ndarray | None = None
    scale: float = 1.0
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    squares: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.weights = {"words": small(BUCKETS, self.size), "out": small(len(WIDTHS) * self.filters),
                        "bias": np.zeros(1, np.float32)}
        for w in WIDTHS:
            self.weights[f"filter{w}"] = small(w, self.size, self.filters) * 3
        self.squares = {k: np.full_like(v, 1e-6) for k, v in self.weights.items()}

    def state(self) -> np.ndarray:
        """All weights and their squared gradients in one row."""
        return np.concatenate([a.ravel() for part in (self.weights, self.squares) for a in part.values()])

    def restore(self, state: np.ndarray) -> None:
        for part in (self.weights, self.squares):
            for name, old in part.items():
                part[name], state = state[:old.size].reshape(old.shape).copy(), state[old.size:]

    def embed(self, rows: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embedded words with a gap after each text, and where each text begins."""
        text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        words = np.zeros((len(rows) + GAP * (len(firsts) - 1), self.size), np.float32)
        words[np.arange(len(rows)) + GAP * text] = sum(self.weights["words"][rows[:, k]] for k in range(rows.shape[1]))
        return words, firsts + GAP * np.arange(len(firsts))

    def answers(self, words: np.ndarray, width: int) -> np.ndarray:
        filters, total = self.weights[f"filter{width}"], len(words)
        out = words @ filters[0]
        for k in range(1, width):
            out[:total - k] += words[k:] @ filters[k]
        return out

    def logits(self, rows: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        if len(firsts) < 2:
            return np.zeros(0, np.float32)
        words, at = self.embed(rows, firsts)
        ends = at[1:] - GAP + 1  # a filter may begin at the first word of the gap
        cuts = np.stack([at[:-1], ends], 1).ravel()
        best = [np.maximum.reduceat(self.answers(words, w), cuts, axis=0)[::2] for w in WIDTHS]
        return np.maximum(np.concatenate(best, 1), 0) @ self.weights["out"] + self.weights["bias"]

    def language(self, rows: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The likeliest language of each text, as a number; 0 for a text without words."""
        total = np.concatenate([np.zeros((1, self.languages.shape[1])),
                                np.cumsum(self.languages[rows[:, 1]], 0, dtype=np.float64)])
        return (total[firsts[1:]] - total[firsts[:-1]]).argmax(1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, firsts = buckets(texts)
        limit = self.limits[self.language(rows, firsts)]
        return 1 / (1 + np.exp(-np.clip((self.logits(rows, firsts) - limit) * self.scale, -30, 30)))

    def learn(self, name: str, gradient: np.ndarray, at=slice(None), rate: float = 0.05) -> None:
        self.squares[name][at] += gradient ** 2
        self.weights[name][at] -= rate * gradient / np.sqrt(self.squares[name][at])

    def step(self, texts: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray) -> None:
        """One descent step; only the words under each filter's strongest answer get a share."""
        firsts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        words, at = self.embed(np.concatenate(texts), firsts)
        best, where = [], []
        for w in WIDTHS:
            out = self.answers(words, w)
            spot = np.stack([a + out[a:b - GAP + 1].argmax(0) for a, b in zip(at[:-1], at[1:])])
            best.append(out[spot, np.arange(self.filters)])
            where.append(spot)
        pooled = np.concatenate(best, 1)
        hidden = np.maximum(pooled, 0)
        logit = hidden @ self.weights["out"] + self.weights["bias"]
        error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic) * weight / len(texts)).astype(np.float32)
        back = error[:, None] * self.weights["out"] * (pooled > 0)
        self.learn("out", error @ hidden)
        self.learn("bias", error.sum(keepdims=True))
        text, shares = np.arange(len(texts))[:, None], np.zeros_like(words)
        touched = np.zeros(len(words), bool)
        for n, w in enumerate(WIDTHS):
            part, filters = back[:, n * self.filters:(n + 1) * self.filters], self.weights[f"filter{w}"]
            gradient = np.zeros_like(filters)
            for k in range(w):
                spot = where[n] + k
                gradient[k] = np.einsum("tfd,tf->df", words[spot], part)
                np.add.at(shares, spot.ravel(), (part[:, :, None] * filters[k].T[None]).reshape(-1, self.size))
                touched[spot.ravel()] = True
            self.learn(f"filter{w}", gradient)
        for t, rows in enumerate(texts):
            own = np.flatnonzero(touched[at[t]:at[t] + len(rows)])
            for k in range(rows.shape[1]):
                found, place = np.unique(rows[own, k], return_inverse=True)
                gradient = np.zeros((len(found), self.size), np.float32)
                np.add.at(gradient, place, shares[at[t] + own])
                self.learn("words", gradient, found)


def best_limit(logits: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The limit with the best F1 score, half-way between the values on either side.

    At each of ``logits`` there are so many ``texts``, of which so many are ``toxic``."""
    order = np.argsort(-logits, kind="stable")
    order = order[texts[order] > 0]
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(texts[order]) + toxic.sum())
    k = int(f1.argmax())
    low = logits[order[k + 1]] if k + 1 < len(order) else logits[order[k]] - 1
    return float(logits[order[k]] + low) / 2


def hashed_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], pd.DataFrame]]:
    """The hashed words of each text and the other columns, for a slice of the rows at a time."""
    split, rest, words = [], [], 0
    for batch in batches:
        for piece in slices(batch, "text", 1 << 20):
            rows, firsts = buckets(piece.column("text"))
            split += [rows[a:b].astype(np.uint16) for a, b in zip(firsts[:-1], firsts[1:])]
            rest.append(piece.select(["lang", "toxic", "kept"]).to_pandas())
            words += len(rows)
            if len(split) >= 2 * SLICE or words > SLICE_WORDS:
                yield split, pd.concat(rest, ignore_index=True)
                split, rest, words = [], [], 0
    if split:
        yield split, pd.concat(rest, ignore_index=True)


def in_blocks(values: np.ndarray, weight: int = 1) -> pa.RecordBatch:
    parts = np.array_split(values.astype(np.float32), BLOCKS)
    return pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array([weight] * BLOCKS, pa.int64()),
                                       pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "weight", "values"])


def added(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
          size: int) -> tuple[np.ndarray, np.ndarray]:
    """The weighted sum of all arrays of ``size`` numbers that ``work`` gives in blocks, and the
    weight of those that aren't zero at each place.  Each block is summed up in one task."""
    def run(batches):
        sums = {}
        for batch in batches:
            for block, weight, raw in zip(*(batch.column(n).to_pylist() for n in range(3))):
                values = np.frombuffer(raw, np.float32)
                total = sums.setdefault(block, np.zeros((2, len(values))))
                total[0] += values.astype(np.float64) * weight
                total[1] += (values != 0) * weight
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([t.tobytes() for t in sums.values()], pa.binary())],
                                         ["block", "sums"])

    blocks = rows.mapInArrow(work, "block int, weight long, values binary").repartition("block").mapInArrow(run, "block int, sums binary")
    found = [np.frombuffer(r.sums).reshape(2, -1) for r in sorted(blocks.collect(), key=lambda r: r.block)]
    return tuple(np.concatenate(found, 1)) if found else (np.zeros(size), np.zeros(size))


def language_words(rows: DataFrame, names: list[str]) -> np.ndarray:
    """How typical each bucket is of each language, from the words of all ``rows``."""
    def run(batches):
        counts = np.zeros(BUCKETS * len(names))
        for split, rest in hashed_slices(batches):
            language = np.repeat([names.index(x) for x in rest.lang], [len(t) for t in split])
            counts += np.bincount(np.concatenate(split)[:, 1].astype(int) * len(names) + language, minlength=len(counts))
        yield in_blocks(counts)

    counts = added(rows, run, BUCKETS * len(names))[0].reshape(BUCKETS, -1) + 0.1
    return np.log(counts / counts.sum(0)).astype(np.float32)


def learn_round(rows: DataFrame, network: Network, share: tuple[float, float], seed: int, epochs: int, batch: int = 32) -> None:
    """Let a copy of the network learn from each slice of ``rows``, then move every weight by
    the mean of its moves in the slices that moved it."""
    start = network.state()

    def run(batches):
        for split, rest in hashed_slices(batches):
            own, rng = Network(), np.random.default_rng(seed)
            own.restore(start)
            toxic, use = rest.toxic.to_numpy(np.float32), np.flatnonzero(~rest.kept)
            weight = np.where(toxic == 1, share[1], share[0])
            for _ in range(epochs):
                order = rng.permutation(use)
                for a in range(0, len(order), batch):
                    some = order[a:a + batch]
                    own.step([split[i] for i in some], toxic[some], weight[some])
            if len(use):
                yield in_blocks(own.state() - start, len(use))

    moves, weights = added(rows, run, len(start))
    network.restore((start + moves / np.maximum(weights, 1)).astype(np.float32))


def set_limits(rows: DataFrame, network: Network) -> None:
    """Set the limit of each language by the texts that the network hasn't learned from."""
    def run(batches):
        for split, rest in hashed_slices(batches):
            for a in range(0, len(split), TOGETHER):
                some, own = split[a:a + TOGETHER], rest[a:a + TOGETHER]
                words, firsts = np.concatenate(some), np.cumsum([0, *map(len, some)])
                step = np.round(np.clip(network.logits(words, firsts), -50, 50) * STEPS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(network.language(words, firsts), pa.int64()), pa.array(step),
                                                  pa.array(own.kept), pa.array(own.toxic, pa.int64())], ["told", "step", "kept", "toxic"])

    found = (rows.mapInArrow(run, "told long, step long, kept boolean, toxic long").groupBy("told", "step", "kept")
             .agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).toPandas())
    best = lambda own: best_limit(own.step.to_numpy() / STEPS, own.toxic.to_numpy(), own.texts.to_numpy())
    overall = best(found.groupby("step", as_index=False)[["texts", "toxic"]].sum())
    for n in range(len(network.limits)):
        own = found[(found.told == n) & found.kept]
        few = min(own.toxic.sum(), (own.texts - own.toxic).sum()) < 10
        network.limits[n] = overall if few else best(own)


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, rounds: int = 3, epochs: int = 2) -> Network:
    """Fit a network to ``labels.toxic`` on the whole texts of all labelled documents.

    Tasks learn from slices of the documents at the same time, and after each of the ``rounds``
    what they learned is put together; a slice is read ``epochs`` times a round.  Every fourth
    text is kept for the limits.

    ``learn`` says which ids may be learned from; rows with a null label, id or text teach
    nothing, and of repeated rows one does.  Without both toxic and other texts nothing can be
    learned, and every score is below one half."""
    able = labels.filter("doc_id is not null and toxic in (0, 1)").filter(F.lit(True) if learn is None else learn)
    able = able.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = likely(docs.filter("text is not null").withColumnRenamed("doc_id", "id"), able.select(F.col("doc_id").alias("id")))
    # one shuffle brings together the rows and the label of an id
    both = texts.select(F.col("id").alias("doc_id"), F.struct("text", F.coalesce("lang", F.lit("")).alias("lang")).alias("row")) \
        .unionByName(able, allowMissingColumns=True)
    rows = (both.repartition(max(1, -(-able.count() // SLICE)), "doc_id")
            .groupBy("doc_id").agg(F.min("row").alias("row"), F.max("toxic").alias("toxic"))
            .filter("row is not null and toxic is not null").sortWithinPartitions(F.xxhash64("doc_id"), "doc_id"))
    rows = written(rows.select("row.*", "toxic", (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 3).alias("kept")), "labelled-texts")

    counts = rows.groupBy("lang", "toxic").count().collect()
    of = [sum(r["count"] for r in counts if r.toxic == t) for t in (0, 1)]
    names = sorted({r.lang for r in counts} | {""})
    network = Network(languages=language_words(rows, names), limits=np.full(len(names), 30.0))
    if all(of):
        for n in range(rounds):
            learn_round(rows, network, tuple(0.5 * sum(of) / t for t in of), 7 + n, epochs)
        set_limits(rows, network)
    return network


def score_toxicity(docs: DataFrame, network: Network, text_column: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a toxicity between 0 and 1 for each whole text; 0.5 and more is toxic.

    A null text is scored like an empty one.  All columns stay."""
    def start():
        return lambda texts: pa.array(network.scores(texts), pa.float64())

    return annotate(docs, text_column, score, "double", start)


def without_toxic(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` without those whose text is likelier toxic than not.

    A null text is judged like an empty one, repeated rows are judged alike, and columns of any
    name pass through as they are."""
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, network, score=score).filter(F.col(score) < 0.5).drop(score)


def held_out(id_column: str = "doc_id", parts: int = 5) -> Column:
    """Whether a row is kept for tests: one of ``parts``, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == 0, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    network = fit_toxicity(docs, labels, ~held_out())
    return score_toxicity(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
