"""A hierarchical Pitman-Yor language model over the words of a corpus.

The words that follow a word are customers of that word's restaurant; its tables are
customers of the restaurant of all words, which all others share as their parent.  A text
begins after an end.  Gibbs sweeps seat the customers anew, and the last seating is drawn
several times and averaged.

Every pair of neighbours is counted, so what is known of word order grows with the corpus.
Counts and seatings are tables; pairs are seated in parallel, as in one sweep each depends
only on the tables of its context and of the parent.  A pair seen once has one table.  The
most frequent words and pairs are also known to every task, which saves moving most rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import packing
from keelson.llm.store import written
from keelson.llm.words import hashed_words, mix, slices

DISHES = 1 << 20  # frequent words that every task knows
PAIRS = 1 << 20  # frequent pairs that every task knows
END = np.uint64(0x2545F4914F6CDD1D)  # stands for the end of a text
RARE_PAIR, RARE_WORD = np.uint64(2 << 62), np.uint64(3 << 62)  # first bits of their keys
PAIR = "context long, word long, count long, tables double"
PART = 1 << 20  # tokens whose pairs are counted in one part
RANGE = 1 << 16  # frequent words whose sums are added up together
SLICE = 12 << 20  # bytes of text handled at once
STRENGTH = 1.0  # concentration of all restaurants
SWEEPS, DRAWS = 8, 5


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text with an end after them, and where each text begins."""
    words, firsts = hashed_words(texts)
    return np.insert(words, firsts[1:], END), firsts + np.arange(len(firsts))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, count): how often each token occurs; a word is its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                words, times = np.unique(tokens(part.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("count"))


@dataclass
class Shortlist:
    """The frequent words: sorted hashes, and of each its rank by count."""
    words: np.ndarray
    ranks: np.ndarray
    parts: int  # in which pairs are counted
    find: Callable[[np.ndarray], np.ndarray] | None = None

    def dishes(self, words: np.ndarray) -> np.ndarray:
        """The rank of each word; rare words have the number after the last."""
        if self.find is None:
            self.find = packing.finder(self.words)
        return np.append(self.ranks, len(self.words))[self.find(words)]

    def codes(self, words: np.ndarray, dishes: np.ndarray | None = None) -> np.ndarray:
        """The rank of each frequent word, the hash of each rare one as a negative number."""
        found = self.dishes(words) if dishes is None else dishes
        return np.where(found < len(self.words), found, words.view(np.int64) | np.iinfo(np.int64).min)

    def __reduce__(self) -> tuple:
        return Shortlist.restored, (packing.Columns((self.words, self.ranks)), self.parts)

    @classmethod
    def restored(cls, columns: packing.Columns, parts: int) -> Shortlist:
        return cls(*columns, parts)

    def contexts(self, codes: np.ndarray) -> np.ndarray:
        """The word before each one; that of a text's first word is the end of another."""
        return np.concatenate([self.codes(np.array([END])), codes[:-1]])


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A number for each pair: of frequent words their ranks, else a hash."""
    hashed = mix(contexts.view(np.uint64) + np.uint64(1)) + words.view(np.uint64)
    return np.where((contexts < 0) | (words < 0), hashed >> np.uint64(2) | RARE_PAIR, (contexts << 32 | words).view(np.uint64))


def word_keys(codes: np.ndarray) -> np.ndarray:
    """A number for each rare word that no pair has."""
    return codes.view(np.uint64) | RARE_WORD


def pair_counts(docs: DataFrame, shortlist: Shortlist) -> DataFrame:
    """How often each word follows each other one: blocks of context, word, count and tables (one).

    ``near`` blocks have pairs of frequent words, ``again`` blocks those seen more than once."""
    parts = shortlist.parts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                codes = shortlist.codes(tokens(part.column("text"))[0])
                contexts = shortlist.contexts(codes)
                keys, at, times = np.unique(pair_keys(contexts, codes), return_index=True, return_counts=True)
                yield packing.deal(keys, parts, contexts[at], codes[at], times)

    def add(found: pa.Table) -> pa.Table:
        context, word, times = packing.together(found, 3)
        keys = pair_keys(context, word)
        order = np.argsort(keys)
        starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        context, word, count = context[order[starts]], word[order[starts]], np.add.reduceat(times[order], starts)
        near, again = (context >= 0) & (word >= 0), count > 1
        kinds = [(n, a) for n in (False, True) for a in (False, True)]
        chosen = [np.flatnonzero((near == n) & (again == a)) for n, a in kinds]
        blocks = packing.batch([found["part"][0].as_py()] * 4, [(context[c], word[c], count[c], np.ones(len(c))) for c in chosen])
        return pa.Table.from_arrays([*blocks.columns, *(pa.array(k) for k in zip(*kinds))], [*blocks.schema.names, "near", "again"])

    return (docs.select("text").mapInArrow(run, packing.BLOCKS).groupBy("part")
            .applyInArrow(add, f"{packing.BLOCKS}, near boolean, again boolean").filter("size > 0"))


def pair_rows(pairs: DataFrame) -> DataFrame:
    """(context, word, count, tables) of each pair in blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, (context, word, count, tables) in packing.blocks(batch, 4):
                yield pa.RecordBatch.from_arrays([*map(pa.array, (context, word, count, tables.view(float)))],
                                                 ["context", "word", "count", "tables"])

    return pairs.select("part", "size", "data").mapInArrow(run, PAIR)


def pair_sizes(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The different counts of pairs in falling order, and how many pairs have each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, columns in packing.blocks(batch, 4):
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(columns[2], return_counts=True))], ["count", "n"])

    found = (pairs.select("part", "size", "data").mapInArrow(run, "count long, n long").groupBy("count")
             .agg(F.sum("n").alias("pairs")).orderBy(F.desc("count")).toArrow())
    return found["count"].to_numpy(), found["pairs"].to_numpy()


def discount(counts: np.ndarray, times: np.ndarray | int = 1) -> float:
    """The discount that the numbers of dishes seen once and twice suggest."""
    once, twice = (float(np.sum((counts == k) * times)) for k in (1, 2))
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def seat(customers: np.ndarray, opens: np.ndarray, less: float, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish after its customers came in one by one.

    ``opens`` is the weight of a new table, ``less`` the discount.  When many have come, the
    next eighth of them finds the same odds, so that large counts take few steps."""
    tables = np.ones(len(customers), np.int64)
    came, left = 1, np.flatnonzero(customers > 1)
    while len(left):
        group = np.minimum(max(1, came // 8), customers[left] - came)
        odds = opens[left] / (opens[left] + came - less * tables[left])
        tables[left] += rng.binomial(group, np.clip(odds, 0, 1))
        came += max(1, came // 8)
        left = left[customers[left] > came]
    return tables


def by_word(pairs: DataFrame, **sums: tuple[Column, Column]) -> DataFrame:
    """Sums over the pairs of each word: of the first column where it follows, of the second
    where it is the context."""
    sides = [F.struct(F.col(side).alias("word"), *(c[i].cast("double").alias(n) for n, c in sums.items()))
             for i, side in enumerate(("word", "context"))]
    return pairs.select(F.inline(F.array(*sides))).groupBy("word").agg(*(F.sum(n).alias(n) for n in sums))


def frequent_sums(pairs: DataFrame, words: int) -> np.ndarray:
    """For each of the frequent ``words`` by rank: the customers that followed it, its tables
    in all restaurants, and the tables of its own restaurant.  ``pairs`` are near blocks."""
    ranges = [slice(k, k + RANGE) for k in range(0, words, RANGE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, words))
        for batch in batches:
            for _, (context, word, count, tables) in packing.blocks(batch, 4):
                for total, who, what in zip(sums, (context, word, context), (count.astype(float), tables.view(float), tables.view(float))):
                    np.add.at(total, who, what)
        if sums.any():
            yield packing.batch([*range(len(ranges))], [tuple(sums[:, r]) for r in ranges])

    def add(found: pa.Table) -> pa.Table:
        total = sum(columns.view(float) for _, columns in packing.blocks(found, 3))
        return pa.Table.from_batches([packing.batch([found["part"][0].as_py()], [tuple(total)])])

    found = (pairs.select("part", "size", "data").mapInArrow(run, packing.BLOCKS).groupBy("part")
             .applyInArrow(add, packing.BLOCKS).toArrow())
    sums = np.zeros((3, words))
    for part, columns in packing.blocks(found, 3):
        sums[:, ranges[part]] = columns.view(float)
    return sums


def placed(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``pairs`` with the tables of a rare context (opened) and the customers that a rare word
    has in the parent (sent).  Frequent words aren't joined."""
    found = []
    for rare in (("context",), ("word",), ("context", "word")):
        part = pairs.filter(" and ".join(f"{side} {'<' if side in rare else '>='} 0" for side in ("context", "word")))
        for side, value in (("context", "opened"), ("word", "sent")):
            part = (part.join(words.select(F.col("word").alias(side), value), side) if side in rare
                    else part.withColumn(value, F.lit(0.0)))
        found.append(part.select("context", "word", "count", "tables", "opened", "sent"))
    return reduce(DataFrame.union, found)


@dataclass
class Parent:
    """The restaurant of all words: the probability of a word by its number of customers."""
    customers: np.ndarray
    probabilities: np.ndarray
    unseen: float

    def of(self, sent: np.ndarray) -> np.ndarray:
        return self.probabilities[np.searchsorted(self.customers, sent)]

    @classmethod
    def seated(cls, frequent: np.ndarray, *words: DataFrame) -> Parent:
        """``frequent`` has the customers of frequent words, ``words`` those of rare ones (sent)."""
        found = (reduce(DataFrame.union, [w.select("sent") for w in words]).groupBy("sent")
                 .agg(F.count("*").alias("words")).toArrow())  # few different numbers
        sent, times = np.unique(frequent[frequent > 0], return_counts=True)
        sent, at = np.unique(np.concatenate([sent, found["sent"].to_numpy()]), return_inverse=True)
        times = np.bincount(at, np.concatenate([times, found["words"].to_numpy()]), len(sent))
        return cls(sent, *rare_probabilities(sent.astype(np.int64), times))


@dataclass
class Restaurants:
    """What seating a pair depends on.  The columns are sent and opened of frequent words."""
    frequent: packing.Columns
    parent: Parent
    less: float
    chances: np.ndarray | None = None  # of frequent words in the parent, once they are asked for

    def opens(self, context: np.ndarray, word: np.ndarray, opened: np.ndarray | float = 0.0, sent: np.ndarray | float = 0.0) -> np.ndarray:
        """The weight of a new table; ``opened`` and ``sent`` are those of rare words."""
        if self.chances is None:
            self.chances = self.parent.of(self.frequent[0])
        opened = np.where(context < 0, opened, self.frequent[1][np.maximum(context, 0)])
        chances = self.chances[np.maximum(word, 0)]
        if (word < 0).any():
            chances = np.where(word < 0, self.parent.of(sent), chances)
        return (STRENGTH + self.less * opened) * chances

    def gains(self, count: np.ndarray, tables: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """What log10 of a word's probability gains by having followed its context."""
        return np.log10(1 + (count - self.less * tables) / opens)

    def word_scores(self, count: np.ndarray, sent: np.ndarray, opened: np.ndarray) -> np.ndarray:
        return np.log10(self.parent.of(sent) * (STRENGTH + self.less * opened) / (STRENGTH + count))


def seat_near(pairs: DataFrame, state: Restaurants, seed: int, draws: int = 1) -> DataFrame:
    """Blocks of pairs of frequent words after all customers of each pair came in anew."""
    def change(part: int, context: np.ndarray, word: np.ndarray, count: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, ...]:
        rng, opens = np.random.default_rng([seed, part]), state.opens(context, word)
        return context, word, count, sum(seat(count, opens, state.less, rng) for _ in range(draws)) / draws

    return packing.repacked(pairs, 4, change)


def seat_far(pairs: DataFrame, words: DataFrame, state: Restaurants, seed: int, draws: int = 1) -> DataFrame:
    """The same for rows of pairs with a rare word; ``words`` are the rare ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            context, word, count, _, opened, sent = map(np.asarray, batch.columns)
            opens = state.opens(context, word, opened, sent)
            tables = sum(seat(count, opens, state.less, rng) for _ in range(draws)) / draws
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tables)], ["context", "word", "count", "tables"])

    return placed(pairs, words).mapInArrow(run, PAIR)


def rare_probabilities(counts: np.ndarray, words: np.ndarray, seed: int = 2) -> tuple[np.ndarray, float]:
    """The probability of a word by its count, and that of an unseen one.

    ``words`` says how many words have each of the ``counts``; these are few different
    numbers.  All unseen words together are as likely beforehand as one seen word."""
    if not len(counts):
        return np.zeros(0), 1.0
    rng, less, kinds = np.random.default_rng(seed), discount(counts, words), float(words.sum()) + 1
    tables, mean, unseen = np.ones(len(counts)), np.zeros(len(counts)), 0.0
    for sweep in range(SWEEPS):
        share = (STRENGTH + less * (tables * words).sum()) / kinds
        draws = seat(np.tile(counts, 20), np.full(20 * len(counts), share), less, rng)
        tables = draws.reshape(20, -1).mean(0)
        if sweep >= SWEEPS - DRAWS:
            share = (STRENGTH + less * (tables * words).sum()) / kinds
            total = (STRENGTH + (counts * words).sum()) * DRAWS
            mean += (counts - less * tables + share) / total
            unseen += share / total
    return mean, unseen


@dataclass
class Seating:
    """The seated pairs and words.  Near pairs are blocks, far ones rows."""
    near: DataFrame
    far: DataFrame
    rare: DataFrame  # word, count, sent (its customers in the parent), opened (tables of its own restaurant)
    counts: np.ndarray  # of frequent words as contexts
    state: Restaurants


def seating(pairs: DataFrame, words: int) -> Seating:
    """Seat the counted pairs, sweep by sweep; ``words`` says how many frequent words there are."""
    less = discount(*pair_sizes(pairs))
    near, far = pairs.filter("near"), pairs.filter("not near")
    near_again, far_again = near.filter("again"), pair_rows(far.filter("again"))

    # Only words with a pair seen again change from sweep to sweep.
    one, none, more, tables = F.lit(1), F.lit(0), (F.col("count") > 1).cast("int"), F.col("tables")
    first = written(by_word(pair_rows(far), count=(none, F.col("count")), sent=(one, none), opened=(none, one),
                            sent_again=(more, none), opened_again=(none, more)), "word-tables")
    moves, plain = F.col("sent_again") + F.col("opened_again") > 0, ("word", "count", "sent", "opened")
    still, moving = (first.filter("word < 0").filter(m) for m in (~moves, moves))
    fixed = moving.select("word", "count", (F.col("sent") - F.col("sent_again")).alias("sent"),
                          (F.col("opened") - F.col("opened_again")).alias("opened"))

    def add(sums: np.ndarray, table: DataFrame, *columns: str) -> np.ndarray:
        """``sums`` of frequent words and what ``table`` has of them from pairs with rare words."""
        found = table.filter("word >= 0").select("word", *columns).toArrow()
        for total, column in zip(sums, columns):
            total[found["word"].to_numpy()] += found[column].to_numpy()
        return sums

    again = frequent_sums(near_again, words)
    firm = add(frequent_sums(near.filter("not again"), words), first.select(
        "word", "count", (F.col("sent") - F.col("sent_again")).alias("sent"), (F.col("opened") - F.col("opened_again")).alias("opened")),
        "count", "sent", "opened")
    counts = firm[0] + again[0]
    _, sent, opened = firm + add(again, first.select("word", none.alias("count"), "sent_again", "opened_again"),
                                 "count", "sent_again", "opened_again")
    rare = moving.select(*plain)
    for sweep in range(SWEEPS + 1):
        parent, last = Parent.seated(sent, still, rare), sweep == SWEEPS
        state = Restaurants(packing.Columns((sent, opened)), parent, less)
        moved, far_moved = seat_near(near_again, state, sweep, DRAWS if last else 1), seat_far(far_again, rare, state, sweep, DRAWS if last else 1)
        if last:
            moved, far_moved = written(moved, "pair-tables"), written(far_moved, "pair-tables")
        table = written(fixed.union(by_word(far_moved, count=(none, none), sent=(tables, none), opened=(none, tables)))
                        .groupBy("word").agg(*(F.sum(c).alias(c) for c in plain[1:])), "word-tables")
        _, now_sent, opened = firm + add(frequent_sums(moved, words), table, "count", "sent", "opened")
        if last:  # the parent was seated with the customers of the sweep before
            rare = rare.select("word", "count", "sent").join(table.select("word", "opened"), "word")
        else:
            sent, rare = now_sent, table.filter("word < 0")
    blocks = near.filter("not again").select("part", "size", "data").union(moved)
    return Seating(blocks, pair_rows(far.filter("not again")).union(far_moved), written(still.select(*plain).union(rare), "word-tables"),
                   counts, Restaurants(packing.Columns((sent, opened)), parent, less))


def seat_all(pairs: DataFrame) -> tuple[DataFrame, DataFrame, Parent, float]:
    """Seat the counted pairs.  Returns rows of them with their tables, each word with its count, its
    customers in the parent (sent) and the tables of its own restaurant (opened), the parent,
    and the discount."""
    found = seating(pairs, DISHES)
    state, ranks = found.state, np.flatnonzero(found.counts)
    sent, opened = state.frequent
    frequent = pairs.sparkSession.createDataFrame(pa.table(
        {"word": ranks, "count": found.counts[ranks], "sent": sent[ranks], "opened": opened[ranks]}))
    return pair_rows(found.near).union(found.far), frequent.union(found.rare), state.parent, state.less


@dataclass
class LanguageModel:
    """A text's score is the sum of its words' scores and of those of its known pairs.

    Each word of a text follows once and is once a context, so its score has both its
    probability in the parent and the share that its own restaurant leaves to the parent."""
    scores: DataFrame  # blocks of key (of a rare word or a pair), count (of a word), score
    shortlist: Shortlist
    words: packing.Columns  # count and score of frequent words, by rank
    pairs: packing.Columns  # key and score of frequent pairs
    train_tokens: int
    kinds: int
    unseen_score: float


def rounded(scores: np.ndarray) -> np.ndarray:
    """Scores with seven digits, which take half the room when packed."""
    return scores.astype(np.float32).astype(float)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count the tokens and pairs of all texts in ``docs`` (column text) and seat them."""
    counts = written(word_counts(docs), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("count"), "word").limit(DISHES).toArrow()
    hashes, top_counts = top["word"].to_numpy().view(np.uint64), top["count"].to_numpy()
    order = np.argsort(hashes)
    parts = int(total) // PART + 12
    shortlist = Shortlist(hashes[order], order, parts)
    pairs = written(pair_counts(docs, shortlist), "pair-counts")
    found = seating(pairs, len(hashes))
    state = found.state

    sizes, times = pair_sizes(pairs.filter("near"))
    few = sizes[np.cumsum(times) <= PAIRS]
    least = int(few.min()) if len(few) else np.iinfo(np.int64).max  # count of a pair that every task knows

    def near_scores(known: bool) -> DataFrame:
        def change(_: int, context: np.ndarray, word: np.ndarray, count: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, ...]:
            at = np.flatnonzero((count >= least) == known)
            context, word, count, tables = context[at], word[at], count[at], tables.view(float)[at]
            gains = state.gains(count, tables, state.opens(context, word))
            return pair_keys(context, word), np.zeros(len(at), np.int64), rounded(gains)

        return packing.repacked(found.near, 4, change)

    def far_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in packing.gathered(batches):
            context, word, count, tables, opened, sent = (c.to_numpy() for c in rows.columns)
            keys = pair_keys(context, word)
            yield packing.deal(keys, parts, keys, np.zeros(len(keys), np.int64),
                               rounded(state.gains(count, tables, state.opens(context, word, opened, sent))))

    def rare_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in packing.gathered(batches):
            word, count, sent, opened = (c.to_numpy() for c in rows.columns)
            yield packing.deal(word_keys(word), parts, word_keys(word), count.astype(np.int64), state.word_scores(count, sent, opened))

    scores = (near_scores(False).union(placed(found.far, found.rare).mapInArrow(far_scores, packing.BLOCKS))
              .union(found.rare.mapInArrow(rare_scores, packing.BLOCKS)))
    keys, _, gains = packing.together(near_scores(True).toArrow(), 3)
    by_key = np.argsort(keys)
    return LanguageModel(scores, shortlist, packing.Columns((top_counts, rounded(state.word_scores(found.counts, *state.frequent)))),
                         packing.Columns((keys[by_key].view(np.uint64), gains.view(float)[by_key])), int(total), int(kinds),
                         float(np.log10(state.parent.unseen)))


def score_texts(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The log10 probability of each whole text, and by a plain count of words for comparison.

    A text is its words and one end, so a null or empty text has one token.  Returns for each
    row of ``docs``: the id column, n_tokens, n_known (tokens that the model has seen),
    base_score (add-one estimate), score and perplexity (per token).

    Frequent words and pairs are scored where the text is; others meet their scores in the part
    of their key, which adds them up for each text."""
    shortlist, parts, unseen = model.shortlist, model.shortlist.parts, model.unseen_score
    frequent_words, frequent_pairs = model.words, model.pairs
    smoothing = float(np.log10(model.train_tokens + model.kinds + 1))
    sums = ["row", "tokens", "known", "base", "score"]
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.monotonically_increasing_id().alias("row"))
    id_type = rows.schema["id"].dataType.simpleString()
    summary = f"id {id_type}, row long, tokens long, known long, base double, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, scores = frequent_words
        base = np.append(np.log10(seen + 1.0) - smoothing, 0.0)  # rare words follow later
        scores = np.append(scores, 0.0)
        pairs = mix(frequent_pairs[0])  # evenly spread
        order = np.argsort(pairs)
        find, gains = packing.finder(pairs[order]), np.append(frequent_pairs[1][order], 0.0)
        for batch in batches:
            for part in slices(batch, "text"):
                words, firsts = tokens(part.column("text"))
                row, dishes = np.asarray(part.column("row")), shortlist.dishes(words)
                known = dishes < len(seen)
                add = lambda x: np.add.reduceat(x, firsts[:-1])
                codes = shortlist.codes(words, dishes)
                keys = pair_keys(shortlist.contexts(codes), codes)
                at = find(mix(keys))
                whole = [row, np.diff(firsts), add(known.astype(np.int64)), add(base[dishes]),
                         add(scores[dishes] + gains[at])]
                owners, rare, far = np.repeat(row, np.diff(firsts)), np.flatnonzero(~known), np.flatnonzero(at == len(pairs))
                keys = np.concatenate([word_keys(codes[rare]), keys[far]])
                asked = packing.deal(keys, parts, np.concatenate([owners[rare], owners[far]]), keys)
                # the texts' own rows are dealt evenly
                own = pa.RecordBatch.from_arrays([pa.array((mix(row.view(np.uint64)) % np.uint64(parts)).astype(np.int32)),
                                                  part.column("id"), *map(pa.array, whole)], ["part", "id", *sums])
                for some in (asked, own):
                    yield pa.RecordBatch.from_arrays(
                        [some.column(f.name) if f.name in some.schema.names else pa.nulls(some.num_rows, f.type)
                         for f in (*asked.schema, *own.schema.remove(0))], [*asked.schema.names, *own.schema.names[1:]])

    def answer(known: pa.Table, asked: pa.Table) -> pa.Table:
        own = asked.filter(asked["data"].is_null()).select(["id", *sums])
        row, key = packing.together(asked, 2)
        keys, counts, values = packing.together(known, 3)
        order = np.argsort(keys.view(np.uint64))
        keys = np.append(keys[order].view(np.uint64), np.uint64(2**64 - 1))
        counts, values = np.append(counts[order], 0), np.append(values.view(float)[order], 0.0)
        key = key.view(np.uint64)
        at = np.searchsorted(keys[:-1], key)
        at[keys[at] != key] = len(order)
        word, found = key >= RARE_WORD, at < len(order)
        row, owner = np.unique(row, return_inverse=True)
        add = lambda x: np.bincount(owner, x, len(row)).astype(float)
        answers = [pa.nulls(len(row), own.schema.field("id").type), row, np.zeros(len(row), np.int64), add(word & found).astype(np.int64),
                   add(np.where(word, np.log10(counts[at] + 1.0) - smoothing, 0.0)), add(np.where(word & ~found, unseen, values[at]))]
        return pa.concat_tables([own, pa.table([a if isinstance(a, pa.Array) else pa.array(a) for a in answers], own.schema.names)])

    asked = rows.mapInArrow(run, f"{packing.BLOCKS}, {summary}")
    summed = (model.scores.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(answer, summary).groupBy("row").agg(
        F.max("id").alias(id_column), F.sum("tokens").alias("n_tokens"), F.sum("known").alias("n_known"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score")))
    return summed.drop("row").withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def kept_for_tests(id_column: str = "doc_id", parts: int = 7, part: int = 2) -> Column:
    """Whether a row is held out from learning, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = fit_language_model(docs.filter(~kept_for_tests()))
    return score_texts(docs, model).select(
        "doc_id", kept_for_tests().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")
