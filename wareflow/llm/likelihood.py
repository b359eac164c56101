"""Scores texts with a maximum-entropy language model over hashed features."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wareflow.llm.tables import stored, unit_hash
from wareflow.llm.words import distinct, hash_spans, mix, per_text, slices, split_words

GROUP_BYTES = 12 << 20
SLICE = 4 << 20
BATCH = 4096
FEATURES = 4096  # rows of weights for each of the three kinds of context
FREQUENT = 32  # words with a class of their own, the end of a text included
ENDINGS = 32  # classes for all other words, by their last two bytes
CLASSES = FREQUENT + ENDINGS
ROUNDS = 2
RATE = 0.2
END = np.uint64(0x1D)  # stands for the end of a text; and for its start as context


class Tokens(NamedTuple):
    """Words of some texts, each text's end behind them."""

    hash: np.ndarray
    ending: np.ndarray
    row: np.ndarray
    first: np.ndarray  # where each text begins

    def contexts(self) -> np.ndarray:
        """Three rows of weights for each token: for the word before it, the
        one before that, and both."""
        place = np.arange(len(self.hash)) - self.first[self.row]
        one = np.where(place > 0, np.roll(self.hash, 1), END)
        two = np.where(place > 1, np.roll(self.hash, 2), END)
        hashes = np.stack([mix(one), mix(two + np.uint64(1)), mix(one ^ mix(two))])
        return (hashes % np.uint64(FEATURES)).astype(np.int64) + FEATURES * np.arange(3)[:, None]


def tokens_of(column: pa.Array) -> Tokens:
    words, texts = split_words(column, lower=True), len(column)
    count = np.bincount(words.row, minlength=texts)[:texts] + 1
    ends = np.cumsum(count) - 1
    hashes = np.full(count.sum(), END)
    ending = np.zeros(len(hashes), dtype=np.int64)
    inner = np.ones(len(hashes), dtype=bool)
    inner[ends] = False
    hashes[inner] = words.hash
    tail = np.minimum(words.length, 2)
    last_two = hash_spans(words.data, words.start + words.length - tail, tail)
    ending[inner] = (last_two % np.uint64(ENDINGS)).astype(np.int64)
    return Tokens(hashes, ending, np.repeat(np.arange(texts), count), ends - count + 1)


class Vocabulary(NamedTuple):
    """What scoring needs besides the counts of words: totals of the learned
    tokens, and for each class how its words share its probability."""

    tokens: int
    words: int
    frequent: np.ndarray  # sorted hashes
    total: np.ndarray
    discount: np.ndarray
    unknown: np.ndarray  # share of words that were not learned

    def classes(self, tokens: Tokens) -> np.ndarray:
        if not len(self.frequent):
            return FREQUENT + tokens.ending
        at = np.minimum(np.searchsorted(self.frequent, tokens.hash), len(self.frequent) - 1)
        return np.where(self.frequent[at] == tokens.hash, at, FREQUENT + tokens.ending)

    def log_share(self, kind: np.ndarray, uses: np.ndarray) -> np.ndarray:
        """Log10 of each word's part of its class."""
        share = np.where(uses > 0, (uses - self.discount[kind]) / np.maximum(self.total[kind], 1),
                         self.unknown[kind])
        return np.log10(np.where(kind < FREQUENT, 1.0, share))


def class_odds(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Probabilities of all classes in each context."""
    score = weights[rows[0]] + weights[rows[1]] + weights[rows[2]] + bias
    score -= score.max(1, keepdims=True)
    np.exp(score, out=score)
    score /= score.sum(1, keepdims=True)
    return score


def count_words(docs: DataFrame) -> DataFrame:
    """``group``, ``hash``, ``ending`` and total learned ``uses`` of the words
    of each group of documents; ``lead`` marks one row of each word."""
    def count(table: pa.Table) -> pa.Table:
        found = []
        for part in slices(iter(table.to_batches()), "text", SLICE):
            tokens, learn = tokens_of(part.column("text")), part.column("learn")
            first, inverse = distinct(tokens)
            uses = np.bincount(inverse, learn.to_numpy(zero_copy_only=False)[tokens.row],
                               minlength=len(first)).astype(np.int64)
            found.append(pa.table({"hash": tokens.hash[first].view(np.int64),
                                   "ending": tokens.ending[first].astype(np.int8), "uses": uses}))
        total = pa.concat_tables(found).group_by(["hash", "ending"]).aggregate([("uses", "sum")])
        group = pa.repeat(table["group"][0], len(total))
        return pa.table({"group": group, "hash": total["hash"], "ending": total["ending"],
                         "uses": total["uses_sum"]})

    counts = docs.groupBy("group").applyInArrow(
        count, "group int, hash long, ending tinyint, uses long")
    word = Window.partitionBy("hash")
    return counts.select("group", "hash", "ending", F.sum("uses").over(word).alias("uses"),
                         (F.row_number().over(word.orderBy("group")) == 1).alias("lead"))


def summarise(counts: DataFrame) -> Vocabulary:
    """Chooses the frequent words and adds up the classes of the others."""
    words = counts.where("lead and uses > 0")
    frequent = [row.hash for row in words.orderBy(F.desc("uses"), "hash").limit(FREQUENT).collect()]
    own = F.col("hash").isin(frequent) if frequent else F.lit(False)
    size = F.count("*")
    rows = words.groupBy(F.when(own, F.col("hash")).alias("frequent"), "ending").agg(
        F.sum("uses").alias("tokens"), size.alias("words"), F.count_if(F.col("uses") == 1).alias(
            "once"), F.count_if(F.col("uses") == 2).alias("twice")).collect()
    hashes = np.sort(np.array(frequent, dtype=np.int64).view(np.uint64))
    total, discount, unknown = np.zeros(CLASSES), np.zeros(CLASSES), np.ones(CLASSES)
    for row in rows:
        if row.frequent is not None:
            total[np.searchsorted(hashes, np.int64(row.frequent).view(np.uint64))] = row.tokens
            continue
        kind = FREQUENT + row.ending
        # As many tokens are new in other texts as words occur only once here.
        total[kind] = row.tokens
        discount[kind] = min(0.95, max(0.05, row.once / max(1, row.once + 2 * row.twice)))
        unknown[kind] = discount[kind] * row.words / row.tokens
    return Vocabulary(sum(row.tokens for row in rows), sum(row.words for row in rows), hashes,
                      total, discount, unknown)


def train(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Fits the weights that predict a token's class from its context.

    Every round takes another part of the learned documents.  Each task starts
    from the shared weights, takes gradient steps over batches of its tokens and
    returns how far its weights moved; their mean moves the shared weights.
    """
    bias = np.log((vocabulary.total + 1) / (vocabulary.total + 1).sum()).astype(np.float32)
    weights = np.zeros((3 * FEATURES, CLASSES), dtype=np.float32)
    sparkContext = docs.sparkSession.sparkContext
    for turn in range(ROUNDS):
        shared = sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = shared.value.copy()
            squares = np.full(len(own), 1e-6, dtype=np.float32)
            for part in slices(batches, "text", SLICE):
                tokens = tokens_of(part.column("text"))
                kind, contexts = vocabulary.classes(tokens), tokens.contexts()
                for at in range(0, len(kind), BATCH):
                    rows = contexts[:, at:at + BATCH]
                    slope = -class_odds(own, bias, rows)
                    slope[np.arange(len(slope)), kind[at:at + BATCH]] += 1
                    for row in rows:
                        order = np.argsort(row)
                        begins = np.flatnonzero(np.diff(row[order], prepend=-1))
                        step, used = np.add.reduceat(slope[order], begins), row[order][begins]
                        squares[used] += (step ** 2).mean(1)
                        own[used] += RATE * step / np.sqrt(squares[used])[:, None]
            moved = np.flatnonzero(squares > 1e-6)
            change = (own[moved] - shared.value[moved]).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [pa.array(moved.astype(np.int32)), pa.array([x.tobytes() for x in change],
                                                            pa.binary())], ["row", "change"])

        def mean(table: pa.Table) -> pa.Table:
            changes = np.frombuffer(b"".join(table["change"].to_pylist()), dtype=np.float16)
            change = changes.reshape(-1, CLASSES).mean(0, dtype=np.float32)
            return pa.table({"row": table["row"][:1], "change": pa.array([change.tobytes()])})

        own = docs.where("learn").where(F.floor(unit_hash("doc_id", seed=29) * ROUNDS) == turn)
        moves = stored(own.select("text").mapInArrow(learn, "row int, change binary"), "lm-steps")
        for row in moves.groupBy("row").applyInArrow(mean, "row int, change binary").collect():
            weights[row.row] += np.frombuffer(row.change, dtype=np.float32)
    return weights, bias


def score_texts(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Log10 probability of every whole text under the model and by word counts.

    Tokens are lower-case words and one end for each text.  The model first
    predicts a token's class from hashed features of the two words before it,
    then the word within its class from its count, which leaves a share for
    words it has not learned.  The counts of all words are joined to groups of
    documents, so neither they nor the texts pass through one place.  It learns
    from the rows that ``learn_from`` selects, all by default.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text is its end alone, repeated rows are scored alike, and an empty table
    gives an empty result.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (of
    learned words), ``train_tokens``, ``base_score`` (half a use added to each
    word's count) and ``score``.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    learn = F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    docs = docs.select("doc_id", "text", learn.alias("learn"), F.pmod(
        F.xxhash64("doc_id"), F.lit(size // GROUP_BYTES + 1)).cast("int").alias("group"))
    counts = stored(count_words(docs), "word-counts")
    vocabulary = summarise(counts)
    weights, bias = train(docs, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights, bias))

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        vocabulary, weights, bias = shared.value
        hashes = known["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        hashes, uses_of = hashes[order], known["uses"].to_numpy()[order]
        out = []
        for part in slices(iter(texts.to_batches()), "text", SLICE):
            tokens, n = tokens_of(part.column("text")), part.num_rows
            first, inverse = distinct(tokens)
            uses = uses_of[np.searchsorted(hashes, tokens.hash[first])][inverse]
            kind, contexts = vocabulary.classes(tokens), tokens.contexts()
            value = vocabulary.log_share(kind, uses)
            for at in range(0, len(kind), BATCH):
                odds = class_odds(weights, bias, contexts[:, at:at + BATCH])
                value[at:at + BATCH] += np.log10(
                    odds[np.arange(len(odds)), kind[at:at + BATCH]] + 1e-30)
            base = np.log10((uses + 0.5) / (vocabulary.tokens + 0.5 * (vocabulary.words + 1)))
            out.append(pa.table({
                "doc_id": part.column("doc_id"), "n_tokens": np.bincount(tokens.row, minlength=n),
                "n_known": per_text(uses > 0, tokens, n).astype(np.int64),
                "train_tokens": np.full(n, vocabulary.tokens),
                "base_score": per_text(base, tokens, n), "score": per_text(value, tokens, n)}))
        return pa.concat_tables(out)

    return docs.select("doc_id", "text", "group").groupBy("group").cogroup(
        counts.select("group", "hash", "uses").groupBy("group")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double")
