"""Quality rules: text statistics and perplexity bands per language."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareflow.llm.tables import stored
from wareflow.llm.words import Words, distinct, hash_spans, mix, per_text, slices, split_words, utf8

ORDER = 5
BINS = 4194301  # a prime just under 2^22; bounds each array of the model
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 5


def language_codes(column: pa.Array) -> np.ndarray:
    """A number for each text's language; null is a language too."""
    names = column.fill_null("").dictionary_encode()
    data, offsets = utf8(names.dictionary)
    codes = hash_spans(data, offsets[:-1], np.diff(offsets)) >> np.uint64(24)
    return codes.astype(np.int64)[names.indices.to_numpy()]


def word_ngrams(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte n-grams that spell the chosen words, packed into integers.

    Each byte of a word and its end (a space) is one n-gram with the
    ``ORDER - 1`` bytes before it, which do not reach beyond the space that
    starts the word.  Also returns each n-gram's index in ``chosen``.
    """
    length = words.length[chosen]
    owner = np.repeat(np.arange(len(chosen)), length + 1)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(length + 1) - length - 1, length + 1)
    begin, size = words.start[chosen][owner], length[owner]
    packed = np.zeros(len(owner), dtype=np.int64)
    for back in range(ORDER):
        place = at - back
        inside = (place >= 0) & (place < size)
        byte = words.data[np.where(inside, begin + place, 0)].astype(np.int64)
        byte = np.where(inside, byte, np.where((place == -1) | (place == size), 32, 0))
        packed |= byte << (8 * back)
    return packed, owner


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``language``, ``ngram`` and its ``uses`` in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = split_words(part.column("text"))
            language = language_codes(part.column("lang"))[words.row]
            words = words._replace(hash=words.hash ^ mix(language.astype(np.uint64)))
            first, inverse = distinct(words)
            ngrams, owner = word_ngrams(words, first)
            frame = pa.table({"language": language[first][owner], "ngram": ngrams,
                              "uses": np.bincount(inverse, minlength=len(first))[owner]})
            frame = frame.group_by(["language", "ngram"]).aggregate([("uses", "sum")])
            yield from frame.rename_columns(["language", "ngram", "uses"]).to_batches()

    counts = docs.select("text", "lang").mapInArrow(
        count, "language long, ngram long, uses long")
    return counts.groupBy("language", "ngram").agg(F.sum("uses").alias("uses"))


def fit(counts: DataFrame) -> DataFrame:
    """A modified Kneser-Ney model: ``n``, ``bin``, ``log_p``, ``log_backoff``.

    Lower orders count the different bytes before an n-gram instead of its
    uses.  Each order has three discounts, from how many n-grams occur once to
    four times, and what they free goes to the next lower order; order 0 is
    uniform over bytes.  ``log_p`` is the n-gram's probability after its
    context and ``log_backoff`` the weight of shorter contexts when the n-gram,
    as a context, is followed by something new.
    """
    levels = {ORDER: stored(counts, "ngram-counts")}
    for n in range(ORDER - 1, 0, -1):
        levels[n] = levels[n + 1].groupBy(
            "language", (F.col("ngram") % (1 << 8 * n)).alias("ngram")).agg(
            F.count("*").alias("uses"))
    lower, model = None, None
    for n in range(1, ORDER + 1):
        seen = [F.count(F.when(F.col("uses") == k, 1)).alias(f"n{k}") for k in range(1, 5)]
        found = levels[n].groupBy("language").agg(*seen)
        # Without enough counts to estimate from, half of a use is held back.
        rate = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))
        discounts = [F.greatest(F.lit(0.1), F.least(F.lit(k - 0.1), F.coalesce(
            k - (k + 1) * rate * F.try_divide(F.col(f"n{k + 1}"), F.col(f"n{k}")),
            F.lit(0.5 * k)))) for k in (1, 2, 3)]
        found = found.select("language", F.array(*discounts).alias("discounts"))
        own = levels[n].join(found, "language").withColumn(
            "off", F.element_at("discounts", F.least("uses", F.lit(3)).cast("int")))
        context = Window.partitionBy("language", F.shiftright("ngram", 8))
        own = own.select(
            "language", "ngram", "uses", F.shiftright("ngram", 8).alias("context"),
            ((F.col("uses") - F.col("off")) / F.sum("uses").over(context)).alias("share"),
            (F.sum("off").over(context) / F.sum("uses").over(context)).alias("freed"))
        if lower is None:
            own = own.withColumn("p", F.col("share") + F.col("freed") / 256)
        else:
            below = lower.select("language", F.col("ngram").alias("short"), F.col("p").alias("q"))
            own = own.withColumn("short", F.col("ngram") % (1 << 8 * (n - 1))).join(
                below, ["language", "short"]).withColumn(
                "p", F.col("share") + F.col("freed") * F.col("q"))
        lower = stored(own.select("language", "ngram", "uses", "p", "context", "freed"),
                       f"ngram-model-{n}")
        grams = lower.select(F.lit(n).alias("n"), "language", "ngram", "uses",
                             F.log10("p").alias("value"))
        backoffs = lower.groupBy("language", F.col("context").alias("ngram")).agg(
            F.sum("uses").alias("uses"), F.log10(F.first("freed")).alias("value")).select(
            F.lit(-n).alias("n"), "language", "ngram", "uses", "value")
        level = grams.unionByName(backoffs)
        model = level if model is None else model.unionByName(level)
    place = F.pmod(F.col("ngram") + F.col("language"), F.lit(BINS)).cast("int")
    return model.groupBy("n", place.alias("bin")).agg(
        (F.sum(F.col("uses") * F.col("value")) / F.sum("uses")).cast("float").alias("value"))


class Model:
    """Sorted hash arrays: for each order the bins in use and their values.

    An n-gram's hash is its bin out of ``BINS``, so no array can outgrow that,
    whatever the corpus; n-grams that share a bin share their mean value.
    """

    def __init__(self, table: DataFrame):
        rows = table.toArrow()
        n, where = rows["n"].to_numpy(), rows["bin"].to_numpy()
        self.levels = {}
        for level in np.unique(n).tolist():
            own = n == level
            order = np.argsort(where[own])
            self.levels[level] = (where[own][order], rows["value"].to_numpy()[own][order])

    def find(self, level: int, ngrams: np.ndarray, language: np.ndarray):
        """Values of n-grams, and whether each is known."""
        bins, values = self.levels.get(level, (np.zeros(0, np.int32), np.zeros(0, np.float32)))
        if not len(bins):
            return np.zeros(len(ngrams)), np.zeros(len(ngrams), dtype=bool)
        where = (ngrams + language) % BINS
        at = np.minimum(np.searchsorted(bins, where.astype(np.int32)), len(bins) - 1)
        return values[at].astype(np.float64), bins[at] == where

    def log_p(self, ngrams: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Log10 probability of each n-gram's last byte after the others."""
        out, left = np.zeros(len(ngrams)), np.arange(len(ngrams))
        for n in range(ORDER, 0, -1):
            own, speech = ngrams[left] % (1 << 8 * n), language[left]
            value, known = self.find(n, own, speech)
            out[left[known]] += value[known]
            left = left[~known]
            if not len(left):
                return out
            backoff, seen = self.find(-n, own[~known] >> 8, speech[~known])
            out[left] += np.where(seen, backoff, 0)
        out[left] -= math.log10(256)
        return out


def repeated_words(words: Words, texts: int) -> np.ndarray:
    """Words of each text inside runs of ``WINDOW`` words that it repeats."""
    count = len(words.hash) - WINDOW + 1
    if count < 1:
        return np.zeros(texts, dtype=np.int64)
    runs = mix(words.row[:count].astype(np.uint64))
    for k in range(WINDOW):
        runs = mix(runs ^ words.hash[k:k + count])
    whole = np.flatnonzero(words.row[:count] == words.row[WINDOW - 1:])
    order = whole[np.argsort(runs[whole])]
    same = runs[order][1:] == runs[order][:-1]
    again = np.zeros(len(order), dtype=bool)
    again[1:] = same
    again[:-1] |= same
    edges = np.zeros(len(words.hash) + 1, dtype=np.int64)
    edges[order[again]] += 1
    edges[order[again] + WINDOW] -= 1
    return per_text(np.cumsum(edges)[:-1] > 0, words, texts).astype(np.int64)


def repeated_lines(data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    begins = begins[begins < len(data)]
    ends = np.append(begins[1:], len(data))
    ends = ends - (data[ends - 1] == 10)
    held = np.searchsorted(words.start, ends) > np.searchsorted(words.start, begins)
    begins, ends = begins[held], ends[held]
    text = np.searchsorted(offsets, begins, "right") - 1
    lines = mix(text.astype(np.uint64)) ^ hash_spans(data, begins, ends - begins)
    order = np.argsort(lines)
    again = np.zeros(len(lines), dtype=bool)
    again[1:] = lines[order][1:] == lines[order][:-1]
    return np.bincount(text[order[again]], minlength=len(offsets) - 1)


def _per_span(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_events")


def measure(docs: DataFrame, model: Model) -> DataFrame:
    """Statistics and surprisal of each whole text, for ``quality_rules``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            column, texts = part.column("text"), part.num_rows
            data, offsets = utf8(column)
            words = split_words(column)
            language = language_codes(part.column("lang"))[words.row]
            spoken = words._replace(hash=words.hash ^ mix(language.astype(np.uint64)))
            first, inverse = distinct(spoken)
            ngrams, owner = word_ngrams(words, first)
            known = np.bincount(owner, shared.value.log_p(ngrams, language[first][owner]),
                                minlength=len(first))
            letters = np.diff(np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[
                np.stack([words.start, words.start + words.length], 1)]).ravel()
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("lang"),
                *(pa.array(values.astype(np.int64)) for values in (
                    np.bincount(words.row, minlength=texts), per_text(letters, words, texts),
                    _per_span(SYMBOLS[data], offsets), repeated_lines(data, offsets, words),
                    repeated_words(words, texts), per_text(words.length + 1, words, texts))),
                pa.array(-per_text(known[inverse], words, texts))],
                ["doc_id", "lang", *MEASURES, "surprisal"])

    columns = ", ".join(f"{name} long" for name in MEASURES)
    return docs.select("doc_id", "lang", "text").mapInArrow(
        scan, f"doc_id long, lang string, {columns}, surprisal double")


def quality_rules(docs: DataFrame, below: float = 5.0, above: float = 7.0) -> DataFrame:
    """Judges documents by repetition and by how well a language model of
    their own language predicts them.

    The model spells words, so its perplexity per word is high for words with
    junk in them and low for lists of stock phrases.  A language's band reaches
    from its lower quartile minus ``below`` quartile distances to its upper
    quartile plus ``above`` of them, on the log scale; short texts scatter more
    and get a wider one.  ``base_failed`` marks texts of under 10 words and
    those with over a fifth of their words in repeated runs.

    Needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.  A null
    language has a model and band of its own, a null or empty text has no words
    and fails, repeated rows are judged alike, and an empty table gives an
    empty result.
    """
    scores = stored(measure(docs, Model(fit(count_ngrams(docs)))), "quality-measures")
    scores = scores.withColumns({
        "lang": F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")),
        "log_perplexity": F.col("surprisal") / F.nullif("n_words", F.lit(0)),
        "base_failed": (F.col("n_words") < 10)
        | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)})
    quarter, half, rest = (F.expr(f"percentile_approx(log_perplexity, {q}, 1000)")
                           for q in (0.25, 0.5, 0.75))
    bands = scores.groupBy("lang").agg(quarter.alias("low"), half.alias("middle"),
                                       rest.alias("high"))
    unit = F.greatest(F.col("high") - F.col("low"), 0.03 * F.col("middle")) * F.sqrt(
        1 + 30 / F.nullif("n_words", F.lit(0)))
    return scores.join(bands, "lang").withColumns({
        "lower": F.col("low") - below * unit, "upper": F.col("high") + above * unit}).select(
        "doc_id", *MEASURES[:-1], "base_failed",
        F.coalesce(~F.col("base_failed") & F.col("log_perplexity").between(
            F.col("lower"), F.col("upper")), F.lit(False)).alias("kept"),
        F.pow(F.lit(10.0), "log_perplexity").alias("perplexity"))
