"""Language of whole texts by a bidirectional recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareflow.llm.tables import unit_hash
from wareflow.llm.words import WordCache, distinct, per_text, slices, split_words

UNKNOWN = "und"
STEPS = 24  # bytes in one run of the network; longer words are read in parts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Direction:
    """One gated recurrent layer: reset and update gates, then the candidate."""

    def __init__(self, units: int, rng: np.random.Generator):
        self.units = units
        self.weights = {"byte": rng.normal(0, 0.3, (257, 3 * units)).astype(np.float32),
                        "state": rng.normal(0, units ** -0.5, (units, 3 * units)).astype(
                            np.float32)}

    def run(self, codes: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each byte of (words, steps) codes, and what learning needs."""
        n, state = self.units, np.zeros((len(codes), self.units), dtype=np.float32)
        states, kept = np.empty((codes.shape[1], len(codes), n), dtype=np.float32), []
        for t in range(codes.shape[1]):
            new, old = self.weights["byte"][codes[:, t]], state @ self.weights["state"]
            gates = _sigmoid(new[:, :2 * n] + old[:, :2 * n])
            reset, update = gates[:, :n], gates[:, n:]
            candidate = np.tanh(new[:, 2 * n:] + reset * old[:, 2 * n:])
            kept.append((state, reset, update, candidate, old[:, 2 * n:]))
            state = candidate + update * (state - candidate)
            states[t] = state
        return states, kept

    def gradients(self, codes: np.ndarray, kept: list, wanted: np.ndarray) -> dict:
        """Backpropagation through time of the loss by each state."""
        out = {name: np.zeros_like(w) for name, w in self.weights.items()}
        flow = np.zeros_like(wanted[0])
        for t in range(codes.shape[1] - 1, -1, -1):
            before, reset, update, candidate, old = kept[t]
            flow = flow + wanted[t]
            to_candidate = flow * (1 - update) * (1 - candidate ** 2)
            to_update = flow * (before - candidate) * update * (1 - update)
            to_reset = to_candidate * old * reset * (1 - reset)
            new = np.concatenate([to_reset, to_update, to_candidate], 1)
            np.add.at(out["byte"], codes[:, t], new)
            through = np.concatenate([to_reset, to_update, to_candidate * reset], 1)
            out["state"] += before.T @ through
            flow = flow * update + through @ self.weights["state"].T
        return out


class LanguageNetwork:
    """Labels every byte of a word with a language, reading it both ways."""

    def __init__(self, languages: list[str], units: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Direction(units, rng), Direction(units, rng)
        self.output = {"ahead": rng.normal(0, 0.1, (units, len(languages))).astype(np.float32),
                       "behind": rng.normal(0, 0.1, (units, len(languages))).astype(np.float32),
                       "bias": np.zeros(len(languages), dtype=np.float32)}

    @staticmethod
    def codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of words as (words, steps) in both directions; 256 fills up."""
        length = np.array([len(w) for w in words])
        steps = int(length.max())
        flat = np.frombuffer(b"".join(w.ljust(steps, b"\0") for w in words), dtype=np.uint8)
        codes = flat.reshape(len(words), steps).astype(np.int64)
        place = np.arange(steps)
        turned = np.take_along_axis(codes, np.abs(length[:, None] - 1 - place), 1)
        inside = place < length[:, None]
        return np.where(inside, codes, 256), np.where(inside, turned, 256)

    def positions(self, ahead: np.ndarray, behind: np.ndarray):
        """Probabilities (steps, words, languages), with what learning needs."""
        inside = ahead < 256
        length = inside.sum(1)
        first, kept_first = self.forward.run(ahead)
        second, kept_second = self.backward.run(behind)
        turn = np.maximum(length - 1 - np.arange(ahead.shape[1])[:, None], 0)
        second = np.take_along_axis(second, turn[:, :, None], 0)
        score = first @ self.output["ahead"] + second @ self.output["behind"] \
            + self.output["bias"]
        score = np.exp(score - score.max(2, keepdims=True))
        return score / score.sum(2, keepdims=True), inside.T, turn, \
            (first, second, kept_first, kept_second)

    def train(self, words: list[bytes], labels: np.ndarray, rounds: int, batch: int = 512,
              rate: float = 0.01, seed: int = 7) -> None:
        """Adam over batches of words of similar length."""
        rng = np.random.default_rng(seed)
        by_length = np.argsort([len(w) for w in words], kind="stable")
        parts = [self.forward.weights, self.backward.weights, self.output]
        moments = [{k: (np.zeros_like(w), np.zeros_like(w)) for k, w in p.items()} for p in parts]
        for step in range(1, rounds + 1):
            at = int(rng.integers(0, max(1, len(words) - batch + 1)))
            chosen = by_length[at:at + batch]
            ahead, behind = self.codes([words[i] for i in chosen])
            p, inside, turn, (first, second, kept_first, kept_second) = self.positions(
                ahead, behind)
            p[:, np.arange(len(chosen)), labels[chosen]] -= 1
            p *= inside[:, :, None] / inside.sum()
            back = np.zeros_like(second)
            np.put_along_axis(back, turn[:, :, None], np.where(
                inside[:, :, None], p @ self.output["behind"].T, 0), 0)
            # Positions behind a word's end all turn to 0, which the last one set.
            ends = inside.sum(0) - 1
            back[0] = (p @ self.output["behind"].T)[ends, np.arange(len(chosen))]
            slopes = [self.forward.gradients(ahead, kept_first, p @ self.output["ahead"].T),
                      self.backward.gradients(behind, kept_second, back),
                      {"ahead": np.einsum("twu,twl->ul", first, p),
                       "behind": np.einsum("twu,twl->ul", second, p), "bias": p.sum((0, 1))}]
            pace = rate * min(1.0, 2 * (1 - step / (rounds + 1)))
            for part, slope, moment in zip(parts, slopes, moments, strict=True):
                for name, g in slope.items():
                    mean, square = moment[name]
                    mean += 0.1 * (g - mean)
                    square += 0.01 * (g * g - square)
                    part[name] -= pace * (mean / (1 - 0.9 ** step)) / (
                        np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)

    def label(self, words: list[bytes]) -> np.ndarray:
        """For each word the sum of its bytes' probabilities, and whether it
        holds a letter."""
        out = np.zeros((len(words), len(self.languages) + 1), dtype=np.float32)
        out[:, -1] = [any(map(str.isalpha, w.decode("utf-8", "replace"))) for w in words]
        parts = [(i, part) for i, w in enumerate(words) for part in word_parts(w)]
        parts.sort(key=lambda part: len(part[1]))
        for at in range(0, len(parts), 4096):
            owner, own = zip(*parts[at:at + 4096], strict=True)
            p, inside, _, _ = self.positions(*self.codes(list(own)))
            np.add.at(out[:, :-1], np.array(owner), (p * inside[:, :, None]).sum(0))
        return out


def word_parts(word: bytes) -> list[bytes]:
    """A word as the network reads it: in runs of ``STEPS`` bytes."""
    return [word[at:at + STEPS] for at in range(0, len(word), STEPS)]


def train_network(docs: DataFrame, sample_docs: int = 1000, sample_words: int = 60_000,
                  rounds: int = 700) -> LanguageNetwork:
    """Fits the network on words of labelled documents.

    About ``sample_docs`` documents of each language are drawn by a hash of their
    id, so rare languages are learned as well, and at most ``sample_words`` of
    their distinct words, long ones in parts, are learned from.
    """
    labelled = docs.where("lang is not null and text is not null")
    shares = labelled.groupBy("lang").agg((F.lit(float(sample_docs)) / F.count("*")).alias("share"))

    def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words, names = split_words(part.column("text")), part.column("lang").to_pylist()
            first, _ = distinct(words)
            pieces = [(piece, names[words.row[i]]) for i in first for piece in word_parts(words.text(i))]
            for at in range(0, len(pieces), 1 << 16):
                piece, lang = zip(*pieces[at:at + (1 << 16)], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(piece, pa.binary()), pa.array(lang, pa.string())],
                                                 ["word", "lang"])

    # The network has an output for every language, so a row for each fits anywhere.
    drawn = labelled.select("doc_id", "lang", "text").join(F.broadcast(shares), "lang").where(
        unit_hash("doc_id", seed=3) < F.col("share")).select("lang", "text")
    rows = drawn.mapInArrow(vocabulary, "word binary, lang string").distinct().orderBy(
        F.xxhash64("word", "lang"), "word", "lang").limit(sample_words).collect()
    languages = sorted({row.lang for row in rows})
    network = LanguageNetwork(languages)
    if len(languages) > 1:
        place = {name: i for i, name in enumerate(languages)}
        network.train([bytes(row.word) for row in rows],
                      np.array([place[row.lang] for row in rows]), rounds)
    return network


_caches: dict[int, WordCache] = {}


def identify_language(docs: DataFrame, learn_from: Column | None = None, **sizes) -> DataFrame:
    """Predicts the language of every whole text.

    The network reads every byte of every word in both directions and gives it
    probabilities; a document's are their mean over all its bytes.  It learns
    from the rows that ``learn_from`` selects (all by default) and never sees
    anything but the text when it predicts.

    Needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.  Null
    texts and texts without a letter get the language "und" and score 0, as
    does every text if no row is labelled; repeated rows are labelled alike,
    and an empty table gives an empty result.  Returns ``doc_id``,
    ``lang_pred`` and ``score``, the share of the predicted language.
    """
    network = train_network(docs if learn_from is None else docs.where(learn_from), **sizes)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        if id(model) not in _caches:
            _caches.clear()
            _caches[id(model)] = WordCache(model.label)
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for part in slices(batches, "text"):
            words, texts = split_words(part.column("text")), part.num_rows
            labels = _caches[id(model)](words)
            sums = np.stack([per_text(labels[:, i], words, texts)
                             for i in range(labels.shape[1])], 1)
            letters, sums = sums[:, -1] > 0, sums[:, :-1]
            share = sums / np.maximum(per_text(words.length, words, texts), 1)[:, None]
            best = share.argmax(1) if len(names) > 1 else np.zeros(texts, dtype=int)
            score = share.max(1) if len(names) > 1 else np.zeros(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"),
                 pa.array(np.where(letters, names[best], UNKNOWN), pa.string()),
                 pa.array(np.where(letters, np.clip(score, 0, 1), 0.0), pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
