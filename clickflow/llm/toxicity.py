"""Toxicity of texts by a bidirectional gated recurrent network.

A text is read in overlapping windows of words.  Two gated recurrent layers
run over a window, one in each direction; attention weighs their states, and
the weighted state gives the window's score.  A text is as toxic as its worst
window.

A word enters the network with three numbers learned from the labelled texts:
the evidence of the word itself, and the strongest and the mean evidence of
its character sequences.  The latter recognise inflected and compounded forms.
While training, a text's evidence comes from the other texts only.

Training runs in numpy on at most ``TOXIC_SAMPLE`` toxic and ``CLEAN_SAMPLE``
clean labelled texts, longer than ``SAMPLE_BYTES`` only where a class has few
shorter ones; scoring covers every window of every text.

Nulls and odd rows: null and empty texts are read as a window without words;
null labels teach nothing; without labels of both kinds every score is the
share of toxic labels (0 without any); an id labelled both ways is toxic;
repeated rows score alike; an empty table has no scores.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import stored
from clickflow.llm.words import Words, slices
from clickflow.sources.shipping import ship_package
from clickflow.sources.tables import read_table

TOXIC_SAMPLE = 1500
CLEAN_SAMPLE = 2500
SAMPLE_BYTES = 1 << 14
#: Examples a class gets from longer texts if it has fewer short ones.
LEAST_SHORT = 40
HELD_OUT_EVERY = 5

WINDOW = 24
STEP = 12
HIDDEN = 6
GRAM = 4
TABLE_BITS = 18
_FOLDS = 4
_MININGS = 2
_ROUNDS = 200
_BATCH = 512
_RATE = 0.02
_AT_ONCE = 1 << 13


class Evidence(NamedTuple):
    """How far hashed words and character sequences lean to toxic texts."""

    words: np.ndarray
    grams: np.ndarray


def _word_slots(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - TABLE_BITS)).astype("i8")


def _gram_slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of the distinct words' character sequences, the spaces
    around a word included, and where each word's begin."""
    text = np.frombuffer((" " + "  ".join(words.distinct) + "   ").encode(), "u1")
    lengths = np.fromiter((len(w.encode()) for w in words.distinct), "i8", len(words.distinct)) + 2
    value = np.zeros(len(text) - GRAM + 1, "u4")
    for i in range(GRAM):
        value = value << np.uint32(8) | text[i : i + len(value)]
    slots = (value * np.uint32(0x9E3779B1) >> np.uint32(32 - TABLE_BITS)).astype("i8")
    # A word of n bytes has n + 2 with its spaces, so n - 1 whole sequences;
    # shorter ones are read into the next word's space.
    starts = np.cumsum(lengths) - lengths
    counts = np.maximum(lengths - GRAM + 1, 1)
    at = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return slots[at], np.cumsum(counts) - counts


def count_texts(texts: list[Words], toxic: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """Texts that hold each slot, by fold, table (words, sequences) and label."""
    seen = np.zeros((_FOLDS, 2, 2, 1 << TABLE_BITS), "f4")
    for words, label, f in zip(texts, toxic, fold, strict=True):
        if words.distinct:
            seen[f, 0, label, np.unique(_word_slots(words))] += 1
            seen[f, 1, label, np.unique(_gram_slots(words)[0])] += 1
    return seen


def evidence_of(seen: np.ndarray, toxic_share: float) -> Evidence:
    """How far each slot's number of toxic texts deviates from the expected
    one, in units of its spread."""
    tables = []
    for clean, toxic in seen:
        expected = (clean + toxic) * toxic_share
        tables.append(np.clip((toxic - expected) / np.sqrt(expected + 1) / 3, -1, 3).astype("f4"))
    return Evidence(*tables)


def word_inputs(words: Words, evidence: Evidence) -> np.ndarray:
    """Network input of each distinct word; the last row stands for no word."""
    out = np.zeros((len(words.distinct) + 1, 3), "f4")
    if words.distinct:
        slots, starts = _gram_slots(words)
        grams = evidence.grams[slots]
        counts = np.diff(np.append(starts, len(slots)))
        out[:-1, 0] = evidence.words[_word_slots(words)]
        out[:-1, 1] = np.maximum.reduceat(grams, starts)
        out[:-1, 2] = np.add.reduceat(grams, starts) / counts
    return out


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows as word codes, padded with the code for no
    word, and the text of each; every text has at least one."""
    lengths = np.diff(words.starts)
    counts = np.maximum(1, -(-(lengths - WINDOW) // STEP) + 1)
    text = np.repeat(np.arange(len(lengths)), counts)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STEP
    places = (words.starts[:-1][text] + first)[:, None] + np.arange(WINDOW)
    inside = places < words.starts[1:][text][:, None]
    codes = np.append(words.codes, 0)[np.minimum(places, len(words.codes))]
    return np.where(inside, codes, len(words.distinct)), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """The recurrent network; ``p`` holds its parameters by name."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        self.p: dict[str, np.ndarray] = {
            "attend": np.zeros(2 * HIDDEN, "f4"), "out": random.normal(0, 0.3, 2 * HIDDEN).astype("f4"),
            "bias": np.zeros(1, "f4"),
        }
        for d in "fb":
            self.p[f"{d}x"] = random.normal(0, 0.5, (3, 3 * HIDDEN)).astype("f4")
            self.p[f"{d}h"] = random.normal(0, 0.3, (HIDDEN, 3 * HIDDEN)).astype("f4")
            self.p[f"{d}0"] = np.zeros(3 * HIDDEN, "f4")

    def _run(self, direction: str, inputs: np.ndarray, codes: np.ndarray, keep: list | None) -> np.ndarray:
        """States of one layer at every place of the windows."""
        p, n = self.p, HIDDEN
        projected = inputs @ p[f"{direction}x"] + p[f"{direction}0"]
        states = np.empty((codes.shape[1], len(codes), n), "f4")
        h = np.zeros((len(codes), n), "f4")
        order = range(codes.shape[1]) if direction == "f" else range(codes.shape[1] - 1, -1, -1)
        for t in order:
            x, u = projected[codes[:, t]], h @ p[f"{direction}h"]
            gates = _sigmoid(x[:, : 2 * n] + u[:, : 2 * n])
            fresh = np.tanh(x[:, 2 * n :] + gates[:, :n] * u[:, 2 * n :])
            if keep is not None:
                keep.append((t, h, gates, fresh, u[:, 2 * n :]))
            h = fresh + gates[:, n:] * (h - fresh)
            states[t] = h
        return states

    def forward(self, inputs: np.ndarray, codes: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The score of each window, before the logistic function."""
        notes: dict[str, list | None] = {d: None if keep is None else [] for d in "fb"}
        states = np.concatenate([self._run(d, inputs, codes, notes[d]) for d in "fb"], axis=2)
        blank = (codes == len(inputs) - 1).T
        blank[0] = False
        weight = np.where(blank, -np.inf, states @ self.p["attend"])
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if keep is not None:
            keep |= {"notes": notes, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"][0]

    def gradients(self, inputs: np.ndarray, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss, by backpropagation through time."""
        kept: dict = {}
        error = (_sigmoid(self.forward(inputs, codes, kept)) - labels) / len(labels)
        p, n, weight, states = self.p, HIDDEN, kept["weight"], kept["states"]
        g = {"bias": error.sum(keepdims=True), "out": error @ kept["pooled"]}
        pooled = error[:, None] * p["out"]
        by_place = np.einsum("tnh,nh->tn", states, pooled)
        attend = weight * (by_place - (weight * by_place).sum(axis=0))
        g["attend"] = np.einsum("tn,tnh->h", attend, states)
        on_states = weight[:, :, None] * pooled + attend[:, :, None] * p["attend"]
        for i, d in enumerate("fb"):
            g |= {k: np.zeros_like(p[k]) for k in (f"{d}x", f"{d}h", f"{d}0")}
            back = np.zeros((len(codes), n), "f4")
            for t, before, gates, fresh, recurrent in reversed(kept["notes"][d]):
                back = back + on_states[t][:, i * n : (i + 1) * n]
                reset, hold = gates[:, :n], gates[:, n:]
                on_fresh = back * (1 - hold) * (1 - fresh**2)
                on_hold = back * (before - fresh) * hold * (1 - hold)
                on_reset = on_fresh * recurrent * reset * (1 - reset)
                on_input = np.concatenate((on_reset, on_hold, on_fresh), axis=1)
                on_recurrent = np.concatenate((on_reset, on_hold, on_fresh * reset), axis=1)
                g[f"{d}x"] += inputs[codes[:, t]].T @ on_input
                g[f"{d}0"] += on_input.sum(axis=0)
                g[f"{d}h"] += before.T @ on_recurrent
                back = back * hold + on_recurrent @ p[f"{d}h"].T
        return g

    def train(self, inputs: np.ndarray, labels: np.ndarray, seed: int = 5) -> None:
        """Adam on windows given by their inputs (window, place, 3)."""
        random = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, _ROUNDS + 1):
            chosen = random.integers(0, len(inputs), _BATCH)
            table = np.concatenate((inputs[chosen].reshape(-1, 3), np.zeros((1, 3), "f4")))
            codes = np.arange(_BATCH * WINDOW).reshape(_BATCH, WINDOW)
            for k, g in self.gradients(table, codes, labels[chosen]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                rate = _RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                self.p[k] = (self.p[k] - rate * first[k] / (np.sqrt(second[k]) + 1e-8)).astype("f4")


class Model(NamedTuple):
    """A trained network, or without one the constant score."""

    evidence: Evidence | None
    network: Network | None
    threshold: float

    def logits(self, words: Words) -> np.ndarray:
        """The worst window's score of each text."""
        inputs = word_inputs(words, self.evidence)
        codes, text = windows(words)
        scores = np.concatenate(
            [self.network.forward(inputs, codes[a : a + _AT_ONCE]) for a in range(0, len(codes), _AT_ONCE)]
        )
        return np.maximum.reduceat(scores, np.searchsorted(text, np.arange(len(words.starts) - 1)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Toxicity from 0 to 1 of each text."""
        if self.network is None:
            return np.full(len(texts), self.threshold)
        return _sigmoid((self.logits(Words(texts)) - self.threshold).astype("f8"))


def train_model(texts: list[str], toxic: np.ndarray, toxic_share: float) -> Model:
    """Train on labelled texts; ``toxic_share`` is the share of toxic ones
    among all labels, for which the threshold is set."""
    if len(set(toxic.tolist())) < 2:
        return Model(None, None, toxic_share)
    read = [Words(pa.array([t])) for t in texts]
    fold, random, clean = np.arange(len(texts)) % _FOLDS, np.random.default_rng(1), toxic == 0
    seen = count_texts(read, toxic, fold)
    whole = seen.sum(axis=0)
    others = [evidence_of(whole - part, toxic.mean()) for part in seen]
    inputs = [word_inputs(w, others[f]) for w, f in zip(read, fold, strict=True)]
    cuts = [windows(w)[0] for w in read]
    network = Network()
    # A toxic text is toxic in some window: first the one with the most
    # evidence, then the one that the network itself finds worst.
    worst = [np.maximum(x[:, 1], 0)[c].sum(axis=1).argmax() for x, c in zip(inputs, cuts, strict=True)]
    examples, labels = [], []
    for _ in range(_MININGS):
        examples += [x[c[i]] for x, c, i in zip(inputs, cuts, worst, strict=True)]
        labels += toxic.tolist()
        for i in np.flatnonzero(clean):
            examples.append(inputs[i][cuts[i][random.integers(len(cuts[i]))]])
            labels.append(0)
        network.train(np.stack(examples), np.array(labels, "f4"))
        scores = [network.forward(x, c) for x, c in zip(inputs, cuts, strict=True)]
        worst = [x.argmax() for x in scores]
    logits = np.array([x.max() for x in scores])
    model = Model(evidence_of(whole, toxic.mean()), network, 0.0)
    order = np.argsort(logits)
    missed = np.cumsum(toxic[order]) / toxic.sum() * toxic_share
    wrong = (clean.sum() - np.cumsum(clean[order])) / clean.sum() * (1 - toxic_share)
    errors = missed + wrong
    # The middle of the widest cut with the fewest errors.
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    above = np.append(logits[order], logits[order][-1] + 1)
    cut = best[np.argmax(above[best + 1] - above[best])]
    return model._replace(threshold=float((above[cut] + above[cut + 1]) / 2))


def held_out(doc_id: Column) -> Column:
    """Whether the document's label is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_EVERY == 0, F.lit(False))


def labelled_sample(documents: DataFrame, known: DataFrame) -> DataFrame:
    """One ``(doc_id, text, toxic)`` per sampled id of ``known (doc_id, toxic)``.

    Texts of at most ``SAMPLE_BYTES`` are drawn by chance.  A class with fewer
    than ``LEAST_SHORT`` of them is filled up to that number with its shortest
    longer ones.  Ids and sizes are drawn first, so that only the texts of the
    sample are moved; an id with several texts gives the first by size and hash.
    """
    text = F.struct(F.octet_length("text").alias("size"), F.xxhash64("text").alias("hash"))
    sizes = documents.where("text is not null").select("doc_id", text.alias("of")).join(
        known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id"
    )
    first = stored(sizes.groupBy("doc_id", "toxic").agg(F.min("of").alias("of")), "labelled_sizes")
    short = F.col("of.size") <= SAMPLE_BYTES
    drawn = []
    for toxic, most in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE)):
        rows = first.where(F.col("toxic") == toxic)
        chosen = rows.where(short).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        lacking = max(0, LEAST_SHORT - chosen.count())
        drawn += [chosen, rows.where(~short).orderBy("of", "doc_id").limit(lacking)]
    # The sample's size is bounded by the limits above.
    sample = F.broadcast(reduce(DataFrame.unionByName, drawn))
    texts = documents.select("doc_id", "text", text.alias("of")).join(sample, ["doc_id", "of"])
    return texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic"))


def labelled_model(documents: DataFrame, labels: DataFrame) -> Model:
    """The model of the labels ``(doc_id, toxic)`` that are not held out."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    rows = labelled_sample(documents, known).toPandas().sort_values("doc_id")
    rows = rows.sample(frac=1, random_state=1)
    return train_model(rows["text"].tolist(), rows["toxic"].to_numpy("i8"), share)


def toxicity_score(spark: SparkSession, model: Model) -> Column:
    """Column with the toxicity of ``text``."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        parts = [shared.value.score(part["text"]) for part in slices([batch])]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score("text")


def clean_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below one half."""
    score = toxicity_score(documents.sparkSession, labelled_model(documents, labels))
    return documents.where(score < 0.5)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    documents = read_table(spark, tables_dir, "documents")
    model = labelled_model(documents, read_table(spark, tables_dir, "labels"))
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(spark, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
