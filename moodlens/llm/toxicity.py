"""Toxicity of texts, learned from labelled documents.

Disguised words are restored first (see ``deobfuscate``). Toxic language shows in a few
words and word stems, so training finds the words and beginnings of words that stand in
toxic documents far more often than in others. A logistic model then weighs how strong
and how dense these signs are in a text. Its inputs come from the text alone.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from moodlens.llm.deobfuscate import LOOK_ALIKES, Decoder, character_model
from moodlens.llm.memory import kept_for_stage
from moodlens.llm.words import WordCodes, WordTable, slices, word_codes
from moodlens.session import new_folder
from moodlens.sources.sinks import materialize

# About so many labelled documents are used for training, chosen by a hash of their id.
MAX_LABELLED = 20_000
STEMS = (4, 5, 6, 7)
# Signs kept at most, the clearest first; a sign needs this standard score and log odds.
MAX_SIGNS = 20_000
MIN_SCORE, MIN_ODDS, MIN_DOCUMENTS = 4.0, 1.5, 3
CLEAR = 2.0
# Single letters read together: two steps at a time.
RUN_STEP = 32


def signs(word: str) -> list[str]:
    """A word's signs: itself, closed by a space, and its beginnings."""
    return [f"{word} ", *(word[:k] for k in STEMS if len(word) >= k)]


def spelled_out(coded: WordCodes) -> list[tuple[int, str]]:
    """(text, letters) of every run of three or more single letters or look-alikes, such as ``i d 1 o t``."""
    single = np.array([len(w) == 1 and (w.isalpha() or w in LOOK_ALIKES) for w in coded.words], bool)[coded.codes]
    text = np.repeat(np.arange(len(coded)), np.diff(coded.starts))
    edge = np.diff(np.concatenate([[0], single.view(np.int8), [0]]))
    out = []
    for first, last in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
        for part in np.split(np.arange(first, last), np.flatnonzero(np.diff(text[first:last])) + 1):
            # Long runs are read in overlapping parts, each longer than any word, so that the work grows with the run.
            for start in range(0, max(len(part) - RUN_STEP, 1), RUN_STEP):
                letters = [coded.words[c] for c in coded.codes[part[start:start + 2 * RUN_STEP]]]
                if len(letters) >= 3 and any(map(str.isalpha, letters)):
                    out.append((int(text[part[0]]), " ".join(letters)))
    return out


@dataclass
class ToxicityModel:
    """Signs with their log odds, the logistic model's weights, and the character model."""

    characters: np.ndarray
    odds: dict[str, float]
    weights: np.ndarray
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def word_odds(self, decoder: Decoder, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The strongest sign of every word."""
        get = self.odds.get
        found = (max((get(s, 0.0) for part in decoder.words(w.lower()) for s in signs(part)), default=0.0) for w in words)
        return np.fromiter(found, np.float64, len(words)), np.ones(len(words), np.int64)

    def inputs(self, texts: pa.Array) -> np.ndarray:
        """One row per text: how strong, how many, how dense its signs are."""
        coded = word_codes(texts)
        table: WordTable = kept_for_stage(("toxicity", self.key), lambda: WordTable(
            partial(self.word_odds, Decoder(self.characters))))
        values, starts, _ = table.lookup(coded.words)
        odds = np.append(values[starts][coded.codes], 0.0)
        counts = np.diff(coded.starts)
        some = counts > 0
        total, most, clear = np.zeros(len(coded)), np.zeros(len(coded)), np.zeros(len(coded))
        if some.any():
            first = coded.starts[:-1][some]
            total[some] = np.add.reduceat(odds, first)
            most[some] = np.maximum.reduceat(odds, first)
            clear[some] = np.add.reduceat((odds > CLEAR).astype(float), first)
        runs = spelled_out(coded)
        if runs:
            values, starts, _ = table.lookup([letters for _, letters in runs])
            for (text, _), value in zip(runs, values[starts]):
                total[text] += value
                most[text] = max(most[text], value)
                clear[text] += value > CLEAR
        return np.column_stack([np.ones(len(coded)), most, np.log1p(clear), np.log1p(1000 * clear / np.maximum(counts, 1)),
                                np.log1p(total)])

    def score(self, text: Column) -> Column:
        """Probability, 0 to 1, that a text is toxic; null counts as empty."""
        @F.arrow_udf(DoubleType())
        def toxicity(texts: pa.Array) -> pa.Array:
            inputs = [self.inputs(b.column("text")) for b in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))]
            return pa.array(logistic(np.concatenate(inputs) @ self.weights) if inputs else [], pa.float64())
        return toxicity(text)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Weights of a logistic model, by Newton's method; without both labels, a constant."""
    weights = np.zeros(inputs.shape[1])
    if not 0 < labels.sum() < len(labels):
        weights[0] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        return weights
    for _ in range(50):
        p = logistic(inputs @ weights)
        slope = inputs.T @ (labels - p) - penalty * weights
        bend = inputs.T @ (inputs * (p * (1 - p))[:, None]) + penalty * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _count_signs(batches: Iterator[pa.RecordBatch], characters: np.ndarray) -> Iterator[pa.RecordBatch]:
    decoder = Decoder(characters)
    for batch in slices(batches):
        coded = word_codes(batch.column("text"))
        of_word = [{s for part in decoder.words(w.lower()) for s in signs(part)} for w in coded.words]
        toxic = batch.column("toxic").to_pylist()
        counts = Counter(), Counter()
        spelled: dict[int, list[str]] = {}
        for text, letters in spelled_out(coded):
            spelled.setdefault(text, []).extend(s for part in decoder.words(letters.lower()) for s in signs(part))
        for i, label in enumerate(toxic):
            own = np.unique(coded.codes[coded.starts[i]:coded.starts[i + 1]])
            counts[label].update(set(spelled.get(i, ())).union(*(of_word[c] for c in own)))
        found = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.string()), pa.array([counts[1][s] for s in found], pa.int64()),
             pa.array([counts[0][s] for s in found], pa.int64())], ["sign", "toxic", "clean"])


def _inputs(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays([pa.array(list(model.inputs(batch.column("text"))), pa.list_(pa.float64())),
                                          batch.column("toxic")], ["inputs", "toxic"])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learns from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    The character model counts all texts; signs and weights come from about
    ``max_labelled`` labelled documents. Labels that are null, or whose document is
    missing, are ignored. Without labels of both kinds, all texts get the same score.
    """
    spark = docs.sparkSession
    characters = character_model(docs)
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    share = min(1.0, max_labelled / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The chosen labels are two numbers for each of about max_labelled documents.
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
                         .repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))),
                         new_folder(spark, "labelled"))
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    model = ToxicityModel(characters, {}, np.zeros(5))
    if toxic and clean:
        share = (F.col("toxic") + F.col("clean")) / (toxic + clean)
        spread = F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
        counted = (sample.mapInArrow(partial(_count_signs, characters=characters), "sign string, toxic bigint, clean bigint")
                   .groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                   .where(F.col("toxic") + F.col("clean") >= MIN_DOCUMENTS)
                   .withColumn("z", F.try_divide(F.col("toxic") / toxic - F.col("clean") / clean, spread))
                   .withColumn("odds", F.log((F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))))
                   .where((F.col("z") > MIN_SCORE) & (F.col("odds") > MIN_ODDS)))
        model.odds = {r.sign: r.odds for r in counted.orderBy(F.desc("z"), "sign").limit(MAX_SIGNS).collect()}
    rows = sample.mapInArrow(partial(_inputs, model=model), "inputs array<double>, toxic int").collect()
    if rows:
        model.weights = fit_logistic(np.array([r.inputs for r in rows]), np.array([r.toxic for r in rows], float))
    return model
