"""Toxic sentences, learned from labels of whole documents (multiple-instance learning).

A sentence's chance of being toxic is logistic in its words. A document is toxic if at
least one of its sentences is (noisy-or). Training sees only document labels; what it
learns also tells which sentences are to blame.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from listenlake.llm.language_id import held_out
from listenlake.llm.sampling import sample_by_label
from listenlake.llm.stage import stage
from listenlake.llm.text import LOWER_CASE_LETTERS, add_text_columns
from listenlake.sources.tables import table_path

DOCUMENTS_PER_LABEL = 4000
OFFENDING = 0.5
_ENDS = bytes.maketrans(b".!?\r", b"\n\n\n\n")
_WORDS = bytearray(LOWER_CASE_LETTERS)
_WORDS[10] = 10  # keep the ends of sentences


def sentences(text: bytes) -> list[list[bytes]]:
    """Lower-cased words by sentence; sentences without words are left out."""
    return [words for part in text.translate(_ENDS).translate(bytes(_WORDS)).split(b"\n") if (words := part.split())]


class ToxicityModel:
    """Word weights and a bias; words it does not know weigh nothing."""

    def __init__(self, weights: dict[bytes, float], bias: float):
        self.weights, self.bias = weights, bias

    def sentence_scores(self, text: bytes) -> np.ndarray:
        parts = sentences(text)
        if not parts:
            return np.empty(0)
        words = [w for part in parts for w in part]
        weights = np.fromiter(map(self.weights.get, words, repeat(0.0)), float, len(words))
        starts = np.cumsum([0] + [len(part) for part in parts[:-1]])
        return 1 / (1 + np.exp(-np.clip(np.add.reduceat(weights, starts) + self.bias, -50, 50)))


def noisy_or(scores: np.ndarray) -> float:
    return float(1 - np.exp(np.log1p(-np.minimum(scores, 1 - 1e-15)).sum()))


def fit(texts: Iterable[tuple[int, bytes]], steps: int = 300, rate: float = 0.1, sparsity: float = 5e-5,
        least_documents: int = 5) -> ToxicityModel:
    """Fit word weights on (label, text) pairs by the likelihood of the document labels.

    Words seen in few documents are left out, and a penalty drives the weights of words
    without a clear effect to zero. Without documents of both labels, every text scores 0.
    """
    number: dict[bytes, int] = {}
    y, tokens, lengths, of_document = [], [np.empty(0, np.int64)], [], []
    for d, (label, text) in enumerate(texts):
        parts = sentences(text)
        y.append(label)
        lengths += [len(part) for part in parts]
        of_document += [d] * len(parts)
        tokens.append(np.array([number.setdefault(w, len(number)) for part in parts for w in part], np.int64))
    y = np.array(y)
    if len(set(y)) < 2:
        return ToxicityModel({}, -50.0)
    seen = np.bincount(np.concatenate([np.unique(t) for t in tokens]), minlength=len(number))
    common = np.flatnonzero(seen >= least_documents)
    place = np.full(len(number), -1)
    place[common] = np.arange(len(common))
    words, of_sentence = place[np.concatenate(tokens)], np.repeat(np.arange(len(lengths)), lengths)
    words, of_sentence, of_document = words[words >= 0], of_sentence[words >= 0], np.array(of_document)
    weights, bias = np.zeros(len(common)), -6.0
    mean, square = np.zeros(len(common) + 1), np.zeros(len(common) + 1)
    for step in range(1, steps + 1):
        raw = np.bincount(of_sentence, weights[words], len(of_document)) + bias
        # The negative log of the chance that no sentence of the document is toxic.
        clean = np.bincount(of_document, np.logaddexp(0, raw), len(y))
        pull = np.where(y == 1, -1 / np.expm1(np.clip(clean, 1e-4, 500)), 1.0) / len(y)
        slope = pull[of_document] / (1 + np.exp(-np.clip(raw, -50, 50)))
        grad = np.append(np.bincount(words, slope[of_sentence], len(common)), slope.sum())
        mean += 0.1 * (grad - mean)
        square += 0.01 * (grad ** 2 - square)
        size = np.sqrt(square / (1 - 0.99 ** step)) + 1e-8
        move = rate * mean / (1 - 0.9 ** step) / size
        weights -= move[:-1]
        bias = min(-4.0, bias - move[-1])
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity / size[:-1], 0)
    names = list(number)
    return ToxicityModel({names[w]: float(x) for w, x in zip(common, weights) if x}, float(bias))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "toxic", documents: int = DOCUMENTS_PER_LABEL) -> ToxicityModel:
    """Fit on at most ``documents`` labelled documents of each label (1 toxic, 0 not), whole texts.

    Labels without a document, null labels and other values are left out.
    """
    usable = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(F.col("label").isin(0, 1))
    chosen = stage(sample_by_label(usable, "id", "label", documents), "toxicity-sample")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
    return fit(sorted((r.label, (r.text or "").encode()) for r in texts.select("label", "text").toLocalIterator()))


_SENTENCE = StructType([StructField("sentence", LongType(), False), StructField("score", DoubleType(), False)])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``score`` of each whole text and its ``toxic_sentences``.

    The list holds number (from 0, among sentences with words) and score of the sentences
    that are more likely toxic than not. Null and empty texts score 0. Columns of these
    names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def work(texts: list[bytes], _: pa.RecordBatch) -> list:
            each = [sent.value.sentence_scores(text) for text in texts]
            found = [[{"sentence": int(i), "score": float(s[i])} for i in np.flatnonzero(s >= OFFENDING)] for s in each]
            kind = pa.list_(pa.struct([("sentence", pa.int64()), ("score", pa.float64())]))
            return [[noisy_or(s) for s in each], pa.array(found, kind)]
        return work

    return add_text_columns(docs, text_col, [StructField("score", DoubleType(), False),
                                             StructField("toxic_sentences", ArrayType(_SENTENCE, False), False)], start)


def document_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document, with a third of the labels held out from training."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = train_toxicity_model(docs, labels.where(~held_out("doc_id", 3, 1)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
