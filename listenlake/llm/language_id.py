"""Language identification with a small bidirectional gated recurrent network over bytes.

Texts are read in windows of consecutive bytes. At every byte the network has seen all of
the window, from both ends, and gives a probability to each language. The mean over the
letters of the whole text is the document's. The network is trained in numpy by
backpropagation through time on windows of a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from listenlake.llm.sampling import sample_by_label
from listenlake.llm.text import add_text_columns, slices_by_bytes
from listenlake.sources.tables import table_path

WINDOW = 64
HIDDEN = 8
UNKNOWN = "und"
# Documents sampled for each language, and windows taken from each of them.
DOCUMENTS_PER_LANGUAGE, WINDOWS_PER_DOCUMENT = 1000, 8
_BATCH = 2048
_ASCII_LETTERS = np.array([chr(c).isalpha() for c in range(128)])
_LETTERS = np.concatenate((_ASCII_LETTERS, np.ones(128, bool)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class LanguageModel:
    """Weights by direction (forward, backward): bytes to gates, gates, candidate, and the output."""

    labels: list[str]
    byte: np.ndarray    # 2 x 3H x 256: update gate, reset gate, candidate
    gates: np.ndarray   # 2 x 2H x H
    state: np.ndarray   # 2 x H x H
    out: np.ndarray     # 2 x K x H
    bias: np.ndarray    # K x 1

    def pool(self, windows: np.ndarray) -> np.ndarray:
        """Sum of each language's probability over the letters of each window (K x windows)."""
        steps, size, h = windows.shape[0], windows.shape[1], self.state.shape[1]
        scores = np.empty((steps, len(self.labels), size), np.float32)
        for way in (0, 1):
            # With halved weights, tanh gives the gates directly: sigmoid(x) = (tanh(x / 2) + 1) / 2.
            byte = self.byte[way].copy()
            byte[:2 * h] *= 0.5
            gates, state, out = self.gates[way] * np.float32(0.5), self.state[way], self.out[way]
            now, sums = np.zeros((h, size), np.float32), np.empty((3 * h, size), np.float32)
            for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
                np.take(byte, windows[t], axis=1, out=sums, mode="clip")
                gate, fresh = sums[:2 * h], sums[2 * h:]
                gate += gates @ now
                np.tanh(gate, out=gate)
                gate += 1
                gate *= 0.5
                gate[h:] *= now
                fresh += state @ gate[h:]
                np.tanh(fresh, out=fresh)
                fresh -= now
                fresh *= gate[:h]
                now += fresh
                if way == 0:
                    np.matmul(out, now, out=scores[t])
                else:
                    scores[t] += out @ now
        scores += self.bias
        np.exp(scores, out=scores)
        scores *= (_LETTERS[windows] / scores.sum(1))[:, None]
        return scores.sum(0)

    def document_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over the letters of each text; zeros without letters."""
        total = np.zeros((len(texts), len(self.labels)))
        for lo, hi in slices_by_bytes(texts):
            padded = b"".join(t + bytes(-len(t) % WINDOW) for t in texts[lo:hi])
            windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)
            owner = np.repeat(np.arange(lo, hi), [-(-len(t) // WINDOW) for t in texts[lo:hi]])
            for at in range(0, len(windows), _BATCH):
                sums = self.pool(np.ascontiguousarray(windows[at:at + _BATCH].T)).astype(float)
                mine = owner[at:at + _BATCH]
                for k in range(len(self.labels)):
                    total[lo:hi, k] += np.bincount(mine - lo, sums[k], hi - lo)
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def _forward(model: LanguageModel, way: int, x: np.ndarray) -> list[tuple]:
    """States of one direction for a training batch, in the order of ``x``."""
    h = model.state.shape[1]
    now, kept = np.zeros((h, x.shape[1]), np.float32), []
    for row in x:
        sums = model.byte[way][:, row]
        gate = _sigmoid(sums[:2 * h] + model.gates[way] @ now)
        fresh = np.tanh(sums[2 * h:] + model.state[way] @ (gate[h:] * now))
        after = now + gate[:h] * (fresh - now)
        kept.append((now, gate[:h], gate[h:], fresh, after))
        now = after
    return kept


def _backward(model: LanguageModel, way: int, x: np.ndarray, kept: list[tuple], above: np.ndarray) -> tuple:
    """Gradients of one direction; ``above`` holds those of its states from the output."""
    h = model.state.shape[1]
    gates, state = np.zeros_like(model.gates[way]), np.zeros_like(model.state[way])
    sums = np.empty((len(x), 3 * h, x.shape[1]), np.float32)
    carried = np.zeros_like(above[0])
    for t in range(len(x) - 1, -1, -1):
        now, update, reset, fresh, _ = kept[t]
        grad = above[t] + carried
        d_fresh = grad * update * (1 - fresh ** 2)
        state += d_fresh @ (reset * now).T
        back = model.state[way].T @ d_fresh
        d_gate = np.concatenate((grad * (fresh - now) * update * (1 - update), back * now * reset * (1 - reset)))
        gates += d_gate @ now.T
        carried = grad * (1 - update) + back * reset + model.gates[way].T @ d_gate
        sums[t] = np.concatenate((d_gate, d_fresh))
    flat = x.ravel()
    byte = np.stack([np.bincount(flat, sums[:, k].ravel(), 256) for k in range(3 * h)]).astype(np.float32)
    return byte, gates, state


def gradients(model: LanguageModel, x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over the letters of a batch (steps x windows), and its gradients."""
    ways = [_forward(model, 0, x), _forward(model, 1, x[::-1])]
    states = [np.stack([k[4] for k in ways[0]]), np.stack([k[4] for k in ways[1]])[::-1]]
    scores = model.out[0] @ states[0] + model.out[1] @ states[1] + model.bias
    chance = np.exp(scores - scores.max(1, keepdims=True))
    chance /= chance.sum(1, keepdims=True)
    weight = (_LETTERS[x] & (x > 0)).astype(np.float32)
    weight /= max(1.0, weight.sum())
    of = np.broadcast_to(y, x.shape)[:, None]
    loss = -float((weight * np.log(np.take_along_axis(chance, of, 1)[:, 0] + 1e-12)).sum())
    np.put_along_axis(chance, of, np.take_along_axis(chance, of, 1) - 1, 1)
    chance *= weight[:, None]
    out = np.stack([np.einsum("tkb,thb->kh", chance, s) for s in states])
    above = [np.einsum("kh,tkb->thb", model.out[way], chance) for way in (0, 1)]
    first = _backward(model, 0, x, ways[0], above[0])
    second = _backward(model, 1, x[::-1], ways[1], above[1][::-1])
    return loss, [np.stack(pair) for pair in zip(first, second)] + [out, chance.sum((0, 2))[:, None]]


def new_model(labels: list[str], rng: np.random.Generator, hidden: int = HIDDEN) -> LanguageModel:
    draw = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
    return LanguageModel(labels, draw(0.3, 2, 3 * hidden, 256), draw(hidden ** -0.5, 2, 2 * hidden, hidden),
                         draw(hidden ** -0.5, 2, hidden, hidden), draw(0.3, 2, len(labels), hidden),
                         np.zeros((len(labels), 1), np.float32))


def fit(windows: list[tuple[str, bytes]], steps: int = 700, batch: int = 256, rate: float = 0.02, seed: int = 1) -> LanguageModel:
    """A network trained on labelled windows with Adam, each language drawn equally often."""
    labels = sorted({label for label, _ in windows})
    rng = np.random.default_rng(seed)
    model = new_model(labels, rng)
    if len(labels) < 2:
        return model
    by_label = [np.frombuffer(b"".join(w[:WINDOW].ljust(WINDOW, b"\0") for label, w in windows if label == name),
                              np.uint8).reshape(-1, WINDOW) for name in labels]
    weights = [model.byte, model.gates, model.state, model.out, model.bias]
    mean, square = [[np.zeros_like(w) for w in weights] for _ in range(2)]
    for step in range(1, steps + 1):
        y = rng.integers(0, len(labels), batch)
        x = np.stack([by_label[k][rng.integers(len(by_label[k]))] for k in y], axis=1)
        _, grads = gradients(model, x, y)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, grads, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= (pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                         documents: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Fit the network on windows from a bounded sample of ``documents`` of each language.

    Rows with a null text or label are left out. At most ``documents`` x
    ``WINDOWS_PER_DOCUMENT`` windows of 64 bytes for each language reach the Spark driver.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                           F.col(text_col).cast("binary").alias("text")).where(F.octet_length("text") > 0)
    starts = F.transform(F.sequence(F.lit(1), F.lit(WINDOWS_PER_DOCUMENT)), lambda i: F.substring(
        "text", (F.pmod(F.xxhash64("id", i), F.greatest(F.octet_length("text") - WINDOW // 2, F.lit(1))) + 1).cast("int"),
        F.lit(WINDOW)))
    sample = sample_by_label(rows, "id", "label", documents).select("label", starts.alias("windows"))
    return fit(sorted((r.label, bytes(w)) for r in sample.collect() for w in r.windows))


def _has_letters(text: bytes) -> bool:
    return any(c.isalpha() for c in text.decode("utf-8", "replace"))


def label_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", prefix: str = "") -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score``, the mean probability over all letters.

    Null texts, and texts without a letter in any script, are ``und`` with score 0; so is
    everything if the model knows no language. Columns of these names are replaced; a ``prefix``
    for the new ones keeps them.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = sent.value

        def work(texts: list[bytes], _: pa.RecordBatch) -> list:
            if not model.labels:
                return [[UNKNOWN] * len(texts), [0.0] * len(texts)]
            chance = model.document_probabilities(texts)
            best = chance.argmax(1)
            known = [p > 0 and _has_letters(t) for p, t in zip(chance.max(1), texts)]
            return [[model.labels[k] if ok else UNKNOWN for k, ok in zip(best, known)],
                    [min(1.0, float(p)) if ok else 0.0 for p, ok in zip(chance.max(1), known)]]
        return work

    return add_text_columns(docs, text_col, [StructField(f"{prefix}lang_pred", StringType(), False),
                                             StructField(f"{prefix}score", DoubleType(), False)], start)


def held_out(id_col: str, parts: int, part: int) -> Column:
    """True for the rows that a fixed hash of the id keeps from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document, with a quarter held out from training."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    model = train_language_model(docs.where(~held_out("doc_id", 4, 2)))
    return label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
