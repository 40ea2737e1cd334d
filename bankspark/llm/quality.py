"""A text-quality classifier on random-indexing word vectors.

Every word has a sparse random index vector, drawn from its hash. Its word
vector is the sum of the index vectors around each of its occurrences in the
whole corpus. A document is the mean of its words' vectors with the share of repeated
neighbours, and a two-layer network turns them into the probability of good quality. A temperature,
fitted on rows that the network has not seen, calibrates the probabilities.

Words share a fixed number of hashed rows, so the model's size does not depend
on the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 4096
DIMS = 64
FEATURES = DIMS + 1
WINDOW = 2
BLOCKS = 64
#: Runs of letters, digits and non-ASCII bytes, or runs of other visible characters.
_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")


def word_rows(text: str | None) -> np.ndarray:
    """The hashed row of each word of a text."""
    return np.fromiter(map(crc32, _TOKEN.findall((text or "").encode())), np.int64) % WORDS


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two positions and two signs for each row; one more row of zeros separates texts."""
    rng = np.random.default_rng(11)
    places = rng.permuted(np.tile(np.arange(DIMS), (WORDS + 1, 1)), axis=1)[:, :2]
    signs = rng.choice([-1.0, 1.0], (WORDS + 1, 2))
    signs[WORDS] = 0
    return places, signs


def context_sums(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """For each hashed word the summed index vectors of its neighbours, and in the last column its count.

    Tasks add up their own documents, then blocks of rows are added across
    tasks; the driver receives one matrix of fixed size.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index_vectors()
        sums = np.zeros((WORDS + 1, DIMS + 1))
        gap = np.full(WINDOW, WORDS)

        def add(parts: list[np.ndarray]) -> None:
            rows = np.concatenate(parts)
            sums[:, DIMS] += np.bincount(rows, minlength=WORDS + 1)
            for step in range(1, WINDOW + 1):
                for here, there in ((rows[step:], rows[:-step]), (rows[:-step], rows[step:])):
                    for k in range(2):
                        sums[:, :DIMS] += np.bincount(here * DIMS + places[there, k], signs[there, k],
                                                      (WORDS + 1) * DIMS).reshape(-1, DIMS)

        parts, held = [], 0
        for batch in batches:
            for text in batch.column(0):
                parts += [word_rows(text.as_py()), gap]
                held += len(parts[-2])
                if held > 1_000_000:
                    add(parts)
                    parts, held = [], 0
        if parts:
            add(parts)
        yield from _blocks({i: b for i, b in enumerate(np.split(sums[:WORDS], BLOCKS))})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                values = np.frombuffer(block).reshape(-1, DIMS + 1)
                blocks[i] = blocks.get(i, 0) + values
        yield from _blocks(blocks)

    schema = "block int, sums binary"
    added = (docs.select(F.col(text_col).cast("string")).mapInArrow(scan, schema)
             .repartition(BLOCKS, "block").mapInArrow(total, schema))
    out = np.zeros((BLOCKS, WORDS // BLOCKS, DIMS + 1))
    for block, sums in added.collect():
        out[block] = np.frombuffer(bytes(sums)).reshape(-1, DIMS + 1)
    return out.reshape(WORDS, DIMS + 1)


def _blocks(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if blocks:
        yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int32()),
                                          pa.array([b.tobytes() for b in blocks.values()], pa.binary())],
                                         ["block", "sums"])


class QualityModel:
    """Word vectors and a network; small enough to travel with each task."""

    def __init__(self, sums: np.ndarray):
        counts = sums[:, DIMS]
        share = counts / max(counts.sum(), 1)
        length = np.linalg.norm(sums[:, :DIMS], axis=1, keepdims=True)
        vectors = sums[:, :DIMS] / np.maximum(length, 1e-9)
        # Frequent words say little about a text, so they count for less.
        self.vectors = (vectors * (1e-2 / (1e-2 + share))[:, None]).astype(np.float32)
        self.layers = [np.zeros((FEATURES, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)]
        self.centre, self.scale, self.temperature = np.zeros(FEATURES), np.ones(FEATURES), 1.0

    def embed(self, text: str | None) -> np.ndarray:
        """The mean word vector of a whole text, and how often a word follows itself; zeros without words."""
        rows, out = word_rows(text), np.zeros(FEATURES)
        if len(rows):
            out[:DIMS] = np.bincount(rows, minlength=WORDS) @ self.vectors / len(rows) if len(rows) > WORDS \
                else self.vectors[rows].mean(axis=0)
            out[DIMS] = (rows[1:] == rows[:-1]).sum() / len(rows)
        return out

    def _logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2)[:, 0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._logits(x) / self.temperature, -40, 40)))

    def train(self, x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 60) -> None:
        """Fit the network on four fifths of the rows and the temperature on the rest."""
        if not len(y):
            return
        rng = np.random.default_rng(5)
        order = rng.permutation(len(y))
        held, used = order[:len(y) // 5], order[len(y) // 5:]
        self.centre, self.scale = x[used].mean(0), x[used].std(0) + 1e-6
        share = (y[used].sum() + 1) / (len(used) + 2)
        self.layers = [rng.normal(0, FEATURES ** -0.5, (FEATURES, hidden)), np.zeros(hidden),
                       rng.normal(0, hidden ** -0.5, (hidden, 1)), np.array([np.log(share / (1 - share))])]
        z = (x - self.centre) / self.scale
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.layers]
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
                w1, b1, w2, b2 = self.layers
                h = np.tanh(z[rows] @ w1 + b1)
                error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -40, 40))) - y[rows, None]) / len(rows)
                back = error @ w2.T * (1 - h * h)
                step += 1
                for i, slope in enumerate((z[rows].T @ back + 1e-4 * w1, back.sum(0), h.T @ error + 1e-4 * w2,
                                           error.sum(0))):
                    m, v = moments[i]
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope * slope - v)
                    self.layers[i] = self.layers[i] - 0.005 * (m / (1 - 0.9 ** step)) / (
                        np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        if len(held):
            logits = self._logits(x[held])
            choices = np.geomspace(0.25, 8, 60)
            losses = [np.logaddexp(0, np.where(y[held] == 1, -1, 1) * logits / t).mean() for t in choices]
            self.temperature = float(choices[int(np.argmin(losses))])

    def score(self, text: Column) -> Column:
        """The probability of good quality of each whole text, between 0 and 1; never null."""

        @F.pandas_udf("double")
        def quality(texts: pd.Series) -> pd.Series:
            return pd.Series(self.probabilities(np.stack([self.embed(t) for t in texts]))) if len(texts) else \
                pd.Series(dtype=float)

        return quality(text.cast("string"))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample_rows: int = 20_000) -> QualityModel:
    """Learn word vectors from all documents and the network from labelled ones.

    The network sees at most ``sample_rows`` labelled rows, picked by a hash of
    their id. Rows with a null id or label teach nothing. Without any labelled
    text the scores are all 0.5.
    """
    model = QualityModel(context_sums(docs, text_col))
    picked = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
              .where("_id is not null and _label in (0, 1)").orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [model.embed(t.as_py()).astype(np.float32).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], ["label", "vector"])

    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
            .join(F.broadcast(picked), "_id").select("_label", "_text")
            .mapInArrow(embed, "label int, vector binary").collect())
    x = np.array([np.frombuffer(bytes(r.vector), np.float32) for r in rows], float).reshape(-1, FEATURES)
    model.train(x, np.array([r.label for r in rows], int))
    return model
