"""Quality scores from a generalised additive model with pairwise interactions.

Each text is described by a few measures of its form. The model is a lookup
table per measure and per chosen pair of measures, so that a score can be read
off as a sum and explained term by term. The tables are learned by boosting
shallow trees on one measure after another, round by round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridlens.llm import words

MEASURES = ("length", "words", "word_length", "capitals", "digits", "marks", "symbols", "beyond_ascii",
            "lines", "distinct_words", "repeated_lines", "short_words", "longest_word")
_CLASSES = np.zeros((5, 256), bool)
for _row, _bytes in enumerate((range(65, 91), range(48, 58), b".,;:?'\"-()", b"!#$%&*+/<=>@[\\]^_`{|}~", range(128, 256))):
    _CLASSES[_row, list(_bytes)] = True
BINS = 32
PAIR_BINS = 8


def _per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values)))[at])


def _distinct(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.array([len(np.unique(hashes[a:b])) for a, b in zip(at[:-1], at[1:])], float)


def _measure(column: pa.Array) -> np.ndarray:
    """The MEASURES of each text, one row per text."""
    data, at = words.utf8(column)
    hashes, starts, ends, first = words.words(data, at)
    size, n = np.diff(at) + 1.0, np.maximum(np.diff(first), 1.0)
    lengths = ends - starts
    capitals, digits, marks, symbols, beyond = (_per_text(c[data], at) for c in _CLASSES)

    # A line's hash is the sum of its words' hashes times their place in it.
    line = np.cumsum(data == 10)[starts] if len(starts) else starts
    text = np.searchsorted(first, np.arange(len(starts)), "right")
    opens = np.flatnonzero(np.diff(line + text * (len(data) + 1), prepend=-1))
    place = np.arange(len(starts)) - np.repeat(opens, np.diff(np.append(opens, len(starts))))
    lines = np.add.reduceat(words.mix(hashes + place.astype(np.uint64)), opens) if len(opens) else hashes
    line_first = np.searchsorted(opens, first)
    n_lines = np.maximum(np.diff(line_first), 1.0)

    longest = np.zeros(len(column))
    np.maximum.at(longest, text - 1, lengths)
    return np.column_stack([
        np.log(size), np.log(n), _per_text(lengths, first) / n, capitals / size, digits / size, marks / n,
        symbols / n, beyond / size, n_lines / n, _distinct(hashes, first) / n,
        1 - np.maximum(_distinct(lines, line_first), 1) / n_lines, _per_text(lengths <= 3, first) / n, np.log1p(longest)])


def measure_texts(docs: DataFrame) -> DataFrame:
    """Measures of every whole text: ``doc_id`` and ``measures`` (in the order of MEASURES).

    A null text counts as empty.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch):
                values = _measure(piece.column("text"))
                at = pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(MEASURES))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.ListArray.from_arrays(at, pa.array(values.ravel()))], ["doc_id", "measures"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        measure, f"doc_id {key}, measures array<double>")


@dataclass
class AdditiveModel:
    """Log-odds as an intercept plus one table entry per measure and per pair of measures."""

    edges: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, measures: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, measures[:, i], "right") for i, e in enumerate(self.edges)])

    def score(self, measures: np.ndarray) -> np.ndarray:
        """The probability of good quality."""
        bins = self.bins(measures)
        total = np.full(len(bins), self.intercept)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        coarse = bins * PAIR_BINS // BINS
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def _cut(gradient: np.ndarray, weight: np.ndarray, least: float) -> tuple[float, int]:
    """The best place to cut a row of bins in two, and what it gains."""
    g, h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    rest_g, rest_h = gradient.sum() - g, weight.sum() - h
    gain = g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - gradient.sum()**2 / (weight.sum() + 1)
    gain = np.where((h >= least) & (rest_h >= least), gain, -1.0)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (-1.0, 0)


def _tree(gradient: np.ndarray, weight: np.ndarray, least: float) -> np.ndarray:
    """A tree of at most three leaves over one measure's bins, as a table of steps."""
    leaves = [(0, len(gradient))]
    for _ in range(2):
        options = [(*_cut(gradient[a:b], weight[a:b], least), a, b) for a, b in leaves]
        gain, at, a, b = max(options)
        if gain <= 0:
            break
        leaves.remove((a, b))
        leaves += [(a, a + at), (a + at, b)]
    table = np.zeros(len(gradient))
    for a, b in leaves:
        table[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1)
    return table


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, least: float) -> np.ndarray:
    """A tree over two measures: one cut along either, then one cut of each half along the other."""
    def halves(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
        gain, at = _cut(g.sum(axis=1), h.sum(axis=1), least)
        if gain <= 0:
            return 0.0, np.zeros_like(g)
        table = np.empty_like(g)
        for part in (slice(0, at), slice(at, None)):
            inner, cut = _cut(g[part].sum(axis=0), h[part].sum(axis=0), least)
            cut = cut if inner > 0 else g.shape[1]
            for side in (slice(0, cut), slice(cut, None)):
                table[part, side] = g[part, side].sum() / (h[part, side].sum() + 1)
            gain += max(inner, 0.0)
        return gain, table

    along, across = halves(gradient, weight), halves(gradient.T, weight.T)
    return along[1] if along[0] >= across[0] else across[1].T


def fit_additive_model(measures: np.ndarray, good: np.ndarray, rounds: int = 150, pairs: int = 6,
                       rate: float = 0.15, least: float = 2.0) -> AdditiveModel:
    """Learns the tables from measures (rows by MEASURES) and labels (1 good, 0 bad)."""
    prior = (good.sum() + 1) / (len(good) + 2)
    quantiles = np.arange(1, BINS) / BINS
    edges = [np.quantile(column, quantiles) if len(column) else quantiles for column in measures.T]
    model = AdditiveModel(edges, float(np.log(prior / (1 - prior))), [np.zeros(BINS) for _ in edges])
    bins, total = model.bins(measures), np.full(len(good), model.intercept)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            g, h = (np.bincount(bins[:, i], x, BINS) for x in residuals())
            step = rate * _tree(g, h, least)
            table += step
            total += step[bins[:, i]]

    coarse = bins * PAIR_BINS // BINS
    cells = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i, j in combinations(range(len(edges)), 2)}
    square = lambda cell, x: np.bincount(cell, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)
    g, h = residuals()
    worth = {pair: float((square(cell, g)**2 / (square(cell, h) + 1)).sum()) for pair, cell in cells.items()}
    model.pairs = sorted(worth, key=worth.get, reverse=True)[:pairs]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(rounds // 3):
        for pair, table in zip(model.pairs, model.pair_tables):
            step = rate * _pair_tree(*(square(cells[pair], x) for x in residuals()), least)
            table += step
            total += step.ravel()[cells[pair]]
    return model


def learn_quality(measured: DataFrame, labels: DataFrame, most_rows: int = 50_000) -> AdditiveModel:
    """Fits the model to labelled documents (``doc_id``, ``quality`` 0 or 1).

    At most ``most_rows`` of them, drawn by a hash of their doc_id, are used;
    only their measures reach the driver. Labels that are null are left out.
    """
    rows = (measured.join(labels.select("doc_id", "quality").dropna().dropDuplicates(["doc_id"]), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).select("measures", "quality").toPandas())
    measures = np.array(rows["measures"].tolist(), float).reshape(-1, len(MEASURES))
    return fit_additive_model(measures, rows["quality"].to_numpy(float))


def score_quality(measured: DataFrame, model: AdditiveModel) -> DataFrame:
    """The quality score of measured texts: ``doc_id`` and ``score`` (0 to 1, higher is better)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("measures").flatten().to_numpy().reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(values))], ["doc_id", "score"])

    key = measured.schema["doc_id"].dataType.simpleString()
    return measured.select("doc_id", "measures").mapInArrow(score, f"doc_id {key}, score double")
