"""Score document quality by co-training on two views: the text, and the metadata of its page.

Few documents are labelled.  A classifier per view learns from them; over some rounds each view labels
all other documents that it is sure of, and the other view learns from those.  Spark goes through the whole
corpus in each round and only gathers how often hashed features occur with either label, so every document can
teach and the gathered counts have a fixed size.  Both views are calibrated on labelled documents kept aside,
combined, and applied to every document.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrow_columns import unused_name, with_struct

# Most labelled rows that the classifiers are first fitted on; all other documents teach in the later rounds.
LABELLED_ROWS = 6000
ROUNDS = 3
# Hash values that features are counted under.
HASHES = 1 << 17
# How sure a view must be to label a document for the other view.
CONFIDENT = 0.97
FIT_STEPS = 120
# A feature must occur in so many fitted documents.
LEAST_DOCUMENTS = 5
# A feature must differ between the classes by so much that chance rarely explains it.
LEAST_CHI2 = 25.0

_PART = re.compile(r"[^\W\d_]+|(?:[^\w\s]|_)+")
_SHOUTED = re.compile(r"[A-ZÀ-Þ]{2,}")


def text_features(text: str | None) -> set[str]:
    """Words and signs of a text, and how repetitive, shouted and long-worded it is."""
    parts = _PART.findall((text or "").lower())
    found = set(parts)
    n = len(parts) or 1
    found.add(f"# distinct {int(10 * len(found) / n)} of {int(math.log2(n))}")
    found.add(f"# shouted {int(5 * len(_SHOUTED.findall(text or '')) / n)}")
    found.add(f"# length {min(12, int(len(text or '') / n))}")
    return found


def page_features(lang, source, n_chars) -> set[str]:
    """Language, source and size of a document, and pairs of them."""
    size = int(math.log2(max(1, n_chars))) if n_chars is not None and n_chars == n_chars else None
    return {f"lang {lang}", f"source {source}", f"size {size}", f"lang {lang} size {size}"}


def hashed(features: set[str]) -> np.ndarray:
    """Numbers that features are counted under."""
    return np.fromiter((zlib.crc32(feature.encode()) % HASHES for feature in features), np.int64, len(features))


class View(NamedTuple):
    """A calibrated classifier over present features.

    ``weights`` come from labelled documents, ``taught`` (by hash) from those that the other view labelled.
    """

    weights: dict[str, float]
    taught: np.ndarray | None = None
    mix: tuple[float, float, float] = (1.0, 0.0, 0.0)

    def margin(self, features: set[str], codes: np.ndarray) -> float:
        """Calibrated log-odds that a document with these features belongs to the class."""
        get, (own, other, shift) = self.weights.get, self.mix
        total = own * sum(get(feature, 0.0) for feature in features) + shift
        return total + other * float(self.taught[codes].sum()) if other else total


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(inputs: np.ndarray, target: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a small dense logistic regression by Newton's method, lightly regularised."""
    w = np.zeros(inputs.shape[1])
    for _ in range(min(steps, 25)):
        p = _sigmoid(inputs @ w)
        hessian = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(len(w))
        w -= np.linalg.solve(hessian, inputs.T @ (p - target) + 1e-2 * w)
    return w


class Features(NamedTuple):
    """Features of some documents as numbers: those of all documents in a row, each document's end, and names."""

    codes: np.ndarray
    ends: np.ndarray
    names: pa.Array

    @classmethod
    def of(cls, lists: pa.Array) -> Features:
        """Number the features of a column with a list of them per document."""
        encoded = lists.flatten().dictionary_encode()
        return cls(encoded.indices.to_numpy(), np.cumsum(lists.value_lengths().to_numpy()), encoded.dictionary)

    def among(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every feature of the chosen documents: the document's place in ``chosen``, and the feature."""
        sizes = np.diff(np.r_[0, self.ends])[chosen]
        at = np.repeat(np.arange(len(chosen)), sizes)
        return at, self.codes[np.arange(len(at)) + np.repeat(self.ends[chosen] - np.cumsum(sizes), sizes)]


def _tells(own: np.ndarray, both: np.ndarray, share: float, documents: float) -> np.ndarray:
    """Whether features occur in one class (``own`` of ``both``) more often than chance explains."""
    spread = both * share * (1 - share) * (1 - both / documents) + 1e-9
    strength = np.maximum(np.abs(own - both * share) - 0.5, 0) ** 2 / spread
    return (both >= LEAST_DOCUMENTS) & (strength >= LEAST_CHI2)


def telling_features(at: np.ndarray, codes: np.ndarray, target: np.ndarray, features: int) -> np.ndarray:
    """Whether each feature occurs in one class more often than chance explains, by a chi-squared test."""
    own = np.bincount(codes[target[at] > 0.5], minlength=features)
    return _tells(own, np.bincount(codes, minlength=features), target.mean(), len(target))


def fit_view(documents: Features, chosen: np.ndarray, target: np.ndarray, steps: int = FIT_STEPS) -> tuple[np.ndarray, float]:
    """Weight per feature, and bias, of a classifier of the chosen documents.

    It is fitted by gradient descent with a step size per feature.
    """
    at, codes = documents.among(chosen)
    telling = telling_features(at, codes, target, len(documents.names))
    at, columns = at[telling[codes]], (np.cumsum(telling) - 1)[codes[telling[codes]]]
    # Both classes weigh the same, however rare one is.
    share = np.where(target > 0.5, 0.5 / max(1, target.sum()), 0.5 / max(1, (1 - target).sum()))
    w, bias = np.zeros(telling.sum()), 0.0
    seen, seen_bias = np.full(len(w), 1e-8), 1e-8
    for _ in range(steps):
        margin = bias + np.bincount(at, weights=w[columns], minlength=len(chosen))
        error = share * (_sigmoid(margin) - target)
        slope = np.bincount(columns, weights=error[at], minlength=len(w)) + 1e-5 * w
        seen += slope**2
        seen_bias += error.sum() ** 2
        w -= 0.3 * slope / np.sqrt(seen)
        bias -= 0.3 * error.sum() / math.sqrt(seen_bias)
    weights = np.zeros(len(telling))
    weights[telling] = w
    return weights, float(bias)


class Scorer(NamedTuple):
    """Both views of one class and how they combine."""

    views: tuple[View, View]
    mix: tuple[float, float, float]

    def margins(self, features: tuple[set[str], set[str]], codes: tuple[np.ndarray, np.ndarray]) -> list[float]:
        """Log-odds by the text and by the page metadata."""
        return [view.margin(*document) for view, *document in zip(self.views, features, codes)]

    def probability(self, margins: list[float]) -> float:
        """Probability that a document belongs to the class."""
        return float(_sigmoid(np.float64(np.dot(self.mix, [*margins, 1.0]))))


def _combined(margins: np.ndarray, target: np.ndarray) -> tuple[float, ...]:
    """Weights that turn margins (a column each) into log-odds, and a shift; none speaks against its class."""
    size, found = margins.std(axis=0), np.zeros(margins.shape[1] + 1)
    used = np.flatnonzero(size > 1e-9)  # a constant margin says nothing
    while True:
        w = _logistic(np.column_stack([margins[:, used] / size[used], np.ones(len(target))]), target)
        if (w[:-1] >= 0).all():
            found[used], found[-1] = w[:-1] / size[used], w[-1]
            return tuple(found.tolist())
        used = used[w[:-1] >= 0]


class Examples:
    """Labelled documents of one class: features of both views, labels, and the classifiers so far.

    ``features`` gives those of a document by its place, so that only the documents kept aside are unpacked.
    """

    def __init__(self, features: Callable[[int], tuple[set[str], set[str]]], views: tuple[Features, Features], labels: np.ndarray):
        known = np.flatnonzero(~np.isnan(labels))
        # Every fifth labelled document is kept aside to calibrate and combine the views.
        aside, taught = known[::5], known[np.arange(len(known)) % 5 > 0]
        self.features = [(pair, tuple(map(hashed, pair))) for pair in (features(int(at)) for at in aside)]
        self.labels, self.weights = labels[aside], []
        self.share = float(np.clip(labels[known].mean() if len(known) else 0.0, 1e-3, 1 - 1e-3))
        if len(set(labels[taught])) == 2:
            for view in views:
                weights, bias = fit_view(view, taught, labels[taught])
                used = np.flatnonzero(np.abs(weights) > 1e-4)
                self.weights.append(dict(zip(view.names.take(pa.array(used)).to_pylist(), weights[used].tolist())))

    def scorer(self, taught: tuple[np.ndarray, np.ndarray] | None = None) -> Scorer:
        """Both views calibrated and combined; without examples of both classes, the share of the class."""
        if not self.weights:
            return Scorer((View({}), View({})), (0.0, 0.0, math.log(self.share / (1 - self.share))))
        views = []
        for at, weights in enumerate(self.weights):
            learned = taught[at] if taught else np.zeros(HASHES)
            parts = [(View(weights).margin(f[at], c[at]), learned[c[at]].sum()) for f, c in self.features]
            views.append(View(weights, learned, _combined(np.array(parts), self.labels)))
        combined = Scorer(tuple(views), (0.0, 0.0, 0.0))
        return combined._replace(mix=_combined(np.array([combined.margins(*row) for row in self.features]), self.labels))


def _features_of(text, lang, source, n_chars) -> tuple[tuple[set[str], set[str]], tuple[np.ndarray, np.ndarray]]:
    features = text_features(text), page_features(lang, source, n_chars)
    return features, tuple(map(hashed, features))


def count_taught(documents: DataFrame, scorers: dict[str, Scorer]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Per class, what each view learns from the documents that the other view is sure of: log-odds by hash.

    Goes through all ``documents`` (text, lang, source, n_chars).  Each task adds up its own counts.
    """
    sure = math.log(CONFIDENT / (1 - CONFIDENT))
    shape = (len(scorers), 2, 2)  # class, learning view, label
    cells = [f"n{i}" for i in range(math.prod(shape))]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((*shape, HASHES + 1), dtype=np.int64)  # the last place counts documents
        for frame in frames:
            for row in frame.itertuples(index=False):
                features, codes = _features_of(*row)
                for at, scorer in enumerate(scorers.values()):
                    for teacher, margin in enumerate(scorer.margins(features, codes)):
                        if abs(margin) >= sure:
                            learned = counts[at, 1 - teacher, int(margin > 0)]
                            learned[codes[1 - teacher]] += 1
                            learned[-1] += 1
        counts = counts.reshape(len(cells), -1)
        some = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame(counts[:, some].T, columns=cells).assign(hash=some)

    schema = ", ".join(f"{name} bigint" for name in [*cells, "hash"])
    found = documents.select("text", "lang", "source", "n_chars").mapInPandas(count, schema)
    found = found.groupBy("hash").agg(*(F.sum(c).alias(c) for c in cells)).toPandas()  # one row per hash at most
    counts = np.zeros((len(cells), HASHES + 1))
    counts[:, found["hash"].to_numpy(dtype=int)] = found[cells].to_numpy(dtype=float).T
    counts = counts.reshape(*shape, -1)
    return {name: tuple(_log_odds(view) for view in counts[at]) for at, name in enumerate(scorers)}


def _log_odds(counts: np.ndarray) -> np.ndarray:
    """Log-odds of every hash by its counts under both labels; 0 where chance may explain the difference."""
    (without, within), (n0, n1) = counts[:, :-1], counts[:, -1]
    if not n0 or not n1:
        return np.zeros(HASHES)
    telling = _tells(within, within + without, n1 / (n0 + n1), n0 + n1)
    return np.where(telling, np.log((within + 1) / (n1 + 2)) - np.log((without + 1) / (n0 + 2)), 0.0)


def _with_metadata(documents: DataFrame) -> DataFrame:
    """doc_id, text and page metadata; columns that ``documents`` lacks are null."""
    kinds = {"lang": "string", "source": "string", "n_chars": "double"}
    columns = [(F.col(c) if c in documents.columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]
    return documents.select("doc_id", "text", *columns)


def _first(df: DataFrame, rows: int) -> DataFrame:
    """At most so many rows with an id, in the order of a hash of it."""
    return df.where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def train(
    documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, rounds: int = ROUNDS
) -> dict[str, Scorer]:
    """Scorers for ``poor`` (quality 0) and ``toxic`` documents.

    They are first fitted on at most ``labelled_rows`` labelled documents, taken in the order of a hash of the
    id.  In each later round all other documents can teach.  Labels without id are left out; of repeated ids
    one label is used.
    """
    chosen = _first(labels.select("doc_id", "quality", "toxic"), labelled_rows).dropDuplicates(["doc_id"])
    documents = _with_metadata(documents)
    rows = documents.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    features = with_struct(
        rows, "found", "struct<parts:array<string>>", "text",
        lambda: lambda texts: [{"parts": sorted(text_features(text))} for text in texts],
    )
    table = features.select("doc_id", "lang", "source", "n_chars", "quality", "toxic", "found.parts").toArrow().sort_by("doc_id")
    parts = table["parts"].combine_chunks()
    table = table.drop_columns("parts").to_pandas()
    pages = [sorted(page_features(*row)) for row in table[["lang", "source", "n_chars"]].itertuples(index=False)]
    views = Features.of(parts), Features.of(pa.array(pages, pa.list_(pa.string())))
    quality, toxic = (table[name].to_numpy(dtype=float) for name in ("quality", "toxic"))

    def both(at: int) -> tuple[set[str], set[str]]:
        return set(parts[at].as_py()), set(pages[at])

    examples = {"poor": Examples(both, views, 1 - quality), "toxic": Examples(both, views, toxic)}
    scorers = {name: some.scorer() for name, some in examples.items()}
    others = documents.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti")
    for _ in range(rounds - 1 if any(some.weights for some in examples.values()) else 0):
        taught = count_taught(others, scorers)
        scorers = {name: some.scorer(taught[name]) for name, some in examples.items()}
    return scorers


def score_documents(documents: DataFrame, scorers: dict[str, Scorer]) -> DataFrame:
    """``documents`` with the probabilities ``poor`` and ``toxic``; existing columns of these names go.

    Null or empty texts and null metadata count as features of their own.
    """
    documents = documents.drop(*scorers)
    names = ("lang", "source", "n_chars")
    page = [F.col(c) if c in documents.columns else F.lit(None) for c in names]
    page = F.struct(*(p.cast(k).alias(c) for p, k, c in zip(page, ("string", "string", "double"), names)))

    @F.pandas_udf(", ".join(f"{name} double" for name in scorers))
    def score(texts: pd.Series, pages: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, row in zip(texts, pages.itertuples(index=False)):
            document = _features_of(text, *row)
            rows.append([scorer.probability(scorer.margins(*document)) for scorer in scorers.values()])
        return pd.DataFrame(rows, columns=list(scorers), dtype=float)

    scores = unused_name(documents, "scores")
    scored = documents.withColumn(scores, score(F.col("text").cast("string"), page))
    return scored.select(*documents.columns, f"{scores}.*")


def keeps(scored: DataFrame, most: float = 0.5) -> Column:
    """Whether a scored document stays: neither probability exceeds ``most``."""
    return (scored["poor"] <= most) & (scored["toxic"] <= most)
