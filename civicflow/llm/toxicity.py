"""A small convolutional text classifier for toxicity, trained in NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.tokens import _FACTOR, mixed, slices, text_bytes, word_hashes, words
from civicflow.session import run_folder, ship_package
from civicflow.sources.tables import read_table

#: Rows of each class that training reads at most, chosen by a hash of their ids.
TRAINING_ROWS = 2000
BUCKETS, DIMENSIONS, FILTERS, WIDTHS = 1 << 18, 6, 8, (1, 2, 3)
#: A hashed word starts with a weight only if this many training texts have it.
LEAST_TEXTS = 4
#: Bins for each unit of log odds, in which scores are counted to choose thresholds.
BINS = 100


def token_ids(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of every word, of its first four and its first five bytes, and where
    each text's words begin. Word stems carry over to endings never seen in training."""
    folded, starts, ends, first = words(data, offsets)
    whole = word_hashes(folded, starts, ends)
    padded = np.concatenate((folded, np.zeros(5, np.uint8))).astype(np.uint64)
    stem, ids = np.zeros(len(starts), np.uint64), [whole]
    for i in range(5):
        stem = stem * np.uint64(257) + np.where(starts + i < ends, padded[starts + i], np.uint64(0))
        if i >= 3:
            ids.append(mixed(stem * np.uint64(_FACTOR) + np.uint64(i)))
    return np.stack([(x & np.uint64(BUCKETS - 1)).astype(np.int32) for x in ids], axis=1), first


@dataclass
class ToxicityModel:
    """Hashed embeddings, filters of several widths, the largest response of each filter in
    the text, and one logistic unit on top."""
    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    #: Score from which a text counts as toxic, by language; "" for all others.
    thresholds: dict[str, float] = field(default_factory=lambda: {"": 0.5})

    def responses(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every filter's response at every place. Each text is followed by zero vectors, so
        windows never reach the next text and an empty text has one window of zeros."""
        pad, counts = max(WIDTHS), np.diff(first)
        begin = first[:-1] + pad * np.arange(len(counts))
        rows = np.arange(len(ids)) + pad * np.repeat(np.arange(len(counts)), counts)
        x = np.zeros((len(ids) + pad * (len(counts) + 1), DIMENSIONS), np.float32)
        x[rows] = self.embeddings[ids[:, 0]] + self.embeddings[ids[:, 1]] + self.embeddings[ids[:, 2]]
        n = len(x) - pad
        y = np.concatenate([sum(x[i:i + n] @ w[i] for i in range(len(w))) for w in self.filters], axis=1)
        return x, y, begin, begin + counts + 1

    def evidence(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log odds that each text is toxic, without the bias."""
        _, y, begin, end = self.responses(ids, first)
        y = np.concatenate((y, y[:1]))          # so that the last end is a valid index
        pooled = np.maximum.reduceat(y, np.stack((begin, end), axis=1).ravel(), axis=0)[::2]
        return np.tanh(pooled) @ self.weights


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _starting_weights(ids: np.ndarray, first: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Log odds that a text with this bucket is toxic; 0 for rare buckets."""
    text = np.repeat(np.arange(len(labels)), np.diff(first))
    out = np.zeros(BUCKETS)
    for column in ids.T:
        pair = np.unique(text * BUCKETS + column)
        bad = np.bincount(pair[labels[pair // BUCKETS] == 1] % BUCKETS, minlength=BUCKETS)
        good = np.bincount(pair[labels[pair // BUCKETS] == 0] % BUCKETS, minlength=BUCKETS)
        odds = np.log((bad + 0.5) / (labels.sum() + 1)) - np.log((good + 0.5) / ((1 - labels).sum() + 1))
        seen = bad + good >= LEAST_TEXTS
        out[seen] = odds[seen]
    return out


def train(ids: np.ndarray, first: np.ndarray, labels: np.ndarray, epochs: int = 4,
          rate: float = 0.02, seed: int = 5) -> ToxicityModel:
    """Fit the model by gradient descent, 64 texts at a time.

    One embedding dimension starts from each bucket's log odds, so that the largest
    responses point at telling words from the first step; only those places get gradients.
    """
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = _starting_weights(ids, first, labels) / 6
    filters = [rng.normal(0, 0.1, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
    for w in filters:
        w[0, 0] = np.abs(w[0, 0]) + 0.3
    model = ToxicityModel(embeddings, filters, np.full(FILTERS * len(WIDTHS), 0.2, np.float32))
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    order = np.arange(len(labels))
    for _ in range(epochs):
        rng.shuffle(order)
        for group in np.array_split(order, max(1, len(order) // 64)):
            some = np.concatenate([ids[first[i]:first[i + 1]] for i in group])
            at = np.concatenate(([0], np.cumsum(first[group + 1] - first[group])))
            x, y, begin, end = model.responses(some, at)
            best = np.stack([b + y[b:e].argmax(axis=0) for b, e in zip(begin, end, strict=True)])
            pooled = np.tanh(np.take_along_axis(y, best, axis=0))
            error = (_logistic(pooled @ model.weights + model.bias) - labels[group]) * balance[group] / len(group)
            back = (error[:, None] * model.weights * (1 - pooled ** 2)).astype(np.float32)
            model.weights -= rate * 10 * (error @ pooled).astype(np.float32)
            model.bias -= rate * 10 * float(error.sum())
            row_of = np.full(len(x), -1)
            row_of[np.arange(len(some)) + max(WIDTHS) * np.repeat(np.arange(len(group)), np.diff(at))] = np.arange(len(some))
            for k, w in enumerate(filters):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                for i in range(len(w)):
                    place, step = best[:, own] + i, np.zeros_like(w[i])
                    for f in range(FILTERS):
                        step[:, f] = x[place[:, f]].T @ back[:, own][:, f]
                        row = row_of[place[:, f]]
                        change = -rate * 10 * back[:, own][:, f][row >= 0, None] * w[i][:, f]
                        for column in some[row[row >= 0]].T:
                            np.add.at(embeddings, column, change)
                    w[i] -= rate * 10 * step
    return model


def calibrate(model: ToxicityModel, languages: np.ndarray, labels: np.ndarray, bins: np.ndarray, counts: np.ndarray) -> None:
    """Shift the bias so that 0.5 separates best over all languages, then choose each
    language's own threshold. Best is the largest balanced accuracy, midway in a tie.

    There are ``counts`` texts for each language, label and bin of log odds (BINS to 1).
    """
    def cut(own: np.ndarray) -> float:
        at, place = np.unique(bins[own], return_inverse=True)
        bad = np.bincount(place, counts[own] * (labels[own] == 1), len(at))
        good = np.bincount(place, counts[own] * (labels[own] == 0), len(at))
        if not bad.sum() or not good.sum():
            return 0.0
        below = lambda n: np.concatenate(([0.0], np.cumsum(n))) / n.sum()
        right = 1 - below(bad) + below(good)
        edges = np.concatenate(([-np.inf], (at[1:] + at[:-1] + 1) / 2 / BINS, [np.inf]))
        top = edges[right >= right.max() - 1e-12]
        return float(np.clip(top[len(top) // 2], -14, 14))

    shift = cut(np.ones(len(labels), bool))
    model.bias -= shift
    model.thresholds = {"": 0.5} | {name: float(_logistic(np.array(cut(languages == name) - shift)))
                                    for name in sorted(set(languages)) if counts[languages == name].sum() >= 50}


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS, weighed: str | None = None) -> ToxicityModel:
    """Train on a sample of at most ``most_rows`` labelled documents of each class, and
    choose the thresholds by all labelled documents kept for it.

    Rows whose crc32(doc_id) mod 5 is 0 are never read. Of the others, those with
    remainder 1 calibrate and the sample of the rest trains. Ids with contradicting labels, null ids and
    null labels are left out. Without labels of both classes every score is 0.5.

    With ``weighed``, a new folder, the evidence in all documents is written there, so that
    ``score_toxicity`` need not read their texts again.
    """
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    marked = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_most")).where("toxic = _most"))
    chosen = None
    for kind in (0, 1):
        some = (marked.where((F.col("toxic") == kind) & (part != 0)).select("doc_id", "toxic")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
        chosen = some if chosen is None else chosen.unionByName(some)
    table = (docs.select("doc_id", "text").join(F.broadcast(chosen.where(part != 1)), "doc_id")
             .select("doc_id", "text", "toxic")
             .dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id"))

    def read(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text = rows["text"].combine_chunks()
        text = text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text
        return *token_ids(*text_bytes(text)), rows["toxic"].to_numpy().astype(int)

    if both := len(set(table["toxic"].to_pylist())) == 2:
        model = train(*read(table))
    else:
        model = ToxicityModel(np.zeros((BUCKETS, DIMENSIONS), np.float32),
                              [np.zeros((w, DIMENSIONS, FILTERS), np.float32) for w in WIDTHS],
                              np.zeros(FILTERS * len(WIDTHS), np.float32))
    # Labels join the evidence, not the texts, which would all be shuffled.
    evidence = _weighed(docs if weighed else docs.where(part == 1), model)
    if weighed:
        evidence.write.parquet(weighed)
        evidence = docs.sparkSession.read.schema(evidence.schema).parquet(weighed)
    if not both:
        return model
    held = (evidence.where(part == 1).withColumn("lang", F.coalesce("lang", F.lit("")))
            .join(marked.where(part == 1), "doc_id").select("lang", "toxic", "evidence"))
    odds = F.log(F.col("score") / (1 - F.col("score")))
    counted = (_scored(held, model, ["lang", "toxic"]).groupBy("lang", "toxic", F.floor(odds * BINS).alias("bin"))
               .count().toArrow())
    if counted.num_rows:
        calibrate(model, np.array(counted["lang"].to_pylist(), dtype=object),
                  *(counted[name].to_numpy() for name in ("toxic", "bin", "count")))
    return model


def _weighed(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, lang and the model's evidence in each document's whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            parts = [model.evidence(*token_ids(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
                     for a, b in slices(offsets)]
            evidence = np.concatenate(parts) if parts else np.zeros(0, np.float32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(evidence, pa.float32())],
                                             names=["doc_id", "lang", "evidence"])

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "lang", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang {docs.schema['lang'].dataType.simpleString()}, evidence float")


def _scored(weighed: DataFrame, model: ToxicityModel, kept: list[str]) -> DataFrame:
    """The columns ``kept`` of ``weighed``, with score and flagged."""
    bias, thresholds = model.bias, model.thresholds

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = _logistic(batch.column("evidence").to_numpy() + bias).astype(float)
            limit = np.array([thresholds.get(x or "", 0.5) for x in batch.column("lang").to_pylist()])
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(score), pa.array(score >= limit, pa.bool_())],
                                             names=[*kept, "score", "flagged"])

    ship_package(weighed.sparkSession)
    types = ", ".join(f"{name} {weighed.schema[name].dataType.simpleString()}" for name in kept)
    return weighed.select(*dict.fromkeys([*kept, "lang", "evidence"])).mapInArrow(run, f"{types}, score double, flagged boolean")


def score_toxicity(docs: DataFrame, model: ToxicityModel, weighed: str | None = None) -> DataFrame:
    """Score each document's whole text: doc_id, held_out, score, predicted (score >= 0.5),
    and flagged (score beyond the threshold of its language). Null counts as empty text.

    ``weighed`` is the folder where ``fit_toxicity`` left the evidence in the same documents."""
    evidence = docs.sparkSession.read.parquet(weighed) if weighed else _weighed(docs, model)
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return (_scored(evidence, model, ["doc_id"])
            .select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "flagged"))


def toxicity_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents by a classifier trained on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    weighed = f"{run_folder(spark, 'toxicity')}/weighed"
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, folder, "labels"), weighed=weighed), weighed)
