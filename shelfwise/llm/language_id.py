"""Language identification from averaged embeddings of hashed subwords.

A text is the mean of the embeddings of its hashed byte 3- and 4-grams, followed by a linear
softmax. The model is trained by stochastic gradient descent on a bounded sample of labelled
rows; its confidence is then calibrated on rows kept apart, which also set the confidence
under which a text is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import per_text, slices, spaced_words

BUCKETS = 1 << 16
DIMENSIONS = 16
SAMPLE_PER_LANGUAGE = 600
SAMPLE_CHARS = 20_000
UNKNOWN = "und"


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all 3- and 4-grams of bytes of several texts in a row, and where each text
    starts. Grams that would reach into the next text take bucket 0, which has no weight."""
    lines = [b" " + b" ".join(spaced_words(t.lower())) + b"   " for t in texts]
    data = np.frombuffer(b"".join(lines) + b"   ", np.uint8).astype(np.uint32)
    ends = np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines)))
    n = len(data) - 3
    three = (data[:n] << np.uint32(16)) | (data[1:n + 1] << np.uint32(8)) | data[2:n + 2]
    four = (three * np.uint32(0x9E3779B1)) ^ (data[3:] * np.uint32(0x85EBCA6B))
    grams = np.empty((n, 2), np.uint32)
    for k, values in enumerate((three, four)):
        values = (values ^ (values >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * k)
        grams[:, k] = 1 + (values >> np.uint32(12)) % np.uint32(BUCKETS - 1)
    for back in (1, 2, 3):
        grams[ends - back] = 0
    return grams.ravel(), np.concatenate([[0], ends[:-1]]) * 2


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # contribution of each bucket to each language: embedding times softmax weights
    temperature: float = 1.0
    threshold: float = 0.0

    def confidence(self, texts: list[str]) -> np.ndarray:
        """Calibrated probability of each language, per text."""
        grams, starts = subwords(texts)
        counts = np.maximum(1, np.add.reduceat((grams > 0).astype(np.int64), starts))
        logits = np.stack([np.add.reduceat(column[grams], starts, dtype=np.float64) for column in self.table.T], axis=1)
        return softmax(logits / counts[:, None] / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 8, rate: float = 2.0,
          false_rejection: float = 0.002, seed: int = 7) -> LanguageModel:
    """Fit on four fifths of the rows; calibrate temperature and rejection on the rest."""
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embedding[0] = 0
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    weights += random.normal(0, 0.1, weights.shape)
    order = random.permutation(len(texts))
    held = max(1, len(texts) // 5)
    rows = []
    for k in order[held:]:
        found, counts = np.unique(subwords([texts[k]])[0], return_counts=True)
        counts = counts[found > 0]
        rows.append((found[found > 0], (counts / max(1, counts.sum())).astype(np.float32), languages.index(labels[k])))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in random.permutation(len(rows)):
            found, share, label = rows[k]
            mean = share @ embedding[found]
            error = softmax(mean @ weights)
            error[label] -= 1
            change = weights @ error
            weights -= step * np.outer(mean, error)
            embedding[found] -= step * np.outer(share * 10, change)
    model = LanguageModel(languages, (embedding @ weights).astype(np.float32))
    kept = order[:held]
    truth = np.array([languages.index(labels[k]) for k in kept])
    logits = np.log(np.maximum(model.confidence([texts[k] for k in kept]), 1e-30))
    loss = {t: -np.log(softmax(logits / t)[np.arange(held), truth] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
    model.temperature = float(min(loss, key=loss.get))
    best = softmax(logits / model.temperature)
    right = best.argmax(axis=1) == truth
    model.threshold = float(min(0.5, np.quantile(best.max(axis=1)[right], false_rejection))) if right.any() else 0.0
    return model


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> LanguageModel | None:
    """Train on at most about SAMPLE_PER_LANGUAGE rows per language, picked by a hash of their ids
    among those of up to SAMPLE_CHARS characters. None if no row has a text and a label."""
    rows = labelled.where(F.col(label_col).isNotNull() & F.length(text_col).between(1, SAMPLE_CHARS))
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, SAMPLE_PER_LANGUAGE / n))])
    place = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(place < share[F.col(label_col)]).select(id_col, text_col, label_col).toPandas().sort_values(id_col)
    return train(sample[text_col].tolist(), sample[label_col].tolist()) if len(sample) > 1 else None


def identify(documents: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, rejected) of every text, from the text alone.

    A null text or one without a letter is `und` with score 0 and rejected, as is every text if
    there was nothing to learn from. Another text gets its most likely language (ties: the first
    in alphabetical order) and is rejected under the model's calibrated threshold. Repeated rows
    are judged each; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value

        def handle(ids, texts):
            letters = [model is not None and any(map(str.isalpha, t)) for t in texts]
            chances = model.confidence(texts) if model else np.zeros((len(ids), 1))
            best, score = chances.argmax(axis=1), chances.max(axis=1)
            return {id_col: ids, "lang_pred": [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)],
                    "score": [float(s) if ok else 0.0 for s, ok in zip(score, letters)],
                    "rejected": [not ok or bool(s < model.threshold) for s, ok in zip(score, letters)]}
        return handle

    kind = documents.schema[id_col].dataType.simpleString()
    return per_text(documents, id_col, text_col,
                    f"`{id_col}` {kind}, lang_pred string, score double, rejected boolean", make)


def keep_identified(documents: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, whose language the model does not reject. Without a model, for want of
    labels to learn from, nothing speaks against any document and all are kept."""
    if model is None:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in batches:
            texts, first = batch.column(text_col), 0
            for _, some in slices([pa.RecordBatch.from_arrays([texts, texts], ["id", "text"])]):
                sure = model.confidence(some).max(axis=1) >= model.threshold
                kept = [bool(s) and any(map(str.isalpha, t)) for s, t in zip(sure, some)]
                # rows leave slice by slice, so that no second copy of the whole batch is held
                yield batch.slice(first, len(some)).filter(pa.array(kept, pa.bool_()))
                first += len(some)

    return documents.mapInArrow(run, documents.schema)


def held_out(id_col: str = "doc_id"):
    """The third of all rows that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def identified_documents(spark, sf_dir: str) -> DataFrame:
    """Predicted language of all documents, a third of which the model never learnt from."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit(documents.where(~held_out()))
    return identify(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
