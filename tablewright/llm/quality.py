"""Classify documents by quality from the shape of their whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.additive_model import AdditiveModel
from tablewright.llm.documents import read_documents
from tablewright.llm.words import chunks, find_words, hash_words, lower

#: Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 20_000
#: Documents that score less are rejected.
THRESHOLD = 0.3

_CLASSES = {
    "upper": range(65, 91),
    "letters": [*range(65, 91), *range(97, 123), *range(128, 256)],
    "digits": range(48, 58),
    "stops": b".,;:?",
    "shouts": b"!",
    "symbols": b"#$%&*+/<=>@\\^_~",
    "bars": b"|{}[]()",
    "lines": b"\n",
}
_MEMBER = np.array([np.isin(np.arange(256), list(c)) for c in _CLASSES.values()])


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers for each text; the texts each end in an added newline."""
    words = find_words(data, offsets)
    size = np.diff(offsets).astype(float)
    count = np.diff(words.first).astype(float)
    some = np.maximum(count, 1)
    starts = offsets[:-1]
    columns = [np.log1p(count), (size - 1) / some]
    letters = None
    for name, member in zip(_CLASSES, _MEMBER):
        n = np.add.reduceat(member[data], starts, dtype=np.int64)
        letters = n if name == "letters" else letters
        columns.append(n / size)
    columns.append(columns[2] * size / np.maximum(letters, 1))

    hashes = hash_words(words._replace(data=lower(data)))
    document = np.repeat(np.arange(len(count)), np.diff(words.first))
    again = (hashes[1:] == hashes[:-1]) & (document[1:] == document[:-1])
    columns.append(np.bincount(document[1:][again], minlength=len(count)) / some)
    # Distinct words, and distinct pairs of neighbours: low where a text repeats itself.
    for keys in (hashes, np.append(hashes[1:], np.uint64(0)) * np.uint64(3) + hashes):
        keys = np.sort((keys & np.uint64((1 << 40) - 1)) | (document.astype(np.uint64) << np.uint64(40)))
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        columns.append(np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=len(count)) / some)
    return np.stack(columns, axis=1)


def _featured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in chunks(batch):
                features = text_features(data, offsets)
                packed = pa.array([x.tobytes() for x in features], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), packed], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, features binary")


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on at most ``training_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Rows without either, and
    labels without a document, are not used. Without any, all scores are one half.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows)
    # The ids, training_rows at most, are sent to the texts, so no text is shuffled to pick them.
    texts = docs.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = _featured(texts).join(chosen, "doc_id").toArrow()
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float64)
    return AdditiveModel().fit(features.reshape(len(rows), -1 if len(rows) else 0), rows["quality"].to_numpy().astype(float))


def _scores(batches: Iterator[pa.RecordBatch], model: AdditiveModel) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for rows, data, offsets in chunks(batch):
            yield rows, model.predict(text_features(data, offsets)) if model.edges else np.full(len(rows), 0.5)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, scores in _scores(batches, model):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def drop_low_quality(docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, scores in _scores(batches, model):
            yield rows.filter(pa.array(scores >= threshold))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels, by id, is held out of the fit."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    scored = score_quality(docs, fit_quality(docs, labels.where(fold != 0)))
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
