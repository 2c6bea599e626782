"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A text's terms are its words, and for its form 4-grams of character classes (a
sign stands for itself) and words that repeat the one before.  Their TF-IDF
vectors are projected on the leading singular directions of a bounded labelled
sample, found by a randomised decomposition whose products run in the tasks.
Every document is then compared with all vectors of that sample, in blocks,
and its nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from liftpulse.llm.store import saved, texts_of, with_workers
from liftpulse.llm.words import U64, Words, mix, word_slices

FORMS = 2048
WORDS = 2048
TERMS = FORMS + WORDS
WORD_WEIGHT = 0.5
SLICE_ROWS = 1024
SAMPLE_PARTS = 8
SAMPLE_ROWS = 4000
RANK = 48
NEIGHBOURS = 25


def _character_classes() -> np.ndarray:
    """Letters, capitals, digits and blanks form classes; other signs one each."""
    classes = np.arange(256)
    classes[97:123] = classes[128:] = 97
    classes[65:91] = 65
    classes[48:58] = 48
    return classes.astype(U64)


CLASSES = _character_classes()


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Parts of a batch with few rows and few bytes, so that their term counts stay small."""
    for start in range(0, batch.num_rows, SLICE_ROWS):
        part = batch.slice(start, SLICE_ROWS)
        for first, last, words in word_slices(part.column("text")):
            yield part.slice(first, last - first), words


def _term_counts(words: Words) -> np.ndarray:
    """Counts of forms, then of hashed words, one row for each text."""
    texts = len(words)
    forms = np.zeros(texts * FORMS, dtype=np.int64)
    code = CLASSES[words.data]
    owner = np.repeat(np.arange(texts), np.diff(words.byte_offsets))
    if len(code) > 3:
        grams = mix((code[:-3] << U64(24)) | (code[1:-2] << U64(16)) | (code[2:-1] << U64(8)) | code[3:])
        whole = owner[:-3] == owner[3:]
        terms = (grams % U64(FORMS - 1)).astype(np.int64) + owner[:-3] * FORMS
        forms = np.bincount(terms[whole], minlength=texts * FORMS)
    forms = forms.reshape(texts, FORMS)
    again = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    forms[:, -1] = np.diff(np.searchsorted(again, words.offsets)) * 8
    named = (words.hashes % U64(WORDS)).astype(np.int64) + np.repeat(np.arange(texts), np.diff(words.offsets)) * WORDS
    return np.hstack([forms, np.bincount(named, minlength=texts * WORDS).reshape(texts, WORDS)])


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    x = np.log1p(counts).astype(np.float32) * rarity
    return np.hstack([_unit(x[:, :FORMS]), WORD_WEIGHT * _unit(x[:, FORMS:])])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = np.zeros(TERMS, dtype=np.int64)
    for batch in batches:
        for _, words in _slices(batch):
            held += (_term_counts(words) > 0).sum(axis=0)
    yield pa.record_batch({"term": pa.array(np.arange(TERMS)), "texts": pa.array(held)})


def score_quality(docs: DataFrame, labels: DataFrame, learns: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``(doc_id, score)``: how likely label 1 is, one row per row of ``docs``.

    ``labels`` holds ``(doc_id, label)`` with 0 or 1; other labels are ignored.
    At most ``sample_rows`` labelled documents for which ``learns`` (over
    ``doc_id``) holds are learned from, picked by a hash of their id.  Texts
    without terms, and all texts if there is no label, have the sample's share
    of label 1 (0.5 without labels).
    """
    with_workers(docs.sparkSession)
    texts = texts_of(docs)
    chosen = (labels.where(learns & F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int").alias("label"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    frequencies = (texts.select("text").mapInArrow(_document_frequencies, "term long, texts long")
                   .groupBy("term").agg(F.sum("texts").alias("texts")).toPandas())
    in_texts = np.zeros(TERMS)
    in_texts[frequencies["term"]] = frequencies["texts"]
    rarity = np.log((in_texts.max(initial=0) + 1) / (in_texts + 1)).astype(np.float32) + np.float32(0.1)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in _slices(batch):
                x = _weighted(_term_counts(words), rarity).astype(np.float16)
                yield pa.record_batch({"label": part.column("label"), "vector": pa.array([v.tobytes() for v in x], pa.binary())})

    sample = saved(texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("text", "label")
                   .mapInArrow(vectors, "label int, vector binary"), "labelled-vectors").coalesce(SAMPLE_PARTS)
    space = _leading_directions(sample)
    votes, voters = _projected(sample, space)
    share = float(votes.mean()) if len(votes) else 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in _slices(batch):
                counts = _term_counts(words)
                score = _vote(_unit(_weighted(counts, rarity) @ space), voters, votes, share)
                score[counts.sum(axis=1) == 0] = share
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": pa.array(score.astype(np.float64))})

    return texts.mapInArrow(run, "doc_id long, score double")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    vectors = b"".join(v.as_buffer() for v in batch.column("vector"))
    return np.frombuffer(vectors, np.float16).reshape(batch.num_rows, TERMS).astype(np.float32)


def _leading_directions(sample: DataFrame, passes: int = 3) -> np.ndarray:
    """The sample's ``RANK`` leading singular directions.

    Each pass multiplies a thin random matrix with the sample's covariance;
    every task sends one product of that thin shape.
    """
    thin = np.random.default_rng(7).standard_normal((TERMS, RANK + 16)).astype(np.float32)
    for _ in range(passes):
        def product(batches: Iterator[pa.RecordBatch], thin: np.ndarray = thin) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(thin)
            for batch in batches:
                x = _matrix(batch)
                total += x.T @ (x @ thin)
            yield pa.record_batch({"part": pa.array([total.tobytes()], pa.binary())})

        total = np.zeros_like(thin)
        for part in sample.mapInArrow(product, "part binary").toLocalIterator():
            total += np.frombuffer(part[0], np.float32).reshape(thin.shape)
        thin = np.linalg.svd(total, full_matrices=False)[0]
    return np.ascontiguousarray(thin[:, :RANK])


def _projected(sample: DataFrame, space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Labels and unit vectors of the sample in ``space``."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"label": batch.column("label"), "vector": pa.array(
                [v.tobytes() for v in _unit(_matrix(batch) @ space)], pa.binary())})

    rows = sample.mapInArrow(project, "label int, vector binary").toArrow()
    vectors = b"".join(v.as_buffer() for v in rows.column("vector"))
    return (rows.column("label").to_numpy().astype(np.float32),
            np.frombuffer(vectors, np.float32).reshape(rows.num_rows, space.shape[1]))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _vote(x: np.ndarray, voters: np.ndarray, votes: np.ndarray, share: float, block: int = 512) -> np.ndarray:
    out = np.full(len(x), share, dtype=np.float32)
    k = min(NEIGHBOURS, len(votes))
    for i in range(0, len(x) if k else 0, block):
        near = x[i:i + block] @ voters.T
        top = np.argpartition(near, len(votes) - k, axis=1)[:, -k:]
        weight = np.exp(20 * (np.take_along_axis(near, top, axis=1) - 1))
        out[i:i + block] = (weight * votes[top]).sum(axis=1) / weight.sum(axis=1)
    return np.clip(out, 0.0, 1.0)
