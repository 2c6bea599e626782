"""Interpolated modified Kneser-Ney bigram model, counted and applied with Spark.

Counting deals word pairs to buckets by a hash of the pair, so a frequent word
never gathers in one task; pairs travel as compressed column blocks, one row
for each task and bucket.  The model is a folder of sorted hash arrays in the
cluster's shared folder.  Workers map the files into memory and read only the
pages that they look up; nothing of the model passes through the driver but a
handful of sums.

Texts are lower-cased (A-Z) words, each text closed by one end token.  Words
are known by 48 hash bits.
"""

from __future__ import annotations

import glob
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from liftpulse.llm.store import texts_of, with_workers
from liftpulse.llm.words import U64, Words, mix, word_slices
from liftpulse.session import work_path

BEGIN, END = U64(1), U64(2)
BUCKET_BYTES = 16 << 20
FLUSH_PAIRS = 4 << 20
COUNTS = ("count", "before", "once", "twice", "often")


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens with an end for each text, the token before each, and where texts start."""
    tokens = np.insert((words.hashes >> U64(16)) | U64(1 << 47), words.offsets[1:], END)
    starts = words.offsets[:-1] + np.arange(len(words))
    before = np.append(BEGIN, tokens[:-1])
    before[starts] = BEGIN
    return tokens, before, starts


def _pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(mix(before) + tokens)


def _pack(**columns: np.ndarray) -> bytes:
    batch = pa.record_batch({k: pa.array(v) for k, v in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(blocks: pa.ChunkedArray | list) -> dict[str, np.ndarray]:
    tables = [pa.ipc.open_stream(b.as_buffer()).read_all() for b in blocks]
    return {k: np.concatenate([t.column(k).to_numpy() for t in tables]) for k in tables[0].column_names}


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct ``keys`` in order, the row of each one's first use, and sums of ``values``."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(keys) else order
    return keys[order[first]], order[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def _dealt(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash: equal ranges of their upper 32 bits."""
    return ((keys >> U64(32)) * U64(buckets)) >> U64(32)


def _count_pairs(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        before, tokens = (np.concatenate(x) for x in zip(*held))
        held.clear()
        keys, first, counts = _summed(_pair_keys(before, tokens), np.ones(len(tokens), dtype=np.int64))
        ends = np.searchsorted(_dealt(keys, buckets), np.arange(buckets + 1, dtype=U64))
        rows = []
        for lo, hi in zip(ends[:-1], ends[1:]):
            at = first[lo:hi]
            order = np.argsort(before[at])  # equal neighbours pack well
            rows.append(_pack(before=before[at][order], token=tokens[at][order], count=counts[lo:hi][order]))
        return pa.record_batch({"bucket": pa.array(range(buckets), pa.int32()), "data": pa.array(rows, pa.binary())})

    for batch in batches:
        for _, _, words in word_slices(batch.column("text")):
            tokens, before, _ = _tokens(words)
            held.append((before, tokens))
            if sum(len(t) for _, t in held) >= FLUSH_PAIRS:
                yield flush()
    if held:
        yield flush()


def _pair_bucket(table: pa.Table) -> pa.Table:
    """The sorted pair array of a bucket, what its pairs tell of each word, and counts of counts."""
    bucket = table.column("bucket")[0].as_py()
    raw = _unpack(table.column("data"))
    keys, first, counts = _summed(_pair_keys(raw["before"], raw["token"]), raw["count"])
    before, token = raw["before"][first], raw["token"][first]
    single = counts == 1
    pairs = b"".join(x.tobytes() for x in (np.array([single.sum(), (~single).sum()], dtype=np.int64),
                                           keys[single], keys[~single], counts[~single]))
    one = np.ones(len(keys), dtype=np.int64)
    begins = before == BEGIN
    word, _, *sums = _summed(
        np.concatenate([token, before]), np.concatenate([counts, counts * begins]), np.concatenate([one, 0 * one]),
        *(np.concatenate([0 * one, one * hit]) for hit in (single, counts == 2, counts > 2)))
    facts = {f"pairs_{i}": int((counts == i).sum()) for i in (1, 2, 3, 4)}
    return _model_rows(bucket, pairs=pairs, words=_pack(word=word, **dict(zip(COUNTS, sums))),
                       facts=json.dumps(facts).encode())


def _model_rows(bucket: int, **parts: bytes) -> pa.Table:
    return pa.table({"part": pa.array(list(parts)), "bucket": pa.array([bucket] * len(parts), pa.int32()),
                     "data": pa.array(list(parts.values()), pa.binary())})


def _deal_words(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            raw = _unpack([content])
            to = _dealt(mix(raw["word"]), buckets)
            order = np.argsort(to, kind="stable")
            ends = np.searchsorted(to[order], np.arange(buckets + 1, dtype=U64))
            rows = [_pack(**{k: v[order[lo:hi]] for k, v in raw.items()}) for lo, hi in zip(ends[:-1], ends[1:])]
            yield pa.record_batch({"bucket": pa.array(range(buckets), pa.int32()), "data": pa.array(rows, pa.binary())})


def _word_bucket(table: pa.Table) -> pa.Table:
    raw = _unpack(table.column("data"))
    keys, first, *sums = _summed(mix(raw["word"]), *(raw[c] for c in COUNTS))
    lexicon = np.stack(sums) if len(keys) else np.zeros((len(COUNTS), 0), dtype=np.int64)
    real = raw["word"][first] != BEGIN
    count, before = lexicon[0][real], lexicon[1][real]
    facts = {"tokens": int(count.sum()), "words": int(len(count)), "contexts": int(before.sum())}
    facts |= {f"words_{i}": int((before == i).sum()) for i in (1, 2, 3, 4)}
    wide = np.uint32 if lexicon.max(initial=0) < 1 << 32 else U64
    head = np.array([len(keys), np.dtype(wide).itemsize], dtype=np.int64)
    return _model_rows(table.column("bucket")[0].as_py(), facts=json.dumps(facts).encode(),
                       lexicon=head.tobytes() + keys.tobytes() + lexicon.astype(wide).tobytes())


def _write_parts(rows: DataFrame, path: str) -> None:
    """One file for each part and bucket; a row's bytes are the file's, plus a line feed."""
    rows.withColumn("data", F.col("data").cast("string")).write.partitionBy("part", "bucket").text(path)


def train(docs: DataFrame) -> dict:
    """Count ``docs`` and store the model; returns its folder and its sums.

    NULL texts count as empty: they consist of an end token alone.  An empty
    table gives a model in which every word is unknown.
    """
    spark = with_workers(docs.sparkSession)
    texts = texts_of(docs).select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    base = work_path(spark, "llm", "language-model", unique=True)
    rows = "part string, bucket int, data binary"
    counted = texts.mapInArrow(lambda b: _count_pairs(b, buckets), "bucket int, data binary")
    _write_parts(counted.groupBy("bucket").applyInArrow(_pair_bucket, rows), f"{base}/pairs")
    model = {"path": base, "buckets": buckets, "tokens": 0, "words": 0, "contexts": 0}
    names = [*(f"{k}_{i}" for k in ("pairs", "words") for i in (1, 2, 3, 4)), "tokens", "words", "contexts"]
    model |= dict.fromkeys(names, 0)
    if texts.isEmpty():
        return model
    loaded = spark.read.format("binaryFile").load(f"{base}/pairs/part=words/*").select("content")
    dealt = loaded.mapInArrow(lambda b: _deal_words(b, buckets), "bucket int, data binary")
    _write_parts(dealt.groupBy("bucket").applyInArrow(_word_bucket, rows), f"{base}/lexicon")
    facts = spark.read.text(f"{base}/pairs/part=facts").select("value").unionByName(
        spark.read.text(f"{base}/lexicon/part=facts").select("value"))
    read = F.from_json("value", ", ".join(f"{n} long" for n in names))
    sums = facts.select(read.alias("f")).agg(*(F.sum(f"f.{n}").alias(n) for n in names)).first()
    return model | {n: sums[n] or 0 for n in names}


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and more, from counts of counts."""
    if not (n1 and n2 and n3 and n4):
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    raw = np.array([0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(raw, 0.0, [0.0, 0.99, 1.99, 2.99])


class Model:
    """The stored arrays, mapped into memory."""

    def __init__(self, facts: dict, folder: str):
        self.facts, self.buckets = facts, facts["buckets"]
        self.pair_files = self._files(folder, "pairs/part=pairs")
        self.word_files = self._files(folder, "lexicon/part=lexicon")
        self.pair_discount = _discounts(*(facts[f"pairs_{i}"] for i in (1, 2, 3, 4)))
        self.word_discount = _discounts(*(facts[f"words_{i}"] for i in (1, 2, 3, 4)))

    @staticmethod
    def _files(folder: str, part: str) -> dict[int, np.ndarray]:
        found = glob.glob(f"{glob.escape(folder)}/{part}/bucket=*/part-*")
        return {int(p.split("bucket=")[1].split("/")[0]): np.memmap(p, dtype=np.uint8, mode="r") for p in found}

    def _lookup(self, keys: np.ndarray, files: dict, read, width: int) -> np.ndarray:
        """Values of sorted distinct ``keys``, bucket by bucket; unknown keys have zeros."""
        out = np.zeros((width, len(keys)), dtype=np.int64)
        ends = np.searchsorted(_dealt(keys, self.buckets), np.arange(self.buckets + 1, dtype=U64))
        for bucket, data in files.items():
            lo, hi = ends[bucket], ends[bucket + 1]
            if hi > lo:
                for known, values in read(data):
                    if len(known):
                        at = np.minimum(np.searchsorted(known, keys[lo:hi]), len(known) - 1)
                        hit = np.flatnonzero(known[at] == keys[lo:hi])
                        out[:, lo + hit] = 1 if values is None else values[:, at[hit]]
        return out

    @staticmethod
    def _pairs(data: np.ndarray) -> list[tuple]:
        once, more = (int(n) for n in data[:16].view(np.int64))
        cuts = 16 + 8 * np.cumsum([0, once, more, more])
        return [(data[cuts[0]:cuts[1]].view(U64), None),
                (data[cuts[1]:cuts[2]].view(U64), data[cuts[2]:cuts[3]].view(np.int64)[None])]

    @staticmethod
    def _lexicon(data: np.ndarray) -> list[tuple]:
        n, wide = (int(x) for x in data[:16].view(np.int64))
        values = data[16 + 8 * n:16 + 8 * n + len(COUNTS) * n * wide]
        return [(data[16:16 + 8 * n].view(U64), values.view(np.uint32 if wide == 4 else U64).reshape(len(COUNTS), n))]

    def score(self, words: Words) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, smoothed unigram and model log10 probability of each text."""
        tokens, before, starts = _tokens(words)
        keys, back = np.unique(mix(np.append(tokens, BEGIN)), return_inverse=True)
        lexicon = self._lookup(keys, self.word_files, self._lexicon, len(COUNTS))
        at, begin = back[:-1], back[-1]
        context = np.append(begin, at[:-1])
        context[starts] = begin
        pairs, where = np.unique(_pair_keys(before, tokens), return_inverse=True)
        joint = self._lookup(pairs, self.pair_files, self._pairs, 1)[0][where]
        count, seen = lexicon[0][at], lexicon[1][at]
        f = self.facts
        base = np.log10((count + 1) / (f["tokens"] + f["words"] + 1))
        left = sum(self.word_discount[i] * n for i, n in enumerate(
            (0, f["words_1"], f["words_2"], f["words"] - f["words_1"] - f["words_2"])))
        total = max(1, f["contexts"])
        spare = left / total if f["contexts"] else 1.0
        low = np.maximum(seen - self.word_discount[np.minimum(seen, 3)], 0) / total + spare / (f["words"] + 1)
        heads = lexicon[0]
        free = (self.pair_discount[1:, None] * lexicon[2:]).sum(axis=0) / np.maximum(heads, 1)
        free[heads == 0] = 1.0
        own = np.maximum(joint - self.pair_discount[np.minimum(joint, 3)], 0) / np.maximum(heads[context], 1)
        full = np.log10(own + free[context] * low)
        return (np.diff(np.append(starts, len(tokens))), np.add.reduceat((count > 0).astype(np.int64), starts),
                np.add.reduceat(base, starts), np.add.reduceat(full, starts))


def score(docs: DataFrame, model: dict) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)``, one row per row of ``docs``.

    ``score`` is the log10 probability of the text and its end under the
    model, ``base_score`` that of add-one smoothed unigrams.
    """
    spark = with_workers(docs.sparkSession)
    folder = _reachable(spark, model["path"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(model, folder or SparkFiles.get(model["path"].rsplit("/", 1)[1]))
        for batch in batches:
            for first, last, words in word_slices(batch.column("text"), 4 << 20):
                n, known, base, full = own.score(words)
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(first, last - first),
                                       "n_tokens": pa.array(n), "n_known": pa.array(known),
                                       "base_score": pa.array(base), "score": pa.array(full)})

    return texts_of(docs).mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def _reachable(spark: SparkSession, path: str) -> str | None:
    """The model's folder if the shared folder is mounted; else Spark ships its files."""
    if path.startswith("file:") or "://" not in path:
        return "/" + path.removeprefix("file:").lstrip("/")
    spark.sparkContext.addFile(path, recursive=True)
    return None


def train_and_score(docs: DataFrame, learns: Column) -> DataFrame:
    """Scores of all ``docs`` by a model of those for which ``learns`` holds; adds ``train_tokens``."""
    model = train(docs.where(learns))
    return score(docs, model).withColumn("train_tokens", F.lit(model["tokens"]).cast("long"))
