"""Find benchmark items in documents by latent semantic retrieval.

Texts are cut into overlapping passages.  A randomised SVD of their TF-IDF
matrix, summed over all documents by Spark, and the benchmark's own directions
span a latent space in which every passage is compared with every benchmark
item.  Passages with a high cosine are checked word by word: the longest common subsequence with the item, and
for reworded items whether the answer (the item's last words) is there too.
Items of a few words have no passage of their own and are looked up by hash.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from liftpulse.llm.store import texts_of, with_workers
from liftpulse.llm.words import U64, Words, mix, powers, word_slices

STEP = 48                # passages have two steps of words and start at every step
PIECE_BLOCK = 512        # pieces of benchmark items, a step of words at most, handled in one run over the documents
LEAST_ITEM_WORDS = 8
PHRASE_WORDS = 20        # items up to this length are also looked up word for word: long passages dilute them
RANK = 128               # directions of the documents, besides one for each piece
COMMON = 0.02            # terms in a larger share of the texts only count if an item lacks rarer ones
RARE_TERMS = 12
COSINE = 0.45
COPIED, REWORDED = 0.8, 0.5
TERM_BLOCK = 512
ENTRY_BLOCK = 1024       # matrix entries multiplied at once, few enough to stay in a processor's cache


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, overlap)``: benchmark items found in each document.

    ``overlap`` is the share of the item's words that stand in the document in
    the same order.  Items of fewer than 8 words only count where all of them
    stand one after another.  Items without words are skipped, as are NULL
    texts.  Repeated rows are reported once each.
    """
    with_workers(docs.sparkSession)
    texts = texts_of(docs)
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    pieces = items.agg(F.sum(F.ceil(F.size(F.split("text", r"\s+")) / STEP))).first()[0] or 0
    blocks = -(-pieces // PIECE_BLOCK)
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, overlap double")
    dealt = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks))))
    for block in range(blocks):
        own = dealt.where(F.col("block") == block).select("item_id", "text").toArrow()
        for search in (_Search.prepare(texts, own), _Phrases.prepare(own)):
            if search:
                found = found.unionByName(texts.mapInArrow(search.run, found.schema))
    return found


class _Terms:
    """Numbers of known word hashes; most other words fail a first bitmap test."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.filter = np.zeros(1 << 20, dtype=bool)
        self.filter[self.hashes >> U64(44)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known words, and the number of each one's term."""
        at = np.flatnonzero(self.filter[words >> U64(44)])
        term = np.minimum(np.searchsorted(self.hashes, words[at]), len(self.hashes) - 1)
        hit = self.hashes[term] == words[at]
        return at[hit], term[hit]


def _frequencies(texts: DataFrame, terms: _Terms) -> tuple[np.ndarray, int]:
    """Texts that hold each term, and all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(terms.hashes) + 1, dtype=np.int64)
        for batch in batches:
            for _, _, words in word_slices(batch.column("text")):
                at, term = terms.find(words.hashes)
                owner = np.searchsorted(words.offsets, at, side="right") - 1
                held[:-1] += np.bincount(np.unique(owner * len(held) + term) % len(held), minlength=len(held))[:-1]
                held[-1] += len(words)
        yield pa.record_batch({"term": pa.array(np.arange(len(held))), "texts": pa.array(held)})

    rows = (texts.select("text").mapInArrow(count, "term long, texts long")
            .groupBy("term").agg(F.sum("texts").alias("texts")).toPandas())
    held = np.zeros(len(terms.hashes) + 1, dtype=np.int64)
    held[rows["term"]] = rows["texts"]
    return held[:-1], int(held[-1])


class _Matrix:
    """TF-IDF rows of passages as sorted (row, term, weight) entries."""

    def __init__(self, row: np.ndarray, term: np.ndarray, rarity: np.ndarray):
        keys, counts = np.unique(row * len(rarity) + term, return_counts=True)
        self.term = keys % len(rarity)
        self.weight = (np.log1p(counts) * rarity[self.term]).astype(np.float32)
        self.names, self.first = np.unique(keys // len(rarity), return_index=True)
        self.row = np.repeat(np.arange(len(self.names)), np.diff(np.append(self.first, len(keys))))
        if len(keys):
            self.weight /= np.sqrt(np.add.reduceat(self.weight**2, self.first))[self.row]

    def times(self, right: np.ndarray) -> np.ndarray:
        return _weighted_sums(self.weight, right, self.term, self.first)

    def add_transposed(self, left: np.ndarray, out: np.ndarray) -> None:
        """Add this matrix, transposed, times ``left`` to ``out``."""
        order = np.argsort(self.term, kind="stable")
        terms, first = np.unique(self.term[order], return_index=True)
        out[terms] += _weighted_sums(self.weight[order], left, self.row[order], first)


def _weighted_sums(weight: np.ndarray, rows: np.ndarray, pick: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``weight * rows[pick]`` over the runs that begin at ``first``."""
    out = np.empty((len(first), rows.shape[1]), np.float32)
    ends = np.append(first[1:], len(pick))
    run = 0
    while run < len(first):
        last = max(run + 1, int(np.searchsorted(ends, first[run] + ENTRY_BLOCK, side="right")))
        own = slice(first[run], ends[last - 1])
        part = rows[pick[own]]
        part *= weight[own, None]
        np.add.reduceat(part, first[run:last] - first[run], axis=0, out=out[run:last])
        run = last
    return out


def _passages(words: Words, terms: _Terms, rarity: np.ndarray) -> tuple[_Matrix, np.ndarray]:
    """Matrix of the passages that hold a term, and the first passage number of each text."""
    at, term = terms.find(words.hashes)
    owner = np.searchsorted(words.offsets, at, side="right") - 1
    base = np.append(0, np.cumsum(np.diff(words.offsets) // STEP + 1))
    step = base[owner] + (at - words.offsets[owner]) // STEP
    earlier = step > base[owner]
    return _Matrix(np.append(step, step[earlier] - 1), np.append(term, term[earlier]), rarity), base


def _items(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Id and words of each benchmark item."""
    for first, last, found in word_slices(table.column("text").combine_chunks()):
        for i in range(last - first):
            yield table.column("item_id")[first + i].as_py(), found.of(i)


class _Finder:
    """Reports what ``_matches`` finds: the overlap by text and benchmark item of a slice."""

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for first, _, words in word_slices(batch.column("text")):
                for (text, item), overlap in self._matches(words).items():
                    rows.append((batch.column("doc_id")[first + text].as_py(), self.ids[item], overlap))
            docs, items, overlaps = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch({"doc_id": pa.array(docs, pa.int64()), "item_id": pa.array(items, pa.int64()),
                                   "overlap": pa.array(overlaps, pa.float64())})


class _Runs:
    """Hashes of every run of so many consecutive words."""

    def __init__(self, words: np.ndarray):
        up, self.down = powers(max(21, len(words).bit_length()))
        self.sums = np.append(U64(0), np.cumsum(mix(words) * up[:len(words)]))

    def of(self, size: int) -> np.ndarray:
        if size >= len(self.sums):
            return self.sums[:0]
        return mix((self.sums[size:] - self.sums[:-size]) * self.down[:len(self.sums) - size])


class _Phrases(_Finder):
    """Short benchmark items, by the hash of their word sequence."""

    def __init__(self, ids: list[int], sizes: np.ndarray, hashes: np.ndarray):
        self.ids, self.sizes, self.hashes = ids, sizes, hashes

    @classmethod
    def prepare(cls, items: pa.Table) -> _Phrases | None:
        short = [(i, w) for i, w in _items(items) if 0 < len(w) < LEAST_ITEM_WORDS]
        return cls.of(*zip(*short)) if short else None

    @classmethod
    def of(cls, ids: list[int], words: list[np.ndarray]) -> _Phrases:
        sizes = np.array([len(w) if len(w) <= PHRASE_WORDS else 0 for w in words])
        return cls(ids, sizes, np.array([_Runs(w).of(len(w))[0] for w in words], dtype=U64))

    def _matches(self, words: Words) -> dict[tuple[int, int], float]:
        found, runs = {}, _Runs(words.hashes)
        for size in np.unique(self.sizes[self.sizes > 0]):
            own = np.flatnonzero(self.sizes == size)
            own = own[np.argsort(self.hashes[own])]
            hashes, here = self.hashes[own], runs.of(int(size))
            first = np.searchsorted(hashes, here)
            at = np.flatnonzero(hashes[np.minimum(first, len(own) - 1)] == here)
            text = np.searchsorted(words.offsets, at, side="right") - 1
            for start, i in zip(at.tolist(), text.tolist()):
                if start + size <= words.offsets[i + 1]:
                    found.update(((i, int(item)), 1.0) for item in own[hashes == here[start]])
        return found


class _Search(_Finder):
    """What every task needs to look for one block of longer benchmark items."""

    def __init__(self, ids, words, owners, terms, rarity, space, pieces):
        self.ids, self.words, self.owners = ids, words, owners
        self.terms, self.rarity, self.space, self.pieces = terms, rarity, space, pieces
        self.phrases = _Phrases.of(ids, words)

    @classmethod
    def prepare(cls, texts: DataFrame, items: pa.Table) -> _Search | None:
        long = [(i, w) for i, w in _items(items) if len(w) >= LEAST_ITEM_WORDS]
        if not long:
            return None
        ids, words = zip(*long)
        parts = [(i, p) for i, w in enumerate(words) for p in np.array_split(w, -(-len(w) // STEP))]
        terms = _Terms(np.concatenate(words))
        held, total = _frequencies(texts, terms)
        keep = held <= COMMON * total
        for _, part in parts:
            own = np.unique(terms.find(part)[1])
            keep[own[np.argsort(held[own], kind="stable")[:RARE_TERMS]]] = True
        terms, held = _Terms(terms.hashes[keep]), held[keep]
        rarity = np.log((total + 2) / (held + 1)).astype(np.float32)
        found = [terms.find(part)[1] for _, part in parts]
        own = _Matrix(np.repeat(np.arange(len(parts)), [len(f) for f in found]), np.concatenate(found), rarity)
        space = _latent_space(texts, terms, rarity, own)
        owners = np.array([parts[i][0] for i in own.names])
        return cls(ids, words, owners, terms, rarity, space, _unit(own.times(space)))

    def _matches(self, words: Words) -> dict[tuple[int, int], float]:
        matrix, base = _passages(words, self.terms, self.rarity)
        near = _unit(matrix.times(self.space)) @ self.pieces.T
        best = defaultdict(float, self.phrases._matches(words))
        for row, piece in zip(*np.nonzero(near >= COSINE)):
            passage, item = matrix.names[row], int(self.owners[piece])
            text = int(np.searchsorted(base, passage, side="right")) - 1
            own = self.words[item]
            start = (passage - base[text]) * STEP
            around = words.of(text)[max(0, start - len(own)):start + 2 * STEP + len(own)]
            overlap = common_subsequence(own, around) / len(own)
            answer = own[-max(3, len(own) // 5):]
            if overlap >= COPIED or (overlap >= REWORDED and 2 * common_subsequence(answer, around) >= len(answer)):
                best[text, item] = max(best[text, item], overlap)
        return best


def _latent_space(texts: DataFrame, terms: _Terms, rarity: np.ndarray, own: _Matrix) -> np.ndarray:
    """Basis of the benchmark's own rows and, by random projection, the leading directions of all passages.

    It holds the benchmark's rows whole, however many there are, so no cosine
    with them is smaller in this space than between the full vectors.
    """
    rank = min(RANK, len(rarity))
    start = np.random.default_rng(7).standard_normal((len(rarity), rank)).astype(np.float32)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros_like(start)
        for batch in batches:
            for _, _, words in word_slices(batch.column("text")):
                matrix, _ = _passages(words, terms, rarity)
                matrix.add_transposed(matrix.times(start), out)
        blocks = range(0, len(out), TERM_BLOCK)
        yield pa.record_batch({"block": pa.array(list(blocks), pa.int32()),
                               "data": pa.array([out[b:b + TERM_BLOCK].tobytes() for b in blocks], pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), np.float32) for x in table.column("data")]
        return pa.table({"block": table.column("block")[:1],
                         "data": pa.array([np.sum(parts, axis=0, dtype=np.float64).astype(np.float32).tobytes()])})

    kind = "block int, data binary"
    sums = texts.select("text").mapInArrow(project, kind).groupBy("block").applyInArrow(total, kind).toArrow()
    image = np.zeros_like(start)
    for block, data in zip(sums.column("block").to_pylist(), sums.column("data")):
        part = np.frombuffer(data.as_buffer(), np.float32).reshape(-1, rank)
        image[block:block + len(part)] = part
    rows = np.zeros((len(rarity), len(own.names)), np.float32)
    rows[own.term, own.row] = own.weight
    return np.linalg.qr(np.hstack([rows, image]))[0].astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, 64 and more cells at a time."""
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(a.tolist()):
        places[word] |= 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        if word in places:
            hit = row & places[word]
            row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()
