"""Removal of long passages that stand in an earlier document already.

Two documents that share ``length`` consecutive words share the smallest hash of the
short runs in them. That anchor brings the passages around it together: they are the
reference shard of the anchor. A suffix automaton of the shard's earlier documents reads
each later one and tells, word by word, how long a match ends there; where it reaches
``length`` words, they are removed.

Shards stay small: whole copies are settled by a digest of the text. For an anchor in more
than ``SHARD`` documents, such as a notice that everybody quotes, a set of the hashes of its
windows takes the automaton's place, and is itself parted by hash once it may grow large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.llm import columns, words
from stockpulse.llm.workers import tidy
from stockpulse.session import checkpoint_root
from stockpulse.sources.tables import table_path

LENGTH = 50
#: Words of the short runs whose smallest hash is a window's anchor.
GRAM = 8
#: Documents whose passages one automaton may hold, and one set of window hashes.
SHARD, PART = 200, 50_000


class SuffixAutomaton:
    """Recognises every run of consecutive symbols of the sequences added to it."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.size = [-1], [0]

    def _state(self, size: int, link: int, arrows: dict) -> int:
        self.next.append(arrows)
        self.size.append(size)
        self.link.append(link)
        return len(self.size) - 1

    def _split(self, p: int, c: int, q: int) -> int:
        """The state of the run that ends in ``c`` after ``p``, parted from the longer runs of ``q``."""
        if self.size[q] == self.size[p] + 1:
            return q
        clone = self._state(self.size[p] + 1, self.link[q], self.next[q].copy())
        self.link[q] = clone
        while p >= 0 and self.next[p].get(c) == q:
            self.next[p][c] = clone
            p = self.link[p]
        return clone

    def add(self, symbols: list[int]) -> None:
        last = 0
        for c in symbols:
            p = last
            if c in self.next[p]:
                last = self._split(p, c, self.next[p][c])
                continue
            last = self._state(self.size[p] + 1, 0, {})
            while p >= 0 and c not in self.next[p]:
                self.next[p][c] = last
                p = self.link[p]
            if p >= 0:
                self.link[last] = self._split(p, c, self.next[p][c])

    def matches(self, symbols: list[int]) -> Iterator[int]:
        """Length of the longest run that ends at each symbol and was added."""
        state = size = 0
        for c in symbols:
            while state and c not in self.next[state]:
                state = self.link[state]
                size = self.size[state]
            if c in self.next[state]:
                state = self.next[state][c]
                size += 1
            yield size


def _anchors(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` words, the position of the smallest hash among its runs of
    GRAM words, the rightmost of equals."""
    keys = words.join_hashes(hashes, GRAM) >> np.uint64(32) << np.uint64(32)
    keys |= np.uint64(2**32 - 1) - np.arange(len(keys), dtype=np.uint64)
    width, span = length - GRAM + 1, 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    keys = np.minimum(keys[: len(keys) - (width - span)], keys[width - span :])
    return (np.uint64(2**32 - 1) - (keys & np.uint64(2**32 - 1))).astype(np.int64)


def _word_hashes(column: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, bounds in words.slices(column):
        found = words.Words(data, bounds)
        h = found.hashes()
        for i, j in zip(found.first[:-1], found.first[1:]):
            yield h[i:j]


def _lists(rows: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]).astype(np.int32)), pa.array(flat.view(np.int64)))


def _marks(length: int):
    """Number of words, digest and anchors of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digests, values = [], [], []
            for h in _word_hashes(batch.column("text")):
                n.append(len(h))
                turn = np.arange(1, len(h) + 1, dtype=np.uint64)
                digests.append(np.array([words.mix(h + turn).sum(), words.mix(h ^ words.mix(turn)).sum()], np.uint64).tobytes())
                at = np.unique(_anchors(h, length)) if len(h) >= length else np.zeros(0, np.int64)
                values.append(np.unique(words.join_hashes(h, GRAM)[at]))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "n_words": pa.array(n, pa.int64()), "digest": pa.array(digests, pa.binary()), "anchors": _lists(values),
            })

    return run


def _passages(length: int):
    """The words of all windows around each shared anchor of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column("id").to_pylist(), {"anchor": [], "id": [], "start": [], "words": []}
            for i, (h, shared) in enumerate(zip(_word_hashes(batch.column("text")), batch.column("shared"))):
                at = _anchors(h, length)
                begins = np.flatnonzero(np.diff(at, prepend=-1))
                ends = np.append(begins[1:], len(at)) + length - 1
                value = words.join_hashes(h, GRAM)[at[begins]].view(np.int64)
                for k in np.flatnonzero(np.isin(value, shared.values.to_numpy())):
                    out["anchor"].append(value[k])
                    out["id"].append(ids[i])
                    out["start"].append(begins[k])
                    out["words"].append(h[begins[k] : ends[k]].tobytes())
            yield pa.RecordBatch.from_pydict({
                **{c: pa.array(out[c], pa.int64()) for c in ("anchor", "id", "start")}, "words": pa.array(out["words"], pa.binary()),
            })

    return run


class WindowSet:
    """Stands in for an automaton where only runs of ``length`` symbols matter: remembers
    those whose hash belongs to one of several parts."""

    def __init__(self, length: int, part: int, parts: int):
        self.length, self.part, self.parts, self.known = length, part, parts, set()

    def _windows(self, symbols: list[int]) -> np.ndarray:
        return words.join_hashes(np.array(symbols, np.int64).view(np.uint64), self.length)

    def add(self, symbols: list[int]) -> None:
        w = self._windows(symbols)
        self.known.update(w[w % np.uint64(self.parts) == self.part].tolist())

    def matches(self, symbols: list[int]) -> Iterator[int]:
        yield from (0 for _ in range(self.length - 1))
        for w in self._windows(symbols).tolist():
            yield self.length if w in self.known else 0


def _repeats(length: int):
    """Removable spans ``[start, end)`` of the passages, which come sorted by shard and id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = owner = known = None
        waiting: list[list[int]] = []
        for batch in batches:
            found: list[tuple[int, int, int]] = []
            for anchor, part, parts, i, start, raw in zip(*(batch.column(c).to_pylist() for c in ("anchor", "part", "parts", "id", "start", "words"))):
                if (anchor, part) != shard:
                    known = WindowSet(length, part, parts) if parts else SuffixAutomaton()
                    waiting, owner, first = [], i, i
                elif i != owner:  # a document doesn't match itself
                    for passage in waiting:
                        known.add(passage)
                    waiting = []
                shard, owner = (anchor, part), i
                passage = np.frombuffer(raw, np.int64).tolist()
                end = None
                for at, size in enumerate(known.matches(passage) if i != first else (), start + 1):
                    if size >= length:
                        if end is not None and at - length <= end:
                            found[-1] = (i, found[-1][1], at)
                        else:
                            found.append((i, at - length, at))
                        end = at
                waiting.append(passage)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["id", "start", "end"])

    return run


def _cut(kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = batch.column("__text").to_pylist(), [], []
            spans, copies = batch.column("__spans").to_pylist(), batch.column("__copy").to_pylist()
            counts = batch.column("__n").to_pylist()
            for i, text in enumerate(texts):
                n_words.append(counts[i] or 0)
                gone = 0
                if copies[i]:
                    texts[i], gone = "", counts[i]
                elif spans[i]:
                    raw = text.encode()
                    data = np.frombuffer(raw, np.uint8)
                    found = words.Words(data, np.array([0, len(data)]))
                    drop = np.zeros(len(found.starts) + 1, np.int64)
                    for edge, step in (("start", 1), ("end", -1)):
                        np.add.at(drop, np.minimum([s[edge] for s in spans[i]], len(drop) - 1), step)
                    covered = drop.cumsum()[:-1] > 0
                    gone = int(covered.sum())
                    edges = np.append(found.starts, len(data))
                    pieces, turns = [raw[: edges[0]]], np.flatnonzero(np.diff(covered, prepend=True, append=True))
                    pieces += [raw[edges[a] : edges[b]] for a, b in zip(turns[::2], turns[1::2])]
                    texts[i] = b"".join(pieces).decode()
                n_removed.append(gone)
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in kept} | {
                "__text": pa.array(texts, pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
            })

    return run


def remove_repeats(docs: DataFrame, key: str, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` without passages that an earlier document has, and with ``n_words`` and
    ``n_removed``, the numbers of words before and of those removed.

    A word goes if it lies in ``length`` consecutive words that also stand, unchanged, in a
    document of a smaller ``key``, which must be an integer. Windows are judged on the texts as
    given. The white space after a removed word goes with it; all else stays. Null texts stay
    null and count no words. Rows without a key stay whole, remove nothing and count
    no words; rows of one key count as one document and should have equal texts. Columns named like
    the results are replaced.
    """
    checkpoint_root(docs.sparkSession)
    keyed = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    marks = keyed.mapInArrow(tidy(_marks(length)), "id long, n_words long, digest binary, anchors array<long>").checkpoint(eager=True)
    firsts = marks.groupBy("digest").agg(F.min("id").alias("first"))
    marked = marks.join(firsts, "digest")
    posts = marked.where("id = first").select("id", F.explode("anchors").alias("anchor"))
    shared = posts.groupBy("anchor").agg(F.count("id").alias("n")).where("n > 1").checkpoint(eager=True)
    asked = posts.join(shared, "anchor").groupBy("id").agg(F.collect_list("anchor").alias("shared"))
    passages = keyed.join(asked, "id").mapInArrow(tidy(_passages(length)), "anchor long, id long, start long, words binary").checkpoint(eager=True)

    # 0 parts: an automaton
    parts = F.when(F.col("n") > SHARD, F.ceil(F.col("n") / PART)).otherwise(0).cast("int")
    sized = passages.join(shared.select("anchor", parts.alias("parts")), "anchor")
    sized = sized.withColumn("part", F.explode(F.sequence(F.lit(0), F.greatest(F.col("parts") - 1, F.lit(0)))))
    dealt = sized.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "id")
    spans = dealt.mapInArrow(tidy(_repeats(length)), "id long, start long, end long")
    found = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("__spans"))
    copy = (F.col("id") > F.col("first")) & (F.col("n_words") >= length)
    state = marked.groupBy("id").agg(F.max("n_words").alias("__n"), F.max(copy).alias("__copy")).join(found, "id", "left")

    results = ("n_words", "n_removed")
    kept = [c for c in docs.columns if c not in (text, *results)]
    read = docs.select(*kept, F.col(text).alias("__text"), F.col(key).cast("long").alias("__id"))
    read = read.join(state.withColumnRenamed("id", "__id"), "__id", "left")
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in docs.select(*kept).schema])
    schema = schema.add("__text", "string").add("n_words", "long").add("n_removed", "long")
    done = read.mapInArrow(tidy(_cut(kept)), schema).withColumnRenamed("__text", text)
    return done.select(*[c for c in docs.columns if c not in results], *results)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    kept = F.array_join(columns.words(F.col("text")), " ")
    return remove_repeats(docs, "doc_id").select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
