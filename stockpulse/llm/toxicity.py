"""Toxicity scores from a bidirectional recurrent network with attention.

A text is read as overlapping windows of words. Each word enters as a learned
vector of the whole word, vectors of its first and last three bytes, and the odds
of the run of characters in it that tells most of toxic texts, so that rare and unseen
words still say something, also in languages of few examples. In a window, attention weighs the
states of all positions into one; the text scores as its most toxic window, since
a single insult in a long text is enough. Words are runs of letters and digits;
case doesn't count for A to Z.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import gru, words
from stockpulse.llm.workers import tidy
from stockpulse.sources.tables import table_path

WINDOW, STRIDE = 32, 16
#: A document counts as toxic from this score on.
THRESHOLD = 0.7
AFFIXES = 4096
#: Lengths of the runs of characters that are looked at in a word.
PIECE = range(3, 7)
#: Parts of the sample; the texts of one take their words' odds from the others.
FOLDS = 5


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = 3000, chars: int = 20_000) -> DataFrame:
    """``text`` and ``toxic`` (0 or 1) of at most ``rows`` labelled documents, half of each
    class where there are enough, chosen by a hash of the doc_id among the texts
    of at most ``chars`` characters."""
    fitting = docs.where(F.length("text").between(1, chars))
    known = fitting.select("doc_id").join(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "doc_id")
    chosen = [
        known.where(F.col("toxic") == toxic).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2)
        for toxic in (0, 1)
    ]
    # only the chosen ids, at most ``rows``, go to the texts
    texts = fitting.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    return texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))


def _marks(found: words.Words) -> np.ndarray:
    """For each word its hash and the buckets of its first and last three bytes, ``[3, words]``."""
    head = found.hash_spans(found.starts, np.minimum(found.starts + 3, found.ends))
    tail = found.hash_spans(np.maximum(found.ends - 3, found.starts), found.ends)
    return np.stack([found.hashes(), head % AFFIXES, tail % AFFIXES])


def _pieces(found: words.Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words ``at`` and of all their runs of PIECE characters, told apart by whether
    they begin the word; and for each the position in ``at`` of its word."""
    letters = np.append(np.flatnonzero(found.data & 0xC0 != 0x80), len(found.data))
    a, b = np.searchsorted(letters, found.starts[at]), np.searchsorted(letters, found.ends[at])
    out, owner = [found.hash_spans(found.starts[at], found.ends[at])], [np.arange(len(at))]
    for n in PIECE:
        m = np.maximum(b - a - n + 1, 0)
        owner.append(np.repeat(np.arange(len(at)), m))
        nth = np.arange(len(owner[-1])) - np.repeat(np.cumsum(m) - m, m)
        begin = a[owner[-1]] + nth
        out.append(words.mix(found.hash_spans(letters[begin], letters[begin + n]) + np.where(nth == 0, 1, 2).astype(np.uint64)))
    return np.concatenate(out), np.concatenate(owner)


def _features(marks: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Marks with the word's place in the vocabulary (behind it: unknown) for its hash."""
    at = np.minimum(np.searchsorted(vocabulary, marks[0]), len(vocabulary) - 1)
    known = np.where(vocabulary[at] == marks[0], at, len(vocabulary))
    return np.stack([known, *marks[1:].astype(np.int64)])


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word positions ``[WINDOW, windows]`` of all overlapping windows, which of them
    lie inside their text, and the text of each window."""
    counts = np.diff(first)
    n = np.where(counts > 0, 1 + -(-np.maximum(counts - WINDOW, 0) // STRIDE), 0)
    owner = np.repeat(np.arange(len(counts)), n)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    at = first[:-1][owner] + nth * STRIDE + np.arange(WINDOW)[:, None]
    return at, at < first[1:][owner], owner


def _embed(p: dict, ids: np.ndarray) -> np.ndarray:
    x = np.concatenate([p["E0"][ids[0]], p["E1"][ids[1]], p["E2"][ids[2]], p["hints"][ids[3], None]], axis=-1)
    return np.ascontiguousarray(x.transpose(0, 2, 1))


def _attend(h: np.ndarray, real: np.ndarray, p: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention over positions, the pooled state and the logit of each window."""
    e = np.where(real, np.einsum("thb,h->tb", h, p["q"]), -1e9)
    a = np.exp(e - e.max(0))
    a /= a.sum(0)
    pooled = np.einsum("tb,thb->bh", a, h)
    return a, pooled, pooled @ p["w"] + p["b"]


def _logits(p: dict, ids: np.ndarray, at: np.ndarray, real: np.ndarray, batch: int = 2048) -> np.ndarray:
    out = np.zeros(at.shape[1], np.float32)
    for i in range(0, at.shape[1], batch):
        w = np.minimum(at[:, i : i + batch], ids.shape[1] - 1)
        out[i : i + batch] = _attend(gru.both_states(_embed(p, ids[:, w]), p), real[:, i : i + batch], p)[2]
    return out


def _fit(p: dict, ids: np.ndarray, at: np.ndarray, real: np.ndarray, pools: list[np.ndarray], steps: int, batch: int,
         rate: float, rng: np.random.Generator) -> None:
    """Train on windows drawn evenly from ``pools[0]`` (clean) and ``pools[1]`` (toxic)."""
    adam = gru.Adam(p, rate, {"E0": 30, "E1": 3, "E2": 3})  # else it learns rare words by heart
    y = (np.arange(batch) % 2).astype(np.float32)
    for step in range(steps):
        adam.rate = rate * (1 - 0.9 * step / steps)
        pick = np.where(y == 1, rng.choice(pools[1], batch), rng.choice(pools[0], batch))
        mask = real[:, pick]
        w = ids[:, np.minimum(at[:, pick], ids.shape[1] - 1)]
        x, keep = _embed(p, w), {}
        h = gru.both_states(x, p, keep)
        a, pooled, logit = _attend(h, mask, p)
        d = (gru.sigmoid(logit) - y) / batch
        dp = d[:, None] * p["w"]
        de = a * (np.einsum("bh,thb->tb", dp, h) - (dp * pooled).sum(1))
        grads, dx = gru.backward(x, a[:, None] * dp.T + de[:, None] * p["q"][:, None], p, keep)
        grads |= {"w": d @ pooled, "b": d.sum(keepdims=True), "q": np.einsum("tb,thb->h", de, h)}
        dx *= mask[:, None]
        begin = 0
        for k in ("E0", "E1", "E2"):
            width = p[k].shape[1]
            grads[k] = np.stack([
                np.bincount(w[int(k[1])].ravel(), dx[:, begin + c].ravel(), len(p[k])) for c in range(width)
            ], axis=1).astype(np.float32)
            begin += width
        grads["E0"][-1] = 0  # unknown words stay at zero
        adam.step(grads)


def _different(hashes: np.ndarray, first: np.ndarray, toxic: np.ndarray, turns: int = 4, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """One text of each group of near copies, and the label that most of the group
    has. Texts count as near copies if they share one of a few min-hashes of their
    runs of ``n`` words; else a network learns the words of a much copied text
    instead of what makes texts toxic."""
    alone = np.ones(len(toxic), bool)
    votes = np.zeros(len(toxic))
    runs = [words.join_hashes(hashes[i:j], min(n, j - i)) if j > i else np.zeros(1, np.uint64) for i, j in zip(first, first[1:])]
    for k in range(turns):
        least = np.array([words.mix(r + np.uint64(k)).min() for r in runs])
        _, at, group, size = np.unique(least, return_index=True, return_inverse=True, return_counts=True)
        once = np.zeros(len(toxic), bool)
        once[at] = True
        alone &= once
        votes += (np.bincount(group, toxic) / size)[group] / turns
    return np.flatnonzero(alone), (votes > 0.5).astype(np.float32)


def train(texts: list[str], toxic: np.ndarray, **options) -> dict:
    """A model of texts and their 0/1 labels, each group of near copies counted once. Without
    texts of both classes it knows nothing and scores 0. Options are those of ``_train``."""
    parts, counts = [np.zeros((3, 0), np.uint64)], [np.zeros(0, np.int64)]
    known, pieces, spelt = np.zeros(0, np.uint64), [], []
    for _, _, data, bounds in words.slices(pa.array(texts, pa.string())):
        found = words.Words(data, bounds, words.NOT_ALPHANUMERIC, lower=True)
        parts.append(_marks(found))
        counts.append(found.counts())
        different, at = np.unique(parts[-1][0], return_index=True)
        new = ~np.isin(different, known)
        piece, word = _pieces(found, at[new])
        pieces.append(piece)
        spelt.append(different[new][word])
        known = np.union1d(known, different)
    spelling = np.concatenate([known[:0], *pieces]), np.concatenate([known[:0], *spelt])
    marks, counts = np.concatenate(parts, axis=1), np.concatenate(counts)
    kept, voted = _different(marks[0], np.cumsum([0, *counts]), toxic)
    if len(set(voted[kept].tolist())) == 2:
        marks = marks[:, np.isin(np.repeat(np.arange(len(texts)), counts), kept)]
        counts, toxic = counts[kept], voted[kept]
    return _train(marks, counts, toxic, spelling, **options) if len(set(toxic.tolist())) == 2 else {}


def _odds(seen: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How much likelier a text is toxic for having a piece, as a difference of log odds, from the
    numbers of clean and toxic texts with it. Few texts say little: two average ones are added.
    Pieces of fewer than three texts, and those that hardly tell, count 0."""
    share = texts[1] / texts.sum()
    odds = np.log((seen[1] + 2 * share) / (seen[0] + 2 * (1 - share))) - np.log(share / (1 - share))
    return np.where((seen.sum(0) >= 3) & (odds > 1), odds, 0).astype(np.float32)


def _hints(marks: np.ndarray, counts: np.ndarray, toxic: np.ndarray,
           spelling: tuple[np.ndarray, np.ndarray]) -> tuple[dict, np.ndarray, np.ndarray]:
    """The telling pieces of words with their odds; what each different word's pieces tell in each
    fold, from the texts of the other folds only; and each word's place among these."""
    different, place = np.unique(marks[0], return_inverse=True)
    used = np.isin(spelling[1], different)
    pieces, piece = np.unique(spelling[0][used], return_inverse=True)
    word = np.searchsorted(different, spelling[1][used])
    order = np.argsort(word, kind="stable")
    piece, begin = piece[order], np.searchsorted(word[order], np.arange(len(different) + 1))
    seen, texts = np.zeros((FOLDS, 2, len(pieces)), np.int16), np.zeros((FOLDS, 2))
    first = np.cumsum([0, *counts])
    for i, y in enumerate(toxic.astype(np.int64)):
        own = np.unique(place[first[i] : first[i + 1]])
        n = begin[own + 1] - begin[own]
        at = np.arange(n.sum()) + np.repeat(begin[own] - np.cumsum(n) + n, n)
        seen[i % FOLDS, y, np.unique(piece[at])] += 1
        texts[i % FOLDS, y] += 1
    every, total = seen.sum(0), texts.sum(0)
    told = [np.maximum.reduceat(_odds(every - s, total - t)[piece], begin[:-1]) for s, t in zip(seen, texts)]
    odds = _odds(every, total)
    fold = np.repeat(np.arange(len(counts)) % FOLDS, counts)
    return {"pieces": pieces[odds > 0], "odds": odds[odds > 0]}, np.concatenate(told), place + fold * len(different)


def _train(marks: np.ndarray, counts: np.ndarray, toxic: np.ndarray, spelling: tuple[np.ndarray, np.ndarray], units: int = 8,
           steps: int = 300, batch: int = 256, seed: int = 11) -> dict:
    """Fit the network. The vocabulary is every word in at least three texts, however many there
    are: in a language of few texts, the telling words are rare. ``spelling`` has the pieces of
    the words. A fifth of the texts is kept out to fit the score's scale.

    Labels say which text is toxic, not where. A first pass takes the windows of toxic texts
    whose words tell more than those of nearly all clean windows; a second keeps the windows that the first finds likeliest and
    sets them against the most suspicious windows of clean texts.
    """
    rng = np.random.default_rng(seed)
    owner_of_word = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    _, once = np.unique(words.mix(marks[0] + words.mix(owner_of_word + np.uint64(1))), return_index=True)
    vocabulary, docs = np.unique(marks[0][once], return_counts=True)
    enough = docs >= 3
    vocabulary = vocabulary[enough] if enough.any() else vocabulary
    ids = _features(marks, vocabulary)
    telling, hints, place = _hints(marks, counts, toxic, spelling)
    ids = np.concatenate([ids, place[None]])
    at, real, owner = _windows(np.cumsum([0, *counts]))
    p = gru.initial(rng, 15, units) | {
        "hints": hints,
        "E0": np.zeros((len(vocabulary) + 1, 8), np.float32),
        "E1": (rng.normal(size=(AFFIXES, 3)) * 0.05).astype(np.float32),
        "E2": (rng.normal(size=(AFFIXES, 3)) * 0.05).astype(np.float32),
        "q": (rng.normal(size=2 * units) * 0.1).astype(np.float32),
        "w": (rng.normal(size=2 * units) * 0.5).astype(np.float32),
        "b": np.zeros(1, np.float32),
    }
    apart = np.arange(len(counts)) % FOLDS == FOLDS - 1
    label = np.where(apart[owner], -1, toxic[owner])
    pools = [np.flatnonzero(label == k) for k in (0, 1)]
    if not len(pools[0]) or not len(pools[1]):
        return {}
    clean, bad = pools
    told = np.where(real, hints[place[np.minimum(at, len(place) - 1)]], 0).sum(0)
    marked = bad[told[bad] > np.quantile(told[clean], 0.99)]
    _fit(p, ids, at, real, [clean, marked if len(marked) else bad], steps, batch, 0.01, rng)
    logits = _logits(p, ids, at, real)
    suspicious = clean[np.argsort(-logits[clean], kind="stable")[: max(batch, len(clean) // 20)]]
    likely = bad[logits[bad] > np.quantile(logits[clean], 0.99)]
    if len(likely):
        both = np.concatenate([rng.choice(clean, len(suspicious)), suspicious])
        _fit(p, ids, at, real, [both, likely], steps, batch, 0.005, rng)
        logits = _logits(p, ids, at, real)
    top = np.full(len(counts), -30, np.float32)
    np.maximum.at(top, owner, logits)
    del p["hints"]
    return p | telling | {"vocabulary": vocabulary, "scale": _scale(top[apart], toxic[apart])}


def _scale(logit: np.ndarray, y: np.ndarray, steps: int = 2000) -> np.ndarray:
    """Slope and intercept that make ``sigmoid`` of the logits fit the labels, by gradient descent."""
    x = np.stack([np.clip(logit, -15, 15), np.ones_like(logit)], axis=1).astype(np.float64)
    beta = np.array([0.5, 0.0])
    rate = 4 / (np.linalg.norm(x, 2) ** 2 / len(x) + 1e-9)
    for _ in range(steps):
        beta = beta - rate * (x.T @ (gru.sigmoid(x @ beta) - y) / len(x) + 1e-3 * beta)
    return beta


def _told(found: words.Words, hashes: np.ndarray, p: dict) -> tuple[np.ndarray, np.ndarray]:
    """The best odds among the pieces of each different word, and each word's place among these."""
    _, one, place = np.unique(hashes, return_index=True, return_inverse=True)
    out = np.zeros(len(one), np.float32)
    if len(p["pieces"]):
        pieces, word = _pieces(found, one)
        at = np.minimum(np.searchsorted(p["pieces"], pieces), len(p["pieces"]) - 1)
        hit = p["pieces"][at] == pieces
        np.maximum.at(out, word[hit], p["odds"][at[hit]])
    return out, place


def scores(data: np.ndarray, bounds: np.ndarray, p: dict) -> np.ndarray:
    """Score of each text: that of its most toxic window; 0 without words."""
    out = np.zeros(len(bounds) - 1)
    found = words.Words(data, bounds, words.NOT_ALPHANUMERIC, lower=True)
    if not p or not len(found.starts):
        return out
    at, real, owner = _windows(found.first)
    marks = _marks(found)
    told, place = _told(found, marks[0], p)
    logits = _logits(p | {"hints": told}, np.concatenate([_features(marks, p["vocabulary"]), place[None]]), at, real)
    top = np.full(len(out), -np.inf)
    np.maximum.at(top, owner, logits)
    some = np.isfinite(top)
    out[some] = gru.sigmoid(np.clip(top[some], -15, 15) * p["scale"][0] + p["scale"][1])
    return out


def score_texts(docs: DataFrame, model: dict, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with ``column``: how likely each whole text is toxic, from 0 to 1.

    Texts that are null, empty or without letters and digits score 0. Rows are kept as they
    are, repeated ones too; a column of that name in ``docs`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != column]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scores(data, bounds, shared.value) for _, _, data, bounds in words.slices(batch.column("__text"), 1 << 19)]
            table = {c: batch.column(c) for c in kept}
            table[column] = pa.array(np.concatenate(found) if found else np.zeros(0))
            yield pa.RecordBatch.from_pydict(table)

    return docs.select(*kept, F.col(text).alias("__text")).mapInArrow(
        tidy(predict), docs.select(*kept, F.lit(0.0).alias(column)).schema
    )


def held_out() -> Column:
    """Whether a document belongs to the third whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit(docs: DataFrame, labels: DataFrame) -> dict:
    """A model of the labelled documents that aren't held out. One task learns from the
    bounded sample, and only the model comes to the driver."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = [(t, y) for b in batches for t, y in zip(b.column("text").to_pylist(), b.column("toxic").to_pylist())]
        model = train([t for t, _ in sample], np.array([y for _, y in sample], np.float32))
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})

    sample = training_sample(docs.where(~held_out()), labels.where(~held_out()))
    found = sample.repartition(1).sortWithinPartitions("toxic", "doc_id").mapInArrow(tidy(learn), "model binary").collect()
    return pickle.loads(found[0].model) if found else {}


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learned from two thirds of the
    labels; ``held_out`` marks the third kept for measuring it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    scored = score_texts(docs.select("doc_id", held_out().alias("held_out"), "text"), fit(docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
