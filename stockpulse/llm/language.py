"""Language identification with a bidirectional recurrent network over bytes.

Every byte of a text gets a probability for each language; the text's
probabilities are the means over its bytes, so a foreign quotation moves the
result only by its length. The network learns from a bounded sample of
labelled texts; prediction reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import gru, words
from stockpulse.llm.workers import tidy
from stockpulse.sources.tables import table_path

UNDETERMINED = "und"
PAD = 256


def training_sample(labelled: DataFrame, rows: int = 2000, chars: int = 2000) -> list[tuple[str, str]]:
    """At most ``rows`` different texts with their languages, those of the smallest
    hashes, each an excerpt of at most ``chars`` characters from a position that the
    hash picks."""
    h = F.xxhash64("text")
    known = labelled.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull()).select(h.alias("h"), "text", "lang")
    last = known.select("h").distinct().orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    start = F.pmod("h", F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    sample = known.where(F.col("h") <= F.lit(last)).groupBy("h").agg(
        F.min(F.struct(F.substring(F.col("text"), start.cast("int"), F.lit(chars)).alias("text"), "lang")).alias("s")
    )
    return [(r.s.text, r.s.lang) for r in sample.orderBy("h").collect()]


def train(pairs: list[tuple[str, str]], units: int = 8, width: int = 12, steps: int = 500, batch: int = 128,
          length: int = 64, seed: int = 7) -> dict:
    """Fit the network to (text, lang) pairs. Without pairs the model knows no language."""
    langs = sorted({lang for _, lang in pairs})
    if not langs:
        return {"langs": []}
    rng = np.random.default_rng(seed)
    texts = [np.frombuffer(t.encode(), np.uint8) for t, _ in pairs]
    target = np.array([langs.index(lang) for _, lang in pairs])
    by_lang = [np.flatnonzero(target == k) for k in range(len(langs))]
    p = gru.initial(rng, width, units) | {
        "E": (rng.normal(size=(257, width)) * 0.5).astype(np.float32),
        "V": (rng.normal(size=(2 * units, len(langs))) * 0.1).astype(np.float32),
        "b": np.zeros(len(langs), np.float32),
    }
    adam = gru.Adam(p, 0.01)
    for step in range(steps):
        adam.rate = 0.01 * (1 - 0.9 * step / steps)
        rows = np.array([rng.choice(by_lang[k]) for k in rng.integers(0, len(langs), batch)])
        ids = np.full((length, batch), PAD)
        for j, r in enumerate(rows):
            at = rng.integers(0, max(1, len(texts[r]) - length + 1))
            piece = texts[r][at : at + length]
            ids[: len(piece), j] = piece
        x, keep = np.ascontiguousarray(p["E"][ids].transpose(0, 2, 1)), {}
        h = gru.both_states(x, p, keep)
        d = _softmax(p["V"].T @ h + p["b"][:, None])
        d[:, target[rows], np.arange(batch)] -= 1
        d *= (ids != PAD)[:, None] / np.float32(max(1, (ids != PAD).sum()))
        grads, dx = gru.backward(x, p["V"] @ d, p, keep)
        grads |= {"V": np.einsum("tub,tkb->uk", h, d, optimize=True), "b": d.sum((0, 2))}
        hot = np.zeros((257, ids.size), np.float32)
        hot[ids.ravel(), np.arange(ids.size)] = 1
        grads["E"] = hot @ dx.transpose(0, 2, 1).reshape(-1, width)
        adam.step(grads)
    return p | {"langs": langs}


def _softmax(x: np.ndarray) -> np.ndarray:
    """Over the languages of ``[steps, languages, batch]``."""
    x = x - x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def probabilities(data: np.ndarray, bounds: np.ndarray, model: dict, length: int = 128, batch: int = 4096) -> np.ndarray:
    """Mean language probabilities of each text. Texts are read in blocks of ``length``
    bytes, ``batch`` of them side by side; every byte lies in one block."""
    sizes = np.diff(bounds)
    blocks = -(-sizes // length)
    first = np.cumsum(blocks) - blocks
    tables = {d: np.ascontiguousarray((model["E"] @ model[f"W{d}"] + model[f"c{d}"]).T) for d in "fb"}
    half = len(model["V"]) // 2
    out = np.zeros((len(sizes), len(model["langs"])))
    for i in range(0, int(blocks.sum()), batch):
        block = np.arange(i, min(i + batch, int(blocks.sum())))
        owner = np.searchsorted(first + blocks, block, "right")
        at = bounds[:-1][owner] + (block - first[owner]) * length + np.arange(length)[:, None]
        real = at < bounds[1:][owner]
        ids = np.where(real, data[np.minimum(at, len(data) - 1)], PAD)
        logits = np.repeat(model["b"][None, :, None], length, axis=0)
        for k, d in enumerate("fb"):
            h = gru.states(lambda t, table=tables[d], ids=ids: table.take(ids[t], axis=1), length, len(owner), model[f"U{d}"], d)
            logits = logits + model["V"][k * half : (k + 1) * half].T @ h
        np.add.at(out, owner, np.einsum("tkb,tb->bk", _softmax(logits), real.astype(np.float32)))
    return out / np.maximum(sizes, 1)[:, None]


def identify(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest language of each whole text, and
    ``score``, its probability.

    Texts that are null or hold no letter give ``und`` with score 0, and so do all
    texts if the model knows no language. Rows are kept as they are, repeated ones
    too; columns of ``docs`` named like the two results are replaced. An empty
    table gives an empty table.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if not model["langs"]:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        names = np.array(net["langs"], object)
        for batch in batches:
            probs = [probabilities(data, bounds, net) for _, _, data, bounds in words.slices(batch.column("__text"), 1 << 19)]
            probs = np.concatenate(probs) if probs else np.zeros((0, len(names)))
            best = probs.argmax(1)
            table = {c: batch.column(c) for c in kept}
            table["lang_pred"] = pa.array(names[best], pa.string())
            table["score"] = pa.array(np.clip(probs[np.arange(len(best)), best], 0, 1))
            yield pa.RecordBatch.from_pydict(table)

    read = docs.select(*kept, F.when(has_letter, F.col(text)).alias("__text"))
    schema = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    known = read.where(F.col("__text").isNotNull()).mapInArrow(tidy(predict), schema)
    rest = read.where(F.col("__text").isNull()).select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return known.unionByName(rest)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that learned from three quarters of
    the labelled ones; ``held_out`` marks the quarter kept for measuring it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(training_sample(docs.where(~held_out)))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
