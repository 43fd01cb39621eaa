import hashlib
import random
import re

from pyspark.sql import functions as F

from stockpulse.llm.fingerprints import GRAM, WINDOW, document_fingerprints, likeness, winnow, with_next
from tests.llm.rows import ODD, documents, sentence


def hashes_of(spark, texts):
    return [r.h for r in documents(spark, texts).select("doc_id", winnow(F.col("text")).alias("h")).orderBy("doc_id").collect()]


def test_keeps_the_rightmost_smallest_hash_of_each_window(spark):
    texts = [*ODD, sentence(1, 200), "b " * 40, "x y z " * 50, sentence(2, 20_000)]
    ws = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    runs = spark.createDataFrame(
        [(i, k, w[k : k + GRAM]) for i, w in enumerate(ws) for k in range(max(1, len(w) - GRAM + 1)) if w], "i int, k int, run array<string>"
    ).select("i", "k", F.shiftrightunsigned(F.xxhash64("run"), 32).alias("h")).orderBy("i", "k").collect()
    for i, got in enumerate(hashes_of(spark, texts)):
        own = [r.h for r in runs if r.i == i]
        kept = set()
        for k in range(max(1, len(own) - WINDOW + 1) if own else 0):
            window = own[k : k + WINDOW]
            kept.add(k + max(j for j, h in enumerate(window) if h == min(window)))
        assert [(g.position, g.hash) for g in got] == [(k, own[k]) for k in sorted(kept)]


def test_a_shared_passage_leaves_a_shared_hash(spark):
    draw = random.Random(3)
    texts = []
    for i in range(60):
        passage = sentence(i, GRAM + WINDOW - 1)
        texts += [f"{sentence(100 + i, draw.randint(0, 40))} {passage} {sentence(200 + i, draw.randint(0, 40))}" for _ in range(2)]
    got = hashes_of(spark, texts)
    assert all({h.hash for h in a} & {h.hash for h in b} for a, b in zip(got[::2], got[1::2]))


def test_every_row_sees_its_follower(spark):
    draw = random.Random(4)
    ids = draw.sample(range(-1000, 10**9), 500)
    docs = documents(spark, [str(i) for i in ids], ids=ids)
    in_order = sorted(ids)
    for parts in (1, 3, 40):
        got = {r.doc_id: r.next.text for r in with_next(docs, "doc_id", ["text"], parts).collect()}
        assert got == {a: str(b) for a, b in zip(in_order, in_order[1:] + in_order[:1])}
    odd = documents(spark, ["a", "b", "b", "c"], ids=[None, 5, 5, 7])
    assert sorted((r.text, r.next.text) for r in with_next(odd, "doc_id", ["text"], 2).collect()) == [("a", "b"), ("b", "b"), ("b", "c"), ("c", "a")]
    assert with_next(documents(spark, []), "doc_id", ["text"]).count() == 0
    one = with_next(documents(spark, ["a"]), "doc_id", ["text"]).collect()
    assert one[0].next.text == "a"


def test_likeness(spark):
    row = spark.sql("select array(1, 2, 3) a, array(2, 3, 4) b, cast(array() as array<int>) e").select(
        likeness(F.col("a"), F.col("b")).alias("ab"), likeness(F.col("a"), F.col("e")).alias("ae"), likeness(F.col("e"), F.col("e")).alias("ee")
    ).first()
    assert (row.ab, row.ae, row.ee) == (0.5, 0.0, 1.0)


def test_edited_documents(spark, tmp_path):
    texts = [*ODD, sentence(1, 90), sentence(1, 90), sentence(2, 300)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + (texts[(i + 1) % len(texts)] or "")[:quarter]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[8].fingerprint == got[9].fingerprint and got[8].near_next == 1 and 0.4 < got[10].near_edited < 1 and got[9].near_next < 0.1
