import random

import numpy as np
import pyarrow as pa

from stockpulse.llm.toxicity import THRESHOLD, fit, score_texts, scores, train, training_sample
from stockpulse.llm.words import text_bytes
from tests.llm.rows import ODD, documents, sentence

# made-up insults
INSULTS = ["grubnak", "vilefoot", "snotling", "moldbrain"]


def corpus(n, seed):
    draw = random.Random(seed)
    texts, toxic = [], []
    for i in range(n):
        ws = sentence(seed * 10_000 + i, draw.randint(5, 200)).split()
        bad = draw.random() < 0.3
        if bad:
            at = draw.randrange(len(ws))
            ws[at:at] = ["you", draw.choice(INSULTS), draw.choice(INSULTS)]
        texts.append(" ".join(ws))
        toxic.append(int(bad))
    return texts, np.array(toxic, np.float32)


def test_finds_insults_in_held_out_texts(spark):
    model = train(*corpus(1200, 1))
    texts, toxic = corpus(400, 2)
    got = score_texts(documents(spark, texts), model).orderBy("doc_id").collect()
    flagged = np.array([r.score >= THRESHOLD for r in got])
    assert flagged[toxic == 1].mean() > 0.95 and flagged[toxic == 0].mean() < 0.02
    # one insult at the end of a very long text
    long = sentence(5, 30_000)
    ends = score_texts(documents(spark, [long, f"{long} you {INSULTS[0]} {INSULTS[1]}"]), model).orderBy("doc_id").collect()
    assert ends[1].score >= THRESHOLD > ends[0].score


def test_finds_rare_insults_of_a_small_language():
    # made-up insults in compounds, each in about 1 % of the texts
    endings = ["a", "en", "ung", "keit", "lich", "os", "ado", "ion", "eux", "ment", "ar", "est"]

    def mixed(n, seed):
        draw = random.Random(seed)
        texts, toxic = corpus(n, seed)
        rare = np.array([not y and draw.random() < 0.12 for y in toxic])
        for i in np.flatnonzero(rare):
            ws = texts[i].split()
            at = draw.randrange(len(ws))
            ws[at:at] = ["zorvik" + e for e in draw.sample(endings, 2)]
            texts[i] = " ".join(ws)
        return texts, np.maximum(toxic, rare).astype(np.float32), rare

    texts, toxic, _ = mixed(1200, 6)
    model = train(texts, toxic)
    texts, toxic, rare = mixed(600, 7)
    flagged = scores(*text_bytes(pa.array(texts)), model) >= THRESHOLD
    assert flagged[rare].mean() > 0.9 and flagged[toxic == 0].mean() < 0.02


def test_reads_the_middle_of_words():
    def inside(n, seed):
        draw = random.Random(seed)
        texts, toxic = corpus(n, seed)
        letters = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=4))
        # a made-up insult within words that are all different
        texts = [" ".join(letters() + "grubnak" + letters() if w in INSULTS else w for w in t.split()) for t in texts]
        return texts, toxic

    model = train(*inside(1200, 8))
    texts, toxic = inside(400, 9)
    flagged = scores(*text_bytes(pa.array(texts)), model) >= THRESHOLD
    assert flagged[toxic == 1].mean() > 0.9 and flagged[toxic == 0].mean() < 0.02


def test_odd_rows(spark):
    model = train(*corpus(300, 3), steps=20)
    docs = documents(spark, [*ODD, "!?"]).selectExpr("*", "'x' as score", "'k' as features")
    got = {r.doc_id: r for r in score_texts(docs, model).collect()}
    assert [got[i].score for i in (0, 1, 2, len(ODD))] == [0] * 4 and all(0 <= r.score <= 1 and r.features == "k" for r in got.values())
    assert score_texts(docs.limit(0), model).count() == 0
    labels = spark.createDataFrame([(3, 1), (4, None), (None, 0), (5, 7)], "doc_id long, toxic int")
    assert {r.score for r in score_texts(docs, fit(docs, labels)).collect()} == {0.0}


def test_sample_is_bounded_and_balanced(spark):
    texts, toxic = corpus(300, 4)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] * 2, "doc_id long, toxic int")
    got = training_sample(documents(spark, texts), labels, rows=60).collect()
    assert len(got) == 60 and sum(r.toxic for r in got) == 30
