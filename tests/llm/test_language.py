import random

from stockpulse.llm.language import identify, train, training_sample
from tests.llm.rows import ODD, documents

# made-up languages that differ in their syllables
SYLLABLES = {"aa": "ka to mi ne ru so".split(), "bb": "sch ein und ach ter gen".split(), "cc": "да не ко при ста ли".split()}


def texts(n, seed):
    draw = random.Random(seed)
    return [(" ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(draw.randint(4, 80))), lang)
            for lang in draw.choices(list(SYLLABLES), k=n)]


def test_recognises_held_out_texts(spark):
    model = train(texts(300, 1), steps=150)
    asked = texts(200, 2)
    got = identify(documents(spark, [t for t, _ in asked]), model).orderBy("doc_id").collect()
    assert sum(r.lang_pred == lang for r, (_, lang) in zip(got, asked)) >= 190
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(spark):
    model = train(texts(50, 3), steps=20)
    long = "ka to mi " * 100_000
    docs = documents(spark, [*ODD, long, long, "123 !?"]).selectExpr("*", "'x' as lang_pred", "1 as score", "'k' as h")
    got = {r.doc_id: r for r in identify(docs, model).collect()}
    assert len(got) == len(ODD) + 3 and {r.h for r in got.values()} == {"k"}
    assert [i for i, r in got.items() if r.lang_pred == "und"] == [i for i in got if i in (0, 1, 2, len(ODD) + 2)]
    assert identify(docs.limit(0), model).count() == 0
    assert {r.lang_pred for r in identify(docs, train([])).collect()} == {"und"}


def test_sample_is_bounded(spark):
    docs = documents(spark, ["long words here " * 100] * 5 + [f"text {i}" for i in range(50)] + [None, "77"]).selectExpr("text", "if(doc_id % 7 = 3, null, 'aa') as lang")
    sample = training_sample(docs, rows=20, chars=30)
    assert len(sample) == 20 and all(len(t) <= 30 for t, _ in sample)
    assert training_sample(docs.limit(0)) == []
