import pytest
from pyspark.sql import functions as F

from stockpulse.llm.mixing import SCHEDULES, document_mix, due, mix, plan_mix
from tests.llm.rows import ODD, documents, sentence


def water_level(sizes, weights=(5, 2, 1)):
    """Targets by sharing again and again what goes beyond twice a source's size."""
    target, rest, open_ = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values()), dict(zip(sizes, weights * len(sizes)))
    while open_ and rest > 1e-9:
        each, rest = rest / sum(open_.values()), 0.0
        for s, w in list(open_.items()):
            target[s] += each * w
            if target[s] >= 2 * sizes[s]:
                rest += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                del open_[s]
    return target


def test_takes_what_the_targets_say(spark, tmp_path):
    texts, sources = list(ODD), ["src0"] * len(ODD)
    for source, n in (("src0", 40), ("src1", 400), ("src2", 300), ("é", 30), (None, 90), ("empty", 0)):
        texts += [sentence(i, 1 + i % 37) for i in range(n)] or [""]
        sources += [source] * (n or 1)
    documents(spark, texts, sources=sources).write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_mix(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    sizes = dict(sorted(sizes.items(), key=lambda x: (x[0] is None, x[0] or "")))
    expected = water_level(sizes)
    for source, size in sizes.items():
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {size} and own[0].target == pytest.approx(expected[source])
        assert abs(sum(r.taken for r in own) - expected[source]) <= max(r.size for r in own)
        assert all(r.taken <= 2 * r.size for r in own)
    again = document_mix(spark, str(tmp_path)).repartition(3).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_counts_what_the_written_order_of_training_holds(spark, tmp_path):
    texts = [sentence(i, 1 + i % 9) for i in range(200)] + [None]
    documents(spark, texts, sources=["src0"] * 50 + ["src1"] * 151).write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_mix(spark, str(tmp_path), str(tmp_path / "mix")).collect()
    order = spark.read.parquet(str(tmp_path / "mix/order")).select("doc_id", "position", F.input_file_name().alias("file")).collect()
    in_order = [(r.position, r.doc_id) for r in sorted(order, key=lambda r: r.file.rsplit("/", 1)[1][:10])]
    assert in_order == sorted((t, r.doc_id) for r in rows for t in r.positions) and len(rows) == 201


def test_schedules_are_inverted(spark):
    shares = [i / 50 for i in range(51)]
    for schedule in (*SCHEDULES, (0.0, 1.0), (1.0, 0.0, 2.0), (2.0,) * 4):
        times = [r[0] for r in spark.createDataFrame([(s,) for s in shares], "s double").select(due(schedule)(F.col("s"))).collect()]
        steps = len(schedule) - 1

        def weight(t):
            i = min(int(t * steps), steps - 1)
            return schedule[i] + (schedule[i + 1] - schedule[i]) * (t * steps - i)

        whole = sum(weight((k + 0.5) / 20_000) for k in range(20_000))
        for share, t in list(zip(shares, times))[1:-1]:
            n = round(t * 20_000)
            assert sum(weight((k + 0.5) / 20_000) for k in range(n)) / whole == pytest.approx(share, abs=1e-3)


def test_order_and_odd_rows(spark):
    docs = documents(spark, [sentence(i, 10) for i in range(300)], sources=["src0"] * 200 + ["src1"] * 100).selectExpr("*", "10 as size", "'x' as position", "'y' as n", "'z' as nth")
    got = mix(docs, "doc_id", "source", "size").collect()
    assert [r.position for r in got] == sorted(r.position for r in got) and {r.n + r.nth for r in got} == {"yz"}
    # the fading source gives more in the first half, the steady one as much as in the second
    early = [sum(r.source == s for r in got if r.position < 0.5) / sum(r.source == s for r in got) for s in ("src0", "src1")]
    assert early == pytest.approx([0.5, 0.625], abs=0.02)
    assert plan_mix(docs.limit(0), "doc_id", "source", "size").count() == 0
    nulls = documents(spark, ["a", "a", None], ids=[None, None, 1], sources=[None, None, "s"]).withColumn("size", F.lit(None).cast("long"))
    assert plan_mix(nulls, "doc_id", "source", "size").count() == 3
