import random

import corpus_pipeline
from tests.llm.rows import ODD, documents, sentence

# a made-up insult
INSULT = "you vilefoot grubnak"


def test_every_stage_takes_effect(spark, tmp_path):
    draw = random.Random(6)
    passage = sentence(5000, 80)
    clean = [sentence(i, draw.randint(30, 120)) for i in range(700)]
    toxic = [f"{sentence(2000 + i, 40)} {INSULT} {sentence(3000 + i, 40)}" for i in range(300)]
    copies = [clean[0] + " end", clean[0], f"{sentence(4000, 60)} {passage}", f"{sentence(4001, 60)} {passage}"]
    texts = clean + toxic + copies + ODD
    docs = documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(700 <= i < 1000)) for i in range(1000)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    left, kept = docs, []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, left, str(tmp_path)).write.parquet(str(tmp_path / str(i)))
        left = spark.read.parquet(str(tmp_path / str(i)))
        kept.append({r.doc_id: r for r in left.collect()})
        assert i == 4 or left.columns == docs.columns
    assert len(set(range(700, 1000)) & set(kept[0])) <= 30 and len(set(range(700)) - set(kept[0])) <= 7
    assert set(kept[0]) - set(kept[1]) == {1000, 1001}
    assert set(kept[2]) == set(kept[1])
    assert kept[2][1002].text == texts[1002] and kept[2][1003].text == sentence(4001, 60) + " " and kept[2][1003].n_chars == len(kept[2][1003].text)
    assert all(r.restored for r in kept[4].values()) and left.where("n_pieces > 0").count() > 500
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == left.count()


def test_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
