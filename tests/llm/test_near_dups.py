import random
import re

from stockpulse.llm import near_dups
from stockpulse.llm.near_dups import near_duplicates
from tests.llm.rows import ODD, documents, sentence


def shingles(text):
    ws = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(ws[i : i + 5]) for i in range(max(1, len(ws) - 4))} if ws else set()


def brute_force(texts):
    """Smallest reachable id of each text, from all pairs."""
    sets, leader = [shingles(t) for t in texts], list(range(len(texts)))

    def find(i):
        while leader[i] != i:
            i = leader[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 75 * (len(a) + len(sets[j]) - both):
                x, y = sorted((find(i), find(j)))
                leader[y] = x
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def edited(text, changes, draw):
    ws = text.split()
    for _ in range(changes):
        ws[draw.randrange(len(ws))] = f"x{draw.randrange(10**6)}"
    return " ".join(ws)


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    # small blocks, so that large groups are cut
    monkeypatch.setattr(near_dups, "SKETCHES", 16)
    monkeypatch.setattr(near_dups, "TEXTS", 8)
    draw = random.Random(1)
    notice = sentence(99, 30)
    texts = ODD + ODD
    for g in range(12):
        base = sentence(g, draw.choice((3, 12, 80, 400)))
        texts += [base, base.upper()] + [edited(base, draw.randint(0, 1 + len(base.split()) // 30), draw) for _ in range(draw.choice((1, 3, 40)))]
    texts += [sentence(500 + i, 60) + " " + notice for i in range(60)]
    # a chain whose ends are not alike
    chain = sentence(1000, 100).split()
    texts += [" ".join(chain[i * 6 :] + sentence(2000, 6 * i).split()) for i in range(8)]
    draw.shuffle(texts)
    got = near_duplicates(documents(spark, texts), "doc_id").orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component) for r in got] == brute_force(texts)


def test_odd_tables(spark):
    none = documents(spark, [])
    assert near_duplicates(none, "doc_id").count() == 0
    long = sentence(7, 60_000)
    rows = documents(spark, [long, long + " end", long, "a b c", "a b c"], ids=[3, 5, 3, None, 9]).selectExpr("*", "1 as component", "2 as id", "3 as sketch")
    got = sorted(near_duplicates(rows, "doc_id").collect(), key=str)
    assert {(r.doc_id, r.component) for r in got} == {(3, 3), (5, 3), (None, None), (9, 9)}
    assert len(got) == 5
