import random
import re

import pytest

from stockpulse.llm import substrings
from stockpulse.llm.substrings import SuffixAutomaton, WindowSet, remove_repeats
from tests.llm.rows import ODD, documents, sentence


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, length=50):
    """Words left of each (id, text), by looking up every window."""
    first = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        ws = words_of(text)
        for k in range(len(ws) - length + 1):
            first.setdefault(tuple(ws[k : k + length]), i)
    out = {}
    for i, text in rows:
        ws = words_of(text)
        gone = set()
        for k in range(len(ws) - length + 1):
            if first[tuple(ws[k : k + length])] < i:
                gone.update(range(k, k + length))
        out[i] = [w for k, w in enumerate(ws) if k not in gone]
    return out


@pytest.mark.parametrize("shard,part", [(200, 50_000), (3, 20)])
def test_keeps_what_no_earlier_document_has(spark, monkeypatch, shard, part):
    monkeypatch.setattr(substrings, "SHARD", shard)
    monkeypatch.setattr(substrings, "PART", part)
    draw = random.Random(shard)
    passages = [sentence(900 + i, n) for i, n in enumerate((49, 50, 51, 70, 200, 30))]
    texts = list(ODD)
    for i in range(120):
        parts = [sentence(i, draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):
            parts += [draw.choice(passages), sentence(5000 + draw.randrange(40), draw.randint(1, 40))]
        texts.append(draw.choice((" ", "\n", " \t")).join(parts))
    texts += ["la " * 120, "la " * 300, "la " * 49, " ".join(passages), texts[20], texts[20]]
    rows = list(zip(random.Random(2).sample(range(10**6), len(texts)), texts))
    docs = documents(spark, texts, ids=[i for i, _ in rows])
    got = {r.doc_id: r for r in remove_repeats(docs, "doc_id").collect()}
    expected = brute_force(rows)
    for i, text in rows:
        assert words_of(got[i].text) == expected[i]
        assert got[i].n_words == len(words_of(text)) and got[i].n_removed == len(words_of(text)) - len(expected[i])
        if not got[i].n_removed:
            assert got[i].text == text


def test_odd_tables(spark):
    assert remove_repeats(documents(spark, []), "doc_id").count() == 0
    long = sentence(3, 50_000)
    docs = documents(spark, [long, long + " end", "before " + long, long, None], ids=[1, 2, 3, None, 4]).selectExpr("*", "'x' as n_words", "'y' as id", "'z' as anchor")
    got = {r.doc_id: r for r in remove_repeats(docs, "doc_id").collect()}
    assert (got[1].text, got[2].text, got[3].text, got[None].text, got[4].text) == (long, "end", "before ", long, None)
    assert got[1].id == "y" and got[1].anchor == "z" and got[2].n_removed == 50_000


def test_automaton_and_window_set_agree():
    draw = random.Random(4)
    for _ in range(50):
        known = [[draw.randrange(3) for _ in range(draw.randrange(30))] for _ in range(3)]
        asked = [draw.randrange(3) for _ in range(40)]
        net, sets = SuffixAutomaton(), [WindowSet(5, p, 2) for p in range(2)]
        for k in known:
            net.add(k)
            for s in sets:
                s.add(k)
        found = list(net.matches(asked))
        runs = {tuple(k[i:j]) for k in known for i in range(len(k)) for j in range(i + 1, len(k) + 1)} | {()}
        assert found == [max(n for n in range(end + 1) if tuple(asked[end - n : end]) in runs) for end in range(1, 41)]
        assert [f >= 5 for f in found] == [max(p) >= 5 for p in zip(*(s.matches(asked) for s in sets))]
