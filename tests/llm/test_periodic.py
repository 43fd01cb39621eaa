import hashlib
import random
import re

import numpy as np

from stockpulse.llm import periodic
from tests.llm.rows import ODD, documents, sentence


def brute_force(ws):
    """Every run, by comparing the words at every distance."""
    n, found = len(ws), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and ws[j] == ws[j + q]:
                j += 1
            if j > i and j + q - i >= max(24, 3 * q):
                # a multiple of a smaller period covers the same stretch
                found.setdefault((i, j + q - i), q)
            i = max(j, i) + 1
    return sorted((i, length, q) for (i, length), q in found.items() if not any(s <= i and i + length <= s + m and q % p == 0 and p < q for (s, m), p in found.items()))


def runs_of(texts):
    ids = {w: k for k, w in enumerate(sorted({w for t in texts for w in t}))}
    words = periodic.mix(np.array([ids[w] + 1 for t in texts for w in t], np.uint64))
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    return [tuple(map(int, r)) for r in periodic.find_runs(words, owner)]


def made_up(draw):
    """Words over small alphabets with stretches that repeat, some of them within others."""
    out = []
    for _ in range(draw.randint(1, 5)):
        letters = "abcdefghijkl"[: draw.choice([1, 2, 3, 12])]
        unit = [draw.choice(letters) for _ in range(draw.choice([1, 2, 3, 5, 8, 9, 16, 17, 40]))]
        length = draw.choice([5, 23, 24, 25, 3 * len(unit) - 1, 3 * len(unit), 3 * len(unit) + 1, 150])
        out += (unit * (length // len(unit) + 1))[:length]
        out += [draw.choice(letters) for _ in range(draw.randint(0, 4))]
    return out


def test_runs_equal_brute_force():
    draw = random.Random(9)
    total = 0
    for _ in range(150):
        texts = [made_up(draw) for _ in range(draw.randint(1, 4))]
        want, at = [], 0
        for t in texts:
            want += [(at + i, length, q) for i, length, q in brute_force(t)]
            at += len(t)
        assert runs_of(texts) == want
        total += len(want)
    assert total > 200


def test_collapsed_texts_and_digests(spark):
    draw = random.Random(1)
    texts = [*ODD, sentence(1, 400), "a b c " * 8 + "d", "x " * 23, "x\t" * 24, "é ü " * 30 + sentence(2, 30) + " é ü" * 30]
    texts += [" ".join(made_up(draw)) for _ in range(40)] + [" ".join([sentence(3, 500)] * 4)]
    got = {r.doc_id: r for r in periodic.describe_runs(documents(spark, texts), "doc_id").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ws = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_force(ws) if len(ws) < 1000 else [(0, 2000, 500)]
        gone = {k for s, length, q in runs for k in range(s + q, s + length)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        left = " ".join(w for k, w in enumerate(ws) if k not in gone)
        lines = "".join(f"{s},{length},{q}\n" for s, length, q in runs)
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert tuple(got[i]) == (i, len(runs), *best, best[0] if best[0] is None else 1000 * best[1] // best[2], sha(lines), sha(left)), text


def test_long_texts_are_cut_at_words(spark, monkeypatch):
    text = sentence(5, 3000) + " again and again" * 100
    whole = periodic.collapse_runs(documents(spark, [text, None, "漢" * 3000 + " b", text])).collect()
    assert whole[0].text == sentence(5, 3000) + " again and again" and [tuple(r) for r in whole[0].runs] == [(3000, 300, 3)]
    assert whole[1].text is None and whole[1].runs == [] and whole[2].text == "漢" * 3000 + " b" and whole[3].text == whole[0].text
    data = np.frombuffer(f"{text}{text}".encode(), np.uint8)
    bounds = np.array([0, len(text), len(text), 2 * len(text)])
    once = periodic.find_words(data, bounds)
    monkeypatch.setattr(periodic, "SLICE_BYTES", 50)
    assert all((a == b).all() for a, b in zip(once, periodic.find_words(data, bounds)))


def test_empty_table(spark):
    assert periodic.describe_runs(documents(spark, []), "doc_id").count() == 0
