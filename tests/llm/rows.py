"""Made-up documents for the tests: odd ones, copies and shared passages."""

import random
import zlib

from pyspark.sql import types as T

DOCUMENTS = T.StructType().add("doc_id", "long").add("text", "string").add("lang", "string").add("source", "string").add("n_chars", "long")


def sentence(seed: int, n: int) -> str:
    """``n`` invented words; equal seeds give equal words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeilnorst") for _ in range(draw.randint(2, 8))) for _ in range(n))


def documents(spark, texts, **columns):
    """A table like ``documents`` with the given texts, numbered from 0 unless ``ids`` are given."""
    ids = columns.get("ids", range(len(texts)))
    sources = columns.get("sources", [f"src{zlib.crc32(str(i).encode()) % 3}" for i in ids])
    rows = [(i, t, None, s, None if t is None else len(t)) for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, DOCUMENTS)


#: Null, empty, blank, one word, other scripts, characters beyond 16 bits, and every kind of white space.
ODD = [None, "", "  \n\t ", "word", "Äpfel über Öl", "漢字 かな 🎈🎈 x", "a\vb\fc\rd e f", "same same same same same same same"]
