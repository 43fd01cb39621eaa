import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from stockpulse.llm.pieces import MODEL_FILE, Transducer, document_pieces, encode_texts, load_pieces
from tests.llm.rows import ODD, documents, sentence


@pytest.fixture(scope="module")
def model():
    return load_pieces()


@pytest.fixture(scope="module")
def library():
    import os

    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def test_segmentation_is_the_models_own(model, library):
    draw, net = random.Random(5), Transducer(model)
    texts = [t for t in ODD if t] + [sentence(i, 50) for i in range(40)]
    texts += ["".join(draw.choice(a) for _ in range(60)) for a in ("aAbB .,", "the in of", "🎈é漢\n\t x", "  a", "0123456789,.", "=-_*#") for _ in range(60)]
    texts += ["The quick brown fox jumps over the lazy dogs' internationalisation.", "a" * 500, " " * 70, "   lead and trail   "]
    for t in texts:
        assert net.encode(t).tolist() == library.encode(t), t
        assert net.decode(net.encode(t)) == t


def test_real_texts_match_the_library(spark, sf001, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    for r in document_pieces(spark, sf001).collect():
        assert r.restored and r.n_pieces == len(r.pieces or ())
        assert (r.pieces or []) == library.encode(texts[r.doc_id] or "")


def test_odd_rows(spark, model):
    assert encode_texts(documents(spark, []), model).count() == 0
    docs = documents(spark, [None, "", "one ▁ two", "x", "x"], ids=[0, 1, 2, 3, 3]).selectExpr("*", "'p' as pieces", "'k' as words")
    got = {r.doc_id: r for r in encode_texts(docs, model).drop("__text").collect()}
    assert got[0].pieces is None and got[1].pieces == [] and got[0].n_pieces == 0
    assert not got[2].restored and got[3].restored and got[3].words == "k"


def unigram_file(path, pieces):
    """A made-up unigram model with byte fallback, written in the model file's format."""
    field = lambda number, kind, data: bytes([number << 3 | kind] if number < 16 else [(number & 15) << 3 | kind | 128, number >> 4]) + data
    block = lambda number, data: field(number, 2, bytes([len(data)]) + data)
    rows = [("<unk>", 0.0, 2), *[(f"<0x{b:02X}>", 0.0, 6) for b in range(256)], *[(p, s, 1) for p, s in pieces.items()]]
    out = b"".join(block(1, block(1, p.encode()) + field(2, 5, struct.pack("<f", s)) + field(3, 0, bytes([kind]))) for p, s, kind in rows)
    trainer = field(3, 0, b"\x01") + field(35, 0, b"\x01")  # unigram, byte fallback
    normalizer = block(1, b"identity") + field(3, 0, b"\x01") + field(4, 0, b"\x00")  # a blank in front, none removed
    path.write_bytes(out + block(2, trainer) + block(3, normalizer))
    return str(path)


def test_unigram_model_takes_the_likeliest_path(tmp_path):
    draw = random.Random(3)
    pieces = {c: -9 - draw.random() for c in "abcde▁"}
    while len(pieces) < 90:
        piece = "".join(draw.choice("abcde") for _ in range(draw.randint(1, 5)))
        pieces.setdefault(draw.choice(["", "▁"]) + piece, -3 - 9 * draw.random())
    file = unigram_file(tmp_path / "made_up.model", pieces)
    own, net = SentencePieceProcessor(model_file=file), Transducer(load_pieces(file, unigram=True))
    for _ in range(500):
        text = "".join(draw.choice("aabbccdde  é漢") for _ in range(draw.randint(1, 40)))
        assert net.encode(text).tolist() == own.encode(text), text
        assert net.decode(net.encode(text)) == text
