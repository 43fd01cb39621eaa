"""SentencePiece encoding and decoding with a weighted transducer.

The transducer is compiled from the model file: a normaliser that puts a blank in front
and writes blanks as ``▁``, an arc for every piece, and byte arcs for characters without
one. Composed with a text it spans all ways to cut the text into pieces, and the shortest
path in the tropical semiring (weights add along a path, the smallest sum wins) is the
model's own segmentation:

* in a unigram model a piece weighs what it is unlikely (its negative log probability);
* in a byte-pair model a step from one piece to the next weighs nothing if merging the two
  texts would leave their border alone, and infinitely much otherwise. Exactly one path is
  then of finite weight.

Arcs are made when the search gets to their state, the nearest state first and of equals the
one furthest on. A text is first cut wherever no piece of the model reaches across, as before
blanks and between letters and most signs. The stretches are composed one by one, and the
paths of short ones remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush, heappushpop
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.llm.workers import tidy
from stockpulse.sources.tables import table_path

BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Steps between pieces and, twice over, paths of words that a task remembers; and the most
#: characters of such a word.
REMEMBERED, SHORT = 1 << 18, 32
#: How much less likely than the rarest piece of a unigram model a character without piece is.
UNKNOWN = 10


def load_pieces(model_file: str | None = None, unigram: bool = False) -> dict:
    """What a model file holds: pieces with their ids and scores, and byte ids. A score ranks
    merges in a byte-pair model and is a log probability in a ``unigram`` model. The default is MODEL_FILE in the folder that the environment's TOKENIZER_DIR names."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    ids = range(model.get_piece_size())
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
    return {
        "pieces": {model.id_to_piece(i): i for i in ids if i not in special and not model.is_byte(i)},
        "scores": [model.get_score(i) for i in ids],
        "bytes": [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
        "size": len(ids),
        "unigram": unigram,
    }


def stretches(pieces: Iterable[str]) -> re.Pattern:
    """Matches the stretches of a text that pieces don't reach out of: blanks, and characters
    of one family. Two characters that stand side by side in a piece are of one family."""
    family: dict[str, set[str]] = {}
    for piece in pieces:
        if BLANK in (inner := piece.lstrip(BLANK)):
            return re.compile("(?s).+")  # a model with pieces of several words
        if len(inner) > 1:
            joined = set(inner)
            for c in inner:
                joined |= family.get(c, set())
            family.update(dict.fromkeys(joined, joined))
    families = sorted({id(f): f for f in family.values()}.values(), key=len, reverse=True)
    runs = "".join(f"[{re.escape(''.join(sorted(f)))}]+|" for f in families)
    return re.compile(f"(?s){BLANK}*(?:{runs}[^{BLANK}])|{BLANK}+")


class Transducer:
    """Text to piece ids and back."""

    def __init__(self, model: dict):
        self.pieces, self.scores, self.bytes = model["pieces"], model["scores"], model["bytes"]
        self.longer: dict[str, set[int]] = {}  # lengths of the pieces of three characters and more by their first three
        for piece in self.pieces:
            if len(piece) > 2:
                self.longer.setdefault(piece[:3], set()).add(len(piece))
        self.lengths: dict[str, list[int]] = {}
        self.stretches = stretches(self.pieces)
        self.texts = [b""] * model["size"]
        for piece, i in self.pieces.items():
            self.texts[i] = piece.replace(BLANK, " ").encode()
        for b, i in enumerate(self.bytes):
            self.texts[i] = bytes([b])
        self.edge = lru_cache(None)(self._edge)
        # single precision, as in the library: equal sums are common, and rounding decides between them
        self.none = np.float32(0) if model["unigram"] else 0
        self.rarity = {p: -np.float32(self.scores[i]) for p, i in self.pieces.items()} if model["unigram"] else {}
        self.unlikely = max(self.rarity.values(), default=0) + UNKNOWN
        self.steps: dict[str, dict[str, float]] = {}  # weights from each piece to the next
        self.room = REMEMBERED
        self.paths: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # goes when ``paths`` is full and takes its place

    def _merge(self, text: str) -> list[str]:
        """Merge neighbours, the best-scored result first, the leftmost of equals."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                joined = self.pieces.get(parts[i] + parts[i + 1])
                if joined is not None and (best is None or self.scores[joined] > best):
                    best, at = self.scores[joined], i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _edge(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """The parts that stand at one end of a piece while it is merged (``side``: 0 for the
        left end, -1 for the right), each with the scores at which it appears and goes."""
        parts, out, born = list(piece), [], float("inf")
        while len(parts) > 1:
            scores = [self.scores[self.pieces[j]] if (j := a + b) in self.pieces else -float("inf") for a, b in zip(parts, parts[1:])]
            best = max(scores)
            at = scores.index(best)
            if at == (0 if side == 0 else len(parts) - 2):
                out.append((parts[side], born, best))
                born = best
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*out, (parts[0], born, -float("inf"))]

    def _weigh(self, known: dict[str, float], left: str, right: str) -> float:
        """Weight of the step from one piece to the next, remembered in ``known``."""
        if self.rarity:
            weight = self.rarity[right]
        else:
            weight = 0 if not left or self._stays(left, right) else float("inf")
        self.room -= 1
        if self.room < 0:
            self.steps.clear()
            self.room = REMEMBERED
        known[right] = weight
        return weight

    def _stays(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` gives the two back: no two parts that ever meet at
        the border merge before one of them goes. Where scores are equal, the order of the
        merges counts, and they are carried out."""
        tied = left[-1] == right[0] or left[-1] == BLANK
        for a, born_a, gone_a in () if tied else self.edge(left, -1):
            for b, born_b, gone_b in self.edge(right, 0):
                joined = self.pieces.get(a + b)
                tied = tied or joined is not None and self.scores[joined] in (gone_a, gone_b)
                if joined is not None and not tied and min(born_a, born_b, self.scores[joined]) > max(gone_a, gone_b):
                    return False
        return not tied or self._merge(left + right) == [left, right]

    def _lengths(self, head: str) -> list[int]:
        """Lengths of the pieces that may stand where a text goes on with ``head``, its next
        three characters or the last ones; the longest first."""
        short = {n for n in (1, 2) if n <= len(head) and head[:n] in self.pieces}
        self.lengths[head] = found = sorted(self.longer.get(head, set()) | short, reverse=True)
        return found

    def _path(self, word: str) -> bytes:
        """Ids of the shortest path through a word, as packed 32-bit integers.

        Arcs are weighed one at a time, the longest piece first; of equal ways to a place the
        one with the longest last piece counts. A state is a place in the word with the piece that led there. Only the first, and so
        the shortest, way to a place is followed: in a byte-pair model it is the only one, and
        in a unigram model what follows doesn't depend on it.
        """
        pieces, steps, lengths, n, inf = self.pieces, self.steps, self.lengths, len(word), float("inf")
        push, push_pop = heappush, heappushpop
        done: set[int] = set()
        # weight so far, the place negated, the arc to go on with, and the state: where the piece
        # that led to the place begins, the piece, and the state before
        heap: list[tuple] = []
        so_far, at, arc, state = self.none, 0, 0, (0, "", None)
        while at > -n:
            place = -at
            if arc or place not in done:
                done.add(place)
                before = state[1]
                known = steps[before] if before in steps else steps.setdefault(before, {})
                head = word[place : place + 3]
                for size in (lengths[head] if head in lengths else self._lengths(head))[arc:]:
                    arc += 1
                    end = place + size
                    piece = word[place:end]
                    if end > n or piece not in pieces:
                        continue
                    step = known[piece] if piece in known else self._weigh(known, before, piece)
                    if step < inf:
                        push(heap, (so_far, at, arc, state))  # the other arcs weigh no less
                        so_far, at, arc, state = push_pop(heap, (so_far + step, -end, 0, (place, piece, state)))
                        break
                else:
                    if word[place] not in pieces:  # bytes, across which nothing merges
                        push(heap, (so_far + self.unlikely, at - 1, 0, (place, "", state)))
                    so_far, at, arc, state = heappop(heap)
            else:
                so_far, at, arc, state = heappop(heap)
        ids: list[int] = []
        while state[2]:
            begin, piece, state = state
            ids += [pieces[piece]] if piece else [self.bytes[b] for b in reversed(word[begin].encode())]
        return pack(f"{len(ids)}i", *ids[::-1])

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        words = self.stretches.findall(BLANK + text.replace(" ", BLANK))
        out = list(map(self.paths.get, words))
        if None in out:
            out = [self._known(word) if ids is None else ids for word, ids in zip(words, out)]
        return np.frombuffer(b"".join(out), np.int32)

    def _known(self, word: str) -> bytes:
        """The path of a word, remembered if the word is short."""
        ids = self.paths.get(word) or self.older.get(word) or self._path(word)
        if len(word) <= SHORT:
            if len(self.paths) >= REMEMBERED:
                self.older, self.paths = self.paths, {}
            self.paths[word] = ids
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        raw = b"".join(map(self.texts.__getitem__, ids.tolist()))
        return raw.removeprefix(b" ").decode("utf-8", "replace")


def encode_texts(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """``docs`` with ``pieces``, the ids of each whole text, ``n_pieces``, and ``restored``: whether
    decoding the ids gives the text back.

    It does, but for texts that hold ``▁`` themselves, which come back with blanks. A null text
    has null pieces, an empty one none. Columns of ``docs`` named like the results are replaced.
    """
    results = ("pieces", "n_pieces", "restored")
    kept = [c for c in docs.columns if c not in results]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = Transducer(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = batch.column("__text").to_pylist()
                ids = [net.encode(t or "") for t in texts]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                missing = pa.array([t is None for t in texts])
                yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in kept} | {
                    "pieces": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)), mask=missing),
                    "n_pieces": pa.array(np.diff(offsets), pa.int32()),
                    "restored": pa.array([net.decode(i) == (t or "") for i, t in zip(ids, texts)]),
                })

    schema = T.StructType([T.StructField(f.name, f.dataType) for f in docs.select(*kept).schema])
    schema = schema.add("pieces", T.ArrayType(T.IntegerType())).add("n_pieces", "integer").add("restored", "boolean")
    return docs.select(*kept, F.col(text).alias("__text")).mapInArrow(tidy(run), schema)


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document."""
    model = load_pieces(model_file)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return encode_texts(docs.select("doc_id", "text"), model).drop("text")
