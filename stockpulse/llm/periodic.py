"""Runs of words that repeat with a period, found and collapsed to one round of each.

A run is a stretch of words in which words ``period`` apart are equal, as long as it can be,
and at least ``MIN_LENGTH`` words and ``MIN_ROUNDS`` rounds long. Every word of a run therefore
occurs at least ``MIN_ROUNDS`` times in it. So a word that occurs less often within its segment
can be in no run, and splits the segment; in the pieces other words have become rare, and
the splitting goes on until nothing changes. Ordinary prose falls apart to nothing.

What survives is scanned for lags. For the periods from ``w / 2`` up to ``w`` the scan looks at
the distance from each stretch of ``w`` words to the next equal one. Inside a run this is the
run's smallest period, all along, so each run shows as a row of equal distances, and the
scan takes a few sorts per doubling of the period, however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.llm.words import SLICE_BYTES, WHITESPACE, Words, mix, slices

MIN_LENGTH, MIN_ROUNDS = 24, 3
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _cuts(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about ``SLICE_BYTES`` that no word crosses."""
    blank = np.isin(data, list(WHITESPACE))
    at = 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        if end < len(data):
            gap = np.flatnonzero(blank[end:])
            text = bounds[np.searchsorted(bounds, end)]
            end = min(text, end + gap[0]) if len(gap) else text
        yield at, end
        at = end


def find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word, and the first word of each text.

    Long texts are hashed in stretches, so the working arrays stay small.
    """
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in _cuts(data, bounds):
        inner = bounds[(bounds > a) & (bounds < b)] - a
        words = Words(data[a:b], np.concatenate([[0], inner, [b - a]]))
        hashes.append(words.hashes())
        starts.append(words.starts + a)
        ends.append(words.ends + a)
    first = np.concatenate(starts)
    return np.concatenate(hashes), first, np.concatenate(ends), np.searchsorted(first, bounds)


def _segments(places: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Numbers the stretches of consecutive ``places`` within a text."""
    opens = np.ones(len(places), bool)
    opens[1:] = (np.diff(places) != 1) | (texts[1:] != texts[:-1])
    return np.cumsum(opens) - 1


def _keyed(words: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal words of one segment."""
    return mix(words ^ mix(segment.astype(np.uint64) + np.uint64(1)))


def _next_equal(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How far behind each of the ``places`` the next one of an equal key lies; 0 for the last."""
    order = np.argsort(keys[places], kind="stable")
    sorted_keys, sorted_places = keys[places[order]], places[order]
    same = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    out = np.zeros(len(places), np.int64)
    out[order[same]] = sorted_places[same + 1] - sorted_places[same]
    return out


def split_by_frequency(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of words that may be in a run, and the number of each one's segment."""
    places, done = np.arange(len(words)), [np.zeros(0, np.int64)]
    while len(places):
        segment = _segments(places, texts[places])
        _, inverse, counts = np.unique(_keyed(words[places], segment), return_inverse=True, return_counts=True)
        often = counts[inverse] >= MIN_ROUNDS
        long = np.bincount(segment)[segment] >= MIN_LENGTH
        # a segment without rare words is settled and not looked at again
        settled = np.bincount(segment, ~often)[segment] == 0
        done.append(places[settled & long])
        places = places[often & long & ~settled]
    places = np.sort(np.concatenate(done))
    return places, _segments(places, texts[places])


def find_runs(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Rows of start, length and period of every run, by start, then period.

    ``words`` are hashes, ``texts`` the number of each word's text, which no run leaves.
    """
    places, segment = split_by_frequency(words, texts)
    grams, width = _keyed(words[places], segment), 1
    found = [np.zeros((0, 3), np.int64)]
    while len(places) > width:
        # from hashes of ``width`` words to hashes of twice as many
        grams = np.append(mix(grams[:-width] * np.uint64(3) + grams[width:]), grams[len(grams) - width :])
        width *= 2
        inside = np.zeros(len(places), bool)
        inside[: len(places) - width + 1] = segment[: len(places) - width + 1] == segment[width - 1 :]
        lag = np.zeros(len(places), np.int64)
        lag[inside] = _next_equal(grams, np.flatnonzero(inside))
        lag[(lag < width // 2) | (lag >= width)] = 0
        edge = np.flatnonzero(np.append(True, (lag[1:] != lag[:-1]) | (segment[1:] != segment[:-1])))
        period = lag[edge]
        length = np.diff(np.append(edge, len(lag))) - 1 + width + period
        good = (period > 0) & (length >= np.maximum(MIN_LENGTH, MIN_ROUNDS * period))
        found.append(np.column_stack([places[edge], length, period])[good])
        # longer periods need longer segments
        enough = np.bincount(segment)[segment] >= MIN_ROUNDS * width
        places, grams, segment = places[enough], grams[enough], segment[enough]
    runs = np.concatenate(found)
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _without_repeats(column: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """For runs of whole texts, the words left of each text and its runs."""
    for _, _, data, bounds in slices(column):
        words, starts, ends, first = find_words(data, bounds)
        texts = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        runs = find_runs(words, texts)
        drop = np.zeros(len(words) + 1, np.int64)
        np.add.at(drop, runs[:, 0] + runs[:, 2], 1)
        np.add.at(drop, runs[:, 0] + runs[:, 1], -1)
        kept = np.flatnonzero(np.cumsum(drop[:-1]) == 0)
        # the bytes of the words left, and one blank after each but a text's last
        inner = kept[:-1][texts[kept[1:]] == texts[kept[:-1]]]
        take = np.zeros(len(data) + 1, np.int8)
        take[starts[kept]] += 1
        take[ends[kept]] -= 1
        take = np.cumsum(take[:-1], dtype=np.int8).astype(bool)
        joined = data.copy()
        joined[ends[inner]] = ord(" ")
        take[ends[inner]] = True
        n = len(bounds) - 1
        sizes = np.bincount(texts[kept], ends[kept] - starts[kept], n).astype(np.int64) + np.bincount(texts[inner], minlength=n)
        offsets = np.append(0, np.cumsum(sizes))
        left = pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(joined[take]))
        owner = texts[runs[:, 0]]
        fields = [pa.array(x) for x in (runs[:, 0] - first[owner], runs[:, 1], runs[:, 2])]
        lists = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        yield left.cast(pa.string()), lists


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one round left of every run in ``text``, and the ``runs`` found there.

    The words left are joined by one blank, also where a text has no run. A run's ``start`` is
    the number of its first word, from 0; runs come by start, then period, and may overlap.
    Null texts stay null and, like texts without words, have no runs. Rows are treated each
    on its own, so repeated rows stay; a column named ``runs`` is replaced.
    """
    docs = docs.drop("runs")
    schema = T.StructType([*docs.schema.fields, T.StructField("runs", T.DataType.fromDDL(RUNS))])
    at = docs.columns.index(text)

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for left, runs in _without_repeats(batch.column(at)):
                columns = [c.slice(row, len(left)) for c in batch.columns]
                columns[at] = pc.if_else(columns[at].is_null(), None, left)
                yield pa.record_batch([*columns, runs], names=schema.names)
                row += len(left)

    return docs.mapInArrow(collapsed, schema)


def describe_runs(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Per document the number of runs, the one of the most rounds (ties to the first, then
    the shortest period), and digests of all runs and of the words left."""
    found = collapse_runs(docs.select(key, text), text)
    # the quotient of whole numbers of this size is equal for equal fractions only
    order = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("rounds"), r["start"], r["period"], r["length"]))
    best = F.array_min(order)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce(text, F.lit("")), 256).alias("collapsed_sha256"),
    )
