"""Web pages in WARC archives, and the index of what was captured when.

Equal payloads are stored once: the page of the greatest id is a ``response`` record with
the payload, the others are ``revisit`` records that refer to it. Archives are written by
Spark's own text writer, one record a row, so they come into place only as whole files.

Reading an archive back gives a run of captures, sorted by URL key and time. The runs are
dealt to ranges of that order, and each range merges the runs' shares with a loser tree,
which gives the capture history of every URL in one global order.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from stockpulse.session import job_folder
from stockpulse.sources.tables import table_path

#: Bytes that an archive file should have, and captures merged in one task.
ARCHIVE_BYTES, MERGED = 32 << 20, 1 << 18
_CRLF = "\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = (
    "url_key string, captured string, page_id long, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, url string, archive string, offset long, length long"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base 32."""
    digest = F.sha1(payload.cast("binary"))
    # ten hex digits are forty bits, so eight digits of base 32
    eights = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*eights), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kept: Column, captured: Column) -> Column:
    """The text of one record; ``kept`` is the page that holds the payload, if another one does."""
    page = lambda key: F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))
    time = F.date_format(F.to_utc_timestamp(captured, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "), F.octet_length("payload"), F.lit(_CRLF * 2))
    block = F.when(kept.isNull(), F.concat(http, F.col("payload"))).otherwise(http)
    # a line break in a URL would end the header
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.concat(F.lit(f"{_CRLF}WARC-Profile: {_REVISIT}{_CRLF}WARC-Refers-To: "), page(kept))
    return F.concat(
        F.lit(f"WARC/1.1{_CRLF}WARC-Type: "), F.when(kept.isNull(), "response").otherwise("revisit"),
        F.lit(f"{_CRLF}WARC-Record-ID: "), page(F.col("page_id")), F.lit(f"{_CRLF}WARC-Date: "), time,
        F.coalesce(F.concat(F.lit(f"{_CRLF}WARC-Target-URI: "), url), F.lit("")),
        F.lit(f"{_CRLF}WARC-Payload-Digest: sha1:"), F.col("digest"), F.coalesce(revisit, F.lit("")),
        F.lit(f"{_CRLF}Content-Type: application/http;msgtype=response{_CRLF}Content-Length: "), F.octet_length(block), F.lit(_CRLF * 2), block,
    )


def write_archives(pages: DataFrame, key: str, url: str, payload: str, folder: str, captured: Column | None = None,
                   archive_bytes: int = ARCHIVE_BYTES) -> int:
    """Write a record for every row to WARC files in ``folder/archives``; returns how many.

    A null payload counts as an empty one, and empty payloads equal each other. Rows without
    a key get a record without a number, and rows that repeat the key of a response are
    responses too. ``captured``, a timestamp, is the time of writing unless given.
    """
    rows = pages.select(
        F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(payload), F.lit("")).alias("payload"),
        (F.current_timestamp() if captured is None else captured).alias("captured"),
    ).withColumn("digest", payload_digest(F.col("payload")))
    # The payloads that occur more than once, written first: the planner then knows the
    # table's size, and sends it to the pages or moves the pages to it.
    repeated = rows.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated.drop("n").write.parquet(f"{folder}/repeated")
    repeated = pages.sparkSession.read.schema("digest string, kept long").parquet(f"{folder}/repeated")
    found = rows.join(repeated, "digest", "left").withColumn("kept", F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept")))
    seen = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("payload") + 700).alias("bytes")).first()
    each = max(1, archive_bytes * seen.n // (seen.bytes or 1))
    records = found.select(_record(F.col("kept"), F.col("captured")))
    records.write.option("lineSep", _CRLF * 2).option("maxRecordsPerFile", each).text(f"{folder}/archives")
    return seen.n


def url_key(url: str) -> str:
    """The host back to front, without ``www.`` and port, then path and query: pages of a
    host, and hosts of a domain, lie next to each other."""
    host, rest = re.match(r"(?:[A-Za-z][\w+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)", url, re.S).groups()
    labels = re.sub(r":\d*$", "", host).lower().removeprefix("www.").split(".")
    return f"{','.join(reversed(labels))}){rest or '/'}"


def _captures(path: str, data: memoryview) -> Iterator[tuple]:
    """The records of one archive. A payload that doesn't match its digest is an error."""
    at, end, raw = 0, len(data), data.obj
    while at < end:
        body = raw.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in str(data[at : body - 4], "utf-8").split(_CRLF)[1:])
        stop = body + int(fields["Content-Length"])
        payload = raw.index(b"\r\n\r\n", body) + 4
        size = int(re.search(rb"Content-Length: (\d+)", data[body:payload])[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        kind, url = fields["WARC-Type"], fields.get("WARC-Target-URI")
        if kind == "response" and (stop - payload != size or base64.b32encode(hashlib.sha1(data[payload:stop]).digest()).decode() != digest):
            raise ValueError(f"damaged record at byte {at} of {path}")
        page, kept = (re.search(r"-?\d+", fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To"))
        yield (url_key(url or ""), fields["WARC-Date"], page and int(page[0]), kind, kept and int(kept[0]), digest, size, url, path, at, stop - at)
        at = stop + 4


def merge(runs: Sequence[Sequence]) -> Iterator:
    """Sorted runs merged by a loser tree: the inner nodes hold the losers of their matches,
    so that the winner's successor plays one match a level."""
    k = len(runs)
    heads = [iter(run) for run in runs]
    top = [next(h, None) for h in heads]
    beats = lambda a, b: top[b] is None or (top[a] is not None and top[a] <= top[b])
    tree, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], tree[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if k > 1 else 0
    while k and top[winner] is not None:
        yield top[winner]
        top[winner] = next(heads[winner], None)
        node = (winner + k) // 2
        while node:
            if not beats(winner, tree[node]):
                winner, tree[node] = tree[node], winner
            node //= 2


def _place(url_key: str, captured: str, page: int | None) -> tuple:
    """What captures are ordered by; pages without a number come first."""
    return url_key, captured, page is not None, page or 0


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the archives in ``folder``: a run for each, sorted by URL key and time,
    kept in ``folder/runs``."""
    schema = to_arrow_schema(spark.createDataFrame([], CAPTURES).schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                run = sorted(_captures(path.as_py(), memoryview(content.as_py())), key=lambda row: _place(*row[:3]))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*run), schema.types)], schema=schema)

    files = spark.read.format("binaryFile").load(f"{folder}/archives").where("length > 0")
    files.select("path", "content").mapInArrow(index, CAPTURES).write.parquet(f"{folder}/runs")
    return spark.read.schema(CAPTURES).parquet(f"{folder}/runs")


def capture_history(captures: DataFrame, n: int) -> DataFrame:
    """The ``n`` captures of all runs in one order: URL key, time, number of the page.

    Ranges of that order go to tasks of their own, so a URL or host with many captures is
    shared among several.
    """

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if held:
            rows = pa.Table.from_batches(held)
            runs: dict[str, list[tuple]] = {}
            keys = zip(*[rows[c].to_pylist() for c in ("archive", "url_key", "captured", "page_id")])
            for i, (archive, *key) in enumerate(keys):
                runs.setdefault(archive, []).append((*_place(*key), i))
            for run in runs.values():
                run.sort()  # in order already, unless the shuffle has cut the run into pieces
            yield from rows.take([row[-1] for row in merge(list(runs.values()))]).to_batches()

    return captures.repartitionByRange(-(-n // MERGED) or 1, "url_key", "captured", "page_id").mapInArrow(merged, captures.schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives and read back: per page its payload's size and digest,
    and which page's record holds the payload."""
    folder = job_folder(spark, "archives")
    n = write_archives(spark.read.parquet(table_path(data_dir, "pages")), "page_id", "url", "html", folder)
    history = capture_history(read_captures(spark, folder), n)
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")
