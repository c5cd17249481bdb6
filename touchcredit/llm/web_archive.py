"""Web pages in WARC files, with one index of all captures in the order of their addresses.

Each task writes archives and, for each archive, a run: its captures sorted by URL key and
time. The runs are then merged into capture histories in global order. Every merging task
takes one range of that order from all runs and merges it with a tree of losers, which
compares keys about log2(runs) times a capture. Readers find a record by archive and offset and
decompress nothing else.

Records are gzip members of their own. A page whose payload another page has as well is
written as a revisit that refers to that page and holds no payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta, timezone
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shorter payloads are always written, since a reference would save little.
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
ARCHIVE_CAPTURES = 100_000
MERGED_CAPTURES = 100_000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_PAGE = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_TYPES = {"long": pa.int64(), "string": pa.string()}
_INDEX = "run string, place long, url_key string, captured long, page_id long, record_type string, path string, offset long, length long"
_RECORD = (
    "url_order long, page_id long, url string, captured long, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, html string"
)


def _schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, _TYPES[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def url_key(url: str | None) -> str:
    """A sort key that keeps the pages of a site together: ``com,example,news)/path?query``."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:  # not an address that can be taken apart
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}".lower()


class Record(NamedTuple):
    """What a WARC record says of its page; ``payload`` is None in a revisit."""

    page_id: int | None
    url: str | None
    captured: int
    refers_to: int | None
    payload_bytes: int
    digest: str
    payload: bytes | None


def _name(page_id: int | None) -> str:
    return f"<{_PAGE}{'' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    return int(name[len(_PAGE) + 1 : -1]) if name and name[len(_PAGE) + 1 : -1] else None


def pack(record: Record) -> bytes:
    """One record as a gzip member. Control characters in the address are percent-encoded."""
    revisit = record.payload is None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record.payload_bytes}\r\n\r\n".encode()
    block = http + (record.payload or b"")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(record.page_id),
        "WARC-Date": (_EPOCH + timedelta(microseconds=record.captured)).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(record.digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.url is not None:
        fields["WARC-Target-URI"] = "".join(quote(c) if c < " " or c == "\x7f" else c for c in record.url)
    if revisit:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _name(record.refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(level=4, wbits=31)
    return packer.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {name: value for name, _, value in (line.partition(": ") for line in lines)}


def unpack(member: bytes) -> Record:
    """Read one record and check its payload against its digest."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    captured = datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=timezone.utc)
    return Record(
        _page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), (captured - _EPOCH) // timedelta(microseconds=1),
        _page_id(fields.get("WARC-Refers-To")), int(_fields(http)["Content-Length"]), digest, None if revisit else payload,
    )


def _payloads(pages: DataFrame, folder: str) -> DataFrame:
    """Pages with size and digest of their payload and the page that keeps it (``keeper``).

    Only payloads that occur more than once are joined, so most pages need no lookup. They
    are stored first, which lets Spark see whether they are few enough to broadcast.
    """
    sized = pages.withColumns({"payload_bytes": F.octet_length("html").cast("long"), "digest": F.sha1("html")})
    long_enough = sized.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
    shared = long_enough.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    shared.select("digest", "keeper").write.parquet(f"{folder}/shared")
    return sized.join(pages.sparkSession.read.parquet(f"{folder}/shared"), "digest", "left")


def write_archives(pages: DataFrame, folder: str, captured_at: Column | None = None) -> DataFrame:
    """Write ``page_id, url, html`` as WARC files; return the runs of their index.

    ``folder`` must be reachable from every executor; any address that Arrow's file systems
    know will do. ``captured_at`` is the time of each capture, by default the time of writing.
    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one of the
    largest ``page_id`` keeps the payload and the others refer to it. One row per capture, in
    sorted order within each ``run``, says where its record lies. A task that runs again writes
    files of new names, and only those of finished tasks are listed.

    Defined cases: a null html is an empty payload; a page without an id is always written
    whole; a repeated id gives one record each time; a null address sorts first; an empty
    table writes no archive; other columns are ignored.
    """
    folder = f"{folder}/archives-{uuid.uuid4().hex}"
    time = F.unix_micros(F.current_timestamp() if captured_at is None else captured_at).alias("captured")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"), time)
    refers_to = F.when(F.col("page_id") < F.col("keeper"), F.col("keeper"))
    ready = _payloads(rows, folder).select(
        "page_id", "url", "captured", refers_to.alias("refers_to"), "payload_bytes", "digest",
        F.when(refers_to.isNull(), F.col("html").cast("binary")).alias("payload"),
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        schema, out, run, entries, offset = _schema(_INDEX), None, "", [], 0
        for batch in batches:
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    store.create_dir(root, recursive=True)
                    run, offset = uuid.uuid4().hex, 0
                    path = f"{root}/{run}.warc.gz"
                    out = store.open_output_stream(path, compression=None)
                record = Record(*values)
                member = pack(record)
                out.write(member)
                kind = "response" if record.refers_to is None else "revisit"
                entries.append((url_key(record.url), record.captured, record.page_id, kind, path, offset, len(member)))
                offset += len(member)
                if offset >= ARCHIVE_BYTES or len(entries) >= ARCHIVE_CAPTURES:
                    out.close()
                    yield _run(run, entries, schema)
                    out, entries = None, []
        if out is not None:
            out.close()
            yield _run(run, entries, schema)

    return ready.mapInArrow(write, _INDEX).checkpoint()


def _order(entry: tuple) -> tuple:
    """What captures are ordered by: URL key, time, page; pages without an id first."""
    key, captured, page_id = entry[:3]
    return key, captured, page_id is not None, page_id or 0


def _run(run: str, entries: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return _batch([(run, place, *entry) for place, entry in enumerate(sorted(entries, key=_order))], schema)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted lists of (order, value) with a tree of losers.

    Each inner node keeps the run that lost there, so after a capture is taken only the
    matches on its run's way to the top are played again.
    """
    heads = [0] * len(runs)
    size = len(runs)

    def wins(a: int, b: int) -> bool:
        if heads[a] == len(runs[a]):
            return False
        return heads[b] == len(runs[b]) or runs[a][heads[a]][0] <= runs[b][heads[b]][0]

    # Node i has the children 2i and 2i + 1; leaf i stands at size + i.
    winners = [0] * size + list(range(size))
    losers = [0] * size
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    best = winners[1] if size > 1 else 0
    while size and heads[best] < len(runs[best]):
        yield runs[best][heads[best]][1]
        heads[best] += 1
        node = (size + best) // 2
        while node:
            if wins(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def merge_index(runs: DataFrame) -> DataFrame:
    """All captures in one order, by URL key, time and page: the runs with ``url_order`` added.

    Sorting by ``url_order`` gives every address's history, and the sites one after the other.
    A task merges about ``MERGED_CAPTURES`` captures. A range may begin within the history
    of one address, so an address captured very often is spread over several tasks.
    """
    ranges = max(1, -(-runs.count() // MERGED_CAPTURES))
    dealt = runs.repartitionByRange(ranges, "url_key", "captured", "page_id")

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        parts = [[(_order(row[2:]), row) for row in part] for _, part in groupby(rows, key=itemgetter(0))]
        merged, schema = list(merge_runs(parts)), _schema(_INDEX)
        for first in range(0, len(merged), 10_000):
            yield _batch(merged[first : first + 10_000], schema)

    # Two numbers put a range's share of each run together again; addresses are compared by the merge alone.
    ordered = dealt.sortWithinPartitions("run", "place").mapInArrow(merge, _INDEX)
    return ordered.withColumn("url_order", F.monotonically_increasing_id()).checkpoint()


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists (all of :func:`merge_index` or chosen rows).

    Returns ``url_order, page_id, url, captured_at, record_type, refers_to, payload_bytes,
    payload_digest`` (lower-case hex SHA-1) and ``html``. Size and digest are those of the whole
    payload, in revisits as well; ``html`` is null there and lies with page ``refers_to``.
    Each archive is read from front to back. ``folder`` is the one given to :func:`write_archives`.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema, opened, source = _schema(_RECORD), None, None
        for batch in batches:
            rows = []
            for path, offset, length, order in zip(*(column.to_pylist() for column in batch.columns)):
                if path != opened:
                    source, opened = store.open_input_file(path), path
                source.seek(offset)
                r = unpack(source.read(length))
                kind, html = ("revisit", None) if r.payload is None else ("response", r.payload.decode("utf-8", "surrogatepass"))
                rows.append((order, r.page_id, r.url, r.captured, kind, r.refers_to, r.payload_bytes, r.digest, html))
                if len(rows) == 500:
                    yield _batch(rows, schema)
                    rows = []
            yield _batch(rows, schema)

    # A few bytes here stand for a whole record, so a given number keeps Spark from joining partitions.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = index.select("path", "offset", "length", "url_order").repartition(tasks, "path").sortWithinPartitions("path", "offset")
    records = places.mapInArrow(read, _RECORD)
    return records.withColumn("captured", F.timestamp_micros("captured")).withColumnRenamed("captured", "captured_at")
