"""Web pages as WARC archives, and the ordered history of their captures.

Pages become gzipped WARC records in archives of bounded size. A page whose payload was
captured before is stored as a revisit, which names the first capture and has no payload.
Reading an archive gives its index, a run sorted by URL key, date and page. A k-way
merge of all runs by a loser tree then gives the history of every URL in global order:
each merging task takes a range of the keys from all runs.

URL keys put the host's parts in reverse order, so that the pages of a domain stand together.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm.groups import broadcast_if_small
from moodlens.llm.words import slices
from moodlens.session import new_folder
from moodlens.sources.sinks import materialize

# Smaller payloads are stored in full each time.
MIN_REVISIT_BYTES = 100
# An archive is closed once it holds so many records or compressed bytes.
ARCHIVE_RECORDS, ARCHIVE_BYTES = 100_000, 1 << 30
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20

ENTRY = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                   ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                   ("payload_digest", pa.string()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
ENTRY_SQL = ("url_key string, captured_at string, page_id bigint, url string, record_type string, refers_to bigint, "
             "payload_bytes bigint, payload_digest string, archive string, offset bigint, length bigint")


def with_payloads(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(page_id, url, payload, digest, refers_to): the last is the first page with the same payload, if another."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    repeated = materialize(records.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
                           .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"),
                           new_folder(pages.sparkSession, "payloads"))
    return records.join(broadcast_if_small(repeated, 200_000), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to"))


def record_id(page_id: int | None, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_id}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit holds the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id, date), "WARC-Date": date,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"), "Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Profile": None if refers_to is None else IDENTICAL,
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to, date), "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    stream, name, records = None, "", 0
    for batch in slices(batches, "payload"):
        for row in batch.to_pylist():
            if stream is None:
                # A task that runs again writes new archives; only those it reports at its end count.
                name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                stream = files.open_output_stream(f"{root}/{name}", compression=None)
            stream.write(gzip.compress(record(**row, date=date), 6, mtime=0))
            records += 1
            if records >= ARCHIVE_RECORDS or stream.tell() >= ARCHIVE_BYTES:
                stream.close()
                stream = None
                yield pa.RecordBatch.from_pylist([{"archive": name, "records": records}])
    if stream is not None:
        stream.close()
        yield pa.RecordBatch.from_pylist([{"archive": name, "records": records}])


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Writes (page_id, url, html) rows as WARC archives to ``folder``, which all executors share.

    Returns (archive, records), the list of archives. All records carry the same capture
    date, by default now. A null html is an empty payload; a null URL or page_id is left
    out of the record. Rows that repeat a page_id are all written as responses.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialize(with_payloads(pages).mapInArrow(partial(_write, folder=folder, date=stamp), "archive string, records bigint"),
                       new_folder(pages.sparkSession, "archives"))


def url_key(url: str | None) -> str:
    """The URL with its host reversed: ``org,example,www)/path?query``; empty for none."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return (url or "").lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}" if url else ""


def members(stream) -> Iterator[tuple[int, int, bytes]]:
    """(offset, length, content) of every gzip member of an archive."""
    offset, held = 0, b""
    while held or (held := stream.read(READ_BYTES)):
        unzip, out, used = zlib.decompressobj(31), [], 0
        while not unzip.eof:
            if not held and not (held := stream.read(READ_BYTES)):
                raise EOFError("archive ends within a record")
            out.append(unzip.decompress(held))
            used += len(held) - len(unzip.unused_data)
            held = unzip.unused_data
        yield offset, used, b"".join(out)
        offset += used


def entry(archive: str, offset: int, length: int, content: bytes) -> dict:
    """The index entry of one record, its digest taken from the payload where there is one."""
    head, block = content.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    whole = fields["WARC-Type"] == "response"
    page, first, url = fields.get("Page-ID"), fields.get("Refers-To-Page-ID"), fields.get("WARC-Target-URI")
    return {"url_key": url_key(url), "captured_at": fields["WARC-Date"], "page_id": None if page is None else int(page),
            "url": url, "record_type": fields["WARC-Type"], "refers_to": None if first is None else int(first),
            "payload_bytes": len(payload) if whole else int(http.rsplit(b"Content-Length: ", 1)[1]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if whole else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "archive": archive, "offset": offset, "length": length}


def order_key(url_key: str, captured_at: str, page_id: int | None) -> tuple:
    return url_key, captured_at, page_id is not None, page_id or 0


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, root = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for archive in batch.column("archive").to_pylist():
            with files.open_input_stream(f"{root}/{archive}", compression=None) as stream:
                run = [entry(archive, *member) for member in members(stream)]
            run.sort(key=lambda e: order_key(e["url_key"], e["captured_at"], e["page_id"]))
            yield pa.RecordBatch.from_pylist(run, schema=ENTRY)


def read_runs(archives: DataFrame, folder: str) -> DataFrame:
    """Index entries of all archives; those of one archive are a sorted run."""
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(partial(_read, folder=folder), ENTRY_SQL)


class LoserTree:
    """Merges sorted runs: every inner node remembers the loser of its match, so a new head plays log k matches."""

    def __init__(self, runs: Sequence[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        self.winner = -1
        for run in range(len(runs)):
            self._play(run)

    def _beats(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and (self.heads[a] is not None or a < b)
        return (self.heads[a], a) < (self.heads[b], b)

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            waiting = self.losers[node]
            if waiting < 0:
                # Only while the tree is built: the first to come waits for its opponent.
                self.losers[node] = run
                return
            if self._beats(waiting, run):
                self.losers[node], run = run, waiting
            node //= 2
        self.winner = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[self.winner]) is not None:
            yield head
            self.heads[self.winner] = next(self.runs[self.winner], None)
            self._play(self.winner)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = list(batches)
    if not rows:
        return
    table = pa.Table.from_batches(rows).combine_chunks()
    runs: dict[str, list[tuple]] = {}
    keys = zip(*(table.column(c).to_pylist() for c in ("archive", "url_key", "captured_at", "page_id")))
    for position, (archive, *key) in enumerate(keys):
        runs.setdefault(archive, []).append((*order_key(*key), position))
    order = [head[-1] for head in LoserTree([iter(run) for run in runs.values()])]
    yield from table.take(pa.array(order, pa.int64())).combine_chunks().to_batches()


def capture_histories(runs: DataFrame) -> DataFrame:
    """All index entries in global order of URL key, date and page.

    Each task merges the runs' entries for a range of keys. Ranges also divide the
    captures of a single URL, so one that is captured very often fills several tasks.
    """
    runs = materialize(runs, new_folder(runs.sparkSession, "runs"))
    order = ["url_key", "captured_at", "page_id"]
    parts = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartitionByRange(parts, *order).sortWithinPartitions("archive", *order).mapInArrow(_merge, ENTRY_SQL)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Writes pages as WARC archives, reads them back, and returns their captures in global order."""
    return capture_histories(read_runs(write_archives(pages, folder, date), folder))
