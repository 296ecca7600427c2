"""Web archives (WARC) of captured pages and a merged index of capture histories.

Tasks write gzip members, one per record, and report each file they finish. Of captures with equal
payloads the one with the smallest id is stored whole, as a ``response``; the others become ``revisit``
records that refer to it. Reading an archive gives one run of index entries, sorted by URL key,
timestamp and record. The runs are cut at common boundaries, and each range of keys is merged from all runs by
a loser tree, which yields the captures of every URL in order of time, over all archives.

The capture time of a page without one is a start date plus its id in seconds. A null payload counts as empty, and a
null URL as an empty one. Rows that share an id and a payload are each stored whole if it is the smallest such id.
Rows with a null id sort last. An empty table makes no archive.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import io
import pickle
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metacohort.llm import files
from metacohort.llm.common import pick
from metacohort.llm.exact_dedup import probe, repeated_groups
from metacohort.session import cut_lineage

FIRST_CAPTURE = datetime(2024, 1, 1, tzinfo=UTC)
RANGE_ENTRIES = 100_000  # index entries that one merge handles, about
SAMPLED_PER_RANGE = 32
ENTRY = {
    "url_key": "string", "captured": "string", "page_id": "long", "archive": "string", "position": "long", "payload_bytes": "long",
    "payload_digest": "string", "record_type": "string", "refers_to": "long",
}
NO_PAGE = 2**63 - 1  # stands for a missing id and sorts last


def url_key(url: str) -> str:
    """Host labels in reverse, then path and query, in lower case: ``org,example)/a?b``."""
    host, _, rest = re.sub(r"^\w+://(www\.)?|#.*$", "", url.lower()).partition("/")
    return ",".join(reversed(host.split("."))) + ")/" + rest


def one_line(url: str) -> str:
    """The URL with line breaks percent-encoded, since they would end a header early."""
    return re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url)


def capture_time(page: int | None) -> str:
    return f"{FIRST_CAPTURE + timedelta(seconds=(page or 0) % 2**31):%Y-%m-%dT%H:%M:%SZ}"


def _record(kind: str, page: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    address = one_line(url)
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {digest} {url}')}>", f"WARC-Date: {capture_time(page)}",
        f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}", f"X-Page-ID: {'' if page is None else page}",
    ]
    if kind == "revisit":
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"X-Refers-To-Page-ID: {'' if refers_to is None else refers_to}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    block = rest[: int(headers["Content-Length"])]
    if not version.startswith("WARC/") or rest[len(block) :] != b"\r\n\r\n":
        raise ValueError("not a whole WARC record")
    return headers, block


def read_members(file: io.BufferedIOBase) -> Iterator[tuple[int, bytes]]:
    """Position and content of every gzip member, one at a time."""
    read, data = 0, b""
    while True:
        start, member, parts = read - len(data), zlib.decompressobj(31), []
        while not member.eof:
            if not data:
                data = file.read(1 << 20)
                read += len(data)
                if not data:
                    if parts:
                        raise ValueError("the archive ends within a record")
                    return
            parts.append(member.decompress(data))
            data = member.unused_data
        yield start, b"".join(parts)


def write_archives(pages: DataFrame, smallest_revisit: int = 0, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write all pages to archives under the shared folder; one row per finished file (``archive``).

    Payloads below ``smallest_revisit`` bytes are always stored whole. Only pages whose
    payload may occur again are shuffled.
    """
    names = pick(pages, id=id_col, url=url_col, payload=payload_col)
    # Ids reach pandas without nulls, which would turn the others into floats.
    rows = names.select(
        F.coalesce(F.col("id").cast("long"), F.lit(NO_PAGE)).alias("id"), F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    digests = cut_lineage(rows.select("id", F.when(F.octet_length("payload") >= smallest_revisit, F.col("digest")).alias("digest")).dropna(subset=["digest"]))
    bitmaps, n_bitmaps, groups = repeated_groups(digests)
    probed = probe(rows, bitmaps, n_bitmaps)
    alone = probed.filter("not maybe_repeated").withColumn("first_id", F.col("id"))
    again = probed.filter("maybe_repeated").join(groups.select("digest", "keep_id"), "digest", "left").withColumn("first_id", F.coalesce("keep_id", "id"))
    folder = files.new_folder(pages.sparkSession, "warc")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        address, out, written = files.new_file(folder, ".warc.gz"), None, set()
        for batch in batches:
            for page, url, payload, digest, first_id in zip(*(batch[c] for c in ("id", "url", "payload", "digest", "first_id"))):
                out = out or files.write(address)
                kind = "revisit" if page != first_id else "response"
                page, first_id = (None if x == NO_PAGE else x for x in (page, first_id))
                out.write(gzip.compress(_record(kind, page, url, payload, base64.b32encode(digest).decode(), first_id), 1, mtime=0))
        if out:
            out.close()
            yield pd.DataFrame({"archive": [address]})

    columns = ["id", "url", "payload", "digest", "first_id"]
    return cut_lineage(alone.select(*columns).unionByName(again.select(*columns)).mapInPandas(write, "archive string"))


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers: one comparison a level for each entry."""
    runs = [iter(run) for run in runs]
    heads = [next(run, None) for run in runs]
    losers: list[int | None] = [None] * max(1, len(runs))

    def wins(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and heads[a] <= heads[b]

    def play(run: int) -> int | None:
        """Send a run up the tree; the winner comes back, or nothing while a match waits for its second run."""
        match = (run + len(runs)) // 2
        while match:
            waiting = losers[match]
            if waiting is None:
                losers[match] = run
                return None
            if wins(waiting, run):
                losers[match], run = run, waiting
            match //= 2
        return run

    winner = None
    for run in range(len(runs)):
        winner = play(run) if winner is None else winner
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        winner = play(winner)


def _entry(archive: str, position: int, record: bytes) -> tuple:
    headers, block = parse_record(record)
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = headers["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload at {position} in {archive}")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    number = lambda name: int(headers[name]) if headers.get(name) else NO_PAGE
    return (
        url_key(headers["WARC-Target-URI"]), headers["WARC-Date"], number("X-Page-ID"), archive, position, size, digest, kind,
        number("X-Refers-To-Page-ID"),
    )


def range_bounds(pages: DataFrame, id_col: str = "page_id", url_col: str = "url") -> list[tuple]:
    """Keys that cut the index into ranges of about ``RANGE_ENTRIES``, from ``SAMPLED_PER_RANGE`` keys a range."""
    keys = pick(pages, id=id_col, url=url_col)
    n = keys.count()
    ranges = -(-n // RANGE_ENTRIES)
    if ranges < 2:
        return []
    share = int(2**31 * min(1, SAMPLED_PER_RANGE * ranges / n))
    sampled = keys.filter(F.pmod(F.xxhash64("id", "url"), F.lit(2**31)) < share).collect()
    found = sorted((url_key(one_line(row.url or "")), capture_time(row.id), NO_PAGE if row.id is None else row.id) for row in sampled)
    return [found[len(found) * i // ranges] for i in range(1, ranges)] if found else []


def capture_histories(archives: DataFrame, bounds: list[tuple]) -> DataFrame:
    """Read archives and merge their index runs: the captures of each URL in order of time.

    Columns: ``ENTRY``. A row of the shuffle is one run's slice of one range. Partitions hold ranges in order, so
    the captures are in order over the whole result.
    """

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                with files.read(archive) as file:
                    run = sorted(_entry(archive, at, record) for at, record in read_members(file))
                cuts = [0, *(bisect.bisect_left(run, bound) for bound in bounds), len(run)]
                slices = [run[a:b] for a, b in zip(cuts, cuts[1:])]
                yield pd.DataFrame({"range_no": range(len(slices)), "entries": [pickle.dumps(part) for part in slices]})[[bool(part) for part in slices]]

    def merged(runs: list[bytes]) -> pd.DataFrame:
        entries = pd.DataFrame(merge_runs([pickle.loads(run) for run in runs]), columns=list(ENTRY))
        for column in ("page_id", "refers_to"):
            entries[column] = entries[column].astype("Int64").mask(entries[column] == NO_PAGE)
        return entries

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((no, run) for batch in batches for no, run in zip(batch["range_no"], batch["entries"]))
        for _, runs in groupby(rows, key=itemgetter(0)):
            yield merged([run for _, run in runs])

    schema = ", ".join(f"{name} {kind}" for name, kind in ENTRY.items())
    # A stated number keeps adaptive execution from giving this short list to one task.
    listed = cut_lineage(archives.repartition(max(1, archives.count()), "archive").mapInPandas(runs, "range_no int, entries binary"))
    return listed.repartitionByRange(len(bounds) + 1, "range_no").sortWithinPartitions("range_no").mapInPandas(merge, schema)
