r"""Write web pages as WARC archives and read archives back.

Archives are plain WARC 1.1 files, written and read through Spark's text source,
so they can lie in any store Spark reaches, and large uncompressed files are read
in splits.

Reading cuts a file at each ``\r\n\r\nWARC/``. Every cut is only a candidate
record, for a payload may hold the same bytes. A candidate names its successor:
the offset at which its declared length ends. Tasks follow these offsets within
stretches of some hundred candidates; pointer jumping then joins the stretches from
the start of each file, compressed or not, and only records on that chain are kept.
Payloads that were cut are put together from the candidates that they cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, log2

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.store import new_folder, stored

MAGIC = b"WARC/"
CUT = b"\r\n\r\n" + MAGIC
# Copies of shorter payloads are written out in full.
SHORTEST_REVISIT = 1000
RECORDS_PER_FILE = 50_000
STRETCH = 256

_ID = "urn:x-page:"
_FIELDS = "record_type string, record_id string, refers_to string, url string, payload_digest string, payload_bytes long"
_CANDIDATE = f"path string, split long, stretch long, at long, after long, leaves long, next_segment long, complete boolean, {_FIELDS}"


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", compression: str = "gzip") -> None:
    """Write a record for every page into WARC files in a new folder.

    Of pages with the same payload of ``SHORTEST_REVISIT`` bytes or more, the one
    with the largest id is a response and the others revisit it, without a
    payload of their own. NULL payloads are empty, NULL URLs too. Files are
    compressed as a whole; with ``compression`` "none" they can be read in splits.
    """
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"),
        F.coalesce(F.col(payload_column), F.lit("")).alias("payload"))
    digests = rows.select("id", F.sha1(F.col("payload").cast("binary")).alias("digest"), F.octet_length("payload").alias("size"))
    long = digests.where(F.col("size") >= SHORTEST_REVISIT)
    first = long.groupBy("digest", "size").agg(F.max("id").alias("response"), F.count("*").alias("copies")).where("copies > 1")
    revisits = long.join(first, ["digest", "size"]).where("id < response").groupBy("id").agg(F.max("response").alias("response"))
    records = rows.join(revisits, "id", "left")
    line, empty = F.lit("\r\n"), F.lit("")
    again = F.col("response").isNotNull()
    block = F.when(again, empty).otherwise(F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), "payload"))
    fields = [
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"), line,
        F.lit(f"WARC-Record-ID: <{_ID}"), F.coalesce(F.col("id").cast("string"), empty), F.lit(">\r\n"),
        F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), line,
        F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\\r\\n]+", " "), line,
        F.lit("WARC-Payload-Digest: sha1:"), F.sha1(F.col("payload").cast("binary")), line,
        F.lit("Payload-Length: "), F.octet_length("payload").cast("string"), line,
        F.when(again, F.concat(
            F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <{_ID}"),
            F.col("response").cast("string"), F.lit(">\r\n"))).otherwise(empty),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block]
    records.select(F.concat(*fields).alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(folder, compression=compression)


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("lineSep", CUT.decode()).text(folder).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"))


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, int, bytes]]:
    """Segments with their file, split, and first and last offset counted from the split's start."""
    here, offset = None, 0
    for batch in batches:
        for value, path, split in zip(*(column.to_pylist() for column in batch.columns)):
            if here != (path, split):
                here, offset = (path, split), 0
            at = offset - len(MAGIC)
            if split == 0 and offset == 0:
                at = 0
            else:
                value = MAGIC + value
            offset = at + len(value) + len(CUT)
            yield path, split, at, offset, value


def _payload(record_type: str, content_type: str, block: bytes) -> bytes:
    return block.partition(b"\r\n\r\n")[2] if record_type == "response" and "application/http" in content_type else block


def _parsed(value: bytes) -> tuple[int, int, dict] | None:
    """Where a candidate's block starts, its declared length and its fields; None if it is no record."""
    head, blank, _ = value.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): text.strip() for name, colon, text in (x.partition(":") for x in lines) if colon}
    length = fields.get("content-length", "")
    if not blank or not length.isdecimal() or not length.isascii():
        return None
    return len(head) + 4, int(length), fields


def _described(fields: dict, block: bytes | None) -> dict:
    kind = fields.get("warc-type", "")
    found = {"record_type": kind, "record_id": fields.get("warc-record-id", "").strip("<>"),
             "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "url": fields.get("warc-target-uri")}
    if kind == "revisit":
        length = fields.get("payload-length", "")
        return found | {"payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                        "payload_bytes": int(length) if length.isdecimal() else None}
    if block is None:
        return found | {"payload_digest": None, "payload_bytes": None}
    payload = _payload(kind, fields.get("content-type", ""), block)
    return found | {"payload_digest": hashlib.sha1(payload).hexdigest(), "payload_bytes": len(payload)}


def _candidates(stretch: int):
    """Each candidate's successor, and the offset at which the chain from it leaves the stretch."""
    names = [x.split()[0] for x in _CANDIDATE.split(", ")]
    schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}[kind])
                        for name, kind in (x.split() for x in _CANDIDATE.split(", "))])

    def finished(rows: list[dict]) -> pa.RecordBatch:
        leaves: dict[int, int | None] = {}
        for row in reversed(rows):
            after = row["after"]
            row["leaves"] = leaves[row["at"]] = after if after > rows[-1]["at"] else leaves.get(after)
        return pa.RecordBatch.from_pylist([{name: row[name] for name in names} for row in rows], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for path, split, at, following, value in _placed(batches):
            if rows and (len(rows) == stretch or (rows[0]["path"], rows[0]["split"]) != (path, split)):
                yield finished(rows)
                rows = []
            start, length, fields = _parsed(value) or (0, -5, {})
            complete = length >= 0 and start + length <= len(value)
            rows.append({"path": path, "split": split, "stretch": rows[0]["at"] if rows else at, "at": at, "after": at + start + length + 4, "next_segment": following,
                         "complete": complete, **_described(fields, value[start:start + length] if complete else None)})
        if rows:
            yield finished(rows)
    return run


def _walk(group: pd.DataFrame) -> pd.DataFrame:
    """Records of one stretch that its entry leads to."""
    group = group.sort_values("at")
    expected, reached = group["entry"].iloc[0], []
    for at, after in zip(group["at"], group["after"]):
        reached.append(at == expected)
        if at == expected:
            expected = after
    return group.assign(reached=reached)[["path", "split", "at", "reached"]]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, split, at, _, value in _placed(batches):
        yield pa.RecordBatch.from_pylist([{"path": path, "split": split, "local": at, "value": value}])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Payload digest and size of records that were cut, from their pieces in order."""
    for batch in batches:
        for path, at, pieces in zip(*(column.to_pylist() for column in batch.columns)):
            value = b"\r\n\r\n".join(piece["value"] for piece in pieces)
            start, length, fields = _parsed(value)
            found = _described(fields, value[start:start + length])
            yield pa.RecordBatch.from_pylist([{"path": path, "at": at, "digest": found["payload_digest"], "size": found["payload_bytes"]}])


def read_archives(spark: SparkSession, folder: str, stretch: int = STRETCH) -> DataFrame:
    """The records of all WARC files in a folder.

    Columns: ``record_type``, ``record_id``, ``refers_to`` (of revisits), ``url``,
    ``payload_digest`` (SHA-1 in hex) and ``payload_bytes``; for revisits the last
    two are those of the full payload, as the record states them. What follows a
    damaged record of a file can't be reached and isn't returned.
    """
    local = stored(_segments(spark, folder).mapInArrow(_candidates(stretch), _CANDIDATE), "candidates")
    order = Window.partitionBy("path").orderBy("split")
    bases = local.groupBy("path", "split").agg(F.max("next_segment").alias("size")).select(
        "path", "split", F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    found = local.join(bases, ["path", "split"]).withColumns(
        {name: F.col(name) + F.col("base") for name in ("at", "after", "leaves")})

    # Pointer jumping: each round doubles how many stretches a jump crosses.
    entries = found.where("at = 0").select("path", "at")
    jumps = found.select("path", "at", F.col("leaves").alias("to")).dropna()
    stretches = local.groupBy("path").agg(F.count_distinct("split", "stretch").alias("n"))
    rounds = ceil(log2(stretches.agg(F.max("n")).first()[0] or 1))
    for i in range(rounds):
        entries = stored(entries.unionAll(entries.join(jumps, ["path", "at"]).select("path", F.col("to").alias("at"))).distinct(), "entries")
        if i < rounds - 1:
            jumps = stored(jumps.join(jumps.select("path", F.col("at").alias("to"), F.col("to").alias("further")), ["path", "to"])
                           .select("path", "at", F.col("further").alias("to")), "jumps")
    starts = found.join(entries, ["path", "at"], "left_semi").groupBy("path", "split", "stretch").agg(F.min("at").alias("entry"))
    chain = found.select("path", "split", "stretch", "at", "after").join(starts, ["path", "split", "stretch"]).groupBy("path", "split", "stretch").applyInPandas(
        _walk, "path string, split long, at long, reached boolean")
    records = stored(found.join(chain, ["path", "split", "at"], "left"), "records")

    kept = records.where("reached")
    names = [x.split()[0] for x in _FIELDS.split(", ")]
    if kept.where("NOT complete").isEmpty():
        return kept.select(*names)
    opened = Window.partitionBy("path").orderBy("at")
    owner = F.last(F.when(F.col("reached"), F.struct("at", "complete")), ignorenulls=True).over(opened)
    parts = records.withColumn("owner", owner).where("NOT owner.complete").select(
        "path", "split", (F.col("at") - F.col("base")).alias("local"), "at", F.col("owner.at").alias("record"))
    payloads = _segments(spark, folder).mapInArrow(_pieces, "path string, split long, local long, value binary").join(
        parts, ["path", "split", "local"]).groupBy("path", F.col("record").alias("at")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("at").alias("place"), "value"))).alias("pieces")).mapInArrow(
        _joined, "path string, at long, digest string, size long")
    return kept.join(payloads, ["path", "at"], "left").withColumns({
        "payload_digest": F.coalesce("payload_digest", "digest"), "payload_bytes": F.coalesce("payload_bytes", "size")}).select(*names)


def page_archive_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive ``pages`` and list what the archives hold, a row for each page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    folder = new_folder(pages, "archives")
    write_archives(pages, folder)
    number = lambda name: F.nullif(F.substring_index(name, ":", -1), F.lit("")).cast("long")
    return read_archives(spark, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
