"""WARC archives in which a payload is stored once and later copies are revisit records."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.tables import mostly_in, saved, surely_not_in

END = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 2_000
SALTS = 32


def _record_id(page_id: Column, digest: Column) -> Column:
    """A stable record identifier, in the form of a UUID, from the page and its payload."""
    h = F.md5(F.concat_ws(":", F.coalesce(page_id.cast("string"), F.lit("")), digest))
    cut = lambda a, n: F.substring(h, a, n)
    return F.concat(
        F.lit("<urn:uuid:"), F.concat_ws("-", cut(1, 8), cut(9, 4), cut(13, 4), cut(17, 4), cut(21, 12)), F.lit(">")
    )


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n"))


def _with_digest(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``html`` with ``payload_digest``, ``payload_bytes`` and ``page_key``, made of page id and digest."""
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html"), F.lit("")).alias("html"),
    )
    rows = rows.withColumn("payload_digest", F.sha1(F.col("html").cast("binary")))
    rows = rows.withColumn("payload_bytes", F.octet_length("html").cast("long"))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    return rows.withColumn("page_key", F.concat_ws(":", page, "payload_digest"))


def resolve_revisits(headers: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """The headers whose payload another page holds, with that page as ``refers_to``.

    ``headers`` has ``page_id``, ``payload_digest`` (SHA-1 of the UTF-8 payload)
    and ``payload_bytes``. Of the pages with one payload of at least
    ``min_bytes``, that with the largest id is the original; the others are
    returned, a page without an id among them. If none has an id, all are
    stored. The headers of one payload are
    dealt over SALTS keys, so that very many copies don't meet in one task.
    """
    key = ["payload_digest", "payload_bytes"]
    large = headers.filter(F.col("payload_bytes") >= min_bytes)
    originals = large.groupBy(*key).agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).filter("copies > 1")
    originals = originals.select(*key, "refers_to", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = large.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    return salted.join(originals, [*key, "salt"]).drop("salt").filter(
        F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    )


def _responses(pages: DataFrame, headers: DataFrame, revisits: DataFrame) -> DataFrame:
    """The pages that are no revisits. Only pages that a bitmap of the revisits confuses with one are shuffled."""
    sure = surely_not_in(pages, revisits, "page_key")
    confused = mostly_in(headers, revisits, "page_key").join(revisits, "page_key", "left_anti")
    confused = saved(confused.select("page_key").distinct(), "confused")
    if confused.isEmpty():
        return sure
    unsure = mostly_in(mostly_in(pages, revisits, "page_key"), confused, "page_key")
    return sure.unionByName(unsure.join(confused, "page_key", "left_semi"))


def write_archives(pages: DataFrame, path: str, date: str, min_bytes: int = 1000) -> None:
    """Write one record per page to gzip-compressed WARC files under ``path``, each payload once.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Every record gets a new header. Copies of a payload become revisit records
    that name the stored response. Each file is a plain sequence of records.
    Null payloads are empty; pages without a URL get one made of their id. An
    empty table gives archives without records.
    ``date`` is the capture time to record, such as 2024-05-01T00:00:00Z.

    Digests and sizes alone decide which pages are revisits. Their records need
    no payload, and the others are written where they are read.
    """
    digested = _with_digest(pages)
    headers = saved(digested.drop("html"), "headers")
    revisits = saved(resolve_revisits(headers, min_bytes), "revisits")
    resolved = _responses(digested, headers, revisits).withColumn("refers_to", F.lit(None).cast("long"))
    resolved = resolved.unionByName(revisits.withColumn("html", F.lit("")))
    digest, revisit = F.col("payload_digest"), F.col("refers_to").isNotNull()
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"), digest)),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.coalesce("url", F.concat(F.lit("urn:page:"), page))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        F.when(
            revisit,
            F.concat(
                _field("WARC-Refers-To", _record_id(F.col("refers_to"), digest)), _field("WARC-Profile", F.lit(IDENTICAL))
            ),
        ).otherwise(""),
        _field("Page-ID", page),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    # A record ends with two line ends, which is what the text writer puts after each row.
    (
        resolved.select(record.alias("value"))
        .write.option("lineSep", END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def parse_records(blocks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content block of each record of an archive that arrives in pieces."""
    held = bytearray()
    more = iter(blocks)

    def fill(test) -> bool:
        while not test():
            piece = next(more, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    end = END.encode()
    while fill(lambda: end in held):
        head = bytes(held[: held.index(end)]).decode("utf-8").split("\r\n")
        fields = dict(line.split(": ", 1) for line in head[1:])
        start = held.index(end) + 4
        size = int(fields["Content-Length"])
        if not fill(lambda: len(held) >= start + size + 4):
            raise ValueError(f"archive ends inside record {fields.get('WARC-Record-ID')}")
        yield fields, bytes(held[start : start + size])
        del held[: start + size + 4]


def _unzipped(content: bytes, step: int = 1 << 20) -> Iterator[bytes]:
    state = zlib.decompressobj(wbits=31)
    for i in range(0, len(content), step):
        yield state.decompress(content[i : i + step])
    yield state.flush()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``record_id``, ``page_id``, ``url``, ``record_type``, ``refers_to`` (a record id), ``digest``, ``payload``.

    Revisit records have a null payload. A response whose payload doesn't match
    its digest raises an error.
    """

    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in parse_records(_unzipped(content)):
                    payload = block.split(END.encode(), 1)[1] if fields["WARC-Type"] == "response" else None
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
                    rows.append(
                        (fields["WARC-Record-ID"], int(fields["Page-ID"]) if fields["Page-ID"] else None,
                         fields["WARC-Target-URI"], fields["WARC-Type"], fields.get("WARC-Refers-To"), digest, payload)
                    )
                    if len(rows) == 500:
                        yield _frame(rows)
                        rows = []
                if rows:
                    yield _frame(rows)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInPandas(
            parse,
            "record_id string, page_id long, url string, record_type string, refers_to string, digest string, payload binary",
        )
    )


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = ["record_id", "page_id", "url", "record_type", "refers_to", "digest", "payload"]
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64"})


def resolved_records(records: DataFrame) -> DataFrame:
    """Give each revisit record the size of the payload that its response holds, and that response's page.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to`` (a page id, null for responses).
    """
    slim = records.select("record_id", "page_id", "record_type", "refers_to", "digest", F.octet_length("payload").alias("size"))
    responses = slim.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"), F.col("size").alias("original_size")
    ).dropDuplicates(["refers_to"])
    return slim.join(responses, "refers_to", "left").select(
        "page_id",
        F.coalesce("size", "original_size").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.col("original").alias("refers_to"),
    )
