"""Web archives: WARC files written and read by Spark's own text source.

Every record ends with two line breaks, so a record is a text row and that
ending its separator. Reading splits the files at the marker that opens a
record. A page may contain the marker too, so each stretch is only a candidate:
its length header names where the next record must begin, and following these
successors from the start of the file, by pointer jumping, keeps the records
that really are ones.
"""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.session import materialize, scratch_location, table_path

MARK = "WARC/1.0\r\n"
_END = "\r\n\r\n"
RECORDS_PER_FILE = 20_000
#: Says that a revisit was told by its payload's digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_BASE32, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def payload_digest(payload):
    """SHA-1 in base 32, five hexadecimal digits at a time."""
    digest = F.sha1(payload)
    return F.concat(*(F.translate(F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0"), _DIGITS, _BASE32)
                      for at in range(1, 41, 5)))


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) as compressed WARC files under ``path``.

    Of pages with equal html of at least ``least_bytes`` bytes, the one with the
    largest ``page_id`` becomes a response and the others refer to it; repeated
    rows of that page are all responses. A null html is an empty payload; a null
    ``page_id`` counts as smallest. All records carry the time of this call as their date.
    """
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn("digest", payload_digest("html"))
    named = F.struct(F.col("page_id").isNotNull().alias("named"), "page_id")
    repeated = (rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
                .agg(F.min(named).alias("least"), F.max(named).alias("most")).where("least <> most")
                .select(F.col("digest").alias("repeated"), F.col("most.page_id").alias("first")))
    again = F.col("repeated").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    uri = F.translate(F.coalesce("url", F.lit("")), "\r\n", "  ")
    length = F.when(again, 0).otherwise(F.octet_length("html"))
    header = F.concat(
        F.lit(f"{MARK}WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {now}\r\nWARC-Target-URI: "), uri, F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(again, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(f">\r\nWARC-Profile: {REVISIT_PROFILE}"))).otherwise(""),
        F.lit("\r\nWARC-Payload-Length: "), F.octet_length("html").cast("string"),
        F.lit("\r\nContent-Length: "), length.cast("string"), F.lit(_END))
    (rows.join(repeated, F.col("digest") == F.col("repeated"), "left")
     .select(F.concat(header, F.when(again, "").otherwise(F.col("html"))).alias("value"))
     .write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def reachable(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidates (sorted offsets) the chain of successors from offset 0 passes, by pointer jumping."""
    n = len(offsets)
    at = np.searchsorted(offsets, successors)
    jump = np.append(np.where(offsets[np.minimum(at, n - 1)] == successors, np.minimum(at, n - 1), n), n)
    reached = np.zeros(n + 1, bool)
    reached[0] = n > 0 and offsets[0] == 0
    while True:
        more = reached.copy()
        more[jump[reached]] = True
        if (more == reached).all() and (jump == jump[jump]).all():
            return reached[:n]
        reached, jump = more, jump[jump]


def _exceptions(file: pd.DataFrame) -> pd.DataFrame:
    """Stretches of a file that aren't a whole record each, with the place of the record they belong to (-1: none)."""
    file = file.sort_values("place")
    place, size = file["place"].to_numpy(), file["size"].to_numpy() + len(MARK)
    offset = np.cumsum(size) - size - len(MARK)   # a stretch begins after its marker
    successor = np.where(file["length"] < 0, -1, offset + len(MARK) + file["head"].to_numpy() + file["length"].to_numpy() + len(_END))
    real = np.concatenate(([False], reachable(offset[1:], successor[1:])))
    owner = np.maximum.accumulate(np.where(real, np.arange(len(file)), -1))
    alone = real & np.append(owner[1:] != owner[:-1], True)
    return pd.DataFrame({"at": place, "record": np.where(owner < 0, -1, place[owner])})[~alone]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path``: ``header`` and ``payload``, both text.

    One task chains a file's candidates, of which it sees only sizes. Texts move
    only for records that contain the marker.
    """
    head = F.instr("value", _END)
    pieces = materialize(
        spark.read.option("lineSep", MARK).text(path)
        .select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"), "value",
                F.when(head > 0, F.substring("value", F.lit(1), head - 1)).otherwise("").alias("header")), "archive")
    length = F.regexp_extract("header", r"(?i)(?:^|\r\n)Content-Length: *(\d{1,15})(?:\r\n|$)", 1)
    exceptions = materialize(
        pieces.select("file", "place", F.octet_length("value").cast("long").alias("size"),
                      (F.octet_length("header") + len(_END)).cast("long").alias("head"),
                      F.coalesce(F.nullif(length, F.lit("")).cast("long"), F.lit(-1)).alias("length"))
        .groupBy("file").applyInPandas(_exceptions, "at long, record long"), "archive-exceptions")
    joined = (pieces.join(exceptions.where("record >= 0"), F.col("place") == F.col("at")).groupBy("record")
              .agg(F.min_by("header", "place").alias("header"), F.array_join(F.transform(
                  F.array_sort(F.collect_list(F.struct("place", "value"))), lambda p: p["value"]), MARK).alias("value")))
    records = (pieces.join(exceptions, F.col("place") == F.col("at"), "left_anti").select("header", "value")
               .unionByName(joined.select("header", "value")))
    begin = F.length("header") + len(_END)
    return records.select("header", F.substring("value", begin + 1, F.length("value") - begin - len(_END)).alias("payload"))


def header_field(name: str):
    """The value of a header line, null if there is none."""
    return F.nullif(F.regexp_extract("header", rf"(?:^|\r\n){name}: *([^\r\n]*)", 1), F.lit(""))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back and describe each record by what was read.

    Digests of responses are computed anew from their payload; a revisit repeats the one it stored.
    """
    path = scratch_location(spark, "warc")
    write_archive(spark.read.parquet(table_path(data_dir, "pages")), path)
    records = read_archive(spark, path)
    number = lambda name: F.nullif(F.regexp_extract("header", rf"{name}: <urn:page:(-?\d*)>", 1), F.lit("")).cast("long")
    kind = header_field("WARC-Type")
    response = kind == "response"
    return records.select(
        number("WARC-Record-ID").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(header_field("WARC-Payload-Length").cast("long")).cast("long").alias("payload_bytes"),
        F.when(response, payload_digest("payload")).otherwise(F.substring(header_field("WARC-Payload-Digest"), 6, 32)).alias("payload_digest"),
        kind.alias("record_type"), number("WARC-Refers-To").alias("refers_to"))
