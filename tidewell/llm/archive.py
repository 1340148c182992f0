"""Content-addressed web archive: WARC records whose payloads are stored once.

An archive is a folder with two tables. ``payloads`` holds every distinct payload under its
SHA-256 digest. ``records`` holds, for every record, its exact header bytes and the digest of its
payload. Reading joins the two again, after checking that each payload still has its digest.

Of the records with equal payloads, the one with the largest id is the ``response``. The others
are ``revisit`` records that refer to it and carry no payload of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.session import stored

_END = "\r\n"
_BASE32_DIGITS = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def sha1_base32(payload: Column) -> Column:
    """SHA-1 digest in upper-case base32, as WARC headers write it.

    Ten hexadecimal digits are eight in base 32, so the digest is converted in four parts.
    """
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), *_BASE32_DIGITS)


def _header(**fields: Column) -> Column:
    """Named fields as header lines; a field without a value is left out."""
    lines = [F.concat(F.lit(name.replace("_", "-") + ": "), value, F.lit(_END)) for name, value in fields.items()]
    return F.concat(F.lit("WARC/1.1" + _END), *(F.coalesce(line, F.lit("")) for line in lines), F.lit(_END))


def _record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), key.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                  date: str = "1970-01-01T00:00:00Z", content_type: str = "text/html") -> None:
    """Store one record per page in a new ``folder``.

    A null payload is stored as an empty one. A null URL leaves the target out of the header, and
    line breaks in a URL are percent-encoded. Pages with equal keys are records of equal ids. All
    records bear the same ``date``; it is no clock time, so that archiving again gives equal records.
    """
    target = F.regexp_replace(F.regexp_replace(F.col(url), "\r", "%0D"), "\n", "%0A")
    content = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    pages = pages.select(F.col(key).alias("key"), target.alias("url"), content.alias("payload"))
    addressed = pages.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    # Copies meet before the shuffle, so a payload that many pages share is sent once per task.
    (addressed.groupBy("digest").agg(F.first("payload").alias("payload"))
     .write.parquet(f"{folder}/payloads"))
    described = addressed.select("key", "url", "digest", sha1_base32(F.col("payload")).alias("sha1"),
                                 F.octet_length("payload").alias("size"))
    newest = described.groupBy("digest").agg(F.max("key").alias("newest"))
    stored = F.col("key").eqNullSafe(F.col("newest"))
    header = _header(
        WARC_Type=F.when(stored, "response").otherwise("revisit"),
        WARC_Record_ID=_record_id(F.col("key")),
        WARC_Date=F.lit(date),
        WARC_Target_URI=F.col("url"),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("sha1")),
        WARC_Refers_To=F.when(~stored, _record_id(F.col("newest"))),
        WARC_Profile=F.when(~stored, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        Content_Type=F.when(stored, content_type),
        Content_Length=F.when(stored, F.col("size")).otherwise(0).cast("string"))
    (described.join(newest, "digest").select("key", "digest", header.cast("binary").alias("header"))
     .write.parquet(f"{folder}/records"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Full WARC records: ``key``, ``record`` (header, payload of a response, and end mark)."""
    records, payloads = spark.read.parquet(f"{folder}/records"), _verified(spark, folder)
    own = _field(F.col("header"), "WARC-Type") == "response"
    full = records.where(own).join(payloads, "digest").select("key", "header", "payload")
    bare = records.where(~own).select("key", "header", F.lit(b"").alias("payload"))
    return full.unionByName(bare).select("key", F.concat("header", "payload", F.lit(b"\r\n\r\n")).alias("record"))


def _verified(spark: SparkSession, folder: str) -> DataFrame:
    """Stored payloads; one that no longer has its digest fails the job."""
    intact = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest"))).cast("binary")
    return (spark.read.parquet(f"{folder}/payloads")
            .select("digest", F.when(intact, F.col("payload")).otherwise(damaged).alias("payload")))


def _field(header: Column, name: str) -> Column:
    """Value of a header field; null if the header has no such field."""
    return F.nullif(F.regexp_extract(header.cast("string"), rf"\r\n{name}: ([^\r\n]*)", 1), F.lit(""))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """What each record says and holds, taken from the full records.

    Returns ``key``, ``url``, ``record_type``, ``refers_to`` (id of the response that a revisit
    points to), and ``payload_bytes`` and ``payload_digest`` of the full payload. A revisit has
    those of its response. A record whose length or payload doesn't fit its header fails the job.
    """
    records = read_records(spark, folder).withColumn(
        "header", F.concat(F.substring_index(F.col("record").cast("string"), _END * 2, 1), F.lit(_END)))
    header, start = F.col("header"), F.octet_length("header") + len(_END)
    length = _field(header, "Content-Length").cast("int")
    parsed = records.select(
        "key", _field(header, "WARC-Type").alias("record_type"), _field(header, "WARC-Record-ID").alias("record_id"),
        _field(header, "WARC-Target-URI").alias("url"), _field(header, "WARC-Refers-To").alias("response_id"),
        _field(header, "WARC-Payload-Digest").alias("digest"), length.cast("bigint").alias("length"),
        (F.octet_length("record") == start + length + 2 * len(_END)).alias("fits"),
        F.concat(F.lit("sha1:"), sha1_base32(F.substring("record", start + 1, length))).alias("found"))
    whole = F.col("fits") & ((F.col("record_type") == "revisit") | (F.col("found") == F.col("digest")))
    damaged = F.raise_error(F.concat(F.lit("damaged record "), F.coalesce("record_id", F.lit("without id")))).cast("bigint")
    index = stored(parsed.withColumn("length", F.when(whole, F.col("length")).otherwise(damaged)).drop("fits", "found"),
                   "archive-index")
    own = F.col("record_type") == "response"
    # Pages with equal keys share a record id, so the digest tells their responses apart.
    responses = (index.where(own).select(F.col("record_id").alias("response_id"), "digest", F.col("length").alias("payload_bytes"))
                 .distinct())
    listed = index.where(own).withColumn("payload_bytes", F.col("length")).unionByName(
        index.where(~own).join(responses, ["response_id", "digest"]), allowMissingColumns=True)
    return listed.select(
        "key", "url", "record_type", F.regexp_extract("response_id", "<urn:page:(.*)>", 1).alias("refers_to"),
        "payload_bytes", F.substring_index("digest", ":", -1).alias("payload_digest"))
