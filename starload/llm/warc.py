"""Derived records of a web archive: metadata and plain text for every response.

Both records point to the response by ``WARC-Refers-To``. The metadata record
keeps the response's HTTP headers and digest; the conversion record holds the
page's readable text.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tags that don't belong in a drawing: browsers end one there that was never closed.
_PAGE_TAG = (r"</?(?:article|aside|b|blockquote|body|br|button|center|code|dd|div|dl|dt|em|footer|form|h[1-6]|header|hr|i|img|label|li|main|nav|ol|p|pre"
             r"|section|small|span|strong|sub|sup|table|td|th|tr|ul)[\s/>]")
#: What a reader doesn't see. As in browsers, other parts that are never closed end with the page.
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"|<svg(?=[\s/>])[^<>]*(?:(?<=/)>|(?:<foreignobject[\s>].*?</foreignobject\s*>|.)*?(?:</svg(?=[\s/>])[^>]*>|(?=" + _PAGE_TAG + r")|\Z))", re.I | re.S)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^<>]*>", re.I)
_TAG = re.compile(r"<[/!?a-z][^<>]*>", re.I)
_SPACE = re.compile(r" [^\S\n]+|[^\S\n ][^\S\n]*")
_LINES = re.compile(r" ?\n[ \n]*")


def readable_text(page: str | None) -> str:
    """The page's text, one line for each block."""
    text = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page or "")))
    return _LINES.sub("\n", _SPACE.sub(" ", html.unescape(text))).strip()


def digest(text: Column) -> Column:
    """SHA-1 of the UTF-8 text, in base 32 as archives write it."""
    code = F.sha1(text.cast("binary"))
    # five hexadecimal digits are four digits of base 32
    parts = [F.lpad(F.conv(F.substring(code, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.concat(F.lit("sha1:"), F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))


def _one_line(text: Column) -> Column:
    """A header's value; line breaks would end the header."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\r\n]+", " ")


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each row of ``responses``.

    ``responses`` has ``record_id``, ``target_uri``, ``date``, ``headers`` (the
    HTTP status line and headers) and ``payload`` (the page), all strings;
    other columns are ignored. Returns ``record_type``, ``record_id``,
    ``refers_to``, ``target_uri``, ``date``, ``content_type``,
    ``payload_digest`` (of the response's payload), ``block_digest``,
    ``content_length`` in bytes, ``block`` and ``record``, the whole record as
    it is written to an archive.

    Ids of derived records depend on the response's id and payload alone, so a
    repeated run gives the same ids. Nulls count as empty texts; a null
    record_id is kept as null in ``refers_to``.
    """
    @F.arrow_udf("string")
    def text_of(pages: pa.Array) -> pa.Array:
        return pa.array([readable_text(x.as_py()) for x in pages], pa.string())

    crlf = F.lit("\r\n")
    source = responses.select(
        F.col("record_id").alias("refers_to"), _one_line(F.col("target_uri")).alias("target_uri"), _one_line(F.col("date")).alias("date"),
        F.trim(F.regexp_replace(F.coalesce("headers", F.lit("")), r"\r?\n", "\r\n"), F.lit("\r\n")).alias("headers"),
        digest(F.coalesce("payload", F.lit(""))).alias("payload_digest"), text_of("payload").alias("text"))
    fields = F.concat(F.lit("sourceDigest: "), "payload_digest", crlf, F.lit("textLength: "), F.length("text").cast("string"), crlf,
                      F.regexp_replace("headers", r"(?m)^(?=.)", "sourceHeader: "), crlf)
    kinds = F.array(
        F.struct(F.lit("metadata").alias("record_type"), F.lit("application/warc-fields").alias("content_type"), fields.alias("block")),
        F.struct(F.lit("conversion").alias("record_type"), F.lit("text/plain; charset=utf-8").alias("content_type"), F.col("text").alias("block")))
    records = source.select("refers_to", "target_uri", "date", "payload_digest", F.explode(kinds).alias("kind")).select("*", "kind.*").drop("kind")
    name = F.md5(F.concat_ws(" ", "record_type", "refers_to", "payload_digest"))
    records = (records.withColumn("record_id", F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>"))
               .withColumn("block_digest", digest(F.col("block"))).withColumn("content_length", F.octet_length("block").cast("long")))
    headers = [("Type", "record_type"), ("Record-ID", "record_id"), ("Refers-To", "refers_to"), ("Target-URI", "target_uri"), ("Date", "date"),
               ("Payload-Digest", "payload_digest"), ("Block-Digest", "block_digest")]
    lines = [F.concat(F.lit(f"WARC-{name}: "), _one_line(F.col(column)), crlf) for name, column in headers]
    record = F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("Content-Type: "), "content_type", crlf,
                      F.lit("Content-Length: "), F.col("content_length").cast("string"), crlf, crlf, "block", crlf, crlf)
    return records.select("record_type", "record_id", "refers_to", "target_uri", "date", "content_type", "payload_digest",
                          "block_digest", "content_length", "block", record.alias("record"))
