"""Derive a metadata record and a plain-text conversion record from each response in a web archive.

These are the records of the WAT and WET files that accompany public crawls. Both reference their response in
WARC-Refers-To, and the metadata also references its conversion, so any text can be traced back to its capture.
"""

import codecs
import json
import re
import uuid
import zlib
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.llm import markup
from filmstrata.llm.tasks import Rows, map_rows
from filmstrata.llm.warc import (
    Fields,
    build_header,
    compute_digest,
    header_field,
    matches_digest,
    parse_fields,
    write_warc,
)
from filmstrata.sources.scratch import materialize, scratch_scope

# A payload that expands beyond this size is treated as a decompression bomb and reported as not converted.
MAX_DECOMPRESSED_BYTES = 2**28

# Conventional output directory name for each derived record type.
FOLDER_BY_TYPE = {"metadata": "wat", "conversion": "wet"}

_DERIVED_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, source_payload_digest string, "
    "source_verified boolean, header string, block binary"
)
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "img": "src",
    "link": "href",
}
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9A-Fa-f]+)[^\n]*\n")
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


def _fields_to_dict(fields: Fields) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(fields)}


def _split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into header and payload. A non-HTTP block is returned entirely as payload."""
    if not block.startswith(b"HTTP/"):
        return "", block
    separator = _HTTP_HEADER_END_PATTERN.search(block)
    return block[: separator.start()].decode("latin-1"), block[separator.end() :]


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the payload unchanged if it is not validly chunked.

    Crawlers often store the decoded payload but keep the original Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(payload, offset):
        offset = min(size_match.end() + int(size_match[1], 16), len(payload))
        if offset == size_match.end():
            return b"".join(chunks)
        chunks.append(payload[size_match.end() : offset])
    return payload


def _decompress(payload: bytes) -> bytes | None:
    """Decompress gzip, zlib or the raw deflate data that some servers send. Return None on failure."""
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        with suppress(zlib.error):
            decompressed = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
            if decompressor.eof:
                return decompressed
    return None


def _decode_payload(payload: bytes, headers: dict[str, str]) -> str | None:
    """Decode a payload, or return None if it is not text or fails to decompress. A BOM overrides any charset."""
    content_type = headers.get("content-type", "text/html").lower()
    if not content_type.startswith(("text/", "application/xhtml")):
        return None
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = _decode_chunked(payload)
    if (
        headers.get("content-encoding", "").lower() not in ("", "identity")
        and (payload := _decompress(payload)) is None
    ):
        return None
    for bom, encoding in _BYTE_ORDER_MARKS.items():
        if payload.startswith(bom):
            return payload.decode(encoding, "replace")
    if charset := _CHARSET_PATTERN.search(content_type) or _CHARSET_PATTERN.search(
        payload[:1024].decode("latin-1")
    ):
        with suppress(LookupError, ValueError):
            return payload.decode(charset[1], "replace")
    return payload.decode(errors="replace")


def _parse_page(html: str) -> tuple[str, dict]:
    """Extract a page's full text (one line per block element), along with its title and links."""
    title, links, blocks = None, [], [[]]
    for kind, tag, value in markup.tokenize_html(html):
        if kind == markup.TEXT:
            blocks[-1].append(value)
        elif tag in markup.BLOCK_TAGS and blocks[-1]:
            blocks.append([])
        elif kind == markup.RAW and tag == "title" and title is None:
            title = markup.to_plain_text(value)
        if kind == markup.OPEN and tag in _LINK_ATTRIBUTES:
            if url := markup.parse_attributes(value).get(_LINK_ATTRIBUTES[tag]):
                links.append({"tag": tag, "url": url})
    lines = (markup.collapse_whitespace("".join(fragments)) for fragments in blocks)
    return "\n".join(filter(None, [title, *lines])), {"Title": title, "Links": links}


def _derive_from_response(block: bytes, header: str) -> Rows:
    raw_http_header, payload = _split_http(block)
    warc_fields = parse_fields(header)
    http_fields = parse_fields(raw_http_header)
    warc_headers = _fields_to_dict(warc_fields)
    http_headers = _fields_to_dict(http_fields)
    source_id, uri, date = (
        warc_headers.get(name)
        for name in ("warc-record-id", "warc-target-uri", "warc-date")
    )
    block_digest, payload_digest = warc_headers.get(
        "warc-block-digest"
    ), warc_headers.get("warc-payload-digest")
    digest_checks = {
        matches_digest(block, block_digest),
        matches_digest(payload, payload_digest),
    } - {None}
    verified = all(digest_checks) if digest_checks else None
    block_digest, payload_digest = block_digest or compute_digest(
        block
    ), payload_digest or compute_digest(payload)

    def build_record(warc_type: str, extra_fields: Fields, content: bytes) -> tuple:
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {source_id} {uri} {block_digest}').urn}>"
        fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
            ("WARC-Refers-To", source_id),
            ("WARC-Source-Block-Digest", block_digest),
            ("WARC-Source-Payload-Digest", payload_digest),
            *extra_fields,
        ]
        return (
            warc_type,
            record_id,
            source_id,
            uri,
            payload_digest,
            verified,
            build_header(fields, content),
            content,
        )

    text = _decode_payload(payload, http_headers)
    html_metadata = None
    conversion_id = None
    if text is not None:
        if "html" in http_headers.get("content-type", "text/html").lower():
            text, html_metadata = _parse_page(text)
        content = text.encode(errors="replace")
        conversion = build_record(
            "conversion", [("Content-Type", "text/plain; charset=utf-8")], content
        )
        conversion_id = conversion[1]
        yield conversion
    envelope = {
        "WARC-Header-Metadata": warc_fields,
        "HTTP-Response-Metadata": {
            "Status-Line": raw_http_header.partition("\n")[0].strip(),
            "Headers": http_fields,
        },
        "Payload-Metadata": {
            "Length": len(payload),
            "Digest": payload_digest,
            "Converted": text is not None,
        },
        "HTML-Metadata": html_metadata,
        "Digests-Verified": verified,
    }
    extra_fields = [
        ("WARC-Concurrent-To", conversion_id),
        ("Content-Type", "application/json"),
    ]
    yield build_record(
        "metadata", extra_fields, json.dumps({"Envelope": envelope}).encode()
    )


def _derive_from_responses(responses: Rows) -> Rows:
    return (
        record
        for block, header in responses
        for record in _derive_from_response(block, header)
    )


def derive_records(records: DataFrame) -> DataFrame:
    """Derive (header, block) records from every response in `records` (header, block), ready for `write_warc`.

    The output also includes warc_type, record_id, refers_to, target_uri, the response's payload digest and whether
    its declared digests are valid (null if it declares none, in which case they are computed). A conversion record
    holds the page's full text. A metadata record is JSON with the response's WARC and HTTP headers, title and links.

    Every response yields a metadata record, plus a conversion if its payload is text. A null or empty block yields
    an empty conversion, and long blocks are not truncated. Fields missing from the response are omitted. Record ids
    are hashed from the response's identifiers, so they are stable across task retries and duplicate rows. Other
    record types and columns are ignored.
    """
    responses = records.filter(F.lower(F.trim(header_field("WARC-Type"))) == "response")
    block = F.coalesce(F.col("block").cast("binary"), F.lit(b"")).alias("block")
    return map_rows(
        responses.select(block, F.make_valid_utf8("header").alias("header")),
        _derive_from_responses,
        _DERIVED_SCHEMA,
    )


def write_derivatives(records: DataFrame, output_dir: str) -> None:
    """Write `derive_records` output as WARC files to new `wat` and `wet` subdirectories. Pages are parsed once."""
    with scratch_scope():
        derived_df = materialize(
            derive_records(records).select("warc_type", "header", "block"),
            "derived_records",
        )
        for warc_type, subdir in FOLDER_BY_TYPE.items():
            write_warc(
                derived_df.filter(F.col("warc_type") == warc_type),
                f"{output_dir}/{subdir}",
            )
