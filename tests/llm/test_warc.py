import gzip
import hashlib
import json
import zlib

import pytest

from filmstrata.llm import warc
from filmstrata.llm.warc import (
    build_header,
    compute_digest,
    parse_fields,
    read_warc,
    write_warc,
)
from filmstrata.llm.warc_derivatives import derive_records
from tests.llm.corpus import sort_rows, with_conflicting_columns
from tests.support import frame, collect_sorted_rows

# All captures are synthetic, and some are intentionally malformed.
PAGE = "<title>A &amp; B</title><script>no</script><p>Caf\u00e9 <a href='/x?a=1&amp;b'>menu</a></p><li>two  words"
PAGE_TEXT = "A & B\nCaf\u00e9 menu\ntwo words"
HTML_CONTENT_TYPE = "Content-Type: text/html"
HEX_DIGEST = "md5:" + hashlib.md5(b"<p>as is").hexdigest()


def response(name, payload, *http_headers, warc_type="response", payload_digest=None):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + payload
    fields = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", f"<urn:test:{name}>"),
        ("WARC-Date", "2025-01-06T00:00:00Z"),
        ("WARC-Target-URI", f"http://example.com/{name}"),
        ("WARC-Payload-Digest", payload_digest or compute_digest(payload)),
    ]
    return build_header(fields, block), block


def serialise_record(header, block):
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def chunked(payload):
    return b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (payload[:20], payload[20:], b"")
    )


RECORDS = [
    response(
        "page",
        PAGE.encode(),
        HTML_CONTENT_TYPE,
        "Set-Cookie: a",
        "Set-Cookie: b,\r\n c",
    ),
    response(
        "latin", PAGE.encode("latin-1"), f"{HTML_CONTENT_TYPE}; charset=ISO-8859-1"
    ),
    response(
        "packed",
        chunked(gzip.compress(PAGE.encode())),
        "Content-Encoding: gzip",
        "Transfer-Encoding: chunked",
    ),
    response(
        "unknown-charset", PAGE.encode(), f"{HTML_CONTENT_TYPE}; charset=nonsense"
    ),
    response(
        "bare-deflate",
        zlib.compress(PAGE.encode(), wbits=-zlib.MAX_WBITS),
        "Content-Encoding: deflate",
    ),
    response(
        "marked", PAGE.encode("utf-8-sig"), f"{HTML_CONTENT_TYPE}; charset=ISO-8859-1"
    ),
    response("wide", PAGE.encode("utf-16"), HTML_CONTENT_TYPE),
    response(
        "plain", b"<p>as is", "Content-Type: text/plain", payload_digest=HEX_DIGEST
    ),
    response("image", bytes(range(256)) * 3, "Content-Type: image/png"),
    response("bad-gzip", b"not packed", HTML_CONTENT_TYPE, "Content-Encoding: gzip"),
    response("altered", b"x", HTML_CONTENT_TYPE, payload_digest=compute_digest(b"y")),
    response(
        "nested",
        b"\r\n\r\n" + serialise_record(*response("inner", b"x")) * 2,
        "Content-Type: application/warc",
    ),
    response("long", b"<p>word " * 200_000, HTML_CONTENT_TYPE),
    response("empty", b"", HTML_CONTENT_TYPE),
    response("request", b"", warc_type="request"),
    (build_header([("WARC-Type", "warcinfo")], b""), b""),
]


def make_records_df(spark, rows):
    return frame(spark, "header string, block binary", rows)


@pytest.fixture(scope="module")
def derived(spark):
    rows = derive_records(make_records_df(spark, RECORDS)).collect()
    return {
        (row.refers_to.strip("<>").removeprefix("urn:test:"), row.warc_type): row
        for row in rows
    }


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_files_round_trip_byte_for_byte(spark, tmp_path, compression):
    write_warc(
        make_records_df(spark, [*RECORDS, (None, b"x")]).coalesce(1),
        str(tmp_path / "out"),
        compression,
    )
    [content] = [file.read_bytes() for file in (tmp_path / "out").glob("part-*")]
    assert (gzip.decompress(content) if compression == "gzip" else content) == b"".join(
        serialise_record(*r) for r in RECORDS
    )
    actual = collect_sorted_rows(
        read_warc(spark, str(tmp_path / "out")), "header", "block", "intact"
    )
    assert sort_rows(actual) == sort_rows((*record, True) for record in RECORDS)


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    records = [*RECORDS[:2], response("huge", b"x" * 2**24), RECORDS[2]]
    write_warc(make_records_df(spark, records).coalesce(1), str(tmp_path / "out"))
    [remaining], members = [
        file.read_bytes() for file in (tmp_path / "out").glob("*.warc.gz")
    ], []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == [
        serialise_record(*record) for record in records
    ]
    assert read_warc(spark, str(tmp_path / "out")).filter("intact").count() == len(
        records
    )


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_empty_input_round_trips(spark, tmp_path, compression):
    write_warc(make_records_df(spark, []), str(tmp_path / "out"), compression)
    assert read_warc(spark, str(tmp_path / "out")).count() == 0


def test_oversized_content_length_does_not_consume_rest_of_file():
    chunks = iter([b"WARC/1.1\r\nContent-Length: 999999999999\r\n\r\nshort", b"unread"])
    assert next(warc._assemble_records(chunks))[1:] == (b"short", False)
    assert list(chunks) == [b"unread"]


def test_reads_multi_member_gzip_and_flags_corrupt_records(spark, tmp_path):
    valid_records = [serialise_record(*record) for record in RECORDS[:3]]
    truncated_record = serialise_record(RECORDS[3][0], RECORDS[3][1][:40])
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, valid_records)))
    (tmp_path / "b.warc").write_bytes(
        b"stray bytes\r\n\r\n"
        + truncated_record
        + valid_records[0]
        + valid_records[1][:-30]
    )
    actual = collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "warc_file", "header", "intact"
    )
    expected = [("a.warc.gz", header, True) for header, _ in RECORDS[:3]]
    expected += [
        ("b.warc", "", False),
        *(("b.warc", RECORDS[index][0], index == 0) for index in (3, 0, 1)),
    ]
    assert sort_rows(
        (path.rpartition("/")[2], *rest) for path, *rest in actual
    ) == sort_rows(expected)


def test_large_uncompressed_file_is_split_across_partitions(spark, tmp_path):
    records = [response(index, b"x" * index) for index in range(300)]
    (tmp_path / "a.warc").write_bytes(
        b"".join(serialise_record(*record) for record in records)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16001")
    records_df = read_warc(session, str(tmp_path))
    assert records_df.rdd.getNumPartitions() > 5
    assert sort_rows(
        collect_sorted_rows(records_df.filter("intact"), "header", "block")
    ) == sort_rows(records)


def test_conversion_records_contain_text_of_every_textual_response(derived):
    texts = {
        name: row.block.decode()
        for (name, warc_type), row in derived.items()
        if warc_type == "conversion"
    }
    expected_pages = dict.fromkeys(
        [
            "page",
            "latin",
            "packed",
            "unknown-charset",
            "bare-deflate",
            "marked",
            "wide",
        ],
        PAGE_TEXT,
    )
    assert texts == expected_pages | {
        "plain": "<p>as is",
        "altered": "x",
        "long": "\n".join(["word"] * 200_000),
        "empty": "",
    }
    assert {name for name, warc_type in derived if warc_type == "metadata"} == {
        *texts,
        "image",
        "bad-gzip",
        "nested",
    }


def test_derived_records_are_linked_and_preserve_source_digests(derived):
    source = dict(parse_fields(RECORDS[0][0]))
    conversion, metadata = (
        dict(parse_fields(derived["page", warc_type].header))
        for warc_type in ("conversion", "metadata")
    )
    assert metadata["WARC-Concurrent-To"] == conversion["WARC-Record-ID"]
    for fields in (conversion, metadata):
        assert fields["WARC-Refers-To"] == source["WARC-Record-ID"]
        assert fields["WARC-Source-Block-Digest"] == source["WARC-Block-Digest"]
        assert fields["WARC-Source-Payload-Digest"] == source["WARC-Payload-Digest"]
        assert (fields["WARC-Date"], fields["WARC-Target-URI"]) == (
            source["WARC-Date"],
            source["WARC-Target-URI"],
        )
    for row in derived.values():
        fields = dict(parse_fields(row.header))
        assert (fields["WARC-Block-Digest"], int(fields["Content-Length"])) == (
            compute_digest(row.block),
            len(row.block),
        )
    assert len({row.record_id for row in derived.values()}) == len(derived)
    assert {name for (name, _), row in derived.items() if not row.source_verified} == {
        "altered"
    }
    assert compute_digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_metadata_preserves_all_source_headers(derived):
    envelope = json.loads(derived["page", "metadata"].block)["Envelope"]
    assert [": ".join(field) for field in envelope["WARC-Header-Metadata"]] == RECORDS[
        0
    ][0].split("\r\n")[1:]
    assert envelope["HTTP-Response-Metadata"] == {
        "Status-Line": "HTTP/1.1 200 OK",
        "Headers": [
            ["Content-Type", "text/html"],
            ["Set-Cookie", "a"],
            ["Set-Cookie", "b, c"],
        ],
    }
    assert envelope["HTML-Metadata"] == {
        "Title": "A & B",
        "Links": [{"tag": "a", "url": "/x?a=1&b"}],
    }


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    minimal_record = ("WARC/1.0\r\nwarc-type: Response", None)
    records_df = with_conflicting_columns(
        make_records_df(spark, [minimal_record, minimal_record, (None, b"x")]),
        "warc_type",
        "record_id",
    )
    result_df = derive_records(records_df)
    counts_df = (
        result_df.groupBy("warc_type", "record_id", "refers_to", "source_verified")
        .count()
        .drop("record_id")
    )
    assert collect_sorted_rows(counts_df) == [
        ("conversion", None, None, 2),
        ("metadata", None, None, 2),
    ]
    assert derive_records(records_df.limit(0)).count() == 0


def test_build_header_prevents_crlf_injection():
    assert "Forged" not in dict(
        parse_fields(build_header([("WARC-Target-URI", "a\r\nForged: yes")], b""))
    )
