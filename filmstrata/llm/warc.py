"""Read and write web archives in the WARC format (ISO 28500) on any file system that Spark supports.

Each record is a (header, block) row. The header is the verbatim text from the version line through the last
field, and the block is the bytes that follow it.
"""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.llm.tasks import Rows, map_rows, make_row_udf
from filmstrata.sources import folders

Fields = list[tuple[str, str]]

# Maximum Content-Length for reassembling a block that contains embedded records. Larger values are treated
# as corrupt, since trusting them could load the rest of the file into memory.
MAX_JOINED_BYTES = 2**27

_EXTENSIONS = {"gzip": "warc.gz", "none": "warc"}
_BLANK_LINE = b"\r\n\r\n"
_VERSION_START = b"WARC/1."
_RECORD_DELIMITER = _BLANK_LINE + _VERSION_START
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})[ \t]*(?:\r|\Z)", re.IGNORECASE
)
_RECORD_SCHEMA = "warc_file string, header string, block binary, intact boolean"


def parse_fields(header: str) -> Fields:
    """Parse the (name, value) pairs after the first line of a WARC or HTTP header, keeping order and duplicates."""
    lines = (
        line.partition(":")
        for line in _LINE_FOLD_PATTERN.sub(" ", header).split("\n")[1:]
    )
    return [(name.strip(), value.strip()) for name, colon, value in lines if colon]


def header_field(name: str) -> Column:
    """Extract the first value of the named field from the `header` column, or null if it is missing."""
    return F.nullif(
        F.regexp_extract("header", rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def compute_digest(content: bytes) -> str:
    """Return the digest in the conventional WARC format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def matches_digest(content: bytes, expected_digest: str | None) -> bool | None:
    """Verify content against a base32 or hex digest. Return None if the algorithm is missing or unknown."""
    algorithm, _, value = (expected_digest or "").partition(":")
    with suppress(ValueError, TypeError):
        digest = hashlib.new(algorithm.replace("-", "").lower(), content).digest()
        return value.upper().rstrip("=") in (
            digest.hex().upper(),
            base64.b32encode(digest).decode().rstrip("="),
        )
    return None


def build_header(fields: Iterable[tuple[str, str | None]], block: bytes) -> str:
    """Build a header from the non-null fields plus the block's digest and length. Line breaks are escaped."""
    all_fields = [
        *fields,
        ("WARC-Block-Digest", compute_digest(block)),
        ("Content-Length", len(block)),
    ]
    lines = (f"{name}: {value}" for name, value in all_fields if value is not None)
    return "\r\n".join(
        [
            "WARC/1.1",
            *(line.replace("\r", "%0D").replace("\n", "%0A") for line in lines),
        ]
    )


def _gzip_line(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the writer restores as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size. From 16 MiB on that byte is
    nonzero, so an empty member is appended.
    """
    member = gzip.compress(record + _BLANK_LINE, compresslevel=6, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def write_warc(records: DataFrame, output_dir: str, compression: str = "gzip") -> None:
    """Write records to a new directory, as one `.warc.gz` file per task, or `.warc` if `compression` is "none".

    Each record is a separate gzip member, which archive tools require for random access. Null blocks are written
    as empty, and rows with a null header are skipped. Spark's text writer passes bytes through unchanged, and its
    commit protocol prevents duplicate files on task retries.
    """
    if compression not in _EXTENSIONS:
        raise ValueError(f"compression must be one of {', '.join(_EXTENSIONS)}")
    block = F.coalesce(F.col("block").cast("binary"), F.lit(b""))
    line = F.concat(F.col("header").cast("binary"), F.lit(_BLANK_LINE), block)
    line_sep = _BLANK_LINE.decode()
    if compression == "gzip":
        line = make_row_udf(_gzip_line, "binary")(line)
        line_sep = "\0"
    records.filter(F.isnotnull("header")).select(line.cast("string")).write.text(
        output_dir, "none", line_sep
    )
    for name in folders.list_names(records.sparkSession, output_dir):
        warc_name = name.removesuffix("txt") + _EXTENSIONS[compression]
        folders.rename(
            records.sparkSession, f"{output_dir}/{name}", f"{output_dir}/{warc_name}"
        )


def _assemble_records(pieces: Iterator[bytes]) -> Iterator[tuple[str, bytes, bool]]:
    """Yield (header, block, intact) records from the delimited fragments of a file.

    A block that was split at an embedded record is reassembled. If the result does not match its
    Content-Length, the block is treated as corrupt and the following fragments are parsed as separate records.
    """
    pushback: list[bytes] = []

    def next_fragment() -> bytes | None:
        return pushback.pop() if pushback else next(pieces, None)

    for fragment in iter(next_fragment, None):
        header, _, block = fragment.partition(_BLANK_LINE)
        if header[:1].isdigit() and header[1:3] == b"\r\n":
            header = _VERSION_START + header
        length_match = (
            _CONTENT_LENGTH_PATTERN.search(header)
            if header.startswith(_VERSION_START)
            else None
        )
        if not length_match:
            yield "", fragment, False
            continue
        content_length = int(length_match[1])
        parts = [block]
        size = len(block)
        while (
            size < content_length <= MAX_JOINED_BYTES
            and (continuation := next_fragment()) is not None
        ):
            parts.append(continuation)
            size += len(_RECORD_DELIMITER) + len(continuation)
        assembled = _RECORD_DELIMITER.join(parts)
        intact = size >= content_length and not assembled[content_length:].strip(
            b"\r\n"
        )
        if not intact:
            pushback += reversed(parts[1:])
        yield header.decode(errors="replace"), (
            assembled[:content_length] if intact else block
        ), intact


def _parse_records(pieces: Rows) -> Rows:
    for path, file_rows in groupby(pieces, key=itemgetter(1)):
        yield from (
            (path, *record)
            for record in _assemble_records(map(itemgetter(0), file_rows))
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read uncompressed or gzipped WARC files into (warc_file, header, block, intact) rows.

    Files are streamed and split at record boundaries, so a task holds a batch of records rather than a whole file.
    Large uncompressed files are split across tasks. No data is dropped: `intact` is false for records that do not
    match their Content-Length, and for bytes outside any record, which get an empty header. This includes fragments
    of a record that embeds another, if it exceeds `MAX_JOINED_BYTES` or an input split ends at the embedded record.
    """
    fragments = spark.read.text(path, lineSep=_RECORD_DELIMITER.decode())
    return map_rows(
        fragments.select(F.col("value").cast("binary"), "_metadata.file_path"),
        _parse_records,
        _RECORD_SCHEMA,
    )
