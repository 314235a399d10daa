"""Read year files from a landing folder: single files, or folders of part files such as those the extract writes.

Files are listed first and opened only if their source matches the year file naming pattern. Small files, which may be
very numerous, are read once into a table of file contents. Other files are scanned line by line, in one pass, to find
the header and check that they can be loaded. Valid ones are then streamed through Spark's CSV reader, so no large file
has to fit in memory. Validation and parsing rules are defined in `year_files`.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.operators.skew import lookup_join
from filmstrata.schemas import FILM_FIELDS
from filmstrata.sources import folders, year_files
from filmstrata.sources.csv_files import read_cells
from filmstrata.sources.scratch import materialize

# A file with a line longer than this is treated as non-text and reported as unreadable.
MAX_LINE_BYTES = 2**27

# Uncompressed CSV files up to this size are read whole.
SMALL_FILE_BYTES = 2**20

_SKIP_FAILURES = {"ignoreCorruptFiles": True, "ignoreMissingFiles": True}

_LINE_OPTIONS = {
    "lineSep": "\n",
    **_SKIP_FAILURES,
    "mapreduce.input.linerecordreader.line.maxlength": MAX_LINE_BYTES,
}


def _decode_uri_path(uri: Column | str) -> Column:
    """Percent-decode a file URI, normalizing an empty authority (`scheme:///`) to `scheme:/`."""
    return F.url_decode(
        F.replace(
            F.regexp_replace(uri, r"^([\w+.-]+):///", "$1:/"), F.lit("+"), F.lit("%2B")
        )
    )


@contextmanager
def _small_file_scan_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune scans for small files; Spark defaults to one listing task per folder and a 4 MB file open cost."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 4
        * spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": 2**15,
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _with_source_path(files: DataFrame, folder: str) -> DataFrame:
    relative_path = F.substr(
        "file_path",
        F.lit(len(folders.qualify_path(files.sparkSession, folder).rstrip("/")) + 2),
    )
    parent = F.regexp_extract(relative_path, "^(.*)/", 1)
    return files.withColumn(
        "source_path",
        F.when(year_files.has_year_file_name(parent), parent).otherwise(relative_path),
    )


def _is_small_year_file() -> Column:
    """Match small year files on metadata only, so scans skip the rest unopened. Other extensions may be compressed."""
    is_small = F.col("file_path").endswith(year_files.NAME_SUFFIX) & (
        F.col("length") <= SMALL_FILE_BYTES
    )
    return year_files.has_year_file_name(F.col("source_path")) & is_small


def _scan_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return all files under a folder with size and source, and the small year files with `csv_text` if valid UTF-8.

    The scan omits empty files, so they are recovered from its file listing.
    """
    with _small_file_scan_settings(spark):
        raw_files = spark.read.format("binaryFile").load(
            folder, recursiveFileLookup=True, **_SKIP_FAILURES
        )
        scanned = raw_files.select(
            _decode_uri_path("_metadata.file_path"),
            "_metadata.file_size",
            F.col("content").cast("string"),
        )
        scanned = _with_source_path(
            scanned.toDF("file_path", "length", "csv_text"), folder
        )
        small_files = scanned.filter(_is_small_year_file()).withColumn(
            "csv_text", F.try_validate_utf8("csv_text")
        )
        uris = pa.table({"uri": pa.array(folders.input_files(raw_files), pa.string())})
        listed = spark.createDataFrame(uris).select(
            _decode_uri_path("uri").alias("file_path")
        )
        files = listed.join(
            scanned.select("file_path", "length").hint("merge"), "file_path", "left"
        ).fillna(0)
        return materialize(
            _with_source_path(files, folder), "listed_files"
        ), materialize(small_files, "small_files")


def _as_year_files(small_files: DataFrame) -> DataFrame:
    """Convert readable files to year file rows, with the source path in `file_path` and the original in `part_path`."""
    text = F.regexp_replace("csv_text", rf"\A{year_files.BYTE_ORDER_MARK}", "")
    readable = small_files.filter(F.isnotnull("csv_text")).withColumnRenamed(
        "file_path", "part_path"
    )
    return readable.withColumns({"file_path": F.col("source_path"), "csv_text": text})


def _validate_small_files(files: DataFrame, contents: DataFrame) -> DataFrame:
    """Return each file's source path and outcome. A non-empty file with no decoded text is unreadable."""
    validated = year_files.with_outcome(contents).select(
        F.col("part_path").alias("file_path"), "outcome"
    )
    fallback = F.when(F.col("length") == 0, "empty").otherwise("unreadable")
    return files.join(validated, "file_path", "left").select(
        "source_path", F.coalesce("outcome", fallback).alias("outcome")
    )


def _collect_escaped_paths(files: DataFrame) -> list[str]:
    return [
        folders.escape_glob(path) for (path,) in files.select("file_path").collect()
    ]


def _inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's header, line ending and validation outcome.

    The reader silently ignores failures, so a file is marked unreadable if the bytes read fall short of its size.
    """
    name_matches = year_files.has_year_file_name(F.col("source_path"))
    line, spark = F.col("value"), files.sparkSession
    lines = spark.read.options(**_LINE_OPTIONS).text(
        _collect_escaped_paths(files.filter(name_matches))
    )
    line_position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    )
    has_text = F.ltrim(line, F.lit(" \t\v\f\r")) != ""
    # Including collect_set makes Spark use hash aggregation; otherwise it would sort all lines.
    utf8_flags = F.collect_set(F.is_valid_utf8(line))
    file_stats = (
        lines.select(
            F.col("_metadata.file_path").alias("uri"),
            line,
            line_position.alias("place"),
        )
        .groupBy("uri")
        .agg(
            F.min_by(line, F.when(has_text, F.col("place"))).alias("first_line"),
            F.min_by(
                ~has_text, F.when(F.ltrim(line, F.lit("\r")) != "", F.col("place"))
            ).alias("padded"),
            F.sum(F.octet_length(line) + 1).alias("bytes_read"),
            F.sum(year_files.count_quotes(line)).alias("quotes"),
            F.array_min(utf8_flags).alias("is_text"),
        )
        .withColumn("file_path", _decode_uri_path("uri"))
    )
    is_partial_read = F.zeroifnull("bytes_read") + len(
        year_files.BYTE_ORDER_MARK.encode()
    ) < F.col("length")
    outcome = year_files.outcome(
        name_matches,
        F.isnull("first_line"),
        F.col("quotes"),
        is_partial_read | ~F.col("is_text"),
    )
    return (
        files.join(file_stats, "file_path", "left")
        .withColumn("header", year_files.parse_header(F.col("first_line")))
        .withColumn(
            "line_end",
            F.when(F.col("first_line").endswith("\r"), "\r\n").otherwise("\n"),
        )
        .select(
            "source_path",
            "file_path",
            "uri",
            "header",
            "padded",
            "line_end",
            outcome.alias("outcome"),
        )
    )


class LandingFolder:
    """The sources found recursively under a folder. Marker and checksum files are excluded."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        files, small_files = _scan_folder(spark, folder)
        self._texts = _as_year_files(small_files)
        self._files = materialize(
            _inspect_files(files.filter(~_is_small_year_file())), "landed_files"
        )
        small_file_outcomes = _validate_small_files(
            files.filter(_is_small_year_file()), self._texts
        )
        precedence = F.lit(
            [
                "ignored",
                "unreadable",
                "no_adult_column",
                "open_quote",
                year_files.LOADED,
                "empty",
            ]
        )
        source_outcome = F.min_by(
            "outcome", F.array_position(precedence, F.col("outcome"))
        )
        file_outcomes = small_file_outcomes.unionByName(
            self._files.select(small_file_outcomes.columns)
        )
        self._outcomes = materialize(
            file_outcomes.groupBy("source_path").agg(source_outcome.alias("outcome")),
            "outcomes",
        )

    def outcomes(self) -> DataFrame:
        """Return each `source_path`, relative to the folder, with its `outcome`: 'loaded' or the skip reason.

        A folder of part files is loaded all-or-nothing, but an empty part does not prevent loading the others.
        """
        return self._outcomes

    def records(self) -> DataFrame:
        """Return the records of the loaded sources: `source_path`, the 16 typed film fields and `malformed`."""
        loaded = self._outcomes.filter(F.col("outcome") == year_files.LOADED)
        skipped = self._outcomes.filter(F.col("outcome") != year_files.LOADED).select(
            "source_path"
        )
        contents = lookup_join(
            self._texts,
            skipped,
            ["source_path"],
            spread_by=["part_path"],
            how="anti",
            row_bytes=256,
        )
        parsed = year_files.parse_records(contents, carry=["source_path"]).drop(
            "record_no", "record"
        )
        return parsed.unionByName(self._streamed_records(loaded))

    def _streamed_records(self, loaded_sources: DataFrame) -> DataFrame:
        files = self._files.join(loaded_sources, ["source_path", "outcome"])
        files = materialize(
            files.withColumn("width", F.size("header")), "loadable_files"
        )
        file_groups = files.groupBy("width", "line_end").agg(
            F.collect_list("file_path")
        ).collect() or [(1, "\n", [])]
        group_dfs = (
            read_cells(self.spark, paths, width, line_end)
            for width, line_end, paths in file_groups
        )
        cells = reduce(DataFrame.union, group_dfs).withColumnRenamed("file_path", "uri")
        layouts = files.withColumn("places", year_files.field_positions())
        joined = lookup_join(
            cells, layouts, ["uri"], spread_by=["cells"], row_bytes=1024
        )
        # The CSV reader treats a leading whitespace-only line as the header, and the real header as a record.
        joined = joined.filter(~F.col("padded") | (F.col("cells") != F.col("header")))
        return year_files.with_film_fields(joined, F.col("ragged")).select(
            "source_path", *FILM_FIELDS, "malformed"
        )
