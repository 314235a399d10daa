import pytest
from pyspark.errors import AnalysisException

from filmstrata.llm.cli import main
from filmstrata.llm.tables import read_documents
from filmstrata.llm.warc import build_header, header_field, read_warc, write_warc
from tests.support import frame, collect_sorted_rows


def test_query_writes_output_and_refuses_to_overwrite(spark, data_dir, tmp_path):
    args = ["document_fingerprints", "--input", data_dir, "--output", f"{tmp_path}/out"]
    main(args)
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_sorted_rows(output_df, "doc_id") == collect_sorted_rows(
        read_documents(spark, data_dir), "doc_id"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)


def test_derive_converts_warc_to_linked_wat_and_wet_files(spark, tmp_path):
    # Synthetic WARC response record.
    block = b"HTTP/1.1 200 OK\r\n\r\n<p>Hello"
    header = build_header(
        [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:test:1>")], block
    )
    write_warc(
        frame(spark, "header string, block binary", [(header, block)]),
        f"{tmp_path}/crawl",
    )
    main(["derive", "--input", f"{tmp_path}/crawl", "--output", f"{tmp_path}/derived"])

    def read_derived_records(subdir, link_field):
        fields = map(header_field, ("WARC-Type", "WARC-Refers-To", link_field))
        return collect_sorted_rows(
            read_warc(spark, f"{tmp_path}/derived/{subdir}")
            .filter("intact")
            .select(*fields, "block")
        )

    [conversion], [metadata] = read_derived_records(
        "wet", "WARC-Record-ID"
    ), read_derived_records("wat", "WARC-Concurrent-To")
    assert conversion == ("conversion", "<urn:test:1>", metadata[2], b"Hello")
    assert metadata[:2] == ("metadata", "<urn:test:1>")
