import gzip
import hashlib
import json
import zipfile
from collections import Counter

import pytest
from pyspark.errors import PythonException

from tallydock.llm.corpus import read_table
from tallydock.llm.queries import archived_pages
from tallydock.llm.warc_records import parse_record
from tallydock.llm.web_archives import (
    find_packages,
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from tallydock.llm.zip_archives import InvalidArchiveError, ZipArchive
from tests.llm.support import (
    collect_row_counts,
    generate_text,
    run_reference_sql,
    write_corpus,
)
from tests.support import assert_tables_equal

LARGE, SMALL = "é" * 500, "x" * 999
DUPLICATE_PAGES = [(page_id, LARGE) for page_id in (1, 30, 30, None, 4)] + [
    (5, SMALL),
    (6, SMALL),
    (7, "\r\n\r\nWARC/1.1\r\n"),
]

# Synthetic record that mimics the output of a third-party WARC writer.
THIRD_PARTY_WARC_RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:x\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def write_third_party_package(path, compression=zipfile.ZIP_STORED):
    entries = (
        {
            "filename": "a.warc",
            "offset": str(n * len(THIRD_PARTY_WARC_RECORD)),
            "length": str(len(THIRD_PARTY_WARC_RECORD)),
        }
        for n in (0, 1)
    )
    index = b"".join(
        gzip.compress(f"urn:x 2024 {json.dumps(entry)}\n".encode()) for entry in entries
    )
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
        package.writestr("archive/a.warc", THIRD_PARTY_WARC_RECORD * 2, compression)
        package.writestr("pages/é.jsonl", "")
        package.comment = b"PK\x05\x06 only looks like the end of the directory"
    return str(path)


def test_records_match_reference_sql(spark, corpus):
    assert_tables_equal(
        archived_pages(spark, corpus), run_reference_sql(corpus, "archived_pages")
    )


def test_duplicates_of_at_least_1000_bytes_become_revisits_of_max_id(
    spark, as_if_large, tmp_path
):
    corpus_dir = write_corpus(tmp_path, DUPLICATE_PAGES)
    records = archived_pages(spark, corpus_dir).toArrow()
    assert_tables_equal(records, run_reference_sql(corpus_dir, "archived_pages"))
    assert Counter(records["refers_to"].to_pylist()) == {30: 4, None: 4}


def test_packages_are_valid_zip_files_and_round_trip_payloads(spark, tmp_path):
    rows = DUPLICATE_PAGES + [(100 + i, generate_text(i, 300)) for i in range(10)]
    pages_df = read_table(spark, write_corpus(tmp_path, rows), "pages")
    packages_df = write_packages(pages_df, f"{tmp_path}/out", package_bytes=4000)
    assert packages_df.count() > 2
    for path in (tmp_path / "out").glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
    records_df = resolve_revisits(read_records(read_index(packages_df)), "payload")
    assert collect_row_counts(
        records_df.selectExpr("bigint(page_id)", "string(payload)")
    ) == Counter(rows)


@pytest.mark.parametrize("zip64_from", [10, zipfile.ZIP64_LIMIT])
def test_reads_members_from_standard_and_zip64_central_directories(
    monkeypatch, tmp_path, zip64_from
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    with ZipArchive(write_third_party_package(tmp_path / "a.wacz")) as package:
        members = package.members()
        warc = members["archive/a.warc"]
        assert (
            package.read(package.data_offset(warc), warc.size)
            == package.open(warc).read()
            == THIRD_PARTY_WARC_RECORD * 2
        )
    assert "pages/é.jsonl" in members and (
        b"PK\x06\x06" in (tmp_path / "a.wacz").read_bytes()
    ) == (zip64_from == 10)


def test_reads_single_record_from_third_party_package(spark, tmp_path):
    write_third_party_package(tmp_path / "a b.wacz")
    last_entry_df = (
        read_index(find_packages(spark, str(tmp_path))).orderBy("offset").offset(1)
    )
    assert collect_row_counts(
        read_records(last_entry_df), "record_type", "url", "payload"
    ) == {("resource", "urn:x", b"hello"): 1}


def test_rejects_compressed_archive_member(spark, tmp_path):
    write_third_party_package(tmp_path / "a.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(PythonException, match="missing, compressed or shorter"):
        read_index(find_packages(spark, str(tmp_path)))


@pytest.mark.parametrize("kept", [0, 10, -60])
def test_rejects_truncated_package(tmp_path, kept):
    write_third_party_package(path := tmp_path / "a.wacz")
    path.write_bytes(path.read_bytes()[:kept])
    with pytest.raises(InvalidArchiveError), ZipArchive(str(path)) as package:
        package.members()


@pytest.mark.parametrize(
    "content",
    [
        b"",
        THIRD_PARTY_WARC_RECORD[:-6],
        gzip.compress(THIRD_PARTY_WARC_RECORD)[:-3],
        b"HTTP/1.1 200 OK\r\n\r\n",
    ],
)
def test_rejects_malformed_record(content):
    with pytest.raises(InvalidArchiveError):
        parse_record(content)
