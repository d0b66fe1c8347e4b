from __future__ import annotations

import hashlib
import io
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import PythonException

from moodstream.execution import create_local_df
from moodstream.llm import queries, warc
from tests.llm import made_up

SCHEMA = "page_id long, url string, html string"
DICTIONARY_FRAME_MAGIC = bytes.fromhex("5d2a4d18")


def make_page(seed):
    """Return a synthetic HTML page that consists mostly of boilerplate shared by all pages."""
    menu = "".join(
        f'<li><a href="/{word}">{word}</a></li>' for word in made_up.words(0, 40)
    )
    return f"<html><body><ul>{menu}</ul><p>{made_up.generate_text(seed, 30)}</p></body></html>"


def write(spark, tmp_path, rows, **options):
    pages = made_up.with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA).repartition(3)
    )
    warc.write_archives(
        pages,
        str(tmp_path / "warc"),
        datetime(2024, 3, 1, tzinfo=timezone.utc),
        **options,
    )
    return sorted((tmp_path / "warc").glob("*.warc.zst"))


def compress_records(records):
    archive = io.BytesIO()
    assert warc.compress_records(records, archive) == len(records)
    return archive.getvalue()


def decompress_records(content):
    return [record for _, record in warc.decompress_records(io.BytesIO(content))]


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    htmls = [make_page(i % 40) for i in range(60)]
    htmls += [
        at_threshold,
        at_threshold,
        below_threshold,
        below_threshold,
        None,
        "",
        "\r\n\r\nWARC/1.1",
    ]
    rows = [
        (i, f"http://example.com/{i}", html)
        for i, html in enumerate([*htmls, make_page(1) * 2000])
    ]
    rows += [rows[0], rows[45], (None, "http://example.com/none", make_page(2))]
    rows += [(900, None, "a"), (901, "http://e/a b\r\nX: é", "b")]
    assert len(write(spark, tmp_path, rows, archive_bytes=1_000_000)) > 1

    def build_expected_record(page_id, _, html):
        payload = (html or "").encode()
        first_id = min(
            (
                key
                for key, _, other_html in rows
                if other_html == html and key is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 100 and page_id is not None and first_id < page_id
        metadata = page_id, len(payload), hashlib.sha256(payload).hexdigest()
        return (
            (*metadata, "revisit", first_id, None)
            if is_revisit
            else (*metadata, "response", None, payload)
        )

    records = warc.read_archives(spark, str(tmp_path / "warc"))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    actual = records.select(*columns).collect()
    assert made_up.to_sorted_tuples(actual) == made_up.to_sorted_tuples(
        build_expected_record(*row) for row in rows
    )
    urls = dict(records.select("page_id", "url").collect())
    assert (urls[3], urls[900], urls[901]) == (
        "http://example.com/3",
        "about:blank",
        "http://e/a%20b%0D%0AX:%20%C3%A9",
    )


def test_record_is_readable_by_offset_with_archive_dictionary(spark, tmp_path):
    (file,) = write(
        spark,
        tmp_path,
        [(i, f"http://example.com/{i}", make_page(i)) for i in range(300)],
    )
    content = file.read_bytes()
    assert content[:4] == DICTIONARY_FRAME_MAGIC
    frame = content[8 : 8 + int.from_bytes(content[4:8], "little")]
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(frame))
    offset = (
        warc.read_archives(spark, str(file.parent))
        .filter("page_id = 17")
        .first()
        .offset
    )
    record = (
        zstandard.ZstdDecompressor(dictionary)
        .decompressobj()
        .decompress(content[offset:])
    )
    assert record.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and record.endswith(f"{make_page(17)}\r\n\r\n".encode())
    assert b"WARC-Date: 2024-03-01T00:00:00Z\r\n" in record

    size_without_dictionary = sum(
        len(zstandard.compress(raw_record))
        for raw_record in decompress_records(content)
    )
    assert len(content) < 0.6 * size_without_dictionary


def test_detects_corrupt_archives():
    # The archives are deliberately corrupted.
    content = compress_records([make_page(1).encode()])
    with pytest.raises(ValueError, match="ends inside"):
        decompress_records(content[:-5])
    with pytest.raises(zstandard.ZstdError):
        decompress_records(content[:-1] + bytes([content[-1] ^ 1]))


@pytest.mark.parametrize("n_records", [1, 7, 8, 9, 50])
def test_small_archive_of_identical_records_round_trips(n_records):
    records = [b"WARC/1.1\r\n" + b"x" * 300] * n_records
    assert decompress_records(
        compress_records(records)
    ) == records and compress_records(records).startswith(DICTIONARY_FRAME_MAGIC)


def test_archives_with_few_records_start_with_dictionary_frame(spark, tmp_path):
    rows = [(i, None, make_page(i) * 800) for i in range(3)] + [(3, None, None)]
    files = write(spark, tmp_path / "a b%é", rows, archive_bytes=300_000)
    assert len(files) > 1 and {file.read_bytes()[:4] for file in files} == {
        DICTIONARY_FRAME_MAGIC
    }
    assert warc.read_archives(spark, str(files[0].parent)).count() == 4


def test_incomplete_write_cannot_be_read_or_overwritten(spark, tmp_path, full_disk):
    with full_disk(warc.ARTEFACT_KIND.encode()), pytest.raises(
        OSError, match="No space"
    ):
        write(
            spark,
            tmp_path,
            [(i, None, make_page(i)) for i in range(40)],
            archive_bytes=20_000,
        )
    assert list((tmp_path / "warc").glob("*.warc.zst"))
    with pytest.raises(ValueError, match="no saved complete set"):
        warc.read_archives(spark, str(tmp_path / "warc"))
    with pytest.raises(FileExistsError):
        write(spark, tmp_path, [])


def test_read_fails_on_missing_records_or_files(spark, tmp_path):
    # Deliberately truncate the archive at a record boundary, then delete it.
    (file,) = write(spark, tmp_path, [(i, None, make_page(i)) for i in range(10)])
    records = warc.read_archives(spark, str(file.parent))
    file.write_bytes(file.read_bytes()[: max(row.offset for row in records.collect())])
    with pytest.raises(PythonException, match="number of records"):
        records.count()
    file.unlink()
    with pytest.raises(PythonException, match="FileNotFoundError"):
        records.count()


def test_empty_input_produces_no_records(spark, tmp_path):
    write(spark, tmp_path, [])
    assert warc.read_archives(spark, str(tmp_path / "warc")).collect() == []


def test_archives_all_stored_pages(spark, data_dir):
    pages = queries.read_table(spark, data_dir, "pages").collect()
    actual = (
        queries.archive_pages(spark, data_dir)
        .select("page_id", "payload_digest")
        .collect()
    )
    assert sorted(actual) == sorted(
        (row.page_id, hashlib.sha256(row.html.encode()).hexdigest()) for row in pages
    )
