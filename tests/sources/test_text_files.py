"""Tests for the raw zone, TSV files and seeds. All file contents are synthetic."""

import hashlib
import itertools
from datetime import date

import pytest

from tallyhouse.sources.raw_zone import publish_files, read_raw_files
from tallyhouse.sources.tables import read_seed
from tallyhouse.sources.tsv import read_tsv, write_tsv
from tests.support import assert_rows

FILE_SCHEMA = "object_key string, file_text string"


def test_files_are_published_byte_for_byte_and_overwrite_existing_files(
    frame, tmp_path
):
    publish_files(
        frame(FILE_SCHEMA, [("feed/a.csv", "older and longer")]), str(tmp_path)
    )
    text_by_key = {
        "feed/a.csv": "\ufeffé\r\n",
        "feed/empty.csv": "",
        "other/b +%20.csv": "b",
    }
    report_df = publish_files(
        frame(FILE_SCHEMA, list(text_by_key.items())), str(tmp_path)
    )

    expected = {key: text.encode() for key, text in text_by_key.items()}
    written_paths = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(tmp_path)): path.read_bytes() for path in written_paths
    } == expected
    assert_rows(
        report_df,
        [(k, len(b), hashlib.md5(b).hexdigest()) for k, b in expected.items()],
    )


def test_rejects_path_traversal_in_object_key(frame, tmp_path):
    with pytest.raises(Exception, match="not a plain relative path"):
        publish_files(frame(FILE_SCHEMA, [("../a.csv", "a")]), str(tmp_path / "raw"))
    assert not (tmp_path / "a.csv").exists()


def test_raw_files_are_read_with_object_keys(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "a +%20.csv").write_text("x\ny")
    (tmp_path / "feed" / "notes.txt").write_text("z")
    files_df = read_raw_files(spark, str(tmp_path), ["feed", "absent"])
    assert_rows(
        files_df.select("object_key", "file_text"), [("feed/a +%20.csv", "x\ny")]
    )
    assert read_raw_files(spark, str(tmp_path), ["absent"]).dtypes == files_df.dtypes


def test_tsv_round_trip_preserves_special_characters_and_nulls(spark, frame, tmp_path):
    chars = ["\\", "N", "t", "\t", "\n", "\r", '"', " "]
    texts = ["".join(s) for n in range(4) for s in itertools.product(chars, repeat=n)]
    rows = [(text, n, text) for n, text in enumerate(texts)] + [(None, None, None)]
    df = frame("first string, n int, last string", rows)
    write_tsv(df, f"{tmp_path}/files")
    assert_rows(read_tsv(spark, f"{tmp_path}/files", df.schema), rows)


def test_read_tsv_fails_on_line_with_missing_fields(spark, frame, tmp_path):
    (tmp_path / "part.tsv").write_text("1\n")
    with pytest.raises(Exception, match="expected 2 tab-separated fields"):
        read_tsv(spark, str(tmp_path), frame("a int, b int", []).schema).collect()


def test_read_seed_enforces_declared_schema(spark, tmp_path):
    path = tmp_path / "seed.csv"
    path.write_text(
        '\ufeffday,note\n2022-09-11,"a ""b"""\n2022-09-12,\n', encoding="utf-8"
    )
    assert_rows(
        read_seed(spark, str(path), "day date, note string"),
        [(date(2022, 9, 11), 'a "b"'), (date(2022, 9, 12), None)],
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_seed(spark, str(path), "day int, note string").collect()
