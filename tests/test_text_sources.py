"""Tests for reading text files and folders."""

import pytest
from py4j.protocol import Py4JJavaError

from pairsift.sources.text import (
    read_keyed_csv,
    read_named_files,
    read_text_file,
    read_text_folder,
)
from tests.support import to_multiset, write_text_files


def test_source_file_name_handles_shards_and_special_characters(spark, tmp_path):
    folder = write_text_files(
        tmp_path / "in put",
        {
            "a+b 5%.txt": ["", " x\t"],
            "big.csv/part-0": ["1"],
            "big.csv/deep/part-1": ["2"],
            "_hidden": ["no"],
        },
    )
    expected = [
        ("a+b 5%.txt", ""),
        ("a+b 5%.txt", " x\t"),
        ("big.csv", "1"),
        ("big.csv", "2"),
    ]
    assert to_multiset(read_text_folder(spark, folder)) == to_multiset(expected)
    assert to_multiset(
        read_named_files(spark, folder, ["big.csv", "absent.csv"])
    ) == to_multiset(expected[2:])
    with pytest.raises(FileNotFoundError):
        read_named_files(spark, str(tmp_path / "mistyped"), ["big.csv"])


def test_line_order_is_preserved_across_splits_and_shards(spark, tmp_path):
    lines = [f"line {number}" for number in range(3000)]
    folder = write_text_files(tmp_path, {"part-0": lines[:100], "part-1": lines[100:]})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = read_text_file(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({row.place.file_block_start for row in rows}) > 5
    assert [row.line for row in sorted(rows, key=lambda row: row.place)] == lines


def test_invalid_utf8_bytes_become_replacement_characters(spark, tmp_path):
    # Synthetic input: a line that is not valid UTF-8.
    (tmp_path / "s1.txt").write_bytes(b"ab\xffcd\r\n")
    assert read_text_folder(spark, str(tmp_path)).collect() == [
        ("s1.txt", "ab\ufffdcd")
    ]


def test_keyed_csv_disables_quoting_and_fails_on_malformed_key(spark, tmp_path):
    write_text_files(
        tmp_path, {"good.csv": ['1,"Ann,1990'], "bad.csv": ["x1,Ann,1990"]}
    )
    schema = "id BIGINT, name STRING, byear INT"
    assert read_keyed_csv(spark, str(tmp_path / "good.csv"), schema).collect() == [
        (1, '"Ann', 1990)
    ]
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_keyed_csv(spark, str(tmp_path / "bad.csv"), schema).collect()
