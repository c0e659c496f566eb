"""Tests for landing and loading raw files. All files, including the corrupt ones, are synthetic."""

from pathlib import Path

import pytest

from tests.support import (
    SALES_HEADER,
    make_landed_file,
    collect_by_key,
    parse_utc,
    values,
    write_export,
    write_raw,
)
from tillhouse.quality.files import malformed_lines
from tillhouse.sources.export import land_export
from tillhouse.sources.lake import open_lake
from tillhouse.sources.raw import read_headers, read_lines

RUN_TIME = parse_utc("2026-02-01T02:00")
SMALL_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "1500"}


def test_landing_preserves_bytes_and_is_idempotent(spark, tmp_path):
    contents_by_path = {
        "transactions/date=2026-01-01/a b.csv": "\ufeffé,1\r\n",
        "transactions/empty.csv": "",
    }
    export_dir = write_export(
        tmp_path / "export",
        pos_files=[make_landed_file(*file) for file in contents_by_path.items()],
    )
    raw_dir = open_lake(spark, str(tmp_path / "a lake")).raw
    for _ in range(2):
        byte_counts = collect_by_key(
            land_export(export_dir, raw_dir), "file_path", "byte_count"
        )
        files = [path for path in Path(raw_dir.path).rglob("*") if path.is_file()]
        assert {
            str(path.relative_to(raw_dir.path)): path.read_bytes().decode()
            for path in files
        } == contents_by_path
        assert byte_counts == {
            path: len(text.encode()) for path, text in contents_by_path.items()
        }


def test_landing_rejects_path_traversal(lake, tmp_path):
    export_dir = write_export(
        tmp_path / "export",
        pos_files=[make_landed_file("transactions/../../escaped.csv", "text")],
    )
    with pytest.raises(Exception, match="leads out of the raw folder"):
        land_export(export_dir, lake.raw)
    assert not list(tmp_path.rglob("escaped.csv"))


def test_failed_landing_leaves_no_partial_files(lake, tmp_path):
    (lake.raw / "transactions/taken.csv").make_folder()
    export_dir = write_export(
        tmp_path / "export",
        pos_files=[make_landed_file("transactions/taken.csv", "text")],
    )
    with pytest.raises(Exception, match="taken.csv"):
        land_export(export_dir, lake.raw)
    assert not [path for path in Path(lake.raw.path).rglob("*") if path.is_file()]


EDGE_CASE_FILES = {
    "transactions/_under.csv": f"{SALES_HEADER}\nT1,S1,P1,1,2.5,0,,,C1",
    "transactions/.hidden/_both/.dot.csv": f"{SALES_HEADER}\nT2,S1,P1,2,2.5,0,,,C2",
    "transactions/_seen=1/return.csv": f"{SALES_HEADER}\r\nT3,S1,P1,3,2.5,0,,CA\rRD,C3\r\nT4\r\n",
    "transactions/wide.csv": f"\r\n{SALES_HEADER}\nT5,S1,P1,5,2.5,0,,,C5{',' * 21_000}",
    "transactions/quote.csv": f'{SALES_HEADER}\nT6,S1,"P1,6,2.5,0,,\0,C6',
}


def test_audits_parse_lines_and_cells_consistently_with_ingestion(lake):
    write_raw(lake, EDGE_CASE_FILES)
    line_counts = collect_by_key(
        read_headers(lake.raw, "transactions"), "file_path", "data_lines"
    )
    assert line_counts == dict(zip(EDGE_CASE_FILES, [1, 1, 2, 1, 1]))
    malformed_by_file = collect_by_key(
        malformed_lines(read_lines(lake.raw, "transactions")),
        "file_path",
        "line_no",
        "cell_count",
    )
    assert malformed_by_file == {
        "transactions/_seen=1/return.csv": (3, 1),
        "transactions/wide.csv": (3, 21_009),
    }
