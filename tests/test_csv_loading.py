"""Tests for loading CSV files by the column names in each header. All test files are synthetic."""

import json

import pytest

from clumpwise import songs
from clumpwise.plans.csv_loading import CsvExport, run_export_merge, run_typed_load
from clumpwise.sources import csv_lines
from clumpwise.sources.tables import read_table
from tests.support.compare import assert_rows

COLUMN_TYPES = {"id": "bigint", "item_name": "string", "price": "double"}


def write_files(directory, files):
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def test_typed_load_infers_schema_and_skips_malformed_records(spark, tmp_path):
    text = "name,size,price,gap\na,1,2,NA\nb, -3 ,2.5,\nname,size,price,gap\nc,short\nd,1,2,3,more"
    lines_df = csv_lines.read_lines(
        spark, write_files(tmp_path / "in", {"a.csv": text})
    )
    run_typed_load(lines_df, str(tmp_path))
    loaded_df = read_table(spark, str(tmp_path), "typed_records")
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
    ]
    assert_rows(loaded_df, [("a", 1, 2.0, None), ("b", -3, 2.5, None)])
    assert json.loads((tmp_path / "load_counts.json").read_text()) == {
        "loaded": 2,
        "skipped": 2,
    }


def test_typed_load_reads_quoted_spaced_and_reordered_headers(spark, tmp_path):
    header = 'item name;"unit;price";no.;'
    files = {"a.csv": f"{header}\nnail;0.5;1;x", "b.csv": f"\n{header}\nbolt;2;2;y"}
    files["old/a.csv"] = 'No.;"unit;price";ITEM_NAME\n3;7;nut'
    lines_df = csv_lines.read_lines(spark, write_files(tmp_path / "in", files))
    run_typed_load(lines_df, str(tmp_path), ";")
    loaded_df = read_table(spark, str(tmp_path), "typed_records")
    assert loaded_df.columns == ["item name", "unit;price", "no.", "_c3"]
    assert_rows(
        loaded_df, [("nail", 0.5, 1, "x"), ("bolt", 2.0, 2, "y"), ("nut", 7.0, 3, None)]
    )


def test_typed_load_raises_when_all_records_are_malformed(spark, tmp_path):
    lines_df = csv_lines.read_lines(
        spark, write_files(tmp_path / "in", {"a.csv": "a,b\n1;2\n3;4"})
    )
    with pytest.raises(ValueError, match="none of the 2 records"):
        run_typed_load(lines_df, str(tmp_path))


def test_song_columns_are_resolved_by_name_and_alias(spark, tmp_path):
    text = 'mode\tkey\tTrack Name\n1\t5\t" a, ""b"" "\nmode\tkey\tTrack Name\n0\t7'
    lines_df = csv_lines.read_lines(spark, write_files(tmp_path, {"a.tsv": text}))
    normalized_df = csv_lines.normalize_lines(
        lines_df, songs.COLUMNS, "\t", songs.ALIASES
    )
    records_df = csv_lines.parse_records(normalized_df, songs.COLUMNS)
    expected = [(' a, "b" ', "5", "1", None, True), (None, "7", "0", None, False)]
    columns = "track_name", "music_key", "music_mode", "tempo", "is_whole"
    assert_rows(records_df.select(*columns), expected)


def test_export_merge_combines_records_and_reports_header_mismatches(spark, tmp_path):
    comma_files = {
        "a.csv": 'id,item_name,price\n1,"two\nlines, ""q"" \\",0.1\n2,NA,NaN\n',
        "none.csv": "",
    }
    semicolon_files = {
        "a.csv": '\ufeff"COST";"ITEM NAME";ID\r\n1e-300; null ;3\r\n',
        "b.csv": "note;id\nx;4",
    }
    exports = {
        "one": CsvExport(write_files(tmp_path / "one", comma_files)),
        "two": CsvExport(write_files(tmp_path / "two", semicolon_files), ";"),
    }
    merged_df = run_export_merge(
        spark, exports, COLUMN_TYPES, str(tmp_path), {"cost": "price"}
    )
    expected = [("one", 1, 'two\nlines, "q" \\', 0.1), ("one", 2, "NA", None)]
    assert_rows(
        merged_df, [*expected, ("two", 3, " null ", 1e-300), ("two", 4, None, None)]
    )
    report_df = read_table(spark, str(tmp_path), "header_report").filter(
        "size(absent) > 0"
    )
    assert_rows(report_df, [("two", "note;id", ["item_name", "price"], ["note"])])


def test_export_merge_rejects_export_with_no_known_columns(spark, tmp_path):
    export = CsvExport(write_files(tmp_path / "in", {"a.csv": "id;price\n1;2"}))
    with pytest.raises(ValueError, match="names none of the columns"):
        run_export_merge(
            spark, {"wrong delimiter": export}, COLUMN_TYPES, str(tmp_path)
        )
