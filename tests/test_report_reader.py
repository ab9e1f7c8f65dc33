"""Reading report CSV files: the preamble, quoted newlines, report order and
files whose headers differ, on small files written here (the campaign rows are
made up for the test)."""

from __future__ import annotations

import pytest

from campaignkit.sources import report

PREAMBLE = "All Campaign Summary\nReport run: test\n\nScope: all markets\nGenerated\n"


def _write(folder, name, header, rows):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [",".join(header)] + [",".join(r) for r in rows]
    path.write_text(PREAMBLE + "\n".join(lines) + "\n", encoding="utf-8")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    required = ["Campaign Id", "Campaign"]
    _write(tmp_path, "a/one.csv", ["Campaign Id", "Campaign"], [["1", "alpha"], ["2", '"multi\nline"']])
    _write(tmp_path, "b/two.csv", ["Campaign", "Extra Col", "Campaign Id"], [["beta", "x", "3"]])
    df = report.read_report(spark, str(tmp_path), required=required)
    assert df.columns == ["report_file", "row_ord", "campaign_id", "campaign", "extra_col"]
    assert _rows(df) == [("a/one.csv", 1, "1", "alpha", None), ("a/one.csv", 2, "2", "multi\nline", None),
                         ("b/two.csv", 1, "3", "beta", "x")]


def test_same_header_in_every_file(spark, tmp_path):
    required = ["Campaign Id", "Campaign"]
    for i in range(3):
        _write(tmp_path, f"r{i}.csv", required, [[str(i), "n"], [str(i), '""'], [str(i), ""]])
    df = report.read_report(spark, str(tmp_path), required=required)
    assert df.columns == ["report_file", "row_ord", "campaign_id", "campaign"]
    got = _rows(df)
    assert len(got) == 9
    # A quoted empty field is '', an empty unquoted field is NULL.
    assert got[:3] == [("r0.csv", 1, "0", "n"), ("r0.csv", 2, "0", ""), ("r0.csv", 3, "0", None)]


def test_file_without_header_fails(spark, tmp_path):
    required = ["Campaign Id", "Campaign"]
    _write(tmp_path, "good.csv", required, [["1", "a"]])
    _write(tmp_path, "bad.csv", ["Id", "Name"], [["2", "b"]])
    with pytest.raises(Exception, match="without the expected header"):
        report.read_report(spark, str(tmp_path), required=required).collect()


def test_preamble_line_naming_the_columns_is_not_the_header(spark, tmp_path):
    required = ["Campaign Id", "Campaign"]
    path = tmp_path / "r.csv"
    path.write_text('Columns: Campaign Id, Campaign\nCampaign Id,Campaign\n"Campaign Id","Campaign"\r\n7,"a, b"\r\n', encoding="utf-8")
    df = report.read_report(spark, str(tmp_path), required=required, preamble_lines=2)
    assert _rows(df) == [("r.csv", 1, "7", "a, b")]


def test_header_line_and_rest_of_a_file():
    assert report.split_report('"\nA,"b, c"\r\n1,2\n', 1) == (["A", "b, c"], "1,2\n")
    assert report.split_report("A,B", 0) == (["A", "B"], "") and report.split_report("A,B", 5) == ([], "") and report.split_report("", 0) == ([], "")


def test_no_column_is_lost(spark, tmp_path):
    required = ["Campaign Id"]
    _write(tmp_path, "r.csv", ["Category", "Campaign Id", "Category", "", "A B", "A/B", ""], [list("1234567")])
    df = report.read_report(spark, str(tmp_path), required=required)
    assert df.first().asDict() == {"report_file": "r.csv", "row_ord": 1, "campaign_id": "2", "a_b": "5", "a_b_1": "6", "category": "1",
                                   "category_1": "3", "unnamed_3": "4", "unnamed_6": "7"}


def test_quote_in_the_preamble_and_many_layouts(spark, tmp_path):
    for i in range(70):
        (tmp_path / f"r{i:02}.csv").write_text(f'note "\n"\n\nCampaign Id,Extra {i}\n{i},x\n', encoding="utf-8")
    df = report.read_report(spark, str(tmp_path), required=["Campaign Id"], preamble_lines=3)
    assert len(df.columns) == 73 and {r.campaign_id for r in df.collect()} == {str(i) for i in range(70)}


def test_record_wider_than_its_header_fails(spark, tmp_path):
    _write(tmp_path, "r.csv", ["Campaign Id"], [["1"], ["2", "lost"]])
    with pytest.raises(Exception, match="record 2 of r.csv has 2 fields"):
        report.read_report(spark, str(tmp_path), required=["Campaign Id"]).collect()
