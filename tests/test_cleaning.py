"""Column cleaning rules on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rosterlake.functions import cleaning as C

NBSP, IDEO_SPACE = chr(0xA0), chr(0x3000)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_strip_and_blank(spark):
    values = [f"{NBSP} ab\t", f"x{IDEO_SPACE}", "   ", "", None, "a b"]
    assert one_column(spark, values, C.strip_ws) == ["ab", "x", "", "", None, "a b"]
    assert one_column(spark, values, C.clean_text) == ["ab", "x", None, None, None, "a b"]


def test_day_first_dates(spark):
    values = ["05/03/2020", "5/3/2020", "05/03/2020 00:00", "05/03/2020 13:45:10", "2020-03-05", "05-03-20", "05-03-51",
              "05.03.2020", " 05/03/2020 ", "31/02/2020", "2020-3-05", "05/03/20", "05/03/2020 0:00", "abc", "", None]
    got = one_column(spark, values, C.parse_day_first_date)
    d = dt.date
    assert got == [d(2020, 3, 5), d(2020, 3, 5), d(2020, 3, 5), d(2020, 3, 5), d(2020, 3, 5), d(2020, 3, 5), d(1951, 3, 5),
                   d(2020, 3, 5), d(2020, 3, 5), None, None, None, None, None, None, None]


def test_strict_salary(spark):
    values = ["1.234,56", "1234,56", "1234.56", "€ 1.178,29", "-", "N/A", "1,2,3", "", None, " 950 ", "-12,5"]
    assert one_column(spark, values, C.parse_salary_strict) == [1234.56, 1234.56, 123456.0, None, None, None, None, None,
                                                               None, 950.0, -12.5]


def test_lenient_money(spark):
    values = ["€ 1.178,29", "1.200 EUR", "-12,5", "1,2,3", "N/A", "1234.56", "nan", "NONE", "-", "", None, f"1{NBSP}200,5"]
    assert one_column(spark, values, C.parse_money_lenient) == [1178.29, 1200.0, -12.5, None, None, 123456.0, None, None,
                                                               None, None, None, 1200.5]


def test_grade(spark):
    values = ["12,5", " 14 ", "99999", "A", "", None, "8"]
    assert one_column(spark, values, C.parse_grade) == [12.5, 14.0, 0.1, None, None, None, 8.0]


def test_whole_numbers(spark):
    values = ["34", "34.0", " 7 ", "34.5", "", None, "x", "0"]
    assert one_column(spark, values, C.parse_whole_number) == [34, 34, 7, None, None, None, None, 0]


def test_departure_categories(spark):
    values = ["Voluntary", "Non-voluntary", "INVOLUNTARY", "Retirement", "resignation - voluntary", None]
    assert one_column(spark, values, C.classify_departure) == [
        "Voluntary", "Voluntary", "Non-voluntary / Other", "Non-voluntary / Other", "Voluntary", "Other / Unknown"]


def test_pay_level_order(spark):
    values = ["8", " s ", "S", "12.0", "TBD", None]
    assert one_column(spark, values, C.ref_level_num) == [8.0, 14.5, 14.5, 12.0, None, None]


def test_header_normalisation(spark):
    values = [chr(0xFEFF) + "Registry Number", " Nominal Salary (€) ", "JobTitle"]
    assert one_column(spark, values, C.normalize_header) == ["registry_number", "nominal_salary_(€)", "jobtitle"]


def test_risk_band(spark):
    df = spark.createDataFrame([(0.1,), (0.3,), (0.59,), (0.6,), (None,)], "p double")
    assert [r[0] for r in df.select(C.risk_band("p")).collect()] == ["Low risk", "Medium risk", "Medium risk", "High risk", None]


def test_export_files_read_with_their_own_encoding_and_header(spark):
    from rosterlake.sources.csv import read_roster_export

    # Made-up export files: two UTF-8 files with different headers, and an undeclared Greek code page.
    files = spark.createDataFrame([
        (1, "utf-8", "Registry Number;Company;Nominal Salary (€)\r\n1;\"A; \"\"B\"\"\nC\";1.234,56\r\n\r\n2;;\r\n".encode()),
        (2, "utf-8-sig", b"\xef\xbb\xbf" + "Company;GRADE;registry_number;Other\n Beta ;12,5;7;x\nGamma\n".encode()),
        (3, None, "company;registry_number\nΔοκιμή ΑΕ;9\n".encode("windows-1253")),
    ], "file_id long, encoding string, content binary")
    aliases = spark.createDataFrame([(c, c) for c in ("registry_number", "company", "grade")], "raw_header string, canonical_name string")
    rows = read_roster_export(files, aliases).orderBy("file_id", "line_no").select("file_id", "line_no", "registry_number", "company", "nominal_salary", "grade")
    assert [tuple(r) for r in rows.collect()] == [
        (1, 2, "1", 'A; "B"\nC', "1.234,56", None), (1, 3, "2", None, None, None),
        (2, 2, "7", " Beta ", None, "12,5"), (2, 3, None, "Gamma", None, None), (3, 2, "9", "Δοκιμή ΑΕ", None, None)]


def test_csv_export_keeps_white_space(spark, tmp_path):
    from rosterlake.sources.tables import export_csv

    path = export_csv(spark.createDataFrame([(" 8 ", "x")], "level string, name string"), str(tmp_path / "out"))
    assert [r.value for r in spark.read.text(path).collect()][1] == " 8 ,x"


def test_text_is_stripped_once(spark, capsys):
    rows = spark.createDataFrame([(" a ",)], "s string").select(C.clean_text("s").alias("t"))
    rows.explain()
    assert capsys.readouterr().out.count("trim(") == 1
