"""Reading the extract: CSV by header name, declared types, cleansing."""

from pyspark.sql import functions as F

import pytest

from lodgestar.functions.dates import month_name
from lodgestar.sources.csv_files import HEADER_BYTES, header_names
from lodgestar.sources.extract import (EXTRACT_NAMES, StagingError, read_extract, stage_csv_files,
                                       stage_extract)
from tests.conftest import data_dir


def test_csv_round_trip_by_header_name(spark, tmp_path):
    parquet = read_extract(spark, f"{data_dir('odd')}/bookings.parquet")
    # Columns written in reverse order: the reader must map them by name.
    reordered = parquet.select(*reversed(EXTRACT_NAMES))
    path = str(tmp_path / "csv")
    (reordered.withColumn("extracted_at", F.date_format("extracted_at",
                                                        "yyyy-MM-dd'T'HH:mm:ss'Z'"))
     .write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("nullValue", "\\N").csv(path))
    back = read_extract(spark, path, fmt="csv", null_marker="\\N")
    assert back.columns == EXTRACT_NAMES
    assert back.exceptAll(parquet).count() == 0
    assert parquet.exceptAll(back).count() == 0


def test_unreadable_numbers_become_null(spark, tmp_path):
    # Made-up CSV lines: one clean, one with text in numeric columns.
    header = ",".join(["extract_file", "source_line", "lead_time", "adr", "children", "hotel"])
    lines = [header, "hb_x.csv,2,10,99.5,2,City Hotel", "hb_x.csv,3,ten,n/a,NA,City Hotel"]
    path = tmp_path / "extract.csv"
    path.write_text("\n".join(lines) + "\n")
    rows = {r.source_line: r for r in read_extract(spark, str(path), fmt="csv").collect()}
    assert (rows[2].lead_time, rows[2].adr) == (10, 99.5)
    assert (rows[3].lead_time, rows[3].adr) == (None, None)
    assert rows[3].arrival_date_year is None
    staged = {r.source_line: r for r in stage_extract(
        read_extract(spark, str(path), fmt="csv")).collect()}
    assert (staged[2].children, staged[3].children) == (2, 0)


def test_every_csv_file_is_read_by_its_own_header(spark, tmp_path):
    # Made-up files of one folder that name the same columns in different orders.
    (tmp_path / "a b.csv").write_text("extract_file,source_line,lead_time,adults\na,2,100,2\na,3,101,1\n")
    (tmp_path / "c.csv").write_text("adults,lead_time,source_line,extract_file\n2,100,2,c\n")
    found = {(r.extract_file, r.source_line, r.lead_time, r.adults)
             for r in read_extract(spark, str(tmp_path), fmt="csv").collect()}
    assert found == {("a", 2, 100, 2), ("a", 3, 101, 1), ("c", 2, 100, 2)}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_missing_values_are_null_whatever_ends_the_lines(spark, tmp_path, line_end):
    (tmp_path / "a.csv").write_bytes(line_end.join(["source_line,hotel,country", "2,,", '3,"",""', "4,x,-", ""]).encode())
    plain = read_extract(spark, str(tmp_path), fmt="csv").select("source_line", "hotel", "country")
    assert sorted(map(tuple, plain.collect())) == [(2, None, None), (3, None, None), (4, "x", "-")]
    marked = read_extract(spark, str(tmp_path), fmt="csv", null_marker="-").select("source_line", "hotel", "country")
    assert sorted(map(tuple, marked.collect())) == [(2, None, None), (3, "", ""), (4, "x", None)]


def test_month_names_end_at_twelve(spark):
    named = spark.range(-2, 15).select("id", month_name("id").alias("name")).collect()
    assert [r.id for r in named if r.name] == list(range(1, 13))


def test_values_with_line_breaks_quotes_and_commas_stay_whole(spark, tmp_path):
    # Made-up values that a reader could split, shift or change.
    odd = ['City "A", x', "two\nlines", "dos\r\nlines", "\\", '"', '\\"', " outer  ", "NULL", "Hôtel 東京", "a\\,b", "'", "#x"]
    record = ",".join(['"{}"'.format(v.replace('"', '""')) for v in odd[:2]])
    (tmp_path / "in").mkdir()
    for i, value in enumerate(odd):
        quoted = '"{}"'.format(value.replace('"', '""'))
        if i % 2:
            content = f"country,hotel,source_line,extract_file\n{quoted},{quoted},{i},f{i}\n{record},{i + 100},f{i}\n"
        else:
            content = f"extract_file,source_line,hotel,country\r\nf{i},{i},{quoted},{quoted}\r\n"
        (tmp_path / "in" / f"part {i} {{x}}.csv").write_bytes(content.encode())
    (tmp_path / "in" / "empty.csv").write_text("")
    staged = stage_csv_files(spark, str(tmp_path / "in"), str(tmp_path / "staged"))
    assert staged.columns == EXTRACT_NAMES and dict(staged.dtypes)["children"] == "int"
    rows = {r.source_line: r for r in staged.collect()}
    assert len(rows) == len(odd) + len(odd) // 2
    for i, value in enumerate(odd):
        assert (rows[i].extract_file, rows[i].hotel, rows[i].country) == (f"f{i}", value, value)
        if i % 2:
            assert (rows[i + 100].country, rows[i + 100].hotel) == (odd[0], odd[1])


def test_records_that_do_not_fit_their_header_are_reported(spark, tmp_path):
    (tmp_path / "a.csv").write_text("extract_file,source_line,hotel\na,2,City Hotel\na,3,City, Hotel\n")
    with pytest.raises(StagingError, match="1 of 2 records .*City, Hotel"):
        stage_csv_files(spark, str(tmp_path / "a.csv"), str(tmp_path / "staged"))


def test_headers():
    assert header_names("\ufeffa,\"b\nc\",d\r\n1,2,3".encode()) == ("a", "b\nc", "d\r")
    assert header_names(b"") == ()
    with pytest.raises(ValueError, match="twice"):
        header_names(b"a,b,a\n")
    with pytest.raises(ValueError, match="no header"):
        header_names(b"x" * HEADER_BYTES)
