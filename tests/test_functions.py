"""Column functions: JSON paths, emails, arrays, epoch days, CSV line parsing."""

import datetime as dt

from pyspark.sql import functions as F

from lakeshelf.functions.arrays import discounted_subtotals, lines_subtotal, lines_with_min_copies
from lakeshelf.functions.csv_lines import CATALOG_HEADER, parse_catalog_lines
from lakeshelf.functions.email import (
    create_site_type_function, drop_function, email_url, site_type)
from lakeshelf.functions.json import json_path, profile_struct
from lakeshelf.functions.time import utc_date, utc_day_start, utc_month
from lakeshelf.plans.catalog import catalog_update_lines_parse
from lakeshelf.sources.tables import catalog_update_lines


def test_json_path_edge_cases(spark):
    # Profiles made up for the test: missing key, JSON null, other-case key, broken text.
    df = spark.createDataFrame([
        ('{"first_name":"Ann","address":{"country":" France "}}',),
        ('{"first_name":null,"address":{"country":null}}',),
        ('{"First_Name":"Bo"}',),
        ('{"first_name":"Cy","last_n',),
        (None,),
        ('{"first_name":"Di","address":{"street":"1 Main","country"',),
    ], "profile STRING")
    got = [tuple(r) for r in df.select(json_path("profile", "first_name"),
                                       json_path("profile", "address.country")).collect()]
    assert got == [("Ann", " France "), (None, None), (None, None), (None, None), (None, None),
                   (None, None)]
    parsed = df.select(profile_struct("profile").alias("p")).select("p.*")
    assert parsed.columns == ["address", "first_name", "gender", "last_name"]
    assert [r.first_name for r in parsed.collect()] == ["Ann", None, None, None, None, None]
    assert [r.address for r in parsed.collect()][-1] is None


def test_email_helpers_and_stored_function(spark):
    # Addresses made up for the test.
    df = spark.createDataFrame([("a@b.com",), ("a@b.org ",), ("x at y.edu",), ("a@b.io",),
                                ("a@b.edu",), (None,)], "email STRING")
    got = [tuple(r) for r in df.select(email_url("email"), site_type("email")).collect()]
    assert got == [
        ("https://www.b.com", "Commercial business"),
        ("https://www.b.org ", "Unknow extenstion for domain: b.org "),
        (None, "Educational institution"),
        ("https://www.b.io", "Unknow extenstion for domain: b.io"),
        ("https://www.b.edu", "Educational institution"),
        (None, None),
    ]
    create_site_type_function(spark, "site_type_test")
    df.createOrReplaceTempView("emails_test")
    via_sql = [r[0] for r in spark.sql("SELECT site_type_test(email) FROM emails_test").collect()]
    assert via_sql == [g[1] for g in got]
    drop_function(spark, "site_type_test")
    assert not any(f.name == "site_type_test" for f in spark.catalog.listFunctions())


def test_array_helpers(spark):
    line = "struct<book_id:string,quantity:bigint,subtotal:bigint>"
    df = spark.createDataFrame([
        ([("B1", 1, 10), ("B2", 3, None), ("B3", 2, 7)],), ([],), (None,)],
        f"books array<{line}>")
    got = [tuple(r) for r in df.select(discounted_subtotals("books"),
                                       lines_with_min_copies("books").book_id,
                                       lines_subtotal("books")).collect()]
    assert got == [([8, None, 5], ["B2", "B3"], 17), ([], [], 0), (None, None, 0)]


def test_epoch_days_ignore_session_zone(spark):
    df = spark.createDataFrame([(86399,), (86400,), (-1,), (1739694371,)], "s BIGINT")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [(r[0], r[1], r[2]) for r in df.select(
            F.unix_seconds(utc_day_start("s")), utc_date("s"), utc_month("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [
        (0, dt.date(1970, 1, 1), dt.date(1970, 1, 1)),
        (86400, dt.date(1970, 1, 2), dt.date(1970, 1, 1)),
        (-86400, dt.date(1969, 12, 31), dt.date(1969, 12, 1)),
        (1739664000, dt.date(2025, 2, 16), dt.date(2025, 2, 1)),
    ]


def parse_by_hand(line):
    """The parsing rules in plain Python: (fields) for a good line, None for a bad one."""
    if line.endswith("\r"):
        line = line[:-1]
    if line in ("", CATALOG_HEADER):
        return "skip"
    fields, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == ";" and not quoted:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    fields = [f[1:-1] if len(f) >= 2 and f.startswith('"') and f.endswith('"') else f
              for f in fields]
    if len(fields) != 5:
        return None
    price = fields[4]
    if price:
        try:
            float(price)
        except ValueError:
            return None
        if not all(c.isdigit() or c in ".+-" for c in price):
            return None
    vals = [f if f != "" else None for f in fields]
    vals[4] = float(vals[4]) if vals[4] is not None else None
    return tuple(vals)


def test_catalog_line_parsing_matches_hand_parser(spark, sf001, odd):
    made_up = [  # lines made up for the test
        (1, CATALOG_HEADER), (2, ""), (3, "\r"), (4, 'B1;"A; B";Au;CS;1.5\r'),
        (5, "B2;T;;CS;"), (6, "B3;T;Au;CS;n/a"), (7, "B4;Only two"), (8, "B5;T;A;C;12."),
        (9, "B6;T;A;C;1;extra"), (10, "B7;T;A;C;-3"),
    ]
    frames = [spark.createDataFrame([("f", n, s) for n, s in made_up],
                                    "file_name STRING, line_no INT, line STRING"),
              catalog_update_lines(spark, sf001), catalog_update_lines(spark, odd)]
    for lines in frames:
        good, bad = parse_catalog_lines(lines)
        got_good = sorted((r.file_name, r.line_no, *tuple(r)[2:]) for r in good.collect())
        got_bad = sorted((r.file_name, r.line_no) for r in bad.collect())
        want_good, want_bad = [], []
        for r in lines.collect():
            parsed = parse_by_hand(r.line)
            if parsed == "skip":
                continue
            if parsed is None:
                want_bad.append((r.file_name, r.line_no))
            else:
                want_good.append((r.file_name, r.line_no, *parsed))
        assert got_good == sorted(want_good)
        assert got_bad == sorted(want_bad)


def test_distinct_flattened(spark):
    from lakeshelf.functions.arrays import distinct_flattened
    df = spark.createDataFrame([([["a", "b"], ["b", None], None, []],), ([],), (None,)],
                               "ids array<array<string>>")
    got = [r[0] for r in df.select(distinct_flattened("ids")).collect()]
    assert got == [["a", "b", None], [], None]


def test_lines_with_an_unclosed_quote_go_to_the_quarantine(spark, tmp_path):
    # Lines made up for the test.
    lines = [("f", 1, '"B1;T;A;C;1'), ("f", 2, 'B2;"T;T";A;C;1')]
    spark.createDataFrame(lines, "file_name STRING, line_no INT, line STRING").write.parquet(
        f"{tmp_path}/catalog_update_lines.parquet")
    good = catalog_update_lines_parse(spark, str(tmp_path), f"{tmp_path}/quarantine")
    assert [r.book_id for r in good.collect()] == ["B2"]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()] == [
        ("f", 1, '"B1;T;A;C;1', "a quote is never closed")]
