import io
import zipfile

from fixtures import GOLDEN_LINES, GOLDEN_ROWS, lines_frame, raw_frame
from pyspark.sql import functions as F

from tallyhouse.functions import typing
from tallyhouse.sources import archives, landing
from tallyhouse.sources.batches import read_batches
from tallyhouse.streaming import ingest


def test_golden_lines_type_to_golden_rows(spark):
    typed = landing.load_typed(lines_frame(spark, GOLDEN_LINES))
    assert sorted(typed.collect()) == sorted(raw_frame(spark).collect())


def test_header_crlf_and_extra_fields_give_same_rows(spark):
    header = "Region,Country,Item Type,Sales Channel,Order Priority,Order Date,Order ID,Ship Date,Units Sold,Unit Price,Unit Cost"
    lines = [header] + [line + ",x,y\r" for line in GOLDEN_LINES] + ["", "\r"]
    typed = landing.load_typed(lines_frame(spark, lines))
    assert sorted(typed.collect()) == sorted(raw_frame(spark).collect())
    assert landing.load_rejects(lines_frame(spark, lines)).count() == 0


def test_bad_values_are_rejected_with_first_failing_column(spark):
    long_country = "C" * 256
    bad = [
        "Europe,France,Tea,Online,H,1/5/2024,201,1/8/2024,many,4.50,3.00",
        "Europe,France,Tea,Online,H,2/30/2024,202,1/8/2024,5,4.50,3.00",
        f"Europe,{long_country},Tea,Online,H,1/5/2024,203,1/8/2024,5,4.50,3.00",
        "Europe,France,Tea,Online,H,2024-01-05,ORD-204,yesterday,5,$4.50,3.00",
    ]
    lines = lines_frame(spark, GOLDEN_LINES + bad)
    rejects = {r["line"][:40]: r["reason"] for r in landing.load_rejects(lines).collect()}
    assert sorted(rejects.values()) == ["country", "order_date", "order_id", "units_sold"]
    assert landing.load_typed(lines).count() == len(GOLDEN_LINES)


def test_short_line_loads_with_nulls_and_text_is_kept(spark):
    lines = lines_frame(spark, ["Europe", " Asia ,Japan,Tea,online, L,2024-01-06,7,,,,"])
    rows = landing.load_typed(lines).collect()
    assert rows[0]["region"] == "Europe" and rows[0]["country"] is None
    assert rows[1]["region"] == " Asia " and rows[1]["order_priority"] == " L" and rows[1]["units_sold"] is None


def test_read_csv_lines_counts_all_fields_and_unquotes(spark):
    lines = lines_frame(spark, ['a,"b,c","say ""hi""",,', "", "x"])
    rows = landing.read_csv_lines(lines).orderBy("line_no").collect()
    assert [r["field_count"] for r in rows] == [5, 1]
    assert rows[0]["fields"] == ["a", "b,c", 'say "hi"', None, None]


def test_header_files_drop_only_their_first_line(spark):
    with_header = lines_frame(spark, ["Region,Country,x"] + GOLDEN_LINES[:2], "a.csv")
    without = lines_frame(spark, GOLDEN_LINES[:2], "b.csv")
    got = landing.read_csv_with_header(with_header.unionByName(without)).collect()
    assert len(got) == 2 and {r["source_file"] for r in got} == {"a.csv"}


def test_audit_adds_up(spark):
    lines = lines_frame(spark, ["Region,Country,x", ""] + GOLDEN_LINES + ["Europe,France,Tea,Online,H,1/5/2024,9,1/8/2024,many,1,1"])
    audit = landing.load_audit_by_file(lines).first()
    assert (audit["lines"], audit["header_lines"], audit["blank_lines"], audit["accepted"], audit["rejected"]) == (11, 1, 1, 8, 1)


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_zipped_members_and_unreadable_archives(spark):
    header = "Region,Country,Item Type\r\n"
    good = _zip({"a.csv": header + "\r\n".join(GOLDEN_LINES[:4]) + "\r\n", "B.CSV": header + GOLDEN_LINES[4] + "\n", "manifest.txt": "not data"})
    # A truncated archive, cut short here to stand for a damaged delivery (made up for the test).
    truncated = good[: len(good) // 2]
    rows = spark.createDataFrame([("good.zip", bytearray(good)), ("bad.zip", bytearray(truncated))], "path string, content binary")
    member_lines = archives.archive_member_lines(rows)
    typed = archives.typed_member_lines(member_lines)
    accepted = typed.where("reject_reason is null").select(*[c for c in raw_frame(spark).columns])
    assert sorted(accepted.collect()) == sorted(raw_frame(spark, GOLDEN_ROWS[:5]).collect())
    assert [r["path"] for r in archives.unreadable_archives(member_lines).collect()] == ["bad.zip"]
    keys = sorted((r["member"], r["line_no"]) for r in archives.read_zipped_csv(member_lines).collect())
    assert keys[0] == ("B.CSV", 2) and ("a.csv", 5) in keys


def test_landing_folder_lines_are_numbered_per_file(spark, tmp_path):
    # Two small landing files written for the test: one CRLF with a blank line, one without a final newline.
    (tmp_path / "a.csv").write_bytes(b"a,b\r\nc,d\r\n\r\ne\n")
    (tmp_path / "b.csv").write_bytes(b"x,y")
    lines = landing.read_landing_text(spark, str(tmp_path))
    got = sorted((r["source_file"].rsplit("/", 1)[-1], r["line_no"], r["line"]) for r in lines.collect())
    assert got == [("a.csv", 1, "a,b\r"), ("a.csv", 2, "c,d\r"), ("a.csv", 3, "\r"), ("a.csv", 4, "e"), ("b.csv", 1, "x,y")]


def _damaged(data: bytes, member: bytes) -> bytes:
    """The archive with one byte of a member's packed data changed (damage made up for the test)."""
    at = data.index(member) + len(member) + 12
    return data[:at] + bytes([data[at] ^ 0xFF]) + data[at + 1 :]


def test_damage_costs_only_what_is_damaged(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as packed:
        packed.writestr("bad.csv", "header\n" + "\n".join(GOLDEN_LINES * 20))
        packed.writestr("good.csv", "header\n" + "\n".join(GOLDEN_LINES[:2]) + "\n")
    latin = ("header\n" + GOLDEN_LINES[0] + "\n").encode() + b"Europe,Espa\xf1a\n" + b"Region,Country,Item Type,a,b,c\n\n"
    archives_made = {"a.zip": _damaged(buffer.getvalue(), b"bad.csv"), "b.zip": _zip({"x.csv": latin, "empty.csv": ""}), "c.zip": b""}
    rows = spark.createDataFrame([(path, bytearray(data)) for path, data in archives_made.items()], "path string, content binary")
    lines = archives.archive_member_lines(rows)
    typed = archives.typed_member_lines(lines)
    found = sorted((r["path"], r["line_no"], r["reject_reason"]) for r in typed.collect())
    assert found == [("a.zip", 2, None), ("a.zip", 3, None), ("b.zip", 2, None), ("b.zip", 3, "encoding"), ("b.zip", 4, "order_date")]
    assert sorted(r["path"] for r in archives.unreadable_archives(lines).collect()) == ["a.zip", "c.zip"]
    audit = {(r["path"], r["member"]): tuple(r)[2:] for r in archives.audit_archives(lines).collect()}
    assert audit == {
        ("a.zip", "bad.csv"): (True, 0, 0, 0, 0, 0),
        ("a.zip", "good.csv"): (False, 3, 1, 0, 2, 0),
        ("b.zip", "x.csv"): (False, 5, 1, 1, 1, 2),
        ("b.zip", "empty.csv"): (False, 0, 0, 0, 0, 0),
        ("c.zip", None): (True, 0, 0, 0, 0, 0),
    }


def test_files_delivered_again_are_reported(spark):
    whole, part, once = (lines_frame(spark, GOLDEN_LINES[:3], name) for name in ("whole.csv", "part.csv", "once.csv"))
    lines = whole.unionByName(whole).unionByName(part).unionByName(part.where("line_no = 2")).unionByName(once)
    assert sorted(map(tuple, landing.duplicate_load_files(lines).collect())) == [("part.csv", 3, 1, 1, 1), ("whole.csv", 3, 3, 3, 2)]


def test_line_numbers_of_files_read_in_blocks(spark, tmp_path):
    texts = {"long.csv": [f"{i},{'é' * (i % 50)}" + "\r" * (i % 2) for i in range(3000)], "short.csv": ["a", "", "b"], "empty.csv": []}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode() + (b"\n" if name == "long.csv" else b""))
    setting = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "10000")
    try:
        read = landing.read_landing_text(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path / "long.csv")).rdd.getNumPartitions() > 5
        got = sorted((r["source_file"].rsplit("/", 1)[1], r["line_no"], r["line"]) for r in read.collect())
    finally:
        spark.conf.set(setting, usual)
    assert got == sorted((name, i + 1, line) for name, lines in texts.items() for i, line in enumerate(lines))


def test_archive_files_are_read_by_member_like_whole_ones(spark, tmp_path):
    members = {f"part {at}.csv": "header\n" + "\n".join(GOLDEN_LINES[:at]) for at in range(4)} | {"readme.txt": "not data"}
    contents = {"year 1/a.zip": _zip(members), "b.zip": _zip({"x.csv": ""}), "c.zip": b"", "d.zip": _zip(members)[:200]}
    (tmp_path / "year 1").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files = archives.read_archive_files(spark, str(tmp_path))
    rows = lambda lines: sorted(map(tuple, lines.drop("error").collect()), key=str)
    found = archives.archive_file_lines(files.select("path"))
    assert rows(found) == rows(archives.archive_member_lines(files))
    ids = found.selectExpr("member", "spark_partition_id() as task").where("member like 'part%'").distinct()
    assert ids.select("task").distinct().count() > 1


def test_zip_files_are_streamed_once_each(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name in ("a.zip", "b.zip"):
        (inbox / name).write_bytes(_zip({"x.csv": "header\n" + "\n".join(GOLDEN_LINES[:3])}))
        files = ingest.archive_stream(spark, str(inbox), files_per_batch=1)
        tables = [f"{tmp_path}/{table}" for table in ("raw", "rejected", "unreadable", "checkpoint")]
        ingest.start_archive_ingest(files, *tables).awaitTermination()
    assert read_batches(spark, tables[0]).count() == 6


def test_numbers_and_dates_with_a_line_break_are_rejected(spark):
    texts = spark.createDataFrame([("101\r",), ("101\n",), ("2.5\r",), ("2016-01-02\r",)], "text string")
    kinds = [parse("text") for parse in (lambda name: typing.parse_whole_number(F.col(name)), lambda name: typing.parse_plain_decimal(F.col(name)), lambda name: typing.parse_date(F.col(name)))]
    assert all(value is None for row in texts.select(*kinds).collect() for value in row)
