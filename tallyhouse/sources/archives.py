"""Zipped landing files.

Spark has no zip codec, so a ``mapInPandas`` step unpacks archives and emits their
CSV member lines in bounded batches.  Archive files are listed by member first:
each member is then read by a task of its own, and only its own bytes, so an archive
can be larger than a task's memory.  Archives that arrive as the content of table
rows are spread over tasks whole.  All
parsing and typing after that is the same JVM-side code as for plain landing
text.  An archive that cannot be opened yields no lines and one entry naming it
and the error; so does a member that cannot be unpacked.  A line that is not
valid UTF-8 is rejected by itself.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import IO

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..executors import ship_by_value
from ..schemas import RAW_COLUMNS
from . import landing

ship_by_value(__name__)

MEMBER_LINE_SCHEMA = "path string, member string, line_no long, line string, valid boolean, error string"
COLUMNS = ["path", "member", "line_no", "line", "valid", "error"]

# An emitted batch ends at this many lines or characters, so that a large
# archive never becomes one huge Arrow batch.
LINES_PER_BATCH = 50_000
CHARS_PER_BATCH = 16_000_000

#: What opening a damaged archive or unpacking a damaged member can raise.
DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError, NotImplementedError)


def _text(raw: bytes) -> tuple[str, bool]:
    """A line without its newline, and whether it is valid UTF-8; bytes that are not are replaced."""
    raw = raw.removesuffix(b"\n")
    try:
        return raw.decode("utf-8"), True
    except UnicodeDecodeError:
        return raw.decode("utf-8", "replace"), False


def _is_csv(info: zipfile.ZipInfo) -> bool:
    return not info.is_dir() and info.filename.lower().endswith(".csv")


def _open(path: str) -> pyarrow.NativeFile:
    """An archive file on any storage that Arrow knows, of which only the asked-for bytes are read."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    storage, place = pyarrow.fs.FileSystem.from_uri(path)
    return storage.open_input_file(place)


def _archive_lines(path: str, source: IO[bytes], only: str | None = None) -> Iterator[tuple]:
    """One row per line of the '*.csv' members; one row with an error per damaged member or archive.

    An empty member has one row without a line.  ``only`` names a single member to read.

    A member is first unpacked to its end, a block at a time, so that a damaged
    one gives no lines at all and the others all of theirs.
    """
    try:
        archive = zipfile.ZipFile(source)
    except DAMAGE as exc:
        yield path, None, None, None, None, f"{type(exc).__name__}: {exc}"
        return
    for info in archive.infolist():
        if not _is_csv(info) or only not in (None, info.filename):
            continue
        try:
            with archive.open(info) as member:
                while member.read(1 << 20):
                    pass
        except DAMAGE as exc:
            yield path, info.filename, None, None, None, f"{type(exc).__name__}: {exc}"
            continue
        if info.file_size == 0:
            yield path, info.filename, None, None, None, None
        with archive.open(info) as member:
            for number, raw in enumerate(member, start=1):
                yield path, info.filename, number, *_text(raw), None


def _in_batches(rows: Iterable[tuple]) -> Iterator[pd.DataFrame]:
    pending: list[tuple] = []
    chars = 0
    for row in rows:
        pending.append(row)
        chars += len(row[3] or "")
        if len(pending) >= LINES_PER_BATCH or chars >= CHARS_PER_BATCH:
            yield pd.DataFrame(pending, columns=COLUMNS)
            pending, chars = [], 0
    if pending:
        yield pd.DataFrame(pending, columns=COLUMNS)


def _explode_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    yield from _in_batches(
        row for batch in batches for path, content in zip(batch["path"], batch["content"]) for row in _archive_lines(path, io.BytesIO(bytes(content)))
    )


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(path, member) per CSV member; an archive that cannot be opened has one row without a member."""
    for batch in batches:
        found: list[tuple[str, str | None]] = []
        for path in batch["path"]:
            try:
                with _open(path) as source:
                    found += dict.fromkeys((path, info.filename) for info in zipfile.ZipFile(source).infolist() if _is_csv(info))
            except DAMAGE:
                found.append((path, None))
        yield pd.DataFrame(found, columns=["path", "member"])


def _read_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for path, member in zip(batch["path"], batch["member"]):
                with _open(path) as source:
                    yield from _archive_lines(path, source, member)

    yield from _in_batches(rows())


def archive_member_lines(archives: DataFrame) -> DataFrame:
    """Every line of every CSV member, and one error row per unreadable archive or member.

    ``archives`` have ``path`` and ``content``.  They are dealt out to all cores, as
    many small ones can lie in one input split.
    """
    tasks = archives.sparkSession.sparkContext.defaultParallelism
    spread = archives.select("path", "content").repartition(tasks, "path")
    return spread.mapInPandas(_explode_archives, MEMBER_LINE_SCHEMA)


def archive_file_lines(files: DataFrame) -> DataFrame:
    """``archive_member_lines`` of zip files given by their ``path``, read member by member."""
    tasks = files.sparkSession.sparkContext.defaultParallelism
    members = files.select("path").repartition(tasks).mapInPandas(_list_members, "path string, member string")
    return members.repartition(4 * tasks, "path", "member").mapInPandas(_read_members, MEMBER_LINE_SCHEMA)


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Zip files below a folder as (path, modification_time, length, content)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", True)
        .load(folder)
    )


def unreadable_archives(member_lines: DataFrame) -> DataFrame:
    """Archives that could not be opened, and members that could not be unpacked: path and error."""
    named = F.concat_ws(": ", "member", "error")
    return member_lines.where(F.col("error").isNotNull()).select("path", named.alias("error"))


def _member_records(member_lines: DataFrame) -> DataFrame:
    """Member lines after each member's header line, in the landing line layout."""
    return member_lines.where(F.col("error").isNull() & (F.col("line_no") > 1)).select(
        "path", "member", "line_no", "line", "valid"
    )


def read_zipped_csv(member_lines: DataFrame) -> DataFrame:
    """Records of every CSV member (header dropped, blank lines skipped) bound by position as text."""
    lines = landing.with_text(_member_records(member_lines)).where(F.col("text") != "")
    return landing.bind_positional(lines).select("path", "member", "line_no", *RAW_COLUMNS)


def typed_member_lines(member_lines: DataFrame) -> DataFrame:
    """Member data lines typed, with reject reasons.

    Only a member's first line is its header; header lines that come again are
    data and fail typing.  Lines with invalid bytes have the reason ``encoding``.
    """
    lines = landing.with_text(_member_records(member_lines)).where(F.col("text") != "")
    reason = F.when(F.col("valid"), F.col("reject_reason")).otherwise(F.lit("encoding"))
    return landing.type_fields(landing.bind_positional(lines)).withColumn("reject_reason", reason)


ARCHIVE_KEYS = ["path", "member", "line_no"]


def audit_archives(member_lines: DataFrame) -> DataFrame:
    """Per archive and member: lines, header, blank, accepted and rejected lines, and whether it was unreadable.

    An archive that cannot be opened has one row without a member.
    """
    text = landing.with_text(member_lines)
    header = F.col("line_no") == 1
    blank = ~header & (F.col("text") == "")
    flagged = text.select("path", "member", "text", "valid", "line_no", F.col("error").isNotNull().alias("unreadable"), header.alias("header"), blank.alias("blank"))
    typed = landing.type_fields(landing.bind_positional(flagged))
    data = F.col("line_no").isNotNull() & ~F.col("header") & ~F.col("blank")
    good = F.col("valid") & F.col("reject_reason").isNull()
    return typed.groupBy("path", "member").agg(
        F.bool_or("unreadable").alias("unreadable"),
        F.count("line_no").alias("lines"),
        F.count_if("header").alias("header_lines"),
        F.count_if("blank").alias("blank_lines"),
        F.count_if(data & good).alias("accepted"),
        F.count_if(data & ~good).alias("rejected"),
    )
