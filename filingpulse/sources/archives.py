"""Daily zip archives expanded into log lines on the executors.

Zip is not a codec Spark's text source can read, so archives are read as
binary rows (``path, content``: the binary file source, or a table of the same
shape) and expanded with ``mapInArrow``. The Python step only inflates the log
members and cuts them into chunks at line breaks; cutting chunks into lines,
numbering them and dropping the CR of CR LF endings are Spark expressions.

Only members whose name starts with ``log`` and ends with ``.csv`` are read.
An archive whose directory is missing or damaged, or whose log member fails
to inflate or fails its checksum, yields no lines at all: each archive's log
members are checked in full before any of its lines are emitted.
:func:`archive_chunks` reports those archives in the same pass, so they can be fetched again.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The functions below run in Python workers; ship them by value so that
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 8 << 20
_BATCH_BYTES = 32 << 20
_READ_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, NotImplementedError, RuntimeError)

_CHUNK_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("member", pa.string()),
        ("first_line_no", pa.int64()),
        ("terminated", pa.bool_()),
        ("chunk", pa.binary()),
        ("length", pa.int64()),
        ("problem", pa.string()),
    ]
)
CHUNK_DDL = (
    "path string, member string, first_line_no bigint, terminated boolean, chunk binary, length bigint, problem string"
)


def is_log_member(name: str) -> bool:
    """True for archive members that hold a daily log: ``log*.csv``."""
    return name.startswith("log") and name.endswith(".csv")


def _open_checked(content: bytes) -> tuple[zipfile.ZipFile, list[zipfile.ZipInfo]]:
    """Open an archive and read every log member through, so the CRC is checked; raises on damage."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    members = [m for m in archive.infolist() if is_log_member(m.filename)]
    for member in members:
        with archive.open(member) as stream:
            while stream.read(CHUNK_BYTES):
                pass
    return archive, members


def _line_chunks(stream, size: int = CHUNK_BYTES) -> Iterator[tuple[int, bool, bytes]]:
    """``(first_line_no, terminated, chunk)`` pieces of a member, cut at line breaks.

    A terminated chunk holds whole lines, each of which ended with LF (the
    last LF itself is left out). The final piece after the last LF, if not
    empty, is one unterminated line.
    """
    carry = b""
    line_no = 1
    while True:
        block = stream.read(size)
        if not block:
            break
        buf = carry + block if carry else block
        cut = buf.rfind(b"\n")
        if cut < 0:
            carry = buf
            continue
        piece = buf[:cut]
        yield line_no, True, piece
        line_no += piece.count(b"\n") + 1
        carry = buf[cut + 1 :]
    if carry:
        yield line_no, False, carry


def _archive_rows(path: str, length: int, content: bytes | None, chunk_bytes: int) -> Iterator[tuple]:
    """The chunks of one archive's log members, or one row that says why it cannot be expanded."""
    try:
        if content is None:
            raise zipfile.BadZipFile("no content")
        archive, members = _open_checked(content)
    except _READ_ERRORS as error:
        yield path, None, None, None, None, length, f"{type(error).__name__}: {error}"
        return
    for member in members:
        with archive.open(member) as stream:
            for first, terminated, chunk in _line_chunks(stream, chunk_bytes):
                yield path, member.filename, first, terminated, chunk, None, None


def _expand(batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), _CHUNK_SCHEMA)]
        return pa.RecordBatch.from_arrays(columns, schema=_CHUNK_SCHEMA)

    rows: list[tuple] = []
    held = 0
    for batch in batches:
        contents = batch.column("content")
        names = zip(batch.column("path").to_pylist(), batch.column("length").to_pylist())
        for i, (path, length) in enumerate(names):
            for row in _archive_rows(path, length, contents[i].as_py(), chunk_bytes):
                rows.append(row)
                held += len(row[4] or b"")
                if held >= _BATCH_BYTES:
                    yield as_batch(rows)
                    rows, held = [], 0
    if rows:
        yield as_batch(rows)


def archive_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One pass over archives: log members inflated into line-aligned chunks, and what could not be read.

    A chunk row has ``path, member, first_line_no, terminated, chunk``, with
    about ``chunk_bytes`` of text (more only for a longer line). An archive that
    cannot be expanded gives one row with its ``path``, ``length`` and
    ``problem`` instead. Store the result to use both kinds of row without
    inflating the archives again.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _expand(batches, chunk_bytes)

    return archives.select("path", "length", "content").mapInArrow(expand, CHUNK_DDL)


def chunk_lines(chunks: DataFrame) -> DataFrame:
    """``(path, member, line_no, value)``: the lines of :func:`archive_chunks` rows.

    Members are UTF-8 text cut into lines at LF; a CR just before an LF is
    dropped; an empty piece after the last LF is not a line. Header and empty
    lines are kept. ``line_no`` counts from 1 within the member.
    """
    text = F.make_valid_utf8(F.col("chunk").cast("string"))
    lines = chunks.where(F.col("problem").isNull()).select(
        "path", "member", "first_line_no", "terminated", F.posexplode(F.split(text, "\n", -1)).alias("pos", "line")
    )
    return lines.select(
        "path",
        "member",
        (F.col("first_line_no") + F.col("pos")).alias("line_no"),
        F.when(F.col("terminated"), F.regexp_replace("line", "\r\\z", "")).otherwise(F.col("line")).alias("value"),
    )


def chunk_problems(chunks: DataFrame) -> DataFrame:
    """``(path, length, problem)``: the archives that could not be expanded, with the error met."""
    return chunks.where(F.col("problem").isNotNull()).select("path", "length", "problem")


def expand_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``(path, member, line_no, value)``: every line of every log member of readable archives."""
    # one archive inflates in one task; rebalancing its chunks lets every task
    # cut and parse lines, so a day holding a large share of the traffic does
    # not leave the rest of the work to a single task
    return chunk_lines(archive_chunks(archives, chunk_bytes).hint("rebalance"))


def archive_problems(archives: DataFrame) -> DataFrame:
    """``(path, length, problem)``: archives that cannot be expanded, with the error met."""
    return chunk_problems(archive_chunks(archives))
