"""Unpacking downloaded zip archives of extract files on the executors.

Each archive row (``archive_name, content, received_at``) is opened with
Python's ``zipfile`` inside ``mapInPandas``; the chosen member is unpacked in
pieces whose lines stream out as rows, so a task holds one archive and one
piece of text, however large the member is.  The text is then parsed by the same Spark SQL
line parser as plain extract files.  Work is spread by archive: one archive is
unpacked by one task, so the unit of parallelism is the archive, which cannot be
split (zip central directories sit at the end of the file).
"""

from __future__ import annotations

import codecs
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.extract_text import parse_lines

# Ship this module's functions to Python workers by value, so executors need
# only pandas, not an installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNPACKED_SCHEMA = (
    "archive_name string, received_at timestamp, opened boolean, member string, line_no bigint, line string"
)

PIECE_BYTES = 8 << 20  # text unpacked at once


def choose_member(names: list[str]) -> str | None:
    """The member whose name ends in ``.csv`` (case ignored) and sorts first by bytes."""
    csv = [n for n in names if n.lower().endswith(".csv")]
    return min(csv, key=lambda n: n.encode("utf-8")) if csv else None


def unpack_archive(name: str, content: bytes, received_at) -> Iterator[pd.DataFrame]:
    """Rows for one archive: a status row (``line_no`` null) and one row per line of its member."""

    def status(opened: bool, member: str | None) -> pd.DataFrame:
        return pd.DataFrame(
            {"archive_name": [name], "received_at": [received_at], "opened": [opened], "member": [member],
             "line_no": pd.array([None], dtype="Int64"), "line": [None]}
        )

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = archive.namelist()
    except (zipfile.BadZipFile, OSError, ValueError, EOFError):
        yield status(False, None)
        return
    member = choose_member(names)
    yield status(True, member)
    if member is None:
        return
    try:
        # A damaged member fails only where the damage is, so it is unpacked once to see that it is whole.
        for _ in _pieces(archive, member):
            pass
    except (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, RuntimeError):
        return
    done = 0
    for lines in _lines_in_pieces(archive, member):
        yield pd.DataFrame(
            {
                "archive_name": name,
                "received_at": [received_at] * len(lines),
                "opened": True,
                "member": member,
                "line_no": pd.array(range(done + 1, done + 1 + len(lines)), dtype="Int64"),
                "line": lines,
            }
        )
        done += len(lines)


def _pieces(archive: zipfile.ZipFile, member: str) -> Iterator[bytes]:
    with archive.open(member) as file:
        while piece := file.read(PIECE_BYTES):
            yield piece


def _lines_in_pieces(archive: zipfile.ZipFile, member: str) -> Iterator[list[str]]:
    """The member's lines, as they become complete; a final line feed does not start another line."""
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    begun = []  # parts of a line that has not ended yet
    for piece in _pieces(archive, member):
        first, *others = decoder.decode(piece).split("\n")
        begun.append(first)
        if others:
            yield ["".join(begun), *others[:-1]]
            begun = others[-1:]
    rest = "".join(begun) + decoder.decode(b"", final=True)
    if rest:
        yield [rest]


def _unpack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for name, content, received in zip(pdf["archive_name"], pdf["content"], pdf["received_at"]):
            yield from unpack_archive(name, bytes(content), received)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Status rows and member lines of every archive (see ``unpack_archive``)."""
    return archives.select("archive_name", "content", "received_at").mapInPandas(_unpack_batches, UNPACKED_SCHEMA)


def parse_archives(unpacked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of unpacked archives: (status rows, parsed member lines keyed by archive_name).

    ``unpacked`` is read several times, so it should be a stored table.
    """
    status = unpacked.where(F.col("line_no").isNull()).select("archive_name", "opened", "member")
    lines = unpacked.where(F.col("line_no").isNotNull()).select(
        "archive_name", "member", "line_no", "line", "received_at"
    )
    return status, parse_lines(lines, file_col="archive_name")
