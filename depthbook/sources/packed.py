"""Daily archives as delivered: ZIP files whose first member holds text lines."""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ABOUT = ["zip_id", "symbol", "file_date"]
UNPACKED_SCHEMA = "zip_id bigint, symbol string, file_date date, line_no bigint, line string, reason string"
LINES_TOGETHER = 4_096
#: What the ZIP reader raises on damaged, incomplete, encrypted or unknown content.
DAMAGE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error, EOFError, OSError, RuntimeError, ValueError)


def first_member(content: bytes) -> io.BufferedIOBase:
    """The first listed member, opened; empty if there is none."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    listed = archive.infolist()
    return archive.open(listed[0]) if listed else io.BytesIO()


def damage(content: bytes | None) -> str | None:
    """Why an archive can't be read, or None. Reads the first member to its end, where its checksum is."""
    if content is None:
        return "no content"
    try:
        with first_member(content) as member:
            while member.read(1 << 20):
                pass
    except DAMAGE as error:
        return f"{type(error).__name__}: {error}"
    return None


def line_text(line: bytes) -> str | None:
    try:
        return line.decode().strip()
    except UnicodeDecodeError:
        return None


def unpacked_lines(zips: DataFrame) -> DataFrame:
    """The lines of every archive, numbered from 1, without white space at either end.

    ``zips`` has ``zip_id``, ``symbol``, ``file_date`` and ``content``. A line that isn't UTF-8
    is null. An archive that can't be read to the end gives one row without a line, with the
    ``reason``. Members are unpacked piece by piece, so their size doesn't matter.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            about = batch.select(ABOUT)
            for i, packed in enumerate(batch["content"]):
                def rows(numbers: list, lines: list, reason: str | None = None) -> pa.RecordBatch:
                    columns = [*about.take(pa.array(np.full(len(numbers), i))).columns, pa.array(numbers, pa.int64()),
                               pa.array(lines, pa.string()), pa.array([reason] * len(numbers), pa.string())]
                    return pa.RecordBatch.from_arrays(columns, [*ABOUT, "line_no", "line", "reason"])

                content = packed.as_py()
                if reason := damage(content):
                    yield rows([None], [None], reason)
                    continue
                with first_member(content) as member:
                    for some in batched(enumerate(member, 1), LINES_TOGETHER):
                        yield rows([number for number, _ in some], [line_text(line) for _, line in some])

    return zips.select(*ABOUT, "content").mapInArrow(unpack, UNPACKED_SCHEMA)
