"""Texts as the bytes that Arrow batches hold, cut into words at ASCII white space."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of text that a Python worker gets at a time.
BATCH_BYTES = 8 << 20
_SPACE = re.compile(rb"[ \t-\r]")


def hand_over_in_small_batches() -> None:
    """Bound what executor and Python worker hold of a column of texts, for operators that look at
    each text by itself. By default a batch may have 64 MB, and both keep the memory they once took."""
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text of a batch; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def word_runs(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``text`` in lists from about ``size`` bytes each, so that a very
    long text never has all its words in memory at once. Words are never cut.

    ``bytes.split`` cuts at exactly the bytes 0x20 and 0x09 to 0x0D.
    """
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + size)
        end = space.start() if space else len(text)
        yield text[start:end].split()
        start = end


#: What Python takes for an entry of a dictionary and the heads of its key and value.
_ENTRY_BYTES = 200


class WordCache(dict):
    """Results of ``compute`` (bytes) by word, kept for the life of a worker.

    When they take ``limit`` bytes, they become the old ones and the old ones before them are
    forgotten, but for those that were used since. So frequent words stay, and memory stays below
    twice the limit on any number of distinct words. Very long words are never held.
    """

    def __init__(self, compute: Callable, limit: int = 80 << 20):
        super().__init__()
        self.compute, self.limit, self.size, self.old = compute, limit, 0, {}

    def __missing__(self, word):
        value = self.old.get(word)
        if value is None:
            value = self.compute(word)
        if len(word) < 64:
            self.size += _ENTRY_BYTES + len(word) + len(value)
            if self.size > self.limit:
                self.old, self.size = dict(self), 0
                self.clear()
            self[word] = value
        return value


_LOADED: dict[str, object] = {}


def once_per_worker(key: str, build):
    """``build()``, run once in each Python worker process and kept until another ``key`` is asked for.

    Workers outlive their jobs, so what an earlier job left behind goes before anything new is built.
    """
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = build()
    return _LOADED[key]


def tokenizer_json(path: str | None) -> str:
    """Content of a tokenizer file; by default the word-level BPE of ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
