"""Token ids in length-delimited binary files, with an offset index for shuffled reads.

A dataset is a folder of files in ascending document order. Each document is one record:

    length of the payload, 8 bytes | masked checksum of these 8 bytes, 4 bytes
    payload: document id, 8 bytes, then its token ids, 2 bytes each (4 for large vocabularies)
    masked checksum of the payload, 4 bytes | a line feed

All integers are little-endian. A masked checksum is a CRC-32, turned by 15 bits plus a
constant, so that checksums of data that holds checksums stay meaningful. Spark's own
writers and readers move the bytes, so any store that Spark reaches will do.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depthbook.llm.words import once_per_worker, tokenizer_json, utf8_texts, word_runs
from depthbook.session import work_dir

END_ID = 2
NO_ID = -(1 << 63)
#: Words that are looked up together.
TOGETHER = 500_000
#: Words whose ids a worker keeps from one look-up to the next.
REMEMBERED = 800_000
HEAD, TAIL = struct.Struct("<QI"), struct.Struct("<Ic")
INDEX_SCHEMA = ("doc_id bigint, file string, offset bigint, length bigint, start_in_file bigint, "
                "n_tokens bigint, ids_crc32 bigint")


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def record(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload, TAIL.pack(masked_checksum(payload), b"\n")))


def read_record(data: memoryview, offset: int) -> tuple[memoryview, int]:
    """The payload of the record at ``offset`` and where the next one starts."""
    length, check = HEAD.unpack_from(data, offset)
    start = offset + HEAD.size
    if masked_checksum(data[offset:offset + 8]) != check:
        raise ValueError(f"damaged length at byte {offset}")
    payload = data[start:start + length]
    if TAIL.unpack_from(data, start + length) != (masked_checksum(payload), b"\n"):
        raise ValueError(f"damaged record at byte {offset}")
    return payload, start + length + TAIL.size


class LibraryEncoder:
    """Encodes with the ``tokenizers`` library, each distinct word once while it is remembered.

    Needs a tokenizer that never joins text across white space.
    """

    def __init__(self, spec: str, wide: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.kind = Tokenizer.from_str(spec), np.dtype("<u4" if wide else "<u2")
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[bytes, bytes] = {}

    def encoded(self, words: list[bytes]) -> list[bytes]:
        """Ids of some words, which the library gets as one text; offsets tell them apart."""
        texts = [word.decode() for word in words]
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        ends = np.cumsum([len(text) + 1 for text in texts])
        starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
        cuts = np.searchsorted(starts, ends).tolist()
        data, size = np.array(found.ids, self.kind).tobytes(), self.kind.itemsize
        return [data[a * size:b * size] for a, b in zip([0, *cuts], cuts)]

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """Ids of whole texts. The new words of some megabytes of text are encoded together."""
        parts: list[list[bytes]] = [[] for _ in texts]
        runs, size = [], 0
        for i, text in enumerate(texts):
            for words in word_runs(text):
                runs.append((i, words))
                size += len(words)
                if size >= TOGETHER:
                    self._add(runs, parts)
                    runs, size = [], 0
        self._add(runs, parts)
        return [b"".join(p) for p in parts]

    def _add(self, runs: list[tuple[int, list[bytes]]], parts: list[list[bytes]]) -> None:
        known = self.words
        new = list({word for _, words in runs for word in words}.difference(known))
        for at in range(0, len(new), 5_000):
            known.update(zip(new[at:at + 5_000], self.encoded(new[at:at + 5_000])))
        for i, words in runs:
            parts[i].append(b"".join(map(known.__getitem__, words)))
        for word in new[:max(0, len(known) - REMEMBERED)]:
            del known[word]


def write_token_files(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text",
                      tokenizer_file: str | None = None, end_id: int = END_ID) -> None:
    """Encode every text and write the records below ``path`` in ascending id order.

    ``path`` must not exist yet. A null text counts as empty and holds ``end_id`` alone. Rows
    that repeat an id follow each other; a null id comes first. Other columns are ignored.
    """
    spec = tokenizer_json(tokenizer_file)
    wide = max(end_id, Tokenizer.from_str(spec).get_vocab_size() - 1) > 0xFFFF
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    @F.arrow_udf("binary")
    def framed(ids: pa.Array, texts: pa.Array) -> pa.Array:
        encoder = once_per_worker(f"library {wide} {hash(shared.value)}", lambda: LibraryEncoder(shared.value, wide))
        end = np.array([end_id], encoder.kind).tobytes()
        return pa.array([record(struct.pack("<q", NO_ID if i is None else i) + encoded + end)
                         for i, encoded in zip(ids.to_pylist(), encoder.encode_all(utf8_texts(texts)))], pa.binary())

    ordered = (docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    # A binary value cast to a string keeps its bytes; the line feed ends the record.
    (ordered.select(framed.asNondeterministic()("id", "text").alias("record"))
     .select(F.expr("substring(record, 1, length(record) - 1)").cast("string").alias("value")).write.text(path))


def index_of(spark: SparkSession, path: str, wide: bool = False) -> DataFrame:
    """Read all files below ``path``, verify every checksum and list the records.

    One row per document: its file, byte offset and length there, the number of ids before
    it in that file, its number of ids and their CRC-32 as 32-bit integers.
    """
    kind = "<u4" if wide else "<u2"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                data, offset, before, rows = memoryview(content.as_buffer()), 0, 0, []
                while offset < len(data):
                    payload, after = read_record(data, offset)
                    ids = np.frombuffer(payload, kind, offset=8).astype("<u4")
                    doc_id = struct.unpack_from("<q", payload)[0]
                    rows.append((None if doc_id == NO_ID else doc_id, file, offset, after - offset, before,
                                 len(ids), zlib.crc32(ids.tobytes())))
                    offset, before = after, before + len(ids)
                if rows:
                    names = [field.split()[0] for field in INDEX_SCHEMA.split(", ")]
                    yield pa.RecordBatch.from_arrays([pa.array(c) if any(x is not None for x in c) else pa.array(c, pa.int64())
                                                      for c in map(list, zip(*rows))], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(scan, INDEX_SCHEMA)


def write_index(spark: SparkSession, path: str, index_path: str, wide: bool = False) -> DataFrame:
    """Write the offset index of the files below ``path`` as Parquet and return it.

    ``start`` is added: the number of ids of all documents before this one in the dataset.
    Only one number per file goes through the ordered sum.
    """
    index_of(spark, path, wide).write.parquet(index_path)
    index = spark.read.parquet(index_path)
    # By number: names stop sorting right once their numbers outgrow the leading zeros.
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("bigint")
    before = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    totals = index.groupBy("file").agg(F.sum("n_tokens").alias("in_file"))
    starts = totals.select("file", F.coalesce(F.sum("in_file").over(before), F.lit(0)).alias("file_start"))
    return index.join(starts, "file").withColumn("start", F.col("file_start") + F.col("start_in_file")).drop("file_start")


def read_tokens(spark: SparkSession, index: DataFrame, wide: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of the records that ``index`` lists, in any selection and
    order, such as a shuffled sample. Only the files named there are used."""
    kind = "<u4" if wide else "<u2"

    @F.arrow_udf("array<int>")
    def ids(records: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(read_record(memoryview(r.as_buffer()), 0)[0], kind, offset=8).astype("<i4")
                         for r in records], pa.list_(pa.int32()))

    wanted = index.groupBy("file").agg(F.collect_list(F.struct("doc_id", "offset", "length")).alias("records"))
    named = [row[0] for row in wanted.select("file").collect()]
    if not named:
        return spark.createDataFrame([], f"doc_id {index.schema['doc_id'].dataType.simpleString()}, ids array<int>")
    files = spark.read.format("binaryFile").load(named).select("path", "content")
    # A file meets the list of its records once, and each record is cut out of it there.
    cut = F.expr("transform(records, r -> struct(r.doc_id, substring(content, cast(r.offset + 1 as int), cast(r.length as int)) as record))")
    return files.join(wanted, files["path"] == wanted["file"]).select(F.inline(cut)).select("doc_id", ids("record").alias("ids"))


def token_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``documents`` as token files and list every record as read back: the ids
    before it, its own number of ids and their checksum, to verify a finished export."""
    path = work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), f"{path}/data")
    return write_index(spark, f"{path}/data", f"{path}/index").select("doc_id", "start", "n_tokens", "ids_crc32")
