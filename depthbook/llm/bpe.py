"""Byte-pair encoding that cuts words at forced boundaries, and its decoding.

Some pairs of neighbouring bytes occur inside no vocabulary token. No merge can ever join
across such a pair, so a word is cut there and its fragments are encoded independently; the
ids are then concatenated. Fragments repeat far more often than words and stay short even
in very long words.

The ids equal those of the ``tokenizers`` library for files with a BPE model and an
end-of-word suffix whose pre-tokenizer drops white space.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depthbook.llm.words import WordCache, hand_over_in_small_batches, once_per_worker, tokenizer_json, utf8_texts, word_runs


class FragmentBpe:
    """Encoder for the content of one tokenizer file."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        self.suffix = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not self.suffix or parsed["decoder"] or parsed["post_processor"]:
            raise ValueError("needs a BPE tokenizer with an end-of-word suffix and no decoder")
        library = Tokenizer.from_str(spec)
        self.normalize, self.pre_tokenize = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.vocab = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.inside = {a + b for token in self.vocab for a, b in pairwise(token.removesuffix(self.suffix))}
        self.special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        # Printable ASCII stands for itself; for it the split pattern needs no Unicode classes.
        split = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.ascii_pieces = re.compile(split.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"))
        self.special_cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words, self.fragments = WordCache(self.word_ids), WordCache(self.merged, 30 << 20)

    def fragments_of(self, piece: str) -> list[str]:
        """``piece`` cut at every forced boundary; the last fragment carries the suffix."""
        cuts = [i for i, pair in enumerate(map(str.__add__, piece, piece[1:]), 1) if pair not in self.inside]
        parts = [piece[a:b] for a, b in pairwise([0, *cuts, len(piece)])] if cuts else [piece]
        parts[-1] += self.suffix
        return parts

    def merged(self, fragment: str) -> bytes:
        """Ids of one fragment: the best-ranked neighbours merge first, from left to right."""
        parts = list(fragment.removesuffix(self.suffix))
        if fragment.endswith(self.suffix):
            parts[-1] += self.suffix
        if len(parts) > 64:
            parts = self._merged_by_queue(parts)
        never, rank = len(self.ranks), self.ranks.get
        ranks = [rank(pair, never) for pair in pairwise(parts)]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), never)
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), never)
        return array("I", [self.vocab[part] for part in parts]).tobytes()

    def _merged_by_queue(self, parts: list[str]) -> list[str]:
        """The same merges for a long fragment, in time that grows hardly faster than its length."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))

        def rank(i: int) -> int | None:
            return self.ranks.get((parts[i], parts[after[i]])) if i >= 0 and after[i] < len(parts) else None

        queue = [(r, i) for i in range(len(parts)) if (r := rank(i)) is not None]
        heapq.heapify(queue)
        while queue:
            best, i = heapq.heappop(queue)
            if not parts[i] or rank(i) != best:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = parts[i] + parts[gone], "", after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            for j in (before[i], i):
                if (r := rank(j)) is not None:
                    heapq.heappush(queue, (r, j))
        return [part for part in parts if part]

    def pieces_of(self, text: str) -> list[str]:
        """The pre-tokenizer's pieces, in the characters that stand for bytes in the vocabulary."""
        if text.isascii() and text.isprintable():
            return self.ascii_pieces.findall(text.lower())
        return [piece for piece, _ in self.pre_tokenize(self.normalize(text))]

    def word_ids(self, word: bytes) -> bytes:
        """Ids of a stretch of text without ASCII white space."""
        ids = []
        text = word.decode()
        for part in self.special_cut.split(text) if self.special_cut else [text]:
            if part in self.special:
                ids.append(array("I", [self.special[part]]).tobytes())
                continue
            for piece in self.pieces_of(part) if part else ():
                ids += map(self.fragments.__getitem__, self.fragments_of(piece))
        return b"".join(ids)

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        return b"".join(ids for words in word_runs(text) for ids in map(self.words.__getitem__, words))


def token_names(spec: str) -> np.ndarray:
    """The token of each id, special tokens included, from the content of a tokenizer file."""
    parsed = json.loads(spec)
    tokens = parsed["model"]["vocab"] | {token["content"]: token["id"] for token in parsed["added_tokens"]}
    names = np.full(1 + max(tokens.values()), "", object)
    names[list(tokens.values())] = list(tokens)
    return names


def _encoded(texts: pa.Array, spec: str) -> pa.ListArray:
    bpe = once_per_worker(f"bpe {hash(spec)}", lambda: FragmentBpe(spec))
    encoded = [bpe.encode(text) for text in utf8_texts(texts)]
    ends = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def _decoded(rows: pa.Array, names: np.ndarray) -> pa.Array:
    return pa.array([" ".join(names[row.values.to_numpy()].tolist()) if row.is_valid else "" for row in rows], pa.string())


def encode(text: Column | str, tokenizer_file: str | None = None) -> Column:
    """Token ids of a text column as ARRAY<INT>; null counts as an empty text, which has no ids."""
    hand_over_in_small_batches()
    spec = SparkSession.active().sparkContext.broadcast(tokenizer_json(tokenizer_file))

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _encoded(texts, spec.value)

    return ids.asNondeterministic()(text)


def decode(ids: Column | str, tokenizer_file: str | None = None) -> Column:
    """The tokens of an ARRAY<INT> column of ids, joined by one space; null counts as no ids."""
    names = SparkSession.active().sparkContext.broadcast(token_names(tokenizer_json(tokenizer_file)))

    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        return _decoded(rows, names.value)

    return text.asNondeterministic()(ids)


def round_trip(text: Column | str, tokenizer_file: str | None = None) -> Column:
    """STRUCT of ``ids`` (as ``encode``) and ``decoded`` (as ``decode`` of them), both made by one worker."""
    hand_over_in_small_batches()
    context, content = SparkSession.active().sparkContext, tokenizer_json(tokenizer_file)
    spec, names = context.broadcast(content), context.broadcast(token_names(content))

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, spec.value)
        return pa.StructArray.from_arrays([ids, _decoded(ids, names.value)], ["ids", "decoded"])

    return both.asNondeterministic()(text)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every row of ``documents``, with digests of its ids and of the
    text decoded from them, to compare two encoders without comparing their whole output."""
    coded = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", round_trip("text").alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))
