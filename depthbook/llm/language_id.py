"""Language of texts, by character language models that are counted over a whole corpus.

Each language has an interpolated Kneser-Ney model of four characters. A text belongs to the
language whose model needs the fewest bits for each of its characters. If even that one needs
clearly more than it does for its own language, the text is in none of them.

Spark counts the n-grams. Letters are folded into 63 classes, which keep the letters a to z
apart, so a model has at most 64 ** 4 n-grams however large the corpus is. Models are kept as
sorted arrays of n-gram hashes, with a column of log-probabilities for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthbook.llm.labelled import fold

ORDER = 4
BITS = 6
SPACE = 0
UNKNOWN = "und"
#: Characters that are turned into n-grams at a time.
PIECE = 1 << 20
#: n-grams of a language that a task holds before it hands on their counts.
HELD = 1 << 20
#: The score is the chance of a language after this many characters like the text's average one.
EVIDENCE = 32


@cache
def letter_classes() -> np.ndarray:
    """Class of each character: 0 for all that aren't letters, 1 to 26 for a to z, else 27 to 63."""
    classes = np.array([27 + i % 37 if chr(i).isalpha() else SPACE for i in range(1 << 16)], np.uint8)
    classes[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return classes


def ngrams(text: str) -> np.ndarray:
    """Hashes of the text's n-grams, one for each letter and each end of a word.

    Case doesn't matter, and everything between two words counts as one space.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    # Rare scripts beyond the first 65,536 characters share the classes of those.
    letters = np.concatenate([[SPACE] * (ORDER - 1), letter_classes()[codes & 0xFFFF], [SPACE]]).astype(np.uint32)
    letters = letters[np.concatenate([np.ones(ORDER - 1, bool), (letters[ORDER - 1:] != SPACE) | (letters[ORDER - 2:-1] != SPACE)])]
    grams = np.zeros(max(0, len(letters) - ORDER + 1), np.uint32)
    for i in range(ORDER):
        grams = (grams << BITS) | letters[i:i + len(grams)]
    return grams


def pieces(text: str | None) -> Iterator[np.ndarray]:
    """n-grams of a text of any length; one that is longer than a piece is cut, as if a word ended there."""
    for start in range(0, len(text or ""), PIECE):
        if len(grams := ngrams(text[start:start + PIECE])):
            yield grams


def ngram_counts(docs: DataFrame) -> DataFrame:
    """How often each language (``lang``) has each n-gram (``gram``) in all of ``docs``: ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(lang: str, found: list[np.ndarray]) -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(found), return_counts=True)
            return pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()),
                                               "gram": pa.array(grams.astype(np.int32)), "n": pa.array(n.astype(np.int64))})

        held: dict[str, list[np.ndarray]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                for grams in pieces(text.as_py()):
                    held.setdefault(lang, []).append(grams)
                    sizes[lang] = sizes.get(lang, 0) + len(grams)
                    if sizes[lang] >= HELD:
                        yield counted(lang, held.pop(lang))
                        del sizes[lang]
        for lang, found in held.items():
            yield counted(lang, found)

    texts = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    return texts.mapInArrow(count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_inverse=True)


def _discount(counts: np.ndarray) -> float:
    """What a seen n-gram gives to unseen ones: the usual estimate from those seen once and twice."""
    once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


@dataclass
class LanguageModels:
    """Kneser-Ney models of all languages, in nats.

    For n characters, ``keys[n]`` are sorted hashes and ``logs[n]`` their log-probabilities by
    language. ``contexts[n]`` and ``backoff[n]`` are the weights that unseen n-grams give to
    the shorter ones. ``limits`` are the nats a character from which a text is in no language.
    """

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    limits: np.ndarray

    def log_probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """A row for each n-gram and a column for each language."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), -BITS * np.log(2), np.float32)
        at = np.minimum(np.searchsorted(self.keys[order], grams), len(self.keys[order]) - 1)
        found = self.logs[order][at]
        unseen = np.flatnonzero(self.keys[order][at] != grams)
        if len(unseen):
            missed = grams[unseen]
            context = missed >> BITS
            near = np.minimum(np.searchsorted(self.contexts[order], context), len(self.contexts[order]) - 1)
            weight = np.where((self.contexts[order][near] == context)[:, None], self.backoff[order][near], 0)
            found[unseen] = weight + self.log_probabilities(missed & ((1 << BITS * (order - 1)) - 1), order - 1)
        return found

    def nats(self, text: str | None) -> np.ndarray | None:
        """Nats for each character of a text by language; None without any letter."""
        total, size = np.zeros(len(self.languages)), 0
        for grams in pieces(text):
            total -= self.log_probabilities(grams).sum(axis=0, dtype=float)
            size += len(grams)
        return total / size if size else None


def fit(counts: pd.DataFrame) -> LanguageModels:
    """Models from the table of ``ngram_counts``."""
    languages = sorted(counts["lang"].unique())
    tables = {lang: part.sort_values("gram") for lang, part in counts.groupby("lang")}
    # From the longest n-grams down: a shorter one counts as often as different characters precede it.
    seen = {lang: {ORDER: (t["gram"].to_numpy().astype(np.uint32), t["n"].to_numpy(float))} for lang, t in tables.items()}
    for orders in seen.values():
        for order in range(ORDER, 1, -1):
            orders[order - 1] = np.unique(orders[order][0] & ((1 << BITS * (order - 1)) - 1), return_counts=True)
    none = np.zeros(0, np.uint32)
    model = LanguageModels(languages, [none], [none], [none], [none], np.zeros(len(languages)))
    for order in range(1, ORDER + 1):
        keys = np.unique(np.concatenate([none, *(orders[order][0] for orders in seen.values())]))
        contexts = np.unique(keys >> BITS)
        shorter = model.log_probabilities(keys & ((1 << BITS * (order - 1)) - 1), order - 1)
        logs, backoff = np.empty_like(shorter), np.zeros((len(contexts), len(languages)), np.float32)
        place = np.searchsorted(contexts, keys >> BITS)
        for column, lang in enumerate(languages):
            grams, n = seen[lang][order]
            own = np.zeros(len(keys))
            own[np.searchsorted(keys, grams)] = n
            discount = _discount(n)
            total, kinds = np.bincount(place, own, len(contexts)), np.bincount(place, own > 0, len(contexts))
            weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            share = np.maximum(own - discount, 0) / np.maximum(total, 1)[place]
            logs[:, column] = np.log(share + weight[place] * np.exp(shorter[:, column]))
            backoff[:, column] = np.log(weight)
        for name, value in (("keys", keys), ("logs", logs), ("contexts", contexts), ("backoff", backoff)):
            getattr(model, name).append(value)
    if languages:
        # Nats that each model needs for each language's whole text, from the counts alone.
        needs = np.array([n @ -model.log_probabilities(grams) / n.sum() for grams, n in (seen[lang][ORDER] for lang in languages)])
        own, foreign = np.diag(needs).copy(), np.where(np.eye(len(languages), dtype=bool), np.inf, needs).min(axis=0)
        # Without a second language, chance text, which has BITS bits a character, stands for the foreign.
        model.limits = (own + np.minimum(foreign, BITS * np.log(2))) / 2
    return model


def identify(text: Column | str, model: LanguageModels) -> Column:
    """STRUCT of ``lang``, ``score`` (0 to 1) and ``known`` for a text column.

    ``known`` is false for texts that are in none of the languages; ``lang`` is the nearest one
    even then. It is ``und``, with a score of 0, for null, for texts without a letter, and for a
    model without any language.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,known:boolean>")
    def of(texts: pa.Array) -> pa.Array:
        models, rows = shared.value, []
        for text in texts:
            nats = models.nats(text.as_py()) if models.languages else None
            if nats is None:
                rows.append((UNKNOWN, 0.0, False))
                continue
            best = int(nats.argmin())
            rows.append((models.languages[best], float(1 / np.exp(EVIDENCE * (nats[best] - nats)).sum()), bool(nats[best] <= models.limits[best])))
        langs, scores, known = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(known, pa.bool_())],
                                          ["lang", "score", "known"])

    return of.asNondeterministic()(text)


def identified(docs: DataFrame, learn: Column) -> DataFrame:
    """``docs`` with ``identified``, learned from all rows with a ``lang`` that ``learn`` selects.

    Repeated rows count as often as they occur, and other columns are kept. With no row to learn
    from, every text is ``und``.
    """
    # At most 64 ** 4 n-grams a language.
    counts = ngram_counts(docs.where(learn)).toPandas()
    return docs.withColumn("identified", identify("text", fit(counts)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every row of ``documents``, learned from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    found = identified(docs, fold("doc_id", 5) != 0)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("identified.lang").alias("lang_pred"),
                        "identified.score", "identified.known")
