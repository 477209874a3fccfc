"""Mixes documents from many sources to target weights.

Sources form a tree, such as domain, language and source. The token budget is shared out
from the root down in proportion to the weights. A node can use up no more than
``MOST_EPOCHS`` times its tokens; what it leaves goes to its siblings first, and only
what all siblings together can't use goes back to the ancestors' siblings.

Each leaf then reads its documents in a seeded order, epoch after epoch, until its budget
is spent: whole epochs give every document once each, and the last one a prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depthbook.session import materialize

MOST_EPOCHS = 4
#: Where no weight is given, a node weighs its share of its siblings' tokens to this power; below 1 it lifts small nodes.
EVENNESS = 0.7
SEED = 7
#: Bits of the seeded order that are summed first, so that no window holds a whole leaf.
SLICE_BITS = 12
LANGUAGE_WEIGHTS = {("lang", "en"): 0.55, ("lang", "de"): 0.15, ("lang", "es"): 0.15, ("lang", "fr"): 0.15}


def length_domain(text: Column | str) -> Column:
    """Domain of a document by its length: notes, articles or books."""
    size = F.coalesce(F.length(text), F.lit(0))
    return F.when(size < 2_000, "notes").when(size < 20_000, "articles").otherwise("books")


def word_tokens(text: Column | str) -> Column:
    """Number of words of a text; null and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")


def budgets(leaves: DataFrame, levels: list[str], total: float, weights: dict[tuple[str, str], float]) -> DataFrame:
    """Add ``budget`` to ``leaves``, which has the ``levels`` and ``tokens``.

    Siblings share what their parent has in proportion to their weights; each takes what it
    can use at most. ``weights`` names nodes by level and value, as parts of one whole: a node
    that isn't named weighs its part of the siblings' tokens to the power ``EVENNESS``.
    """
    parents = leaves.agg((F.sum("tokens") * total).alias("budget"))
    for depth, level in enumerate(levels, 1):
        path, above = levels[:depth], levels[:depth - 1]
        given = [F.when(F.col(level) == value, weight) for (name, value), weight in weights.items() if name == level]
        family = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        even = F.pow("tokens", F.lit(EVENNESS))
        weight = F.coalesce(*given, even / F.sum(even).over(family))
        nodes = (leaves.groupBy(*path).agg(F.sum("tokens").cast("double").alias("tokens")).where("tokens > 0")
                 .withColumn("most", F.col("tokens") * MOST_EPOCHS).withColumn("weight", weight))
        nodes = nodes.join(parents, above) if above else nodes.crossJoin(F.broadcast(parents))
        # In order of how soon they are used up: the share per weight that each node would see if all
        # before it were used up peaks where the first node has enough, and is everyone's share from there.
        before = family.orderBy(F.col("most") / F.col("weight"), level).rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
        rest = F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        parents = (nodes.withColumn("share", left / F.greatest(rest, F.col("weight")))
                   .withColumn("share", F.max("share").over(family))
                   .select(*path, F.least("most", F.col("weight") * F.col("share")).alias("budget")))
    return leaves.join(parents, levels)


def seeded_place(doc_id: str, epoch: Column) -> Column:
    return F.xxhash64(F.lit(SEED), epoch.cast("bigint"), F.col(doc_id))


def mixed(docs: DataFrame, levels: dict[str, Column], weights: dict[tuple[str, str], float] | None = None,
          total: float = 1.0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` mixed to target weights: one row for each time a document is read.

    ``levels`` names the levels of the source tree from the top and says how to find them;
    ``total`` is the token budget as a multiple of all tokens. Returns the struct ``doc`` with
    the input row, ``levels`` as a struct, ``n_tokens`` and ``epoch`` from 0. A null level is a node
    of its own. Documents without a token are never read. Rows that repeat an id share its place
    in the order, so a leaf exceeds its budget by the rows that share its last place at most.
    """
    names = list(levels)
    node = F.struct(*[F.coalesce(column.cast("string"), F.lit("(none)")).alias(name) for name, column in levels.items()])
    placed = docs.select(F.struct("*").alias("doc"), node.alias("levels"), word_tokens(text).alias("n_tokens"))
    counted = materialize(placed.select("levels.*", "n_tokens", F.col(f"doc.{doc_id}").alias("id")), "mix-counts")
    leaves = counted.groupBy(*names).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0")
    planned = materialize(
        budgets(leaves, names, total, weights or {})
        .withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
        .withColumn("wanted", F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0))), "mix-budgets")

    ordered = (counted.join(planned.select(*names, "epochs", "wanted"), names).withColumn("place", seeded_place("id", F.col("epochs")))
               .withColumn("slice", F.shiftright("place", 64 - SLICE_BITS)))
    slices = ordered.groupBy(*names, "slice").agg(F.sum("n_tokens").alias("in_slice"), F.first("wanted").alias("wanted"))
    earlier = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = (slices.withColumn("before", F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)))
            .where("before < wanted AND before + in_slice >= wanted").select(*names, "slice", "before"))
    inside = Window.partitionBy(*names, "slice").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (ordered.join(last, [*names, "slice"]).withColumn("read", F.col("before") + F.sum("n_tokens").over(inside))
            .where("read >= wanted").groupBy(*names).agg(F.min("place").alias("last_place")))
    plan = materialize(planned.join(ends, names, "left").select(F.struct(*names).alias("levels"), "epochs", "wanted", "last_place"), "mix-plan")

    prefix = (F.col("wanted") > 0) & (seeded_place(f"doc.{doc_id}", F.col("epochs")) <= F.col("last_place"))
    times = F.col("epochs") + F.coalesce(prefix, F.lit(False)).cast("int")
    return (placed.where("n_tokens > 0").join(plan, "levels").withColumn("times", times).where("times > 0")
            .select("doc", "levels", "n_tokens", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")))


def document_levels() -> dict[str, Column]:
    return {"domain": length_domain("text"), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` mixed by length domain, language and source: which ones a training run reads, how often."""
    mix = mixed(spark.read.parquet(f"{folder}/documents.parquet"), document_levels(), LANGUAGE_WEIGHTS)
    return mix.select("doc.doc_id", "levels.domain", "levels.lang", "levels.source", "n_tokens", "epoch")
