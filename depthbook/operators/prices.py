"""Price series from replayed books: bars of several lengths, and how prices move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthbook.functions.scalars import bucket_start, day_start_ms

MINUTE_MS, DAY_MS = 60_000, 86_400_000
#: Lengths of the bars in ms. Each is a whole number of minutes.
FRAMES = {"1m": MINUTE_MS, "5m": 5 * MINUTE_MS, "15m": 15 * MINUTE_MS, "1h": 60 * MINUTE_MS, "1d": DAY_MS}
RETURN_MS = 5 * MINUTE_MS
LEAST_INSTANTS = 30


def price_bars(states: DataFrame, files: DataFrame) -> DataFrame:
    """Open, high, low and close of the mid price per venue, symbol, frame and bar.

    ``states`` are the best quotes after each message, as ``quote_states`` gives them. They are
    summed up to minutes once, and longer bars are made of these minutes. Bars without a state
    are left out. Among states of equal ``ts`` the archive and the line decide which came first.
    """
    mid, place = (F.col("bid") + F.col("ask")) / 2, F.struct("ts", "file_id", "line_no")
    minutes = (states.select("symbol", "file_id", mid.alias("mid"), place.alias("place"), bucket_start("ts", MINUTE_MS).alias("start_ms"))
               .join(files.select("file_id", "venue"), "file_id").groupBy("venue", "symbol", "start_ms")
               .agg(F.count("*").alias("states"), F.min("place").alias("first"), F.max("place").alias("last"),
                    F.min_by("mid", "place").alias("open"), F.max("mid").alias("high"), F.min("mid").alias("low"),
                    F.max_by("mid", "place").alias("close")))
    frames = F.explode(F.array(*[F.struct(F.lit(name).alias("frame"), bucket_start("start_ms", length).alias("start_ms"))
                                 for name, length in FRAMES.items()]))
    return (minutes.withColumn("bar", frames).groupBy("venue", "symbol", "bar.frame", "bar.start_ms")
            .agg(F.sum("states").alias("states"), F.min_by("open", "first").alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", "last").alias("close")))


def returns(quotes: DataFrame, step_ms: int = RETURN_MS) -> DataFrame:
    """Logarithmic returns per symbol at all multiples of ``step_ms``, averaged over its archives.

    An archive is priced within its own UTC day, from its first quote to its last, at the latest
    quote so far. Its first instant has no return. ``quotes`` has a row per archive and ``ts``;
    those without a time or a finite mid above 0 don't count.
    """
    usable = quotes.where(F.col("ts").isNotNull() & (F.col("mid") > 0) & (F.col("mid") < float("inf")))
    # A day has a limited number of instants and sampled quotes, so windows over an archive stay small.
    archive = Window.partitionBy("file_id").orderBy("ts")
    day = day_start_ms("file_date")
    valid_to = F.coalesce(F.lead("ts").over(archive) - 1, F.col("ts"))
    first = F.ceil(F.greatest("ts", day) / step_ms).cast("bigint")
    last = F.floor(F.least(valid_to, day + DAY_MS - 1) / step_ms).cast("bigint")
    priced = (usable.select("file_id", "symbol", "mid", first.alias("first"), last.alias("last")).where("first <= last")
              .select("file_id", "symbol", "mid", F.explode(F.sequence("first", "last")).alias("instant")))
    before = F.lag("mid").over(Window.partitionBy("file_id").orderBy("instant"))
    return (priced.withColumn("gain", F.log(F.col("mid") / before)).where(F.col("gain").isNotNull())
            .groupBy("symbol", "instant").agg(F.avg("gain").alias("gain")))


def return_correlations(quotes: DataFrame, least_instants: int = LEAST_INSTANTS) -> DataFrame:
    """Pearson correlation of the five-minute returns of every two symbols.

    Only pairs with ``least_instants`` common instants are listed. The correlation is null where
    either symbol's returns are all equal. Pairs are summed up in each task before they are sent on.
    """
    gains = returns(quotes)
    a, b = (gains.select("instant", F.col("symbol").alias(f"symbol_{n}"), F.col("gain").alias(n)) for n in "ab")
    pairs = (a.join(b, "instant").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
             .agg(F.count("*").alias("instants"), F.covar_pop("a", "b").alias("both"),
                  *[F.stddev_pop(n).alias(f"spread_{n}") for n in "ab"],
                  ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("moving"))
             .where(F.col("instants") >= least_instants))
    return pairs.select("symbol_a", "symbol_b", "instants", F.when(
        F.col("moving"), F.round(F.try_divide(F.col("both"), F.col("spread_a") * F.col("spread_b")), 9)).alias("correlation"))
