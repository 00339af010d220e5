"""Mix sources to target weights by exact word budgets.

Every document gets a random key from its id and text. Within a source, documents
are taken in key order until the source's budget is spent; a budget above the
source's own size repeats all of it first. The cut is found in two steps: prefix
sums over ranges of keys name the range where the budget ends, and prefix sums over
the few documents of that range name the exact key. One small row for each source
then decides about any number of documents, so texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldrank.llm.tables import broadcast_if_small, free_name, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents in one range of keys, on average.
RANGE_ROWS = 4096


def n_words(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _key(seed: int, doc_id: str, text: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add each source's target to a table of (no_source, name, source_size).

    Sources in code point order, the null source last, weigh ``weights`` in turn and
    share ``share`` times all sizes. A target stops at ``most`` times its source's
    size; what is left over goes to the others by weight. The level at which all
    uncapped sources stand is the highest that any number of capped sources gives.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy("no_source", "name")))
    weighed = ranked.select("no_source", "name", "source_size", (F.col("source_size") * most).alias("cap"), F.get(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") - 1) % len(weights)).alias("weight"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "no_source", "name")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * share
    level = weighed.withColumn("level", (budget - before) / left)
    return (level.withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("cap", F.greatest(F.lit(0.0), F.col("level") * F.col("weight"))))
            .select("no_source", "name", "source_size", "target"))


def plan_mix(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
             seed: int = 1, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             ) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and where each source is cut.

    The first table has (doc_id, no_source, name, size, key) for each document; the
    second, for each source, its size, target, full ``epochs``, and the ``cut_key``
    at which a further, partial epoch ends with ``cut_left`` of ``cut_size`` words
    still to take from the documents that have exactly that key (no key: none).
    """
    sized = stored(documents.select(
        F.col(doc_id).alias("doc_id"), F.col(source).isNull().alias("no_source"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("name"), n_words(F.col(text)).alias("size"),
        _key(seed, doc_id, text).alias("key")))
    n_ranges = sized.count() // RANGE_ROWS + 1
    ranged = sized.withColumn("range", F.floor((F.col("key") / 2.0 ** 64 + 0.5) * n_ranges))
    names = ["no_source", "name"]
    sums = stored(ranged.groupBy(*names, "range").agg(F.sum("size").alias("words")))
    targets = source_targets(sums.groupBy(*names).agg(F.sum("words").alias("source_size")), weights, share, most)
    whole, size = F.round("target").cast("bigint"), F.greatest(F.col("source_size"), F.lit(1))
    targets = stored(targets.withColumn("epochs", F.floor(whole / size)).withColumn("left", whole % size))
    running = Window.partitionBy(*names).orderBy("range")
    ends = (sums.withColumn("up_to", F.sum("words").over(running)).join(broadcast_if_small(targets), names)
            .filter((F.col("up_to") >= F.col("left")) & (F.col("up_to") - F.col("words") < F.col("left")))
            .select(*names, "range", (F.col("left") - F.col("up_to") + F.col("words")).alias("left")))
    near = (ranged.join(broadcast_if_small(stored(ends)), [*names, "range"])
            .groupBy(*names, "left", "key").agg(F.sum("size").alias("cut_size")))
    up_to = F.sum("cut_size").over(Window.partitionBy(*names).orderBy("key"))
    cuts = (near.withColumn("up_to", up_to)
            .withColumn("cut_left", F.col("left") - F.col("up_to") + F.col("cut_size"))
            .filter((F.col("cut_left") > 0) & (F.col("up_to") >= F.col("left")))
            .select(*names, F.col("key").alias("cut_key"), "cut_left", "cut_size"))
    return sized, stored(targets.drop("left").join(cuts, names, "left"))


def mixed_words(documents: DataFrame, **options) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    One row for each document: doc_id, source, size, source_size, target and taken.
    The words taken from a source add up to its rounded target; the document at the
    cut gives only the words still missing. Documents without words give none, a
    null source counts as one source, and repeated rows each take their share.
    """
    sized, cuts = plan_mix(documents, **options)
    partly = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(
        F.col("key") == F.col("cut_key"), F.floor(F.col("size") * F.col("cut_left") / F.col("cut_size"))).otherwise(0)
    return sized.join(broadcast_if_small(cuts), ["no_source", "name"]).select(
        "doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + partly).cast("bigint").alias("taken"),
        F.when(~F.col("no_source"), F.col("name")).alias("source"))


def mix_documents(documents: DataFrame, seed: int = 1, doc_id: str = "doc_id", text: str = "text",
                  source: str = "source", **options) -> DataFrame:
    """The mix itself: whole documents, each repeated for every epoch that takes any of it.

    Columns are unchanged. The document at a source's cut comes whole.
    """
    _, cuts = plan_mix(documents, seed=seed, doc_id=doc_id, text=text, source=source, **options)
    names = {c: free_name(documents, f"mix_{c}") for c in ("no_source", "name", "epochs", "cut_key")}
    cuts = stored(cuts.select(*[F.col(c).alias(new) for c, new in names.items()]))
    same = ((F.col(source).isNull() == F.col(names["no_source"]))
            & (F.coalesce(F.col(source).cast("string"), F.lit("")) == F.col(names["name"])))
    last = F.coalesce((_key(seed, doc_id, text) <= F.col(names["cut_key"])).cast("int"), F.lit(0))
    times = F.when(n_words(F.col(text)) > 0, F.col(names["epochs"]) + last).otherwise(0)
    return (documents.join(broadcast_if_small(cuts), same)
            .select(*documents.columns, F.explode(F.array_repeat(F.lit(True), times.cast("int"))).alias(names["name"]))
            .select(*documents.columns))
