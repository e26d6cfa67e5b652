"""Mixing sources to target weights by apportioning equal-sized blocks of words.

Targets share the corpus by weight, but no source is repeated more than a set number of
times; what a capped source cannot use goes to the others by weight. Blocks of words are
then seats: each goes to the source with the highest quotient target / (2 * seats + 1)
(Sainte-Laguë). A source's quota is dealt to its shards in proportion to their words, and
each shard takes its quota from blocks spread evenly over its documents in seeded order.

Only sums over sources reach the Spark driver. Windows run over one shard, whose size is a
parameter, or over the table of sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examflow.llm.tables import stored

# Divisors tried at once when looking for the one that gives out the right number of seats.
_GRID = 16


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.expr(f"trim(BOTH ' \\t\\n\\x0b\\f\\r' FROM coalesce(`{text}`, ''))".replace("\\x0b", "\\u000b"))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, "[ \\x09-\\x0D]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Target of each ``source`` from its ``source_size``.

    Sources in code-point order, null last, weigh ``weights``, repeating. Targets add up to
    the corpus size and stop at ``most_repeats`` times the source's size.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*[F.lit(float(w)) for w in weights])[(F.row_number().over(order) - 1) % len(weights)]
    weighted = stored(sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_repeats)))
    total = weighted.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) > F.col("most")
        row = weighted.agg(
            F.count(F.when(full, 1)).alias("n"),
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)).alias("used"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if row["n"] == capped or not row["open"]:
            break
        capped, level = row["n"], (total - row["used"]) / row["open"]
    return weighted.select("source", "source_size", F.least("most", F.col("weight") * F.lit(level)).alias("target"))


def apportion(targets: DataFrame, seats: int) -> DataFrame:
    """Add ``quota``, the integer seats of each source by highest quotients; ties go to the lesser source.

    With divisor d a source gets target / d seats, rounded. Grids of divisors close in on the
    one that gives out just too few; the seats left then go to the highest next quotients.
    """
    total = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    if not total or not seats:
        return targets.withColumn("quota", F.lit(0).cast("long"))

    def given(divisor: float) -> Column:
        return F.floor(F.col("target") / F.lit(divisor) + F.lit(0.5))

    low, high = total / seats / 3, total / seats * 3
    for _ in range(8):
        grid = [low + (high - low) * i / _GRID for i in range(_GRID + 1)]
        sums = targets.agg(*[F.sum(given(d)).alias(f"d{i}") for i, d in enumerate(grid)]).first()
        fits = [i for i in range(_GRID + 1) if sums[i] <= seats]
        if not fits:
            low, high = high, high * 3
            continue
        high = grid[fits[0]]
        left = seats - sums[fits[0]]
        if left == 0 or fits[0] == 0:
            break
        low = grid[fits[0] - 1]
    else:
        left = seats - targets.agg(F.sum(given(high))).first()[0]
    quotient = F.col("target") / (2 * given(high) + 1)
    rank = F.row_number().over(Window.orderBy(quotient.desc(), F.col("source").asc_nulls_last()))
    return targets.withColumn("quota", given(high) + F.when(rank <= F.lit(left), 1).otherwise(0))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    most_repeats: int = 3,
    block_words: int = 64,
    shard_words: int = 2_000_000,
    seed: int = 17,
    text: str = "text",
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Decide how many words of each document go into the mix.

    Returns one row per input row: the id, ``size`` (words), ``source_size``, ``target`` (both of
    its source), ``taken`` (words taken, repeats counted; at most ``most_repeats`` times the
    size) and ``copies`` (how often to take the document when only whole ones are wanted). A
    null text has no words. A null source is a source of its own. The result depends on the
    rows and the seed only, not on their order or partitions.
    """
    order = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    sized = stored(
        docs.select(F.col(doc_id).alias("_id"), F.col(source).alias("source"), word_count(text).alias("size"), order.alias("_order"))
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    total = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    quotas = stored(apportion(targets, -(-total // block_words)))

    shard = F.pmod(F.col("_order"), F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)))
    placed = sized.join(quotas.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).withColumn("_shard", shard)
    shards = placed.groupBy("_source", "_shard").agg(
        F.sum("size").alias("_words"), F.first("quota").alias("quota"), F.first("source_size").alias("_all")
    )
    # Rounding running totals deals a source's quota out in whole blocks, none lost or added.
    upto = F.sum("_words").over(Window.partitionBy("_source").orderBy("_shard").rowsBetween(Window.unboundedPreceding, 0))
    share = F.when(F.col("_all") > 0, F.round(F.col("quota") * upto / F.col("_all")) - F.round(F.col("quota") * (upto - F.col("_words")) / F.col("_all")))
    rate = F.least(F.lit(float(most_repeats)), F.coalesce(F.try_divide(share * block_words, F.col("_words")), F.lit(0.0)))
    rates = shards.select(F.col("_source").alias("_s"), F.col("_shard").alias("_p"), rate.alias("_rate"))
    placed = placed.join(rates, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_p")))

    before = Window.partitionBy("_s", "_p").orderBy("_order", "_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum("size").over(before)
    whole = F.floor("_rate")
    part = F.col("_rate") - whole

    def chosen(blocks: Column) -> Column:
        """Blocks taken once more than the whole repeats, among the first ``blocks`` of a shard."""
        return F.floor(blocks * part + F.lit(0.5))

    def taken_before(place: Column) -> Column:
        block = F.floor(place / block_words)
        inside = place - block * block_words
        return whole * place + chosen(block) * block_words + inside * (chosen(block + 1) - chosen(block))

    middle = F.floor((F.col("_end") - F.col("size") / 2) / block_words)
    return placed.withColumn("_end", end).select(
        F.col("_id").alias(doc_id), "size", "source_size", "target",
        (taken_before(F.col("_end")) - taken_before(F.col("_end") - F.col("size"))).cast("long").alias("taken"),
        (whole + chosen(middle + 1) - chosen(middle)).cast("int").alias("copies"),
    )
