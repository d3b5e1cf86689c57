"""Mixing the sources of a corpus with a temperature.

A source's weight is its share of tokens raised to an exponent between 0 (all
sources alike) and 1 (as they come). The exponent is found by bisection, so that
the mix reaches an entropy or repeats no source more often than allowed. The
weights are then realised: a source's documents lie in blocks, every epoch runs
through the blocks in a new order, and the last epoch ends when the source's
token budget is used up.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from crashlens.sources.tables import stored

BLOCKS = 256


def token_estimate(text_col: str = "text") -> Column:
    """Words of a text and one end mark; so an empty or NULL text counts as one token."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long") + 1


@dataclass(frozen=True)
class Mix:
    """Exponent, the sum of all raised shares, and the tokens of the whole mix."""

    exponent: float
    total: float
    budget: float


def _curves(totals: DataFrame, tokens: float, exponents: list[float]) -> list[dict]:
    """For each exponent: the sum of raised shares, the entropy, and the most and fewest times a source is used."""
    log_share = F.log(F.col("tokens") / F.lit(tokens))
    rows = (totals.select(log_share.alias("s"), F.explode(F.array(*map(F.lit, exponents))).alias("e"))
            .groupBy("e").agg(F.sum(F.exp(F.col("e") * F.col("s"))).alias("z"),
                              F.sum(F.exp(F.col("e") * F.col("s")) * F.col("e") * F.col("s")).alias("m"),
                              F.max((F.col("e") - 1) * F.col("s")).alias("most"),
                              F.min((F.col("e") - 1) * F.col("s")).alias("least")).collect())
    return [{"exponent": r["e"], "z": r["z"], "entropy": math.log(r["z"]) - r["m"] / r["z"],
             "most": math.exp(r["most"]) / r["z"], "least": math.exp(r["least"]) / r["z"]}
            for r in sorted(rows, key=lambda r: r["e"])]


def find_exponent(totals: DataFrame, most_repeats: float | None = 2.0, entropy: float | None = None,
                  budget: float | None = None, halvings: int = 30) -> Mix:
    """The mix closest to the target.

    With ``entropy`` (in nats): the largest exponent that reaches it, or 0 when
    none does. Otherwise the smallest exponent that uses no source more than
    ``most_repeats`` times, or 1 when none does. Without a ``budget`` the mix is
    as small as it can be with every document in it. Each pass over the table of
    sources settles six halvings at once.
    """
    tokens = totals.agg(F.sum("tokens")).first()[0]

    def spent(c: dict) -> float:
        return budget if budget is not None else tokens / c["least"]

    def flat_enough(c: dict) -> bool:
        """Whether the exponent may be raised from here."""
        return c["entropy"] >= entropy if entropy is not None else c["most"] * spent(c) / tokens > most_repeats

    low, high = 0.0, 1.0
    ends = _curves(totals, tokens, [low, high])
    if not flat_enough(ends[0]):
        chosen = ends[0]
    elif flat_enough(ends[1]):
        chosen = ends[1]
    else:
        below, above = ends
        for _ in range(math.ceil(halvings / 6)):
            grid = _curves(totals, tokens, [low + (high - low) * i / 64 for i in range(1, 64)])
            cut = sum(map(flat_enough, grid))
            path = [below, *grid, above]
            below, above = path[cut], path[cut + 1]
            low, high = below["exponent"], above["exponent"]
        chosen = below if entropy is not None else above
    return Mix(chosen["exponent"], chosen["z"], spent(chosen))


def mix_sources(docs: DataFrame, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
                blocks: int = BLOCKS, seed: int = 0, report: str = "mix", **target) -> DataFrame:
    """``docs`` with each row as often as the mix uses it, and a struct column ``report``.

    It takes the place of a column of that name, and holds the source's weight, the epoch, and the place of the row's block
    between 0 and 1; sorted by place, any stretch of the corpus has about the
    target weights. A NULL source is a source of its own. Repeated rows stay
    repeated. Budgets are met to about one block, 1/256 of a source. For the
    options see ``find_exponent``. An empty table gives an empty result.
    """
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.octet_length(text_col)), F.lit(blocks)).cast("int")
    sized = docs.select(F.col(source_col).alias("source"), block.alias("block"), token_estimate(text_col).alias("tokens"))
    sizes = stored(sized.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "block-tokens")
    totals = stored(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source-tokens")
    shape = docs.withColumn(report, F.lit(None).cast("struct<weight:double,epoch:int,place:double>"))
    if totals.isEmpty():
        return shape
    found = find_exponent(totals, **target)
    everything = totals.agg(F.sum("tokens")).first()[0]

    weight = F.pow(F.col("tokens") / F.lit(everything), F.lit(found.exponent)) / F.lit(found.total)
    # A source whose budget is its size but for rounding is used in full.
    runs = F.round(weight * F.lit(found.budget) / F.col("tokens"), 6)
    planned = totals.select(F.col("source").alias("_source"), F.col("tokens").alias("source_tokens"),
                            weight.alias("weight"), runs.alias("runs"))
    order = W.partitionBy("source", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "block"), "block")
    before = F.sum("tokens").over(order.rowsBetween(W.unboundedPreceding, -1))
    plan = (sizes.join(planned, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("runs").cast("int") - 1)))
            .withColumn("start", F.col("epoch") + F.coalesce(before, F.lit(0)) / F.col("source_tokens"))
            .where(F.col("start") + F.col("tokens") / F.col("source_tokens") / 2 <= F.col("runs"))
            .select(F.col("source").alias("_source"), F.col("block").alias("_block"),
                    F.struct("weight", "epoch", (F.col("start") / F.col("runs")).alias("place")).alias(report)))
    plan = stored(plan, "mix-plan")
    return (docs.drop(report).withColumn("_own_block", block)
            .join(plan, F.col(source_col).eqNullSafe(F.col("_source")) & (F.col("_own_block") == F.col("_block")))
            .drop("_source", "_block", "_own_block"))
