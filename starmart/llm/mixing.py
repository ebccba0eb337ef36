"""Mixing sources to target weights by a temperature.

The share of each source's tokens is raised to an exponent between 0 and 1; the
smaller it is, the more evenly sources weigh.  Halving finds the smallest
exponent that keeps the mixture's entropy at or under a target, or every source's
repetitions within a limit.  Each source then gives its part of a token budget as
whole permutations of its documents and a part of one more.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.staging import stage
from starmart.operators.lookup import broadcast_if_bounded

# Tokens are estimated, so that mixing needs no tokenizer: one for three characters, and one more for each byte beyond the first of a character.
TOKENS = "char_length(coalesce(text, '')) div 3 + octet_length(coalesce(text, '')) - char_length(coalesce(text, '')) + 1"
# Halvings per pass over the source table, and passes.
_HALVINGS, _PASSES = 5, 5
# Documents per block of a permutation, on average.
BLOCK_DOCUMENTS = 8_192


@dataclass(frozen=True)
class MixtureTarget:
    """What the exponent has to meet: at most ``repeats`` passes over any source for one over the largest, or at most ``entropy`` (in nats)."""

    repeats: float | None = 4.0
    entropy: float | None = None


def fit_exponent(sources: DataFrame, target: MixtureTarget) -> float:
    """The smallest exponent in 0 to 1 by which ``sources`` (tokens) meet ``target``; 1, the sources' own shares, if none does.

    Each pass tries all exponents that five halvings could reach, in one grouping
    over the source table.
    """
    total = sources.agg(F.sum("tokens")).first()[0]
    low, high = 0.0, 1.0
    if not total:
        return high
    share = F.col("tokens") / F.lit(float(total))
    for n in range(_PASSES):
        width = (high - low) / 2**_HALVINGS
        tried = sources.select(share.alias("p"), F.posexplode(F.array(*(F.lit(low + k * width) for k in range(2**_HALVINGS + 1)))).alias("k", "x"))
        power = F.pow("p", "x")
        sums = tried.groupBy("k").agg(
            F.sum(power).alias("z"), F.sum(power * F.log(power)).alias("zlog"), F.max(power / F.col("p")).alias("most"), F.min(power / F.col("p")).alias("least")
        )
        meets = F.lit(True)
        if target.repeats is not None:
            meets &= F.col("most") <= F.col("least") * target.repeats * (1 + 1e-12)
        if target.entropy is not None:
            meets &= F.log("z") - F.col("zlog") / F.col("z") <= target.entropy
        k = sums.where(meets).agg(F.min("k")).first()[0]
        if k is None:
            return high
        if k == 0:
            return low
        low, high = low + (k - 1) * width, low + k * width
    return high


def mix_sources(docs: DataFrame, target: MixtureTarget = MixtureTarget(), budget: int | None = None) -> DataFrame:
    """Rows of ``docs`` (doc_id, text, source, ...) drawn to the target weights, with epoch and mix_position.

    ``budget`` is in tokens (estimated from characters and bytes, see ``TOKENS``); by
    default it is the smallest that draws every document at least once.  A source
    whose part is q times its tokens gives floor(q) whole epochs and of the next
    one the first documents of its permutation until the budget is met, the
    document that meets it included.  epoch counts from 1.  Ordered by
    mix_position (0 to 1), every stretch of the result holds the sources at their
    weights.  Null texts count one token, documents without a source are a source
    of their own, and repeated rows are drawn alike.  An empty table gives no
    rows.  Columns of ``docs`` named epoch or mix_position are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("epoch", "mix_position")]
    keyed = docs.select(F.struct(*kept).alias("document"), F.struct("source").alias("from"), F.xxhash64("doc_id", "text").alias("key"), F.expr(TOKENS).alias("n"))
    slim = stage(keyed.select("from", "key", "n"), "lengths")
    sources = stage(slim.groupBy("from").agg(F.sum("n").alias("tokens"), F.count("*").alias("documents")), "sources")
    exponent = fit_exponent(sources, target)
    weight = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    most, weights = sources.agg(F.max(F.col("tokens") / weight), F.sum(weight)).first()
    scale = (most if budget is None else budget / weights) if weights else 0.0
    quota = F.round(weight * F.lit(scale) / F.col("tokens"), 9)
    parts = sources.select("from", "tokens", quota.alias("quota"), F.floor(quota).cast("int").alias("whole"), F.ceil(F.col("documents") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    parts = stage(parts.withColumn("rest", F.ceil((F.col("quota") - F.col("whole")) * F.col("tokens")).cast("long")), "quotas")
    ends = _last_places(slim, parts)

    drawn = keyed.drop("n").join(broadcast_if_bounded(stage(parts.join(ends, "from", "left"), "parts")), "from")
    epochs = F.col("whole") + F.when(_place(F.col("whole") + 1) <= F.col("end"), 1).otherwise(0)
    drawn = drawn.withColumn("epochs", epochs).where("epochs > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), "epochs")))
    position = F.least(F.lit(1.0), (F.col("epoch") - 1 + _place(F.col("epoch"))) / F.col("quota"))
    return drawn.select("document.*", "epoch", position.alias("mix_position"))


def _place(epoch: Column) -> Column:
    """A document's place, from 0 to 1, in its source's permutation of an epoch."""
    return F.shiftrightunsigned(F.xxhash64("key", epoch), 11) * F.lit(2.0**-53)


def _last_places(slim: DataFrame, parts: DataFrame) -> DataFrame:
    """Per source with an epoch that is cut short, the last place in it that is drawn.

    Sums per block find the block in which the rest of the budget ends; only the
    documents of these blocks are put in order.
    """
    small = broadcast_if_bounded(parts.where("rest > 0").select("from", "whole", "blocks", "rest"))
    placed = slim.join(small, "from").withColumn("place", _place(F.col("whole") + 1)).withColumn("block", F.floor(F.col("place") * F.col("blocks")).cast("int"))
    before = Window.partitionBy("from").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("from", "block", "rest").agg(F.sum("n").alias("size")).withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    cut = stage(blocks.where("before < rest and before + size >= rest").select("from", "block", "before"), "cut-blocks")
    through = F.col("before") + F.sum("n").over(Window.partitionBy("from").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    inside = placed.join(broadcast_if_bounded(cut), ["from", "block"]).withColumn("through", through)
    return inside.where("through >= rest").groupBy("from").agg(F.min("place").alias("end"))
