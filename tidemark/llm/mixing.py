"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of copies to expect in the mix. Among all rates that
give each source its target in words, the balanced ones stay closest to 1 in relative entropy,
and have the form of an exponential tilt: rate / (cap - rate) grows as exp(tilt * pull), with
one tilt per source and a pull between 0 and 1 that rises with the document's size. The tilts
minimise a convex dual. Newton steps find them, each one an aggregation over the counts of
(source, size), which is all the dual depends on. Rates then round to whole copies.

Everything here is DataFrame work; no row of a document leaves its task except as a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.rows import unpacked
from tidemark.sinks.scratch import stored

#: Most copies of a document, and how near a source's expected words must come to its target.
CAP = 2.0
TOLERANCE = 1e-7
STEEPEST = 1e6
#: Steps in which the rounding threshold is searched: first coarse, then within one coarse step.
COARSE, FINE = 1 << 12, 1 << 16


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _key(source: Column) -> Column:
    """A source as a join key: unlike null, the key of a missing source equals itself."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _rate(tilt: Column, pull: Column) -> Column:
    return CAP / (1 + (CAP - 1) * F.exp(-tilt * pull))


def weights_in_turn(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """`source` and `weight`: the sources by code point, null last, take the given weights in turn."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def shared_targets(sources: DataFrame, share: float) -> DataFrame:
    """Add `target` to rows of `key`, `words`, `weight`: the weighted share of `share` times all words.

    No target exceeds CAP times its source; the excess goes to the others by weight. Sources fill
    up in the order of cap / weight, so running sums in that order tell which are full.
    """
    full = F.col("words") * CAP
    order = Window.orderBy(full / F.col("weight"), "key")
    every = Window.partitionBy()
    sums = sources.select(
        "*",
        (F.sum("words").over(every) * share).alias("all"),
        (F.sum(full).over(order) - full).alias("full_before"),
        (F.sum("weight").over(every) - F.sum("weight").over(order) + F.col("weight")).alias("weight_from"),
    )
    is_full = full / F.col("weight") * F.col("weight_from") + F.col("full_before") <= F.col("all")
    rest = lambda x: F.sum(F.when(~F.col("is_full"), x)).over(every)
    level = (F.col("all") - F.coalesce(F.sum(F.when(F.col("is_full"), full)).over(every), F.lit(0.0))) / rest(F.col("weight"))
    target = F.when(F.col("is_full"), full).otherwise(F.least(full, F.col("weight") * level))
    return sums.withColumn("is_full", is_full).select(*sources.columns, target.alias("target"))


def _tilts(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """Solve the dual: `key` and `tilt` of every source with a target between nothing and all it can give."""
    state = stored(
        sources.where((F.col("target") > 0) & (F.col("target") < F.col("words") * CAP)).select(
            "key", "target", F.lit(0.0).alias("tilt"), F.lit(-STEEPEST).alias("low"), F.lit(STEEPEST).alias("high")
        ),
        "tilts",
    )
    for _ in range(60):
        rate = _rate(F.col("tilt"), F.col("pull"))
        words = F.col("n") * F.col("size") * rate
        sums = counts.join(state, "key").groupBy("key").agg(
            F.sum(words).alias("given"), F.sum(words * (1 - rate / CAP) * F.col("pull")).alias("slope")
        )
        over = F.col("given") - F.col("target")
        low, high = F.when(over < 0, F.col("tilt")).otherwise(F.col("low")), F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.when(F.col("slope") > 0, over / F.col("slope"))
        near = F.abs(over) <= F.col("target") * TOLERANCE
        step = F.when(near, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = stored(
            state.join(sums, "key").select("key", "target", step.alias("tilt"), low.alias("low"), high.alias("high"), near.alias("near")),
            "tilts",
        )
        if not state.where("not near").count():
            break
    return state.select("key", "tilt")


def _threshold(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """`key` and `threshold`: the rounding that brings each source's whole copies nearest to its target.

    A document at rate r has floor(r) copies, and one more if its draw lies below the
    threshold. Sums of words by draw, first coarse and then fine, give the threshold exactly
    enough to miss the target by about one document.
    """
    sure = F.floor("rate") * F.col("size")
    first = sized.groupBy("key", F.floor(F.col("draw") * COARSE).alias("coarse")).agg(
        F.sum(sure).alias("sure"), F.sum(F.when(F.col("draw") < 1, F.col("size")).otherwise(0)).alias("extra")
    )
    order = Window.partitionBy("key").orderBy("coarse")
    first = first.select("key", "coarse", "extra", F.sum("extra").over(order).alias("up_to"), F.sum("sure").over(Window.partitionBy("key")).alias("sure"))
    first = first.join(sources.select("key", "target"), "key").withColumn("wanted", F.col("target") - F.col("sure"))
    edge = first.where((F.col("up_to") > F.col("wanted")) & (F.col("coarse") < COARSE)).groupBy("key").agg(
        F.min(F.struct("coarse", (F.col("wanted") - F.col("up_to") + F.col("extra")).alias("wanted"))).alias("edge")
    )
    edge = stored(edge.select("key", "edge.*"), "rounding")
    inner = F.floor((F.col("draw") * COARSE - F.col("coarse")) * FINE)
    within = sized.join(edge, "key").where(F.floor(F.col("draw") * COARSE) == F.col("coarse"))
    second = within.groupBy("key", "coarse", "wanted", inner.alias("fine")).agg(F.sum("size").alias("extra"))
    up_to = F.sum("extra").over(Window.partitionBy("key").orderBy("fine"))
    # The cut before or after the fine step that crosses the target, whichever is nearer.
    passed = second.withColumn("up_to", up_to).where(F.col("up_to") - F.col("extra") / 2 <= F.col("wanted"))
    fine = passed.groupBy("key").agg(F.max("fine").alias("fine"))
    cut = (F.col("coarse") + F.coalesce(F.col("fine") + 1, F.lit(0)) / FINE) / COARSE
    return edge.join(fine, "key", "left").select("key", cut.alias("threshold"))


def mix(docs: DataFrame, weights: DataFrame, share: float, size: Column) -> DataFrame:
    """Every input row and column with `copies` and `size`, `source_size`, `target`, `rate`.

    `weights` has `source` and `weight`, one row a source; a source without a row weighs 0 and
    is left out of the mix. `size` is an expression over the columns of `docs`. The sources
    together get `share` times all words. Rows without words keep the copies their rate gives.
    Draws depend on doc_id and text alone, so reruns agree, and rows equal in both are taken
    alike. A null source is a source of its own; an empty table gives an empty result. Input
    columns named like the added ones are replaced.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    uniform = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    read = docs.select(row.alias("doc"), _key(F.col("source")).alias("key"), size.cast("long").alias("size"), uniform.alias("uniform"))
    narrow = stored(read.select("key", "size", "uniform"), "sizes")

    totals = narrow.groupBy("key").agg(F.sum("size").alias("words"), F.avg("size").alias("mean"))
    weighed = weights.select(_key(F.col("source")).alias("key"), F.col("weight").cast("double").alias("weight"))
    totals = totals.join(weighed, "key", "left").fillna(0.0, ["weight"])
    targets = shared_targets(totals.where((F.col("weight") > 0) & (F.col("words") > 0)), share).select("key", "target")
    sources = stored(totals.join(targets, "key", "left").fillna(0.0, ["target"]), "sources")

    pull = F.col("size") / (F.col("size") + F.col("mean"))
    counts = narrow.groupBy("key", "size").agg(F.count("*").alias("n")).join(sources.select("key", "mean"), "key")
    tilts = _tilts(stored(counts.select("key", "size", "n", pull.alias("pull")), "size-counts"), sources)
    known = stored(sources.join(tilts, "key", "left"), "sources")

    rate = (
        F.when(F.col("tilt").isNotNull(), _rate(F.col("tilt"), pull))
        .when(F.col("words") == 0, F.when(F.col("weight") > 0, 1.0).otherwise(0.0))
        .when(F.col("target") > 0, CAP)
        .otherwise(0.0)
    )
    # A draw below one half happens with the probability of the rate's fraction; whole rates never draw.
    odds = F.col("uniform") / (F.col("rate") - F.floor("rate"))
    draw = F.when(F.col("rate") > F.floor("rate"), odds / (1 + odds)).otherwise(1.0)
    drawn = lambda rows: rows.join(known, "key").withColumn("rate", rate).withColumn("draw", draw)
    final = stored(known.join(_threshold(drawn(narrow), known), "key", "left").fillna(0.5, ["threshold"]), "sources")
    known = final
    copies = F.floor("rate") + F.when(F.col("draw") < F.col("threshold"), 1).otherwise(0)
    return unpacked(
        drawn(read),
        size=F.col("size"),
        source_size=F.col("words"),
        target=F.col("target"),
        rate=F.col("rate"),
        copies=copies.cast("int"),
    )


def mixed(docs: DataFrame, weights: DataFrame, share: float) -> DataFrame:
    """The mix itself: the input's rows and columns, each row as often as `mix` takes it."""
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    packed = docs.select(row.alias("doc"), "doc_id", "text", "source")
    rates = mix(packed, weights, share, word_count(F.col("text")))
    return unpacked(rates.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))))
