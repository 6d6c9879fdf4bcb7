"""Removing runs of lines that repeat across a corpus, found by winnowing line hashes.

A window is the shortest run of lines from or up to a given line that has enough words. The line
with the smallest hash in a window is its fingerprint. Two texts that share a long enough run of
lines share all windows in it, and so their fingerprints: none is missed. Each fingerprint is
joined with the first place that has it in an equal window, the match is extended line by line
both ways, and the later run goes. Two texts are compared once for all matches at one distance. Neighbouring windows mostly have the same fingerprint, so
few matches are left to extend.

Everything is DataFrame work: line hashes are compared, never lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.rows import numbered, unpacked
from tidemark.sinks.scratch import stored

#: Words from which on a repeated run of lines is removed.
RUN_WORDS = 50


def _text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _lines(base: DataFrame) -> DataFrame:
    """Lines with words: `uid`, `doc_id`, `line` in the text, `at` among its lines with words, `hash`, `first` and `last` word."""
    words = F.regexp_count("content", F.lit(r"[^\x20\x09-\x0D]+"))
    exploded = base.select("uid", F.col("doc.doc_id").alias("doc_id"), F.posexplode(_text_lines(F.col("doc.text"))).alias("line", "content"))
    counted = exploded.select("uid", "doc_id", "line", F.xxhash64(F.trim("content")).alias("hash"), words.alias("words")).where("words > 0")
    order = Window.partitionBy("uid").orderBy("line")
    return counted.select(
        "uid",
        "doc_id",
        "line",
        (F.row_number().over(order) - 1).alias("at"),
        "hash",
        (F.sum("words").over(order) - F.col("words")).alias("first"),
        F.sum("words").over(order).alias("last"),
    )


def fingerprint_lines(lines: DataFrame, run_words: int) -> DataFrame:
    """The line with the smallest hash in each window (the last of several), and the window's `key`.

    Each line begins one window and ends another. The key, a hash of the window's line hashes,
    tells apart places that share the fingerprint but not what is around it.
    """
    whole = F.max("last").over(Window.partitionBy("uid"))
    onward = Window.partitionBy("uid").orderBy("first").rangeBetween(0, run_words - 1)
    backward = Window.partitionBy("uid").orderBy("last").rangeBetween(1 - run_words, 0)

    def of(window, full: Column) -> Column:
        least = F.min(F.struct("hash", (-F.col("at")).alias("back"))).over(window)
        return F.struct(full.alias("full"), (-least["back"]).alias("at"), F.xxhash64(F.collect_list("hash").over(window)).alias("key"))

    both = lines.select(
        "uid", "doc_id", of(onward, whole - F.col("first") >= run_words).alias("onward"), of(backward, F.col("last") >= run_words).alias("backward")
    )
    return both.select("uid", "doc_id", F.inline(F.array("onward", "backward"))).where("full").drop("full").distinct()


def repeated_runs(base: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Runs of lines that occur earlier: `uid`, `line_from`, `line_to` in the text, and the earlier `source_id`.

    Earlier means a smaller doc_id (null last), and within a document further up.
    """
    lines = stored(_lines(base), "lines")
    marks = stored(fingerprint_lines(lines, run_words), "line-fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "uid", "at")
    firsts = marks.groupBy("key").agg(F.min(place).alias("source"), F.count("*").alias("n")).where("n > 1")
    pairs = marks.join(firsts, "key").where(place > F.col("source"))
    pairs = pairs.select("uid", "at", F.col("source.uid").alias("source"), F.col("source.at").alias("source_at"), F.col("source.doc_id").alias("source_id"))
    pairs = stored(pairs.distinct(), "line-matches")

    line = F.struct("at", "hash", "line", "first", "last")
    matched = pairs.select("uid").union(pairs.select("source")).distinct()
    arrays = lines.join(matched, "uid", "left_semi").groupBy("uid").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    arrays = stored(arrays, "line-arrays")
    hashes = arrays.select(F.col("uid").alias("source"), F.col("lines.hash").alias("theirs"))
    # Matches that two texts have at one distance lie on one diagonal, which is compared once.
    shift = (F.col("at") - F.col("source_at")).alias("shift")
    diagonals = pairs.select("uid", "source", "source_id", shift).distinct()
    both = diagonals.join(arrays, "uid").join(hashes, "source")

    ours, theirs = F.col("lines.hash"), F.col("theirs")
    begin, end = F.greatest("shift", F.lit(0)), F.least(F.size(ours), F.size(theirs) + F.col("shift"))
    both = both.withColumns({"ours": ours, "begin": begin.cast("int"), "end": end.cast("int")})
    # The lines that differ, with a border on either side, part the diagonal into runs of equal lines.
    inner = F.filter(F.sequence("begin", F.col("end") - 1), lambda i: F.get("ours", i) != F.get("theirs", i - F.col("shift").cast("int")))
    both = both.withColumn("borders", F.concat(F.array(F.col("begin") - 1), inner, F.array("end")))
    gaps = F.transform(
        F.sequence(F.lit(0), F.size("borders") - 2),
        lambda i: F.struct((F.get("borders", i) + 1).alias("lo"), (F.get("borders", i + 1) - 1).alias("hi")),
    )
    long_enough = lambda run: (run["lo"] <= run["hi"]) & (F.get("lines", run["hi"])["last"] - F.get("lines", run["lo"])["first"] >= run_words)
    found = F.transform(
        F.filter(gaps, long_enough),
        lambda run: F.struct(F.get("lines", run["lo"])["line"].alias("line_from"), F.get("lines", run["hi"])["line"].alias("line_to")),
    )
    return both.select("uid", "source_id", F.inline(found)).select("uid", "line_from", "line_to", "source_id").distinct()


def drop_repeated_lines(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Every input row and column, its `text` without lines of repeated runs.

    Adds `removed_lines` (their numbers in the old text, from 0) and `source_ids` (the documents
    that had the runs before). A run counts from `run_words` words on, whatever blank lines lie
    within; the first place that has it keeps it. Lines match without the spaces around them.
    Texts without such runs, null ones included, stay as they are. Of repeated rows the first
    stays whole. An empty table gives an empty result, and input columns named like the added
    ones are replaced.
    """
    base = numbered(docs, "line-dedup")
    runs = stored(repeated_runs(base, run_words), "repeated-runs")
    lines = runs.select("uid", F.explode(F.sequence("line_from", "line_to")).alias("line"), "source_id")
    removed = lines.groupBy("uid").agg(F.array_sort(F.collect_set("line")).alias("removed"), F.array_sort(F.collect_set("source_id")).alias("sources"))
    # What is removed grows with the corpus: never broadcast it.
    joined = base.join(removed.hint("merge"), "uid", "left").withColumn("content", _text_lines(F.col("doc.text")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("content") - 1), F.col("removed"))
    left = F.array_join(F.transform(stay, lambda i: F.get("content", i)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(left)
    return unpacked(
        joined.withColumn("left", text),
        text=F.col("left"),
        removed_lines=F.coalesce("removed", F.array().cast("array<int>")),
        source_ids=F.coalesce("sources", F.array().cast("array<long>")),
    )
