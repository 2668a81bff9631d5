"""Line deduplication: a line that repeats an earlier one, up to one changed word, is dropped.

Deletion neighbourhood: every line emits a hash of itself and of what is left
without each of its words.  Lines one word apart have such a hash in common;
the words of each pair found so are then compared.
Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import written

NEAR_WORDS = 5  # from this length on, one changed word leaves a line 80 % the same


def _spaced(line: Column) -> Column:
    """The line's words with single spaces between them.  Most lines are so already and are only looked at."""
    uneven = line.startswith(" ") | line.endswith(" ")
    for space in ("  ", "\t", "\r", "\f", "\v"):
        uneven |= line.contains(space)
    return F.when(uneven, F.trim(F.regexp_replace(line, r"\s+", " "))).otherwise(line)


def _halves(text: Column, size: Column) -> Column:
    """Hashes of the line's first and last half, which an edit in the other half leaves alone.

    A line with one word more has halves of the same lengths among its own.
    """
    return F.array_distinct(F.flatten(F.array(*[
        F.array(F.struct(F.lit(True).alias("first"), n.alias("kept"), F.xxhash64(n, F.call_function("substring_index", text, F.lit(" "), n)).alias("half")),
                F.struct(F.lit(False).alias("first"), n.alias("kept"), F.xxhash64(n, F.call_function("substring_index", text, F.lit(" "), -n)).alias("half")))
        for n in (((size - 1) / 2).cast("int"), (size / 2).cast("int"))])))


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether two lists of words, not equal, differ by one replaced or added word: after their first difference they agree."""
    equal = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    at = F.greatest(F.array_position(equal, F.lit(False)), F.lit(1)).cast("int")
    longest = F.greatest(F.size(a), F.size(b))
    rest = [F.slice(words, at + F.when(F.size(words) == longest, 1).otherwise(0), longest) for words in (a, b)]
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (rest[0] == rest[1])


def lines_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 0) and ``text`` of every line with a visible character."""
    lines = docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
    return lines.where(F.col("text").rlike(r"\S"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per line to drop: ``doc_id``, ``line``, the earliest like it (``first_doc_id``, ``first_line``) and ``edits``.

    Documents are ordered by ``doc_id``, lines by position.  Equal lines have 0
    edits.  Lines of five or more words also repeat an earlier line from which
    they differ by one replaced, left out or added word (1 edit), and white
    space between their words does not count.  Blank lines are never dropped.
    Null texts have no lines, and rows without ``doc_id`` are not deduplicated.
    Of repeated rows, equal lines share one place and are kept or dropped together.
    """
    lines = lines_of(docs.where("doc_id is not null"))
    lines = lines.withColumn("spaced", _spaced(F.col("text")))
    lines = lines.withColumn("size", F.length("spaced") - F.length(F.replace("spaced", F.lit(" "))) + 1)
    lines = lines.withColumn("text", F.when(F.col("size") >= NEAR_WORDS, F.col("spaced")).otherwise(F.col("text")))
    keyed = written(lines.select(
        F.struct("doc_id", "line").alias("place"), F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"),
        F.when(F.col("size") >= NEAR_WORDS, _halves(F.col("text"), F.col("size"))).alias("halves")), "lines")
    first = written(keyed.groupBy("a", "b").agg(F.min("place").alias("place"), F.first("halves").alias("halves")), "first_lines")

    # lines that share a half with another line, and are therefore worth comparing
    halves = first.select("place", F.inline("halves"))
    shared = halves.groupBy("first", "kept", "half").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    near = halves.join(shared, ["first", "kept", "half"]).groupBy("place.doc_id").agg(
        F.collect_set(F.struct("place.line", "first", "kept")).alias("wanted"))
    texts = docs.select(F.col("doc_id").cast("long"), F.split("text", "\n").alias("lines"))
    compared = written(texts.join(near, "doc_id").select("doc_id", "lines", F.inline("wanted")).select(
        F.struct("doc_id", "line").alias("place"), _spaced(F.get("lines", F.col("line"))).alias("text"), "first", "kept"), "compared_lines")

    # the variants: the whole line, and the line without each word outside the shared half
    size = F.size("words")
    gaps = F.when(F.col("first"), F.sequence(F.col("kept") + 1, size)).otherwise(F.sequence(F.lit(1), size - F.col("kept")))
    variants = F.transform(gaps, lambda i: F.struct(i.alias("gap"), F.xxhash64(
        F.concat(F.slice("words", 1, i - 1), F.slice("words", i + 1, size))).alias("variant")))
    whole = F.array(F.struct(F.lit(0).alias("gap"), F.xxhash64("words").alias("variant")))
    emitted = written(compared.withColumn("words", F.split("text", " ")).select("place", size.alias("size"), F.inline(F.concat(whole, variants))).distinct(), "line_variants")

    # same size and gap: one word replaced; a whole line that equals a longer one without a word: one word added
    replaced = emitted.groupBy("variant", "size", "gap").agg(F.min("place").alias("near"))
    added = emitted.select("variant", "place", F.when(F.col("gap") == 0, F.col("size")).otherwise(F.col("size") - 1).alias("size"),
                           (F.col("gap") == 0).alias("is_whole"))
    met = added.groupBy("variant", "size", "is_whole").agg(F.min("place").alias("near"))
    neighbours = emitted.join(replaced, ["variant", "size", "gap"]).select("place", "near").union(
        added.join(met.select("variant", "size", (~F.col("is_whole")).alias("is_whole"), "near"),
                   ["variant", "size", "is_whole"]).select("place", "near"))

    # equal hashes only propose a pair; its words decide
    words = compared.select("place", "text").distinct()  # several texts where a doc_id occurs twice
    pairs = neighbours.where("near < place").join(words, "place").join(
        words.select(F.col("place").alias("near"), F.col("text").alias("near_text")), "near")
    agreed = pairs.where(_one_word_apart(F.split("text", " "), F.split("near_text", " ")))
    earliest = agreed.groupBy("place").agg(F.min("near").alias("near"))

    kept = first.join(earliest, "place", "left").select("a", "b", "place", F.coalesce("near", "place").alias("first"))
    dropped = keyed.select("a", "b", F.col("place").alias("own")).join(kept, ["a", "b"]).where("own <> first")
    return dropped.select("own.doc_id", "own.line", F.col("first.doc_id").alias("first_doc_id"),
                          F.col("first.line").alias("first_line"), (F.col("place") != F.col("first")).cast("int").alias("edits"))


def without_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` with the ``dropped`` lines taken out of their texts."""
    lists = dropped.groupBy("doc_id").agg(F.collect_set("line").alias("_dropped"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_dropped", i))
    joined = docs.join(lists, "doc_id", "left")
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])
