"""Spelling variants: words one letter apart, and the common form each rare one stands for.

The words form two tries, one read forwards and one read backwards.  Every node
of either trie has a number, so that a word with one place left open is a pair
of numbers: the node of what comes before the place and the node of what comes
after it.  Words that meet in a pair differ in that place alone.  A pair is met by
at most one word per letter of the alphabet, and by one word that lacks the
letter, so no group grows with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import written

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 7   # shorter words have too many neighbours to tell a variant from another word
LEAST_COUNT = 2     # words seen once are not looked at
CLEARLY = 10        # a form is at least this many times as frequent as its variant
SHALLOW = 6         # nodes up to this depth are numbered by their letters, 7 bits each; deeper ones are counted
ALONE = 0           # stands for a node that no other word passes, so that nobody can be met there


def plain_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each run of letters long enough to count, with A to Z in lower case."""
    runs = F.regexp_extract_all(F.col("text"), F.lit(f"[{LETTERS}]{{{LEAST_LETTERS},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.length("word") == F.octet_length("word")  # for these, lower() is the same and faster
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.when(plain, F.lower("word")).otherwise(F.translate("word", upper, upper.lower())))


def count_words(words: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of the words that are long and frequent enough.  What holds other characters is no word."""
    counts = words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    return counts.where(F.col("word").rlike(f"^[a-zÀ-ÿ]{{{LEAST_LETTERS},}}$"))


def shared_letters(a: str, b: str) -> int:
    """How many letters two words begin with in common."""
    for n, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return n
    return min(len(a), len(b))


def trie_nodes(words: DataFrame, spelled: Column, name: str) -> DataFrame:
    """``words`` with the numbers of the trie nodes that ``spelled`` passes, the root first, as array ``name``.

    Words that share a deep node share their first letters and so a task, which
    reads them in order and numbers a node when it first comes by.
    """
    def numbered(batches):
        from pyspark import TaskContext
        new = -1 - (TaskContext.get().partitionId() << 40)
        last, path = "", [1]
        for batch in batches:
            found, nodes, ends = batch.column(batch.num_columns - 1).to_pylist(), [], [0]
            before = shared_letters(last, found[0]) if found else 0
            for word, following in zip(found, found[1:] + found[-1:]):  # the last one is taken to share all its nodes
                after = shared_letters(word, following)
                path = path[:before + 1]
                for depth in range(before, max(after, min(SHALLOW, len(word)))):
                    if depth < SHALLOW:
                        code = ord(word[depth])
                        path.append(path[-1] << 7 | (code - 96 if code < 128 else code - 160))
                    else:
                        path.append(new)
                        new -= 1
                nodes += path
                nodes += [ALONE] * (len(word) + 1 - len(path))
                ends.append(len(nodes))
                last, before = word, after
            column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(nodes, pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], [*batch.schema.names[:-1], name])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    spread = words.withColumn("_spelled", spelled).repartition(F.substring("_spelled", 1, SHALLOW))
    return spread.sortWithinPartitions("_spelled").mapInArrow(numbered, f"{kept}, {name} array<bigint>")


def open_places(words: DataFrame) -> DataFrame:
    """A row per word and place: the nodes ``before`` and ``after`` it, and what the word has there.

    ``kind`` is 0 where nothing is left out, 1 where a letter is, and 2 where
    that letter repeats the one before it, so that leaving out either gives the
    same word.  Places where no other word can be met are left out.
    """
    def opened(batches):
        for batch in batches:
            lists = batch.column(2)
            ends = np.asarray(lists.offsets).astype(np.int64)
            first, size = ends[:-1] - ends[0], np.diff(ends) - 1  # size: letters of each word
            before = np.asarray(lists.flatten())
            after = np.asarray(batch.column(3).flatten())
            row = np.repeat(np.arange(len(size)), size + 1)
            place = np.arange(len(before)) - first[row]
            gap_after = after[first[row] + size[row] - place]
            inner = place < size[row]
            skip_after = after[(first[row] + size[row] - place - 1)[inner]]
            codes = np.frombuffer("".join(batch.column(0).to_pylist()).encode("utf-32-le"), "<u4")
            again = np.concatenate(([False], codes[1:] == codes[:-1])) & (place[inner] > 0)
            columns = [np.concatenate(c) for c in (
                (before, before[inner]), (gap_after, skip_after), (np.zeros(len(row), np.int8), 1 + again.astype(np.int8)), (row, row[inner]))]
            met = (columns[0] != ALONE) & (columns[1] != ALONE)
            before, after, kind, row = [pa.array(c[met]) for c in columns]
            yield pa.RecordBatch.from_arrays([before, after, kind, batch.column(1).take(row), batch.column(0).take(row)],
                                             ["before", "after", "kind", "n", "word"])

    return words.select("word", "n", "forwards", "backwards").mapInArrow(
        opened, "before long, after long, kind byte, n long, word string")


def neighbours(places: DataFrame) -> DataFrame:
    """For each word with neighbours: their number ``n_near``, the most frequent one and how often it occurs."""
    def met(batches):
        """Groups of rows with the same open place, the most frequent word first; singles are left out."""
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            before, after = rows.column("before").to_numpy(), rows.column("after").to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], (before[1:] != before[:-1]) | (after[1:] != after[:-1]))))
            rest = rows.slice(int(starts[-1])).combine_chunks()  # may go on in the next batch
            sizes = np.diff(starts)
            yield rows.take(pa.array(np.flatnonzero(np.repeat(sizes > 1, sizes)))), sizes[sizes > 1]
        if rest is not None and len(rest) > 1:
            yield rest, np.array([len(rest)])

    def near(batches):
        for rows, sizes in met(batches):
            if not len(sizes):
                continue
            kind, row = rows.column("kind").to_numpy(), np.arange(len(rows))
            starts = np.cumsum(sizes) - sizes
            group = np.repeat(np.arange(len(sizes)), sizes)
            none = len(rows)

            def first(which: np.ndarray) -> np.ndarray:
                return np.minimum.reduceat(np.where(which, row, none), starts)[group]

            lacking, having = kind == 0, kind > 0
            top = first(having)
            other = np.where(row == top, first(having & (row != top)), top)  # the best with another letter there
            best = np.where(lacking, first(kind == 1), np.where(kind == 1, np.minimum(other, first(lacking)), other))
            count = np.where(lacking, np.add.reduceat(kind == 1, starts, dtype=np.int64)[group],
                             np.add.reduceat(having, starts, dtype=np.int64)[group] - 1
                             + (kind == 1) * np.add.reduceat(lacking, starts, dtype=np.int64)[group])
            linked = np.flatnonzero(count)
            form = rows.select(["n", "word"]).take(pa.array(best[linked]))
            yield from pa.table({"word": rows.column("word").take(pa.array(linked)), "near": count[linked],
                                 "form_n": form.column("n"), "form": form.column("word")}).to_batches()

    order = ["before", "after", F.col("n").desc(), "word"]
    found = places.repartition("before", "after").sortWithinPartitions(*order).mapInArrow(
        near, "word string, near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached by going from form to form.

    Each round doubles the steps taken.  As a form is several times as frequent
    as its variant, chains have a few steps and there are no circles.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        if moved.where("moved").isEmpty():
            return roots
        roots = moved.drop("moved")


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each different word of ``words``.

    ``words`` has a row per occurrence with a lower-cased ``word``, as
    ``plain_words`` gives them.  Two words are near if one inserted, deleted or
    replaced letter turns one into the other; ``n_near`` counts a word's near
    words.  Its ``form`` is the most frequent of them, the first in code-point
    order among equals, if that one is ``CLEARLY`` times as frequent as the word;
    ``root`` follows forms to the last and is the word itself where there is none.
    Null words and other columns are ignored; an empty table gives an empty result.
    """
    counted = written(count_words(words), "spelling_words")
    nodes = written(trie_nodes(trie_nodes(counted, F.col("word"), "forwards"), F.reverse("word"), "backwards"), "spelling_nodes")
    near = counted.join(neighbours(open_places(nodes)), "word", "left")
    common = F.col("form_n") >= CLEARLY * F.col("n")
    near = written(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *[
        F.when(common, F.col(c)).alias(c) for c in ("form", "form_n")]), "spelling_near")
    roots = follow(near.where("form is not null"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
