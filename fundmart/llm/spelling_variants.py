"""Words of a corpus that differ by one letter, and the common form that a rare one stands for.

The vocabulary is a trie held as a table: a node is the text of a prefix, with the letters
that follow it. States (word, node, shift, edits) move through it level by level, each
level one join with the nodes of that depth. A word's own path needs no search, so the
states without an edit are its prefixes; an edit leads to another child of the node, and
from there the rest of the word must match letter by letter. States that reach the end
of a word name a neighbour.

One edit leaves the first or the second half of a word untouched. Words are therefore
searched forwards with edits in their second half, and backwards, in a trie of reversed
words, with edits in what is then the second half. That way states branch only deep in
the trie, where nodes have few children.

Words longer than ``LONGEST_PATH`` letters would need a join per letter. They meet by the
half that an edit leaves untouched instead, and are compared as a whole.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.llm.corpus import read_corpus, stored

RUN = "[A-Za-z\\u00C0-\\u00FF]+"
MIN_LETTERS, MIN_COUNT = 6, 5
# One in so many runs of a document loses a letter, so that misspellings are sure to occur.
DAMAGED_ONE_IN = 199
# How many times as common as a word its form must be.
FORM_RATIO = 5
LONGEST_PATH = 64
# Marks the end of a word in the trie; smaller than every letter.
END = "."


def damaged_words(docs: DataFrame) -> DataFrame:
    """Every run of letters in every text, lower-cased for A-Z, with a letter left out of some.

    A hash of document id and run decides which runs lose a letter and which one, so a run
    that repeats within a document is treated alike each time.
    """
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(RUN), F.lit(0))).alias("run"))
    h = F.crc32(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "run").cast("binary"))
    at = (h % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    return runs.select(F.when(h % DAMAGED_ONE_IN == 0, shorter).otherwise(F.col("run")).alias("word"))


def vocabulary(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of the words that are long and common enough."""
    counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def _letter(word: str, at: Column | int) -> Column:
    """The letter at a position counted from 0."""
    return F.substring(word, F.lit(1) + at, F.lit(1))


def _next_level(states: DataFrame, nodes: DataFrame, depth: int) -> DataFrame:
    """States one letter further down, each with at most one edit.

    Without an edit so far, a larger letter than the word's own is a replacement (the smaller
    one is found from the other word), and the word's next letter means that its own is
    left out. After an edit the letter must be the word's.
    """
    own, following = _letter("path", depth), _letter("path", depth + 1)
    down = states.join(nodes, "node").select("path", "node", "shift", F.explode("letters").alias("letter"))
    letter, moved = F.col("letter"), F.col("shift")
    outcomes = F.when(moved >= 0, F.when(letter == _letter("path", moved + depth), F.array(moved))).otherwise(
        F.array_compact(F.array(F.when(letter > own, F.lit(0)), F.when(letter == following, F.lit(1)))))
    return down.select("path", F.concat("node", "letter").alias("node"), F.explode(outcomes).alias("shift"))


def _short_neighbours(words: DataFrame) -> DataFrame:
    """Pairs of words up to ``LONGEST_PATH`` letters that are one edit apart, found through the trie."""
    # Paths run forwards and backwards; the first character tells which, so the two tries never meet.
    both = F.array(
        F.struct(F.concat(F.lit(">"), "word", F.lit(END)).alias("path"), F.floor(F.length("word") / 2).alias("free")),
        F.struct(F.concat(F.lit("<"), F.reverse("word"), F.lit(END)).alias("path"), F.ceil(F.length("word") / 2).alias("free")))
    paths = stored(words.select(F.explode(both).alias("p")).select("p.path", (F.col("p.free") + 1).cast("int").alias("free")))
    first, last = paths.agg(F.min("free"), F.max(F.length("path"))).first()
    found, survivors = [], None
    for depth in range(first or 0, last or 0):
        alive = paths.where(F.length("path") > depth)
        nodes = alive.groupBy(F.substring("path", 1, depth).alias("node")).agg(F.collect_set(_letter("path", depth)).alias("letters"))
        # Shift -1: no edit yet; 0 or 1: how far the word is ahead of the node since its edit.
        untouched = alive.where((F.col("free") <= depth) & (F.length("path") > depth + 1)).select(
            "path", F.substring("path", 1, depth).alias("node"), F.lit(-1).alias("shift"))
        states = untouched if survivors is None else untouched.unionByName(survivors)
        level = stored(_next_level(states, nodes, depth))
        ended = F.col("node").endswith(END)
        found.append(level.where(ended))
        survivors = level.where(~ended)
    pairs = words.sparkSession.createDataFrame([], "path string, node string, shift int")
    for level in found:
        pairs = pairs.unionByName(level)

    def word(path: str) -> Column:
        letters = F.expr(f"substring({path}, 2, length({path}) - 2)")
        return F.when(F.col(path).startswith("<"), F.reverse(letters)).otherwise(letters)

    return pairs.select(word("path").alias("a"), word("node").alias("b"))


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs one edit apart among words of ``LONGEST_PATH`` letters or more, which meet by an untouched half."""
    size = F.length("word")

    def halves(total: Column) -> Column:
        """Both halves of a word, cut as for a longer word of ``total`` letters."""
        first = F.floor(total / 2).cast("int")
        parts = F.array(F.struct(F.lit("first").alias("side"), F.left("word", first).alias("text")),
                        F.struct(F.lit("last").alias("side"), F.right("word", total - first).alias("text")))
        return F.explode(parts).alias("half")

    own = words.select(F.col("word").alias("a"), size.alias("total"), halves(size))
    same = words.select(F.col("word").alias("b"), size.alias("total"), halves(size))
    shorter = words.select(F.col("word").alias("b"), (size + 1).alias("total"), halves(size + 1))
    met = own.join(same.unionByName(shorter), ["total", "half"])
    return met.where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")


def neighbours(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for every two words that one inserted, deleted or replaced letter tells apart, both ways round."""
    size = F.length("word")
    pairs = _short_neighbours(words.where(size <= LONGEST_PATH)).unionByName(_long_neighbours(words.where(size >= LONGEST_PATH)))
    return pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")),
    )).alias("p")).select("p.*").distinct()


def _with_roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one; every round doubles the distance covered."""
    links = stored(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(links.join(further, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        if longer.where("moved").isEmpty():
            return forms.join(links, "word")
        links = longer.drop("moved")


def group_variants(words: DataFrame) -> DataFrame:
    """Each word of a vocabulary with its common form, the last form in that chain, and its neighbours' number.

    ``words`` has distinct, non-null ``word`` and its count ``n``. A word's form is its most common
    neighbour, the smallest on ties, if that is ``FORM_RATIO`` times as common as the word.
    """
    words = stored(words)
    near = neighbours(words.select("word"))
    counted = near.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = counted.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best"))
    common = -F.col("best.n") >= F.col("n") * FORM_RATIO
    forms = stored(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, -F.col("best.n")).alias("form_n")))
    return _with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of a folder's documents.

    Null and empty texts have no words. Texts are read whole, repeated rows count each time,
    and columns other than ``doc_id`` and ``text`` are ignored.
    """
    return group_variants(vocabulary(damaged_words(read_corpus(spark, tables_dir, "documents"))))
