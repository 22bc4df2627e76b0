"""Spelling variants: rare words next to a much more frequent word of almost the same letters.

Two words are near if one inserted, deleted or replaced letter makes one into
the other.  Such an edit changes little about how often each group of letters
occurs: at most one group gains a letter and one loses a letter.  So words are
arranged in a trie by their counts of successive letter groups, and a
depth-first search spends a budget of one surplus and one deficit on the way
down.  The few words at the leaves that it reaches are compared letter by letter.

The trie is too large for one task, so its top levels are the partition key.
Each branch is searched by the words that can reach it within the budget, and a
branch with more than ``BRANCH_WORDS`` words is split among several tasks.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored

RUN = "[A-Za-zÀ-ÿ]+"
# Letter groups from the top of the trie down; all other letters make up a last group.
GROUPS = ["e", "an", "ti", "or", "sl", "dhc", "ugm"]
MIN_LETTERS, MIN_COUNT = 6, 5
DOMINANCE = 5                # a variant's form is at least so many times as frequent
BRANCH_WORDS = 20_000


def corpus_words(docs: DataFrame) -> DataFrame:
    """Every word of every text, with ASCII letters in lower case: ``doc_id, word``.  A null text has none."""
    plain = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(plain, F.lit(RUN), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough."""
    return (words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def _counts(word: str) -> Column:
    """How many letters of each group a word has, the last group being all others."""
    left, out = F.col(word), []
    for group in GROUPS:
        rest = F.translate(left, group, "")
        out.append(F.length(left) - F.length(rest))
        left = rest
    return F.array(*out, F.length(left))


def _reach(levels: int) -> list[list[int]]:
    """Every change of ``levels`` counts within a budget of one surplus and one deficit."""
    steps = {tuple((i == up) - (i == down) for i in range(levels)) for up in range(-1, levels) for down in range(-1, levels)}
    return [list(step) for step in sorted(steps)]


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


class Trie:
    """Words by their counts of successive letter groups."""

    def __init__(self):
        self.root: dict = {}

    def add(self, word: str, n: int, counts: list[int]) -> None:
        node = self.root
        for count in counts:
            node = node.setdefault(count, {})
        # Two near words share their first or their last half, whichever the edit is not in.
        half = len(word) // 2
        node.setdefault(("first", word[:half]), []).append((word, n))
        node.setdefault(("last", word[-half:]), []).append((word, n))

    def near(self, word: str, counts: list[int]) -> dict[str, int]:
        """The words one edit away, with their frequencies."""
        found: dict[str, int] = {}
        levels, length = len(counts), len(word)
        waiting = [(self.root, 0, 1, 1, length)]
        while waiting:
            node, level, surplus, deficit, size = waiting.pop()
            if level < levels:
                count = counts[level]
                if count in node:
                    waiting.append((node[count], level + 1, surplus, deficit, size))
                if surplus and count + 1 in node:
                    waiting.append((node[count + 1], level + 1, 0, deficit, size + 1))
                if deficit and count - 1 in node:
                    waiting.append((node[count - 1], level + 1, surplus, 0, size - 1))
                continue
            half = size // 2                            # all words of a leaf have ``size`` letters
            for key in (("first", word[:half]), ("last", word[-half:])):
                for other, n in node.get(key, ()):
                    if one_edit(word, other):
                        found[other] = n
        return found


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per branch, first the words it holds and then those that search it, as the rows come."""
    def rows():
        for batch in batches:
            yield from zip(*[column.to_pylist() for column in batch.columns])
    out = []
    for _, branch in groupby(rows(), key=lambda row: row[:2]):
        trie = Trie()
        for _, _, searches, word, n, counts in branch:
            if not searches:
                trie.add(word, n, counts)
                continue
            near = trie.near(word, counts)
            if near:
                n, form = min((-n, other) for other, n in near.items())
                out.append((word, len(near), -n, form))
            if len(out) >= 10_000:
                yield _batch(out)
                out = []
    if out:
        yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["word", "n_near", "form_n", "form"])


def _levels(keyed: DataFrame) -> int:
    """How many top levels of the trie make branches that fit a task; all, if even words of equal counts are too many."""
    leaves = stored(keyed.groupBy("counts").agg(F.count(F.lit(1)).alias("n")), "spelling-leaves")
    for levels in range(3, len(GROUPS) + 1, 2):
        largest = leaves.groupBy(F.slice("counts", 1, levels)).agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0]
        if (largest or 0) <= BRANCH_WORDS:
            return levels
    return len(GROUPS) + 1


def near_words(words: DataFrame) -> DataFrame:
    """For each word of ``word, n`` with near words: how many, and the most frequent one (among equals the smallest)."""
    keyed = words.select("word", "n", _counts("word").alias("counts"))
    levels = _levels(keyed)
    keyed = keyed.withColumn("branch", F.slice("counts", 1, levels))
    parts = keyed.groupBy("branch").agg(F.ceil(F.count(F.lit(1)) / F.lit(BRANCH_WORDS)).cast("int").alias("parts"))
    held = (keyed.join(parts, "branch")
            .select("branch", F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part"), F.lit(0).alias("searches"),
                    "word", "n", "counts"))
    reached = F.transform(F.lit(_reach(levels)), lambda step: F.zip_with("branch", step, lambda a, b: a + b))
    searches = (keyed.select(F.explode(reached).alias("branch"), "word", "n", "counts").join(parts, "branch")
                .select("branch", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("searches"),
                        "word", "n", "counts"))
    found = (held.unionByName(searches).repartition("branch", "part").sortWithinPartitions("branch", "part", "searches")
             .mapInArrow(_search, "word string, n_near long, form_n long, form string"))
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for words with a form, following forms to the last.

    Each pass doubles the steps taken.  A form is ``DOMINANCE`` times as
    frequent as its word, so chains are short and a few passes do.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                    F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   dominance: float = DOMINANCE) -> DataFrame:
    """Groups the spelling variants among ``words`` (one row per occurrence, column ``word``).

    Returns one row per word with ``min_letters`` letters and ``min_count``
    occurrences: ``word, form, root, n, n_near, form_n``.  ``form`` is its most
    frequent near word, if that is ``dominance`` times as frequent, else null;
    ``root`` is the last in the chain of forms, or the word itself.  Null and
    empty words count for nothing; an empty table gives no rows.
    """
    if dominance <= 1:
        raise ValueError("a form must be more frequent than its variants")
    known = stored(vocabulary(words, min_letters, min_count), "spelling-words")
    near = known.join(near_words(known), "word", "left").withColumn("formed", F.col("form_n") >= F.col("n") * F.lit(dominance))
    near = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                              F.when(F.col("formed"), F.col("form")).alias("form"),
                              F.when(F.col("formed"), F.col("form_n")).alias("form_n")), "spelling-forms")
    return (near.join(_roots(near.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
