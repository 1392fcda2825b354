"""Spelling variants: words one edit apart, grouped under the far more frequent spelling.

A word becomes a vector that counts its letters. One inserted or deleted letter changes one count by one, one replaced
letter changes two, so near words lie within a city-block distance of two. Words of each length are divided among the leaves of a k-d
tree; a word visits the leaves whose boxes its distance can reach, in the trees of its own length and the next. Within a leaf a
finer tree finds the words in reach, and only for those the order of the letters is compared.

The upper trees' borders are chosen on a bounded sample of words. They only balance the work: every word is filed and every word searches.

Defined results: a null text has no words. Repeated rows count each. A word without near words is a row of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barometer.llm.columns import stored, table

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Letters are counted in so many bins; letters that share one can only bring words closer.
BINS = 32
#: Words of one length that a leaf of the upper trees should hold, and words sampled to find the borders.
FILED, SAMPLED = 5_000, 200_000
#: Words in a leaf of the finer trees.
LEAF = 128
#: Pairs of words compared at once.
PAIRS = 1 << 20


def word_counts(documents: DataFrame, slip: int = 199, shortest: int = 6, fewest: int = 5) -> DataFrame:
    """Words of all texts with their occurrences ``n``: runs of letters, A to Z lower-cased.

    One in ``slip`` runs, by a hash of document and run, loses a letter: misspellings to test the grouping with.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("run"))
    hashed = runs.select("run", F.expr("crc32(cast(concat(coalesce(string(doc_id), ''), ':', run) as binary))").alias("h"))
    cut = F.expr("concat(substring(run, 1, int(h % length(run))), substring(run, int(h % length(run)) + 2))")
    return (hashed.select(F.when(F.col("h") % slip == 0, cut).otherwise(F.col("run")).alias("word"))
            .where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest))


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each bin the words have, a row for each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
    return np.bincount(owner * BINS + codes % BINS, minlength=len(words) * BINS).reshape(-1, BINS).astype(np.int32)


class Tree:
    """A k-d tree over rows of whole numbers; ``leaves`` lists the rows of each leaf."""

    def __init__(self, points: np.ndarray, size: int):
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(points, np.arange(len(points)), size)

    def _grow(self, points: np.ndarray, rows: np.ndarray, size: int):
        held = points[rows]
        if len(rows) > size:
            axis = int(held.var(0).argmax())
            border = int(np.median(held[:, axis]))
            if border == held[:, axis].max():
                border -= 1
            left = held[:, axis] <= border
            if left.any() and not left.all():
                return axis, border, self._grow(points, rows[left], size), self._grow(points, rows[~left], size)
        self.leaves.append(rows)
        return len(self.leaves) - 1

    def reached(self, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves, each with the rows of ``points`` whose city-block distance to its box is at most ``radius``."""
        stack = [(self.root, np.arange(len(points)), np.zeros((len(points), 0), np.int32), ())]
        while stack:
            node, rows, gaps, axes = stack.pop()
            if isinstance(node, int):
                yield node, rows
                continue
            axis, border, *children = node
            value = points[rows, axis]
            for child, gap in zip(children, (np.maximum(value - border, 0), np.maximum(border + 1 - value, 0)), strict=True):
                if axis in axes:  # the farther border along one axis counts
                    farther = gaps.copy()
                    farther[:, axes.index(axis)] = np.maximum(farther[:, axes.index(axis)], gap)
                    known = axes
                else:
                    farther, known = np.column_stack([gaps, gap]), (*axes, axis)
                near = farther.sum(1) <= radius
                if near.any():
                    stack.append((child, rows[near], farther[near], known))


def code_points(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether rows of two matrices of code points differ by exactly one edit; ``longer`` has as many columns or one more."""
    if shorter.shape[1] == longer.shape[1]:
        return (shorter != longer).sum(1) == 1
    ahead = np.logical_and.accumulate(shorter == longer[:, :-1], axis=1).sum(1)
    behind = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(1)
    return ahead + behind >= shorter.shape[1]


def near_pairs(filed: list[str], asking: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of filed and asking words that are one edit apart. Each list holds words of one length."""
    points, asked = letter_counts(filed).astype(float), letter_counts(asking).astype(float)
    squares, asked_squares = (points**2).sum(1), (asked**2).sum(1)
    letters, asked_letters = code_points(filed), code_points(asking)
    radius = 2 if letters.shape[1] == asked_letters.shape[1] else 1
    at_once = max(1, PAIRS // letters.shape[1])
    tree = Tree(points, LEAF)
    for leaf, rows in tree.reached(asked, radius):
        held = tree.leaves[leaf]
        step = max(1, PAIRS // len(held))
        for start in range(0, len(rows), step):
            some = rows[start : start + step]
            # One edit changes no count by more than one, so squares sum up to the distance itself.
            apart = squares[held] + asked_squares[some][:, None] - 2 * (asked[some] @ points[held].T)
            who, which = np.nonzero(apart <= radius)
            who, which = some[who], held[which]
            for part in range(0, len(who), at_once):
                one, two = who[part : part + at_once], which[part : part + at_once]
                right = one_edit(asked_letters[one], letters[two])
                yield two[right], one[right]


def upper_trees(words: DataFrame) -> dict[int, Tree]:
    """For each length of word, a tree whose leaves share out the words of that length."""
    lengths = {row["length"]: row["count"] for row in words.groupBy(F.length("word").alias("length")).count().collect()}
    share = min(1.0, SAMPLED / max(1, sum(lengths.values())))
    sample: dict[int, list[str]] = {length: [] for length in lengths}
    for row in words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20))).select("word").collect():
        sample[len(row["word"])].append(row["word"])
    return {length: Tree(letter_counts(some), max(1, len(some) * FILED // lengths[length])) for length, some in sample.items()}


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near``, ``near_n``: every two of ``words`` (word, n) that are one edit apart, in both directions."""
    trees = upper_trees(words)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each word in its own leaf, and as a visitor in every leaf within its reach."""
        for batch in batches:
            for length, rows in batch.groupby(batch["word"].str.len()):
                points = letter_counts(rows["word"].tolist())
                for other, radius, role in ((length, 0, False), (length, 2, True), (length + 1, 1, True)):
                    if other in trees:
                        for leaf, who in trees[other].reached(points, radius):
                            yield rows.iloc[who].assign(length=other, leaf=leaf, asks=role)

    def search(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        filed = group[~group["asks"]]
        visitors = group[group["asks"]]
        for length, asking in visitors.groupby(visitors["word"].str.len()) if len(filed) else ():
            for which, who in near_pairs(filed["word"].tolist(), asking["word"].tolist()):
                one = asking[["word", "n"]].iloc[who].reset_index(drop=True)
                two = filed[["word", "n"]].iloc[which].reset_index(drop=True)
                found.append(pd.concat([one, two], axis=1).set_axis(columns, axis=1))
                if length < len(filed["word"].iat[0]):  # the longer word does not visit the shorter one
                    found.append(pd.concat([two, one], axis=1).set_axis(columns, axis=1))
        return pd.concat(found) if found else pd.DataFrame({"word": [], "n": [], "near": [], "near_n": []})

    columns = ["word", "n", "near", "near_n"]
    filed = words.select("word", "n").mapInPandas(file, "word string, n long, length int, leaf int, asks boolean")
    tasks = min(1000, sum(len(tree.leaves) for tree in trees.values())) or 1
    return filed.repartition(tasks, "length", "leaf").groupBy("length", "leaf").applyInPandas(search, "word string, n long, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of ``form``s, for each row of ``forms``.

    Forms grow more frequent along a chain, so none is a ring. Each round doubles the part of the chain that is known.
    """
    known = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(known.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "spelling-roots")
        known = further.drop("moved")
        if not further.where("moved").limit(1).count():
            return known


def group_spellings(words: DataFrame, times: int = 5) -> DataFrame:
    """Each of ``words`` (word, n) with its number of near words, its form and the root of its chain of forms.

    The form is the most frequent near word if that is at least ``times`` as frequent, else null.
    """
    words = stored(words, "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.max("n").alias("own"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= times * F.col("own")
    near = stored(best.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"),
                              F.when(frequent, -F.col("best.less")).alias("form_n")), "near-words")
    return (words.join(near, "word", "left").join(roots(near.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_spellings(word_counts(table(spark, folder, "documents")))
