"""Lines that recur across documents, also with changing fields, found by a fixed-depth template tree.

A line's leaf in the tree is its number of tokens and its first tokens; tokens with digits count as
variable. Within a leaf, tokens are counted by their place. Those of a line that are about as frequent
as most others in it are part of its template, and any much rarer one is a variable field. Lines whose templates recur are dropped,
unless most of their document recurs as much: copies of whole documents are left to document
deduplication.

Lines are split and hashed in batches. All of it is counted by joins and aggregations over the
hashes, so neither a common line nor a leaf that holds many lines is ever gathered in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from marquee.llm.characters import code_points, in_groups
from marquee.session import materialize

LEADING_TOKENS = 3
FIELD_SHARE = 0.2  # a token less frequent than this share of a line's median token is a field
PASSAGE_WORDS = 50  # a line this long recurs once two texts have it
LINE_FIELDS = ["leaf", "line", "words", "chars"]
GROUP_CHARS = 1 << 19
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))


def tokens(line: Column) -> Column:
    """A line's tokens, those with digits as ``*``."""
    return F.split(F.regexp_replace(F.trim(line), r"\S*\d\S*", "*"), r"\s+")


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.cumprod(out)


def hashed_lines(lines: list[str], min_constant: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(leaf, line, tokens) of each line: hashes of its place in the tree and of all its tokens, and their number.

    Tokens with digits count as equal, but in the second hash only if the others make up the share
    ``min_constant`` of the line. A line without tokens has hashes of no meaning.
    """
    chars = code_points("\n".join([*lines, ""]))
    gap = (chars == 32) | ((chars >= 9) & (chars <= 13))
    edges = np.flatnonzero(np.diff(gap, prepend=True))  # tokens begin and end in turn
    starts, ends = edges[::2], edges[1::2]
    # a difference of running sums is the hash of a token, times a power that its place gives
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(chars * _powers(FACTOR, len(chars)))])
    token = _mixed((sums[ends] - sums[starts]) * _powers(INVERSE, len(chars))[starts])
    digits = np.flatnonzero((chars >= 48) & (chars <= 57))
    variable = np.zeros(len(token), bool)
    variable[np.searchsorted(starts, digits, "right") - 1] = True
    exact, token = token, np.where(variable, np.uint64(0), token)

    owner = np.searchsorted(np.flatnonzero(chars == 10), starts)
    count = np.bincount(owner, minlength=len(lines))
    first = np.cumsum(count) - count
    fields = np.bincount(owner[variable], minlength=len(lines))
    general = (count - fields) / np.maximum(count, 1) >= min_constant
    told = np.where(general[owner], token, exact)
    line = count.astype(np.uint64)
    place = np.arange(len(token)) - first[owner]
    some = np.flatnonzero(count)
    if len(some):
        line[some] += np.add.reduceat((told + FACTOR) * _powers(FACTOR, int(count.max()))[place], first[some])
    leaf = count.astype(np.uint64)
    padded = np.concatenate([token, np.zeros(LEADING_TOKENS, np.uint64)])
    for k in range(LEADING_TOKENS):
        leaf = _mixed(leaf * FACTOR + np.where(k < count, padded[first + k], np.uint64(k)))
    return leaf.view(np.int64), _mixed(line).view(np.int64), count


def _described(text: Column, min_constant: float) -> Column:
    """The different lines of each text that have tokens; ``chars`` adds up their different spellings."""

    @pandas_udf(StructType([StructField(name, ArrayType(LongType())) for name in LINE_FIELDS]))
    def described(texts: pd.Series) -> pd.DataFrame:
        plain, out = texts.fillna("").tolist(), []
        for group in in_groups(plain, GROUP_CHARS):
            spelled = [list(dict.fromkeys(plain[i].split("\n"))) for i in group]
            lines = [line for some in spelled for line in some]
            leaf, line, words = hashed_lines(lines, min_constant)
            chars = np.fromiter(map(len, lines), np.int64, len(lines))
            owner = np.repeat(np.arange(len(group)), [len(some) for some in spelled])
            order = np.lexsort((line, owner))
            order = order[words[order] > 0]
            same = (np.diff(owner[order], prepend=-1) == 0) & (np.diff(line[order], prepend=0) == 0)
            first = np.flatnonzero(~same)
            total = np.add.reduceat(chars[order], first) if len(first) else chars[:0]
            one = order[first]
            ends = np.cumsum(np.bincount(owner[one], minlength=len(group)))[:-1]
            out += zip(*(np.split(column, ends) for column in (leaf[one], line[one], words[one], total)))
        return pd.DataFrame(out, columns=LINE_FIELDS)

    return described(text)


def line_keys(text: Column, min_constant: float) -> Column:
    """The hash of every line of a text, in order; NULL counts as empty."""

    @pandas_udf(ArrayType(LongType()))
    def keys_of(texts: pd.Series) -> pd.Series:
        plain, out = texts.fillna("").tolist(), []
        for group in in_groups(plain, GROUP_CHARS):
            split = [plain[i].split("\n") for i in group]
            keys = hashed_lines([line for lines in split for line in lines], min_constant)[1]
            out += np.split(keys, np.cumsum([len(lines) for lines in split])[:-1])
        return pd.Series(out, dtype=object)

    return keys_of(text)


def text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))


def recurring_lines(texts: DataFrame, lines: DataFrame, min_documents: int, min_words: int, min_constant: float) -> DataFrame:
    """``line`` and ``documents``, how many texts have its template, for every line whose template recurs.

    ``lines`` has the leaf and key of the lines of each text, each line once a text.
    """
    counted = materialize(lines.where(F.col("words") >= min_words).groupBy("leaf", "line").agg(F.count("*").alias("documents"), F.max("words").alias("words")), "lines")
    full = counted.groupBy("leaf").agg(F.sum("documents").alias("all"), F.min("documents").alias("least"))
    full = full.where(F.col("all") >= min_documents)
    alike = counted.drop("words").join(full.where(F.col("least") < min_documents).select("leaf"), "leaf")  # leaves with rare lines

    # the tokens of these lines, taken from one text each
    spelled = (
        texts.select(F.inline(F.arrays_zip(line_keys(F.col("text"), min_constant).alias("line"), F.split("text", "\n").alias("spelled"))))
        .toDF("line", "spelled")
        .join(alike, "line")
        .groupBy("leaf", "line", "documents")
        .agg(F.min("spelled").alias("spelled"))
    )
    placed = materialize(
        spelled.select("leaf", "line", "documents", F.posexplode(tokens(F.col("spelled"))).alias("place", "token"))
        .select("leaf", "line", "documents", F.xxhash64("leaf", "place", "token").alias("token"), F.col("token") != "*"),
        "line-tokens",
    ).toDF("leaf", "line", "documents", "token", "visible")
    frequency = placed.where("visible").groupBy("token").agg(F.sum("documents").alias("n"))
    held = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token"))).alias("held")
    described = placed.join(frequency, "token", "left").groupBy("leaf", "line", "documents").agg(held)
    usual = F.get("held", F.floor(F.size("held") / 2).cast("int"))["n"]
    constant = F.filter("held", lambda t: (t["n"] >= min_documents) & (t["n"] >= FIELD_SHARE * F.col("usual")))["token"]
    templates = (
        described.withColumn("usual", usual)
        .select("leaf", "line", "documents", F.size("held").alias("size"), constant.alias("constant"))
        .where(F.size("constant") >= min_constant * F.col("size"))
        .select("leaf", "line", "documents", F.xxhash64(F.array_sort("constant")).alias("template"))
    )
    recurring = templates.groupBy("leaf", "template").agg(F.sum("documents").alias("n")).where(F.col("n") >= min_documents)
    general = templates.join(recurring, ["leaf", "template"]).select("line", F.col("n").alias("documents"))
    is_passage = (F.col("words") >= PASSAGE_WORDS) & (F.col("documents") > 1)
    exact = counted.where((F.col("documents") >= min_documents) | is_passage).select("line", "documents")
    return general.union(exact).groupBy("line").agg(F.max("documents").alias("documents"))


def without_recurring_lines(
    documents: DataFrame,
    *,
    min_documents: int = 5,
    min_words: int = 4,
    min_constant: float = 0.7,
    own_share: float = 0.3,
) -> DataFrame:
    """``documents`` with recurring lines taken out of ``text`` and their number in ``dropped_lines``.

    A template recurs if ``min_documents`` different texts have it, and a line of PASSAGE_WORDS tokens
    or more if two have it. A template has at least ``min_words``
    tokens, of which the share ``min_constant`` is constant; a line with more figures than that leaves
    room for, as a row of a table, recurs only as it is spelled. Its line is dropped from every
    document in which less frequent text, at most half as frequent, makes up the share ``own_share``
    of the characters or more. So a document never loses all its lines, and copies of a document
    stay whole. A NULL text stays NULL and an empty one empty, with no line dropped; repeated rows
    are treated alike. An existing ``dropped_lines`` column is replaced.
    """
    source = documents.drop("dropped_lines")
    with_text = source.where("text is not null")
    texts = materialize(
        with_text.select(text_key(F.col("text")).alias("key"), _described(F.col("text"), min_constant).alias("lines")).groupBy("key").agg(F.first("lines").alias("lines")),
        "text-lines",
    )
    lines = texts.select("key", F.inline(F.arrays_zip(*[f"lines.{name}" for name in LINE_FIELDS])))
    recurring = materialize(recurring_lines(with_text, lines, min_documents, min_words, min_constant), "recurring-lines")
    frequency = F.coalesce("documents", F.lit(1))
    decided = (
        lines.join(recurring, "line", "left")
        .groupBy("key")
        .agg(
            F.percentile(frequency, own_share, F.col("chars")).alias("own"),
            F.collect_list(F.when(F.col("documents").isNotNull(), F.struct("line", "documents"))).alias("found"),
        )
        .select(
            F.col("key").alias("__of"),
            F.filter("found", lambda f: f["documents"] >= 2 * F.col("own"))["line"].alias("__dropped"),
        )
        .where(F.size("__dropped") > 0)
    )
    marked = source.withColumn("__key", text_key(F.col("text"))).join(decided, F.col("__key") == F.col("__of"), "left")
    changed = F.col("__dropped").isNotNull()
    marked = marked.withColumn("__keys", line_keys(F.when(changed, F.col("text")), min_constant))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("__dropped", F.get("__keys", i)))
    return marked.withColumn("__kept", F.when(changed, kept)).select(
        *[F.col(f"`{c}`") for c in source.columns if c != "text"],
        F.when(changed, F.array_join("__kept", "\n")).otherwise(F.col("text")).alias("text"),
        F.when(changed, F.size(F.split("text", "\n")) - F.size("__kept")).otherwise(0).alias("dropped_lines"),
    ).select(*[f"`{c}`" for c in source.columns], "dropped_lines")
