"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counting is a Spark aggregation over labelled documents. The model, a matrix with the log
probability of every n-gram bucket in every language, has a fixed number of buckets and is
broadcast; documents are then scored in batches by adding up the rows of their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from marquee.llm.characters import code_points, folded, in_groups, letters

UNDETERMINED = "und"
ORDERS = (1, 2, 3)
BUCKETS = 1 << 16
GROUP_CHARS = 1 << 19


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the texts, and the text each belongs to.

    Characters other than letters count as one kind of gap; n-grams of gaps alone are left out.
    """
    points = [code_points(t) for t in texts]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(p) + max(ORDERS) for p in points])
    gap = np.zeros(max(ORDERS), np.uint32)
    joined = np.concatenate([a for p in points for a in (p, gap)]) if points else gap[:0]
    chars = np.where(letters()[joined], folded()[joined], 0).astype(np.uint32)
    found, owners = [], []
    for n in ORDERS:
        h = np.full(len(chars) - n + 1, n, np.uint32)
        for k in range(n):
            h = (h ^ chars[k : len(chars) - n + 1 + k]) * np.uint32(0x01000193)
            h ^= h >> np.uint32(15)
        at = np.flatnonzero(chars[n // 2 : n // 2 + len(h)])  # the middle is a letter
        found.append((h[at] * np.uint32(2654435769)) >> np.uint32(32 - BUCKETS.bit_length() + 1))
        owners.append(owner[at + n // 2])
    return np.concatenate(found), np.concatenate(owners)


@dataclass
class LanguageModel:
    """Languages in alphabetical order and log probabilities, one row per bucket."""

    languages: list[str]
    log_probs: np.ndarray

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang`` and ``score``, the posterior probability of that language, for each text.

        A text that is None or has no letter, or any text if nothing was learned, is ``und``
        with score 0. Ties go to the first language.
        """
        plain = [t or "" for t in texts]
        lang, score = [UNDETERMINED] * len(plain), np.zeros(len(plain))
        for group in in_groups(plain, max(1, GROUP_CHARS * 8 // max(8, len(self.languages)))):
            totals = np.zeros((len(group), len(self.languages)))
            buckets, owners = ngram_buckets([plain[i] for i in group])
            seen = np.zeros(len(group), bool)
            seen[owners] = True
            if not len(self.languages) or not len(owners):
                continue
            for n in np.split(np.arange(len(owners)), np.flatnonzero(np.diff(owners) < 0) + 1):  # one per n-gram order
                starts = np.flatnonzero(np.diff(owners[n], prepend=-1))
                totals[owners[n][starts]] += np.add.reduceat(self.log_probs[buckets[n]], starts, axis=0, dtype=np.float64)
            best = totals.argmax(axis=1)
            odds = np.exp(totals - totals.max(axis=1, keepdims=True))
            share = 1 / odds.sum(axis=1)
            for k in np.flatnonzero(seen).tolist():
                lang[group[k]], score[group[k]] = self.languages[best[k]], share[k]
        return pd.DataFrame({"lang": lang, "score": score})


def learn(labelled: DataFrame, *, per_language: int = 5000, smoothing: float = 0.5) -> LanguageModel:
    """Fit on ``text`` and ``lang``; rows where either is NULL are ignored.

    Languages with more than ``per_language`` texts are learned from a sample of about that many,
    drawn by a hash of the text. All languages count as equally likely beforehand.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = texts.tolist()
                for group in in_groups(texts, GROUP_CHARS):
                    buckets, _ = ngram_buckets([texts[i] for i in group])
                    held[languages.index(lang)] += np.bincount(buckets, minlength=BUCKETS)
        at = np.nonzero(held)
        yield pd.DataFrame({"lang": at[0], "bucket": at[1], "n": held[at]})

    counted = (
        rows.where(draw < share[F.col("lang")])
        .mapInPandas(count, "lang int, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # at most one row per bucket and language
    )
    counts = np.full((BUCKETS, len(languages)), smoothing)
    counts[counted["bucket"], counted["lang"]] += counted["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def predicted_language(model: LanguageModel, text: Column, documents: DataFrame) -> Column:
    """A struct of ``lang`` and ``score`` for ``text``, a column of ``documents``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts.tolist())

    # said to be nondeterministic, so that a filter on the result doesn't make Spark predict every text twice
    return predict.asNondeterministic()(text)
