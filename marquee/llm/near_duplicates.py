"""Near-duplicate texts by weighted Jaccard similarity of their word shingles.

Signatures are BagMinHash: every shingle of a text starts Poisson processes in time, one for each
octave of its weight, and a signature entry keeps the first point that falls to it from within the
weights the text has. Two texts agree on an entry with the probability of their weighted Jaccard
similarity. Points are drawn in ascending time and only until no entry can still change.

Bands of the signatures bring similar texts into buckets. In a bucket, every text is first compared
with its most central member, the one that shares most buckets with others. Texts in crowded buckets
also meet in longer bands, whose buckets separate close variants. That joins most classes at little
cost. Candidate pairs are verified on the shingles of their texts; linked texts form classes. Then all
members of a bucket that are still in different classes are compared and verified where they meet, in
blocks of bounded size. A block joins classes as it goes and reports only the links that did so, fewer
than it has members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructType

from marquee.llm.characters import code_points, folded, in_groups
from marquee.llm.components import connected_components
from marquee.session import materialize

SHINGLE_WORDS = 5
ENTRIES = 128
BAND = 4  # entries in a band
GROUP_CHARS = 1 << 20
BLOCK = 500  # members of a bucket that are compared with as many others at once
ELEMENT_BITS = 44
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(30))) * ODD[1]
    h = (h ^ (h >> np.uint64(27))) * ODD[2]
    return h ^ (h >> np.uint64(31))


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, times) of all texts: runs of five words, without case and punctuation.

    A text with fewer words has one shingle of all of them, one without words has none.
    """
    chars = folded()[np.concatenate([a for t in texts for a in (code_points(t), np.array([32], np.uint32))])]
    ends = np.cumsum([len(t) + 1 for t in texts])
    inside = chars != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    at = np.flatnonzero(inside)
    word = np.cumsum(np.isin(at, starts, assume_unique=True)) - 1
    place = at - starts[word]
    powers = np.cumprod(np.full(int(place.max()) + 1, ODD[0]))
    words = mixed(np.add.reduceat(mixed(chars[at].astype(np.uint64)) * powers[place], np.searchsorted(at, starts)))
    owner = np.searchsorted(ends, starts, "right")
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(count) - count
    n = np.where(count, np.maximum(count - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), n)
    begin = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    hashed = np.zeros(len(begin), np.uint64)
    for k in range(SHINGLE_WORDS):
        following = np.where(k < count[text], padded[begin + k], np.uint64(k))
        hashed = hashed * ODD[3] + following * ODD[4]
    key = (text.astype(np.uint64) << np.uint64(ELEMENT_BITS)) | (mixed(hashed) >> np.uint64(64 - ELEMENT_BITS))
    key, times = np.unique(key, return_counts=True)
    return (key >> np.uint64(ELEMENT_BITS)).astype(np.int64), key & np.uint64((1 << ELEMENT_BITS) - 1), times


def signatures(texts: list[str]) -> np.ndarray:
    """A BagMinHash signature per text, ENTRIES 32-bit numbers; all zero for a text without words."""
    text, element, times = shingles(texts)
    # high half: time of an entry's first point, low half: what that point is
    entries = np.full(len(texts) * ENTRIES, np.uint64(0xFFFFFFFFFFFFFFFF))
    octaves = np.ceil(np.log2(times)).astype(np.int64) + 1
    of = np.repeat(np.arange(len(text)), octaves)
    octave = np.arange(octaves.sum()) - np.repeat(np.cumsum(octaves) - octaves, octaves)
    floor = np.where(octave, 1 << np.maximum(octave - 1, 0), 0)  # weights floor .. floor + length belong to the octave
    length = np.maximum(floor, 1)
    share = np.minimum(1.0, (times[of] - floor) / length)
    owner, seed = text[of], mixed(element[of] * ODD[0] + octave.astype(np.uint64))
    time, drawn = np.zeros(len(of)), 0
    while len(seed):
        several = int(np.clip(8192 // len(seed), 1, 64))
        point = mixed(seed[:, None] + np.arange(drawn + 1, drawn + several + 1, dtype=np.uint64) * ODD[3])
        gaps = -np.log(((point >> np.uint64(12)) + np.uint64(1)).astype(np.float64) / 2.0**52) / length[:, None]
        moments = time[:, None] + np.cumsum(gaps, axis=1)
        second = mixed(point + ODD[4])
        entry = (second >> np.uint64(40)).astype(np.int64) % ENTRIES
        within = (second & np.uint64(0xFFFFFFFF)) / 2.0**32 < share[:, None]
        stamped = (moments.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (point & np.uint64(0xFFFFFFFF))
        np.minimum.at(entries, (owner[:, None] * ENTRIES + entry)[within], stamped[within])
        time, drawn = moments[:, -1], drawn + several
        latest = (entries.reshape(-1, ENTRIES).max(axis=1) >> np.uint64(32)).astype(np.uint32).view(np.float32)
        more = ~(time > latest[owner])  # an entry without a point yet is NaN, later than any time
        owner, seed, time, length, share = owner[more], seed[more], time[more], length[more], share[more]
    found = (entries & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(-1, ENTRIES)
    found[np.bincount(text, minlength=len(texts)) == 0] = 0
    return found


def similarities(left: list[str], right: list[str]) -> list[float]:
    """Weighted Jaccard similarity of the shingles of each two texts; 0 if neither has words.

    A text that stands in many pairs is cut into shingles once.
    """
    plain = list(dict.fromkeys([*left, *right]))
    cut = {}
    for group in in_groups(plain, GROUP_CHARS):
        text, element, times = shingles([plain[i] for i in group])
        ends = np.searchsorted(text, np.arange(1, len(group)))
        cut.update(zip((plain[i] for i in group), zip(np.split(element, ends), np.split(times, ends))))
    total = {text: int(times.sum()) for text, (_, times) in cut.items()}
    out = []
    for a, b in zip(left, right):
        (one, one_times), (two, two_times) = cut[a], cut[b]
        at = np.searchsorted(one, two)
        both = np.flatnonzero(np.append(one, np.uint64(0xFFFFFFFFFFFFFFFF))[at] == two)
        shared = int(np.minimum(one_times[at[both]], two_times[both]).sum())
        out.append(shared / max(1, total[a] + total[b] - shared))
    return out


def similarity(a: str, b: str) -> float:
    """Weighted Jaccard similarity of the shingles of two texts; 0 if neither has words."""
    return similarities([a], [b])[0]


@pandas_udf(StructType().add("bands", ArrayType(LongType())).add("entries", BinaryType()))
def _signed(texts: pd.Series) -> pd.DataFrame:
    plain = texts.fillna("").tolist()
    bands, entries = [], []
    for group in in_groups(plain, GROUP_CHARS):
        found = signatures([plain[i] for i in group])
        keys = np.zeros((len(group), ENTRIES // BAND), np.uint64)
        for k in range(BAND):
            keys = mixed(keys * ODD[3] + found[:, k::BAND])
        keys += np.arange(ENTRIES // BAND, dtype=np.uint64)
        bands += [row if some else [] for row, some in zip(keys.view(np.int64), found.any(axis=1))]
        entries += [row.tobytes() for row in (found & 0xFF).astype(np.uint8)]
    return pd.DataFrame({"bands": bands, "entries": entries})


def _equal_entries(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many entries of each two rows are equal, added up eight at a time."""
    return (left == right).view(np.uint64).sum(axis=1).view(np.uint8).reshape(-1, 8).sum(axis=1)


@pandas_udf(DoubleType())
def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    if not len(a):
        return pd.Series([], dtype=float)
    left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, ENTRIES) for x in (a, b))
    return pd.Series(_equal_entries(left, right) / ENTRIES)


@pandas_udf(DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    left, right = a.tolist(), b.tolist()
    return pd.Series([x for i in range(0, len(left), 1024) for x in similarities(left[i : i + 1024], right[i : i + 1024])], dtype=float)


def _pairs(buckets: DataFrame) -> DataFrame:
    """Each text with the most central text of each bucket it is in."""
    shared = buckets.groupBy("bucket").agg(F.max(F.struct("central", "number")).alias("best"), F.count("*").alias("size"))
    shared = shared.where("size > 1").select("bucket", F.col("best.number").alias("b"))
    return buckets.join(shared, "bucket").where("number != b").select(F.col("number").alias("a"), "b")


def _agreeing(pairs: DataFrame, texts: DataFrame, share: float) -> DataFrame:
    """Those pairs whose signatures agree on ``share`` of their entries or more, with their ``agreement``."""
    entries = [texts.select(F.col("number").alias(x), F.col("entries").alias(f"{x}_entries")) for x in "ab"]
    # said to be nondeterministic, so that Spark compares a pair once and not again for the filter
    agreement = _agreement.asNondeterministic()("a_entries", "b_entries")
    found = pairs.join(entries[0], "a").join(entries[1], "b").select("a", "b", agreement.alias("agreement"))
    return found.where(F.col("agreement") >= share)


@pandas_udf(BinaryType())
def _shingle_set(texts: pd.Series) -> pd.Series:
    """The shingles of each text as packed 32-bit numbers; each repetition of a shingle has a number of its own."""
    plain, out = texts.fillna("").tolist(), []
    for group in in_groups(plain, GROUP_CHARS):
        text, element, times = shingles([plain[i] for i in group])
        repetition = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        numbers = (mixed(np.repeat(element, times) + repetition.astype(np.uint64) * ODD[2]) >> np.uint64(32)).astype(np.uint32)
        ends = np.searchsorted(np.repeat(text, times), np.arange(1, len(group)))
        out += [part.tobytes() for part in np.split(numbers, ends)]
    return pd.Series(out, dtype=object)


def links_within(number, root, side, entries, shingles, least: float, likely: float) -> list[tuple[int, int]]:
    """Links of similarity ``least`` or more that join the classes of one block, or of two blocks that meet.

    All arguments but the last two are arrays with an item for each text: its number, its class, which
    of two blocks it is in (2 if there is only one), its signature and its set of shingles. Only pairs
    whose signatures agree on the share ``likely`` are verified.
    """
    classes = root.copy()
    entries = np.frombuffer(b"".join(entries), np.uint8).reshape(-1, ENTRIES)
    first, second = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    sizes = None
    found = []
    for i in first.tolist():
        others = second if side[i] == 0 else second[i + 1 :]  # within a block, each pair once
        near = others[classes[others] != classes[i]]
        near = near[_equal_entries(entries[near], entries[i]) >= likely * ENTRIES]
        if not len(near):
            continue
        if sizes is None:
            codes = np.unique(np.frombuffer(b"".join(shingles), np.uint32), return_inverse=True)[1]
            held = np.zeros(codes.max(initial=0) + 1, bool)
            sizes = np.fromiter(map(len, shingles), np.int64, len(shingles)) // 4
            ends = np.cumsum(sizes)
        own = codes[ends[i] - sizes[i] : ends[i]]
        held[own] = True
        starts = np.cumsum(sizes[near]) - sizes[near]
        theirs = codes[np.repeat(ends[near] - sizes[near] - starts, sizes[near]) + np.arange(sizes[near].sum())]
        shared = np.add.reduceat(held[theirs], starts, dtype=np.int64)
        held[own] = False
        for j in near[shared >= least * (sizes[i] + sizes[near] - shared)].tolist():
            if classes[i] != classes[j]:
                classes[classes == classes[j]] = classes[i]
                found.append((int(max(number[i], number[j])), int(min(number[i], number[j]))))
    return found


def _links_across(members: DataFrame, text_of: Callable[[DataFrame], DataFrame], least: float, likely: float) -> DataFrame:
    """Links between different classes of a bucket, enough to join all that have one.

    ``members`` has ``bucket``, ``number``, ``root`` and ``entries``; ``text_of`` finds the texts of
    numbers. The largest class of a bucket has blocks of its own, which are not compared with each other.
    """
    sizes = members.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    divided = sizes.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("size")).where("size > main.n")
    inner, outer = F.ceil(F.col("main.n") / BLOCK), F.ceil((F.col("size") - F.col("main.n")) / BLOCK)
    divided = divided.select("bucket", F.col("main.root").alias("largest"), inner.alias("inner"), outer.alias("outer"))
    placed = materialize(members.join(divided, "bucket"), "divided-buckets")
    sets = materialize(text_of(placed.select("number").distinct()).select("number", _shingle_set("text").alias("shingles")), "shingle-sets")

    is_main, hashed = F.col("root") == F.col("largest"), F.xxhash64("number")
    block = F.when(is_main, F.pmod(hashed, "inner")).otherwise(F.col("inner") + F.pmod(hashed, "outer"))
    first = F.when(is_main, F.col("inner")).otherwise(F.lit(0))
    met = placed.join(sets, "number").withColumn("block", block)
    met = met.withColumn("other", F.explode(F.sequence(first, F.col("inner") + F.col("outer") - 1)))
    keys = ["bucket", "low", "high"]
    grouped = met.select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "number", "root", "entries", "shingles"
    )

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None

        def links(rows: pd.DataFrame, starts: list[int]) -> pd.DataFrame:
            low, high, block = (rows[c].to_numpy() for c in ("low", "high", "block"))
            side = np.where(low == high, 2, block == high)
            columns = [rows["number"].to_numpy(), rows["root"].to_numpy(), side, rows["entries"].to_numpy(), rows["shingles"].to_numpy()]
            found = [link for a, b in zip(starts, starts[1:]) for link in links_within(*[c[a:b] for c in columns], least, likely)]
            return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            key = rows[keys].to_numpy()
            starts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist()]
            yield links(rows, starts)
            rest = rows.iloc[starts[-1] :]  # the last group may go on
        if rest is not None and len(rest):
            yield links(rest, [0, len(rest)])

    dealt = grouped.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInPandas(linked, "a long, b long").distinct()


def near_duplicate_classes(documents: DataFrame, text: Column, least: float = 0.8) -> DataFrame:
    """Classes of equal and near-duplicate texts: ``doc_id``, ``class_id`` and ``text_key`` per row of ``documents``.

    Texts are linked if the weighted Jaccard similarity of their five-word shingles is at least
    ``least``. ``class_id`` is the smallest ``doc_id`` of a class, NULL if it has none.
    ``text_key`` identifies a text. Equal texts share a class even if they have no words; rows with
    a NULL text have no key and each keep their own ``doc_id`` as class. Repeated rows are kept.
    """
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    keyed = source.withColumn("text_key", F.unhex(F.md5("text")))
    signed = materialize(keyed.withColumn("signed", _signed("text")).select("doc_id", "text_key", "signed.*"), "signatures")
    texts = materialize(
        signed.where("text_key is not null")
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("entries").alias("entries"))
        .withColumn("number", F.monotonically_increasing_id()),
        "texts",
    )

    # texts by band; how many texts share a text's buckets tells how central it is
    banded = texts.select("number", F.explode("bands").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    central = materialize(banded.join(sizes, "bucket").groupBy("number").agg(F.sum("size").alias("central")), "central")
    placed = texts.join(central, "number").select("number", "central", "bands")
    wide = F.array(*[F.xxhash64(*[F.col("bands")[(i + k) % (ENTRIES // BAND)] for k in range(w)], F.lit(i))
                     for w in (2, 4) for i in range(ENTRIES // BAND)])
    crowded = F.col("central") > 3 * (ENTRIES // BAND)
    buckets = placed.select("number", "central", F.explode(F.when(crowded, F.concat("bands", wide)).otherwise(F.col("bands"))).alias("bucket"))
    pairs = _pairs(buckets).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    # an estimate from the signatures, four standard deviations below the threshold, saves reading most texts
    slack = 4 * (least * (1 - least) / ENTRIES) ** 0.5
    likely = materialize(_agreeing(pairs, texts, least - slack), "likely-pairs")

    def text_of(numbers: DataFrame) -> DataFrame:
        needed = texts.join(numbers, "number").select("number", "text_key", F.col("doc_id").alias("first_id"))
        found = keyed.join(needed, (keyed["text_key"] == needed["text_key"]) & keyed["doc_id"].eqNullSafe(needed["first_id"]))
        return found.select("number", "text").dropDuplicates(["number"])

    content = materialize(text_of(likely.select(F.col("a").alias("number")).union(likely.select("b")).distinct()), "near-texts")

    def verified(pairs: DataFrame) -> DataFrame:
        sides = [content.select(F.col("number").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab"]
        both = pairs.join(sides[0], "a").join(sides[1], "b")
        return materialize(both.where(_similarity("a_text", "b_text") >= least).select("a", "b"), "links")

    # first the likeliest partner of each text, then what still runs between classes
    best = likely.groupBy("a").agg(F.max_by("b", F.struct("agreement", "b")).alias("b"))
    found = verified(best)
    roots = connected_components(found)
    a_root, b_root = (roots.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root")) for x in "ab")
    across = (
        likely.join(best, ["a", "b"], "left_anti")
        .join(a_root, "a", "left")
        .join(b_root, "b", "left")
        .where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b"))
        .select("a", "b")
    )
    links = found.union(verified(across))
    roots = connected_components(links)
    members = (
        placed.join(texts.select("number", "entries"), "number")
        .join(roots.withColumnRenamed("node", "number"), "number", "left")
        .select(F.explode("bands").alias("bucket"), "number", F.coalesce("root", "number").alias("root"), "entries")
    )
    missed = materialize(_links_across(members, text_of, least, least - slack), "links")
    if not missed.isEmpty():
        roots = connected_components(links.union(missed))

    rooted = texts.select("number", "text_key", "doc_id").join(roots, F.col("number") == F.col("node"), "left")
    rooted = materialize(rooted.select("text_key", "doc_id", F.coalesce("root", "number").alias("root")), "rooted")
    classes = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    of_text = rooted.join(classes, "root").select("text_key", "class_id")
    return signed.select("doc_id", "text_key").join(of_text, "text_key", "left").select(
        "doc_id", F.when(F.col("text_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), "text_key"
    )
