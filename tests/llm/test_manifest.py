"""The manifest against trees built the plain way. All rows are made up for the tests."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels, i):
    path = []
    for level in levels[:-1]:
        first = i // 16 * 16
        path.append((level[first:i], level[i + 1 : first + 16]))
        i //= 16
    return path


def row_text(values):
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def test_log_positions_are_the_order_of_completion():
    for leaves, height in ((1, 0), (1, 2), (5, 1), (16, 1), (17, 2), (255, 2), (256, 2), (600, 3)):
        order, counts = [], [0] * (height + 1)
        for leaf in range(leaves):
            counts[0] += 1
            order.append((0, leaf))
            for level in range(1, height + 1):
                if (leaf + 1) % 16**level and leaf + 1 < leaves:
                    break
                order.append((level, counts[level]))
                counts[level] += 1
        found = {(level, i): int(manifest.log_position(level, np.array([i]), leaves, height)[0]) for level, i in order}
        assert found == {node: at for at, node in enumerate(order)}


def test_manifest_equals_plain_trees_and_finds_changed_rows(spark):
    rows = [(i, "big", f"Text {i} é", i) for i in range(700)] + [(i, None, None if i % 2 else "", 0) for i in range(2000, 2018)]
    rows += [(5000, "", "Alone", 1), (5001, "ä", "last", None)] + [(6000 + i, f"s{i:02}", "of many", i) for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, total long").repartition(7)
    recorded = manifest.row_digest(F.col("doc_id"), F.col("text"))
    received = manifest.row_digest(F.col("doc_id"), F.lower("text"))
    found = {r["doc_id"]: tuple(r) for r in manifest.audited(table, "source", "doc_id", recorded, received).collect()}

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    of = {s: sorted(r for r in rows if r[1] == s) if s else sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    trees = {s: levels_of([sha(row_text((r[0], r[2]))) for r in of[s]]) for s in sources}
    top = levels_of([trees[s][-1][0] for s in sources])
    for k, s in enumerate(sources):
        for i, r in enumerate(of[s]):
            path = siblings(trees[s], i) + siblings(top, k)
            node = sha(row_text((r[0], r[2].lower() if r[2] else r[2])))
            for before, after in path:
                node = sha("".join([*before, node, *after]))
            proof = sha("".join("".join(a + b) for a, b in path))
            unchanged = r[2] is None or r[2] == r[2].lower()
            assert found[r[0]] == (r[0], trees[s][0][i], trees[s][-1][0], top[-1][0], proof, node, unchanged)
    assert len(found) == len(rows)


def test_manifest_of_odd_rows(spark):
    rows = [(None, "a", "no id"), (2**62 + 1, "a", "large id"), (3, "a", "twice"), (3, "a", "twice"), (None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    digest = manifest.row_digest(F.col("text"))
    found = manifest.audited(table, "source", "doc_id", digest, digest).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r[0]) for r in rows)
    assert all(r["verified"] for r in found)
    one = manifest.audited(table.limit(1), "source", "doc_id", digest, digest).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"] and one["proof_sha256"] == sha("")
    assert manifest.audited(table.where("1 = 0"), "source", "doc_id", digest, digest).count() == 0
