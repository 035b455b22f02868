"""Operators against brute-force versions, exact round trips and rows with odd values.

All texts, pages, vectors and conversations here are made up for the tests.
"""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import bpe, chat, contamination, language, line_templates, main_text, near_duplicates, sharding, token_files, vector_search
from marquee.llm.components import connected_components

WORDS = "river stone window garden silver morning letter bridge yellow market summer table forest engine paper".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "ing"]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Repeated rows and ids, NULLs, empty and long texts, and columns named like internal ones."""
    rng = random.Random(5)
    same = sentence(rng, 30)
    rows = [(i, sentence(rng, rng.randint(1, 60)), "x", i) for i in range(60)]
    rows += [(100 + i, same, "x", 0) for i in range(90)]  # a large group of copies
    rows += [(7, "twice", "x", 1)] * 2 + [(None, "no id", None, None), (200, None, None, None), (201, "", "x", None)]
    rows += [(202, sentence(rng, 20_000), "x", None), (203, "  \n \n", "x", 3), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, shard long")


def empty(frame):
    return frame.where("1 = 0")


# --- sharding


def test_shards_hold_every_row_once_in_nearly_equal_sizes(spark, odd_documents):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    small = odd_documents.where("doc_id is distinct from 202")
    out = sharding.range_shards(small, F.xxhash64("text"), size, 4).select("*", size.alias("bytes")).collect()
    assert Counter((r["doc_id"], r["text"], r["key"]) for r in out) == Counter((r["doc_id"], r["text"], r["key"]) for r in small.collect())
    sizes = Counter()
    for shard in range(4):
        slots = sorted(r["slot"] for r in out if r["shard"] == shard)
        assert slots == list(range(len(slots)))
        sizes[shard] = sum(r["bytes"] for r in out if r["shard"] == shard)
    assert max(sizes.values()) - min(sizes.values()) <= 0.15 * max(sizes.values())
    assert sharding.range_shards(empty(small), F.col("doc_id"), size, 4).count() == 0


def test_ranges_split_only_keys_that_outgrow_them():
    rng = np.random.default_rng(1)
    keys = np.concatenate([rng.integers(-50, 50, 400), np.full(600, 7)])
    numbers = np.arange(1000)
    import pandas as pd

    cuts = sharding.quantile_cuts(pd.DataFrame({"key": keys, "number": numbers, "size": 1}), 1, 100)
    ranges = sharding.Boundaries(cuts).ranges_of(keys, numbers)
    expected = [sum(cut <= (k, n) for cut in cuts) for k, n in zip(keys.tolist(), numbers.tolist())]
    assert ranges.tolist() == expected
    split = {k for k in keys.tolist() if len(set(ranges[keys == k])) > 1}
    assert split == {7}


# --- token files


def test_grammar_expands_to_the_same_ids():
    rng = np.random.default_rng(2)
    for ids in (rng.zipf(1.6, 20_000) % 500, np.zeros(5000), np.tile([1, 2, 3], 3000), np.arange(3), np.empty(0)):
        ids = ids.astype(np.int32)
        rules, lengths, short = token_files.compress(ids, 500)
        assert (token_files.expand(rules, lengths, short, 500) == ids).all()
        assert len(short) + 2 * len(rules) <= len(ids)


def test_token_files_round_trip(spark, odd_documents, tmp_path):
    from tokenizers import Tokenizer

    path = token_files.tokenizer_path("byte_bpe_50k.json")
    odd = odd_documents.union(
        spark.createDataFrame([(300, "a  b \n c  d\t e '² x1 don't  ", None, None), (301, " 　x", None, None)], odd_documents.schema)
    )
    token_files.write_token_files(odd, str(tmp_path / "ids"), path, block_tokens=5000)
    out = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    source = {}
    for r in odd.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0]
        source.setdefault(r["doc_id"], []).append(np.array(ids, np.int32).tobytes())
    start = 0
    for r in out:
        assert r["start"] == start
        assert bytes(r["ids"]) in source[r["doc_id"]]
        start += len(r["ids"]) // 4
    assert [r["doc_id"] for r in out] == sorted((r["doc_id"] for r in odd.collect()), key=lambda i: (i is not None, i))
    block = spark.read.parquet(str(tmp_path / "ids")).orderBy(F.desc("n_tokens")).first()
    whole = token_files.read_span(block, 0, block["n_tokens"])
    for a, z in ((0, 1), (17, 900), (block["n_tokens"] - 3, block["n_tokens"]), (5, 5)):
        assert (token_files.read_span(block, a, z) == whole[a:z]).all()
    token_files.write_token_files(empty(odd), str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


# --- language


def test_language_model_on_held_out_texts(spark):
    rng = random.Random(3)
    syllables = {"aa": "ka lo mi tu re".split(), "bb": "sch ung ein pfl ert".split()}
    make = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(8))
    rows = [(make(lang), lang) for lang in syllables for _ in range(60)] + [(None, "aa"), ("x", None)]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["aa", "bb"]
    held_out = [(make(lang), lang) for lang in syllables for _ in range(50)]
    out = model.predict([t for t, _ in held_out])
    assert (out["lang"] == [lang for _, lang in held_out]).mean() >= 0.98
    assert out["score"].between(0, 1).all()
    odd = model.predict([None, "", "12 !", "schung" * 50_000])
    assert odd["lang"].tolist() == ["und", "und", "und", "bb"]
    nothing = language.learn(spark.createDataFrame([], "text string, lang string"))
    assert nothing.predict(["text"])["lang"].tolist() == ["und"]


def test_a_filter_on_the_language_does_not_predict_it_again(spark, capsys):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "12", None)], "doc_id long, text string, lang string")
    found = docs.withColumn("lang", language.predicted_language(language.learn(docs), F.col("text"), docs)["lang"])
    found = found.where(F.col("lang") != language.UNDETERMINED)
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {r["doc_id"]: r["lang"] for r in found.collect()} == {1: "en", 2: "de"}


# --- recurring lines


def test_lines_are_alike_if_all_tokens_without_digits_are():
    rng = random.Random(11)
    lines = ["", " ", "\t", "a", " a ", "a b", "ab", "a 1", "a x2y", "1 a", "a b c d", "a b c e", "é 7", "é \U0001f600"]
    lines += [" ".join(rng.choice(["a", "b", "c1", "22"]) for _ in range(rng.randint(1, 5))) for _ in range(300)]
    split = [tuple("*" if re.search("[0-9]", t) else t for t in line.split()) for line in lines]
    leaf, line, words = line_templates.hashed_lines(lines)
    assert words.tolist() == [len(s) for s in split]
    full = [i for i, s in enumerate(split) if s]
    assert len({(split[i], line[i]) for i in full}) == len({split[i] for i in full}) == len({line[i] for i in full})
    places = {i: (len(split[i]), split[i][:3]) for i in full}
    assert len({(places[i], leaf[i]) for i in full}) == len(set(places.values())) == len({leaf[i] for i in full})


def test_recurring_templates_go_and_copies_stay(spark):
    rng = random.Random(4)
    own = [sentence(rng, 40) for _ in range(40)]
    notice = "Page {} was saved by our reader"
    rows = [(i, f"{own[i]}\n{notice.format(i)}\nTerms of use apply here.", "k") for i in range(20)]
    rows += [(i, f"{own[i]}\nPosted today in {w} by the editor team", "k") for i, w in zip(range(20, 30), WORDS)]
    rows += [(50 + i, own[39] + "\n" + own[38], "k") for i in range(12)]  # exact copies
    rows += [(70, None, None), (71, "", "k"), (72, "Terms of use apply here.", "k")]
    out = line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, key string"))
    text = {r["doc_id"]: r for r in out.collect()}
    assert all(text[i]["text"] == own[i] and text[i]["dropped_lines"] == 2 for i in range(20))
    assert all(text[i]["text"] == own[i] for i in range(20, 30))
    assert all(text[50 + i]["dropped_lines"] == 0 for i in range(12))
    assert text[70]["text"] is None and text[71]["text"] == "" and text[72]["text"] == "Terms of use apply here."
    assert out.columns == ["doc_id", "text", "key", "dropped_lines"]
    assert line_templates.without_recurring_lines(empty(out)).count() == 0


def test_rows_of_figures_recur_only_as_they_are_spelled(spark):
    rng = random.Random(13)
    own = [sentence(rng, 40) for _ in range(12)]
    figures = [" ".join(str(rng.randrange(10**6)) for _ in range(4)) for _ in own]
    rows = [(i, f"{own[i]}\n{figures[i]}\nCall 555 0100 2000") for i in range(12)]
    out = line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in out} == {i: f"{own[i]}\n{figures[i]}" for i in range(12)}


def test_fields_of_many_values_stay_fields_at_any_size(spark):
    rng = random.Random(17)
    for size in (150, 1500):
        made = lambda kind: f"{kind}{chr(97 + rng.randrange(8))}{chr(97 + rng.randrange(8))}"
        rows = [(i, f"{sentence(rng, 30)}\nThis report from {made('city')} was sent by {made('name')} to all our readers") for i in range(size)]
        out = line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
        assert out.where("dropped_lines = 1").count() > 0.97 * size


def test_long_passages_recur_from_two_texts_on(spark):
    rng = random.Random(19)
    passage, short = sentence(rng, 60), sentence(rng, 20)
    rows = [(i, "\n".join([sentence(rng, 80), passage if i < 2 else sentence(rng, 60), short if i < 4 else "x"])) for i in range(8)]
    out = {r["doc_id"]: r["text"] for r in line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [passage in out[i] for i in range(2)] == [False, False] and all(short in out[i] for i in range(4))


# --- main text


def test_main_text_of_pages():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
      <div class="ad-box">Buy now, it is cheap.</div><div id=main><h1>A &amp; B</h1><p>First <b>bold</b>
      line,<br>still the first one, with many words in it.<p>Second one.<script>var t="</p>";</script></p>
      <ul><li>An item</li></ul></div><div class=comments><p>Reader says: long comment, with marks.</p></div>
      <footer>&copy; me</footer>"""
    assert main_text.main_text(page).split("\n\n") == [
        "A & B", "First bold line, still the first one, with many words in it.", "Second one.", "An item",
    ]
    plain = "<body><div><a>One</a> | <a>Two</a></div><article><p>" + "Long text, with marks. " * 20 + "</p></article>"
    assert main_text.main_text(plain) == ("Long text, with marks. " * 20).strip()
    for odd in (None, "", "<", "<p", "<!-- open", "<script>x", "</p></div>"):
        assert main_text.main_text(odd) in ("", "<", "<p")
    assert main_text.main_text("just text") == "just text"
    assert len(main_text.main_text("<p>" + "word " * 200_000)) == 999_999


def test_layout_classes_do_not_hide_the_article():
    article = "<p>" + "Long text, with marks. " * 20 + "</p>"
    text = ("Long text, with marks. " * 20).strip()
    assert main_text.main_text(f'<body class="no-sidebar">{article}<div class="site-sidebar">Links</div></body>') == text
    assert main_text.main_text(f'<div class="with-comments">{article}<div id="comments"><p>I think, so.</p></div></div>') == text


def test_broken_pages_take_linear_time():
    for page in ("<a " * 50_000, "<div>" * 50_000 + "text", "<div>" * 20_000 + "</x>" * 50_000, '<a "' * 30_001):
        began = time.process_time()
        main_text.main_text(page)
        assert time.process_time() - began < 3


# --- benchmark passages


def edit_distance_within(passage, text):
    """Least edits between a passage and any stretch of a text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def test_passages_are_found_within_the_edit_budget(spark):
    rng = random.Random(6)
    passages = [sentence(rng, 14) for _ in range(6)]
    texts = []
    for i in range(60):
        passage = list(rng.choice(passages))
        for _ in range(rng.choice([0, 2, 6, 9, 12, 30])):
            at = rng.randrange(len(passage))
            passage[at : at + rng.randint(0, 1)] = rng.choice(["", "q", "zz"])
        texts.append(sentence(rng, 12) + " " + "".join(passage).upper() + " " + sentence(rng, 12) if i % 3 else sentence(rng, 40))
    plain = lambda t: re.sub(r"\W", "", t.lower())
    expected = {}
    for i, t in enumerate(texts):
        for k, p in enumerate(passages):
            edits = edit_distance_within(plain(p), plain(t))
            if edits <= int(len(plain(p)) * 0.1):
                expected[i, k] = edits
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, None, None), (99, "", None), (99, "short", None)]
    items = spark.createDataFrame([(k, p) for k, p in enumerate(passages)] + [(77, None), (78, ""), (79, "tiny")], "item_id long, text string")
    documents = spark.createDataFrame(rows, "doc_id long, body string, item_id string")
    for block in (20_000_000, 150):
        found = contamination.contaminated(documents, F.col("body"), items, block_chars=block).collect()
        assert {(r["doc_id"], r["item_id"]): r["edits"] for r in found} == expected
    exact = next(r for r in found if r["edits"] == 0)
    assert plain(texts[exact["doc_id"]][exact["match_start"] : exact["match_end"]]) == plain(passages[exact["item_id"]])
    assert contamination.contaminated(documents, F.col("body"), empty(items)).count() == 0


def test_short_passages_are_found_within_the_edit_budget():
    rng = random.Random(23)
    for length in (8, 10, 15, 20, 23, 30, 31, 32, 47):
        passage = "".join(rng.choice("abcdefghijklmnop") for _ in range(length))
        edited = list(passage)
        for k in range(length // 10):
            edited[(2 * k + 1) * length // (2 * (length // 10))] = "z"
        (index,) = contamination.passage_indexes([(1, passage)], 0.1)
        text = "q" * 40 + "".join(edited) + "r" * 40
        assert [f[3] for f in contamination.find_passages(text, index)] == [length // 10]


# --- near duplicates


def shingle_similarity(a, b):
    def grams(t):
        words = re.findall(r"[^\W_]+", t.lower())
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    a, b = grams(a), grams(b)
    both = sum((a & b).values())
    return both / max(1, sum(a.values()) + sum(b.values()) - both)


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(7)
    off = []
    for k in range(150):
        words = [rng.choice(WORDS[: rng.choice([2, 15])]) + str(rng.randrange(rng.choice([1, 40]))) for _ in range(150)]
        other = list(words)
        for _ in range(rng.randrange(12)):
            other[rng.randrange(150)] = "changed"
        a, b = " ".join(words * (1 + k % 3)), " ".join(other * (1 + k % 2))
        exact = shingle_similarity(a, b)
        assert near_duplicates.similarity(a, b) == pytest.approx(exact)
        one, two = near_duplicates.signatures([a, b])
        off.append(((one == two).mean() - exact) / max(0.02, (exact * (1 - exact) / near_duplicates.ENTRIES) ** 0.5))
    assert abs(np.mean(off)) < 0.35 and np.std(off) < 1.4


def test_signatures_of_a_pair_are_compared_once(spark, capsys):
    same, other = bytes(near_duplicates.ENTRIES), bytes([1]) * near_duplicates.ENTRIES
    texts = spark.createDataFrame([(1, same), (2, same), (3, other)], "number long, entries binary")
    pairs = spark.createDataFrame([(2, 1), (3, 1)], "a long, b long")
    found = near_duplicates._agreeing(pairs, texts, 0.5)
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [tuple(r) for r in found.collect()] == [(2, 1, 1.0)]


def test_classes_match_brute_force(spark):
    rng = random.Random(8)
    texts = []
    for family in range(12):
        base = [f"{rng.choice(WORDS)}{rng.randrange(500)}" for _ in range(120)]
        for _ in range(rng.choice([1, 2, 5, 30])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 20])):
                words[rng.randrange(120)] = f"new{rng.randrange(999)}"
            texts.append(" ".join(words))
    texts += ["", "", "...", "one two", "One, two!", "a b c d e f g"]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if texts[i] == texts[j] or shingle_similarity(texts[i], texts[j]) >= 0.8:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    rows = list(enumerate(texts)) + [(900, None), (901, None), (None, "no id at all"), (3, texts[3])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    out = near_duplicates.near_duplicate_classes(documents, F.col("text")).collect()
    assert len(out) == len(rows)
    found = {r["doc_id"]: r["class_id"] for r in out}
    assert {i: found[i] for i in range(len(texts))} == dict(enumerate(root))
    assert found[900] == 900 and found[901] == 901 and found[None] is None
    assert near_duplicates.near_duplicate_classes(empty(documents), F.col("text")).count() == 0


def test_classes_of_many_variants_of_one_text_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 150)
    rng = random.Random(12)
    base = [f"w{i}" for i in range(180)]
    texts = []
    for _ in range(400):
        words = list(base)
        for place in rng.sample(range(180), rng.randint(3, 6)):
            words[place] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    grams = [{" ".join(w[i : i + 5]) for i in range(176)} for w in map(str.split, texts)]
    place = {g: i for i, g in enumerate(set().union(*grams))}
    has = np.zeros((len(texts), len(place)), np.float32)
    for row, some in zip(has, grams):
        row[[place[g] for g in some]] = 1
    both = has @ has.T
    near = both / (2 * 176 - both) >= 0.8
    root = np.arange(len(texts))
    while (lower := np.where(near, root, len(texts)).min(axis=1)).tolist() != root.tolist():
        root = lower
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = near_duplicates.near_duplicate_classes(documents, F.col("text")).collect()
    assert {r["doc_id"]: r["class_id"] for r in out} == dict(enumerate(root.tolist()))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200), (5, 5)]
    random.Random(9).shuffle(edges)
    out = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {201: 200}
    assert {r["node"]: r["root"] for r in out} == expected and len(out) == len(expected)


# --- word tokens


def test_word_tokens_equal_the_tokenizer_library(spark, odd_documents):
    from tokenizers import Tokenizer

    path = token_files.tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["Don't I'LL <|endoftext|>x", "İstanbul ΑΣ Σ", "a\x1cb \x85 c\xa0d", "é ́ ﬁ 12½", "日本 \U0001f389\U0001f389", "a" * 3000]
    rows = odd_documents.select("text").union(spark.createDataFrame([(t,) for t in odd], "text string"))
    out = rows.select("text", bpe.encoded(F.col("text"), path).alias("ids")).select("*", bpe.decoded(F.col("ids"), path).alias("back"))
    for r in out.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], np.int32).tolist() == ids
        assert r["back"] == tokenizer.decode(ids, skip_special_tokens=False)


# --- vector search


def test_top_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(10)
    vectors = np.concatenate([rng.integers(-90, 90, (300, 12)), np.tile(rng.integers(-90, 90, 12), (40, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(10, vectors[10].tolist()), (500, None), (None, vectors[0].tolist()), (501, []), (502, [1, 2])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    out = vector_search.top_inner_products(frame, F.col("vec_id") % 10 == 0, 5, block_rows=100, query_rows=7).collect()
    ids = np.append(np.arange(340), 10)
    all_vectors = np.concatenate([vectors, vectors[10:11]])
    expected = []
    for q in np.flatnonzero(ids % 10 == 0):
        others = sorted((-int(all_vectors[q] @ v), int(i)) for n, (i, v) in enumerate(zip(ids, all_vectors)) if n != q)
        expected += [(int(ids[q]), rank, i, -s) for rank, (s, i) in enumerate(others[:5], 1)]
    assert sorted(tuple(r) for r in out) == sorted(expected)
    few = vector_search.top_inner_products(frame.where("vec_id in (20, 30)"), F.lit(True), 5).collect()
    assert sorted((r["query_id"], r["vec_id"]) for r in few) == [(20, 30), (30, 20)]
    assert vector_search.top_inner_products(empty(frame), F.lit(True)).count() == 0


# --- chat examples


def test_examples_read_back_to_the_conversations(spark):
    tricky = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|x<\\\\|", "a\\nb", "", None, "\U0001f389 ends with <", "|>\n\n"]
    rows, told = [], {}
    rng = random.Random(11)
    for conv in [*range(20), None]:
        told[conv] = [(rng.choice(["user", "assistant", "system", "odd\nrole\\n"]), rng.choice(tricky)) for _ in range(rng.randint(1, 9))]
        rows += [(conv, t, role, text, "x") for t, (role, text) in enumerate(told[conv])]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, example string")
    examples = chat.reply_examples(turns)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    out = {r["conv_id"]: r for r in chat.conversation_digests(examples).collect()}
    assert set(out) == set(told)
    for conv, said in told.items():
        replies = "".join(text or "" for role, text in said if role == "assistant")
        assert out[conv]["n_turns"] == len(said)
        assert out[conv]["turns_sha256"] == sha("".join(f"{role}\n{text or ''}\n" for role, text in said))
        assert (out[conv]["loss_chars"], out[conv]["loss_sha256"]) == (len(replies), sha(replies))
    assert chat.conversation_digests(chat.reply_examples(empty(turns))).count() == 0


def test_words_are_merged_once_and_many_at_a_time():
    spec = Tokenizer.from_file(token_files.tokenizer_path("byte_bpe_50k.json"))
    texts = ["a river, river; river. É été\nriver x<|endoftext|> \u3000 y", "", " stone river's  \n", "river"]
    tokenizer = token_files.TextTokenizer(spec)
    merged, merge = [], tokenizer.merge
    tokenizer.merge = lambda words: merged.extend(words) or merge(words)
    found = [np.frombuffer(ids, np.int32).tolist() for ids in tokenizer.encode(texts)]
    assert found == [spec.encode(t, add_special_tokens=False).ids for t in texts]
    assert merged.count("\u0120river") == 1  # a space and the word


def test_texts_are_decoded_a_batch_at_a_time():
    path = token_files.tokenizer_path("word_bpe_49k.json")
    spec, words = Tokenizer.from_file(path), bpe.WordBpe(path)
    texts = ["", "The river, été 12 <|endoftext|>", "\n", "石 stone\nstone"]
    ids = [spec.encode(t, add_special_tokens=False).ids for t in texts]
    packed = words.encode(texts)
    assert [np.frombuffer(p, np.int32).tolist() for p in packed] == ids
    assert words.decode(packed) == [spec.decode(i, skip_special_tokens=False) for i in ids]
