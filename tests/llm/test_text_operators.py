"""The text operators against plain Python versions, on made-up texts that include odd ones."""

import hashlib
import random
from collections import defaultdict

import corpus_pipeline
import numpy as np
import plain
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridgeline.llm import (decontamination, html_text, line_dedup, mixing, quality_rules,
                           sharding, token_counts, token_store)
from ridgeline.llm.tokenizing import PieceEncoder, default_tokenizer, tokenizer_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _texts() -> list:
    """Made-up documents: random words, copies, near copies, repeated phrases, and texts that break naive code."""
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ("Lo", "ka", "MI", "té", "ру") for b in ("ra", "no", "s,", "l.", "x")]
    text = lambda n: " ".join(rng.choices(words, k=n)) if n else ""
    base = [text(n) for n in (3, 5, 9, 12, 30, 60, 200, 400)]
    near = [" ".join("changed" if i == at else w for i, w in enumerate(t.split(" "))) for t in base[4:] for at in (2, 20)]
    odd = [None, "", " ", "\n\n", "a", "a b c d", "the same " * 80, "line one\nline one\n \nline one", "#*$%&|<>" * 9,
           "a  b\t c\x0bd\x0c e\r\nf", "\x1c x \xa0y　z", "<|endoftext|> a  <|endoftext|>", "don't, we'll 'tis", "w\x00 \x00, é."]
    return [*base, *near, *base[2:7], *odd, *odd[:4]]


@pytest.fixture(scope="module")
def docs(spark):
    # An extra column is named like one that some operators use inside.
    return spark.createDataFrame([(i * 3, t, "en", f"s{i % 2}", 0) for i, t in enumerate(_texts())], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def pairs(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def _tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(default_tokenizer())


def test_text_counts(docs, pairs):
    found = {r["doc_id"]: r for r in quality_rules.text_counts(docs).collect()}
    for i, text in pairs:
        for name, value in plain.counts(text).items():
            if name != "base_failed":
                assert found[i][name] == value, (name, text)


def test_lines_of_unicode_breaks_are_words(spark):
    text = "\u0085\nb\n\u0085\n\u2028\n\u2028\n \n "
    found = quality_rules.text_counts(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found["n_dup_lines"] == plain.counts(text)["n_dup_lines"] == 2


def test_rules_find_bad_documents_and_keep_good_ones(spark):
    # Made-up labels: texts full of symbols are bad.
    rows = [(i, " ".join(f"w{i}x{j}" + ("##" if i % 4 == 0 else "") for j in range(60))) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, None if i == 5 else int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality_rules.keep_good_documents(docs, labels).collect()}
    assert kept == {i for i in range(240) if i % 4}


def test_token_counts(docs, pairs, empty):
    tokenizer = _tokenizer()
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, default_tokenizer()).collect()}
    assert found == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in pairs}
    assert token_counts.count_tokens(empty, default_tokenizer()).count() == 0


def test_pieces_encode_like_whole_texts():
    # Made-up texts of characters that the split pattern treats in different ways.
    rng = random.Random(5)
    parts = [" ", " ", " ", "\n", "\n\n", "\t", "\r\n", "\0", "\xa0", "\u3000", "\x1c", "\x85", "a", "The", "'s", "'", "\u2019", "é",
             "e\u0301", "ß", "ру", "中文", "🙂", "12", "٣", "²", "ª", "×", "_", "--", ",", ".", "!", "<|endoftext|>", "<|", "~", "Ġ", "Ā"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5_000)] + ["", " ", "  "]
    encoder = PieceEncoder(tokenizer_text(default_tokenizer()))
    expected = [np.array(e.ids, "<u4").tobytes() for e in _tokenizer().encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(pa.array(texts)) == expected
    assert encoder.encode(pa.array(texts, pa.large_string()).slice(9, 50)) == expected[9:59]


def test_known_words_are_not_merged_again(monkeypatch):
    encoder, merged = PieceEncoder(tokenizer_text(default_tokenizer())), []
    merge, whole = encoder._merge_words, encoder._whole
    monkeypatch.setattr(encoder, "_merge_words", lambda words: merged.extend(words) or merge(words))
    monkeypatch.setattr(encoder, "_whole", lambda texts: merged.extend(texts) or whole(texts))
    encoder.encode(pa.array(["x éblorv Quandrel\nQuandrel, (x) 7."]))  # made-up words
    merged.clear()
    text = "x Quandrel.\nQuandrel éblorv, éblorv."
    assert encoder.encode(pa.array([text])) == whole([text])
    assert merged == []


def test_token_store_round_trip(spark, docs, pairs, empty, scratch_dir):
    tokenizer, at = _tokenizer(), 0
    token_store.write_token_store(docs, f"{scratch_dir}/store", default_tokenizer())
    found = {r["doc_id"]: r for r in token_store.read_token_store(spark, f"{scratch_dir}/store").collect()}
    for i, text in sorted(pairs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i]["start"], np.frombuffer(found[i]["ids"], "<u4").tolist()) == (at, ids)
        at += len(ids)
    some = token_store.read_documents(spark, f"{scratch_dir}/store", [3, 21])
    assert some == {i: np.frombuffer(found[i]["ids"], "<u4").tolist() for i in (3, 21)}
    token_store.write_token_store(empty, f"{scratch_dir}/store-empty", default_tokenizer())
    assert token_store.read_token_store(spark, f"{scratch_dir}/store-empty").count() == 0


def test_shards(docs, pairs, empty):
    rows = sharding.assign_shards(docs, 7).collect()
    text, first = dict(pairs), {}
    for i, t in sorted(pairs):
        first.setdefault(t or "", i)
    groups, shards, homes, slots = defaultdict(int), defaultdict(int), defaultdict(set), defaultdict(list)
    for r in rows:
        own = text[r["doc_id"]] or ""
        assert r["size"] == len(own.encode()) + 16 and r["text_crc32"] == plain.crc(own.encode())
        groups[first[own]] += r["size"]
        shards[r["shard"]] += r["size"]
        homes[own].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(pairs) and all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(shards.values()) == plain.smallest_capacity([s for _, s in sorted(groups.items())], 7)
    assert sharding.assign_shards(empty, 7).count() == 0


def test_copies_of_one_text_leave_no_shard_empty(spark):
    rows = [(i, "the same text " * 8 if i % 3 == 0 else f"own text {i:05} " * 7) for i in range(1200)]
    shards = defaultdict(int)
    for r in sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 12).collect():
        shards[r["shard"]] += r["size"]
    sizes = sorted(shards.values())
    assert len(sizes) == 12 and sizes[-1] == 400 * 128
    assert sizes[-2] <= 1.05 * sum(sizes[:-1]) / 11 + 128


def test_contamination(spark, docs, pairs, empty):
    items = [(1, " ".join((pairs[6][1] or "a b").split(" ")[:30])), (2, "a b c d"), (10, "Line ONE"), (3, None), (4, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:6] for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert found == plain.contamination(pairs, items)
    kept = {r["doc_id"] for r in decontamination.remove_contaminated(docs, benchmark).collect()}
    assert kept == {i for i, f in found.items() if not f[4]}
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    # A benchmark above the bound is searched for in parts, with the same result.
    whole, parts = (sorted(map(str, decontamination.find_contamination(docs, benchmark, round_bytes=b).collect())) for b in (10**6, 150))
    assert whole == parts


def test_longest_match_stays_within_one_item(spark):
    word = lambda i, n: [f"w{i}x{j}" for j in range(n)]
    items = [(1, " ".join(word(1, 40))), (2, " ".join(word(2, 15))), (3, "short one")]
    rows = [(1, word(9, 5) + word(1, 40)[10:30] + word(2, 15)), (2, word(9, 3) + ["short", "one"]), (3, word(9, 50)), (4, word(2, 15) * 2),
            (5, word(9, 6) + ["short", "one", "x"])]
    found = {r["doc_id"]: r for r in decontamination.find_contamination(
        spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"), share=0.4).collect()}
    assert {i: r["longest"] and tuple(r["longest"]) for i, r in found.items()} == {
        1: (20, 5, "1"), 2: (2, 3, "3"), 3: None, 4: (15, 0, "2"), 5: (2, 6, "3")}
    assert [tuple(s) for s in found[1]["spans"]] == [(5, 40)]
    assert {i for i, r in found.items() if r["contaminated"]} == {1, 2, 4}  # 2 of 5 words are just enough


def test_boilerplate_lines(spark, empty):
    # Made-up pages: a notice on every page of one site, on few of the other.
    rows = [(i, f"text {i}\n Notice \nmore {i}" if i % 2 == 0 or i < 4 else f"text {i}", None, f"s{i % 2}", 0) for i in range(200)]
    rows += [(1000, None, None, "s0", 0), (1001, "\n", None, None, 0)]
    found = {r["doc_id"]: r for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA), ratio=0.1).collect()}
    assert found[10]["text"] == "text 10\nmore 10" and found[10]["n_dropped"] == 1
    assert found[1]["text"] == "text 1\n Notice \nmore 1" and found[1]["n_dropped"] == 0
    assert found[1000]["text"] is None and found[1001]["text"] == "\n" and len(found) == 202
    assert line_dedup.drop_boilerplate(empty).count() == 0


def test_boilerplate_follows_the_ratio_alone(spark):
    # Made-up sites of one to forty pages; input columns have names that the operator could use inside.
    rng = random.Random(5)
    rows = [(i, "\n".join(rng.choice(["a", "b ", " c", "", "d", f"own {i}", f"x{rng.randrange(9)}"]) for _ in range(6)), f"s{min(i, 900) // 40 if i < 120 else i}", "kept", i)
            for i in range(125)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string, site string, page long")
    carried, totals = defaultdict(set), defaultdict(int)
    for i, text, source, *_ in rows:
        totals[source] += 1
        for line in text.split("\n"):
            carried[source, line.strip(" ")].add(i)
    common = {k for k, on in carried.items() if k[1] and len(on) > 1 and len(on) > 0.3 * totals[k[0]]}
    wanted = {i: "\n".join(x for x in text.split("\n") if (source, x.strip(" ")) not in common) for i, text, source, *_ in rows}
    assert common
    for max_bytes in (10**6, 0):  # with lines on every executor, and with pages shuffled
        found = line_dedup.drop_boilerplate(pages, ratio=0.3, max_bytes=max_bytes).collect()
        assert {r["doc_id"]: r["text"] for r in found} == wanted and len(found) == len(rows)
        assert all(r["site"] == "kept" and r["page"] == r["doc_id"] for r in found)


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><li>Menu<li>More</nav><div class='ad'>Buy</div>"
            "<article><h1>Head {0}</h1><p>One <b>bo</b>ld &amp; &lt;{0}&gt;<br>two</p><div class=comments>Nice!</div></article><footer>F</footer>")
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(4)] + [
        (10 + i, "http://b.example:80/x", f"<body><div class=y>Welcome</div><div class=x>Story {i}</div></body>") for i in range(5)]
    rows += [(20, None, None), (21, "odd", "no markup < at all"), (22, "", "<!-- open")]
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2][0] == "Head 2 One bold & <2> two"
    assert found[12] == ("Story 2", 7)
    assert found[20] == ("", 0) and found[21][0] == "no markup < at all" and found[22] == ("", 0)


def test_template_text_inside_articles_is_dropped(spark):
    # Made-up pages: a notice stands in each article of one site; the other site has one article at five addresses.
    page = "<body class='p{0}'><i>{0}</i><article class='post-{0}'><p>Story {0}<p>Please write to us</article>"
    rows = [(i, "http://a.example/", page.format(i)) for i in range(6)]
    rows += [(10 + i, "http://b.example/", f"<nav>{i}</nav><article>Copied story</article>") for i in range(5)]
    rows += [(20 + i, "http://b.example/", f"<article>Own story {i}</article>") for i in range(4)]
    found = {r["page_id"]: r["text"] for r in html_text.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Story {i}" for i in range(6)}, **{10 + i: "Copied story" for i in range(5)},
                     **{20 + i: f"Own story {i}" for i in range(4)}}


@pytest.mark.parametrize("page", [
    "<body class='no-sidebar'><article>Story</article>", "<body class=sidebar><p>Story", "<form><nav>Menu</nav><article>Story</article></form>",
    "<article class='post category-social'>Story</article>", "<div class=social><article>Story</article></div>",
    "<form><nav>Menu</nav><div>Story</div></form>", "<article>Story<aside><article>Other</article></aside></article>",
    "<main>Story<div class=related><article>More</article></div></main>"])
def test_what_holds_the_article_is_no_aside(page):
    assert html_text.main_text(page) == "Story"


def test_mixing_reaches_its_targets(spark, empty):
    # Made-up labels: one word marks toxic texts, another one low quality.
    mark = {0: "fine", 1: "junk", 2: "nasty"}
    kind = lambda i: 2 if i % 5 == 0 else 1 if i % 5 == 1 else 0
    docs = spark.createDataFrame([(i, " ".join([f"w{(i * j) % 97}" for j in range(40)] + [mark[kind(i)]])) for i in range(600)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(kind(i) != 1), int(kind(i) == 2)) for i in range(300)] + [(7000, None, None)],
                                   "doc_id long, quality int, toxic int")
    mixed = mixing.mix_to_weights(docs, labels, {"clean": 0.8, "low": 0.15, "toxic": 0.05})
    reached = mixed.agg(*[F.sum(F.col("rate") * F.col("tokens") * F.col(f"p_{d}")) for d in mixing.DOMAINS]).first()
    assert [round(v / sum(reached), 2) for v in reached] == [0.8, 0.15, 0.05]
    likely = {r["doc_id"]: max(range(3), key=lambda d: r[f"p_{mixing.DOMAINS[d]}"]) for r in mixed.collect()}
    held_out = [likely[i] == kind(i) for i in range(300, 600)]
    assert len(likely) == 600 and sum(held_out) >= 0.98 * len(held_out)
    only_low = mixing.mix_to_weights(docs, labels, {"low": 1.0}).where("round(rate) > 0").collect()
    assert {r["doc_id"] % 5 for r in only_low} == {1}
    assert mixing.mix_to_weights(empty, labels, {"clean": 1.0}).count() == 0


def test_rare_unwanted_documents_leave_the_mix(spark, scratch_dir):
    # Made-up labels: 8 of 2,000 texts are toxic and 8 of low quality; one word marks each kind.
    mark = lambda i: "nasty" if i % 250 == 0 else "junk" if i % 250 == 1 else "fine"
    docs = spark.createDataFrame([(i, " ".join([f"w{(i * j) % 97}" for j in range(40)] + [mark(i)])) for i in range(2000)],
                                 "doc_id long, text string")
    spark.createDataFrame([(i, int(mark(i) != "junk"), int(mark(i) == "nasty")) for i in range(2000)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/rare/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.mix_to_targets(spark, docs, f"{scratch_dir}/rare").collect()}
    assert kept == {i for i in range(2000) if mark(i) == "fine"}
