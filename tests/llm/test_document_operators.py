"""Each operator against a brute-force version, on small made-up rows with odd cases among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hearthline.llm import (
    bit_index,
    boosting,
    exact_dedup,
    html_text,
    line_dedup,
    mixing,
    neighbours,
    packing,
    quality,
    sharding,
    simhash,
    url_filter,
)
from hearthline.llm.queries import tokenizer_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size string, shard string"
WORDS = "the river runs over old stones and under wide bridges until it meets a slow grey sea".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(("", "", "", ",", ".\n")) for _ in range(words))


def made_up_rows() -> list[tuple]:
    """Invented documents: copies, near copies, nulls, blanks, one long text, repeated rows and ids."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(3, 120)) for _ in range(60)]
    texts += texts[:5] * 3 + [t + " end" for t in texts[5:12]] + [None, "", " \n ", None, prose(rng, 30_000), "é ü 中文 — ½"]
    rows = [(i, t, "en", f"s{i % 4}" if i % 7 else None, len(t or ""), 0.5, "x", None) for i, t in enumerate(texts)]
    return rows + [rows[0], rows[0], (None, texts[0], None, None, None, None, None, None), (7, "other text", None, "", 1, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_match_the_texts(docs):
    groups = defaultdict(list)
    for row in docs.collect():
        groups[row.text or ""].append(row.doc_id)
    wanted = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for n, i in enumerate(sorted(ids, key=lambda i: i != keep)):
            wanted[i, keep, len(ids), n == 0, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == wanted


def test_exact_duplicates_survive_identifiers_that_collide(docs):
    def weak(chunk, seed):
        return F.struct((F.length(chunk) if seed == 0 else F.xxhash64(chunk)).cast("long").alias("high"))

    kept = exact_dedup.keep_distinct(docs, weak)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({r.text or "" for r in docs.collect()})


def simhash_by_definition(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs):
    rows = [(r.doc_id, simhash_by_definition(r.text)) for r in docs.collect()]
    component = list(range(len(rows)))
    for _ in rows:
        for i, (_, a) in enumerate(rows):
            component[i] = min(component[k] for k, (_, b) in enumerate(rows) if (a ^ b).bit_count() <= 3)
    names = defaultdict(list)
    for (doc_id, _), c in zip(rows, component, strict=True):
        names[c].append(doc_id)
    wanted = Counter((i, f"{code:016x}", min(x for x in names[c] if x is not None))
                     for (i, code), c in zip(rows, component, strict=True))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == wanted
    kept = simhash.keep_representatives(docs)
    assert kept.columns == docs.columns and kept.count() < docs.count()


def test_bit_index_finds_every_near_pair():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 2 ** 63, 400, dtype=np.uint64)
    codes = np.concatenate([codes, codes[:200] ^ np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64)])
    group = np.sort(rng.integers(0, 5, len(codes)))
    order = np.lexsort((bit_index.gray_rank(codes), group))
    codes = codes[order]
    found = {(int(a), int(b)) for left, right in bit_index.near_pairs(codes, group, 3) for a, b in zip(left, right, strict=True)}
    assert found == {(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes))
                     if group[i] == group[j] and np.bitwise_count(codes[i] ^ codes[j]) <= 3}


def test_boosted_trees_learn_and_cope_without_classes():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(4000, 5)).astype(np.float32)
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.5)).astype(float)
    forest = boosting.fit(rows[:3000], labels[:3000])
    assert ((forest.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
    assert (boosting.fit(rows[:0], labels[:0]).scores(rows[:3]) == 0.5).all()
    assert (boosting.fit(rows[:9], np.ones(9)).scores(rows[:3]) > 0.9).all()


def test_quality_on_held_out_documents(spark, data_folder):
    docs, labels = (spark.read.parquet(f"{data_folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, labels).cache()
    known = scored.filter("held_out").join(labels.filter("quality IS NOT NULL"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in known) / len(known) > 0.9
    assert scored.count() == docs.count()
    for row in scored.collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) and 0 <= row.score <= 1


def test_quality_of_odd_rows(docs, no_docs, spark):
    labels = spark.createDataFrame([(1, None), (2, 1), (3, 0), (2, 1), (None, 1)], "doc_id long, quality int")
    assert quality.score_quality(docs, labels).count() == docs.count()
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.keep_good(docs, labels).columns == docs.columns


RULE_URLS = {
    "http://a.NET/x": ("a.net", "/x", "net/", "block"),
    "x://example.net/en/1?q": ("example.net", "/en/1", "example.net/en/", "allow"),
    "http://www.example.com/de/#a": ("www.example.com", "/de/", "example.com/de/", "block"),
    "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
    "http://a.org/fr/b": ("a.org", "/fr/b", "org/fr/", "allow"),
    "http://a.net": ("a.net", "", None, "allow"),
    "no url": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_url_rules_and_learnt_templates(spark):
    pages = [(u, "clash") for u in RULE_URLS]
    # Invented site: nearly all pages of one section are known to be bad.
    pages += [(f"http://shop.test/spam/{i}", "") for i in range(60)] + [(f"http://shop.test/news/{i}", "") for i in range(60)]
    rows = [(i, u, c) for i, (u, c) in enumerate(pages)]
    rules = [*url_filter.RULES, *(("block", "shop.test", f"/spam/{i}") for i in range(1, 10))]
    frame = spark.createDataFrame(rows, "page_id long, url string, host string")
    judged = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(frame, rules).collect()}
    assert [judged[i] for i in range(len(RULE_URLS))] == list(RULE_URLS.values())
    verdicts = Counter((judged[i][1][:6], judged[i][2] is None, judged[i][3]) for i, u, _ in rows if u and "shop" in u)
    assert verdicts["/spam/", True, "block"] == 1 and verdicts["/news/", True, "allow"] == 60


def test_templates_learn_from_labelled_pages_alone(spark):
    # Invented sites: a section of which a third is labelled, and a blocked folder beside clean pages.
    urls = [f"http://part.test/spam/{i}" for i in range(60)] + [f"http://folder.test/de/{i}" for i in range(15)]
    urls += [f"http://folder.test/{name}/{i}" for name in ("about", "team") for i in range(5)]
    rules = [("block", "part.test", "/spam/1"), ("block", "part.test", "/spam/2"), ("block", "folder.test", "/de/")]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = Counter((r.host, r.rule is None, r.verdict) for r in url_filter.judge_urls(frame, rules).collect())
    assert judged == {("part.test", False, "block"): 22, ("part.test", True, "block"): 38,
                      ("folder.test", False, "block"): 15, ("folder.test", True, "allow"): 10}


def test_shards_are_even_and_keep_equal_texts_together(docs, no_docs):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == docs.count() and sharding.shard_documents(no_docs, 4).count() == 0
    slots, places = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        places[r.text_crc32, r.size].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(p) == 1 for p in places.values())
    assert Counter((r.size, r.text_crc32) for r in rows) == Counter(
        (len((t := (r.text or "").encode())) + 8, zlib.crc32(t)) for r in docs.collect())


def test_shards_of_many_documents_have_nearly_equal_bytes(spark):
    rng = random.Random(4)
    made_up = [(i, prose(rng, rng.randint(1, 40)), "en", "hot" if i % 3 else f"s{i % 50}") for i in range(5000)]
    frame = spark.createDataFrame(made_up, "doc_id long, text string, lang string, source string")
    sizes = [r.bytes for r in sharding.shard_documents(frame).groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(sizes) == 24 and max(sizes) < 1.05 * min(sizes)


# An invented page with every kind of branch that is not main text.
PAGE = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body class="news"><header><p>no</p></header>
<nav><ul><li><a href=x>no</a></ul></nav><div class="cookie-notice">no</div><script>var a="<p>no</p>"</script>
<article><h1>One  &amp;\n two</h1><p><b>three<br>four<p>five&nbsp;&eacute;</p><div class="ad">no</div><form><p>no</p></form>
<section id="comments"><p>no</p></section><ul><li>six<li>seven</ul></article><aside>no</aside><footer>no</footer>"""


def test_main_text_of_pages(spark):
    boxes = [(i, f"http://site.test/{i}", f"<body><div class=top>Welcome to our site</div><div class=text>Story {i}</div>") for i in range(9)]
    odd = [(20, None, None), (21, "http://a.test", ""), (22, "u", "plain &lt;text"), (23, None, PAGE), (23, None, PAGE), (None, None, "<p>a<nav>b")]
    frame = spark.createDataFrame(boxes + odd, "page_id long, url string, html string")
    got = Counter((r.page_id, r.text, r.n_chars) for r in html_text.extract_text(frame).collect())
    main = "One & two\nthree four\nfive é\nsix\nseven"
    wanted = [(i, f"Story {i}", 7) for i in range(9)] + [(20, "", 0), (21, "", 0), (22, "plain <text", 11), (None, "a", 1)] + [(23, main, len(main))] * 2
    assert got == Counter(wanted)


def test_copies_of_a_page_keep_their_text(spark):
    # Invented sites: one of copies only, and one where most pages are copies.
    page = "<body><div class=top>Welcome to our site</div><div class=text>{}</div>"
    rows = [(i, f"http://copies.test/{i}", "<article><div class=entry-content><p>Same story</div></article>") for i in range(9)]
    rows += [(100 + i, f"http://mixed.test/{i}", page.format("Same story" if i < 90 else f"Story {i}")) for i in range(100)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r.text for r in html_text.extract_text(frame).collect()}
    assert got == {i: f"Story {i - 100}" if i >= 190 else "Same story" for i, *_ in rows}


def test_articles_keep_sections_named_after_headings_and_formulas():
    page = """<article id="search-algorithms"><h2 id="social-history">One</h2><section id="related-work"><p>two</p></section>
<p>where <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p><div id="comments">no</div><div class="share-box">no</div></article>"""
    assert [text for _, text in html_text.page_blocks(page)] == ["One", "two", "where x=2 holds"]


@pytest.mark.parametrize("page, texts", [
    ("<p>a</p><![foo[x]]><p>b</p><![ c", ["a", "b", "<![ c"]),
    ('<article class="post comments-open"><p class="notice-period">two weeks</p></article>', ["two weeks"]),
    ('<main><p>text</p></main><aside class="related"><article>teaser</article></aside>'
     '<div class="comments"><article><p>reader</p></article></div>', ["text"]),
    ("<nav><ul><li>menu</ul><article><p>its nav was never closed</p></article>", ["its nav was never closed"]),
    ("<div class=x>" * 50_000 + "deep" + "</p>" * 50_000, ["deep"]),
])
def test_pages_of_odd_markup(page, texts):
    assert [text for _, text in html_text.page_blocks(page)] == texts


def test_no_pages_give_no_texts(spark):
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_lines_match_all_pairs(spark):
    rng = random.Random(6)
    lines = ["".join(rng.choice("abé ") for _ in range(rng.randint(15, 60))) + "." for _ in range(80)]
    for line in lines[:60]:
        edited = list(line)
        for _ in range(rng.randint(1, 3)):
            edited[rng.randrange(len(edited)):][:1] = []
            edited.insert(rng.randrange(len(edited)), "x")
        lines.append("".join(edited))
        lines.append(line[:9] + line[10:])
    lines = sorted(set(lines))
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")
    keys = {r.line_key: r.line for r in line_dedup.document_lines(frame).collect()}
    found = {frozenset((keys[r.a], keys[r.b])) for r in line_dedup.similar_lines(frame).collect()}
    assert found == {frozenset((a, b)) for i, a in enumerate(lines) for b in lines[:i]
                     if levenshtein(a, b) <= min(len(a), len(b)) // 20}


def test_similar_long_lines_match_all_pairs(spark):
    # Invented lines, each with copies at and just beyond one edit for every 20 characters, evenly spread or anywhere.
    rng = random.Random(8)
    lines = []
    for length in (60, 79, 100, 178, 185, 240, 361, 400):
        line = "".join(rng.choice("abcdefgh é") for _ in range(length - 1)) + "."
        lines.append(line)
        for edits, even in ((length // 20, True), (length // 40, False), (length // 20 + 2, True)):
            edited = list(line)
            for i in range(edits):
                at = (i + 1) * length // (edits + 1) if even else rng.randrange(length)
                edited[at] = rng.choice(("X", "XY", "")) if not even else "X"
            lines.append("".join(edited))
    lines.append("-" * 200)
    lines.append("-" * 150 + "x" + "-" * 52)
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    keys = {r.line_key: r.line for r in line_dedup.document_lines(frame).collect()}
    found = {frozenset((keys[r.a], keys[r.b])) for r in line_dedup.similar_lines(frame).collect()}
    wanted = {frozenset((a, b)) for i, a in enumerate(lines) for b in lines[:i] if abs(len(a) - len(b)) <= min(len(a), len(b)) // 20
              and levenshtein(a, b) <= min(len(a), len(b)) // 20}
    assert found == wanted and len(wanted) > 16


def test_repeated_lines_of_odd_documents(spark):
    rows = [(1, "a line that is repeated here\n\nmine"), (2, "a line that is repeated hers\nmine"), (3, None), (4, ""), (None, "mine\nmine")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, repeated string")
    got = {r.doc_id: (r.lines, r.repeated) for r in line_dedup.repeated_lines(frame).collect()}
    assert got == {None: (2, [1]), 1: (2, [2]), 2: (2, [0, 1]), 3: (0, []), 4: (0, [])}
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(frame).collect()} == {
        None: "mine", 1: "a line that is repeated here\n", 2: "", 3: None, 4: ""}


def test_nearest_neighbours_against_all_cosines(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:130] = vectors[50]
    odd = [(5000, None), (5001, [0.0] * 16), (5050, [float("nan")] * 16), (None, [1.0] * 16), (5100, [1.0, 2.0]), (5101, [2.0, 4.0])]
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(*o, 1) for o in odd], "vec_id long, embedding array<float>, rank int")
    got = defaultdict(list)
    for r in neighbours.nearest_neighbours(frame, frame.filter("vec_id % 50 = 0"), shard_rows=600).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        scores = exact @ exact[query]
        scores[query] = -2
        best = np.lexsort((np.arange(1500), -np.round(scores, 12)))[:5]
        hits += len({i for i, _ in got[query]} & set(best.tolist()))
        assert all(math.isclose(score, scores[i], abs_tol=1e-12) for i, score in got[query])
    assert hits / 150 > 0.95 and got.keys() == {*range(0, 1500, 50), 5100}
    assert [i for i, _ in got[5100]] == [5101] and [i for i, _ in got[100]] == [50, 101, 102, 103, 104]


def test_packing_is_a_round_trip(docs, no_docs):
    from tokenizers import Tokenizer
    definition = tokenizer_text()
    encode = Tokenizer.from_str(definition).encode
    wanted = Counter()
    for r in docs.collect():
        ids = [*encode(r.text or "", add_special_tokens=False).ids, 1]
        for k, at in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[at:at + 4096], "<u4")
            wanted[r.doc_id, k, at, len(part), zlib.crc32(part.tobytes())] += 1
    rows = packing.pack_documents(docs, definition).collect()
    assert Counter(tuple(r)[:5] for r in rows) == wanted and packing.pack_documents(no_docs, definition).count() == 0
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096


def test_local_search_empties_bins():
    lengths = np.array([6, 4, 5, 5, 3, 3, 4, 7, 2, 1])
    loose = [[i] for i in range(len(lengths))]
    packed = packing.local_search(loose, lengths, 10)
    assert sorted(i for b in packed for i in b) == list(range(10)) and all(lengths[b].sum() <= 10 for b in packed)
    assert len(packed) <= 5
    swapped = packing.local_search([[0, 1], [2, 3], [4]], np.array([5, 3, 6, 1, 4]), 10)
    assert len(swapped) == 2


def test_local_search_swaps_between_all_loose_bins():
    packed = packing.pack(np.array([29, 36, 50, 33, 24, 52, 50, 24]), 100)
    assert sorted(i for b in packed for i in b) == list(range(8)) and len(packed) == 3


def test_mix_follows_targets(docs, no_docs, spark):
    rows = mixing.mix_sources(docs, block_words=4).collect()
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = dict(zip([sizes[s] for s in order], mixing.source_targets([sizes[s] for s in order]), strict=True))
    taken = Counter()
    for r in rows:
        assert r.taken <= 3 * r.size and math.isclose(r.target, targets[r.source_size])
        taken[r.source_size] += r.taken
    assert all(abs(taken[size] - target) <= 16 + 0.01 * target for size, target in targets.items())
    assert sorted(rows, key=str) == sorted(mixing.mix_sources(docs.repartition(5), block_words=4).collect(), key=str)
    assert mixing.mix_sources(no_docs).count() == 0
    mixed = mixing.mixed_documents(docs.dropDuplicates(["text"]), block_words=4)
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_source_targets_reshare_the_excess():
    assert mixing.source_targets([10, 10, 80]) == [30.0, 30.0, 40.0]
    assert mixing.source_targets([0, 5]) == [0.0, 5.0]
