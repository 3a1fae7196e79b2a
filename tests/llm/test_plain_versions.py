"""Operators against plain, slow versions of the same rules, on small made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np

from hearthline.llm import boosting, mixing, quality, sharding, url_filter


def test_text_statistics_by_counting():
    texts = [b"", b" \n ", b"One two two.\nOne two two.\n", "é ½ — 中文, 12|34".encode(), b"a" * 3000 + b" \t" + bytes(range(256))]
    for text, row in zip(texts, quality.text_statistics(texts), strict=True):
        shares = [sum(text.count(bytes([b])) for b in set(group)) / max(len(text), 1) for group in quality.BYTE_GROUPS]
        words, lines = text.split(), text.split(b"\n")
        many = max(len(words), 1)
        rest = [math.log(1 + len(text)), math.log(1 + len(words)), sum(len(w) for w in words) / many, len(set(words)) / many,
                math.log(1 + len(lines)), len(set(lines)) / len(lines), max([0, *(len(w) for w in words)])]
        assert np.allclose(row, shares + rest, rtol=1e-5)


def test_forest_scores_by_walking_each_tree():
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(600, 4)).astype(np.float32)
    forest = boosting.fit(rows, (rows[:, 0] * rows[:, 1] > 0.2).astype(float), trees=7, depth=3)
    for row, score in zip(rows[:80], forest.scores(rows[:80]), strict=True):
        total = forest.base
        for feature, threshold, leaf in zip(forest.feature, forest.threshold, forest.leaf, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaf[node - len(feature)]
        assert abs(score - 1 / (1 + math.exp(-total))) < 1e-9


def template_of(pages: list[tuple], depth: int, least: int) -> dict[tuple, str]:
    """The template of each (host, path), from one row (host, path, blocked by a rule or None, decided level) per page."""
    names = {(host, path): "" for host, path, *_ in pages}
    segment = lambda path, level: dict(enumerate(s for s in path.split("/") if s)).get(level, "")
    for level in range(depth):
        groups = defaultdict(lambda: defaultdict(list))
        for host, path, blocked, decided in pages:
            part = segment(path, level)
            if part and decided != level and not any(c.isdigit() for c in part):
                groups[host, names[host, path]][part].append(blocked)
        known = {}
        for group, parts in groups.items():
            large = {part: [b for b in found if b is not None] for part, found in parts.items() if len(found) >= least}
            every = [b for found in large.values() for b in found]
            for part, found in large.items():
                share = sum(every) / len(every) if every else 0
                alike = found and abs(sum(found) / len(found) - share) <= 2 * math.sqrt(share * (1 - share) / len(found))
                known[*group, part] = "~" if alike else part
        for (host, path), decided in {(host, path): decided for host, path, _, decided in pages}.items():
            if part := segment(path, level):
                name = "=" if decided == level else known.get((host, names[host, path], part), "*")
                names[host, path] += "/" + name
    return names


def test_url_verdicts_by_plain_rules(spark):
    rules = (("block", "shop.test", "/ads/b"), ("allow", "shop.test", "/ads/best/"), ("block", "net", "/"), ("block", "shop.test", "/old/"),
             ("allow", "blog.test", "/a"))
    rng = random.Random(9)
    part = lambda: rng.choice(("ads", "old", "news", "a", "b1", "bag", "best", "big", "cart", "7"))
    urls = [f"{rng.choice(('http', 'HTTPS'))}://{rng.choice(('shop.test', 'WWW.Shop.test', 'x.net', 'blog.test', 'notnet'))}"
            + "".join("/" + part() for _ in range(rng.randint(0, 3))) + rng.choice(("", "/", "?q=/ads/b", "#x://y")) for _ in range(1500)]
    urls += [f"http://shop.test/ads/{rng.choice(('b', 'c'))}{i % 40}" for i in range(300)] + [None, "", "shop.test/ads/b", "://", "a://b://c/d"]
    pages = []
    for url in urls:
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min([len(rest), *(rest.find(c) for c in "?#" if c in rest)])
        host, slash, path = rest[:end].partition("/")
        host, path = host.lower(), slash + path
        fits = [r for r in rules if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
        rule = max(fits, key=lambda r: len(r[1] + r[2]), default=None)
        level = len([s for s in rule[2].split("/") if s]) - 1 if rule and rule[2].endswith("/") and rule[2] != "/" else None
        pages.append((host, path, rule and rule[0] == "block", level, rule))
    names = template_of([p[:4] for p in pages], 3, 4)
    labelled = defaultdict(list)
    for host, path, blocked, _, rule in pages:
        if rule:
            labelled[host, names[host, path]].append(blocked)
    wanted, learnt = {}, 0
    for i, (host, path, blocked, _, rule) in enumerate(pages):
        known = labelled[host, names[host, path]]
        if not rule:
            blocked = (sum(known) + 1) / (len(known) + 2) >= 0.8
            learnt += blocked
        wanted[i] = (host, path, rule and rule[1] + rule[2], "block" if blocked else "allow")
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(frame, rules, depth=3, min_pages=4, reject=0.8).collect()}
    assert learnt > 50
    assert got == wanted


def shards_by_sorting(points: list[tuple], shards: int, first: int = 0) -> dict[int, int]:
    """The shard of each (key, weight, places): halves of a sorted list, along the dimension of widest places."""
    if shards == 1 or not points:
        return {key: first for key, *_ in points}
    spans = [max(p[2][d] >> sharding.TIE_BITS for p in points) - min(p[2][d] >> sharding.TIE_BITS for p in points) for d in range(3)]
    by = spans.index(max(spans))
    points = sorted(points, key=lambda p: p[2][by])
    lower = shards // 2
    want, below, cut = sum(p[1] for p in points) * lower / shards, 0, 0
    while cut < len(points) and below + points[cut][1] <= want:
        below += points[cut][1]
        cut += 1
    if cut < len(points) and below + points[cut][1] - want < want - below:
        cut += 1
    return shards_by_sorting(points[:cut], lower, first) | shards_by_sorting(points[cut:], shards - lower, first + lower)


def test_shards_by_sorting_at_each_cut(spark):
    rng = random.Random(4)
    points = [(i, rng.choice((9, 50, 400, 3000)), [(rng.choice((3, 900, 70_000)) << sharding.TIE_BITS) + rng.getrandbits(sharding.TIE_BITS)
                                                   for _ in range(3)]) for i in range(400)]
    frame = spark.createDataFrame(points, "text_key long, weight long, at array<long>")
    assert {r.text_key: r.node for r in sharding.split_points(frame, 7).collect()} == shards_by_sorting(points, 7)


def test_taken_words_are_those_of_the_mix(spark):
    # Each word names its document and place, so the mix itself tells what was taken.
    rng = random.Random(8)
    sizes = [rng.choice((0, 1, 5, 40, 130, 900)) for _ in range(150)]
    docs = spark.createDataFrame([(i, " ".join(f"{i}.{k}" for k in range(n)), None if i % 11 == 0 else "abc"[i % 10 // 4]) for i, n in enumerate(sizes)],
                                 "doc_id long, text string, source string").repartition(4)
    words = [(r.doc_id, word) for r in mixing.mixed_documents(docs, block_words=16).collect() for word in r.text.split()]
    assert all(word.startswith(f"{doc}.") for doc, word in words)
    assert max(Counter(words).values()) <= mixing.MOST_TIMES
    taken = Counter(doc for doc, _ in words)
    assert {r.doc_id: r.taken for r in mixing.mix_sources(docs, block_words=16).collect()} == {i: taken[i] for i in range(len(sizes))}
