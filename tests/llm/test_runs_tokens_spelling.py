"""Periodic runs, byte-level BPE and spelling variants against brute-force versions, on made-up rows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken

from hearthline.llm import byte_bpe, packing, periodic_runs, spelling
from hearthline.llm.queries import RANK_FILE, run_digests, tokenizer_text

SCHEMA = "doc_id long, text string, word string, n long, runs string, ids string"


def table(spark, texts: list[str | None]):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "x", "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def all_runs(words: list, least: int, periods: int) -> list[tuple[int, int, int]]:
    """Runs by trying every period at every place."""
    found = []
    for p in range(1, len(words) // periods + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            length = end - start + p
            smaller = any(words[start:start + length - q] == words[start + q:start + length] for q in range(1, p))
            if end > start and length >= max(least, periods * p) and not smaller:
                found.append((start, length, p))
            start = max(end, start + 1)
    return sorted(found)


def repetitive_words(rng: random.Random) -> list[bytes]:
    words = []
    for _ in range(rng.randint(0, 6)):
        block = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
        words += (block * 12)[:rng.randint(1, 70)] if rng.random() < 0.6 else block
    return [w.encode() for w in words]


@pytest.mark.parametrize("least, periods", [(24, 3), (6, 3), (4, 2), (9, 4)])
def test_runs_are_those_of_every_period_tried(least, periods):
    rng, found = random.Random(least), 0
    for _ in range(400):
        words = repetitive_words(rng)
        runs = periodic_runs.text_runs(words, least, periods)
        assert runs == all_runs(words, least, periods)
        found += len(runs)
    assert found > 100


def test_collapsed_texts_keep_one_period(spark):
    long = " ".join(str(i % 700) for i in range(40_000))
    texts = ["x " + "la li lu\n" * 20 + "end", None, "", " \t ", "a " * 24, "a " * 23, long, long]
    rows = {r.doc_id: r for r in periodic_runs.periodic_runs(table(spark, texts)).collect()}
    assert [tuple(r) for r in rows[0].runs] == [(1, 60, 3)] and rows[0].collapsed == "x la li lu end"
    assert all(rows[i].runs == [] and rows[i].collapsed == "" for i in (1, 2, 3))
    assert rows[4].collapsed == "a" and rows[5].collapsed == " ".join("a" * 23)
    assert rows[6].runs == rows[7].runs and rows[6].collapsed == " ".join(map(str, range(700)))
    assert periodic_runs.periodic_runs(table(spark, [])).collect() == []


def test_digest_names_the_run_of_most_periods(spark):
    texts = [" ".join(["a b"] * 12 + ["c d e"] * 9 + ["f g"] * 12), "none here"]
    first, second = run_digests(table(spark, texts)).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 0, 24, 2, 12_000)
    assert (second.n_runs, second.start, second.exponent_milli) == (0, None, None)


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_text(name=RANK_FILE)


def odd_texts() -> list[str]:
    rng = random.Random(5)
    texts = ["", "a" * 3000, " " * 700 + "x", "é漢字" * 300, "<|endoftext|> isn't it\x00\x1c  42", "🙂" * 200]
    texts += ["".join(rng.choice("etaoinshr") for _ in range(rng.randint(400, 1200))) for _ in range(8)]
    return texts + ["".join(rng.choice("ab cé漢0!\n '") for _ in range(rng.randint(1, 40))) for _ in range(800)]


@pytest.mark.parametrize("widest", [0, byte_bpe.WIDEST_ROW, 1 << 20])
def test_token_ids_match_a_known_library(ranks, widest, monkeypatch):
    """With long pieces merged by the heap alone, by size, and by the matrices alone."""
    monkeypatch.setattr(byte_bpe, "WIDEST_ROW", widest)
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    texts = odd_texts()
    ids = [np.frombuffer(i, "<i4").tolist() for i in byte_bpe.Encoder(ranks).encode(texts)]
    assert ids == [known.encode_ordinary(t) for t in texts]


def test_encoded_texts_decode_to_themselves(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "STEP_CHARACTERS", 1000)
    texts = [*odd_texts(), "the same words again and " * 2000, None]
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(table(spark, texts), ranks), ranks).collect()
    assert len(rows) == len(texts)
    assert all(bytes(r.decoded) == (texts[r.doc_id] or "").encode() for r in rows)
    assert byte_bpe.encode_texts(table(spark, []), ranks).collect() == []


def close_words(word: str, letters: str) -> set[str]:
    """Every string one edit from a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def test_variants_match_every_edit_tried(spark):
    rng = random.Random(9)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(2, 6))) for _ in range(300)]
    words = [w for i, w in enumerate(words) for _ in range(1 + i % 7 * i % 40)]
    rng.shuffle(words)
    longest = "q" * 400
    texts = [" ".join(words[i::9]).upper() + "- 12" for i in range(9)] + [None, ""] + [f"{longest} {longest}q"] * 2
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 3)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in close_words(w, "abqÉ") if v in counts] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    rows = spelling.spelling_variants(table(spark, texts), least_letters=3, least_count=2, ratio=2).collect()
    assert Counter(map(tuple, rows)) == Counter(
        (w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())
    assert any(form.get(f) for f in form.values())
    assert spelling.spelling_variants(table(spark, [None])).collect() == []


def test_packing_ends_early_where_no_exchange_helps():
    """A full group of pieces longer than half a sequence: none can share one, and the search must see that soon."""
    lengths = np.random.default_rng(2).integers(2049, 4097, 16_384)
    start = time.monotonic()
    assert sorted(packing.pack(lengths)) == [[i] for i in range(len(lengths))]
    assert time.monotonic() - start < 60
