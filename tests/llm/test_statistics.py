"""Languages, target resampling and phrases against plain versions on small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from citylayers.llm import jobs, language_id, phrases, resampling

ROWS = "doc_id long, text string, lang string, rank string, score string"
ODD_TEXTS = [None, "", " \n ", "7 11 !", "One", "Été À la", "a.b;c\td\x0be\rf", "x" * 5000, "\x00 a b 　", "a  b"]


def documents(spark, texts, langs=("en",)):
    """Documents with extra columns whose names also occur inside the operators."""
    return spark.createDataFrame([(k, t, langs[k % len(langs)], "x", "y") for k, t in enumerate(texts)], ROWS)


def text(seed: int, words: int, letters: str = "abcdefgh") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randrange(1, 7))) for _ in range(words))


def lower(t: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), t or "")


def test_letter_groups_match_a_plain_count():
    texts = [t or "" for t in ODD_TEXTS] + [text(1, 50)]
    want = Counter()
    for word in (w for t in texts for w in re.findall(r"[^\W\d_]+", t.lower())):
        word = f"_{word}_"
        want.update(word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1))
    del want["_"]
    grams, times = language_id.letter_groups(texts)
    split = lambda g: "".join(chr(c) for c in (g >> 42, g >> 21 & 0x1FFFFF, g & 0x1FFFFF) if c)
    assert {split(int(g)): int(n) for g, n in zip(grams, times)} == want
    assert not len(language_id.letter_groups(["12 _ !"])[0])


def test_out_of_place_distance_matches_a_plain_one():
    pick = random.Random(2)
    profiles = {lang: pick.sample(range(97, 110), 13 - k) for k, lang in enumerate("zyx")}
    known = language_id.Profiles([(lang, g, place) for lang, grams in profiles.items() for place, g in enumerate(grams)])
    for seed in range(20):
        grams, times = language_id.letter_groups([text(seed, 5, "abcdefghijklmnop")])
        listed = [int(g) for g in grams[np.argsort(-times, kind="stable")[: language_id.PLACES]]]
        away = {
            lang: sum(abs(own.index(g) - k) if g in own else language_id.PLACES for k, g in enumerate(listed))
            for lang, own in profiles.items()
        }
        lang, score = known.nearest(text(seed, 5, "abcdefghijklmnop"))
        assert lang == min(sorted(away), key=away.get)
        assert score == pytest.approx(1 - away[lang] / (language_id.PLACES * len(listed)))


def test_languages_of_odd_texts(spark):
    letters = {"aa": "abcdef", "bb": "defghi", "cc": "üéñßàç"}
    texts = [text(k, 40, letters[("aa", "bb", "cc")[k % 3]]) for k in range(60)]
    profiles = language_id.learn_profiles(documents(spark, texts[:30] + [None, "", "1"], ("aa", "bb", "cc")))
    found = language_id.identify_languages(documents(spark, texts[30:] + ODD_TEXTS, ("x",)), profiles).collect()
    assert [r.lang_pred for r in found[:30]] == ["aa", "bb", "cc"] * 10
    odd = [(r.lang_pred, r.lang_score) for r in found[30:]]
    assert odd[:4] == [("und", 0.0)] * 4 and all(lang in letters and 0 <= score <= 1 for lang, score in odd[4:])
    assert [r.score for r in found] == ["y"] * 40
    unlearned = language_id.learn_profiles(documents(spark, []))
    assert language_id.identify_languages(documents(spark, texts[:3]), unlearned).first().lang_pred == "und"
    assert language_id.identify_languages(documents(spark, []), profiles).count() == 0


def test_held_out_language_accuracy(spark, small_dir):
    found = jobs.document_languages(spark, small_dir).where("held_out")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang", "text")
    rows = found.join(docs.where("lang is not null and length(text) > 100"), "doc_id").collect()
    assert len(rows) > 20 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_a_plain_version(spark, longest):
    texts = [*ODD_TEXTS, *(text(k, 5 + k % 40) for k in range(150)), text(1, 30), text(1, 30)]
    target = [text(k, 60, "abc") for k in range(5)] + [None, "..."]

    def runs(t):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
        found = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(f.encode()) % 97 for f in found]

    ours, theirs = (Counter(b for t in of for b in runs(t)[1]) for of in (texts, target))
    total, goal = sum(ours.values()), sum(theirs.values())
    want = {}
    for k, t in enumerate(texts):
        words, found = runs(t)
        gain = [math.floor(1000 * math.log((theirs[b] + 1) * (total + 97) / ((ours[b] + 1) * (goal + 97)))) for b in found]
        h = int(hashlib.sha256(f"5:{k}".encode()).hexdigest()[:8], 16)
        want[k] = [len(found), sum(gain), sum(gain) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= 20]
    best = sorted((k for k in want if want[k][3]), key=lambda k: (-want[k][2], k))
    drawn = {k: place for place, k in enumerate(best[: len(best) * 30 // 100], 1)}
    got = resampling.resample(
        documents(spark, texts).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"),
        percent=30, min_words=20, max_run=longest, buckets=97, seed=5,
    )
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {k: (*w[:3], drawn.get(k)) for k, w in want.items()}


def test_resampling_without_documents_or_target(spark):
    none = spark.createDataFrame([], "text string")
    assert resampling.resample(documents(spark, []), none).count() == 0
    rows = resampling.resample(documents(spark, ODD_TEXTS), none).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.rank is None for r in rows)


def plain_collocations(rows, longest, least, top, scale=2_000_000):
    counts, sizes = {}, Counter()
    for t, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(t)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            own = counts.setdefault(lang, Counter())
            own.update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        kept = []
        frequent = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        for p, a in frequent.items():
            around = (f for q, f in frequent.items() if any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) and q != p)
            if any(100 * f >= 80 * a for f in around):
                continue
            cuts = [(scale * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("longest,held", [(4, None), (4, 50), (2, None)])
def test_phrases_match_a_plain_count(spark, monkeypatch, longest, held):
    if held:  # many small portions and summaries must give the same counts
        monkeypatch.setattr(phrases, "_SUMMARY_BYTES", 2000)
        monkeypatch.setattr(phrases, "_CHUNK_BYTES", 100)
    texts = ["New York, new york city is Big. new york!", "über\tden Wolken", *ODD_TEXTS] * 5
    texts += [text(k, 40, "abc") + "\n" + "one two three four five " * (k % 3) for k in range(80)]
    docs = documents(spark, texts, ("en", "de", None, "und", "en", "en"))
    got = phrases.collocations(docs.repartition(4), max_words=longest, min_count=4, top=9)
    want = plain_collocations([(r.text, r.lang) for r in docs.collect()], longest, 4, 9)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 20


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(documents(spark, [])).count() == 0


def test_summaries_keep_every_frequent_key():
    pick = np.random.default_rng(3)
    keys = np.concatenate([pick.zipf(1.3, 40_000) % 5000, np.arange(10_000, 40_000)])
    pick.shuffle(keys)
    for capacity in (len(keys) // 30 + 1, 50):  # as sized for the mass, and far too small
        summary = phrases.Summary(30, capacity)
        for part in np.array_split(keys, 40):
            summary.merge(*phrases.add_up(part, np.ones(len(part), "i8")))
        found, times = np.unique(keys, return_counts=True)
        assert set(found[times >= 30]) <= set(summary.frequent()) and summary.lost < 30
    assert len(summary.frequent()) < len(found)
