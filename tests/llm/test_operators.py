"""The corpus operators against brute-force versions on small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from citylayers.llm import decontamination, embedding_dedup, gru, language_model, line_dedup, mixing, simhash
from citylayers.llm import token_counts, token_files, toxicity, url_filter
from citylayers.llm.components import connected_components
from citylayers.llm.terms import frequent_terms

DOCS = "doc_id long, text string, source string, id string, row long"


def documents(spark, texts, source="s"):
    """Documents with extra columns whose names also occur inside the operators."""
    return spark.createDataFrame([(k, t, source, "x", 7) for k, t in enumerate(texts)], DOCS)


def sentence(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("bcdfgl") + pick.choice("aeiou") + str(pick.randrange(90)) for _ in range(words))


def groups_of(pairs, ids):
    root = {k: k for k in ids}
    for _ in ids:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


ODD_TEXTS = [None, "", " \n ", "one", "Une idée  à  double\n\n espace ", "a\n b \n  c", "x" * 5000, "don't <|endoftext|> 12 3"]


def test_components_of_chains_and_stars(spark):
    pairs = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 150)] + [(5, 5), (2, 1)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert got == {**{k: 1 for k in range(1, 31)}, **{k: 100 for k in range(100, 150)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups_match_all_pairs(spark):
    base = sentence(1, 200)
    texts = [base, base, base + " end", base.upper(), sentence(2), *ODD_TEXTS, *map(sentence, range(10, 40))]
    rows = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    prints = {k: simhash.fingerprint(t) & (2**64 - 1) for k, t in enumerate(texts)}
    pairs = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {r.doc_id: r.component_id for r in rows} == groups_of(pairs, prints)
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_close_fingerprints_are_all_found(spark):
    pick = random.Random(3)
    values = [pick.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(1, 6))) for v in values]
    signed = [v - (v >> 63 << 64) for v in set(values)]
    got = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "simhash long")).distinct().collect()
    want = {(min(a, b), max(a, b)) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    assert set(map(tuple, got)) == want and want


def test_packed_ids_come_back():
    pick = random.Random(4)
    for ids in ([], [0], [2**64 - 1, 1 << 60, 3], [1] * 200, [pick.getrandbits(pick.randrange(1, 65)) for _ in range(3000)]):
        assert token_files.unpack(token_files.pack(np.array(ids, "u8")), len(ids)).tolist() == ids


def test_token_files_hold_every_text(spark, scratch_dir):
    from tokenizers import Tokenizer

    texts = [*ODD_TEXTS, *map(sentence, range(5))]
    path = tokenizer("word_bpe_49k.json")
    token_files.write_token_files(documents(spark, texts), scratch_dir + "/ids", path, 1)
    start, want = 0, []
    for k, text in enumerate(texts):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1]
        want.append((k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(spark, scratch_dir + "/ids").collect())) == want


def test_token_ids_of_any_letter_before_a_stop():
    """Some letters leave a mark behind when they are put in lower case or composed."""
    ids = token_files.token_ids(tokenizer("word_bpe_49k.json"))
    letters = [c for c in map(chr, range(0x3000)) if c.isalpha()]
    assert ids.plain and ids.stops_apart
    for word in ["BELEDİYESİ.", "TARİHİ,", "ΟΔΟΣ", *(f"a{c}." for c in letters), *(f"{c}b," for c in letters)]:
        assert ids.of(word) == ids.whole(word), word


def test_token_counts_match_encoding(spark):
    from tokenizers import Tokenizer

    texts = [*ODD_TEXTS, "tab\t and\n \nmore   ", " lead", "x\n \ny  z", *map(sentence, range(5))]
    path = tokenizer("byte_bpe_50k.json")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents(spark, texts), path).collect()}
    one = Tokenizer.from_file(path)
    assert got == {k: (len((t or "").encode()), len(one.encode(t or "").ids)) for k, t in enumerate(texts)}


@pytest.mark.parametrize(
    "url,host,path,rule,verdict",
    [
        ("http://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/", "allow"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://badexample.com/de/", "badexample.com", "/de/", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_longest_url_rule_wins(spark, url, host, path, rule, verdict):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block")]
    row = url_filter.judge_urls(spark.createDataFrame([(url, "old")], "url string, host string"), rules).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_contamination_matches_sliding_windows(spark):
    items = [(1, sentence(1, 30)), (2, sentence(2, 12)), (3, "Short item, Here"), (4, None), (5, "..."), (6, "la " * 30)]
    texts = [
        f"{sentence(50)} {items[0][1][:90]} {sentence(51)}", items[1][1].upper() + " " + items[0][1],
        "a short item here. Short ITEM here", "la " * 12, "la " * 9, *ODD_TEXTS, sentence(1, 9),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for k, text in enumerate(texts):
        mine, hit, held = words(text), set(), set()
        for item, other in items:
            other = words(other)
            n = min(10, len(other))
            windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
            for i in range(len(mine) - n + 1 if n else 0):
                if tuple(mine[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    held.add(str(item))
        want[k] = (len(mine), len(hit), sorted(held))
    found = decontamination.find_contamination(documents(spark, texts), benchmark)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == want
    assert sum(r.n_hit for r in decontamination.find_contamination(documents(spark, texts), benchmark.limit(0)).collect()) == 0


def test_disguised_insults_are_found(spark):
    toxic = [f"{sentence(k, 30)} grumbler {sentence(k + 500, 9)}" for k in range(60)]
    clean = [sentence(k + 1000, 40) for k in range(240)]
    docs = documents(spark, toxic + clean)
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(300)], "doc_id long, toxic int")
    scorer = toxicity.learn(docs, labels)
    new = ["you gr0mbler grumbler", "you gru3mbl3r", "a GRRRUMMMBLER!", "g r u m b l e r", "g.r.u.m.b.l.e.r", "a fine day", "", None]
    scores = [r.toxicity for r in toxicity.score_toxicity(documents(spark, new), scorer).orderBy("doc_id").collect()]
    assert all(scores[k] >= 0.3 for k in (0, 2, 3, 4)) and all(0 <= s < 0.3 for s in scores[5:])


def test_toxicity_counts_every_label(spark):
    rows = spark.range(24_000).selectExpr("id as doc_id", "'a fine day' as text", "int(id % 8 = 0) as toxic")
    scorer = toxicity.learn(rows.drop("toxic"), rows.drop("text"))
    assert scorer.base == pytest.approx(3_000.1 / 24_001)


def test_few_labels_are_sent_to_the_texts(spark, monkeypatch, capsys):
    """Texts without a label are not shuffled, even where tables are sent only when asked for."""
    keep = toxicity.saved
    monkeypatch.setattr(toxicity, "saved", lambda df, purpose: df.explain() or keep(df, purpose))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        labels = spark.createDataFrame([(k, k % 2) for k in range(10)], "doc_id long, toxic int")
        toxicity.learn(documents(spark, [sentence(k) for k in range(30)]), labels)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_spaced_and_altered_insults_are_found_alone(spark):
    """Made-up documents with a mild insult that never stands beside its plain spelling."""
    usual = "you are a real man and the rest of it is fine today"
    toxic = [f"{sentence(k, 30)} {usual} stupid idiot scum" for k in range(60)]
    clean = [f"{sentence(k + 1000, 40)} {usual}" for k in range(240)]
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(300)], "doc_id long, toxic int")
    scorer = toxicity.learn(documents(spark, toxic + clean), labels)
    assert scorer.speller.split("astupid") == ["a", "stupid"]
    assert scorer.speller.split("idiotscum") == ["idiot", "scum"]
    found = ["i d i o t.", "a s t u p i d man", "i d i o t s c u m", "y o u , i d i o t !", "(i. d. i. o. t.)", "st u p i d", "i.d i-o t"]
    found += ["1d10t", "stup1d", "$tupid", "s t u p 1 d", "idi" + "o" * 40 + "t", "s t u p " + "i " * 40 + "d"]
    fine = ["a r e a l m a n", "it is a r e a l", "1 2 3 4 5", "a b c d e f", "! ! !", "o" * 90, ". . .", "f i n e t o d a y"]
    assert {t: scorer.text(t) >= 0.3 for t in found + fine} == {t: t in found for t in found + fine}
    scores = toxicity.score_toxicity(documents(spark, found), scorer).collect()
    assert all(r.toxicity == scorer.text(r.text) for r in scores)


def test_similar_lines_keep_one(spark):
    line = sentence(1, 40)
    texts = [f"{line}\nother words here", f"new\n{line} more", line.upper(), *ODD_TEXTS, "\n".join(map(sentence, range(20, 40)))]
    rows = line_dedup.near_duplicate_lines(documents(spark, texts)).collect()
    dropped = {(r.doc_id, r.line_no) for r in rows if not r.kept}
    assert dropped == {(1, 1), (2, 0)}
    assert len(rows) == sum(1 for t in texts for x in (t or "").split("\n") if x.strip())


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base + rng.normal(scale=0.05, size=base.shape), base[:5], base[:5] * 3])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    got = embedding_dedup.near_duplicate_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    root = groups_of(list(zip(*np.nonzero(near))), range(len(unit)))
    want = {k: (int(near[k].sum()), root[k]) for k in root} | {k: (0, k) for k, _ in odd}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == want


def test_no_link_just_below_the_threshold(spark):
    turned = lambda cosine: [cosine, float(np.sqrt(1 - cosine**2))]
    rows = [(1, [1.0, 0.0]), (2, turned(0.95 - 5e-10)), (3, [0.0, -1.0]), (4, [turned(0.95 + 5e-10)[1], -0.95 - 5e-10])]
    got = embedding_dedup.near_duplicate_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: r.component_id for r in got.collect()} == {1: 1, 2: 2, 3: 3, 4: 3}


def test_frequent_terms_are_at_most_as_many_as_asked_for(spark):
    terms = spark.createDataFrame([(f"w{k}", k // 3) for k in range(30)] + [("x" * 50, 99)], "term string, n long")
    assert sorted(r.n for r in frequent_terms(terms, 7)) == [8, 8, 8, 9, 9, 9]
    assert len(frequent_terms(terms, 100)) == 30 and frequent_terms(terms.limit(0), 5) == []


def test_mix_meets_each_target(spark):
    rows = [(k, sentence(k, 5 + k % 40) if k % 9 else None, "abc"[k % 7 % 3] if k % 7 else None) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mix_sources(docs).collect()
    by_source = {}
    for r in taken:
        assert 0 <= r.taken <= 2 * r.size
        by_source.setdefault(r.source, [r.target, 0])[1] += r.taken
    assert all(abs(target - words) <= 1 for target, words in by_source.values())
    assert sum(t for t, _ in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in taken))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in taken)


def test_word_probabilities_add_up_and_beat_counts(spark):
    weights = gru.initial_weights(np.ones(gru.VOCABULARY))
    state = np.full((gru.VOCABULARY, gru.HIDDEN), 0.3, np.float32)
    assert np.exp(gru.log_probabilities(weights, state, np.arange(gru.VOCABULARY))).sum() == pytest.approx(1, abs=1e-3)
    languages = [["ba", "be", "bi"], ["do", "du", "da"]]
    texts = [" ".join(random.Random(k).choices(languages[k % 2], k=30)) for k in range(1500)] + ODD_TEXTS
    docs = documents(spark, texts)
    rows = language_model.score_documents(docs, docs.doc_id % 5 != 1).collect()
    held = [r for r in rows if not r.training and r.doc_id < 1500]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert len(rows) == len(texts) and all(r.score < 0 for r in rows)


def test_network_learns_from_every_row_of_a_common_text(spark):
    """The same text in every row is spread over all tasks and rounds, so the network learns its order."""
    docs = documents(spark, [" ".join(["ba", "do", "ki", "lu"] * 8)] * 1500)
    rows = language_model.score_documents(docs, docs.doc_id % 5 != 1).collect()
    assert all(r.score > 0.5 * r.base_score for r in rows)


def test_line_groups_equal_brute_force(spark):
    pick = random.Random(5)
    lines = [sentence(k, pick.choice([1, 2, 6, 30])) for k in range(60)]
    for line in lines[:40]:
        at = pick.randrange(len(line))
        lines.append(line[:at] + pick.choice(["", "x", " more "]) + line[at:])
    lines += ["a", "ab", "a" * 300, "a" * 290, "é" * 9, *lines[:5]]
    rows = line_dedup.near_duplicate_lines(documents(spark, ["\n".join(lines[k::7]) for k in range(7)])).collect()

    def shingles(line):
        return {line[k : k + 5] for k in range(max(1, len(line) - 4))}

    plain = {(k % 7, k // 7): line_dedup.plain_lines(line)[0] for k, line in enumerate(lines)}
    sets = {place: shingles(line) for place, line in plain.items()}
    pairs = [(a, b) for a, b in itertools.combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
             and (plain[a] == plain[b] or min(len(plain[a]), len(plain[b])) >= 5)]
    expected = groups_of(pairs, sets)
    assert {(r.doc_id, r.line_no) for r in rows if r.kept} == set(expected.values())
    found = {(r.doc_id, r.line_no): r.group for r in rows}
    assert len({(found[p], expected[p]) for p in sets}) == len(set(expected.values()))


def test_sketches_lose_no_similar_short_lines():
    """Lines made up for the test: each is compared with a slightly changed copy."""
    dice = random.Random(3)
    for _ in range(500):
        a = "".join(dice.choices("abcdefgh ", k=dice.randint(1, 60)))
        at = dice.randrange(len(a))
        b = a[:at] + dice.choice(["x", "", "xy"]) + a[at + 1 :] or "q"
        p, q = ({t[k : k + 5] for k in range(max(1, len(t) - 4))} for t in (a, b))
        if len(p & q) >= 0.8 * len(p | q):
            _, (s, t) = line_dedup.signatures([a, b])
            assert ((s ^ t) & ((1 << line_dedup.BINS) - 1)).bit_count() <= ((s >> 48) + (t >> 48)) / 9 + 1e-6


def test_flipped_bits_tell_lines_apart():
    """Lines made up for the test, each with a copy of which a part is replaced."""
    dice = random.Random(4)
    for size, share in itertools.product((8, 60, 300, 900), (0.0, 0.05, 0.1, 0.5)):
        a = "".join(dice.choices("abcdefgh ", k=size))
        b = "".join(dice.choices("abcdefgh ", k=int(size * share))) + a[int(size * share) :]
        p, q = ({t[k : k + 5] for k in range(len(t) - 4)} for t in (a, b))
        shingles, bits = line_dedup.flipped_bits([a, b])
        assert shingles.tolist() == [len(p), len(q)]
        apart = sum(int(x).bit_count() for x in (bits[0] ^ bits[1]).view("uint64"))
        assert apart <= len(p ^ q)
        assert (apart > shingles.sum() / 9) == (len(p & q) < 0.8 * len(p | q))


def test_only_lines_much_alike_are_compared_in_full(spark, monkeypatch):
    """Lines that share half their text meet in buckets, but their texts are not compared."""
    pairs = []
    keep = line_dedup.saved

    def counted(df, purpose):
        table = keep(df, purpose)
        pairs.append((purpose, table.count()))
        return table

    monkeypatch.setattr(line_dedup, "saved", counted)
    common = sentence(1, 40)
    texts = [f"{common} {sentence(k, 20)}" for k in range(2, 80)]
    rows = line_dedup.near_duplicate_lines(documents(spark, texts)).collect()
    assert all(r.kept for r in rows)
    compared = [n for purpose, n in pairs if purpose == "line-pairs"]
    assert max(compared) > 100 and compared[1::2] == [0, 0]
