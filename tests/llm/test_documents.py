"""Corpus operators against brute force on small documents, made up for the tests, odd ones included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import edit_fingerprints, language_model, mixture, near_duplicates, packing, quality_classifier, repeated_passages, text_outliers

SCHEMA = "doc_id long, text string, lang string, source string, id string, mark string, size string, block string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    words = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 7))) for _ in range(400)]
    make = lambda n: " ".join(draw.choice(words) for _ in range(n))
    base, passage = make(200), make(120)
    near = [re.sub(r"^(\S+ ){%d}" % k, lambda m: m[0] + "new ", base) for k in (20, 70, 130)]
    cut = base.split()
    cut[50:90] = make(40).split()
    out = [None, "", "  \n\t ", "one", "One two", "one  two", base, base.upper(), *near, " ".join(cut),
           make(30) + " " + passage + " " + make(25), make(60) + "\n" + passage, "ab" * 700, make(6000), "İ <|endoftext|> é don't 's", base]
    return [*out, *[make(draw.randint(5, 150)) for _ in range(40)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(100 - k, t, "en" if k % 3 else None, f"s{k % 4}" if k % 5 else None, "x", "x", "x", "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(docs):
    """Also rows without an id, and repeated ones."""
    return docs.union(docs.where("doc_id > 90").withColumn("doc_id", F.lit(None).cast("long"))).union(docs.where("doc_id > 80"))


def test_near_duplicates_match_brute_force(docs, odd):
    rows = {r.doc_id: tuple(re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "").split()) if r.text else () for r in docs.collect()}
    sets = {d: {w[k: k + 5] for k in range(max(1, len(w) - 4))} if w else set() for d, w in rows.items()}
    root = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] > root[b]:
                    root[a], changed = root[b], True
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {d: (len(s), root[d], root[d] == d) for d, s in sets.items()}
    assert near_duplicates.near_duplicates(odd).count() == odd.count()
    assert near_duplicates.one_of_each(docs).columns == docs.columns


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    words = [f"w{k}" for k in range(104)]
    texts = [words, [*words[:50], "new", "words", *words[52:]], [*words[:30], "other", *words[31:60], "one", *words[61:90], "here", *words[91:]]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")  # the first two share 94 of 106 shingles, the last 85 of 115
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2}
    close = docs.where("doc_id = 0").union(spark.createDataFrame([(1, " ".join([*words[:30], "other", *words[31:60], "one", *words[61:]]))], docs.schema))  # 90 of 110
    assert corpus_pipeline.drop_near_copies(spark, close, "").count() == 1
    loss = lambda percent: (1 - (percent / 100) ** 4) ** (near_duplicates.registers_for(percent) / 4)
    assert near_duplicates.registers_for(85) == 64 and loss(80) <= loss(85)


def test_blocks_of_a_large_group_meet_in_pairs(docs, monkeypatch):
    expected = sorted(near_duplicates.near_duplicates(docs).collect())
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_BLOCK", 2)
    assert sorted(near_duplicates.near_duplicates(docs).collect()) == expected


@pytest.mark.parametrize("hot", [8 << 20, 1])
def test_repeats_match_brute_force(docs, odd, monkeypatch, hot):
    monkeypatch.setattr(repeated_passages, "HOT_BYTES", hot)
    size = 100
    over_and_over = ["It began" + " and so on" * 90 + " until the end.", "and so on " * 40]
    docs = docs.union(docs.sparkSession.createDataFrame([(k, t, *[None] * 6) for k, t in enumerate(over_and_over)], SCHEMA))
    data = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen = Counter(b[k: k + size] for b in data.values() for k in range(len(b) - size + 1))
    for keep_first in (False, True):
        first, expected = set(), {}
        for d in sorted(data):
            b, gone = data[d], np.zeros(len(data[d]), bool)
            for k in range(len(b) - size + 1):
                w = b[k: k + size]
                if w in first if keep_first else seen[w] > 1:
                    gone[k: k + size] = True
                first.add(w)
            left = np.frombuffer(b, np.uint8)[~gone].tobytes()
            expected[d] = (len(b), int(gone.sum()), hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore"))
        got = repeated_passages.remove_repeats(docs, size, keep_first).collect()
        assert {r.row.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256, r.text) for r in got} == expected
    assert repeated_passages.remove_repeats(odd, size).count() == odd.count()


def test_passages_of_over_fifty_words_are_cut_however_short(spark):
    draw = random.Random(5)
    make = lambda n, size: [f"{draw.randrange(16 ** size):0{size}x}" for _ in range(n)]
    short, fewer, long = make(51, 3), make(50, 3), make(30, 15)  # 203, 199 and 479 bytes
    texts = {}
    for k, passage in enumerate((short, fewer, long)):
        for j in (0, 1):
            texts[2 * k + j] = (make(20 + j, 4), passage, make(30, 4))
    docs = spark.createDataFrame([(k, "\n".join(map(" ".join, t))) for k, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: "".join(r.text.split()) for r in repeated_passages.without_passages(docs, 51, 400).collect()}
    assert got == {k: "".join(a + ([] if k in (1, 5) else b) + c) for k, (a, b, c) in texts.items()}


def test_passages_of_words_are_found_word_by_word():
    codes = np.array([5, 1 << 20, 3, 9, 5, 1 << 20, 3, 7], np.uint32)
    earlier, later = repeated_passages.copies_in(codes, np.ones(len(codes), bool), 3)
    assert (np.flatnonzero(earlier).tolist(), np.flatnonzero(later).tolist()) == ([4], [0])


def test_packing_is_a_round_trip(odd, texts):
    from tokenizers import Tokenizer
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    plain = Tokenizer.from_file(path)
    expected = Counter((r.doc_id, tuple(plain.encode(r.text or "", add_special_tokens=False).ids) + (2,)) for r in odd.collect())
    pieces = packing.pack(odd, path, window=256).collect()
    docs, ends = Counter(), {}
    sequences = sorted(pieces, key=lambda r: (r.sequence_id, r.offset))
    held = []
    for r in sequences:
        assert r.offset == ends.get(r.sequence_id, 0) and r.length >= 1
        ends[r.sequence_id] = r.offset + r.length
        held = held if r.start else []
        assert len(held) == r.start
        held = held + np.frombuffer(r.ids, "<u4").tolist()
        if len(held) == r.doc_tokens:
            docs[r.doc_id, tuple(held)] += 1
    assert docs == expected and max(ends.values()) <= 256
    padding = sum(0 if n & (n - 1) == 0 else 256 - n for n in ends.values())
    assert padding < 0.05 * sum(ends.values())


def test_cuts_are_the_cheapest():
    draw = np.random.default_rng(3)
    for _ in range(20):
        cuts, costs = np.cumsum(draw.integers(1, 9, 12)), draw.integers(0, 5, 12).astype(float)
        best = {0: 0.0}
        for at, cost in zip(cuts.tolist(), costs.tolist()):
            best[at] = min(v + 10 - (at - s) + cost for s, v in best.items() if at - s <= 10)
        chosen = packing.cut_windows(cuts, costs, 10)
        paid = sum(10 - (b - a) + costs[cuts.tolist().index(b)] for a, b in zip([0, *chosen], chosen))
        assert paid == best[cuts[-1]]


def test_mixture_reaches_its_quotas(docs, odd):
    quotas = mixture.by_turns((3, 1, 2), 150, 2)
    run = lambda d: mixture.mix_sources(d, F.array("source"), mixture.word_count("text"), quotas)
    rows = run(docs).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r.size == len(words_of(r.text)) and 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - q) < 1.5 for s, q in quotas(sizes).items())
    assert sorted((r.doc_id, r.taken) for r in run(docs.repartition(5)).collect()) == sorted((r.doc_id, r.taken) for r in rows)
    assert run(odd).count() == odd.count()


def test_overlapping_sources_share_without_needless_repeats():
    flow = mixture.cheapest_flow({"a": 10, "ab": 10}, {"a": ["a"], "ab": ["a", "b"]}, {"a": 10, "b": 10}, 2)
    assert flow == {"a": 10, "ab": 10}
    assert mixture.cheapest_flow({"a": 10, "ab": 10}, {"a": ["a"], "ab": ["a", "b"]}, {"a": 5, "b": 15}, 2) == {"a": 5, "ab": 15}


def test_language_model_counts_and_probabilities(docs, odd):
    held = F.col("doc_id") % 7 == 2
    low = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    tokens = {r.doc_id: [*words_of(low(r.text)), ""] for r in docs.collect()}
    counts = Counter(w for d, t in tokens.items() if d % 7 != 2 for w in t)
    n, v = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in language_model.score_texts(docs, held).collect()}
    for d, t in tokens.items():
        r = got[d]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (d % 7 == 2, len(t), sum(w in counts for w in t), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in t))
        assert r.score < 0
    assert language_model.score_texts(odd, held).count() == odd.count()


def test_language_model_learns_which_words_follow(spark):
    """Made-up texts in which a word decides the next one but for a tenth of the time: counts of single words can't tell."""
    draw, words = random.Random(3), [f"w{k}" for k in range(60)]

    def text():
        at, out = draw.randrange(60), []
        for _ in range(80):
            out.append(words[at])
            at = (at * 7 + 3) % 60 if draw.random() < 0.9 else draw.randrange(60)
        return " ".join(out)

    rows = spark.createDataFrame([(k, text()) for k in range(300)], "doc_id long, text string")
    scores = language_model.score_texts(rows, F.col("doc_id") % 5 == 0).where("held_out").selectExpr("sum(score) / sum(n_tokens)", "sum(base_score) / sum(n_tokens)").first()
    assert scores[0] > scores[1] + 0.8


def test_language_model_weights_learn_from_every_text(spark, monkeypatch):
    texts = spark.createDataFrame([(f"one text of {k} words",) for k in range(200)], "text string")
    total, seen = language_model.vector_total, []
    monkeypatch.setattr(language_model, "vector_total", lambda rows, *rest: seen.append([r.text for r in rows.collect()]) or total(rows, *rest))
    language_model.train_factors(texts, 1_000_000_000)  # as part of a large corpus
    counted, *updates = seen
    assert len(updates) == language_model.UPDATES and all(updates)
    assert sorted(t for update in updates for t in update) == sorted(counted)


def test_language_model_probabilities_sum_to_one():
    draw = np.random.default_rng(5)
    counts = draw.poisson(0.3, (language_model.KINDS * 50, 9)).astype(float)
    factor = language_model.Factor(counts)
    features = draw.integers(0, 50, (200, language_model.KINDS)) + 50 * np.arange(language_model.KINDS)
    adds = factor.weighted(draw.random(language_model.KINDS * language_model.GROUPS)).astype(np.float32)
    total = sum(10 ** language_model.log10_found(adds, features, np.full(200, k)) for k in range(9))
    assert np.allclose(total, 1, atol=1e-5)


def test_fingerprints_follow_edits(docs, odd):
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    order = sorted(text, reverse=True)
    after = dict(zip(order, [*order[1:], order[0]]))
    got = edit_fingerprints.compare_with_edits(docs).collect()
    assert len(got) == len(text)
    for r in got:
        t, u = text[r.doc_id], text[after[r.doc_id]]
        edited = t[: len(t) - len(t) // 2] + u[: len(t) // 2]
        assert r.n_chars == len(t) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if r.doc_id <= 82 and t:  # those above are copies of each other
            assert r.near_edited > r.near_next
    assert len({r.fingerprint for r in got if text[r.doc_id] == text[83]}) == 1
    assert edit_fingerprints.compare_with_edits(odd).count() == odd.count()


def points(text):
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@pytest.mark.parametrize("length", [700, 3_000, 20_000])
def test_likeness_falls_with_edits_wherever_they_are(length):
    found = {}
    for seed in range(12):  # after an edit, walks meet again sooner or later, so single texts tell little
        draw = random.Random(seed)
        make = lambda n: "".join(draw.choice("abcdefghij klmnop") for _ in range(n))
        text, part = make(length), length // 20
        variants = {at: text[:at] + make(part) + text[at + part:] for at in (0, length // 2, length - part)}
        variants |= {"letter": text[:length // 3] + "x" + text[length // 3:], "fifth": text[:-length // 5] + make(length // 5),
                     "half": text[: length // 2] + make(length // 2), "other": make(length)}
        plain, *changed = edit_fingerprints.fingerprints([points(t) for t in (text, *variants.values())])
        assert edit_fingerprints.likeness(plain, plain) == 1
        for name, edited in zip(variants, changed):
            found.setdefault(name, []).append(edit_fingerprints.likeness(plain, edited))
    mean = {name: np.mean(x) for name, x in found.items()}
    assert mean["letter"] > 0.9 and abs(mean["fifth"] - 0.8) < 0.06 and abs(mean["half"] - 0.5) < 0.12 and mean["other"] < 0.2
    assert min(mean[0], mean[length // 2], mean[length - part]) > mean["half"]


def test_close_texts_are_found_as_by_brute_force(spark, monkeypatch):
    draw = random.Random(4)
    make = lambda n: "".join(draw.choice("abcdefghij klmnop") for _ in range(n))
    opening, texts = make(400), []
    for n in (90, 300, 900, 2_060, 4_000):
        for _ in range(6):
            base = opening[: n // 4] + make(n)
            texts += [base, base]
            for share in (0.02, 0.05, 0.1):
                at = draw.randrange(n)
                texts.append(base[:at] + make(int(n * share)) + base[at + int(n * share * draw.choice((0.8, 1, 1.1))):])
    prints = edit_fingerprints.fingerprints([points(t) for t in texts])
    want = {(i, j) for i in range(len(prints)) for j in range(i) if edit_fingerprints.likeness(prints[i], prints[j]) >= 0.8}
    monkeypatch.setattr(edit_fingerprints, "PRINTS_PER_BLOCK", 3)
    rows = [*enumerate(prints), (None, prints[0]), (900, None)]
    links = edit_fingerprints.close_texts(spark.createDataFrame(rows, "doc_id long, fingerprint string")).collect()
    assert all(r.likeness >= 0.8 for r in links)
    root = list(range(len(prints)))
    for _ in links:
        for r in links:
            root[r.a] = root[r.b] = min(root[r.a], root[r.b])
    assert sum(root[i] == root[j] for i, j in want) >= 0.9 * len(want)


def test_statistics_and_outliers(spark):
    draw = random.Random(1)
    plain = [" ".join("".join(draw.choice("abcdef") for _ in range(draw.randint(2, 8))) for _ in range(120)) for _ in range(60)]
    rows = [(k, t, "en") for k, t in enumerate(plain)] + [(900, " ".join(w + "$$$###" for w in plain[0].split()), "en"), (901, None, "en"), (902, "a b c\n\nx\na b c\na b c", None)]
    got = {r.doc_id: r for r in text_outliers.text_outliers(spark.createDataFrame(rows, "doc_id int, text string, lang string"), F.col("lang")).collect()}
    assert all(got[k].kept for k in range(60)) and not got[900].kept and not got[900].base_failed
    assert got[901].base_failed and got[901].n_words == 0
    r = got[902]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.kept) == (10, 10, 0, 2, 9, False)


def test_a_cluster_of_outliers_does_not_hide_itself(spark):
    """A fifth of these made-up texts deviate in the same way."""
    draw = random.Random(6)
    make = lambda low, high, tail: " ".join("".join(draw.choice("abcdef") for _ in range(draw.randint(low, high))) + tail for _ in range(120))
    rows = [(k, make(2, 8, ""), "en") for k in range(80)] + [(k, make(12, 18, "#"), "en") for k in range(100, 120)]
    got = text_outliers.text_outliers(spark.createDataFrame(rows, "doc_id int, text string, lang string"), F.col("lang")).where("kept").collect()
    assert {r.doc_id for r in got} == set(range(80))


def test_classifier_keeps_what_looks_like_the_target(spark):
    draw = random.Random(2)
    good = [" ".join(draw.choice(["sun", "moon", "star", "sky", "sea"]) for _ in range(100)) for _ in range(80)]
    bad = [" ".join(draw.choice(["buy", "now", "$$$", "win"]) for _ in range(100)) for _ in range(20)]
    docs = spark.createDataFrame([*enumerate(good + bad), (500, None), (None, "")], "doc_id long, text string")
    kept = quality_classifier.resample(docs, docs.where("doc_id < 40").selectExpr("doc_id", "true")).where("kept").select("doc_id").collect()
    kept = {r.doc_id for r in kept}
    assert len(kept & set(range(80))) >= 78 and not kept & set(range(80, 100))
    assert quality_classifier.resample(docs, docs.limit(0).selectExpr("doc_id", "true")).where("kept").count() == docs.count()


def test_classifier_finds_a_few_marked_words_in_long_texts(spark):
    """Labels cover half of the documents; the verdicts on the other half follow from them."""
    draw = random.Random(4)
    words = [f"word{k}" for k in range(300)]
    texts = [[draw.choice(words) for _ in range(400)] for _ in range(400)]
    for text in texts[::5]:
        for place in draw.sample(range(400), 12):
            text[place] = draw.choice(["nasty", "vile"])
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 5 != 0) for k in range(200)] + [(1, None), (300, None)], "doc_id long, wanted boolean")
    judged = {r.doc_id: r.kept for r in quality_classifier.resample(docs, labels).collect()}
    assert not any(judged[k] for k in range(0, 400, 5))
    assert sum(judged[k] for k in range(400) if k % 5) >= 314


def test_empty_tables(docs):
    none, path = docs.limit(0), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    for out in (near_duplicates.near_duplicates(none), repeated_passages.remove_repeats(none), packing.pack(none, path),
                mixture.mix_sources(none, F.array("source"), mixture.word_count("text"), mixture.by_turns((1,), 100, 1)),
                language_model.score_texts(none, F.lit(False)), edit_fingerprints.compare_with_edits(none),
                text_outliers.text_outliers(none, F.col("lang")), quality_classifier.resample(none, none.selectExpr("doc_id", "true"))):
        assert out.count() == 0
