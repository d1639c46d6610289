"""Secrets, URLs, line rules, quality and toxicity on small tables. All secrets and insults are made up."""

from __future__ import annotations

import random
import re
import string

import numpy as np
from pyspark.sql import functions as F

from clinicohort.llm import line_rules, quality, secret_scan, toxicity, url_filter

PATTERNS = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]


def slow_spans(text):
    found = [
        (m.start(), k, name, m.end())
        for k, (name, pattern, group, least) in enumerate(PATTERNS)
        for m in pattern.finditer(text or "")
        if len(m[group]) >= least
    ]
    return ",".join(f"{name}:{a}:{b}" for a, _, name, b in sorted(found))


def test_base_secrets_match_a_regular_expression_scan(spark):
    rng = random.Random(4)
    parts = ["password=", "token: 'abcdefgh1'", "API_KEY", " = ", "AKIA" + "Q7" * 8, "AKIAAKIA", "deadbeef" * 5, "é😀", "secret", ":", "\n", "x y", '"', "0a" * 17, "PASSWD==Zz9/+-_."]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(300)]
    texts += [None, "", "password=token:longvalue123", "deadbeef" * 4, "word " * 20000 + "secret=abcdefgh"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, spans int")
    rows = secret_scan.scan_secrets(df).select("text", secret_scan.span_text(F.col("base_spans")).alias("base"), secret_scan.span_text(F.col("spans")).alias("every")).collect()
    for r in rows:
        assert r["base"] == slow_spans(r["text"])
        assert set(filter(None, r["base"].split(","))) <= set(r["every"].split(","))
    assert secret_scan.scan_secrets(df.limit(0)).count() == 0


def test_random_strings_are_told_from_identifiers(spark):
    rng = random.Random(8)
    made_up = lambda n: "".join(rng.choices(string.ascii_letters + string.digits, k=n))
    words = ["configuration", "transaction", "implementation", "management", "processing", "validation"]
    name = lambda: "_".join(rng.choices(words, k=2))
    rows = [(i, f"call {name()} with token={made_up(24)} then {name()}") for i in range(1200)]
    hidden = made_up(40)
    rows += [(5000, f"see {name()} and {hidden} there"), (5001, f"only {name()} here")]
    rows += [(6000 + n, f"see {name()} and {made_up(n)} there") for n in (16, 17, 18, 19)]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r["doc_id"]: r["spans"] for r in secret_scan.scan_secrets(df).where("doc_id >= 5000").collect()}
    assert [s["end"] - s["start"] for s in found[5000]] == [40] and found[5001] == []
    assert [[s["end"] - s["start"] for s in found[6000 + n]] for n in (16, 17, 18, 19)] == [[16], [17], [18], [19]]
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(df).where("doc_id >= 5000").collect()}
    assert masked[5000].endswith("and [secret] there") and masked[5001] == dict(rows)[5001]


def test_secrets_of_one_text_in_many_teach_the_models(spark):
    # Made up: one of 200,000 texts lists all labelled tokens.
    rng = random.Random(8)
    made_up = lambda n: "".join(rng.choices(string.ascii_letters + string.digits, k=n))
    words = "array('configuration', 'transaction', 'implementation', 'management', 'processing')"
    plain = spark.range(200_000).selectExpr("id as doc_id", f"concat_ws(' ', 'call', {words}[id % 5], {words}[id % 3]) as text")
    rows = [(-1, "\n".join(f"token={made_up(24)}" for _ in range(300))), (-2, f"see {made_up(40)} there")]
    df = plain.union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = secret_scan.scan_secrets(df).where("doc_id <> -1 and size(spans) > 0").collect()
    assert [(r["doc_id"], [s["end"] - s["start"] for s in r["spans"]]) for r in found] == [(-2, [40])]


def test_url_rules_and_models(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    rng = random.Random(6)
    rows = [f"http://win-casino{rng.randint(0, 99)}.net/bonus/{i}" for i in range(200)] + [f"https://library{i}.org/fr/book/{i}" for i in range(200)]
    odd = {
        "HTTP://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://notnet/": ("notnet", "/", None, None),
        "no scheme": ("", "", None, "allow"),
        "http://host?q=http://b/": ("host", "", None, None),
        "http://casino-win7.com/bonus/5": ("casino-win7.com", "/bonus/5", None, "block"),
        "https://library.com/book/5": ("library.com", "/book/5", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "x") for u in [*rows, *odd]], "url string, host string")
    found = {r["url"]: r for r in url_filter.judge_urls(df, rules).collect()}
    for url, (host, path, rule, verdict) in odd.items():
        r = found[url]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert verdict is None or r["verdict"] == verdict, url
    assert url_filter.judge_urls(df.limit(0), rules).count() == 0


def test_line_rules_and_counts(spark):
    good = "\n".join(f"Sentence{i} says{i} something{i} new about{i} topic {i * 7}." for i in range(12))
    menu = "Home | News | Sport | Weather | Contact\n" + "\n".join(f"a{i} | b{i} | c{i} | d{i} | e{i}" for i in range(30))
    rows = {1: good, 2: menu, 3: None, 4: "", 5: "same words again " * 40, 6: "x\nx\n\n\nx #|"}
    df = spark.createDataFrame([(k, t, 5) for k, t in rows.items()], "doc_id int, text string, kept int")
    found = {r["doc_id"]: r for r in line_rules.clean_lines(df).collect()}
    assert {k: r["kept"] for k, r in found.items()} == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}
    assert found[1]["clean_text"] == good and not found[2]["base_failed"]
    assert (found[5]["n_repeat_words"], found[6]["n_dup_lines"], found[6]["n_symbols"], found[6]["word_chars"]) == (120, 1, 2, 5)
    rng = random.Random(1)
    for _ in range(200):
        words = rng.choices([b"a", b"b", b"c"], k=rng.randint(0, 14))
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert line_rules._in_repeated_windows(words) == len(covered)
    assert line_rules.clean_lines(df.limit(0)).count() == 0


def test_labellers_and_scorer_agree_with_planted_junk(spark):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))) for _ in range(3000)]
    clean = lambda: " ".join(rng.choices(vocabulary, k=120)).capitalize() + "."
    junk = [lambda: " ".join(w + "$$$" for w in rng.choices(vocabulary, k=120)), lambda: " ".join(rng.choices(vocabulary, k=90)).upper() + "!!", lambda: "buy now " * 60]
    rows = [(i, clean() if i % 5 else rng.choice(junk)(), "x") for i in range(600)] + [(1000, None, "x"), (1001, " ", "x")]
    df = spark.createDataFrame(rows, "doc_id int, text string, quality string")
    found = {r["doc_id"]: r["kept"] for r in quality.score_quality(df).collect()}
    assert not found.pop(1000) and not found.pop(1001)
    assert np.mean([kept == bool(i % 5) for i, kept in found.items()]) > 0.98
    assert quality.score_quality(df.limit(0)).count() == 0


def test_rare_junk_is_learned_from_all_texts(spark, monkeypatch):
    # Made up: one text in 500 is junk, while the random sample has about 40 texts.
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))) for _ in range(3000)]
    words = lambda: " ".join(rng.choices(vocabulary, k=60))
    rows = [(i, words().upper() + "!!" if i % 500 == 0 else words().capitalize() + ".") for i in range(6000)]
    totals, fit = [], quality.fit_labellers
    monkeypatch.setattr(quality, "fit_labellers", lambda votes, counts: totals.append(counts.sum()) or fit(votes, counts))
    df = spark.createDataFrame(rows, "doc_id int, text string").repartition(12)
    found = {r["doc_id"]: r["kept"] for r in quality.score_quality(df, sample_rows=40).collect()}
    assert totals == [6000]
    assert [i for i, kept in sorted(found.items()) if not kept] == list(range(0, 6000, 500))


def test_the_most_frequent_word_counts_over_the_whole_text():
    clean, same = [f"word{i}" for i in range(5000)], ["again"] * 15_000
    for words in (clean + same, same + clean):
        assert quality.describe(" ".join(words))[0][4] == quality.BAD
    assert quality.describe(" ".join(["again"] * 5000 + [f"word{i}" for i in range(95_000)]))[0][4] == quality.GOOD


def test_silent_labellers_do_not_count_against_short_texts():
    # Patterns of seven votes: long clean texts, two kinds of junk, and short texts on which most are silent.
    votes = np.array([[1] * 7, [-1, -1, 1, 1, 1, 1, 1], [1, 1, 1, -1, -1, -1, 0], [1, 1, 1, 1, 0, 0, 0]])
    posterior = quality.fit_labellers(votes, np.array([800, 70, 60, 70])).posterior(votes)
    assert (posterior > 0.5).tolist() == [True, False, False, True]


def test_neutral_mentions_are_not_toxic(spark):
    rng = random.Random(7)
    topics = ["garden", "music", "train", "river", "school", "market"]
    rows = []
    for i in range(1500):
        toxic = i % 3 == 0
        group = "muslims" if rng.random() < (0.7 if toxic else 0.05) else rng.choice(["christians", "people", "hindus"])
        end = "are idiots and scum" if toxic and rng.random() < 0.9 else f"enjoy the {rng.choice(topics)}"
        rows.append((i, f"{group} {end}", int(toxic)))
    df = spark.createDataFrame([*rows, (-1, None, 0), (-2, "unlabelled", None)], "doc_id int, text string, toxic int")
    test = spark.createDataFrame([("muslims enjoy the garden",), ("christians are scum",), (None,)], "text string")
    scores = {}
    for penalty in (0.0, 5.0):
        model = toxicity.train(df, penalty=penalty)
        scores[penalty] = [r["score"] for r in toxicity.score(test, model).collect()]
    assert scores[5.0][0] < 0.5 < scores[5.0][1] and scores[5.0][2] < 0.5
    assert scores[5.0][0] < scores[0.0][0]
    assert toxicity.train(df.limit(0)) == ({}, 0.0)


def test_the_rarer_label_weighs_more():
    # Made up: 10 toxic texts with a word that some of the 110 others have too.
    for others, flagged in ((12, True), (60, False)):
        rows = [[0]] * (10 + others) + [[]] * (110 - others)
        weights = toxicity.fit(rows, [], np.array([1.0] * 10 + [0.0] * 110), 1)
        assert (weights.sum() > 0) == flagged and weights[-1] < 0


def test_menus_with_one_entry_per_line_are_navigation():
    menu = ["Home", "", "Products", "Our team", "Contact", "News", "Careers", "Site map"]
    poem = ["The rain came down on the old grey stones", "and nobody called my name"] * 4
    assert line_rules.in_menus([*poem, *menu, "Welcome to our page."]) == {8, 10, 11, 12, 13, 14, 15}
    assert not line_rules.in_menus(menu[:4])
