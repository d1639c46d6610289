"""Passages of items in texts against a comparison of all windows. All texts are made up."""

from __future__ import annotations

import random
import re

from clinicohort.llm.phrase_index import find_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def slow_matches(text, items, width, slop):
    """``(item, first word, length, exact)`` of every window that lies in the text, word for word or nearly."""
    own, found = words(text), set()
    for key, item in items:
        item = words(item)
        span = min(width, len(item))
        for first in range(len(item) - span + 1) if span else []:
            window = item[first : first + span]
            for at in range(len(own) - span + 1):
                exact = own[at : at + span] == window
                near = all(w in own[max(0, at + i - slop) : at + i + slop + 1] for i, w in enumerate(window))
                if exact or slop and near:
                    found.add((key, at, span, exact))
    return found


def made_up():
    rng = random.Random(9)
    vocabulary = ["the", "The", "of", "Ünder", "ünder", "ΟΔΟΣ", "x1"] + [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.randint(12, 30))) for i in range(12)] + [(20, "rare pair"), (21, "the"), (22, None), (23, "..."), (24, "absent word here")]
    docs = [text(rng.randint(0, 60)) for _ in range(60)]
    for i in range(12):
        passage = items[i][1].split(" ")
        docs.append(text(8) + "; " + "-".join(passage[2:14]).upper() + ". " + text(4))
        docs.append(text(3) + " " + " ".join(passage[:6] + ["extra"] + passage[6:12]))
    docs += [None, "", "Rare PAIR", "the " * 300, items[0][1] + " " + items[0][1], items[0][1] + " " + items[0][1]]
    return docs, items


def check(spark, slop):
    docs, items = made_up()
    rows = [(i % 70 or None, t, "x") for i, t in enumerate(docs)]
    df = spark.createDataFrame(rows, "doc_id int, text string, term string").repartition(3)
    found = find_passages(df, spark.createDataFrame(items, "item_id int, text string"), width=10, slop=slop).collect()
    of = lambda key, text: (key is None, key or 0, len(words(text)), sorted(slow_matches(text, items, 10, slop)))
    mine = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_words"], sorted(map(tuple, r["matches"]))) for r in found)
    assert mine == sorted(of(key, text) for key, text, _ in rows)
    return df


def test_exact_passages_match_a_comparison_of_all_windows(spark):
    df = check(spark, 0)
    none = spark.createDataFrame([], "item_id int, text string")
    assert {len(r["matches"]) for r in find_passages(df, none).collect()} == {0}
    assert find_passages(df.limit(0), none).count() == 0


def test_near_passages_match_a_comparison_of_all_windows(spark):
    check(spark, 2)
