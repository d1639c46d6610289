"""Benchmark passages in training texts, found with a distributed positional inverted index.

The index stores one posting per word of every text: the word, its document and its place. To find the
windows of a test item, the two rarest words of each window are looked up first, by their number of postings over all
documents. A posting of an item's word puts the item at one place of the document, the posting's less the word's own. Where the lists
of two rare words agree on that place, the whole windows are compared with the text. Only the postings of rare words
are shuffled, never those of common words.

With ``slop``, windows whose words all lie within that many words of their places are found too.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicohort.config import new_run_dir
from clinicohort.llm.common import kept, small, whole

#: Everything in ASCII but digits and letters stands between words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RARE_WORDS = 2


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def plain_words(text: Column) -> Column:
    """Words with the letters A to Z in lower case; all other letters stay as they are."""
    return split_words(F.translate(text, ascii_uppercase, ascii_lowercase))


def build_index(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Postings ``(key, body, n_words, term, place)`` of all words, written to a folder of their own and read back.

    ``body`` is a hash of the text, which tells rows with equal or null keys apart. ``term`` is the word in lower case,
    of all alphabets, so it finds somewhat more than an exact comparison accepts. A text without words has one row with a null
    term, so every document has exactly one row with place 0.
    """
    words = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(whole(text)).alias("body"), split_words(whole(text)).alias("words"))
    postings = words.select("key", "body", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("place", "word"))
    folder = new_run_dir(docs.sparkSession, "phrase_index")
    postings.select("key", "body", "n_words", F.lower("word").alias("term"), F.coalesce("place", F.lit(0)).alias("place")).write.parquet(folder, compression="zstd")
    return docs.sparkSession.read.parquet(folder)


def _rare_words(index: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """``(item, term, at, needed)``: the rarest words of all windows that can occur, with their places in the item."""
    counts = index.groupBy("term").agg(F.count("*").alias("postings"))
    terms = items.select("item", "span", F.posexplode("words").alias("at", "word")).withColumn("term", F.lower("word"))
    wanted = small(kept(terms.select("term").distinct()))
    counts = small(kept(counts.join(wanted, "term", "left_semi")))
    placed = terms.join(counts, "term", "left").groupBy("item", "span")
    listed = placed.agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("postings", F.lit(0)).alias("postings"), "term"))).alias("terms"))
    windows = F.explode(F.sequence(F.lit(1), F.size("terms") - F.col("span") + 1))
    ranked = listed.select("item", "span", "terms", windows.alias("first")).select(
        "item", "span", F.array_sort(F.transform(F.slice("terms", F.col("first"), F.col("span")), lambda t: F.struct(t["postings"], t["at"], t["term"]))).alias("window")
    )
    possible = ranked.where(F.col("window")[0]["postings"] > 0)
    rare = possible.select("item", F.least("span", F.lit(RARE_WORDS)).alias("needed"), F.explode(F.slice("window", 1, RARE_WORDS)).alias("t"))
    return rare.select("item", "needed", "t.term", "t.at").distinct()


def _candidates(index: DataFrame, rare: DataFrame, slop: int) -> DataFrame:
    """``(key, body, item, shift)`` where enough rare words put an item at one place, or within ``slop`` of it."""
    shift = F.col("place") - F.col("at")
    found = index.join(small(kept(rare)), "term").select("key", "body", "item", "needed", shift.alias("shift"))
    if slop:
        # Places that are at most slop apart share a stretch if each also counts for the one before its own.
        stretch = F.floor(F.col("shift") / (slop + 1)).cast("int")
        found = found.withColumn("shift", F.explode(F.array(stretch, stretch - 1)))
    agreed = found.groupBy("key", "body", "item", "shift").agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
    agreed = agreed.where("n >= needed").select("key", "body", "item", "shift")
    if slop:
        first = F.col("shift") * (slop + 1)
        agreed = agreed.withColumn("shift", F.explode(F.sequence(first, first + 2 * slop + 1))).distinct()
    return agreed


def _matches(words: Column, item: Column, slop: int) -> Column:
    """Windows of one item in a text: structs of item id, first word, number of words, and whether they are exact."""
    span, own = item["span"], item["words"]

    def at_shift(shift: Column) -> Column:
        first, last = F.greatest(F.lit(0), -shift), F.least(F.size(own) - span, F.size(words) - span - shift)
        starts = F.when(first <= last, F.sequence(first, last)).otherwise(F.array())
        exact = lambda i: F.slice(words, shift + i + 1, span) == F.slice(own, i + 1, span)
        near = lambda i: F.forall(
            F.sequence(i, i + span - 1),
            lambda j: F.array_contains(F.slice(words, F.greatest(F.lit(1), shift + j + 1 - slop), slop + F.least(shift + j, F.lit(slop)) + 1), F.get(own, j)),
        )
        match = lambda i: F.struct(item["item_id"].alias("item_id"), (shift + i).alias("start"), span.alias("length"), exact(i).alias("exact"))
        return F.transform(F.filter(starts, near if slop else exact), match)

    return F.flatten(F.transform(item["shifts"], at_shift))


def find_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item_key: str = "item_id", width: int = 10, slop: int = 0
) -> DataFrame:
    """One row per document: its key, ``n_words``, and ``matches`` with the windows of ``items`` that it holds.

    ``items`` has a text column of the same name. A window is ``width`` consecutive words of an item, or a shorter item as a whole. Each
    match has the item's id, the place of its first word, its length in words, and ``exact``; matches that are not exact, found only
    with ``slop``, have every word within ``slop`` words of its place. Null and empty texts and items have no words and match nothing;
    repeated rows are each answered. Empty tables give no matches.
    """
    words = plain_words(whole(text))
    items = items.select(F.col(f"`{item_key}`").alias("item_id"), words.alias("words")).where(F.size("words") > 0)
    items = kept(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "words", F.least(F.size("words"), F.lit(width)).alias("span")))
    index = build_index(docs, text, key)
    placed = _candidates(index, _rare_words(index, items, width), slop).groupBy("key", "body", "item")
    placed = small(kept(placed.agg(F.collect_list("shift").alias("shifts"))))
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(whole(text)).alias("body"), whole(text).alias("text"))
    same = lambda a, b: a["key"].eqNullSafe(b["key"]) & (a["body"] == b["body"])
    held = texts.join(placed, same(texts, placed)).select(texts["key"], texts["body"], "text", "item", "shifts").join(small(items), "item")
    item = F.struct("item_id", "words", "span", "shifts")
    # As an array of one, the words of a text are split once and not anew for each window.
    matches = F.transform(F.array(plain_words(F.col("text"))), lambda words: _matches(words, item, slop))[0]
    held = held.select("key", "body", matches.alias("matches")).where(F.size("matches") > 0).groupBy("key", "body")
    held = kept(held.agg(F.array_distinct(F.flatten(F.collect_list("matches"))).alias("matches")))
    all_docs = index.where("place = 0").select("key", "body", "n_words")
    return all_docs.join(held, same(all_docs, held), "left").select(all_docs["key"].alias(key), "n_words", F.coalesce("matches", F.array()).alias("matches"))
