"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicohort.config import new_run_dir, ship_package
from clinicohort.llm import archives, exact_dedup, line_rules, packing, periodic_runs, phrase_index, pieces, quality, secret_scan, simhash, toxicity, url_filter
from clinicohort.llm.common import documents, sampled, small, tokenizer_file, whole

#: Verdicts by host and path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
END_OF_TEXT = 2


def hex64(value: Column) -> Column:
    """A signed 64-bit number as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from heuristic labellers and a scorer trained on their consensus."""
    return quality.score_quality(documents(spark, data_dir)).select("doc_id", "quality", "kept")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the fixed kinds, a digest of their spans, and all spans."""
    found = secret_scan.scan_secrets(documents(spark, data_dir).select("doc_id", "text"))
    base = F.col("base_spans")
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}") for kind, (name, _) in enumerate(secret_scan.BASE)
    ]
    digest = F.sha2(secret_scan.span_text(base), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, secret_scan.span_text(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web-archive packages, repeated payloads as revisits, and read back by range.

    Of equal payloads all pages with the smallest id hold a response, more than one if that id repeats. Pages without an id are
    revisits of it, or responses if no page with that payload has an id.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    page = F.concat(F.lit("urn:page:"), F.col("page_id").cast("string"))
    rows = pages.select("page_id", F.coalesce(page, F.lit("urn:page:")).alias("record_id"), F.col("url").alias("uri"), whole("html").cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = pages.select("page_id", F.sha1(whole("html").cast("binary")).alias("digest")).groupBy("digest")
    first = first.agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    other = F.when(F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")), F.concat(F.lit("urn:page:"), F.col("first").cast("string")))
    marked = rows.join(first, "digest", "left").select("record_id", "uri", "payload", other.alias("refers_to"))
    packages = archives.write_packages(marked, new_run_dir(spark, "archived_pages"), "2024-01-01T00:00:00Z")
    number = lambda c: F.nullif(F.regexp_extract(c, r"urn:page:(-?\d*)", 1), F.lit("")).cast("long")
    read = archives.read_packages(spark, packages, with_payload=False)
    return read.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )


def piece_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the piece ids and of the decoded text of every document."""
    ship_package(spark)
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    return documents(spark, data_dir).select("doc_id", pieces.round_trip(whole("text"), model).alias("t")).select("doc_id", "t.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", hex64(F.col("fp")).alias("fingerprint"), "component_id")


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether it survives line-first cleaning."""
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return line_rules.clean_lines(documents(spark, data_dir).select("doc_id", "text"), with_text=False).select(*names)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1,024 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizers)


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    return packing.pack(packing.pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken", tokenizers), END_OF_TEXT))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents, chosen by id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 5 == 0
    docs = documents(spark, data_dir).select("doc_id", "text", held_out.alias("held_out"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out & F.col("toxic").isin(0, 1))
    # Labels are sampled before they meet the texts, so that only texts to learn from leave the scan.
    known = small(sampled(labels.select("doc_id", "toxic"), toxicity.SAMPLE_ROWS))
    model = toxicity.train(docs.join(known, "doc_id"))
    return toxicity.score(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staying copy of every document, its group's size, and the digest of its text without white space."""
    digest = F.sha2(exact_dedup.without_spaces(whole("text")), 256).alias("text_sha256")
    marked = exact_dedup.mark_duplicates(documents(spark, data_dir).select("doc_id", "text", digest))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repetitions(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the one with most repetitions, and digests of all runs
    and of the text without repetitions."""
    ship_package(docs.sparkSession)
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("t")).select("doc_id", "t.*")
    # Of equal exponents the earliest run comes first, then the shortest period.
    order = lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), -r["start"], -r["period"], r.alias("run"))
    found = found.withColumn("top", F.array_max(F.transform("runs", order))["run"])
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"top.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item, and the items they come from."""
    found = phrase_index.find_passages(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    covered = F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1))))
    items = F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string")))
    found = found.select("doc_id", F.col("n_words").cast("long"), F.size(covered).cast("long").alias("n_hit"), F.array_compact(items).alias("items"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
