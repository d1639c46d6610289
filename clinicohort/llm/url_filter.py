"""URL filtering: host and path rules first, then a character language model for URLs without a rule.

URLs that a rule accepts or rejects are the labelled samples of two Markov models. Other URLs are judged
by the difference of their log-likelihoods per character, with a limit calibrated on accepted URLs. The models
don't see the names that rules are made of, or they would only learn the rules again.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicohort.llm.char_models import CharModel, threshold

#: Letters one by one; digits as one symbol; separators one by one.
MODEL = CharModel((*ascii_lowercase, "0123456789", *"./-_%~+"), order=2)


def _matches(host: Column, path: Column, rule: str) -> Column:
    rule_host, slash, rest = rule.partition("/")
    return ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)


def _unruled(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """Address in lower case, without host labels and path segments that occur in any rule."""
    labels = {re.escape(w) for r in rules for w in r.partition("/")[0].split(".") if w}
    segments = {re.escape(w) for r in rules for w in r.partition("/")[2].split("/") if w}
    if labels:
        host = F.regexp_replace(host, rf"(?:^|\.)(?:{'|'.join(sorted(labels))})(?=\.|$)", "")
    if segments:
        path = F.regexp_replace(path, rf"/(?:{'|'.join(sorted(segments))})(?=/|$)", "")
    return F.concat(host, F.translate(path, ascii_uppercase, ascii_lowercase))


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", false_alarms: float = 0.01) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``ratio`` and ``verdict`` (allow or block).

    ``rules`` maps ``host/path`` to a verdict; a rule holds for its host and subdomains and for paths that
    start with its own, and the longest rule that fits wins. ``ratio`` is the log-likelihood ratio of rejected
    over accepted URLs per character; without a rule, a URL above the calibrated limit is blocked. A null
    URL or one without ``://`` has an empty host and path and a ratio of 0, so it passes. If the rules
    yield samples of only one verdict, all ratios are 0. Columns with the result names are replaced.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(f"`{url}`").cast("string"), F.lit(""))
    host, path = F.col("host"), F.col("path")
    ordered = sorted(rules, key=len, reverse=True)
    found = F.coalesce(*[F.when(_matches(host, path, r), F.lit(r)) for r in ordered], F.lit(None).cast("string"))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    judged = (
        pages.drop("host", "path", "rule", "ratio", "verdict")
        .withColumns(
            {"host": F.translate(F.regexp_extract(text, parts, 1), ascii_uppercase, ascii_lowercase), "path": F.regexp_extract(text, parts, 2)}
        )
        .withColumn("rule", found)
        .withColumn("verdict", by_rule)
    )
    address = _unruled(host, path, rules)
    samples = judged.where("rule is not null").select(address.alias("address"), (F.col("verdict") == "block").alias("rejected"))
    table = MODEL.fit(samples, "address", "rejected")
    if table is None:
        ratio, limit = F.lit(0.0), 0.0
    else:
        ratio = MODEL.ratio(address, table)
        limit = threshold(samples.withColumn("ratio", MODEL.ratio(F.col("address"), table)), "ratio", "rejected", false_alarms)
    return judged.withColumn("ratio", ratio).withColumn(
        "verdict", F.coalesce("verdict", F.when(F.col("ratio") > limit, "block").otherwise("allow"))
    )
