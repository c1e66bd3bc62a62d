"""Which web pages to keep, judged by their address alone."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One of these blocks an address.
STRICT = ["porn", "xxx", "spam-farm", "cheap-pills", "casino", "viagra", "escort", "warez", "malware", "phishing"]
#: Each of these is common in harmless addresses too; several different ones block.
SOFT = ["cheap", "pills", "spam", "farm", "bet", "poker", "adult", "sex", "loan", "crack", "torrent", "hack", "free",
        "replica", "gambling", "slots"]
SOFT_HITS = 2
#: (verdict, host, path): a rule covers its host, all subdomains, and every path that starts with its own.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path of an address; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url)))
    lower = F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits (host, path), and its verdict; null where none does."""
    name = verdict = F.lit(None).cast("string")
    for said, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        name, verdict = F.when(fits, host + path).otherwise(name), F.when(fits, said).otherwise(verdict)
    return name, verdict


def vocabulary(strict: list[str], soft: list[str]) -> ahocorasick.Automaton:
    terms = ahocorasick.Automaton()
    for weight, words in ((0, soft), (1, strict)):
        for word in words:
            terms.add_word(word, (word, weight))
    terms.make_automaton()
    return terms


def blocked(address: str, terms: ahocorasick.Automaton, soft_hits: int) -> bool:
    """Whether whole terms of the vocabulary in a lower-case address are enough to block it.

    A term counts where no letter or digit touches it on either side.
    """
    soft = set()
    for end, (word, strict) in terms.iter(address):
        start = end - len(word) + 1
        if address[end + 1:end + 2].isalnum() or (start and address[start - 1].isalnum()):
            continue
        if strict:
            return True
        soft.add(word)
    return len(soft) >= soft_hits


def judge_urls(pages: DataFrame, strict: list[str] = STRICT, soft: list[str] = SOFT, soft_hits: int = SOFT_HITS,
               rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each page: ``allow`` or ``block``.

    The longest fitting rule decides. Without one, the address is searched for all terms at once:
    one strict term blocks it, and so do ``soft_hits`` different soft ones. A null address, or one
    without ``://``, has an empty host and path and is searched as it stands; null is allowed.
    """
    host, path = host_and_path(F.col("url"))
    rule, said = longest_rule(rules)
    found = (
        pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"))
        .select("page_id", "url", host.alias("host"), path.alias("path"))
        .select("page_id", "host", "path", rule.alias("rule"), said.alias("said"), F.lower("url").alias("url"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = vocabulary(strict, soft)
        for batch in batches:
            said = [v or ("block" if u and blocked(u, terms, soft_hits) else "allow")
                    for v, u in zip(batch.column("said").to_pylist(), batch.column("url").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(said, pa.string())],
                                             ["page_id", "host", "path", "rule", "verdict"])

    return found.mapInArrow(search, "page_id long, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every web page's address."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"))
