"""Filtering pages by their URL: host and path rules first, then a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.corpus import table

#: One of these rejects a URL.
STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "camgirls", "viagra", "cialis", "warez", "keygen", "escorts")
#: Several different ones of these reject a URL.
SOFT_TERMS = (
    "adult", "sex", "sexy", "nude", "dating", "casino", "casinos", "poker", "slots", "bet", "bets", "betting", "bonus",
    "jackpot", "free", "cheap", "discount", "pill", "pills", "pharmacy", "meds", "replica", "crack", "cracked",
    "torrent", "torrents", "loan", "loans", "payday",
)
SOFT_LIMIT = 2
#: Rules on host and path with their verdicts.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowered; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """Struct of the longest rule that fits and its verdict, or null.

    A rule ``example.org/fr/`` fits the host ``example.org`` and its subdomains where the path starts with ``/fr/``.
    Of two fitting rules of one length, the first in alphabetical order wins.
    """
    cases = []
    for rule, verdict in sorted(set(rules), key=lambda r: (-len(r[0]), r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        cases.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*cases) if cases else F.lit(None).cast("struct<rule:string,verdict:string>")


def term_hits(url: Column, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS) -> Column:
    """Struct of the strict hits and the distinct soft terms in a URL.

    An Aho-Corasick automaton finds all terms in one pass over the lowered URL.  A hit counts only where no letter or
    digit touches it, so ``bet`` isn't found in ``alphabet``.
    """
    weights = {t.lower(): "soft" for t in soft} | {t.lower(): "strict" for t in strict}

    @F.pandas_udf("strict int, soft int")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        found = ahocorasick.Automaton()
        for term, weight in weights.items():
            found.add_word(term, (term, weight))
        found.make_automaton()

        def hits(text: str | None) -> tuple[int, int]:
            text, strict_hits, soft_terms = (text or "").lower(), 0, set()
            for end, (term, weight) in found.iter(text) if weights else ():
                start = end + 1 - len(term)
                if text[start - 1 : start].isalnum() or text[end + 1 : end + 2].isalnum():
                    continue
                if weight == "strict":
                    strict_hits += 1
                else:
                    soft_terms.add(term)
            return strict_hits, len(soft_terms)

        for urls in batches:
            yield pd.DataFrame([hits(u) for u in urls], columns=["strict", "soft"])

    return count(url)


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Verdict on the URL of every page.

    One row per input row: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` (``allow`` or
    ``block``), ``strict_hits`` and ``soft_terms``.  Where no rule fits, one strict hit or ``SOFT_LIMIT`` distinct soft
    terms block.  A null URL or one without ``://`` has an empty host and path, which no rule fits.  Only ``page_id``
    and ``url`` are read.
    """
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumns({"_r": url_rule(F.col("host"), F.col("path"), rules), "_t": term_hits(F.col("url"))})
    bad = (F.col("_t.strict") > 0) | (F.col("_t.soft") >= SOFT_LIMIT)
    return judged.select(
        "page_id", "host", "path", F.col("_r.rule").alias("rule"),
        F.coalesce(F.col("_r.verdict"), F.when(bad, "block").otherwise("allow")).alias("verdict"),
        F.col("_t.strict").alias("strict_hits"), F.col("_t.soft").alias("soft_terms"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL verdicts of the whole ``pages`` table."""
    return judge_urls(table(spark, tables_dir, "pages"))
