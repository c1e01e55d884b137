"""Judging URLs by allow and block rules, found through their rarest literal token.

Every rule is a pattern over host and path and names literal tokens that any URL it fits
must hold, often several. A rule is filed under the one of them that is rarest among the given URLs; a
URL's tokens fetch the rules filed under them, and only those patterns are tried.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import text_or_empty

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_TOKENS = "[^a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path, joined. Site rules come before others."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    is_site: bool = False


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host with its subdomains and the paths that start alike: ``host/path``."""
    host, _, path = site.partition("/")
    whole = (host.lower() + "/" + path).lower()
    # A path that does not end at a separator may go on within its last token.
    closed = whole if re.search(r"[^a-z0-9]$", whole) else re.sub(r"[a-z0-9]+$", "", whole)
    tokens = tuple(t for t in re.split(_BETWEEN_TOKENS, closed) if t)
    return UrlRule(site, verdict, rf"^([^/]*\.)?{re.escape(host.lower())}/{re.escape(path)}", tokens, True)


def word_rule(word: str) -> UrlRule:
    """Block URLs that hold ``word`` between separators in host or path."""
    return UrlRule(f"*{word}*", "block", rf"(?i)(^|[^a-z0-9]){re.escape(word)}([^a-z0-9]|$)", (word,))


def host_rule(category: str, word: str) -> UrlRule:
    """Block hosts that hold ``word`` between separators; paths may speak of anything."""
    return UrlRule(f"{category}: {word}", "block", rf"^([^/]*[^a-z0-9/])?{re.escape(word)}([^a-z0-9]|$)", (word,))


SITE_RULES = (
    site_rule("net/", "block"),
    site_rule("example.net/en/", "allow"),
    site_rule("example.com/de/", "block"),
    site_rule("org/fr/", "allow"),
)
#: Pages that hold no prose, or none worth training on.
WORD_RULES = tuple(word_rule(w) for w in ("login", "signin", "signup", "cart", "checkout", "casino", "poker", "porn", "xxx"))

def pair_rule(category: str, word: str, other: str) -> UrlRule:
    """Block hosts that hold both words; each alone says little."""
    both = "".join(rf"(?=([^/]*[^a-z0-9/])?{w}([^a-z0-9]|$))" for w in (word, other))
    return UrlRule(f"{category}: {word} {other}", "block", f"^{both}", (word, other))


def path_rule(category: str, *words: str) -> UrlRule:
    """Block paths in which the words follow one another, between separators."""
    return UrlRule(f"{category}: /{'/'.join(words)}", "block", "(?i)/" + "[^a-z0-9]+".join(words) + "([^a-z0-9]|$)", words)


#: Words that sites of a kind have in their names.
HOST_WORDS = {
    "gambling": "bet bets betting bingo blackjack bookie bookmaker bookmakers gamble gambling jackpot jackpots lotto roulette "
    "slots sportsbook wager",
    "pharmacy": "cialis drugstore levitra pharmacy pill pills steroids tramadol valium viagra xanax",
    "adult": "adult adults camgirls erotic erotica escort escorts hentai milf nsfw nude nudes porno sex sexy",
    "spam": "backlinks clickbait linkfarm malware phishing scam spam spammer warez",
    "advertising": "ads adserver adservice adsystem advert advertising adverts popunder popups",
    "tracking": "telemetry tracker trackers tracking",
}
#: Words that ordinary sites use too, with others beside which they speak of junk.
HOST_PAIRS = {
    "pharmacy": ("meds med drugs rx", "cheap buy online discount generic order"),
    "advertising": ("ad affiliate affiliates banner banners", "click clicks network exchange media server serve cdn pop"),
    "tracking": ("analytics beacon clicks pixel track stats", "ad click pixel beacon user event collect cdn"),
    "gambling": ("win spin odds", "casino free money cash bonus"),
}
PATH_RULES = tuple(
    path_rule(kind, *words.split()) for kind, words in (
        ("account page", "wp login"), ("account page", "password reset"), ("account page", "account register"), ("shop page", "add to cart"),
        ("tracking", "track click"), ("tracking", "pixel gif"), ("advertising", "ads click"), ("search page", "search results"),
    )
)
PAIR_RULES = tuple(
    pair_rule(kind, word, other) for kind, (words, others) in HOST_PAIRS.items() for word in words.split() for other in others.split() if word != other
)
HOST_RULES = tuple(host_rule(kind, word) for kind, words in HOST_WORDS.items() for word in words.split()) + (
    # As the last label it is a country.
    UrlRule("advertising: ad", "block", r"^([^/]*[^a-z0-9/])?ad[.-]", ("ad",)),
)


def _lower(value: Column) -> Column:
    return F.translate(value, _UPPER, _LOWER)


def judge_urls(
    pages: DataFrame, rules=SITE_RULES + WORD_RULES + HOST_RULES + PAIR_RULES + PATH_RULES, id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``matched``.

    The host lies between the first ``://`` and ``/``, ``?``, ``#`` or the end, the path
    after it before ``?`` or ``#``; without ``://``, or for a null URL, both are empty. The
    longest site rule that fits decides and is named in ``rule``; else any other rule that
    fits blocks; else the page is allowed. ``matched`` names the deciding rule of either
    kind. Rows that repeat id and URL give one row. Other columns are ignored.
    """
    spark = pages.sparkSession
    url = text_or_empty(url_column)
    parts = pages.select(
        F.col(id_column).alias("page_id"),
        _lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    tokens = F.array_distinct(F.split(_lower(F.concat("host", "path")), _BETWEEN_TOKENS))
    table = spark.createDataFrame(
        [(n, r.name, r.verdict, r.pattern, r.is_site, len(r.name), list(r.tokens)) for n, r in enumerate(rules)],
        "number int, rule string, verdict string, pattern string, is_site boolean, length int, tokens array<string>",
    )
    if any(not r.tokens for r in rules):
        raise ValueError("every rule needs a literal token")
    # Rules come from a list in memory, so their tables are small enough for every task.
    literals = table.select("number", F.explode("tokens").alias("token"))
    seen = (
        parts.select(F.explode(tokens).alias("token"))
        .join(F.broadcast(literals.select("token").distinct()), "token")
        .groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    )
    rarest = (
        literals.join(seen, "token", "left")
        .groupBy("number").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token")).alias("least"))
        .select("number", F.col("least.token").alias("token"))
    )
    index = rarest.join(table.drop("tokens"), "number")
    fits = F.expr("rlike(concat(host, path), pattern)")
    decided = F.when(fits, F.struct("is_site", "length", "rule", "verdict"))
    return (
        parts.withColumn("token", F.explode(tokens))
        .join(F.broadcast(index), "token", "left")
        .groupBy("page_id", "host", "path").agg(F.max(decided).alias("best"))
        .select(
            "page_id", "host", "path",
            F.when(F.col("best.is_site"), F.col("best.rule")).alias("rule"),
            F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
            F.col("best.rule").alias("matched"),
        )
    )
