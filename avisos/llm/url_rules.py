"""URL filtering by many pattern rules, each indexed by its rarest literal token.

A rule is a regular expression with the literal tokens that every URL it matches
must hold. The rule is filed under the one of them that the fewest URLs have.
URLs fetch the rules filed under their own tokens, and only those regular
expressions run.

A URL is judged as its host, with A-Z lower-cased, followed by its path. The
host lies between the first ``://`` and the next ``/``, ``?`` or ``#``, the path
between the host and ``?`` or ``#``. A URL without ``://`` has neither.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from avisos.session import stored

SEPARATORS = "[^A-Za-z0-9]+"
SITE, PATTERN = 1, 0  # site rules go before patterns

# Blocked words in a host or path, where no site rule says otherwise.
BLOCKED_WORDS = ["adserver", "casino", "doubleclick", "escort", "gambling", "malware", "phishing", "pills", "porn",
                 "track", "tracker", "warez", "xxx"]


def site_rule(verdict: str, host: str, path: str = "/") -> tuple:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""
    # The last token may go on in the URL unless a separator ends it.
    tokens = re.findall(r"[A-Za-z0-9]+(?=[^A-Za-z0-9])", host + path)
    return SITE, host + path, verdict, rf"^(?:[^/]*\.)?\Q{host}{path}\E", tokens


def word_rule(verdict: str, word: str) -> tuple:
    """Fits where ``word`` (letters and digits) stands alone between separators."""
    return PATTERN, word, verdict, rf"(?:^|[^A-Za-z0-9])\Q{word}\E(?:[^A-Za-z0-9]|$)", [word]


def rule_table(spark: SparkSession, rules: list[tuple]) -> DataFrame:
    """Rules as a table; a rule given twice counts once."""
    return spark.createDataFrame(rules, "kind int, rule string, verdict string, pattern string, tokens array<string>"
                                 ).dropDuplicates(["kind", "rule", "verdict", "pattern"])


def host_of(url: Column) -> Column:
    host = F.regexp_extract(_rest(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    """What follows the first ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _tokens(site: Column) -> Column:
    """The tokens of a URL; each URL also has the empty one, for rules without any."""
    return F.array_distinct(F.array_append(F.split(site, SEPARATORS), F.lit("")))


def index_rules(rules: DataFrame, sites: DataFrame) -> DataFrame:
    """``rules`` with the ``token`` each is filed under: of its literal tokens the
    one in fewest ``sites`` (site), or the empty one if it has none."""
    wanted = rules.select("*", F.explode_outer("tokens").alias("token")).fillna("", ["token"])
    counts = (sites.select(F.explode(_tokens(F.col("site"))).alias("token"))
              .join(wanted.select("token").distinct(), "token", "left_semi").groupBy("token").count())
    ranked = wanted.join(counts, "token", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    return (ranked.groupBy("kind", "rule", "verdict", "pattern")
            .agg(F.min_by("token", F.struct("count", "token")).alias("token")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule, verdict and pattern of every row of ``pages``.

    rule: the longest site rule that fits, which then gives the verdict; of two
    with the same text a block goes first. Otherwise the longest fitting
    pattern gives it, or else ``default``. Null and malformed URLs have an empty
    host and path, and are judged like any other. Repeated rows stay.
    """
    urls = pages.select("page_id", "url").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    sites = stored(urls.select(F.concat("host", "path").alias("site")).distinct(), "urls")
    filed = stored(index_rules(rules, sites), "urls")
    fits = (sites.select("site", F.explode(_tokens(F.col("site"))).alias("token")).join(filed, "token")
            .where(F.regexp_like("site", F.col("pattern"))))
    order = F.struct("kind", F.length("rule"), "rule", F.col("verdict") == "block")
    best = fits.groupBy("site").agg(F.max_by(F.struct("kind", "rule", "verdict"), order).alias("best"))
    rule = lambda kind: F.when(F.col("best.kind") == kind, F.col("best.rule"))
    return (urls.withColumn("site", F.concat("host", "path")).join(best, "site", "left")
            .select("page_id", "host", "path", rule(SITE).alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict"), rule(PATTERN).alias("pattern")))
