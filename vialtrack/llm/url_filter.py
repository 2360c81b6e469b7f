"""Judging web addresses by rules and by how their host and path are spelled.

A logistic regression on hashed character n-grams learns from a small table of
labelled addresses.  Cutting, hashing and scoring all run inside Spark.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialtrack.llm.quality_rules import bind

#: (verdict, host and path).  A rule holds for its host and all subdomains; the longest that fits wins.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Words of site names to block: gambling, drugs, adult content, piracy and fraud, advertising, quick money.
UNWANTED = """
poker roulette blackjack jackpot slots lottery bingo wager gamble baccarat bookmaker sportsbook
viagra cialis pharmacy steroids slimming supplements painkillers tobacco vapes
porn xxx adult sex cams escorts webcam erotic nude hookup fetish hentai
warez crack keygen torrent serials nulled hacks cheats phishing malware pirated replica counterfeit
banner popup clicks traffic affiliate pixel beacon adserver seo backlinks followers clickbait doorway
loans payday cash money credit forex prizes giveaway sweepstakes discount coupons deals
"""
#: Words of site names to allow: learning, public life, culture, science, leisure, trades and news.
WANTED = """
university college school library museum archive encyclopedia dictionary history philosophy language
council parliament ministry court hospital clinic nursing police weather climate
gallery theatre orchestra festival poetry painting cinema choir
geology astronomy physics chemistry biology mathematics statistics medicine
garden kitchen recipes flowers birds hiking camping cycling football chess travel railway harbour
engineering architecture carpentry electronics software computing bakery bookshop
newspaper magazine radio journal publisher review local north river mountain valley island
"""
BUCKETS = 1 << 18
#: Probability from which an address is blocked.  Of allowed addresses whose words are not in the table, one in ten or fewer reach it.
SURE = 0.9


def labelled_urls(spark: SparkSession, unwanted: str = UNWANTED, wanted: str = WANTED) -> DataFrame:
    """A table of made-up labelled addresses: ``url`` and ``unwanted`` (0 or 1).

    Sites have one or two of the words in their name.  Both kinds have the same
    endings and paths, so that only names tell them apart.
    """
    rows = []
    for label, words in ((1, unwanted.split()), (0, wanted.split())):
        for i, word in enumerate(words):
            for step, form in enumerate(("{0}", "www.{0}", "{0}{1}", "{0}-{1}", "blog.{1}-{0}", "m.{0}{1}")):
                name = form.format(word, words[(i + 7 * step + 1) % len(words)])
                end, language = ("com", "net", "org")[(i + step) % 3], ("en", "de", "fr", "es")[(i + step) % 4]
                rows.append((f"https://{name}.example.{end}/{language}/{i}", label))
    return spark.createDataFrame(rows, "url string, unwanted int").coalesce(1)


def host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, with A-Z in lower case; empty without one."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``; null if none does."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, below = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + below)
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found)


def ngrams(host: Column, path: Column, lengths: tuple[int, ...] = (3, 4, 5)) -> Column:
    """The character n-grams of host and path, marked with where they are from; all numbers count alike."""

    def cut(text: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - min(lengths) + 1, F.lit(1)))
        return F.flatten(F.transform(starts, lambda i: F.array(*(F.substring(text, i, F.lit(n)) for n in lengths))))

    def marked(mark: str, text: Column) -> Column:
        plain = F.regexp_replace(F.concat(F.lit("^"), text, F.lit("$")), "[0-9]+", "0")
        return F.transform(bind(plain, cut), lambda g: F.concat(F.lit(mark), g))

    return F.concat(marked("host ", host), marked("path ", path))


def _parts(urls: DataFrame, *keep: str) -> DataFrame:
    parts = urls.select(*keep, host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    return parts.withColumn("grams", ngrams(F.col("host"), F.col("path")))


def train(labelled: DataFrame, strength: float = 0.0003) -> PipelineModel | None:
    """A model from a small table of ``url`` and ``unwanted``; None unless both labels occur.

    Rows without an address or label do not count.
    """
    rows = _parts(labelled.where("url is not null and unwanted in (0, 1)"), "unwanted")
    if rows.select("unwanted").distinct().count() < 2:
        return None
    buckets = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features")
    regression = LogisticRegression(labelCol="unwanted", regParam=strength, standardization=False)
    return Pipeline(stages=[buckets, regression]).fit(rows)


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Iterable[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits, the ``verdict`` and the probability ``unwanted``.

    Where no rule fits, the model blocks what is ``SURE`` to be unwanted.
    Without a model or a host, the address is allowed.  Repeated rows are judged
    each; other columns are left out.
    """
    model, parts = train(labelled), _parts(pages, "page_id")
    if model:
        scored = model.transform(parts).withColumn("unwanted", vector_to_array("probability")[1])
    else:
        scored = parts.withColumn("unwanted", F.lit(0.0))
    by_model = F.when((F.col("unwanted") >= SURE) & (F.col("host") != ""), "block").otherwise("allow")
    judged = scored.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.select(
        "page_id", "host", "path", F.col("rule.rule").alias("rule"), F.coalesce("rule.verdict", by_model).alias("verdict"), "unwanted"
    )


def page_url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Whether to keep every page, by its address."""
    return judge_urls(spark.read.parquet(f"{source}/pages.parquet"), labelled_urls(spark))
