"""Judging web pages by their address.

A list of rules decides the addresses it covers. The rest are judged by a logistic regression on
hashed character n-grams of host and path, trained from a small table of labelled addresses.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.common import unused_name
from churnlab.sources.tables import read_named

#: (verdict, rule). A rule is a host, which covers its subdomains, followed by the start of the path.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
#: Addresses invented as examples of what is not worth crawling for text, and of ordinary sites.
BLOCKED_EXAMPLES = """
casino-bonus.test/free-spins online-casino.test/slots/jackpot poker-bets.test/en/bonus betting-tips.test/win
cheap-pills.test/order cheap-viagra.test/buy pharmacy-discount.test/pills/no-prescription diet-pills.test/buy-now
spam-links.test/a/b/c link-farm.test/page seo-spam.test/backlinks buy-backlinks.test/cheap
adult-videos.test/xxx free-porn.test/watch xxx-cams.test/live hot-singles.test/dating/adult escort-girls.test/city
warez-download.test/crack free-crack.test/keygen torrent-movies.test/download/full serial-keys.test/free
payday-loans.test/apply-now quick-cash.test/loan/bad-credit get-rich.test/fast crypto-doubler.test/invest
replica-watches.test/cheap/rolex cheap-handbags.test/sale/outlet win-prize.test/claim free-iphone.test/winner
click-ads.test/redirect doorway-pages.test/keyword/keyword parked-domain.test/for-sale
"""
ALLOWED_EXAMPLES = """
www.library.test/catalogue/history news.city.test/2024/05/council-meeting blog.garden.test/en/roses-in-spring
docs.project.test/guide/install wiki.language.test/wiki/grammar www.university.test/physics/lectures/3
m.weather.test/de/berlin www.museum.test/fr/expositions recipes.kitchen.test/soup/leek-and-potato
www.hospital.test/patients/visiting school.town.test/timetable www.law.test/cases/1998/12 archive.paper.test/1987
blog.developer.test/posts/unit-tests www.travel.test/es/guia/sevilla forum.cycling.test/thread/4411 science.test/articles
www.parliament.test/debates/health www.statistics.test/tables/population en.dictionary.test/word/bridge
maps.region.test/trails/north www.theatre.test/programme support.phone.test/questions/battery
www.bank.test/en/about www.choir.test/concerts data.climate.test/series/temperature stories.test/short/the-lighthouse
"""
#: Character n-grams of these lengths, hashed into so many counts.
SIZES = (3, 4)
BUCKETS = 1 << 15
#: Most labelled addresses of each verdict that the model learns from.
SAMPLE = 2000
#: An address is blocked from this probability on: one that resembles no example should pass.
THRESHOLD = 0.7


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """struct(verdict, rule) of the longest rule that covers the address, or null."""
    rule = F.lit(None)
    for verdict, text in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = text.partition("/")
        covers = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit("/" + start))
        rule = F.when(covers, F.struct(F.lit(verdict).alias("verdict"), F.lit(text).alias("rule"))).otherwise(rule)
    return rule


def ngrams(host: Column, path: Column) -> Column:
    """Character n-grams, marked by where they stand.

    Digits are alike, since page numbers say nothing, and so is a site with and without ``www.``.
    """
    host = F.regexp_replace(host, r"^(www|m|blog)\.", "")

    def of(mark: str, text: Column, n: int) -> Column:
        text = F.concat(F.lit("^"), F.regexp_replace(text, "[0-9]+", "0"), F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))
    return F.concat(*[of(mark, text, n) for mark, text in (("h", host), ("p", path)) for n in SIZES])


class UrlModel:
    """A fitted logistic regression with the features it was trained on."""

    def __init__(self, model):
        self._model = model

    @staticmethod
    def _features(df: DataFrame, host: str, path: str) -> DataFrame:
        grams = unused_name(df, "grams")
        df = df.withColumn(grams, ngrams(F.col(host), F.col(path)))
        return HashingTF(inputCol=grams, outputCol="features", numFeatures=BUCKETS, binary=True).transform(df).drop(grams)

    @classmethod
    def fit(cls, labelled: DataFrame) -> UrlModel | None:
        """Trains on (host, path, verdict), each distinct address once and at most SAMPLE of a verdict.

        Which rows are taken follows from a hash of the address, so reruns agree. With one verdict
        only there is nothing to tell apart, and the result is None.
        """
        order = F.xxhash64("host", "path")
        parts = [labelled.where(F.col("verdict") == v).select("host", "path", F.lit(y).alias("label")).distinct()
                 .orderBy(order, "host", "path").limit(SAMPLE) for v, y in (("allow", 0.0), ("block", 1.0))]
        table = cls._features(parts[0].union(parts[1]), "host", "path").persist()
        try:
            if table.select("label").distinct().count() < 2:
                return None
            return cls(LogisticRegression(maxIter=30, regParam=0.01).fit(table))
        finally:
            table.unpersist()

    def block_probability(self, df: DataFrame, into: str, host: str = "host", path: str = "path") -> DataFrame:
        columns = df.columns
        scored = self._model.transform(self._features(df, host, path))
        return scored.select(*[F.col(f"`{c}`") for c in columns], vector_to_array("probability")[1].alias(into))


def labelled_examples(spark: SparkSession) -> DataFrame:
    """The small table of labelled addresses: host, path, verdict."""
    rows = [(*address.partition("/")[::2], verdict) for verdict, table in
            (("block", BLOCKED_EXAMPLES), ("allow", ALLOWED_EXAMPLES)) for address in table.split()]
    return spark.createDataFrame([(h, "/" + p, v) for h, p, v in rows], "host string, path string, verdict string")


def judge(urls: DataFrame, url: str = "url", rules: list[tuple[str, str]] | None = None,
          labelled: DataFrame | None = None) -> DataFrame:
    """Each row's key columns with host, path, rule, verdict and the model's block probability.

    ``labelled`` holds host, path and verdict; the built-in examples serve without it. A null address, or one without ``://``, has an empty host and path and is judged like
    any other. Repeated rows are judged alike; an empty table gives an empty result. All columns but
    the address pass through; names that clash with the new columns get a trailing underscore.
    """
    rules = RULES if rules is None else rules
    new = ("host", "path", "hit", "features", "rawPrediction", "probability", "prediction", "p_block", "rule", "verdict")
    clash = [c for c in urls.columns if c != url and c.lower() in {x.lower() for x in new}]
    address = F.col(f"`{url}`")
    parsed = urls.select(host_of(address).alias("host"), path_of(address).alias("path"),
                         *[F.col(f"`{c}`").alias(c + "_" if c in clash else c) for c in urls.columns if c != url])
    parsed = parsed.withColumn("hit", matching_rule(F.col("host"), F.col("path"), rules))
    model = UrlModel.fit(labelled_examples(urls.sparkSession) if labelled is None else labelled)
    scored = (model.block_probability(parsed, "p_block") if model
              else parsed.withColumn("p_block", F.lit(0.0)))
    learned = F.when(F.col("p_block") >= THRESHOLD, "block").otherwise("allow")
    return (scored.withColumn("rule", F.col("hit.rule"))
            .withColumn("verdict", F.coalesce(F.col("hit.verdict"), learned)).drop("hit"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the address of every crawled page."""
    pages = read_named(spark, data_dir, "pages").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict", "p_block")
