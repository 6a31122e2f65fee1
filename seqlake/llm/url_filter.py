"""Judge web addresses: fixed rules first, then a logistic regression on character n-grams.

The model learns from a small table of labelled addresses. Host and path are cut into runs of
three to five characters, hashed into a fixed number of features. Everything runs in Spark's own
expressions and DataFrame-based ML stages, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.session import read_table

FEATURES = 1 << 13
GRAMS = (3, 4, 5)

#: (verdict, host, path): a rule fits its host and all subdomains where the path starts with its own.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: Made-up addresses of the kinds a crawl leaves out: gambling, pills, adult, link farms, ad servers.
UNWANTED = """
https://royal-casino.example.org/slots https://www.casino-jackpot.example.net/en/bonus
http://win-big-casino.example.com/de/77 https://live-casino.example.info/roulette
https://m.poker-win.example.org/fr/12 http://bets-today.example.net/odds
https://www.sports-bets.example.com/en/9 https://free-spins.example.org/es/31
http://bet-and-win.example.info/en/4.html https://free-bet-club.example.net/de/8/
https://cheap-meds.example.org/en/viagra http://www.pills-shop.example.com/fr/order
https://buy-pills-online.example.net/de/5 http://cheap-viagra.example.info/es/2
https://diet-pills.example.org/en/61 http://m.cheap-watches.example.com/en/3
https://adult-video.example.net/en/1 http://www.xxx-adult.example.org/de/cams
https://adult-chat.example.com/fr/6 http://hot-adult.example.info/en/44.html
http://link-farm.example.org/en/70 https://seo-spam.example.net/de/links
http://www.spam-links.example.com/es/8 https://backlink-farm.example.info/fr/3
http://adult-xxx.example.com/de/4 https://sex-cams-x.example.net/fr/15
https://ads-server.example.net/en/click http://banner-ads.example.org/de/11
https://track-clicks.example.com/fr/9 http://ads.pixel-track.example.info/en/2
https://www.popup-ads.example.org/es/5 http://click-track.example.net/en/18
"""

#: Made-up addresses of ordinary pages in the same domains and languages.
WANTED = """
https://city-library.example.org/en/books https://www.history-notes.example.net/en/article
http://garden-club.example.com/de/77 https://open-maps.example.info/help
https://m.river-news.example.org/fr/12 http://weather-today.example.net/report
https://www.school-physics.example.com/en/9 https://museum.example.org/es/31
http://bread-and-salt.example.info/en/4.html https://chess-club.example.net/de/8/
https://medicine-review.example.org/en/study http://www.bookshop.example.com/fr/order
https://learn-online.example.net/de/5 http://theatre.example.info/es/2
https://thornton.example.org/en/61 http://m.watchmaker.example.com/en/3
https://video-lectures.example.net/en/1 http://www.northern-birds.example.org/de/owls
https://chat-research.example.com/fr/6 http://other-stories.example.info/en/44.html
http://farmers-market.example.org/en/70 https://station.example.net/de/trains
http://www.hyperlink-history.example.com/es/8 https://bakery.example.info/fr/3
https://server-docs.example.net/en/install http://blog.thirteen.example.org/de/11
https://railway-tracks.example.com/fr/9 http://blog.threads.example.info/en/2
https://www.translation.example.org/es/5 http://nation-archive.example.net/en/18
https://hat-shop.example.net/en/9 http://what-is-that.example.org/de/2
https://that-thing.example.com/fr/60 http://www.athens-path.example.net/es/14
https://blog.ethics.example.org/en/5?page=2 https://www.thermal.example.net/de/6137#top
"""


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled addresses: url, and label 1 for those to leave out."""
    rows = [F.struct(F.lit(url).alias("url"), F.lit(label).alias("label")) for label, urls in ((1.0, UNWANTED), (0.0, WANTED)) for url in urls.split()]
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the first ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def grams(text: Column) -> Column:
    """All runs of three to five characters of a text, with marks at both ends.

    Each run is one a character shorter and the character behind it, so a long text costs no more
    for each character than a short one.
    """
    characters = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
    runs, found = characters, []
    for n in range(2, max(GRAMS) + 1):
        runs = F.zip_with(runs, F.slice(characters, n, F.size(characters)), lambda run, after: F.concat(run, after))
        if n in GRAMS:
            found.append(F.filter(runs, lambda run: run.isNotNull()))
    return F.concat(*found)


def url_grams(host: Column, path: Column) -> Column:
    """Hashed features of an address: n-grams of its host and, told apart from them, of its path."""
    return F.concat(grams(host), F.transform(grams(path), lambda gram: F.concat(F.lit("/"), gram)))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the regression to addresses with a label of 0 or 1. Rows with nulls are left out."""
    rows = labelled.where("url IS NOT NULL AND label IS NOT NULL").select(url_grams(host_of(F.col("url")), path_of(F.col("url"))).alias("_grams"), F.col("label").cast("double").alias("_label"))
    features = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features")
    regression = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.02, maxIter=50, standardization=False, probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction")
    return Pipeline(stages=[features, regression]).fit(rows)


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null. Rules travel in the plan."""
    chosen = F.lit(None)
    for verdict, rule_host, rule_path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        chosen = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def judge_pages(pages: DataFrame, model: PipelineModel, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Allow or block each page's address.

    Returns page_id, host, path, rule, verdict and the model's probability that the address is
    unwanted. An address that is null or has no ``://`` has an empty host and path and is judged
    by the model alone. Repeated pages stay repeated.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    scored = model.transform(parts.withColumn("_grams", url_grams(F.col("host"), F.col("path"))))
    unwanted = vector_to_array("_probability")[1]
    fitting = scored.withColumn("_rule", rule_for(F.col("host"), F.col("path"), rules))
    by_model = F.when(unwanted >= 0.5, "block").otherwise("allow")
    return fitting.select("page_id", "host", "path", "_rule.rule", F.coalesce("_rule.verdict", by_model).alias("verdict"), unwanted.alias("unwanted"))


def judged_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address, judged by the rules and a model of the built-in labelled addresses."""
    return judge_pages(read_table(spark, folder, "pages"), train(labelled_urls(spark)))
