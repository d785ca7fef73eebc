"""Judge URLs by host and path rules and, where none fits, by a trained classifier.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained from a small labelled table of URLs. Everything runs inside Spark SQL and MLlib
on the JVM; rows are judged where they are read, without a shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 14
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Made-up URLs of sites that a text corpus should leave out: gambling, adverts and trackers, spam, adult content, pills, pirated files.
BLOCKED_URLS = """
casino-royal.example.com/en/slots  best-casino.example.net/de/bonus  win-big.example.com/en/jackpot  online-poker.example.org/fr/play
lucky-slots.example.com/es/120  casino-club.example.net/en/77.html  bet-and-win.example.com/en/odds  sport-bets.example.org/de/live
free-spins.example.net/en/1  jackpot-win.example.com/fr/9/  ads.example.com/en/click  ad-server.example.net/banner/12
track.example.com/pixel/93  ads-network.example.org/en/serve  click-track.example.com/de/7  user-tracker.example.net/fr/id
popup-ads.example.com/en/55  tracking-pixel.example.com/es/4  affiliate-ads.example.net/en/801  adtrack.example.org/en/3
spam-links.example.com/en/seo  link-farm.example.net/en/44  content-farm.example.com/de/12  seo-spam.example.org/en/backlinks
cheap-backlinks.example.com/fr/2  article-farm.example.com/en/9001  spam-blog.example.net/es/31  linkfarm.example.com/en/6/
porn-tube.example.com/en/video  hot-sex.example.net/de/cams  xxx-movies.example.org/en/1  adult-cams.example.com/fr/live
free-porn.example.net/en/22  sexchat.example.com/en/5  cheap-viagra.example.com/en/buy  pills-online.example.net/de/order
viagra-shop.example.org/fr/8  weight-loss-pills.example.com/en/17  torrent-movies.example.com/en/download  free-crack.example.net/en/keygen
warez-files.example.org/de/90  payday-loans.example.com/en/apply  fast-payday-cash.example.net/en/3  replica-watches.example.com/en/sale
""".split()
# Made-up URLs of ordinary sites.
ALLOWED_URLS = """
www.example.com/en/100  blog.example.com/en/2041  news.example.org/en/today  m.example.net/de/551.html
library.example.org/en/catalogue  www.university.example.org/en/courses  museum.example.net/fr/exposition  city-council.example.org/en/minutes
weather.example.com/de/wetter  recipes.example.com/en/soup  blog.gardener.example.com/en/tomatoes  www.history.example.net/es/siglo
travel-notes.example.com/fr/voyage  docs.example.org/en/guide/install  www.science.example.com/en/physics  forum.example.net/de/thema/12
hospital.example.org/en/visitors  football-club.example.net/en/results  m.theatre.example.com/fr/programme  school.example.org/es/horario
thenor.example.com/en/871  www.tiona.example.net/de/4409  blog.reathe.example.org/en/930.html  m.ingher.example.com/fr/12/
thandre.example.com/es/6100  www.oreston.example.org/en/75  eredin.example.net/en/3302  blog.anthe.example.com/de/18
m.stonti.example.org/fr/9054  www.heatio.example.com/en/264/  ouring.example.net/es/7719  whentha.example.org/en/41.html
lenare.example.com/fr/508  www.mentoi.example.net/fr/6230  verungen.example.org/de/87  m.ciondad.example.com/es/1195
cheese-farm.example.com/en/visit  winter.example.com/en/snow  address-book.example.net/en/help  track-and-field.example.org/en/results
better-homes.example.com/en/ideas  window-repair.example.net/de/angebot  spin-class.example.org/en/times  hat-shop.example.net/en/12  that-thing.example.net/en/3  trade-news.example.com/en/steel
""".split()


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL: the host with A-Z as a-z, the path without query and fragment.

    The host goes from the first ``://`` to the next ``/``, ``?``, ``#`` or the end.
    Both are empty if the URL is NULL or has no ``://``.
    """
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct (size, rule, verdict); NULL if none does.

    A rule is a host, directly followed by the beginning of a path. It fits that host
    and its subdomains. Among rules of the same length the alphabetically last wins.
    """
    if not rules:
        return F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    table = F.array(*[F.struct(F.lit(r.partition("/")[0]).alias("host"), F.lit("/" + r.partition("/")[2]).alias("path"), F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in rules.items()])
    fits = F.filter(table, lambda r: F.endswith(F.concat(F.lit("."), host), F.concat(F.lit("."), r["host"])) & F.startswith(path, r["path"]))
    return F.array_max(F.transform(fits, lambda r: F.struct(F.length(r["rule"]).alias("size"), r["rule"], r["verdict"])))


def with_ngrams(urls: DataFrame) -> DataFrame:
    """Add ``ngrams``, the character n-grams of the columns host and path; all digits count as 0."""
    characters = F.split(F.concat(F.lit("."), "host", F.translate("path", UPPER + "123456789", LOWER + "0" * 9), F.lit(" ")), "")
    urls = urls.withColumn("characters", characters)

    def grams(n: int) -> Column:
        last = F.size("characters") - n + 1
        found = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda k: F.array_join(F.slice("characters", k, n), ""))
        return F.when(last > 0, found).otherwise(F.array().cast("array<string>"))

    return urls.withColumn("ngrams", F.concat(*map(grams, NGRAM_SIZES))).drop("characters")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small labelled table: url and label (1 to block)."""
    urls = [F.struct(F.lit(f"http://{u}").alias("url"), F.lit(float(label)).alias("label")) for label, table in ((1, BLOCKED_URLS), (0, ALLOWED_URLS)) for u in table]
    return spark.range(1).select(F.inline(F.array(*urls)))


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on a small table (url, label)."""
    host, path = url_parts(F.col("url"))
    rows = with_ngrams(labelled.select(host.alias("host"), path.alias("path"), F.col("label").cast("double").alias("label"))).coalesce(1)
    features = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=BUCKETS, binary=True)
    return Pipeline(stages=[features, LogisticRegression(regParam=0.02, maxIter=50)]).fit(rows)


def filter_urls(pages: DataFrame, model: PipelineModel, rules: dict[str, str], url: str = "url", keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Judge every row: the columns ``keep``, host, path, rule, verdict and score.

    The verdict is that of the longest fitting rule; without one, ``block`` if the model
    finds that at least as likely as not (``score``), else ``allow``. URLs without host
    and path are judged by the model like all others.
    """
    host, path = url_parts(F.col(url))
    rows = pages.select(F.struct(*keep).alias("own"), host.alias("host"), path.alias("path"))
    rows = with_ngrams(rows.withColumn("best", matching_rule(F.col("host"), F.col("path"), rules)))
    score = vector_to_array("probability")[1]
    return model.transform(rows).select(
        "own.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.when(score >= 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"), score.alias("score")
    )
