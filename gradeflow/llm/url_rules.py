"""URL filtering by a curated list and by rules mined from labelled URLs.

Whoever runs a crawl knows some hosts and folders to block or allow. For all
other URLs, frequent-pattern mining finds combinations of host and path tokens
under which labelled pages are mostly bad.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm.storage import stored
from gradeflow.session import table_path

#: Verdict for a host with its subdomains and the paths that start as given; the longest that fits decides.
CURATED = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: A mined rule must fit this share of all labelled URLs, this many bad ones, and be right this often.
LEAST_SUPPORT = 0.001
FEWEST_URLS = 20
LEAST_CONFIDENCE = 0.8
#: All combinations are listed while no URL has more common tokens than this. Longer
#: paths would make exponentially many, so only those that no shorter one covers are then.
LISTED_TOKENS = 10
#: Stands for "bad" among a URL's tokens; no token contains a blank.
_BAD = "is bad"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty for null or without ``://``."""
    start = F.locate("://", url)
    rest = F.coalesce(F.when(start > 0, F.substr(url, start + 3)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def curated_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest fitting rule as a struct of ``length``, ``rule`` and ``verdict``; null if none fits."""
    fitting = []
    for rule, verdict in rules.items():
        domain, _, folder = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{folder}")
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting.append(F.when(fits, found))
    return F.array_max(F.array(*fitting))


def url_tokens(host: Column, path: Column) -> Column:
    """The different host labels (``.label``) and words of the path (``/word``)."""
    labels = F.transform(F.split(host, r"\."), lambda label: F.concat(F.lit("."), label))
    words = F.transform(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda word: F.concat(F.lit("/"), word))
    return F.filter(F.array_distinct(F.concat(labels, words)), lambda token: (F.length(token) > 1) & ~F.contains(token, F.lit(" ")))


def shortest_combinations(baskets: DataFrame, fewest: float) -> DataFrame:
    """Frequent confident combinations of ``tokens`` without a smaller one among them.

    Every URL that any frequent confident combination fits is fitted by one of
    these. Combinations grow by one token at a time. One that is confident grows no
    further, nor does one that fits the same URLs as a part of it: whatever it
    could grow to is as confident without the token that makes no difference.
    """
    rows = baskets.count()
    alike = baskets.groupBy(F.array_sort("tokens").alias("tokens")).agg(F.count("*").alias("urls"), F.count_if("bad").alias("bad_urls"))
    held = stored(alike, "url-combinations").select("*", F.explode("tokens").alias("token")).withColumn("chosen", F.array("token"))
    parts = baskets.sparkSession.createDataFrame([([], rows)], "part array<string>, part_urls long")
    found = []
    while True:
        counted = held.groupBy("chosen").agg(F.sum("urls").alias("urls"), F.sum("bad_urls").alias("bad_urls")).where(F.col("bad_urls") >= fewest)
        grown = (
            counted.select("*", F.explode("chosen").alias("token"))
            .withColumn("part", F.filter("chosen", lambda token: token != F.col("token")))
            .join(parts, "part")
            .groupBy("chosen", "urls", "bad_urls")
            .agg(F.count("*").alias("parts"), F.min("part_urls").alias("part_urls"))
            .where(F.col("parts") == F.size("chosen"))
            .withColumn("confidence", F.col("bad_urls") / F.col("urls"))
        )
        grown = stored(grown, "url-combinations")
        sure = F.col("confidence") >= LEAST_CONFIDENCE
        found.append(grown.where(sure).select(F.col("chosen").alias("tokens"), "confidence", (F.col("bad_urls") / rows).alias("support")))
        unsure = grown.where(~sure & (F.col("urls") < F.col("part_urls")))
        if unsure.isEmpty():
            return reduce(DataFrame.union, found)
        parts = unsure.select(F.col("chosen").alias("part"), F.col("urls").alias("part_urls"))
        held = (
            held.join(unsure.select("chosen"), "chosen")
            .withColumn("token", F.explode(F.filter("tokens", lambda token: token > F.element_at("chosen", -1))))
            .withColumn("chosen", F.array_append("chosen", F.col("token")))
        )
        held = stored(held, "url-combinations")


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Token combinations that mark bad URLs, from rows of ``url`` and boolean ``bad``.

    Returns ``tokens``, their least common one as ``anchor``, ``confidence`` and
    ``support``. Rows without a label or token are ignored. If a URL has more than
    ``LISTED_TOKENS`` common tokens, combinations that hold a smaller one of the
    result are left out; the others fit the same URLs.
    """
    urls = stored(
        labelled.where("bad is not null").select(url_tokens(*url_parts(F.col("url"))).alias("tokens"), "bad").where("size(tokens) > 0"),
        "labelled-urls",
    )
    total = urls.count()
    fewest = max(FEWEST_URLS, LEAST_SUPPORT * total)
    common = stored(
        urls.select(F.explode("tokens").alias("token"), "bad")
        .groupBy("token")
        .agg(F.count("*").alias("urls"), F.count_if("bad").alias("bad_urls"))
        .where(F.col("bad_urls") >= fewest),
        "url-tokens",
    )
    baskets = (
        urls.withColumn("row", F.monotonically_increasing_id())
        .select("row", "bad", F.explode("tokens").alias("token"))
        .join(common, "token")
        .groupBy("row", "bad")
        .agg(F.collect_list("token").alias("tokens"))
    )
    baskets = stored(baskets, "url-baskets")
    if baskets.where(F.size("tokens") > LISTED_TOKENS).isEmpty():
        # Support counts against the rows mined, which are those with a common token.
        support = min(1.0, fewest / max(baskets.count(), 1))
        items = baskets.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(_BAD))).otherwise(F.col("tokens")).alias("items"))
        found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=LEAST_CONFIDENCE).fit(items).associationRules
        found = found.where(F.col("consequent")[0] == _BAD).select(F.col("antecedent").alias("tokens"), "confidence", "support")
    else:
        found = shortest_combinations(baskets, fewest)
    rules = stored(found, "url-rules")
    anchors = (
        rules.select("tokens", F.explode("tokens").alias("token"))
        .join(common, "token")
        .groupBy("tokens")
        .agg(F.min_by("token", F.struct("urls", "token")).alias("anchor"))
    )
    return rules.join(anchors, "tokens")


def matching_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The different ``host`` and ``path`` pairs that hold all tokens of some rule.

    A URL meets only the rules whose anchor it holds.
    """
    indexed = rules.select("anchor", F.col("tokens").alias("needed"))
    return (
        urls.select("host", "path")
        .distinct()
        .withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
        .select("host", "path", "tokens", F.explode("tokens").alias("anchor"))
        .join(indexed, "anchor")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .select("host", "path")
        .distinct()
    )


def judge_urls(pages: DataFrame, labelled: DataFrame, curated: dict[str, str] = CURATED) -> DataFrame:
    """Every page's host, path, curated ``rule`` and ``verdict``, block or allow.

    ``pages`` needs ``page_id`` and ``url``, ``labelled`` ``url`` and boolean
    ``bad``; other columns are ignored. One row comes back per page, repeated
    ones too. A null URL or one without ``://`` has no tokens and is allowed, and
    so is every URL that neither a curated nor a mined rule fits. Without labels
    only curated rules block. URLs are taken whole, however long.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.withColumn("curated", curated_rule(F.col("host"), F.col("path"), curated))
    blocked = stored(matching_urls(judged.where("curated is null"), mine_rules(labelled)), "blocked-urls")
    return judged.join(blocked.withColumn("mined", F.lit("block")), ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("curated.rule").alias("rule"), F.coalesce("curated.verdict", "mined", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged. A page is bad if the label with its id says toxic or of low quality."""
    pages, labels = (spark.read.parquet(table_path(folder, name)) for name in ("pages", "labels"))
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    return judge_urls(pages, pages.join(labels, F.col("page_id") == F.col("doc_id")).select("url", bad.alias("bad")))
