"""URL filtering: host and path rules first, a learned judgement for the rest.

The rules of a policy list decide the URLs they fit.  Those URLs are also the
labelled examples from which gradient-boosted trees learn to judge the others
by lexical features: lengths, depth, digit ratio, entropy, parameter counts
and how often URLs with the same host suffix are blocked.  Features are SQL
expressions and the trees are Spark ML's, so nothing runs in Python.
"""

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled URLs that the trees are fitted on at most, chosen by hash; rules and judgements cover every row.
MAX_TRAINING_ROWS = 20_000

#: Host suffixes share this many statistics, so their table has a fixed size.
SUFFIX_BUCKETS = 1024

FEATURES = ["url_length", "host_length", "path_length", "depth", "host_parts", "digit_ratio", "hyphens", "entropy", "parameters", "has_fragment", "is_https", "top_blocked", "suffix_blocked"]

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule (``host/path``) that fits the URL, or null.

    A rule fits its host and all subdomains of it when the path starts with
    the rule's path.  Meant for short policy lists.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        on_host = (host == rule_host) | host.endswith("." + rule_host)
        fits = F.when(on_host & path.startswith(slash + rule_path), F.lit(rule)).otherwise(fits)
    return fits


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    n = F.greatest(F.length(text), F.lit(1))
    counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: (F.length(text) - F.length(F.replace(text, c))) / n)
    return F.aggregate(F.filter(counts, lambda p: p > 0), F.lit(0.0), lambda total, p: total - p * F.log2(p))


def _suffix_bucket(host: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.substring_index(host, ".", -parts)), F.lit(SUFFIX_BUCKETS)).cast("int")


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features of ``_url``, ``host`` and ``path``."""
    url = F.coalesce("_url", F.lit(""))
    return urls.withColumns(
        {
            "url_length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "path_length": F.length("path").cast("double"),
            "depth": _count(F.col("path"), "/[^/]"),
            "host_parts": _count(F.col("host"), "[^.]+"),
            "digit_ratio": _count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
            "hyphens": _count(F.col("host"), "-"),
            "entropy": F.coalesce(_entropy(url), F.lit(0.0)),
            "parameters": _count(url, "[?&][^=&#]+="),
            "has_fragment": url.contains("#").cast("double"),
            "is_https": url.startswith("https:").cast("double"),
            "_top": _suffix_bucket(F.col("host"), 1),
            "_suffix": _suffix_bucket(F.col("host"), 2),
        }
    )


def _with_block_rates(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add how often labelled URLs of the same host suffix are blocked (one half where none are)."""
    for bucket, rate in (("_top", "top_blocked"), ("_suffix", "suffix_blocked")):
        rates = labelled.groupBy(bucket).agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias(rate))
        urls = urls.join(F.broadcast(rates), bucket, "left").fillna(0.5, rate)  # at most SUFFIX_BUCKETS rows
    return urls


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL: (id, host, path, rule, verdict, predicted_block).

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  ``predicted_block``
    (1 or 0) is the trees' judgement, given for all rows and decisive where no
    rule fits.  A null URL, or one without ``://``, has an empty host and path
    and is judged like any other; repeated rows and null ids give a row each.
    Where the rules label no URL, or all of them alike, the trees have nothing
    to tell apart and ``predicted_block`` is the verdict of the examples, or 0
    without any.
    """
    urls = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url")).withColumns({"host": url_host(F.col("_url")), "path": url_path(F.col("_url"))})
    urls = urls.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    blocked = [r for r, verdict in rules.items() if verdict == "block"]
    urls = lexical_features(urls).withColumn("label", F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocked).cast("double")))
    labelled = urls.where("label IS NOT NULL")
    n, n_blocked = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    share = min(1.0, MAX_TRAINING_ROWS / max(n, 1))
    examples = _with_block_rates(labelled.where(F.pmod(F.xxhash64("_url"), F.lit(1_000_000)) < int(1_000_000 * share)), labelled)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features", handleInvalid="keep")
    if 0 < n_blocked < n:
        trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=12, maxDepth=4, seed=7, predictionCol="_blocked")
        model = trees.fit(assembler.transform(examples).select("_features", "label"))
        judged = model.transform(assembler.transform(_with_block_rates(urls, labelled)))
    else:
        judged = urls.withColumn("_blocked", F.lit(n_blocked / max(n, 1)))
    decision = F.coalesce(F.col("label"), F.col("_blocked"))
    return judged.select(F.col("_id").alias(id_col), "host", "path", "rule", F.when(decision > 0.5, "block").otherwise("allow").alias("verdict"), F.col("_blocked").alias("predicted_block"))
