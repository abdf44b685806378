"""URL filter: rules for hosts and paths first, then a logistic regression on hashed character n-grams."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_GRAM = 4
FEATURES = 1 << 14
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first "://" up to "/", "?", "#" or the end, A-Z in lower case; empty without "://"."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules ("host/path") that fits, else null.

    A rule fits its host and all subdomains where the path starts with the rule's path. All rules become
    one expression, so keep them to some hundreds. Of equally long rules the last by name wins.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    marked = F.concat(F.lit("^"), "host", F.lit("|"), "path", F.lit("$$"))
    urls = urls.withColumn("marked", marked)
    starts = F.sequence(F.lit(1), F.length("marked") - N_GRAM + 1)
    return urls.withColumn("grams", F.transform(starts, lambda i: F.col("marked").substr(i, F.lit(N_GRAM)))).drop("marked")


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """A model of a small table (url, blocked), blocked 0 or 1. Rows with a null are left out."""
    rows = labelled.dropna(subset=["url", "blocked"]).select(
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.col("blocked").cast("double").alias("label")
    )
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    regression = LogisticRegression(regParam=0.01, maxIter=50)
    return PipelineModel([hashing, regression.fit(hashing.transform(_grams(rows)))])


def filter_urls(pages: DataFrame, rules: dict[str, str], model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, blocked_score) for every page.

    `rules` gives "allow" or "block" for each rule. Where none fits, the model blocks urls that score
    `threshold` or more. A url that is null or has no "://" has an empty host and path and goes by the
    model like any other.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    scored = model.transform(_grams(parts)).withColumn("blocked_score", vector_to_array("probability")[1])
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("blocked_score") >= threshold, "block").otherwise("allow")
    for name, verdict in rules.items():
        own = F.when(F.col("rule") == name, verdict).otherwise(own)
    return scored.withColumn("rule", rule).select("page_id", "host", "path", "rule", own.alias("verdict"), "blocked_score")
