"""Allow or block web addresses by rules, and by a learned model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_LENGTHS = (3, 4, 5)
FEATURES = 1 << 16
LABELLED_ROWS = 20_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path, like ``example.net/en/``) that fits, or null.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = (host == rule_host) | host.endswith("." + rule_host)
        found = F.when(fits & path.startswith(slash + rest), rule).otherwise(found)
    return found


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of ``^host path$``; host and path are kept apart by a blank."""
    text = F.concat(F.lit("^"), host, F.lit(" "), path, F.lit("$"))

    def grams(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))

    return F.flatten(F.array(*map(grams, GRAM_LENGTHS)))


def filter_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, url_col: str = "url",
                labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Add ``host, path, rule, verdict`` (``allow`` or ``block``) to ``pages``.

    ``rules`` maps each rule to its verdict; the model decides the rest. It learns from
    ``labelled`` (columns ``url, verdict``), of which the ``labelled_rows`` distinct rows with
    the smallest hashes are used. Without that table, addresses that a rule decides are the
    labels. If only one verdict is known, the rest gets that one; if none, ``allow``. Null
    addresses and those without ``://`` have an empty host and path and are judged as such.
    Input columns with the added names are replaced.
    """
    url = F.col(url_col)
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(url), "path": url_path(url)})
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, verdict).otherwise(ruled)
    if labelled is None:
        known = judged.where("rule is not null").select("host", "path", ruled.alias("verdict"))
    else:
        known = labelled.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "verdict")
    known = (known.where("verdict in ('allow', 'block')").distinct()
             .orderBy(F.xxhash64("host", "path", "verdict"), "host", "path", "verdict").limit(labelled_rows)
             .select(_grams(F.col("host"), F.col("path")).alias("_grams"), (F.col("verdict") == "block").cast("double").alias("_label"))
             .persist())
    shares = known.agg(F.avg("_label")).first()[0]
    if shares in (None, 0.0, 1.0):
        known.unpersist()
        return judged.withColumn("verdict", F.coalesce(ruled, F.lit("block" if shares else "allow")))
    model = Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_block", probabilityCol="_p",
                           rawPredictionCol="_raw", regParam=0.001, maxIter=50, standardization=False),
    ]).fit(known)
    known.unpersist()
    scored = model.transform(judged.withColumn("_grams", _grams(F.col("host"), F.col("path"))))
    learned = F.when(F.col("_block") == 1, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce(ruled, learned)).drop("_grams", "_features", "_raw", "_p", "_block")
