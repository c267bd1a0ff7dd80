"""URL filter: host and path rules, and gradient-boosted trees for all URLs without a rule."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.store import stored
from beatline.operators.joins import sized_broadcast

#: (verdict, host, path): a rule covers its host and all subdomains where the path begins with its path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

FEATURES = ["url_length", "path_depth", "digit_ratio", "entropy", "parameters", "suffix_pages", "suffix_length"]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """struct(rule, verdict) of the longest rule that covers a URL, or null.

    The rules become one expression, so their list is meant to be short.
    """
    longest = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))) for verdict, h, p in longest]
    return F.coalesce(*fits, F.lit(None))


def entropy(text: Column) -> Column:
    """Bits per character of a text's own character distribution; 0 for the empty text."""
    size = F.length(text)
    shares = F.transform(F.array_distinct(F.split(text, "")),
                         lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.when(size == 0, 0.0).otherwise(
        F.aggregate(shares, F.lit(0.0), lambda s, p: s - F.when(p > 0, p * F.log2(p)).otherwise(0.0)))


def with_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with the lexical features and the statistics of each host's last two labels."""
    suffix = F.element_at(F.split("host", r"\.(?=[^.]*\.[^.]*$)"), -1)
    size = F.length("url")
    lexical = urls.withColumns({
        "_suffix": suffix,
        "url_length": size.cast("double"),
        "path_depth": F.length(F.regexp_replace("path", "[^/]", "")).cast("double"),
        "digit_ratio": F.when(size == 0, 0.0).otherwise(F.length(F.regexp_replace("url", "[^0-9]", "")) / size),
        "entropy": entropy(F.col("url")),
        "parameters": F.length(F.regexp_replace(F.regexp_extract("url", r"(?s)\?([^#]*)", 1), "[^=]", "")).cast("double"),
    })
    suffixes = (urls.groupBy(suffix.alias("_suffix"))
                .agg(F.log1p(F.count(F.lit(1))).alias("suffix_pages"),
                     F.avg(F.length("url")).alias("suffix_length")))
    return lexical.join(sized_broadcast(suffixes), "_suffix").drop("_suffix")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, most_labelled: int = 20_000,
               trees: int = 20) -> DataFrame:
    """(page_id, host, path, rule, verdict) per row of ``pages`` (page_id, url).

    URLs that a rule covers take its verdict, ``allow`` or ``block``. They are
    also the labelled examples, at most ``most_labelled`` chosen by hash, from
    which boosted trees learn to judge all others. If all examples have one
    verdict, the others get it too; without examples they are allowed. A null
    URL counts as empty. Other columns are not read; an empty table gives no rows.
    """
    urls = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    urls = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ruled = with_features(urls.withColumn("_rule", rule_for(F.col("host"), F.col("path"), RULES if rules is None else rules)))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(ruled)
    label = (F.col("_rule.verdict") == "block").cast("double").alias("label")
    sample = stored(ruled.where("_rule is not null").select("url", label, *FEATURES)
                    .orderBy(F.xxhash64("url"), "url").limit(most_labelled), "labelled-urls")
    labels = [r["label"] for r in sample.select("label").distinct().collect()]
    if len(labels) == 2:
        examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample)
        model = GBTClassifier(maxIter=trees, maxDepth=4, seed=7).fit(examples.select("features", "label"))
        judged = model.setPredictionCol("_block").setProbabilityCol("_chance").setRawPredictionCol("_raw").transform(vectors)
    else:
        judged = vectors.withColumn("_block", F.lit(labels[0] if labels else 0.0))
    learnt = F.when(F.col("_block") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "_rule.rule", F.coalesce("_rule.verdict", learnt).alias("verdict"))
