"""URL filtering by a list of rules, and by rules mined from labelled addresses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwtally.llm.tables import saved

ALLOW, BLOCK = "allow", "block"
# Verdict and rule: a host with all its subdomains, then how the path starts.
RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9
# Fewer labelled addresses than this are chance.
MIN_ADDRESSES = 20
# Words that a rule combines at most.
MOST_COMBINED = 3


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://`` or for null."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, upper, upper.lower()), path


def listed_rule(rules: Iterable[tuple[str, str]], host: str = "host", path: str = "path") -> Column:
    """``rule, verdict`` of the longest rule that fits a host and a path; null when none does."""
    found = F
    for verdict, rule in sorted(rules, key=lambda r: len(r[1]), reverse=True):
        domain, slash, start = rule.partition("/")
        fits = (F.col(host) == domain) | F.endswith(F.col(host), F.lit("." + domain))
        chosen = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        found = found.when(fits & F.startswith(F.col(path), F.lit(slash + start)), chosen)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if found is F else found


def url_tokens(url: str) -> Column:
    """The distinct words of an address in lower case, sorted; numbers and the scheme are left out."""
    after_scheme = F.regexp_replace(F.lower(url), r"(?s)^.*?://", "")
    words = F.regexp_extract_all(after_scheme, F.lit(r"\p{L}[\p{L}\p{M}\p{N}_]*"), F.lit(0))
    return F.array_sort(F.array_distinct(F.coalesce(words, F.array().cast("array<string>"))))


def tokens_together(known: DataFrame, min_rows: int) -> DataFrame:
    """``token, same``: the first of each group of tokens that occur in exactly the same rows, and the group.

    ``same`` holds ``freq, token``. Groups in fewer than ``min_rows`` rows are left out.
    """
    marks = [F.xxhash64(F.lit(i), "tokens").cast("decimal(38,0)").alias(f"mark{i}") for i in range(2)]
    places = known.select(F.explode("tokens").alias("token"), *marks).groupBy("token")
    found = places.agg(F.count("*").alias("freq"), F.sum("mark0").alias("mark0"), F.sum("mark1").alias("mark1"))
    return found.where(F.col("freq") >= min_rows).groupBy("freq", "mark0", "mark1").agg(
        F.min("token").alias("token"), F.collect_list(F.struct("freq", "token")).alias("same")
    ).select("token", "same")


def mine_rules(
    labelled: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_addresses: int = MIN_ADDRESSES,
) -> DataFrame:
    """``tokens, verdict, confidence, support, indexed_by``: token combinations that foretell a verdict.

    ``labelled`` holds ``tokens, verdict``. FP-growth finds the combinations
    that at least ``min_support`` of the rows, and ``min_addresses``, share
    with one verdict, and those are kept where at least ``min_confidence`` of the rows with these tokens
    have it. A rule goes when leaving out one of its tokens loses no
    confidence. ``indexed_by`` is the rule's rarest token. Rows without tokens
    teach nothing, and an empty table gives no rules.

    All tokens of an address count. Those that only ever occur together are
    mined as one, since no combination of them says more than a single one, and
    each then gets the rules of all. Long addresses that share a template so
    don't multiply the combinations.
    """
    known = saved(labelled.where("verdict is not null and size(tokens) > 0").select("tokens", "verdict"), "labelled-addresses")
    rows = known.count()
    if rows < max(1, min_addresses):
        return labelled.sparkSession.createDataFrame(
            [], "tokens array<string>, verdict string, confidence double, support double, indexed_by string"
        )
    min_support = max(min_support, min_addresses / rows)
    together = saved(tokens_together(known, int(min_support * rows)), "tokens-together")
    # Few tokens are this frequent: at most those of an average address divided by min_support.
    frequent = together.agg(F.collect_list("token").alias("frequent"))
    items = F.array_append(F.array_intersect("tokens", "frequent"), F.concat(F.lit("="), "verdict"))
    baskets = saved(known.crossJoin(F.broadcast(frequent)).select(items.alias("items")), "address-items")
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = saved(
        model.associationRules.where(F.startswith(F.get("consequent", F.lit(0)), F.lit("=")))
        .where(F.size("antecedent") <= MOST_COMBINED)
        .select(
            F.array_sort("antecedent").alias("tokens"),
            F.substring(F.get("consequent", F.lit(0)), 2, 100).alias("verdict"),
            "confidence",
            "support",
        ),
        "mined-rules",
    )
    shorter = rules.select("tokens", "verdict", F.col("confidence").alias("shorter_confidence"))
    needless = (
        rules.select(F.col("tokens").alias("rule"), "verdict", "confidence", F.explode("tokens").alias("without"))
        .withColumn("tokens", F.array_remove("rule", F.col("without")))
        .join(shorter, ["tokens", "verdict"])
        .where("shorter_confidence >= confidence")
        .select(F.col("rule").alias("tokens"), "verdict")
    )
    every_choice = F.aggregate(
        "groups",
        F.array(F.array().cast("array<struct<freq:bigint,token:string>>")),
        lambda chosen, group: F.flatten(F.transform(chosen, lambda x: F.transform(group, lambda t: F.array_append(x, t)))),
    )
    indexed = (
        rules.join(needless, ["tokens", "verdict"], "left_anti")
        .withColumn("token", F.explode("tokens"))
        .join(together, "token")
        .groupBy("tokens", "verdict", "confidence", "support")
        .agg(F.collect_list("same").alias("groups"))
        .select("verdict", "confidence", "support", F.explode(every_choice).alias("chosen"))
        .select(
            F.array_sort("chosen.token").alias("tokens"),
            "verdict",
            "confidence",
            "support",
            F.array_min("chosen")["token"].alias("indexed_by"),
        )
    )
    return saved(indexed, "rule-index")


def apply_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``tokens, mined, mined_rule`` for every distinct ``tokens`` that a mined rule fits.

    Each set of tokens looks up the rules filed under its tokens. Of several
    that fit, the most confident counts, then the one with more support, then
    the first in order.
    """
    index = rules.select(F.col("tokens").alias("needed"), "verdict", "confidence", "support", "indexed_by")
    return (
        addresses.select("tokens")
        .distinct()
        .withColumn("indexed_by", F.explode("tokens"))
        .join(index, "indexed_by")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.min(F.struct(-F.col("confidence"), -F.col("support"), "needed", "verdict")).alias("best"))
        .select("tokens", F.col("best.verdict").alias("mined"), F.col("best.needed").alias("mined_rule"))
    )


def filter_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Iterable[tuple[str, str]] = RULES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, mined_rule`` for every row of ``page_id, url``.

    ``rules`` decide first, the longest that fits. ``labelled`` (``url,
    verdict``) teaches further rules, combinations of words that foretell a
    verdict; these judge the addresses that no listed rule fits, and
    ``mined_rule`` names the words. Addresses that nothing speaks against are
    allowed.

    A null address, or one without ``://``, has an empty host and path, so no
    listed rule fits it. Null labels teach nothing. Repeated rows each get a
    verdict, an empty table gives no rows, and other columns are ignored.
    """
    host, path = host_and_path("url")
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), url_tokens("url").alias("tokens"))
    judged = judged.withColumn("listed", listed_rule(rules))
    learned = mine_rules(labelled.select(url_tokens("url").alias("tokens"), "verdict"), min_support, min_confidence)
    mined = apply_rules(judged.where("listed is null"), learned)
    # Addresses that are decided already spread over all tasks by their page; no mined rule has a number for a word.
    open_tokens = F.when(F.col("listed").isNull(), F.col("tokens")).otherwise(F.array(F.col("page_id").cast("string")))
    return (
        judged.withColumn("tokens", open_tokens)
        .join(mined, "tokens", "left")
        .select(
            "page_id",
            "host",
            "path",
            "listed.rule",
            F.coalesce("listed.verdict", "mined", F.lit(ALLOW)).alias("verdict"),
            "mined_rule",
        )
    )
