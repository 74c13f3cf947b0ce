"""Document rates that bring a corpus to target shares of its domains."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwtally.llm.tables import saved

DOMAINS = ("clean", "toxic", "poor")
TARGETS = {"clean": 0.98, "toxic": 0.01, "poor": 0.01}
FIT_ROWS = 10_000
TELLING_TERMS = 400
LEAST_DOCUMENTS = 5
# The fit ends when every domain is this close to its target, as a share of it,
# or when a step lowers the error by less than LEAST_GAIN of it.
CLOSE = 0.01
LEAST_GAIN = 0.001
# Rates are stored after this many steps, so that no pass repeats more than these.
STEPS_AT_ONCE = 10


def domain_number() -> Column:
    """Position in ``DOMAINS`` of a labelled row, null when it says nothing."""
    return F.when(F.col("quality") == 0, 2).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 0).cast("double")


def with_terms(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep``, ``n_tokens`` and ``terms``: what a text shows of its domain.

    Terms are the distinct words in lower case, the distinct runs of other
    signs, and how often words repeat, on a scale of halvings.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(F.lower(text), r"\s+"), "")
    signs = F.split(F.regexp_replace(text, r"[\p{L}\p{M}\p{N}\s]+", " "), " ")
    return (
        docs.select(*keep, words.alias("words"), F.array_distinct(signs).alias("signs"))
        .select(*keep, "signs", F.size("words").cast("long").alias("n_tokens"), F.array_distinct("words").alias("words"))
        .withColumn("repeats", F.floor(2 * F.log2((F.col("n_tokens") + 1) / (F.size("words") + 1))))
        .select(*keep, "n_tokens", F.concat("words", "signs", F.array(F.concat(F.lit("repeats "), "repeats"))).alias("terms"))
    )


def telling_terms(sample: DataFrame, most: int = TELLING_TERMS) -> list[str]:
    """The terms whose documents are spread over the labels least like all documents (chi-square)."""
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    total = sum(sizes.values())
    found = sample.select("label", F.explode("terms").alias("term")).groupBy("term")
    counts = found.agg(F.count("*").alias("n"), *(F.count_if(F.col("label") == k).alias(f"n{k:.0f}") for k in sizes))
    expected = {k: F.col("n") * F.lit(n / total) for k, n in sizes.items()}
    apart = reduce(Column.__add__, ((F.col(f"n{k:.0f}") - e) ** 2 / e for k, e in expected.items()))
    best = counts.where(F.col("n") >= LEAST_DOCUMENTS).orderBy(apart.desc(), "term").limit(most)
    return [r.term for r in best.select("term").collect()]


def domain_posteriors(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id, source, n_tokens, domains``: how likely each document belongs to each domain.

    A logistic regression learns from at most ``fit_rows`` labelled documents,
    drawn by a hash of the id, which ``TELLING_TERMS`` terms speak for which
    domain. ``n_tokens`` counts the words between white space. When the labels
    name fewer than two domains, every document belongs to the one named, or
    else to the first.
    """
    known = labels.select("doc_id", domain_number().alias("label")).where("label is not null")
    known = known.groupBy("doc_id").agg(F.min("label").alias("label"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    # The few rows drawn come from all over the table; together they fill a few files.
    sample = saved(with_terms(labelled, "label").hint("rebalance"), "labelled-terms")
    named = sorted(int(r.label) for r in sample.select("label").distinct().collect())
    members = with_terms(docs, "doc_id", "source")
    vocabulary = telling_terms(sample) if len(named) > 1 else []
    if not vocabulary:
        fixed = F.array(*(F.lit(float(i == (named or [0])[0])) for i in range(len(DOMAINS))))
        return members.select("doc_id", "source", "n_tokens", fixed.alias("domains"))
    told = F.array_intersect("terms", F.array(*map(F.lit, vocabulary)))
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="told", outputCol="features")
    learner = LogisticRegression(regParam=0.001, maxIter=50, family="multinomial")
    model = learner.fit(vectors.transform(sample.withColumn("told", told)).select("features", "label"))
    likely = vector_to_array("probability")
    domains = F.array(*(F.coalesce(F.get(likely, F.lit(i)), F.lit(0.0)) for i in range(len(DOMAINS))))
    placed = model.transform(vectors.transform(members.select("doc_id", "source", "n_tokens", told.alias("told"))))
    return placed.select("doc_id", "source", "n_tokens", domains.alias("domains"))


def rates_for_targets(members: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``members`` with ``rate``: how often to take each document so that domains reach ``targets``.

    Minimises the squared distance between the expected tokens of each domain
    and its target share of all tokens, over rates of zero or more, by
    projected gradient steps from a rate of 1. Distances count by the domain's
    share before mixing, so rare domains move as fast as common ones, and with
    this scale a full step never overshoots. Each step needs only the domains'
    sums, so a document's rate follows from its posteriors and the list of
    steps. Targets that the documents can't reach are approached until the
    error stops falling.
    """
    share = [targets.get(d, 0.0) / sum(targets.values()) for d in DOMAINS]
    total = members.agg(F.sum("n_tokens")).first()[0]
    members = members.withColumn("rate", F.lit(1.0))
    if not total:
        return members
    weight = F.col("n_tokens") / F.lit(float(total))
    steps: list[list[float]] = []
    before, error = None, math.inf
    while True:
        weighted = members.select("domains", (_rate(steps) * weight).alias("weight"))
        now = weighted.agg(*(F.sum(F.col("weight") * F.get("domains", F.lit(i))) for i in range(len(DOMAINS)))).first()
        before = before or now
        off = [(x - s) / c if c else 0.0 for x, s, c in zip(now, share, before)]
        last, error = error, sum(o * o * c for o, c in zip(off, before))
        met = all(abs(x - s) <= CLOSE * s for x, s, c in zip(now, share, before) if c)
        if met or error >= (1 - LEAST_GAIN) * last:
            return members.withColumn("rate", _rate(steps))
        steps.append(off)
        if len(steps) == STEPS_AT_ONCE:
            members, steps = saved(members.withColumn("rate", _rate(steps)), "document-rates"), []


def _rate(steps: list[list[float]]) -> Column:
    """A document's ``rate`` after ``steps``, each of which has one number for every domain."""
    if not steps:
        return F.col("rate")

    def after(rate: Column, step: Column) -> Column:
        moves = (F.get("domains", F.lit(i)) * F.get(step, F.lit(i)) for i in range(len(DOMAINS)))
        return F.greatest(F.lit(0.0), rate - reduce(Column.__add__, moves))

    return F.aggregate(F.array(*(F.array(*map(F.lit, s)) for s in steps)), F.col("rate"), after)


def mix_to_targets(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``doc_id, source, n_tokens, domains, rate`` for every document.

    ``labels`` (``doc_id, quality, toxic``) teaches a classifier that tells how
    likely each document is clean, toxic or of poor quality. ``rate`` says how
    often to take the document in training so that these domains make up
    ``targets`` of all tokens.

    Null texts count as empty and null labels as missing; sources may be null.
    Repeated rows each get a rate. An empty table gives no rows. Other columns
    are ignored.
    """
    return rates_for_targets(saved(domain_posteriors(docs, labels), "domain-posteriors"), targets)


def with_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``docs`` with the column ``rate`` of :func:`mix_to_targets`; a column of that name is replaced."""
    rates = mix_to_targets(docs, labels, targets).select("doc_id", "rate").dropDuplicates(["doc_id"])
    return docs.drop("rate").join(rates, "doc_id", "left").select(*(c for c in docs.columns if c != "rate"), "rate")
