"""Mix documents to target domain weights by soft membership.

A naive Bayes classifier, trained on a bounded sample of a labelled table,
gives every document its posterior for each domain.  Projected-gradient least
squares then fits one rate for each document so that the expected tokens of
every domain reach its target.  Steps are scaled by how much the domains
overlap, so a few suffice.  Only sums for each domain and each pair of domains
reach the driver; the rates stay a column expression over a small table.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from liftpulse.llm.store import saved

TRAINING_ROWS = 4000
MOST_RATE = 4.0


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], features: int = 4096,
                      training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``(doc_id, tokens, posteriors)``, one row per row of ``docs``.

    ``labelled`` holds ``(doc_id, domain)``; at most ``training_rows`` of its
    rows, picked by a hash, train the classifier.  Labels outside ``domains``
    and NULL labels are ignored.  With no usable label every domain is equally
    likely.  A text without words has 0 tokens and the prior's posteriors.
    """
    index = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("double") - 1
    chosen = (labelled.where(F.col("domain").isin(domains)).select("doc_id", index.alias("label"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=features)
    bags = hashed.transform(docs.select("doc_id", words.alias("words")))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    training = saved(hashed.transform(sample.select("label", words.alias("words"))).select("label", "features"),
                     "domain-training")
    tokens = F.size("words").cast("long").alias("tokens")
    if training.isEmpty():
        even = F.array(*[F.lit(1.0 / len(domains))] * len(domains))
        return bags.select("doc_id", tokens, even.alias("posteriors"))
    model = NaiveBayes(smoothing=0.1).fit(training)
    known = F.array_append(vector_to_array("probability"), F.lit(0.0))
    seen = model.numClasses  # classes after the last one in the sample have no posterior
    return model.transform(bags).select("doc_id", tokens, F.array(
        *(F.get(known, F.lit(min(k, seen))) for k in range(len(domains)))).alias("posteriors"))


def fit_rates(members: DataFrame, targets: list[float], least_rate: float = 0.0, most_rate: float = MOST_RATE,
              rounds: int = 12, tolerance: float = 1e-4) -> DataFrame:
    """``members`` with ``rate``: how often each document should appear.

    Minimises the squared gap between expected domain tokens and their targets
    over rates between ``least_rate`` and ``most_rate``, so a domain with few
    tokens may stay below its target but isn't repeated without end.  All
    tokens together stay as many as they are.  With a least rate above 0 they
    are instead as few as let no domain shrink below it.  Domains without
    tokens have no target.
    """
    domains = range(len(targets))
    parts = [F.get("posteriors", F.lit(k)) for k in domains]
    pairs = [(j, k) for j in domains for k in domains if j <= k]

    def totals(rate: Column) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain, and how they answer to steps of rates within the bounds."""
        free = F.col("tokens") * ((F.col("_rate") > least_rate) & (F.col("_rate") < most_rate)).cast("int")
        row = members.withColumn("_rate", rate).agg(
            *(F.sum(F.col("tokens") * p * F.col("_rate")) for p in parts), *(F.sum(free * parts[j] * parts[k]) for j, k in pairs)).first()
        sums = np.array([x or 0.0 for x in row], dtype=float)
        overlap = np.zeros((len(targets), len(targets)))
        for (j, k), value in zip(pairs, sums[len(targets):]):
            overlap[j, k] = overlap[k, j] = value
        return sums[:len(targets)], overlap

    rate = F.lit(float(min(max(1.0, least_rate), most_rate)))
    now, overlap = totals(rate)
    weights = np.where(now > 0, targets, 0.0)
    if not weights.sum():
        return members.withColumn("rate", rate)
    weights /= weights.sum()
    total = now.sum()
    if least_rate > 0:
        total = min(most_rate * total, max(least_rate * s / w for s, w in zip(now, weights) if w))
    scale, best = now.sum(), (np.inf, rate)
    for _ in range(rounds):
        gaps = weights * total - now
        best = min(best, (float(np.abs(gaps).max()), rate), key=lambda b: b[0])
        if best[0] < tolerance * scale:
            break
        step = np.linalg.solve(overlap + np.eye(len(gaps)) * scale * 1e-3, gaps)
        moved = rate + reduce(add, (p * F.lit(float(s)) for p, s in zip(parts, step)))
        rate = F.greatest(F.lit(float(least_rate)), F.least(F.lit(float(most_rate)), moved))
        now, overlap = totals(rate)
    return members.withColumn("rate", best[1])


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
                   least_rate: float = 0.0, most_rate: float = MOST_RATE) -> DataFrame:
    """``(doc_id, tokens, posteriors, rate, copies)``, one row per row of ``docs``.

    ``copies`` rounds ``rate`` up or down by a hash of the ``doc_id``, so that
    the copies of many documents add up to their rates.
    """
    domains = sorted(targets)
    members = saved(domain_posteriors(docs, labelled, domains), "domain-members")
    rated = fit_rates(members, [targets[d] for d in domains], least_rate, most_rate)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return rated.withColumn("copies", (F.floor("rate") + (draw < F.col("rate") % 1).cast("int")).cast("int"))
