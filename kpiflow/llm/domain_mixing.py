"""Mix documents so that domains reach target shares of all tokens, without a domain per document.

A naive Bayes classifier, trained on a labelled table, gives every document a probability for
each domain. Then each document gets a rate, the number of times it is to be used, such that
the expected tokens of all domains come as near to their targets as possible. This is a least
squares problem with one unknown per document; projected gradient steps solve it, each an
aggregation to one residual per domain.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.llm.components import cut_lineage

#: Word hashes that the classifier tells apart.
BUCKETS = 4_096
#: Words are far from independent: a text counts as at most so many of them.
EVIDENCE_WORDS = 50
#: Gradient steps at most. They end when no domain misses its target by more than this share of all
#: tokens, or when steps no longer lead anywhere: one takes less than this share off the squared error.
STEPS, TOLERANCE, GAIN = 200, 1e-4, 1e-4
#: Steps whose rates are one expression; then the rates are written, so that plans stay small.
STEPS_IN_PLAN = 8

#: Target shares of tokens by language.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def _word_buckets(texts: DataFrame, *kept: str) -> DataFrame:
    words = F.split(F.translate(F.lower(F.coalesce("text", F.lit(""))), "\t\n\r", "   "), " ")
    return (texts.select(*kept, F.explode(words).alias("word")).where("word <> ''")
            .select(*kept, F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).cast("int").alias("bucket")))


def domain_posteriors(documents: DataFrame, labelled: DataFrame, domains: list[str],
                      sample_rows: int = 20_000) -> DataFrame:
    """Tokens of each document and its probability for each of `domains` (columns p0, p1, ...).

    `labelled` has doc_id and domain; the classifier learns from at most `sample_rows` of its rows,
    picked by a hash of the id. Domains without labelled rows get their smoothed even share.
    """
    picked = (labelled.where(F.col("domain").isin(domains)).select("doc_id", "domain")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    counted = _word_buckets(sample, "domain").groupBy("domain", "bucket").count().collect()
    counts = np.full((len(domains), BUCKETS), 0.5)
    for domain, bucket, n in counted:
        counts[domains.index(domain), bucket] += n
    logs = np.log(counts / counts.sum(axis=1, keepdims=True))
    weights = documents.sparkSession.createDataFrame(
        [(i, *map(float, column)) for i, column in enumerate(logs.T)],
        "bucket int, " + ", ".join(f"w{k} double" for k in range(len(domains))))
    summed = (_word_buckets(documents, "doc_id").join(F.broadcast(weights), "bucket").groupBy("doc_id")
              .agg(F.count("*").alias("tokens"), *(F.sum(f"w{k}").alias(f"w{k}") for k in range(len(domains)))))
    scale = F.least(F.lit(1.0), F.lit(float(EVIDENCE_WORDS)) / F.col("tokens"))
    most = F.greatest(*(F.col(f"w{k}") for k in range(len(domains)))) if len(domains) > 1 else F.col("w0")
    odds = [F.exp((F.col(f"w{k}") - most) * scale) for k in range(len(domains))]
    return summed.select("doc_id", "tokens", *(o.alias(f"o{k}") for k, o in enumerate(odds))).select(
        "doc_id", "tokens", *((F.col(f"o{k}") / sum((F.col(f"o{j}") for j in range(len(domains))), F.lit(0.0))).alias(f"p{k}")
                              for k in range(len(domains))))


def fit_rates(posteriors: DataFrame, weights: list[float], least: float) -> DataFrame:
    """Add a rate to each document, which is `least` or more.

    Targets are the weights' shares of a total that suffices for every domain at rate 1, so that
    domains short of their share are repeated and the others are used as they are.

    Domains overlap where documents belong to several. Errors are measured by the inverse of the matrix of
    these overlaps: then a full gradient step never overshoots, and meets the targets at once unless
    rates come to their lower bound.
    """
    shares = [F.col(f"p{i}") for i in range(len(weights))]
    n, start = len(shares), max(1.0, least)
    first = posteriors.agg(*(F.sum(F.col("tokens") * p) for p in shares),
                           *(F.sum(F.col("tokens") * p * q) for p in shares for q in shares)).first()
    rated = posteriors.withColumn("rate", F.lit(start))
    have, overlap = np.array(first[:n], dtype=float) * start, np.array(first[n:], dtype=float).reshape(n, n)
    if not np.isfinite(have).all() or have.sum() <= 0:
        return rated
    share = np.array(weights) / sum(weights)
    target = share * max(h / s for h, s in zip(have, share) if s > 0)
    inverse = np.linalg.inv(overlap + np.eye(n) * overlap.trace() * 1e-6)
    missing = have - target
    for turn in range(1, STEPS + 1):
        if np.abs(missing).max() <= TOLERANCE * target.sum():
            break
        step = inverse @ missing
        rated = rated.withColumn("rate", F.greatest(
            F.lit(float(least)), F.col("rate") - sum((p * float(s) for p, s in zip(shares, step)), F.lit(0.0))))
        if turn % STEPS_IN_PLAN == 0:
            rated = cut_lineage(rated)
        sums = rated.agg(*(F.sum(F.col("rate") * F.col("tokens") * p) for p in shares)).first()
        before, missing = missing @ inverse @ missing, np.array(sums, dtype=float) - target
        if missing @ inverse @ missing > (1 - GAIN) * before:
            break
    return rated


def mix_domains(documents: DataFrame, labelled: DataFrame, weights: dict[str, float],
                least_rate: float = 0.0) -> DataFrame:
    """How often to use each document so that domains get their `weights` of all tokens.

    Returns per row: doc_id, tokens, domains (a map of probabilities), rate, and copies: the rate,
    rounded up or down by a hash of the id so that it holds on average. Texts without words
    have no domain and are used once. Ids must be unique; other columns are ignored; an empty
    table gives an empty result.
    """
    names = sorted(weights)
    posteriors = cut_lineage(domain_posteriors(documents, labelled, names))
    domains = F.create_map(*(x for k, n in enumerate(names) for x in (F.lit(n), F.col(f"p{k}"))))
    rated = (fit_rates(posteriors, [weights[n] for n in names], least_rate)
             .select("doc_id", "tokens", domains.alias("domains"), "rate"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return (documents.select("doc_id").join(rated, "doc_id", "left")
            .select("doc_id", F.coalesce("tokens", F.lit(0)).alias("tokens"), "domains",
                    F.coalesce("rate", F.lit(1.0)).alias("rate"))
            .withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int")))


def repeat_documents(documents: DataFrame, copies: DataFrame) -> DataFrame:
    """The documents, each as often as `copies` (doc_id, copies) says; those without an id once."""
    times = copies.select("doc_id", F.col("copies").alias("_times")).where("_times > 0")
    repeated = documents.join(times, "doc_id").withColumn("_times", F.explode(F.sequence(F.lit(1), "_times")))
    return repeated.select(*documents.columns).unionByName(documents.where("doc_id is null"))


def language_mix(spark, source_dir: str) -> DataFrame:
    """Rates of all documents for the target shares of languages."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mix_domains(documents, documents.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS, 1.0)
