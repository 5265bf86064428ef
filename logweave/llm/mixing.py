"""Reweighting documents so that the corpus has wanted shares of each domain.

A document can belong to several domains in part.  A classifier learnt from
labelled documents estimates these parts, and least squares finds rates, near
one and never negative, at which repeating the documents gives each domain
its target number of tokens.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.words import stored
from logweave.session import table_path

SAMPLE_ROWS = 10_000
VOCABULARY = 4_096
SHARPNESS = 30.0
STEPS = 40
TOLERANCE = 1e-4
#: Wanted shares of tokens by language.
LANGUAGE_SHARES = {"en": 0.64, "de": 0.12, "es": 0.12, "fr": 0.12}


def _words(text: str = "text") -> Column:
    """Words in lower case, without digits and ASCII punctuation."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x60\x7B-\x7F]+")


def domain_weights(labelled: DataFrame, domains: list[str], sample_rows: int, vocabulary: int) -> DataFrame:
    """For each of the commonest words, its log likelihood in every domain.

    ``labelled`` has ``text`` and ``domain``.  At most about ``sample_rows`` of
    its rows, chosen by a hash, are counted, and at most ``vocabulary`` words
    returned, as ``word`` and ``weights`` (in order of ``domains``, centred on
    zero so that unknown words say nothing).
    """
    share = min(1.0, sample_rows / max(1, labelled.count()))
    rows = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    counts = rows.select("domain", F.explode(_words()).alias("word")).where("word <> ''").groupBy("word").agg(
        F.count("*").alias("n"), *(F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)))
    top = stored(counts.orderBy(F.desc("n"), "word").limit(vocabulary), "domain-words")
    sums = top.agg(*(F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in range(len(domains)))).first()
    logs = [F.log((F.col(f"n{i}") + 0.5) / (total + 0.5 * vocabulary)) for i, total in enumerate(sums)]
    centre = sum(logs[1:], logs[0]) / len(logs)
    return top.select("word", *((x - centre).alias(f"w{i}") for i, x in enumerate(logs)))


def domain_posteriors(docs: DataFrame, weights: DataFrame, size: int, sharpness: float) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the chances ``p0``, ``p1``... that a document is of each domain.

    The evidence of its words is averaged, so a text in two languages
    belongs to both in part.  Texts without known words belong to all alike.
    """
    counted = docs.select("doc_id", F.explode(_words()).alias("word")) \
        .join(F.broadcast(weights), "word", "left").groupBy("doc_id") \
        .agg(F.count_if(F.col("word") != "").alias("n_tokens"), F.count("w0").alias("known"),
             *(F.coalesce(F.sum(f"w{i}"), F.lit(0.0)).alias(f"s{i}") for i in range(size)))
    scores = [F.exp(F.lit(sharpness) * F.col(f"s{i}") / F.greatest("known", F.lit(10))) for i in range(size)]
    total = sum(scores[1:], scores[0])
    return counted.select("doc_id", "n_tokens", *((s / total).alias(f"p{i}") for i, s in enumerate(scores)))


def fit_rates(members: DataFrame, targets: list[float], steps: int = STEPS, tolerance: float = TOLERANCE) -> DataFrame:
    """Nonnegative rates at which the expected tokens of each domain match ``targets``.

    Minimises the squared misses, each relative to its domain's present tokens,
    by projected gradient steps from a rate of one.  A step needs one sum per
    domain over all documents and only these sums reach the driver; a document's
    rate follows from the steps so far and its own chances.
    """
    size = len(targets)
    present = members.agg(*(F.coalesce(F.sum(F.col("n_tokens") * F.col(f"p{i}")), F.lit(0.0)) for i in range(size))).first()
    known = [max(x, 1.0) for x in present]
    rate = F.lit(1.0)
    rated = members.withColumn("rate", rate)
    sums = list(present)
    for step in range(steps):
        misses = [(s - t) / k for s, t, k in zip(sums, targets, known)]
        if max(map(abs, misses)) < tolerance:
            break
        change = sum((F.col(f"p{i}") * m for i, m in enumerate(misses)), F.lit(0.0))
        rated = rated.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - change))
        if step % 8 == 7:
            rated = stored(rated, "document-rates")
        sums = rated.agg(*(F.coalesce(F.sum(F.col("rate") * F.col("n_tokens") * F.col(f"p{i}")), F.lit(0.0))
                           for i in range(size))).first()
    return rated


def mix_documents(docs: DataFrame, labelled: DataFrame, shares: dict[str, float], sample_rows: int = SAMPLE_ROWS,
                  vocabulary: int = VOCABULARY, sharpness: float = SHARPNESS) -> DataFrame:
    """A repetition rate for every document, so that domains get their ``shares`` of all tokens.

    ``labelled`` has the ``text`` and ``domain`` of some documents; rows with
    other domains or nulls are left out.  The corpus grows just as much as lets
    the most abundant domain keep all its tokens.  Returns ``doc_id``,
    ``n_tokens``, the chances of each domain (``p_`` and its name) and ``rate``.
    Texts without words get the mean of all domains' rates; rows that share a
    ``doc_id`` are rated as one.
    """
    domains = sorted(shares)
    weights = domain_weights(labelled.where(F.col("domain").isin(domains) & F.col("text").isNotNull()), domains,
                             sample_rows, vocabulary)
    members = stored(domain_posteriors(docs, weights, len(domains), sharpness), "document-domains")
    present = members.agg(*(F.coalesce(F.sum(F.col("n_tokens") * F.col(f"p{i}")), F.lit(0.0))
                            for i in range(len(domains)))).first()
    whole = math.fsum(shares.values())
    budget = max(tokens * whole / shares[d] for d, tokens in zip(domains, present))
    rated = fit_rates(members, [budget * shares[d] / whole for d in domains])
    return rated.select("doc_id", "n_tokens", *(F.col(f"p{i}").alias(f"p_{d}") for i, d in enumerate(domains)), "rate")


def repeat_by_rate(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with every row as often as its rate says.

    The whole part of a rate is certain; the rest is the chance of one more
    copy, drawn from a hash of ``doc_id`` so that reruns agree.  Rows with a
    null ``doc_id`` stay as they are.
    """
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    copies = rates.select("doc_id", F.floor(F.round("rate", 6) + draw).cast("int").alias("_copies"))
    return docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))) \
        .select(*docs.columns).unionByName(docs.where("doc_id is null"))


def labelled_languages(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of annotated documents with their language as the domain."""
    return documents.join(labels.select("doc_id"), "doc_id", "left_semi").select("text", F.col("lang").alias("domain"))


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates of all documents that bring their languages to the wanted shares."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return mix_documents(docs.select("doc_id", "text"), labelled_languages(docs, labels), LANGUAGE_SHARES)
