"""Language identification that weighs a text against what is known about where it came from.

A character model gives the likelihood of the whole text in each language.
Bayes' rule adds the language that the source declares, the country suffix of
its address, and a prior for its host.  Host priors come from grouped sums over
the corpus and are smoothed in steps: a host with few documents leans on its
domain, and that on the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import prepare, read_table, saved, text_slices
from rivulet.llm.html_text import extracted

TRAINING_ROWS = 10_000         # documents of each declared language that the model is fitted on, about
UNKNOWN = "und"
GRAM_BUCKETS = 1 << 16
EVIDENCE_GRAMS = 200           # a long text counts as this many independent character triples
DECLARED_RIGHT = 0.9           # how often a declared language or a country suffix is right
SMOOTHING = 20.0               # documents' worth of the wider prior in a narrower one
UNKNOWN_PRIOR = 1e-3

# Languages by the country suffix of an address; other suffixes say nothing.
SUFFIX_LANGUAGES = {
    "at": "de", "au": "en", "br": "pt", "cn": "zh", "cz": "cs", "de": "de", "dk": "da", "es": "es",
    "fi": "fi", "fr": "fr", "gr": "el", "hu": "hu", "ie": "en", "it": "it", "jp": "ja", "kr": "ko",
    "mx": "es", "nl": "nl", "no": "no", "pl": "pl", "pt": "pt", "ro": "ro", "ru": "ru", "se": "sv",
    "tr": "tr", "ua": "uk", "uk": "en", "us": "en",
}

# Letters in lower case; bytes of other scripts as they are; all else is a space.
_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[ord("a"):ord("z") + 1] = _LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _grams(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of a text's character triples that hold a letter, in blocks."""
    for start in range(0, len(text), 1 << 18):
        x = _LETTERS[np.frombuffer(text[start:start + (1 << 18) + 2], np.uint8)]
        if len(x) > 2:
            triple = (x[:-2] << 16) | (x[1:-1] << 8) | x[2:]
            triple = triple[triple != 0x202020]
            yield (triple * np.uint32(0x9E3779B1)) >> np.uint32(16)


class TextModel:
    """Likelihood of character triples in each language, and last in none of them: there all are as likely."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        smooth = counts + 0.01
        self.languages = languages
        self.table = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)

    def likelihoods(self, text: bytes) -> np.ndarray | None:
        """Log-likelihood by language, weighed as EVIDENCE_GRAMS triples at most; None without a letter."""
        total, n = np.zeros(len(self.table) + 1), 0
        for grams in _grams(text):
            total[:-1] += [row[grams].sum(dtype=np.float64) for row in self.table]
            n += len(grams)
        total[-1] = -n * np.log(GRAM_BUCKETS)
        return total * (min(n, EVIDENCE_GRAMS) / n) if n else None

    def claim(self, language: str | None) -> np.ndarray:
        """Log-likelihood of a claimed language under each; a claim that is null or unknown says nothing."""
        known = len(self.languages)
        result = np.zeros(known + 1)
        if language in self.languages:
            result[:known] = np.log((1 - DECLARED_RIGHT) / max(known - 1, 1))
            result[self.languages.index(language)] = np.log(DECLARED_RIGHT)
            result[known] = -np.log(known)
        return result


def _shares(logs: np.ndarray) -> np.ndarray:
    """Probabilities in proportion to weights given as logarithms."""
    weights = np.exp(logs - logs.max())
    return weights / weights.sum()


def fit_text_model(docs: DataFrame, most: int = TRAINING_ROWS) -> TextModel:
    """A model of every declared language, from about ``most`` documents of each, taken by a hash of their text."""
    declared = docs.where("declared is not null")
    sizes = dict(declared.groupBy("declared").count().collect())
    languages = sorted(sizes)
    if not languages:
        return TextModel([], np.zeros((0, GRAM_BUCKETS)))
    number = {name: i for i, name in enumerate(languages)}
    # Languages with more documents than that are thinned out; all others are read whole.
    large = {name: int(most / n * 1_000_000_000) + 1 for name, n in sizes.items() if n > most}
    sample = declared
    if large:
        below = F.create_map(*[F.lit(x) for pair in large.items() for x in pair])[F.col("declared")]
        sample = declared.where(below.isNull() | (F.pmod(F.xxhash64("text"), F.lit(1_000_000_000)) < below))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            names, at = batch.column(0).to_pylist(), 0
            for texts in text_slices(batch.column(1).cast(pa.large_binary())):
                for i, text in enumerate(texts, at):
                    own = counts.setdefault(number[names[i]], np.zeros(GRAM_BUCKETS, np.int64))
                    for grams in _grams(text):
                        own += np.bincount(grams, minlength=GRAM_BUCKETS)
                at += len(texts)
        for language, own in counts.items():
            gram = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(gram), language)), pa.array(gram), pa.array(own[gram])], ["language", "gram", "n"])

    found = (sample.select("declared", "text").mapInArrow(count, "language long, gram long, n long")
             .groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((len(languages), GRAM_BUCKETS))
    counts[found["language"].to_numpy(np.int64), found["gram"].to_numpy(np.int64)] = found["n"]
    # A language without a letter in its documents would look like no language at all.
    known = counts.any(axis=1)
    return TextModel([name for name, seen in zip(languages, known, strict=True) if seen], counts[known])


def _text_shares(model: TextModel, text: Column) -> Column:
    """Probability of each known language by the text alone; null without a letter."""
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        logs = [model.likelihoods(t) for part in text_slices(texts.cast(pa.large_binary())) for t in part]
        return pa.array([None if x is None else _shares(x)[:-1] for x in logs], pa.list_(pa.float64()))

    return measured(text)


def _fused(model: TextModel, text: Column, declared: Column, country: Column, prior: Column) -> Column:
    """Language, probability and verdict from all evidence."""
    names = [*model.languages, UNKNOWN]
    flat = np.full(len(model.languages), 1 / max(1, len(model.languages)))
    claims = {None: model.claim(None)} | {x: model.claim(x) for x in model.languages}

    @F.arrow_udf("struct<language: string, probability: double, kept: boolean>")
    def fused(texts: pa.Array, declared: pa.Array, country: pa.Array, prior: pa.Array) -> pa.Array:
        found, at = [], 0
        for part in text_slices(texts.cast(pa.large_binary())):
            rows = zip(part, *(x.slice(at, len(part)).to_pylist() for x in (declared, country, prior)),
                       strict=True)
            for text, *said, host in rows:
                logs = model.likelihoods(text)
                if logs is None:
                    found.append((UNKNOWN, 0.0, False))
                    continue
                before = (1 - UNKNOWN_PRIOR) * (flat if host is None else np.array(host))
                logs = logs + np.log(np.append(before, UNKNOWN_PRIOR))
                for claim in said:
                    logs += claims.get(claim, claims[None])
                share = _shares(logs)
                best = int(share.argmax())
                found.append((names[best], float(share[best]), names[best] != UNKNOWN))
            at += len(part)
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()), strict=True)],
            ["language", "probability", "kept"])

    return fused(text, declared, country, prior)


def _host_priors(docs: DataFrame, languages: int) -> DataFrame:
    """Smoothed share of each language by host (columns domain, host, prior)."""
    shares = [F.sum(F.col("posterior")[i]).alias(f"s{i}") for i in range(languages)]
    again = [F.sum(f"s{i}").alias(f"s{i}") for i in range(languages)]
    hosts = saved(docs.groupBy("domain", "host").agg(*shares), "hosts")
    domains = hosts.groupBy("domain").agg(*again)
    total = domains.agg(*again).first()
    whole = sum(x or 0.0 for x in total) + languages
    corpus = F.array(*[F.lit(((x or 0.0) + 1) / whole) for x in total])

    def smoothed(sums: Column, wider: Column) -> Column:
        size = F.aggregate(sums, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(sums, wider, lambda s, w: (F.coalesce(s, F.lit(0.0)) + SMOOTHING * w) / (size + SMOOTHING))

    sums = F.transform(F.array(*[F.col(f"s{i}") for i in range(languages)]), lambda s: F.coalesce(s, F.lit(0.0)))
    domains = domains.select("domain", smoothed(sums, corpus).alias("wider"))
    # Written, so that Spark knows its size when the documents are joined to it.
    return saved(hosts.join(domains, "domain").select(
        "domain", "host", smoothed(sums, F.col("wider")).alias("prior")), "priors")


def identified(docs: DataFrame, text: Column, declared: Column, host: Column, domain: Column,
               suffix: Column, name: str = "identified") -> DataFrame:
    """``docs`` with a struct column ``name``: language, probability and kept.

    ``kept`` is false if a text has no letter or is more likely in no known
    language than in any.  A null declared language, host or suffix is no
    evidence.  In a table without declared languages no text is recognised.
    Other columns and repeated rows stay as they are.
    """
    prepare(docs.sparkSession)
    evidence = docs.select(text.alias("text"), declared.alias("declared"), F.coalesce(host, F.lit("")).alias("host"),
                           F.coalesce(domain, F.lit("")).alias("domain"))
    model = fit_text_model(evidence)
    if not model.languages:
        return docs.withColumn(name, F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("probability"),
                                              F.lit(False).alias("kept")))
    shares = evidence.select("domain", "host", _text_shares(model, F.col("text")).alias("posterior"))
    priors = _host_priors(shares.where("posterior is not null"), len(model.languages))
    countries = F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair])
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), declared.alias("declared"),
                       F.coalesce(host, F.lit("")).alias("host"), F.coalesce(domain, F.lit("")).alias("domain"),
                       countries[F.lower(suffix)].alias("country")).join(priors, ["domain", "host"], "left")
    return rows.select("row.*", _fused(model, *map(F.col, ("text", "declared", "country", "prior"))).alias(name))


def with_document_language(docs: DataFrame, name: str = "identified") -> DataFrame:
    """Documents with their language: their source stands for the host, its name without a number for the domain."""
    source = F.col("source")
    return identified(docs, F.col("text"), F.col("lang"), source, F.regexp_replace(source, r"\d+$", ""),
                      F.regexp_extract(source, r"\.([A-Za-z]{2})$", 1), name)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, and whether it is kept: doc_id, language, probability, kept."""
    return with_document_language(read_table(spark, base_dir, "documents")).select("doc_id", "identified.*")


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every page from its text, the lang attribute of its markup and its address."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    pages = read_table(spark, base_dir, "pages").select(
        "page_id", F.lower(F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})", 1),
                                    F.lit(""))).alias("declared"),
        host.alias("host"), extracted(F.col("html")).alias("text"))
    return identified(pages, F.col("text"), F.col("declared"), F.col("host"),
                      F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1), F.regexp_extract("host", r"\.([a-z]+)$", 1)
                      ).select("page_id", "identified.*")
