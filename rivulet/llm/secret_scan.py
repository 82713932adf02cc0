"""Secrets in whole texts: known formats, and random strings found by character Markov models.

Two models of which character follows which are trained from labelled samples.
Random strings are what stands after a secret's name in the corpus.  Ordinary
identifiers are the names in Python's standard library and all other words of the
corpus.  Ordinary paths and identifiers are words put together, so a sign or a
change to capitals inside them counts like the space between two words.  A long
token is a secret if its log-likelihood ratio outweighs how rare secrets are.  Everything is DataFrame functions; positions are code points and ends are
exclusive.
"""

from __future__ import annotations

import functools
import importlib
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import read_table, saved

# Formats in the order in which spans with the same start are listed: name,
# pattern, the group whose length counts, and the least length; shorter matches
# are passed over.
NAMED = ("assign",
         r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8)
FORMATS = (
    NAMED,
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
RANDOM = "random"
PLACEHOLDER = "[SECRET]"

LEAST_RANDOM = 20              # shortest token that is judged by the models
BACK_OFF = 5.0                 # pairs' worth of a character's overall share in the ordinary model
UNSEEN = 0.03                  # share of ordinary pairs that no count foretells
NAMED_SHARE = 0.5              # weight of the named identifiers in the ordinary model; the corpus has the rest
# Modules whose names are the labelled sample of ordinary identifiers.
NAMING_MODULES = ("argparse", "asyncio", "builtins", "calendar", "collections", "configparser", "datetime", "decimal",
                  "email.message", "http", "http.client", "inspect", "logging", "os", "pathlib", "shutil", "socket",
                  "sqlite3", "statistics", "string", "subprocess", "tarfile", "threading", "traceback", "unittest",
                  "urllib.parse", "urllib.request", "xml.dom.minidom", "zipfile")
SECRET_ODDS = 1e-6             # how likely a long token is a secret before it is looked at
_TOKEN = "[A-Za-z0-9+/_=-]"
_LONG_TOKEN = f"(?<!{_TOKEN}){_TOKEN}{{{LEAST_RANDOM},}}"
_BETWEEN_TOKENS = "[^A-Za-z0-9+/_=-]+"
# The models' characters: letters in either case, and one each for all digits and for what joins words.
_DIGITS, _SIGNS = "0123456789", "+/_=-"
_CHARACTERS = "abcdefghijklmnopqrstuvwxyz0-"
_STATES = len(_CHARACTERS)
# Shares of a letter, a digit and a joint after each of them in strings drawn evenly from 64 characters.
_EVEN = {"a": (0.0234, 0.156, 0.235), "0": (0.0313, 0.156, 0.031), "-": (0.0375, 0.025, 0.001)}
_SPAN = "array<struct<start: bigint, kind: int, end: bigint>>"


def _matches(text: Column, hint: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """Spans of a pattern's leftmost matches whose ``group`` has ``least`` characters or more.

    Splitting at the matches gives what lies before each; its lengths and those
    of the matches add up to the positions.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    sizes = F.zip_with(whole, value, lambda m, v: F.struct(F.length(m).alias("size"), F.length(v).alias("value")))
    steps = F.zip_with(F.split(text, pattern, -1), sizes, lambda before, m: F.struct(
        F.length(before).cast("long").alias("before"), F.coalesce(m["size"], F.lit(0)).cast("long").alias("size"),
        F.coalesce(m["value"], F.lit(-1)).alias("value")))

    def step(done: Column, m: Column) -> Column:
        start = done["at"] + m["before"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + m["size"]).alias("end"))
        return F.struct((start + m["size"]).alias("at"),
                        F.when(m["value"] >= least, F.concat(done["spans"], F.array(span).cast(_SPAN)))
                        .otherwise(done["spans"]).alias("spans"))

    first = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("spans"))
    found = F.aggregate(steps, first, step, lambda done: done["spans"])
    return F.when(hint, found).otherwise(F.array().cast(_SPAN))


def _hint(kind: int, text: Column) -> Column:
    """Whether a text can hold a match of a known format at all; most texts are done with that."""
    if kind == 0:
        return (text.contains("=") | text.contains(":")) & text.rlike("(?i)password|passwd|secret|token|api_?key")
    return text.contains("AKIA") if kind == 1 else text.rlike("(?<![0-9a-f])[0-9a-f]{32}")


def _folded(token: Column) -> Column:
    """A token in the models' characters."""
    parted = F.lower(F.regexp_replace(token, "(?<=[a-z])(?=[A-Z])", "-"))
    return F.regexp_replace(F.translate(parted, _DIGITS + _SIGNS, "0" * len(_DIGITS) + "-" * len(_SIGNS)), "-+", "-")


def _steps(folded: Column) -> Column:
    """The number of each character pair in a folded token."""
    states = F.transform(F.split(folded, ""), lambda c: F.instr(F.lit(_CHARACTERS), c) - 1)
    size = F.length(folded) - 1
    return F.zip_with(F.slice(states, F.lit(1), size), F.slice(states, F.lit(2), size), lambda a, b: a * _STATES + b)


def _ratio(token: Column, ratios: list[int]) -> Column:
    table = F.lit(ratios)
    return F.aggregate(_steps(_folded(token)), F.lit(0), lambda total, pair: total + F.get(table, pair))


def _least_ratio() -> int:
    return round(-100 * math.log(SECRET_ODDS))


def _kind(state: int) -> str:
    return "a" if state < 26 else _CHARACTERS[state]


@functools.cache
def _named_pairs() -> tuple[float, ...]:
    """How often each character pair is in the identifiers of the naming modules and their classes."""
    names = set()
    for module in map(importlib.import_module, NAMING_MODULES):
        names.update(dir(module))
        for value in vars(module).values():
            if isinstance(value, type):
                names.update(dir(value))
    counts = [0.0] * _STATES ** 2
    for name in names:
        parted = re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower()
        folded = re.sub("-+", "-", re.sub("[^a-z0]", "-", f"-{re.sub('[0-9]', '0', parted)}-"))
        for one, other in zip(folded, folded[1:], strict=False):
            counts[_CHARACTERS.index(one) * _STATES + _CHARACTERS.index(other)] += 1
    return tuple(counts)


def _shares(pairs: Sequence[float]) -> list[float]:
    """How likely each character is after each other, given counted pairs."""
    # What follows a character in few words is taken from how common it is in all.
    common = [sum(pairs[state::_STATES]) + 0.1 for state in range(_STATES)]
    total, shares = sum(common), []
    for row in range(_STATES):
        counted = pairs[row * _STATES:(row + 1) * _STATES]
        many = sum(counted) + BACK_OFF
        shares += [(n + BACK_OFF * share / total) / many for n, share in zip(counted, common, strict=True)]
    return shares


def _ratios(random: Sequence[float], ordinary: Sequence[float]) -> list[int]:
    """Log-likelihood ratio (random to ordinary) of each character pair, in hundredths."""
    ratios = []
    for pair, (named, met) in enumerate(zip(_shares(_named_pairs()), _shares(ordinary), strict=True)):
        row, state = divmod(pair, _STATES)
        some = sum(random[row * _STATES:(row + 1) * _STATES])
        even = _EVEN[_kind(row)]["a0-".index(_kind(state))]
        likely = 0.5 * even + 0.5 * (random[pair] / some if some else even)
        known = NAMED_SHARE * named + (1 - NAMED_SHARE) * met
        ratios.append(round(100 * math.log(likely / ((1 - UNSEEN) * known + UNSEEN / _STATES))))
    return ratios


def _pair_counts(tokens: DataFrame) -> list[float]:
    """How often each character pair is in ``tokens`` (columns token and n), with what joins them to others."""
    counts = [0.0] * _STATES ** 2
    ends = F.regexp_replace(F.concat(F.lit("-"), _folded(F.col("token")), F.lit("-")), "-+", "-")
    for pair, n in tokens.select("n", F.explode(_steps(ends)).alias("pair")).groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = float(n)
    return counts


def fit_models(docs: DataFrame) -> list[int]:
    """Log-likelihood ratio (random to ordinary) of each character pair, in hundredths.

    Counts the tokens of all documents.  Long ones are ordinary if the model of
    the short ones says so: else a random string would vouch for itself.  The
    random model is half even, so it also knows strings in formats that the
    corpus lacks.
    """
    _, pattern, group, least = NAMED
    text = F.col("text")
    labelled = (docs.where(_hint(0, text))
                .select(F.explode(F.regexp_extract_all(text, F.lit(pattern), F.lit(group))).alias("token"))
                .where(F.length("token") >= least)
                .select(F.regexp_replace("token", r"\.", "").alias("token"), F.lit(1).alias("n")))
    rest = text
    for kind, (_, known, _, _) in enumerate(FORMATS):
        shortest = known if kind != 2 else "[0-9a-f]{32,}"
        rest = F.when(_hint(kind, text), F.regexp_replace(rest, shortest, " ")).otherwise(rest)
    words = saved(docs.select(F.explode(F.split(rest, _BETWEEN_TOKENS)).alias("token")).where("token != ''")
                  .groupBy("token").agg(F.count("*").alias("n")), "words")
    random = _pair_counts(labelled)
    is_long = F.length("token") >= LEAST_RANDOM
    ordinary = _pair_counts(words.where(~is_long))
    long = words.where(is_long).where(_ratio(F.col("token"), _ratios(random, ordinary)) < _least_ratio())
    return _ratios(random, [a + b for a, b in zip(ordinary, _pair_counts(long), strict=True)])


def _outside(span: Column, known: Column) -> Column:
    """What known spans leave of a span: stretches from its start or a known end to the next known start."""
    near = F.filter(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
    starts = F.filter(F.concat(F.array(span["start"]), F.transform(near, lambda k: k["end"])),
                      lambda at: ~F.exists(near, lambda k: (k["start"] <= at) & (at < k["end"])))
    return F.transform(F.array_distinct(starts), lambda at: F.struct(
        at.alias("start"), span["kind"].alias("kind"),
        F.coalesce(F.array_min(F.filter(F.transform(near, lambda k: k["start"]), lambda start: start >= at)),
                   span["end"]).alias("end")))


def _random(text: Column, ratios: list[int], known: Column) -> Column:
    """Spans of long tokens, or of what known formats leave of them, that the models call random."""
    tokens = _matches(text, text.rlike(_LONG_TOKEN), _LONG_TOKEN, 0, 0, len(FORMATS))
    spans = F.when(F.size(known) > 0, F.flatten(F.transform(tokens, lambda t: _outside(t, known)))).otherwise(tokens)
    return F.filter(spans, lambda s: (s["end"] - s["start"] >= LEAST_RANDOM)
                    & (_ratio(F.substring(text, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")), ratios)
                       >= _least_ratio()))


def with_secrets(docs: DataFrame, name: str = "secrets") -> DataFrame:
    """``docs`` with a struct column ``name``: the spans of known formats and of random strings.

    ``known`` and ``random`` are arrays of start, kind (place in the list of
    formats) and end, each in order.  A null text counts as empty; other
    columns and repeated rows stay as they are.
    """
    ratios = fit_models(docs)
    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.struct("*").alias("row"), text.alias("text"), F.array_sort(F.concat(*[
        _matches(text, _hint(kind, text), pattern, group, least, kind)
        for kind, (_, pattern, group, least) in enumerate(FORMATS)])).alias("known"))
    found = found.withColumn("random", _random(F.col("text"), ratios, F.col("known")))
    return found.select("row.*", F.struct("known", "random").alias(name))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(n) for n in [*(f[0] for f in FORMATS), RANDOM]])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with a placeholder for every secret, and n_chars to match where a text has changed."""
    def step(done: Column, span: Column) -> Column:
        before = F.substring("text", done["at"].cast("int") + 1,
                             F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        fresh = span["start"] >= done["at"]            # a span that overlaps the last one adds no placeholder
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["out"], before, F.lit(PLACEHOLDER))).otherwise(done["out"])
                        .alias("out"))

    columns = docs.columns
    scanned = with_secrets(docs, "found secrets")
    scanned = scanned.withColumn("found secrets", F.array_sort(F.concat("found secrets.known", "found secrets.random")))
    clean = F.aggregate(F.col("found secrets"), F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")),
                        step, lambda done: F.concat(
                            done["out"], F.substring("text", done["at"].cast("int") + 1, F.length("text"))))
    changed = F.size("found secrets") > 0
    scanned = scanned.withColumn("text", F.when(changed, clean).otherwise(F.col("text")))
    return scanned.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(
        F.col("n_chars"))).select(*columns)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by format, a digest of the known spans, and all spans."""
    found = with_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"), "s")
    kinds = F.transform("s.known", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{f[0]}")
              for i, f in enumerate(FORMATS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("s.known")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("s.known", "s.random"))).alias("spans"))
