"""Sampling that brings a corpus to target shares of several attributes at once."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.scratch import Scratch

log = logging.getLogger(__name__)

ATTRIBUTES = ("source", "lang", "topic")
#: How the cells write a null source, language or topic.
NONE = "none"


def _count(text: Column, mark: str) -> Column:
    """How often a character of one byte occurs."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(mark), F.lit("")))


def token_count() -> Column:
    """Words of the text, counted by their separators."""
    text = F.trim(F.coalesce(F.col("text"), F.lit("")))
    return F.when(text == "", 0).otherwise(1 + _count(text, " ") + _count(text, "\n")).cast("double")


def _words(text: Column) -> Column:
    """What stands between spaces, in lower case; with a mark attached, a word is another one."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), " ")


def topic_words(docs: DataFrame, topics: int = 100, widest: float = 0.05, fewest: int = 20) -> list[str]:
    """The words that name the topics of a corpus, at most ``topics``.

    A word that most texts of a language have says nothing of their subject, and a rare
    one groups few. So the words are those found in the largest share of a
    language's documents that is no more than ``widest``, and in ``fewest`` documents
    at least. Words over ``widest`` in any language and those under four letters are
    left out. All documents count.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(NONE)).alias("lang")
    sizes = docs.groupBy(lang).agg(F.count("*").alias("all"))
    counts = docs.select(lang, F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).where(F.length("word") >= 4).groupBy("lang", "word").agg(F.count("*").alias("n"))
    shares = counts.where(F.col("n") >= fewest).join(sizes, "lang").groupBy("word").agg(F.max(F.col("n") / F.col("all")).alias("share"))
    return [r.word for r in shares.where(F.col("share") <= widest).orderBy(F.desc("share"), "word").limit(topics).collect()]


def topic_of(text: Column, words: list[str]) -> Column:
    """The one of ``words`` that a text uses most (ties: the last by name); null if it has none."""
    if not words:
        return F.lit(None).cast("string")
    used = F.array(F.filter(_words(text), lambda w: w.isin(words)))  # bound by the lambda below, so texts are split once
    uses = F.transform(used, lambda u: F.array_max(F.transform(
        F.array_distinct(u), lambda w: F.struct((F.size(u) - F.size(F.array_remove(u, w))).alias("n"), w.alias("word")))))
    return F.get(uses, F.lit(0))["word"]


def rake(cells: DataFrame, targets: dict[str, DataFrame], scratch: Scratch, sweeps: int = 100, tolerance: float = 1e-3) -> tuple[DataFrame, float]:
    """Iterative proportional fitting of ``tokens`` in ``cells`` to the marginals in ``targets``.

    ``targets`` has for each attribute a table (attribute, share); shares add up to
    1. In turn, the weights of all cells with the same value of an attribute are
    scaled so that they reach its share, until a sweep finds no marginal off by more
    than ``tolerance``, a sweep gains less than a hundredth, or ``sweeps`` are over. Returns
    ``cells`` with ``weight``, and by how much the last sweep found a marginal off:
    targets that no weights can reach together leave an error. There is a row for each combination of values, so sums
    come from windows without a join.
    """
    fitted, off = cells.withColumn("weight", F.col("tokens")), float("inf")
    for name, share in targets.items():
        fitted = fitted.join(share.withColumnRenamed("share", f"share_{name}"), name)
    for _ in range(sweeps):
        fitted = fitted.withColumn("off", F.lit(0.0))
        for name in targets:
            now = F.sum("weight").over(Window.partitionBy(name))
            fitted = fitted.withColumn("now", now).withColumns({
                "off": F.greatest("off", F.abs(F.col("now") - F.col(f"share_{name}"))),
                "weight": F.when(F.col("now") > 0, F.col("weight") * F.col(f"share_{name}") / F.col("now")).otherwise(0.0)}).drop("now")
        fitted = scratch.keep(fitted)
        before, off = off, fitted.agg(F.max("off")).first()[0] or 0.0
        if off <= tolerance or off > 0.99 * before:
            break
    return fitted.select(*cells.columns, "weight"), off


def target_shares(cells: DataFrame, name: str, flatten: float, wanted: Mapping[str | None, float] | None = None) -> DataFrame:
    """The share (``name``, share) that each value of an attribute is to have of the tokens.

    Values in ``wanted`` get what it says. The others divide the rest by their present
    tokens to the power ``flatten``. Values that no document has are ignored; the shares
    are scaled to 1 in the end.
    """
    wanted = {_label(value): float(share) for value, share in (wanted or {}).items()}
    if any(share < 0 for share in wanted.values()) or sum(wanted.values()) > 1 + 1e-9:
        raise ValueError(f"target shares of {name} must not be negative or add up to more than 1")
    given = F.lit(None).cast("double")
    for value, share in wanted.items():
        given = F.when(F.col(name) == value, share).otherwise(given)
    flat = cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(flatten)).alias("flat")).withColumn("given", given)
    others = flat.agg(F.sum(F.when(F.col("given").isNull(), F.col("flat"))).alias("others"))  # a single row
    rest = max(0.0, 1 - sum(wanted.values()))
    shares = flat.crossJoin(F.broadcast(others)).select(name, F.coalesce("given", rest * F.col("flat") / F.col("others")).alias("share"))
    total = shares.agg(F.sum("share").alias("total"))
    return shares.crossJoin(F.broadcast(total)).select(name, F.coalesce(F.try_divide("share", "total"), F.lit(0.0)).alias("share"))


def _label(value: str | None) -> str:
    """How a value is written in the cells, where null is a value of its own."""
    return NONE if value is None else f"={value}"


def mix_sources(docs: DataFrame, flatten: float = 0.9, seed: int = 20, size: float = 1.0,
                targets: Mapping[str, Mapping[str | None, float]] | None = None, topic: str | None = None) -> DataFrame:
    """Documents sampled so that their tokens approach target shares of source, language and topic.

    ``targets`` may give shares of the tokens by attribute (``source``, ``lang``, ``topic``)
    and value, such as ``{"lang": {"en": 0.5}}``. Other values get their present share of the
    tokens to the power ``flatten``, scaled to what is left: below 1, large sources and
    languages give way to small ones. ``topic`` names a column with topics; without it,
    a document's topic is the one of the corpus's ``topic_words`` that it uses most.

    ``rake`` fits the cells of the three attributes to all three marginals; an error
    that remains is logged. The mix has about ``size`` times the tokens of ``docs``. The
    ratio of fitted to present tokens is how often a document is expected in it:
    documents of small cells repeat, so these don't lower the chances of all others.

    Returns the rows of the mix, with all their columns, whatever their names. The draw depends on doc_id,
    text and ``seed`` only, so a lost task draws the same again; rows that repeat
    are drawn alike. Null source, language or topic is a value of its own. Texts
    without words weigh nothing and stay once.
    """
    rated = expected_copies(docs, flatten, size, targets, topic)
    draw = F.pmod(F.xxhash64("row.doc_id", F.xxhash64("row.text"), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    drawn = rated.select("row", F.floor(F.col("copies") + draw).cast("int").alias("copies")).where("copies > 0")
    return drawn.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def expected_copies(docs: DataFrame, flatten: float = 0.9, size: float = 1.0,
                    targets: Mapping[str, Mapping[str | None, float]] | None = None, topic: str | None = None) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, with its source, lang, topic, tokens and copies, how often it is expected in the mix."""
    if unknown := set(targets or {}) - set(ATTRIBUTES):
        raise ValueError(f"targets are for {', '.join(ATTRIBUTES)}, not for {', '.join(sorted(unknown))}")
    scratch = Scratch(docs.sparkSession, "mixing")
    value = lambda c: F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit(NONE))
    found = topic_of(F.col("text"), topic_words(docs)) if topic is None else docs[topic]
    rated = docs.select(F.struct("*").alias("row"), value(F.col("source")).alias("source"), value(F.col("lang")).alias("lang"),
                        value(found).alias("topic"), token_count().alias("tokens"))
    rated = scratch.keep(rated)  # so topics are looked up once
    cells = scratch.keep(rated.groupBy(*ATTRIBUTES).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    shares = {name: scratch.keep(target_shares(cells, name, flatten, (targets or {}).get(name))) for name in ATTRIBUTES}
    fitted, off = rake(cells, shares, scratch)
    log.log(logging.WARNING if off > 1e-3 else logging.INFO, "shares of the mix are off their targets by %.4f at most", off)
    sums = fitted.agg(F.sum("tokens").alias("tokens"), F.sum("weight").alias("weight")).first()
    scale = size * sums.tokens / sums.weight if sums.weight else 1.0
    ratios = fitted.select(*ATTRIBUTES, (F.col("weight") / F.col("tokens") * scale).alias("ratio"))
    return rated.join(ratios, list(ATTRIBUTES), "left").withColumn("copies", F.coalesce("ratio", F.lit(1.0))).drop("ratio")
