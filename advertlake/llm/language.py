"""Language identification by fusing the evidence of a text, its markup and its address.

The probability of a language given everything known about a document is the
product of: how likely its text is in the language (byte trigrams); how often
documents of the language declare the given language; how often their address
ends in the given suffix; and a prior for its host. Host priors are counts
smoothed towards those of the host's domain, these towards the whole corpus.
Texts in none of the languages are a class of their own, in which all trigrams
are equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertlake.session import broadcast_if_small, ship_package, work_dir

from .main_text import own_text, page_blocks
from .words import raw_texts

BUCKETS = 1 << 16
# Trigrams overlap, so a text's evidence is worth less than their number.
TEXT_WEIGHT = 0.25
CHUNK = 1_000_000


def trigrams(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of the byte trigrams of a text, lower-cased, in arrays of bounded size."""
    for at in range(0, max(1, len(text) - 2), CHUNK):
        part = np.frombuffer(b" " * (at == 0) + text[at:at + CHUNK + 2].lower(), np.uint8).astype(np.uint32)
        if len(part) > 2:
            yield ((part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def train(texts: DataFrame, most_rows: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log probabilities, from columns ``id``, ``text`` and ``declared``.

    About ``most_rows`` rows are used, chosen by a hash of the id; their
    declared languages are taken as true, which a few false ones do not upset.
    """
    labelled = texts.where(F.col("declared").isNotNull())
    total = max(1, labelled.count())
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(total)) < most_rows).select("declared", "text").repartition(8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1))):
                own = counts.setdefault(name, np.zeros(BUCKETS, np.int64))
                for part in trigrams(text):
                    own += np.bincount(part, minlength=BUCKETS)
        if counts:
            yield pa.RecordBatch.from_arrays([pa.array(counts), pa.array([c.tobytes() for c in counts.values()])], names=["declared", "counts"])

    totals: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(count, "declared string, counts binary").toLocalIterator():
        totals[row.declared] = totals.get(row.declared, 0) + np.frombuffer(row.counts, np.int64)
    names = sorted(totals)
    counts = np.array([totals[n] for n in names], np.float64).reshape(len(names), BUCKETS) + 0.5
    return names, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def identify(texts: DataFrame, least: float = 0.5, most_rows: int = 20_000) -> DataFrame:
    """Most probable language of every row of ``id``, ``text``, ``declared``, ``suffix``, ``host``, ``domain``.

    Returns ``id``, ``language``, ``confidence`` (its probability) and
    ``accepted``: the text has a letter, and the probability is ``least`` or
    more. The language is null, and the text not accepted, where it is most
    probably none of the declared ones. Null evidence of any kind says nothing.
    Without any declared language there are none to choose from: the language
    is null and all texts with letters are accepted. Repeated rows are kept.
    """
    spark = texts.sparkSession
    ship_package(spark)
    names, table = train(texts, most_rows)
    unknown = np.full((1, BUCKETS), -np.log(BUCKETS), np.float32)
    model = spark.sparkContext.broadcast(np.ascontiguousarray(np.concatenate([table, unknown]).T))
    classes = len(names) + 1
    ids = texts.schema["id"].dataType.simpleString()

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = model.value
        for batch in batches:
            own = [sum((np.bincount(part, minlength=BUCKETS) @ logs if len(part) > 4 * BUCKETS else logs[part].sum(0, np.float64)
                        for part in trigrams(text)), np.zeros(classes)) for text in raw_texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[2:], pa.array([TEXT_WEIGHT * x for x in own], pa.list_(pa.float64()))],
                names=["id", "declared", "suffix", "host", "domain", "lettered", "logs"],
            )

    folder = f"{work_dir(spark, 'language')}/evidence"
    (
        texts.select("id", "text", "declared", "suffix", "host", "domain", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
        .mapInArrow(likelihoods, f"id {ids}, declared string, suffix string, host string, domain string, lettered boolean, logs array<double>")
        .write.parquet(folder)
    )
    rows = spark.read.parquet(folder)
    if not names:
        return rows.select("id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.col("lettered").alias("accepted"))

    # Counts over all documents, each by the language its text speaks for.
    guess = F.array_position("logs", F.array_max("logs")).cast("int") - 1
    counted = rows.select(guess.alias("guess"), "declared", "suffix", "host", "domain")

    def counts(*by: str) -> DataFrame:
        """Rows of each language, as an array, for each value of the columns."""
        each = [F.count(F.when(F.col("guess") == i, 1)).cast("double") for i in range(classes)]
        return counted.where(F.col(by[0]).isNotNull()).groupBy(*by).agg(F.array(*each).alias("n"))

    whole = np.array(counted.groupBy().agg(F.array(*[F.count(F.when(F.col("guess") == i, 1)) for i in range(classes)])).first()[0], np.float64) + 1
    corpus = F.array(*map(F.lit, (whole / whole.sum()).tolist()))
    totals = F.array(*map(F.lit, whole.tolist()))

    def smoothed(n: Column, towards: Column, strength: float = 10.0) -> Column:
        """Shares of the counts ``n``, pulled towards others as if by ``strength`` more rows."""
        size = F.aggregate(n, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(n, towards, lambda a, b: (a + strength * b) / (size + strength))

    domains = counts("domain").select("domain", smoothed(F.col("n"), corpus).alias("towards"))
    hosts = counts("host", "domain").join(broadcast_if_small(domains), "domain", "left")
    hosts = hosts.select("host", F.col("domain"), smoothed(F.col("n"), F.coalesce("towards", corpus)).alias("prior"))

    def given(name: str) -> DataFrame:
        """How often documents of each language have a value of the column."""
        return counts(name).select(name, F.zip_with("n", totals, lambda a, b: (a + 0.1) / (b + 1)).alias(f"{name}_given"))

    fused = rows.join(broadcast_if_small(hosts), ["host", "domain"], "left")
    for name in ("declared", "suffix"):
        fused = fused.join(broadcast_if_small(given(name)), name, "left")
    log = F.zip_with("logs", F.coalesce("prior", corpus), lambda a, b: a + F.log(b))
    for name in ("declared_given", "suffix_given"):
        log = F.zip_with(log, F.coalesce(name, F.array_repeat(F.lit(1.0), classes)), lambda a, b: a + F.log(b))
    fused = fused.select("id", "lettered", log.alias("log")).withColumn("top", F.array_max("log"))
    share = 1 / F.aggregate("log", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    labels = F.array(*map(F.lit, names), F.lit(None).cast("string"))
    top = F.array_position("log", F.col("top")).cast("int")
    return fused.select(
        "id", F.element_at(labels, top).alias("language"),
        share.alias("confidence"), (F.col("lettered") & (top < classes) & (share >= least)).alias("accepted"),
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """What ``identify`` needs, from stored pages with ``page_id``, ``url`` and ``html``."""
    host = F.nullif(F.lower(F.regexp_extract("url", "^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    declared = F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})", 1)), F.lit(""))

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(lambda h: own_text(page_blocks(h), None))

    return pages.select(
        F.col("page_id").alias("id"), text("html").alias("text"), declared.alias("declared"),
        F.element_at(F.split(host, r"\."), -1).alias("suffix"), host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
    )
