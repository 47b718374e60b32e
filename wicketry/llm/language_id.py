"""Language of web pages by Bayesian evidence fusion.

Three kinds of evidence are combined for every page: how likely its visible
text is in each language, which language its markup declares, and which
address suffix it has.  The prior comes from the page's host, smoothed by its
site (the last two host labels and the first path label) and that by all pages.  How far a
declared language or a suffix can be trusted, and what a host usually writes,
is counted over all pages by grouped aggregation.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketry.llm.tables import read_table
from wicketry.session import cut_lineage

TRAINING_DOCUMENTS = 5_000
LEAST_A_LANGUAGE = 50
_BUCKETS = 1 << 14
# Letters of a text are not independent: its evidence counts as that of so many.
_EFFECTIVE_TRIGRAMS = 40.0
_HIDDEN = re.compile(r"<(script|style|head)\b.*?</\1\s*>|<!--.*?-->", re.S | re.I)
_TAG = re.compile(r"<[^>]*>")


def visible_text(page: str | None) -> str:
    """The text between the tags, without scripts, styles, the head and comments."""
    return html.unescape(_TAG.sub(" ", _HIDDEN.sub(" ", page or "")))


def _trigrams(text: str) -> np.ndarray:
    """Buckets of the text's letter triples, with white space and digits as one blank."""
    raw = np.frombuffer(re.sub(r"[\W\d_]+", " ", text.lower()).encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.empty(0, np.int64)
    code = raw[:-2] << np.uint32(16) | raw[1:-1] << np.uint32(8) | raw[2:]
    return (code * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64)


def train(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages and their log frequencies of letter triples, from rows ``text, lang``.

    Labels are counted over all rows first.  Every language then gives about as many
    rows, drawn by a hash of the text, and a rare one all that it has: together
    about ``max_documents``, or ``LEAST_A_LANGUAGE`` each if that is more.  Each
    partition sums its counts, so only tables of a row per language are gathered.
    """
    known = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    wanted = max(LEAST_A_LANGUAGE, max_documents // max(len(sizes), 1))
    shares = known.sparkSession.createDataFrame([(lang, min(1.0, wanted / n)) for lang, n in sizes.items()], "lang string, share double")
    # One row per language.
    drawn = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                sums[lang] = sums.get(lang, 0) + np.bincount(_trigrams(text), minlength=_BUCKETS)
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": total[at]})

    counts = (drawn.select("text", "lang").mapInPandas(count, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), _BUCKETS), 0.5)
    table[counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64), counts["bucket"]] += counts["n"]
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def _smoothed(counts: DataFrame, keys: list[str], prior: str, strength: float, out: str) -> DataFrame:
    """Blend a group's shares of languages with the prior of the group above it."""
    total = F.aggregate("counts", F.lit(0.0), lambda a, x: a + x)
    return counts.select(*keys, F.transform(F.arrays_zip("counts", prior), lambda x: (
        x["counts"] + strength * x[prior]) / (total + strength)).alias(out))


def identify_languages(pages: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """``page_id, lang, confidence, text_lang, declared_lang`` for each row of ``pages``.

    ``pages`` has ``page_id, url, html``; nulls count as empty and leave the
    decision to the other evidence, at the least to the shares over all pages.
    Ties go to the first language by name.  Repeated rows get equal results.
    Group sums combine before the shuffle, so a host with most pages does no harm.
    """
    n = len(languages)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.ascontiguousarray(model.T)
        for batch in batches:
            rows = []
            for page in batch["html"]:
                at = _trigrams(visible_text(page))
                if len(at):
                    score = table[at].sum(axis=0) * min(1.0, _EFFECTIVE_TRIGRAMS / len(at))
                    share = np.exp(score - score.max())
                    rows.append(share / share.sum())
                else:
                    rows.append(np.full(n, 1 / n))
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "host": batch["host"], "site": batch["site"],
                                "suffix": batch["suffix"], "declared": batch["declared"], "text": rows})

    url = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1))
    path = F.regexp_extract(url, r"^[a-zA-Z]+://[^/]*/([^/?#]*)/", 1)
    prepared = pages.select(
        F.col("page_id").cast("bigint"), F.concat_ws("/", host, path).alias("host"),
        F.concat_ws("/", F.substring_index(host, ".", -2), path).alias("site"),
        F.substring_index(host, ".", -1).alias("suffix"), declared.alias("declared"), "html")
    judged = cut_lineage(prepared.mapInPandas(
        read, "page_id bigint, host string, site string, suffix string, declared string, text array<double>"))

    def counts(*keys: str) -> DataFrame:
        sums = judged.groupBy(*keys).agg(*[F.sum(F.col("text")[i]).alias(f"_{i}") for i in range(n)])
        return sums.select(*keys, F.array(*[F.coalesce(f"_{i}", F.lit(0.0)) for i in range(n)]).alias("counts"))

    # One row for all pages: the share of each language.
    overall = counts().first()["counts"]
    base = [x / max(sum(overall), 1e-9) for x in overall]
    shares = F.array(*[F.lit(float(x)) for x in base])
    site = _smoothed(counts("site").withColumn("above", shares), ["site"], "above", 10.0, "site_prior")
    host_prior = _smoothed(counts("host", "site").join(site, "site"), ["host", "site"], "site_prior", 5.0, "prior")
    # P(language | evidence) over P(language) is, but for a factor, P(evidence | language).
    trust = lambda key: _smoothed(counts(key).withColumn("above", shares), [key], "above", 5.0, f"{key}_share")
    fused = (judged.join(host_prior, ["host", "site"]).join(trust("declared"), "declared").join(trust("suffix"), "suffix")
             .withColumn("score", F.array(*[
                 F.log(F.col("text")[i] + 1e-12) + F.log(F.col("prior")[i] + 1e-12)
                 + F.log(F.col("declared_share")[i] + 1e-12) + F.log(F.col("suffix_share")[i] + 1e-12)
                 - 2 * F.log(F.lit(float(base[i]) + 1e-12)) for i in range(n)])))
    names = F.array(*[F.lit(x) for x in languages])
    best = lambda c: F.get(names, F.array_position(c, F.array_max(c)).cast("int") - 1)
    weight = F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("score")))
    return fused.select("page_id", best(F.col("score")).alias("lang"), (1 / weight).alias("confidence"),
                        best(F.col("text")).alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared_lang"))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every page, with a text model trained on labelled documents."""
    languages, model = train(read_table(spark, source_dir, "documents"))
    return identify_languages(read_table(spark, source_dir, "pages"), languages, model)
