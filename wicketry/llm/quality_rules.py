"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule; a policy is a named, versioned set of rules.
Applying a policy, or asking what a policy would do without one of its rules,
is then bit arithmetic on the ledger and never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wicketry.llm.tables import read_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutters", "n_lines", "dup_line_words")
_SYMBOLS = tuple(bytes([c]) for c in b"#*$%&|<>")
_SPACE = tuple(bytes([c]) for c in b" \t\n\x0b\x0c\r")
_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """``fails`` tells from a document's measurements whether it fails."""
    name: str
    fails: Callable[[Column], Column]


# The order fixes each rule's bit: append new rules, never reorder.
RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < 10),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
    Rule("symbol_noise", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("stuttering", lambda m: 10 * m["n_stutters"] > 3 * m["n_words"]),
    Rule("repeated_lines", lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"]),
    Rule("odd_word_length", lambda m: (m["word_chars"] < 2 * m["n_words"])
         | (m["word_chars"] > 15 * m["n_words"])),
    Rule("repeated_line_text", lambda m: 10 * m["dup_line_words"] > 3 * m["n_words"]),
)
BASE = ("too_few_words", "repeated_phrases")
POLICIES = {
    "base-1": BASE,
    "web-1": (*BASE, "symbol_noise", "stuttering", "repeated_lines", "odd_word_length"),
    # Weighs repeated lines by their words: a short heading that recurs in a short text does no harm.
    "web-2": (*BASE, "symbol_noise", "stuttering", "repeated_line_text", "odd_word_length"),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    names = [r.name for r in RULES]
    return sum(1 << names.index(name) for name in set(rules))


def _measure_text(text: str | None) -> tuple[int, ...]:
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    keys = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    repeated = 0
    if n > _WINDOW:
        # 64-bit hashes of the word windows, each word mixed in by place.
        window = np.zeros(n - _WINDOW + 1, np.uint64)
        for i in range(_WINDOW):
            window = (window ^ keys[i:n - _WINDOW + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            window ^= window >> np.uint64(29)
        order = np.argsort(window)
        same = window[order[1:]] == window[order[:-1]]
        if same.any():
            twice = np.zeros(len(window), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            covered = np.zeros(n, bool)
            for i in range(_WINDOW):
                covered[i:i + len(twice)] |= twice
            repeated = int(covered.sum())
    distinct = set(lines)
    repeated_lines = len(lines) - len(distinct)
    dup_line_words = n - sum(len(line.split()) for line in distinct) if repeated_lines else 0
    return (n, len(text or "") - sum(map(raw.count, _SPACE)), sum(map(raw.count, _SYMBOLS)),
            repeated_lines, repeated, int((keys[1:] == keys[:-1]).sum()), len(lines), dup_line_words)


@F.pandas_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """All measurements of each text; a null text measures as an empty one."""
    for batch in texts:
        yield pd.DataFrame([_measure_text(t) for t in batch], columns=list(MEASURES), dtype="int64")


def failed_bits(measured: Column) -> Column:
    """One bit for each rule that the measurements fail."""
    bits = [F.when(r.fails(measured), F.lit(1 << i)).otherwise(F.lit(0)) for i, r in enumerate(RULES)]
    return sum(bits[1:], bits[0]).cast("bigint")


def ledger(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the measurements and ``failed_rules`` bits.

    Null ids, repeated rows and other columns of ``docs`` do no harm: each row
    is judged by its own text.
    """
    measured = docs.select("doc_id", measure(F.col("text")).alias("m"))
    return measured.select("doc_id", "m.*", failed_bits(F.col("m")).alias("failed_rules"))


def passes(failed_rules: Column, policy: str) -> Column:
    """Whether a document passes every rule of the policy."""
    return failed_rules.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and documents only it rejects.

    The second figure is what the policy would gain by dropping the rule.  One
    pass of counts over the distinct bit patterns; the texts are not read.
    """
    enforced = F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy])))
    patterns = ledger_rows.groupBy(enforced.alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask((name,))).cast("bigint").alias("bit"))
                                for name in POLICIES[policy]]))
    return (patterns.select("bits", "count", rules.alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this")))


def keep_good_documents(docs: DataFrame, policy: str = "web-2") -> DataFrame:
    """The rows of ``docs`` that pass the policy, columns unchanged."""
    judged = docs.select(F.struct(*docs.columns).alias("row"), measure(F.col("text")).alias("m"))
    return judged.where(passes(failed_bits(F.col("m")), policy)).select("row.*")


def quality_report(spark: SparkSession, source_dir: str, policy: str = "web-2") -> DataFrame:
    """Per document: the measurements, whether the base rules fail and the policy's verdict."""
    rows = ledger(read_table(spark, source_dir, "documents"))
    base_failed = ~passes(F.col("failed_rules"), "base-1")
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base_failed.alias("base_failed"),
                       (~base_failed & passes(F.col("failed_rules"), policy)).alias("kept"), "failed_rules")
