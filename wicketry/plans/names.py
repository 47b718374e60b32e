"""Finds the spellings that stand for one player, from the lists they appear on.

Scorers write a player as ``H Lumonmoor``, ``HK Lumonmoor``, ``Hana K Lumonmoor``
or ``Lumonmoor, Hana``, in any case, with or without accents, and mistype
surnames.  Names are compared within one side (a club or a team), where few
people share a surname.  Two spellings on one list are two people.

Lists come as ``side, list_id, player_name``.  Rows without a side or a name
are ignored, and repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketry.session import cut_lineage

# Shorter surnames must agree exactly: one letter makes another name of them.
MIN_TYPO_LENGTH = 4
FAMILY = ["side", "surname", "initial"]


def _latin_folds() -> tuple[str, str]:
    """Lower-case Latin letters U+00C0..U+017F that fold to a plain ASCII letter.

    Built from Unicode decomposition (letter plus combining marks); letters
    with a stroke, which do not decompose, are added by hand.
    """
    import unicodedata

    src, dst = [], []
    for cp in range(0xC0, 0x180):
        ch = chr(cp).lower()
        base = unicodedata.normalize("NFKD", ch)[0]
        if ch not in src and len(ch) == 1 and base.isascii() and base.isalpha() and base != ch:
            src.append(ch)
            dst.append(base)
    for ch, base in (("ł", "l"), ("ø", "o"), ("đ", "d"), ("ı", "i"), ("ħ", "h")):
        if ch not in src:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, PLAIN = _latin_folds()


def _folded(text: Column) -> Column:
    """Lower case without accents."""
    return F.regexp_replace(F.translate(F.lower(text), ACCENTED, PLAIN), r"\p{Mn}", "")


def with_name_parts(spellings: DataFrame) -> DataFrame:
    """Add ``written_surname, initial, first_name, middle`` of ``player_name``.

    Parts that a spelling leaves out are null; without any given name the
    initial is empty.
    """
    name = F.trim(F.regexp_replace("player_name", r"\s+", " "))
    swapped = F.regexp_replace(name, r"^([^,]*[^, ]) ?, ?(.+)$", "$2 $1")
    given = F.regexp_extract("_name", r"^(.+) [^ ]+$", 1)
    # One or two capitals alone are initials; a longer first word is a name.
    initials = F.col("_given").rlike(r"^\p{Lu}{1,2}$")
    words = F.split("_given", " ")
    middle = F.when(initials, F.substring("_given", 2, 1)).otherwise(F.substring(F.get(words, F.lit(1)), 1, 1))
    return (spellings.withColumn("_name", swapped).withColumn("_given", given)
            .withColumn("written_surname", _folded(F.element_at(F.split("_name", " "), -1)))
            .withColumn("initial", _folded(F.substring("_given", 1, 1)))
            .withColumn("first_name", F.when(~initials & (F.length(words[0]) > 1), _folded(words[0])))
            .withColumn("middle", F.when(middle != "", _folded(middle)))
            .drop("_name", "_given"))


def with_usual_surname(spellings: DataFrame) -> DataFrame:
    """Add ``surname``: the side's most listed surname at most one slip away.

    A slip is a letter too many, too few, replaced or moved.  Surnames that
    differ by one agree once each loses at most one letter, so grouping by what
    is left finds them without comparing surnames in pairs.
    """
    text = F.col("written_surname")
    shortened = F.transform(F.sequence(F.lit(1), F.length(text)),
                            lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))))
    left = F.when(F.length(text) >= MIN_TYPO_LENGTH, F.array_distinct(F.concat(F.array(text), shortened))) \
        .otherwise(F.array(text))
    surnames = spellings.groupBy("side", "written_surname").agg(F.sum("listings").alias("n"))
    forms = surnames.select("side", "written_surname", "n", F.explode(left).alias("left"))
    best = forms.groupBy("side", "left").agg(F.max(F.struct("n", "written_surname")).alias("best"))
    usual = (forms.join(best, ["side", "left"]).groupBy("side", "written_surname")
             .agg(F.max("best")["written_surname"].alias("surname")))
    return spellings.join(usual, ["side", "written_surname"])


def _spellings(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct list entries, and each side's spellings with their parts.

    Both are read from several branches, so each is worked out once.
    """
    entries = cut_lineage(lists.where("side is not null and player_name is not null").select(
        "side", "list_id", "player_name").distinct())
    counted = entries.groupBy("side", "player_name").agg(F.count(F.lit(1)).alias("listings"))
    return entries, cut_lineage(with_usual_surname(with_name_parts(counted)))


def _listed_together(entries: DataFrame, spellings: DataFrame) -> DataFrame:
    """Pairs of spellings of one surname and initial that stand on one list."""
    named = entries.join(spellings.select(*FAMILY, "player_name"), ["side", "player_name"])
    one = named.withColumnRenamed("player_name", "name_1")
    two = named.withColumnRenamed("player_name", "name_2")
    return one.join(two, [*FAMILY, "list_id"]).where("name_1 < name_2").select("side", "name_1", "name_2").distinct()


def same_person_pairs(lists: DataFrame) -> DataFrame:
    """Pairs ``side, name_1, name_2`` of different spellings that may name one person.

    Surnames agree up to a slip, initials agree, and first names and middle
    initials agree where both spellings have them.  An initial that fits two
    relatives is paired with both.  ``name_1`` comes first in byte order.
    """
    entries, spellings = _spellings(lists)
    parts = ["player_name", "first_name", "middle"]
    one = spellings.select(*FAMILY, *[F.col(c).alias(f"{c}_1") for c in parts])
    two = spellings.select(*FAMILY, *[F.col(c).alias(f"{c}_2") for c in parts])
    agree = [F.coalesce(F.col(f"{c}_1") == F.col(f"{c}_2"), F.lit(True)) for c in ("first_name", "middle")]
    pairs = one.join(two, FAMILY).where(F.col("player_name_1") < F.col("player_name_2")).where(agree[0] & agree[1])
    return pairs.select("side", F.col("player_name_1").alias("name_1"), F.col("player_name_2").alias("name_2")).join(
        _listed_together(entries, spellings), ["side", "name_1", "name_2"], "left_anti")


def resolve_persons(lists: DataFrame) -> DataFrame:
    """The person behind each side's spellings.

    A person is a first name and a usual surname.  A spelling with initials
    only joins the one first name of its side that fits; where several fit, or
    where it stands on a list beside a namesake, it stays a person of its own,
    told by all the initials known.
    Returns ``side, player_name, person_key, canonical_name`` (the person's most
    listed spelling) and ``listings``.
    """
    entries, spellings = _spellings(lists)
    known = spellings.groupBy(*FAMILY).agg(*[
        F.when(F.min(c) == F.max(c), F.min(c)).alias(f"only_{c}") for c in ("first_name", "middle")])
    together = _listed_together(entries, spellings)
    apart = together.select("side", F.explode(F.array("name_1", "name_2")).alias("player_name")).distinct() \
        .withColumn("_apart", F.lit(True))
    alone = F.col("_apart").isNull()
    initials = F.concat("initial", F.coalesce("middle", F.when(alone, F.col("only_middle")), F.lit("")))
    first = F.coalesce("first_name", F.when(alone, F.col("only_first_name")), initials)
    keyed = spellings.join(known, FAMILY).join(apart, ["side", "player_name"], "left").withColumn(
        "person_key", F.concat_ws(" ", first, "surname"))
    names = keyed.groupBy("person_key", "player_name").agg(F.sum("listings").alias("n"))
    usual = names.groupBy("person_key").agg(F.max(F.struct("n", "player_name"))["player_name"].alias("canonical_name"))
    return keyed.join(usual, "person_key").select("side", "player_name", "person_key", "canonical_name", "listings")
