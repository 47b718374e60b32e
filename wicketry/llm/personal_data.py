"""Finds personal data in documents: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written in the usual way.  A character tagger learns from
those spans, and from the same spans written otherwise ("ann at example dot org",
slashes in a phone number), to find what the patterns miss.  What it marks must still
be a valid value of its kind, so it cannot add just any number.

The tagger reads windows that overlap by half.  Each character takes its tag from the
window that has it nearest the middle, and spans are read off the whole text's tags.
Every kind needs a digit, an at sign or a bracketed "at", so windows more than half a
window away from all of these can't hold a span and aren't read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketry.llm.char_tagger import Tagger, train
from wicketry.llm.tables import read_table
from wicketry.session import staged_table

KINDS = ("email", "ip", "card", "phone")
TRAINING_WINDOWS = 1_000
_CELL = 64
_WIDTH = 2 * _CELL
_SIGN = re.compile(r"[0-9@]|[\[({] ?at ?[\])}]", re.I)
_EMAIL_HERE = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL_HERE.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_EDGE = re.compile(r"\w")

Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _valid_ip(text: str) -> bool:
    parts = re.findall("[0-9]+", text)
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, in linear time for any text."""
    done = 0
    # A run of letters can only begin a match as a whole, or as what an earlier match left of it.
    while m := _EMAIL_HERE.match(text, done) or _EMAIL.search(text, done):
        done = m.end()
        yield m.span()


def shapes(text: str) -> list[tuple[int, int, int, bool]]:
    """All that looks like one of the kinds: kind, start, end and whether it is valid, kind by kind."""
    found = [(0, a, b, True) for a, b in _emails(text)]
    found += [(1, m.start(), m.end(), _valid_ip(m[0])) for m in _IP.finditer(text)]
    for m in _CARD.finditer(text):
        # Separators stand between digits only.
        if m.end() - m.start() >= 14 and 14 <= len(number := _digits(m[0])) <= 19:
            found.append((2, m.start(), m.end(), _luhn(number)))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((3, m.start(), m.end(), True))
    return found


def pattern_spans(text: str | None) -> list[Span]:
    """Valid matches of the fixed patterns as kind, start and end (exclusive, in code points)."""
    return [(k, a, b) for k, a, b, valid in shapes(text or "") if valid]


def sign_windows(text: str | None) -> list[int]:
    """Starts of the windows that may hold a span, in order."""
    text = text or ""
    cells = {m.start() // _CELL for m in _SIGN.finditer(text)}
    last = max(0, (len(text) - 1) // _CELL - 1)
    return [k * _CELL for k in sorted({min(max(c + d, 0), last) for c in cells for d in (-2, -1, 0, 1)})]


def _other_spelling(kind: int, text: str, rng: np.random.Generator) -> str:
    """The same kind of value with other digits, often written in another way."""
    text = re.sub("[0-9]", lambda m: str(rng.integers(10)), text)
    pick = lambda *options: options[rng.integers(len(options))]
    if kind == 0:
        text = text.replace("@", pick("@", " @ ", "(at)", " (at) ", "[at]", " [at] ", "{at}"))
        return text.replace(".", pick(".", ".", " . ", "(dot)", " (dot) ", "[dot]", " [dot] "))
    if kind == 1:
        return text.replace(".", pick(".", ".", " . ", "[.]", "(.)", ","))
    if kind == 2:
        digits = _digits(text)
        return pick("", "", " ", "-", ".", "/", "_", "  ").join(digits[i:i + 4] for i in range(0, len(digits), 4))
    groups = re.findall("[0-9]+", text)
    return pick("+", "+", "00", "") + pick(" ", "-", ".", "/", " / ", "").join(groups)


def _decoy(rng: np.random.Generator) -> str:
    """A number that is no personal data: a date, a time, an amount, a version or an order."""
    n = rng.integers(0, 10, 8)
    return (f"20{n[0]}{n[1]}-0{n[2]}-1{n[3]}", f"{n[0]}{n[1]}:{n[2]}{n[3]}", f"{n[0]}{n[1]}{n[2]},{n[3]}{n[4]}",
            f"{n[0]}.{n[1]}", f"{n[0]}{n[1]}{n[2]}{n[3]}{n[4]}{n[5]}"[:rng.integers(1, 7)])[rng.integers(5)]


def training_examples(texts: list[str], seed: int = 7) -> tuple[list[str], np.ndarray]:
    """Windows and their tags: each text as it is and twice with its spans written otherwise."""
    rng = np.random.default_rng(seed)
    out, tags = [], []
    for text in texts:
        # Numbers with a wrong check digit look the same; what is valid is decided after tagging.
        spans, end = [], 0
        for k, a, b, _ in sorted(shapes(text), key=lambda s: (s[1], -s[2])):
            if a >= end:
                spans.append((k, a, b))
                end = b
        for copy in range(3 if spans else 1):
            parts, marks, done = [], [], 0

            def add(piece: str, kind: int | None = None) -> None:
                parts.append(piece)
                marks.extend([0] * len(piece) if kind is None else [1 + 2 * kind] + [2 + 2 * kind] * (len(piece) - 1))

            for k, a, b in spans:
                before = text[done:a]
                if copy and done == 0 and rng.random() < 0.3:
                    before = f"{_decoy(rng)} {before}"
                add(before)
                add(_other_spelling(k, text[a:b], rng) if copy else text[a:b], k)
                done = b
            add(text[done:])
            # Spans fall anywhere in a window, also across its ends.
            whole = "".join(parts)
            shift = int(rng.integers(0, max(1, len(whole) - _WIDTH + 1)))
            row = np.zeros(_WIDTH, np.int8)
            cut = marks[shift:shift + _WIDTH]
            row[:len(cut)] = cut
            out.append(whole[shift:shift + _WIDTH])
            tags.append(row)
    return out, np.array(tags, np.int8).reshape(-1, _WIDTH).T


def _valid(kind: int, text: str) -> bool:
    """Whether marked text is a value of its kind once its separators are set right."""
    if kind == 0:
        plain = re.sub(r"\s*[\[({]?\s*\bat\b\s*[\])}]?\s*|\s*@\s*", "@", text, flags=re.I)
        plain = re.sub(r"\s*[\[({]\s*dot\s*[\])}]\s*|\s+dot\s+|\s*\.\s*", ".", plain, flags=re.I)
        return any((a, b) == (0, len(plain)) for a, b in _emails(plain))
    if re.search(r"[^\s0-9()\[\].,/_+-]", text):
        return False
    digits = _digits(text)
    if kind == 1:
        return _valid_ip(text)
    return 14 <= len(digits) <= 19 and _luhn(digits) if kind == 2 else 10 <= len(digits) <= 15


def _tagged_spans(text_at: dict[int, str], tags: dict[int, np.ndarray], size: int) -> Iterator[Span]:
    """Spans over all windows of one text, each character tagged by the window it lies deepest in."""
    places, marks = [], []
    for start in text_at:
        low = 0 if start == 0 else _CELL // 2
        high = _WIDTH if start + _WIDTH >= size else _WIDTH - _CELL // 2
        own = tags[start][low:high]
        at = np.flatnonzero(own)
        places.append(at + start + low)
        marks.append(own[at])
    if not places:
        return
    place, mark = np.concatenate(places), np.concatenate(marks)
    kind = (mark - 1) // 2
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1] + 1) | (kind[1:] != kind[:-1]) | (mark[1:] % 2 == 1)
    first = np.flatnonzero(new)
    for a, b in zip(first, np.append(first[1:], len(place))):
        yield int(kind[a]), int(place[a]), int(place[b - 1]) + 1


def _char(windows: dict[int, str], at: int) -> str:
    start = at // _CELL * _CELL
    for s in (start, start - _CELL):
        if s in windows and 0 <= at - s < len(windows[s]):
            return windows[s][at - s]
    return " "


def added_spans(windows: dict[int, str], tags: dict[int, np.ndarray], size: int, known: list[Span]) -> list[Span]:
    """Spans that the tagger finds beside the ``known`` ones: whole, valid values only."""
    out = []
    for kind, a, b in _tagged_spans(windows, tags, size):
        text = "".join(_char(windows, i) for i in range(a, b))
        a += len(text) - len(text := text.lstrip(" \t\r\n.,;:)]/-_"))
        b = a + len(text := text.rstrip(" \t\r\n.,;:([/-_+"))
        inside_word = _EDGE.match(_char(windows, a - 1)) if a else None
        if inside_word or _EDGE.match(_char(windows, b)) or not _valid(kind, text):
            continue
        if all(b <= x or a >= y for _, x, y in known):
            out.append((kind, a, b))
    return out


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], s[0], s[2])))


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            text = text or ""
            starts = sign_windows(text)
            known = pattern_spans(text) if starts else []
            rows.append((len(text), [k for k, _, _ in known], [a for _, a, _ in known], [b for _, _, b in known],
                         starts, [text[s:s + _WIDTH] for s in starts]))
        frame = pd.DataFrame(rows, columns=["size", "kinds", "starts", "ends", "window_starts", "windows"])
        frame.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
        yield frame


def train_tagger(windows: DataFrame, max_windows: int = TRAINING_WINDOWS) -> Tagger | None:
    """A tagger from the spans that the patterns find in the texts of column ``window``.

    At most about ``max_windows`` different windows are used, drawn by a hash of
    their text; None without any.
    """
    distinct = staged_table(windows.select("window").distinct(), "training-windows")
    share = min(1.0, max_windows / max(distinct.count(), 1))
    drawn = distinct.where(F.pmod(F.xxhash64("window"), F.lit(1_000_000)) < share * 1_000_000)
    texts = sorted(r[0] for r in drawn.collect())
    return train(*training_examples(texts), kinds=len(KINDS)) if texts else None


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """All personal data of each row of ``docs``.

    Returns ``doc_id``, ``known`` and ``found``: spans as ``kind:start:end`` (code
    points, end exclusive), joined by commas in the order of the text, those of the
    patterns alone and those with the tagger's added.  Without a ``tagger`` one is
    trained on ``docs``.  A null text is empty; every row is judged by itself, so
    null ids and repeated rows do no harm.
    """
    scanned = staged_table(docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        _scan, "doc_id bigint, size bigint, kinds array<int>, starts array<bigint>, ends array<bigint>, "
               "window_starts array<bigint>, windows array<string>"), "personal-data")
    if tagger is None:
        tagger = train_tagger(scanned.select(F.explode("windows").alias("window")))

    def tag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [w for ws in batch["windows"] for w in ws]
            tags = [column for i in range(0, len(texts), 512) for column in tagger.tag(texts[i:i + 512], _WIDTH).T] if tagger else []
            rows, used = [], 0
            for kinds, starts, ends, at, windows, size in zip(*(batch[c] for c in (
                    "kinds", "starts", "ends", "window_starts", "windows", "size"))):
                known = list(zip(map(int, kinds), map(int, starts), map(int, ends)))
                places = [int(a) for a in at]
                own = dict(zip(places, tags[used:used + len(places)]))
                used += len(places)
                more = added_spans(dict(zip(places, windows)), own, int(size), known) if own else []
                rows.append((_written(known), _written(known + more)))
            frame = pd.DataFrame(rows, columns=["known", "found"], dtype=object)
            frame.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield frame

    return scanned.mapInPandas(tag, "doc_id bigint, known string, found string")


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how much of each kind the patterns find, a digest of it, and all spans."""
    found = find_personal_data(read_table(spark, source_dir, "documents"))
    count = lambda kind: F.regexp_count("known", F.lit(f"{kind}:")).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2("known", 256).alias("base_sha256"),
                        F.col("found").alias("spans"))
