"""Find and mask personal data: e-mail and IP addresses, card and phone numbers.

Patterns find values that stand alone.  A character tagger (BiLSTM with CRF
transitions), trained on labelled spans, adds those that patterns miss: numbers that
run into each other, such as two card numbers with a blank between, and national
phone numbers such as (555) 010-9999, which look like many other numbers.
It reads overlapping windows; what each window finds is reconciled over the whole
text, must stand free of other letters and digits, have the digits and checksum of its
kind, and never replaces a pattern's match.

Every such value holds a digit or an @, so windows without either can hold none
and are not read.  Null counts as an empty text.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
RESULT = "array<struct<kind:string,start:int,end:int,base:boolean>>"

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
NUMBERS = {
    # A match can only begin with a run of digits, so later digits of a run are not tried.
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(r"[0-9]([ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
#: A phone number without a country code: an area code, then one or two groups.
NATIONAL = re.compile(r"(\([0-9]{2,5}\) ?|[0-9]{3,5}[ /-])[0-9]{3,4}[ -]?[0-9]{3,5}")
DIGIT = re.compile("[0-9]")

WINDOW, STRIDE = 96, 48
#: Character classes of the tagger: digits, letters, then these one by one; 0 is any other character.
SIGNS = "@.-+() _%:/=\n"
CLASSES = len(SIGNS) + 4


def _class_table() -> np.ndarray:
    table = np.zeros(128, np.uint8)
    for code in range(128):
        char = chr(code)
        table[code] = 1 if char.isdigit() else 2 if char.islower() else 3 if char.isupper() else SIGNS.find(char) + 4 if char in SIGNS else 0
    return table


CLASS = _class_table()


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def valid(kind: str, value: str) -> bool:
    digits = "".join(DIGIT.findall(value))
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by pattern, in order of start, then kind."""
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        before = text[after:at]
        start = after + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        after = domain.end() if domain else at + 1
        at = text.find("@", after)
    if DIGIT.search(text):
        for kind, pattern in NUMBERS.items():
            found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m.group())]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def made_up_examples(count: int = 3000, seed: int = 11) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Labelled texts for training.  All words, addresses and numbers are made up."""
    draw = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(draw.choices("0123456789", k=n))

    def word() -> str:
        return "".join(draw.choices("etaoinshrdluücmé", k=draw.randint(1, 11)))

    def card() -> str:
        body = draw.choice("3456") + digits(draw.choice((13, 14, 14, 14)))
        full = next(body + d for d in "0123456789" if _luhn(body + d))
        return re.sub(r"(\d{4})(?=\d)", rf"\1{draw.choice(' -')}", full) if draw.random() < 0.3 else full

    def phone() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        if draw.random() < 0.4:
            return draw.choice((f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a} {b} {c}", f"0{a} {b}{c}", f"0{a}/{b}{c}", f"(0{a}) {b}{c}"))
        return draw.choice((f"+1 ({a}) {b}-{c}", f"+1 {a} {b} {c}", f"+{digits(2)} {a} {b}{c}", f"+1-{a}-{b}-{c}", f"+1{a}{b}{c}"))

    def account() -> str:
        return re.sub(r"(.{4})(?=.)", r"\1 ", draw.choice(("DE", "FR", "ES")) + digits(draw.choice((20, 22, 25))))

    makers = {
        "email": lambda: f"{re.sub('[üé]', '', word()) or 'a'}.{digits(2)}@{draw.choice(('mail', 'post', 'web'))}{digits(1)}.example.{draw.choice(('com', 'org', 'de'))}",
        "ip": lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4)),
        "card": card,
        "phone": phone,
    }
    others = (
        word, word, lambda: word().capitalize() + ".", lambda: digits(draw.randint(1, 13)), lambda: f"{digits(4)}-{digits(2)}-{digits(2)}",
        lambda: f"{digits(1)}.{digits(1)}", lambda: "".join(draw.choices("0123456789abcdef", k=24)), lambda: f"{word()}={digits(5)}{word()}",
        lambda: "AKIA" + "".join(draw.choices("ABCDEFGH0123456789", k=12)), lambda: f"({digits(2)})",
        account, lambda: f"{digits(1)}-{digits(3)}-{digits(5)}-{digits(1)}", lambda: f"{digits(3)} {digits(2)}",
    )
    made = []
    for _ in range(count):
        text, spans = word()[: draw.randint(0, 9)], []
        while len(text) < WINDOW:
            text += draw.choice("   \n") if text else ""
            # Often one value follows another at once.
            if draw.random() < (0.5 if spans and spans[-1][2] == len(text) - 1 else 0.3):
                kind = draw.choice(KINDS)
                value = makers[kind]()
                spans.append((kind, len(text), len(text) + len(value)))
                text += value
            else:
                text += draw.choice(others)()
        made.append((text, spans))
    return made


def _classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 128, CLASS[np.minimum(codes, 127)], 2)  # characters beyond ASCII count as letters


def train(examples: list[tuple[str, list[tuple[str, int, int]]]], epochs: int = 10) -> Tagger:
    """Fit a tagger; tags are 0 outside, then a first and a following tag per kind."""
    chars, gold = np.zeros((WINDOW, len(examples)), np.uint8), np.zeros((WINDOW, len(examples)), np.int64)
    for n, (text, spans) in enumerate(examples):
        seen = _classes(text[:WINDOW])
        chars[: len(seen), n] = seen
        for kind, start, end in spans:
            gold[start:end, n] = 2 * KINDS.index(kind) + 2
            gold[start : start + 1, n] -= 1
    tagger = Tagger(CLASSES, 2 * len(KINDS) + 1)
    tagger.fit(chars, gold, epochs)
    return tagger


def _windows(text: str) -> tuple[list[int], list[np.ndarray]]:
    """Starts and characters of the windows that hold a digit or an @."""
    seen = _classes(text)
    places = np.flatnonzero((seen == 1) | (seen == CLASS[ord("@")]))
    tiles = np.unique(places // STRIDE)
    starts = np.unique(np.concatenate((tiles, np.maximum(tiles - 1, 0)))) * STRIDE
    return starts.tolist(), [np.pad(w := seen[s : s + WINDOW], (0, WINDOW - len(w))) for s in starts]


def _tagged(tags: np.ndarray) -> list[tuple[str, int, int]]:
    """Runs of one kind in a tag sequence."""
    kind = (tags + 1) // 2
    edges = np.flatnonzero((np.diff(kind, prepend=-1) != 0) | (tags % 2 == 1))
    return [(KINDS[kind[a] - 1], int(a), int(b)) for a, b in zip(edges, [*edges[1:], len(tags)], strict=True) if kind[a]]


def _shaped(kind: str, value: str) -> bool:
    """Whether a tagged value can be of its kind."""
    if kind == "email":
        return "@" in value[1:] and DOMAIN.fullmatch(value.rpartition("@")[2]) is not None
    if kind == "phone" and NATIONAL.fullmatch(value):
        return len(DIGIT.findall(value)) in (10, 11)
    return NUMBERS[kind].fullmatch(value) is not None and valid(kind, value)


def _reconciled(votes: Counter, base: list[tuple[str, int, int]], text: str) -> list[tuple[str, int, int]]:
    """Spans that most windows agree on, none overlapping another or a pattern's."""
    taken, added = [s[1:] for s in base], []
    for kind, start, end in sorted(votes, key=lambda s: (-votes[s], s[1] - s[2], s)):
        free = not (text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum())
        if free and _shaped(kind, text[start:end]) and all(end <= a or start >= b for a, b in taken):
            added.append((kind, start, end))
            taken.append((start, end))
    return added


def find(texts: list[str | None], tagger: Tagger) -> list[list[tuple[str, int, int, bool]]]:
    """All spans of each text: (kind, start, end, found by pattern)."""
    base = [pattern_spans(t or "") for t in texts]
    votes = [Counter() for _ in texts]
    queue: list[tuple[int, int, np.ndarray]] = []

    def work_off() -> None:
        tags = tagger.decode(np.stack([w for *_, w in queue], axis=1))
        for (row, start, _), column in zip(queue, tags.T, strict=True):
            size = len(texts[row])
            for kind, a, b in _tagged(column):
                # A span at the edge of a window goes on in the next one.
                if (a > 0 or start == 0) and (b < WINDOW or start + WINDOW >= size):
                    votes[row][kind, start + a, min(start + b, size)] += 1
        queue.clear()

    for row, text in enumerate(texts):
        if text and ("@" in text or DIGIT.search(text)):
            for start, window in zip(*_windows(text), strict=True):
                queue.append((row, start, window))
                if len(queue) == 1024:
                    work_off()
    if queue:
        work_off()
    out = []
    for text, known, seen in zip(texts, base, votes, strict=True):
        spans = [(*s, True) for s in known] + [(*s, False) for s in _reconciled(seen, known, text or "")]
        out.append(sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))))
    return out


def spans(text: Column, docs: DataFrame, tagger: Tagger | None = None) -> Column:
    """An array column of all spans, by start and kind; offsets count characters."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger or train(made_up_examples()))

    @F.pandas_udf(RESULT)
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series(find(texts.tolist(), shared.value))

    return found(text)


def mask(docs: DataFrame, text_column: str = "text", tagger: Tagger | None = None) -> DataFrame:
    """The documents with each value replaced by its kind in angle brackets."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger or train(made_up_examples()))

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = texts.tolist()
        for row, found in enumerate(find(out, shared.value)):
            text, parts, after = out[row], [], 0
            for kind, start, end, _ in found:
                if start >= after:
                    parts += [text[after:start], f"<{kind}>"]
                after = max(after, end)
            if parts:
                out[row] = "".join(parts) + text[after:]
        return pd.Series(out, dtype=object)

    return docs.withColumn(text_column, masked(text_column))
