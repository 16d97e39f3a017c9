"""Personal data in texts, replaced by surrogates that look like what they stand for."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.columns import unused
from cartlens.sources.workspace import checkpoint_root

#: Titles that announce a person's name, with the gender they tell (n: none).
TITLES = {
    "Mr": "m", "Mr.": "m", "Mister": "m", "Herr": "m", "Herrn": "m", "Monsieur": "m", "Señor": "m", "Sr.": "m", "Г-н": "m", "Господин": "m",
    "Mrs": "f", "Mrs.": "f", "Ms": "f", "Ms.": "f", "Miss": "f", "Frau": "f", "Madame": "f", "Mme": "f", "Señora": "f", "Sra.": "f",
    "Г-жа": "f", "Госпожа": "f",
    "M.": "m", "Señorita": "f", "Srta.": "f", "Mlle": "f", "Mademoiselle": "f", "Sr": "m", "Sra": "f",
    "Dr": "n", "Dr.": "n", "Doctor": "n", "Doktor": "n", "Docteur": "n", "Dra.": "f", "Doctora": "f",
    "Prof": "n", "Prof.": "n", "Professor": "n", "Professeur": "n", "Profesor": "m", "Profesora": "f", "Professorin": "f",
}
SYLLABLES = {
    "latin": ["ba", "bel", "cor", "da", "del", "fa", "gar", "ha", "jo", "ka", "lin", "lo", "mar", "ne", "or", "pe", "ri", "sam", "te", "vi", "wen", "zo"],
    "cyrillic": ["ба", "вел", "гор", "да", "жел", "за", "кар", "ла", "ми", "на", "ор", "пет", "ри", "сам", "те", "фи", "хо", "ше", "ю"],
}
#: Endings by script and part of the name, for a man, a woman, or either.
ENDINGS = {
    "latin": {
        "given_m": ["us", "on", "rik"], "given_f": ["ia", "ina", "etta"], "given_n": ["is", "el", "yn"],
        "surname": ["man", "sen", "er"],
    },
    "cyrillic": {
        "given_m": ["ан", "ир", "ей"], "given_f": ["ана", "ина", "ия"], "given_n": ["ша", "ня", "ля"],
        "surname": ["ов", "ин", "ев"], "surname_f": ["ова", "ина", "ева"],
    },
}
_NAME = r"[^\W\d_a-zа-я][^\W\d_]+(?:-[^\W\d_]+)?"
#: Groups of digits as in 612 34 56 78 or 170 12 34 567, 91 123 45 67, 555-123-4567, and 170 1234567 or 30 12345-67.
_PAIRS, _THREE_PAIRS = r"(?:[ .-]\d\d){2,3}[ .-]\d{2,3}(?!\d)", r"[ ./-]\d{3}(?:[ .-]\d\d){2}(?!\d)"
_BLOCKS = r"(?:\(\d{2,5}\)|(?<!\d)\d{2,5})[ .-]?\d{3,4}[ .-]\d{3,4}(?!\d)"
_LONG = r"\d{5,9}(?:-\d{1,4})?(?!\d)"
_PHONES = [
    # With a country code: 8 digits or more in any of these groupings.
    rf"(?:\+|(?<![\w.,])00)\d{{1,3}}[ ./-]?(?:\(0\) ?)?(?:\d(?:[ .-]\d\d){{4}}(?!\d)|\d{{2,5}}{_PAIRS}|\d{{2,3}}{_THREE_PAIRS}|{_BLOCKS}"
    rf"|\(?\d{{2,5}}\)?[ ./-]{{1,2}}{_LONG}|\d{{8,12}}(?!\d))",
    # With an area code in brackets, or written as in 555-123-4567.
    r"\(\d{2,5}\)[ .-]?\d{3,4}[ .-]\d{3,4}(?!\d)",
    r"(?<![\w.,-])[2-9]\d\d-\d{3}-\d{4}(?![\w-])",
    r"\+\d{8,15}(?!\d)",
    # With a leading zero, as in 01 23 45 67 89 and 030 12345678.
    r"(?<![\w.,-])0\d{1,4}[ .-]\d{3,4}[ .-]\d{3,4}(?![\w-])",
    rf"(?<![\w.,])0(?:\d(?:[ .-]\d\d){{4}}(?!\d)|\d{{2,4}}(?:{_PAIRS}|{_THREE_PAIRS}|[ /-]{_LONG})|\d{{8,11}}(?!\w))",
    rf"\(0\d{{1,4}}\) ?(?:\d\d{_PAIRS}|\d{{3}}(?:[ .-]\d\d){{2}}(?!\d)|{_LONG})",
    r"\([2-9]\d\d\) ?\d{7}(?!\w)",
]
#: Digits that are a phone number only after a word such as PHONE_WORDS: numbers of any other kind look the same.
_UNMARKED_PHONES = [
    rf"(?<![\w.,]){_BLOCKS}",
    rf"(?<![\w.,])(?:[6-9]\d\d(?:[ .-]\d\d){{3}}(?!\d)|[89]\d{_THREE_PAIRS}|(?:[2-9]\d{{9}}|[6-9]\d{{8}})(?!\w|[.,]\d))",
    r"(?<![\w.,])[2-9]\d\d[ .-]\d{7}(?!\w)",
]
PHONE_WORDS = re.compile(
    r"(?i)\b(?:tel|telefon\w*|telephone|t[ée]l[ée]phone\w*|tel[ée]fono|phone|fax|mobile?|handy|m[óo]vil|portable|cell|call|ring|whatsapp|sms"
    r"|anruf\w*|ruf\w*|appel\w*|llam\w*)\b[^\d\n]{0,20}$"
)
CARD_WORDS = re.compile(r"(?i)\b(?:card|credit|visa|mastercard|\w*karte|carte|tarjeta)\b[^\d\n]{0,20}$")
#: What goes before the digits that tell a number from others: the country code, or the zero that stands in for it.
_DIALLED = re.compile(r"(?:\+|00)\d{1,3}(?=\D)(?:\W*\(0\))?|\(?0(?!\d\d\)?[ .-]*\d{3}[ .-]\d{4}$)")
_PATTERNS = {
    "email": r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}",
    "secret": r"(?<![\w/+-])(?=[\w/+-]*\d)(?=[\w/+-]*[A-Za-z])[A-Za-z0-9_/+-]{24,}(?![\w/+-])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<![\d+])(?!00\d{1,3}[ -]|0\d(?:[ -]\d\d){4}(?!\d))\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": "|".join(_PHONES),
    "unmarked": "|".join(_UNMARKED_PHONES),
}
NUMBERS = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in _PATTERNS.items()))
_TITLE = "|".join(sorted(map(re.escape, TITLES), key=len, reverse=True))
#: Several titles may follow each other; the M. of P.M. is none.
PERSON = re.compile(rf"(?<!\w)(?!(?<=\.)M\.)(?P<title>{_TITLE})(?:\s(?:{_TITLE})(?!\w))*\s(?P<names>{_NAME}(?: {_NAME}){{0,2}})")
#: Texts without a digit, an at sign or a title cannot hold any of the above.
MAY_HOLD = rf"[0-9@]|(?=[{''.join(sorted({t[0] for t in TITLES}))}])(?:{'|'.join(re.escape(t) for t in TITLES)})"


def _near_triggers(text: str, reach: int = 24) -> list[tuple[int, int]]:
    """The stretches of whole words around every digit and at sign, outside of which only persons can be."""
    spans: list[tuple[int, int]] = []
    for m in re.finditer("[0-9@]+", text):
        if spans and m.end() + reach <= spans[-1][1]:
            continue
        start, end = text.rfind(" ", 0, max(0, m.start() - reach)) + 1, text.find(" ", m.end() + reach)
        end = len(text) if end < 0 else end
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of every entity in order; equal entities have equal values however they are written.

    Names after a title are split into given names and surname, and the same
    names elsewhere in the text count as mentions of that person. Digits are a
    phone number if a country code, a leading zero, brackets or a word before
    them says so, and a card number if the check digit or such a word does.
    """
    found, names = [], {}
    for m in (m for span in _near_triggers(text) for m in NUMBERS.finditer(text, *span)):
        kind, start = m.lastgroup, m.start()
        before = text[max(0, start - 40) : start]
        if kind == "card" and not CARD_WORDS.search(before):
            digits = re.sub(r"\D", "", m.group())
            if _luhn(map(int, digits)) or (len(digits) == 13 and digits.startswith(("978", "979"))):
                continue
        if kind == "unmarked":
            if not PHONE_WORDS.search(before):
                continue
            kind = "phone"
        if kind == "phone" and (before := _DIALLED.match(m.group())):
            start += before.end()
        value = text[start : m.end()]
        found.append((start, m.end(), kind, re.sub(r"\D", "", value) if kind in ("phone", "card") else value.lower()))
    for m in PERSON.finditer(text) if any(t in text for t in TITLES) else ():
        *given, surname = m["names"].split(" ")
        for word in given:
            names.setdefault(word, "given_" + TITLES[m["title"]])
        names.setdefault(surname, "surname")
    if names:
        taken = iter([*found, (len(text), len(text), "", "")])
        start, end, *_ = next(taken)
        for m in re.finditer(rf"(?<!\w)(?:{'|'.join(map(re.escape, names))})(?!\w)", text):
            while end <= m.start():
                start, end, *_ = next(taken)
            if m.end() <= start:
                found.append((m.start(), m.end(), names[m.group()], m.group()))
        found.sort()
    return found


def surrogate(key: str, kind: str, value: str, attempt: int = 0) -> str:
    """A stand-in for ``value`` drawn by ``key``: same kind, script, gender and format; another draw for each attempt.

    After some attempts surrogates grow longer (an IP address becomes one of
    version 6), so a free one is found even where every value of a format is taken.
    """
    seed = hashlib.blake2b(f"{kind}\0{value}\0{attempt}".encode(), key=hashlib.blake2b(key.encode()).digest()).digest()
    draw = random.Random(seed)
    if kind.startswith(("given", "surname")):
        script = "cyrillic" if re.search("[Ѐ-ӿ]", value) else "latin"
        stem = "".join(draw.choices(SYLLABLES[script], k=2 + attempt // 4))
        ending = "surname_f" if kind == "surname" and re.search("[ая]$", value) and script == "cyrillic" else kind
        return (stem + draw.choice(ENDINGS[script][ending])).capitalize()
    more = "".join(draw.choices(string.digits, k=attempt // 8))
    if kind == "ip" and more:
        return "2001:db8:" + ":".join(f"{draw.getrandbits(16):x}" for _ in range(6))
    if kind == "ip":
        return ".".join(str(draw.randint(1, 254)) for _ in range(4))
    if kind == "card":
        digits = [draw.randint(1, 9), *(draw.randint(0, 9) for _ in value[1:]), *map(int, more)]
        if _luhn(map(int, value)) == 0:
            digits[-1] = (digits[-1] - _luhn(digits)) % 10
        return "".join(map(str, digits))
    if kind == "email":
        name, _, ending = value.rpartition(".")
        return _same_classes(name, draw) + "".join(draw.choices(string.ascii_lowercase, k=attempt // 4)) + "." + ending
    letters = "abcdef" if kind == "secret" and re.fullmatch("[0-9a-f]+", value) else string.ascii_lowercase
    return _same_classes(value, draw, letters) + (more if kind == "phone" else "")


def _luhn(digits) -> int:
    total = 0
    for i, d in enumerate(reversed(list(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10


def _same_classes(value: str, draw: random.Random, letters: str = string.ascii_lowercase) -> str:
    return "".join(draw.choice(string.digits) if c.isdigit() else draw.choice(letters) if c.isalpha() else c for c in value)


def replace_entities(text: str, surrogates: dict[str, str]) -> tuple[str, int]:
    """The text with every entity replaced, written as the original was, and their number."""
    out, at, found = [], 0, find_entities(text)
    for start, end, kind, value in found:
        old, new = text[start:end], surrogates[f"{kind}:{value}"]
        if kind in ("phone", "card"):
            digits = iter(new)
            new = re.sub(r"\d", lambda _: next(digits), old) + "".join(digits)
        elif old.isupper():
            new = new.upper()
        out += text[at:start], new
        at = end
    return "".join(out) + text[at:], len(found)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct ``entities`` (kind, value), no surrogate twice and none that is a real value.

    Each round draws a surrogate for every open entity, keeps the first of
    those that drew the same and are free, and lets the others draw again.
    Names of all kinds share one space, in which letter case does not count.
    """

    @F.pandas_udf("string")
    def drawn(kinds: pd.Series, values: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *x) for x in zip(kinds, values, attempts)], dtype=object)

    space = F.when(F.col("kind").rlike("^(given|surname)"), "name").otherwise(F.col("kind")).alias("space")
    real = entities.select(space, F.lower("value").alias("written"))
    done, waiting, attempt = None, entities, 0
    while True:
        draws = waiting.withColumn("surrogate", drawn("kind", "value", F.lit(attempt))).checkpoint()
        written = F.lower("surrogate").alias("written")
        taken = real if done is None else real.unionByName(done.select(space, written))
        first = F.min(F.struct("value", "kind", "surrogate")).alias("first")
        won = draws.groupBy(space, written).agg(first).join(taken, ["space", "written"], "left_anti")
        won = won.select("first.kind", "first.value", "first.surrogate").checkpoint()
        done = won if done is None else done.unionByName(won)
        waiting = draws.join(won, ["kind", "value"], "left_anti").select("kind", "value")
        if waiting.isEmpty():
            return done
        attempt += 1


def replace_personal_data(documents: DataFrame, key: str, count: str = "n_replaced") -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, and the number of replacements in ``count``.

    E-mail addresses, phone and card numbers, IP addresses, access tokens and
    titled persons are found; persons never named with a title are not. One entity has one surrogate in the whole table
    and different entities have different ones, so mentions still refer to the
    same thing. Other columns stay; null and empty texts stay as they are with
    0 replacements; repeated rows are treated alike.

    Surrogates travel by a hash of the text, so only texts that can hold
    personal data are shuffled, and copies of a text share one entry.
    """
    checkpoint_root(documents.sparkSession)
    text_hash, found = unused(documents, "text_hash", "surrogates")
    may_hold = F.coalesce(F.col("text").rlike(MAY_HOLD), F.lit(False))
    suspects = documents.where(may_hold).withColumn(text_hash, F.xxhash64("text"))

    def mentions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(h, k, v) for h, t in zip(batch.iloc[:, 0], batch.iloc[:, 1]) for k, v in {x[2:] for x in find_entities(t)}]
            yield pd.DataFrame(rows, columns=["text_hash", "kind", "value"]).astype({"text_hash": "int64"})

    @F.pandas_udf("text string, n int")
    def replaced(texts: pd.Series, surrogates: pd.Series) -> pd.DataFrame:
        rows = [(t, 0) if s is None else replace_entities(t, dict(s)) for t, s in zip(texts, surrogates)]
        return pd.DataFrame(rows, columns=["text", "n"])

    held = suspects.select(text_hash, "text").mapInPandas(mentions, "text_hash long, kind string, value string").distinct().checkpoint()
    # A given name after a title without gender is that of the man or woman of this name, if the table has one.
    known = held.where(F.col("kind").isin("given_m", "given_f")).groupBy("value").agg(F.min("kind").alias("known"))
    held = held.join(known, "value", "left").withColumn("as", F.when(F.col("kind") == "given_n", F.coalesce("known", "kind")).otherwise(F.col("kind")))
    surrogates = assign_surrogates(held.select(F.col("as").alias("kind"), "value").distinct(), key).withColumnRenamed("kind", "as")
    entry = F.struct(F.concat_ws(":", "kind", "value"), "surrogate")
    by_text = (
        held.join(surrogates, ["as", "value"]).groupBy("text_hash")
        .agg(F.map_from_entries(F.collect_list(entry)).alias(found)).withColumnRenamed("text_hash", text_hash)
    )
    columns = [F.col(c) for c in documents.columns]
    clean = documents.where(~may_hold).select(*columns, F.lit(0).alias(count))
    (new,) = unused(documents, "replaced")
    changed = suspects.join(by_text, text_hash, "left").withColumn(new, replaced("text", found))
    kept = [F.col(new)["text"].alias(c) if c.lower() == "text" else F.col(c) for c in documents.columns]
    return clean.unionByName(changed.select(*kept, F.col(new)["n"].alias(count)))
