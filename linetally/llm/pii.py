"""Surrogates for personal data: the same entity always gets the same invented one of its kind.

A surrogate keeps the entity's format: letters stay letters of their script and case,
vowels stay vowels, digits stay digits and marks stay in place. The mapping is a keyed
permutation of all strings of a format, so two entities of one kind never share a surrogate,
none stands for itself, and no table of entities has to be kept or looked up. Only characters
outside ``CLASSES`` stay, so a name in another script, such as Chinese, is left in clear. Given
names map to given names of the same gender and script.

People are found by a form of address, by a common given name before another name, or after
"my name is". Once found, their names are replaced wherever the same text has them again, in
capitals too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.tables import read_table

# Characters that a surrogate may exchange for one another.
CLASSES = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóú", "àèìòù", "äöü",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
# Given names by gender and script: women's, men's, either's.
GIVEN_NAMES = (
    ("Alice", "Anna", "Barbara", "Camille", "Carmen", "Charlotte", "Clara", "Elena", "Elizabeth", "Emily", "Emma", "Hannah",
     "Isabel", "Jennifer", "Jessica", "Julia", "Karen", "Laura", "Linda", "Lisa", "Lucia", "Margaret", "Maria", "Marie",
     "Mary", "Nancy", "Olivia", "Patricia", "Sandra", "Sarah", "Sofia", "Sophie", "Susan"),
    ("Andrew", "Anthony", "Antonio", "Carlos", "Charles", "Daniel", "David", "Edward", "François", "George", "Hans", "Henry",
     "James", "John", "Joseph", "José", "Juan", "Kevin", "Klaus", "Lucas", "Luis", "Martin", "Matthew", "Michael", "Paul",
     "Peter", "Pierre", "Richard", "Robert", "Stephen", "Thomas", "Wolfgang"),
    ("Alex", "Casey", "Jamie", "Jordan", "Morgan", "Robin", "Sam", "Taylor"),
    ("Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"),
    ("Александр", "Алексей", "Дмитрий", "Иван", "Михаил", "Николай", "Сергей", "Юрий"),
)
# Forms of address, followed by a name.
TITLES = ("Mr", "MR", "Mrs", "MRS", "Ms", "Miss", "Dr", "DR", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor",
          "Señora", "Sr", "Sra", "Г-н", "Г-жа")

CAPITAL = r"[^\W\d_a-zß-öø-ÿа-яёά-ώ]"
# O'Brien and Kennedy-Smith are one name each; the S of BROWN'S isn't part of it.
NAME = rf"{CAPITAL}(?:['’-](?!S\b){CAPITAL}|[^\W\d_])+"
NAMES = re.compile(rf"(?<![\w@]){NAME}(?![\w@])")
GIVEN = "|".join(form for names in GIVEN_NAMES for name in names for form in (name, name.upper()))
# Words before a credential; bare ones are common in prose, so only an equals sign or a quote makes them one.
PASSWORD = "[Pp](?:ass(?:word|wd|phrase)|wd|ASS(?:WORD|WD|PHRASE)|WD)"
KEY = "[AaSsPp](?:pi|PI|ccess|CCESS|ecret|ECRET|rivate|RIVATE|uth|UTH)[ _-]?(?:[Kk]ey|KEY|[Tt]oken|TOKEN)"
BARE = "[KkTtSs](?:ey|EY|oken|OKEN|ecret|ECRET)"
VALUE = r"""[^\s"'`<>,;&]{%d,}[^\s"'`<>,;&.:!?)\]}]"""
# A group is named after the kind of entity, with a form after an underscore where a kind has several. What stands before the
# group stays. Alternatives begin with what rules out most places, since all texts are searched.
PATTERN = re.compile(
    r"(?P<email>(?<![\w.+%-])[\w.+%-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})"
    rf"""|{PASSWORD}["']?\s{{0,3}}[:=]\s{{0,3}}(?:"(?P<secret_double>[^"\n]{{4,}})"|'(?P<secret_single>[^'\n]{{4,}})'|(?P<secret_password>{VALUE % 3}))"""
    rf"""|{KEY}["']?\s{{0,3}}[:=]\s{{0,3}}["']?(?P<secret_key>{VALUE % 7})"""
    rf"""|{BARE}["']?\s{{0,3}}(?:=\s{{0,3}}["']?|:\s{{0,3}}["'])(?P<secret_bare>{VALUE % 7})"""
    r"|(?=\d)(?:(?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d))"
    r"|(?P<card>(?<![\d-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\d-])))"
    r"|(?<!\w)(?:[Bb](?:earer|EARER)\s{1,3}(?P<secret_bearer>(?=[\w.~+/-]*[\d_~+/])[\w.~+/-]{7,}[\w~+/-]=*)"
    r"|(?P<secret>A(?:KIA|SIA)[0-9A-Z]{16}\b)"
    r"|[A-Z]{2}(?P<iban>\d{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){2,6}(?: ?(?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?)\b"
    r"|(?P<ip_long>(?<!:)(?=[A-Fa-f:]*\d)(?:(?:[\dA-Fa-f]{1,4}:){7}[\dA-Fa-f]{1,4}|(?=[\dA-Fa-f:]*::)(?:[\dA-Fa-f]{0,4}:){2,7}[\dA-Fa-f]{1,4})(?![\w:]))"
    r"|(?P<phone>(?<!\+)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?!\d))"
    r"|(?P<phone_abroad>(?<!\+)(?:\+|00)[1-9](?:[ ()./-]{0,3}\d){6,14}(?!\d))"
    r"|(?P<phone_national>(?<![.,+/-])(?!\d{1,2}[./-]\d{1,2}[./-]\d{4}\b)\(?0[1-9](?:[ ()./-]{0,2}\d){7,9}(?!\d))"
    rf"|(?={CAPITAL})(?P<name>(?:{'|'.join(TITLES)})\.? {NAME}(?: {NAME})?|(?:{GIVEN})(?: {CAPITAL}\.)? {NAME})"
    rf"|[Mm]y name is (?P<name_given>{NAME}(?: {NAME})?))"
)

GIVEN_FORMS = {name: names for names in GIVEN_NAMES for name in names}

HEX = ("0123456789abcdef",)


def _draw(key: bytes, *parts: object) -> int:
    return int.from_bytes(blake2b(repr(parts).encode("utf-8", "surrogatepass"), key=key, digest_size=8).digest(), "big")


@lru_cache
def _class_of(classes: tuple[str, ...]) -> dict[str, int]:
    return {c: k for k, chars in enumerate(classes) for c in chars}


def _move(values: list[int], sizes: list[int], key: bytes, context: tuple, back: bool = False) -> None:
    """Moves each value by an amount drawn from all others, from left to right and from right to left, or undoes it."""
    places = range(len(values))
    turns = [(0, k) for k in places] + [(1, k) for k in reversed(places)]
    for turn, k in reversed(turns) if back else turns:
        step = _draw(key, *context, turn, k, values[:k], values[k + 1:])
        values[k] = (values[k] + (-step if back else step)) % sizes[k]


def exchange(values: list[int], sizes: list[int], key: bytes, *context: object) -> list[int]:
    """A keyed permutation of all lists of numbers below ``sizes`` that leaves none as it was.

    The numbers are moved, the first goes one up, and the moves are undone. As going up
    changes every list, so do all steps together.
    """
    values = list(values)
    if values:
        _move(values, sizes, key, context)
        values[0] = (values[0] + 1) % sizes[0]
        _move(values, sizes, key, context, back=True)
    return values


def permute(text: str, key: bytes, kind: str, exchangeable: tuple[str, ...] = CLASSES) -> str:
    """Exchanges the characters of ``text`` within their classes; marks and upper case stay in place."""
    lower = [c.lower() if len(c.lower()) == 1 else c for c in text]
    classes = [_class_of(exchangeable).get(c) for c in lower]
    places = [k for k, found in enumerate(classes) if found is not None]
    shape = "".join(c if found is None else chr(found) for c, found in zip(lower, classes))
    chars = [exchangeable[classes[k]] for k in places]
    found = exchange([c.index(lower[k]) for c, k in zip(chars, places)], [len(c) for c in chars], key, kind, shape)
    for k, c, value in zip(places, chars, found):
        lower[k] = c[value]
    return "".join(new.upper() if old.isupper() else new for old, new in zip(text, lower))


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


def _card(text: str, key: bytes) -> str:
    """Permutes all digits but the last, which keeps the card number's checksum as valid or invalid as it was."""
    want = _luhn(re.sub(r"\D", "", text))
    head = permute(text[:-1], key, "card")
    return next(head + d for d in "0123456789" if _luhn(re.sub(r"\D", "", head + d)) == want)


def _ip(text: str, key: bytes) -> str:
    if ":" in text:
        return permute(text, key, "ip", HEX)
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return permute(text, key, "ip")
    return ".".join(map(str, exchange(parts, [256] * 4, key, "ip")))


def _email(text: str, key: bytes) -> str:
    """People of one domain keep a domain in common."""
    local, domain = text.rsplit("@", 1)
    host, top = domain.rsplit(".", 1)
    return f"{permute(local, key, 'local ' + domain.lower())}@{permute(host, key, 'host')}.{top}"


def _secret(text: str, key: bytes) -> str:
    """Hexadecimal strings stay hexadecimal."""
    return permute(text, key, "secret", HEX if re.fullmatch("[0-9a-f]+", text) else CLASSES)


def _is_title(word: str) -> bool:
    return word.rstrip(".") in TITLES


def _name(text: str, key: bytes) -> str:
    out = []
    for k, word in enumerate(text.split(" ")):
        given = word if word in GIVEN_FORMS else word.title()
        names = GIVEN_FORMS.get(given)
        if names:
            order = sorted(names, key=lambda n: _draw(key, "given", n))
            new = order[(order.index(given) + 1) % len(order)]
            out.append(new.upper() if word.isupper() else new)
        else:
            new = word if k == 0 and _is_title(word) else permute(word, key, "surname")
            while new.title() in GIVEN_FORMS:  # these stand for given names
                new = permute(new, key, "surname")
            out.append(new)
    return " ".join(out)


@lru_cache(maxsize=100_000)
def surrogate(kind: str, text: str, key: bytes) -> str:
    """The invented entity that stands for ``text``; kinds are those of ``PATTERN``."""
    special = {"card": _card, "ip": _ip, "email": _email, "secret": _secret, "name": _name}.get(kind)
    return special(text, key) if special else permute(text, key, kind)


def _found(match: re.Match) -> tuple[str, str]:
    """Kind and text of the entity in a match."""
    return match.lastgroup.split("_")[0], match[match.lastgroup]


def entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each entity in ``text``, in order and apart from one another."""
    found = [(*m.span(m.lastgroup), _found(m)[0]) for m in PATTERN.finditer(text)]
    people = {word.lower() for start, end, kind in found if kind == "name" for word in text[start:end].split(" ") if not _is_title(word)}
    if not people:
        return found
    again = [(*m.span(), "name") for m in NAMES.finditer(text) if m[0].lower() in people]
    apart, last = [], 0
    for start, end, kind in sorted(found + again, key=lambda span: (span[0], -span[1])):
        if start >= last:
            apart.append((start, end, kind))
            last = end
    return apart


def replaced(text: str, key: bytes) -> tuple[str, int]:
    """The text with surrogates, and how many it has."""
    parts, last, found = [], 0, entities(text)
    for start, end, kind in found:
        parts += [text[last:start], surrogate(kind, text[start:end], key)]
        last = end
    return "".join([*parts, text[last:]]), len(found)


def _replaced(batches: Iterator[pa.RecordBatch], key: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out, counts = [], []
        for text in batch.column(1).to_pylist():
            n = 0
            if text:
                text, n = replaced(text, key)
            out.append(text)
            counts.append(n)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(out, pa.string()), pa.array(counts, pa.int64())], names=["id", "text", "n_replaced"])


def replace_entities(
    df: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per input row: the id, the text with surrogates, and ``n_replaced``.

    Keep ``key`` secret: with it the surrogates can be turned back. NULL texts stay
    NULL, repeated rows give equal results and other columns are ignored.
    """
    secret = blake2b(key.encode()).digest()
    return df.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(
        lambda batches: _replaced(batches, secret), "id BIGINT, text STRING, n_replaced BIGINT",
    ).withColumnsRenamed({"id": id_column, "text": text_column})


def _entities(batches: Iterator[pa.RecordBatch], key: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {(kind, text[start:end]) for text in batch.column(0).to_pylist() if text for start, end, kind in entities(text)}
        rows = [(kind, text, surrogate(kind, text, key)) for kind, text in sorted(found)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], pa.string()) for k in range(3)], names=["kind", "entity", "surrogate"])


def surrogate_collisions(df: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Surrogates that stand for more than one entity of a table, ignoring case; empty if all are distinct."""
    secret = blake2b(key.encode()).digest()
    found = df.select(text_column).mapInArrow(
        lambda batches: _entities(batches, secret), "kind STRING, entity STRING, surrogate STRING")
    return (
        found.select("kind", F.lower("surrogate").alias("surrogate"), F.lower("entity").alias("entity")).distinct()
        .groupBy("kind", "surrogate").agg(F.count("*").alias("entities")).where("entities > 1")
    )


def documents_with_surrogates(spark: SparkSession, tables_dir: str, key: str = "linetally") -> DataFrame:
    """All documents with surrogates for personal data and credentials."""
    return replace_entities(read_table(spark, tables_dir, "documents"), key)
