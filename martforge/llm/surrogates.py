"""Personal data replaced by surrogates that keep the text natural.

Every entity gets a surrogate drawn with a secret key from its kind and value,
so one person or number has the same surrogate in all documents. Surrogates
look like what they replace: same length and punctuation of numbers, valid
check digits, same script and gender of names. A name that follows a title is
replaced wherever the document repeats it, with or without the title.

A check over the whole corpus keeps surrogates distinct: an entity whose
surrogate is taken, or is a real value of the corpus, draws again. That is
rare, so documents are rewritten where they are read, and only those with such
an entity are told of its later draw.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import materialize

#: Titles that announce a name, by the gender they tell.
TITLES = {
    "male": ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Signor", "господин", "г-н", "κύριος"],
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Signora", "госпожа", "г-жа", "κυρία"],
    "any": ["Dr", "Prof"],
}
#: By script: syllables of surrogate names, and endings of male, female and family names.
NAME_PARTS = {
    "latin": (["al", "ber", "cor", "da", "el", "fa", "ger", "hel", "is", "jo", "ka", "lo", "mar", "nor", "or", "per", "ri", "sa", "te", "vi"],
              {"male": ["bert", "dric", "mund", "win"], "female": ["ina", "ela", "linda", "ria"], "family": ["man", "son", "ler", "dorf"]}),
    "cyrillic": (["ал", "бо", "вла", "го", "де", "же", "ис", "ка", "лю", "ми", "ни", "ол", "ра", "све", "та", "яр"],
                 {"male": ["слав", "мир", "дан", "тин"], "female": ["слава", "мила", "дана", "тина"], "family": ["енко", "ич", "юк", "ых"]}),
    "greek": (["αλ", "βα", "γε", "δη", "ευ", "θε", "ιω", "κα", "λε", "μα", "νι", "πε", "ρα", "στε", "φι", "χα"],
              {"male": ["νος", "δης", "τος", "ρης"], "female": ["νη", "ρα", "λια", "τη"], "family": ["ίδης", "άκης", "όγλου", "έας"]}),
}

#: First names with these last letters are taken for female where no title tells.
_FEMALE_ENDS = "aeаяαη"
_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
_TITLE = "|".join(sorted(_GENDER, key=len, reverse=True))
_WORD = r"[^\W\d_]+(?:[-'’][^\W\d_]+)*"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_EMAIL = r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"
_KEY_ID = r"AKIA[0-9A-Z]{16}\b"
_SECRET_NAME = r"(?i:password|passwd|secret|token|api[_-]?key)[\"']?\s*[=:]\s*[\"']?"
_SECRET = r"[0-9A-Za-z_+/-]{8,}"
_IP = rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\w)"
_IPV6 = r"(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])"
_IBAN = r"[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?!\w)"
_SSN = r"(?!000|666|9\d\d)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
_LOCAL_PHONE = r"\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}"
#: A card number in its usual groups, not one that starts in the number before.
_CARD_GROUPS = r"(?:\d{13,19}|\d{4}[ -](?:\d{4}[ -]\d{4}[ -]\d{1,7}|\d{6}[ -]\d{5}))(?!\w|[ -]\d{4}(?!\w))"
#: Numbers may contain spaces, and names have several words: neither may run on
#: into the entity that follows.
_NO_NEXT_NUMBER = rf"(?!(?<= )(?:{_IP}|{_LOCAL_PHONE}(?!\w)|{_CARD_GROUPS}|{_EMAIL}))"
_NAME_WORD = rf"(?!{_EMAIL}|{_KEY_ID}|{_SECRET_NAME}{_SECRET}|(?:{_TITLE})\b\.? {_WORD}){_WORD}"
#: The group that has an entity's kind as its name is what is replaced.
_ENTITY = re.compile(
    rf"(?<![\w.+-])(?P<email>{_EMAIL})"
    rf"|\b(?P<key_id>{_KEY_ID})"
    rf"|\b{_SECRET_NAME}(?P<secret>{_SECRET})"
    rf"|(?<![\w.])(?P<ip>{_IP})"
    rf"|(?<![\w:.])(?P<ipv6>{_IPV6})"
    rf"|(?<!\w)(?P<iban>{_IBAN})"
    rf"|(?<![\w-])(?P<ssn>{_SSN})"
    rf"|(?<![\w+])(?P<phone>\+\d{{1,3}}[ .-]?\(?\d{{1,4}}\)?[ .-]?\d{{2,4}}(?:[ .-]?{_NO_NEXT_NUMBER}\d{{2,4}}){{1,3}}|{_LOCAL_PHONE})(?!\w)"
    rf"|(?<!\w)(?P<card>\d(?:[ -]?\d){{12}}(?:[ -]?{_NO_NEXT_NUMBER}\d){{0,6}})(?!\w)"
    rf"|\b(?P<title>{_TITLE})\b\.? (?P<name>{_NAME_WORD}(?: {_NAME_WORD}){{0,2}})")
_MAY_HAVE = re.compile(rf"[\d@=:]|AKIA|\b(?:{_TITLE})\b")


@dataclass(frozen=True)
class Entity:
    """A piece of personal data; equal kind and value mean the same entity."""

    kind: str
    value: str
    start: int
    end: int


def find_entities(text: str) -> list[Entity]:
    """The entities of a text in their order. A name whose title tells no gender
    has the kind ``any``. Card and account numbers need valid check digits."""
    found, names = [], {}
    for m in _ENTITY.finditer(text) if _MAY_HAVE.search(text) else ():
        if not m["name"]:
            kind, raw = m.lastgroup, m[m.lastgroup]
            value = re.sub(r"\D", "", raw) if kind in ("phone", "card", "ssn") else raw.lower() if kind in ("email", "ipv6") else raw.replace(" ", "") if kind == "iban" else raw
            if kind == "card" and _luhn(value) or kind == "iban" and _iban_rest(value) != 1:
                continue
            found.append(Entity(kind, value, *m.span(kind)))
            continue
        words = []
        for word in re.finditer(r"\S+", m["name"]):
            if not word[0][0].isupper() and word[0][0].lower() != word[0][0].upper():
                break
            words.append(word)
        for i, word in enumerate(words):
            kind = "family" if i == len(words) - 1 else _GENDER[m["title"]]
            found.append(Entity(kind, word[0].lower(), m.start("name") + word.start(), m.start("name") + word.end()))
            if len(word[0]) > 1 and names.get(word[0], "any") == "any":
                names[word[0]] = kind
    return sorted([*found, *_repeated(text, names, found)], key=lambda e: e.start) if names else found


def _repeated(text: str, names: dict[str, str], found: list[Entity]) -> Iterator[Entity]:
    """Other mentions of the names, written as they were after the title."""
    places, at = found, 0
    for m in re.finditer(rf"(?<![\w@.+-])(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})(?![\w@]|-\w)", text):
        while at < len(places) and places[at].end <= m.start():
            at += 1
        if at == len(places) or places[at].start >= m.end():
            yield Entity(names[m[0]], m[0].lower(), *m.span())


def _likely_gender(name: str) -> str:
    return "female" if name[-1] in _FEMALE_ENDS else "male"


class Draw:
    """Choices that only the key, the entity and the attempt decide."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int) -> None:
        seed = hmac.digest(key, f"{kind}\0{attempt}\0{value}".encode(), "sha256")
        self.number = int.from_bytes(hashlib.shake_256(seed).digest(len(value) + 40), "big")

    def below(self, size: int) -> int:
        self.number, choice = divmod(self.number, size)
        return choice

    def like(self, char: str) -> str:
        """A digit for a digit; for a letter one of its case and alphabet."""
        if char.isdigit():
            return str(self.below(10))
        if not char.isalpha():
            return char
        if char.isascii():
            return chr((97 if char.islower() else 65) + self.below(26))
        near = [c for c in map(chr, range(ord(char) & ~31, (ord(char) | 31) + 1)) if c.isalpha() and c.islower() == char.islower()]
        return near[self.below(len(near))]


def _luhn(digits: str) -> int:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def _iban_rest(value: str) -> int:
    """The remainder that is 1 for a valid account number."""
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97


def _script(word: str) -> str | None:
    code = ord(word[0])
    return "latin" if code < 0x250 else "greek" if 0x370 <= code < 0x400 else "cyrillic" if 0x400 <= code < 0x530 else None


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """A replacement for ``value``, of the same kind and format."""
    draw = Draw(key, kind, value, attempt)
    if kind in ("male", "female", "family"):
        if not (script := _script(value)):
            return "".join(map(draw.like, value))
        syllables, endings = NAME_PARTS[script]
        stem = "".join(syllables[draw.below(len(syllables))] for _ in range(2 + attempt))
        return stem + endings[kind][draw.below(len(endings[kind]))]
    if kind == "ipv6":
        return "".join("123456789abcdef"[draw.below(15)] if c != ":" else c for c in value)
    if kind == "iban":
        body = "".join(map(draw.like, value[4:]))
        return f"{value[:2]}{98 - _iban_rest(f'{value[:2]}00{body}'):02}{body}"
    if kind == "ssn":
        return f"{1 + draw.below(665):03}{1 + draw.below(99):02}{1 + draw.below(9999):04}"
    if kind == "ip":
        return ".".join(str(1 + draw.below(254)) for _ in range(4))
    if kind == "email":
        name, _, top = value.rpartition(".")
        return f"{''.join(map(draw.like, name))}.{top}"
    if kind == "key_id":
        return value[:4] + "".join(map(draw.like, value[4:]))
    if kind == "secret":
        is_hex = re.fullmatch("[0-9a-f]+", value)
        return "".join("0123456789abcdef"[draw.below(16)] if is_hex else draw.like(c) for c in value)
    digits = value[0] + str(2 + draw.below(8)) + "".join(map(draw.like, value[2:]))
    if kind == "card":  # the last digit keeps a valid number valid
        digits = next(d for d in (digits[:-1] + str(last) for last in range(10)) if _luhn(d) == _luhn(value))
    return digits


def _in_format(raw: str, kind: str, new: str) -> str:
    if kind in ("phone", "card", "ssn", "iban"):
        signs = iter(new)
        return re.sub(r"[0-9A-Z]", lambda _: next(signs), raw)
    if kind in ("email", "male", "female", "family"):
        return new.upper() if len(raw) > 1 and raw.isupper() else new if kind == "email" else new[0].upper() + new[1:]
    return new


def replace_entities(text: str, key: bytes, draws: dict[tuple[str, str], tuple[str, int]]) -> tuple[str, int]:
    """(text with surrogates, number of entities replaced). ``draws`` has the kind
    and attempt of entities that the corpus has settled otherwise."""
    parts, at, found = [], 0, find_entities(text)
    for e in found:
        kind, attempt = draws.get((e.kind, e.value)) or (_likely_gender(e.value) if e.kind == "any" else e.kind, 0)
        new = surrogate(key, kind, e.value, attempt)
        parts += [text[at : e.start], _in_format(text[e.start : e.end], kind, new)]
        at = e.end
    return "".join([*parts, text[at:]]), len(found)


def _by_row(change: Callable[[tuple], list[tuple]], schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Run ``change`` on every row; it returns the rows that take its place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = [new for row in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns)) for new in change(row)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
    return run


_FOUND = pa.schema([("doc_id", pa.int64()), ("kind", pa.string()), ("value", pa.string())])
_DRAWN = pa.schema([("kind", pa.string()), ("value", pa.string()), ("attempt", pa.int32()), ("surrogate", pa.string())])
_CHANGED = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_entities", pa.int64())])


def _list(row: tuple) -> list[tuple]:
    return [(row[0], *e) for e in {(e.kind, e.value) for e in find_entities(row[1] or "")}]


def _draw(row: tuple, key: bytes) -> list[tuple]:
    return [(*row, surrogate(key, *row))]


def _change(row: tuple, key: bytes) -> list[tuple]:
    doc_id, text, redrawn = row
    draws = {(r["kind"], r["value"]): (r["drawn_as"], r["attempt"]) for r in redrawn or ()}
    return [(doc_id, None, 0) if text is None else (doc_id, *replace_entities(text, key, draws))]


def _with_genders(entities: DataFrame) -> DataFrame:
    """Add drawn_as: the kind, or for a first name whose title tells no gender the
    one that most other titles before it tell, and told (whether they do)."""
    told = (entities.where("kind IN ('male', 'female')").groupBy("value", "kind").count().groupBy("value")
            .agg(F.max_by("kind", F.struct("count", "kind")).alias("gender")))
    likely = F.when(F.substring("value", -1, 1).isin(*_FEMALE_ENDS), "female").otherwise("male")
    untold = F.col("kind") == "any"
    first_names = entities.where(untold).join(told, "value", "left").select(
        "doc_id", "kind", "value", F.coalesce("gender", likely).alias("drawn_as"), F.col("gender").isNotNull().alias("told"))
    return entities.where(~untold).select("doc_id", "kind", "value", F.col("kind").alias("drawn_as"), F.lit(False).alias("told")).union(first_names)


def _redrawn(entities: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, attempt) of the entities whose first surrogate was taken."""
    real = materialize(entities.select("kind", "value").distinct(), "entities")
    values = real.select(F.col("value").alias("surrogate")).distinct()
    waiting, settled, attempt = real, None, 0
    while True:
        drawn = materialize(waiting.select("kind", "value", F.lit(attempt).alias("attempt"))
                            .mapInArrow(_by_row(partial(_draw, key=key), _DRAWN), "kind string, value string, attempt int, surrogate string"), "drawn")
        taken = values if settled is None else values.union(settled.select("surrogate"))
        winners = (drawn.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("first")).join(taken, "surrogate", "left_anti")
                   .select("first.*", F.lit(attempt).alias("attempt"), "surrogate"))
        winners = materialize(winners, "settled")
        settled = winners if settled is None else settled.union(winners)
        waiting = materialize(drawn.join(winners, ["kind", "value"], "left_anti"), "waiting")
        if waiting.isEmpty():
            return settled.where("attempt > 0").select("kind", "value", "attempt")
        attempt += 1


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace e-mail addresses, phone, card, account and social security numbers,
    IP addresses, access keys, secrets, and names that stand after a title
    somewhere in the document: doc_id, text and n_entities.

    ``docs`` needs doc_id (unique) and text; other columns are ignored. The same
    ``key`` gives the same surrogates for the same corpus; who has it can link
    them to known values, so it must be kept secret. A NULL text stays NULL; one
    without entities stays as it is."""
    docs = docs.select("doc_id", "text")
    entities = materialize(docs.mapInArrow(_by_row(_list, _FOUND), "doc_id long, kind string, value string"), "found")
    named = materialize(_with_genders(entities), "named")
    redrawn = _redrawn(named.select(F.col("drawn_as").alias("kind"), "value"), key).withColumnRenamed("kind", "drawn_as")
    later = (named.join(redrawn, ["drawn_as", "value"], "left").where("told OR attempt > 0").groupBy("doc_id")
             .agg(F.collect_list(F.struct("kind", "value", "drawn_as", F.coalesce("attempt", F.lit(0)).alias("attempt"))).alias("redrawn")))
    return docs.join(materialize(later, "redrawn"), "doc_id", "left").mapInArrow(
        _by_row(partial(_change, key=key), _CHANGED), "doc_id long, text string, n_entities long")
