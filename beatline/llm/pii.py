"""Replacement of personal data by surrogates.

Detected e-mail addresses, phone and card numbers, IP addresses, account and
social security numbers, secrets and names are replaced by keyed, made-up values
of the same type, script, gender and format. The same entity gets the same
surrogate everywhere, two entities never share one, and no surrogate equals an
entity that occurs in the texts. Surrogates of given names are made up too, with
an ending that shows the gender.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import random
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.store import hand_over_few, stored
from beatline.operators.joins import sized_broadcast

#: Common given names by script and gender; names that are also everyday words or places are left out.
GIVEN = {
    ("latin", "f"): ["Alice", "Amanda", "Amy", "Andrea", "Angela", "Anna", "Anne", "Barbara", "Brigitte", "Carmen",
                     "Carol", "Catherine", "Claire", "Cristina", "Deborah", "Elena", "Elizabeth", "Emily", "Emma",
                     "Hannah", "Helen", "Ingrid", "Isabel", "Jennifer", "Jessica", "Julia", "Karen", "Katharina",
                     "Laura", "Linda", "Lisa", "Lucía", "Margaret", "Maria", "María", "Marie", "Mary", "Michelle",
                     "Monika", "Nancy", "Nathalie", "Nicole", "Olivia", "Patricia", "Petra", "Rachel", "Sandra", "Sarah",
                     "Sofia", "Sophie", "Stephanie", "Susan", "Ursula"],
    ("latin", "m"): ["Adam", "Alejandro", "Andreas", "Andrew", "Anthony", "Antonio", "Benjamin", "Brian", "Carlos",
                     "Charles", "Christian", "Christopher", "Daniel", "David", "Diego", "Edward", "Eric", "Fernando",
                     "François", "George", "Hans", "Henry", "Jacques", "James", "Jan", "Jean", "John", "Jonathan", "Jose",
                     "José", "Joseph", "Juan", "Jürgen", "Kevin", "Klaus", "Luis", "Lukas", "Manuel", "Martin", "Matthew",
                     "Michael", "Miguel", "Nicolas", "Oliver", "Patrick", "Paul", "Peter", "Philippe", "Pierre",
                     "Richard", "Robert", "Ryan", "Stefan", "Steven", "Thomas", "William", "Wolfgang"],
    ("cyrillic", "f"): ["Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"],
    ("cyrillic", "m"): ["Александр", "Алексей", "Андрей", "Дмитрий", "Иван", "Михаил", "Николай", "Сергей"],
}
TITLES = {"Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora"}
#: What precedes a name of two words when somebody is introduced, in lower case.
INTRODUCTIONS = ("name is ", "name: ", "signed by ", "written by ", "author: ", "name ist ", "heiße ", "je m'appelle ",
                 "nom est ", "me llamo ", "nombre es ", "меня зовут ")
SYLLABLES = {
    "latin": ["bar", "del", "fen", "gor", "hal", "kin", "lor", "mar", "nel", "ros", "sten", "tan", "ver", "wil"],
    "cyrillic": ["бар", "вел", "гор", "дан", "кол", "лан", "мир", "нор", "рос", "сел", "тор", "шин"],
}
ENDINGS = {("latin", "f"): "ia", ("latin", "m"): "o", ("cyrillic", "f"): "а", ("cyrillic", "m"): "ий"}

_POOL = {name.lower(): group for group, names in GIVEN.items() for name in names}
_CAPITAL = r"[^\W\d_a-zа-я][^\W\d_]+"
_PAIR = re.compile(rf"\b(?P<first>{_CAPITAL}(?:-{_CAPITAL})?)\.? (?=(?P<surname>{_CAPITAL}(?:[-'’][^\W\d_]+)?))")
_CODES = re.compile("|".join([
    r"(?P<email>(?<![\w.+%-])[\w.+%-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+)",
    r"(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w))",
    r"(?P<secret>(?<![0-9A-Za-z])[0-9A-Fa-f]{32,}(?![0-9A-Za-z])"
    r"|(?<=[=:] \")[^\s\"]{12,}(?=\")|(?<![0-9A-Za-z])(?:AKIA|ghp_|sk-)[0-9A-Za-z_-]{16,})",
    r"(?P<account>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w))",
    r"(?P<card>(?<![\w.])\d(?:[ -]?\d){12,18}(?![\w]))",
    r"(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))",
    r"(?P<phone>(?<![\w.])(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}(?!\w)"
    r"|(?<!\w)\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?!\w)"
    r"|(?<![\w.,:/+-])(?:0[1-9](?:[ .-]\d\d){4}|0[1-9]\d{8}|0\d{2,4}[ /-]\d{5,8}|0\d{2,4} \d{3,4} \d{3,4}"
    r"|[679]\d\d(?: \d\d){3}|[67]\d\d(?: (?!000)\d{3}){2})(?![\w:]| ?\d))",
]))
_HINT = re.compile(r"[@\d]")


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the personal data in a text, in order and without overlaps.

    A name is two capitalised words of which the first is a common given name
    or a title, or which follow an introduction such as "my name is". Its parts
    are then found wherever they stand alone in the text.
    """
    found = [(m.start(), m.end(), m.lastgroup) for m in _CODES.finditer(text)] if _HINT.search(text) else []
    names = {}
    for m in _PAIR.finditer(text):
        first, surname = m["first"], m["surname"]
        given = first.lower().split("-")[0] in _POOL
        introduced = not given and text[max(0, m.start() - 16):m.start()].lower().endswith(INTRODUCTIONS)
        if given or introduced or first in TITLES:
            names.setdefault(surname, "surname")
        if given or introduced and first not in TITLES:
            names[first] = "given" if given else "surname"
    if names:
        again = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
        found += [(*m.span(), names[m[0]]) for m in re.finditer(rf"\b(?:{again})\b", text)]
    kept, end = [], 0
    for span in sorted(found, key=lambda span: (span[0], -span[1])):
        if span[0] >= end:
            kept.append(span)
            end = span[1]
    return kept


def identity(kind: str, value: str) -> str:
    """What all spellings of an entity share: digits of numbers, else lower case; secrets as they are."""
    if kind in ("card", "ssn", "phone"):
        digits = re.sub(r"\D", "", value)
        return digits[-10:] if kind == "phone" else digits
    return value if kind == "secret" else re.sub(r"\s", "", value).lower()


def surrogate(kind: str, entity: str, attempt: int, key: str) -> str:
    """The made-up counterpart of an identity; each attempt gives another one.

    Later attempts are longer, so that a free one exists even if all values of
    the entity's own length are taken.
    """
    seed = hmac.new(key.encode(), f"{kind}\n{entity}\n{attempt}".encode(), hashlib.sha256).digest()
    rng = random.Random(seed)
    if kind == "given":
        script, gender = _POOL[entity.split("-")[0]]
        return "".join(rng.choice(SYLLABLES[script]) for _ in range(2 + attempt // 4)) + ENDINGS[script, gender]
    if kind == "surname":
        syllables = SYLLABLES["cyrillic" if re.search("[а-яё]", entity) else "latin"]
        return "".join(rng.choice(syllables) for _ in range(3 + attempt // 4))
    if kind == "ip":
        return ".".join(str(rng.randint(1, 254)) for _ in range(4 + attempt // 16))
    if kind == "email":
        name = "".join(_like(c, rng) for c in entity.split("@")[0])
        return f"{name}@{''.join(rng.choices('abcdefghijklmnopqrstuvwxyz', k=6))}.example"
    if kind == "secret" and re.fullmatch("[0-9A-Fa-f]+", entity):
        return "".join(rng.choice("0123456789ABCDEF" if entity.isupper() else "0123456789abcdef") for _ in entity)
    longer = "0" * (attempt // 8) if kind in ("card", "ssn", "phone") else ""
    made = "".join(_like(c, rng) for c in longer + entity)
    if kind == "phone" and entity.startswith("0"):  # national numbers go on with their trunk prefix
        made = "0" + made[1:]
    return _with_check_digit(made) if kind == "card" and _luhn(entity) == 0 else made


def _like(c: str, rng: random.Random) -> str:
    if c.isdigit():
        return rng.choice("0123456789")
    if not c.isalpha():
        return c
    letter = rng.choice("abcdefghijklmnopqrstuvwxyz")
    return letter.upper() if c.isupper() else letter


def _luhn(digits: str) -> int:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10


def _with_check_digit(digits: str) -> str:
    return digits[:-1] + str((10 - _luhn(digits[:-1] + "0")) % 10)


def render(kind: str, value: str, made: str) -> str:
    """A surrogate in the format of the value it replaces: its punctuation, spacing and case.

    Digits beyond those of the value go before its first one.
    """
    if kind in ("card", "ssn", "phone", "account"):
        left = list(made)
        fill = str.isdigit if kind != "account" else str.isalnum
        out = [left.pop() if left and fill(c) else c for c in reversed(value)]
        text = "".join(reversed(out))
        start = next(i for i, c in enumerate(text) if fill(c))
        text = text[:start] + "".join(left) + text[start:]
        return text.upper() if kind == "account" else text
    if kind in ("given", "surname"):
        return made.upper() if value.isupper() else made[0].upper() + made[1:]
    return made.upper() if kind == "email" and value.isupper() else made


def pseudonymise(text: str, key: str, attempts: dict[str, int] | None = None) -> tuple[str, int]:
    """The text with surrogates for its personal data, and how many were put in."""
    out, at, found = [], 0, find_entities(text)
    for start, end, kind in found:
        value = text[start:end]
        entity = identity(kind, value)
        made = surrogate(kind, entity, (attempts or {}).get(f"{kind}:{entity}", 0), key)
        out += [text[at:start], render(kind, value, made)]
        at = end
    return "".join([*out, text[at:]]), len(found)


def _entities(docs: DataFrame) -> DataFrame:
    """(text_hash, kind, entity): which entities each text names, once per batch of rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = {(h, kind, identity(kind, text[a:b])) for h, text in zip(batch["text_hash"], batch["text"])
                    for a, b, kind in find_entities(text)}
            yield pd.DataFrame(sorted(rows), columns=["text_hash", "kind", "entity"])

    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_hash"), "text")
    return texts.mapInPandas(run, "text_hash long, kind string, entity string")


def further_attempts(entities: DataFrame, key: str) -> DataFrame:
    """(kind, entity, attempt) for the entities whose first surrogate is taken.

    A surrogate is taken if it is itself an entity of the texts, or if another
    entity has it; of several claimants the least keeps it. The others try
    again until no surrogate is shared.
    """
    @F.pandas_udf("string")
    def make(kind: pd.Series, entity: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, e, int(a), key) for k, e, a in zip(kind, entity, attempt)], dtype=object)

    sort = F.when(F.col("kind").isin("given", "surname"), "name").otherwise(F.col("kind")).alias("sort")
    known = stored(entities.select("kind", "entity").distinct(), "entities")
    real = known.select(sort, F.col("entity").alias("made"), F.lit(True).alias("_real")).distinct()
    current = known.withColumn("attempt", F.lit(0))
    while True:
        current = stored(current.select("kind", "entity", "attempt", sort,
                                        make("kind", "entity", "attempt").alias("made")), "surrogates")
        first = (current.groupBy("sort", "made").agg(F.min(F.struct("entity", "kind")).alias("_owner"),
                                                     F.count(F.lit(1)).alias("_n"))
                 .where("_n > 1").select("sort", "made", "_owner"))
        judged = current.join(first, ["sort", "made"], "left").join(real, ["sort", "made"], "left")
        taken = (F.coalesce("_real", F.lit(False))
                 | F.coalesce(F.col("_owner") != F.struct("entity", "kind"), F.lit(False)))
        judged = stored(judged.select("kind", "entity", "attempt", taken.alias("taken")), "judged-surrogates")
        if judged.where("taken").isEmpty():
            return judged.where("attempt > 0").select("kind", "entity", "attempt")
        current = judged.select("kind", "entity", (F.col("attempt") + F.col("taken").cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``; all other columns as they were.

    Null texts stay null with 0 replaced. ``key`` decides all surrogates: with
    the same key and texts they come out the same. An ``n_replaced`` column
    that is there already is replaced. An empty table gives no rows.
    """
    named = stored(_entities(hand_over_few(docs).select("text")), "named-entities")
    again = sized_broadcast(further_attempts(named, key), 100_000)
    overrides = (named.distinct().join(again, ["kind", "entity"]).groupBy("text_hash")
                 .agg(F.to_json(F.map_from_entries(F.collect_list(
                     F.struct(F.concat_ws(":", "kind", "entity"), "attempt")))).alias("attempts")))

    @F.pandas_udf("text string, n_replaced int")
    def apply(texts: pd.Series, attempts: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if t is None else pseudonymise(t, key, json.loads(a) if a else None)
                for t, a in zip(texts, attempts)]
        return pd.DataFrame(rows, columns=["text", "n_replaced"])

    # The row travels as one column, so that its columns may have any name.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_hash"))
    joined = rows.join(sized_broadcast(overrides, 100_000), "text_hash", "left")
    done = joined.select("row", apply(F.col("row.text"), F.col("attempts")).alias("done"))
    keep = [(F.col("done.text") if c == "text" else F.col("row").getField(c)).alias(c)
            for c in docs.columns if c != "n_replaced"]
    return done.select(*keep, "done.n_replaced")
