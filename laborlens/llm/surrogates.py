"""Personal data and secrets replaced by keyed surrogates of the same kind and format.

Each value is read as a number in the set of all values of its format, and a keyed
permutation without fixed points moves it to another member of that set. So equal
values get equal surrogates everywhere (coreference), different values never share
one, none stays as it was, and no table of values is needed. Letters keep their
script, case and place; check digits stay right where they were right. First names
are permuted within a list of their own gender and script; other names change vowels
for vowels and consonants for consonants, and are moved on while they collide with a
listed name.

Persons are found by a title before the name. All names and initials that follow it are
replaced, and so is every other mention of those names in the same text.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from secrets import token_hex

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SETTING = "spark.laborlens.surrogates.secret"

# First names by script and gender.
FIRST_NAMES = {
    ("latin", "f"): "Anna Carla Claire Clara Elena Emma Eva Frida Ines Julia Laura Lena Louise Maria Marta Mary Nora "
                    "Olga Paula Rosa Sara Sofia Susan Vera".split(),
    ("latin", "m"): "Adam Bruno Carlos David Erik Felix Frank Hugo Ivan James Jan John Jorge Karl Louis Lukas Marco "
                    "Martin Oscar Paul Peter Pierre Simon Thomas".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга Софья Юлия".split(),
    ("cyrillic", "m"): "Антон Борис Иван Игорь Максим Николай Олег Павел Пётр Юрий".split(),
}
LISTED = {name.lower(): group for group, names in FIRST_NAMES.items() for name in names}
TITLES_F = r"Mrs|Ms|Miss|Mme|Mlle|Frau|Sra|Señora|Г-жа"
TITLES_M = r"Mr|Herr|Hr|Sr|Señor|Monsieur|Г-н"
# Sets of characters that are exchanged among themselves: (lower-case characters).
VOWELS, CONSONANTS = "aeiou", "bcdfghjklmnpqrstvwxyz"
CYRILLIC_VOWELS, CYRILLIC_CONSONANTS = "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüý"
DIGITS, HEX = "0123456789", "0123456789abcdef"
LETTERS = VOWELS + CONSONANTS
# Other scripts, by first and last code point: Greek, Hebrew, Arabic, kana, Han, Hangul.
BLOCKS = [(0x3B1, 0x3C9), (0x5D0, 0x5EA), (0x627, 0x63A), (0x3041, 0x3093), (0x30A1, 0x30F3), (0x4E00, 0x9FA5),
          (0xAC00, 0xD7A3)]

# Words between title and name, and between names, which stay.
RANKS = r"Dr|Prof|Ing|Lic"
PARTICLES = "al bin da das de del della den der di do dos du el ibn la le ten ter van von y zu zum zur".split()
# Words that are no name when they stand alone.
PLAIN_WORDS = set("a an and are as at but by et for from had has he her his i in is it not of on or our she so that the "
                  "their they this to und was we were who with you и".split() + PARTICLES)
LOWER = "".join(c for c in map(chr, range(0x10000)) if c.islower())
CAPITAL = rf"[^\W\d_{LOWER}]"  # or a letter of a script without case
TAIL = r"(?:\w|['’-](?!s\b)(?=\w))+"
INITIAL = rf"{CAPITAL}\.|{CAPITAL}(?=[ \xa0]{CAPITAL})"
HEAD = rf"\.?[ \xa0](?:(?:{RANKS})\b\.?[ \xa0]?)*"
NAMES = (rf"(?!(?:{'|'.join(PLAIN_WORDS - set(PARTICLES))})\b)(?:{INITIAL}|[^\W\d_]{TAIL})"
         rf"(?:(?:[ \xa0]|(?<=\.)-?)(?:(?:{'|'.join(PARTICLES)})[ \xa0-]|[dl]['’])*"
         rf"(?!(?:{TITLES_F}|{TITLES_M})\b)(?:{CAPITAL}{TAIL}|{INITIAL}))*")
NAME_PART = re.compile(r"[^\W\d_]\w*")
# Numbers that name a time and no person, and words before phone numbers of any form.
YEAR = r"(?:1[5-9]|20)\d\d"
DATE = (rf"(?:{YEAR}(?P<a>[-./])\d\d?(?P=a)\d\d?|\d\d?(?P<b>[-./])\d\d?(?P=b)(?:{YEAR}|\d\d))")
CALLS = "phone|telephone|tel|fax|mobile|cell|telefon|handy|móvil|teléfono|téléphone|телефон|тел"
ENTITY = re.compile(
    r"(?P<email>[\w.+%-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?(?!\w))"
    r"|(?P<cloud_key>(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w))"
    r"|(?P<secret>(?<!\w)(?i:password|passwd|pwd|secret|token|api[_-]?key)\s*[=:]\s*[\"']?[\w+/.-]{6,})"
    rf"|(?P<plain>(?<![\w.+-])(?:{DATE}(?:[T ,]{{1,2}}\d{{1,2}}[:. ]\d\d(?:[:. ]\d\d)?)?|{YEAR} ?[-–/] ?{YEAR}"
    rf"|{YEAR}(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])\d{{6}})(?![\w-]|\.\d))"
    r"|(?P<account>(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w|\.\d))"
    r"|(?P<national_id>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<phone>(?:(?<![\w.])(?:(?:\+\d{1,3}[ .-]?)?\(\d{1,5}\)[ .-]?\d{2,8}(?:[ .-]\d{2,8}){0,4}"
    r"|\+\d{1,3}(?:[ .-]\d{1,8}){1,5}|\d{3}([ .-])\d{3}[ .-]\d{4}|0\d{1,4}[ /.-]\d{3,8}(?:[ .-]\d{2,8}){0,3})"
    rf"|(?<!\w)\+\d{{8,15}}|\b(?i:{CALLS})\b[.:]{{0,2}} ?\d{{2,9}}(?:[ /.-]\d{{2,8}}){{0,4}})(?!\w|\.\d))"
    rf"|(?P<woman>\b(?:{TITLES_F})\b{HEAD}{NAMES})"
    rf"|(?P<man>\b(?:{TITLES_M})\b{HEAD}{NAMES})")
TITLE = re.compile(rf"(?:{TITLES_F}|{TITLES_M})\b{HEAD}")
# Every match of ENTITY holds a match of this; most texts have none.
ANCHOR = re.compile(rf"@|\d[ .-]?\d|AKIA|ASIA|\b(?:{TITLES_F}|{TITLES_M})\b|(?i:passw|pwd|secret|token|api[_-]?key)")


def luhn_digit(digits: str) -> int:
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def is_account(text: str) -> bool:
    """Whether a long number looks like that of a card or account: no book number, no list of numbers."""
    digits = re.sub(r"\D", "", text)
    if re.match("97[89]", digits) and len(digits) == 13:
        return sum(int(d) * (1 + i % 2 * 2) for i, d in enumerate(digits)) % 10 != 0
    return digits == text or luhn_digit(digits[:-1]) == int(digits[-1]) or bool(re.fullmatch(r"\d{4}(?:([ -])\d{4})(?:\1\d{4}){2}", text))


def iban_digits(country: str, account: str) -> int:
    """The check digits, from 2 to 98."""
    return 98 - int("".join(str(int(c, 36)) for c in account + country + "00")) % 97


class Surrogates:
    """Maps values of each kind to their surrogates under one key."""

    def __init__(self, key: bytes) -> None:
        self.key = key

    def _round(self, kind: str, i: int, value: int, size: int) -> int:
        data = f"{kind}|{i}|{size}|{value}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=32).digest(), "big")

    def _move(self, kind: str, value: int, size: int) -> int:
        """A keyed permutation of the numbers below ``size`` that leaves none in place."""
        half = 1 << (max(2, size - 1).bit_length() + 1) // 2

        def shuffle(x: int, rounds) -> int:
            while True:  # leaving the set, walk on until back inside it
                a, b = divmod(x, half)
                for i in rounds:
                    if i % 2:
                        a ^= self._round(kind, i, b, size) % half
                    else:
                        b ^= self._round(kind, i, a, size) % half
                x = a * half + b
                if x < size:
                    return x

        return shuffle((shuffle(value, range(6)) + 1) % size, range(5, -1, -1))

    def cipher(self, kind: str, text: str, sets: list[str]) -> str:
        """Exchange every character for one of its own set; other characters stay."""
        value, size, places = 0, 1, []
        for i, char in enumerate(text):
            low = char.lower() if len(char.lower()) == 1 else char
            group = next((s for s in sets if low in s), None)
            if group is None:
                block = next(((a, b) for a, b in BLOCKS if a <= ord(low) <= b), None)
                if block is None:
                    continue
                first, count, index = block[0], block[1] - block[0] + 1, ord(low) - block[0]
            else:
                first, count, index = group, len(group), group.index(low)
            places.append((i, char != low, first, count))
            value, size = value * count + index, size * count
        if size == 1:
            return text
        pattern = "".join(text[i] if i not in {p[0] for p in places} else "x" for i in range(len(text)))
        value, out = self._move(f"{kind}|{pattern}", value, size), list(text)
        for i, upper, first, count in reversed(places):
            value, index = divmod(value, count)
            char = first[index] if isinstance(first, str) else chr(first + index)
            out[i] = char.upper() if upper else char
        return "".join(out)

    def name(self, name: str) -> str:
        """The surrogate of one name or initial, the same wherever it stands and in any case."""
        listed = LISTED.get(name.lower())
        if listed:
            names = FIRST_NAMES[listed]
            place = [n.lower() for n in names].index(name.lower())
            new = names[self._move("first|" + "|".join(listed), place, len(names))]
            return new.upper() if name.isupper() else new.lower() if name.islower() else new
        while True:
            name = self.cipher("name", name, [VOWELS, CONSONANTS, CYRILLIC_VOWELS, CYRILLIC_CONSONANTS, ACCENTED])
            if name.lower() not in LISTED:
                return name

    def person(self, text: str) -> tuple[str, set[str]]:
        """The text with its names replaced, and those that may stand alone elsewhere, lower-case."""
        start = TITLE.match(text).end()
        names = {n for n in NAME_PART.findall(text[start:]) if n not in PARTICLES and n not in ("d", "l")}
        new = NAME_PART.sub(lambda m: self.name(m[0]) if m[0] in names else m[0], text[start:])
        return text[:start] + new, {n.lower() for n in names if len(n) > 1 and not n[0].islower()} - PLAIN_WORDS

    def email(self, text: str) -> str:
        name, _, domain = text.rpartition("@")
        host, _, top = domain.rpartition(".")
        return (f"{self.cipher('mailbox', name, [LETTERS, DIGITS, ACCENTED])}@"
                f"{self.cipher('host', host, [LETTERS, DIGITS])}.{top}")

    def ip(self, text: str) -> str:
        value = int.from_bytes(bytes(map(int, text.split("."))), "big")
        return ".".join(map(str, self._move("ip", value, 1 << 32).to_bytes(4, "big")))

    def account(self, text: str) -> str:
        digits = re.sub(r"\D", "", text)
        body = self.cipher("account", digits[:-1], [DIGITS])
        last = (int(digits[-1]) - luhn_digit(digits[:-1]) + luhn_digit(body)) % 10
        new = iter(f"{body}{last}")
        return re.sub(r"\d", lambda _: next(new), text)

    def iban(self, text: str) -> str:
        plain = text.replace(" ", "")
        country, check, old = plain[:2], int(plain[2:4]), plain[4:]
        new = self.cipher(f"iban|{country}", old, [DIGITS, LETTERS])
        check = (check - iban_digits(country, old) + iban_digits(country, new) - 2) % 97 + 2
        chars = iter(f"{country}{check:02d}{new}")
        return re.sub(r"\S", lambda _: next(chars), text)

    def phone(self, text: str) -> str:
        kept = re.match(r"(?:\+\d{1,3}(?=[ .(-])|[^\d+(]*)", text).group()  # country code, or the word before
        return kept + self.cipher("phone", text[len(kept):], [DIGITS])

    def secret(self, text: str) -> str:
        label = re.match(r"\w+(?:-\w+)?\s*[=:]\s*[\"']?", text).group()
        value = text[len(label):]
        return label + self.cipher("secret", value, [HEX] if re.fullmatch(r"[0-9a-fA-F]+", value) else [LETTERS, DIGITS])

    def replace(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with every detected value replaced, and how many of each kind there were.

        Names of titled persons that stand elsewhere without the title count as ``name``.
        """
        if not ANCHOR.search(text):
            return text, {}
        found: Counter[str] = Counter()
        pieces, names, at = [], set(), 0  # text between the values and surrogates in turn

        def swap(kind: str, value: str) -> str:
            if kind in ("woman", "man"):
                new, more = self.person(value)
                names.update(more)
                return new
            if kind == "cloud_key":
                return value[:4] + self.cipher(kind, value[4:].lower(), [LETTERS + DIGITS]).upper()
            if kind == "national_id":
                return self.cipher(kind, value, [DIGITS])
            return getattr(self, kind)(value)

        def mention(match: re.Match) -> str:
            word = match[0]
            if word[0].islower() or word.lower() not in names:
                return word
            found["name"] += 1
            return self.name(word)

        for match in ENTITY.finditer(text):
            kind, value = match.lastgroup, match.group()
            if kind == "plain" or kind == "account" and not is_account(value):
                continue
            found[kind] += 1
            pieces += [text[at:match.start()], swap(kind, value)]
            at = match.end()
        pieces.append(text[at:])
        if names:
            pieces[::2] = [NAME_PART.sub(mention, piece) for piece in pieces[::2]]
        return "".join(pieces), dict(found)


def replace_personal_data(docs: DataFrame, key: str, counts: str = "replaced") -> DataFrame:
    """``docs`` with surrogates in ``text``, and a column ``counts``: map<kind, count>.

    Only ``text`` is read. A null text stays null with an empty map; texts without
    personal data stay as they are. The same ``key`` gives the same surrogates in every run.
    An earlier column of the name ``counts`` is overwritten.
    """
    secret = hashlib.blake2b(key.encode()).digest()[:32]

    @F.pandas_udf("text string, replaced map<string,int>")
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        surrogates = Surrogates(secret)
        for batch in batches:
            rows = [(None, {}) if text is None else surrogates.replace(text) for text in batch]
            yield pd.DataFrame({"text": pd.Series([r[0] for r in rows], dtype=object),
                                "replaced": pd.Series([r[1] for r in rows], dtype=object)})

    made = docs.withColumn(counts, replaced(F.col("text")))
    return made.withColumn("text", F.col(f"{counts}.text")).withColumn(counts, F.col(f"{counts}.replaced"))


def session_key(spark: SparkSession) -> str:
    """The secret key of the session, from its setting ``spark.laborlens.surrogates.secret``.

    Where that is not set, a random one is drawn and holds for the session: nobody can undo the
    surrogates afterwards, and another session gives other ones.
    """
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, token_hex(32))
    return spark.conf.get(KEY_SETTING)


def document_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` with surrogates for personal data: id, new text and counts by kind."""
    return (replace_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"), session_key(spark))
            .select("doc_id", "text", "replaced"))
