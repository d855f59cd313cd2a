"""Pseudonyms for personal numbers, dates and addresses that keep their format.

A found value is checked (card numbers by their check digit, dates by the calendar, and so on) and
then permuted among the values of its own format with a keyed Feistel network. The permutation is
one to one, so equal values stay equal in all documents and different values stay different.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from textlake.llm.common import read_table
from textlake.session import ship_package

ROUNDS = 8
#: Spark setting with the secret key of the job; pseudonyms are only as safe as this key.
KEY_SETTING = "spark.textlake.pseudonyms.key"
_FIRST_DAY, _DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # 1900 to 2099

_PATTERN = re.compile(r"""
    (?P<email>[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}\b)
  | (?<![\w.-])(?P<date>\d{4}-\d\d-\d\d | \d\d[./]\d\d[./]\d{4})(?![\w-]|\.\d)
  | (?<![\w.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\w|\.\d)
  | (?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}(?!\d)
      | (?<![\w(])\(\d{3}\)[ ]?\d{3}-\d{4}(?!\d) | (?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-]))
  | (?<![\w-])(?P<security>\d{3}-\d\d-\d{4})(?![\w-])
  | (?<![\w.-])(?P<card>\d(?:[ -]?\d){12,18})(?![\w-]|\.\d)
""", re.VERBOSE | re.ASCII)


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """The keyed image of ``value`` among ``0 .. size - 1``: a Feistel network over the next even
    number of bits, repeated until it lands in the range."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for number in range(ROUNDS):
            data = f"{tweak}/{size}/{number}/".encode() + right.to_bytes(width, "big")
            mixed = int.from_bytes(blake2b(data, key=key, digest_size=min(64, width + 8)).digest(), "big")
            left, right = right, left ^ mixed & mask
        value = left << half | right
        if value < size:
            return value


def _digits(text: str, key: bytes, tweak: str) -> str:
    return f"{permute(int(text), 10 ** len(text), key, tweak):0{len(text)}d}" if text else ""


def _filled(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    after = iter(digits)
    return "".join(next(after) if c.isdigit() else c for c in shape)


def check_digit(digits: str) -> str:
    """The last digit that makes ``digits`` a valid card number."""
    twice = sum(sum(divmod(2 * int(c), 10)) for c in digits[::-2])
    return str(-(twice + sum(map(int, digits[-2::-2]))) % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if check_digit(digits[:-1]) != digits[-1] or not int(digits):
        return None
    start = _digits(digits[:-1], key, "card")
    return _filled(text, start + check_digit(start))


def _date(text: str, key: bytes) -> str | None:
    form = next(f for f in ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y", "%m.%d.%Y", "")
                if not f or _parsed(text, f))
    if not form:
        return None
    day = _parsed(text, form).toordinal() - _FIRST_DAY
    if not 0 <= day < _DAYS:
        return None
    # A date that only the rarer order of day and month allows gets another such date. Otherwise its
    # pseudonym could be read, and be given to a date, in the usual order.
    rarer = form in ("%d/%m/%Y", "%m.%d.%Y")
    while True:
        day = permute(day, _DAYS, key, "date")
        new = dt.date.fromordinal(_FIRST_DAY + day)
        if not rarer or new.day > 12:
            return new.strftime(form)


def _parsed(text: str, form: str) -> dt.datetime | None:
    try:
        return dt.datetime.strptime(text, form)
    except ValueError:
        return None


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in text.split(".")):
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address").to_bytes(4, "big")))


def _phone(text: str, key: bytes) -> str:
    country = re.match(r"\+\d{1,3}(?=\D)|\+\d", text)
    start = country.end() if country else 0
    return text[:start] + _filled(text[start:], _digits(re.sub(r"\D", "", text[start:]), key, "phone"))


def _is_security(text: str) -> bool:
    return not (text[:3] in ("000", "666") or text[0] == "9" or text[4:6] == "00" or text[7:] == "0000")


def _security(text: str, key: bytes) -> str | None:
    if not _is_security(text):
        return None
    while True:
        text = _filled(text, _digits(text.replace("-", ""), key, "security"))
        if _is_security(text):
            return text


def _email(text: str, key: bytes) -> str:
    name, domain = text.lower().split("@")
    small = re.sub("[^a-z]", "", name)
    number = 0
    for c in small:
        number = number * 26 + ord(c) - 97
    shape = re.sub("[a-z]", "a", re.sub(r"\d", "0", name))
    number = permute(number, 26 ** len(small), key, f"email {shape}@{domain}") if small else 0
    letters = []
    for _ in small:
        number, letter = divmod(number, 26)
        letters.append(chr(97 + letter))
    digits = iter(_digits(re.sub(r"\D", "", name), key, f"email {shape}@{domain}"))
    return "".join(letters.pop() if c.isalpha() else next(digits) if c.isdigit() else c for c in name) + "@" + domain


_KINDS: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "date": _date, "address": _address, "phone": _phone, "security": _security, "card": _card}


def pseudonymise(text: str, key: bytes) -> tuple[str, list[tuple[str, int, str]]]:
    """The text with every valid value replaced, and the replacements: kind, place in the new text
    in code points, and pseudonym."""
    out, at, size, found = [], 0, 0, []
    for match in _PATTERN.finditer(text):
        new = _KINDS[match.lastgroup](match[0], key)
        if new is not None:
            out += [text[at:match.start()], new]
            found.append((match.lastgroup, size + match.start() - at, new))
            size += match.start() - at + len(new)
            at = match.end()
    return "".join([*out, text[at:]]), found


def replace_personal_data(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text_col`` and ``pseudonyms`` added: kind, start and value of
    each replacement, never the original.

    Finds e-mail addresses, dates from 1900 to 2099, IPv4 addresses, telephone, social-security and
    card numbers. Invalid values stay. Null and empty texts stay as they are with no replacement;
    repeated rows get equal results; other columns pass through, a column named ``pseudonyms`` is
    replaced, and an empty table stays empty.
    """
    if not 16 <= len(key) <= 64:
        raise ValueError("the key must have 16 to 64 bytes")
    ship_package(docs.sparkSession)
    kind = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                                 StructField("pseudonym", StringType())]))
    rest = [c for c in docs.columns if c != "pseudonyms"]
    rows, at = docs.select(*rest, F.lit(None).cast(kind).alias("pseudonyms")), rest.index(text_col)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, []) if t is None else pseudonymise(t, key) for t in batch.column(at).to_pylist()]
            found = [[{"kind": k, "start": s, "pseudonym": p} for k, s, p in f] for _, f in done]
            kinds = batch.schema.types
            yield (batch.set_column(at, text_col, pa.array([t for t, _ in done], kinds[at]))
                   .set_column(len(rest), "pseudonyms", pa.array(found, kinds[-1])))

    return rows.mapInArrow(replace, rows.schema)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal data, under the key in ``KEY_SETTING``.

    Without the setting a fixed key is used, which links values but doesn't protect them.
    """
    key = spark.conf.get(KEY_SETTING, "key for trial runs only").encode()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key).withColumn("n_replaced", F.size("pseudonyms").cast("long"))
