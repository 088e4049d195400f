"""Format-preserving pseudonyms for personal data in texts, in Spark expressions alone.

Card and telephone numbers, IP addresses and dates are found by pattern, checked,
and replaced by another valid value of the same format. The replacement is a keyed
permutation of the format's values (a Feistel network), so equal values stay equal
across documents, different ones stay different, and the key's owner can reverse it.
E-mail addresses have no fixed set of values; they get a keyed digest.

The key appears in query plans and event logs: protect those like the key.

Defined results: a missing text stays missing; text without personal data is
returned unchanged; digits that fail a format's check (a card's check digit, an
impossible date, a North American area code below 200) stay as they are. Repeated rows are changed alike. All columns of
the input are returned; one that is named ``n_replaced`` is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# No repeated groups: they would need a stack as deep as the text is long.
EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}@[A-Za-z0-9-]+\.[A-Za-z0-9.-]*(?<!\.)"
DATE = r"(?<![\d/-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})(?![\d/-])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
# After +1 or an area code in brackets, separators may be missing. Ten digits alone may be any number.
PHONE = (
    r"(?<!\d)(?:\+1[ .-]?\(?[2-9]\d\d\)?[ .-]?[2-9]\d\d[ .-]?\d{4}"
    r"|(?:1[ .-]?)?\([2-9]\d\d\) ?[2-9]\d\d[ .-]?\d{4}|(?:1[ .-]?)?[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{4})(?!\d)"
)
# Country codes but 1, whose numbers are those above; none is the start of another.
COUNTRIES = [
    "7",
    "2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]",
    r"21[1-368]|2[2346]\d|25[0-8]|29[017-9]|35\d|37[0-8]|38[0-35-79]|42[013]|50\d|59\d|67[02-9]|68[0-35-9]|69[0-2]"
    r"|80[08]|85[02356]|87[0-38]|88[0-368]|96[0-8]|97[0-79]|99[2-68]",
]
# The digits that may follow them; a whole number has 15 at most.
LENGTHS = ["10", "7,13", "5,12"]
ABROAD = r"(?<![\w+])\+(?:%s)(?!\d)" % "|".join(
    rf"(?:{codes})(?:[ ./-]?\(?\d\)?){{{length}}}" for codes, length in zip(COUNTRIES, LENGTHS)
)
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
ANY = "|".join([EMAIL, DATE, ADDRESS, PHONE, ABROAD, CARD])

ROUNDS = 8
# Days from 1900-01-01 that dates are permuted within: the square of 270.
FIRST_DAY, DAY_ROOT = "1900-01-01", 270
# Telephone numbers: 800 area codes, 800 exchanges and 10,000 lines are the square of 80,000.
PHONE_ROOT = 80_000
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy")
# Days up to 12 could be months. Dates with the day first are permuted again while they get
# such a day: three in five don't, so this many turns are never needed.
DAY_FIRST_TURNS = 60


def long(value) -> Column:
    return (value if isinstance(value, Column) else F.lit(value)).cast("bigint")


def permuted(value: Column, high: Column | int, low: Column | int, key: str, kind: str) -> Column:
    """The keyed permutation of the numbers below ``high * low``."""
    high, low = long(high), long(low)

    def mixed(half: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), turn, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")

    def turn(state: Column, i: Column) -> Column:
        left, right = state["left"], state["right"]
        return F.struct(
            F.when(i % 2 == 1, (left + mixed(right, i)) % high).otherwise(left).alias("left"),
            F.when(i % 2 == 0, (right + mixed(left, i)) % low).otherwise(right).alias("right"),
        )

    start = F.struct(F.floor(value / low).cast("bigint").alias("left"), (value % low).alias("right"))
    rounds = F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(rounds, start, turn, lambda s: s["left"] * low + s["right"])


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in turn by those of ``digits``."""

    def character(c: Column, i: Column) -> Column:
        before = F.length(digits_of(F.substring(form, F.lit(1), i + 1)))
        return F.when(c.rlike(r"\d"), F.substring(digits, before, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(form, ""), character), "")


def check_sum(digits: Column) -> Column:
    """Luhn sum of a number whose last digit is the check digit."""

    def part(c: Column, i: Column) -> Column:
        digit = c.cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return F.when(i % 2 == 1, twice).otherwise(digit)

    parts = F.transform(F.split(F.reverse(digits), ""), part)
    return F.aggregate(parts, F.lit(0), lambda total, p: total + p)


def power(n: Column) -> Column:
    """10 to the ``n``."""
    return F.rpad(F.lit("1"), n + 1, "0").cast("bigint")


def card(found: Column, key: str) -> Column:
    digits = digits_of(found)
    size = F.length(digits) - 1
    low_size = F.floor(size / 2).cast("int")
    payload = F.substring(digits, F.lit(1), size).cast("bigint")
    new = F.lpad(permuted(payload, power(size - low_size), power(low_size), key, "card").cast("string"), size, "0")
    check = (10 - check_sum(F.concat(new, F.lit("0"))) % 10) % 10
    return F.when(check_sum(digits) % 10 == 0, refilled(found, F.concat(new, check.cast("string"))))


def phone(found: Column, key: str) -> Column:
    digits = digits_of(found)
    number = F.right(digits, F.lit(10))
    place = lambda start, size: F.substring(number, start, size).cast("bigint")
    value = ((place(1, 3) - 200) * 800 + place(4, 3) - 200) * 10_000 + place(7, 4)
    new = permuted(value, PHONE_ROOT, PHONE_ROOT, key, "phone")
    line, codes = new % 10_000, F.floor(new / 10_000).cast("bigint")
    area, exchange = F.floor(codes / 800).cast("bigint") + 200, codes % 800 + 200
    country = F.substring(digits, F.lit(1), F.length(digits) - 10)
    changed = F.concat(country, area.cast("string"), exchange.cast("string"), F.lpad(line.cast("string"), 4, "0"))
    return refilled(found, changed)


def phone_abroad(found: Column, key: str) -> Column:
    """Country code and leading zeros stay; the rest becomes another number of as many digits."""
    digits = digits_of(found)
    start = F.regexp_extract(digits, f"^(?:{'|'.join(COUNTRIES)})0*", 0)
    number = F.substring(digits, F.length(start) + 1, F.length(digits))
    size = F.length(number) - 1
    low_size = F.floor(size / 2).cast("int")
    least = power(size)
    new = permuted(number.cast("bigint") - least, 9 * power(size - low_size), power(low_size), key, "abroad") + least
    return F.when(size >= 0, refilled(found, F.concat(start, new.cast("string"))))


def address(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("bigint"))
    value = F.aggregate(parts, long(0), lambda total, p: total * 256 + p)
    new = permuted(value, 65_536, 65_536, key, "address")
    octets = [F.floor(new / 256**i).cast("bigint") % 256 for i in (3, 2, 1, 0)]
    return F.when(F.forall(parts, lambda p: p < 256), F.concat_ws(".", *octets))


def date(found: Column, key: str) -> Column:
    def in_format(form: str) -> Column:
        day = F.datediff(F.try_to_timestamp(found, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        on = lambda number: F.date_add(F.lit(FIRST_DAY).cast("date"), number.cast("int"))
        turn = lambda number: permuted(number, DAY_ROOT, DAY_ROOT, key, "date")
        new = turn(day.cast("bigint"))
        if form.startswith("dd"):
            again = lambda number, _: F.when(F.dayofmonth(on(number)) > 12, number).otherwise(turn(number))
            new = F.aggregate(F.sequence(F.lit(1), F.lit(DAY_FIRST_TURNS)), new, again)
        changed = F.date_format(on(new), form)
        looks = found.contains("/") if "/" in form else ~found.contains("/")
        return F.when(looks & day.between(0, DAY_ROOT**2 - 1), changed)

    return F.coalesce(*map(in_format, DATE_FORMATS))


def email(found: Column, key: str) -> Column:
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit("email"), F.lower(found)), 256)
    return F.concat(F.lit("u"), F.substring(digest, 1, 16), F.lit("@mail.example"))


KINDS: list[tuple[str, Callable[[Column, str], Column]]] = [
    (EMAIL, email), (DATE, date), (ADDRESS, address), (PHONE, phone), (ABROAD, phone_abroad), (CARD, card),
]


def pseudonym(found: Column, key: str) -> Column:
    """The replacement of one found value; the value itself if its check fails."""
    choices = (F.when(found.rlike(f"^(?:{pattern})$"), replace(found, key)) for pattern, replace in KINDS)
    return F.coalesce(*choices, found)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, their number."""
    possible = F.col("text").rlike(r"[\d@]")
    found = F.when(possible, F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    new = F.transform(found, lambda value: pseudonym(value, key))
    between = F.split("text", ANY, -1)
    joined = F.zip_with(between, new, lambda text, value: F.concat(text, F.coalesce(value, F.lit(""))))
    changed = F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda c: c)).cast("bigint")
    return docs.withColumns(
        {
            "text": F.when(F.size(found) > 0, F.array_join(joined, "")).otherwise(F.col("text")),
            "n_replaced": F.when(F.size(found) > 0, changed).otherwise(0),
        }
    )
