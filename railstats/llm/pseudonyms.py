"""Keyed pseudonyms for personal data that keep the format of each value.

Emails, payment cards, bank accounts, social security numbers, phone numbers,
network addresses, dates and access secrets are found by pattern and, where their format has
rules, validated. A value is then seen as a few numbers with fixed ranges and
passes through a Feistel network: half of them are shifted by amounts that a
keyed hash derives from the other half, in turns. That is a permutation of all
values of the format, so equal values get equal pseudonyms in every document,
different ones stay different, and check digits and calendar dates remain valid.
All of it is column expressions.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURNS = 8

# Characters of an account number by country.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers in one piece or in groups of four; those of countries without a known length may have any."""
    known = []
    for length, countries in _ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        known.append(f"(?:{countries.replace(' ', '|')})\\d{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else ""))
    others = f"(?!{'|'.join(_ACCOUNT_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}\\d{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return rf"\b(?=[A-Z]{{2}}\d{{2}})(?:{'|'.join([*known, others])})\b"


# A pattern for each kind of value. Possessive quantifiers (++) keep the scan linear.
EMAIL = r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
ACCOUNT = _account_pattern()
CARD = r"(?<![\w.-])(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])"
SOCIAL_SECURITY = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
ISO_DATE = r"(?<![\w-])(?:19|20)\d{2}-\d{2}-\d{2}(?![\w-])"
SLASHED_DATE = r"(?<![\w./])\d{1,2}([./])\d{1,2}\1(?:19|20)\d{2}(?![\w/])"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
_PHONES = (
    r"\+\d{8,15}",
    r"\+\d{1,3}[ .-]?(?:\(0\))?\d{1,4}(?:[ .-]\d{2,4}){2,4}",
    r"0\d{1,3}(?:[ .-]\d{2,3}){3,4}",
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]?\d{3,4}",
)
PHONE = rf"(?<![\w.])(?:{'|'.join(_PHONES)})(?![\w-])"
SECRET = r"\bAKIA[A-Z0-9]{16}\b|(?<=password=)[^\s\"']++|(?<=[\"'])[0-9a-f]{32,}(?=[\"'])"

_ANY = "|".join([EMAIL, SECRET, CARD, ACCOUNT, SOCIAL_SECURITY, ISO_DATE, SLASHED_DATE.replace(r"\1", "[./]"), ADDRESS, PHONE])
# Characters of which every value above has one; texts without them aren't searched.
_TRACE = r"[0-9@=]"

_DAYS = (17, 4297)  # their product is the number of days from 1900 to 2099
_FIRST_DAY = "1900-01-01"
# Month and day of all dates that can only be read month first, without the leap day.
_MONTH_FIRST = [f"{m:02}/{d:02}" for m in range(1, 13) for d in range(13, monthrange(2023, m)[1] + 1)]

# First and last letter of alphabets in which letters follow each other.
_ALPHABETS = ("az", "AZ", "àö", "øþ", "αω", "ая")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def permuted(parts: Column, key: str, kind: str) -> Column:
    """Feistel network over an array of ``struct<v long, r long>``: each v, from 0 to r - 1, gets another in that range."""

    def turn(parts: Column, i: Column) -> Column:
        half = F.ceil(F.size(parts) / 2).cast("int")
        first = i % 2 == 0
        rest = F.when(first, F.slice(parts, half + 1, F.size(parts))).otherwise(F.slice(parts, 1, half))
        text = F.concat_ws("|", F.lit(key), F.lit(kind), i.cast("string"), F.array_join(F.transform(rest, lambda p: p["v"].cast("string")), ","))

        def shift(p: Column, at: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", text, at.cast("string")).cast("binary"), 256)
            amount = F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")
            moved = F.when((at < half) == first, (p["v"] + amount) % p["r"]).otherwise(p["v"])
            return F.struct(moved.alias("v"), p["r"].alias("r"))

        return F.transform(parts, shift)

    return F.aggregate(F.sequence(F.lit(0), F.lit(_TURNS - 1)), parts, turn)


def _code(c: Column) -> Column:
    return F.conv(F.hex(F.encode(c, "UTF-32")), 16, 10).cast("long")


def _character(code: Column) -> Column:
    return F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")


def _permuted_characters(text: Column, key: str, kind: str, letters: int = 26) -> Column:
    """Digits become digits, letters become letters of the same case, all others stay."""

    def part(c: Column) -> Column:
        first, size = F.when(c.rlike("[0-9]"), "0"), F.when(c.rlike("[0-9]"), 10)
        for a, z in _ALPHABETS:
            inside = c.rlike(f"[{a}-{z}]")
            first, size = first.when(inside, a), size.when(inside, letters if a in "aA" else ord(z) - ord(a) + 1)
        return F.struct((_code(c) - _code(F.coalesce(first, c))).alias("v"), F.coalesce(size, F.lit(1)).cast("long").alias("r"), F.coalesce(first, c).alias("first"))

    def joined(parts: Column) -> Column:
        new = permuted(F.transform(parts, lambda p: F.struct(p["v"], p["r"])), key, kind)
        return F.array_join(F.zip_with(parts, new, lambda old, p: F.when(p["r"] == 1, old["first"]).otherwise(_character(_code(old["first"]) + p["v"]))), "")

    return _bound(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), part), joined)


def _numbers(*parts: tuple[Column, int]) -> Column:
    return F.array(*[F.struct(v.cast("long").alias("v"), F.lit(r).cast("long").alias("r")) for v, r in parts])


def _in_places_of(text: Column, new: Column, places: str) -> Column:
    """``text`` with the characters of ``new``, in order, where it has characters of the class ``places``."""
    return _bound(
        new,
        lambda new: F.array_join(
            F.transform(
                F.filter(F.split(text, ""), lambda c: c != ""),
                lambda c, i: F.when(
                    c.rlike(places), F.substr(new, F.length(F.regexp_replace(F.substr(text, F.lit(1), i + 1), f"(?!{places}).", "")), F.lit(1))
                ).otherwise(c),
            ),
            "",
        ),
    )


def _check_digit(digits: Column) -> Column:
    """Luhn digit that makes ``digits`` valid when appended."""
    from_right = F.reverse(F.filter(F.split(digits, ""), lambda c: c != ""))

    def value(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 1, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d))

    total = F.aggregate(F.transform(from_right, value), F.lit(0), lambda a, b: a + b)
    return ((10 - total % 10) % 10).cast("string")


def _card(m: Column, key: str) -> Column:
    def renewed(digits: Column) -> Column:
        body = F.substr(digits, F.lit(1), F.length(digits) - 1)
        new = F.concat(F.substring(digits, 1, 1), _permuted_characters(F.substr(body, F.lit(2)), key, "card"))
        valid = _check_digit(body) == F.substr(digits, F.length(digits), F.lit(1))
        return F.when(valid, _in_places_of(m, _bound(new, lambda n: F.concat(n, _check_digit(n))), "[0-9]")).otherwise(m)

    return _bound(F.regexp_replace(m, "[^0-9]", ""), renewed)


def _modulo_97(text: Column) -> Column:
    """Remainder of an account number whose letters stand for 10 to 35."""

    def add(rest: Column, c: Column) -> Column:
        value = F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return (F.when(value < 10, rest * 10).otherwise(rest * 100) + value) % 97

    return F.aggregate(F.filter(F.split(text, ""), lambda c: c != ""), F.lit(0), add)


def _account(m: Column, key: str) -> Column:
    def renewed(plain: Column) -> Column:
        country, body = F.substring(plain, 1, 2), F.substr(plain, F.lit(5))
        valid = _modulo_97(F.concat(body, F.substring(plain, 1, 4))) == 1
        new = _bound(
            _permuted_characters(body, key, "account"),
            lambda b: F.concat(country, F.lpad((98 - _modulo_97(F.concat(b, country, F.lit("00")))).cast("string"), 2, "0"), b),
        )
        return F.when(valid, _in_places_of(m, new, "[A-Z0-9]")).otherwise(m)

    return _bound(F.replace(m, F.lit(" "), F.lit("")), renewed)


def _social_security(m: Column, key: str) -> Column:
    area, group, serial = (F.split(m, "-")[i].cast("int") for i in range(3))
    valid = (area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0)
    parts = _numbers((F.when(area > 666, area - 2).otherwise(area - 1), 898), (group - 1, 99), (serial - 1, 9999))

    def written(p: Column) -> Column:
        new_area = F.when(p[0]["v"] < 665, p[0]["v"] + 1).otherwise(p[0]["v"] + 2)
        return F.format_string("%03d-%02d-%04d", new_area, p[1]["v"] + 1, p[2]["v"] + 1)

    return F.when(valid, _bound(permuted(parts, key, "social security"), written)).otherwise(m)


def _date(m: Column, key: str, pattern: str) -> Column:
    separator = F.regexp_extract(m, "([./])", 1)

    def renewed(day: Column) -> Column:
        number = F.datediff(day, F.lit(_FIRST_DAY).cast("date"))
        new = permuted(_numbers((F.floor(number / _DAYS[1]), _DAYS[0]), (number % _DAYS[1], _DAYS[1])), key, "date")
        moved = _bound(new, lambda p: F.date_add(F.lit(_FIRST_DAY).cast("date"), (p[0]["v"] * _DAYS[1] + p[1]["v"]).cast("int")))
        return F.when(day.isNull(), _month_first_date(m, key) if "/" in pattern else m).otherwise(F.replace(F.date_format(moved, pattern), F.lit("/"), F.when(separator != "", separator).otherwise("/")))

    plain = F.replace(m, F.lit("."), F.lit("/"))
    return _bound(F.try_to_timestamp(plain, F.lit(pattern.replace("dd", "d").replace("MM", "M"))).cast("date"), renewed)


def _month_first_date(m: Column, key: str) -> Column:
    """Dates such as 12/25/2024 among themselves, so that none gets the pseudonym of a date read day first."""
    parts = F.split(m, "/")
    month, day, year = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2).cast("int")
    place = F.array_position(F.array(*map(F.lit, _MONTH_FIRST)), F.concat_ws("/", F.lpad(month, 2, "0"), F.lpad(day, 2, "0")))
    new = permuted(_numbers((year - 1900, 200), (place - 1, len(_MONTH_FIRST))), key, "month-first date")
    written = _bound(new, lambda p: F.concat_ws("/", F.get(F.array(*map(F.lit, _MONTH_FIRST)), p[1]["v"].cast("int")), (p[0]["v"] + 1900).cast("string")))
    # Leap days stay leap days of one of the 49 leap years from 1904 to 2096.
    leap = m.rlike("^0?2/29/") & (year % 4 == 0) & (year > 1900)
    leap_years = permuted(_numbers((F.floor(year / 4) - 476, 49), (F.lit(0), 1)), key, "leap day")
    moved = _bound(leap_years, lambda p: F.concat(F.lit("02/29/"), (4 * (p[0]["v"] + 476)).cast("string")))
    return F.when(F.size(parts) != 3, m).when(place > 0, written).when(leap, moved).otherwise(m)


def _address(m: Column, key: str) -> Column:
    parts = [F.split(m, r"\.")[i].cast("int") for i in range(4)]
    new = permuted(_numbers(*[(p, 256) for p in parts]), key, "address")
    return F.when(F.greatest(*parts) < 256, F.array_join(F.transform(new, lambda p: p["v"].cast("string")), ".")).otherwise(m)


def _phone(m: Column, key: str) -> Column:
    # The country code and the first digit after it keep their values: they carry the format's rules.
    head = F.regexp_extract(m, r"^(?:\+\d{1,3}[ .-]?)?\(?\d", 0)
    tail = F.substr(m, F.length(head) + 1)
    return F.concat(head, _in_places_of(tail, _permuted_characters(F.regexp_replace(tail, "[^0-9]", ""), key, "phone"), "[0-9]"))


def _email(m: Column, key: str) -> Column:
    local = F.substring_index(m, "@", 1)
    return F.concat(_permuted_characters(F.lower(local), key, "email"), F.substr(m, F.length(local) + 1))


def _secret(m: Column, key: str) -> Column:
    return (
        F.when(m.startswith("AKIA"), F.concat(F.lit("AKIA"), _permuted_characters(F.substr(m, F.lit(5)), key, "secret")))
        .when(m.rlike("^[0-9a-f]+$"), _permuted_characters(m, key, "secret", letters=6))
        .otherwise(_permuted_characters(m, key, "secret"))
    )


def _pseudonym(m: Column, key: str) -> Column:
    def whole(pattern: str) -> Column:
        return m.rlike(f"^(?:{pattern})$")

    return (
        F.when(whole(EMAIL), _email(m, key))
        .when(whole(ISO_DATE), _date(m, key, "yyyy-MM-dd"))
        .when(whole(SLASHED_DATE), _date(m, key, "dd/MM/yyyy"))
        .when(whole(SOCIAL_SECURITY), _social_security(m, key))
        .when(whole(ADDRESS), _address(m, key))
        .when(whole(CARD), _card(m, key))
        .when(whole(ACCOUNT), _account(m, key))
        .when(whole(PHONE), _phone(m, key))
        .otherwise(_secret(m, key))
    )


def pseudonymised(text: Column, key: str) -> Column:
    """Column expression: ``text`` with every personal value replaced by its pseudonym under ``key``."""
    pattern = F.lit(_ANY)
    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: _pseudonym(m, key))
    between = F.split(text, _ANY, -1)
    woven = F.zip_with(between, found, lambda plain, new: F.concat(plain, F.coalesce(new, F.lit(""))))
    return F.when(text.rlike(_TRACE), F.array_join(woven, "")).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal values in ``text_col`` replaced; all other columns and rows are kept as they are.

    NULL and empty texts stay so. Values that fail their format's validation (a
    card number's check digit, a date that no calendar has) are left alone, as
    are texts without any value. Repeated rows get equal results. Keep ``key``
    secret: whoever has it can undo the permutation.
    """
    return docs.withColumn(text_col, pseudonymised(F.col(text_col), key))
