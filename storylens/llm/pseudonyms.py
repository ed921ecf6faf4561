"""Replace personal numbers, dates, addresses and secrets by keyed pseudonyms of the same format.

Every value found is checked first: card and bank account numbers by their check digits, IP addresses and
social security numbers by range, dates by the calendar.  Then it is permuted within its own format by an alternating Feistel network, so a card
number stays a valid card number and a date a date of the same century.  The permutation depends only
on the value and the key: equal values get equal pseudonyms in all documents, however they are
punctuated, different values stay different, and whoever has the key can reverse it.

Defined results: NULL text stays NULL; texts without such values are unchanged; values that fail their
check are left as they are; an empty table gives no rows; a column named like a result column is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens.llm.common import packed, with_new

ROUNDS = 8

# Country codes, which also end where no space follows.
COUNTRY = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

# What may hold personal data.  Each starts only where no earlier character could belong to it, which
# keeps matching linear on long texts.
PATTERNS = {
    # The name before a password stays.  A password without a digit counts only in quotes, since prose may follow.
    "password": r"(?i:password|passwd|pwd)[\"']?[ ]?[=:][ ]?(?:[\"'][^\s\"']{4,}|(?=[^\s\"',;()\d]*+\d)[^\s\"',;()]{4,})",
    "access key": r"(?<![\p{L}\p{N}])(?:AKIA|ASIA|AIza|gh[opsu]_|sk_live_)[A-Za-z0-9_-]{16,}",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}"
               r"|[ ][A-Z0-9]{4}(?:[ ](?=[A-Z]{0,3}\d)[A-Z0-9]{4}){2,6}(?:[ ]\d{1,3})?)(?![\p{L}\p{N}])",
    "social security": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}]|-\d)",
    "ipv6": r"(?<![\p{L}\p{N}:.])(?=[0-9A-Fa-f]{0,3}\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
            r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\p{N}:])",
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "ip": r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?<![\p{L}\p{N}])(?:\d{4}-\d{2}-\d{2}|\d{2}[/.-]\d{2}[/.-]\d{4}"
            r"|[1-9]\d?/[1-9]\d?/\d{4}|[1-9]\d?\.[1-9]\d?\.\d{4})(?!\d)",
    "phone": r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    "card": r"(?<![\p{L}\p{N}])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\p{L}\p{N}])",
    # Numbers with a country code, then German and British, French, and Spanish ones without.
    "local phone": r"(?<![\p{L}\p{N}+]|\d[ .-])(?:" + COUNTRY + r"[ .-]?(?:\(0\) ?)?(?=(?:[ ()./-]{0,2}\d){7})"
                   r"\(?\d{1,12}\)?(?:[ ./-]{1,2}\d{2,8}){0,4}"
                   r"|(?=\(?(?:\d[ ()/-]{0,2}){9})\(?0\d{1,4}\)?[ /-]\d{3,8}(?:[ -]\d{2,5}){0,2}"
                   r"|0\d(?:[ .-]\d{2}){4}"
                   r"|[6-9]\d{2}(?:[ -]\d{2}){3}|[89]\d[ -]\d{3}(?:[ -]\d{2}){2}|[67]\d{2}(?:[ -]\d{3}){2}"
                   r")(?![\p{L}\p{N}]|[ .-]\d)",
    "secret": r"(?<![\p{L}\p{N}])(?=[0-9A-Fa-f]{0,31}\d)[0-9A-Fa-f]{32,128}(?![\p{L}\p{N}])",
}
ANY = "|".join(PATTERNS.values())

# Days per century as a product, so that a date is two numbers below these bounds: a century starting
# in a year divisible by 400 has 36,525 days, any other 36,524.
CENTURY = {True: (487, 75), False: (397, 92)}

HEX = "0123456789abcdef"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = (HEX[:10], CAPITALS.lower(), CAPITALS)
HEX_ALPHABETS = (HEX[:10], HEX[10:], HEX[10:].upper())


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def permute(values: Column, bounds: Column, key: str, reverse: bool = False) -> Column:
    """Keyed permutation of an array of whole numbers, each within 0 and its bound (exclusive).

    An alternating Feistel network: half of the numbers are shifted by a hash of the other half, turn
    about.
    """
    half = F.floor(F.size(values) / 2).cast("int")

    def turn(state: Column, r: Column) -> Column:
        first = r % 2 == 0
        other = F.when(first, F.slice(state, half + 1, F.size(state))).otherwise(F.slice(state, F.lit(1), half))
        mask = F.sha2(F.concat_ws("|", F.lit(key), r, F.size(state), F.array_join(other, ",")), 512)

        def shifted(x: Column, i: Column, m: Column) -> Column:
            step = F.conv(F.substring(m, (i % 32) * 4 + 1, F.lit(4)), 16, 10).cast("int")
            bound = F.get(bounds, i)
            return F.when((i < half) == first, F.pmod(x - step if reverse else x + step, bound)).otherwise(x)
        return _let(mask, lambda m: F.transform(state, lambda x, i: shifted(x, i, m)))

    order = range(ROUNDS - 1, -1, -1) if reverse else range(ROUNDS)
    return F.aggregate(F.array(*[F.lit(r) for r in order]), values, turn)


def _same(bound: int, values: Column) -> Column:
    return F.transform(values, lambda _: F.lit(bound))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _permuted_digits(digits: Column, key: str, reverse: bool) -> Column:
    values = F.transform(F.split(digits, ""), lambda c: c.cast("int"))
    return F.array_join(permute(values, _same(10, values), key, reverse), "")


def _filled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order by ``digits``."""
    nth = lambda i: F.length(_digits(F.substring(shape, F.lit(1), i + 1)))
    return _let(digits, lambda new: F.array_join(F.transform(F.split(shape, ""), lambda c, i: F.when(
        c.between("0", "9"), F.substring(new, nth(i), F.lit(1))).otherwise(c)), ""))


def _check_digit(body: Column) -> Column:
    """The last digit that makes ``body`` a valid card number."""
    def weighed(c: Column, i: Column) -> Column:
        twice = c.cast("int") * 2
        return F.when((F.length(body) - i) % 2 == 1, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(
            c.cast("int"))
    total = F.aggregate(F.transform(F.split(body, ""), weighed), F.lit(0), lambda a, b: a + b)
    return ((10 - total % 10) % 10).cast("string")


def _card(found: Column, key: str, reverse: bool) -> Column:
    digits = _digits(found)
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new = _let(_permuted_digits(body, f"{key}|card", reverse), lambda n: F.concat(n, _check_digit(n)))
    return F.when(_check_digit(body) == F.right(digits, F.lit(1)), _filled(found, new)).otherwise(found)


def _phone(found: Column, key: str, reverse: bool) -> Column:
    """The last ten digits change, a country code stays."""
    digits = _digits(found)
    code = F.substring(digits, F.lit(1), F.length(digits) - 10)
    return _filled(found, F.concat(code, _permuted_digits(F.right(digits, F.lit(10)), f"{key}|phone", reverse)))


def _local_phone(found: Column, key: str, reverse: bool) -> Column:
    """The country code stays, or the first digit where there is none; Spanish numbers keep theirs in both forms."""
    kept = _digits(F.regexp_extract(found, r"^(?:\+34[ .-]?\d|" + COUNTRY + r"(?:[ .-]?\(0\))?|\(?\d)", 0))
    rest = F.substring(_digits(found), F.length(kept) + 1, F.length(found))
    return _filled(found, F.concat(kept, _permuted_digits(rest, f"{key}|phone", reverse)))


def _ip(found: Column, key: str, reverse: bool) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda c: c.cast("int"))
    return F.when(F.forall(parts, lambda x: x < 256), F.array_join(
        permute(parts, _same(256, parts), f"{key}|ip", reverse), ".")).otherwise(found)


def _date(found: Column, key: str, reverse: bool) -> Column:
    """Day, month and year keep their order and separators; the century stays.

    A date with slashes is month-first only if it cannot be day-first.
    """
    def permuted(day: Column) -> Column:
        century = F.floor(F.year(day) / 100).cast("int")
        start = F.make_date(century * 100, F.lit(1), F.lit(1))
        moved = F.lit(None).cast("date")
        for long_century, (high, low) in CENTURY.items():
            n = F.datediff(day, start)
            pair = permute(F.array(F.floor(n / low).cast("int"), n % low), F.array(F.lit(high), F.lit(low)),
                           f"{key}|date", reverse)
            moved = F.when((century % 4 == 0) == long_century,
                           F.date_add(start, F.get(pair, F.lit(0)) * low + F.get(pair, F.lit(1)))).otherwise(moved)
        return moved

    results = []
    for form in ("yyyy-MM-dd", "dd/MM/yyyy", "dd.MM.yyyy", "dd-MM-yyyy"):
        shape = "^" + form.translate(str.maketrans({"y": r"\d", "M": r"\d", "d": r"\d", ".": r"\."})) + "$"
        day = F.to_date(F.try_to_timestamp(F.when(found.rlike(shape), found), F.lit(form)))
        results.append(F.date_format(permuted(day), form))
    # In these forms not every date can be written, so that a date is permuted until one comes out that can.
    short = lambda d: (F.dayofmonth(d) < 10) | (F.month(d) < 10)
    late = lambda d: F.dayofmonth(d) > 12
    for shape, form, fits in (
            (r"^\d\d/(1[3-9]|[23]\d)/", "MM/dd/yyyy", late),
            (r"^(\d/\d\d?|\d\d/\d)/", "d/M/yyyy", short),
            (r"^(\d\.\d\d?|\d\d\.\d)\.", "d.M.yyyy", short),
            (r"^\d/(1[3-9]|[23]\d)/", "M/d/yyyy", lambda d: late(d) & (F.month(d) < 10))):
        day = F.to_date(F.try_to_timestamp(F.when(found.rlike(shape), found), F.lit(form)))
        again = F.aggregate(F.sequence(F.lit(1), F.lit(200)), permuted(day),
                            lambda d, _: F.when(fits(d), d).otherwise(permuted(d)))
        results.append(F.date_format(F.when(day.isNotNull(), again), form))
    return F.coalesce(*results, found)


def _characters(found: Column, key: str, reverse: bool, alphabets: tuple[str, ...]) -> Column:
    """Each character is replaced within its alphabet; characters of none stay."""
    chars = F.split(found, "")
    values = F.transform(chars, lambda c: F.greatest(F.lit(0), *[F.instr(F.lit(a), c) - 1 for a in alphabets]))

    def bounds(c: Column) -> Column:
        size = F.lit(1)
        for a in alphabets:
            size = F.when(F.instr(F.lit(a), c) > 0, len(a)).otherwise(size)
        return size

    def letter(c: Column, v: Column) -> Column:
        out = c
        for a in alphabets:
            out = F.when(F.instr(F.lit(a), c) > 0, F.substring(F.lit(a), v + 1, F.lit(1))).otherwise(out)
        return out
    new = _let(F.transform(chars, bounds), lambda b: permute(values, b, key, reverse))
    return F.array_join(F.zip_with(chars, new, letter), "")


def _email(found: Column, key: str, reverse: bool) -> Column:
    """The part before the @ changes, the mail domain stays."""
    name = F.substring_index(found, "@", 1)
    return F.concat(_characters(name, f"{key}|email", reverse, ALPHABETS), F.lit("@"),
                    F.substring_index(found, "@", -1))


def _after(start: str, found: Column, key: str, reverse: bool, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """What matches ``start`` at the beginning stays, the characters after it change."""
    kept = F.regexp_extract(found, f"^(?:{start})", 0)
    rest = F.substring(found, F.length(kept) + 1, F.length(found))
    return F.concat(kept, _characters(rest, key, reverse, alphabets))


def _social_security(found: Column, key: str, reverse: bool) -> Column:
    """Area 001 to 899 without 666, group 01 to 99, serial 0001 to 9999; anything else is no such number."""
    area, group, serial = [F.get(F.split(found, "-"), F.lit(i)).cast("int") for i in range(3)]
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    new = permute(F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1),
                  F.array(F.lit(898), F.lit(99), F.lit(9999)), f"{key}|social security", reverse)
    text = _let(new, lambda n: F.format_string(
        "%03d-%02d-%04d", n[0] + F.when(n[0] >= 665, 2).otherwise(1), n[1] + 1, n[2] + 1))
    return F.when(valid, text).otherwise(found)


def _remainder(account: Column) -> Column:
    """An account number modulo 97, letters read as 10 to 35; 1 for a valid one whose first four are put last."""
    value = lambda c: F.instr(F.lit(HEX[:10] + CAPITALS), c) - 1
    return F.aggregate(F.split(account, ""), F.lit(0), lambda total, c: (
        total * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)


def _account(found: Column, key: str, reverse: bool) -> Column:
    """The country stays and the check digits are made anew; letters and digits keep their places."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    country, body = F.left(plain, F.lit(2)), F.substring(plain, F.lit(5), F.length(plain))
    valid = _remainder(F.concat(body, F.left(plain, F.lit(4)))) == 1
    new = _let(_characters(body, f"{key}|account", reverse, ALPHABETS), lambda b: F.concat(
        country, F.lpad((98 - _remainder(F.concat(b, country, F.lit("00")))).cast("string"), 2, "0"), b))
    spaced = F.rtrim(F.regexp_replace(new, "(.{4})", "$1 "))
    return F.when(valid, F.when(F.contains(found, F.lit(" ")), spaced).otherwise(new)).otherwise(found)


def pseudonym(found: Column, key: str, reverse: bool = False) -> Column:
    """The pseudonym of one matched value; the value itself when it fails its check."""
    whole = lambda kind: found.rlike(f"^(?:{PATTERNS[kind]})$")
    return (F.when(whole("password"), _after(r"\w+[\"']?[ ]?[=:][ ]?[\"']?", found, f"{key}|password", reverse))
            .when(whole("access key"), _after(r"AKIA|ASIA|AIza|gh[opsu]_|sk_live_", found, f"{key}|access", reverse))
            .when(whole("account"), _account(found, key, reverse))
            .when(whole("social security"), _social_security(found, key, reverse))
            .when(whole("ipv6"), _after("[^:]+", found, f"{key}|ipv6", reverse, HEX_ALPHABETS))
            .when(whole("email"), _email(found, key, reverse))
            .when(whole("ip"), _ip(found, key, reverse))
            .when(whole("date"), _date(found, key, reverse))
            .when(whole("phone"), _phone(found, key, reverse))
            .when(whole("card"), _card(found, key, reverse))
            .when(whole("local phone"), _local_phone(found, key, reverse))
            # With capitals, digits stay digits and letters keep their case.
            .when(found.rlike("[A-F]"), _characters(found, f"{key}|secret", reverse, HEX_ALPHABETS))
            .otherwise(_characters(found, f"{key}|secret", reverse, (HEX,))))


def pseudonymise(docs: DataFrame, key: str, reverse: bool = False) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and ``n_replaced``, how many were.

    ``reverse`` undoes it with the same key.
    """
    # All values hold a digit or an @ or name a password, which most texts rule out quickly.
    likely = F.col("text").rlike("[@0-9]|(?i:passw|pwd)") & F.col("text").rlike(ANY)
    rows = docs.select(packed(docs, "text").alias("doc"), "text", likely.alias("any"))
    # The text between the values, and the values: both in order, one more of the former.
    cut = rows.select("doc", "text",
                      F.when(F.col("any"), F.split("text", ANY, -1)).alias("between"),
                      F.when(F.col("any"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("found"))
    changed = cut.withColumn("new", F.transform("found", lambda v: pseudonym(v, key, reverse)))
    text = F.when(F.col("found").isNull(), F.col("text")).otherwise(F.array_join(F.zip_with(
        "between", "new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""))
    differs = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda x: x))
    out = changed.select("doc", text.alias("text"), F.coalesce(differs, F.lit(0)).alias("n"))
    mixed = with_new(out, "doc", text=F.col("text"), n_replaced=F.col("n"))
    order = [c for c in docs.columns if c.lower() != "n_replaced"] + ["n_replaced"]
    return mixed.select(*[F.col(f"`{c}`") for c in order])
