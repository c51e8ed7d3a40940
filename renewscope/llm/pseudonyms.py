"""Replaces personal data in texts with pseudonyms of the same format.

Card, account, phone and social security numbers, IP addresses and dates are validated
and then permuted by a keyed Feistel network within their own format: a valid card number
turns into another valid one, a date into a date.  The same value gets the same pseudonym in
every document, so records stay linked; without the key it can't be undone.
E-mail addresses get a keyed name.  All work is done by SQL functions, so the key is
part of the query plan: set ``spark.sql.redaction.string.regex`` where plans are logged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewscope.llm.batches import unused

ROUNDS = 8
# What may be personal data; each kind is validated afterwards.
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}"
IP = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
IPV6 = r"(?<![\w:.])(?:[23][0-9A-Fa-f]{3}|[Ff][C-Ec-e][0-9A-Fa-f]{2})(?::[0-9A-Fa-f]{1,4}){0,6}+(?:::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?|:[0-9A-Fa-f]{1,4})(?![\w:])"
DATE = r"(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d\d?[/.]\d\d?[/.]\d{4}|\d\d?/\d\d?/\d\d)(?![\d/-]|\.\d)"
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
# With a country code; in pairs behind a zero; and ten digits in one, as North American numbers can be.
ABROAD = r"(?<![\w+])\+[1-9](?:[ .()/-]{0,2}\d){7,14}(?!\d)"
PAIRS = r"(?<![\w.+-]|\d )0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})(?![ .-]?\d)"
TEN = r"(?<![\w.,+/=-])[2-9]\d{9}(?![\w/=-]|[.,]\d)"
# A run of digit groups, which may hold card numbers among others; it ends before a date or a phone number.
CARD = rf"(?<![\d.-])\d(?:(?:(?![ -](?:{DATE}|{PHONE}|\d\d/\d))[ -]?\d){{12,}}+(?!\.\d)|(?:[ -]?\d){{12,18}}(?![\d]|[.-]\d))"
# From each group on, the longest run of groups that a card number can have; and the usual ways to write one.
GROUPS = r"(?<!\d)(?=(\d(?:[ -]?\d){12,18})(?!\d))"
USUAL = r"^(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)"
LONG = r"^\d{4}([ -])\d{4}\1\d{4}\1\d{4}\1\d{3}$"
ANY = "|".join((EMAIL, IBAN, IPV6, IP, DATE, SOCIAL, PHONE, ABROAD, PAIRS, TEN, CARD))
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 17 * 4297 days end with 2099
FIRST_SHORT_DAY, SHORT_DAYS = "1950-01-01", (25, 1461)  # 25 * 1461 days end with 2049


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def permuted(key: str, value: Column, left: int, right: int) -> Column:
    """Permute the numbers from 0 to ``left * right`` - 1: each round shifts one half by a keyed function of the other."""
    pair = F.struct(F.floor(value / F.lit(right)).cast("long").alias("l"), F.pmod(value, F.lit(right)).cast("long").alias("r"))

    def turn(state: Column, step: Column) -> Column:
        def shifted(own: Column, other: Column, size: int) -> Column:
            digest = F.sha2(F.concat(F.lit(f"{key}:{left}:{right}:"), step.cast("string"), F.lit(":"), other.cast("string")), 256)
            return F.pmod(own + F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), F.lit(size))
        even = step % 2 == 0
        return F.struct(F.when(even, shifted(state["l"], state["r"], left)).otherwise(state["l"]).alias("l"),
                        F.when(even, state["r"]).otherwise(shifted(state["r"], state["l"], right)).alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), pair, turn, lambda s: s["l"] * F.lit(right) + s["r"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def refilled(value: Column, new: Column) -> Column:
    """``value`` with its digits replaced, in order, by those of ``new``."""
    def filled(new: Column) -> Column:
        def char(i: Column) -> Column:
            own = F.substr(value, i, F.lit(1))
            return F.when(own.rlike(r"\d"), F.substr(new, F.length(digits(F.substr(value, F.lit(1), i))), F.lit(1))).otherwise(own)
        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), char), "")
    return bound(new, filled)


def check_digit(number: Column) -> Column:
    """The Luhn digit that ``number`` needs behind it."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(number, F.length(number) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)
    total = F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add)
    return F.pmod(-total, F.lit(10)).cast("string")


def card(key: str, value: Column) -> Column:
    """Another valid card number; null unless ``value`` passes the Luhn check.

    Eight digits and the check digit change; those before them name the issuer and stay.
    """
    number = digits(value)
    body = F.substr(number, F.lit(1), F.length(number) - 1)
    tail = F.substr(body, F.length(body) - 7, F.lit(8))
    head = F.substr(body, F.lit(1), F.length(body) - 8)
    inner = F.concat(head, F.lpad(permuted(key, tail.cast("long"), 10_000, 10_000).cast("string"), 8, "0"))
    return F.when(check_digit(body) == F.substr(number, F.length(number), F.lit(1)), refilled(value, F.concat(inner, check_digit(inner))))


def cards(key: str, value: Column) -> Column:
    """``value``, a run of digit groups, with other card numbers for those in it (new), and their number (n).

    Numbers written in a usual way are found anywhere; others at the start and behind another card number.
    """
    tried = F.flatten(F.transform(F.regexp_extract_all(value, F.lit(GROUPS), F.lit(1)), lambda run: F.array(F.regexp_extract(run, USUAL, 0), run)))
    valid = F.filter(F.transform(F.array_remove(tried, ""), lambda c: F.struct(c.alias("old"), card(key, c).alias("new"))), lambda c: c["new"].isNotNull())

    def replace(state: Column, c: Column) -> Column:
        at = F.instr(state["rest"], c["old"])
        taken = (at > 0) & ((at <= 2) | c["old"].rlike(USUAL + "$") | c["old"].rlike(LONG))
        before = F.substr(state["rest"], F.lit(1), at - 1)
        return F.when(taken, F.struct(F.concat(state["done"], before, c["new"]).alias("done"), F.substr(state["rest"], at + F.length(c["old"])).alias("rest"), (state["n"] + 1).alias("n"))).otherwise(state)

    start = F.struct(F.lit("").alias("done"), value.alias("rest"), F.lit(0).alias("n"))
    return F.aggregate(valid, start, replace, lambda s: F.struct(F.concat(s["done"], s["rest"]).alias("new"), s["n"].alias("n")))


def phone(key: str, value: Column) -> Column:
    """The same country code and form with other digits.

    The last ten digits change in North American numbers; in others the last eight,
    or six of a number with fewer than ten.
    """
    american = value.rlike(rf"^(?:{PHONE}|{TEN})$") | value.rlike(r"^\+1(?:\D*\d){10}$")

    def changed(number: Column) -> Column:
        def with_tail(count: int, half: int) -> Column:
            tail = F.substr(number, F.length(number) - (count - 1), F.lit(count))
            head = F.substr(number, F.lit(1), F.length(number) - count)
            return F.concat(head, F.lpad(permuted(key, tail.cast("long"), half, half).cast("string"), count, "0"))
        return F.when(american, with_tail(10, 100_000)).when(F.length(number) >= 10, with_tail(8, 10_000)).otherwise(with_tail(6, 1_000))

    return refilled(value, bound(digits(value), changed))


def social(key: str, value: Column) -> Column:
    """Another social security number that could be issued."""
    area, group, serial = (part.cast("long") for part in (F.substring(value, 1, 3), F.substring(value, 5, 2), F.substring(value, 8, 4)))
    place = (area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1

    def written(new: Column) -> Column:
        front = F.floor(new / 9_999).cast("long")
        area = F.floor(front / 99).cast("long") + 1
        return F.format_string("%03d-%02d-%04d", F.when(area >= 666, area + 1).otherwise(area), front % 99 + 1, new % 9_999 + 1)
    return bound(permuted(key, place * 9_999 + serial - 1, 898 * 99, 9_999), written)


def remainder(account: Column) -> Column:
    """An IBAN's remainder by 97, which is 1 if it is valid; letters count from 10."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        return F.when(char.rlike(r"\d"), rest * 10 + char.cast("int")).otherwise(rest * 100 + F.ascii(char) - 55) % 97
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c)))


def account(key: str, value: Column) -> Column:
    """Another valid IBAN of the same country and bank; null unless ``value`` is valid.

    The last eight digits and the check digits change.  Up to two words in capitals
    behind the number may have been matched with it; they stay.
    """
    def changed(own: Column) -> Column:
        number = digits(own)
        tail = F.substr(number, F.length(number) - 7, F.lit(8))
        body = F.concat(F.substr(number, F.lit(3), F.length(number) - 10), F.lpad(permuted(key, tail.cast("long"), 10_000, 10_000).cast("string"), 8, "0"))

        def checked(blank: Column) -> Column:
            return F.concat(F.substring(blank, 1, 2), F.lpad((98 - remainder(blank)).cast("string"), 2, "0"), F.substr(blank, F.lit(5)))
        return F.when(F.length(number) >= 10, bound(refilled(own, F.concat(F.lit("00"), body)), checked))

    ends = F.transform(F.array(*[F.lit(rf"(?: [^ ]+){{{n}}}$") for n in range(3)]), lambda end: F.regexp_replace(value, end, F.lit("")))
    valid = F.get(F.filter(ends, lambda own: remainder(own) == 1), 0)
    return bound(valid, lambda own: F.concat(changed(own), F.substr(value, F.length(own) + 1)))


def address(key: str, value: Column) -> Column:
    """Another IPv4 address; null if a part exceeds 255."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    new = permuted(key, F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p), 65_536, 65_536)
    dotted = F.concat_ws(".", *[F.pmod(F.shiftright(new, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)])
    return F.when(F.forall(parts, lambda p: p < 256), dotted)


def long_address(key: str, value: Column) -> Column:
    """Another IPv6 address with the same first group, in full; null if ``value`` has not eight groups.

    Groups change in three parts, so addresses of one network stay together.
    """
    sides = F.transform(F.split(F.lower(value), "::"), lambda side: F.filter(F.split(side, ":"), lambda g: g != ""))

    def filled(sides: Column) -> Column:
        left, right = F.get(sides, 0), F.coalesce(F.get(sides, 1), F.array().cast("array<string>"))
        missing = 8 - F.size(left) - F.size(right)
        whole = F.when(F.size(sides) > 1, missing >= 1).otherwise(missing == 0)
        return F.when(whole, F.concat(left, F.array_repeat(F.lit("0"), missing), right))

    def changed(groups: Column) -> Column:
        def part(first: int, count: int, half: int) -> Column:
            joined = F.array_join(F.transform(F.slice(groups, first, count), lambda g: F.lpad(g, 4, "0")), "")
            new = F.lpad(F.lower(F.hex(permuted(key, F.conv(joined, 16, 10).cast("long"), half, half))), 4 * count, "0")
            return F.regexp_replace(new, "(.{4})(?=.)", "$1:")
        return F.when(groups.isNotNull(), F.concat_ws(":", F.get(groups, 0), part(2, 3, 1 << 24), part(5, 2, 1 << 16), part(7, 2, 1 << 16)))

    return bound(bound(sides, filled), changed)


def date(key: str, value: Column) -> Column:
    """Another date in the same form; null if there is no such date.

    The month comes first only where the value is no date with the day first.  Years
    run from 1900 to 2099, or from 1950 to 2049 where two digits state them.
    """
    iso, short = value.rlike("^.{4}-"), value.rlike(r"/\d\d$") & ~value.rlike(r"\d{4}$")
    mark = F.regexp_extract(value, r"\D", 0)
    padded = F.regexp_replace(F.regexp_replace(value, r"[/.]", "-"), r"(?<!\d)(\d)(?=-)", "0$1")
    century = F.when(F.substring(padded, 7, 2) >= "50", "19").otherwise("20")
    parts = F.when(short, F.concat(F.substring(padded, 1, 6), century, F.substring(padded, 7, 2))).otherwise(padded)
    orders = F.when(iso, F.array(F.lit("yyyy-MM-dd"))).otherwise(F.array(F.lit("dd-MM-yyyy"), F.lit("MM-dd-yyyy")))

    def read(text: Column) -> Column:
        days = F.transform(orders, lambda order: F.struct(order.alias("order"), F.to_date(F.try_to_timestamp(text, order)).alias("day")))
        return F.get(F.filter(days, lambda d: d["day"].isNotNull()), 0)

    def other(day: Column, first: str, days: tuple[int, int]) -> Column:
        since = F.datediff(day, F.lit(first).cast("date"))
        new = F.date_add(F.lit(first).cast("date"), permuted(key, since.cast("long"), *days).cast("int"))
        return F.when((since >= 0) & (since < days[0] * days[1]), new)

    def written(found: Column) -> Column:
        new = F.when(short, other(found["day"], FIRST_SHORT_DAY, SHORT_DAYS)).otherwise(other(found["day"], FIRST_DAY, DAYS))
        text = F.call_function("date_format", new, found["order"])
        return F.when(short, F.concat(F.substring(text, 1, 6), F.substring(text, 9, 2))).otherwise(text)

    new = bound(bound(parts, read), written)
    bare = F.length(value) < F.length(padded)
    return F.replace(F.when(bare, F.regexp_replace(new, r"(?<!\d)0(?=\d-)", "")).otherwise(new), F.lit("-"), mark)


def email(key: str, value: Column) -> Column:
    """A keyed name at a domain that no one owns; letter case makes no difference."""
    return F.concat(F.lit("u"), F.substring(F.sha2(F.concat(F.lit(f"{key}:"), F.lower(value)), 256), 1, 12), F.lit("@example.org"))


def pseudonym(key: str, value: Column) -> Column:
    """What stands for a match of ANY (new), and how many values that replaces (n); the match itself if it isn't valid."""
    found = (F.when(value.contains("@"), email(key, value))
             .when(value.rlike(f"^{IPV6}$"), long_address(key, value))
             .when(value.rlike(f"^{IP}$"), address(key, value))
             .when(value.rlike(f"^{DATE}$"), date(key, value))
             .when(value.rlike(f"^{SOCIAL}$"), social(key, value))
             .when(value.rlike(f"^(?:{PHONE}|{ABROAD}|{PAIRS}|{TEN})$"), phone(key, value))
             .when(value.rlike("^[A-Z]"), account(key, value)))
    single = value.contains("@") | value.rlike(f"^(?:{IPV6}|{IP}|{DATE}|{SOCIAL}|{PHONE}|{ABROAD}|{PAIRS}|{TEN})$")
    new = F.coalesce(found, value)
    return F.when(single | found.isNotNull(), F.struct(new.alias("new"), (new != value).cast("int").alias("n"))).otherwise(cards(key, value))


def pseudonymised(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; null texts stay null.

    ``key`` is the secret that links pseudonyms: keep it, and use another for each
    release.  ``count`` names a column for the number of replaced values.
    """
    matches, pairs = F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), unused(docs, "found")
    found = docs.select("*", F.transform(matches, lambda m: pseudonym(key, m)).alias(pairs))
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.transform(between, lambda gap, i: F.concat(gap, F.coalesce(F.get(pairs, i)["new"], F.lit("")))), "")
    out = {text: F.when(F.size(pairs) > 0, joined).otherwise(F.col(text))}
    if count:
        out[count] = F.coalesce(F.aggregate(pairs, F.lit(0), lambda n, p: n + p["n"]), F.lit(0))
    return found.withColumns(out).drop(pairs)
