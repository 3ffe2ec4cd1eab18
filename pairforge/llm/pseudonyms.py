"""Personal data replaced by pseudonyms of the same format.

Numbers and dates are first validated: a card number by its check digit, an
address by its octets, a date by the calendar.  A valid one is permuted within
all valid values of its format by a keyed Feistel network, so equal values get
equal pseudonyms in every document, different values different ones, and the
key's owner could undo it.  All of it runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairforge.llm.common import each_in_turn

#: Two halves whose product is the number of days from 1900-01-01 to 2099-12-31.
DAYS = (17, 4297)
FIRST_DAY = "1900-01-01"

_EDGE, _END = r"(?<![\p{L}\d.+/-])", r"(?![\p{L}\d]|[./-]\d)"
#: Kinds and their formats, tried in this order at each place of a text.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "address": _EDGE + r"\d{1,3}(?:\.\d{1,3}){3}" + _END,
    "date": _EDGE + r"(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})" + _END,
    "phone": r"(?<![\p{L}\d.+/-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}" + _END
    + r"|(?<![\p{L}\d.+/-])\+\d{1,3}(?:[ .-]?\d{2,5}){2,5}" + _END,
    "social": _EDGE + r"\d{3}-\d{2}-\d{4}" + _END,
}
ANY = "|".join(KINDS.values())
#: Neighbouring numbers with at least 13 digits in all, one of which may be a card number.
NUMBERS = _EDGE + r"(?=\d(?:[ -]?\d){12})\d++(?![\p{L}]|[./]\d)(?:[ -]\d++(?![\p{L}]|[./]\d))*+"
#: How card numbers are usually written; such a part of neighbouring numbers is taken first.
CARD_LAYOUT = r"^(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5})[ -]?$"


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def feistel(value: Column, left: int | Column, right: int | Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``left * right - 1``."""
    left, right = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (left, right))

    def noise(turn: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), turn, left, right, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turned(pair: Column, turn: Column) -> Column:
        return let(
            (pair["a"] + noise(turn, pair["b"])) % left,
            lambda a: F.struct(a.alias("a"), ((pair["b"] + noise(-turn, a)) % right).alias("b")),
        )

    start = let(value, lambda v: F.struct(F.floor(v / right).cast("long").alias("a"), (v % right).cast("long").alias("b")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(5)), start, turned, lambda pair: pair["a"] * right + pair["b"])


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A string of up to 18 digits permuted among those of its length."""

    def permuted(given: Column) -> Column:
        left, right = (F.pow(F.lit(10.0), n).cast("long") for n in (F.floor(F.length(given["digits"]) / 2), F.ceil(F.length(given["digits"]) / 2)))
        sides = F.struct(given["digits"].cast("long").alias("value"), left.alias("left"), right.alias("right"))
        new = let(sides, lambda s: feistel(s["value"], s["left"], s["right"], key, kind))
        return F.lpad(new.cast("string"), F.length(given["digits"]), "0")

    return let(F.struct(digits.alias("digits")), permuted)


def in_format(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced by ``digits`` one by one."""

    def put(seen: Column, letter: Column) -> Column:
        digit = letter.rlike("^[0-9]$")
        new = F.when(digit, F.substring(digits, seen["at"], F.lit(1))).otherwise(letter)
        return F.struct((seen["at"] + digit.cast("int")).alias("at"), F.concat(seen["text"], new).alias("text"))

    return F.aggregate(F.split(shape, ""), F.struct(F.lit(1).alias("at"), F.lit("").alias("text")), put, lambda seen: seen["text"])


def luhn_sum(digits: Column) -> Column:
    """The check sum of a card number; a valid number's ends in 0."""

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - at, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(at % 2 == 0, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _cards(numbers: Column, key: str) -> Column:
    """Neighbouring numbers with each card number among them replaced; null if there is none.

    Numbers in a usual card layout are looked for first, other groupings only
    where no such one is valid.
    """

    def changed(run: Column) -> Column:
        digits = F.translate(run, " -", "")
        body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        whole = let(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
        return let(whole, lambda new: in_format(run, new))

    def replaced(groups: Column, wanted) -> Column:
        def valid(card: Column) -> Column:
            digits = F.translate(card["run"], " -", "")
            return F.length(digits).between(13, 19) & wanted(card["run"]) & (luhn_sum(digits) % 10 == 0)

        def longest_from(start: Column) -> Column:
            # A card number has at most 19 digits, and so at most as many groups.
            ends = F.sequence(F.least(start + 18, F.size(groups)), start, F.lit(-1))
            runs = F.transform(ends, lambda end: F.struct(end.alias("end"), F.array_join(F.slice(groups, start, end - start + 1), "").alias("run")))
            return F.struct(start.alias("start"), F.get(F.filter(runs, valid), F.lit(0)).alias("card"))

        def step(done: Column, at: Column) -> tuple[Column, Column]:
            taken, card = at["start"] <= done, at["card"]
            text = F.when(taken, "").when(card.isNotNull(), changed(card["run"])).otherwise(F.get(groups, at["start"] - 1))
            return F.when(~taken & card.isNotNull(), card["end"]).otherwise(done), text

        found = F.transform(F.sequence(F.lit(1), F.size(groups)), longest_from)
        return let(found, lambda f: F.when(F.exists(f, lambda at: at["card"].isNotNull()), F.array_join(each_in_turn(f, "string", step), "")))

    return let(
        F.split(numbers, "(?<=[ -])"),
        lambda groups: F.coalesce(replaced(groups, lambda run: run.rlike(CARD_LAYOUT)), replaced(groups, lambda run: F.lit(True))),
    )


def _address(text: Column, key: str) -> Column:
    octets = F.transform(F.split(text, r"\."), lambda o: o.cast("long"))
    value = F.aggregate(octets, F.expr("0L"), lambda a, o: a * 256 + o)
    new = let(
        feistel(value, 65536, 65536, key, "address"),
        lambda n: F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]),
    )
    return F.when(F.forall(octets, lambda o: o <= 255), new)


def _date(text: Column, key: str) -> Column:
    """The date's pseudonym, the same in every format.

    Days above 12 and other days are permuted among themselves, so that a date
    which can only be read month first stays one.
    """
    first = F.lit(FIRST_DAY).cast("date")
    is_late = lambda d: F.dayofmonth(F.date_add(first, d.cast("int"))) > 12
    permuted = lambda d: feistel(d.cast("long"), *DAYS, key, "date")

    def changed(d: Column) -> Column:
        step = lambda new, _: F.when(is_late(new) == is_late(d), new).otherwise(permuted(new))
        return F.aggregate(F.sequence(F.lit(1), F.lit(64)), permuted(d), step)

    def fitting(shape: str) -> Column:
        day = F.datediff(F.try_to_timestamp(text, F.lit(shape)).cast("date"), first)
        new = lambda d: F.date_format(F.date_add(first, changed(d).cast("int")), shape)
        return let(day, lambda d: F.when(d.between(0, DAYS[0] * DAYS[1] - 1), new(d)))

    # With slashes the day comes first, unless only the other order gives a date.
    month_first = F.substring(text, 4, 2).cast("int") > 12
    return (
        F.when(text.rlike(r"^\d{4}-"), fitting("yyyy-MM-dd"))
        .when(text.contains("/") & month_first, fitting("MM/dd/yyyy"))
        .when(text.contains("/"), fitting("dd/MM/yyyy"))
        .otherwise(fitting("dd.MM.yyyy"))
    )


def _phone(text: Column, key: str) -> Column:
    """The country code stays; the last seven to fourteen digits change."""
    code = F.regexp_extract(text, r"^\+\d{1,3}(?=[ .(-])|^\+\d", 0)

    def changed(number: Column) -> Column:
        digits = permuted_digits(F.regexp_replace(number, r"\D", ""), key, "phone")
        return let(digits, lambda new: F.when(F.length(new).between(7, 18), in_format(number, new)))

    return F.concat(code, let(F.substring(text, F.length(code) + 1, F.length(text)), changed))


def _email(text: Column, key: str) -> Column:
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat(F.lit(f"{key}:email:"), F.lower(text)), 256), 1, 16), F.lit("@example.invalid"))


def _with_matches(text: Column, pattern: str, change, rest=lambda gap: gap) -> Column:
    """``text`` with ``change`` applied to each match of a pattern, and ``rest`` to what lies between."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))
    joined = F.transform(parts, lambda p: F.concat(rest(p["gap"]), F.when(p["found"].isNull(), "").otherwise(F.coalesce(change(p["found"]), p["found"]))))
    return F.array_join(joined, "")


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", found_col: str | None = None) -> DataFrame:
    """``docs`` with personal data in every whole text replaced.

    Kinds are e-mail addresses, internet addresses, dates, phone numbers, social
    security and card numbers.  Card numbers are looked for last, in the text
    between all others.  What looks like one but isn't valid stays, as does all
    other text.  An e-mail address has no fixed format to permute, so it becomes
    a keyed digest.  ``found_col`` adds how many places were tried; it replaces
    an input column of that name.

    Null texts stay null and count 0 places.  Repeated rows stay repeated and get
    equal results; an empty table gives an empty one.
    """
    text = F.col(text_col)

    def replaced(found: Column) -> Column:
        kind = lambda name: found.rlike(f"^(?:{KINDS[name]})$")
        social = let(permuted_digits(F.translate(found, "-", ""), key, "social"), lambda new: in_format(found, new))
        return (
            F.when(found.contains("@"), _email(found, key))
            .when(kind("address"), _address(found, key))
            .when(kind("date"), _date(found, key))
            .when(kind("social"), social)
            .otherwise(_phone(found, key))
        )

    def with_cards(gap: Column) -> Column:
        return F.when(gap.rlike(NUMBERS), _with_matches(gap, NUMBERS, lambda numbers: _cards(numbers, key))).otherwise(gap)

    # Most texts hold no digit and no @, and are never searched further.
    may_hold = text.rlike("[0-9@]")
    new = F.when(may_hold & text.rlike(f"{ANY}|{NUMBERS}"), _with_matches(text, ANY, replaced, with_cards)).otherwise(text)
    if found_col:
        count = lambda t, pattern: F.size(F.regexp_extract_all(t, F.lit(pattern), F.lit(0)))
        cards = F.aggregate(F.split(text, ANY, -1), F.lit(0), lambda n, gap: n + count(gap, NUMBERS))
        docs = docs.withColumn(found_col, F.coalesce(F.when(may_hold, count(text, ANY) + cards), F.lit(0)))
    return docs.withColumn(text_col, new)
