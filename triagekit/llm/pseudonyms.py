"""Replace personal numbers, dates and addresses in texts by pseudonyms of the same format.

Values are permuted by a keyed Feistel network within their format: a card number becomes
another valid card number, a date another date. Equal values get equal pseudonyms in all
documents, different values different ones, and who has the key can undo it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# Nothing may touch a match on the left or right that would make it part of a longer token.
_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_PHONE = (r"(?<![\w+])(?:\+\d{1,3}[ .-]?)(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?![\w-])"
          r"|(?<![\w(+-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\w-])")
_SOCIAL = r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])"
_ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)"
_DATE = r"(?<![\w./-])\d{4}-\d{2}-\d{2}(?![\w/-])"
# Numbers in a row, up to where a value of another kind begins: cards are looked for inside, as an expiry date, a
# security code or an order number may stand next to them.
_NUMBER = r"\d++(?:-\d++)*+(?![\w-])"
_NUMBERS = (rf"(?<![\w.-])(?=\d(?:[ -]?\d){{12}}){_NUMBER}"
            rf"(?: (?!{_DATE}|{_SOCIAL}|{_PHONE}|{_ADDRESS}){_NUMBER})*+")
_ANY = "|".join([_EMAIL, _DATE, _SOCIAL, _PHONE, _NUMBERS, _ADDRESS])

# Card numbers as they are usually grouped, wherever one can begin; then any other grouping.
_USUAL_CARD = r"(?<!\d)(?=((?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)))"
_OTHER_CARD = r"(?<![\w.-])(\d(?:[ -]?\d){12,18})(?![\w-])"

# 1901 to 2096 are seven cycles of 28 years: 147 * 487 days.
_FIRST_DAY, _DATE_HALVES = "1901-01-01", (147, 487)


def _feistel(high: Column, low: Column, high_size: Column, low_size: Column, key: str, kind: str) -> Column:
    """Permute the pairs (high, low) below the given sizes: in turn, each half is shifted by a keyed
    hash of the other. Returns a struct of both."""
    def shifted(half: Column, by: Column, size: Column, r: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), r, high_size, low_size, by), 256)
        return ((half + F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")) % size).cast("long")

    def round_(x: Column, r: Column) -> Column:
        return F.when(r % 2 == 0, F.struct(shifted(x["h"], x["l"], high_size, r).alias("h"), x["l"].alias("l"))).otherwise(
            F.struct(x["h"].alias("h"), shifted(x["l"], x["h"], low_size, r).alias("l")))

    start = F.struct(high.cast("long").alias("h"), low.cast("long").alias("l"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, round_)


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits."""
    n = F.length(digits)
    left = F.floor(n / 2).cast("int")
    size = F.pow(F.lit(10.0), left).cast("long"), F.pow(F.lit(10.0), n - left).cast("long")
    halves = _feistel(F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, n - left), *size, key, kind)
    return F.concat(F.lpad(halves["h"].cast("string"), left, "0"), F.lpad(halves["l"].cast("string"), n - left, "0"))


def _with_digits(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced in order."""
    def step(x: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(F.concat(x["out"], F.when(is_digit, F.substring(digits, x["i"], F.lit(1))).otherwise(c)).alias("out"),
                        (x["i"] + is_digit.cast("int")).alias("i"))
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("i"))
    return F.aggregate(F.split(template, ""), start, step)["out"]


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of digits that a check digit is to follow."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b)


def _check_digit(digits: Column) -> Column:
    return ((10 - _luhn_sum(digits) % 10) % 10).cast("string")


def _without_cards(numbers: Column, key: str) -> Column:
    """Replace the card numbers among ``numbers``; a struct of the new text and how many there were.

    Of readings that overlap and both have a right check digit, the first counts, usual groupings before others.
    """
    def body(card: Column) -> Column:
        digits = F.regexp_replace(card, r"[^0-9]", "")
        return F.substring(digits, F.lit(1), F.length(digits) - 1)

    def step(x: Column, card: Column) -> Column:
        new = _permuted_digits(body(card), key, "card")
        whole = F.concat(F.lit(r"(?<!\d)"), card, F.lit(r"(?!\d)"))
        return F.struct(F.regexp_replace(x["new"], whole, _with_digits(card, F.concat(new, _check_digit(new)))).alias("new"),
                        (x["n"] + F.regexp_count(x["new"], whole)).alias("n"))

    readings = F.concat(*[F.regexp_extract_all(numbers, F.lit(p), F.lit(1)) for p in (_USUAL_CARD, _OTHER_CARD)])
    valid = F.filter(readings, lambda card: _check_digit(body(card)) == F.substring(card, -1, 1))
    return F.aggregate(F.array_distinct(valid), F.struct(numbers.alias("new"), F.lit(0).alias("n")), step)


def pseudonym(value: Column, key: str) -> Column:
    """The new text of one match and the number of values replaced in it, as a struct; values that fail
    their format's validation stay as they are."""
    digits = F.regexp_replace(value, r"[^0-9]", "")
    country = F.regexp_extract(value, r"^(?:\+\d{1,3}(?=[ .(-])[ .-]?)?", 0)
    national = F.substring(value, F.length(country) + 1, F.length(value))
    phone = F.concat(country, _with_digits(national, _permuted_digits(F.regexp_replace(national, r"[^0-9]", ""), key, "phone")))
    social = _with_digits(value, _permuted_digits(digits, key, "social"))
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    net = _feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], F.lit(65536), F.lit(65536), key, "address")
    address = F.concat_ws(".", *[x.cast("string") for half in (net["h"], net["l"]) for x in (F.floor(half / 256), half % 256)])
    days = F.datediff(F.try_to_date(value), F.lit(_FIRST_DAY).cast("date"))
    moved = _feistel(F.floor(days / _DATE_HALVES[1]), days % _DATE_HALVES[1], *map(F.lit, _DATE_HALVES), key, "date")
    date = F.when(days.between(0, _DATE_HALVES[0] * _DATE_HALVES[1] - 1), F.date_add(
        F.lit(_FIRST_DAY).cast("date"), (moved["h"] * _DATE_HALVES[1] + moved["l"]).cast("int")).cast("string")).otherwise(value)
    email = F.concat(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("mail"), F.lower(value)), 256), 1, 16),
                     F.lit("@mail.invalid"))

    def one(new: Column) -> Column:
        return F.struct(new.alias("new"), (new != value).cast("int").alias("n"))

    return (F.when(value.contains("@"), one(email)).when(value.rlike(f"^{_DATE}$"), one(date))
            .when(value.rlike(f"^{_SOCIAL}$"), one(social)).when(value.rlike(f"^(?:{_PHONE})$"), one(phone))
            .when(value.rlike(f"^{_ADDRESS}$"), one(address)).otherwise(_without_cards(value, key)))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Return ``docs`` with personal values in ``text_col`` replaced and ``n_pseudonyms`` added.

    Covers mail addresses, phone numbers, social security numbers, card numbers with a right
    check digit, IPv4 addresses and ISO dates from 1901 to 2096. All else stays as it was.
    Null texts stay null and count 0. An input column ``n_pseudonyms`` is replaced.
    """
    text = F.col(text_col)
    found = docs.drop("n_pseudonyms").withColumn("_found", F.when(text.rlike(_ANY), F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))))
    found = found.withColumn("_new", F.transform("_found", lambda v: pseudonym(v, key)))
    gaps = F.split(text, _ANY, -1)
    whole = F.array_join(F.flatten(F.zip_with(gaps, F.col("_new.new"), lambda gap, new: F.array(gap, F.coalesce(new, F.lit(""))))), "")
    changed = F.aggregate("_new.n", F.lit(0), lambda a, b: a + b)
    return found.withColumns({text_col: F.when(F.col("_found").isNull(), text).otherwise(whole),
                              "n_pseudonyms": F.when(F.col("_found").isNull(), 0).otherwise(changed)}).drop("_found", "_new")
