"""Format-preserving pseudonyms for personal data in texts.

Numbers, dates and addresses are found by pattern and, where they have a rule,
validated. Each is then permuted within its own format by a keyed Feistel
network: an address stays an address, a card number keeps a right check digit,
a date is another date. The same value gets the same pseudonym in every
document, however it is punctuated, and whoever holds the key can undo it.

Only DataFrame functions are used, row by row. A null text stays null, and
whatever is not found or not valid stays as it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8  # even, so that both halves return to their places

#: What is looked for. In a match, groups do not count.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "access_key": r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{12,}(?![A-Za-z0-9])",
    # After a colon, a word of letters alone is no secret.
    "secret": r"(?<![A-Za-z0-9])(?i:password|token|secret|api_key)[\"']? ?(?:=|:(?= ?[\"']?[A-Za-z]*\d)) ?[\"']?[A-Za-z0-9]{8,}",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "date": r"(?<![\d.-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4})(?![\d-])|(?<![\d/])\d\d?/\d\d?/\d{4}(?![\d/])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "social": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "international": r"(?<![\d+])\+[1-9](?:[ .()/-]{0,2}\d){7,14}(?!\d)",
    "phone": r"(?<![\d+])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    # German and French numbers begin with 0, Spanish ones with 6 to 9.
    "spanish": r"[6-9]\d\d(?: \d{3}){2}(?! ?\d|[.,]\d)",
    "national": r"(?<![\d+.,/-])(?<!\d )(?:(?:\(0\d{1,4}\) ?|0\d{1,4}(?: ?[/-] ?|[ .]))\d(?:[ .-]?\d){4,8}|[6-9]\d\d(?: \d\d){3})(?![ .-]?\d)",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])",
}
# Country codes have one to three digits, known by the first two.
_COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
#: What must stand before a match. Numbers like 812 345 678 are mostly amounts.
_BEFORE = {"spanish": r"(?=[6-9]\d\d \d)(?<=(?i:call|phone|tel|fax|m[oó]vil|mobile|llam|whatsapp)[^\d\n]{0,12})(?<!\d )"}
_ANY = "|".join(f"(?:{_BEFORE.get(kind, '')}{x})" for kind, x in PATTERNS.items())

FIRST_DATE, DATE_SIDES = "1900-01-01", (256, 285)  # up to 2099-10-03


_SECRET = "__pseudonym_secret"

# Each kind needs one of these, which is quickly seen.
_HINT = "[0-9@=]|AKIA"


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _permuted(values: Column, sizes: Column, key: Column) -> Column:
    """Permute an array of numbers, each below its own size. By turns, one
    half is shifted by a keyed hash of the other."""
    n = F.size(values)
    half = F.floor(n / 2).cast("int")
    start = F.struct(F.slice(values, 1, half).alias("a"), F.slice(values, half + 1, n - half).alias("b"),
                     F.slice(sizes, 1, half).alias("m"), F.slice(sizes, half + 1, n - half).alias("n"))

    def turn(s: Column, i: Column) -> Column:
        code = F.sha2(F.concat_ws("|", key, i.cast("string"), F.array_join(s["b"].cast("array<string>"), ",")), 256)
        shift = lambda code, at: F.conv(F.substring(code, F.pmod(at, F.lit(8)) * 8 + 1, F.lit(8)), 16, 10).cast("long")
        shifted = _once(code, lambda c: F.transform(s["a"], lambda x, at: F.pmod(x + shift(c, at), F.get(s["m"], at)).cast("int")))
        return F.struct(s["b"].alias("a"), shifted.alias("b"), s["n"].alias("m"), s["m"].alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def _characters(text: Column, key: Column) -> Column:
    """Permute letters and digits, each within its kind; the rest stays."""
    base = lambda c: F.when(c.between("0", "9"), 48).when(c.between("a", "z"), 97).otherwise(65)

    def successors(plain: Column) -> Column:
        letters = F.when(plain.rlike("^(?:[0-9a-f]*|[0-9A-F]*)$"), 6).otherwise(26)  # hexadecimal stays so
        chars = F.filter(F.split(plain, ""), lambda c: c != "")
        new = _permuted(F.transform(chars, lambda c: F.ascii(c) - base(c)),
                        F.transform(chars, lambda c: F.when(c.between("0", "9"), 10).otherwise(letters)), key)
        return F.array_join(F.zip_with(chars, new, lambda c, v: F.char(base(c) + v)), "")

    # What lies between the letters and digits goes back to its place.
    plain = F.regexp_replace(text, "[^A-Za-z0-9]", "")
    before = lambda i: F.length(F.regexp_replace(F.substring(text, F.lit(1), i + 1), "[^A-Za-z0-9]", ""))
    return _once(_once(plain, successors), lambda new: F.array_join(F.transform(
        F.filter(F.split(text, ""), lambda c: c != ""),
        lambda c, i: F.when(c.rlike("[A-Za-z0-9]"), F.substring(new, before(i), F.lit(1))).otherwise(c)), ""))


def _after(text: Column, head: str, key: Column) -> Column:
    """Permute what follows the pattern ``head``."""
    kept = F.regexp_extract(text, f"^(?:{head})", 0)
    return F.concat(kept, _characters(F.substring(text, F.length(kept) + 1, F.length(text)), key))


def _email(text: Column, key: Column) -> Column:
    end = F.regexp_extract(text, r"\.[A-Za-z]+$", 0)
    return F.concat(_characters(F.lower(F.substring(text, F.lit(1), F.length(text) - F.length(end))), key), end)


def _card(text: Column, key: Column) -> Column:
    right = lambda x: F.call_function("luhn_check", F.regexp_replace(x, "[^0-9]", ""))
    ends = lambda body: F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string")))
    new = _once(_characters(F.substring(text, F.lit(1), F.length(text) - 1), key), lambda body: F.get(F.filter(ends(body), right), F.lit(0)))
    return F.when(right(text), new).otherwise(text)


def _remainder(text: Column) -> Column:
    """The remainder by 97 of a text's digits and letters, A being 10."""
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    return F.aggregate(chars, F.lit(0), lambda rest, c: F.when(c.between("0", "9"), F.pmod(rest * 10 + F.ascii(c) - 48, F.lit(97)))
                       .otherwise(F.pmod(rest * 100 + F.ascii(c) - 55, F.lit(97))))


def _iban(text: Column, key: Column) -> Column:
    """Another account in the same country, with the right check digits."""
    account = lambda x: F.replace(F.substring(x, F.lit(5), F.length(x)), F.lit(" "), F.lit(""))
    country = F.substring(text, 1, 2)
    new = _once(_characters(F.substring(text, F.lit(5), F.length(text)), key), lambda x: F.concat(
        country, F.lpad((98 - _remainder(F.concat(F.replace(x, F.lit(" "), F.lit("")), country, F.lit("00")))).cast("string"), 2, "0"), x))
    return F.when(_remainder(F.concat(account(text), F.substring(text, 1, 4))) == 1, new).otherwise(text)


def _address(text: Column, key: Column) -> Column:
    parts = F.split(text, r"\.").cast("array<int>")
    new = _permuted(parts, F.array_repeat(F.lit(256), 4), key)
    return F.when(F.forall(parts, lambda x: x < 256), F.array_join(new.cast("array<string>"), ".")).otherwise(text)


def _social(text: Column, key: Column) -> Column:
    """Area 001 to 899 but for 666, group from 01, serial from 0001."""
    area, group, serial = (F.substring(text, at, n).cast("int") for at, n in ((1, 3), (5, 2), (8, 4)))
    new = _permuted(F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1), F.array(F.lit(898), F.lit(99), F.lit(9999)), key)
    shown = _once(new, lambda x: F.format_string(
        "%03d-%02d-%04d", x[0] + F.when(x[0] >= 665, 2).otherwise(1), x[1] + 1, x[2] + 1))
    return F.when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), shown).otherwise(text)


def _date(text: Column, key: Column) -> Column:
    """Another date in the same form. With slashes the month comes first, unless
    only the day can. Days up to the 12th and later ones stay so, so that the
    new date is read in the same order."""
    high, low = DATE_SIDES
    first = F.lit(FIRST_DATE).cast("date")
    read = lambda form: F.try_to_timestamp(text, F.lit(form)).cast("date")
    padded = text.rlike(r"^\d\d/\d\d/")
    form = (F.when(text.rlike(r"^\d{4}-"), "yyyy-MM-dd").when(text.rlike(r"^\d\d\."), "dd.MM.yyyy")
            .when(read("M/d/yyyy").isNotNull(), F.when(padded, "MM/dd/yyyy").otherwise("M/d/yyyy"))
            .otherwise(F.when(padded, "dd/MM/yyyy").otherwise("d/M/yyyy")))

    def step(day: Column) -> Column:
        new = _permuted(F.array(F.floor(day / low).cast("int"), F.pmod(day, F.lit(low)).cast("int")), F.array(F.lit(high), F.lit(low)), key)
        return _once(new, lambda x: x[0] * low + x[1])

    def moved(day: Column) -> Column:
        late = lambda x: F.dayofmonth(F.date_add(first, x)) > 12
        # Half of the steps or so end on the right side; a hundred in a row never fail to.
        new = F.aggregate(F.sequence(F.lit(0), F.lit(100)), F.struct(day.alias("day"), F.lit(False).alias("done")), lambda s, _: F.when(s["done"], s).otherwise(
            _once(step(s["day"]), lambda x: F.struct(x.alias("day"), (late(x) == late(day)).alias("done")))), lambda s: s["day"])
        return F.when(day.between(0, high * low - 1), F.date_add(first, new))

    day = F.datediff(_once(form, lambda f: F.call_function("try_to_timestamp", text, f)).cast("date"), first)
    return F.coalesce(F.call_function("date_format", _once(day, moved), form), text)


_CHANGE = {
    "email": _email, "access_key": lambda x, key: _after(x, "AKIA", key), "secret": lambda x, key: _after(x, r"\w+[\"']? ?[=:] ?[\"']?", key),
    "iban": _iban,
    "date": _date, "address": _address, "social": _social, "international": lambda x, key: _after(x, _COUNTRY, key),
    "phone": _characters, "spanish": lambda x, key: _after(x, r"\d", key), "national": lambda x, key: _after(x, r"\(?\d", key), "card": _card,
}


def pseudonym(match: Column, key: Column) -> Column:
    """The pseudonym of one found value."""
    kinds = [(match.rlike(f"^(?:{pattern})$"), _CHANGE[kind](match, F.concat(key, F.lit(f"|{kind}")))) for kind, pattern in PATTERNS.items()]
    return reduce(lambda rest, x: F.when(x[0], x[1]).otherwise(rest), reversed(kinds), match)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; nothing else changes. The
    key is read from a table of one row, so that no plan or event log shows it."""
    secret = docs.sparkSession.createDataFrame([(key,)], "secret string").scalar()
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))
    between = F.split(text, _ANY, -1)
    changed = F.array_join(F.zip_with(between, F.transform(found, lambda x: pseudonym(x, F.col(_SECRET))), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return (docs.withColumn(_SECRET, secret).withColumn("text", F.when(text.rlike(_HINT) & text.rlike(_ANY), changed).otherwise(text))
            .drop(_SECRET))
