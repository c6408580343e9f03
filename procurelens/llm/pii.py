"""Pseudonyms for personal numbers and dates that keep their format.

Every value that passes its format's check is permuted within that format by a
keyed Feistel network, so equal values stay equal across documents and different
ones stay different, but nobody without the key can tell the original.  E-mail
addresses, which are no numbers, get a keyed name.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUNDS = 8
_FIRST_DAY, _DAYS = "1900-01-01", 73049  # up to 2099-12-31
_DAY_HALVES = (17, 4297)  # their product is the number of days
_EDGE = r"(?<![0-9A-Za-z])"

# One pattern for each format, in order of precedence.
EMAIL = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
DATE = _EDGE + r"(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9A-Za-z])"
ADDRESS = _EDGE + r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9A-Za-z])"
PHONE = r"(?<![0-9A-Za-z])(?:\+1[ .-]?)?\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])"
# Card numbers as they are written: in one piece or in the groups printed on cards.  Valid ones get a mark in front,
# a code point that is no character, because a pattern can't tell them from other numbers; the next groups may have marks too.
_MARK = "\ufdd0"
# Marks that a text holds itself are written in another way meanwhile.
_STAND_IN = "\ufdd1"
_OWN_MARKS = [(_STAND_IN, _STAND_IN + ";"), (_MARK, _STAND_IN + ",")]
_GAP = f"[ -]{_MARK}*"
_END = r"(?![0-9A-Za-z])"
_CARD_GROUPS = ((4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 3, 3, 3), (8, 8))
CARD = "(?:[0-9]{13,19}|" + "|".join(_GAP.join(f"[0-9]{{{n}}}" for n in groups) for groups in _CARD_GROUPS) + ")" + _END
LONG_CARD = _GAP.join(["[0-9]{4}"] * 4 + ["[0-9]{3}"]) + _END
# Account numbers have a fixed length in each country.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|NL", 19: "MK|SI", 20: "AT|BA|EE|LT|LU", 21: "CH|HR|LI|LV", 22: "BG|DE|GB|IE|ME|RS", 24: "AD|CZ|ES|RO|SE|SK",
    25: "PT", 26: "IS|TR", 27: "FR|GR|IT|MC|SM", 28: "AL|CY|HU|PL", 31: "MT",
}
IBAN = _EDGE + "(?:" + "|".join(
    f"(?:{lands})[0-9]{{2}}(?: ?{_MARK}*[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (f" ?{_MARK}*[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
    for length, lands in _IBAN_LENGTHS.items()) + ")" + _END
LOCAL_DATE = _EDGE + r"[0-9]{1,2}([./-])[0-9]{1,2}\1(?:19|20)[0-9]{2}" + _END
# National ids: US social security, French social security, German tax and Spanish identity numbers.
SSN = _EDGE + "(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}" + _END
NIR = _EDGE + "[12] ?[0-9]{2} ?(?:0[1-9]|1[0-2]) ?[0-9]{2} ?[0-9]{3} ?[0-9]{3} ?[0-9]{2}" + _END
TAX_ID = _EDGE + "[1-9][0-9] ?[0-9]{3} ?[0-9]{3} ?[0-9]{3}" + _END
DNI = _EDGE + "(?:[0-9]{8}|[XYZ]-?[0-9]{7})-?[A-Z]" + _END
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
# Telephone numbers with a country code, and those without one that begin with 0.  Ten digits in one piece count
# only after a word for telephones, since any other number may look like that.
WORLD_PHONE = _EDGE + r"(?:\+|00(?=[1-9][0-9]{1,2}[ ./-]))[1-9](?:[ ./-]?\(?[0-9]\)?){7,13}" + _END
LOCAL_PHONE = _EDGE + "(?:0[1-9](?:[ .-]?[0-9]{2}){4}|0[1-9][0-9]{1,4}[ /-][0-9]{5,8})" + _END
BARE_PHONE = "[2-9](?!11)[0-8][0-9][2-9](?!11)[0-9]{6}" + _END
_TOLD = "(?<=(?i:phone|mobile|cell|fax|call|sms|tel|telefon|handy|mobil|téléphone|portable|appelez|teléfono|móvil)\\.?(?: at| on| no\\.?| is)?[ :]{1,3})"
_COUNTRY_CODE = "^(?:00)?(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
# Every number begins at an edge with one of these, which is told much faster than trying all formats at each character.
_BEGIN = r"(?=[0-9(+A-Z])" + _EDGE + r"(?=[0-9(+][0-9 ./()+-]{6}|[A-Z]{2}[0-9]{2}|[XYZ]-?[0-9]{7})"
_MARKED_CARD = f"{_MARK}(?:{_MARK}{LONG_CARD}|{CARD})"
_NUMBER = _BEGIN + "(?:" + "|".join((
    IBAN, DATE, LOCAL_DATE, ADDRESS, SSN, NIR, TAX_ID, DNI, PHONE, WORLD_PHONE, LOCAL_PHONE, _TOLD + BARE_PHONE,
)) + ")"
ANY = f"{_MARKED_CARD}|{EMAIL}|{_NUMBER}"
# The least that a text with an e-mail address holds.
_MAIL_CORE = r"[A-Za-z0-9._%+-]@[A-Za-z0-9-]{1,63}\.[A-Za-z0-9-]"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.transform(F.array(value), use)[0]


def _permuted(left: Column, right: Column, sizes: tuple[Column | int, Column | int], key: str, salt: str) -> tuple[Column, Column]:
    """Feistel rounds on a pair of numbers below ``sizes``: each half in turn is shifted by a keyed hash of the other."""
    state = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    sizes = tuple(F.lit(s) if isinstance(s, int) else s for s in sizes)

    def turn(halves: Column, number: Column) -> Column:
        even = number % 2 == 0
        other = F.when(even, halves["r"]).otherwise(halves["l"])
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(salt), number, other), 256)
        shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        moved_left = F.when(even, (halves["l"] + shift % sizes[0]) % sizes[0]).otherwise(halves["l"])
        moved_right = F.when(even, halves["r"]).otherwise((halves["r"] + shift % sizes[1]) % sizes[1])
        return F.struct(moved_left.cast("long").alias("l"), moved_right.cast("long").alias("r"))

    found = F.aggregate(F.array(*map(F.lit, range(_ROUNDS))), state, turn)
    return found["l"], found["r"]


def _digits_permuted(digits: Column, key: str, salt: str) -> Column:
    """A string of 2 to 36 digits, permuted among those of its length."""
    return _once(digits, lambda d: _halves_permuted(d, key, salt))


def _halves_permuted(digits: Column, key: str, salt: str) -> Column:
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sizes = F.pow(F.lit(10.0), half).cast("long"), F.pow(F.lit(10.0), rest).cast("long")
    left, right = _permuted(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), sizes, key, salt)
    return F.concat(F.lpad(left.cast("string"), half, "0"), F.lpad(right.cast("string"), rest, "0"))


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of all digits before a check digit."""
    places = F.split(F.reverse(digits), "")
    doubled = F.transform(places, lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d)


def _iban_rest(country: Column, account: Column) -> Column:
    """Remainder by 97 of an account number followed by its country and two zeros, with letters read as 10 to 35."""
    places = F.split(F.concat(F.regexp_replace(account, "[^0-9A-Z]", ""), country, F.lit("00")), "")
    return F.aggregate(places, F.lit(0).cast("long"), lambda rest, c: (
        rest * F.when(c.rlike("[0-9]"), 10).otherwise(100) + F.conv(c, 36, 10).cast("long")) % 97)


def _iban(value: Column, key: str) -> Column:
    country, account = F.substring(value, 1, 2), F.substring(value, F.lit(5), F.length(value))
    new = _in_place(account, _digits_permuted(F.regexp_replace(account, "[^0-9]", ""), key, "iban"))
    check = lambda number: F.lpad((98 - _iban_rest(country, number)).cast("string"), 2, "0")
    return F.when(F.substring(value, 3, 2) == check(account), _once(new, lambda n: F.concat(country, check(n), n)))


def _nir(value: Column, digits: Column, key: str) -> Column:
    check = lambda number: F.lpad((97 - number.cast("long") % 97).cast("string"), 2, "0")
    new = F.concat(F.substring(digits, 1, 1), _digits_permuted(F.substring(digits, 2, 12), key, "nir"))
    return F.when(F.substring(digits, 14, 2) == check(F.substring(digits, 1, 13)), _once(new, lambda n: _in_place(value, F.concat(n, check(n)))))


def _tax_id(value: Column, digits: Column, key: str) -> Column:
    def check(number: Column) -> Column:
        def add(product: Column, d: Column) -> Column:
            total = (d.cast("int") + product) % 10
            return F.when(total == 0, 10).otherwise(total) * 2 % 11

        return ((11 - F.aggregate(F.split(number, ""), F.lit(10), add)) % 10).cast("string")

    new = _digits_permuted(F.substring(digits, 1, 10), key, "tax")
    return F.when(F.substring(digits, 11, 1) == check(F.substring(digits, 1, 10)), _once(new, lambda n: _in_place(value, F.concat(n, check(n)))))


def _dni(value: Column, digits: Column, key: str) -> Column:
    first = F.translate(F.regexp_extract(value, "^[XYZ]", 0), "XYZ", "012")
    letter = lambda number: F.substring(F.lit(_DNI_LETTERS), (F.concat(first, number).cast("long") % 23 + 1).cast("int"), F.lit(1))
    new = _digits_permuted(digits, key, "dni")
    same = F.substring(value, -1, 1) == letter(digits)
    return F.when(same, _once(new, lambda n: F.concat(_in_place(F.substring(value, F.lit(1), F.length(value) - 1), n), letter(n))))


def _is_card(value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (_luhn_sum(F.substring(digits, F.lit(1), F.length(digits) - 1)) + F.substring(digits, -1, 1).cast("int")) % 10 == 0


def _marked(text: Column, pattern: str, valid: Callable[[Column], Column], mark: str) -> Column:
    """``text`` with ``mark`` before each match of ``pattern`` that is ``valid``, also where matches overlap."""
    padded = F.concat(F.lit(" "), text)  # a cut at the very start would leave no piece before it
    start = f"(?=[0-9]){_EDGE}(?=({pattern}))(?!{EMAIL})"
    values = F.concat(F.array(F.lit("")), F.regexp_extract_all(padded, F.lit(start), F.lit(1)))
    pieces = F.zip_with(F.split(padded, start, -1), values, lambda piece, value: F.concat(
        F.when(value == "", "").when(valid(value), mark).otherwise(""), piece))
    return F.when(text.rlike(start), F.substring(F.array_join(pieces, ""), F.lit(2), F.length(text) * 2)).otherwise(text)


def _in_place(value: Column, digits: Column) -> Column:
    """``digits`` put in the places of the digits of ``value``; everything between them stays."""
    return _once(digits, lambda d: _put(value, d))


def _put(value: Column, digits: Column) -> Column:
    places = F.split(value, "")
    put = F.aggregate(
        places, F.struct(F.lit(1).alias("at"), F.lit("").alias("text")),
        lambda done, c: F.when(c.rlike("[0-9]"), F.struct(
            (done["at"] + 1).alias("at"), F.concat(done["text"], F.substring(digits, done["at"], F.lit(1))).alias("text"),
        )).otherwise(F.struct(done["at"].alias("at"), F.concat(done["text"], c).alias("text"))),
    )
    return put["text"]


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; null if its numbers aren't valid (a month 13, an octet 300, a wrong check digit).

    * card numbers of 13 to 19 digits: all digits but the last are permuted, and the last one keeps the Luhn check valid;
    * account numbers (IBAN) and French, German and Spanish national ids: the digits are permuted and the check digits made anew;
    * US social security numbers: all digits are permuted;
    * telephone numbers: the digits are permuted, the country code or the 0 in front stays;
    * IPv4 addresses: permuted among all addresses;
    * dates from 1900 to 2099: permuted among the days of those years.  1984-12-31, 31.12.1984 and 12/31/1984 get the same day;
      a date that can be read both ways is read with the day first, so a month-first date may share its pseudonym with another day;
    * e-mail addresses: a keyed name at ``example.invalid``.
    """
    digits = F.regexp_replace(value, "[^0-9]", "")

    body, last = F.substring(digits, F.lit(1), F.length(digits) - 1), F.substring(digits, -1, 1).cast("int")
    new_body = _digits_permuted(body, key, "card")
    new_last = F.pmod(last + _luhn_sum(body) - _luhn_sum(new_body), F.lit(10)).cast("string")
    card = F.when(_is_card(value), _in_place(value, F.concat(new_body, new_last)))

    code = F.length(digits) - 10
    phone = _in_place(value, F.concat(F.substring(digits, F.lit(1), code), _digits_permuted(F.substring(digits, -10, 10), key, "phone")))

    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    left, right = _permuted(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (65536, 65536), key, "address")
    address = F.concat_ws(".", *(part.cast("string") for half in (left, right) for part in (F.shiftright(half, 8), half % 256)))
    address = F.when(F.forall(octets, lambda o: o < 256), address)

    numbers, mark = F.split(value, "[./-]"), F.regexp_extract(value, "[./-]", 0)
    read = lambda *order: F.try_to_date(F.concat_ws("-", *(numbers[i] for i in order)), "yyyy-M-d")
    local = ~value.rlike("^[0-9]{4}")
    day_first = F.when(local, read(2, 1, 0))
    found = F.when(local, F.coalesce(day_first, read(2, 0, 1))).otherwise(F.try_to_date(value, "yyyy-MM-dd"))
    day = F.datediff(found, F.lit(_FIRST_DAY).cast("date"))

    def moved(day: Column) -> Column:
        left, right = _permuted(F.floor(day / _DAY_HALVES[1]), day % _DAY_HALVES[1], _DAY_HALVES, key, "date")
        return F.date_add(F.lit(_FIRST_DAY).cast("date"), (left * _DAY_HALVES[1] + right).cast("int"))

    def written(date: Column) -> Column:
        new_day, new_month = (F.when(F.length(value) < 10, F.date_format(date, p)).otherwise(F.date_format(date, p * 2)) for p in "dM")
        in_order = F.when(day_first.isNotNull(), F.concat(new_day, mark, new_month)).otherwise(F.concat(new_month, mark, new_day))
        return F.when(local, F.concat(in_order, mark, F.date_format(date, "yyyy"))).otherwise(F.date_format(date, "yyyy-MM-dd"))

    date = F.when(found.isNotNull(), _once(_once(day, moved), written))

    front = F.when(value.rlike(r"^(?:\+|00)"), F.regexp_extract(digits, _COUNTRY_CODE, 0)).otherwise(F.regexp_extract(digits, "^0", 0))
    rest = F.substring(digits, F.length(front) + 1, F.length(digits))
    other_phone = _in_place(value, F.concat(front, _digits_permuted(rest, key, "phone")))

    name = F.concat(F.lit("user-"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256), 1, 16), F.lit("@example.invalid"))
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), name).when(whole(IBAN), _iban(value, key)).when(whole(DATE) | whole(LOCAL_DATE), date)
        .when(whole(ADDRESS), address).when(whole(SSN), _in_place(value, _digits_permuted(digits, key, "ssn")))
        .when(whole(PHONE) & F.length(digits).isin(10, 11), phone).when(whole(WORLD_PHONE), other_phone)
        .when(whole(DNI), _dni(value, digits, key))
        .when(whole(NIR), F.coalesce(_nir(value, digits, key), card)).when(whole(TAX_ID), _tax_id(value, digits, key))
        .when(whole(LOCAL_PHONE) | whole(BARE_PHONE), other_phone).otherwise(card)
    )


def _swapped(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal values in ``text_col`` replaced, and their number in ``n_pseudonyms``.

    The text is cut at the values and joined again around their pseudonyms, so
    everything between them stays as it is, and so do numbers that only look like
    a value.  Null texts stay null with 0 values; repeated rows change alike, an empty table stays empty, and an existing column ``n_pseudonyms`` is replaced.
    """
    text = F.col(text_col)
    own_marks = text.contains(_MARK) | text.contains(_STAND_IN)
    marked = docs.withColumn("_marked", F.when(own_marks, _swapped(text, _OWN_MARKS)).otherwise(text))
    # Each step is a column of its own, so that no text is searched twice for the same thing.
    text = F.col("_marked")
    marked = marked.withColumn("_marked", _marked(text, CARD, _is_card, _MARK))
    marked = marked.withColumn("_marked", _marked(text, LONG_CARD, _is_card, _MARK * 2))
    values = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: F.replace(v, F.lit(_MARK), F.lit("")))
    changes = F.transform(values, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    has_value = (text.contains("@") & text.rlike(_MAIL_CORE)) | text.rlike(f"{_MARKED_CARD}|{_NUMBER}")
    marked = marked.withColumn("_changes", F.when(has_value, changes))
    pieces = F.zip_with(F.split(text, ANY, -1), "_changes", lambda gap, c: F.concat(
        F.replace(gap, F.lit(_MARK), F.lit("")), F.coalesce(c["new"], c["old"], F.lit(""))))
    count = F.size(F.filter("_changes", lambda c: c["new"].isNotNull()))
    found = F.col("_changes").isNotNull()
    return marked.withColumns({
        "n_pseudonyms": F.when(found, count).otherwise(0).cast("long"),
        text_col: F.when(found, _swapped(F.array_join(pieces, ""), [(new, old) for old, new in reversed(_OWN_MARKS)])).otherwise(F.col(text_col)),
    }).drop("_marked", "_changes")
