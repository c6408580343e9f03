import datetime as dt
import time

from pyspark.sql import functions as F

from procurelens.llm import pii

# All personal data in this file is made up for the tests.


def changed(spark, texts, key="k1"):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_pseudonyms int")
    return [r["text"] for r in pii.pseudonymise(docs, key).orderBy("doc_id").collect()]


def luhn(number):
    digits = [int(d) for d in number if d.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10


def test_formats_and_surroundings_stay(spark):
    texts = [
        "pay 4111 1111 1111 1111 now", "n° 6011000990139424, é", "call +1 (017) 555-7713!", "ip 97.51.17.173.", "born 1984-02-29\n",
        "to anne.42@mail7.example.com today",
    ]
    new = changed(spark, texts)
    card, number, phone, address, date, mail = new
    assert card[:4] == "pay " and card[-4:] == " now" and [len(x) for x in card.split()] == [3, 4, 4, 4, 4, 3] and luhn(card) == 0
    assert number.startswith("n° ") and number.endswith(", é") and luhn(number) == luhn(texts[1])
    assert phone.startswith("call +1 (") and phone.endswith("!") and len(phone) == len(texts[2])
    assert all(0 <= int(o) < 256 for o in address[3:-1].split("."))
    assert 1900 <= dt.date.fromisoformat(date[5:15]).year < 2100 and date.endswith("\n")
    assert mail.startswith("to user-") and mail.endswith("@example.invalid today")
    assert all(a != b for a, b in zip(texts, new))
    assert changed(spark, texts) == new
    assert all(a != b for a, b in zip(changed(spark, texts, "k2"), new))


def test_equal_values_stay_linked_and_invalid_ones_stay(spark):
    new = changed(spark, ["a 97.51.17.173 b 97.51.17.173", "97.51.17.173", "300.1.1.1", "2025-02-30", "x1984-02-29", None, "", "no numbers 12"])
    assert new[0] == f"a {new[1]} b {new[1]}"
    assert new[2:] == ["300.1.1.1", "2025-02-30", "x1984-02-29", None, "", "no numbers 12"]


def test_only_valid_card_numbers_change(spark):
    kept = ["at 1700000000000 ms", "2019 2020 2021 2022", "1 2 3 4 5 6 7 8 9 10 11", "n° 9807915762804490", "2025-02-30"]
    cards = ["2024 4111 1111 1111 1111", "4111 1111 1111 1111 12/26", "4111111111111111 27.65.93.188", "3782-822463-10005", "4111 1111 1111 1111 110"]
    docs = spark.createDataFrame(list(enumerate(kept + cards)), "doc_id long, text string")
    rows = pii.pseudonymise(docs, "k1").orderBy("doc_id").collect()
    assert [(r["text"], r["n_pseudonyms"]) for r in rows[:5]] == [(t, 0) for t in kept]
    assert [r["n_pseudonyms"] for r in rows[5:]] == [1, 1, 2, 1, 1]
    assert rows[5]["text"][:5] == "2024 " and luhn(rows[5]["text"][5:]) == 0 and "4111 1111" not in rows[5]["text"]
    assert rows[6]["text"][19:] == " 12/26" and luhn(rows[6]["text"][:19]) == 0
    assert all(len(r["text"]) == len(t) for r, t in zip(rows[5:7] + rows[8:], cards[:2] + cards[3:]))


def test_forms_of_other_countries(spark):
    texts = ["+49 30 12345678", "+33 1 23 45 67 89", "Tel.: 2125550123", "030 12345678", "01 23 45 67 89", "31.12.1984", "12/31/1984", "1984-12-31",
             "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "123-45-6789", "1 84 12 76 451 089 46", "86 095 742 719", "12345678Z", "X1234567L"]
    kept = ["DE88370400440532013000", "31.13.1984", "000-45-6789", "86 095 742 718", "12345678A", "1700000000", "version 1.2.2024x"]
    docs = spark.createDataFrame(list(enumerate(f"a {t}, b" for t in texts + kept)), "doc_id long, text string")
    rows = pii.pseudonymise(docs, "k1").orderBy("doc_id").collect()
    new = [r["text"][2:-3] for r in rows]
    assert new[len(texts):] == kept and [r["n_pseudonyms"] for r in rows] == [1] * len(texts) + [0] * len(kept)
    shape = lambda text: "".join("9" if c.isdigit() else c for c in text)
    assert all(a != b and shape(a[:-1]) == shape(b[:-1]) for a, b in zip(texts, new))
    assert new[0][:4] == "+49 " and new[0][4:].replace(" ", "") == new[3][1:].replace(" ", "")
    assert dt.datetime.strptime(new[5], "%d.%m.%Y") == dt.datetime.strptime(new[6], "%m/%d/%Y") == dt.datetime.fromisoformat(new[7])
    for number in new[8:10]:
        number = number.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1
    again = spark.createDataFrame([(t,) for t in new[: len(texts)]], "text string")
    assert pii.pseudonymise(again, "k1").where("n_pseudonyms = 0").count() <= 2  # a new number may have no valid area


def test_plain_numbers_and_odd_characters_stay(spark):
    kept = ["max 2147483647", "2^32 = 4294967296", "a\ufdd0b \ufdd1, \ufdd1; c"]
    mixed = ["call 2125550123 of 2125550123", "\ufdd04111 1111 1111 1111\ufdd1,\ufdd0"]
    docs = spark.createDataFrame(list(enumerate(kept + mixed)), "doc_id long, text string")
    rows = pii.pseudonymise(docs, "k1").orderBy("doc_id").collect()
    assert [(r["text"], r["n_pseudonyms"]) for r in rows[:3]] == [(t, 0) for t in kept]
    assert [r["n_pseudonyms"] for r in rows[3:]] == [1, 1]
    assert rows[3]["text"].endswith(" of 2125550123") and rows[3]["text"] != mixed[0]
    new = rows[4]["text"]
    assert (new[0], new[20:]) == ("\ufdd0", "\ufdd1,\ufdd0") and new[1:20] != mixed[1][1:20] and luhn(new[1:20]) == 0


def test_pseudonyms_are_permutations(spark):
    days = spark.range(0, 73049, 7).select(F.date_format(F.expr("date_add(date'1900-01-01', cast(id as int))"), "yyyy-MM-dd").alias("v"))
    numbers = spark.range(10000).select(F.concat(F.lit("400000000"), F.lpad(F.col("id").cast("string"), 4, "0")).alias("v"))
    for values in (days, numbers):
        new = values.select(F.coalesce(pii.pseudonym(F.col("v"), "key"), "v").alias("p"))
        assert new.distinct().count() == values.count()


def test_empty_table(spark):
    assert pii.pseudonymise(spark.createDataFrame([], "text string"), "k").count() == 0


def test_text_without_values_costs_little(spark):
    line = "The harvest of 2019 was good, and Anna-Lena sold 35 crates of apples at the market before noon. "
    docs = spark.createDataFrame([(line * 20_000,)] * 4, "text string").repartition(4).cache()

    def seconds(df):
        df.write.format("noop").mode("overwrite").save()  # compiles the plan and fills the cache
        start = time.perf_counter()
        df.write.format("noop").mode("overwrite").save()
        return time.perf_counter() - start

    plain = docs.select(F.regexp_replace("text", "[aeiou]+", ""))
    assert seconds(pii.pseudonymise(docs, "k1")) < 15 * seconds(plain)
