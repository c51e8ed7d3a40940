"""Secrets, toxicity, leaks, pseudonyms, shards and vector search on small made-up rows."""

import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from renewscope.llm import leaks, pseudonyms, reshard, secrets, top_inner, toxicity


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, size string")


def test_secrets(spark):
    # The credentials here are made up for the test.
    texts = [None, "", 'token = "abcd1234"; TOKEN: short', "AKIA" + "A" * 12 + " AKIAB", "f" * 32 + " " + "0" * 31, "password is xK9#mQ2$vL!", "password is password123", "é secret=abcdefgh"]
    got = {r.doc_id: r for r in secrets.find_secrets(docs(spark, texts)).collect()}
    assert [(got[i].n_assign, got[i].n_access, got[i].n_hex) for i in range(8)] == [(0, 0, 0)] * 2 + [(1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0), (1, 0, 0)]
    assert got[2].spans == "assign:0:17" and got[7].spans == "assign:2:17"
    assert got[5].spans == "password:12:22" and got[6].spans == ""
    assert secrets.guess_cost("aaaaaaaa") < secrets.guess_cost("qwerty1990") < secrets.guess_cost("k#9Zp!v2Qw")


def found_passwords(text):
    return [text[a:b] for a, _, b in secrets.passwords(text, secrets.spans(text))]


def test_passwords_that_a_pattern_covers_in_part():
    # The credentials here are made up for the test.
    assert found_passwords("password: Tr0ub4dor&3xyz") == ["Tr0ub4dor&3xyz"]
    assert found_passwords('{"password":"Tr0ub4dor&3xyz!","token":"abcdefgh1234","user":"x"}') == ["Tr0ub4dor&3xyz!"]


def test_passwords_behind_longer_names():
    # The credentials here are made up for the test.
    for name in ("DB_PASSWORD=", "user_password: ", "MYSQL_PWD=", "my-secret: "):
        assert found_passwords(name + "x#K9mQ2$vLw") == ["x#K9mQ2$vLw"]


def test_long_passwords_are_found_to_their_end():
    # The credentials here are made up for the test.
    value = "".join(random.Random(4).choices("abcdefghijkmnpqrstuvwxyz#$%&23456789", k=5000))
    for name in ("pwd=", "passphrase: ", "secret is "):
        assert found_passwords(name + value + " and more") == [value]
    assert found_passwords("pwd=" + "a" * 200_000) == [] and found_passwords("pwd=" + "a" * 200_000 + value) == ["a" * 200_000 + value]


def test_toxicity(spark):
    texts = ["You are an idiot, you stupid loser!"] * 3 + [f"a calm note number {i} about the weather" for i in range(60)] + [f"what a pathetic clown, id1ot {i}" for i in range(60)] + [None, ""]
    rows = docs(spark, texts)
    labels = rows.select("doc_id", F.coalesce(F.col("text").rlike("idiot|clown"), F.lit(False)).cast("int").alias("toxic"))
    got = {r.doc_id: r for r in toxicity.toxicity(rows, labels).collect()}
    assert len(got) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert sum(got[i].predicted == (i < 3 or 63 <= i < 123) for i in got) > 0.95 * len(texts)
    assert toxicity.toxicity(rows, labels.limit(0)).agg(F.max("score")).first()[0] == 0
    assert toxicity.without_toxic(rows, labels).columns == rows.columns


def test_toxic_words_are_learnt_from_labels(spark):
    # Made-up words: "grumpf" and "zwock" stand for abuse in a language without a word list.
    maker = random.Random(5)
    plain = lambda: " ".join(maker.choices("lorem ipsum dolor sit amet elit sed magna quis nulla".split(), k=30))
    texts = [f"{plain()} {('Grumpf', 'zwock')[i % 2]}! {plain()} {('zwock', 'grumpf')[i % 2]}" if i % 4 == 0 else plain() for i in range(400)]
    rows = docs(spark, texts)
    labels = rows.select("doc_id", (F.col("doc_id") % 4 == rows.first().doc_id % 4).cast("int").alias("toxic"))
    got = toxicity.toxicity(rows, labels).join(labels, "doc_id").where("held_out")
    assert got.count() > 40 and got.where("predicted <> toxic").isEmpty()


def test_columns_with_any_name_stay(spark):
    rows = docs(spark, ["You are an idiot, you stupid loser!", "a calm note", None]).selectExpr("*", "1 AS score", "'a' AS Features", "2 AS found", "3 AS row_no")
    labels = rows.selectExpr("doc_id", "int(doc_id = 0) AS toxic")
    assert set(toxicity.without_toxic(rows, labels).collect()) <= set(rows.collect())
    assert pseudonyms.pseudonymised(rows, "key").collect() == rows.collect()


def test_leaks_against_brute_force(spark):
    maker = random.Random(3)
    word = lambda: "".join(maker.choices("abcdefghij", k=5))
    items = [" ".join(word() for _ in range(n)) for n in (9, 20, 45)] + [None, "too short"]
    texts, wanted = [None, "", items[1].upper()], {(2, 1)}
    for i, item in enumerate(items[:3]):
        for k in range(8):
            words = item.split()
            for _ in range(k):
                words[maker.randrange(len(words))] = word()
            text = " ".join([word() for _ in range(30)] + words + [word() for _ in range(30)])
            if leaks.edits(np.array(item.split()), np.array(text.split())) <= len(item.split()) // 5:
                wanted.add((len(texts), i))
            texts.append(text)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs(spark, texts), benchmark).collect()}
    assert got <= wanted and len(got) >= 0.95 * len(wanted)
    assert leaks.find_leaks(docs(spark, texts), benchmark.limit(0)).count() == 0


def test_leaks_of_short_items_and_scripts_without_spaces(spark):
    # The items are made up for the test.
    items = ["Name the red planet?", "太陽系で一番大きい惑星はどれですか。", "«первый»—второй…третий", "?!", "木星"]
    texts = ["So: name the RED planet!", "name the blue planet", "問題：太陽系で一番大きな惑星はどれですか？", "太陽の話", "первый второй третий", "Name the red", "planet 木、星 木星"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.n_edits for r in leaks.find_leaks(docs(spark, texts).coalesce(1), benchmark).collect()}
    assert got == {(0, 0): 0, (2, 1): 1, (4, 2): 0, (6, 4): 0}


def test_pseudonyms(spark):
    # Names, numbers and addresses are made up for the test.
    texts = ["Mail Jo.Doe@mail.example.com or jo.doe@MAIL.example.com", "4539 5787 6362 1486 and 4539578763621487", "at 137.187.58.226, not 999.1.1.1", "+1 (980) 555-2833", "born 31/12/1980 or 31/02/1980", None, "", "4539578763621486 again"]
    got = [r.text for r in pseudonyms.pseudonymised(docs(spark, texts), "key", count="n").orderBy("doc_id").collect()]
    first, second = got[0].removeprefix("Mail ").split(" or ")
    assert first == second and first.endswith("@example.org")
    card, rest = got[1].split(" and ")
    digits = [int(c) for c in card.replace(" ", "")][::-1]
    assert rest == "4539578763621487" and card != texts[1][:19] and sum(digits[0::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    assert got[7] == card.replace(" ", "") + " again"
    assert got[2].endswith("not 999.1.1.1") and "137.187" not in got[2]
    assert got[3] != texts[3] and got[3].startswith("+1 (") and got[4].endswith("or 31/02/1980") and not got[4].startswith("born 31/12/1980")
    assert got[5] is None and got[6] == ""


def test_card_numbers_among_other_digits(spark):
    # The card numbers are made up for the test.
    card = "4539 5787 6362 1486"
    plain = card.replace(" ", "")
    texts = [f"{card} 12/25", f"{plain} 123", f"order 2024 {card} 123", f"{card} {card}", f"{card} 31/12/1984", f"{plain[:8]} {plain[8:]} 12345678", "1234 5678 9012 3456 12"]
    got = pseudonyms.pseudonymised(docs(spark, texts), "key", count="n").orderBy("doc_id").collect()
    new = got[0].text[:19]
    assert new != card and [r.n for r in got] == [1, 1, 1, 2, 2, 1, 0]
    assert [r.text for r in got[:4]] == [f"{new} 12/25", f"{new.replace(' ', '')} 123", f"order 2024 {new} 123", f"{new} {new}"]
    assert got[4].text.startswith(new) and "31/12/1984" not in got[4].text and got[5].text.endswith(" 12345678") and got[6].text == texts[6]


def test_dates_with_the_month_first(spark):
    # The dates are made up for the test.
    got = [r.text for r in pseudonyms.pseudonymised(docs(spark, ["12/31/1984", "31/12/1984", "13/31/1984"]), "key").orderBy("doc_id").collect()]
    assert got[0] != "12/31/1984" and got[0] == f"{got[1][3:5]}/{got[1][:2]}/{got[1][6:]}" and got[2] == "13/31/1984"


def test_permutation_is_one_to_one(spark):
    rows = spark.range(17 * 43).select(pseudonyms.permuted("key", F.col("id"), 17, 43).alias("new"))
    assert sorted(r.new for r in rows.collect()) == list(range(17 * 43))


def test_transfers_move_the_fewest_bytes():
    flows = reshard.transfers({0: 90, 1: 10, 2: 20}, [30, 30, 30, 30])
    assert sum(n for (i, j), n in flows.items() if i != j) == 60 and sum(flows.values()) == 120


def test_reshard(spark):
    texts = [None, ""] + ["é" * (i % 40) for i in range(500)]
    rows = docs(spark, texts)
    got = reshard.reshard(rows, F.when(F.col("doc_id") % 3 > 0, 2), 4).select("row.*", F.col("size").alias("bytes"), "shard", "slot").toPandas()
    assert sorted(got.doc_id) == list(range(len(texts)))
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard))) and abs(shard.bytes.sum() - got.bytes.sum() / 4) < 2 * got.bytes.max()
    assert reshard.reshard(rows.limit(0), F.lit(0), 4).count() == 0


def test_top_inner_against_all_products(spark):
    maker = np.random.default_rng(1)
    vectors = [maker.normal(size=8).tolist() for _ in range(300)]
    vectors[5:40] = [vectors[4]] * 35
    rows = list(enumerate(vectors)) + [(900, None), (1000, [1.0, None]), (1100, [math.nan] * 8), (1200, [math.inf] * 8), (None, vectors[0])]
    got = top_inner.top_inner(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    whole = np.floor(np.array(vectors) * 1024).astype(int)
    for q in (0, 100, 200):
        scores = sorted((-int(whole[i] @ whole[q]), i) for i in range(300) if i != q)[:10]
        assert [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] == scores
    assert {r.query_id for r in got} == {0, 100, 200}


def valid_account(text):
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_more_kinds_of_personal_data(spark):
    # All numbers and addresses are made up for the test.
    forms = {"+49 30 12345678": r"\+49 30 \d{8}", "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}", "06 12 34 56 78": r"06( \d\d){4}", "5551234567": r"\d{10}",
             "123-45-6789": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", "12/31/84": r"(0[1-9]|1[0-2])/[0-3]\d/\d\d", "1.2.1984": r"[1-9]\d?\.[1-9]\d?\.(19|20)\d\d",
             "2001:db8::ff00:42:8329": r"2001(:[0-9a-f]{4}){7}", "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d", "GB29NWBK60161331926819": r"GB\d\dNWBK\d{14}"}
    texts = [f"My data: {value}, again {value}." for value in forms]
    got = pseudonyms.pseudonymised(docs(spark, texts), "key", count="n").orderBy("doc_id").collect()
    for (value, form), row in zip(forms.items(), got):
        first, second = row.text.removeprefix("My data: ").removesuffix(".").split(", again ")
        assert first == second != value and re.fullmatch(form, first) and row.n == 2, (value, row.text)
        assert not value[:2].isupper() or valid_account(first)


def test_same_value_in_other_forms(spark):
    # All numbers and addresses are made up for the test.
    texts = ["+1 555-223-4567", "+15552234567", "2001:db8::1", "2001:0DB8:0:0:0:0:0:1", "BE68 5390 0754 7034 PLEASE", "BE68539007547034", "1.2.1984", "01.02.1984"]
    got = [r.text for r in pseudonyms.pseudonymised(docs(spark, texts), "key").orderBy("doc_id").collect()]
    assert re.sub("[ -]", "", got[0]) == got[1] != texts[1] and got[2] == got[3]
    assert got[4] == "BE" + " ".join((got[5][2:4], *[got[5][i:i + 4] for i in (4, 8, 12)])) + " PLEASE" and got[5] != texts[5]
    assert [int(p) for p in got[6].split(".")] == [int(p) for p in got[7].split(".")]


def test_what_only_looks_like_personal_data_stays(spark):
    texts = ["version 1.2.10, std::vector, a::b", "BE68 5390 0754 7035", "000-12-3456 and 666-12-3456", "1234567890 rows, 3.1415926535", "32/13/84", "2001:db8:1", "at 12:30:45", "7/8 of it", "1 2 3 4 5"]
    assert [r.text for r in pseudonyms.pseudonymised(docs(spark, texts), "key").orderBy("doc_id").collect()] == texts
