"""Credentials in texts. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import string

from pyspark.sql import functions as F

from quotelab.llm import secret_forest


def made_up(rng, length=32):
    return "A1b" + "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(length - 3))


def masked(docs, forest):
    return [r.text for r in docs.select(secret_forest.mask_secrets(F.col("text"), forest).alias("text")).collect()]


def test_every_long_run_of_a_word_is_a_candidate(spark):
    key = made_up(random.Random(1))
    texts = {
        f"set aws_secret_access_key={key} now": [("aws_secret_access_key=", key, "now")],
        f"access_token={key}": [("access_token=", key, "")],
        f"https://host.example/path?user=1&token={key}&x=1": [("//host.example/path?user=1&token=", key, "")],
        f'{{"customer_name12":"x","token":"{key}"}}': [
            ('{"', "customer_name12", f'":"x","token":"{key}'),
            ('customer_name12":"x","token":"', key, ""),
        ],
        f"the token: {key} and": [("the token: ", key, "and")],
        "no long_words_with digits": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("text", secret_forest.findings(F.col("text")).alias("found")).collect()
    assert {r.text: [(f.before, f.candidate, f.after) for f in r.found] for r in found} == texts


def test_assigned_credentials_are_masked(spark):
    rng = random.Random(2)
    rows = [f"password: {made_up(rng)} and see page-{rng.randrange(10**9)}-example.html" for _ in range(300)]
    forest = secret_forest.learn(spark.createDataFrame([(t,) for t in rows], "text string"))
    forms = ["aws_secret_access_key={}", "access_token={}", '{{"user_identifier":"x","token":"{}"}}']
    docs = spark.createDataFrame([(f.format(made_up(rng)),) for f in forms], "text string")
    assert masked(docs, forest) == [f.format("[secret]") for f in forms]


def test_rare_credentials_are_learned(spark, monkeypatch):
    monkeypatch.setattr(secret_forest, "SAMPLE", 20)
    rng = random.Random(3)
    rows = [f"see page-{rng.randrange(10**9)}-example.html" for _ in range(5000)]
    keys = [made_up(rng) for _ in range(3)]
    rows[1000:1003] = [f"password: {k}" for k in keys]
    docs = spark.createDataFrame([(t,) for t in rows], "text string")
    text = masked(docs, secret_forest.learn(docs))
    assert text == rows[:1000] + ["password: [secret]"] * 3 + rows[1003:]


def test_secrets_are_masked_where_they_stand(spark):
    """One made-up secret begins another, stands inside a word that is none, and repeats."""
    def if_short(x):  # calls all candidates of up to 20 characters secrets
        return F.when(x[0] <= 20, 1.0).otherwise(0.0)

    def always(x):
        return F.lit(1.0)

    short, tail = "Ab1Cd2Ef3Gh4", "Ab1Cd2Ef3Gh4XYZ789tail"
    texts = [f"{short} and\n {tail}", f" {tail}\t{short}:{short} ", "nothing_long_here x1", None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert masked(docs, always) == ["[secret] and\n [secret]", " [secret]\t[secret]:[secret] ", *texts[2:]]
    assert masked(docs, if_short) == [f"[secret] and\n {tail}", f" {tail}\t[secret]:[secret] ", *texts[2:]]


def test_odd_tables(spark):
    """Null, empty and repeated rows, extra columns named like results, and no rows."""
    key = made_up(random.Random(4))
    rows = [(1, f"password: {key}", 0.0, "x"), (1, f"password: {key}", 0.0, "x"), (None, None, 0.0, "x"), (2, "", 0.0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, word string")
    forest = secret_forest.learn(docs)
    found = secret_forest.find_secrets(docs, forest).collect()
    assert [(r.doc_id, r.candidate, r.secret) for r in found] == [(1, key, True)] * 2
    nothing = docs.limit(0)
    assert secret_forest.find_secrets(nothing, secret_forest.learn(nothing)).collect() == []
