"""The trained networks: gradients, accuracy on held-out texts, and odd rows.

All texts are made up from syllables for these tests.
"""

from __future__ import annotations

import random

import numpy as np

from quotelab.llm import language_network, toxicity_network
from quotelab.llm.language_network import LanguageNetwork, stretches

SYLLABLES = {
    "aa": ["the", "ing", "tion", "and", "wh", "ed"],
    "bb": ["der", "sch", "ung", "keit", "ü", "ein"],
    "cc": ["ción", "ñ", "que", "los", "ado", "mente"],
}


def made_text(rng, lang, words):
    parts = SYLLABLES[lang]
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(words))


def corpus(seed, count):
    rng, rows = random.Random(seed), []
    for i in range(count):
        lang = rng.choice(list(SYLLABLES))
        text, toxic = made_text(rng, lang, rng.randint(5, 80)), int(rng.random() < 0.3)
        if toxic:
            words = text.split()
            words.insert(rng.randrange(len(words)), "grumblefax" + rng.choice(SYLLABLES[lang]))
            text = " ".join(words)
        rows.append((i, text, lang, "src", toxic))
    return rows


SCHEMA = "doc_id long, text string, lang string, score string, toxic int"


def test_recurrent_gradients_match_differences():
    rng = np.random.default_rng(0)
    data, _ = stretches(["the thing", "der und", "ción que"])
    net = LanguageNetwork.train(data[:, :1], ["aa"])
    net.languages = ["aa", "bb"]
    net.output = rng.normal(0, 1, (2, 2, language_network.UNITS))
    net.offset, net.inputs, net.recurrent = np.zeros((2, 1)), net.inputs.astype(float), net.recurrent.astype(float)
    truth = np.array([0, 1, 1])

    def loss():
        chance = net.label(data)[:, truth, np.arange(3)]
        return -(np.log(chance) * (data > 0)).sum() / (data > 0).sum()

    gradients = net._gradients(data, truth)
    for values, gradient in zip([net.inputs, net.recurrent, net.output, net.offset], gradients):
        for at in np.argsort(-np.abs(gradient).ravel())[:5]:
            place = np.unravel_index(at, values.shape)
            kept = values[place]
            values[place] = kept + 1e-2
            above = loss()
            values[place] = kept - 1e-2
            slope = (above - loss()) / 2e-2
            values[place] = kept
            assert abs(slope - gradient[place]) < 0.05 * abs(gradient[place]) + 1e-4


def test_languages_of_unseen_and_odd_texts(spark):
    docs = spark.createDataFrame(corpus(1, 400), SCHEMA)
    network = language_network.learn(docs)
    unseen = corpus(2, 200)
    odd = [(None, None, "aa", "x", 1), (900, "", None, "x", 1), (901, "12 !?", "aa", "x", 1), (902, made_text(random.Random(1), "bb", 40_000), None, "x", 0)]
    found = language_network.identify_languages(spark.createDataFrame(unseen + odd, SCHEMA), network).collect()
    pred = {r.doc_id: r for r in found}
    assert len(found) == 204
    assert np.mean([pred[i].lang_pred == lang for i, _, lang, _, _ in unseen]) > 0.97
    assert [pred[i].lang_pred for i in (None, 900, 901, 902)] == ["und", "und", "und", "bb"]
    assert all(0 <= r.score <= 1 for r in found)
    untrained = language_network.learn(docs.limit(0))
    assert {r.lang_pred for r in language_network.identify_languages(docs, untrained).collect()} == {"und"}


def test_toxicity_of_unseen_and_odd_texts(spark):
    rows = corpus(3, 1500)
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", "toxic", "lang").union(spark.sql("select null, 1, 'aa' union all select 5, null, 'aa'"))
    network = toxicity_network.learn(docs.drop("toxic"), labels)
    unseen = corpus(4, 400)
    odd = [(None, None, None, "x", 0), (900, "", "aa", "x", 0), (900, "", "aa", "x", 0)]
    found = toxicity_network.score_documents(spark.createDataFrame(unseen + odd, SCHEMA), network).collect()
    score = {r.doc_id: r.score for r in found}
    assert len(found) == 403 and all(0 <= r.score <= 1 for r in found)
    hits = [(score[i] >= toxicity_network.THRESHOLD) == bool(y) for i, _, _, _, y in unseen]
    assert np.mean(hits) > 0.97
    unlabelled = toxicity_network.learn(docs, labels.limit(0))
    assert max(r.score for r in toxicity_network.score_documents(docs, unlabelled).collect()) < 0.3


def test_toxicity_is_learned_from_all_words_of_all_labelled_documents(spark):
    docs = spark.sql(
        """select id as doc_id, 'alpha beta' as text, 'aa' as lang from range(5000)
        union all select 5000, repeat('alpha ', 25000) || repeat('omega ', 700), 'aa'"""
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 = 0) as toxic")
    network = toxicity_network.learn(docs, labels)
    words, _ = toxicity_network.word_buckets(["alpha beta omega"])
    shares = np.exp(network.languages[words[toxicity_network.EDGE :][:3, 0], 0].astype(float))
    counts = np.array([30_000, 5000, 700]) + 0.5
    assert np.allclose(shares, counts / (35_700 + 0.5 * toxicity_network.BUCKETS), rtol=1e-4)


def test_toxicity_from_the_average_of_several_networks(spark, monkeypatch):
    """Few documents are toxic, and how rows are dealt out changes nothing."""
    monkeypatch.setattr(toxicity_network, "COPY_DOCUMENTS", 300)
    rows = [r for r in corpus(3, 2000) if not r[4] or r[0] % 10 == 0]
    docs = spark.createDataFrame(rows, SCHEMA)
    networks = [toxicity_network.learn(d.drop("toxic"), d) for d in (docs, docs.repartition(5, "text"))]
    assert np.array_equal(*[n.parameters() for n in networks])
    assert np.array_equal(*[n.thresholds for n in networks])
    unseen = corpus(4, 400)
    hits = (networks[0].score([r[1] for r in unseen]) >= toxicity_network.THRESHOLD) == [r[4] for r in unseen]
    assert np.mean(hits) > 0.97
