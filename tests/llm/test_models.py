"""Language, quality, toxicity and benchmark leaks on small made-up corpora, with accuracy on texts not learnt from."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import SCHEMA, sentence
from wattlens.llm.contamination import find_benchmark_leaks, template_word
from wattlens.llm.language import identify_languages, keep_identified, learn_languages
from wattlens.llm.quality import fit_quality, learn_quality, score_quality, text_features
from wattlens.llm.toxicity import learn_toxicity, score_toxicity


def test_languages(odd_documents, odd_rows, no_documents):
    known = learn_languages(odd_documents.filter("doc_id % 2 = 0"))
    got = {r["doc_id"]: r for r in identify_languages(odd_documents, known, min_margin=0.001).collect()}
    unseen = [(i, lang) for i, _, lang, *_ in odd_rows if i and i >= 20 and i % 2]
    assert sum(got[i]["language"] == lang for i, lang in unseen) >= 0.9 * len(unseen)
    assert all(got[i]["language"] == "und" and got[i]["rejected"] and got[i]["score"] == 0 for i in (1, 2, 3))
    assert all(0 <= r["score"] <= 1 for r in got.values())
    kept = keep_identified(odd_documents, known, min_margin=0.001)
    assert kept.columns == odd_documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if not r["rejected"]}
    assert identify_languages(no_documents, known, 0.001).count() == 0
    nothing = identify_languages(odd_documents, learn_languages(no_documents), 0.001)
    assert {r["language"] for r in nothing.collect()} == {"und"}


@pytest.fixture(scope="module")
def labelled(spark):
    """Clean, shouted, word-repeating and insulting texts; the insults are invented words."""
    rng, docs, labels = random.Random(5), [], []
    for i in range(400):
        lang = rng.choice(["aa", "bb"])
        text, good, toxic = sentence(rng, lang, rng.randint(5, 80)), 1, 0
        if i % 5 == 0:
            text, good = (text.upper().replace(" ", "!! "), 0) if i % 2 else (" ".join(w for w in text.split() for _ in range(9)), 0)
        elif i % 5 == 1:
            words = text.split()
            for _ in range(3):
                words.insert(rng.randrange(len(words)), {"aa": "grumph", "bb": "zlobbo"}[lang] + rng.choice(["", "en", "er."]))
            text, toxic = " ".join(words), 1
        docs.append((i, text, lang, "s", 1, "r"))
        labels.append((i, good, toxic))
    labels += [(5000, 1, 1), (5001, None, None)]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), {r[0]: r[1:] for r in labels}


def test_quality_of_unseen_texts(labelled, odd_documents, odd_rows, no_documents):
    docs, labels, truth = labelled
    model = learn_quality(docs, labels.filter("doc_id % 3 != 0"))
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, model).collect()}
    unseen = [i for i in scores if i % 3 == 0]
    assert sum((scores[i] >= 0.5) == bool(truth[i][0]) for i in unseen) >= 0.95 * len(unseen)
    odd = score_quality(odd_documents, model).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in odd)
    assert score_quality(no_documents, model).count() == 0
    constant = learn_quality(docs, labels.filter("false"))
    assert {r["score"] for r in score_quality(odd_documents, constant).collect()} == {0.5}


def test_quality_learns_a_pair_that_neither_feature_shows():
    rng = np.random.default_rng(1)
    features = rng.random((4000, len(text_features(pa.array(["a"]))[0])))
    good = ((features[:, 0] > 0.5) != (features[:, 3] > 0.5)).astype(float)
    model = fit_quality(features[:3000], good[:3000])
    assert ((model.scores(features[3000:]) > 0.5) == good[3000:]).mean() > 0.9


def test_toxicity_of_unseen_texts(labelled, odd_documents, odd_rows, no_documents):
    docs, labels, truth = labelled
    chain = learn_toxicity(docs, labels.filter("doc_id % 3 != 0"))
    assert sorted(chain.categories[:-1]) == ["toxic_aa", "toxic_bb"] and chain.categories[-1] == "toxic"
    found = {r["doc_id"]: r for r in score_toxicity(docs, chain).collect()}
    unseen = [i for i in found if i % 3 == 0]
    assert sum((found[i]["score"] >= 0.5) == bool(truth[i][1]) for i in unseen) >= 0.97 * len(unseen)
    assert set(found[0]["categories"]) == set(chain.categories)
    assert len(score_toxicity(odd_documents, chain).collect()) == len(odd_rows)
    assert score_toxicity(no_documents, chain).count() == 0
    untaught = learn_toxicity(docs, labels.filter("false"))
    assert all(r["score"] <= 0.5 for r in score_toxicity(odd_documents, untaught).collect())


def test_template_words():
    assert template_word("(1,200.5)")[0] == template_word("7")[0] != template_word("Anna")[0]
    assert template_word("Anna,")[0] == template_word("Bob")[0]
    assert template_word("Train,") != template_word("train") and template_word("train.")[0] == "train"


def test_a_long_passage_of_a_longer_item_leaks(spark):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(200)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(["a", *words[50:70], "b"])), (2, " ".join(["a", *words[50:65], "b"]))], "doc_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in find_benchmark_leaks(docs, items).collect()] == [(1, 1)]


def test_benchmark_leaks_also_with_other_values(spark, odd_documents, no_documents):
    question = "the train of Anna leaves at 9 h and goes 120 km to Bern so when does Anna reach Bern if it never stops"
    changed = question.replace("Anna", "Otto").replace("Bern", "Rom").replace("120 km", "75 mi").replace("9", "11")
    mixed = changed.replace("Otto", "Ida", 1)  # one name for two people
    for a, b in (("Otto", "Ute"), ("Rom", "Lyon")):
        mixed = mixed.replace(a, b, 1)
    short = "is water wet ?"
    items = spark.createDataFrame([(1, question), (2, question), (3, short), (4, None), (5, "yes"), (None, "")], "item_id long, text string")
    texts = [(1, f"first some words {question} and more"), (2, f"so {changed} well"), (3, "the train leaves"), (4, None), (5, mixed), (6, f"ask: {short}"), (6, f"ask: {short}"), (None, question)]
    docs = spark.createDataFrame([(i, t, None, None, 1, "r") for i, t in texts], SCHEMA)
    got = sorted(((r["doc_id"], r["item_id"], r["exchanged"]) for r in find_benchmark_leaks(docs, items).collect()), key=repr)
    assert got == [(1, 1, False), (2, 1, True), (6, 3, False), (6, 3, False), (None, 1, False)]
    assert find_benchmark_leaks(odd_documents, items).count() == 0
    assert find_benchmark_leaks(no_documents, items).count() == 0
    assert find_benchmark_leaks(docs, items.filter("false")).count() == 0


def test_leaks_whose_values_have_other_word_counts(spark):
    # Questions made up for this test.
    question = (
        "on the way to the big school in the town Anna Smith buys some red apples for her class and then gives"
        " half of them to the first child"
    )
    trade = "a farmer called Anna Smith sold 1000 kg of wheat to Bern and then Anna Smith took 1000 more"
    items = spark.createDataFrame([(1, question), (2, trade)], "item_id long, text string")
    texts = [
        question.replace("Anna Smith", "Bob"),
        question.replace("red apples", "red and green apples"),
        question.replace("some red", "red"),
        trade.replace("Anna Smith", "Bob").replace("1000", "2 500").replace("Bern", "New York"),
        trade.replace("Anna Smith", "Bob", 1).replace("Anna Smith", "Ute").replace("1000", "2 500", 1).replace("1000", "7"),
    ]
    docs = spark.createDataFrame([(i, f"so {t} then") for i, t in enumerate(texts)], "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["exchanged"]) for r in find_benchmark_leaks(docs, items).collect()}
    assert got == {(0, 1, True), (1, 1, False), (2, 1, False), (3, 2, True)}


def test_copies_of_items_that_are_mostly_names_or_numbers_leak(spark):
    # Questions made up for this test.
    title, numbers = "Who Was The First President Of The French Fifth Republic", "Continue: 2 4 8 16 32 64 128 256 512"
    items = spark.createDataFrame([(1, title), (2, numbers)], "item_id long, text string")
    texts = [f"Question: {title} ?", f"so {numbers} 1024", title.lower(), title.replace("French Fifth", "Second Spanish"), "Add: 3 5 7 11 13 17 19 23 29"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {tuple(r) for r in find_benchmark_leaks(docs, items).collect()}
    assert got == {(0, 1, 1.0, 1.0, False), (1, 2, 1.0, 1.0, False), (2, 1, 1.0, 1.0, False)}


def test_nouns_are_no_names(spark):
    """Made-up questions in German, where nouns have capitals, and in Chinese, which has no spaces."""
    items = {
        1: "Der Hund bringt dem Mann den Ball in den Garten und dann schläft er",
        2: "Gestern kaufte Anna drei Äpfel und gab zwei davon ihrer Freundin Clara",
        3: "小明有五个苹果他给了朋友两个请问他还剩几个",
    }
    docs = {
        1: "Der Vater bringt dem Sohn den Apfel in den Keller und dann schläft er",
        2: "Gestern kaufte Berta drei Äpfel und gab zwei davon ihrer Freundin Doris",
        3: "Ach so. " + items[1],
        4: "问题：" + items[3] + "。",
        5: "今天天气很好我们去公园散步然后回家吃饭看书睡觉",
    }
    tables = [spark.createDataFrame([*rows.items()], f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    got = {(r["doc_id"], r["item_id"], r["exchanged"]) for r in find_benchmark_leaks(*tables).collect()}
    assert got == {(2, 2, True), (3, 1, False), (4, 3, False)}
