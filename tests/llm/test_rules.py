"""The ledger of quality rules against plain Python, and policies over it."""

import re
from collections import Counter

from wattlens.llm.rules import BASE, MEASURES, RULES, STANDARD, Policy, ablations, bits, fails, rule_ledger

WORD = re.compile(r"[^ \t-\r]+")


def measures(text):
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    letters = sum(bool(re.match(r"[^\W\d_]|[̀-ͯ]", c)) for c in text)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), len(lines), letters, sum(a == b for a, b in zip(words, words[1:]))


def made_up_texts():
    sentence = "one two three four five six seven eight nine ten"
    return {
        "clean": " ".join(f"word{i:c}" for i in range(0x61, 0x7B)) + " and so on",
        "copies": f"{sentence}\n{sentence}\n \n{sentence} end",
        "overlapping": "a b " * 9,
        "symbols": "<b> #tag 100% & | $5 " * 5,
        "white": " \t\v\n\r\n ",
        "accents": "été über 日本語 \U0001f600",
        "stutter": "one one one two two three three four four four five five six six six seven seven seven eight eight eight",
        "lines": "same line\n" * 4 + "same line\r\n",
    }


def test_measures_match_plain_python(spark, odd_documents, odd_rows):
    texts = made_up_texts()
    added = spark.createDataFrame([(k, t) for k, t in texts.items()], "source string, text string").selectExpr("NULL AS doc_id", "text")
    ledger = rule_ledger(odd_documents.select("doc_id", "text").unionByName(added))
    got = Counter((r["doc_id"], *(r[c] for c in MEASURES)) for r in ledger.collect())
    want = Counter((i, *measures(t or "")) for i, t in [*((r[0], r[1]) for r in odd_rows), *((None, t) for t in texts.values())])
    assert got == want


def test_policies_read_the_bits(spark):
    rows = [(bits(()),), (bits(("few_words",)),), (bits(("short_words",)),), (bits(("short_words", "long_words")),), (bits(("symbols", "few_letters")),)]
    ledger = spark.createDataFrame(rows, "failed long")
    verdicts = [tuple(r) for r in ledger.select(fails("failed", BASE), fails("failed", STANDARD)).collect()]
    assert verdicts == [(False, False), (True, True), (False, False), (False, True), (False, True)]
    got = {r["rule"]: (r["n_failed"], r["n_saved"]) for r in ablations(ledger, STANDARD).collect()}
    assert got["few_words"] == (1, 1)
    assert got["symbols"] == got["few_letters"] == (1, 0)
    assert got["short_words"] == (2, 1) and got["long_words"] == (1, 1)
    assert got["repeated_lines"] == (0, 0)


def test_failures_follow_the_measures(spark, no_documents):
    texts = made_up_texts()
    rows = spark.createDataFrame([(k, t) for k, t in texts.items()], "doc_id string, text string")
    failed = {r["doc_id"]: {rule for rule in RULES if r["failed"] & bits((rule,))} for r in rule_ledger(rows).collect()}
    assert failed["clean"] == set()
    assert failed["lines"] == {"few_words", "repeated_words", "repeated_lines"}
    assert failed["stutter"] == {"stutter"}
    assert "repeated_words" in failed["copies"] and "symbols" in failed["symbols"] and "few_words" in failed["white"]
    assert rule_ledger(no_documents).count() == 0
    assert ablations(rule_ledger(no_documents), Policy("one-1", ("symbols",))).count() == 0
