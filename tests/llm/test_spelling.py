"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import pytest

from chainlake.llm.spelling import document_spellings, drop_letter, near_words, pivots, spelling_variants, vocabulary


def near(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    at = next((i for i, c in enumerate(short) if c != long[i]), len(short))
    return short[at + (len(long) == len(short)):] == long[at + 1:]


@pytest.fixture(scope="module")
def words() -> dict[str, int]:
    draw = random.Random(5)
    base = ["".join(draw.choices("abcé", k=draw.randint(5, 7))) for _ in range(60)]
    base += ["aaaaa", "aaaaaa", "aaaaaaaaaaaaa", "aaaaaaaaaaaaaa", "ababababab", "babababab", "aabaaa", "ÿÿÿÿÿ", "÷×÷×÷", "z" * 3000,
             "z" * 2999]
    for word in base[:40]:
        at = draw.randrange(len(word))
        base += [word[:at] + word[at + 1:], word[:at] + "é" + word[at:], word[:at] + "b" + word[at + 1:]]
    return {w: draw.randint(3, 60) for w in base if len(w) >= 5}


def test_all_near_pairs_are_found(spark, words):
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    got = Counter((r.a, r.b) for r in near_words(table).collect())
    assert got == Counter((a, b) for a in words for b in words if a < b and near(a, b))


def test_forms_and_roots(spark, words):
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    rows = {r.word: r for r in spelling_variants(table).collect()}
    form = {}
    for word, n in words.items():
        close = [w for w in words if near(w, word)]
        best = min(close, key=lambda w: (-words[w], w), default=None)
        if best and words[best] >= 2 * n:
            form[word] = best
        assert (rows[word].n, rows[word].n_near, rows[word].form, rows[word].form_n) == (
            n, len(close), form.get(word), words.get(form.get(word)))
    for word in words:
        root = word
        while root in form:
            root = form[root]
        assert rows[word].root == root
    assert form and len(rows) == len(words)


def test_pivots_are_the_cheapest_disjoint_pair():
    draw = random.Random(2)
    for _ in range(300):
        place = sorted(draw.sample(range(12), draw.randint(3, 6)))
        cost = [draw.randint(1, 9) for _ in place]
        a, b = pivots(place, cost)
        assert place[b] - place[a] >= 2
        assert cost[a] + cost[b] == min(cost[i] + cost[j] for i in range(len(place)) for j in range(i)
                                        if place[i] - place[j] >= 2)


def test_words_of_odd_texts(spark, tmp_path):
    texts = [None, "", "123 ...", "Éclair ÉCLAIR éclair éclair", "Hello hello-HELLO hello_", "abcd abcd abcd", "K" * 2_000_000]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts * 3)] + [(None, "hello", "own")],
                                 "doc_id long, text string, word string")
    want = Counter(drop_letter(i, re.sub("[A-Z]", lambda m: m[0].lower(), w))
                   for i, t in enumerate(texts * 3) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    want[drop_letter(None, "hello")] += 1
    got = {r.word: r.n for r in vocabulary(docs, drop_letter).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}
    docs.where("doc_id < 0").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_spellings(spark, str(tmp_path)).count() == 0
