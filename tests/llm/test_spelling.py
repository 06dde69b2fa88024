import random
import re
import zlib
from collections import Counter

from filmtally.llm import spelling


def edits(word, alphabet):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in alphabet)
        if i < len(word):
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + c + word[i + 1:] for c in alphabet)


def expected(counts):
    """Groups by looking up every possible edit of every word."""
    alphabet = sorted(set("".join(counts)))
    near = {w: {e for e in edits(w, alphabet) if e != w and e in counts} for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    root = lambda w: root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def groups(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    return {r.word: tuple(r)[1:] for r in spelling.spelling_groups(words).collect()}


def test_groups_equal_all_edits(spark, monkeypatch):
    # Few letters make many near words; a small limit makes grams of all lengths and split lists.
    monkeypatch.setattr(spelling, "LEAST_PLACES", 10)
    monkeypatch.setattr(spelling, "SPLIT_PLACES", 100)
    pick = random.Random(3)
    counts = {"".join(pick.choices("abé", k=pick.choice([5, 5, 6, 7, 8, 9, 12]))): pick.choice([3, 4, 8, 8, 40]) for _ in range(900)}
    counts |= {"x" * 5000: 9, "x" * 5001: 3, "x" * 2000 + "y" + "x" * 2999: 4}
    assert groups(spark, counts) == expected(counts)
    monkeypatch.setattr(spelling, "LEAST_PLACES", 500)
    assert groups(spark, {w: n for w, n in counts.items() if len(w) < 9}) == expected({w: n for w, n in counts.items() if len(w) < 9})
    assert groups(spark, {"alone": 3}) == {"alone": (None, "alone", 3, 0, None)}


def test_any_edit_leaves_a_gram_and_as_many_as_the_bound_says():
    pick = random.Random(4)
    frequent = {"".join(pick.choices("ab", k=pick.randint(2, 5))): 1 for _ in range(40)}
    for _ in range(4000):
        word = "".join(pick.choices("ab", k=pick.randint(5, 10)))
        other = pick.choice(list(edits(word, "abc")))
        longest = min(len(word), len(other)) - spelling.SHORTEST_GRAM
        if longest < 3:
            continue
        (a, most), (b, _) = (spelling.grams(w, frequent, longest) for w in (word, other))
        assert len(set(a) - set(b)) <= most < len(a)


def test_words_of_documents(spark, docs, none):
    rows = docs.collect()
    found = Counter()
    for r in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            run = run.encode().lower().decode()
            h = zlib.crc32(f"{r.doc_id}:{run}".encode())
            found[run[:h % len(run)] + run[h % len(run) + 1:] if h % 7 == 0 else run] += 1
    got = {r.word: r.n for r in spelling.corpus_words(docs, slips=7).collect()}
    assert got == {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}
    assert spelling.spelling_groups(spelling.corpus_words(none)).count() == 0
