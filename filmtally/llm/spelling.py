"""Groups spelling variants: words that differ by one inserted, deleted or replaced character.

1. A dictionary of frequent grams (short strings within words) is counted over
   all words. A word is cut into variable grams: at each place the shortest
   string that is not frequent, so common beginnings are told apart by longer ones.
2. For each word, the most grams that one edit can change is bounded. Near
   words share all others, so they also share one of that many and one more of
   their rarest grams. Each word goes only to the lists of these.
3. Words in one list are compared only if neither has more grams that the
   other lacks than its bound allows, and are then verified.

Near words have lengths that differ by one at most, so lists are kept for each
pair of neighbouring lengths, and both words are cut by the same rules there.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from operator import or_
from string import ascii_lowercase, ascii_uppercase

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.llm.files import written

LETTERS = "A-Za-z\\u00C0-\\u00FF"
LEAST_LENGTH = 5
LEAST_COUNT = 3
SHORTEST_GRAM, LONGEST_GRAM = 2, 7
#: Frequent grams, at most. They are broadcast, so this bounds a task's memory.
DICTIONARY = 100_000
#: Places within words that a gram needs at least to count as frequent.
LEAST_PLACES = 500
#: Places of a gram from which its list is split, so that one task never compares a very long one.
SPLIT_PLACES = 20_000
#: Different grams that a task counts before it passes them on.
COUNTED_GRAMS = 500_000


def corpus_words(docs: DataFrame, slips: int = 97) -> DataFrame:
    """``word, n`` of the runs of letters in ``docs (doc_id, text)`` with at
    least ``LEAST_LENGTH`` characters and ``LEAST_COUNT`` occurrences.

    Only A-Z are lower-cased. Where ``slips`` divides the hash of document and
    word, one of the word's characters is left out, as a slip of the pen would.
    A null text has no words, and a null ``doc_id`` counts as an empty one."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{LEAST_LENGTH},}}"), F.lit(0))
    words = docs.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", F.translate("word", ascii_uppercase, ascii_lowercase).alias("word"))
    named = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "word")
    hashed = words.withColumn("hash", F.crc32(named.cast("binary")))
    at = (F.col("hash") % F.length("word")).cast("int")
    slipped = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    return (hashed.select(F.when(F.col("hash") % slips == 0, slipped).otherwise(F.col("word")).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n"))
            .where((F.col("n") >= LEAST_COUNT) & (F.length("word") >= LEAST_LENGTH)))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams and the number of places that have them, for grams at so many
    places that there can be at most ``DICTIONARY`` of them."""
    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    least = max(LEAST_PLACES, places * (LONGEST_GRAM - SHORTEST_GRAM + 1) // DICTIONARY)

    def count(batches: Iterator) -> Iterator:
        import pandas as pd

        seen: Counter = Counter()
        for batch in batches:
            for word in batch["word"]:
                for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
                    seen.update([word[at:at + size] for at in range(len(word) - size + 1)])
                if len(seen) >= COUNTED_GRAMS:
                    yield pd.DataFrame(seen.items(), columns=["gram", "n"])
                    seen.clear()
        yield pd.DataFrame(seen.items(), columns=["gram", "n"])

    counts = words.select("word").mapInPandas(count, "gram string, n long")
    return dict(counts.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") > least).collect())


def grams(word: str, frequent: dict[str, int], longest: int) -> tuple[list[tuple[str, int]], int]:
    """The variable grams of a word, repeats numbered, and how many of them one edit can change.

    An edit changes the grams whose characters it touches, and a last one that
    would have grown had the word gone on. If grams have at most two
    characters less than the word, some gram escapes any edit."""
    found, seen = [], {}
    touched = [0] * (len(word) + 2)  # changes from place to place in how many grams an edit there touches
    for at in range(len(word) - SHORTEST_GRAM + 1):
        end = at + SHORTEST_GRAM
        while (grows := end - at < longest and word[at:end] in frequent) and end < len(word):
            end += 1
        gram = word[at:end]
        seen[gram] = number = seen.get(gram, -1) + 1
        found.append((gram, number))
        touched[at] += 1
        touched[end + grows] -= 1
    return found, max(accumulate(touched))


def gram_lists(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """The lists that each word of ``words (word, n)`` is in, with a bit for
    each of its ``grams`` and the ``bound`` of changed ones.

    The dictionary tells how long a list can be. Words of a long one are dealt
    into blocks, and each two blocks meet in a list of their own."""
    shared = words.sparkSession.sparkContext.broadcast(frequent)

    def lists(word: str, shorter: int, rarest: list[tuple[str, int]]) -> Iterator[str]:
        for gram, number in rarest:
            blocks = shared.value.get(gram, 0) // SPLIT_PLACES + 1
            own = zlib.crc32(word.encode()) % blocks
            for other in range(blocks):
                if other != own or blocks == 1:
                    yield f"{shorter} {number} {min(own, other)} {max(own, other)} {gram}"

    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        known = shared.value
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                for shorter in range(max(LEAST_LENGTH, len(word) - 1), len(word) + 1):
                    found, bound = grams(word, known, min(LONGEST_GRAM, shorter - SHORTEST_GRAM))
                    bits = reduce(or_, [1 << zlib.crc32(f"{gram}{number}".encode()) % 63 for gram, number in found])
                    rarest = sorted(found, key=lambda g: (known.get(g[0], 0), g))[:bound + 1]
                    rows += [(name, len(word) > shorter, word, n, bits, bound) for name in lists(word, shorter, rarest)]
            yield pd.DataFrame(rows, columns=["list", "longer", "word", "n", "grams", "bound"])

    return words.mapInPandas(run, "list string, longer boolean, word string, n long, grams long, bound int")


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one character is inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[at + (len(a) == len(b)):] == b[at + 1:]


def _eight(words: list[str]) -> np.ndarray:
    """The low bytes of the first eight characters of each word, in one number."""
    return np.array(words, "<U8").view("<u4").reshape(-1, 8).astype(np.uint8).view("<u8")[:, 0]


def _same(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many bytes agree before the first different one."""
    other = x ^ y
    return np.bitwise_count((other & (~other + np.uint64(1))) - np.uint64(1)) >> 3


def _near_in_lists(frame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of near words in whole lists, sorted by list and length."""
    words, grams, bound = (frame[c].to_numpy() for c in ("word", "grams", "bound"))
    heads, tails = _eight([w[:8] for w in words]), _eight([w[:-9:-1] for w in words])
    least = np.array([min(len(w) - 1, 8) for w in words])  # characters before and after an edit
    starts = np.flatnonzero(frame["list"].ne(frame["list"].shift()).to_numpy())
    sizes = np.diff(np.append(starts, len(words)))
    ends = np.repeat(starts + sizes, sizes)
    first, step = np.flatnonzero(~frame["longer"].to_numpy()), 1  # two longer words meet in lists of their own length
    while len(first := first[first + step < ends[first]]):  # pairs of rows this many places apart
        a, b = first, first + step
        fits = (np.bitwise_count(grams[a] & ~grams[b]) <= bound[a]) & (np.bitwise_count(grams[b] & ~grams[a]) <= bound[b])
        a, b = a[fits], b[fits]
        fits = _same(heads[a], heads[b]) + _same(tails[a], tails[b]) >= np.maximum(least[a], least[b])
        a, b = a[fits], b[fits]
        near = np.array([one_edit_apart(x, y) for x, y in zip(words[a], words[b])], bool)
        yield a[near], b[near]
        step += 1


def near_words(lists: DataFrame) -> DataFrame:
    """``word, near, near_n``: each two words of a list that are one edit apart, both ways and once."""

    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        def pairs(frame):
            a, b = map(np.concatenate, zip((np.zeros(0, int),) * 2, *_near_in_lists(frame)))
            words, n = frame["word"].to_numpy(), frame["n"].to_numpy()
            return pd.DataFrame({"a": words[a], "b": words[b], "a_n": n[a], "b_n": n[b]})

        waiting = None
        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            last = int(waiting["list"].searchsorted(waiting["list"].iloc[-1]))  # this list may go on in the next batch
            if last:
                yield pairs(waiting[:last])
                waiting = waiting[last:].reset_index(drop=True)
        if waiting is not None:
            yield pairs(waiting)

    tasks = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_lists = lists.repartition(tasks, "list").sortWithinPartitions("list", "longer", "word")
    found = sorted_lists.mapInPandas(run, "a string, b string, a_n long, b_n long").distinct()
    return found.select(F.inline(F.expr("""array(
        struct(a AS word, b AS near, b_n AS near_n), struct(b AS word, a AS near, a_n AS near_n))""")))


def follow(forms: DataFrame) -> DataFrame:
    """``word, root`` for written ``forms (word, form)`` without circles: the
    word that forms lead to in the end. Each round doubles the steps taken."""
    spark, roots = forms.sparkSession, forms.toDF("word", "root")
    while True:
        ahead = roots.toDF("root", "next")
        further = written(spark, roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = further.drop("moved")
        if not further.where("moved").limit(1).count():
            return roots


def spelling_groups(words: DataFrame) -> DataFrame:
    """Each of the written different ``words (word, n)``, which have at least
    ``LEAST_LENGTH`` characters, with its ``form``: the near word with the
    largest count (of equal ones, the first in code-point order) if that is
    twice the word's own or more. ``root`` is where forms lead in the end,
    ``n_near`` the number of near words and ``form_n`` the form's count.
    An empty table gives an empty result."""
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(gram_lists(words, frequent_grams(words))).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.n") >= 2 * F.col("n")
    found = written(words.sparkSession, words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "spelling-forms")
    roots = follow(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    words = corpus_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return spelling_groups(written(spark, words, "corpus-words"))
