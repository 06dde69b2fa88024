"""Finds test items that leaked into documents, allowing for small edits.

An item may differ from its copy by a number of edits (its budget). It is
split into one piece more than that, so at least one piece survives unchanged.
One automaton finds all pieces in a text; around each find, Myers'
bit-parallel algorithm computes the item's edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: An item has one edit of budget for so many characters, which is also the least length of its pieces.
#: Shorter items are only found as whole words without edits.
CHARS_PER_EDIT = 20
#: Test items that one automaton holds; more are looked for block by block.
BLOCK_ITEMS = 20_000


def normalize(text: str | None) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join((text or "").lower().split())


def edit_budget(item: str) -> int:
    return max(0, len(item) // CHARS_PER_EDIT - 1)


def pieces(item: str) -> list[tuple[int, str]]:
    """Offset and text of the budget-plus-one pieces of a normalized item."""
    n = edit_budget(item) + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def closest(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of an item to any part of a text, and where the first such part ends.

    Myers' algorithm: the bits of two integers hold the differences between
    neighbouring cells of the distance table's current column."""
    m = len(item)
    full, top = (1 << m) - 1, 1 << (m - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    rising, falling, distance = full, 0, m
    best = (m, 0)
    for end, c in enumerate(text, 1):
        same = where.get(c, 0)
        diagonal = (((same & rising) + rising) ^ rising) | same | falling
        up = falling | ~(diagonal | rising) & full
        down = rising & diagonal
        distance += bool(up & top) - bool(down & top)
        if distance < best[0]:
            best = (distance, end)
        up, down = up << 1 & full, down << 1 & full
        rising, falling = down | ~(diagonal | up) & full, up & diagonal
    return best


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether a part of a text neither begins nor ends inside a word."""
    return not any(text[i - 1:i].isalnum() and text[i:i + 1].isalnum() for i in (start, end))


def _automaton(items: list[tuple[int, str]]):
    import ahocorasick

    found: dict[str, list[tuple[int, int]]] = {}
    for number, (_, item) in enumerate(items):
        for offset, piece in pieces(item):
            found.setdefault(piece, []).append((number, offset))
    automaton = ahocorasick.Automaton()
    for piece, places in found.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    return automaton


def matches(text: str, items: list[tuple[int, str]], automaton) -> list[tuple[int, int, int]]:
    """Item id, distance and end of the closest part of a normalized text, for
    each item within its budget."""
    starts: dict[int, set[int]] = {}
    for end, (size, places) in automaton.iter(text):
        for number, offset in places:
            starts.setdefault(number, set()).add(end + 1 - size - offset)
    found = []
    for number, begins in starts.items():
        item_id, item = items[number]
        if len(item) < CHARS_PER_EDIT:
            ends = [begin + len(item) for begin in begins if _whole_words(text, begin, begin + len(item))]
            found += [(item_id, 0, min(ends))] if ends else []
            continue
        budget, best = edit_budget(item), None
        for begin in sorted(begins):
            low = max(0, begin - budget)
            distance, end = closest(item, text[low:begin + len(item) + budget])
            if distance <= budget and (best is None or distance < best[1]):
                best = (item_id, distance, low + end)
        if best:
            found.append(best)
    return found


def leaked_items(docs: DataFrame, items: DataFrame, shortest: int = 1) -> DataFrame:
    """``doc_id, item_id, distance, end`` for each test item of ``items
    (item_id, text)`` found in a text of ``docs (doc_id, text)``.

    ``distance`` is the least number of edits and ``end`` where that copy ends
    in the normalized text. Items shorter than ``CHARS_PER_EDIT`` characters
    count only as whole words without edits, and those of fewer than
    ``shortest`` characters are not looked for; null texts hold no item.
    The items are the query set: each block of them is sent to all tasks,
    which read every document in full."""
    rows = items.select("item_id", "text").where(F.length(F.trim("text")) >= shortest)
    blocks = max(1, -(-rows.count() // BLOCK_ITEMS))
    found = []
    for block in range(blocks):
        chosen = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        texts = [(r.item_id, normalize(r.text)) for r in chosen]
        found.append(_search(docs, [(i, t) for i, t in texts if len(t) >= max(1, shortest)]))
    return reduce(DataFrame.union, found)


def _search(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        automaton = _automaton(items)
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for match in matches(normalize(text), items, automaton)] if items else []
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "end"])

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, item_id long, distance int, end long")


def without_leaks(docs: DataFrame, items: DataFrame, shortest: int = CHARS_PER_EDIT) -> DataFrame:
    """``docs`` without those that hold a test item of at least ``shortest``
    characters. Shorter ones could be anyone's words."""
    return docs.join(leaked_items(docs, items, shortest).select("doc_id").distinct(), "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its edit distance."""
    return leaked_items(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        spark.read.parquet(f"{data_dir}/benchmark.parquet"))
