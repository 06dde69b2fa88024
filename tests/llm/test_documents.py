import numpy as np

from pyspark.sql import functions as F

from filmtally.llm import decontamination, fingerprints, repeats, sharding, simhash, suffixes, toxicity


def test_suffix_array_and_prefixes():
    pick = np.random.default_rng(3)
    for _ in range(300):
        text = pick.integers(0, pick.choice([1, 2, 5]), pick.integers(0, 60)).astype(np.uint8)
        order = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffixes.suffix_array(text).tolist() == order
        shared = suffixes.common_prefixes(text, np.array(order, int), 9)
        for a, b in zip(order, order[1:]):
            same = next((k for k in range(9) if max(a, b) + k >= len(text) or text[a + k] != text[b + k]), 9)
            assert shared[b] == same


def removed(by_id, window=50):
    """What should stay of each text, found window by window."""
    first, kept = {}, {}
    for doc_id in sorted(by_id):
        data = by_id[doc_id].encode()
        for s in range(len(data) - window + 1):
            first.setdefault(data[s:s + window], doc_id)
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - window + 1):
            if first[data[s:s + window]] < doc_id:
                gone[s:s + window] = True
        kept[doc_id] = bytes(np.frombuffer(data, np.uint8)[~gone])
    return kept


def test_repeats_are_removed_byte_for_byte(docs, by_id, none):
    rows = repeats.remove_repeats(docs).collect()
    assert {r.document.doc_id: bytes(r.kept) for r in rows} == removed(by_id)
    assert all(r.n_bytes - sum(s.end - s.start for s in r.spans) == len(r.kept) for r in rows)
    cut = repeats.without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert repeats.remove_repeats(none).count() == 0


def test_strings_around_a_common_passage_are_spread(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 100)
    pick = np.random.default_rng(4)
    some = lambda: bytes(pick.integers(97, 123, 60, np.uint8)).decode()
    passage = some()[:56]
    by_id = {i: some() + passage + some() for i in range(1500)}
    by_id |= {i + 1500: "x" * i + by_id[i][30:150] for i in range(20)}
    docs = spark.createDataFrame(list(by_id.items()), "doc_id long, text string").repartition(4)
    assert {r.document.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == removed(by_id)
    parts = 8
    dealt = docs.withColumn("part", (F.col("doc_id") % parts).cast("int"))
    strings = repeats._shared_strings(dealt, repeats._shared_anchors(repeats._anchor_lists(dealt, parts, 50)), parts, 50)
    sizes = [r.size for r in strings.where("text is not null").groupBy("part").agg(F.sum(F.length("text")).alias("size")).collect()]
    assert len(sizes) == parts and max(sizes) < 2 * sum(sizes) / parts, sizes


def test_repeated_strings_need_little_disk(spark):
    pick = np.random.default_rng(8)
    words = ["".join(map(chr, pick.integers(97, 123, 6))) for _ in range(300)]
    texts = [" ".join(pick.choice(words, 2000)) for _ in range(10)]
    dealt = spark.createDataFrame([(i, i % 2, texts[i // 2]) for i in range(20)], "doc_id long, part int, text string")
    strings = repeats._shared_strings(dealt, repeats._shared_anchors(repeats._anchor_lists(dealt, 2, 50)), 2, 50)
    sent = sum(len(x) for row in strings.collect() for x in row if isinstance(x, (bytes, bytearray)))
    assert sent < 2.5 * 2 * sum(map(len, texts)), sent


def test_near_duplicate_groups_equal_all_pairs(docs, by_id, none):
    prints = {i: simhash.fingerprint(t) for i, t in by_id.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.near_duplicates(none).count() == 0


def test_close_fingerprints_in_chains_and_large_entries(spark, monkeypatch):
    chain = [0]
    for i in range(60):
        chain.append(chain[-1] ^ (1 << i) ^ (1 << (i + 1) % 64) ^ (1 << (i + 3) % 64))
    far = [0x5555555555555555 ^ (0xFF << 8 * i) for i in range(7)]
    values = np.array(sorted({*chain, *far}), np.uint64)
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    groups = simhash.connected_components(simhash.close_fingerprints(rows)).collect()
    assert len({r.component for r in groups}) == 1 and len(groups) == len(set(chain))
    keys, close = np.zeros(len(values), np.int64), simhash._close_pairs
    pairwise = {tuple(x) for x in zip(*map(np.ndarray.tolist, close(keys, values, 3)))}
    monkeypatch.setattr(simhash, "PAIRWISE", 2)
    assert {tuple(x) for x in zip(*map(np.ndarray.tolist, close(keys, values, 3)))} == pairwise


def test_leaked_items_with_edits(spark, docs, by_id, none):
    item = "The quick brown fox jumps over the lazy dog while seven wizards watch from the old stone bridge"
    edited = item.replace("quick", "quik").replace("stone", "stony")
    wrong = item.replace("fox", "cat").replace("dog", "cow").replace("seven", "eight").replace("old", "new")
    rows = spark.createDataFrame(
        [(1, f"a b {item.upper()} c"), (2, f"x  {edited}"), (3, wrong), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, None), (12, ""), (13, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.distance) for r in decontamination.leaked_items(rows, items).collect()}
    assert got == {(1, 10, 0), (2, 10, 2)}
    assert decontamination.without_leaks(rows, items).count() == 3
    assert decontamination.leaked_items(docs, items.limit(0)).count() == 0
    assert decontamination.leaked_items(none, items).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    rows = spark.createDataFrame([(1, "So: what is  Ohm's law? Ask."), (2, "somewhat is ohm's law?"), (3, "what was ohm's law?")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, "What is Ohm's law?"), (8, " ")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.leaked_items(rows, items).collect()] == [(1, 7, 0, 22)]
    assert decontamination.without_leaks(rows, items).count() == 3
    assert decontamination.without_leaks(rows, items, shortest=1).count() == 2


def test_documents_without_id_stay(spark):
    text = "one text of its own that is long enough to be cut where an earlier document holds it too"
    rows = [(None, text), (None, text), (2**60 + 1, text), (2**60 + 2, text + " and more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = simhash.without_near_duplicates(docs.where(F.col("text") == text))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 2**60 + 1]
    cut = {(r.doc_id, r.text) for r in repeats.without_repeats(docs).collect()}
    assert cut == {(None, text), (2**60 + 1, text), (2**60 + 2, " and more")}


def test_jump_shards(docs, by_id, none):
    def jump(key, shards):
        bucket, at = -1, 0
        while at < shards:
            bucket, key = at, (key * 2862933555777941757 + 1) % 2**64
            at = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
        return bucket

    rows = sharding.assign_shards(docs, 5).withColumn("more", sharding.jump_shard(F.col("doc_id"), 6)).collect()
    assert all((r.shard, r.more) == (jump(r.doc_id, 5), jump(r.doc_id, 6)) for r in rows)
    assert all(r.more in (r.shard, 5) for r in rows)
    slots = sorted((r.shard, r.slot) for r in rows)
    assert all(b == (a[0], a[1] + 1) or b[1] == 0 for a, b in zip(slots, slots[1:])) and len(rows) == len(by_id)
    assert sharding.assign_shards(none, 5).count() == 0
    clashing = docs.select("doc_id", F.lit("x").alias("shard"), F.lit("y").alias("slot"))
    again = sharding.assign_shards(clashing, 5)
    assert again.columns == ["doc_id", "shard", "slot"]
    assert {(r.doc_id, r.shard) for r in again.collect()} == {(r.doc_id, r.shard) for r in rows}


def test_fingerprints_add_up(spark, none):
    text = lambda *lines: "\n".join(lines)
    rows = spark.createDataFrame([
        (1, text("a", "b", "c", "d")), (2, text("d", "c", "b", "a")), (3, text("a", "b")), (4, text("c", "d")),
        (5, None), (6, ""), (7, text("x", "y", "z"))], "doc_id long, text string")
    prints = {r.doc_id: r for r in fingerprints.fingerprints(rows, ["doc_id"]).collect()}
    assert prints[1].lanes == prints[2].lanes != prints[3].lanes
    both = spark.createDataFrame([(prints[3].lanes, prints[4].lanes)], "a array<int>, b array<int>")
    added = both.select(fingerprints.add(F.col("a"), F.col("b")).alias("sum")).first()["sum"]
    assert added == prints[1].lanes
    assert prints[5].lanes == prints[6].lanes == [0] * fingerprints.LANES
    pairs = spark.createDataFrame(
        [(i, j, *prints[i][1:], *prints[j][1:]) for i, j in [(1, 2), (1, 3), (1, 7), (5, 6)]],
        "i int, j int, paragraphs long, lanes array<int>, b_paragraphs long, b_lanes array<int>")
    near = [r.near for r in pairs.orderBy("i", "j").select(fingerprints.likeness("", "b_").alias("near")).collect()]
    assert near[0] == near[3] == 1 and near[1] > near[2]
    assert fingerprints.fingerprints(none, ["doc_id"]).count() == 0


def test_likeness_of_repetitive_and_long_texts(spark):
    refrain = lambda times: "so it goes\n" * times
    lines = lambda name: "\n".join(f"{name} {i}" for i in range(50_000))
    rows = spark.createDataFrame(list(enumerate([refrain(1000), refrain(667) + lines("c")[:1800], lines("a"), lines("b")])), "doc_id long, text string")
    prints = fingerprints.fingerprints(rows, ["doc_id"]).cache()
    other = prints.select(*[F.col(c).alias(f"b_{c}") for c in prints.columns])
    pairs = prints.join(other, F.col("b_doc_id") == F.col("doc_id") + 1).where("doc_id in (0, 2)").orderBy("doc_id")
    same, unlike = [r.near for r in pairs.select(fingerprints.likeness("", "b_").alias("near")).collect()]
    assert abs(same - 0.92) < 0.05 and unlike < 0.3, (same, unlike)
    digits = [r.text for r in prints.select(fingerprints.as_text(F.col("paragraphs"), F.col("lanes")).alias("text")).collect()]
    assert {len(d) for d in digits} == {16 + 8 * fingerprints.LANES}


def test_toxicity_grammar_and_learning(spark, docs, none):
    symbols = toxicity._Symbols({})
    weight = lambda text: toxicity.clause_features(text, symbols)[0]
    assert weight("you are an idiot") > weight("an idiot") > weight("he is not an idiot") > 0
    assert weight("an idiot") > weight("somebody said idiot") > 0 == weight("a fine day") == weight(None)
    # Insults and threats of several harmless words, made up for the test.
    assert weight("what a waste of space") > 0 == weight("a waste of time in space") == weight("we will burn the wood")
    assert weight("I will bury you") > weight("I will not bury you") > weight("he said I will not bury you") > 0
    assert weight("I will kill you") > weight("you kill") > weight("kill") > 0
    # Learned forms of a listed threat are still threats, which count little without a target.
    learned = toxicity._Symbols({"kill*": 5.0, "umbringen": 5.0, "zorg*": 5.0})
    assert [learned[w][0] for w in ("killing", "umbringen", "zorgling")] == ["threat", "threat", "insult"]
    alone, aimed = (toxicity.clause_features(text, learned)[0] for text in ("killing time", "killing them, killing you"))
    assert alone < 1 < aimed
    # Made-up insults that only the labels give away.
    rows = [(i, f"the {'zorgling' if i % 5 == 0 else 'garden'} number {i} stands here", int(i % 5 == 0)) for i in range(200)]
    made = spark.createDataFrame([*rows, (200, None, 1), (201, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_to_labels(made.select("doc_id", "text"), made.select("doc_id", "toxic"))
    scores = {r.doc_id: r.toxicity for r in toxicity.score(made, model).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == bool(toxic) for i, _, toxic in rows)
    assert scores[200] < toxicity.THRESHOLD and toxicity.without_toxic(made, model).count() == 162
    assert toxicity.score(none, toxicity.fit_to_labels(none, made)).count() == 0
    assert toxicity.score(docs, model).count() == docs.count()
