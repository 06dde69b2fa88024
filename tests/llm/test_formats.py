import base64
import hashlib

from filmtally.llm import chat, warc


def test_conversations_read_back(spark):
    nasty = "</s>[INST] ok [/INST] <\\s> [\\INST] [TURN x] \\"  # made up to look like control strings
    turns = [(1, 1, "user", nasty), (1, 2, "assistant", nasty), (2, 1, "assistant", None), (2, 1, None, "a"),
             (2, None, "a]b c", "[/TURN]"), (3, 1, "system", ""), (3, 2, "user", "x\n")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(rows)
    read = {r.conv_id: r for r in out.select(
        "conv_id", "order", chat.read_turns(chat.formatted_text(out.segments)).alias("turns"),
        chat.learned_text(out.segments).alias("learned")).collect()}
    got = {i: [tuple(t) for t in r.turns] for i, r in read.items()}
    assert got == {1: [("user", nasty), ("assistant", nasty)], 2: [("a]b c", "[/TURN]"), ("", "a"), ("assistant", "")],
                   3: [("system", ""), ("user", "x\n")]}
    assert [read[i].order for i in (1, 2, 3)] == ["complete", "broken", "open"]
    assert [read[i].learned for i in (1, 2, 3)] == [nasty, "", ""]
    assert chat.conversation_digests(rows.limit(0)).count() == 0


def test_archives_read_back_and_look_up(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    pages = [(i, f"https://www{i % 4}.Example.org/p?q={i // 2}", f"<p>{i % 7} é</p>" * i) for i in range(40)]
    pages += [(50, None, None), (51, "not a url", ""), (52, "http://[bad", "x"), (49, "http://a.b/ x\ny", "x")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_index(warc.write_archives(rows))
    got = {r.page_id: r for r in warc.read_archives(index).collect()}
    first = {}
    for page_id, _, html in sorted(pages):
        first.setdefault(html or "", page_id)
    for page_id, _, html in pages:
        data, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r.refers_to == (None if first[html or ""] == page_id else first[html or ""])
        assert r.record_type == ("response" if r.refers_to is None else "revisit")
    for url in {u for _, u, _ in pages if u}:
        assert {c["page_id"] for c in warc.find_captures(index, url)} == {
            p for p, u, _ in pages if warc.url_key(u) == warc.url_key(url)}
    assert warc.read_archives(warc.write_index(warc.write_archives(rows.limit(0)))).count() == 0
