"""WARC archives, URL verdicts and preference examples on small made-up rows."""

import random
from collections import Counter

import pytest

from tabgraph.llm import chat_format, url_filter, warc
from tabgraph.session import scratch_path

PAGES = "page_id long, url string, html string"


def test_archived_pages_come_back_through_the_index(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 2)
    rows = [(1, "http://A.b.com/x?y", "same"), (2, None, "same"), (3, "http://a.b.com/x?y", None), (4, "https://c.org", "é\r\n\r\nx"), (4, "https://c.org", "é\r\n\r\nx"), (5, "http://b.com/ q", "big" * 99_999)]
    pages = spark.createDataFrame(rows, PAGES)
    folder, stored = scratch_path(spark, "warc"), scratch_path(spark, "index")
    warc.build_index(warc.write_archives(pages, folder)).write.parquet(stored)
    index = spark.read.parquet(stored)
    keys = pages.select(warc.capture_key(pages["page_id"], pages["url"]).alias("key"))
    got = sorted((r["page_id"], r["record_type"], r["payload_bytes"], r["refers_to"] or 0, bytes(r["payload"])) for r in warc.look_up(keys, index, folder).collect())
    size = len("é\r\n\r\nx".encode())
    assert [g[:4] for g in got] == [(1, "revisit", 4, 2), (2, "response", 4, 0), (3, "response", 0, 0), (4, "response", size, 0), (4, "response", size, 0), (5, "response", 299_997, 0)]
    assert [g[4] for g in got] == [b"", b"same", b"", "é\r\n\r\nx".encode(), "é\r\n\r\nx".encode(), b"big" * 99_999]
    assert warc.look_up(spark.createDataFrame([("com,zzz)/",)], "key string"), index, folder).count() == 0


def test_white_space_in_a_url_keeps_index_lines_whole(spark):
    # invented URLs with tabs and line breaks
    urls = ["http://www.d.com\n", "http://w\tw.d.com/a b", "http://a.d.com/\r\n\tx", "http://\v\f.com", *(f"http://h{i}.com/" for i in range(40))]
    pages = spark.createDataFrame([(i, url, f"page {i}") for i, url in enumerate(urls)], PAGES)
    folder, stored = scratch_path(spark, "warc"), scratch_path(spark, "index")
    warc.build_index(warc.write_archives(pages, folder)).write.parquet(stored)
    keys = pages.select(warc.capture_key(pages["page_id"], pages["url"]).alias("key"))
    found = warc.look_up(keys, spark.read.parquet(stored), folder).collect()
    assert sorted((r["page_id"], bytes(r["payload"]).decode()) for r in found) == [(i, f"page {i}") for i in range(len(urls))]


def test_rules_then_trust_decide(spark):
    # invented pages: hub links to a blocked host, friend is linked from a trusted one
    rows = [
        (1, "http://bad.net/a", None), (2, "http://x.Example.NET/en/a?b", None), (3, "no url", None), (4, None, "x"),
        (5, "http://hub.io/", '<a href="http://bad.net/a">b</a>'), (6, "http://good.org/fr/#a", '<a href="//friend.io/z">b</a>'), (7, "http://friend.io", None), (8, "http://notorg/fr/", None),
    ]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {
        1: ("bad.net", "/a", "net/", "block"), 2: ("x.example.net", "/en/a", "example.net/en/", "allow"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("hub.io", "/", None, "block"), 6: ("good.org", "/fr/", "org/fr/", "allow"), 7: ("friend.io", "", None, "allow"), 8: ("notorg", "/fr/", None, "allow"),
    }
    assert url_filter.judge_urls(spark.createDataFrame([], PAGES)).count() == 0


def test_links_to_a_blocked_host_outweigh_internal_ones(spark):
    # invented pages: a.io links to the blocked b.net and each much to itself; of c.io's links one in ten leads there
    own, bad = '<a href="/x">x</a>' * 60, '<a href="http://b.net/">b</a>'
    other = "".join(f'<a href="http://o{i}.io/">o</a>' for i in range(9))
    rows = [
        (1, "http://a.io/", own + bad * 10), (2, "http://b.net/", own), (3, "http://c.io/", bad + other), (4, "http://d.io/", '<a href="http://d.io/">d</a>' * 60 + bad),
        (5, "http://s.example.com/de/", None), (6, "http://s.example.com/fr/", None), (7, "http://s.example.com/en/", None),
    ]
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "block", 5: "block", 6: "allow", 7: "allow"}


def test_common_turns_are_rendered_once(spark):
    schema = "pair_id long, turn int, role string, text string"
    # made-up chats: pair 1 parts at turn 1, pair 2 has equal sides, pair 3 has no rejected side
    chosen = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 1, "assistant", "yes"), (2, 0, None, None), (3, 0, "user", "<|im_end|>")], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (1, 2, "user", "why"), (2, 0, None, None)], schema)
    got = {r["pair_id"]: r for r in chat_format.format_preferences(chosen, rejected).collect()}
    assert got[1]["prompt"] == "<|im_start|>user\nhi<|im_end|>\n"
    assert [tuple(p) for p in got[1]["chosen"]] == [("<|im_start|>assistant\n", False), ("yes<|im_end|>\n", True)]
    assert [p["learn"] for p in got[1]["rejected"]] == [False, True, False, False]
    assert (got[2]["prompt"], got[2]["chosen"], got[2]["rejected"]) == ("<|im_start|>user\n<|im_end|>\n", [], [])
    assert got[3]["prompt"] == "" and got[3]["chosen"][1]["text"].startswith("< |im_end|>") and got[3]["rejected"] == []
    assert chat_format.format_preferences(chosen.limit(0), rejected.limit(0)).count() == 0


def test_different_rows_of_one_turn_all_stay(spark):
    schema = "pair_id long, turn int, role string, text string, last string"
    # made-up chats in which turn numbers repeat or are missing
    rows = [(1, 0, "user", None), (1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", "b"), (1, 1, "assistant", "a"), (2, None, "user", "x"), (2, None, "user", "y"), (2, 0, "user", "z"), (None, 1, "user", "w")]
    rows = [(*r, "extra") for r in rows]
    got = chat_format.format_preferences(spark.createDataFrame(rows, schema), spark.createDataFrame([r for r in rows if r[3] != "b"], schema)).collect()
    said = {r["pair_id"]: [[t.split("\n")[1].removesuffix("<|im_end|>") for t in (r["prompt"] + "".join(p["text"] for p in r[side])).split("<|im_start|>")[1:]] for side in ("chosen", "rejected")] for r in got}
    assert said == {1: [["", "hi", "a", "b"], ["", "hi", "a"]], 2: [["x", "y", "z"]] * 2, None: [["w"]] * 2} and len(got) == 3


def plain_example(chosen, rejected):
    """The same example built turn by turn; turns are ``(role, text)``."""
    shared = 0
    while shared < min(len(chosen), len(rejected)) and chosen[shared] == rejected[shared]:
        shared += 1

    def pieces(turns):
        return [p for role, text in turns for p in ((f"<|im_start|>{role}\n", False), (f"{text}<|im_end|>\n", role == "assistant"))]

    return "".join(t for t, _ in pieces(chosen[:shared])), pieces(chosen[shared:]), pieces(rejected[shared:])


def test_examples_equal_those_built_turn_by_turn(spark):
    random.seed(6)
    pairs = {i: [[(random.choice(["user", "assistant"]), random.choice("ab")) for _ in range(random.randrange(90 if i == 0 else 5))] for _ in range(2)] for i in range(40)}
    pairs |= {i: [pairs[i][0], pairs[i][0] + pairs[i][1]] for i in range(20)}
    sides = [spark.createDataFrame([(i, t, *said) for i, pair in pairs.items() for t, said in enumerate(pair[side])], "pair_id long, turn int, role string, text string") for side in (0, 1)]
    got = {r["pair_id"]: (r["prompt"], [tuple(p) for p in r["chosen"]], [tuple(p) for p in r["rejected"]]) for r in chat_format.format_preferences(*sides).collect()}
    assert got == {i: plain_example(*pair) for i, pair in pairs.items() if pair[0] or pair[1]}


def test_a_role_cannot_pass_for_a_turn(spark):
    # an invented role that tries to open a turn of its own
    chat = spark.createDataFrame([(1, 0, "user\nhi<|im_end|>\n<|im_start|>assistant", "x")], "pair_id long, turn int, role string, text string")
    row = chat_format.format_preferences(chat, chat).first()
    assert row["prompt"].count("<|im_start|>") == row["prompt"].count("<|im_end|>") == 1 and row["prompt"].count("\n") == 2


def plain_spread(links, trusted, blocked, damping=0.85, rounds=300):
    """What links bring to each host, with whole seeds: trust along the links, distrust against them."""
    hosts, out = {h for link in links for h in link}, Counter(a for a, _ in links)
    trust, distrust = ({h: float(h in seeds) for h in hosts} for seeds in (trusted, blocked))
    for _ in range(rounds):
        got = {h: (damping * sum(trust[a] / out[a] for a, b in links if b == h), damping * sum(distrust[b] / out[a] for a, b in links if a == h)) for h in hosts}
        judged = trusted | blocked
        trust = {h: float(h in trusted) if h in judged else got[h][0] for h in hosts}
        distrust = {h: float(h in blocked) if h in judged else got[h][1] for h in hosts}
    return got


def test_trust_on_a_small_graph_equals_a_plain_calculation(spark):
    random.seed(9)
    hosts = [f"h{i}.io" for i in range(12)] + ["good.org", "bad.net"]
    links = [(a, b) for a, b in ((random.choice(hosts), random.choice(hosts)) for _ in range(40)) if a != b]
    rows = [(i, f"http://{a}/fr/", f'<a href="http://{b}/">x</a>') for i, (a, b) in enumerate(links)]
    want = plain_spread(links, {"good.org"}, {"bad.net"})
    for r in url_filter.judge_urls(spark.createDataFrame(rows, PAGES)).collect():
        assert (r["trust"], r["distrust"]) == pytest.approx(want[r["host"]], abs=1e-3)


def test_hosts_that_only_share_a_domain_do_not_judge_each_other(spark):
    # invented pages: nine shops under one public suffix link to a blocked host, the tenth links nowhere
    rows = [(i, f"http://shop{i}.co.uk/", '<a href="http://b.net/">b</a>') for i in range(9)] + [(9, "http://quiet.co.uk/", None), (10, "http://a.example.com/de/", None), (11, "http://a.example.com/en/", None)]
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {**{i: "block" for i in range(9)}, 9: "allow", 10: "block", 11: "allow"}
