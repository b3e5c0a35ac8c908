"""Page text and tool-call linking on small made-up pages and chats."""

from __future__ import annotations

import json

from spendlake.llm.html_text import extract_main_text
from spendlake.llm.tool_chats import link_tool_calls

# Invented pages: the cookie box and the imprint recur on every page of the host.
PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div>We use <b>things</b> here</div><div><h1>Title {n}</h1><p>First&nbsp;part &amp; more{n}<p>Second   part
of {n}<br>end</div><div class="user-comments"><p>Nice!</p></div><form>Mail <input></form><div>Imprint</div><footer>f</footer>"""
ARTICLE = "<div>menu</div><article><header><h1>H{n}</h1></header><p>Same words</p><div class=ad>Buy</div><p>Own {n}</p></article><p>below</p>"


def test_templates_and_asides_go(spark):
    pages = [(n, "https://a.example/x", PAGE.format(n=n)) for n in range(6)]
    pages += [(n, "http://b.example?q", ARTICLE.format(n=n)) for n in range(10, 15)]
    pages += [(20, None, None), (21, "http://c.example", ""), (22, "http://c.example", "plain &lt;text&gt; <a hr"), (23, "c", "<b>" * 3000 + "deep")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, host string")
    found = {r.page_id: r.text for r in extract_main_text(table).collect()}
    assert len(found) == len(pages)
    for n in range(6):
        assert found[n] == f"Title {n}\nFirst part & more{n}\nSecond part of {n} end"
    for n in range(10, 15):
        assert found[n] == f"H{n}\nSame words\nOwn {n}"
    assert [found[n] for n in (20, 21, 22, 23)] == ["", "", "plain <text>", "deep"]
    assert extract_main_text(table.limit(0)).count() == 0


def test_copies_of_a_page_are_no_template(spark):
    """Invented pages: three copies each of a plain page and of an article with a list."""
    plain, article = "<div><p>One</p><p>Two</p></div><div>Three</div>", "<article><p>Own</p><ul><li>First</li></ul></article>"
    pages = [(n, None, plain if n < 3 else article) for n in range(6)] + [(n, None, f"<p>Other {n}</p>") for n in range(6, 9)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert found == {n: "One\nTwo\nThree" if n < 3 else "Own\nFirst" if n < 6 else f"Other {n}" for n in range(9)}


def test_a_notice_on_few_pages_of_a_large_site_goes(spark):
    """Invented pages, of which one in ten holds the same notice."""
    pages = [(n, "d.example", f"<p>Own {n}</p>" + "<div>Closed on Monday</div>" * (n % 10 == 0)) for n in range(60)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert found == {n: f"Own {n}" for n in range(60)}


MESSAGES = "conv_id bigint, turn bigint, role string, text string, call_id string, tool string, arguments string, after_call_id string"


def test_calls_meet_their_results_in_order(spark):
    # An invented chat: call b stands before call a, whose result it uses; x and y wait for each other.
    rows = [
        (1, 0, "user", "hi", None, None, None, None),
        (1, 1, "tool_call", None, "b", "add", '{"y": 2, "x": 1}', "a"),
        (1, 2, "tool_call", None, "a", "add", '{"x": "1"}', None),
        (1, 3, "tool_result", "3", "b", None, None, None),
        (1, 4, "tool_result", "1", "a", None, None, None),
        (1, 5, "tool_result", "?", "lost", None, None, None),
        (1, 6, None, None, None, None, None, None),
        (2, 0, "tool_call", None, "x", "ping", "{}", "y"),
        (2, 1, "tool_call", None, "y", "other", "[1", "x"),
        (None, None, "tool_call", None, None, "ping", '{"z": null}', None),
    ]
    rows += [(3, 50 - k, "tool_call", None, f"c{k}", "ping", "{}", f"c{k - 1}" if k else None) for k in range(40)]
    schemas = [("add", "x", "integer", True), ("add", "y", "number", True), ("ping", None, None, None)]
    schemas = spark.createDataFrame(schemas, "tool string, name string, type string, required boolean")
    linked = link_tool_calls(spark.createDataFrame(rows, MESSAGES), schemas).cache()
    first = linked.filter("conv_id = 1").orderBy("ready_turn", "depth", "turn").collect()
    assert [r.call_id for r in first] == [None, "a", "b", "lost", None]
    assert first[2].json == '{"arguments":{"x":1,"y":2},"id":"b","result":"3","role":"tool_call","tool":"add"}'
    assert [first[k].problems for k in (1, 2, 3)] == [["missing y", "not integer: x"], [], ["result without call"]]
    waiting = {r.call_id: r.problems for r in linked.filter("conv_id = 2").collect()}
    assert waiting == {
        "x": ["no result", "calls wait for each other"],
        "y": ["unknown tool", "no result", "calls wait for each other"],
    }
    chain = linked.filter("conv_id = 3").orderBy("ready_turn", "depth").collect()
    assert [r.call_id for r in chain] == [f"c{k}" for k in range(40)]
    assert linked.filter("conv_id is null").first().problems == ["unexpected z", "no result"]
    assert link_tool_calls(spark.createDataFrame([], MESSAGES), schemas).count() == 0


def test_every_result_comes_back(spark):
    # Made-up results: three for one call, two of them equal, and others that name no call or no conversation.
    rows = [(1, 0, "tool_call", None, "a", "ping", "{}", None)]
    rows += [(1, turn, "tool_result", text, "a", None, None, None) for turn, text in ((1, "x"), (1, "x"), (2, None))]
    rows += [(1, turn, "tool_result", "y", None, None, None, None) for turn in (3, 3, 4)]
    rows += [(None, 5, "tool_result", text, "a", None, None, None) for text in "zw"]
    schemas = spark.createDataFrame([("ping", None, None, None)], "tool string, name string, type string, required boolean")
    linked = link_tool_calls(spark.createDataFrame(rows, MESSAGES), schemas).collect()
    assert [r.json for r in linked if r.role == "tool_call"] == ['{"arguments":{},"id":"a","result":"x","role":"tool_call","tool":"ping"}']
    unused = sorted((r.turn, r.problems[0], json.loads(r.json)["content"]) for r in linked if r.role == "tool_result")
    alone = "result without call"
    assert unused == [
        (1, "repeated result", "x"), (2, "repeated result", ""), (3, alone, "y"), (3, alone, "y"), (4, alone, "y"), (5, alone, "w"), (5, alone, "z"),
    ]


def test_no_argument_is_lost(spark):
    # Made-up arguments: whole numbers in several forms, then text that can't be written as JSON without a loss.
    whole = {"1.0": "1", "1e3": "1000.0", "123456789012345678901234567890": "123456789012345678901234567890"}
    texts = ['{"x":1,"x":2}', '{"x":1e400}', '{"x":' + "7" * 45 + "}", '{"x":1} {"x":2}', '{"x":NaN}', '{"x":1', "", 'say "hi" ' * 50_000]
    rows = [(1, k, "tool_call", None, f"c{k}", "add", a, None) for k, a in enumerate([f'{{"x":{n}}}' for n in whole] + texts)]
    rows += [(1, 90, "tool_call", None, "half", "add", '{"x":1.5}', None), (1, 91, "tool_call", None, "null", "add", None, None)]
    rows.append((1, 92, "tool_call", None, "long", "add", json.dumps({"x": 1, "note": '7"}e999{ \n' * 50_000}), None))
    schemas = spark.createDataFrame([("add", "x", "integer", True)], "tool string, name string, type string, required boolean")
    linked = {r.turn: r for r in link_tool_calls(spark.createDataFrame(rows, MESSAGES), schemas).collect()}
    for turn, number in enumerate(whole.values()):
        assert linked[turn].problems == ["no result"]
        assert linked[turn].json.startswith(f'{{"arguments":{{"x":{number}}},')
    for turn, text in enumerate(texts, len(whole)):
        assert linked[turn].problems[0] in ("ambiguous arguments", "arguments are not a JSON object")
        assert json.loads(linked[turn].json)["arguments"] == text
    assert linked[90].problems == ["not integer: x", "no result"]
    assert linked[91].problems == ["arguments are not a JSON object", "no result"]
    assert linked[92].problems == ["unexpected note", "no result"]
    assert json.loads(linked[92].json)["arguments"]["note"] == '7"}e999{ \n' * 50_000
