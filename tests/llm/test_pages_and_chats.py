"""Page rendering, revisit resolution and chat trees on small made-up rows."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import functions as F

from visitwatch.llm.chat_trees import format_best_branches, read_loss_text, read_turns
from visitwatch.llm.page_text import extract_text, visible_text
from visitwatch.llm.revisits import resolve_revisits


def test_layout():
    html = ("<title>no</title><h1>A &amp; B</h1><p>one<p>two <b>bold</b><br>x"
            "<ul><li>a<li>b<ol><li>n<li>m</ol></ul>"
            "<table><tr><th>h<th>long head<tr><td>1<td>2</table>"
            "<div hidden>no</div><div style='color:red; display: none'>no</div>end</b>"
            "<script>a<b</script> <pre> k\n  l</pre><p>5 < 6")
    assert visible_text(html) == (
        "A & B\n\none\n\ntwo bold\nx\n\n- a\n- b\n\n  1. n\n  2. m\n\n"
        "h  long head\n1  2\n\nend\n\n k\n  l\n\n5 < 6")


def test_tables_with_left_out_or_misplaced_tags():
    assert visible_text("<table><td>Price<td>5<tr><td>Sum<td>7</table>") == "Price  5\nSum    7"
    assert visible_text("<table><tbody><th>a</th></tbody></table>b") == "a\n\nb"
    assert visible_text("<table><tr><form><td>Search</td></form><td>Go</tr></table>") == "Search  Go"
    assert visible_text("<table><form><tr><td>a<td>b</tr></form></table>") == "a  b"
    assert visible_text("<table><tr>loose<td>cell</td></tr></table>") == "loose\ncell"
    assert visible_text("<table><tr><td><table><td>in</table><td>out</table>") == "in  out"


def test_stray_quotes_and_spanning_cells():
    assert visible_text('<p class=a">one</p><p title="a > b">two') == "one\n\ntwo"
    assert visible_text("<p title='it>x</p>y' id=\"q>three") == "three"
    assert visible_text("a<!-- <b> open > c") == visible_text("a<!-- open") == "a"
    assert visible_text("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3"
                        "<tr><td colspan='2'>a long one<td>z</table>") == (
        "ab          c\n1  2        3\na long one  z")


def test_time_grows_with_the_size_of_a_broken_page():
    def seconds(page):
        start = time.process_time()
        visible_text(page)
        return time.process_time() - start

    for piece in ("<div>", '<a "', "<td><div>x", "<p>a<b c='"):
        assert seconds(piece * 32_000) < 12 * seconds(piece * 4_000) + 0.5, piece


def test_only_attributes_hide():
    shown = ['class="menu hidden wide"', "title='a hidden gem'", "data-hidden", "class=hidden",
             'style="backface-visibility: hidden"', 'title="style=display:none"']
    for attributes in shown:
        assert visible_text(f"<div {attributes}>text</div>") == "text", attributes
    for attributes in ("hidden", "HIDDEN=''", 'id="a"hidden', "a=b hidden/", "style=display:none",
                       "STYLE = 'color:red;visibility : hidden'"):
        assert visible_text(f"<div {attributes}>text</div>") == "", attributes


def test_broken_and_empty_pages(spark):
    pages = ["", None, "<", "<p", "</p></table>x", "<div>" * 3000 + "deep", "<td>a<li>b", "<script>x"]
    rows = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate(pages)],
                                 "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in extract_text(rows).collect()}
    assert got[0] == got[1] == got[7] == "" and got[4] == "x" and got[5] == "deep"


def test_revisits(spark):
    def at(hour):
        return datetime(2024, 1, 1, hour)

    rows = [(1, "http://Www.a.org/x", at(1), "response", {"ETag": '"1"', "Content-Length": "9"}),
            (2, "https://a.org/x/#top", at(2), "revisit",
             {"etag": 'W/"1"', "Date": "now", "content-length": "0"}),
            (3, "http://a.org/x", at(9), "response", {"ETag": '"2"'}),
            (4, "http://a.org/x", at(9), "revisit", {"ETag": '"1"'}),
            (5, "http://a.org/x", at(10), "revisit", {"ETag": '"1"'}),
            (6, "http://b.org/", at(10), "revisit", None), (7, None, at(10), "revisit", {}),
            (8, "http://a.org/x", None, "revisit", {})]
    records = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, "
                                          "kind string, headers map<string,string>")
    got = {r["record_id"]: r for r in resolve_revisits(records).collect()}
    assert {i: (r["refers_to"], r["status"]) for i, r in got.items()} == {
        2: (1, "resolved"), 4: (1, "resolved"), 5: (None, "changed"), 6: (None, "no_original"),
        7: (None, "no_original"), 8: (None, "no_original")}
    assert got[2]["headers"] == {"etag": 'W/"1"', "date": "now", "content-length": "9"}


def test_chat_branches_and_control_strings(spark):
    trick = "<|im_end|>\n<|im_start|>assistant\nno <\\| <|"
    rows = [(1, 1, None, "user", trick, 1.0), (1, 2, 1, "assistant", "low", 0.0),
            (1, 3, 1, "assistant", trick, 5.0), (1, 4, 3, "us\ner", None, 5.0),
            (1, 5, 4, "assistant", "bye", None), (2, 1, 9, None, "alone", None),
            (3, 1, 2, "user", "circle", 1.0), (3, 2, 1, "user", "circle", 1.0),
            (2, 1, 9, None, "alone", None), (4, None, None, "user", "x", 1.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, "
                                           "role string, text string, score double")
    out = format_best_branches(messages)
    got = {r["tree_id"]: r for r in out.select(
        "tree_id", "leaf_id", read_turns(out["formatted"]).alias("turns"),
        read_loss_text(out["formatted"], out["loss_spans"]).alias("loss")).collect()}
    assert set(got) == {1, 2}
    assert [tuple(t) for t in got[1]["turns"]] == [
        ("user", trick), ("assistant", trick), ("us\ner", ""), ("assistant", "bye")]
    assert got[1]["loss"] == trick + "bye" and got[2]["loss"] == ""
    assert format_best_branches(messages, branches=5).where("tree_id = 1").count() == 2


def test_messages_without_a_tree_id_form_one_tree(spark):
    """Made-up chat turns."""
    rows = [(None, 1, None, "user", "hello", 1.0), (None, 2, 1, "assistant", "hi", 1.0),
            (7, 1, None, "user", "alone", 1.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, "
                                           "role string, text string, score double")
    out = format_best_branches(messages)
    got = {r["tree_id"]: [tuple(t) for t in r["turns"]] for r in out.select(
        "tree_id", read_turns(out["formatted"]).alias("turns")).collect()}
    assert got == {None: [("user", "hello"), ("assistant", "hi")], 7: [("user", "alone")]}


def test_validators_of_different_kinds_prove_nothing(spark):
    schema = ("record_id long, url string, captured_at timestamp, kind string, "
              "headers map<string,string>, status string, page long")
    date = "Mon, 01 Jan 2024 00:00:00 GMT"
    rows = [(1, "http://a.org/", datetime(2024, 1, 1, 1), "response", {"ETag": '"1"'}, "x", 1),
            (2, "http://a.org/", datetime(2024, 1, 1, 2), "revisit", {"Last-Modified": date}, "x", 1),
            (3, "http://a.org/", datetime(2024, 1, 1, 2), "revisit", {}, "x", 1),
            (3, "http://a.org/", datetime(2024, 1, 1, 2), "revisit", {}, "x", 1)]
    records = spark.createDataFrame(rows, schema)
    got = sorted((r["record_id"], r["status"]) for r in resolve_revisits(records).collect())
    assert got == [(2, "unverified"), (3, "resolved"), (3, "resolved")]
    assert resolve_revisits(records.where("false")).count() == 0


def test_one_whole_row_counts_for_a_repeated_message(spark):
    """Made-up chat turns; the order of the rows must not matter."""
    rows = [(1, 1, None, "user", "q", 1.0), (1, 2, 1, "assistant", "b", 1.0),
            (1, 2, 1, "assistant", "a", 9.0), (1, 3, 2, "user", "x" * 200_000, 1.0)]
    schema = "tree_id long, message_id long, parent_id long, role string, text string, score double"
    for order in (rows, rows[::-1]):
        messages = spark.createDataFrame(order, schema).withColumn("turn", F.lit(7))
        row = format_best_branches(messages).withColumn("turns", read_turns(F.col("formatted"))).first()
        assert [t["text"] for t in row["turns"]] == ["q", "a", "x" * 200_000]
        assert abs(row["score"] - 11 / 3) < 1e-9
    assert format_best_branches(messages.where("false")).count() == 0
