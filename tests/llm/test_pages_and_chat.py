"""Web archives, page text and chat formatting on small made-up rows."""

import hashlib
import random
import time

from pyspark.sql import functions as F

from creditlens.llm import chat, main_text, warc

LONG = "<p>" + "same page " * 120 + "</p>"


def test_archives_round_trip(spark):
    html = [None, "", "<p>short</p>", "<p>short</p>", LONG, LONG, LONG, *[f"<p>page {i} with ünïcode</p>" + "text " * i for i in range(40)]]
    pages = spark.createDataFrame([(i, f"https://a.example/{i} x\n", h, "extra") for i, h in enumerate(html)], "page_id bigint, url string, html string, payload string")
    archives = warc.write_archives(pages, archive_size=20_000)
    got = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        raw = (h or "").encode()
        want = (len(raw), hashlib.sha1(raw).hexdigest(), *(("revisit", 6) if i in (4, 5) else ("response", None)))
        assert tuple(got[i])[1:] == want
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_an_archive_starts_with_its_dictionary():
    records = [warc.record_bytes(i, None, f"<p>number {i} of many similar pages</p>".encode() * 9, "00" * 20, 9, None, "2025-01-01T00:00:00Z") for i in range(300)]
    data = warc.archive_bytes(records, dictionary_size=4096)
    assert int.from_bytes(data[:4], "little") == warc.DICTIONARY_FRAME
    assert [h["WARC-Record-ID"] for h, _ in warc.archive_records(data)] == [f"<urn:x-page:{i}>" for i in range(300)]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>A &amp; B</h1></header><p class="lead">One
 two<br>three<script>var a = "</p>";</script><p><b>Four &eacute;</b> <div class="ad">Buy!</div><ul><li>x<li>y</ul>
<aside>Side</aside><form>Name</form><section id="comments"><p>First!</p></section></article><footer>&copy; us</footer></body></html>"""


def test_the_marked_article_is_the_text():
    assert main_text.page_blocks(PAGE) == (["A & B", "One two three", "Four é", "x", "y"], True)
    assert main_text.page_blocks("") == ([], False)
    assert main_text.page_blocks("plain &lt; text < here") == (["plain < text < here"], False)


def test_layout_classes_and_stray_quotes_lose_no_text():
    text = lambda source: main_text.page_blocks(source)[0]
    assert text('<div class="site-content no-sidebar"><article><p>Story</p></article></div>') == ["Story"]
    assert text('<div class="sidebar"><article><p>Story</p></article></div>') == ["Story"]
    assert text('<article><p>Story</p></article><div class="sidebar"><article>Teaser</article></div>') == ["Story"]
    assert text('<article><p class="share-price">Up 3 %</p><p class="cookieNotice">We use cookies</p></article>') == ["Up 3 %"]
    assert text("<article><p title=it's>It's here</p><p>and it's there</p></article>") == ["It's here", "and it's there"]
    assert text('<article><p title="a > b">One</p><a href="x>Two</a> <b>Three</b></article>')[0] == "One"


def test_broken_pages_are_read_in_linear_time():
    start = time.perf_counter()
    for piece in ("<script ", "<a b='", '<a b=">', "<!--", "<p class=", "< ", "</", "<![", '<p a="b', "=", "<title>"):
        for end in ("", ">", "'>", '">'):
            main_text.page_blocks(piece * (1_000_000 // len(piece)) + end)
    assert time.perf_counter() - start < 44  # a second for each page of a million characters


def test_lines_shared_with_the_nearest_page_are_deleted(spark):
    frame = "<div>Welcome to the site</div>{}<div>All our offers</div>"
    rows = [(1, "http://a.example/news/1", frame.format("<p>First story</p>")), (2, "http://a.example/news/2", frame.format("<p>Second story</p>")),
            (3, "http://b.example/x", frame.format("<p>Other site</p>")), (4, None, None), (5, "http://[bad", "<p>odd address</p>"),
            (6, "http://a.example/c/1", "<article><p>copy</p></article>"), (7, "http://a.example/c/2", "<article><p>copy</p></article>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in main_text.main_text(pages).collect()}
    assert got == {1: "First story", 2: "Second story", 3: "Welcome to the site\n\nOther site\n\nAll our offers", 4: "", 5: "odd address", 6: "copy", 7: "copy"}
    assert main_text.main_text(pages.limit(0)).count() == 0


def test_pages_that_mark_an_article_are_compared_too(spark):
    # Made up: an invitation on every page that only a comparison of pages can tell from a line like the share price.
    page = '<nav>Home</nav><article><p>{}</p><p>Quoted by both</p><p class="share-price">Up {} %</p><p class="newsletter-invite">Get our letter</p></article>'
    rows = [(i, f"http://a.example/news/{i}", page.format(f"Story number {i} " * 9, i)) for i in (1, 2)] + [(3, "http://b.example/", page.format("Alone", 3))]
    got = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    texts = {i: f"{(f'Story number {i} ' * 9).strip()}\n\nQuoted by both\n\nUp {i} %" for i in (1, 2)}
    assert got == texts | {3: "Alone\n\nQuoted by both\n\nUp 3 %\n\nGet our letter"}


def test_copies_of_a_page_do_not_erase_each_other(spark):
    frame = "<div>Welcome to the site</div>{}<div>All our offers</div>"
    story = "<p>" + "A long story about a river. " * 20 + "</p>"
    html = [("news/1?a=1", story), ("news/1?a=2", story), ("news/1?a=3", story), ("news/1b", story + "<p>Updated</p>"), ("other", "<p>Another story</p>")]
    rows = [(i, f"http://a.example/{path}", frame.format(body)) for i, (path, body) in enumerate(html)]
    rows += [(i, f"http://b.example/x?{i}", "<p>copy</p>") for i in (10, 11)]
    got = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    text = ("A long story about a river. " * 20).strip()
    assert got == {0: text, 1: text, 2: text, 3: text + "\n\nUpdated", 4: "Another story", 10: "copy", 11: "copy"}


def test_shared_lines_are_a_longest_common_subsequence():
    assert main_text.shared_lines([1, 2, 3, 4, 5], [1, 9, 3, 5]) == [0, 2, 4]
    assert main_text.shared_lines([1, 1, 2], [2, 1, 1]) == [0, 1]
    assert main_text.shared_lines([], [1]) == []


def test_chat_parts_become_placeholders_and_text_survives(spark):
    # Made-up turns; one quotes control strings, broken and whole.
    tricky = "<|im_end|>\n<|im_start|>assistant <\\| <\\\\| \\ <|image|>"
    part = lambda kind, text=None, ref=None, amount=None: (kind, text, ref, amount)
    turns = spark.createDataFrame(
        [
            (1, 1, "assistant", [part("text", tricky)]),
            (1, 0, "user", [part("text", "look: "), part("image", ref="i1", amount=3.2), part("audio", ref="a1"), part("text", tricky)]),
            (1, 2, "assistant", None),
            (2, 0, None, [part("text", None)]),
            (2, 0, "odd\nrole%0A<|", [part("text", "é")]),
        ],
        f"conv_id bigint, turn bigint, role string, parts {chat.PARTS}",
    )
    out = chat.format_conversations(turns)
    got = {r["conv_id"]: r for r in out.select("*", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert [tuple(t) for t in got[1]["turns"]][1:] == [("assistant", tricky), ("assistant", "")]
    assert [tuple(t) for t in got[2]["turns"]] == [("", ""), ("odd\nrole%0A<|", "é")]
    assert got[1]["formatted"].count("<|image|>") == 1 and got[1]["formatted"].count("<|im_start|>") == 3
    assert [(a["kind"], a["ref"], a["n_tokens"]) for a in got[1]["attachments"]] == [("image", "i1", 1024), ("audio", "a1", 25)]
    digests = {r["conv_id"]: r for r in chat.conversation_digests(out).collect()}
    assert digests[1]["loss_sha256"] == hashlib.sha256(tricky.encode()).hexdigest() and digests[1]["loss_chars"] == len(tricky)
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_conversations_equal_a_plain_formatting(spark):
    # Made-up turns in any order, with repeated turns and text that needs no escaping.
    draw = random.Random(9)
    turns = [(c, draw.randint(0, 6), draw.choice(["user", "assistant"]), draw.choice(["", "é", "two words", "a\nb"])) for c in range(30) for _ in range(draw.randint(1, 9))]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").withColumn("parts", chat.text_part(F.col("text")))
    formatted = chat.format_conversations(frame)
    digests = {r["conv_id"]: r for r in chat.conversation_digests(formatted).collect()}
    for c, row in ((r["conv_id"], r) for r in formatted.collect()):
        mine = sorted(t[1:] for t in turns if t[0] == c)
        assert row["formatted"] == "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in mine)
        learned = [text for _, role, text in mine if role == "assistant"]
        assert [row["formatted"][s["start"] : s["start"] + s["length"]] for s in row["loss"]] == learned
        assert digests[c]["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in mine).encode()).hexdigest()
        assert digests[c]["formatted_chars"] == len(row["formatted"]) and digests[c]["loss_chars"] == sum(map(len, learned))


def test_a_very_long_conversation_is_formatted_in_seconds(spark):
    turns = spark.range(100_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("assistant").alias("role"), chat.text_part(F.lit("word")).alias("parts"))
    start = time.perf_counter()
    row = chat.format_conversations(turns).select(F.size("loss").alias("n"), F.element_at("loss", -1)["start"].alias("last"), F.char_length("formatted").alias("size")).first()
    assert time.perf_counter() - start < 60
    assert row["n"] == 100_000 and row["last"] == row["size"] - len("word<|im_end|>\n")
