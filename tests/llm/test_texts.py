"""Rules, fingerprints, page text and archives against brute force and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.llm import html_text, rules, spotsigs, warc
from tests.llm import helpers


def test_rule_statistics(spark):
    rng = random.Random(3)
    texts = helpers.ODD_TEXTS + [" ".join(rng.choices("ab", k=60)) for _ in range(5)] + ["# a | b\n# a | b\nc"]
    for r in rules.apply_rules(helpers.documents(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = helpers.WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if helpers.WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_rule_order_does_not_change_verdicts(spark, monkeypatch):
    docs = helpers.odd_documents(spark)
    verdicts = []
    for order in (sorted(rules.RULES), sorted(rules.RULES, reverse=True)):
        monkeypatch.setattr(rules, "rule_order", lambda docs, rules, order=order: order)
        verdicts.append(Counter(map(tuple, rules.apply_rules(docs).collect())))
    assert verdicts[0] == verdicts[1]
    assert rules.apply_rules(docs.limit(0)).count() == 0


def test_edited_texts_and_fingerprints(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["the", "of", "cat", "dog", "sees", "tree", "house"], k=rng.randint(1, 60)))
             for _ in range(20)] + helpers.ODD_TEXTS
    rows = {r.doc_id: r for r in spotsigs.fingerprint_edits(helpers.documents(spark, texts)).collect()}
    for i, r in rows.items():
        text, after = texts[i] or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_next == (1.0 if r.fingerprint == rows[i - 1 if i else len(texts) - 1].fingerprint
                               else pytest.approx(r.near_next)) and 0 <= r.near_edited <= 1
    docs = helpers.odd_documents(spark)
    assert spotsigs.fingerprint_edits(docs).count() == docs.count()
    assert spotsigs.fingerprint_edits(docs.limit(0)).count() == 0


def test_fingerprints_see_stretches_without_common_words(spark):
    rng = random.Random(7)
    plain, other = helpers.prose(rng, 40), helpers.prose(rng, 38)
    late = plain[:30] + ["changed"] + plain[31:]
    texts = [plain, plain[:2] + other, late, ["the", "cat", "and", *plain], ["the", "cat", "and", *late], plain[:3],
             plain[:2] + ["changed"]]
    docs = helpers.documents(spark, [" ".join(words) for words in texts])
    found = {r.doc_id: set(r.found) for r in docs.select("doc_id", spotsigs.signatures(F.col("text")).alias("found"))
             .collect()}
    assert len(found[0] & found[1]) == 1
    for one, changed in ((0, 2), (3, 4)):
        assert len(found[one] - found[changed]) == len(found[changed] - found[one]) == 3
    assert found[5] != found[6]


PAGE = "page_id long, url string, html string, text string, key int"


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT", 1000)
    bodies = [None, "", "WARC/1.1\r\n\r\n" * 300, "same", "same", "é" * 5000, "\r\n\r\n"]
    rows = [(i, f"http://h/{i} x", b, "t", 1) for i, b in enumerate(bodies)] + [(None, None, "same", None, None)]
    pages = spark.createDataFrame(rows, PAGE)
    warc.write_pages(pages, F.col("html").cast("binary"), f"{tmp_path}/a")
    found = sorted(warc.read_archives(spark, f"{tmp_path}/a").collect(), key=lambda r: r.record_id)
    assert len(found) == len(rows)
    for i, body in enumerate(bodies):
        data = (body or "").encode()
        (r,) = [r for r in found if r.record_id.startswith(f"<urn:page:{i}:")]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r.record_type == ("revisit" if i in (0, 3) else "response")
        assert r.payload == (None if i in (0, 3) else data)
        assert r.refers_to == {0: "<urn:page:1>", 3: "<urn:page:4>"}.get(i)


def test_page_text_without_and_with_an_article(spark):
    menu = "<div>Home of all news</div><div>Contact</div>"
    rows = [
        (1, "http://h/a/1", f"<body>{menu}<div>First&nbsp;  story <b>bo</b>ld</div><footer>f</footer>", "x", 1),
        (2, "http://h/a/2", f"<body>{menu}<div>Second story</div><!-- c --><script>'<p>'</script>", "x", 1),
        (3, "http://other/a/2", "<nav>n</nav><article><h1>T &amp; t</h1><p>One<p>Two<br>three"
                                "<div class='user-comments'><p>Nice!</div></article><p>after", "x", 1),
        (4, None, None, None, None), (None, "no url", "", None, None), (5, "http://h/b", "plain < text", "x", 1)]
    pages = spark.createDataFrame(rows, PAGE)
    found = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    assert found == {1: "First story bold", 2: "Second story", 3: "T & t\nOne\nTwo three", 4: "", None: "",
                     5: "plain < text"}
    assert html_text.main_text(pages.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    menu = "<div>Home of all news</div><div>Contact</div>"
    first, second = (f"<body>{menu}<div>{story} story</div>" for story in ("First", "Second"))
    rows = [(1, "http://h/a/1", first, "x", 1), (2, "http://h/a/1", first, "x", 1), (3, "http://h/a/2", first, "x", 1),
            (4, "http://h/a/3", second, "x", 1), (5, "http://h/a/4", first, "x", 1), (6, "http://g/1", first, "x", 1),
            (7, "http://g/2", first, "x", 1)]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, PAGE)).collect()}
    alone = "Home of all news\nContact\nFirst story"
    assert found == dict.fromkeys((1, 2, 3, 5), "First story") | {4: "Second story", 6: alone, 7: alone}


@pytest.mark.parametrize("page, text", [
    ('<div class="content no-sidebar"><article><p>Story</article></div>', "Story"),
    ('<div class="has-nav has-comments">Story<div class="main-nav">Menu</div></div>', "Story"),
    ('<div class="share"><div id="related"><article><p>Long story</article></div>x</div><div>End</div>', "Long story"),
    ('<div class="related"><main><p>S</main><div class="comments"><article>Nice</article></div></div><div>End</div>', "S"),
    ('<div>The whole story</div><div class="related-posts"><article>Other</article></div>', "The whole story"),
    ('<div>Story</div><aside><article>Another long story</article></aside><div class="top-ad">Buy</div>', "Story"),
])
def test_wrappers_named_after_what_they_hold(page, text):
    assert "\n".join(line for line, _ in html_text.text_lines(page)) == text


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(200):
        a, b = (rng.choices("abcd", k=rng.randint(0, 9)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = html_text.shared_lines(a, b)
        rest = iter(b)
        assert len(found) == best[-1][-1] and all(a[i] in rest for i in found) and found == sorted(set(found))


def test_unclosed_tags_take_time_in_proportion():
    started = time.process_time()
    page = "<p>Story</p>" + "<a " * 300_000
    assert [line for line, _ in html_text.text_lines(page)] == ["Story", ("<a " * 300_000).strip()]
    assert html_text.text_lines("<p>a &amp; b <!-- never closed <b") == html_text.text_lines("<p>a &amp; b")
    assert time.process_time() - started < 10
