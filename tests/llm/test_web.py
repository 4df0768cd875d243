"""Page text on made-up pages, and archives as an exact round trip."""

import gzip
import hashlib
import time

import numpy as np
import pytest

from telcomart.llm import pages, web_archive
from telcomart.session import checkpoint_dir
from tests.llm.texts import prose

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><!-- x --><div class="ad">Buy</div><div class="cookie-notice">OK?</div>
<article><h1>Fish &amp; chips</h1><p>One  <b>bold</b>
word.<p>Two<br>lines<form><input>Mail</form><aside>More</aside><section class="comments"><p>First!</p></section>
<ul><li>a</li><li>b</li></ul></article><footer>&copy; us</footer></body></html>"""


def rows_of(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_marked_article(spark):
    checkpoint_dir(spark)
    found = pages.main_text(rows_of(spark, [(1, "http://a.example/1", PAGE), (2, None, None), (3, "x", ""), (None, "y", PAGE[:700])]))
    got = {r.page_id: (r.text, r.n_chars) for r in found.collect()}
    text = "Fish & chips\nOne bold word.\nTwo lines\na\nb"
    assert got[1] == (text, len(text)) and got[2] == got[3] == ("", 0) and got[None][0].startswith("Fish")


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<html><head><title>T</title><meta name=a><body><article><p>One<p>Two</article>", ["One", "Two"]),
        ("<head><title>T</title><link href=a><article>One</article>", ["One"]),
        ("<head><noscript><img src=a></noscript><title>T</title></head><p>One", ["One"]),
        ("<head><title>T</title>One <b>two</b>", ["One two"]),
        ('<article><p class="notice">No<p>One<p class="ad">No<div>Two</div></article>', ["One", "Two"]),
        ('<article><ul><li class="share">No<ul><li>No</ul>No<li>One</ul>Two</article>', ["One", "Two"]),
        ('<article><dl><dt class="ad">No<dd>One<dd class="ad">No<dt>Two</dl></article>', ["One", "Two"]),
        ('<table><tr class="ad"><td>No<tr><td class="ad">No<td>One<tbody><tr><td>Two</table>', ["One", "Two"]),
        ('<table><tr><td class="ad"><table><tr><td>No<td>No</table>No<td>One</table>', ["One"]),
        ('<table><tr class="ad"><td>No<tbody><tr><td>One</table>', ["One"]),
        ('<datalist><option class="ad">No<option>One</datalist>', ["One"]),
    ],
)
def test_end_tags_left_out(html, blocks):
    assert pages.page_blocks(html) == blocks


@pytest.mark.parametrize("name", "user-comments top-menu site-footer adBox page_header cookie-notice-2 ad-slot-banner menu".split())
def test_names_of_what_surrounds_an_article(name):
    assert pages.page_blocks(f"<article><div class='x {name}'>No</div><p id=a>One</article>") == ["One"]


@pytest.mark.parametrize(
    "name", "commentary has-sidebar no-ads article-header entry-header adapter header-image shared-story download menus-of-france".split()
)
def test_names_that_only_look_alike(name):
    assert pages.page_blocks(f"<article><div class='{name}'>One</div></article>") == ["One"]


@pytest.mark.parametrize("tag", ["div", "b", "p", "li", "table", "ul><li", "x", "form"])
def test_very_many_open_elements(tag):
    start = time.monotonic()
    found = pages.page_blocks(f"<p>One</p>{f'<{tag}>' * 100_000}Two{'</i></p></b>' * 10_000}")
    assert found[0] == "One" and time.monotonic() - start < 30


def test_shared_stretches_of_a_host_go(spark):
    checkpoint_dir(spark)
    banner = prose(50, 12)
    page = lambda k: f"<body><p>{banner}</p><p>{prose(k, 30)}</p></body>"
    rows = [(k, "http://one.example/%d" % k, page(k)) for k in range(4)] + [(9, "http://two.example/", page(9))]
    got = {r.page_id: r.text for r in pages.main_text(rows_of(spark, rows)).collect()}
    assert got == {**{k: prose(k, 30) for k in range(4)}, 9: f"{banner}\n{prose(9, 30)}"}


def test_articles_keep_what_they_share(spark):
    checkpoint_dir(spark)
    article, banner, phrase, quote = [prose(60, 40), prose(61, 25)], prose(62, 12), prose(63, 10), prose(64, 15)
    want = {("same", k): article for k in range(3)}
    want |= {("around", k): [prose(70 + k, 9), *article, prose(80 + k, 9)] for k in range(4)}
    large = {("large", k): [prose(100 + k, 30), phrase, prose(200 + k, 30)] for k in range(20)}
    want |= {(host, k): [*blocks, *[quote] * (k < 4)] for (host, k), blocks in large.items()}
    rows = []
    for n, ((host, k), blocks) in enumerate(want.items()):
        shown = [banner, *blocks] if host == "large" else blocks
        rows.append((n, f"http://{host}.example/{k}", "<body>" + "".join(f"<p>{b}" for b in shown)))
    got = {r.url: r.text for r in pages.main_text(rows_of(spark, rows)).collect()}
    assert got == {f"http://{host}.example/{k}": "\n".join(blocks) for (host, k), blocks in want.items()}


def test_marked_articles_are_compared_with_the_host(spark):
    """Teasers that pages of a host repeat go, though they are marked as articles."""
    checkpoint_dir(spark)
    teaser, quote = prose(50, 12), prose(51, 12)
    page = lambda k: f"<article><p>{prose(k, 30)}<p>{quote}</article><article>{teaser}</article>"
    rows = [(k, f"http://one.example/{k}", page(k)) for k in range(4)] + [(9, None, page(9))]
    rows += [(k, f"http://two.example/{k}", f"<article>{teaser}</article>") for k in range(10, 14)]
    got = {r.page_id: r.text for r in pages.main_text(rows_of(spark, rows)).collect()}
    want = {k: f"{prose(k, 30)}\n{quote}" for k in range(4)}
    assert got == {**want, 9: f"{prose(9, 30)}\n{quote}\n{teaser}", **dict.fromkeys(range(10, 14), teaser)}


def test_suffix_order():
    words = [int(c) for c in "3141592653589793141592314159"]
    for depth in (1, 2, 3, 8):
        starts = [tuple(words[k : k + depth]) for k in range(len(words))]
        order = sorted(set(starts))
        assert pages._suffix_ranks(np.array(words), depth).tolist() == [order.index(s) for s in starts]


def test_hosts_of_several_groups(spark, monkeypatch):
    checkpoint_dir(spark)
    monkeypatch.setattr(pages, "GROUP_PAGES", 20)
    banner = prose(50, 12)
    rows = [(k, f"http://one.example/{k}", f"<p>{banner}</p><p>{prose(k, 30)}</p>") for k in range(100, 160)]
    got = {r.page_id: r.text for r in pages.main_text(rows_of(spark, rows)).collect()}
    assert got == {k: prose(k, 30) for k in range(100, 160)}


def test_archive_round_trip(spark, scratch_dir):
    checkpoint_dir(spark)
    long = "é\r\n\r\nWARC/1.1 " * 100
    html = {1: long, 2: long, 3: None, 4: "", 5: "short", 6: "short", 7: long, 8: long + "\n"}
    rows = rows_of(spark, [(k, f"http://a.example/{k}", v) for k, v in html.items()])
    web_archive.write_archive(rows, f"{scratch_dir}/archive", captures_per_file=3)
    captures = web_archive.assemble_captures(web_archive.read_records(spark, f"{scratch_dir}/archive"))
    assert captures.where("request IS NULL OR response IS NULL OR metadata IS NULL").count() == 0
    got = {r.page_id: tuple(r[1:]) for r in web_archive.capture_payloads(captures).collect()}
    for k, v in html.items():
        payload = (v or "").encode()
        kind = ("revisit", 7) if k in (1, 2) else ("response", None)
        assert got[k] == (len(payload), hashlib.sha1(payload).hexdigest(), *kind)
    assert len(got) == len(html)


def test_records_in_members_of_their_own():
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    content = b"".join(gzip.compress(record % k) for k in range(3))
    assert [r["record_id"] for r in web_archive.parse_records(content)] == [f"<urn:x:{k}>" for k in range(3)]
