"""Main text of made-up web pages, and of the given ones against a plain pattern."""

import html
import re

import pytest

from featureworks.llm import page_text

SCHEMA = "page_id long, url string, html string, text string, host string"


def text_of(page):
    return [b["text"] for b in page_text.PageReader(page).article()]


@pytest.mark.parametrize("page, want", [
    ("", []),
    ("just text", ["just text"]),
    ("<p>a  b\n c<p>d &amp;&lt;&eacute;&#33;&nbsp;e", ["a b c", "d &<é! e"]),
    ("<p><b>bold<br><p>next</b> one", ["bold", "next one"]),
    ("x<script>var t='</p><p>no';</script>y<style>p{}</style><!-- <p>no -->", ["xy"]),
    ("<nav><li>menu</nav><header>site</header><article><header><h1>Title</h1></header><p>Text<aside>side</aside>more"
     "<div class='post-comments'>no</div></article><p>outside<footer>foot</footer>", ["Title", "Text", "more"]),
    ("<main><h1>T</h1><article>a</article></main><article>teaser</article>", ["T", "a"]),
    ("<div class=post-header><h1>T</h1></div><div class='no-sidebar wide'>text</div><div id=sideBar>side</div>"
     "<div role=search>find</div><section class='cookie-notice'>ok?</section><p>end", ["T", "text", "end"]),
    ("<table><tr><td>a<td>b<tr><td>c</table><ul><li>x<li>y<ul><li>z</ul></ul>", ["a b", "c", "x", "y", "z"]),
    ("<form>f<input value=1><button>b</button></form><select><option>o</select>t<article class=comment>no</article>", ["t"]),
    ("<p title='a > b'>t</p></div></p>u<", ["t", "u<"]),
    ("<div>" * 3000 + "deep", ["deep"]),
])
def test_blocks(page, want):
    assert text_of(page) == want


def site(pages, host="a.example"):
    """Made-up pages of one site whose template shows in no element or class name."""
    for i in range(pages):
        yield (i, f"http://{host}/{i}", f"<h1>Our site</h1><div class=k1>Read us every day.<p>All rights</p></div><div class=k2><p>Story {i}"
               f"<p>Shared line<p>It was {i * 7} then.</div>", "x", None)


def test_repeated_branches_are_removed(spark):
    rows = [*site(30), *site(3, "small.example"), (90, None, None, None, None), (91, "http://a.example/x", "", None, None)]
    rows.append(rows[0])
    copies = [(100 + i, f"http://copies.example/{i}", "<div class=k1>One<p>text</div>", None, None) for i in range(40)]
    got = page_text.main_text(spark.createDataFrame(rows + copies, SCHEMA)).collect()
    assert len(got) == len(rows) + len(copies)
    assert all(r.n_chars == len(r.text) for r in got)
    by_url = {r.url: r.text for r in got}
    assert by_url["http://a.example/4"] == "Our site\nStory 4\nShared line\nIt was 28 then."
    assert by_url["http://small.example/2"] == "Our site\nRead us every day.\nAll rights\nStory 2\nShared line\nIt was 14 then."
    assert by_url["http://copies.example/7"] == "One\ntext"
    assert by_url[None] == by_url["http://a.example/x"] == ""
    assert page_text.main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_given_pages(spark, odd):
    """There, an article holds paragraphs and a title; tags may be left open."""
    def plain_version(page):
        article = re.search(r"<article>(.*?)(</article>|$)", page or "", re.S)
        parts = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        lines = [" ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split()) for part in parts]
        return "\n".join(line for line in lines if line)

    pages = spark.read.parquet(f"{odd}/pages.parquet").collect()
    got = page_text.page_texts(spark, odd)
    assert [(f.name, f.dataType.simpleString()) for f in got.schema] == [
        ("page_id", "bigint"), ("url", "string"), ("text", "string"), ("n_chars", "bigint")]
    assert sorted(str(tuple(r)[:3]) for r in got.collect()) == sorted(str((p.page_id, p.url, plain_version(p.html))) for p in pages)
