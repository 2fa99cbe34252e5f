from __future__ import annotations

import time

import pytest

from tests.llm.rows import prose
from treeline.llm.line_blocks import extract, main_text

FURNITURE = (
    "<nav><ul><li><a href='/a'>Home</a></li><li>About us</ul></nav><!-- ad --><div class='ad'>Buy <b>now</b></div>"
    "<script>var t='</p>';</script><form><p>Sign up<input></form>"
)


def test_article_between_furniture():
    page = (
        f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{FURNITURE}<article><h1>Head\n line</h1>"
        "<p><b>Bold&nbsp;start<br><p>Fish &amp; chips &lt;3 &eacute; &#x4e2d;</p><aside>Also read</aside><p>x</p>"
        "<div class='comments'><article>I agree</article></div></article><footer>&copy; site</footer></body></html>"
    )
    assert main_text(page) == "Head line\nBold start\nFish & chips <3 é 中\nx"


def test_surge_and_dive_without_an_article():
    body = "".join(f"<p>{prose(i, 20)}</p>" for i in range(4))
    page = f"<html><body>{FURNITURE}<div>{body}</div><div id='sidebar'>More</div><p>End.</p><footer>f</footer>"
    assert main_text(page) == "\n".join([*(prose(i, 20) for i in range(4)), "End."])
    assert main_text("<p>Short") == "Short"


def test_main_text_beside_a_short_article():
    body = "".join(f"<p>{prose(i, 40)}</p>" for i in range(4))
    text = "\n".join(prose(i, 40) for i in range(4))
    teaser = "<article><p>Read this too</p></article>"
    assert main_text(f"{FURNITURE}{teaser}<div>{body}</div><footer>f</footer>") == text
    assert main_text(f"{FURNITURE}<div>{body}</div>{teaser}") == text
    assert main_text(f"<p>Posted today</p><article>{body}</article><p>More of this</p>") == text


def test_short_paragraphs_around_furniture_stay():
    long, ad = f"<p>{prose(1, 40)}</p>", "<div class='ad'>Buy</div>"
    assert main_text(f"{long}{ad}<p>Between.</p>{ad}{long}{ad}<p>End.</p>") == f"{prose(1, 40)}\nBetween.\n{prose(1, 40)}\nEnd."


def test_wrappers_named_like_furniture_are_read():
    text = prose(1, 60)
    side = "<div class='box sidebar'>Other pages</div>"
    for wrapper in ("div class='layout has-sidebar'", "div class='widget'", "div id=search-page", "form id='header'"):
        for inner in (f"<article><p>{text}</p></article>", f"<p>{text}</p>"):
            assert main_text(f"<{wrapper}>{side}{inner}{side}</{wrapper.split()[0]}>{side}") == text


def test_marked_paragraphs_and_items_go():
    text = prose(1, 60)
    assert main_text(f"<p class='first advert'>Buy now<p>{text}</p><ul><li class=share>Tell others<li>One</ul>") == f"{text}\nOne"


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "plain < text > &am"), (4, "u", "<nav>only menu"), (5, None, "<p>a<!-- open"),
            (6, "u", "<p>" + "long " * 300_000 + "</p>"), (5, None, "<p>a<!-- open"), (None, "u", "<article></article>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "'x' text", "1 n_chars")
    got = [(r.page_id, r.text if r.n_chars < 50 else r.n_chars) for r in extract(pages).collect()]
    assert got == [(1, ""), (2, ""), (3, "plain < text > &am"), (4, ""), (5, "a"), (6, 1_499_999), (5, "a"), (None, "")]
    assert extract(pages.limit(0)).count() == 0


def test_long_names_mark_furniture_by_their_first_or_last_part():
    text = prose(1, 60)
    for name in ("cookie-banner", "comment-list", "user_comments", "shareButtons", "site-header", "ad-slot"):
        assert main_text(f"<article><p>{text}</p><div class='box {name}'><p>Other words</p></div><p>End</p></article>") == f"{text}\nEnd"
    for name in ("has-sidebar", "entry-header", "loading", "research"):
        assert main_text(f"<article><div class={name}>Title</div><p>{text}</p></article>") == f"Title\n{text}"


def test_odd_attributes_are_markup():
    for tag in ("p title=it's", "p title='a > b'", 'p data-x = "<b>"', "p title='class=ad'", "p\nclass", "p =", "p a='b'c=\"d\""):
        assert main_text(f"<{tag}>One</p><p>Two</p>") == "One\nTwo"
    assert main_text("<p>One<script>if (a<b) '</p>'</script><button>Go</button> two<title>x") == "One two"


def test_lists_of_links_in_an_article_are_left_out():
    text, links = prose(1, 60), "".join(f"<li><a href=/{i}>Page {i}</a>" for i in range(5))
    link = "<p><a href=/x>The whole report</a></p>"
    page = f"<article><p>{text}</p><ul>{links}</ul><p>End</p>{link}</article>"
    assert main_text(page) == f"{text}\nEnd\nThe whole report"
    assert main_text(f"<article><ul>{links}</ul></article>").count("\n") == 4


@pytest.mark.parametrize("piece", ["<b ", "<!", "<script ", "<button>", "<b a=\"", "<a b='\"", "</", "<div>", "<svg><title>"])
def test_time_grows_with_the_page(piece):
    started = time.process_time()
    main_text("<p>Text</p>" + piece * 200_000)
    assert time.process_time() - started < 20  # hours if every piece read on to the end
