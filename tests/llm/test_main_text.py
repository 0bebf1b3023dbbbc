"""Main text of pages whose article is split over elements."""

from __future__ import annotations

from giftledger.llm import html_text

PARAGRAPHS = [f"Paragraph {n}, with some words, and a few commas, to be read as part of the article." for n in range(5)]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)


def test_heading_and_short_section_stay():
    whole = "\n".join(["Head", *PARAGRAPHS])
    for tag in ("article", "main", "div"):
        assert html_text.main_text(f"<nav>Menu</nav><{tag}><h1>Head</h1><div>{BODY}</div><aside>Ad</aside></{tag}>") == whole
        page = f"<{tag}><section>{BODY}</section><section><p>Short end.</p></section></{tag}><footer>f</footer>"
        assert html_text.main_text(page) == "\n".join([*PARAGRAPHS, "Short end."])


def test_wrapper_named_like_an_aside_stays():
    text = "\n".join(PARAGRAPHS)
    for name in ("content has-sidebar", "content-sidebar-wrap"):
        for inner in (BODY, f"<article>{BODY}</article>", f"<main>{BODY}</main>"):
            page = f'<div class="{name}">{inner}<div class="sidebar"><p>Links</p></div></div>'
            assert html_text.main_text(page) == text
    assert html_text.main_text(f'<div><p>Short, but the article.</p></div><div class="comments">{BODY}</div>') == "Short, but the article."


def test_page_inside_a_form_stays():
    text = "\n".join(PARAGRAPHS)
    search = "<label>Search</label><input name=q><button>Go</button>"
    for inner in (f"<article>{BODY}</article>", f"<div>{BODY}</div>"):
        assert html_text.main_text(f'<form id="aspnetForm">{search}{inner}</form>') == text
    assert html_text.main_text(f"<article>{BODY}<form><p>Sign up</p></form></article>") == text


def test_ids_made_from_titles_do_not_mark_asides():
    page = f'<article><h2 id="related-work">Related work</h2><section id="notice-periods">{BODY}</section></article>'
    assert html_text.main_text(page + f'<section id="comments">{BODY}</section>') == "\n".join(["Related work", *PARAGRAPHS])


def test_article_split_over_wrappers():
    page = f'<div id="page"><div><div>{BODY}</div></div><div><div>{BODY}</div></div></div><ul><li><a href="/">Home</a></li></ul>'
    assert html_text.main_text(page) == "\n".join(PARAGRAPHS * 2)


def test_apostrophe_in_unquoted_attribute():
    assert html_text.main_text(f"<article><p title=don't>One.</p>{BODY}</article>") == "\n".join(["One.", *PARAGRAPHS])
