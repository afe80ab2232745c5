"""Page layouts whose marks could be mistaken for side content. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from carecohort.llm import html_text

POST = "<h1>Rain at last</h1><p>" + "After nine dry weeks the first rain fell on the valley. " * 6 + "</p>"
SIDE = '<nav><a href="/">Home</a></nav><div class="sidebar"><p>Write to us for a free calendar today.</p></div>'


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="post">{POST}</div><div id="comments"><article class="comment"><p>So good to read this, thank you.</p></article></div>',
        f'<div class="layout no-sidebar">{POST}</div>{SIDE}',
        f'<div class="has-header page_with_sidebar">{POST}{SIDE}</div>',
        f'<div class="header-wrapper">{POST}{SIDE}</div>',
        f'<form id="page">{POST}{SIDE}</form>',
        f'<article>{POST}</article><section class="comments"><p>{"I have seen far more rain than this. " * 40}</p></section>',
    ],
)
def test_article_is_found_in_any_layout(page):
    text = html_text.article(f"<html><body>{page}</body></html>", html_text.trained_tree())
    assert text.startswith("Rain at last\nAfter nine dry weeks") and text.count("\n") == 1
