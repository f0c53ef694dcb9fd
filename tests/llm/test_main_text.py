"""Main text of pages made up for the test."""

import pytest

ARTICLE = "<h1>Title</h1><p>" + "Some words of the article. " * 10 + "</p>"
MENU = "<nav><a>Home</a></nav>"


@pytest.mark.parametrize("page", [
    f'<html><head><title>T</title></head><body class="has-sidebar sidebar">{MENU}{ARTICLE}</body></html>',
    f'<body>{MENU}<article class="post social-science">{ARTICLE}</article></body>',
    f'<body><form id="page">{MENU}<main>{ARTICLE}</main></form></body>',
    f'<body><div class="social">{MENU}<article>{ARTICLE}</article></div></body>',
    f'<html><head><title>T</title><script>"<p>"</script><meta charset="utf-8"><body>{MENU}{ARTICLE}</body></html>',
    f"<head><title>T</title>{MENU}{ARTICLE}",
    f'<body><article>{ARTICLE}</article><div class="comments"><article>{"I agree. " * 9}</article></div></body>',
])
def test_the_article_is_found(page):
    from tessella.llm.main_text import main_text
    assert main_text(page, {}) == "Title " + ("Some words of the article. " * 10).strip()


@pytest.mark.parametrize("opening", ['div class="ad-slot"', 'div id="cookie_banner"', 'ul class="x comment-list"', "div class='share-buttons'", "div hidden", 'p hidden=""',
                                     'div class="site-footer"'])
def test_notices_with_compound_names_go(opening):
    from tessella.llm.main_text import main_text
    page = f"<body>{MENU}<h1>Title</h1><p>{'Some words of the article. ' * 10}</p><{opening}>Buy this now</{opening.split()[0]}><p>{'The end follows here. ' * 9}</p></body>"
    text = main_text(page, {})
    assert "Buy this" not in text and text.startswith("Title Some") and text.endswith("follows here.")


@pytest.mark.parametrize("opening", ['div class="has-sidebar"', 'div class="social-science"', 'div aria-hidden="false"', 'div title="hidden"', 'div class="no-comments"'])
def test_articles_with_similar_names_stay(opening):
    from tessella.llm.main_text import main_text
    assert main_text(f"<body>{MENU}<{opening}>{ARTICLE}</div></body>", {}) == "Title " + ("Some words of the article. " * 10).strip()
