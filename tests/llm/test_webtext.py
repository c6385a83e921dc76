"""Main text of small made-up pages."""

from dealsift.llm.webtext import main_text

LONG = "The kitchen opens at noon, and guests who book ahead get a table by the window; others wait, often for long."
PARAGRAPHS = f"<p>{LONG}</p>" * 6
MENU = "<div><ul><li><a href='/a'>Home page</a></li><li><a href='/b'>All our towns</a></li></ul></div>"


def lines(page):
    return [line for line in main_text(page).split("\n") if line != LONG]


def test_every_block_of_the_article_is_kept():
    inside = ("<div><div><h1>Headline</h1></div></div><div><div>" + PARAGRAPHS + "</div></div>"
              "<table><tbody><tr><td>Soup</td><td>4</td></tr></tbody></table><ul><li>One<ul><li>Two</li></ul></li></ul>")
    want = ["Headline", "Soup", "4", "One", "Two"]
    for tag in ("article", "main", "div"):
        assert lines(f"<body>{MENU}<{tag}>{inside}</{tag}></body>") == want, tag


def test_every_article_of_a_page_is_kept():
    post = f"<article><header><div><h2>Post</h2></div></header><div><div>{PARAGRAPHS}</div></div></article>"
    assert lines(f"<body>{MENU}{post * 3}</body>") == ["Post"] * 3


def test_frames_named_for_something_else_are_kept():
    for inside in (PARAGRAPHS, f"<article>{PARAGRAPHS}</article>", f"<p>{LONG}</p>"):
        for names in ("class='layout has-sidebar'", "id='page-with-comments'", "class='promo'"):
            page = f"<body><div {names}><div class='sidebar'>Weather: mild.</div>{inside}</div></body>"
            assert main_text(page).split("\n") == [LONG] * inside.count("<p>"), page


def test_ids_made_from_headings_are_kept():
    for tag in ("article", "main"):
        page = (f"<{tag}>{PARAGRAPHS}<section id='related-work'><h2>Related work</h2><p>Others cook too.</p></section>"
                f"<h2 id='notice-period'>Notice period</h2><p>A week.</p></{tag}>")
        assert lines(page) == ["Related work", "Others cook too.", "Notice period", "A week."]


def test_named_elements_beside_the_text_are_dropped():
    replies = f"<article><p>{LONG} So true!</p></article>" * 30
    page = (f"<body><div class='ad'><p>Buy. Now. Cheap.</p></div><article><h1>Title</h1>{PARAGRAPHS}<div class='share'>Tell friends.</div>"
            f"</article><section id='comments'>{replies}</section><div class='related'><article><p>More. Here.</p></article></div></body>")
    assert lines(page) == ["Title"]
    assert lines(page.replace("<article><h1>", "<div><h1>").replace("friends.</div></article>", "friends.</div></div>")) == ["Title"]
    assert main_text("<body><div class='ad'>Buy now, buy here, buy all.</div><article></article></body>") == ""


def test_links_inside_the_text_are_kept():
    inside = f"<h2><a href='/x'>Linked heading</a></h2>{PARAGRAPHS}<h3>Sources</h3><ul><li><a href='/1'>First</a></li><li><a href='/2'>Second</a></li></ul>"
    want = ["Linked heading", "Sources", "First", "Second"]
    for start, end in (("<article>", "</article>"), ("<main><div>", "</div></main>"), ("<div>", "</div>"), ("", "")):
        assert lines(f"<body>{MENU}{start}{inside}{end}{MENU}</body>") == want, start


def test_pages_of_links_have_no_text():
    assert main_text(f"<body>{MENU * 3}</body>") == main_text(MENU) == main_text("<a href='/'>Home</a>") == ""
    assert main_text("Just text") == "Just text"


def test_words_in_attribute_values_hide_nothing():
    assert lines(f"<body><article data-title=\"Italy's most hidden villages\">{PARAGRAPHS}</article></body>") == []
    assert main_text(f"<body><article data-title=\"most hidden\">{PARAGRAPHS}</article></body>") != ""
    for hidden in ("hidden", "hidden=''", "aria-hidden=true", "style='color: red; display: none'"):
        assert lines(f"<body><article>{PARAGRAPHS}<div {hidden}>Secret.</div></article></body>") == [], hidden


def test_a_form_around_the_page_is_no_form():
    form = "<form class='search'><p>Your name, please.</p><input></form>"
    for start, end in (("<article>", "</article>"), ("<div>", "</div>")):
        page = f"<body><form action='/'>{MENU}{start}<h1>Title</h1>{PARAGRAPHS}{end}</form></body>"
        assert lines(page) == ["Title"]
        assert main_text(page).count(LONG) == 6
        assert lines(f"<body>{MENU}{start}<h1>Title</h1>{PARAGRAPHS}{end}{form}</body>") == ["Title"]


def test_drawings_are_left_out_and_formulas_kept():
    page = f"<article><p>One <svg/>two <svg class='x' />three <svg><text>drawn</text></svg>four</p>{PARAGRAPHS}<p>So <math><mi>x</mi></math> is small</p></article>"
    assert lines(page) == ["One two three four", "So x is small"]
