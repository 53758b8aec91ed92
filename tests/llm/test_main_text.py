"""Main text of made-up pages."""

from laborlens.llm.main_text import extract_main_text, main_text

ARTICLE = "<h1>A &amp; B</h1><p>First\n  line<br>goes on.<p>Second <b>bold</b>word&nbsp;here.</p>"
TEXT = "A & B\nFirst line goes on.\nSecond boldword here."


def test_article_between_boilerplate():
    menu = "<nav><ul>" + "<li><a href='/'>Menu entry</a></li>" * 9 + "</ul></nav>"
    page = (f"<html><head><title>T</title><script>x='</p>'</script></head><body>{menu}<div class='cookie-notice'>We use"
            f"</div><article>{ARTICLE}<div class=ad>Buy</div><form>Send</form><p>Last.</p><section id='comments'>"
            "<article class=comment><p>Nice!</p></article></section></article><aside>More</aside><footer>(c)</footer>")
    assert main_text(page) == f"{TEXT}\nLast."


def test_page_without_article_element():
    story = "".join(f"<p>{'A long paragraph of the story itself. ' * 5}{i}</p>" for i in range(6))
    lines = main_text(f"<div><a href=/>Home</a></div><ul class=menu><li>x</ul><div>{story}</div>"
                      "<div id=sidebar><p>Other stories</p></div><div class='site-footer'>Imprint</div>").split("\n")
    assert [line[-1] for line in lines if "story itself" in line] == list("012345")
    assert not {"Other stories", "Imprint", "x"} & set(lines)


def test_short_parts_of_a_page_without_article_element():
    long = "".join(f"<p>{'A long paragraph of the story itself. ' * 20}{i}</p>" for i in range(6))
    lines = main_text("<div><a href=/>Home</a> | <a href=/n>News</a></div><ul class=menu><li>x</ul><div><h1>Heading</h1>"
                      f"<p>Short.</p><p>Opening.</p><p>Words.</p>{long}<div class=ad>Buy</div><p>The end.</p></div>").split("\n")
    assert lines[:4] == ["Heading", "Short.", "Opening.", "Words."] and len(lines) == 11 and lines[-1] == "The end."


def test_names_inside_an_article_are_no_proof():
    parts = ["<h2 id='share-of-votes'>Share of votes</h2>", "<section id='social-history'><p>Social history.</p></section>",
             "<div class='notice-period'>Three months.</div>", "<ul id='search-methods'><li>Binary</li></ul>",
             "<section id=cookies><h2>Cookies</h2><p>Bake them.</p></section>", "<h3 class=menu>Menu</h3>",
             f"<div class='related'><p>{'A long part about related work. ' * 9}</p></div>"]
    gone = ["<div class=share><a href=/f>Post</a> <a href=/t>Send</a></div>", "<div class='social-links'>Follow us</div>",
            "<div id=related><a href=/1>One more story</a></div>", "<div class='ad-box'>Buy</div>", "<div hidden>x</div>",
            "<div role=navigation>Next</div>", "<div id=comments><p>" + "I do not agree. " * 30 + "</p></div>"]
    for wrap in ("<article>{}</article>", "<main>{}</main>"):
        page = wrap.format("".join(a + b for a, b in zip(parts, gone)) + f"<p>{'The story. ' * 20}</p>")
        assert main_text(f"<nav>Menu</nav>{page}<footer>End</footer>").split("\n") == [
            "Share of votes", "Social history.", "Three months.", "Binary", "Cookies", "Bake them.", "Menu",
            ("A long part about related work. " * 9).strip(), ("The story. " * 20).strip()]


def test_sums_find_the_text_between_unmarked_parts():
    story = "".join(f"<p>{'A long paragraph of the story itself. ' * 5}{i}</p><p>Short.</p>" for i in range(3))
    lines = main_text("<div>Call us now!</div><div><h1>Heading</h1></div><div><div><a href=/>Home</a></div></div>"
                      f"<div>{story}<p>The end.</p></div><div>All rights reserved 2024.</div>").split("\n")
    assert lines[0] == "Heading" and lines[-1] == "The end." and len(lines) == 8
    teasers = "".join(f"<article><h2>Other {i}</h2><p>Read more</p></article>" for i in range(4))
    assert main_text(f"<div>{story}</div>{teasers}").split("\n")[-1] == "Short."  # the text lies outside these articles


def test_odd_pages(spark):
    pages = [(1, "u", None), (2, None, ""), (3, "u", "just text"), (4, "u", "<article></article>"),
             (5, "u", "<p>a < b" + "<" * 5000), (6, "u", "<article><p>" + "word " * 50_000)]
    got = {r.page_id: r for r in extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [got[i].text for i in (1, 2, 3, 4)] == ["", "", "just text", ""]
    assert got[5].text.startswith("a < b") and got[6].n_chars == 249_999
