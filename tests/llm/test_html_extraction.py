from cartwheel.llm.html_extraction import extract_main_text, main_text


def test_article_without_the_parts_around_it():
    page = """<!DOCTYPE html><html><head><title>Site</title><style>p{margin:0}</style><script>var t="</p><p>no";</script></head>
    <body><header><h1>Site</h1></header><nav><ul><li><a href="/a">A</a></li></ul></nav><div class="ad">Buy <div>now</div></div>
    <article><header><h1>Head &amp; line</h1></header><p class=lead>First&nbsp;para<br>next   line</p><aside><p>Box</p></aside>
    <p><b>Second<p>x &lt; y &#233;<form><p>Subscribe</p></form><ul><li>one<li>two</ul></article>
    <section id="comments"><article class="comment"><p>I disagree</p></article></section><footer>&copy; 2020</footer></body></html>"""
    assert main_text(page) == "Head & line\n\nFirst para next line\n\nSecond\n\nx < y é\n\none\n\ntwo"


def test_article_found_by_text_lengths_alone():
    page = ("<div id=menu><a href=1>Home</a> <a href=2>News</a></div><div><h2>Title</h2><p>" + "Long text. " * 12
            + "</p><p>Short.</p></div><div class=sidebar><p>Other</p></div><div>&copy; 2020</div>")
    assert main_text(page) == "Title\n\n" + ("Long text. " * 12).strip() + "\n\nShort."


def test_wrappers_named_like_parts_to_leave_out():
    story = "<nav>Menu</nav><h1>Title</h1><p>The story.</p><div class=site-footer>Foot</div>"
    for wrapper in ("div class='content has-sidebar'", "div class=widget", "form action=/", "div id=sidebar"):
        tag = wrapper.split()[0]
        assert main_text(f"<{wrapper}><article>{story}</article></{tag}>") == "Title\n\nThe story.", wrapper
        assert main_text(f"<{wrapper}><main>{story}</main></{tag}><footer>Foot</footer>") == "Title\n\nThe story.", wrapper
        assert main_text(f"<{wrapper}>{story}</{tag}><p>End.</p>") == "Title\n\nThe story.\n\nEnd.", wrapper


def test_articles_in_parts_around_the_main_one():
    text = "<p>" + "Long text. " * 12 + "</p>"
    for around in ("<section id=comments><article>I disagree</article></section>", "<div class='related'><article>Teaser</article></div>"):
        for page in (f"<article>{text}</article>{around}", f"<main>{text}{around}</main>", f"<div>{text}</div>{around}",
                     f"<form><article>{text}</article>{around}</form>"):
            assert main_text(page) == ("Long text. " * 12).strip(), page


def test_short_blocks_around_long_text():
    long = ("Long text. " * 12).strip()
    page = (f"<div><h1>Title</h1></div><div><div>By Ann</div></div><div>3 May</div><div>Leeds</div><p>{long}</p>"
            "<div class=ad>Buy</div><div><div><div><p>Short end.</p></div></div></div><div></div><div></div><p>Last.</p><div>&copy; 2020 Site</div>")
    assert main_text(page) == f"Title\n\nBy Ann\n\n3 May\n\nLeeds\n\n{long}\n\nShort end.\n\nLast."
    assert main_text("<p>One.</p><p>Two.</p><p>Three, longer.</p><p>Four.</p>") == "One.\n\nTwo.\n\nThree, longer.\n\nFour."


def test_cut_and_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p></p>") == main_text("<!-- open") == ""
    assert main_text("plain text") == "plain text"
    assert main_text("<article><p>Kept</p><p cla") == "Kept"
    assert main_text("<article><p>a < b & c &am") == "a < b & c &am"
    assert main_text("<article><p title=\"don't\">Kept<p title=don't>Too</p></article>") == "Kept\n\nToo"
    assert len(main_text("<article>" + "<p>word</p>" * 50_000)) == 50_000 * 6 - 2


def test_rows_and_columns(spark):
    rows = [(1, "u", "<p>é</p>", 5), (1, "u", "<p>é</p>", 6), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")
    result = extract_main_text(pages)
    assert result.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, result.collect()), key=str) == [(1, "u", "é", 1), (1, "u", "é", 1), (None, None, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
