"""Main text of made-up pages."""

from tablemine.llm import page_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header>Site</header><nav><ul><li><a href="/a>b">A</a><li><a href=b>B</a></ul></nav>
<div id="cookieNotice">We use cookies on this site to make it better for all of our readers.</div>
<article><header><h1>Caf&eacute; &amp;lt;</h1></header><!-- <p>no</p> --><p>One&nbsp; <b>two<br>three</b>,
four <a href=x>five</a><p>1 &lt; 2<form><label>Mail</label><input value=">"></form>
<section class="reader comments"><p>I think that this is a very good article and I would like more of them.</p></section>
<div class="ad">Buy this now</div><p>Last.</article><aside>More</aside><footer>&copy; us</footer>"""


def test_article_without_furniture(spark):
    rows = [(1, PAGE, "old"), (2, None, "old"), (3, "", "old"), (4, "<p <a <b '", "old"), (5, "<nav>" * 2000 + "x", "old"), (1, PAGE, "old")]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    article = "Café &lt;\n\nOne two three, four five\n\n1 < 2\n\nLast."
    assert sorted(map(tuple, got)) == [(1, article), (1, article), (2, ""), (3, ""), (4, ""), (5, "")]


def test_pages_without_an_article_element():
    tree = page_text.fit_tree(page_text.LABELLED_BLOCKS[:, :-1], page_text.LABELLED_BLOCKS[:, -1])
    prose = " ".join(["some words of a longer paragraph"] * 12)
    menu = "".join(f"<div><a href={i}>item {i}</a></div>" for i in range(6))
    assert page_text.main_text(f"<body>{menu}<p>{prose}</p><p>{prose}</p>{menu}", tree) == f"{prose}\n\n{prose}"


def test_hidden_elements_without_a_closing_tag():
    tree = page_text.fit_tree(page_text.LABELLED_BLOCKS[:, :-1], page_text.LABELLED_BLOCKS[:, -1])
    article = "<article><p>One two three.<p>Four five six.</article>"
    for before in ('<svg class="x"/>', "<math />", "<button>", "<select>", "<video src=x>", "<svg><svg><style/></svg><title>t</title></svg>",
                   "<object>a<object>b</object>c</object>", "<script>'<svg>'</script>"):
        for after in ("", "<button>Send</button><svg><path/></svg><select><option>x</select><video></video>"):
            assert page_text.main_text(f"<body>{before}{article}{after}", tree) == "One two three.\n\nFour five six.", before
    assert page_text.main_text(f"<body>{article}<script>var t = 1; {article}", tree) == "One two three.\n\nFour five six."


def test_wrappers_that_look_like_furniture():
    tree = page_text.fit_tree(page_text.LABELLED_BLOCKS[:, :-1], page_text.LABELLED_BLOCKS[:, -1])
    prose = " ".join(["some words of a longer paragraph"] * 12)
    text, teaser = f"<p>{prose}</p><p>{prose}</p>", f"<article><p>Teaser {prose}</p></article>"
    aside = f"<div class='sidebar'>{teaser}</div><aside>{teaser}</aside><div id=comments><article class='comment'><p>I say {prose}</p></article></div>"
    for wrapper in ('<div class="content-sidebar-wrap">', '<div class="has-sidebar">', "<form id=aspnetForm>", "<div class=has-sidebar><div class=widget-wrap>"):
        for page in (f"<article class='post comments-open'>{text}</article>", f"<main>{text}</main>", f"<main><div class='has-sidebar'><article>{text}</article></div></main>"):
            assert page_text.main_text(f"<body>{wrapper}{page}{aside if 'main' not in page else ''}", tree) == f"{prose}\n\n{prose}", (wrapper, page[:30])
    assert page_text.main_text(f"<body><form id=aspnetForm><div>{text}</div></form>", tree) == f"{prose}\n\n{prose}"
    assert page_text.main_text(f"<body><div class=has-sidebar><article class='comment'>{text}</article></div>", tree) == ""


def test_empty_table(spark):
    assert page_text.extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
