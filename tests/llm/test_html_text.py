"""Main text of made-up pages from several site templates."""

from __future__ import annotations

import json
import random

import pytest

from contrail.llm.html_text import extract, fold, infer_wrapper, main_container, main_text, parsed, read, shown, stream

rng = random.Random(9)


def words(n):
    return " ".join("".join(rng.choices("aeioustrnlé", k=rng.randint(2, 8))) for _ in range(n))


def plain(title, paragraphs):
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return f"<html><body><div class='nav-bar menu'><a href=/x>{words(3)}</a></div><main><h1>{title}</h1>{body}</main><footer>{words(4)}</footer></body></html>"


def nested(title, paragraphs):
    body = "<br>\n".join(paragraphs)
    return (
        f'<body><header><a>{words(2)}</a></header><div id="page"><div class="story"><h2>{title}</h2><div>{body}</div>'
        f'<form><input><label>{words(2)}</label></form></div><aside>{words(9)}</aside></div>'
        f'<section class="comments"><p>{words(5)}</p></section><div class="cookie notice">{words(6)}</div><script>var a = "</div>";</script>'
    )


def broken(title, paragraphs):
    body = "".join(f"<p><i>{p}<p>" for p in paragraphs)
    return f"<!-- <article> --><nav><ul>{'<li><a>x</a></li>' * rng.randint(1, 9)}</ul></nav><article><h1>{title}</h1>{body}<div class=ad>{words(3)}</div></article><div>&copy; {words(2)}<p cla"


@pytest.mark.parametrize("template,line", [(plain, "\n"), (nested, " "), (broken, "\n")])
def test_reads_the_article_of_each_template(spark, template, line):
    rows, expected = [], {}
    for i in range(40):
        title, paragraphs = words(5), [words(rng.randint(8, 60)) for _ in range(rng.randint(1, 12))]
        rows.append((i, f"https://Site.example/{i}", template(title, [f"{p} &lt;b&gt; &amp;\n\tend" for p in paragraphs]), "old"))
        expected[i] = title + "\n" + line.join(f"{p} <b> & end" for p in paragraphs)
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert {r.page_id: r.text for r in extract(df).collect()} == expected


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "x", ""), (3, "http://a/", "just text"), (3, "http://a/", "just text"), (4, "http://b/", "<p>" * 5000),
            (5, "http://b/", "<div><p>one<p>two</div>"), (6, None, "<article>a&#32;b&nbsp; c</article>")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r.page_id, r.text) for r in extract(df).collect())
    assert got == [(1, ""), (2, ""), (3, "just text"), (3, "just text"), (4, ""), (5, "one\ntwo"), (6, "a b c")]
    assert extract(df.limit(0)).count() == 0


def test_wrapper_has_repeated_and_optional_groups():
    assert fold(list("xababaabby")) == ["x", ("+", ("a", "b")), ("+", ("a",)), ("+", ("b",)), "y"]
    pages = ["<main><h1>t</h1>a</main>" + "<div>x</div>" * n + note for n, note in ((2, ""), (5, ""), (3, "<section>s</section>"))]
    wrapper = infer_wrapper(stream(read(page)) for page in pages)
    assert shown(wrapper) == "main h1 #text /h1 #text /main (div #text /div)+ (section #text /section)?"
    assert parsed(json.dumps(wrapper)) == wrapper


def test_page_unlike_its_host():
    other = "<body><main><p>hello there</p></main><nav>no</nav></body>"
    assert main_container([other]) == "main"
    assert main_text(other, "article") == "hello there"


@pytest.mark.parametrize(
    "start,end",
    [
        ('<form id="page" action="/x">', "</form>"),
        ('<div class="content with-sidebar">', "</div>"),
        ('<article class="post comments-open">', "</article>"),
    ],
)
def test_an_element_around_the_article_is_never_an_aside(start, end):
    inside = "<h1>Title</h1><p>one two three four</p><div class='sidebar'><h2>More</h2>links</div>"
    for page in (inside, inside.replace("h1", "b")):
        html = f"<body><div>logo</div>{start}{page}{end}<footer>end</footer></body>"
        assert "Title\none two three four" in main_text(html, main_container([html]))
        assert "links" not in main_text(html, main_container([html]))


def test_comments_longer_than_their_article_stay_out():
    html = f"<article><h1>Title</h1><p>short</p></article><div class='comments'>{'long ' * 50}</div>"
    assert main_text(html, main_container([html])) == "Title\nshort"


@pytest.mark.parametrize("end", ["</head><body>", "<body>", ""])
def test_head_needs_no_end_tag(end):
    head = "<html><head><meta charset=utf-8><title>Site</title><style>p{}</style><link href=x>"
    html = f"{head}{end}<div><h1>Title</h1><p>text</div>"
    assert main_text(html, main_container([html])) == "Title\ntext"


def test_every_template_of_a_host_has_its_own_container(spark):
    rows = []
    for i in range(12):
        story, note = f"story {i} " * 20, f"note {i} " * 20
        rows += [
            (f"http://a/{i}", f"<div class=top>site</div><div class=box><h1>T</h1><p>{story}</div>", f"T\n{story.strip()}"),
            (f"http://a/n{i}", f"<div class=box>see also</div><div class=note><h1>N</h1><p>{note}</div>", f"N\n{note.strip()}"),
        ]
    rows.append(("http://a/odd", "<p>odd", "odd"))
    df = spark.createDataFrame(rows + [(None, html, text) for _, html, text in rows], "url string, html string, expected string")
    assert extract(df).where("text != expected").collect() == []


@pytest.mark.parametrize("pages", [1, 2, 6, 40])
def test_text_stays_however_often_it_comes_again(spark, pages):
    """Recipes whose headings are the same on every page, and parts named after a subject."""
    menu = "<nav>menu</nav><div class='site-footer links'>imprint</div><div id='ad-1'>buy</div>"
    rows = []
    for i in range(pages):
        body = f"<h1>Cake {i}</h1><h2>Ingredients</h2><ul><li>flour {i}</li><li>salt</li></ul><h2>Method</h2><p>stir {i} times"
        subject = "<h2 id='search-algorithms'>Search</h2><section id='social-history'><p>Who baked it</section>"
        text = f"Cake {i}\nIngredients\nflour {i}\nsalt\nMethod\nstir {i} times\nSearch\nWho baked it"
        rows.append((f"http://a/{i}", f"{menu}<div class=recipe>{body}{subject}</div>{menu}", text))
    df = spark.createDataFrame(rows, "url string, html string, expected string")
    assert extract(df).where("text != expected").collect() == []
