"""Main text of made-up web pages."""

from __future__ import annotations

from tallyspark.llm import main_text
from tallyspark.llm.main_text import extract, lines, shared, texts

SCHEMA = "page_id long, url string, html string, host string"


def _page(body: str) -> str:
    return f"<html><head><title>T</title></head><body><div>Site name</div>{body}<div>All rights reserved</div></body></html>"


def test_shared_lines_and_markup_go(spark):
    rows = [
        (1, "https://a.example/p/1", _page("<p>First &amp; <b>best</b>\n story</p><script>if (a < b) {}</script>"), "x"),
        (2, "https://a.example/p/2", _page("<p>Second<br>story</p><form>Mail <input></form><p>ends &#233;</p>"), "x"),
        (3, "https://a.example/p/3", _page("<div class='comments'><p>Nice!</p></div><p>Third story</p>"), "x"),
        (4, "https://b.example/p/1", "<nav>Menu</nav><article><h1>Head</h1><p>Body</p></article><p>More news</p>", "x"),
        (5, None, "<p>No address</p>", "x"),
        (6, None, "<p>No address</p>", "x"),
        (7, "https://c.example/", None, "x"),
        (8, "https://c.example/", "", "x"),
    ]
    pages = spark.createDataFrame(rows, SCHEMA)
    want = {
        1: "First & best story", 2: "Second story\nends é", 3: "Third story", 4: "Head\nBody",
        5: "No address", 6: "No address", 7: "", 8: "",
    }
    for parts in (1, 8):  # however the rows are dealt out
        assert {r["id"]: r["text"] for r in extract(pages.repartition(parts)).collect()} == want


def test_large_hosts_are_compared_in_groups(spark, monkeypatch):
    monkeypatch.setattr(main_text, "GROUP", 20)
    rows = [(k, f"https://a.example/p/{k}", _page(f"<p>Story {k} of {k * 7919 % 1009} towns</p>"), "x") for k in range(200)]
    rows += [(1000 + k, None, "<p>No address</p>", "x") for k in range(50)] + rows[:1]
    pages = spark.createDataFrame(rows, SCHEMA)
    got = [sorted(tuple(r) for r in extract(pages.repartition(parts)).select("id", "text").collect()) for parts in (1, 8)]
    assert got[0] == got[1] and len(got[0]) == 251
    assert all(text == (f"Story {k} of {k * 7919 % 1009} towns" if k < 1000 else "No address") for k, text in got[0])


def test_alignment_decides_outside_of_the_article():
    def page(name: str, lead: str, body: str) -> tuple:
        article = f"<article><h1>Weather</h1><p>{body}</p></article>"
        return name, None, "a.example", lines(f"<p>Daily news</p><p>{lead}</p>{article}<p>Call us</p>")

    rain, sun = "Rain fell all night over the hills.", "Sunshine returns on Friday with warm winds."
    pages = [page("a", "A wet week", rain), page("b", "A wet week", rain), page("c", "Bright days", sun)]
    got = {k: text for k, _, text in texts(pages)}
    wet = f"A wet week\nWeather\n{rain}"
    assert got == {"a": wet, "b": wet, "c": f"Bright days\nWeather\n{sun}"}


def test_copies_without_an_article_keep_their_text():
    pages = [(k, None, "a.example", lines("<p>Same story</p><p>Told twice</p>")) for k in range(2)]
    assert [text for *_, text in texts(pages)] == ["Same story\nTold twice"] * 2


def test_longest_common_subsequence():
    one, other = (lines("".join(f"<p>{c}</p>" for c in text)) for text in ("abcbdab", "bdcaba"))
    assert len(shared(one, other)) == 4
    assert shared(one, []) == set()


def test_broken_markup_ends():
    assert [x.text for x in lines("<p class=it's>Hello world</p><p>We don't know</p>")] == ["Hello world", "We don't know"]
    assert [x.text for x in lines("<p title = 'a > b' \">One</p><p title=\"never closed>Two</p>")] == ["One", "Two"]
    assert [x.text for x in lines("<p>a<p>b<!-- never closed <p>c")] == ["a", "b"]
    assert [x.text for x in lines("1 < 2 and <b>3 > 2</b>")] == ["1 < 2 and 3 > 2"]
    assert len(lines("<div>" * 20_000 + "deep")) == 1


def test_wrappers_of_an_article_stay():
    story = "<article><p>Story</p></article>"
    for page in (
        f'<body class="single right-sidebar">{story}</body>',
        f'<body class="sidebar">{story}</body>',
        f'<div class="content has-banner">{story}</div>',
        f'<div class="banner"><nav>Menu</nav>{story}</div>',
        f'<form id="page"><div class="menu">Menu</div>{story}</form>',
        f'{story}<div class="comments"><article class="comment">Nice!</article></div>',
        f'<aside>{story.replace("Story", "Other")}</aside>{story}',
    ):
        assert [tuple(line) for line in lines(page)] == [("Story", True)], page


def test_skipped_elements_end_where_html_ends_them():
    def found(page: str) -> list[str]:
        return [line.text for line in lines(page)]

    assert found('<p class="notice">Closed today<p>One<p>Two') == ["One", "Two"]
    assert found('<div><p class="notice">Closed today</div>One') == ["One"]
    assert found('<ul><li class="ad">Buy<ul><li>now</ul><li>One<li>Two</ul>Three') == ["One", "Two", "Three"]
    assert found('<p>One <span class="ad">Buy <span>now</span> here</span>and two</p>') == ["One and two"]


def test_empty_table(spark):
    assert extract(spark.createDataFrame([], SCHEMA)).count() == 0
