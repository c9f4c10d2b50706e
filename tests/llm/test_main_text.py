"""Main text of invented pages, whose text is known, and the wrappers behind it."""

from __future__ import annotations

import json
import random

from epistrata.llm.main_text import extract_text, infer_wrappers
from epistrata.llm.page_structure import Node, Page, Wrapper, aligned, infer_wrapper, to_text

from .made_up import sentence

SCHEMA = "page_id long, url string, html string"


def texts(spark, pages: list[tuple]) -> dict:
    found = extract_text(spark.createDataFrame(pages, SCHEMA).repartition(3))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    rows = found.collect()
    assert all(r.n_chars == len(r.text) for r in rows)
    return {r.page_id: r.text for r in rows}


def expression(text: str) -> str:
    """A wrapper in the usual notation."""
    def show(nodes):
        out = []
        for label, flags, inside in nodes:
            own = "(" + show(inside) + ")" if label.startswith("(") else label + (f"<{show(inside)}>" if inside else "")
            out.append(own + ["", "?", "+", "*"][flags])
        return " ".join(out)
    return show(json.loads(text))


def structure(html: str) -> str:
    return to_text(Page(html).nodes)


def test_wrappers_have_optional_and_repeated_groups():
    one = structure("<div class=top>a</div><section>x</section><section>y</section>end")
    other = structure("<div class=top>a</div><div class=mid>m</div><section>x</section>end")
    assert expression(one) == "div.top<#> section<#>+ #"
    assert expression(infer_wrapper(iter([one, other]))) == "div.top<#> div.mid<#>? section<#>+ #"
    turns = structure("<div class=q>1</div><div class=a>2</div>" * 3)
    assert expression(turns) == "(div.q<#> div.a<#>)+"
    single = structure("<div class=q>1</div><div class=a>2</div>")
    assert expression(infer_wrapper(iter([turns, single]))) == expression(infer_wrapper(iter([single, turns]))) == "(div.q<#> div.a<#>)+"


def test_every_page_fits_the_wrapper_of_its_host():
    rng = random.Random(4)

    def part(depth=0):
        if depth > 3 or rng.random() < 0.3:
            return "word "
        name = rng.choice(["one", "two", "three"])
        return f"<div class={name}>" + "".join(part(depth + 1) for _ in range(rng.randint(1, 4))) + "</div>"

    pages = ["".join(part() for _ in range(rng.randint(1, 5))) for _ in range(60)]
    wrapper = Wrapper(infer_wrapper(structure(p) for p in pages))
    for p in pages:
        page = Page(p)
        slots = wrapper.slots_of(page.nodes)
        assert set(slots) == set(range(len(page.texts))) and min(slots.values()) >= 0


def test_menus_adverts_comments_and_forms_are_left_out(spark):
    # The page is made up for the test.
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a = "<p>no</p>";</script></head>
      <body class="post-template"><header class="site-header"><h1>Site</h1></header>
      <nav><ul><li><a href="/">Home</a><li>About</ul></nav>
      <div id="cookie-notice">We use cookies.</div><!-- <p>no --> <div class="ad">Buy!</div>
      <main><article id="comment-on-ads"><header class="entry-header"><h1>Caf&eacute; &amp;&nbsp;bar</h1></header>
      <p>One <b>bo</b>ld
         line.<br>Next<p>a &lt; b<div class="advert">Buy more!</div><ul><li>first<li>second</ul>
      <form><label>Mail</label><input name=q><button>Go</button></form><table><tr><td>1<td>2</table>
      <section class="comments"><article class="comment"><p>I agree.</article></section><footer>Tags: x</footer>
      </article><aside>Read on</aside></main><footer>&copy; all</footer></body></html>"""
    assert texts(spark, [(1, "https://a.example.com/1", page)]) == {1: "Café & bar One bold line. Next a < b first second 1 2"}


def test_text_repeated_over_a_host_is_left_out(spark):
    rng = random.Random(1)
    own = {i: sentence(rng, 30) for i in range(12)}
    pages = [(i, "http://b.example.com/x", f"<div class=x>Best site of all</div><ul><li><a href=/>Start</a><li><a href=/{i}>Page "
                                           f"{i}</a></ul><div class=y><p>{text}</div><div>Call us now</div>") for i, text in own.items()]
    assert texts(spark, pages) == own
    copies = [(i, "http://c.example.com/x", "<div>All of it</div><div class=y>the same</div>") for i in range(5)]
    assert set(texts(spark, copies).values()) == {"All of it the same"}


def test_odd_pages(spark):
    long = "long text " * 60_000
    pages = [(1, None, None), (2, "", ""), (3, "no url", "just text"), (4, "http://d.example.com", f"<article>{long}"),
             (5, "http://d.example.com", "<article></article>stray"), (6, "http://d.example.com", "<div>" * 5000 + "deep"),
             (7, "http://d.example.com", "a <b <p class='x>y"), (None, None, "<p>no id"), (8, "http://D.example.com/", "<p>&#x41;&bogus; <3"),
             (9, "http://d.example.com", "<article>kept</article><!-- never closed <p>gone"),
             (10, "http://e.example.com", "".join(f"<div>{i}</div>" for i in range(20_000)))]
    found = texts(spark, pages)
    assert found == {1: "", 2: "", 3: "just text", 4: long.strip(), 5: "", 6: "deep", 7: "a y", None: "no id", 8: "A&bogus; <3",
                     9: "kept", 10: " ".join(map(str, range(20_000)))}
    repeated = spark.createDataFrame([(1, "u", "<p>x", "t", 5)] * 2, SCHEMA + ", text string, n_chars int").withColumnRenamed("html", "host")
    assert [tuple(r) for r in extract_text(repeated, html_col="host").collect()] == [(1, "u", "x", 1)] * 2
    assert extract_text(spark.createDataFrame([], SCHEMA)).collect() == []


def test_wrappers_do_not_depend_on_partitions(spark):
    rng = random.Random(2)
    rows = [("h", "".join(f"<div class={rng.choice('abc')}>t</div>" for _ in range(rng.randint(1, 6)))) for _ in range(300)]
    pages = spark.createDataFrame(rows, "host string, html string")
    assert infer_wrappers(pages.repartition(1)).collect() == infer_wrappers(pages.repartition(7)).collect()
    assert aligned([Node("a")], [Node("b")])[0].optional
