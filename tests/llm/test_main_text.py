"""The main text of small pages made for the test."""

import random

import pytest

from salesmart.llm import main_text as module
from salesmart.llm.main_text import main_text, page_blocks
from salesmart.operators.broadcast import broadcast_if_small

PAGE = """<!doctype html><html><head><title>Site</title><style>p {{}}</style></head><body>
<header>Site name</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>A &amp; B</h1></header><p>First   <b>bold</b>\nline.<p>Second&nbsp;one &lt;here&gt;<script>x = 1</script>
<aside>Read this too</aside></article><section id="comments"><article>Nice!</article></section><footer>© Site</footer></body></html>"""


def _texts(spark, rows):
    pages = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "page_id long, url string, html string, text string")
    return {r["page_id"]: r["text"] for r in main_text(pages).collect()}


def test_marked_article():
    blocks, marked = page_blocks(PAGE)
    assert marked and blocks == ["A & B", "First bold line.", "Second one <here>"]


def test_repeated_passages_go_from_pages_without_a_mark(spark):
    menu = "<div>Start Products About us Contact Press Jobs Help Terms</div>"
    stories = ["<p>The first story is short.</p>", "<p>A second one tells more.</p><p>It has two parts.</p>", "<p>Third.</p>"]
    texts = _texts(spark, [(f"https://made-up.example/{i}", f"<body>{menu}{story}</body>") for i, story in enumerate(stories)])
    assert texts == {0: "The first story is short.", 1: "A second one tells more.\n\nIt has two parts.", 2: "Third."}


def test_repeated_passages_go_from_marked_articles_and_copies_stay(spark):
    """The host's line and the copied article are made up for the test."""
    line = "<p>Read more stories like this one in our weekly letter</p>"
    stories = ["One day it rained.", "Then came the sun.", "At last it snowed.", *["A copied article that is long enough to be found as a passage."] * 4]
    texts = _texts(spark, [(f"https://made-up.example/{i}", f"<nav>Page {i}</nav><article><p>{story}</p>{line}</article>") for i, story in enumerate(stories)])
    assert texts == dict(enumerate(stories))


def test_edited_copies_of_an_article_stay(spark):
    """The article is made up for the test."""
    article = " ".join(f"word{i}" for i in range(80))
    texts = _texts(spark, [(f"https://made-up.example/{i}", f"<article>{article} edition {i}</article>") for i in range(4)])
    assert texts == {i: f"{article} edition {i}" for i in range(4)}


@pytest.mark.parametrize("limit", [1_000_000, 2])
def test_few_pages_of_a_large_host_and_copies_without_a_mark(spark, monkeypatch, limit):
    """A passage on 3 of 5000 pages goes, whether what to cut is sent to all tasks or joined; copies of a page stay. All made up for the test."""
    monkeypatch.setattr(module, "broadcast_if_small", lambda side: broadcast_if_small(side, limit))
    passage = "<div>Only these three pages have this line of ten words</div>"
    copy = "<p>A copied story that is long enough to be found as a passage.</p>"
    bodies = [f"<p>Story {i}.</p>{passage if i % 2000 == 7 else ''}" for i in range(5000)] + [copy] * 4
    texts = _texts(spark, [("https://made-up.example/", body) for body in bodies])
    assert texts == {i: f"Story {i}." if i < 5000 else copy[3:-4] for i in range(5004)}


def test_layout_names_and_comments():
    """Names of classes that say something of the page or of an article. All made up for the test."""
    for name in ("page no-sidebar", "has-sidebar", "with-comments"):
        assert page_blocks(f'<div class="{name}"><article>Story</article></div>') == (["Story"], True)
    assert page_blocks('<main><article>Story</article><article class="comment">Nice!</article></main>') == (["Story"], True)
    assert page_blocks('<article>Story</article><div class="sidebar"><article>Teaser</article></div>') == (["Story"], True)


def test_short_editions_and_shared_paragraphs_stay(spark):
    """Articles that share most of their text, and a paragraph at either end of many. All made up for the test."""
    article = " ".join(f"word{i}" for i in range(40))
    bodies = [f"{article} edition {i}" for i in range(4)]
    shared = " ".join(f"shared{i}" for i in range(60))
    bodies += [f"<p>{shared}</p><p>Story {i}.</p>" if i % 2 else f"<p>Story {i}.</p><p>{shared}</p>" for i in range(6)]
    texts = _texts(spark, [("https://made-up.example/", f"<nav>Menu</nav><article>{body}</article>") for body in bodies])
    assert texts == {i: body.replace("</p><p>", "\n\n").replace("<p>", "").replace("</p>", "") for i, body in enumerate(bodies)}


def _plain(pages):
    """The texts of unmarked pages of one host, each a list of blocks: passages are compared as text, page by page."""
    distinct = {tuple(blocks) for blocks in pages}

    def is_furniture(blocks, i):
        words = " ".join(blocks).split()
        start = len(" ".join(blocks[:i]).split())
        end = start + len(blocks[i].split())
        spans = [(start, end)] if end - start >= 8 else [(start, start + 8), (end - 8, end)]
        spans = [words[a:b] for a, b in spans if a >= 0 and b <= len(words)]
        # The same passage must begin, or end, with a block there as well.
        return any(sum(_has(other, span) for other in distinct) >= 3 for span in spans)

    def _has(blocks, span):
        return any(span == words for _, words in ((i, p.split()) for i, p in module.passages(blocks)))

    out = []
    for blocks in pages:
        known = [is_furniture(blocks, i) for i in range(len(blocks))]
        first = known.index(False) if False in known else len(blocks)
        last = len(blocks) - (known[::-1].index(False) if False in known else len(blocks))
        out.append("\n\n".join(blocks[first:last]))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_unmarked_pages_against_plain_version(spark, seed):
    """Pages of one host from a few common and many rare blocks, made up for the test."""
    rng = random.Random(seed)
    common = [" ".join(f"c{i}x{j}" for j in range(n)) for i, n in enumerate((2, 3, 9, 12, 5, 8))]
    rare = lambda: " ".join(f"r{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 12)))
    pages = []
    for _ in range(40):
        lead, trail = rng.choice(([0, 1, 2], [3], [], [4, 5])), rng.choice(([5, 4], [2], []))
        inner = [rng.choice(common) if rng.random() < 0.3 else rare() for _ in range(rng.randrange(0, 5))]
        pages.append([*(common[i] for i in lead), *inner, *(common[i] for i in trail)])
    html = [("https://made-up.example/", "".join(f"<p>{b}</p>" for b in blocks)) for blocks in pages]
    assert _texts(spark, html) == dict(enumerate(_plain(pages)))


def test_odd_pages(spark):
    texts = _texts(spark, [
        (None, None), ("x", ""), ("x", "no markup at all"), (None, "<p>unclosed <b>tags"), ("x", "<article>" + "<div>" * 5000 + "deep"), ("x", "<article></article>"),
    ])
    assert texts == {0: "", 1: "", 2: "no markup at all", 3: "unclosed tags", 4: "deep", 5: ""}
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
