"""Tests for main text extraction. All pages are synthetic."""

import html
import random
import re
import time

import pytest

from sitegauge.llm import queries
from sitegauge.llm.main_text import STOP_WORDS, BlockLabel, extract_main_text, main_text
from tests.llm.support import (
    LONG_TEXT,
    SENTENCE,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import make_df

PROSE = ", ".join([SENTENCE] * 4)
OTHER_PROSE = PROSE.replace("river", "road")
FINNISH = "joki virtaa vanhan myllyn ohi hiljaiseen kaupunkiin " * 4
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/about'>About us</a></ul>"

CASES = {
    "furniture by tag and by name": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><div id=cookieNotice>{OTHER_PROSE}</div>"
        f"<div><h2>Title</h2><p>{PROSE}</p><div class='ad'>Buy</div><p>The end.</p></div>"
        f"<section id=comments><article><p>{OTHER_PROSE}</article></section>"
        f"<aside>{OTHER_PROSE}</aside><form><p>{OTHER_PROSE}</form><footer>{OTHER_PROSE}</footer>",
        ["Title", PROSE, "The end."],
    ),
    "short blocks inherit from their neighbours": (
        f"{LINKS}<p>Log in{LINKS}<h2>Title</h2><p>{PROSE}<p>Between.<p>{PROSE}<p>Top{LINKS}",
        ["Title", PROSE, "Between.", PROSE],
    ),
    "the neighbour nearer in the tree wins": (
        f"<div>{LINKS}<p>Menu</div><div><p>Lead.<p>{PROSE}<p>Last.</div><div><p>Legal{LINKS}</div>",
        ["Lead.", PROSE, "Last."],
    ),
    "long blocks need stop words and few links": (
        f"<div>{'shoes bags hats ' * 20}</div><p>{PROSE}<p><a href=x>{OTHER_PROSE}</a> more",
        [PROSE],
    ),
    "a marked article keeps odd text but not link lists": (
        f"<div>{OTHER_PROSE}</div><article><header><h1><a href=x>Title</a></h1></header><p>$$ %%"
        f"<div><h3>More</h3>{LINKS}</div><p>x<article>Nice post</article></article>",
        ["Title", "$$ %%", "x"],
    ),
    "layout that is named like furniture": (
        f"<body class=has-sidebar><form><div class=with-sidebar><h1>Title</h1><p>{PROSE}</p>"
        f"<div class=sidebar>{OTHER_PROSE} {OTHER_PROSE}</div></div></form>",
        ["Title", PROSE],
    ),
    "the element around the title sets unnamed comments apart": (
        f"{LINKS}<div><div><h1>Title</h1><p>Lead.</div><div><p>{PROSE}<p>{PROSE}<p>%%</div></div>"
        f"<div><p>{OTHER_PROSE}</div>",
        ["Title", "Lead.", PROSE, PROSE, "%%"],
    ),
    "a header in the content counts only with the title": (
        f"<main><header>Site</header><header><h1>Title</h1></header><p>{PROSE}</main>",
        ["Title", PROSE],
    ),
    "a language without a stop list": (
        f"{LINKS}<div><p>{FINNISH}<p>Niin.<p>{FINNISH}</div>{LINKS}",
        [FINNISH.strip(), "Niin.", FINNISH.strip()],
    ),
    "markup, references and white space": (
        "<title>No</title><style>p{}</style><script>a = '</p><p>no'</script><ARTICLE>"
        "<P title='a>b'> x &lt;b&gt; &amp;amp; &#233;&#xE9;\n\t<b>bo</b>ld<br>1 < 2<!-- <p>no -->"
        "<span hidden>no</span><br> <br>next &am</ARTICLE><p",
        ["x <b> &amp; éé bold 1 < 2", "next &am"],
    ),
    "a state is no name": (
        f"<h1>Title</h1><div class='content has-sidebar'><p>{PROSE}<p>End.</div>",
        ["Title", PROSE, "End."],
    ),
    "a topic is no name": (
        f"{LINKS}<article class='post tag-cookies'><h2>Title</h2><p>{PROSE}</article>",
        ["Title", PROSE],
    ),
    "a denial is no name": (
        f"<article><h1>Title</h1><div class='article-body no-ads'><p>{PROSE}</div></article>",
        ["Title", PROSE],
    ),
    "a form around the whole page": (
        f"<form>{LINKS}<h2>Title</h2><p>{PROSE}<aside><h2>Us</h2>{OTHER_PROSE}</aside></form>",
        ["Title", PROSE],
    ),
    "running text outweighs a hint, and other text does not": (
        f"<article><h1>Title</h1><section id=side-effects><h2>Risks</h2><p>{PROSE}</section>"
        f"<div class=share-this>Tell a friend</div><section id=related-work><p>{OTHER_PROSE[:80]}"
        "</section></article>",
        ["Title", "Risks", PROSE, OTHER_PROSE[:80].strip()],
    ),
    "anchors of headings and comments in code": (
        f"<article><h1>Title</h1><h2><a href='#a'>Part</a></h2><p>{PROSE}"
        "<pre>a = 1 <span class=hljs-comment># one</span></pre></article>",
        ["Title", "Part", PROSE, "a = 1 # one"],
    ),
    "a list of comments": (
        f"<main><h1>Title</h1><p>{PROSE}<ol class=commentlist><li>{OTHER_PROSE * 2}</ol></main>",
        ["Title", PROSE],
    ),
    "comments under their heading": (
        f"<main><h1>Title</h1><p>{PROSE}<h3>3 Comments</h3><div><h4>Ann</h4>{OTHER_PROSE}</div>"
        f"<div>{OTHER_PROSE}</div></main>",
        ["Title", PROSE],
    ),
    "a section about comments": (
        f"<main><h1>Title</h1><p>{PROSE}<h2>Comments</h2><p>{PROSE}<h2>Loops</h2><p>{PROSE}</main>",
        ["Title", PROSE, "Comments", PROSE, "Loops", PROSE],
    ),
    "scripts whose tag ends in a slash": (
        "<article><script src=//a.b/>var x=1;</script><script src='a'/>var y;</script>"
        f"<script src='b'/><p>{PROSE}</article>",
        [PROSE],
    ),
    "an article element around the title alone": (
        f"<article><h1>Title</h1></article><div><p>{PROSE}<p>{PROSE}</div>{LINKS}",
        ["Title", PROSE, PROSE],
    ),
    "nothing but boilerplate": (f"{LINKS}<p>© 2020 Example", []),
}


@pytest.mark.parametrize("page, blocks", CASES.values(), ids=CASES)
def test_block_classification_rules(page, blocks):
    assert main_text(page) == "\n\n".join(blocks)


def generate_plain_page(rng):
    """Return a flat page with no semantic markup, and its blocks as (tag, text, is_link)."""
    blocks = []
    for _ in range(rng.randint(1, 12)):
        words = rng.choice([SENTENCE, SENTENCE, "shoes bags hats"]).split()
        text = " ".join(rng.choices(words, k=rng.choice([2, 8, 20, 30, 60])))
        blocks.append((rng.choice(["div", "div", "p", "h3"]), text, rng.random() < 0.2))
    templates = {False: "{}", True: "<a href=x>{}</a>"}
    return (
        "".join(
            f"<{tag}>{templates[is_link].format(text)}</{tag}>"
            for tag, text, is_link in blocks
        ),
        blocks,
    )


def reference_main_text(blocks):
    labels = []
    for tag, text, is_link in blocks:
        is_prose = sum(word in STOP_WORDS for word in text.split()) >= 0.15 * len(
            text.split()
        )
        if is_link or (len(text) >= 70 and not is_prose and tag == "div"):
            labels.append("bad")
        elif is_prose and len(text) >= 70:
            labels.append("good" if len(text) >= 180 else "fair")
        else:
            labels.append("unclear")
    lengths = [
        len(text) * (label != "bad") for (_, text, _), label in zip(blocks, labels)
    ]
    if "good" not in labels and max(lengths) >= 70:
        labels[lengths.index(max(lengths))] = "good"
    content_blocks = []
    for i, (tag, text, _) in enumerate(blocks):
        # If one side has no good or bad block, fall back to the nearest one on the other side.
        left, right = (
            next((label for label in side if label in ("good", "bad")), "bad") == "good"
            for side in (labels[i::-1] + labels[i:], labels[i:] + labels[i::-1])
        )
        if (
            right
            if tag == "h3"
            else (left or right) if labels[i] == "fair" else (left and right)
        ):
            content_blocks.append(text)
    return "\n\n".join(content_blocks)


def count_plain_page_mismatches():
    pages = [generate_plain_page(random.Random(seed)) for seed in range(1000)]
    return sum(main_text(page) != reference_main_text(blocks) for page, blocks in pages)


def test_plain_pages_match_reference_implementation():
    assert count_plain_page_mismatches() == 0


@pytest.mark.parametrize(
    ("name", "stand_in"),
    [
        ("first_pass", lambda blocks, *_: [BlockLabel.GOOD] * len(blocks)),
        ("second_pass", lambda _, labels, *rest: labels),
    ],
)
def test_both_classification_passes_are_required(
    medium_data, monkeypatch, name, stand_in
):
    pages = [page["html"] for page in read_table_rows(medium_data, "pages")]
    texts = list(map(main_text, pages))
    monkeypatch.setattr(f"sitegauge.llm.main_text.{name}", stand_in)
    assert count_plain_page_mismatches() > 300
    assert (
        sum(main_text(page) != text for page, text in zip(pages, texts))
        > len(pages) / 2
    )


@pytest.mark.parametrize(
    "junk", ["<a ", "<!--", '<a b="', "</x>", "<b><p>", "<script ", "&#99"]
)
def test_parses_malformed_html_in_linear_time(junk):
    start = time.process_time()
    page = f"<article><h1>Title</h1>{PROSE}</article>{junk * 50_000}{'9' * 5000};"
    assert main_text(page) == f"Title\n\n{PROSE}"
    assert time.process_time() - start < 10


def test_extracted_text_matches_article_content(spark, medium_data):
    rows_by_id = {
        row.page_id: row
        for row in queries.page_main_texts(spark, medium_data).collect()
    }
    for page in read_table_rows(medium_data, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = [re.sub("<.*?>", "", part) for part in re.split("<p>", article)]
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert rows_by_id[page["page_id"]][1:] == (page["url"], text, len(text))


def test_handles_edge_case_rows_and_empty_inputs(spark):
    rows = [(1, None, "old"), (None, "", None), *[(2, f"<p>{LONG_TEXT}", "old")] * 2]
    pages_df = add_conflicting_columns(
        make_df(spark, "page_id bigint, html string, text string", rows)
    )
    texts = sorted(row.text for row in extract_main_text(pages_df).collect())
    assert texts == ["", "", LONG_TEXT, LONG_TEXT]
    assert extract_main_text(pages_df.limit(0)).count() == 0
