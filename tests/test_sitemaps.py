"""Tests for sitemap parsing and validation. The malformed documents are synthetic."""

import random
import time
from datetime import date
from xml.etree import ElementTree

import pytest

from sitegauge.operators import sitemaps
from sitegauge.plans.discovery import sitemap_health
from tests.support import (
    make_df,
    make_response,
    run_sql,
    sitemap_index,
    collect_tuples,
    urlset,
)

A = "<url><loc>a</loc></url>"
B = "<url><loc>b</loc></url>"


def documents(spark, bodies):
    return make_df(spark, "sitemap_url int, body string", enumerate(bodies))


def collect_sitemap_locs(spark, bodies):
    bodies = list(bodies)
    locs_by_body = {body: [] for body in bodies}
    entries_df = sitemaps.parse_sitemaps(documents(spark, bodies))
    for body_index, loc in collect_tuples(entries_df, "sitemap_url", "loc"):
        locs_by_body[bodies[body_index]].append(loc)
    return locs_by_body


def test_extracts_only_first_direct_loc_of_top_level_entries(spark):
    expected = {
        f'\ufeff\n<?xml version="1.0"?><!DOCTYPE urlset><urlset a="x>y">{A}</urlset>': [
            "a"
        ],
        "<s:urlset><s:url ><s:loc id='1'>a</s:loc ></s:url></s:urlset>": ["a"],
        "<urlset><url><i:image><i:loc>x</i:loc></i:image><br/><loc>a</loc></url></urlset>": [
            "a"
        ],
        "<urlset><url><loc>a</loc><loc>b</loc></url></urlset>": ["a"],
        f"<urlset><url><loc/><loc>x</loc></url><url/><url><loc> </loc></url>{B}</urlset>": [
            "b"
        ],
        f"<urlset><!-- {A} <sitemapindex> -->{B}</urlset>": ["b"],
        f"<urlset><group>{A}</group><urls><loc>x</loc></urls>{B}</urlset>": ["b"],
        f"<urlset><url>{B}<loc>a</loc></url></urlset>": ["a"],
        "<urlset><URL><loc>x</loc></URL><url><LOC>x</LOC></url></urlset>": [],
        f"<sitemapindex>{A}<sitemap><loc>b</loc></sitemap></sitemapindex>": ["b"],
    }
    assert collect_sitemap_locs(spark, expected) == expected


def test_recovers_complete_entries_from_malformed_documents(spark):
    expected = {
        f"<urlset>{A}<url><loc>b</loc>": ["a"],
        f"<urlset>{A}<!-- {B}": ["a"],
        f"<urlset><url><loc>x</loc>{A}{B}</urlset>": ["a", "b"],
        f"Warning: made up\n<urlset><br>{A}</urlset>": ["a"],
        f"\x1f\ufffd\x08<urlset>{A}</urlset>": [],
        "https://a.example/\nhttps://a.example/b": [],
        f"<html><body><p>{A}</body></html>": [],
        "": [],
        None: [],
    }
    assert collect_sitemap_locs(spark, expected) == expected


def test_parses_large_body_of_unclosed_tags_within_time_limit(spark):
    tags = [f"<user{i}@example.org> wrote from this location" for i in range(100_000)]
    interleaved = "".join(tag + A * (i % 1000 == 0) for i, tag in enumerate(tags))
    expected = {
        f"<html>{''.join(tags)}</html>": [],
        f"<urlset>{interleaved}<group>{B}</group></urlset>": ["a"] * 100,
        f"<urlset><url>{''.join(tags)}<loc>a</loc></url>{B}": ["a", "b"],
    }
    start = time.monotonic()
    assert list(collect_sitemap_locs(spark, expected).values()) == list(
        expected.values()
    )
    assert time.monotonic() - start < 60 and min(map(len, expected)) > 4_500_000


def test_random_malformed_documents_match_depth_counting_reference(spark):
    rng = random.Random(4)
    tag_pairs = {"<g>": "</g>", "<h a='>'>": "</h >"}
    vocabulary = [
        A,
        B,
        *tag_pairs,
        *tag_pairs.values(),
        "<g>",
        "</g>",
        "<loc>c</loc>",
        "<g/>",
        "</g x>",
    ]
    vocabulary += ["<!-- </g> -->", "<![CDATA[<h>]]>", "é < ", "<g", "</url>"]

    def extract_top_level_locs(tokens):
        locs, pos = [], 0
        while pos < len(tokens):
            locs += [tokens[pos][10]] if tokens[pos] in (A, B) else []
            depth = 0
            for end in range(pos, len(tokens)) if tokens[pos] in tag_pairs else ():
                depth += (tokens[end] == tokens[pos]) - (
                    tokens[end] == tag_pairs[tokens[pos]]
                )
                if not depth:
                    pos = end
                    break
            pos += 1
        return sorted(locs)

    cases = [rng.choices(vocabulary, k=rng.choice([14, 60])) for _ in range(1000)]
    expected = {
        "<urlset>" + "".join(tokens): extract_top_level_locs(tokens) for tokens in cases
    }
    assert (
        collect_sitemap_locs(spark, expected) == expected
        and sum(map(len, expected.values())) > 1000
    )


@pytest.mark.parametrize(
    ("root", "entry"), [("urlset", "url"), ("sitemapindex", "sitemap")]
)
def test_deeply_nested_same_name_tags_match_strict_parser(spark, root, entry):
    rng = random.Random(entry)

    def random_filler():
        loc = f"<loc>{rng.randrange(10**6)}</loc>"
        return "".join(
            rng.choices(["", "", loc, f"<{entry}>{loc}</{entry}>", "<e/>"], k=2)
        )

    def random_subtree():
        tag = rng.choice(["e", entry])
        text = random_filler()
        for _ in range(rng.choice([1, 2, 3, 4, 5, 50])):
            text = f"<{tag}>{random_filler()}{text}{random_filler()}</{tag}>"
        return text

    def random_child():
        return rng.choice(
            [
                random_subtree(),
                random_filler(),
                f"<{entry}>{random_subtree()}{random_filler()}{random_subtree()}</{entry}>",
            ]
        )

    bodies = [
        f"<{root}>{''.join(random_child() for _ in range(6))}</{root}>"
        for _ in range(150)
    ]
    entries = {body: ElementTree.fromstring(body).findall(entry) for body in bodies}
    locs = {
        body: [element.findtext("loc") for element in entries[body]] for body in bodies
    }
    assert collect_sitemap_locs(spark, bodies) == {
        body: sorted(filter(None, locs[body])) for body in bodies
    }


def test_index_edges_exclude_nested_sitemap_elements_at_any_depth(spark):
    def make_nested_index(tag, depth):
        subtree = f"{f'<{tag}>' * depth}<sitemap><loc>deep</loc></sitemap>{f'</{tag}>' * depth}"
        return f"<sitemapindex>{subtree}<sitemap>{subtree}<loc>top</loc></sitemap>{subtree}</sitemapindex>"

    cases = [
        (tag, depth)
        for tag in ("sitemap", "group")
        for depth in (1, 2, 3, 4, 50, 20_000)
    ]
    rows = [
        make_response(response_id, f"{case}", make_nested_index(*case))
        for response_id, case in enumerate(cases)
    ]
    edges_df = sitemaps.extract_index_edges(make_df(spark, "responses", rows))
    assert collect_tuples(edges_df) == sorted((f"{case}", "top") for case in cases)


def test_text_is_decoded_exactly_once(spark):
    decoded = {
        " \n<![CDATA[a&amp;</loc>]]> ": "a&amp;</loc>",
        "a&amp;b&lt;&gt;&quot;&apos;": "a&b<>\"'",
        "&amp;lt;&amp;#45;&#38;amp;": "&lt;&#45;&amp;",
        "&#233;&#x1F600;&#x26;": "é😀&",
        "a&b=1&nbsp;&#0;&#xD800;&#99999999999;&": "a&b=1&nbsp;&#0;&#xD800;&#99999999999;&",
        "a<!-- x -->b<![CDATA[]]>&#160;": "ab",
    }
    expected = {urlset(raw): [text] for raw, text in decoded.items()}
    assert collect_sitemap_locs(spark, expected) == expected


def test_random_documents_match_strict_parser(spark):
    rng = random.Random(3)
    text_fragments = [
        "a",
        "b ",
        "&amp;",
        "&#65;",
        "<![CDATA[<url>]]>",
        "<!-- </url> -->",
        "<?x <a>?>",
    ]

    def random_element(depth):
        tag = rng.choice(["url", "url", "loc", "loc", "other"])
        if tag == "loc" or depth == 0:
            content = "".join(rng.choices(text_fragments, k=rng.randint(0, 3)))
        else:
            content = "".join(
                random_element(depth - 1) for _ in range(rng.randint(0, 3))
            )
        return f"<{tag}>{content}</{tag}>" if content else f"<{tag} />"

    def parse_locs_strict(body):
        entries = ElementTree.fromstring(body).findall("url")
        return sorted(
            filter(None, (entry.findtext("loc", "").strip() for entry in entries))
        )

    bodies = [
        "<urlset>" + "".join(random_element(2) for _ in range(6)) + "</urlset>"
        for _ in range(300)
    ]
    assert collect_sitemap_locs(spark, bodies) == {
        body: parse_locs_strict(body) for body in bodies
    }


def test_large_sitemap_is_parsed_without_truncation(spark):
    large_last_entry = "<url>" + "<x>y</x>" * 50_000 + "<loc>last</loc></url></urlset>"
    body = urlset(*(f"https://a.example/{n}" for n in range(50_000))).replace(
        "</urlset>", large_last_entry
    )
    locs = collect_sitemap_locs(spark, [body])[body]
    assert len(locs) == 50_001 and "last" in locs


def test_modified_on_uses_first_lastmod(spark):
    lastmod_tags = [
        "<lastmod> 2025-01-02T23:00Z</lastmod><lastmod>2026-01-01</lastmod>"
    ]
    lastmod_tags += ["<lastmod>x</lastmod>", ""]
    bodies = [
        f"<urlset><url>{text}<loc>a</loc></url></urlset>" for text in lastmod_tags
    ]
    entries_df = sitemaps.with_modified_on(
        sitemaps.parse_sitemaps(documents(spark, bodies))
    )
    expected = [(0, date(2025, 1, 2)), (1, None), (2, None)]
    assert collect_tuples(entries_df, "sitemap_url", "modified_on") == expected


def test_health_flags_and_counts(spark):
    bodies = [
        "\ufeff " + urlset("a", "a", "b.pdf"),
        urlset("a&b"),
        sitemap_index("b.zip"),
        None,
    ]
    assert collect_tuples(sitemaps.check_sitemaps(documents(spark, bodies))) == [
        (0, "urlset", False, 3, 2, 1),
        (1, "urlset", True, 1, 1, 0),
        (2, "index", False, 1, 1, 0),
        (3, "urlset", True, 0, 0, 0),
    ]


def test_health_of_reachable_sitemaps_matches_sql_reference(spark, awkward_data):
    reachable_sitemaps = run_sql(
        awkward_data,
        """
        SELECT url, coalesce(body, '') AS text, count(loc), count(DISTINCT loc),
               count(DISTINCT loc) FILTER (is_asset AND kind = 'urlset')
        FROM latest_responses LEFT JOIN response_entries USING (response_id)
        WHERE status < 400 AND url IN (SELECT sitemap_url FROM sitemap_tree)
        GROUP BY ALL
        """,
    )

    def is_malformed(body):
        try:
            ElementTree.fromstring(body.removeprefix("\ufeff").lstrip())
        except ElementTree.ParseError:
            return True
        return False

    expected = [
        (
            url,
            "index" if "sitemapindex" in body else "urlset",
            is_malformed(body),
            *counts,
        )
        for url, body, *counts in collect_tuples(reachable_sitemaps)
    ]
    assert {row[2] for row in expected} == {False, True}
    assert collect_tuples(sitemap_health(spark, awkward_data)) == expected
