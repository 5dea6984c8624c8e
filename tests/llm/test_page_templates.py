"""Tests for page template inference, using synthetic sites with known article text."""

import time
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatkeeper.llm.markup import parse_page
from seatkeeper.llm.page_templates import Template, infer_templates, extract_main_text
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import prose, with_conflicting_columns
from tests.tables import make_df

COOKIE_NOTICE = "This site stores your choices on your device. " * 12
# Only the first layout uses semantic markup. For the others, extraction relies on the inferred template.
LAYOUTS = [
    "<!DOCTYPE html><title>{title}</title><body class=has-sidebar><header><h1>Site</h1></header><nav>{links}</nav>"
    "<main><article><header><h1>{title}</h1><p>By {word}</header>{body}<div class=ad-slot>{junk}</div></article>"
    "<section id=comments><article>{junk}</article></section></main><aside>{junk}</aside><footer>{junk}</footer>",
    "<body><div class=k1>{links}</div><div class=k2>{legal}</div><div class=k3><h1>{title}</h1><div class=k4>"
    "<p>Print this page</p>{body}<div class=k5>{links}</div><p>Tell a friend!</p></div></div>{replies}</body>",
    "<table><tr><td>{links}<td><h1>{title}</h1>{body}<form>{word}<input></form><td>{legal}<p>{word}</table>",
]


def generate_site(rng: Random, layout: str, n_pages: int) -> list[tuple[str, str]]:
    pages = []
    for _ in range(n_pages):
        title, *paragraphs = (
            prose(rng, rng.randint(3, 40)) for _ in range(rng.randint(3, 9))
        )
        html = layout.format(
            title=title,
            body="".join(f"<p>{paragraph}" for paragraph in paragraphs),
            links="".join(
                f"<a href='/{i}'>{prose(rng, 2)}</a> " for i in range(rng.randint(3, 6))
            ),
            replies="".join(
                f"<div class=k6><p>{prose(rng, 9)}</div>"
                for _ in range(rng.randrange(9))
            ),
            junk=prose(rng, 300),
            word=prose(rng, 1),
            legal=COOKIE_NOTICE,
        )
        pages.append((html, " ".join([title, *paragraphs])))
    return pages


def make_pages_df(spark, rows):
    return make_df(spark, list(rows), page_id="bigint", url="string", html="string")


@pytest.mark.parametrize("session", ["spark", "crowded_spark"])
def test_extracts_articles_from_each_layout_and_mixed_layout_host(request, session):
    rng = Random(1)
    hosts = [*zip("abc", LAYOUTS), ("mixed", LAYOUTS[0]), ("MIXED", LAYOUTS[1])]
    pages = [
        (f"https://{host}.example/p", *page)
        for host, layout in hosts
        for page in generate_site(rng, layout, 25)
    ]
    pages_df = make_pages_df(
        request.getfixturevalue(session),
        ((i, url, html) for i, (url, html, _) in enumerate(pages)),
    )
    result_df = extract_main_text(with_conflicting_columns(pages_df))
    expected = [
        (i, url, text, len(text), True) for i, (url, _, text) in enumerate(pages)
    ]
    assert_rows_equal(
        result_df.withColumn("n_template_classes", result_df.n_template_classes > 0),
        expected,
    )


@pytest.mark.parametrize("n_menu_items", [1, 2100])
def test_extracts_full_multi_slot_article_from_rare_layout(spark, n_menu_items):
    menu = "<nav>" + "".join(f"<p>Item {i}" for i in range(n_menu_items)) + "</nav>"
    common_pages = [
        (f"<div class=text><p>Story {i}</div>", f"Story {i}") for i in range(60)
    ]
    layout = "{menu}<div class=lead>Lead {n}</div><div class=k1><div class=body><p>The body {n}<p>Print</div></div>"
    rare_pages = [
        (
            layout.format(menu=menu, n=i) + f"<div>{COOKIE_NOTICE}</div>",
            f"Lead {i} The body {i}",
        )
        for i in range(5)
    ]
    pages_df = make_pages_df(
        spark,
        (
            (i, "http://a.example", html)
            for i, (html, _) in enumerate(common_pages + rare_pages)
        ),
    )
    expected = [(i, text) for i, (_, text) in enumerate(common_pages + rare_pages)]
    assert_rows_equal(extract_main_text(pages_df).select("page_id", "text"), expected)


def test_preserves_text_of_duplicate_pages_with_unique_layout(spark):
    articles = [("text", f"Story {i}") for i in range(60)] + [
        ("feature", "One long story.")
    ] * 5
    pages_df = make_pages_df(
        spark,
        (
            (1, "http://a.example", f"<div class={css_class}><p>{text}</div>")
            for css_class, text in articles
        ),
    )
    assert_rows_equal(
        extract_main_text(pages_df).select("text"), [(text,) for _, text in articles]
    )


def test_groups_tokens_by_occurrence_vector_and_keeps_other_repeats_as_content(spark):
    def render_page(i: int) -> str:
        box = "<div class=box><p>Offer</p><p>Buy now</p></div>" * (i % 2)
        return f"<div class=text><p>Welcome</p>{'<p>Often said.' * (i % 3 > 0)}<p>Story {i} goes on.</p>{box}</div>"

    pages_df = make_pages_df(
        spark, ((i, "http://a.example", render_page(i)) for i in range(12))
    )
    ((_, classes),) = collect_rows(infer_templates(pages_df))
    # The <p> tag occurs twice per box, so it is not in the equivalence class of the box and its two text nodes.
    assert [(entry["support"], entry["size"]) for entry in classes] == [(12, 3), (6, 3)]
    expected = [
        ("Often said. " * (i % 3 > 0) + f"Story {i} goes on.", 1 + i % 2)
        for i in range(12)
    ]
    assert_rows_equal(
        extract_main_text(pages_df).select("text", "n_template_classes"), expected
    )


def test_equivalence_classes_are_independent_of_partitioning_and_duplicates(spark):
    boxes = ["<div class=odd><p>Offer</div>", "<div class=even><p>Notice</div>"]
    rows = [
        (i, "http://a.example", f"<div class=text><p>Story {i}</div>{boxes[i % 2]}")
        for i in range(12)
    ] * 2
    templates_df = infer_templates(make_pages_df(spark, rows))
    ((_, classes),) = template_rows = collect_rows(templates_df)
    assert [(entry["support"], entry["size"]) for entry in classes] == [
        (24, 3),
        (12, 3),
        (12, 3),
    ]
    assert (
        collect_rows(
            infer_templates(make_pages_df(spark, reversed(rows)).repartition(5))
        )
        == template_rows
    )
    assert templates_df._jdf.queryExecution().analyzed().deterministic()


def test_class_matches_only_when_ordered_and_properly_nested_in_parent():
    def make_class(parent: int, *tokens: int) -> dict:
        return {
            "support": 9,
            "members": [
                {"token": token, "parent": parent, "prose": 0} for token in tokens
            ],
        }

    template = Template([make_class(1, 1, 2), make_class(1, 3, 4)])
    assert template.match([1, 3, 9, 4, 2]) == [[0, 4], [1, 3]]
    assert template.match([1, 4, 3, 2]) == [[0, 3]]
    assert template.match([1, 3, 2, 4]) == [[0, 2]]
    assert template.match([2, 3, 4, 1]) == []


def test_extracts_expected_text_from_edge_case_pages(spark):
    long_article_lines = prose(Random(2), 100_000, line_words=10).split("\n")
    cases = [
        (None, ""),
        ("", ""),
        ("just 1 < 2 🙂 text", "just 1 < 2 🙂 text"),
        ("<nav>only a menu</nav>", ""),
        ("<p>a&amp;b&nbsp;&#233;\n\t&lt;i&gt; un<b>bro</b>ken", "a&b é <i> unbroken"),
        ("<p>one<br>next<!-- <p>no --></P><p>last", "one next last"),
        (
            '<SCRIPT>"</p><p>"</script><p title="a>b">kept<button>no</button> on<i hidden>no</i><style>',
            "kept on",
        ),
        ("<div>first</div><div>other</div>", "first other"),
        ("<div class=lead>lead</div><div class=body>and body</div>", "lead and body"),
        (
            "<form><div class=sidebar-layout><article><h1>wrapped</h1></article></div></form>",
            "wrapped",
        ),
        (
            "<div class=sidebar-wrap><div><h1>Head</h1><p>and story</div><div>other</div></div>",
            "Head and story",
        ),
        (
            "<div><h1>Short</h1><ul><li>item</ul><ul><li><a href=x>menu</a></ul></div><div>a long reply",
            "Short item",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<article><p>" + "<p>".join(long_article_lines), " ".join(long_article_lines)),
    ]
    rows = [(None, url, html, text) for url in (None, "no url") for html, text in cases]
    rows += [
        (1, "http://copies.example", "<article><p>One story.</article>", "One story.")
    ] * 6
    result_df = extract_main_text(make_pages_df(spark, (row[:3] for row in rows))).drop(
        "n_template_classes"
    )
    assert_rows_equal(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    )
    assert_rows_equal(extract_main_text(make_pages_df(spark, [])), [])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ / = \" ' <!-- --> & a p div li td script svg hidden x".split()
            + [" ", "\n"]
        )
    )
)
def test_parsed_blocks_are_non_empty_with_normalised_whitespace(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in parse_page("".join(fragments)).blocks()
    )


@pytest.mark.parametrize(
    "fragment",
    ["<a b='", "<!--", "<script>", "<script ", "<title/><", "</i><b hidden>", "<p a="],
)
def test_parses_pathological_markup_in_linear_time(fragment):
    start = time.process_time()
    parse_page(fragment * 50_000)
    assert time.process_time() - start < 5
