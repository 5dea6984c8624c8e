"""Test line template mining against a pure Python reference implementation."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from seatkeeper.llm.line_templates import (
    WILDCARD,
    TemplateTree,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.compare import assert_rows_equal, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    prose,
    with_conflicting_columns,
)


def plain_shape(line: str) -> tuple:
    tokens = re.findall(r"[^ \t-\r]+", line)
    masked = [WILDCARD if re.search("[0-9@]|://", token) else token for token in tokens]
    return tuple(masked if masked.count(WILDCARD) < len(tokens) else tokens)


def reference_clean_lines(
    rows: list[tuple], tree: TemplateTree, keep_first: bool
) -> list[tuple]:
    doc_ids_by_shape = defaultdict(set)
    for doc_id, text in rows:
        for shape in filter(None, map(plain_shape, (text or "").split("\n"))):
            doc_ids_by_shape[shape].add(doc_id)
    support = Counter()
    for shape, doc_ids in doc_ids_by_shape.items():
        support.update(
            {
                (len(shape), shape[: tree.depth], *field): len(doc_ids)
                for field in enumerate(shape)
            }
        )

    def infer_template(shape: tuple) -> tuple:
        prefix = shape[: tree.depth]
        fields = list(enumerate(shape))[tree.depth :]
        suffix_support = [
            (support[len(shape), prefix, position, token], token)
            for position, token in fields
        ]
        support_cutoff = (
            sorted(suffix_support, reverse=True)[
                math.ceil(tree.similarity * len(suffix_support)) - 1
            ][0]
            if suffix_support
            else 0
        )
        return (
            (
                *prefix,
                *(
                    token if count >= support_cutoff else WILDCARD
                    for count, token in suffix_support
                ),
            )
            if support_cutoff >= tree.min_docs
            else shape
        )

    doc_ids_by_template = defaultdict(set)
    for shape, doc_ids in doc_ids_by_shape.items():
        doc_ids_by_template[infer_template(shape)] |= doc_ids

    def should_keep(doc_id: int, line: str) -> bool:
        doc_ids = doc_ids_by_template[infer_template(plain_shape(line))]
        return len(doc_ids) < tree.min_docs or keep_first and doc_id == min(doc_ids)

    return [
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(doc_id, line)
            ),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    ("session", "keep_first"), [("spark", False), ("crowded_spark", True)]
)
def test_drop_recurring_lines_matches_reference(request, session, keep_first):
    rng, tree = Random(1), TemplateTree(min_docs=3)
    tokens = ["a"] * 20 + ["b", "b", "7", "x@y", "s://t", "a/b", *VOCABULARY[:6]]

    def generate_line() -> str:
        return rng.choice([" ", " ", "  ", "\t"]).join(
            rng.choices(tokens, k=rng.randrange(9))
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 6))) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    rows = list(enumerate(texts + ["a a\n" * 20_000 + "the end"]))
    cleaned_df = drop_recurring_lines(
        documents(request.getfixturevalue(session), rows), tree, keep_first=keep_first
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        reference_clean_lines(rows, tree, keep_first),
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(cleaned_df))


def test_masks_variable_fields_and_preserves_prose(spark):
    rng = Random(2)
    bodies = [f"Posted by {prose(rng, 7)}\n\n{prose(rng, 90)}" for _ in range(30)]
    texts = [
        f"Posted by {VOCABULARY[n]} on 2020-01-{n} in the general forum\n{body}\nPage {n} of 30"
        for n, body in enumerate(bodies)
    ]
    docs_df = documents(spark, enumerate(texts))
    cleaned_df = drop_recurring_lines(docs_df).select(
        "doc_id", "text", "n_lines", "n_dropped"
    )
    assert_rows_equal(cleaned_df, [(n, body, 7, 2) for n, body in enumerate(bodies)])
    expected = [
        ("Posted by <*> on <*> in the general forum", 30, texts[0].split("\n")[0]),
        ("Page <*> of <*>", 30, "Page 0 of 30"),
    ]
    assert_rows_equal(find_recurring_templates(docs_df), expected)


def test_masks_low_cardinality_and_skewed_fields(spark):
    lines = [
        f"Filed under {a} by the desk in {b} today"
        for a in VOCABULARY[:6]
        for b in VOCABULARY[:6]
    ]
    lines += [
        f"Last edited by {name} some time ago" for name in ["admin"] * 20 + ["guest"]
    ]
    templates_df = find_recurring_templates(documents(spark, enumerate(lines))).drop(
        "example"
    )
    assert_rows_equal(
        templates_df,
        [
            ("Filed under <*> by the desk in <*> today", 36),
            ("Last edited by <*> some time ago", 21),
        ],
    )


def test_deduplicates_long_lines_across_two_documents_and_drops_single_constant_token_templates(
    spark,
):
    passage = prose(Random(3), 60, line_words=60)
    shared_text = f"{passage}\nThank you"
    timestamped_texts = [f"Updated 2024-01-0{n} 12:3{n}\n{n} {n}" for n in range(1, 6)]
    cleaned_df = drop_recurring_lines(
        documents(spark, enumerate([shared_text, shared_text, *timestamped_texts]))
    )
    expected = [shared_text, "Thank you", *(f"{n} {n}" for n in range(1, 6))]
    assert_rows_equal(cleaned_df.select("doc_id", "text"), list(enumerate(expected)))


def test_duplicate_rows_count_once_and_rows_sharing_an_id_are_not_merged(spark):
    rows = [(1, "twice")] * 2 + [
        (2, "menu\nown"),
        (2, "other\nmenu"),
        (None, "menu"),
        (None, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    cleaned_df = drop_recurring_lines(
        docs_df, TemplateTree(min_docs=2), keep_first=True
    )
    assert cleaned_df.columns == [*docs_df.columns, "n_lines", "n_dropped"]
    expected = [(1, "twice")] * 2 + [
        (2, "own"),
        (2, "other"),
        (None, "menu"),
        (None, None),
    ]
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "doc"),
        [(*row, "theirs") for row in expected],
    )


def test_empty_input_produces_no_rows(spark):
    assert_rows_equal(drop_recurring_lines(documents(spark, [])), [])
