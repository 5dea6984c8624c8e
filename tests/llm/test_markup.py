"""Test HTML page parsing with synthetic markup."""

import pytest

from seatkeeper.llm.markup import attributes, parse_page


@pytest.mark.parametrize(
    ("digits", "character"),
    [
        ("233", "é"),
        ("0" * 5000 + "233", "é"),
        ("9" * 5000, "\ufffd"),
        ("0" * 5000, "\ufffd"),
    ],
    ids=["plain", "padded", "huge", "zero"],
)
def test_decodes_numeric_character_references_of_any_length(digits, character):
    page = parse_page(
        f"<title>&#{digits};</title><p>a&#{digits};b <a href='&#{digits}'>"
    )
    assert page.title == character
    assert [block.text for block in page.blocks()] == [f"a{character}b"]
    assert list(map(attributes, page.anchors)) == [{"href": character}]
