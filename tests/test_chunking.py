from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.operators.chunking import chunk_pages, split_text


def test_examples_size_10_overlap_4():
    cases = {
        "aaa bbb ccc ddd": ["aaa bbb", "bbb ccc", "ccc ddd"],
        "aaaa\n\nbbbb\n\ncc": ["aaaa\n\nbbbb", "cc"],
        "one two.six ten": ["one two", ".six ten"],
        "hi\naaa bbb ccc": ["hi", "aaa bbb", "bbb ccc"],
        "abcdefghijklmno": ["abcdefghijklmno"],
        "   ": [],
    }
    for text, expected in cases.items():
        assert split_text(text, 10, 4) == expected, text


def test_null_and_empty():
    assert split_text(None) == []
    assert split_text("") == []
    assert split_text("\f\r\n \t") == []


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab .\n\té")), max_size=200),
       st.integers(min_value=3, max_value=30), st.integers(min_value=0, max_value=10))
def test_chunks_are_trimmed_pieces_of_the_text(text, size, overlap):
    chunks = split_text(text, size, overlap)
    for c in chunks:
        assert c and c == c.strip(" \t\r\n\f")
        assert c in text
        # Only a piece that no later separator can cut may exceed the size;
        # its own separator can only stand at its start.
        if len(c) > size:
            assert " " not in c and "\n" not in c and "." not in c[1:]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("abc")), min_size=1, max_size=5), min_size=1, max_size=40))
def test_words_without_overlap_are_all_kept_in_order(words):
    text = " ".join(words)
    chunks = split_text(text, 12, 0)
    assert " ".join(chunks).split() == text.split()


def test_chunk_pages_numbers_chunks_per_page(spark):
    # Made-up pages for the test, including a blank page and a form feed.
    pages = spark.createDataFrame(
        [(1, 1, "aaa bbb ccc ddd"), (1, 2, "   "), (2, 1, "x\fy"), (3, 1, None)],
        "doc_id bigint, page int, text string")
    rows = sorted(tuple(r) for r in chunk_pages(pages, 10, 4).collect())
    assert rows == [(1, 1, 0, "aaa bbb"), (1, 1, 1, "bbb ccc"), (1, 1, 2, "ccc ddd"), (2, 1, 0, "x\fy")]
