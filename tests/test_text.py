"""Tests for text cleaning, message stripping and tokenization."""

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join

from corpusmill.functions import messages, text, tokens
from tests.support import evaluate


def assert_cases(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def test_normalize_removes_urls_first_and_tags_last(spark):
    assert_cases(
        spark,
        text.normalize,
        {
            " A <b> B http://x ": "a  b",
            "HTTP://X a<br>b": "http://x ab",
            "a\xa0\u2028\tb < c": "a b < c",
            "http": "http",
            None: "",
        },
    )


def test_word_count_splits_on_plain_spaces_only(spark):
    assert_cases(spark, text.word_count, {"a  b ": 4, "é\tb\nc": 1, "": 1, None: 1})


def test_whitespace_characters_match_unicode_white_space_property():
    all_chars = "".join(map(chr, range(0x4000)))
    assert text.WHITESPACE_CHARACTERS == "".join(
        regex.findall(r"\p{White_Space}", all_chars)
    )


def test_header_ends_at_first_empty_line(spark):
    assert_cases(
        spark,
        messages.strip_header,
        {
            "H: 1\n\nx\n\ny": "x\n\ny",
            "no header": "",
            "H\r\n\r\nx": "",
            "\n\n\nx": "\nx",
        },
    )


def test_quotes_are_dropped_unless_indented(spark):
    assert_cases(
        spark,
        messages.strip_quotes,
        {"Kim wrote:\n> old\n > kept\n|x\nnew WROTE:": " > kept\nnew WROTE:", ">": ""},
    )


def test_footer_starts_at_last_blank_or_hyphen_line(spark):
    assert_cases(
        spark,
        messages.strip_footer,
        {
            "body\n--\nsig\n": "body",
            " p1\n\np2\n \xa0\np3": "p1\n\np2",
            "body\n- -\nmore": "body\n- -\nmore",
            "--\nsig": "--\nsig",
            " one ": " one ",
            "": "",
        },
    )


def reference_word_tokens(value):
    word_tokens = []
    for token in regex.findall(
        r"[\p{L}\p{N}_]+(?:['-][\p{L}\p{N}_]+)*|\P{White_Space}", value
    ):
        contraction = regex.fullmatch(r"(.+)(n't|'s|'m|'d|'re|'ve|'ll)", token)
        word_tokens.extend(contraction.groups() if contraction else [token])
    return word_tokens


FRAGMENTS = [
    "n",
    "t",
    "s",
    "ll",
    "re",
    "'",
    "'",
    "-",
    " ",
    "a",
    "_",
    "7",
    ".",
    "n't",
    "\U0001d400",
    "\U0001f600",
]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join),
        min_size=100,
        max_size=100,
    )
)
def test_tokenize_words_matches_reference_tokenizer(spark, values):
    actual = evaluate(
        spark, lambda value: tokens.tokenize_words(value, punctuation=True), values
    )
    assert actual == [reference_word_tokens(value) for value in values]


def test_terms_are_lowercase_tokens_of_at_least_two_characters(spark):
    assert_cases(
        spark,
        tokens.terms,
        {"A Café, a_1 x-ray ½½": ["café", "a_1", "ray", "½½"], None: []},
    )


def test_ngrams_overlap_and_require_at_least_n_tokens(spark):
    assert_cases(
        spark,
        lambda value: tokens.ngrams(tokens.tokenize_on_whitespace(value), (2, 3)),
        {
            "a b c": ["a b", "b c", "a b c"],
            "a": [],
            "": [],
        },
    )


def test_character_ngrams_count_code_points(spark):
    assert_cases(
        spark,
        lambda value: tokens.character_ngrams(value, (3, 4)),
        {
            "\U0001d400b": ["<\U0001d400b", "\U0001d400b>", "<\U0001d400b>"],
            "aaaa": ["<aa", "aaa", "aa>", "<aaa", "aaaa", "aaa>"],
        },
    )


@pytest.mark.parametrize("unit", ["<", "a-", "n'", " ", "\n-x", "\n "])
def test_long_repetitive_input_does_not_overflow_or_hang(spark, unit):
    def get_output_lengths(value):
        results = [
            text.normalize(value),
            messages.strip_footer(value),
            array_join(tokens.tokenize_words(value), ""),
        ]
        return array(*map(F.length, results))

    (lengths,) = evaluate(spark, get_output_lengths, [f"x{unit * 300_000}x"])
    assert all(length > 0 for length in lengths)
