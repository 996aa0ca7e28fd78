"""Tests for stemming, lemmatization and the text cleaning pipelines."""

from collections import Counter

import pytest

from corpusmill.core.rows import create_local_dataframe
from corpusmill.functions.stemming import stem
from corpusmill.operators.text import cleaning
from corpusmill.operators.text.lexicon import Lexicon
from corpusmill.plans import reviews
from tests.support import (
    assert_same_rows,
    make_lexicon,
    run_sql,
    collect_sorted_rows,
    word_rows,
)

STEMS = {
    "plurals": "caresses:caress ponies:poni ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi batteries:batteri",
    "possessives": "dog's:dog dogs':dog 'tis:tis n't:n't 've:ve",
    "tenses": "walking:walk agreed:agre feed:feed hopping:hop hoping:hope luxuriated:luxuri sing:sing added:ad",
    "final y": "cry:cri by:by say:say happy:happi saying:say enjoyed:enjoy yearly:year",
    "compound suffixes": "relational:relat generalization:general analogies:analog fluently:fluentli",
    "deriving suffixes": "conditional:condit hopefulness:hope formative:format electrical:electr goodness:good",
    "residual suffixes": "consignment:consign adoption:adopt agreement:agreement consistency:consist",
    "last letters": "controlling:control rolling:roll knives:knive constable:constabl",
    "several steps": "consolatory:consolatori consolingly:consol conspicuously:conspicu conspirators:conspir",
    "short words": "knackeries:knackeri kneaded:knead knees:knee knightly:knight knitting:knit knocker:knocker",
    "prefixes": "generous:generous communism:communism arsenal:arsenal universal:univers",
    "exceptions": "skies:sky dying:die news:news early:earli herrings:herring proceeds:proceed",
    "other letters": "cafés:café naïvely:naïv 商品s:商品s",
}


@pytest.mark.parametrize("group", STEMS)
def test_stems(group):
    expected = dict(pair.split(":") for pair in STEMS[group].split())
    assert {word: stem(word) for word in expected} == expected


def test_clean_reviews_stems_filtered_tokens(spark, awkward_tables):
    expected = [
        (
            row["review_id"],
            *(
                " ".join(map(stem, row[field]))
                for field in ("summary_tokens", "text_tokens")
            ),
        )
        for row in run_sql("filter_tokens", awkward_tables).to_pylist()
    ]
    assert_same_rows(
        collect_sorted_rows(reviews.clean_reviews(spark, awkward_tables)), expected
    )


def test_stem_table_counts_tokens_and_forms(spark, small_tables):
    rows = run_sql("filter_tokens", small_tables).to_pylist()
    token_counts = Counter(
        token for row in rows for token in row["summary_tokens"] + row["text_tokens"]
    )
    forms_per_stem = Counter(map(stem, token_counts))
    assert max(forms_per_stem.values()) > 1
    expected = [
        (token, stem(token), count, forms_per_stem[stem(token)])
        for token, count in token_counts.items()
    ]
    assert_same_rows(
        collect_sorted_rows(reviews.stem_table(spark, small_tables)), expected
    )


def test_lemma_is_shortest_known_noun(spark):
    irregular_rows = [
        ("irregular", "mice", "mouse", "WORD", 1.0),
        ("irregular", "boxes", "unlisted", "WORD", 1.0),
    ]
    lexicon = make_lexicon(
        spark,
        word_rows("noun", "bus buse glass glasses wolf box mouse") + irregular_rows,
    )
    lines_df = create_local_dataframe(
        spark,
        [(1, "buses glasses wolves mice boxes Wolves"), (2, " ")],
        "id int, text string",
    )
    assert collect_sorted_rows(
        cleaning.lemmatize_lines(lines_df, "id", "text", lexicon)
    ) == [
        (1, "bus glass wolf mouse boxes Wolves", 4),
        (2, "", 0),
    ]


def test_letter_and_topic_words_differ_on_html_tags_digits_and_accents(spark):
    lexicon = make_lexicon(spark, word_rows("stop", "the"))
    texts_df = create_local_dataframe(
        spark,
        [(1, "The library<br>card <em>x</em> café2go http://a.example")],
        "id int, text string",
    )
    assert (
        cleaning.letter_words(texts_df, "id", "text", lexicon).first().words
        == "library card em x em caf go".split()
    )
    assert (
        cleaning.topic_words(texts_df, "id", "text", lexicon).first().words
        == "librarycard café http example".split()
    )


def test_english_lexicon_keeps_negations(spark):
    texts_df = create_local_dataframe(
        spark, [(1, "the not 123 ok good good")], "id int, text string"
    )
    tokenized_df = cleaning.sentiment_tokens(
        texts_df, "id", {"text": "tokens"}, Lexicon.english(spark)
    )
    assert tokenized_df.first().tokens == ["not", "good", "good"]
