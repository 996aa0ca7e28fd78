"""Test queries against hand-computed results on small tables. All names are synthetic."""

import math

import pytest

from corpusmill.plans import documents, embeddings, events, topics
from tests.support import assert_same_rows, collect_sorted_rows, write_table


def pad_vector(*values):
    return [*values, *[0.0] * (50 - len(values))]


@pytest.fixture
def topic_tables(tmp_path):
    """Write tables where P("sea" | topic 0) = P("sky" | topic 1) = 0.75.

    Topic 1 uses large weights to test numerical stability.
    """
    write_table(
        tmp_path,
        "topic_weights",
        [("sea", [math.log(3), 800.0]), ("sky", [0.0, 800 + math.log(3)])],
    )
    write_table(
        tmp_path,
        "plots",
        [(0, 7, "Sea, unknown sea"), (1, 7, "sea sky"), (2, None, None)],
    )
    return str(tmp_path)


def test_softmax(spark, topic_tables):
    expected = [
        (0, "sea", 0, 0.75),
        (0, "sky", 1, 0.25),
        (1, "sea", 0, 0.25),
        (1, "sky", 1, 0.75),
    ]
    assert_same_rows(
        collect_sorted_rows(topics.topic_word_softmax(spark, topic_tables)), expected
    )


def test_each_iteration_triples_topic_odds_for_single_term_plot(spark, topic_tables):
    min_prob = 1 / (3**20 + 1)
    expected = [
        (0, 0, 2, 1 - min_prob),
        (0, 1, 2, min_prob),
        (1, 0, 2, 0.5),
        (1, 1, 2, 0.5),
        (2, 0, 0, 0.5),
        (2, 1, 0, 0.5),
    ]
    assert_same_rows(
        collect_sorted_rows(topics.infer_topics(spark, topic_tables)), expected
    )


def test_pivot_averages_only_retained_topic_proportions(spark, topic_tables):
    assert_same_rows(
        collect_sorted_rows(topics.doc_topic_pivot(spark, topic_tables)),
        [(7, 0.75, 0.5, *[None] * 18)],
    )


def test_coherence_is_mean_cosine_similarity_of_in_vocabulary_terms(spark, tmp_path):
    weights = [
        ("a", [1.0, 1.0]),
        ("b", [1.0, None]),
        ("c", [1.0, None]),
        ("unknown", [1.0, None]),
    ]
    write_table(tmp_path, "topic_weights", weights)
    write_table(
        tmp_path,
        "word_vectors",
        [
            ("a", 1, pad_vector(2.0)),
            ("b", 2, pad_vector(3.0, 4.0)),
            ("c", 3, pad_vector(0.0, 1.0)),
        ],
    )
    coherence = (0.6 + 0.0 + 0.8) / 3
    expected = [
        (0, 0.875, 3, coherence, 0.6875, coherence),
        (1, 0.5, 1, None, 0.6875, coherence),
    ]
    assert_same_rows(
        collect_sorted_rows(topics.topic_quality(spark, str(tmp_path))), expected
    )


def test_oov_word_vector_averages_known_ngram_vectors(spark, tmp_path):
    write_table(
        tmp_path,
        "word_vectors",
        [("cat", 1, pad_vector(4.0)), ("car", 2, pad_vector(0.0, 8.0))],
    )
    write_table(tmp_path, "plots", [(0, None, "Cats cat")])
    # Three of the ten character n-grams have vectors: "<ca" maps to (2, 4); "cat" and "<cat" map to (4, 0).
    assert_same_rows(
        collect_sorted_rows(embeddings.subword_vectors(spark, str(tmp_path))),
        [("cats", 10, 3, pad_vector(10 / 3, 4 / 3))],
    )


def test_event_entity_join_and_organization_network_edges(spark, tmp_path):
    def make_spans(*texts):
        return [
            {"text": text, "type": "ORGANIZATION", "group_score": 0.9} for text in texts
        ]

    def make_event(triggers, *scores):
        arguments = [
            {"entity_index": i, "role": "PARTY", "score": score}
            for i, score in enumerate(scores)
        ]
        return {"triggers": make_spans(*triggers), "arguments": arguments}

    entities = [
        {"mentions": make_spans("Acme", "Acme Labs")},
        {"mentions": make_spans("Bolt")},
        {"mentions": make_spans("Core")},
    ]
    first_row = (1, "wire", 0, entities, [make_event(["bought", "deal"], 0.9, 0.8)])
    second_row = (
        2,
        "wire",
        1,
        entities,
        [make_event([], 0.9, 0.9, 0.5), make_event([], 0.6, 0.6, 0.6)],
    )
    write_table(tmp_path, "event_annotations", [first_row, first_row, second_row])

    joined_df = events.join_events_entities(spark, str(tmp_path)).select(
        "text_event", "text_entity", "score_argument"
    )
    mentions = [("Acme", 0.9), ("Acme Labs", 0.9), ("Bolt", 0.8)]
    assert_same_rows(
        collect_sorted_rows(joined_df),
        [(trigger, *mention) for trigger in ("bought", "deal") for mention in mentions],
    )
    assert collect_sorted_rows(events.entity_network_edges(spark, str(tmp_path))) == [
        ("acme labs", "bolt", 3, 2),
        ("acme labs", "core", 1, 1),
        ("bolt", "core", 1, 1),
    ]


def test_approx_top_ngrams_are_exact_for_small_corpus(spark, tmp_path):
    write_table(
        tmp_path,
        "documents",
        [(0, "To be, to be", None, None, None), (1, "be", None, None, None)],
    )
    assert collect_sorted_rows(documents.approx_top_ngrams(spark, str(tmp_path))) == [
        (1, 1, "be", 3),
        (1, 2, "to", 2),
        (2, 1, "to be", 2),
        (2, 2, "be to", 1),
        (3, 1, "be to be", 1),
        (3, 2, "to be to", 1),
        (4, 1, "to be to be", 1),
    ]
