"""Tests for key phrases, entities, events, coreference and the trained tagger. All names and deals are fictional."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, desc

from corpusmill import cli
from corpusmill.core.rows import create_local_dataframe
from corpusmill.jobs import release_events, targeted_graphs
from corpusmill.operators.extraction import coreference, entities, events, key_phrases
from corpusmill.sources.versions import current_version_path
from tests.support import make_lexicon, collect_sorted_rows, word_rows, write_table


@pytest.fixture(scope="module")
def lexicon(spark):
    return make_lexicon(
        spark,
        [
            *word_rows("stop", "the a of"),
            ("name", "acme labs", "Acme Labs", "ORGANIZATION", 1.0),
            ("name", "acme", "Acme Labs", "ORGANIZATION", 0.6),
            ("name", "labs & sons", "Labs & Sons", "ORGANIZATION", 1.0),
            ("name", "sons", "Sons", "ORGANIZATION", 1.0),
            ("name", "fix it now", "Fix It Now", "ORGANIZATION", 1.0),
            ("name", "ada lund", "Ada Lund", "PERSON", 1.0),
            ("trigger", "bought", "bought", "CORPORATE_ACQUISITION", 0.9),
            ("trigger", "hired", "hired", "EMPLOYMENT", 0.9),
        ],
    )


def make_text_df(spark, *texts):
    return create_local_dataframe(spark, list(enumerate(texts)), "id int, text string")


def test_key_phrase_scores_match_hand_computed_values(spark, lexicon):
    documents_df = make_text_df(spark, "\U0001f600 red  fox of a fox, the", "the", None)
    phrases_df = key_phrases.detect_key_phrases(documents_df, "id", "text", lexicon)
    assert [tuple(row) for row in phrases_df.orderBy("begin_offset").collect()] == [
        (0, 2, 10, "red  fox", 1.0),
        (0, 16, 19, "fox", pytest.approx(1.5 / 3.5)),
    ]


def test_overlapping_entities_resolve_to_leftmost_longest_match(spark, lexicon):
    text = "\U0001f600 ACME Labs & Sons paid $1,200x and $3.5 billion on May 4, 2020; acmeish"
    mentions = (
        entities.detect_entities(make_text_df(spark, text), ["id"], "text", lexicon)
        .orderBy("begin_offset")
        .collect()
    )
    assert [row.text for row in mentions] == [
        "ACME Labs",
        "Sons",
        "$1",
        "$3.5 billion",
        "May 4, 2020",
    ]
    assert all(text[row.begin_offset : row.end_offset] == row.text for row in mentions)


def test_entity_detection_does_not_truncate_long_text(spark, lexicon):
    sentence = "Acme é sold it. "
    mentions_df = entities.detect_entities(
        make_text_df(spark, sentence * 30_000), ["id"], "text", lexicon
    )
    assert collect_sorted_rows(mentions_df.agg(count("*"), F.max("begin_offset"))) == [
        (30_000, len(sentence) * 29_999)
    ]


def test_argument_roles_depend_on_position_relative_to_trigger(spark, lexicon):
    releases_df = make_text_df(
        spark, "Acme Labs bought Sons for $5. Nobody was hired. Acme hired Ada Lund", ""
    )
    annotated_df = events.annotate_events(releases_df, ["id"], "text", lexicon)
    assert annotated_df.count() == 2
    assert collect_sorted_rows(
        events.event_arguments(annotated_df).select(
            "event_index", "entity_index", "canonical", "role"
        )
    ) == [
        (0, 0, "Acme Labs", "ACTOR"),
        (0, 1, "Sons", "TARGET"),
        (0, 2, "$5", "AMOUNT"),
        (1, -1, None, None),
        (2, 0, "Acme Labs", "ACTOR"),
        (2, 3, "Ada Lund", "TARGET"),
    ]
    employment_df = events.annotate_events(
        releases_df, ["id"], "text", lexicon, event_types=["EMPLOYMENT"]
    )
    assert collect_sorted_rows(
        events.event_arguments(employment_df).select("event_type").distinct()
    ) == [("EMPLOYMENT",)]


def test_coreferences_have_expected_antecedents_and_scores(spark, lexicon):
    text = (
        "It rained. Acme Labs hired Ada Lund from Sons for its lab. She left Fix It Now, and it shrank. "
        "The company grew. Time passed. It snowed."
    )
    coreferences_df = coreference.resolve_coreferences(
        make_text_df(spark, text, "We have no name."), ["id"], "text", lexicon
    )
    rows = coreferences_df.orderBy("id", "begin_offset").collect()
    assert [
        (row.mention, row.canonical, row.entity_index, row.score) for row in rows
    ] == [
        ("It", None, None, None),
        ("its", "Acme Labs", 0, 1.0),
        ("She", "Ada Lund", 1, 0.5),
        ("it", "Fix It Now", 3, 1.0),
        ("The company", "Acme Labs", 0, pytest.approx(1 / 3)),
        ("It", None, None, None),
        ("We", None, None, None),
    ]
    assert all(
        text[row.antecedent_offset :].startswith(row.canonical)
        for row in rows
        if row.canonical
    )


def test_resolves_known_antecedents_in_synthetic_releases(spark):
    firms = [f"Firm{i}" for i in range(30)]
    people = [f"Person{i}" for i in range(30)]
    tagged_names = [(name, "ORGANIZATION") for name in firms] + [
        (name, "PERSON") for name in people
    ]
    # Each template contains one referring expression and is paired with the placeholders of its antecedents.
    templates = [
        ("{a} and {b} signed. They will share a plant.", "a b"),
        ("{p} joined {a}. Their talks were long.", "p a"),
        ("{a} met {p} and {b}, and their offer stands.", "a b"),
        ("{a} opened a lab. The company will grow.", "a"),
        ("{issuer} bought {a}. {b} objected. The firm is calm.", "issuer"),
        ("{a} lost. We won.", "issuer"),
        ("{p} left {a}. Rain fell. She retired.", "p"),
        ("{a} sued {b}. It wants money.", "a"),
        ("Nobody knows them.", ""),
    ]
    rng, releases, expected = random.Random(0), [], []
    for _ in range(40):
        issuer, *other_firms = rng.sample(firms, len(firms))
        text = f"{issuer} reports."
        for template, antecedent_keys in rng.choices(templates, k=6):
            substitutions = {
                "issuer": issuer,
                "a": other_firms.pop(),
                "b": other_firms.pop(),
                "p": rng.choice(people),
            }
            text += (
                " Time passed." * rng.randint(6, 100)
                + " "
                + template.format(**substitutions)
            )
            expected.append({substitutions[key] for key in antecedent_keys.split()})
        releases.append(text)
    lexicon = make_lexicon(
        spark, [("name", name.lower(), name, tag, 1.0) for name, tag in tagged_names]
    )
    coreferences_df = coreference.resolve_coreferences(
        make_text_df(spark, *releases), ["id"], "text", lexicon
    )
    antecedents_df = coreferences_df.groupBy("id", "begin_offset").agg(
        collect_set("canonical")
    )
    assert [
        set(antecedents) for _, _, antecedents in sorted(antecedents_df.collect())
    ] == expected


def test_release_job_handles_very_large_release(spark, tmp_path):
    (tmp_path / "wire.txt").write_text(
        "\n" + "".join(f"Acme é bought it for ${i}. " for i in range(5_000)) + "\n"
    )
    lexicon_path = write_table(
        tmp_path,
        "lexicon",
        [("trigger", "bought", "bought", "CORPORATE_ACQUISITION", 0.9)],
    )
    version_path = release_events.run(
        spark, str(tmp_path / "wire.txt"), lexicon_path, str(tmp_path / "output")
    )
    assert spark.read.text(f"{version_path}/annotations").count() == 2
    last_event = (
        spark.read.parquet(f"{version_path}/compact_events")
        .orderBy(desc("event_index"))
        .first()
    )
    assert tuple(last_event) == (
        "wire.txt",
        1,
        4_999,
        "AMOUNT",
        "CORPORATE_ACQUISITION",
        ["bought"],
        ["$4999"],
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (
            [],
            [
                ("tr0", "en0", 60, "EMPLOYMENT", None),
                ("tr1", "en0", 60, None, None),
                ("tr1", "en1", 90, None, "Bolt"),
            ],
        ),
        (
            ["--event-types", "IPO", "--threshold", "0.2"],
            [("tr1", "en0", 60, "IPO", "Acme Labs"), ("tr1", "en1", 90, "IPO", "Bolt")],
        ),
        (["--threshold", "0.6"], [("tr1", "en1", 90, None, "Bolt")]),
        (["--event-types"], []),
    ],
)
def test_targeted_graphs_filter_by_event_type_and_threshold(
    spark, tmp_path, options, expected
):
    (tmp_path / "wire.txt").write_text(
        "Acme hired. Acme Labs, or Acme, floated Bolt.\n"
    )
    lexicon_path = write_table(
        tmp_path,
        "lexicon",
        [
            ("name", "acme labs", "Acme Labs", "ORGANIZATION", 0.3),
            ("name", "acme", "Acme Labs", "ORGANIZATION", 0.6),
            ("name", "bolt", "Bolt", "ORGANIZATION", 0.9),
            ("trigger", "hired", "hired", "EMPLOYMENT", 0.9),
            ("trigger", "floated", "floated", "IPO", 0.5),
        ],
    )
    output_path = str(tmp_path / "output")
    cli.main(
        [
            "targeted-graphs",
            f"--releases={tmp_path}/wire.txt",
            f"--lexicon={lexicon_path}",
            f"--output={output_path}",
            *options,
        ]
    )
    edges_df = targeted_graphs.read_labelled_edges(
        spark, current_version_path(spark, output_path)
    )
    assert (
        collect_sorted_rows(
            edges_df.select("src", "dst", "weight", "src_label", "dst_label")
        )
        == expected
    )
