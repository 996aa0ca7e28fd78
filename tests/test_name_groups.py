"""Tests for detecting and grouping name mentions without lexicon aliases. All names are fictional."""

import re
from itertools import pairwise

import pandas as pd
import pytest

from corpusmill.core.rows import create_local_dataframe
from corpusmill.operators.extraction.name_groups import group_names
from corpusmill.operators.models.metrics import grouping_metrics
from corpusmill.plans import releases
from tests.support import make_lexicon, word_rows

KNOWN_ENTITIES = {
    "Nord Freight": "ORGANIZATION",
    "Sunn Freight": "ORGANIZATION",
    "Bunn Freight": "ORGANIZATION",
    "Pear Labs": "ORGANIZATION",
    "Ada Lind": "PERSON",
    "Ystadt": "LOCATION",
    "Ystadt Trade Fair": "EVENT",
}
# Maps each text to its expected entities in order, each as [first letter of the entity type, *mentions].
CASES = {
    "The Velo Tool Corporation (VTC) grew. Velo Tool Corp. hired, and Velo's staff like VTC.": [
        ["O", "Velo Tool Corporation", "VTC", "Velo Tool Corp.", "Velo", "VTC"]
    ],
    "Kestrel is growing. Kestrel Freight bought Kestrel Holdings, and Kestrel closed.": [
        ["O", "Kestrel", "Kestrel Freight"],
        ["O", "Kestrel Holdings", "Kestrel"],
    ],
    "Marlowe Industries, also written Marlow Industries or Marlowé Industries": [
        ["O", "Marlowe Industries", "Marlow Industries", "Marlowé Industries"]
    ],
    "Yesterday Sunn Freight met Bunn Freight.": [
        ["O", "Sunn Freight"],
        ["O", "Bunn Freight"],
    ],
    '"Good," said Priya K. Raman of Shopzo.com, Inc. Later Ms. Raman left Shopzo, as P. Raman wrote.': [
        ["P", "Priya K. Raman", "Raman", "P. Raman"],
        ["O", "Shopzo.com, Inc.", "Shopzo"],
    ],
    "😀 Wei Zhang said that Ada Okafor and Dr. O'Neil know Zhang.": [
        ["P", "Wei Zhang", "Zhang"],
        ["P", "Ada Okafor"],
        ["P", "O'Neil"],
    ],
    "The Bank of Ystadt and Ystadt Savings Bank are in Ystadt, at the Ystadt Trade Fair with Ystadt Savings.": [
        ["O", "Bank of Ystadt"],
        ["O", "Ystadt Savings Bank", "Ystadt Savings"],
    ],
    "Pear Labs sells a pear, and the company says it likes Pear.": [
        ["O", "Pear Labs", "Pear"]
    ],
    "ada lind left nord freight. lind sued nord.": [
        ["P", "ada lind", "lind"],
        ["O", "nord freight", "nord"],
    ],
    "LIND JOINED THE BOARD OF A BIG GROUP.": [["P", "LIND"]],
    "Boats are no name, whatever the aliases say.": [],
    "": [],
    None: [],
}


@pytest.fixture(scope="module")
def found(spark):
    entity_rows = [
        ("name", name.lower(), name, tag, 1.0) for name, tag in KNOWN_ENTITIES.items()
    ]
    alias_rows = [
        ("name", "boats", "Nord Freight", "ORGANIZATION", 1.0),
        ("name", "pear", "Ada Lind", "PERSON", 1.0),
    ]
    lexicon = make_lexicon(
        spark, [*entity_rows, *alias_rows, *word_rows("stop", "a the and")]
    )
    texts = [*CASES, "Kestrel Freight and Kestrel. " * 3_000]
    mentions_df = group_names(
        create_local_dataframe(spark, list(enumerate(texts)), "id int, text string"),
        ["id"],
        "text",
        lexicon,
    )
    return mentions_df.toPandas().sort_values("begin_offset")


@pytest.mark.parametrize(("number", "text"), list(enumerate(CASES)))
def test_mentions_have_expected_groups_and_offsets(found, number, text):
    case_pdf = found[found.id == number]
    assert [
        [group.type.iloc[0][0], *group.mention]
        for _, group in case_pdf.groupby("entity_index")
    ] == CASES[text]
    assert [
        text[row.begin_offset : row.end_offset] for row in case_pdf.itertuples()
    ] == list(case_pdf.mention)


def test_ambiguous_short_form_scores_lower_and_long_text_keeps_all_mentions(found):
    short_forms_pdf = found[found.mention == "Kestrel"]
    assert short_forms_pdf.groupby("id").group_score.agg(set).to_dict() == {
        1: {0.45},
        len(CASES): {0.9},
    }
    assert found[found.id == len(CASES)].entity_index.tolist() == [0] * 6_000


def test_grouping_metrics_match_hand_computed_values(spark):
    predicted_df = create_local_dataframe(
        spark, [*zip("abcdx", (0, 0, 0, 1, 1))], "item string, entity int"
    )
    ground_truth_df = create_local_dataframe(
        spark, [*zip("abcdyz", (5, 5, 6, 6, 6, 7))], "item string, entity int"
    )
    metrics = grouping_metrics(
        predicted_df, ground_truth_df, ["item"], ["entity"]
    ).first()
    assert metrics == pytest.approx((5, 6, 4 / 5, 4 / 6, 1 / 3, 1 / 2, 2 / 5))
    assert grouping_metrics(
        predicted_df.limit(0), ground_truth_df, ["item"], ["entity"]
    ).first() == (0, 6, None, 0, None, None, None)


def test_predicted_groups_agree_with_held_out_aliases(spark, large_tables):
    def count_pairs(*columns):
        group_sizes = matched_pdf.groupby(["release_id", *columns]).size()
        return (group_sizes * (group_sizes - 1) // 2).sum()

    predicted_pdf = (
        releases.group_unlisted_names(spark, large_tables)
        .toPandas()
        .sort_values("begin_offset")
    )
    reference_pdf = (
        releases.group_mentions(spark, large_tables)
        .where("type IN ('PERSON', 'ORGANIZATION')")
        .toPandas()
    )
    matched_pdf = predicted_pdf.merge(
        reference_pdf, on=["release_id", "begin_offset", "mention", "type"]
    )
    f1 = (
        2
        * count_pairs("entity_index_x", "entity_index_y")
        / (count_pairs("entity_index_x") + count_pairs("entity_index_y"))
    )
    assert (
        len(matched_pdf) / len(predicted_pdf) >= 0.9
        and len(matched_pdf) / len(reference_pdf) >= 0.98
        and f1 >= 0.98
    )

    texts = (
        pd.read_parquet(f"{large_tables}/press_releases.parquet")
        .set_index("release_id")
        .text
    )
    holdings_mentions = {
        (i, m.start())
        for i, text in texts.items()
        for m in re.finditer(r"\b[A-Z]\w+ Holdings\b", text)
    }
    out_of_lexicon = holdings_mentions - set(
        zip(reference_pdf.release_id, reference_pdf.begin_offset)
    )
    assert len(out_of_lexicon) > 20 and out_of_lexicon <= set(
        zip(predicted_pdf.release_id, predicted_pdf.begin_offset)
    )

    for _, release_pdf in predicted_pdf.groupby("release_id"):
        assert all(
            left.end_offset <= right.begin_offset
            for left, right in pairwise(release_pdf.itertuples())
        )
        assert list(release_pdf.entity_index.unique()) == list(
            range(release_pdf.entity_index.nunique())
        )
    longest_mentions = predicted_pdf.groupby(
        ["release_id", "entity_index"]
    ).mention.transform(lambda names: max(names[::-1], key=len))
    assert (predicted_pdf.canonical == longest_mentions).all()
