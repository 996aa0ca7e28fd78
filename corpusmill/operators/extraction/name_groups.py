"""Resolve each document's name mentions to person and organization entities using string matching only.

Names are compared only within blocks. Full names share a blocking key if they match after deleting one character, and
a short form shares a block with the full names it could abbreviate. A window function selects each block's
representative, which avoids pairwise comparisons. Only the names are shuffled, partitioned by document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    dense_rank,
    element_at,
    explode,
    first,
    last,
    left,
    length,
    lit,
    lower,
    overlay,
    regexp_replace,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
)

from corpusmill.core.scratch import materialize
from corpusmill.operators.extraction.name_candidates import (
    CONNECTORS,
    LEGAL_FORMS,
    LISTED,
    ORGANIZATION,
    PERSON,
    SHORT,
    find_name_candidates,
    tokenize_name,
)
from corpusmill.operators.extraction.spans import leftmost_longest
from corpusmill.operators.text.lexicon import Lexicon

# Shorter names that differ by one character are more likely to be distinct names than misspellings.
MIN_MISSPELLED_LENGTH = 12
# Confidence that a mention belongs to its entity, by matching rule. The score is halved if several entities match.
SCORES = {
    "same name": 1.0,
    "part of the name": 0.9,
    "acronym": 0.8,
    "misspelling": 0.7,
    "no full name": 0.5,
}


def group_names(
    documents: DataFrame, keys: Sequence[str], text_col: str, lexicon: Lexicon
) -> DataFrame:
    """Group each document's non-overlapping name mentions into entities.

    Returns ``(keys, begin_offset, end_offset, mention, type, entity_index, canonical, group_score)``.

    An entity is matched by its full name (allowing any legal form or one misspelled character), its leading words or
    surname, and its acronym. An ambiguous short form links to the entity most recently mentioned by full name. Entities
    are indexed from 0 in order of first mention, and ``canonical`` is the longest mention, with ties going to the last
    occurrence. Lexicon aliases are not used.
    """
    candidates = materialize(
        find_name_candidates(documents, keys, text_col, lexicon), "names"
    )
    is_short = col("form") == SHORT
    full_names = materialize(
        _cluster_full_names(
            _resolve_full_names(candidates.filter(~is_short), keys), keys
        ),
        "full-names",
    )
    linked_short_forms = _link_short_forms(
        candidates.filter(is_short), full_names, keys
    )
    mentions = leftmost_longest(
        full_names.unionByName(linked_short_forms),
        keys,
        struct("form", -col("group_score")),
    )

    entity_window = Window.partitionBy(*keys, "type", "entity")
    longest_mention = F.max(struct(length("text"), "begin_offset", "text")).over(
        entity_window
    )["text"]
    person_org_mentions = mentions.filter(col("type").isin(PERSON, ORGANIZATION))
    return person_org_mentions.withColumns(
        {
            "first_offset": F.min("begin_offset").over(entity_window),
            "canonical": longest_mention,
        }
    ).select(
        *keys,
        "begin_offset",
        "end_offset",
        col("text").alias("mention"),
        "type",
        (
            dense_rank().over(Window.partitionBy(*keys).orderBy("first_offset")) - 1
        ).alias("entity_index"),
        "canonical",
        "group_score",
    )


def _resolve_full_names(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resolve overlaps. A lexicon name is not extended by a preceding capitalized word, e.g. at a sentence start."""
    best_form = F.min("form").over(Window.partitionBy(*keys, "end_offset", "type"))
    best_candidates = (
        candidates.repartition(*keys)
        .withColumn("best", best_form)
        .filter("form = best")
        .drop("best")
    )
    return leftmost_longest(best_candidates, keys, col("form"))


def _cluster_full_names(names: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster full names, adding ``entity`` (the cluster's representative spelling) and ``group_score``.

    Lexicon spellings are preferred and are never treated as misspellings.
    """
    spelling = col("spelling")
    positions = sequence(lit(1), length(spelling) + 1)
    deletion_variants = transform(
        positions, lambda pos: overlay(spelling, lit(""), pos, lit(1))
    )
    blocking_keys = when(
        length(spelling) >= MIN_MISSPELLED_LENGTH, deletion_variants
    ).otherwise(array(spelling))
    blocked = names.withColumn("spelling", _spelling("text")).withColumn(
        "block", explode(blocking_keys)
    )
    representative = F.min(struct("form", spelling)).over(
        Window.partitionBy(*keys, "type", "block")
    )
    clustered = (
        blocked.withColumn("leader", representative)
        .groupBy(*names.columns, spelling)
        .agg(F.min("leader").alias("leader"))
    )
    entity = when(col("form") == LISTED, spelling).otherwise(col("leader.spelling"))
    score = when(entity == spelling, SCORES["same name"]).otherwise(
        SCORES["misspelling"]
    )
    return clustered.select(
        *names.columns, entity.alias("entity"), score.alias("group_score")
    )


def _link_short_forms(
    short_forms: DataFrame, full_names: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Link short forms to full-name entities in the same document, dropping unmatched ones unless they are standalone names."""
    link_targets = full_names.select(
        *keys,
        "begin_offset",
        explode(_abbreviations()).alias("block"),
        struct("type", "entity").alias("offer"),
    )
    # An all-uppercase word may be an acronym, so look it up as one too.
    acronym_key = when(col("text").rlike(r"\A\p{Lu}{2,}\z"), col("text"))
    keyed_short_forms = short_forms.withColumn(
        "block", explode(array_compact(array(_spelling("text"), acronym_key)))
    )

    running_window = Window.partitionBy(*keys, "block").orderBy("begin_offset")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matched = (
        keyed_short_forms.unionByName(link_targets, allowMissingColumns=True)
        .repartition(*keys)
        .withColumns(
            {
                "match": coalesce(
                    last("offer", True).over(running_window),
                    first("offer", True).over(unbounded_window),
                ),
                "ambiguous": F.min("offer").over(unbounded_window)
                != F.max("offer").over(unbounded_window),
            }
        )
    )
    rule_score = when(col("block") == acronym_key, SCORES["acronym"]).otherwise(
        SCORES["part of the name"]
    )
    return (
        matched.filter("offer IS NULL")
        .withColumns(
            {
                "type": coalesce("match.type", "type"),
                "entity": coalesce("match.entity", _spelling("text")),
                "group_score": coalesce(
                    rule_score / (1 + col("ambiguous").cast("int")),
                    lit(SCORES["no full name"]),
                ),
            }
        )
        .dropna(subset="type")
        .select(full_names.columns)
    )


def _spelling(name_col: str) -> Column:
    """Normalize a name by lowercasing it and removing periods, commas and trailing legal forms."""
    return regexp_replace(
        array_join(tokenize_name(name_col), " "),
        rf"(?: &)?(?: (?:{'|'.join(LEGAL_FORMS)}))+$",
        "",
    )


def _abbreviations() -> Column:
    """Return a full name's normalized short forms and uppercase acronyms."""

    def build_acronym(words: Column) -> Column:
        initials = transform(
            words, lambda word: when(~word.isin(*CONNECTORS), left(word, lit(1)))
        )
        return upper(array_join(initials, ""))

    words = split(_spelling("text"), " ")
    given_name = words[0]
    surname = element_at(words, -1)
    person_forms = array(
        surname,
        concat_ws(" ", left(given_name, lit(1)), surname),
        concat_ws(" ", given_name, surname),
    )
    prefixes = transform(words, lambda _, i: array_join(F.slice(words, 1, i + 1), " "))
    domain = lower(substring_index("text", ".com", 1))
    org_forms = concat(
        prefixes,
        array(domain, build_acronym(words), build_acronym(tokenize_name("text"))),
    )
    entity_type = col("type")
    return array_distinct(
        when(entity_type == PERSON, person_forms).when(
            entity_type == ORGANIZATION, org_forms
        )
    )
