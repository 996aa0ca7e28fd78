"""Extract candidate person and organization name spans without an alias list.

Full names in the lexicon, and the short forms derived from them, are matched case-insensitively. They are also used to
learn organization suffixes and given names. All other names are detected as sequences of capitalized words, so they
are not found in all-lowercase or all-uppercase text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    get,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    split,
    substring_index,
    translate,
    upper,
    when,
)

from corpusmill.core.joins import LookupTable
from corpusmill.core.rows import explode_array
from corpusmill.functions.tokens import ALNUM
from corpusmill.operators.extraction.spans import find_listed, find_pattern
from corpusmill.operators.text.lexicon import Lexicon

PERSON, ORGANIZATION = "PERSON", "ORGANIZATION"
# Candidate forms in priority order: a full name in the lexicon, any other full name, or a possible short form.
LISTED, UNLISTED, SHORT = range(3)

# Tokens in English company names: legal forms, other common suffixes, and lowercase connectors.
LEGAL_FORMS = (
    "ag",
    "co",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "ltd",
    "plc",
)
ORGANIZATION_SUFFIXES = (
    "association",
    "bank",
    "company",
    "foundation",
    "group",
    "holdings",
    "industries",
    "institute",
    "partners",
)
CONNECTORS = ("&", "of")
# Tokens that precede a person's name. Honorifics can also precede a surname alone.
HONORIFICS = ("dr", "mr", "mrs", "ms", "mx", "prof")
TITLES = (
    *HONORIFICS,
    "ceo",
    "cfo",
    "chair",
    "chairman",
    "chairwoman",
    "director",
    "officer",
    "president",
    "said",
)

MAX_NAME_WORDS = 6
# A last word shared by at least this many lexicon organizations also counts as a suffix; only the most frequent are used.
MIN_SHARED_ENDING, MAX_LEARNED_ENDINGS = 3, 500

_ABBREVIATION = rf"(?:{'|'.join(word.title() for word in (*HONORIFICS, 'co', 'corp', 'inc', 'ltd'))}|\p{{Lu}})\."
_WORD = (
    rf"(?:{_ABBREVIATION}|\p{{Lu}}{ALNUM}*+(?:[-'’]\p{{Lu}}{ALNUM}*+|\.com(?!{ALNUM}))*+"
    rf"(?:,(?= (?:Inc|Ltd|LLC)(?!{ALNUM})))?)"
)
_CAPITALIZED_SEQUENCE = (
    rf"(?=\p{{Lu}}|said )(?<!{ALNUM}{{1,2}})(?:said )?{_WORD}"
    rf"(?: (?:(?:{'|'.join(CONNECTORS)}) )?{_WORD}){{0,{2 * MAX_NAME_WORDS}}}+(?: said(?!{ALNUM}))?"
)


def find_name_candidates(
    documents: DataFrame, keys: Sequence[str], text_col: str, lexicon: Lexicon
) -> DataFrame:
    """Return possibly overlapping name candidates as ``(keys, begin_offset, end_offset, text, form, type)``.

    Lexicon names of every type are included so that a place or event is not mistaken for a short form of another name.
    The type of a ``SHORT`` candidate is null unless it qualifies as a name without a matching full name.
    """
    full_names = (
        lexicon.entries("name")
        .filter(col("entry") == lower("base"))
        .select("entry", "tag")
    )
    stop_words = lexicon.entries("stop").select("entry")
    flagged_docs = documents.withColumn(
        "cased", (lower(text_col) != col(text_col)) & (upper(text_col) != col(text_col))
    )

    lexicon_matches = find_listed(
        flagged_docs,
        [*keys, "cased"],
        col(text_col),
        _with_short_forms(full_names, stop_words),
    )
    # In mixed-case text, a lowercase word such as "apple" is not a company's short form.
    is_common_word = (
        (col("form") == SHORT) & col("cased") & (lower("text") == col("text"))
    )
    capitalized_spans = find_pattern(
        flagged_docs.filter("cased"), keys, col(text_col), _CAPITALIZED_SEQUENCE
    )
    candidate_dfs = [
        lexicon_matches.filter(~is_common_word),
        _classify_subspans(
            _enumerate_subspans(capitalized_spans, keys), full_names, stop_words
        ),
    ]
    end_offset = (col("begin_offset") + length("text")).alias("end_offset")
    return DataFrame.union(
        *[
            df.select(*keys, "begin_offset", end_offset, "text", "form", "type")
            for df in candidate_dfs
        ]
    )


def tokenize_name(name: Column | str) -> Column:
    """Split a name into lowercase tokens, removing periods and commas."""
    return split(translate(lower(name), ".,", ""), " ")


def _with_short_forms(full_names: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``(entry, type, form)`` for full names, surnames, and organization names without their last word."""
    tag = col("tag")
    surname = substring_index("entry", " ", -1)
    org_prefix = regexp_replace("entry", r",?(?: &| of)? [^ ]+$", "")
    short_form = when(tag == PERSON, surname).when(tag == ORGANIZATION, org_prefix)
    short_forms = full_names.groupBy(short_form.alias("entry")).agg(
        F.min(tag).alias("tag")
    )
    valid_short_forms = short_forms.filter(length("entry") > 1).join(
        stop_words.union(full_names.select("entry")), "entry", "left_anti"
    )
    all_forms = full_names.withColumn("form", lit(LISTED)).union(
        valid_short_forms.withColumn("form", lit(SHORT))
    )
    return all_forms.withColumnRenamed("tag", "type")


def _enumerate_subspans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each span into n-grams, with their ``words`` and the tokens ``before`` and ``after`` them in the span."""
    raw_tokens = col("written")
    start_index = col("first")
    n_words = col("n_words")
    tokenized = spans.select(
        *keys,
        "begin_offset",
        split("text", " ").alias("written"),
        tokenize_name("text").alias("all"),
    )
    starts = explode_array(tokenized, ["*"], "written", "word", "first")
    relative_offset = (
        length(array_join(F.slice(raw_tokens, 1, start_index), "")) + start_index
    )
    return starts.withColumn(
        "n_words",
        explode(
            sequence(lit(1), least(size(raw_tokens) - start_index, lit(MAX_NAME_WORDS)))
        ),
    ).select(
        *keys,
        (col("begin_offset") + relative_offset).alias("begin_offset"),
        array_join(F.slice(raw_tokens, start_index + 1, n_words), " ").alias("text"),
        F.slice("all", start_index + 1, n_words).alias("words"),
        get("all", start_index - 1).alias("before"),
        get("all", start_index + n_words).alias("after"),
    )


def _classify_subspans(
    subspans: DataFrame, full_names: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Filter to subspans that could be names and add their ``form`` and ``type``."""
    given_names = full_names.filter(col("tag") == PERSON).select(
        substring_index("entry", " ", 1), lit(False)
    )
    first_words = (
        stop_words.select("entry", lit(True)).union(given_names).toDF("head", "is_stop")
    )
    first_word_lookup = LookupTable(
        first_words.groupBy("head").agg(F.max("is_stop").alias("is_stop")), "head"
    )

    def contains_any(tokens: Sequence[str]) -> Column:
        return arrays_overlap("words", lit(list(tokens)))

    first_word = col("head")
    last_word = element_at("words", -1)
    n_words = size("words")
    suffixes = [
        *LEGAL_FORMS,
        *ORGANIZATION_SUFFIXES,
        *_learn_common_suffixes(full_names),
    ]
    # "Bank of Ystadt" is one name, whereas "Ada Lind of Nord Bank" is two.
    has_org_keyword = when(
        contains_any(["of"]), first_word.isin(suffixes) & (get("words", 1) == "of")
    ).otherwise(last_word.isin(suffixes))
    has_person_cue = (
        col("before").isin(*TITLES) | (col("after") == "said") | ~col("is_stop")
    )
    is_person = (
        n_words.between(2, 3)
        & has_person_cue
        & ~contains_any([*suffixes, *CONNECTORS])
        & (length(last_word) > 1)
    )
    full_name_type = when(
        (n_words > 1) & has_org_keyword & (length(first_word) > 1), ORGANIZATION
    ).when(is_person, PERSON)

    joined = first_word_lookup.join(
        subspans.withColumn("head", col("words")[0]), "left"
    )
    is_well_formed = ~(
        first_word.isin(*CONNECTORS, *LEGAL_FORMS)
        | last_word.isin(*CONNECTORS)
        | contains_any(TITLES)
    )
    return joined.filter(is_well_formed & ~col("is_stop").eqNullSafe(True)).withColumns(
        {
            "form": when(full_name_type.isNull(), SHORT).otherwise(UNLISTED),
            "type": coalesce(
                full_name_type,
                when((n_words == 1) & col("before").isin(*HONORIFICS), PERSON),
            ),
        }
    )


def _learn_common_suffixes(full_names: DataFrame) -> list[str]:
    organizations = full_names.filter(
        (col("tag") == ORGANIZATION) & col("entry").contains(" ")
    )
    counts = organizations.groupBy(
        element_at(tokenize_name("entry"), -1).alias("word")
    ).count()
    common_suffixes = counts.filter(col("count") >= MIN_SHARED_ENDING).orderBy(
        desc("count"), "word"
    )
    return [row.word for row in common_suffixes.take(MAX_LEARNED_ENDINGS)]
