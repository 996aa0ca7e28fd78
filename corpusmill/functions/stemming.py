"""English stemming with the Porter2 algorithm, as published in 2006."""

import re
from collections.abc import Collection

from pyspark.sql import Column

from corpusmill.functions.tokens import map_distinct

# Exception lists and suffix tables from the published algorithm.
EXCEPTIONAL_FORMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
INVARIANT_FORMS = {"sky", "news", "howe", "atlas", "cosmos", "bias", "andes"}
INVARIANT_SINGULARS = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}
DOUBLE_CONSONANTS = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
TENSE_SUFFIXES = ("eed", "eedly", "ed", "edly", "ing", "ingly")
COMPOUND_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
DERIVATIONAL_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

# A "y" that acts as a consonant is marked as "Y" during stemming.
_CONSONANT_Y = re.compile(r"(^|[aeiouy])y")
_VOWEL = re.compile("[aeiouy]")
_SYLLABLE_END = re.compile("^gener|^commun|^arsen|[aeiouy][^aeiouy]|$")
_SHORT_SYLLABLE = re.compile("(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$")


def stem_tokens(tokens: Column | str) -> Column:
    """Stem each token in an array of lowercase tokens."""
    return map_distinct(tokens, stem)


def stem(word: str) -> str:
    """Return the Porter2 stem of a lowercase word."""
    if len(word) < 3 or word in INVARIANT_FORMS or word in EXCEPTIONAL_FORMS:
        return EXCEPTIONAL_FORMS.get(word, word)
    word = _CONSONANT_Y.sub(r"\1Y", word.removeprefix("'"))
    r1_start = _SYLLABLE_END.search(word).end()
    r2_start = _SYLLABLE_END.search(word, r1_start).end()
    word = _strip_plural_suffix(word)
    if word not in INVARIANT_SINGULARS:
        word = _strip_tense_suffix(word, r1_start)
        if len(word) > 2 and word[-1] in "yY" and not _VOWEL.match(word[-2]):
            word = word[:-1] + "i"
        word = _replace_suffix(word, COMPOUND_SUFFIXES, r1_start)
        word = _replace_suffix(
            word,
            DERIVATIONAL_SUFFIXES,
            r2_start if word.endswith("ative") else r1_start,
        )
        word = _replace_suffix(word, RESIDUAL_SUFFIXES, r2_start)
        word = _strip_final_letter(word, r1_start, r2_start)
    return word.replace("Y", "y")


def _split_suffix(word: str, suffixes: Collection[str]) -> tuple[str, str]:
    """Split the word into ``(base, suffix)`` at the longest matching suffix."""
    suffix = max(filter(word.endswith, suffixes), key=len, default="")
    return word.removesuffix(suffix), suffix


def _strip_plural_suffix(word: str) -> str:
    word, _ = _split_suffix(word, ("'", "'s", "'s'"))
    base, suffix = _split_suffix(word, ("sses", "ied", "ies", "s", "us", "ss"))
    if suffix == "sses":
        return base + "ss"
    if suffix in ("ied", "ies"):
        return base + ("i" if len(base) > 1 else "ie")
    return base if suffix == "s" and _VOWEL.search(base[:-1]) else word


def _strip_tense_suffix(word: str, r1_start: int) -> str:
    base, suffix = _split_suffix(word, TENSE_SUFFIXES)
    if suffix.startswith("eed"):
        return base + "ee" if len(base) >= r1_start else word
    if not suffix or not _VOWEL.search(base):
        return word
    if base.endswith(DOUBLE_CONSONANTS):
        return base[:-1]
    is_short = len(base) <= r1_start and _SHORT_SYLLABLE.search(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _replace_suffix(word: str, replacements: dict[str, str], region_start: int) -> str:
    base, suffix = _split_suffix(word, replacements)
    if (
        not suffix
        or len(base) < region_start
        or (
            suffix in REQUIRED_PRECEDING_LETTERS
            and base[-1] not in REQUIRED_PRECEDING_LETTERS[suffix]
        )
    ):
        return word
    return base + replacements[suffix]


def _strip_final_letter(word: str, r1_start: int, r2_start: int) -> str:
    base = word[:-1]
    if word.endswith(("e", "ll")) and len(base) >= r2_start:
        return base
    if (
        word.endswith("e")
        and len(base) >= r1_start
        and not _SHORT_SYLLABLE.search(base)
    ):
        return base
    return word
