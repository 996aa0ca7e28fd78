"""Extract content and boilerplate features from an HTML element's class names, role and id.

A class describes an element's role, whereas an id often describes its topic, as in ``side-effects``. Ambiguous names
are only flagged as ``suspect``; the element's position and content determine the final classification.
"""

import re
import zlib
from dataclasses import dataclass

# Name tokens that commonly indicate main content or boilerplate.
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts anzeige promo publicidad publicite sponsor sponsored werbung".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup recommended related replies reply respond share sharing sidebar signup subscribe toolbar topbar "
    "widget".split()
)
# Tokens that are about equally likely to indicate boilerplate or a topic.
AMBIGUOUS_WORDS = frozenset("discussion foot responses search side social".split())
# Tokens that only describe an element's position or container.
LAYOUT_WORDS = frozenset(
    "area bar block bottom box buttons col column container form icons inner item left link links list media outer "
    "page panel right section site top wrap wrapper".split()
)
# Class names that describe an element's state or topic rather than its role, such as "has-sidebar" or "tag-social".
STATE_NAME = re.compile(
    r"(?:category|has|no|tag|with|without)[-_].*|.*[-_](?:closed|disabled|enabled|open)"
)
# Prefixes and suffixes often concatenated with a role token, as in "sitefooter" or "commentlist".
AFFIXES = re.compile(r"^(?:left|main|right|site|top)|(?:area|bar|box|form|list)$")

NAME_BUCKETS = 63

_BOILERPLATE_HINT_WORDS = BOILERPLATE_WORDS | AMBIGUOUS_WORDS
_ROLE_WORDS = _BOILERPLATE_HINT_WORDS | CONTENT_WORDS | LAYOUT_WORDS
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(frozen=True)
class NameFeatures:
    """Features derived from an element's class names, role and id.

    ``suspect`` holds the boilerplate hint tokens. ``hashed`` is a bitmask of all token hashes, used to learn
    site-specific names. ``is_plain`` is true if some name has a hint token and no token that could be a topic.
    ``in_class`` is true if a hint token appears in a class or role rather than only in the id.
    """

    is_content: bool = False
    is_boilerplate: bool = False
    is_plain: bool = False
    in_class: bool = False
    suspect: frozenset[str] = frozenset()
    hashed: int = 0


EMPTY_NAME_FEATURES = NameFeatures()


def extract_name_features(classes: str, element_id: str) -> NameFeatures:
    """Extract features from an element's classes and id.

    An unambiguous boilerplate token in either marks the element as boilerplate. An ambiguous token does so only in a
    class name made up entirely of role tokens.
    """
    if not element_id and classes.isspace():
        return EMPTY_NAME_FEATURES
    token_sets = [
        tokenize_name(name)
        for name in classes.split()
        if not STATE_NAME.fullmatch(name)
    ]
    token_sets.append(
        frozenset() if STATE_NAME.fullmatch(element_id) else tokenize_name(element_id)
    )
    plain_flags = [
        tokens <= _ROLE_WORDS and not tokens.isdisjoint(_BOILERPLATE_HINT_WORDS)
        for tokens in token_sets
    ]
    all_tokens = frozenset().union(*token_sets)
    return NameFeatures(
        is_content=not all_tokens.isdisjoint(CONTENT_WORDS),
        is_boilerplate=any(plain_flags[:-1])
        or not all_tokens.isdisjoint(BOILERPLATE_WORDS),
        is_plain=any(plain_flags),
        in_class=any(tokens & _BOILERPLATE_HINT_WORDS for tokens in token_sets[:-1]),
        suspect=all_tokens & _BOILERPLATE_HINT_WORDS,
        hashed=sum(
            {1 << zlib.crc32(token.encode()) % NAME_BUCKETS for token in all_tokens}
        ),
    )


def tokenize_name(name: str) -> frozenset[str]:
    """Split a name or heading into lowercase tokens, stripping affixes attached to known role tokens."""
    pairs = (
        (token, AFFIXES.sub("", token)) for token in map(str.lower, _WORD.findall(name))
    )
    return frozenset(
        stem if stem in _ROLE_WORDS and token not in _ROLE_WORDS else token
        for token, stem in pairs
    )
