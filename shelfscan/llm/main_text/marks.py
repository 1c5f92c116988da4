"""Bit flags that classify an HTML element by its tag and attributes."""

from __future__ import annotations

import re

TEXT = "#text"

# Tokens found in class, id and role attributes, grouped by the element category they indicate.
_TOKEN_GROUPS = {
    "content": "article articlebody blog body content entry main post prose story text",
    "navigation": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toolbar topbar",
    "margin": "complementary contentinfo copyright foot footer legal masthead rail side sidebar widget",
    "heading": "banner head header",
    "advert": "ad ads adsense advert advertisement promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal newsletter notice popup signup subscribe",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
    "teasers": "popular recommended related share sharing social teaser trending",
}
# Tokens that only describe a container's shape or position.
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box col column container inner left links list page panel posts right section site slot "
    "thread top wrap wrapper".split()
)
# Ambiguous tokens that are just as likely to name the topic of a section.
_TOPIC_WORDS = frozenset(
    "complementary consent cookie cookies copyright dialog discussion foot gdpr legal navigation popular rail "
    "recommended responses sharing side social".split()
)
_TAG_GROUPS = {
    "text": TEXT,
    "article": "article",
    "main": "main",
    "furniture": "aside button dialog footer menu nav",
    "header": "header",
    "form": "fieldset form",
    "headline": "h1",
    "subheading": "h2 h3 h4 h5 h6",
    "paragraph": "blockquote p pre",
    "list": "dd dl dt li ol ul",
    "table": "caption table td th tr",
    "section": "figure section",
}
# `id_word` flags an id that contains a boilerplate token but could also be an anchor, such as `side-effects`.
FLAGS = {
    name: 1 << bit
    for bit, name in enumerate(
        [*_TOKEN_GROUPS, *_TAG_GROUPS, "hidden", "id_word", "inline"]
    )
}
_TOKEN_FLAGS = {
    token: FLAGS[name]
    for name, tokens in _TOKEN_GROUPS.items()
    for token in tokens.split()
}
_TAG_FLAGS = {
    tag: FLAGS[name] for name, tags in _TAG_GROUPS.items() for tag in tags.split()
}

MAIN = FLAGS["content"] | FLAGS["article"] | FLAGS["main"]
BOILERPLATE = sum(
    FLAGS[name]
    for name in "navigation margin advert notice comments teasers furniture hidden".split()
)
HEADINGS = FLAGS["headline"] | FLAGS["subheading"]

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|itemprop|style", re.IGNORECASE)
_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def _tokenize_name(name: str) -> set[str]:
    return set(map(str.lower, _TOKEN_PATTERN.findall(name)))


def _get_word_flags(tokens: set[str]) -> int:
    return sum({_TOKEN_FLAGS.get(token, 0) for token in tokens})


def _get_id_flags(element_id: str, is_heading: bool) -> int:
    """Return the flags for an id, treating it like a class only if all of its tokens describe the page layout."""
    tokens = _tokenize_name(element_id)
    is_container_id = not is_heading and tokens - _LAYOUT_WORDS <= _TOKEN_FLAGS.keys()
    if is_container_id and (len(tokens) > 1 or not tokens <= _TOPIC_WORDS):
        return _get_word_flags(tokens)
    return FLAGS["id_word"] if _get_word_flags(tokens) & BOILERPLATE else 0


def get_element_flags(tag: str, attributes: str = "") -> int:
    """Return an element's bit flags, given its tag and raw attribute string."""
    flags = _TAG_FLAGS.get(tag, 0)
    if not attributes or not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return flags
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "role", "itemprop"):
            flags |= _get_word_flags(_tokenize_name(value)) | FLAGS["hidden"] * (
                "hidden" in value.split()
            )
        elif name == "id":
            flags |= _get_id_flags(value, flags & HEADINGS > 0)
        elif name == "hidden" or (name, value) == ("aria-hidden", "true"):
            flags |= FLAGS["hidden"]
        elif name == "style" and _HIDDEN_STYLE_PATTERN.search(value):
            flags |= FLAGS["hidden"]
    return flags
