"""Parse SPDX tags and sentences that explicitly declare or deny a file's licence.

Similarity matching alone would map an unknown or denied licence to its nearest template, or find no
match and let the file inherit a licence. Either could assume rights that the file does not grant.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_TAG = re.compile(r"spdx-license-identifier:[ \t]*([\w.+() \t-]*)")
_TAG_QUALIFIERS = re.compile(r"-only\b|-or-later\b|\bwith\s+\S+|[+()]")

_SENTENCE = re.compile(
    r"(?:licen[cs]ed|released|distributed|available|provided)\W+(?:\w+\W+)?under\b"
    r"(?P<terms>(?:(?![.;!?]\s|\n\W*\n).){0,200})",
    re.DOTALL,
)
_DENIAL_BEFORE = re.compile(
    r"(?:\bnot|\bnever|\bno\W+longer|n['’]t|\bcannot)(?:[^\w.;!?]+\w+){0,2}[^\w.;!?]+\Z"
)
_DENIAL_WITHIN = re.compile(r"\bnot\W+(?:under|the|an?)\b")
_LICENSE_FILE_REFERENCE = re.compile(r"\b(?:licen[cs]e|copying)(?:\.\w+)?\W+file\b")

# Words that can precede "licence" without identifying a specific one.
_STOP_WORDS = set(
    "a an the this that these same following above below terms and conditions of".split()
)


class Declaration(NamedTuple):
    sentence: str
    denied: bool


def parse_spdx_tags(lowercase_text: str) -> set[str]:
    """Return the licence ids in SPDX tags. An AND expression stays a single, unrecognised id."""
    tags = (_TAG_QUALIFIERS.sub("", tag) for tag in _TAG.findall(lowercase_text))
    return {
        spdx_id.strip(" \t.-") for tag in tags for spdx_id in re.split(r"\sor\s", tag)
    } - {""}


def find_declarations(lowercase_text: str) -> Iterator[Declaration]:
    """Yield sentences that name or deny a licence, unless they only refer to the licence file."""
    for match in _SENTENCE.finditer(lowercase_text):
        sentence, start = match[0], match.start()
        name_words = re.findall(r"\w+", re.split(r"licen[cs]e", match["terms"])[0])
        preceding_text = lowercase_text[max(start - 60, 0) : start]
        denied = bool(
            _DENIAL_BEFORE.search(preceding_text) or _DENIAL_WITHIN.search(sentence)
        )
        names_license = not (
            _STOP_WORDS.issuperset(name_words)
            or _LICENSE_FILE_REFERENCE.search(sentence)
        )
        if "licen" in sentence and (denied or names_license):
            yield Declaration(sentence, denied)
