"""Comparing the text of one file with licence templates, inside a task.

Texts are TF-IDF vectors of words and word pairs, compared by cosine. The templates are the
collection that gives the terms their weights, so a file's result does not depend on what else is
scanned. A term in no template gets the least weight, 1. Notices differ in little but the name of
their licence, so a template that holds its name matches only texts that hold it too.
"""

import itertools
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np

from tenorline.llm import ragged
from tenorline.llm.license_declarations import find_declarations, parse_spdx_tags

UNRECOGNISED = "NOASSERTION"

LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
)

# A reservation of rights often opens a notice that goes on to grant them.
_FALLBACK_LICENSE = "LicenseRef-All-Rights-Reserved"

_KEYWORD_PATTERN = re.compile("|".join(LICENSE_KEYWORDS).replace(" ", r"\W+"))
_WORD = re.compile(r"[^\W\d_]+|\d+")
_COMMENT = re.compile(r"[ \t]*(?:#|//|/?\*|--|;|%)")

# A long line with a cue is cut after its sentences, and about so many characters from each cue, so
# that runs can start and end there.
_LONG_LINE_CHARS = 200
_STEPS = (-60, -30, 0, 30, 60)
_SENTENCE_END = re.compile(r"[.;!?]\s")

# Versions of a long licence differ little, so a whole text has to be at least this similar.
_MIN_WHOLE_SIMILARITY = 0.9

Match = tuple[str, float | None]


class Templates:
    """The unit-length vectors of ``wordings``, each a licence's identifier and a text.

    A licence is named by the words of its identifier, or by those of its entry in ``long_names``.
    """

    def __init__(
        self,
        wordings: Sequence[tuple[str, str]],
        long_names: Mapping[str, str] | None = None,
    ):
        self.licenses = [name for name, _ in wordings]
        words = [_words(text) for _, text in wordings]
        self.most_words = max(map(len, words))
        terms = dict.fromkeys(
            term for text in words for term in _unigrams_and_bigrams(text)
        )
        self._known = {term: number for number, term in enumerate(terms)}
        counts = np.stack(
            [np.bincount(self.ids(text), minlength=len(terms)) for text in words]
        )
        self._idf = 1 + np.log(len(wordings) / np.count_nonzero(counts, axis=0))
        weights = _sublinear_tf(counts) * self._idf
        self._weights = np.ascontiguousarray(
            weights.T / np.linalg.norm(weights, axis=1)
        )

        self._names: set[frozenset[str]] = set()
        self._needed = np.zeros_like(self._weights)
        for number, (identifier, text) in enumerate(zip(self.licenses, words)):
            spellings = (identifier, (long_names or {}).get(identifier, identifier))
            names = [
                frozenset(_words(spelling.removesuffix(".0"))) for spelling in spellings
            ]
            self._names.update(names)
            held = max(
                (name for name in names if name.issubset(text)), key=len, default=()
            )
            self._needed[[self._known[word] for word in held], number] = 1
        self._name_lengths = self._needed.sum(axis=0)

    def are_named_in(self, text: str) -> bool:
        """Whether ``text`` has all the words of any licence's name."""
        return any(map(set(_words(text)).issuperset, self._names))

    def ids(self, words: list[str]) -> np.ndarray:
        """A number for each of the words' terms. Those in no template get the highest ones."""
        known, new = self._known, {}
        numbers = [
            (
                known[term]
                if term in known
                else new.setdefault(term, len(known) + len(new))
            )
            for term in _unigrams_and_bigrams(words)
        ]
        return np.array(numbers, np.int64)

    def cosines(self, ids: np.ndarray, ends: Sequence[int]) -> np.ndarray:
        """Each template's greatest cosine with ``ids[:end]``, over the rising ``ends``."""
        terms, column = np.unique(ids[: ends[-1]], return_inverse=True)
        cells = ragged.row_indices(np.append(0, ends)) * len(terms) + column
        counts = np.bincount(cells, minlength=len(ends) * len(terms))
        vectors = _sublinear_tf(counts.reshape(len(ends), len(terms)).cumsum(axis=0))
        known = terms[terms < len(self._known)]
        vectors[:, : len(known)] *= self._idf[known]
        # No weight is under 1, so only a text without words has a smaller norm.
        norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        shared = vectors[:, : len(known)]
        named = np.sign(shared) @ self._needed[known] == self._name_lengths
        return (shared @ self._weights[known] * named / norms).max(axis=0)

    def compare(self, text: str) -> np.ndarray:
        """Each template's cosine with all of ``text``."""
        ids = self.ids(_words(text))
        return self.cosines(ids, [len(ids)])

    def best(
        self, cosines: Iterable[np.ndarray], min_similarity: float
    ) -> Match | None:
        """The licence and similarity of the most similar template, then the first identifier."""
        greatest = np.full(len(self.licenses), -np.inf)
        for more in cosines:
            np.maximum(greatest, more, out=greatest)
        scored = zip(self.licenses, greatest.round(6).tolist())
        return min(
            (match for match in scored if match[1] >= min_similarity),
            key=lambda match: (match[0] == _FALLBACK_LICENSE, -match[1], match[0]),
            default=None,
        )


def match_headers(
    text: str, headers: Templates, min_similarity: float, also_whole: bool = False
) -> Match | None:
    """The licence that a file's best header states, if any, with its similarity.

    It is ``UNRECOGNISED`` if the file declares a licence that no template names, or declares or
    denies one and no header grants any.
    """
    text = text.lower()
    tagged = parse_spdx_tags(text)
    declared = set(find_declarations(text))
    granted = [sentence for sentence, denied in declared if not denied]
    all_known = tagged.issubset(map(str.lower, headers.licenses))
    if not (all_known and all(map(headers.are_named_in, granted))):
        return UNRECOGNISED, None
    for sentence in sorted(sentence for sentence, denied in declared if denied):
        text = text.replace(sentence, "")
    pieces = map(headers.compare, [*granted, text] if also_whole else granted)
    best = headers.best(
        itertools.chain(pieces, _header_similarities(text, headers)), min_similarity
    )
    if (tagged or declared) and not best:
        return UNRECOGNISED, None
    return best


def match_license_file(
    text: str, headers: Templates, wholes: Templates, min_similarity: float
) -> Match | None:
    """A long text's whole match comes before any header, as licences name others in passing."""
    if len(_words(text)) > 2 * headers.most_words:
        if whole := wholes.best(
            [wholes.compare(text)], max(min_similarity, _MIN_WHOLE_SIMILARITY)
        ):
            return whole
    return match_headers(text, headers, min_similarity, also_whole=True)


def _header_similarities(text: str, headers: Templates) -> Iterator[np.ndarray]:
    """The cosines of every comment block, line and run of lines that holds a cue."""
    lines = text.splitlines(keepends=True)
    for is_comment, group in itertools.groupby(
        lines, lambda line: bool(_COMMENT.match(line))
    ):
        if is_comment and _KEYWORD_PATTERN.search(block := "".join(group)):
            yield headers.compare(block)

    lines = [piece for line in lines for piece in _split_long_line(line)]
    cues = [cue.start() for cue in _KEYWORD_PATTERN.finditer(text)]
    cued = np.unique(
        ragged.row_indices_at(
            ragged.lengths_to_offsets([len(line) for line in lines]), cues
        )
    )
    words = [_words(line) for line in lines]
    yield from (
        headers.compare(lines[n]) for n in cued if len(words[n]) > headers.most_words
    )

    # Places count words. The words from a up to b have the terms from 2a up to 2b - 1.
    ids = headers.ids(list(itertools.chain.from_iterable(words)))
    offsets = ragged.lengths_to_offsets([len(line) for line in words])
    borders = np.unique(offsets)
    cue_starts = offsets[cued]
    starts = borders[borders <= cue_starts.max(initial=-1)]
    next_cues = cue_starts[np.searchsorted(cue_starts, starts)]
    limits = np.minimum(starts + headers.most_words, borders[-1])
    for start, cue, limit in np.column_stack([starts, next_cues, limits])[
        next_cues < limits
    ]:
        ends = np.append(
            borders[slice(*np.searchsorted(borders, [cue + 1, limit]))], limit
        )
        yield headers.cosines(ids[2 * start :], 2 * (ends - start) - 1)


def _split_long_line(line: str) -> list[str]:
    if len(line) <= _LONG_LINE_CHARS or not (
        cues := list(_KEYWORD_PATTERN.finditer(line))
    ):
        return [line]
    cuts = {
        line.rfind(" ", 0, max(cue.start() + step, 0)) + 1
        for cue in cues
        for step in _STEPS
    }
    cuts.update([0, len(line)], (end.end() for end in _SENTENCE_END.finditer(line)))
    return [line[start:end] for start, end in itertools.pairwise(sorted(cuts))]


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _unigrams_and_bigrams(words: list[str]) -> list[str]:
    """The words in order, with the pair that two neighbours make between them."""
    terms = [""] * (2 * len(words) - 1)
    terms[::2], terms[1::2] = words, map(" ".join, itertools.pairwise(words))
    return terms


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return (counts > 0) + np.log(np.maximum(counts, 1))
