"""Wrappers: union-free regular expressions that describe the token streams of a site's pages.

As in RoadRunner (Crescenzi, Mecca and Merialdo, 2001), the first page is the initial wrapper, which
is then aligned with each further page. Text nodes that differ become a slot. A tag present on only
one side becomes a repetition of its neighbour if the two are similar, and optional otherwise.

A page is itself a wrapper, so the same alignment is used to learn from a page, to merge the partial
results of two tasks, and to map a page's text blocks to wrapper terms during extraction.
"""

import json
import zlib
from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import xxhash

from fairsketch.llm.html_tokens import FURNITURE, PROSE_TAGS, OpenToken, Token

TEXT, GROUP = "#text", "#group"
# A text node counts as site template once this many distinct pages agree on it and none differs.
MAX_SUPPORTING_PAGES = 3
# Longer sequences are generalised to a repeated group to keep alignment cheap.
MAX_SEQUENCE_LENGTH = 24


class Wrapper(NamedTuple):
    """A text node, an element or a group of adjacent terms, each possibly optional or repeated.

    ``pages`` is the number of pages containing the term, and ``size`` the number of terms in its
    subtree. For a text node, ``constant`` is the hash of its text (None once it becomes a slot),
    ``witnesses`` holds the digests of a few supporting pages, ``chars`` and ``link_chars`` are total
    character counts, and ``blocks`` holds its token indices in a page.
    """

    label: str
    role: str = ""
    children: tuple["Wrapper", ...] = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    size: int = 1
    constant: int | None = None
    witnesses: tuple[int, ...] = ()
    chars: int = 0
    link_chars: int = 0
    blocks: tuple[int, ...] = ()

    @property
    def tag(self) -> str:
        """The label without its class and id suffix."""
        return self.label.partition(".")[0]

    @property
    def is_template(self) -> bool:
        """Whether this is template text, which stays the same regardless of page content."""
        return self.constant is not None and len(self.witnesses) >= MAX_SUPPORTING_PAGES

    def expression(self) -> str:
        """Render the regular expression, with ``#slot`` for any text and ``#fixed`` for a constant."""
        inner = " ".join(child.expression() for child in self.children)
        if self.label == TEXT:
            inner = "#slot" if self.constant is None else "#fixed"
        elif self.label != GROUP:
            inner = f"<{self.label}>{inner}</{self.tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def build_page_wrapper(tokens: Sequence[Token], number_blocks: bool = False) -> Wrapper:
    """Build the wrapper of a single page. ``number_blocks`` records each text's token index."""
    page_digests = (_content_digest(tokens),)
    stack = [(OpenToken("html", ""), [])]
    for index, token in enumerate([*tokens, None]):
        if isinstance(token, OpenToken):
            stack.append((token, []))
            continue
        if token is None:
            open_token, terms = stack.pop()
            children = tuple(_group_repeats(terms) if len(terms) > 1 else terms)
            term = Wrapper(*open_token, children, size=_subtree_size(children))
        else:
            term = Wrapper(
                TEXT,
                constant=xxhash.xxh3_64_intdigest(token.text.encode()),
                witnesses=page_digests,
                chars=len(token.text),
                link_chars=token.link_chars,
                blocks=(index,) if number_blocks else (),
            )
        if stack:
            stack[-1][1].append(term)
    return term


def generalise(one: Wrapper, other: Wrapper, same_page: bool = False) -> Wrapper:
    """Merge two wrappers with the same label into one that matches everything either matches.

    With ``same_page``, the two are repetitions within one page, so their text hashes are combined
    rather than compared.
    """
    if same_page and None not in (one.constant, other.constant):
        constant = (31 * one.constant + other.constant) % 2**64
    else:
        constant = one.constant if one.constant == other.constant else None
    align = _align_by_label if one.label == GROUP else _align
    children = (
        ()
        if one.label == TEXT
        else tuple(align(one.children, other.children, same_page))
    )
    page_digests = (
        ()
        if constant is None
        else sorted({*one.witnesses, *other.witnesses})[:MAX_SUPPORTING_PAGES]
    )
    return Wrapper(
        one.label,
        max(one.role, other.role),
        children,
        one.optional or other.optional,
        one.repeated or other.repeated,
        max(one.pages, other.pages) if same_page else one.pages + other.pages,
        _subtree_size(children),
        constant,
        tuple(page_digests),
        one.chars + other.chars,
        one.link_chars + other.link_chars,
        one.blocks + other.blocks,
    )


def prune_wrapper(wrapper: Wrapper, max_size: int) -> Wrapper:
    """Drop the least frequent terms until the wrapper has at most ``max_size`` terms."""

    def drop_rare_terms(term: Wrapper, threshold: int) -> Wrapper:
        return _with_children(
            term,
            [
                drop_rare_terms(c, threshold)
                for c in term.children
                if c.pages > threshold
            ],
        )

    threshold = 1
    while wrapper.size > max_size:
        wrapper, threshold = drop_rare_terms(wrapper, threshold), 2 * threshold
    return wrapper


def serialize_wrapper(wrapper: Wrapper) -> bytes:
    """Serialize a wrapper to compressed JSON for storage in a table."""
    return zlib.compress(json.dumps(wrapper).encode())


def from_bytes(stored: bytes) -> Wrapper:
    """Deserialize a wrapper produced by ``serialize_wrapper``."""

    def build_term(fields: list) -> Wrapper:
        term = Wrapper(
            *(tuple(field) if isinstance(field, list) else field for field in fields)
        )
        return term._replace(children=tuple(map(build_term, term.children)))

    return build_term(json.loads(zlib.decompress(stored)))


def _content_digest(tokens: Sequence[Token]) -> int:
    """Hash the non-boilerplate text, so copies of an article with different ads count as one page."""
    digest, in_boilerplate = xxhash.xxh32(), [False]
    for token in tokens:
        if isinstance(token, OpenToken):
            in_boilerplate.append(in_boilerplate[-1] or token.role == FURNITURE)
        elif token is None:
            in_boilerplate.pop()
        elif not in_boilerplate[-1]:
            digest.update(token.text.encode())
    return digest.intdigest()


def _with_children(term: Wrapper, children: Sequence[Wrapper]) -> Wrapper:
    return term._replace(children=tuple(children), size=_subtree_size(children))


def _subtree_size(children: Sequence[Wrapper]) -> int:
    return 1 + sum([child.size for child in children])


def _labels(terms: Sequence[Wrapper]) -> list[str]:
    return [term.label for term in terms]


def _group_repeats(terms: list[Wrapper]) -> list[Wrapper]:
    """Collapse each span in which a prose, text or class-qualified label recurs into a repeat group.

    Generic containers can hold anything, so they stay in position until alignment finds a mismatch.
    """
    last_index = {term.label: index for index, term in enumerate(terms)}
    grouped, start, end = [], 0, 0
    for index, term in enumerate(terms):
        is_groupable = (
            term.label in PROSE_TAGS or term.label == TEXT or "." in term.label
        )
        end = max(end, last_index[term.label] if is_groupable else index)
        if index == end:
            grouped.append(
                term
                if index == start
                else _build_repeat_group(terms[start : end + 1], True)
            )
            start = index + 1
    return (
        grouped
        if len(grouped) <= MAX_SEQUENCE_LENGTH
        else [_build_repeat_group(grouped, True)]
    )


def _build_repeat_group(terms: Sequence[Wrapper], same_page: bool) -> Wrapper:
    """Build ``(a b)+`` for a b a b, or ``(a? b?)+`` (any order) if the terms are not periodic."""
    members = [
        m for term in terms for m in (term.children if term.label == GROUP else [term])
    ]
    by_label = defaultdict(list)
    for member in members:
        by_label[member.label].append(member)
    repeat_unit = [
        _generalise_all(occurrences, same_page) for occurrences in by_label.values()
    ]
    is_plain = not any(term.optional or term.label == GROUP for term in terms)
    if not is_plain or _labels(members) != list(by_label) * (
        len(members) // len(repeat_unit)
    ):
        repeat_unit = [term._replace(optional=True) for term in repeat_unit]
    group = Wrapper(GROUP, pages=max(term.pages for term in terms))
    return (
        repeat_unit[0] if len(repeat_unit) == 1 else _with_children(group, repeat_unit)
    )._replace(repeated=True)


def _generalise_all(terms: Sequence[Wrapper], same_page: bool) -> Wrapper:
    """Merge terms by tree reduction, which avoids quadratic copying of a long page's block indices."""
    if len(terms) == 1:
        return terms[0]
    halves = terms[: len(terms) // 2], terms[len(terms) // 2 :]
    return generalise(*(_generalise_all(half, same_page) for half in halves), same_page)


def _align_by_label(
    ones: Sequence[Wrapper], others: Sequence[Wrapper], same_page: bool
) -> list[Wrapper]:
    """Merge the members of two repeated groups by label. Labels are unique within each group."""
    members = {term.label: term for term in ones}
    for term in others:
        existing = members.get(term.label)
        members[term.label] = (
            generalise(existing, term, same_page) if existing else term
        )
    if _labels(ones) == _labels(others):
        return list(members.values())
    return [term._replace(optional=True) for term in members.values()]


def _align(
    ones: Sequence[Wrapper], others: Sequence[Wrapper], same_page: bool
) -> list[Wrapper]:
    if len(ones) == len(others) and all(map(_is_plain_match, ones, others)):
        return [generalise(one, other, same_page) for one, other in zip(ones, others)]
    ones, others = _match_grouping(ones, others), _match_grouping(others, ones)
    aligned, was_matched = [], False
    for one, other in _find_best_alignment(ones, others):
        is_matched = bool(one and other)
        term = generalise(one, other, same_page) if is_matched else one or other
        if not is_matched:
            term = term._replace(optional=True)
        if (
            aligned
            and not (is_matched and was_matched)
            and _is_repeat(aligned[-1], term)
        ):
            previous = aligned.pop()
            optional = previous.optional and term.optional
            term = generalise(previous, term, True)._replace(
                optional=optional, repeated=True
            )
        aligned.append(term)
        was_matched = is_matched and not term.repeated
    return (
        aligned
        if len(aligned) <= MAX_SEQUENCE_LENGTH
        else [_build_repeat_group(aligned, True)]
    )


def _is_plain_match(one: Wrapper, other: Wrapper) -> bool:
    return one.label == other.label and not (one.optional or other.optional)


def _match_grouping(
    terms: Sequence[Wrapper], others: Sequence[Wrapper]
) -> list[Wrapper]:
    """Wrap terms in a group where they form a single repetition of a group in ``others``."""
    top_level_labels = set(_labels(others))
    group_index_by_label = {
        member.label: index
        for index, term in enumerate(others)
        for member in (term.children if term.label == GROUP else ())
        if member.label not in top_level_labels
    }
    grouped = []
    for index, run in groupby(terms, lambda term: group_index_by_label.get(term.label)):
        if index is None:
            grouped += run
        elif (group := _build_repeat_group(list(run), True)).label == GROUP:
            grouped.append(group)
        else:
            grouped.append(
                _with_children(
                    Wrapper(GROUP, repeated=True, pages=group.pages), [group]
                )
            )
    return grouped


def _find_best_alignment(
    ones: Sequence[Wrapper], others: Sequence[Wrapper]
) -> list[tuple[Wrapper | None, Wrapper | None]]:
    """Return the sequence alignment with the highest total Jaccard similarity; None marks a gap."""
    scores = [[0.0] * (len(others) + 1) for _ in range(len(ones) + 1)]
    right_features = [_structural_features(other) for other in others]
    for i in reversed(range(len(ones))):
        left_features = _structural_features(ones[i])
        for j in reversed(range(len(others))):
            scores[i][j] = max(scores[i + 1][j], scores[i][j + 1])
            if ones[i].label == others[j].label:
                similarity = len(left_features & right_features[j]) / len(
                    left_features | right_features[j]
                )
                scores[i][j] = max(scores[i][j], scores[i + 1][j + 1] + similarity)
    pairs, i, j = [], 0, 0
    while i < len(ones) or j < len(others):
        left_only = i < len(ones) and scores[i][j] == scores[i + 1][j]
        right_only = not left_only and scores[i][j] == scores[i][j + 1]
        pairs.append(
            (None if right_only else ones[i], None if left_only else others[j])
        )
        i, j = i + (not right_only), j + (not left_only)
    return pairs


def _structural_features(term: Wrapper, depth: int = 3) -> set[str | int]:
    """Return the labels and text hashes of a term and its descendants, ``depth`` levels down."""
    features = {term.label} if term.constant is None else {term.label, term.constant}
    for child in term.children if depth else ():
        features |= _structural_features(child, depth - 1)
    return features


def _is_repeat(one: Wrapper, other: Wrapper) -> bool:
    """Whether two adjacent terms have the same structure and neither is constant across pages."""
    if one.label != other.label:
        return False
    label_sets = [
        {feature for feature in _structural_features(term) if isinstance(feature, str)}
        for term in (one, other)
    ]
    return label_sets[0] == label_sets[1] and not (
        _is_constant(one) or _is_constant(other)
    )


def _is_constant(term: Wrapper) -> bool:
    if term.label == TEXT:
        return len(term.witnesses) > 1
    return bool(term.children) and all(map(_is_constant, term.children))
