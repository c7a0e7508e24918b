"""Extract the main text of web pages using wrappers (page templates) inferred per host.

Each task generalises its pages into one partial wrapper per host. Only the partial wrappers are
shuffled, and they are merged by tree aggregation, so even a host with a third of all pages causes
no task skew. Each page is then aligned with its host's wrapper, which classifies every text node as
template text or a variable slot and records how much text each slot holds across the site. The
article is the element that contains most of the variable text.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.llm.html_tokens import (
    ARTICLE,
    FURNITURE,
    HEADING_TAGS,
    MAIN,
    PROSE_TAGS,
    tokenize,
)
from fairsketch.llm.tables import materialize, workspace
from fairsketch.llm.wrappers import (
    GROUP,
    TEXT,
    Wrapper,
    from_bytes,
    generalise,
    prune_wrapper,
    serialize_wrapper,
    build_page_wrapper,
)
from fairsketch.plans.joins import salted_join
from fairsketch.validation import require_at_least

HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
PARTIAL_WRAPPERS = "host string, n_pages long, wrapper binary"
MAX_WRAPPER_TERMS = 4_000
MAX_PENDING_TERMS = 200_000
MAX_BROADCAST_BYTES = 16_000_000
CACHED_WRAPPERS = 128
# Weight of multi-field records, such as comments and teasers, relative to prose.
RECORD_WEIGHT = 0.2
# A container is only part of the article if its sibling prose has at least this share of its weight.
PROSE_SHARE = 0.2


def infer_wrappers(pages: DataFrame, fan_in: int = 64) -> DataFrame:
    """Infer ``host, n_pages, wrapper`` from the ``url, html`` rows whose URL has a host.

    Each merge task combines the wrappers of at most ``fan_in`` upstream tasks. A wrapper that
    exceeds ``MAX_WRAPPER_TERMS`` is pruned of its rarest terms; each page's own terms are merged
    back in at extraction time.
    """
    require_at_least(2, fan_in=fan_in)
    host_pages = pages.select(
        _url_host().alias("host"), _sanitized_html().alias("html")
    )
    host_pages = host_pages.filter("host != '' AND html != ''")
    partial = host_pages.mapInArrow(_learn, PARTIAL_WRAPPERS).withColumn(
        "task", F.spark_partition_id()
    )
    with workspace(pages.sparkSession, "partial-wrappers") as save:
        wrappers = save(partial)
        n_tasks = (wrappers.agg(F.max("task")).first()[0] or 0) + 1
        while n_tasks:
            wrappers = wrappers.withColumn("task", F.expr(f"int(task div {fan_in})"))
            wrappers = wrappers.groupBy("host", "task").applyInArrow(
                _merge_partial_wrappers, wrappers.schema
            )
            n_tasks //= fan_in
        return materialize(wrappers.drop("task"), "wrappers")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every ``page_id, url, html`` row.

    The text is the article's blocks in page order, one per line, with character references decoded
    and whitespace collapsed. Pass ``wrappers`` to reuse those from an earlier crawl; by default they
    are inferred from ``pages``.

    Null or empty html, or a page without an article, produces an empty string. Pages are never
    truncated, whatever their length or depth. A page with a null URL or an unknown host uses a
    wrapper built from that page alone. Null ids and duplicate rows are preserved, and duplicates of
    a page do not cause its text to be treated as template text. Ties between candidate articles go
    to the first element. Other columns are ignored, and empty input produces empty output.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    rows = pages.select(
        "page_id", "url", _url_host().alias("host"), _sanitized_html().alias("html")
    )
    (n_bytes,) = wrappers.agg(
        F.sum(F.length("wrapper") + F.octet_length("host"))
    ).first()
    if (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        rows = rows.join(F.broadcast(wrappers), "host", "left")
    else:
        # Pages without a host skip the join: they have no wrapper and could be a hot key too.
        joined = salted_join(
            rows.filter("host != ''"), wrappers, ["host"], "n_pages", "left"
        )
        rows = joined.unionByName(rows.filter("host = ''"), allowMissingColumns=True)
    schema = rows.select("page_id", "url", F.col("html").alias("text")).schema
    texts = rows.select("page_id", "url", "html", "wrapper").mapInArrow(
        _extract_text_batches, schema
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, host_wrapper: Wrapper | None = None) -> str:
    """Extract the article text of a single page."""
    tokens = tokenize(html)
    page_wrapper = build_page_wrapper(tokens, number_blocks=True)
    matched = _filter_to_page_terms(
        generalise(host_wrapper, page_wrapper) if host_wrapper else page_wrapper
    )
    block_indices = _find_article_blocks(matched) if matched else []
    return "\n".join(tokens[index].text for index in sorted(set(block_indices)))


def _url_host() -> Column:
    return F.lower(
        F.regexp_extract(F.make_valid_utf8(F.coalesce("url", F.lit(""))), HOST, 1)
    )


def _sanitized_html() -> Column:
    return F.make_valid_utf8(F.coalesce("html", F.lit("")))


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    host_wrappers: dict[str, Wrapper] = {}
    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page_wrapper = build_page_wrapper(tokenize(html.as_py()))
            page_wrapper = (
                generalise(host_wrappers[host], page_wrapper)
                if host in host_wrappers
                else page_wrapper
            )
            host_wrappers[host] = prune_wrapper(page_wrapper, MAX_WRAPPER_TERMS)
        if sum(wrapper.size for wrapper in host_wrappers.values()) > MAX_PENDING_TERMS:
            yield _wrappers_to_batch(host_wrappers)
            host_wrappers = {}
    if host_wrappers:
        yield _wrappers_to_batch(host_wrappers)


def _wrappers_to_batch(wrappers: dict[str, Wrapper]) -> pa.RecordBatch:
    rows = [
        (host, wrapper.pages, serialize_wrapper(wrapper))
        for host, wrapper in wrappers.items()
    ]
    return pa.record_batch(list(zip(*rows)), names=["host", "n_pages", "wrapper"])


def _merge_partial_wrappers(partial: pa.Table) -> pa.Table:
    """Merge a host's wrappers by descending page count, in an order that is stable across retries."""
    partial = partial.sort_by([("n_pages", "descending"), ("wrapper", "ascending")])
    wrappers = map(from_bytes, partial["wrapper"].to_pylist())
    merged = reduce(
        lambda one, other: prune_wrapper(generalise(one, other), MAX_WRAPPER_TERMS),
        wrappers,
    )
    row = pa.table(_wrappers_to_batch({partial["host"][0].as_py(): merged}))
    return row.append_column("task", partial["task"][:1])


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    load_wrapper = lru_cache(CACHED_WRAPPERS)(
        lambda serialized: serialized and from_bytes(serialized)
    )
    for batch in batches:
        pages = zip(batch["html"], batch["wrapper"])
        texts = [
            extract_page_text(html.as_py(), load_wrapper(wrapper.as_py()))
            for html, wrapper in pages
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _filter_to_page_terms(term: Wrapper) -> Wrapper | None:
    """Keep only the terms that contain text from the current page, excluding boilerplate."""
    if term.label == TEXT:
        return term if term.blocks else None
    # Some sites wrap the whole page in a form.
    if term.role == FURNITURE and not (
        term.tag == "form" and _has_main_content_role(term)
    ):
        return None
    children = tuple(filter(None, map(_filter_to_page_terms, term.children)))
    return term._replace(children=children) if children else None


def _has_main_content_role(term: Wrapper) -> bool:
    return term.role in (ARTICLE, MAIN) or any(
        map(_has_main_content_role, term.children)
    )


def _is_prose(term: Wrapper) -> bool:
    if term.label == GROUP:
        return any(map(_is_prose, term.children))
    return term.label == TEXT or term.tag in PROSE_TAGS


def _is_record(term: Wrapper) -> bool:
    is_container = term.tag not in ("section", "tr", "td") and not _is_prose(term)
    has_fields = len(term.children) > 1 and not all(map(_is_prose, term.children))
    return term.repeated and is_container and has_fields


def _contains_records(term: Wrapper) -> bool:
    return _is_record(term) or any(map(_contains_records, term.children))


def _collect_text_terms(term: Wrapper) -> list[Wrapper]:
    return (
        [term]
        if term.label == TEXT
        else [t for child in term.children for t in _collect_text_terms(child)]
    )


def _collect_blocks(term: Wrapper) -> list[int]:
    return [block for text in _collect_text_terms(term) for block in text.blocks]


def _has_variable_body(term: Wrapper) -> bool:
    if term.label == TEXT:
        return not term.is_template
    return term.tag not in HEADING_TAGS and any(map(_has_variable_body, term.children))


def _weight(term: Wrapper) -> float:
    """Return the mean non-link characters per page in the term's slots, down-weighting records."""
    if term.label == TEXT:
        return 0 if term.is_template else (term.chars - term.link_chars) / term.pages
    return sum(map(_weight, term.children)) * (RECORD_WEIGHT if _is_record(term) else 1)


def _find_article_blocks(term: Wrapper) -> list[int]:
    """Find the article's blocks, descending by semantic markup, or else by weight, until reaching prose."""
    if term.role == ARTICLE:
        # If a site serves the same body under several titles, do not treat it as template text.
        return (
            _find_content_blocks(term)
            if _has_variable_body(term)
            else _collect_blocks(term)
        )
    main_children = [child for child in term.children if _has_main_content_role(child)]
    best_child = max(main_children or term.children, key=_weight)
    prose_weight = sum(
        _weight(c)
        for c in term.children
        if _is_prose(c) and (c.tag != "h1" or c is best_child)
    )
    if not main_children and (
        term.role == MAIN or prose_weight >= PROSE_SHARE * _weight(best_child)
    ):
        return _find_content_blocks(term)
    best_index = next(
        index for index, child in enumerate(term.children) if child is best_child
    )
    title_blocks = [
        block
        for child in term.children[:best_index]
        for block in _find_title_blocks(child)
    ]
    sections = [
        child
        for child in term.children
        if _has_similar_structure(child, best_child) and _weight(child)
    ]
    if not main_children and len(sections) > 1:
        return title_blocks + [
            block for section in sections for block in _find_content_blocks(section)
        ]
    return title_blocks + _find_article_blocks(best_child)


def _has_similar_structure(one: Wrapper, other: Wrapper) -> bool:
    same_child_labels = [child.label for child in one.children] == [
        c.label for c in other.children
    ]
    return one.label == other.label and (same_child_labels or one.tag == "section")


def _find_title_blocks(term: Wrapper) -> list[int]:
    """Find ``h1`` blocks, which may precede the article, skipping constant text like the site name."""
    if term.tag == "h1":
        return [
            block
            for text in _collect_text_terms(term)
            if _weight(text)
            for block in text.blocks
        ]
    return [block for child in term.children for block in _find_title_blocks(child)]


def _find_content_blocks(term: Wrapper) -> list[int]:
    """Collect article blocks, skipping template text, link-heavy elements and records after the body."""
    if term.tag in (*HEADING_TAGS, "th") or (
        term.label == TEXT and not term.is_template
    ):
        return _collect_blocks(term)
    blocks, after_body = [], False
    body = max(term.children, key=_weight, default=None)
    for child in term.children:
        text_terms = _collect_text_terms(child)
        is_link_heavy = 2 * sum(t.link_chars for t in text_terms) > sum(
            t.chars for t in text_terms
        )
        if term.label == GROUP and child.label in PROSE_TAGS and _weight(term):
            blocks += _collect_blocks(child)
        elif is_link_heavy and not (
            _weight(term) and child.tag in (TEXT, "p", *HEADING_TAGS)
        ):
            continue
        elif not (after_body and _contains_records(child)):
            blocks += _find_content_blocks(child)
        after_body |= child is body
    return blocks
