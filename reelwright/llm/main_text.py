"""Main text extraction for web pages, using two rule-based passes over their text blocks.

The first pass classifies the unambiguous blocks by length, stop-word density and link density. The second assigns
each remaining block the label of its nearest classified neighbours (Pomikálek, "Removing boilerplate and
duplicate content from web corpora", 2011). Semantic tags and class, id and role attributes are additional signals.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from html import unescape
from itertools import accumulate, compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from reelwright.llm.batches import (
    make_struct_array,
    sliced_udf,
    as_string_column,
    expand_struct,
)

# Common function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be been but by can for from had has have he her his i if in into is it its
    more not of on one or our she so than that the their there they this to was we were when which who will with you
    à au aux avec ce ces cette dans de des du elle en est et il ils je la le les mais ne nous on ou par pas plus pour
    que qui sa se ses son sont sur un une vous
    aber als am auch auf aus bei das dass dem den der die ein eine einem einen einer er es für hat ich im ist mit nach
    nicht noch oder sich sie sind und von war wie wir wird zu zum zur
    al como con del el ella era esta este fue ha las lo los más no o para pero por si sin su sus una y ya
    """.split())
# Block-level elements, void elements (no end tag) and raw text elements (content is not parsed as markup).
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = ("iframe", "noscript", "script", "style", "textarea", "title")
# Elements whose text is ignored, followed by the tags and class/id/role tokens that indicate boilerplate.
NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# Confidence scores for the tags and class/id/role tokens that indicate main content.
CONTENT_TAG_SCORES = {"article": 3, "main": 1}
CONTENT_NAME_SCORES = {
    "article": 2,
    "articlebody": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
    "content": 1,
    "main": 1,
}
# Comment section headings in English, French, German and Spanish, without the comment count.
COMMENT_HEADINGS = (
    "comment",
    "comments",
    "leave a comment",
    "leave a reply",
    "reader comments",
    "replies",
    "user comments",
    "commentaire",
    "commentaires",
    "laisser un commentaire",
    "kommentar",
    "kommentare",
    "leserkommentare",
    "comentario",
    "comentarios",
    "deja un comentario",
)

_HEADING_RANKS = {f"h{rank}": rank for rank in range(1, 7)}
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python raises when parsing an integer with thousands of digits, and no valid code point is that large.
_OVERSIZED_CHAR_REF_RE = re.compile(r"&#[0-9]{1000,};?")
# Modifier classes such as has-sidebar and tag-social describe the page, not the element they are set on.
_MODIFIER_CLASS_RE = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_CAMEL_CASE_BOUNDARY_RE = re.compile(r"(?<=[a-z])(?=[A-Z])")


@dataclass(frozen=True)
class BlockRules:
    """Classification thresholds. Blocks under `short_chars` need context; prose needs at least `long_chars`."""

    stop_words: frozenset[str] = STOP_WORDS
    short_chars: int = 70
    long_chars: int = 150
    low_stop_density: float = 0.08
    high_stop_density: float = 0.16
    max_link_density: float = 0.4


class _Element(NamedTuple):
    """An open HTML element and the state inherited by all text inside it."""

    tag: str = ""
    number: int = 0
    container: int = 0
    content: int = 0
    margin: int = 0
    headline_margin: int = 0
    is_headline: bool = False
    is_link: bool = False
    is_silent: bool = False
    heading: int = 0


class Block(NamedTuple):
    """A text block. `container` is the id of its container element; `content` is its main-content confidence score.

    `margin` is the id of the innermost enclosing boilerplate element, or 0 if there is none.
    `heading` is the heading level, from 1 to 6, or 0 if the block is not a heading.
    """

    text: str
    link_density: float
    container: int
    content: int
    margin: int
    is_headline: bool
    heading: int


def _tokenize_labels(labels: str) -> list[str]:
    """Tokenize class/id/role values. Camel case is kept whole and also split, to match sideBar and cookieBanner."""
    return re.findall(
        "[a-z]+",
        _MODIFIER_CLASS_RE.sub(
            "", f"{labels} {_CAMEL_CASE_BOUNDARY_RE.sub('-', labels)}".lower()
        ),
    )


def _open_element(
    parent: _Element, tag: str, raw_attributes: str, element_id: int
) -> _Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(raw_attributes)
    }
    labels = (
        ""
        if tag in ("html", "body")
        else " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    )
    tokens = _tokenize_labels(labels) if attributes else []
    is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(tokens)
    # <main> never inherits boilerplate status, and <h1> does not inherit it from its article's header.
    boilerplate_id = (
        element_id
        if is_boilerplate
        else {"main": 0, "h1": parent.headline_margin}.get(tag, parent.margin)
    )
    is_article_header = parent.content > 1 and "header" in (tag, *tokens)
    is_hidden = (
        "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "").lower()
    )
    return _Element(
        tag,
        element_id,
        (
            element_id
            if tag in ("article", "div", "main", "section", "td")
            else parent.container
        ),
        max(
            parent.content,
            CONTENT_TAG_SCORES.get(tag, 0),
            *(CONTENT_NAME_SCORES.get(token, 0) for token in tokens),
        ),
        boilerplate_id,
        (
            parent.headline_margin
            if is_article_header or boilerplate_id == parent.margin
            else boilerplate_id
        ),
        parent.is_headline or (tag == "h1" and parent.content > 1),
        parent.is_link or (tag == "a" and "href" in attributes),
        parent.is_silent or tag in NON_TEXT_TAGS or is_hidden,
        _HEADING_RANKS.get(tag, 0 if tag in BLOCK_TAGS else parent.heading),
    )


def split_blocks(html: str) -> list[Block]:
    """Split a page at block-level elements and double line breaks. An end tag also closes any unclosed descendants."""
    blocks = []
    fragments = []
    stack = [_Element()]
    open_tags = Counter()
    after_break = False

    def flush_block() -> None:
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            sizes = [
                (len("".join(fragment.split())), element)
                for fragment, element in fragments
            ]
            link_density = sum(
                size for size, element in sizes if element.is_link
            ) / sum(size for size, _ in sizes)
            dominant_element = max(sizes)[1]
            context = (
                dominant_element.container,
                dominant_element.content,
                dominant_element.margin,
            )
            blocks.append(
                Block(
                    text,
                    link_density,
                    *context,
                    dominant_element.is_headline,
                    dominant_element.heading,
                )
            )
        fragments.clear()

    def close_tag(tag: str) -> None:
        n_open = open_tags[tag]
        while n_open and open_tags[tag] == n_open:
            open_tags[stack.pop().tag] -= 1

    tokens = [None] * 4 + _MARKUP_RE.split(_OVERSIZED_CHAR_REF_RE.sub("\ufffd", html))
    for offset in range(0, len(tokens), 5):
        _, slash, tag, attributes, text = tokens[offset : offset + 5]
        tag = (tag or "").lower()
        if tag in BLOCK_TAGS or (tag == "br" and after_break):
            flush_block()
        if tag == "br":
            text, after_break = f" {text}", True
        elif slash:
            close_tag(tag)
        elif (
            tag
            and tag not in VOID_TAGS
            and not (tag in NON_TEXT_TAGS and attributes.endswith("/"))
        ):
            # Implied end tags: the next block closes a paragraph; a link, list item or cell closes the previous one.
            if tag in BLOCK_TAGS:
                close_tag("p")
            if tag == "a" or (
                tag == stack[-1].tag and tag in ("dd", "dt", "li", "td", "th")
            ):
                close_tag(tag)
            stack.append(_open_element(stack[-1], tag, attributes, offset))
            open_tags[tag] += 1
        if text and not stack[-1].is_silent:
            fragments.append((unescape(text), stack[-1]))
            after_break = after_break and text.isspace()
    flush_block()
    return blocks


def _is_boilerplate(block: Block, rules: BlockRules) -> bool:
    """Return whether a block is boilerplate regardless of its length and stop-word density."""
    is_copyright = not block.content and "©" in block.text
    return (
        bool(block.margin)
        or block.link_density > rules.max_link_density
        or is_copyright
    )


def _classify_block(block: Block, rules: BlockRules) -> bool | None:
    """Return True for prose, False for boilerplate, or None if the block is ambiguous."""
    if _is_boilerplate(block, rules):
        return False
    if len(block.text) < rules.short_chars:
        return None
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_chars:
        return True
    return None if stop_density >= rules.low_stop_density or block.content else False


def _unwrap_main_content(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Ignore a boilerplate element that wraps the only article, such as a page-wide form or an unclosed menu."""
    wrapper_id = next((block.margin for block in blocks if block.is_headline), 0)
    if not wrapper_id or any(
        _classify_block(block, rules) or (block.content > 1 and not block.margin)
        for block in blocks
    ):
        return blocks
    return [
        (
            block._replace(margin=0)
            if block.margin == wrapper_id and block.content > 1
            else block
        )
        for block in blocks
    ]


def _assign_initial_labels(
    blocks: list[Block], rules: BlockRules
) -> list[tuple[Block, bool | None]]:
    labels = [_classify_block(block, rules) for block in blocks]
    candidate_indices = [
        i for i, block in enumerate(blocks) if not _is_boilerplate(block, rules)
    ]
    if candidate_indices and not any(labels):
        labels[max(candidate_indices, key=lambda i: len(blocks[i].text))] = True
    # In a prose container, a block without stop words may be a table, code or another language, so mark it ambiguous.
    prose_containers = {block.container for block in compress(blocks, labels)} - {0}
    for i in candidate_indices:
        if labels[i] is False and blocks[i].container in prose_containers:
            labels[i] = None
    return list(zip(blocks, labels))


def _mark_comments_as_boilerplate(
    labelled: list[tuple[Block, bool | None]],
) -> Iterator[tuple[Block, bool | None]]:
    """Label comment sections identified only by a heading as boilerplate, up to the next equal or higher heading.

    The comments must follow some prose and be in separate containers; otherwise they count as part of the article.
    """
    prose_containers, comment_rank = set(), 0
    for (block, label), (next_block, _) in zip(labelled, labelled[1:] + labelled[-1:]):
        if 0 < block.heading <= comment_rank or block.container in prose_containers:
            comment_rank = 0
        if (
            not comment_rank
            and block.heading
            and not block.margin
            and prose_containers
            and next_block.container not in prose_containers
        ):
            comment_rank = (
                block.heading
                if block.text.lower().strip("0123456789 (),.:") in COMMENT_HEADINGS
                else 0
            )
        if label and not comment_rank:
            prose_containers.add(block.container)
        yield block, False if comment_rank else label


def _find_main_region(
    blocks: list[Block], rules: BlockRules
) -> tuple[int, list[tuple[Block, bool | None]]]:
    """Return the main region's content score and the labelled blocks that score at least as high."""
    labelled = list(
        _mark_comments_as_boilerplate(
            _assign_initial_labels(_unwrap_main_content(blocks, rules), rules)
        )
    )
    prose, ambiguous = (
        [block for block, label in labelled if label is target_label]
        for target_label in (True, None)
    )
    # An <article> qualifies even without prose, unless several prose blocks elsewhere suggest it is only a teaser.
    articles = [
        block
        for block in ambiguous
        if block.content == CONTENT_TAG_SCORES["article"] and len(prose) == 1
    ]
    content_score = max((block.content for block in prose + articles), default=0)
    return content_score, [
        (block, label) for block, label in labelled if block.content >= content_score
    ]


def select_main_blocks(blocks: list[Block], rules: BlockRules) -> list[Block]:
    content_score, region = _find_main_region(blocks, rules)

    def forward_fill(labelled: list[tuple]) -> list[tuple]:
        # Treat the boundary as prose if the markup identifies a content region, and as boilerplate otherwise.
        boundary = (None, bool(content_score))
        return list(
            accumulate(
                labelled,
                lambda previous, current: previous if current[1] is None else current,
                initial=boundary,
            )
        )[1:]

    def infer_label(block: Block, *neighbours: tuple) -> bool:
        """Return True if both neighbours are prose, or the block is in a content region or shares a prose container."""
        shares_prose_container = any(
            label and other and other.container == block.container
            for other, label in neighbours
        )
        return (
            all(label for _, label in neighbours)
            or bool(content_score)
            or shares_prose_container
        )

    neighbours = zip(forward_fill(region), forward_fill(region[::-1])[::-1])
    keep_mask = (
        infer_label(block, *pair) if label is None else label
        for (block, label), pair in zip(region, neighbours)
    )
    return [block for block, _ in compress(region, keep_mask)]


def _extract_text_batch(rules: BlockRules, pages: pa.Array) -> pa.Array:
    main_blocks = (
        select_main_blocks(split_blocks(html or ""), rules)
        for html in pages.to_pylist()
    )
    return make_struct_array(
        text=pa.array(
            ["\n".join(block.text for block in blocks) for blocks in main_blocks],
            pa.string(),
        )
    )


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), html: str = "html"
) -> DataFrame:
    """Add or replace `text` with each page's main text, one block per line in page order. Does not shuffle.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and all-boilerplate pages
    produce an empty string. If no block is classified as prose, as in a language without known stop words, the
    longest non-boilerplate block is treated as prose, with ties going to the first. Malformed HTML is parsed on a
    best-effort basis in linear time. Duplicate rows get the same text, other columns pass through unchanged
    (including nulls), and an empty input produces an empty result.
    """
    return expand_struct(
        pages,
        sliced_udf(partial(_extract_text_batch, rules), "struct<text: string>")(
            as_string_column(html)
        ),
    )
