"""Parse an HTML page into text lines, one per block, each annotated with flags from its markup."""

import re
from collections import Counter
from html import unescape
from itertools import count, groupby
from typing import NamedTuple

# Bit flags that a line inherits from its enclosing elements. FURNITURE marks boilerplate, _INSERT inline boilerplate.
FURNITURE, MAIN, PROSE, LINK, HEADLINE, _UNSEEN, _INSERT = (
    1 << bit for bit in range(7)
)

# HTML tag categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_CONTAINER_TAGS = "address article body br center details div dl fieldset figure form hr html main ol section summary"
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(f"{_CONTAINER_TAGS} table tbody tfoot thead tr ul".split())
)

# Words in a class, id or role that indicate boilerplate; filler words that add nothing to such a name; and prefixes
# that only describe a layout.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe
    widget""".split()
)
_FILLER_WORDS = frozenset(
    """area articles bar block bottom box buttons container form global icons item items left links list main
    page posts primary reader right secondary section site slot thread top unit user wrapper""".split()
)
_LAYOUT_WORDS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WORD_PATTERN = re.compile("[a-z]+")


class Line(NamedTuple):
    """A text line. `article` identifies its outermost article (from 1), and `suspect` its innermost boilerplate candidate."""

    text: str
    flags: int
    article: int
    suspect: int


class BoilerplateCandidate(NamedTuple):
    """A block whose name suggests boilerplate. `is_plain` means the name is unambiguous, such as `cookie-notice`."""

    parent: int
    is_plain: bool


class Page(NamedTuple):
    """A parsed page. `suspects[0]` represents the page itself, and every other candidate comes after its parent."""

    lines: list[Line]
    suspects: list[BoilerplateCandidate]


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    flags: int = 0
    article: int = 0
    suspect: int = 0


def parse_page(html: str) -> Page:
    """Parse the visible lines in page order, decoding character references and collapsing whitespace.

    A flag is set on a line if it applies to all of its text. Tolerates unclosed and unmatched tags, in linear time.
    """
    page = Page([], [BoilerplateCandidate(0, False)])
    fragments = []
    stack, n_open = [_Element()], Counter()

    def close_element(tag: str) -> None:
        while (closed_tag := stack.pop().tag) != tag:
            n_open[closed_tag] -= 1
        n_open[tag] -= 1

    parts = [*_MARKUP_PATTERN.split(html), None, "/", "html", ""]
    for tag_number, text, closing, tag, raw_attrs in zip(
        count(1), parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text and not stack[-1].flags & _UNSEEN:
            fragments.append((unescape(text), stack[-1]))
        if not tag:
            continue
        tag = tag.lower()
        if fragments and tag in _BLOCK_TAGS:
            page.lines.extend(_build_line(fragments))
            fragments = []
        if closing:
            if n_open[tag]:
                close_element(tag)
        elif tag not in _VOID_TAGS and not (
            tag in _CONTROL_TAGS and raw_attrs.endswith("/")
        ):
            parent_block = stack[-1].block
            if (parent_block == "p" and tag in _BLOCK_TAGS) or (
                parent_block == tag and tag in _SIBLING_CLOSED_TAGS
            ):
                close_element(parent_block)
            stack.append(
                _open_element(
                    tag, raw_attrs.lower(), tag_number, stack[-1], page.suspects
                )
            )
            n_open[tag] += 1
    return page


def _build_line(fragments: list[tuple[str, _Element]]) -> list[Line]:
    """Join a block's fragments into a line, if it has text. Inline boilerplate is removed only between sentences."""
    runs = [
        list(run)
        for _, run in groupby(fragments, lambda fragment: fragment[1].flags & _INSERT)
    ]
    if len(runs) > 1 or fragments[0][1].flags & _INSERT:
        texts = ["", *("".join(text for text, _ in run).strip() for run in runs), ""]
        boundary_mask = (
            left[-1:] in ".!?" and (not right or right[0].isupper())
            for left, right in zip(texts, texts[2:])
        )
        content_runs = (
            run
            for run, at_boundary in zip(runs, boundary_mask)
            if not (at_boundary and run[0][1].flags & _INSERT)
        )
        fragments = [fragment for run in content_runs for fragment in run]
    flags, text_elements = ~0, [element for text, element in fragments if text.strip()]
    for element in text_elements:
        flags &= element.flags
    text = " ".join("".join(text for text, _ in fragments).split())
    return [
        Line(text, flags, element.article, element.suspect)
        for element in text_elements[:1]
    ]


def _open_element(
    tag: str,
    raw_attrs: str,
    tag_number: int,
    parent: _Element,
    candidates: list[BoilerplateCandidate],
) -> _Element:
    """Create the element for a start tag, and register it in `candidates` if it may be boilerplate."""
    _, block, flags, article, candidate_index = parent
    attrs = (
        {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        if raw_attrs
        else {}
    )
    if (
        tag in _CONTROL_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        flags |= _UNSEEN
    elif tag == "main" or attrs.get("role") == "main":
        flags = flags & ~FURNITURE | MAIN
        candidate_index = 0
    elif tag not in ("html", "body"):
        in_content = bool(article or flags & MAIN)
        # An article's header contains its title, so it is not boilerplate.
        flags |= FURNITURE * (
            tag in _BOILERPLATE_TAGS and not (tag == "header" and in_content)
        )
        name_matches = _classify_boilerplate_names(attrs, tag, in_content) + [
            in_content
        ] * (tag == "form")
        if tag not in _BLOCK_TAGS:
            flags |= _INSERT * (any(name_matches) and block != "pre")
        elif name_matches:
            candidates.append(BoilerplateCandidate(candidate_index, any(name_matches)))
            candidate_index = len(candidates) - 1
    if not article and (tag == "article" or attrs.get("itemprop") == "articlebody"):
        flags, article = flags & ~PROSE, tag_number
    flags |= (
        PROSE * (tag in _PROSE_TAGS)
        | LINK * (tag == "a" and "href" in attrs)
        | HEADLINE * (tag == "h1")
    )
    return _Element(
        tag, tag if tag in _BLOCK_TAGS else block, flags, article, candidate_index
    )


def _classify_boilerplate_names(
    attrs: dict[str, str], tag: str, in_content: bool
) -> list[bool]:
    """For each class, id or role that suggests boilerplate, return whether it has only boilerplate and filler words.

    Within the content, ambiguous ids and section names are ignored, as they tend to repeat a heading (`related-work`).
    """
    name_matches = []
    for attribute in attrs.keys() & {"class", "id", "role"}:
        for words in map(_WORD_PATTERN.findall, attrs[attribute].split()):
            matched_words = _BOILERPLATE_WORDS.intersection(words) - (
                {"header"} if in_content else set()
            )
            if matched_words and words[0] not in _LAYOUT_WORDS:
                is_unambiguous = _FILLER_WORDS.issuperset(set(words) - matched_words)
                if is_unambiguous or not (
                    in_content and (attribute == "id" or tag == "section")
                ):
                    name_matches.append(is_unambiguous)
    return name_matches
