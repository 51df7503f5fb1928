"""Extract the main content of a web page by scoring its element tree.

Each paragraph is scored by length and comma count, and that score propagates to its ancestors with decreasing
weight. An element's final score is its total discounted by its link density. The highest-scoring container is
kept, along with any siblings that also look like content.
"""

import re
from collections import Counter
from collections.abc import Container, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from riskflow.llm.batches import map_text_batches
from riskflow.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Page,
    parse_page,
)

# Tags and class/id/role keywords that identify boilerplate and content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form header label menu nav object select svg template "
    "video".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = (
    _ADVERT_WORDS
    | _COMMENT_WORDS
    | frozenset(
        "alert announcement banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright "
        "crumbs dialog disclaimer foot footer gdpr header login masthead menu modal nav navigation newsletter notice "
        "notification pager pagination popup recommended related search share sharing side signup social subscribe "
        "toolbar topbar widget".split()
    )
)
_CONTENT_TAGS = frozenset({"article", "main"})
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Headings that introduce comment or related-content sections, and the label shown on adverts.
_BOILERPLATE_HEADING = re.compile(
    r"(?:(?:\d+|no|reader|user) )?(?:comments?|comentarios|commentaires|kommentare)|\d+ (?:replies|responses)"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)"
)
_ADVERT_LABEL = "advertisement"

_CONTAINER_TAGS = BLOCK_TAGS - PARAGRAPH_TAGS
_BODY_TEXT_TAGS = PARAGRAPH_TAGS | frozenset("blockquote dl figure ol table ul".split())
_ROOT_TAGS = ("html", "body")
_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
# Classes such as "has-sidebar" and "tag-social" describe an element's state or topic, not its purpose.
_MODIFIER_CLASS = re.compile(
    r"(?<![\w-])(?:(?:category|has|no|tag|with|without)-[\w-]++|comments-open)"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Suffixes appended to a keyword without a separator, as in "cookiebar" and "adslot".
_LAYOUT_SUFFIX = re.compile(
    r"(?:area|banner|bar|block|box|container|list|slot|unit|wrap|wrapper)$"
)
_QUOTED = re.compile(r"""\"[^"]*"|'[^']*'""")
_HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)
_COMMAS = ",،、，"

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multiplier applied inside elements marked as content, and again to paragraphs in the title's container.
_BONUS = 3
_SIBLING_SHARE, _SIBLING_PARAGRAPH_CHARS = 0.2, 80
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.75


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main text extracted from each row's full ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. Pages that are null, empty or have no article yield an empty string. Malformed, deeply nested and very
    long pages are parsed in full. Only ``html`` is read, so duplicate pages yield the same text. An existing ``text``
    column is overwritten. Empty input produces empty output.
    """

    def extract_texts(html_batch: list[bytes]) -> Sequence:
        return [
            [
                extract_main_text(html.decode("utf-8-sig", errors="replace"))
                for html in html_batch
            ]
        ]

    return map_text_batches(pages, extract_texts, "text string", "html")


def extract_main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = parse_page(html)
    tree = _ScoredTree(page)
    keep_mask = tree.kept_elements()
    blocks = _blocks([fragment for fragment in tree.pieces if keep_mask[fragment[0]]])
    return "\n".join(text for _, text in blocks if text.lower() != _ADVERT_LABEL)


def _blocks(fragments: Sequence[tuple[int, int, str]]) -> Iterator[tuple[int, str]]:
    """Yield the first element and whitespace-normalised text of each non-empty block."""
    for _, block_fragments in groupby(fragments, itemgetter(1)):
        elements, _, texts = zip(*block_fragments)
        if text := " ".join("".join(texts).split()):
            yield elements[0], text


def _flag_boilerplate_sections(page: Page) -> list[bool]:
    """Flag headings such as "12 comments" and their siblings up to the next heading of the same or a higher level."""
    headings = [0] * len(page.tags)
    for element, (tag, parent) in enumerate(zip(page.tags, page.parents)):
        headings[element] = (
            element if tag in HEADING_TAGS and tag != "h1" else headings[parent]
        )
    heading_texts = _blocks(
        [
            (headings[element], block, text)
            for element, block, text in page.pieces
            if headings[element]
        ]
    )
    section_starts = {
        heading
        for heading, text in heading_texts
        if _BOILERPLATE_HEADING.fullmatch(_strip_trailing_count(text))
    }
    flags, open_levels = [False] * len(page.tags), {}
    for element in range(min(section_starts, default=len(flags)), len(flags)):
        tag = page.tags[element]
        parent = page.parents[element]
        if element in section_starts:
            open_levels.setdefault(parent, tag)
        elif tag in HEADING_TAGS and tag <= open_levels.get(parent, ""):
            del open_levels[parent]
        flags[element] = parent in open_levels
    return flags


def _find_elements_starting_with_title(page: Page, in_title: list[bool]) -> set[int]:
    """Return the non-root elements whose first text is part of a title."""
    starts_with_title: dict[int, bool] = {}
    for element, _, text in page.pieces:
        ancestor = element
        while ancestor not in starts_with_title and not text.isspace():
            starts_with_title[ancestor], ancestor = (
                in_title[element],
                page.parents[ancestor],
            )
    return {
        element
        for element, flag in starts_with_title.items()
        if flag and page.tags[element] not in _ROOT_TAGS
    }


def _find_mid_paragraph_elements(page: Page) -> set[int]:
    """Return the inline elements that have their parent paragraph's text on both sides."""
    enclosed: set[int] = set()
    pending_children: dict[int, list[int]] = {}
    for element, _, text in page.pieces:
        if page.tags[element] == "p" and not text.isspace():
            enclosed.update(pending_children.get(element, ()))
            pending_children[element] = []
        elif page.parents[element] in pending_children:
            pending_children[page.parents[element]].append(element)
    return enclosed


class _ScoredTree:
    """A page's element tree, scored after boilerplate removal. Feature lists are indexed by element."""

    def __init__(self, page: Page):
        self._tags = page.tags
        self._parents = page.parents
        self._elements = range(1, len(page.tags))
        # Attribute keywords on headings and inside code blocks describe the topic rather than the element's purpose.
        in_code = self._inherited([tag in ("code", "pre") for tag in page.tags])
        self._names = [
            (
                _extract_attribute_words(attributes)
                if attributes and not is_code and tag not in HEADING_TAGS
                else frozenset()
            )
            for tag, attributes, is_code in zip(page.tags, page.attributes, in_code)
        ]
        # Adverts are the only boilerplate expected mid-sentence, so ignore other keywords there.
        for element in _find_mid_paragraph_elements(page):
            self._names[element] &= _ADVERT_WORDS
        self._is_content = [
            tag in _CONTENT_TAGS or bool(keywords & _CONTENT_WORDS)
            for tag, keywords in zip(page.tags, self._names)
        ]
        is_boilerplate = self._inherited(self._furniture(page))
        self.pieces = [
            fragment for fragment in page.pieces if not is_boilerplate[fragment[0]]
        ]

        self._n_chars = self._text_lengths(self.pieces)
        in_title = self._inherited([tag == "h1" for tag in page.tags])
        self._title_chars = self._lengths_within(in_title)
        self._under_title = _find_elements_starting_with_title(page, in_title)
        is_link = [
            tag == "a" and "href" in attributes.lower()
            for tag, attributes in zip(page.tags, page.attributes)
        ]
        link_chars = self._lengths_within(is_link)
        self._link_density = [
            n_link_chars / (n_chars or 1)
            for n_link_chars, n_chars in zip(link_chars, self._n_chars)
        ]
        self._own_points, self._scores = self._points_and_scores()

    def kept_elements(self) -> list[bool]:
        """Return a mask selecting the best container and its qualifying siblings, excluding link menus inside them."""
        selected = self._with_siblings(self._best_container())
        n_links = self._summed([tag == "a" for tag in self._tags])
        keep_mask = [0 in selected] + [False] * len(self._elements)
        for element in self._elements:
            tag, is_mostly_links = (
                self._tags[element],
                self._link_density[element] > _MENU_LINK_DENSITY,
            )
            is_menu = (
                is_mostly_links and n_links[element] > 1 and tag in _CONTAINER_TAGS
            )
            keep_mask[element] = (
                element in selected or keep_mask[self._parents[element]]
            ) and not is_menu
        return keep_mask

    def _furniture(self, page: Page) -> list[bool]:
        """Flag boilerplate elements, ignoring boilerplate markers on elements that wrap the article.

        Only the headings are kept from an article's own headers. An article nested in one that has its own title
        and paragraphs is treated as a user comment.
        """
        n_chars = self._text_lengths(page.pieces)
        n_titles = self._summed([tag == "h1" for tag in page.tags])
        n_paragraphs = self._summed([tag == "p" for tag in page.tags])
        is_story = [
            all(conditions)
            for conditions in zip(self._is_content, n_titles, n_paragraphs)
        ]
        contains_main = self._summed([tag == "main" for tag in page.tags])
        n_stories = self._summed(is_story)
        in_content_tag = self._inherited([tag in _CONTENT_TAGS for tag in page.tags])
        n_headings = self._summed([tag in HEADING_TAGS for tag in page.tags])
        in_flagged_section = _flag_boilerplate_sections(page)
        articles = self._innermost({"article"})
        n_own_paragraphs = Counter(
            article
            for tag, article in zip(page.tags, articles)
            if tag == "p" and article
        )
        flags = [False] * len(page.tags)
        title_wrappers = set()
        for element in (
            element
            for element in self._elements
            if page.tags[element] not in _ROOT_TAGS
        ):
            tag, parent, keywords = (
                page.tags[element],
                page.parents[element],
                self._names[element],
            )
            is_comment = (
                tag == "article"
                and is_story[articles[parent]]
                and n_own_paragraphs[articles[parent]] > 1
            )
            has_marker = (
                tag in _BOILERPLATE_TAGS
                or keywords & _BOILERPLATE_WORDS
                or in_flagged_section[element]
            )
            if _is_hidden(page.attributes[element]):
                flags[element] = True
            elif has_marker or is_comment or parent in title_wrappers:
                may_wrap_article = (
                    tag == "form" or keywords & _CONTENT_WORDS
                ) and not keywords & _COMMENT_WORDS
                has_title = (
                    n_titles[element]
                    if n_titles[0]
                    else may_wrap_article and n_headings[element]
                )
                is_main_body = (
                    has_title
                    and n_paragraphs[element] > 1
                    and 2 * n_chars[element] > n_chars[0]
                )
                contains_story = n_stories[element] > (
                    is_story[element] and tag != "article"
                )
                if (
                    is_main_body
                    or contains_story
                    or contains_main[element]
                    or tag == "h1"
                    or tag in HEADING_TAGS
                    and not has_marker
                ):
                    continue
                markers = {tag} & _BOILERPLATE_TAGS | keywords & _BOILERPLATE_WORDS
                is_article_header = (
                    articles[element]
                    and markers <= {"header"}
                    and not (is_comment or in_flagged_section[element])
                )
                if (
                    in_content_tag[element]
                    and n_titles[element]
                    or is_article_header
                    and n_headings[element]
                ):
                    title_wrappers.add(element)
                else:
                    flags[element] = True
        return flags

    def _points_and_scores(self) -> tuple[list[float], list[float]]:
        """Return each container's direct paragraph score and propagated score, both discounted by link density."""
        direct_scores, propagated_scores, has_title = (
            [0.0] * len(self._tags) for _ in range(3)
        )
        containers = self._innermost(_CONTAINER_TAGS)
        for element, text in _blocks(self.pieces):
            block_score = (
                min(len(text) / 25, 1)
                + min(len(text) / 100, 3)
                + sum(map(text.count, _COMMAS))
            )
            ancestor = containers[element]
            direct_scores[ancestor] += block_score
            has_title[ancestor] = has_title[ancestor] or self._tags[element] == "h1"
            for weight in _ANCESTOR_SCORE_WEIGHTS:
                propagated_scores[ancestor] += block_score * weight
                if not ancestor:
                    break
                ancestor = containers[self._parents[ancestor]]
        scores = []
        for element, in_content in enumerate(self._inherited(self._is_content)):
            raw_score = (
                propagated_scores[element]
                + (_BONUS - 1) * direct_scores[element] * has_title[element]
            )
            scores.append(
                raw_score
                * (1 - self._link_density[element])
                * (_BONUS if in_content else 1)
            )
            direct_scores[element] *= 1 - self._link_density[element]
        return direct_scores, scores

    def _best_container(self) -> int:
        """Return the top-scoring container or its enclosing article, searching only titled articles if any exist."""
        articles = self._innermost({"article"})
        preferred = [
            element
            for element, article in enumerate(articles)
            if article and self._title_chars[article]
        ]
        candidates = [
            element for element in preferred if self._scores[element]
        ] or range(len(articles))
        best = max(candidates, key=self._scores.__getitem__)
        return articles[best] or best

    def _with_siblings(self, best: int) -> set[int]:
        """Select ``best`` and its qualifying siblings, moving up a level while they cover all of the parent's text.

        Siblings are scored only on paragraphs at the same depth as the best container's, because paragraphs in user
        comments are nested more deeply.
        """
        depths = [0] * len(self._tags)
        children = [[] for _ in self._tags]
        for element in self._elements:
            depths[element] = depths[self._parents[element]] + 1
            children[self._parents[element]].append(element)
        scores = self._summed(
            [
                score * (depth == depths[best])
                for score, depth in zip(self._own_points, depths)
            ]
        )
        threshold = _SIBLING_SHARE * self._summed(self._own_points)[best]

        selected = {best} if threshold else set()
        while best:
            parent = self._parents[best]
            selected = {
                child
                for child in children[parent]
                if self._goes_with(child, best, scores[child] > threshold)
            }
            selected.add(best)
            if (
                sum(self._n_chars[sibling] for sibling in selected)
                < self._n_chars[parent]
            ):
                break
            best = parent
        return selected

    def _goes_with(self, sibling: int, best: int, has_high_score: bool) -> bool:
        tag = self._tags[sibling]
        keywords = self._names[sibling]
        if self._link_density[sibling] > _PROSE_LINK_DENSITY and not has_high_score:
            return False
        # Adjacent table cells act as layout columns, so one is never a continuation of another.
        is_similar = (tag, keywords) == (
            self._tags[best],
            self._names[best],
        ) and tag != "td"
        shares_title = (
            self._parents[best] in self._under_title and not self._title_chars[best]
        )
        if shares_title and (tag in _BODY_TEXT_TAGS or is_similar and tag == "section"):
            return True
        if is_similar and (has_high_score or keywords & _CONTENT_WORDS):
            return sibling > best or not self._title_chars[best]
        is_paragraph = (
            tag in HEADING_TAGS
            or tag in PARAGRAPH_TAGS
            and self._n_chars[sibling] > _SIBLING_PARAGRAPH_CHARS
        )
        in_content = self._is_content[self._parents[best]]
        if self._title_chars[best]:
            return (
                sibling > best
                and not self._is_content[best]
                and (is_paragraph or has_high_score and in_content)
            )
        if self._title_chars[sibling]:
            return sibling < best and (
                has_high_score
                or in_content
                or self._title_chars[sibling] == self._n_chars[sibling]
            )
        if self._is_content[best] and not in_content:
            return has_high_score and self._is_content[sibling]
        return has_high_score or is_paragraph

    def _lengths_within(self, flags: list[bool]) -> list[int]:
        mask = self._inherited(flags)
        return self._text_lengths(
            [fragment for fragment in self.pieces if mask[fragment[0]]]
        )

    def _text_lengths(self, fragments: Sequence[tuple[int, int, str]]) -> list[int]:
        direct_lengths = [0] * len(self._tags)
        for element, _, text in fragments:
            direct_lengths[element] += len(text.strip())
        return self._summed(direct_lengths)

    def _summed(self, values: list) -> list:
        """Return the sum of ``values`` over each element's subtree, including the element itself."""
        totals = list(values)
        for element in reversed(self._elements):
            totals[self._parents[element]] += totals[element]
        return totals

    def _inherited(self, values: list) -> list:
        """Replace each falsy value with the nearest truthy value among the element's ancestors."""
        resolved = list(values)
        for element in self._elements:
            resolved[element] = resolved[element] or resolved[self._parents[element]]
        return resolved

    def _innermost(self, tags: Container[str]) -> list[int]:
        """Return each element's closest ancestor-or-self with one of ``tags``, or the root (0) if there is none."""
        return self._inherited(
            [element * (tag in tags) for element, tag in enumerate(self._tags)]
        )


def _extract_attribute_words(attributes: str) -> frozenset[str]:
    attribute_values = _MODIFIER_CLASS.sub(
        "", " ".join(_NAME_ATTRIBUTES.findall(attributes))
    )
    words = frozenset(word.lower() for word in _NAME_WORD.findall(attribute_values))
    return words | {_LAYOUT_SUFFIX.sub("", word) for word in words} & _BOILERPLATE_WORDS


def _strip_trailing_count(heading: str) -> str:
    return heading.lower().rstrip("0123456789(): ")


def _is_hidden(attributes: str) -> bool:
    attribute_names = _QUOTED.sub("", attributes).lower().split()
    return (
        "hidden" in attribute_names
        or "hidden=" in attribute_names
        or bool(_HIDDEN_PATTERN.search(attributes))
    )
