"""Wrapper induction: infer a site's template from several of its pages and use it to extract their articles.

Each page's tree is aligned with a growing tree of *slots* (template nodes) using simple tree matching (Yang, 1991),
and unmatched nodes are inserted (Zhai and Liu, 2005). Text that appears in the same slot on most pages is boilerplate.
Slots whose text varies are content, and the article is the region of the layout that holds most of that content. Link
lists and comment threads also vary, so they are detected by their structure.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from statistics import fmean

from tillhouse.llm.html_blocks import FLOW_TAGS, TEXT_TAG, Block

CONSTANT_SHARE = 0.7
"""Text is constant if it appears in its slot on this fraction of the distinct pages using that slot (minimum two)."""

_NAME_BONUS = 4
_HEADLINE_BONUS = 3
_MAX_SIMILAR = 8
_MAX_KINDS = 32
_SIGNATURE_CHARS = 40


@dataclass(eq=False, slots=True)
class Slot:
    """A template node holding the blocks aligned to it across all pages."""

    tag: str
    name: str
    blocks: list[Block]
    children: list["Slot"] = field(default_factory=list)


def extract_articles(pages: Sequence[Block]) -> list[str]:
    """Extract the article text from each page of a single site. Pages with identical text are counted once."""
    page_keys = [
        tuple((block.tag, block.text) for block in page.descendants()) for page in pages
    ]
    unique_pages = dict(zip(page_keys, pages))
    wrapper = Wrapper(list(unique_pages.values()))
    articles = {key: wrapper.article(page) for key, page in unique_pages.items()}
    return [articles[key] for key in page_keys]


def merge_blocks(blocks: list[Block]) -> Slot:
    """Merge blocks into one slot, recursively grouping their children into child slots.

    The number of paragraphs or list items on a page says nothing about its template, so those with the same tag and
    name share a slot, as do long runs of similar containers. Other containers get their own slot because position
    matters. When there are too many names to be informative, children are grouped by tag only to bound matching cost.
    """
    slot = Slot(blocks[0].tag, blocks[0].name, blocks)
    if children := [child for block in blocks for child in block.children]:
        key_counts = Counter((child.tag, child.name) for child in children)
        groups = defaultdict(list)
        for child in children:
            key = child.tag, child.name
            if len(key_counts) > _MAX_KINDS:
                groups[child.tag].append(child)
            elif (
                child.tag in FLOW_TAGS
                or child.text
                or len(blocks) > 1
                or key_counts[key] > _MAX_SIMILAR
            ):
                groups[key].append(child)
            else:
                groups[child].append(child)
        slot.children = [merge_blocks(group) for group in groups.values()]
    return slot


def match(left: Slot, right: Slot) -> tuple[int, tuple[tuple[Slot, Slot], ...]]:
    """Return the score and slot pairs of the best alignment that preserves ancestry and sibling order.

    Uses simple tree matching. Matched slots must have the same tag, and score higher if their names also match. A name
    present in both trees is only matched with itself, which keeps the cost near linear on pages with named elements.
    """
    if left.tag != right.tag or left.tag in FLOW_TAGS and left.name != right.name:
        return 0, ()
    shared_names = {child.name for child in left.children} & {
        child.name for child in right.children
    }
    row = [(0, ())] * (len(right.children) + 1)
    for child in left.children:
        prev_row, row = row, row[:1]
        for index, candidate in enumerate(right.children):
            best = (
                row[index]
                if row[index][0] >= prev_row[index + 1][0]
                else prev_row[index + 1]
            )
            if child.name == candidate.name or shared_names.isdisjoint(
                (child.name, candidate.name)
            ):
                score, pairs = match(child, candidate)
                if prev_row[index][0] + score > best[0]:
                    best = prev_row[index][0] + score, prev_row[index][1] + pairs
            row.append(best)
    return row[-1][0] + 1 + _NAME_BONUS * (left.name == right.name), (
        *row[-1][1],
        (left, right),
    )


class Wrapper:
    """A site template inferred from a set of distinct pages."""

    def __init__(self, pages: Sequence[Block]):
        self._root = Slot("body", "", [])
        for page in pages:
            tree = merge_blocks([page])
            _merge_into_tree(tree, self._root, dict(match(tree, self._root)[1]))
        slots = list(_iter_slots(self._root))
        self._slot_of = {block: slot for slot in slots for block in slot.blocks}
        self._weight, constants = self._judge_texts(
            pages, [slot for slot in slots if slot.tag == TEXT_TAG]
        )
        self._links = {block for slot in slots for block in _find_link_lists(slot)}
        headlines = {
            text
            for slot in slots
            if slot.tag == "h1"
            for block in slot.blocks
            for text in block.children
        }
        comments = self._comments(slots)
        self._weight |= dict.fromkeys(comments, 0.0)
        self._template = constants | comments | (self._links - headlines)

        self._density: dict[Block, float] = {}
        for page in pages:
            self._measure(page)
        containers = (slot for slot in slots if slot.blocks[0] in self._density)
        self._mean_density = {
            slot: fmean(map(self._density.get, slot.blocks)) for slot in containers
        }

    def article(self, page: Block) -> str:
        """Return the page's article text, including the headline, in document order."""
        containers = [block for block in page.descendants() if block in self._density]
        parts = self._whole_article(containers, max(containers, key=self._promise))
        article_blocks = {block for part in parts for block in part.descendants()}
        texts = [
            block.text
            for block in page.descendants()
            if block in article_blocks and self._is_content(block)
        ]
        # On a page with no layout structure, the footer can only be detected from its text.
        has_footer = (
            parts[0] is page
            and len(texts) > 1
            and texts[-1].startswith(("©", "Copyright ©"))
        )
        return " ".join(texts[:-1] if has_footer else texts)

    def _promise(self, container: Block) -> float:
        """Score a candidate article body by its slot's mean density, its own, and paragraphs next to a headline."""
        score = self._mean_density[self._slot_of[container]] + self._density[container]
        if any(
            child.tag == "h1" and self._headlines(child) for child in container.children
        ):
            texts = (
                text
                for child in container.children
                if child.tag == "p"
                for text in child.children
                if text.text
            )
            score += _HEADLINE_BONUS * sum(map(self._weight.get, texts))
        return score

    def _judge_texts(
        self, pages: Sequence[Block], slots: list[Slot]
    ) -> tuple[dict[Block, float], set[Block]]:
        """Return each text block's content weight and the set of constant text blocks."""
        page_texts = [
            [block for block in page.descendants() if block.text] for page in pages
        ]
        counts, constants = self._count_texts(page_texts)
        weights = {
            block: (len(block.text) - block.linked) / (2 * count - 1)
            for block, count in counts.items()
        }
        if constants:
            # Text shared by versions of the same article is not boilerplate, so count them as one page.
            top_slot_blocks = set(
                max(slots, key=lambda slot: sum(map(weights.get, slot.blocks))).blocks
            )
            constants = self._count_texts(
                _merge_near_duplicate_pages(page_texts, top_slot_blocks)
            )[1]
        return weights, constants

    def _count_texts(
        self, pages: list[list[Block]]
    ) -> tuple[dict[Block, int], set[Block]]:
        """Return each text block's page frequency within its slot, and the blocks frequent enough to be constant."""
        text_counts, slot_counts = Counter(), Counter()
        for page in pages:
            text_counts.update({(self._slot_of[block], block.text) for block in page})
            slot_counts.update(set(map(self._slot_of.get, page)))
        counts = {
            block: text_counts[self._slot_of[block], block.text]
            for page in pages
            for block in page
        }
        thresholds = {
            slot: max(2, CONSTANT_SHARE * count) for slot, count in slot_counts.items()
        }
        return counts, {
            block
            for block, count in counts.items()
            if count >= thresholds[self._slot_of[block]]
        }

    def _comments(self, slots: list[Slot]) -> set[Block]:
        """Return text blocks of threads whose mean entry weighs less than the rest of a page, unlike forum posts."""
        comments = set()
        total_weight = sum(self._weight.values())
        for slot in filter(_is_thread, slots):
            texts = {
                block
                for thread in slot.blocks
                for block in thread.descendants()
                if block.text
            }
            weight = sum(map(self._weight.get, texts))
            num_entries = sum(len(thread.children) for thread in slot.blocks)
            if weight / num_entries < (total_weight - weight) / len(self._root.blocks):
                comments |= texts
        return comments

    def _measure(self, block: Block) -> float:
        """Record each container's density: its own text weight plus half the density of each child container."""
        if block.text:
            return self._weight[block]
        density = sum(map(self._measure, block.children))
        if block.tag in FLOW_TAGS:
            return density
        self._density[block] = density
        return density / 2

    def _whole_article(self, containers: list[Block], body: Block) -> list[Block]:
        """Expand ``body``, which may be only one section, to its article element or related siblings and headline."""
        articles = [block for block in containers if block.tag == "article"]
        if enclosing := [
            article for article in articles if body in article.descendants()
        ][-1:]:
            parts = enclosing
        elif with_headline := [
            article for article in articles if self._headlines(article)
        ]:
            parts = [max(with_headline, key=self._density.get)]
        else:
            siblings = next(
                (block.children for block in containers if body in block.children),
                [body],
            )
            parts = self._with_siblings(body, siblings)
        if not any(map(self._headlines, parts)):
            ordered_blocks = list(containers[0].descendants())
            preceding = set(ordered_blocks[: ordered_blocks.index(parts[0])])
            # Outside the article, a linked heading is more likely to be the site name.
            unlinked = [
                block
                for block in self._headlines(containers[0])
                if self._links.isdisjoint(block.descendants())
            ]
            parts += [headline for headline in unlinked if headline in preceding][-1:]
        return parts

    def _with_siblings(self, body: Block, siblings: list[Block]) -> list[Block]:
        """Return the body and same-named sections, plus paragraphs and unnamed sections under a shared headline."""
        headline_index = next(
            (
                index
                for index, block in enumerate(siblings)
                if block.tag == "h1" and self._headlines(block)
            ),
            None,
        )
        body_tags = {child.tag for child in body.children}

        def is_article_part(index: int, sibling: Block) -> bool:
            is_similar = (sibling.tag, sibling.name) == (body.tag, body.name)
            if sibling is body or is_similar and (body.name or body.tag == "section"):
                return True
            is_prose = (
                sibling.tag in FLOW_TAGS
                or is_similar
                and all(child.tag in body_tags for child in sibling.children)
            )
            return is_prose and headline_index is not None and index >= headline_index

        return [
            sibling
            for index, sibling in enumerate(siblings)
            if is_article_part(index, sibling)
        ]

    def _headlines(self, container: Block) -> list[Block]:
        headings = (block for block in container.descendants() if block.tag == "h1")
        return [
            heading
            for heading in headings
            if any(map(self._is_content, heading.descendants()))
        ]

    def _is_content(self, block: Block) -> bool:
        return bool(block.text) and block not in self._template


def _merge_near_duplicate_pages(
    pages: list[list[Block]], top_slot_blocks: set[Block]
) -> list[list[Block]]:
    """Merge the text blocks of pages that share most of their word trigrams in the highest-weighted slot."""
    clusters: list[tuple[set, list[Block]]] = []
    for page in pages:
        words = " ".join(
            block.text for block in page if block in top_slot_blocks
        ).split()
        trigrams = set(zip(words, [*words[1:], ""], [*words[2:], "", ""]))
        for cluster_trigrams, texts in clusters:
            if len(trigrams & cluster_trigrams) > CONSTANT_SHARE * max(
                len(trigrams), len(cluster_trigrams)
            ):
                texts += page
                break
        else:
            clusters.append((trigrams, list(page)))
    return [texts for _, texts in clusters]


def _is_thread(slot: Slot) -> bool:
    """Return whether a slot contains only similar entries, each with a short byline followed by more text."""
    entries = [
        child
        for block in slot.blocks
        for child in block.children
        if child.tag not in ("h2", "h3", "h4")
    ]
    if len(entries) < 2 or len({(entry.tag, entry.name) for entry in entries}) > 1:
        return False

    def has_byline(entry: Block) -> bool:
        descendants = list(entry.descendants())
        text_lengths = [len(block.text) for block in descendants if block.text]
        has_heading = any(block.tag in ("h1", "h2", "h3") for block in descendants)
        return (
            len(text_lengths) > 1
            and not has_heading
            and text_lengths[0] <= _SIGNATURE_CHARS
        )

    return entries[0].tag in ("div", "li", "article") and all(map(has_byline, entries))


def _find_link_lists(slot: Slot) -> list[Block]:
    """Return all of a slot's blocks if it is mostly link text, otherwise only those dominated by several links."""
    if sum(2 * block.linked - len(block.text) for block in slot.blocks) > 0:
        return slot.blocks
    return [
        block
        for block in slot.blocks
        if block.links > 2 and 3 * block.linked > 2 * len(block.text)
    ]


def _merge_into_tree(source: Slot, target: Slot, matches: dict[Slot, Slot]) -> None:
    """Add a page's blocks to their matched template slots, and insert its unmatched slots in sibling order."""
    target.blocks += source.blocks
    index = 0
    for child in source.children:
        if matched_slot := matches.get(child):
            _merge_into_tree(child, matched_slot, matches)
            index = target.children.index(matched_slot)
        else:
            target.children.insert(index, child)
        index += 1


def _iter_slots(slot: Slot) -> Iterator[Slot]:
    yield slot
    for child in slot.children:
        yield from _iter_slots(child)
