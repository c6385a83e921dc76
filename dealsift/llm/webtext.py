"""Main text of web pages by tag-path ratios.

Every block of text on a page has a tag path, the chain of elements around it.
Over all blocks with the same path, the text outside links and the punctuation
per block are summed up and multiplied: article paragraphs score high, menus and
single lines low. The scores show which element holds the main text, and every
block in it is kept, links included. Outside it, scores are smoothed over related paths, and only
headlines and paths with a share of the page's best score are kept. Elements that
say what they are (navigation, forms, adverts, comments, ...) are dropped in any
case, but a name counts only if the main text is not inside.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Outside the main text's element, paths below this share of the page's best
# score are not content.
LEAST_SHARE = 0.1
# Weight of a related path for every step between the two in the page's tree.
STEP_WEIGHT = 0.5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|iframe|textarea|select|object|title|annotation|svg)\b(?!(?<=svg)[^>]*/>)[^>]*>"
    r".*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
_PUNCTUATION = re.compile(r"[.,;:!?。、，！？；：]")

# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements whose start ends an open element of the same kind.
ENDED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that pages mark their main text with.
MARKED = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements that never hold the main text, and words in a class, id or role of
# elements that hold none unless most of the page is inside them.
NOT_CONTENT = frozenset("nav footer aside menu dialog search button head".split())
NOT_CONTENT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup "
    "promo promotion related replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Elements that hold the main text only where a form is wrapped around a whole page.
FORMS = frozenset(("form",))
# Those that name what readers wrote, which can be longer than the main text.
REPLY_WORDS = frozenset("comment comments disqus replies reply respond".split())
# Share of a page's text in an element that is a frame of the page for sure.
NEARLY_ALL = 0.9


@dataclass(frozen=True, eq=False, slots=True)
class Element:
    """An open element: its tag, its step in tag paths, whether it is never
    content, the words in its names that speak against it, and whether these are
    only in the id of a section, which may repeat a heading."""

    tag: str
    step: str
    dropped: bool
    named: frozenset[str] = frozenset()
    by_id: bool = False


@dataclass(frozen=True, eq=False, slots=True)
class Block:
    """A block of text, the elements around it and their tag path, and how many
    of its characters are in links."""

    chain: tuple[Element, ...]
    path: tuple[str, ...]
    text: str
    linked: int

    @property
    def is_heading(self) -> bool:
        return any(e.tag in HEADINGS for e in self.chain[-1:])


def _words(names: list[str]) -> frozenset[str]:
    return frozenset(w.lower() for name in names for w in _WORD.findall(name))


def _open(tag: str, attributes: str, stack: list[Element]) -> Element:
    dropped = tag in NOT_CONTENT or tag == "header" and not any(e.tag in MARKED for e in stack)
    if not attributes.strip():
        return Element(tag, tag, dropped, FORMS & {tag})
    every = [(kind.lower(), value.strip("\"'")) for kind, value in _ATTRIBUTE.findall(attributes)]
    found = [(kind, value) for kind, value in every if kind in ("class", "id", "role") and value]
    names = " ".join(value for _, value in found)
    step = f"{tag}.{names}" if names else tag
    dropped = dropped or any(
        kind == "hidden" or kind == "aria-hidden" and value.lower() == "true" or kind == "style" and _INVISIBLE.search(value)
        for kind, value in every)
    if tag in ("html", "body", "article", "main"):
        return Element(tag, step, dropped)
    named = _words([value for kind, value in found if kind != "id"]) & NOT_CONTENT_WORDS
    own = _words([value for kind, value in found if kind == "id"])
    # Ids of headings and sections are often made from the heading's text.
    from_text = (tag in HEADINGS or tag == "section") and not own <= REPLY_WORDS
    if tag in HEADINGS and from_text:
        own = frozenset()
    return Element(tag, step, dropped, named | own & NOT_CONTENT_WORDS | FORMS & {tag}, from_text and not named)


def blocks(page: str, marked: list[tuple[Element, ...]] | None = None) -> Iterator[Block]:
    """The page's blocks of text in order. Blocks inside elements that are never
    content are left out. Adds to ``marked`` each article and main element, with
    those around it."""
    stack: list[Element] = []
    parts: list[str] = []
    linked = in_link = at = 0

    def finish():
        nonlocal linked
        text = " ".join("".join(parts).split())
        found = []
        if text and not any(e.dropped for e in stack):
            found.append(Block(tuple(stack), tuple(e.step for e in stack), text, min(linked, len(text))))
        parts.clear()
        linked = 0
        return found

    def add(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw) if "&" in raw else raw
        parts.append(text)
        if in_link:
            linked += len(text)

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            add(page[at:token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag, ends = token[3].lower(), bool(token[2])
        if tag == "a":
            in_link = not ends
        elif tag in ("br", "wbr", "img"):
            parts.append(" " if tag == "br" else "")
        elif tag in BLOCKS or tag == "button":
            yield from finish()
            if ends:
                if any(e.tag == tag for e in stack):
                    while stack.pop().tag != tag:
                        pass
            elif tag not in VOID:
                if stack and (stack[-1].tag == "p" or stack[-1].tag in ENDED_BY_NEXT.get(tag, ())):
                    stack.pop()
                stack.append(_open(tag, token[4], stack))
                if marked is not None and tag in MARKED and not any(e.dropped for e in stack):
                    marked.append(tuple(stack))
    add(page[at:])
    yield from finish()


def path_ratios(found: list[Block]) -> dict[tuple[str, ...], float]:
    """Text outside links times punctuation per block of every tag path."""
    sums: dict[tuple[str, ...], list[int]] = {}
    for block in found:
        row = sums.setdefault(block.path, [0, 0, 0])
        row[0] += max(len(block.text) - block.linked, 0)
        row[1] += len(_PUNCTUATION.findall(block.text))
        row[2] += 1
    return {path: chars / n * (1 + marks / n) for path, (chars, marks, n) in sums.items()}


def smoothed(ratios: dict[tuple[str, ...], float]) -> dict[tuple[str, ...], float]:
    """The best ratio among related paths, less for every step between them."""
    # Each element passes on the best ratio below it.
    best: dict[tuple[str, ...], float] = {}
    for path, score in ratios.items():
        for depth in range(len(path), -1, -1):
            best[path[:depth]] = max(best.get(path[:depth], 0.0), score)
            score *= STEP_WEIGHT
    return {
        path: max(best[path[:depth]] * STEP_WEIGHT ** (len(path) - depth) for depth in range(len(path), -1, -1))
        for path in ratios
    }


def without_named(found: list[Block], marked: list[tuple[Element, ...]]) -> list[Block]:
    """The blocks outside elements whose names speak against them. An element
    around the main text is only named for something else that it holds."""
    named = {e for block in found for e in block.chain if e.named}
    if not named:
        return found
    ratios = path_ratios(found)
    has_article = any(chain[-1].tag == "article" for chain in marked)
    has_own = any(not any(e.named & REPLY_WORDS for e in chain) for chain in marked)

    def weights(of: list[Block]) -> tuple[float, Counter[Element], Counter[Element]]:
        """Of all blocks, of those in each element, and of those in elements in it."""
        total, inside, nested = 0.0, Counter(), Counter()
        for block in of:
            ratio = ratios[block.path]
            total += ratio
            for element in block.chain:
                if element.named or element.tag in MARKED:
                    inside[element] += ratio
                    if element is not block.chain[-1]:
                        nested[element] += ratio
        return total, inside, nested

    total, inside, nested = weights(found)
    above = {e: block.chain[:depth] for block in found for depth, e in enumerate(block.chain) if e.named}
    noise = {
        e for e in named if e.named & REPLY_WORDS
        and (inside[e] <= NEARLY_ALL * total or has_own and not any(x.tag in MARKED for x in above[e]))
    }
    if noise:
        found = [block for block in found if noise.isdisjoint(block.chain)]
        total, inside, nested = weights(found)

    # The article or main element with the main text, and those around it.
    home = max(
        (chain for chain in marked if noise.isdisjoint(chain)
         and all(inside[chain[-1]] >= total - inside[e] for e in chain if e.named)),
        key=lambda chain: (chain[-1].tag == "main", not any(e.named for e in chain), inside[chain[-1]]), default=())
    for element in named - noise:
        around = above[element]
        if element in home or element.by_id and any(e.tag == "article" or e.tag == "main" and not has_article for e in around):
            continue
        if nested[element] <= NEARLY_ALL * total if home and home[-1] not in around else inside[element] <= total / 2:
            noise.add(element)
    return [block for block in found if noise.isdisjoint(block.chain)]


def content_roots(found: list[Block], ratios: dict[tuple[str, ...], float], scored: list[bool]) -> set[Element]:
    """The elements that hold the main text: those marked as article or main
    around the ``scored`` blocks, or else the smallest element with most of the
    page's text by ratio, widened while that adds more text than links. Empty if
    this is the whole page, menus included."""
    weight: Counter[Element] = Counter()
    plain: Counter[Element] = Counter()
    for block in found:
        # A linked heading is text, not part of a menu.
        text = len(block.text) if block.is_heading else len(block.text) - 2 * block.linked
        for element in block.chain:
            weight[element] += ratios[block.path]
            plain[element] += text
    half = sum(ratios[block.path] for block in found) / 2
    marked = {next((e for e in block.chain if e.tag in MARKED), None) for block, ok in zip(found, scored) if ok} - {None}
    if sum(weight[e] for e in marked) > half:
        return marked
    around = max(([e for e in block.chain if weight[e] > half] for block in found), key=len)
    if not around:
        return set()
    while len(around) > 1 and plain[around[-2]] >= plain[around[-1]]:
        around.pop()
    return set() if all(around[-1] in block.chain for block in found) else {around[-1]}


def without_outer_links(found: list[Block], ratios: dict[tuple[str, ...], float]) -> list[bool]:
    """Which blocks to keep where nothing sets the text apart from the page's
    menus: all but blocks of links before and after the text. Links that follow
    a heading belong to it."""
    least = LEAST_SHARE * max(ratios.values())
    text = [i for i, block in enumerate(found) if block.is_heading or ratios[block.path] > least]
    if not text:
        return [ratios[block.path] > 0 for block in found]
    last = text[-1]
    while found[last].is_heading and last + 1 < len(found) and not ratios[found[last + 1].path]:
        last += 1
        while last + 1 < len(found) and found[last + 1].path == found[last].path:
            last += 1
    return [ratios[block.path] > 0 or text[0] <= i <= last for i, block in enumerate(found)]


def main_text(page: str | None) -> str:
    """The page's main text, one block a line; empty if there is none."""
    marked: list[tuple[Element, ...]] = []
    found = without_named(list(blocks(page, marked)), marked) if page else []
    if not found:
        return ""
    ratios = path_ratios(found)
    scores = smoothed(ratios)
    least = LEAST_SHARE * max(scores.values())
    scored = [ratios[block.path] > 0 and scores[block.path] >= least for block in found]
    roots = content_roots(found, ratios, scored)
    if roots:
        kept = [
            ok or not roots.isdisjoint(block.chain) or ratios[block.path] > 0 and block.chain[-1:] and block.chain[-1].tag == "h1"
            for block, ok in zip(found, scored)
        ]
    else:
        kept = without_outer_links(found, ratios)
    return "\n".join(block.text for block, ok in zip(found, kept) if ok)


def main_text_of(page: Column) -> Column:
    """Main text of each page; null, empty and text-free pages give ''."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py()) for page in batch], pa.string())

    return extract(page)
