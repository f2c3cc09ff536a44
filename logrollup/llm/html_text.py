"""Extract the main text of web pages.

A page is cut into blocks at its block-level tags. Blocks in marked surroundings, such as menus and
footers, are left out, unless the page has its running text only there. The others are judged by how
much of them is links, by their length and by the share of function words; an article element settles
what these leave open. Then short blocks, which say little by themselves, take over the verdict of the nearest block
that has one. If that leaves nothing, the page's text is all in short blocks, or in a language whose
function words are not listed, and these blocks are kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters from which a block is judged by its own words.
LONG_BLOCK = 70
#: Share of function words that running text has at least.
TEXT_FUNCTION_WORDS = 0.25
#: Share of characters inside links above which a block is a menu.
MENU_LINKS = 0.5

FUNCTION_WORDS = frozenset(
    """
    a an and are as at be by for from in is it not of on or that the this to was were with you
    als auf das dem den der des die ein eine einer für im in ist mit nicht sich sie und von zu
    al con de del el en es la las lo los no para por que se su un una y
    au avec dans de des du elle en est et il la le les ne pas pour qui sur un une
    """.split()
)

#: Elements whose content is never text of the page.
_DROPPED = "script|style|noscript|template|textarea|select|svg|iframe|object|title"
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_ONCE_OPEN = frozenset("p li dt dd tr td th".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Parts of a page around its article, as elements and as words of class, id and role.
_AROUND = frozenset("nav footer aside form menu button dialog".split())
_AROUND_NAMES = frozenset(
    """
    ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related reply replies
    share sharing sidebar social sponsor sponsored subscribe toolbar widget
    """.split()
)
#: Those that can also name what an article is about; they count alone or with words of layout.
_SUBJECTS = frozenset("banner cookie cookies menu notice related reply share sharing social".split())
_LAYOUT = frozenset(
    """
    area articles bar block body box button buttons container content footer form header icon icons inner item items
    link links list main media nav outer panel posts row section site text title top wrap wrapper
    """.split()
)
#: Words by which a class tells that something is somewhere on the page, as in "comments-open" or "has-sidebar".
_STATES = frozenset("closed has no open with without".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ARTICLE = frozenset("article main".split())
_ARTICLE_NAMES = frozenset("article content entry post story".split())

#: What stands between a tag's name and its end. A new tag ends the search, so pages of unclosed tags take no longer.
_INSIDE_TAG = r"(?:\"[^\"]*\"|'[^']*'|[^'\"<>]|<(?![a-z/!?]))*+"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<dropped>{_DROPPED})\b{_INSIDE_TAG}>.*?(?:</(?P=dropped)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>{_INSIDE_TAG})>|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_LETTERS = re.compile(r"[^\W\d_]{2}")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

GOOD, BAD, SHORT = 1, -1, 0


@dataclass(eq=False)
class Around:
    """An element that is marked as standing around the article."""

    outer: Around | None
    depth: int


@dataclass
class Block:
    text: str
    link_chars: int
    #: The marked surroundings that the block stands in, from the innermost.
    around: Around | None
    article: bool
    heading: bool
    #: Whether it has words outside its links.
    own_words: bool

    def verdict(self) -> int:
        """GOOD or BAD by the block's own words and links, else by an article around it, SHORT if neither tells."""
        undecided = GOOD if self.article else SHORT
        if self.link_chars > MENU_LINKS * len(self.text):
            return undecided if self.article and (self.heading or self.own_words) else BAD
        return GOOD if self.running() else undecided

    def running(self) -> bool:
        """Whether the block is running text."""
        if len(self.text) < LONG_BLOCK or self.link_chars > MENU_LINKS * len(self.text):
            return False
        words = re.findall(r"\w+", self.text.lower())
        return sum(word in FUNCTION_WORDS for word in words) >= TEXT_FUNCTION_WORDS * len(words)


def _marks_surroundings(name: str) -> bool:
    """Whether a class, id or role is that of a part around the article."""
    words = {word for word in re.split(r"[\W_]+", name) if word}
    if words & _STATES:
        return False
    return bool(words & (_AROUND_NAMES - _SUBJECTS)) or bool(words & _SUBJECTS) and words <= _SUBJECTS | _LAYOUT


def _part(tag: str, attributes: str) -> tuple[bool, bool, bool]:
    """Whether an element is hidden, whether it stands around the article, and whether it holds it."""
    names, marked, hidden = set(), False, False
    for name, *values in _ATTRIBUTE.findall(attributes or ""):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            names.update(re.split(r"[\W_]+", value.lower()))
            marked = marked or any(map(_marks_surroundings, value.lower().split()))
        elif name == "hidden" and value.lower() != "false" or name == "style" and _NOT_SHOWN.search(value):
            hidden = True
    if tag in ("html", "body"):
        return False, False, False
    around = tag in _AROUND or marked
    return hidden, around, not around and (tag in _ARTICLE or not names.isdisjoint(_ARTICLE_NAMES))


def blocks(page: str) -> list[Block]:
    """The blocks of a page that have text and are shown, in page order."""
    found: list[Block] = []
    pieces: list[str] = []
    open_: list[tuple[str, bool, Around | None, bool]] = []
    open_tags: Counter[str] = Counter()
    links = link_chars = at = 0
    own_words = False

    def close() -> None:
        nonlocal link_chars, own_words
        if text := " ".join(html.unescape("".join(pieces)).split()):
            tag, hidden, around, article = open_[-1] if open_ else ("", False, None, False)
            if not hidden:
                found.append(Block(text, link_chars, around, article, tag in _HEADINGS, own_words))
        pieces.clear()
        link_chars, own_words = 0, False

    for mark in _MARKUP.finditer(page):
        if mark.start() > at:
            pieces.append(page[at : mark.start()])
            link_chars += links and mark.start() - at
            own_words = own_words or not links and bool(_LETTERS.search(pieces[-1]))
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if tag == "a":
            links = int(not mark["end"])
        if tag == "br":
            pieces.append(" ")
        elif mark["dropped"]:
            close()
        if not tag or tag == "br":
            continue
        attributes = mark["attributes"]
        if tag in _INLINE and not (open_ and open_[-1][0] == tag or attributes and any(_part(tag, attributes)[:2])):
            continue
        close()
        if mark["end"]:
            while open_tags[tag]:
                closed = open_.pop()[0]
                open_tags[closed] -= 1
                if closed == tag:
                    break
        elif tag not in _VOID and not attributes.endswith("/"):
            if open_ and tag in _ONCE_OPEN and open_[-1][0] == tag:
                open_tags[open_.pop()[0]] -= 1
            hidden, marked, article = _part(tag, attributes)
            _, in_hidden, around, in_article = open_[-1] if open_ else ("", False, None, False)
            if marked or tag == "header" and not in_article:
                around = Around(around, around.depth + 1 if around else 1)
            open_tags[tag] += 1
            open_.append((tag, hidden or in_hidden, around, article or in_article))
    pieces.append(page[at:])
    close()
    return found


def _wrappers(found: list[Block]) -> set[Around | None]:
    """Marked elements that are not surroundings, as the page's running text stands only in them.

    A form or a "content-sidebar-wrap" can enclose a whole page. Text of an article element goes first,
    then the least enclosed, then the longest.
    """
    if any(block.article and not block.around and block.verdict() == GOOD for block in found):
        return {None}
    running = [block for block in found if block.running()]
    running = [block for block in running if block.article] or running
    sizes: dict[Around | None, int] = {}
    for block in running:
        sizes[block.around] = sizes.get(block.around, 0) + len(block.text)
    wrapper = min(sizes, key=lambda around: (around.depth if around else 0, -sizes[around]), default=None)
    wrappers = {None}
    while wrapper:
        wrappers.add(wrapper)
        wrapper = wrapper.outer
    return wrappers


def main_text(page: str | None) -> str:
    """The main text of a page: its blocks in page order, one per line; empty if there is none.

    Marked surroundings are left out first and have no say in what stands next to them.
    """
    found = blocks(page or "")
    wrappers = _wrappers(found)
    found = [block for block in found if block.around in wrappers]
    verdicts = [block.verdict() for block in found]
    decided = [i for i, verdict in enumerate(verdicts) if verdict != SHORT]
    if GOOD not in verdicts:
        return "\n".join(block.text for block, verdict in zip(found, verdicts, strict=True) if verdict == SHORT)
    kept, k = [], 0
    for i, block in enumerate(found):
        while k + 1 < len(decided) and decided[k + 1] <= i:
            k += 1
        near = min(decided[k : k + 2], key=lambda j: (abs(j - i), -verdicts[j]))
        if verdicts[near] == GOOD:
            kept.append(block.text)
    return "\n".join(kept)


def extracted_text(page: Column) -> Column:
    """The main text of an HTML column; null and empty pages give an empty text."""
    return F.pandas_udf(lambda pages: pages.map(main_text, na_action=None).astype("object"), "string")(page)
