"""The main text of web pages, by minimum cut.

A page is cut into blocks of text. Where a block stands and what it looks like set the cost of calling it content and
that of calling it boilerplate, and neighbours and blocks of one parent pay if they are labelled differently. The cheapest
labelling of the whole page is a minimum cut, found by maximum flow.

Names such as "sidebar" or "comments" mark an element as boilerplate, but they also stand on wrappers of whole articles. So a
mark only has a cost, which is the lower, the more of the page's text lies inside the element.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"<(?:(!--)|([!?])|(/?)([a-z][a-z0-9]*))", re.IGNORECASE)
_ATTRIBUTES = re.compile(r"(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+")
#: Tags with unpaired quotes after which a page's quotes no longer count.
UNPAIRED = 20
#: Elements whose content is no text of the page.
UNREAD = frozenset("script style noscript template title textarea svg iframe select".split())
#: Elements that do not end a block of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
#: Elements that hold no article text, names (of classes, ids and roles) of elements that seldom do, and words that may go with these.
ASIDE = frozenset("nav footer aside menu button dialog head".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal nav"
    " navbar navigation newsletter notice notices pagination popup promo promoted related reply replies share sharing sidebar social sponsor"
    " sponsored subscribe toolbar widget contentinfo complementary search alert".split()
)
PLAIN_NAMES = frozenset("area bar block bottom box container content form inner item items left link links list main outer posts right section site slot thread top unit wrap wrapper".split())
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Cost that no sum of others reaches, costs of a label against the evidence, and of unlike labels of neighbours and siblings.
NEVER, MARKED, ARTICLE, HEADING, NEXT, SIBLING = 10_000, 48, 12, 2, 1, 2


class Block:
    """A block of text with its parent, the characters inside links, and what surrounds it."""

    __slots__ = ("text", "linked", "parent", "aside", "article", "heading", "mark", "doubt")

    def __init__(self, text: str, linked: int, parent: int, aside: bool, article: int, heading: bool, mark: int) -> None:
        self.text, self.linked, self.parent, self.aside, self.article, self.heading = text, linked, parent, aside, article, heading
        self.mark, self.doubt = mark, 0


def weigh_marks(found: list[Block], above: list[int], holders: dict[int, int], void: set[int]) -> None:
    """Sets each block's ``doubt``, the cost of taking it in although elements around it are marked.

    ``above`` has each mark's next outer one (0: none), ``holders`` the mark around each article, and
    ``void`` marks that do not count. Those around the longest article do not count either.
    """
    inside, articles = [0] * len(above), dict.fromkeys(holders, 0)
    for block in found:
        if not block.aside:
            inside[block.mark] += len(block.text)
            if block.article:
                articles[block.article] += len(block.text)
    for mark in range(len(above) - 1, 0, -1):
        inside[above[mark]] += inside[mark]
    mark = holders[max(articles, key=articles.__getitem__)] if articles else 0
    while mark:
        void.add(mark)
        mark = above[mark]
    doubt = [0] * len(above)
    for mark in range(1, len(above)):
        share = min(1, (inside[0] - inside[mark]) / max(1, inside[mark]))
        doubt[mark] = max(doubt[above[mark]], 0 if mark in void else round(MARKED * share * share))
    for block in found:
        block.doubt = doubt[block.mark]


def tags(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it closes, name and attributes of each tag; comments and unread elements are tags without a name.

    A tag without an end makes the rest of the page text. Where quotes do not pair up, a tag ends at the next ">". After
    :data:`UNPAIRED` such tags, quotes no longer count, so that no page is read again for every tag.
    """
    at, unpaired = 0, 0
    while match := _TAG.search(html, at):
        start, at = match.span()
        if match[1]:
            end = html.find("-->", at)
            at = end + 3 if end >= 0 else len(html)
            yield start, at, False, "", ""
            continue
        end = _ATTRIBUTES.match(html, at).end() if match[4] and unpaired < UNPAIRED else -1
        if end < 0 or html[end : end + 1] != ">":
            unpaired += end >= 0
            end = html.find(">", at)
        if end < 0:
            return
        name, inside, at = (match[4] or "").lower(), html[at:end], end + 1
        if name in UNREAD and not match[3]:
            close = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
            name, at = "", close.end() if close else len(html)
        yield start, at, bool(match[3]), name, inside


def is_aside_name(name: str) -> bool:
    """Whether a name, such as "comments" or "cookie-notice", says that an element is beside the article.

    Every word of it has to fit, as names like "social-history" stand on parts of articles.
    """
    words = [w for w in re.split(r"[_\W\d]+", name.lower()) if w]
    return any(w in ASIDE_NAMES for w in words) and all(w in ASIDE_NAMES or w in PLAIN_NAMES for w in words)


def blocks(html: str) -> list[Block]:
    """The page's blocks in order, with references decoded and white space made single."""
    found: list[Block] = []
    stack: list[tuple[str, int, bool, int, int]] = [("", 0, False, 0, 0)]
    above, holders, void, open_tags = [0], {}, set(), Counter()
    text: list[str] = []
    linked, link, number, at = 0, False, 0, 0

    def flush() -> None:
        nonlocal linked
        words = " ".join(unescape("".join(text)).split())
        if words:
            tag, parent, aside, article, mark = stack[-1]
            up = stack[-2][1] if tag in CLOSED_BY_NEXT or tag[:1] == "h" and len(stack) > 1 else parent
            found.append(Block(words, linked, up, aside, article, tag in ("h1", "h2", "h3", "h4", "h5", "h6"), mark))
        text.clear()
        linked = 0

    for start, end, closes, name, attributes in tags(html):
        if start > at:
            text.append(html[at:start])
            linked += link * (start - at)
        at = end
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                link = not closes
            elif name == "br":
                text.append(" ")
            continue
        flush()
        if closes:
            if open_tags[name]:
                while (inner := stack.pop()[0]) != name:
                    open_tags[inner] -= 1
                open_tags[name] -= 1
        elif name not in VOID:
            if name in CLOSED_BY_NEXT and stack[-1][0] == name:
                stack.pop()
                open_tags[name] -= 1
            _, _, aside, article, mark = stack[-1]
            names = [n for m in _NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").split()]
            number += 1
            if name in ("body", "main"):
                aside = False
                outer = mark
                while outer and outer not in void:
                    void.add(outer)
                    outer = above[outer]
            aside = aside or name in ASIDE or (name == "header" and not article)
            if name in ("article", "main"):
                article = number
                holders[number] = mark
            elif name != "body" and (name == "form" or any(map(is_aside_name, names))):
                above.append(mark)
                mark = len(above) - 1
            stack.append((name, number, aside, article, mark))
            open_tags[name] += 1
    text.append(html[at:])
    flush()
    weigh_marks(found, above, holders, void)
    return found


def costs(block: Block, page_has_article: bool) -> tuple[int, int]:
    """The costs of leaving the block out and of taking it in."""
    if block.aside:
        return 0, NEVER
    length = len(block.text)
    # That a marked part lies in an article does not speak for it: advertisements and comments do, too.
    leave = ARTICLE * (block.article > 0 and not block.doubt) + HEADING * block.heading + min(8, length // 40) + 2 * (block.text[-1] in ".!?…\"”»")
    take = block.doubt + ARTICLE * (page_has_article and not block.article) + (8 if 2 * block.linked > length else 0) + 3 * (length < 25)
    return leave, take


def minimum_cut(nodes: list[tuple[int, int]], edges: dict[tuple[int, int], int]) -> list[bool]:
    """Which nodes to take, so that the costs of all labels and of all cut edges are smallest.

    A node whose own costs differ by more than its edges could change is settled at once; flow is needed only for the rest.
    """
    near: list[dict[int, int]] = [{} for _ in nodes]
    for (a, b), cost in edges.items():
        near[a][b] = near[b][a] = cost
    lean, taken = [leave - take for leave, take in nodes], {}
    waiting = deque(range(len(nodes)))
    while waiting:
        a = waiting.popleft()
        if a not in taken and abs(lean[a]) >= sum(near[a].values()):
            taken[a] = lean[a] > 0
            for b, cost in near[a].items():
                del near[b][a]
                lean[b] += cost if taken[a] else -cost
                waiting.append(b)
            near[a] = {}
    rest = [a for a in range(len(nodes)) if a not in taken]
    source, sink = len(nodes), len(nodes) + 1
    room = near + [{}, {}]
    for a in rest:
        room[source][a], room[a][sink] = max(0, lean[a]), max(0, -lean[a])
        room[a][source] = room[sink][a] = 0
    while True:
        steps, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for b, free in room[a].items():
                if free and b not in steps:
                    steps[b] = steps[a] + 1
                    queue.append(b)
        if sink not in steps:
            return [taken.get(a, a in steps) for a in range(len(nodes))]
        fill_shortest_paths(room, steps, source, sink)


def fill_shortest_paths(room: list[dict[int, int]], steps: dict[int, int], source: int, sink: int) -> None:
    """Sends flow along paths of increasing ``steps`` until none is left. An edge that leads nowhere is looked at once."""
    edges, at, path = {a: list(room[a]) for a in steps}, dict.fromkeys(steps, 0), [source]
    while path:
        a = path[-1]
        if a == sink:
            taken = list(zip(path, path[1:], strict=False))
            least = min(room[x][y] for x, y in taken)
            for x, y in taken:
                room[x][y] -= least
                room[y][x] += least
            del path[next(i for i, (x, y) in enumerate(taken) if not room[x][y]) + 1 :]
            continue
        while at[a] < len(edges[a]):
            b = edges[a][at[a]]
            if room[a][b] and steps.get(b) == steps[a] + 1:
                path.append(b)
                break
            at[a] += 1
        else:
            path.pop()
            if path:
                at[path[-1]] += 1


def main_text(html: str) -> str:
    """The main text of one page: its content blocks, with an empty line between them."""
    found = blocks(html)
    has_article = any(b.article for b in found)
    edges: dict[tuple[int, int], int] = {}
    last: dict[int, int] = {}
    for at, block in enumerate(found):
        if at:
            edges[at - 1, at] = NEXT
        if (before := last.get(block.parent)) is not None:
            edges[before, at] = edges.get((before, at), 0) + SIBLING
        last[block.parent] = at
    take = minimum_cut([costs(b, has_article) for b in found], edges)
    return "\n\n".join(b.text for b, t in zip(found, take, strict=True) if t)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])


def extract(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``row``, a struct of all columns of ``pages`` but the html, and ``text``. A null page has an empty text."""
    rest = [F.col(f"`{c}`") for c in pages.columns if c != html_column]
    rows = pages.select(F.struct(F.lit(0).alias("_"), *rest).alias("row"), F.col(html_column).alias("html"))
    return rows.mapInArrow(_extract, rows.select("row").schema.add("text", "string"))
