"""Main text of web pages by scoring the tree of elements.

Every paragraph earns points for its length and its commas, and passes them on
to its ancestors, in full to the parent and less the further up. A container's
points are discounted by the share of its text that is in links. The best container
is taken, with the whole <article> or <main> around it, or else together with
headings and siblings that are not mostly links.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from giftledger.sources.tables import read_table

# Elements whose content is not read as markup, or never shown.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# A new element of these ends an open one of the same group.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "option": {"option"}}
_ASIDE = {"nav", "header", "footer", "aside", "button", "select", "label", "legend", "menu", "dialog", "svg", "canvas", "object",
          "video", "audio", "head"}
# Words in class, id or role that mark what is not part of the article.
_ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|cookies?|consent|disqus|footer|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|related|replies|respond|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|toolbar|widget|header)(?:$|[\s_-])", re.IGNORECASE)
# Names of readers' comments, which can be longer than the article.
_REPLIES = re.compile(r"(?:^|\s)(?:comments?|comment-?(?:list|body)|disqus|replies|respond|related)(?:$|\s)", re.IGNORECASE)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}
_MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)>?", re.DOTALL)
_NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

# A container's own share of the points of a paragraph 0, 1, 2 ... levels below it.
_PASSED_ON = (1.0, 0.5, 0.25, 0.125)


class Node:
    __slots__ = ("tag", "parent", "children", "aside", "points", "size", "linked", "reply")

    def __init__(self, tag: str, parent: Node | None, aside: bool = False):
        self.tag, self.parent, self.aside = tag, parent, aside
        self.children: list[Node | str] = []
        self.points = 0.0
        self.reply = False
        self.size = self.linked = 0


def _names(tag: str, attributes: str) -> str:
    """Class, id and role of an element.

    The id of a heading or section is often made from the words of its title, so a
    heading's doesn't count, and a section's only if it is a single word.
    """
    found = [(kind.lower(), "".join(values)) for kind, *values in _NAMES.findall(attributes)]
    titled = tag in _HEADINGS or tag == "section"
    return " ".join(v for kind, v in found if kind != "id" or not titled or (tag == "section" and v.isalpha()))


def parse(page: str) -> Node:
    """The tree of a page, with missing end tags supplied; never fails."""
    root = node = Node("html", None)
    named = []
    at = 0
    while at < len(page):
        tag = _MARKUP.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        if text:
            node.children.append(html.unescape(text))
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            opened = node
            while opened and opened.tag != name:
                opened = opened.parent
            if opened and opened.parent:
                node = opened.parent
            continue
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name not in _INLINE:
            # a block ends an open paragraph, also through inline elements left open in it
            up = node
            while up.parent and (up.tag in _INLINE):
                up = up.parent
            if up.tag == "p" or up.tag in _CLOSES.get(name, ()):
                node = up.parent or up
        names = _names(name, tag[3]) if tag[3] else ""
        aside = name in _ASIDE or name == "form" or bool(
            names and name not in ("html", "body", "article", "main") and _ASIDE_NAME.search(names))
        new = Node(name, node, aside)
        new.reply = bool(names and _REPLIES.search(names))
        if aside and name not in _ASIDE:
            named.append(new)
        node.children.append(new)
        if name not in _VOID and not tag[3].endswith("/"):
            node = new
    if named:
        _keep_wrappers(root, named)
    return root


def _keep_wrappers(root: Node, named: list[Node]) -> None:
    """Clear the mark of forms and of elements that only their name makes asides, if they hold the article.

    These hold every <article> or every <main> of the page, or more than half of its paragraph text.
    """
    order = [root]
    for node in order:
        order += [c for c in node.children if isinstance(c, Node)]
    held: dict[int, list[int]] = {}
    for node in reversed(order):
        counts = [0, 0, 0]
        for child in node.children:
            if isinstance(child, Node):
                counts = [a + b for a, b in zip(counts, held[id(child)])]
            elif node.tag == "p" or node.tag in _INLINE:
                counts[2] += len(child.strip())
        if node.tag in ("article", "main") and not node.reply:
            counts[node.tag == "main"] += 1
        held[id(node)] = counts
    whole = held[id(root)]
    for node in named:
        articles, mains, text = held[id(node)]
        if (articles and articles == whole[0]) or (mains and mains == whole[1]) or (not node.reply and 2 * text > whole[2]):
            node.aside = False


def _blocks(node: Node) -> Iterator[str]:
    """Text of the blocks below a node in page order, without what is not article."""
    line: list[str] = []
    stack: list[Iterator] = [iter([node])]
    owners: list[Node | None] = [None]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
            owner = owners.pop()
            if owner and owner.tag not in _INLINE:
                yield "".join(line)
                line = []
        elif isinstance(child, str):
            line.append(child)
        elif not child.aside or child is node:
            if child.tag == "br":
                line.append(" ")
            elif child.tag not in _INLINE:
                yield "".join(line)
                line = []
            stack.append(iter(child.children))
            owners.append(child)


def _measure(root: Node) -> list[Node]:
    """Text sizes and points of all elements; returns the containers that earned any."""
    order, scored = [root], []
    for node in order:
        order += [c for c in node.children if isinstance(c, Node) and not c.aside]
    text: dict[int, int] = {}
    for node in reversed(order):
        own = "".join(c for c in node.children if isinstance(c, str))
        size = len(own.strip())
        commas = own.count(",")
        inline = [c for c in node.children if isinstance(c, Node) and not c.aside]
        node.size = size + sum(c.size for c in inline)
        node.linked = node.size if node.tag == "a" else sum(c.linked for c in inline)
        text[id(node)] = commas + sum(text[id(c)] for c in inline if c.tag in _INLINE)
        direct = size + sum(c.size for c in inline if c.tag in _INLINE)
        if direct and node.tag not in _INLINE:
            earned = 1 + text[id(node)] + min(direct / 100, 3)
            up = node.parent if node.parent and node.tag != "html" else node
            for share in _PASSED_ON:
                if up is None:
                    break
                if not up.points:
                    scored.append(up)
                up.points += share * earned
                up = up.parent
    return scored


def _score(node: Node) -> float:
    return node.points * (1 - node.linked / node.size if node.size else 0) * (1.5 if node.tag in ("article", "main") else 1)


def _part_of_article(best: Node, good: list[Node]) -> Node:
    """The highest element around ``best`` that has no part in common with another good container."""
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    level = {id(node): i for i, node in enumerate(path)}
    highest = 1
    for node in good:
        below = None
        while id(node) not in level:
            below, node = node, node.parent
        if below:  # not itself around the best one
            highest = max(highest, level[id(node)])
    return path[highest - 1]


def main_text(page: str | None) -> str:
    """The article of a page: blocks joined by line feeds, white space inside them reduced to single spaces."""
    root = parse(page or "")
    scored = _measure(root)
    if not scored:
        return ""
    best = max(scored, key=_score)
    taken, up = [best], best
    marked = None
    while up:
        marked = up if up.tag in ("article", "main") else marked
        up = up.parent
    if marked:
        taken = [marked]
    elif best.parent:
        least = max(10.0, 0.2 * _score(best))
        part = _part_of_article(best, [c for c in scored if _score(c) >= least])
        taken = [c for c in part.parent.children if isinstance(c, Node) and not c.aside and (
            c is part or c.tag in _HEADINGS or _score(c) >= least or c.linked < 0.25 * c.size)]
    lines = (" ".join(block.split()) for node in taken for block in _blocks(node))
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    The text is empty for a NULL or empty page and one without any article;
    broken markup is read as far as it goes. Repeated rows give repeated results.
    """
    kind = pages.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, sf_dir, "pages"))
