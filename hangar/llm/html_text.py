"""The main text of web pages by composite text density.

Every node of a page's tree gets a density: its characters per tag, lowered by the share
of link text. The node whose children have the largest sum of densities holds the
article; the lowest density on the path to it from the body is the threshold
for what belongs to the article inside it.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Within a tag, quotes count after an equals sign only, and what is not closed reaches to the end of the page, as in browsers.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+(?:"|\Z)|=\s*+'[^']*+(?:'|\Z)|=)*+)(?:>|\Z)""", re.S | re.X)
KIND = re.compile(r"""\b(class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:$|[\s=])|display\s*:\s*none")
SPACES = re.compile(r"\s+")

#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
#: Elements that never hold article text.
SKIPPED = RAW | set("head nav header footer aside form button select option noscript template svg canvas object "
                    "audio video dialog menu datalist".split())
#: Elements that begin and end a block of text.
BLOCKS = set("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
             "hr html li main ol p pre section summary table tbody td tfoot th thead tr ul caption".split()) | SKIPPED
#: Elements that can hold a whole article.
CONTAINERS = set("article main section div td body html".split())
#: Names in class, id and role that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|"
    r"comments?|disqus|respond|replies|nav\w*|menu|breadcrumbs?|sidebar|side|aside|widget\w*|footer|header|masthead|"
    r"related|recommend\w*|share|sharing|social|newsletter|subscribe|signup|pagination|pager|toolbar|search|"
    r"complementary|contentinfo|navigation)(?:$|[\s_-])", re.I)
#: Names that begin like this mark reader comments, which can be longer than the article.
COMMENTS = re.compile(r"(?:^|\s)(?:comments?|disqus|respond|replies)(?:$|[\s_-])", re.I)
#: Names of ids that mark adverts; other names of furniture can be ids of an article's headings and sections.
ADVERTS = re.compile(r"(?:^|\s)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr)(?:$|[\s_-])", re.I)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements of an article right below the body that stay even if all their text is a link.
LINKED = HEADINGS | set("li dt dd".split())
#: Elements that may be a menu inside the element that holds the article, if most of their text is links.
GROUPS = set("div section".split())
#: An open element of the key is closed by the elements of the value.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
             "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
             "option": {"option"}, "p": BLOCKS - {"td", "th", "tr", "tbody", "body", "html"}}
#: Ends of these don't reach beyond the containers named.
SCOPES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"table"}, "th": {"table"}, "tr": {"table"}}
#: Elements that others close, or that keep others from being closed.
BORDERS = BLOCKS | CLOSED_BY.keys()


class Node:
    __slots__ = ("tag", "parent", "border", "parts", "skipped", "named", "size", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, skipped: bool, named: bool = False):
        # The innermost element around or at this one that matters for which elements a new one closes.
        self.border: Node = self if parent is None or tag in BORDERS else parent.border
        self.tag, self.parent, self.skipped, self.named = tag, parent, skipped or named, named and not skipped
        self.parts: list[Node | str] = []
        self.size = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _furniture(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element's names mark page furniture, and whether they mark reader comments.

    Headings and sections of an article often have their title as id, so theirs only count for adverts and comments.
    """
    marks = [(name.lower(), value.strip("\"'")) for name, value in KIND.findall(attributes)]
    if not marks or tag in ("article", "main", "html", "body"):
        return False, False
    titled = tag in HEADINGS or tag == "section" or any(name == "class" and "section" in value.split() for name, value in marks)
    ids = " ".join(value for name, value in marks if name == "id")
    others = " ".join(value for name, value in marks if name != "id")
    comments = bool(COMMENTS.search(others) or COMMENTS.search(ids) and tag not in HEADINGS)
    return comments or bool(FURNITURE.search(others) or (ADVERTS if titled else FURNITURE).search(ids)), comments


def parse(page: str) -> Node:
    """The tree of a page, however broken: open elements end where browsers end them, or with their parent."""
    root = node = Node("html", None, False)
    at, named = 0, False
    opened: Counter[str] = Counter()

    def close(until: Node | None) -> Node | None:
        up = node
        while up is not until:
            opened[up.tag] -= 1
            up = up.parent
        return up

    while at < len(page):
        match = TOKEN.search(page, at)
        if not match:
            node.parts.append(html.unescape(page[at:]))
            break
        if match.start() > at:
            node.parts.append(html.unescape(page[at:match.start()]))
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if closing:
            if opened[tag]:
                up = node
                while up.tag != tag:
                    up = up.parent
                node = close(up.parent)
            continue
        if tag in ("html", "body") and node.parent is None:
            continue
        up, scope = node.border, SCOPES.get(tag, ())
        while tag in BORDERS and up.parent and up.tag not in scope and up.tag not in SKIPPED:
            if tag in CLOSED_BY.get(up.tag, ()):
                node = close(up.parent)
                break
            if up.tag in BLOCKS and up.tag not in CLOSED_BY:
                break
            up = up.parent.border
        furniture, comments = _furniture(tag, attributes) if attributes else (False, False)
        hidden = tag in SKIPPED or comments or bool(attributes and HIDDEN.search(attributes))
        child = Node(tag, node, hidden, furniture)
        named |= child.named
        node.parts.append(child)
        if tag in RAW:
            end = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            node = child
            opened[tag] += 1
    if named:
        show_wrappers(root)
    return root


def show_wrappers(root: Node) -> None:
    """Shows elements hidden by their names that hold the bulk of a page's text, such as a wrapper named has-sidebar.

    That is more than half of all text, and more than three times the text shown without them,
    in blocks of its own: an advert beside a very short article is often just a longer line.
    """
    nodes = [root]
    for node in nodes:
        nodes += [p for p in node.parts if isinstance(p, Node) and (p.named or not p.skipped)]
    for node in reversed(nodes):
        node.size += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.parent:
            node.parent.size += node.size
    shown, top = 0, root
    while top:
        inside = _in_order(top)
        hidden = [p for node in inside for p in node.parts if isinstance(p, Node) and p.named]
        shown += top.size - sum(p.size for p in hidden)
        top = next((p for p in hidden if 2 * p.size > root.size and p.size > 3 * shown and any(
            isinstance(x, Node) and x.size and x.tag in BLOCKS for x in p.parts)), None)
        if top:
            top.skipped = top.named = False


def _in_order(root: Node) -> list[Node]:
    """All nodes that can hold text, parents first."""
    nodes = [root]
    for node in nodes:
        nodes += [p for p in node.parts if isinstance(p, Node) and not p.skipped]
    return nodes


def measure(root: Node) -> list[Node]:
    """Fills in the densities; returns the nodes, parents first."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(SPACES.sub(" ", part).strip())
            elif not part.skipped:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags + (part.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    body_links = root.link_chars / max(root.chars, 1)
    for node in nodes:
        if node.chars:
            links, plain = max(node.link_chars, 1), max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + body_links * node.chars + math.e)
            ratio = node.chars / links * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.chars / max(node.tags, 1) * max(math.log(max(ratio, 1.0)), 0.0) / base
    for node in nodes:
        if node.parent:
            node.parent.total += node.density
    return nodes


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, one per line, white space inside a block as one space."""
    root = parse(page or "")
    nodes = measure(root)
    best = max(nodes, key=lambda n: n.total)
    threshold, up = best.density, best
    while up.parent:
        up = up.parent
        threshold = min(threshold, up.density)
    while best.parent and best.tag not in CONTAINERS:
        best = best.parent
    while best.parent and best.tag != "article" and any(
            isinstance(p, Node) and not p.skipped and p is not best and p.density >= threshold and p.chars
            for p in best.parent.parts):
        best = best.parent
    # Inside an article, links are text. Elsewhere, what is mostly links and as thin as a menu is taken for one.
    menus = BLOCKS - LINKED if best.tag in ("body", "html") else GROUPS if best.tag not in ("article", "main") else set()
    lines: list[str] = []
    line: list[str] = []

    def end_line() -> None:
        text = SPACES.sub(" ", "".join(line)).strip()
        line.clear()
        if text:
            lines.append(text)

    stack: list[Node | str | None] = [best]
    while stack:
        part = stack.pop()
        if part is None:
            end_line()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif part.skipped or (part.link_chars > 0.7 * part.chars and part.density < threshold and part.tag in menus):
            if part.tag in BLOCKS:
                end_line()
        else:
            if part.tag in BLOCKS:
                end_line()
                stack.append(None)
            stack += reversed(part.parts)
    end_line()
    return "\n".join(lines)


def extract_text(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, text, n_chars) for every row of `pages` (page_id, url, html).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out; headings, paragraphs, lists and tables of links inside the article stay. A null
    or empty page, or one without text, gives an empty text. n_chars counts code points. Broken markup is
    read as browsers read it, as far as that matters for text, in time proportional to its length. Every
    row is read by itself, repeated ones and those with null ids too; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                texts = [main_text(x.as_py()) for x in batch["html"]]
                yield pa.RecordBatch.from_arrays(
                    [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
