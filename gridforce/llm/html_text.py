"""Main text of web pages: a tree-structured graphical model over the page's elements.

Every block element and every run of text is a node that is content or not. A node's look (tag, hints in
its class, id and role, share of link text, share of the page's prose, form fields) depends on its own
state, and its state on its parent's. No single hint decides: an article named after a sidebar, in a form
or in a table cell still holds the page's prose. Messages summed over states travel from the leaves to the root and back, which gives each node's
exact marginal under the whole page. Both kinds of potentials are learnt by counting over labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template title svg iframe object canvas audio video select button textarea dialog annotation".split())
#: Of these, elements whose content is no markup: they end at their own end tag only.
RAW = frozenset("script style title textarea noscript iframe annotation".split())
FIELDS = frozenset("input select textarea button".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var
math semantics mi mn mo ms mtext mrow mfrac msqrt mroot msub msup msubsup munder mover munderover mtable mtr mtd label""".split())
#: An element that begins ends an open one of these, up to the nearest container.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
CONTAINERS = frozenset("ul ol dl table body article section main div aside nav header footer".split())

REGIONS = frozenset("article aside body footer header main nav section".split())
#: Elements without a meaning of their own that may hold a part of the page or just a block.
BOXES = frozenset("div form center fieldset".split())
#: Cells of a table of figures are all content, those of a table that lays out the page differ.

#: Words in class, id and role that hint at what an element holds.
OTHER_HINTS = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer foot
header masthead menu meta modal nav navbar navigation newsletter notice popup promo promoted reactions recommended related replies reply respond
search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget login alert complementary contentinfo""".split())
CONTENT_HINTS = frozenset("article body content entry main post story text".split())
CELLS = frozenset("td th".split())
#: A name that begins so tells what else the page has, as in has-sidebar.
ASIDES = frozenset("has is no with without".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
_HINTS = re.compile(r"""(?:\s|^)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LABEL = re.compile(r'data-content="([01])"')


class Node:
    """A block element, or a run of text inside one (tag `#text`)."""

    __slots__ = ("fields", "hint", "label", "length", "linked", "parent", "parts", "prose", "share", "tag")

    def __init__(self, tag: str, parent: int, hint: str = "", label: int | None = None):
        self.tag, self.parent, self.hint, self.label = tag, parent, hint, label
        self.parts: list[str] = []
        self.length = self.linked = self.fields = 0
        self.prose = self.share = 0.0

    def kind(self) -> str:
        """Whether the element may begin a part of the page; plain blocks and texts mostly are as their parent."""
        return "region" if self.hint or self.tag in REGIONS else "box" if self.tag in BOXES else "cell" if self.tag in CELLS else "plain"

    def look(self, above: int = 0) -> tuple[tuple[str, object], ...]:
        """What the node shows of its state; of a table's cells, given the table's state `above`."""
        links = self.linked / self.length if self.length else 0
        if self.tag == "#text":  # its tag, hints and links say what its parent's say
            return (("size", min(self.length.bit_length() // 2, 5)),)
        if self.tag in ("table", "thead", "tbody", "tr"):  # figures or the page's layout: their size tells
            return (("table", round(4 * self.share)),) if self.tag == "table" else ()
        if self.kind() == "cell":
            return ((f"cell links {above}", round(3 * links)), (f"cell prose {above}", round(4 * self.prose)))
        look = (("tag", self.tag), ("hint", self.hint), ("links", round(3 * links)))
        if self.kind() == "plain":
            return look
        return (*look, ("prose", round(4 * self.prose)), ("fields", self.fields and 1 + (self.length > 100 * self.fields)))


def _hint(attributes: str) -> str:
    names = [re.split(r"[^a-z]+", name.lower()) for found in _HINTS.findall(attributes) for name in "".join(found).split()]
    words = {w for name in names if name[0] not in ASIDES for w in name}
    return "other" if words & OTHER_HINTS else "content" if words & CONTENT_HINTS else ""


def parse(page: str) -> list[Node]:
    """The nodes of a page, parents before children and texts in page order."""
    nodes = [Node("#root", -1)]
    open_tags: list[tuple[str, int]] = [("#root", 0)]
    run, links, hidden, at = None, 0, 0, 0

    def close(count: int) -> None:
        nonlocal hidden, links
        for tag, _ in open_tags[len(open_tags) - count :]:
            hidden -= tag in HIDDEN
        del open_tags[len(open_tags) - count :]
        links = 0

    def add(text: str) -> None:
        nonlocal run
        if hidden or not text:
            return
        if run is None:
            if text.isspace():
                return
            parent = open_tags[-1][1]
            run = Node("#text", parent, label=nodes[parent].label)
            nodes.append(run)
        run.parts.append(text)
        n = len(text.strip())
        run.length += n
        run.linked += n if links else 0

    while tag := _TAG.search(page, at):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                links = not tag[1]
            continue
        if name == "br":
            add(" ")
            continue
        if tag[1]:
            depth = next((k for k, (x, _) in enumerate(reversed(open_tags), 1) if x == name), 0)
            if depth:
                close(depth)
            if not hidden and name not in HIDDEN:
                run = None
            continue
        if name in FIELDS:
            nodes[open_tags[-1][1]].fields += 1
        if name in RAW:
            end = re.compile(f"</{name}(?=[\\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID:
            run = None if name == "hr" else run
            continue
        if hidden or name in HIDDEN:  # the text around it goes on
            open_tags.append((name, open_tags[-1][1]))
            hidden += name in HIDDEN
            continue
        run = None
        if open_tags[-1][0] == "p":
            close(1)
        for depth, (x, _) in enumerate(reversed(open_tags), 1):
            if x in ENDED_BY.get(name, ()):
                close(depth)
                break
            if x in CONTAINERS:
                break
        parent = open_tags[-1][1]
        label = _LABEL.search(tag[3])
        nodes.append(Node(name, parent, _hint(tag[3]), int(label[1]) if label else nodes[parent].label))
        open_tags.append((name, len(nodes) - 1))
    add(page[at:])
    for node in reversed(nodes[1:]):
        nodes[node.parent].length += node.length
        nodes[node.parent].linked += node.linked
        nodes[node.parent].fields += node.fields
    whole, unlinked = max(nodes[0].length, 1), max(nodes[0].length - nodes[0].linked, 1)
    for node in reversed(nodes[1:]):  # text counts as the prose of the nearest element that may be a part of the page
        node.share = node.length / whole
        if node.tag == "#text":
            node.prose = (node.length - node.linked) / unlinked
        if node.kind() == "plain":
            nodes[node.parent].prose += node.prose
    return nodes


class TreeModel:
    """Potentials of nodes and of parent-child pairs, counted over labelled pages."""

    def __init__(self, pages: Iterable[str]):
        looks: dict = defaultdict(lambda: [0.5, 0.5])
        totals: dict = defaultdict(lambda: [1.0, 1.0])
        moves: dict = defaultdict(lambda: [[1.0, 0.1], [0.1, 1.0]])
        for page in pages:
            nodes = parse(page)
            for node in nodes[1:]:
                state, above = node.label or 0, nodes[node.parent].label or 0
                moves[node.kind()][above][state] += 1
                for feature in node.look(above):
                    looks[feature][state] += 1
                    totals[feature[0]][state] += 1
        self.moves = {kind: [[x / sum(row) for x in row] for row in pair] for kind, pair in moves.items()}
        self.looks = {f: (n[0] / totals[f[0]][0], n[1] / totals[f[0]][1]) for f, n in looks.items()}

    def _evidence(self, node: Node, weight: float, above: int = 0) -> tuple[float, float]:
        a = b = 1.0
        for feature in node.look(above):
            x, y = self.looks.get(feature, (1.0, 1.0))
            a, b = a * x, b * y
        return a**weight, b**weight

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability of each node to be content."""
        kinds = [node.kind() for node in nodes]
        alike = [0] * len(nodes)
        for node, kind in zip(nodes[1:], kinds[1:], strict=True):
            alike[node.parent] += kind != "region"
        own, weights, pairs = [[0.8, 0.2]], [1.0], [[[1.0, 1.0], [1.0, 1.0]]]
        for node, kind in zip(nodes[1:], kinds[1:], strict=True):
            # Plain blocks of a region look alike, so all on a level together tell as much as one, unless they hold
            # much of the page or are boxes of links or form fields.
            weight = 1.0 if kind == "region" else max(node.share, weights[node.parent] / alike[node.parent])
            if kind == "box":
                weight = max(weight, node.linked / max(node.length, 1), float(node.fields * 100 > node.length))
            weights.append(weight)
            if kind == "cell":
                own.append([0.5, 0.5])
                pairs.append([[m * x for m, x in zip(row, self._evidence(node, weight, above), strict=True)] for above, row in enumerate(self.moves[kind])])
            else:
                a, b = self._evidence(node, weight)
                own.append([a / (a + b), b / (a + b)])
                pairs.append(self.moves[kind])
        up: list[tuple[float, float]] = [(1.0, 1.0)] * len(nodes)
        for k in range(len(nodes) - 1, 0, -1):
            a, b = own[k]
            (stay, enter), (leave, keep) = pairs[k]
            up[k] = (stay * a + enter * b, leave * a + keep * b)
            above = own[nodes[k].parent]
            x, y = above[0] * up[k][0], above[1] * up[k][1]
            above[0], above[1] = x / (x + y), y / (x + y)
        # own now holds each node's evidence from itself and below; the root's is its belief.
        belief = own
        for k in range(1, len(nodes)):
            x, y = belief[nodes[k].parent]
            x, y = x / up[k][0], y / up[k][1]
            (stay, enter), (leave, keep) = pairs[k]
            a, b = own[k][0] * (x * stay + y * leave), own[k][1] * (x * enter + y * keep)
            belief[k] = [a / (a + b), b / (a + b)]
        return [x[1] for x in belief]

    def text(self, page: str | None) -> str:
        """Blocks of the page that are content, joined by empty lines."""
        nodes = parse(page or "")
        blocks = (" ".join(html.unescape("".join(node.parts)).split())
                  for node, p in zip(nodes, self.marginals(nodes), strict=True) if node.tag == "#text" and p > 0.5)
        return "\n\n".join(block for block in blocks if block)


def labelled_pages(count: int = 1200, seed: int = 1) -> Iterator[str]:
    """Pages in common layouts, made up for training, with data-content on elements that start or end content."""
    r = Random(seed)
    words = lambda a, b: " ".join("x" * r.randint(1, 9) for _ in range(r.randint(a, b)))
    links = lambda: "".join(f'<li><a href="#">{words(1, 3)}</a></li>' for _ in range(r.randint(2, 9)))
    paragraph = lambda: f"<p>{words(2, r.choice([10, 40, 120]))}{r.choice(['', f' <a>{words(1, 4)}</a> ' + words(1, 20)])}</p>"

    def named(names: str) -> str:
        return f'{r.choice(["class", "class", "id"])}="{r.choice(names.split())}{r.choice(["", "", " wide", " c12"])}"'

    def other() -> str:
        inside = r.choice([lambda: f"<ul>{links()}</ul>", lambda: words(2, 30), lambda: f"<p>{words(2, 60)}</p>", lambda: f"<h3>{words(1, 4)}</h3><p>{words(2, 40)}</p>"])()
        plain = r.choice(["nav", "nav", "header", "footer", "footer", "aside"])
        hinted = r.choice(["div", "div", "div", "section", "ul", "p"])
        name = named("ad ads advert banner menu navbar sidebar footer header cookie-notice notice share social related newsletter promo breadcrumbs")
        tag, attributes = (plain, "") if r.random() < 0.5 else (hinted, name)
        return f'<{tag} {attributes} data-content="0">{inside}</{tag}>'

    def comments() -> str:
        each = "".join(f'<div class="comment"><b>{words(1, 2)}</b><p>{words(2, 60)}</p></div>' for _ in range(r.randint(1, 5)))
        return f'<{(tag := r.choice(["div", "section"]))} {named("comments comment-list reader-comments")} data-content="0"><h3>{words(1, 2)}</h3>{each}</{tag}>'

    def form() -> str:
        fields = "".join(f"<label>{words(1, 3)}</label><input><br>" for _ in range(r.randint(1, 4)))
        return f'<form {r.choice(["", named("search signup login subscribe")])} data-content="0">{r.choice(["", f"<p>{words(2, 15)}</p>"])}{fields}<button>x</button></form>'

    def plain_menu() -> str:
        return f'<div data-content="0">{r.choice([f"<ul>{links()}</ul>", " | ".join(f"<a>{words(1, 2)}</a>" for _ in range(r.randint(1, 8)))])}</div>'

    around = lambda: r.choice([other] * 6 + [form, plain_menu])()
    for _ in range(count):
        title = f"<h1>{words(2, 12)}</h1>"
        blocks = [r.choice([title, title, title, f'<header data-content="0">{words(1, 9)}</header>{title}'])]
        for _ in range(r.randint(1, 12)):
            blocks.append(r.choice([paragraph] * 8 + [
                lambda: f"<h2>{words(1, 8)}</h2>", lambda: f"<ul>{''.join(f'<li>{words(2, 20)}</li>' for _ in range(4))}</ul>",
                lambda: f"<blockquote>{paragraph()}</blockquote>", lambda: f"<div>{paragraph()}</div>", lambda: f"<pre>{words(5, 40)}</pre>",
                lambda: f"<table>{''.join(f'<tr><td>{words(1, 4)}</td><td>{r.choice([words(1, 4), f'<a>{words(1, 3)}</a>'])}</td></tr>' for _ in range(r.randint(1, 5)))}</table>"])())
            if r.random() < 0.25:
                blocks.append(around())
        if r.random() < 0.25:
            blocks.append(comments())
        article = "".join(blocks)
        if r.random() < 0.2:
            article = f'{title}<div {named("body content entry-content text")} data-content="1">{article}</div>'
        elif r.random() < 0.2:
            part = r.choice(["section", "div", "div"])
            article += "".join(f'<{part} data-content="1">{"".join(paragraph() for _ in range(r.randint(1, 4)))}</{part}>' for _ in range(r.randint(1, 9)))
        tag, attributes = r.choice([("article", ""), ("article", ""), ("main", ""), ("div", named("content article post entry-content story main-text")),
                                    ("section", named("article content")), ("div", ""), ("div", named("wrap column left x")), ("div", named("sidebar-layout menu-page footer-fixed"))])
        before, after = [around() for _ in range(r.randint(0, 4))], [around() for _ in range(r.randint(0, 3))]
        after = [comments(), *after] if r.random() < 0.3 else after
        layout = r.random()
        if layout < 0.15:  # directly in the page's body
            yield f'<html><body data-content="1">{"".join(before)}{article}{"".join(after)}</body></html>'
        elif layout < 0.25:
            menu = f'<td data-content="0">{"<br>".join(f"<a>{words(1, 3)}</a>" for _ in range(r.randint(1, 9)))}</td>'
            yield f'<html><body>{"".join(before)}<table>{r.choice(["", f'<tr><td data-content="0">{words(1, 5)}</td></tr>'])}<tr>{menu}<td data-content="1">{article}</td></tr></table>{"".join(after)}</body></html>'
        else:
            inner = f'{"".join(before)}<{tag} {attributes} data-content="1">{article}</{tag}>{"".join(after)}'
            yield f"<html><body>{r.choice([inner, inner, f'<div>{inner}</div>', f'<div id=page><div>{inner}</div></div>', f'<form><input>{inner}</form>'])}</body></html>"


def main_text(pages: DataFrame, labelled: Iterable[str] | None = None) -> DataFrame:
    """Main text of every page.

    `pages` needs `html`; all other columns are passed on, but for `text` and `n_chars`, which are replaced.
    A null or empty page, or one without content, has an empty text. `labelled` are pages to learn from,
    with `data-content` 1 or 0 on elements (their number is the caller's bound; a few hundred will do); by
    default those of `labelled_pages`. A tree of elements is held whole, so memory follows the longest page.
    """
    model = TreeModel(labelled_pages() if labelled is None else labelled)
    others = [c for c in pages.columns if c not in ("html", "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.text(page.as_py()) for page in batch.column("html")]
            kept = [batch.column(c) for c in others]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())], [*others, "text", "n_chars"])

    schema = pages.select(*others, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return pages.select(*others, F.col("html").cast("string").alias("html")).mapInArrow(extract, schema)
