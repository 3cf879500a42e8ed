"""Main text of web pages by wrappers learned from each host's own pages.

Pages of one host share a template.  Every page's tree of blocks is aligned
with that of one typical page of the host (simple tree matching).  Blocks that
say the same on nearly all pages are template; what varies is content.  Menus,
adverts and the like vary too, so parts marked as such are never content.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainward.llm.tables import add_columns, arrow_schema, map_batches, read
from chainward.session import materialize

#: A block is template if this share of the host's pages has the same text there ...
SAME = 0.9
#: ... of at least so many pages.
LEAST_PAGES = 5
#: Stands for the page as a whole among the numbers of its blocks.
WHOLE = -1
#: Length of a typical page: the page nearest to it is the one that others are aligned with.
TYPICAL = 4096

# Elements that begin a block of text.
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li main ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements without main text.
ASIDE = frozenset("aside audio button canvas datalist dialog footer form header iframe menu nav object select template video".split())
# Class names, ids and roles made of these words mark parts without main text ("sidebar", "footer-menu"; not "has-sidebar").
MARKS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies disqus footer header masthead menu nav navbar "
    "navigation newsletter notice popup promo related reply replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ROWS = frozenset("caption tbody tfoot thead tr".split())
CELLS = frozenset(("td", "th"))
# What a tag looks for an open element in: the same table, the same cell or box, the same block.
TABLE = frozenset(("table", "template"))
SCOPE = TABLE | CELLS | {"button", "caption", "object"}
FLOW = BLOCKS | ASIDE | SCOPE
WITHIN = dict.fromkeys(BLOCKS | ASIDE, SCOPE) | dict.fromkeys(ROWS | CELLS | TABLE, TABLE)
# Open elements that end by themselves when another begins, and the elements around that they are looked for in.
ENDED_BY = {tag: [(frozenset("p"), SCOPE)] for tag in BLOCKS - ROWS - {"body"} | {"aside", "dialog", "footer", "form", "header", "menu", "nav"}}
ENDED_BY["li"].append((frozenset(("li",)), FLOW - {"address", "div", "p"}))
for _tag in ("dt", "dd"):
    ENDED_BY[_tag] = [*ENDED_BY["p"], (frozenset(("dt", "dd")), FLOW - {"address", "div", "p"})]
for _tag in HEADINGS:
    ENDED_BY[_tag].append((HEADINGS, FLOW))
for _tag in ROWS:
    ENDED_BY[_tag] = [(ROWS | CELLS if _tag != "tr" else CELLS | {"caption", "tr"}, TABLE)]
for _tag in CELLS:
    ENDED_BY[_tag] = [(CELLS | {"caption"}, TABLE)]

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|svg|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9]*)(?P<more>(?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?][^>]*>|</?[a-z][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_MARKED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


class Node:
    """An element that begins a block: its label, the text right in it, and its blocks."""

    __slots__ = ("aside", "inner", "label", "main", "parts", "text")

    def __init__(self, label: str, main: bool = False, aside: bool = False):
        self.label, self.main, self.aside, self.text = label, main, aside, ""
        self.parts: list[str] = []
        self.inner: list[Node] = []


def _names(more: str) -> list[list[str]]:
    """The words of each class name, id and role of an element."""
    return [re.findall("[a-z0-9]+", n) for m in _MARKED.finditer(more) for n in (m[1] or m[2] or m[3] or "").lower().split()] if "=" in more else []


def _keep_main(found: list[tuple[Node, bool, list[Node]]]) -> None:
    """Keep the marked parts that hold the page's main part.

    ``found`` has each article and main element, whether it is a main element,
    and the elements around it, itself included.  What is around a main element
    stays.  Comments and teasers are often articles, too: of the articles, those
    within the fewest marked parts count, and if there is a main element, only
    those inside it.
    """
    found = [f for f in found if _has_text(f[0])]
    mains = {id(node) for node, whole, _ in found if whole}
    for _, whole, around in found:
        if whole:
            for node in around:
                node.aside = False
    articles = [around for _, whole, around in found if not whole and (not mains or any(id(n) in mains for n in around))]
    marked = [sum(n.aside for n in around) for around in articles]
    least = min(marked, default=0)
    for around, n in zip(articles, marked, strict=True):
        if n == least:
            for node in around:
                node.aside = False


def _has_text(node: Node) -> bool:
    """Whether any text stands in an element."""
    todo = [node]
    while todo:
        node = todo.pop()
        if any(p.strip() for p in node.parts):
            return True
        todo.extend(node.inner)
    return False


def _after_start(opened: list[str], tag: str) -> int:
    """How many of the open elements stay open when ``tag`` begins: some end by themselves then."""
    stay = len(opened)
    for ended, around in ENDED_BY.get(tag, ()):
        for i in range(stay - 1, -1, -1):
            if opened[i] in ended:
                stay = i
            elif opened[i] in around:
                break
    return stay


def _after_end(opened: list[str], tag: str) -> int:
    """How many of the open elements stay open after the end tag of ``tag``: it also ends what is open inside."""
    around = WITHIN.get(tag, FLOW)
    for i in range(len(opened) - 1, -1, -1):
        if opened[i] == tag or (tag in HEADINGS and opened[i] in HEADINGS):
            return i
        if opened[i] in around:
            break
    return len(opened)


def parse(page: str) -> Node:
    """The tree of text blocks of a page, without the parts that never hold main text."""
    root = Node("body")
    run = Node("#")
    root.inner.append(run)
    opened: list[str] = []
    # Open nodes, each with its place in ``opened`` and, if it stands within a line, the text that goes on after it.
    stack: list[tuple[Node, int, Node | None]] = [(root, -1, None)]
    found: list[tuple[Node, bool, list[Node]]] = []

    def begin(node: Node) -> None:
        nonlocal run
        stack[-1][0].inner.append(node)
        run = node

    def close(stay: int) -> None:
        nonlocal run
        del opened[stay:]
        last = None
        while stack[-1][1] >= stay:
            last = stack.pop()
        if last and last[2]:
            run = last[2]
        elif last:
            begin(Node("#"))

    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            run.parts.append(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag or tag in ("html", "head", "body"):
            continue
        if m["end"]:
            close(_after_end(opened, tag))
            continue
        close(_after_start(opened, tag))
        if tag in VOID:
            if tag == "hr":
                begin(Node("#"))
            elif tag in ("br", "img"):
                run.parts.append(" ")
            continue
        names = _names(m["more"])
        aside = any(n and MARKS.issuperset(n) for n in names) or (tag in ASIDE and not (tag == "header" and any(n.main for n, _, _ in stack)))
        if tag in CELLS:
            run.parts.append(" ")
        if aside or tag in BLOCKS:
            main = tag in ("article", "main") or any("main" in n and MARKS.isdisjoint(n) for n in names)
            node = Node(".".join([tag, *sorted({w for n in names for w in n})]), main, aside)
            before = None if tag in BLOCKS or tag in ASIDE else run
            begin(node)
            stack.append((node, len(opened), before))
            if tag in ("article", "main") or ["main"] in names:
                found.append((node, tag != "article", [n for n, _, _ in stack]))
            begin(Node("#"))
        opened.append(tag)
    run.parts.append(page[at:])
    if any(n.aside for _, _, around in found for n in around):
        _keep_main(found)
    _tidy(root)
    return root


def _tidy(root: Node) -> None:
    """Join and decode the text of each block, and drop runs without any and parts without main text."""
    todo = [root]
    while todo:
        node = todo.pop()
        kept = []
        for inner in node.inner:
            if inner.label == "#":
                inner.text = " ".join(html.unescape("".join(inner.parts)).split())
                if inner.text:
                    kept.append(inner)
            elif not inner.aside:
                kept.append(inner)
                todo.append(inner)
        node.inner = kept


def outline(tree: Node) -> list[list]:
    """A tree as a flat list in page order: label, checksum of the text, number of inner trees."""
    out, todo = [], [tree]
    while todo:
        node = todo.pop()
        out.append([node.label, zlib.crc32(node.text.encode()), len(node.inner)])
        todo.extend(reversed(node.inner))
    return out


def grown(flat: list[list]) -> list:
    """The tree of an :func:`outline` as nested lists: label, checksum, inner trees."""
    done = []
    for label, text, count in reversed(flat):
        inner = done[len(done) - count :][::-1]
        del done[len(done) - count :]
        done.append([label, text, inner])
    return done[0]


def align(page: Node, model: list) -> list[tuple[Node, list]]:
    """Simple tree matching: the pairs of the largest order-preserving match of two trees.

    Trees match if their labels are equal; their inner trees are then matched
    in order.  An equal text counts as one more, so that equal blocks meet.
    Trees may be of any depth.
    """
    if page.label != model[0]:
        return []
    pairs = [(page, model)]
    for node, other in pairs:  # grows as it is read, so that inner pairs come after outer ones
        pairs.extend((i, o) for i in node.inner if i.label != "#" for o in other[2] if o[0] == i.label)
    sizes: dict[tuple[int, int], int] = {}
    tables = {}
    for node, other in reversed(pairs):
        best = [[0] * (len(other[2]) + 1)]
        for inner in node.inner:
            text = zlib.crc32(inner.text.encode())
            above, line = best[-1], [0]
            for j, o in enumerate(other[2]):
                score = max(above[j + 1], line[j])
                if inner.label == o[0]:
                    score = max(score, above[j] + (1 + (text == o[1]) if o[0] == "#" else sizes[id(inner), id(o)]))
                line.append(score)
            best.append(line)
        sizes[id(node), id(other)] = 1 + best[-1][-1]
        tables[id(node), id(other)] = best
    matched = [(page, model)]
    for node, other in matched:
        if node.label == "#":
            continue
        best, i, j = tables[id(node), id(other)], len(node.inner), len(other[2])
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                matched.append((node.inner[i], other[2][j]))
    return matched


def texts(model: list) -> list[list]:
    """All text blocks of an outline in page order."""
    out, todo = [], [model]
    while todo:
        node = todo.pop()
        if node[0] == "#":
            out.append(node)
        todo.extend(reversed(node[2]))
    return out


def main_text(page: str, wrapper: str | None) -> str:
    """Blocks of main text, joined by empty lines; ``wrapper`` has the host's template blocks.

    If the page marks an article or main part, only that counts.
    """
    tree = parse(page)
    template = set()
    if wrapper:
        model, fixed = json.loads(wrapper)
        if fixed:
            model, same = grown(model), set(fixed)
            number = {id(n): i for i, n in enumerate(texts(model))}
            template = {id(n) for n, m in align(tree, model) if number.get(id(m)) in same and zlib.crc32(n.text.encode()) == m[1]}
    every, main, todo = [], [], [(tree, False)]
    while todo:
        node, inside = todo.pop()
        inside = inside or node.main
        if node.label == "#" and id(node) not in template:
            every.append(node.text)
            if inside:
                main.append(node.text)
        todo.extend((n, inside) for n in reversed(node.inner))
    return "\n\n".join(main or every)


def host_of(url: Column) -> Column:
    """Host name of an address, in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#:]+)", 1), F.lit("")))


def wrappers(pages: DataFrame) -> DataFrame:
    """One row per host: its typical page's outline and which text blocks of it are template.

    ``pages`` has host and html.  All pages count, equal ones once; each sends
    only the numbers of the blocks that it shares with its host's outline.
    """
    sized = pages.select("host", F.struct(F.abs(F.length("html") - TYPICAL), F.xxhash64("html")).alias("rank"))
    typical = sized.filter("rank.col1 IS NOT NULL").groupBy("host").agg(F.min("rank").alias("rank"))
    same = (F.abs(F.length("html") - TYPICAL) == F.col("rank.col1")) & (F.xxhash64("html") == F.col("rank.col2"))
    chosen = pages.join(materialize(typical), "host").filter(same).select("host", "html").dropDuplicates(["host"])
    models = materialize(add_columns(chosen, ["html"], arrow_schema(model=pa.string()), lambda h: [pa.array((json.dumps(outline(parse(p))) for p in h.to_pylist()), pa.string())]).select("host", "model"))
    schema = arrow_schema(host=pa.string(), page=pa.int64(), same=pa.list_(pa.int32()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in batches:
            same = []
            for host, page, model in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "model")), strict=True):
                if host not in known:
                    flat = json.loads(model)
                    known[host] = flat, (tree := grown(flat)), {id(n): i for i, n in enumerate(texts(tree))}
                flat, tree, number = known[host]
                parsed = parse(page)
                if outline(parsed) == flat:  # the typical page itself, or one that reads the same
                    same.append([WHOLE, *range(len(number))])
                    continue
                pairs = align(parsed, tree)
                same.append([WHOLE, *(number[id(m)] for n, m in pairs if n.label == "#" and zlib.crc32(n.text.encode()) == m[1])])
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("page"), pa.array(same, schema[2].type)], schema=schema)

    given = pages.filter("html IS NOT NULL").select("host", "html", F.xxhash64("html").alias("page"))
    # Copies under other addresses count once.
    distinct = map_batches(given.join(models, "host"), run, schema).distinct()
    sums = distinct.select("host", F.explode("same").alias("block")).groupBy("host", "block").agg(F.count(F.lit(1)).alias("same"))
    by_host = sums.groupBy("host").agg(
        F.max(F.when(F.col("block") == WHOLE, F.col("same"))).alias("pages"),
        F.collect_list(F.when(F.col("block") != WHOLE, F.struct("block", "same"))).alias("blocks"),
    )
    fixed = F.filter("blocks", lambda b: (F.col("pages") >= LEAST_PAGES) & (b["same"] >= SAME * F.col("pages")))["block"]
    # Where most blocks are the same, the pages are copies of each other rather than of a template.
    kept = F.when(F.size(fixed) * 2 <= F.size("blocks"), fixed).otherwise(F.array().cast("array<int>"))
    by_host = by_host.select("host", kept.alias("kept"))
    return models.join(by_host, "host", "left").select("host", F.concat(F.lit("["), "model", F.lit(","), F.coalesce(F.to_json("kept"), F.lit("[]")), F.lit("]")).alias("wrapper"))


def extract(pages: DataFrame, name: str = "text") -> DataFrame:
    """Add ``name``: the main text of each page's ``html``, by the wrapper of the host in its ``url``.

    Pages without html, or without main text, get an empty string.
    """
    hosted = pages.withColumn("_page_host", host_of(F.col("url")))
    learned = materialize(wrappers(hosted.select(F.col("_page_host").alias("host"), "html"))).withColumnsRenamed({"host": "_page_host", "wrapper": "_wrapper"})

    def make(pages: pa.Array, wrappers: pa.Array) -> list[pa.Array]:
        both = zip(pages.to_pylist(), wrappers.to_pylist(), strict=True)
        return [pa.array((main_text(p or "", w) for p, w in both), pa.string())]

    joined = hosted.join(learned, "_page_host", "left")
    return add_columns(joined, ["html", "_wrapper"], arrow_schema(**{name: pa.string()}), make).select(*(c for c in pages.columns if c != name), name)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    found = extract(read(spark, base, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
