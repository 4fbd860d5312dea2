"""Main text of web pages by wrapper induction.

Pages of one host share a template. Each page becomes a tree of its block
elements, in which runs of equally built siblings count once. The tree that most
pages of a host have is the host's wrapper; every other tree is aligned with it
by simple tree matching, which gives each node the slot it fills. Text that most
of a host's pages repeat in a slot is template, and so are slots that hold mostly
links or that their tag or name marks as menus, notices and the like. The varying
slots that are left hold the content.

A name marks an element only if all its words do: ``cookie-banner`` is a notice,
while ``share-price`` and ``entry-header`` say nothing against the text inside.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgrid.llm.tables import prepare, saved
from shopgrid.llm.words import text_slices

#: Elements that end a block of text; all others are part of the line they stand in.
BLOCKS = frozenset("""address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header html iframe label legend li main menu nav noscript ol option p pre section
    select summary svg table tbody td template textarea tfoot th thead tr ul""".split())
#: Elements that a sibling of the same kind closes when their end tag is left out.
CLOSED_BY_SIBLING = frozenset("p li dt dd tr td th option".split())
#: Elements whose text is no content, and words in class names, ids and roles that say so.
TEMPLATE_TAGS = frozenset("aside button dialog fieldset footer form header iframe menu nav noscript option select svg template textarea".split())
TEMPLATE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer header masthead menu nav navbar navigation newsletter notice notices popup promo related share sharing
    sidebar social sponsor sponsored subscribe widget""".split())
#: Words that may stand beside those in a name without changing what it says.
NEUTRAL_WORDS = frozenset("""area bar block bottom box button buttons container content global icons inner item items left links
    list main page primary right secondary section site top user wrap wrapper""".split())
#: Deeper elements count as part of the one above them, unless they are template.
DEPTH = 60
#: Share of a host's pages that repeat a template text, and the least pages to tell by.
REPEATED, LEAST_PAGES = 0.5, 5
#: Share of a menu slot's text that is in links.
LINKED = 0.6


class _Node:
    __slots__ = ("tag", "label", "children", "shape", "size", "at")

    def __init__(self, tag: str, label: str):
        self.tag, self.label, self.children, self.shape, self.size, self.at = tag, label, [], "", 1, 0


def marks_template(tag: str, names: str) -> bool:
    """Whether a tag, or one of an element's class names, id and roles, says that its text is no content."""
    if tag in TEMPLATE_TAGS:
        return True
    for name in names.split():
        words = {word.lower() for word in re.findall(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]*", name)}
        if words & TEMPLATE_WORDS and words <= TEMPLATE_WORDS | NEUTRAL_WORDS:
            return True
    return False


class PageTree(HTMLParser):
    """The block elements of a page and the text in them, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = _Node("", "")
        # open elements: tag and node; a deep one shares the node of the element above it
        self.open, self.text, self.linked, self.link_depth, self.silent = [("", self.root)], [], 0, 0, False
        self.found: list[tuple[_Node, str, int]] = []
        self.feed(html.replace("<![", "<?["))  # HTML skips marked sections up to the next >, as it does instructions
        self.close()
        self._close_to(0)
        self._number(self.root, 0)

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((self.open[-1][1], text, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def _close_to(self, depth: int) -> None:
        """Close all elements from this depth on."""
        self._end_block()
        while len(self.open) > max(depth, 1):
            _, node = self.open.pop()
            if node is not self.open[-1][1]:
                self._fold(node)
        if depth == 0:
            self._fold(self.root)
        self.link_depth = self.link_depth if self.link_depth <= len(self.open) else 0

    @staticmethod
    def _fold(node: _Node) -> None:
        shapes, size, last = [], 1, None
        for child in node.children:
            if child.shape != last:
                last = child.shape
                shapes.append(last)
                size += child.size
        node.shape, node.size = f"{node.label}({','.join(shapes)})", size

    def _number(self, node: _Node, at: int) -> None:
        """Give each node its place in the tree; equally built neighbours share theirs."""
        node.at, following, last = at, at + 1, None
        for child in node.children:
            if last is None or child.shape != last.shape:
                self._number(child, following)
                following += child.size
            else:
                self._number(child, last.at)
            last = child

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.silent = tag in ("script", "style", "title")
        if tag == "a":
            self.link_depth = len(self.open)
        elif tag in ("br", "hr", "img", "input"):
            self.text.append(" ")
        elif tag in BLOCKS:
            above = range(len(self.open) - 1, max(0, len(self.open) - 1 - DEPTH), -1)
            if tag in CLOSED_BY_SIBLING or self.open[-1][0] == "p":
                for depth in above:
                    if self.open[depth][0] in (tag, "p"):
                        self._close_to(depth)
                        break
                    if self.open[depth][0] in ("ul", "ol", "dl", "table", "select", "div", "article", "section", "td", "th", "li"):
                        break
            self._end_block()
            marked = marks_template(tag, " ".join(v for k, v in attrs if v and k in ("class", "id", "role")))
            node = self.open[-1][1]
            if len(self.open) < DEPTH or marked and not node.label.endswith("!"):
                child = _Node(tag, tag + "!" * marked)
                node.children.append(child)
                node = child
            self.open.append((tag, node))

    def handle_endtag(self, tag: str) -> None:
        self.silent = False
        if tag == "a":
            self.link_depth = 0
        elif tag in BLOCKS:
            self._end_block()
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == tag:
                    self._close_to(depth)
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            if self.link_depth:
                self.linked += len(data.strip())


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks_type = pa.list_(pa.struct([("node", pa.int32()), ("text", pa.string()), ("linked", pa.int32())]))
    for batch in batches:
        for part in text_slices(batch, "html"):
            trees = [PageTree(html or "") for html in part.column("html").to_pylist()]
            blocks = [[{"node": node.at, "text": text, "linked": linked} for node, text, linked in tree.found] for tree in trees]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), part.column("host"), pa.array([t.root.shape for t in trees]), pa.array(blocks, blocks_type)],
                names=["page_id", "url", "host", "shape", "blocks"])


class Shape:
    """A folded tree read back from its text: labels and children of its nodes in page order."""

    def __init__(self, text: str):
        self.labels, self.children, path = [], [], []
        for label, mark in re.findall(r"([^(),]*)([(),])", text):
            if mark == "(":
                if path:
                    self.children[path[-1]].append(len(self.labels))
                path.append(len(self.labels))
                self.labels.append(label)
                self.children.append([])
            elif mark == ")":
                path.pop()

    def content(self) -> list[bool]:
        """Which nodes can hold content: those within the main element, or else the articles, and under no template element."""
        keep, within = [True] * len(self.labels), [False] * len(self.labels)
        core = self._core()
        holds_core = [False] * len(self.labels)
        for i in range(len(self.labels) - 1, -1, -1):
            holds_core[i] = i in core or any(holds_core[c] for c in self.children[i])
        for i, children in enumerate(self.children):
            keep[i] = keep[i] and (holds_core[i] or not self._marked(i, within[i]))
            within[i] = within[i] or i in core
            for c in children:
                keep[c], within[c] = keep[i], within[i]
        return [k and (w or not core) for k, w in zip(keep, within)]

    def _marked(self, i: int, within: bool) -> bool:
        return self.labels[i].endswith("!") and not (within and self.labels[i] == "header!")

    def _core(self) -> set[int]:
        for tag in ("main", "article"):
            found, hidden = set(), [False] * len(self.labels)
            for i, children in enumerate(self.children):
                if self.labels[i].rstrip("!") == tag and not hidden[i] and (tag == "main" or not self.labels[i].endswith("!")):
                    found.add(i)
                    hidden[i] = True
                hidden[i] = hidden[i] or self.labels[i] in ("aside!", "section!", "div!") and tag == "article"
                for c in children:
                    hidden[c] = hidden[i]
            if found:
                return found
        return set()


def _kinds(tree: Shape, known: dict[tuple, int]) -> tuple[list[int], list[int]]:
    """A number for each node's subtree, equal for equal ones, and its size."""
    kinds, sizes = [0] * len(tree.labels), [1] * len(tree.labels)
    for i in range(len(tree.labels) - 1, -1, -1):
        kinds[i] = known.setdefault((tree.labels[i], *(kinds[c] for c in tree.children[i])), len(known))
        sizes[i] += sum(sizes[c] for c in tree.children[i])
    return kinds, sizes


def match_trees(page: Shape, wrapper: Shape) -> list[int]:
    """The wrapper node that each page node fills, or -1, by simple tree matching.

    The match keeps labels, parents and the order of siblings, and has as many
    nodes as possible. Equal subtrees at both ends of two lists of siblings are
    matched straight away, which costs no node. What is left between them is
    aligned whole, a row of pairs at a time, and keeps about as many rows as the
    square root of the siblings; equally built subtrees are compared once.
    """
    known: dict[tuple, int] = {}
    (own_kind, size), (other_kind, _) = _kinds(page, known), _kinds(wrapper, known)
    # for two kinds of subtrees: the most nodes in common, and the matched children counted from the subtrees' first nodes
    common: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def score(i: int, j: int) -> int:
        """The most nodes that two subtrees with equal labels have in common."""
        if own_kind[i] == other_kind[j]:
            return size[i]
        kinds = own_kind[i], other_kind[j]
        if kinds not in common:
            total, pairs = align(page.children[i], wrapper.children[j])
            common[kinds] = total + 1, [(a - i, b - j) for a, b in pairs]
        return common[kinds][0]

    def align(a: list[int], b: list[int]) -> tuple[int, list[tuple[int, int]]]:
        first, last = 0, 0
        short = min(len(a), len(b))
        while first < short and own_kind[a[first]] == other_kind[b[first]]:
            first += 1
        while last < short - first and own_kind[a[-1 - last]] == other_kind[b[-1 - last]]:
            last += 1
        pairs = [*zip(a[:first], b[:first]), *zip(a[len(a) - last:], b[len(b) - last:])]
        total = sum(size[i] for i, _ in pairs)
        a, b = a[first:len(a) - last], b[first:len(b) - last]
        if not a or not b:
            return total, pairs
        _, examples, kind = np.unique([other_kind[j] for j in b], return_index=True, return_inverse=True)
        gains: dict[int, np.ndarray] = {}

        def after(row: np.ndarray, i: int) -> np.ndarray:
            """The most nodes in common with each beginning of ``b``, with one more sibling than ``row`` has."""
            if own_kind[i] not in gains:
                gains[own_kind[i]] = np.array([score(i, b[e]) if page.labels[i] == wrapper.labels[b[e]] else 0 for e in examples])
            both = np.append(0, row[:-1] + gains[own_kind[i]][kind])
            return np.maximum.accumulate(np.maximum(row, both))

        step = isqrt(len(a)) + 1
        row = np.zeros(len(b) + 1, dtype=np.int64)
        kept = [row]
        for x, i in enumerate(a, 1):
            row = after(row, i)
            if x % step == 0:
                kept.append(row)
        total += int(row[-1])
        y = len(b)
        for begin in range((len(kept) - 1) * step, -1, -step):
            rows = [kept[begin // step]]
            for i in a[begin:begin + step]:
                rows.append(after(rows[-1], i))
            x = min(step, len(a) - begin)
            while x and y:
                if rows[x][y] == rows[x - 1][y]:
                    x -= 1
                elif rows[x][y] == rows[x][y - 1]:
                    y -= 1
                else:
                    x, y = x - 1, y - 1
                    pairs.append((a[begin + x], b[y]))
        return total, pairs

    slots, pairs = [-1] * len(page.labels), [(0, 0)]
    while pairs:
        i, j = pairs.pop()
        score(i, j)
        if own_kind[i] == other_kind[j]:
            slots[i:i + size[i]] = range(j, j + size[i])
        else:
            slots[i] = j
            pairs += [(i + a, j + b) for a, b in common[own_kind[i], other_kind[j]][1]]
    return slots


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots, content = [], []
        for shape, wrapper in zip(batch.column("shape").to_pylist(), batch.column("wrapper").to_pylist()):
            page = Shape(shape)
            slots.append(list(range(len(page.labels))) if shape == wrapper else match_trees(page, Shape(wrapper)))
            content.append(page.content())
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), batch.column("shape_key"), pa.array(slots, pa.list_(pa.int32())), pa.array(content, pa.list_(pa.bool_()))],
            names=["host", "shape_key", "slots", "content"])


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars.

    ``pages`` needs page_id, url and html; other columns are not read. White
    space inside a block becomes one space, and one space joins the blocks. A
    null or empty page, or one without content, gets an empty text. Pages
    without url form one host. Repeated rows give repeated results.
    """
    spark = pages.sparkSession
    prepare(spark)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    parsed = saved(pages.select("page_id", "url", host.alias("host"), "html").mapInArrow(
        _parse, "page_id long, url string, host string, shape string, blocks array<struct<node: int, text: string, linked: int>>")
        .withColumn("shape_key", F.xxhash64("shape")), "pages")

    shapes = parsed.groupBy("host", "shape", "shape_key").count()
    wrappers = shapes.groupBy("host").agg(F.max_by("shape", F.struct("count", "shape")).alias("wrapper"))
    aligned = saved(shapes.join(wrappers, "host").select("host", "shape", "shape_key", "wrapper").mapInArrow(
        _align, "host string, shape_key long, slots array<int>, content array<boolean>"), "aligned")

    # pages whose longest block is the same are copies of one article and count once; blocks that most of a host's pages have don't tell
    sizes = parsed.groupBy("host").agg(F.count("*").alias("pages"))
    common = (parsed.select("host", F.explode(F.array_distinct(F.transform("blocks", lambda b: F.xxhash64(b.text)))).alias("value"))
              .groupBy("host", "value").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
              .join(sizes, "host").where(F.col("n") >= REPEATED * F.col("pages")).groupBy("host").agg(F.collect_set("value").alias("common")))
    telling = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("common", F.xxhash64(b.text)), F.lit(False)))
    longest = F.array_max(F.transform(telling, lambda b: F.struct(F.length(b.text), F.xxhash64(b.text)))).getField("col2")
    used = (parsed.join(saved(common, "common"), "host", "left")
            .select("host", "shape_key", "blocks", longest.alias("article")).select("host", "shape_key", "article", F.explode("blocks").alias("b")).join(aligned, ["host", "shape_key"])
            .where(F.get("content", "b.node")).select("host", "article", F.get("slots", "b.node").alias("slot"), "b.text", "b.linked"))
    value = used.groupBy("host", "slot", F.xxhash64("text").alias("value"), "article").agg(
        F.sum("linked").alias("linked"), F.sum(F.length("text")).alias("chars"))
    value = saved(value, "values")
    articles = value.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    repeated = (value.groupBy("host", "slot", "value").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
                .join(articles, "host").where(F.col("n") >= REPEATED * F.col("articles"))
                .groupBy("host").agg(F.collect_set(F.xxhash64("slot", "value")).alias("repeated")))
    menus = (value.where("slot >= 0").groupBy("host", "slot").agg(F.sum("linked").alias("linked"), F.sum("chars").alias("chars"))
             .where(F.col("linked") >= LINKED * F.col("chars")).groupBy("host").agg(F.collect_set("slot").alias("menus")))
    rules = saved(aligned.join(repeated, "host", "left").join(menus, "host", "left").select(
        "host", "shape_key", "slots", "content", F.coalesce("repeated", F.array().cast("array<long>")).alias("repeated"),
        F.coalesce("menus", F.array().cast("array<int>")).alias("menus")), "rules")

    slot = lambda b: F.get("slots", b.node)
    is_content = lambda b: (F.get("content", b.node) & ~F.array_contains("menus", slot(b))
                            & ~F.array_contains("repeated", F.xxhash64(slot(b), F.xxhash64(b.text))))
    text = F.array_join(F.transform(F.filter("blocks", is_content), lambda b: b.text), " ")
    return (parsed.join(rules, ["host", "shape_key"], "left").select("page_id", "url", F.coalesce(text, F.lit("")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
