"""Main text of web pages from site style trees.

The pages of a host are merged into one tree whose nodes are element paths, named by
a hash.
For each node the tree records how it looks on every page (presentation: the
elements directly below it) and what it says (content: its texts).  Menus,
notices and the like look and read the same all over a site and so have low
entropy; articles differ from page to page.  Branches of low importance are cut
from each page, and what is left is its text.

The tree cannot see everything: reader comments vary as much as articles do, and
a site with one page has nothing to compare.  So markup that names an element's
purpose (``article``, ``nav``, a ``comments`` class) corrects the tree: an article
is never cut, and what states another purpose never stays.  The tree alone
decides on the rest, since a marked article may be a teaser beside the story.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.scratch import Scratch
from eventweave.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<(?P<broken>/?[a-zA-Z][^>]*)(?:>|\Z)",
    re.S,
)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup and not text of the page; without an end tag, all that follows is theirs.
RAW = frozenset("script style textarea title iframe".split())
# Elements whose content does not show.  One without an end tag hides nothing.
HIDDEN = frozenset("noscript template svg object select".split())
# Parts of a formula with text.
SYMBOLS = frozenset("mi mn mo ms mtext".split())
# Elements within a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr "
    "math menclose merror mfrac mmultiscripts mover mpadded mphantom mprescripts mroot mrow mspace msqrt mstyle "
    "msub msubsup msup mtable mtd mtr munder munderover semantics annotation annotation-xml".split()
) | SYMBOLS
# An open paragraph or item ends where one of these starts.
CLOSES = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr", "td", "th"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "option": ("option",),
}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre section table ul".split()
)
STARTS_BLOCK = ENDS_PARAGRAPH | CLOSES.keys() - {"option"}
# Purposes that markup states: elements, and words in class, id or role.
ARTICLE = frozenset("article main".split())
SIDE = frozenset("nav footer aside form button dialog head menu option".split())
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer footer form header masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promoted promotion related replies respond share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget complementary contentinfo search".split()
)
# Words that also name layouts and parts of an article, as in "with-sidebar" or "entry-header".
DOUBTFUL = frozenset("banner footer form header menu nav search sidebar social widget".split())
COMMENT = frozenset("comment comments replies reply".split())


class Element(NamedTuple):
    """An open element."""

    tag: str
    node: int
    owner: int  # place in the stack of the closest element that is no part of a line
    stated: int
    inside: bool  # in an article
    start: int  # number of blocks before it
    parent: int
    style: str


class Block(NamedTuple):
    """A block of text with its element's node and what markup says of it."""

    node: int  # a hash of the styles from the page's root to the element
    stated: int  # 1 in an article, negative in an element of another purpose, 0 unknown
    text: str
    parent: int
    style: str


class Stack(list):
    """Open elements, with the places of each tag, so that finding one takes no search."""

    def __init__(self) -> None:
        super().__init__()
        self.places: dict[str, list[int]] = {}

    def push(self, element: Element) -> None:
        self.places.setdefault(element.tag, []).append(len(self))
        self.append(element)

    def last(self, tags) -> int:
        """Place of the innermost element with one of the tags, or 0."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def cut(self, place: int) -> None:
        """Drop the elements from ``place`` on."""
        for x in self[place:]:
            self.places[x.tag].pop()
        del self[place:]


def _purpose(tag: str, rest: str, stated: int, inside: bool) -> tuple[int, str]:
    """What the markup of an element and its ancestors states, and the element's style.

    ``inside`` tells whether an ancestor is an article.  Another purpose is -1
    if an article further down overrules it, as below a wrapper named after the
    page's layout, and -2 if not.  Ids in an article are often made from headings, so there
    only an id that is one such word counts.
    """
    style, names, words = tag, set(), set()
    if rest:
        for name, *values in ATTRIBUTE.findall(rest):
            name, value = name.lower(), "".join(values).lower()
            if name not in ("class", "id", "role"):
                continue
            names.update(value.split())
            words.update([value] if inside and name == "id" else re.split(r"[^a-z]+", value))
            if name == "class" and value:
                style = f"{tag}.{'.'.join(sorted(value.split()))}"
    if tag in ("html", "body"):
        return 0, style
    if tag == "main" or (tag == "article" and (stated >= 0 or (stated == -1 and not words & COMMENT))):
        return 1, style
    if stated == -2 or tag == "article" or (tag in SIDE and tag != "form"):
        return -2, style
    doubtful = words & DOUBTFUL
    if tag == "form" or words & SIDE_WORDS - DOUBTFUL:
        return (-2 if inside else -1), style
    if not inside and (stated < 0 or tag == "header" or names & doubtful):
        return -1, style
    return (0 if doubtful else stated), style


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded."""
    out: list[Block] = []
    stack = Stack()
    stack.push(Element("", 0, 0, 0, False, 0, 0, ""))
    text: list[str] = []
    raw, at, symbols, formulas_end = "", 0, 0, True

    def flush() -> None:
        line = " ".join("".join(text).split())
        if line:
            owner = stack[stack[-1].owner]
            out.append(Block(owner.node, owner.stated, line, owner.parent, owner.style))
        text.clear()

    def close(tags, barrier=()) -> None:
        place = stack.last(tags)
        if place and place > stack.last(barrier):
            if any(x.tag not in INLINE for x in stack[place + 1 :]):
                flush()
            stack.cut(place)

    while True:
        if raw:
            # Nothing but its own end tag closes an element like a script.
            end = re.compile(f"</{re.escape(raw)}(?=[\\s/>])", re.I).search(page, at)
            at, raw = (end.start() if end else len(page)), ""
        found = TOKEN.search(page, at)
        text.append(html.unescape(page[at : found.start() if found else len(page)]))
        if not found:
            break
        at = found.end()
        tag = (found["tag"] or found["broken"] or "").strip("/").split(None, 1)
        if not tag:
            continue
        tag = tag[0].lower()
        if tag not in INLINE:
            flush()
        if found["end"] or (found["broken"] or "").startswith("/"):
            if tag in HIDDEN:
                place = stack.last((tag,))
                del out[stack[place].start if place else len(out) :]
            close((tag,), () if tag not in INLINE else ENDS_PARAGRAPH)
            continue
        if (found["rest"] or found["broken"] or "").endswith("/") and (
            tag in ("svg", "math") or stack.last(("svg", "math"))
        ):
            continue
        if tag in RAW:
            raw = tag
            continue
        if tag in VOID:
            continue
        if tag in ("annotation", "annotation-xml"):
            # The formula once more, in another notation.
            if formulas_end:
                formula = page.find("</math", at)
                formulas_end = formula >= 0
                at = max(page.find(f"</{tag}", at, max(formula, at)), at)
        elif tag == "math":
            symbols = 0
        elif tag in SYMBOLS:
            # Kept apart, so that a half does not read as twelve.
            text.append(" " if symbols else "")
            symbols += 1
        if tag in STARTS_BLOCK:
            # An icon or a list of options has no such parts, so its end tag is missing.
            close(("svg", "select"), ("foreignobject",))
        if tag in ENDS_PARAGRAPH:
            close(("p",), ENDS_PARAGRAPH - {"p"})
        elif tag in CLOSES:
            close(CLOSES[tag], ("ul", "ol", "dl", "table", "select"))
        above = stack[-1]
        stated, style = _purpose(tag, found["rest"] or "", above.stated, above.inside)
        node, owner, parent = above.node, above.owner, above.parent
        if tag not in INLINE:
            node, owner, parent = xxhash.xxh3_64_intdigest(style, node), len(stack), node
        stack.push(Element(tag, node, owner, stated, above.inside or tag in ARTICLE, len(out), parent, style))
    flush()
    return out


def signed(node: int) -> int:
    """A node's hash as a table can store it."""
    return node - (node >> 63 << 64)


def host_of(url: str | None) -> str:
    """The host in a URL, or an empty string."""
    return re.split(r"[/?#]", (url or "").split("://", 1)[-1], maxsplit=1)[0].lower()


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page and node: digests of the page, of how the node looks and of each text in it."""

    def digest(value: str) -> int:
        return int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)

    for batch in batches:
        pages, seen = set(), []
        for url, markup in zip(batch["url"], batch["html"], strict=True):
            source = markup.as_py()
            host, page = host_of(url.as_py()), digest(source)
            if (host, page) in pages:
                continue
            pages.add((host, page))
            below: dict[int, list[str]] = {}
            said = set()
            for block in blocks(source):
                said.add((block.node, digest(block.text)))
                below.setdefault(block.parent, []).append(block.style)
            seen += [(host, page, signed(node), "content", text) for node, text in said]
            for node, styles in below.items():
                seen.append((host, page, signed(node), "presentation", digest(" ".join(dict.fromkeys(styles)))))
        if seen:
            columns = [pa.array(column) for column in zip(*seen, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["host", "page", "node", "kind", "value"])


def node_importance(pages: DataFrame) -> DataFrame:
    """``host, node, importance`` of the nodes in each site's tree.

    A text found on ``n`` of a node's ``m`` pages has entropy ``log n / log m``;
    content importance is one minus its mean.  Presentation importance is the
    entropy of the node's looks, also to base ``m``.  A node has the larger of
    both, and 1 on a single page.  Nodes without text of their own are left out:
    a branch matters as much as the texts in it.  Equal pages of a host count as
    one, since an article that is there twice is no menu.
    """
    seen = (
        pages.mapInArrow(_features, "host string, page bigint, node bigint, kind string, value bigint")
        .distinct()
        .groupBy("host", "node", "kind", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    of_kind = seen.groupBy("host", "node", "kind").agg(
        F.sum("n").alias("m"), F.sum(F.col("n") * F.log("n")).alias("repeat")
    )
    # Sum of n log n over m log m is the mean of log n / log m over pages.
    same = F.when(F.col("m") > 1, F.col("repeat") / (F.col("m") * F.log("m"))).otherwise(0.0)
    return of_kind.groupBy("host", "node").agg(
        F.max(1 - same).alias("importance"), F.bool_or(F.col("kind") == "content").alias("says")
    ).where("says").drop("says")


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, cut in zip(batch["html"], batch["cut"].to_pylist(), strict=True):
            low = frozenset(cut or ())
            left = (b for b in blocks(page.as_py()) if b.stated > 0 or (b.stated == 0 and signed(b.node) not in low))
            texts.append(" ".join(b.text for b in left))
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"]
        )


def extract_main_text(pages: DataFrame, least_importance: float = 0.3) -> DataFrame:
    """The main text of every page, from rows ``page_id, url, html``.

    White space within a block becomes one space and blocks are joined by one.
    Text in a marked article stays, and so does text without a stated purpose
    that the site tree finds important.  Null or empty html, and pages without
    text, give an empty string; pages with a null url are treated as one site.
    Repeated rows each get a row and other columns are ignored.

    Returns ``page_id, url, text, n_chars``.
    """
    scratch = Scratch(pages.sparkSession, "site-tree")
    rows = pages.select("page_id", "url", F.coalesce(pages["html"], F.lit("")).alias("html"))
    low = scratch.keep(
        node_importance(rows.select("url", "html"))
        .where(F.col("importance") < least_importance)
        .groupBy("host")
        .agg(F.collect_list("node").alias("cut"))
    )
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:.*?://)?([^/?#]*)", 1))
    return (
        rows.withColumn("host", host)
        .join(low, "host", "left")
        .select("page_id", "url", "html", "cut")
        .mapInArrow(_main_text, "page_id bigint, url string, text string")
        .withColumn("n_chars", F.char_length("text").cast("bigint"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
