"""Extraction of quote fields from captured quote pages.

One ``mapInArrow`` pass reads each page (regular markup by one regular expression, any
other by the standard library's HTML parser) and returns only text: the last-price element's text, the label/value
text pairs of the detail block and the exchange-time text. Everything after
that (white space, number parsing, label rules, time zones, choosing the last
accepted pair) is a native Spark expression, so the Python step stays a small
per-page helper and the rest runs in whole-stage code generation.

Page rules, as the collector applies them:

- last price: text of the first element whose id is ``header-instrument-price``;
- pairs: in every ``h5`` below any ``div`` with class ``head_detail_bottom``
  (document order, all blocks), the first two *direct* ``span`` children are
  label and value; an ``h5`` with fewer direct spans gives nothing;
- exchange time: text of the first direct ``div`` child of the first
  ``head_detail_bottom`` block.
"""

from __future__ import annotations

import re
import sys
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from quotelab.functions.text import collapse_ws, label_side, parse_number, parse_stripped_number
from quotelab.functions.timefmt import page_time_to_utc
from quotelab.schemas import LABEL_PAIR

PRICE_ID = "header-instrument-price"
DETAIL_CLASS = "head_detail_bottom"

# HTML elements that never have content or an end tag.
VOID_TAGS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)

EXTRACTED_FIELDS = [
    StructField("last_text", StringType()),
    StructField("pairs", ArrayType(LABEL_PAIR)),
    StructField("time_text", StringType()),
]

_ARROW_PAIRS = pa.list_(pa.struct([("label", pa.string()), ("value", pa.string())]))


_SPACE = r"[ \t\n\r\f]"
_ATTRIBUTES = (
    rf'((?:{_SPACE}++(?:(?:id|class)="[^"&<>]*+"|(?!(?:id|class)\b)[a-z][\w:-]*+(?:="[^"<>]*+")?+))*+){_SPACE}*+'
)
#: Elements whose content isn't markup.
_RAW = "script|style|textarea|title|xmp|iframe|noembed|noframes|noscript|plaintext"
#: Text and what follows it: an end tag, a start tag, a whole script or style, a comment,
#: a doctype or the end of the page. Any other "<" leaves something to mend or guess.
_PIECE = (
    rf"([^<]*+)(?:<(?:/([a-z][a-z0-9]*+){_SPACE}*+>"
    rf"|(?!(?:{_RAW})\b)([a-z][a-z0-9]*+){_ATTRIBUTES}(/?+)>"
    rf"|(script|style){_ATTRIBUTES}>((?:[^<]|<(?![/!]))*+)</\6>"
    r"|!--(?![->])(?:[^-]|-(?!-))*+-->|!doctype[^<>\[]*+>)|\Z|(<))"
)
_FLAGS = re.IGNORECASE | re.ASCII
_PIECES = re.compile(_PIECE, _FLAGS)
_ATTRIBUTE = re.compile(rf'{_SPACE}([a-z][\w:-]*+)(?:="([^"]*+)")?+', _FLAGS)


class _Element:
    __slots__ = ("tag", "is_block", "children")

    def __init__(self, tag):
        self.tag = tag
        self.is_block = False
        self.children = []

    def text(self) -> str:
        if len(self.children) == 1 and isinstance(self.children[0], str):
            return self.children[0]
        parts = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def child_tags(self, tag: str) -> list["_Element"]:
        return [c for c in self.children if not isinstance(c, str) and c.tag == tag]


class _PageTree:
    """Builds an element tree the way a lenient HTML tree builder does: void
    tags never open, an end tag closes the innermost open element of that name
    (and everything inside it), a stray end tag is ignored. Keeps the elements that
    hold quote fields, in document order."""

    def __init__(self):
        self.open = [_Element(None)]
        self.price = None
        self.blocks = []
        self.headings = []  # every h5 below a block

    def start(self, tag, attrs, closed=False):
        """Add an element; of a repeated attribute in ``attrs`` the first counts."""
        el = _Element(tag)
        self.open[-1].children.append(el)
        if attrs:
            named = dict(reversed(attrs))
            if self.price is None and named.get("id") == PRICE_ID:
                self.price = el
            if tag == "div" and DETAIL_CLASS in (named.get("class") or "").split():
                el.is_block = True
                self.blocks.append(el)
        if tag == "h5" and self.blocks and any(e.is_block for e in self.open):
            self.headings.append(el)
        if not closed and tag not in VOID_TAGS:
            self.open.append(el)

    def end(self, tag):
        if self.open[-1].tag == tag:
            self.open.pop()
            return
        for i in range(len(self.open) - 2, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def data(self, text):
        self.open[-1].children.append(text)


def _attributes(text: str) -> list[tuple[str, str]]:
    return [(name.lower(), value) for name, value in _ATTRIBUTE.findall(text)]


def _regular_tree(html: str) -> _PageTree | None:
    """The tree of a page in regular markup, several times faster than by HTMLParser; None
    for other markup."""
    pieces = _PIECES.findall(html)
    if any([piece[-1] for piece in pieces]):
        return None
    tree = _PageTree()
    for text, ended, tag, attrs, closed, raw, raw_attrs, content, _ in pieces:
        if text:
            tree.data(unescape(text) if "&" in text else text)
        if tag:
            tree.start(tag.lower(), attrs and _attributes(attrs), closed)
        elif ended:
            tree.end(ended.lower())
        elif raw:
            tree.start(raw.lower(), _attributes(raw_attrs))
            tree.data(content)
            tree.end(raw.lower())
    return tree


def _mended_tree(html: str) -> _PageTree:
    """The tree of a page in any markup."""
    tree = _PageTree()
    reader = HTMLParser(convert_charrefs=True)
    reader.handle_starttag = tree.start
    reader.handle_startendtag = lambda tag, attrs: tree.start(tag, attrs, closed=True)
    reader.handle_endtag = tree.end
    reader.handle_data = tree.data
    reader.feed(html)
    reader.close()
    return tree


def parse_page(html: str):
    """Page text -> (last_text, [(label, value), ...], time_text)."""
    tree = _regular_tree(html) or _mended_tree(html)
    pairs = []
    for heading in tree.headings:
        spans = heading.child_tags("span")
        if len(spans) >= 2:
            pairs.append({"label": spans[0].text(), "value": spans[1].text()})
    divs = tree.blocks[0].child_tags("div") if tree.blocks else []
    return tree.price and tree.price.text(), pairs, divs[0].text() if divs else None


def _extract_batches(batches):
    for batch in batches:
        htmls = batch.column("html").to_pylist()
        last, pairs, times = [], [], []
        for h in htmls:
            if h is None:
                last.append(None)
                pairs.append(None)
                times.append(None)
                continue
            lt, ps, tt = parse_page(h)
            last.append(lt)
            pairs.append(ps)
            times.append(tt)
        keep = [n for n in batch.schema.names if n != "html"]
        arrays = [batch.column(n) for n in keep]
        arrays += [pa.array(last, pa.string()), pa.array(pairs, _ARROW_PAIRS), pa.array(times, pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, names=keep + ["last_text", "pairs", "time_text"])


def page_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by the extracted texts ``last_text``, ``pairs`` and
    ``time_text``; every other column passes through unchanged.

    Select the columns you need and apply row filters *before* this step:
    Spark cannot push filters or pruning through the Python pass.

    The parser is shipped with the task (pickled by value), so executors need
    pyarrow but not this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    out_schema = StructType([f for f in pages.schema.fields if f.name != "html"] + EXTRACTED_FIELDS)
    return spread_for_parsing(pages).mapInArrow(_extract_batches, out_schema)


def spread_for_parsing(pages: DataFrame) -> DataFrame:
    """Give the parsing pass at least one task per core.

    A page table stored in a few large row groups is scanned by a few tasks,
    and the parsing pass would inherit them. When a batch input has fewer scan
    partitions than the cluster has cores, the (already filtered and
    projected) pages are hash-partitioned by ``seq`` over the cores; otherwise
    the scan partitioning is kept and nothing is shuffled."""
    if pages.isStreaming or "seq" not in pages.columns:
        return pages
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() >= cores:
        return pages
    return pages.repartition(cores, "seq")


def typed_pairs(pairs: Column) -> Column:
    """Label/value pairs with white space collapsed, the side the label names
    and the value as a strict number (NULL when not a finite decimal)."""
    texts = F.transform(  # by itself, so that each text is collapsed once
        pairs,
        lambda p: F.struct(collapse_ws(p["label"]).alias("label"), collapse_ws(p["value"]).alias("value")),
    )
    return F.transform(
        texts,
        lambda p: F.struct(
            p["label"].alias("label"),
            p["value"].alias("value"),
            label_side(p["label"]).alias("side"),
            parse_stripped_number(p["value"]).alias("num"),
        ),
    )


def last_accepted(pairs_typed: Column, side: str) -> Column:
    """The number of the last pair with a numeric value whose label names
    ``side``; NULL when there is none."""
    accepted = F.filter(pairs_typed, lambda p: (p["side"] == side) & p["num"].isNotNull())
    return F.try_element_at(accepted, F.lit(-1))["num"]


def with_quote_fields(text: DataFrame) -> DataFrame:
    """From extracted texts to typed fields: bid, ask, last, time_text
    (collapsed), exchange_ts and exchange_ts_raw (time text that did not
    parse). Drops the intermediate text columns."""
    typed = text.withColumn("_pairs", typed_pairs(F.col("pairs")))
    time_text = collapse_ws(F.col("time_text"))
    exchange = page_time_to_utc(time_text)
    return (
        typed.withColumns(
            {
                "bid": last_accepted(F.col("_pairs"), "bid"),
                "ask": last_accepted(F.col("_pairs"), "ask"),
                "last": parse_number(collapse_ws(F.col("last_text"))),
                "time_text": time_text,
                "exchange_ts": exchange,
                "exchange_ts_raw": F.when(exchange.isNull() & (time_text != ""), time_text),
            }
        )
        .drop("_pairs", "pairs", "last_text")
    )
