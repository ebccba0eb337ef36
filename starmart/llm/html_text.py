"""The main text of web pages, by the template that pages of a host share.

Markup and texts that occur equally often on every page of a host form an
equivalence class: they come from the host's template.  Classes nest by the
elements that hold them; what lies between their tokens are slots.  Elements whose
names say that they are no article are left out, and so are the template's texts
and slots that hold mostly links, inside the article too.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import stage
from starmart.operators.lookup import broadcast_if_bounded

# A template text is on at least this share of a host's different pages. Fewer pages than these may be versions of one article.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.8, 5
# A slot is a menu if at least this share of its characters are links, over all pages of the host.
MENU_LINKS = 0.8

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<svg(?=[\s/])(?:[^'">]++|"[^"]*+"|'[^']*+')*+(?<=/)>
    |<(?P<raw>script|style|title|textarea|noscript|template|select|svg|iframe|object)(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^'">]++|"[^"]*+"|'[^']*+')*+)>
    |<[/!?a-z][^>]*+(?:>|\Z)
    |(?P<text>[^<]++|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What a head may hold; all else closes it, as its end tag can be omitted.
HEAD = frozenset("html head base link meta".split())
# Elements that an opening tag of the same kind or the end of their parent closes.
LOOSE = frozenset("p li dt dd tr td th option".split())
ARTICLE = frozenset(("article", "main"))
ASIDE = frozenset(("nav", "footer", "aside", "menu", "dialog", "button"))
# Elements beside the article, unless they hold it or all text of the page.
FRAMES = frozenset(("form", "header"))
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!has[_-])(?<!with[_-])(?<!no[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|dialog|footer|menu|modal|nav|navbar|navigation|newsletter"
    r"|notices?|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)


@dataclass
class Block:
    """A run of text between block-level markup, with the path of elements that hold it."""

    path: str
    aside: bool
    article: bool
    # Numbers of the elements around it whose names tell of no article, and how many of these are around its innermost article element.
    wrappers: tuple[int, ...] = ()
    outer: int = 0
    framed: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def page_blocks(page: str) -> tuple[list[Block], list[str]]:
    """The text blocks of a page in page order, and the path of each block-level element."""
    opened: list[tuple[str, Block]] = []
    place = Block("", False, False)
    now, links, blocks, paths = Block("", False, False), 0, [], []

    def begin() -> None:
        nonlocal now
        if now.parts:
            blocks.append(now)
        now = Block(place.path, place.aside, place.article, place.wrappers, place.outer, place.framed)

    for m in _TOKEN.finditer(page):
        if opened and opened[-1][0] == "head" and (m["text"] or "").strip() + (m["tag"] or "") and not m["close"] and (m["tag"] or "").lower() not in HEAD:
            place = opened.pop()[1]
            begin()
        if m["text"]:
            now.parts.append(m["text"])
            now.linked += len(m["text"]) if links else 0
            continue
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag == "br":
            now.parts.append(" ")
        elif tag == "a":
            links = 0 if m["close"] else 1
        if tag in INLINE or tag == "br":
            continue
        if m["close"]:
            if any(t == tag for t, _ in opened):
                while opened:
                    t, place = opened.pop()
                    if t == tag:
                        break
        elif tag not in VOID:
            if tag in LOOSE and opened and opened[-1][0] == tag:
                place = opened.pop()[1]
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(m["attributes"])) if m["attributes"] else ""
            opened.append((tag, place))
            begins = tag in ARTICLE or names == "main"
            article = place.article or begins
            aside = place.aside or tag in ASIDE
            framed = not begins and (place.framed or (tag in FRAMES and not (tag == "header" and article)))
            named = tag not in ("html", "body") and not begins and bool(ASIDE_NAMES.search(names))
            wrappers = (*place.wrappers, len(paths)) if named else place.wrappers
            place = Block(f"{place.path}/{tag}{'.' + names.split()[0] if names.strip() else ''}", aside, article, wrappers, len(wrappers) if begins else place.outer, framed)
            paths.append(place.path)
        begin()
        links = 0
    begin()
    return [b for b in blocks if b.text()], paths


def _token(path: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{path}\n{text}".encode("utf-8", "surrogatepass")) >> 1


def _article_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of the article, or where no element is named as such, all that may be.

    Elements whose names tell of no article are left out, but for those that hold
    the article: an article element inside them has more text than all outside, or
    there is no text outside.
    """
    blocks = [b for b in blocks if not b.aside]
    blocks = [b for b in blocks if not b.framed] or blocks
    blocks = [b for b in blocks if b.article] or blocks
    sizes: dict[tuple[int, ...], int] = defaultdict(int)
    for b in [b for b in blocks if not b.wrappers or (b.article and len(b.wrappers) == b.outer)] or blocks:
        sizes[b.wrappers] += len(b.text())
    plain = sizes.pop((), 0)
    # Of article elements in such wrappers, those in the fewest count: comments and teasers lie deeper.
    held = max(sizes, key=lambda w: (-len(w), sizes[w]), default=())
    layout = frozenset(held if sizes.get(held, 0) > plain else ())
    return [b for b in blocks if layout.issuperset(b.wrappers)]


def host_templates(pages: DataFrame) -> DataFrame:
    """host and its template: the hashes of its texts with their paths, and of the paths of its menus.

    Pages of a host with the same article count once, so that copies do not make
    an article a template.  A token's occurrences are hashed with their page and
    combined, so tokens of equal vectors have equal occurrences on all pages, and
    no list of pages is ever gathered.
    """
    mark = pa.struct([("token", pa.int64()), ("is_text", pa.bool_()), ("n", pa.int64()), ("size", pa.int64()), ("linked", pa.int64())])
    schema = "host string, article long, marks array<struct<token: long, is_text: boolean, n: long, size: long, linked: long>>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            articles, marks = [], []
            for page in batch["html"]:
                blocks, paths = page_blocks(page.as_py() or "")
                seen: dict[tuple[int, bool], list[int]] = defaultdict(lambda: [0, 0, 0])
                for path in paths:
                    seen[_token(path, ""), False][0] += 1
                for block in blocks:
                    seen[_token(block.path, block.text()), True][0] += 1
                    slot = seen[_token(block.path, ""), False]
                    slot[1] += sum(map(len, block.parts))
                    slot[2] += block.linked
                articles.append(_token("", "\n\n".join(b.text() for b in _article_blocks(blocks))))
                marks.append([(*k, *v) for k, v in seen.items()])
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(articles, pa.int64()), pa.array(marks, pa.list_(mark))], names=["host", "article", "marks"])

    different = stage(pages.select("host", "html").mapInArrow(read, schema).dropDuplicates(["host", "article"]), "page-tokens")
    hosts = different.groupBy("host").agg(F.count("*").alias("all_pages")).where(F.col("all_pages") >= TEMPLATE_PAGES)
    vector = F.bit_xor(F.xxhash64("article", "n")).alias("vector")
    tokens = different.select("host", "article", F.inline("marks")).groupBy("host", "token", "is_text").agg(F.count("*").alias("pages"), vector, F.sum("size").alias("size"), F.sum("linked").alias("linked"))
    common = stage(tokens.join(broadcast_if_bounded(stage(hosts, "hosts")), "host").where(F.col("pages") >= F.col("all_pages") * TEMPLATE_SHARE), "common-tokens")
    # A class is valid if it holds markup: a text alone with its vector is no template.
    classes = common.groupBy("host", "vector").agg(F.collect_set(F.when(F.col("is_text"), F.col("token"))).alias("texts"), F.count(F.when(~F.col("is_text"), 1)).alias("markup"))
    texts = classes.where("markup > 0").select("host", F.explode("texts").alias("token"))
    menus = common.where(~F.col("is_text") & (F.col("size") > 0) & (F.col("linked") >= F.col("size") * MENU_LINKS)).select("host", "token")
    return texts.unionByName(menus).groupBy("host").agg(F.collect_set("token").alias("template"))


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The article of a page: its blocks in page order, joined by an empty line.

    Template texts and menus go, unless nothing else is left.
    """
    blocks = [(b.path, b.text()) for b in _article_blocks(page_blocks(page or "")[0])]
    own = [(path, text) for path, text in blocks if _token(path, "") not in template and _token(path, text) not in template] if template else blocks
    return "\n\n".join(text for _, text in own or blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages`` (page_id, url, html).

    Pages without an article, or with null or empty html, have an empty text.
    Pages whose url names no host count as one host; hosts of fewer than
    ``TEMPLATE_PAGES`` different pages have no template, and names of elements alone decide.
    Repeated rows stay; an empty table gives no rows.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    templates = broadcast_if_bounded(stage(host_templates(pages), "templates"))
    known = pages.join(templates, "host", "left").select("page_id", "url", "html", "template")
    id_type = pages.schema["page_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            told = []
            for page, template in zip(batch["html"], batch["template"], strict=True):
                told.append(main_text(page.as_py(), frozenset(template.as_py() or ())))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(told, pa.string()), pa.array([len(t) for t in told], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return known.mapInArrow(read, f"page_id {id_type}, url string, text string, n_chars long")
