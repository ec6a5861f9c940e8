"""Extracts the main text of web pages from the template that a host's pages share.

Every container element of a page (article, div, nav, ...) is a token, named by
the elements around it and their classes, and so is every block of text in its
element. A token's occurrence vector tells how often it occurs in each page of
the host. Tokens with equal vectors form an equivalence class: they come from
the same part of the template. As elements form a tree, they always nest.
Vectors are summed to a hash per token in Spark, so no host's pages are ever
gathered.

Classes of two tokens or more that nearly all pages of the host have, and at
least ``SUPPORT`` of them, are its template; what fills the rest is the pages' own.
Two kinds of template tokens take text away, whatever their names: fixed texts,
such as notices, and elements that hold hardly anything but links on the host's
pages, such as menus with changing entries. Text that only some pages share, as
near-copies of an article do, is content. So is all text of a host whose pages are
copies of one another.

Adverts and footers whose words change cannot be told from a short first paragraph
in this way. So headers, footers, sidebars, forms and comments are left out by
their tags and names too. A name or a form never hides a body, main or article, nor
an element that on its host holds the main article or most of the text. What then
is left stands in page order: all of a page's articles, or all of its text if it
has none.

The template of a host is small. Pages of hosts with many pages are spread over
tasks, each with its copy.

A missing page is empty. A missing URL counts as a host of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from functools import lru_cache
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.text import unused_names
from dimloom.llm.url_filter import split_url

# Elements that make up a layout, those that hold no text for readers, and those that end a block of text.
CONTAINERS = {"body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form", "dialog", "table", "ul", "ol", "menu"}
HIDDEN = {"head", "nav", "header", "footer", "aside", "form", "dialog", "menu", "button", "select", "svg", "object", "iframe", "template", "noscript"}
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dl", "dt", "dd", "blockquote", "pre", "hr", "tr", "td", "th", "caption", "figure", "figcaption", "address", "details", "summary"}
# Words in a class or id that name such parts, and words that may stand beside them in one name, as in "share-buttons" but not "share-price".
PART_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "nav", "navbar", "menu", "breadcrumb", "breadcrumbs", "header", "footer", "sidebar", "aside", "cookie", "cookies", "consent", "notice", "popup", "modal", "newsletter", "subscribe", "share", "social", "related", "comment", "comments", "disqus", "form", "login"}
BESIDE = {"area", "bar", "block", "body", "bottom", "box", "button", "buttons", "col", "column", "container", "content", "global", "google", "icons", "inner", "item", "items", "left", "links", "list", "main", "media", "outer", "page", "panel", "post", "posts", "primary", "right", "secondary", "section", "signup", "site", "slot", "thread", "top", "unit", "widget", "wrap", "wrapper"}

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?/][^>]*>""", re.DOTALL)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
SPACES = re.compile(r"\s+")
ARTICLE = re.compile(r"/(?:article|main)(?![^./])")

SUPPORT = 3  # pages that must share a token before it counts as template
SPREAD = 1000  # hosts with more than this part of all pages are spread over tasks


def _names(attributes: str) -> str:
    names = {n for m in NAMED.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()}
    return ".".join(sorted(names)).replace("/", "|")


def read_page(html: str | None) -> tuple[list[tuple[str, str]], Counter[str], Counter[str]]:
    """(path of the containers around it, text) of each block, how often each path is opened, and its characters in links."""
    stack, blocks, opened, links = [("", "")], [], Counter({"": 1}), Counter()  # tag and path
    html, at, text, in_link = html or "", 0, [], False

    def end_block() -> None:
        if block := SPACES.sub(" ", unescape("".join(text))).strip():
            blocks.append((stack[-1][1], block))
        text.clear()

    while match := TAG.search(html, at):
        text.append(html[at:match.start()])
        if in_link:
            links[stack[-1][1]] += len(SPACES.sub(" ", unescape(text[-1])).strip())
        at, tag = match.end(), (match[2] or "").lower()
        closing = bool(match[1])
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            text.append(" ")
        elif tag == "svg" and match[3].endswith("/"):
            continue
        if tag in BLOCKS or tag in HIDDEN:
            end_block()
        if tag in RAW and not closing:
            end = re.compile(f"</{tag}\\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag in CONTAINERS or tag in HIDDEN:
            if not closing:
                names = _names(match[3])
                stack.append((tag, f"{stack[-1][1]}/{tag}{'.' if names else ''}{names}"))
                opened[stack[-1][1]] += 1
            elif any(s[0] == tag for s in stack):
                while stack.pop()[0] != tag:
                    pass
    text.append(html[at:])
    end_block()
    return blocks, opened, links


@lru_cache(1 << 16)
def _named_parts(path: str) -> tuple[str, ...] | None:
    """The elements of a path that only their name, or being a form, tells to be for other ends; None if a tag does."""
    found, at = [], ""
    for part in path.split("/")[1:]:
        at = f"{at}/{part}"
        tag, _, names = part.partition(".")
        if tag in HIDDEN and tag != "form":
            return None
        if tag == "form" or tag not in {"body", "main", "article"} and any(map(_names_a_part, names.split("."))):
            found.append(at)
    return tuple(found)


def _names_a_part(name: str) -> bool:
    words = {w for w in re.split(r"[\-_]", name) if w and not w[0].isdigit()}
    return not words.isdisjoint(PART_NAMES) and words <= PART_NAMES | BESIDE


def _text_token(path: str, block: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{path}\n{block}") - (1 << 63)


@lru_cache(1 << 16)
def _element_tokens(path: str) -> tuple[int, ...]:
    """The tokens of all elements of a path."""
    parts = path.split("/")
    return tuple(_text_token("/".join(parts[:n]), "") for n in range(2, len(parts) + 1))


def _menus(blocks: list[tuple[str, str]], links: Counter[str]) -> set[str]:
    """Paths of the elements with text of which nine tenths or more are links; not those around or at an article."""
    sizes, linked = Counter(), Counter()
    for path, size, into in [(p, len(b), sizes) for p, b in blocks] + [(p, n, linked) for p, n in links.items()]:
        while path:
            into[path] += size
            path = path.rpartition("/")[0]
    kept = {p for p in sizes if p.rpartition("/")[2].partition(".")[0] in {"body", "main", "article"}}
    around = {p[:i] for p in kept for i, c in enumerate(p) if c == "/"}
    return {p for p, n in sizes.items() if 10 * linked[p] >= 9 * n} - kept - around


def _holders(blocks: list[tuple[str, str]], opened: Counter[str]) -> dict[str, bool]:
    """Whether each part with a telling name holds the page's main article, or else most of its text."""
    sizes, articles, total = Counter(), Counter(), 0
    for path, block in blocks:
        if (parts := _named_parts(path)) is not None:
            total += len(block)
            sizes.update(dict.fromkeys(parts, len(block)))
            if found := ARTICLE.search(path):
                end = path.find("/", found.end())
                articles[path if end < 0 else path[:end]] += len(block)
    # Articles that a page has several of are teasers or comments.
    main = max((a for a in articles if opened[a] == 1), key=articles.__getitem__, default="")
    return {p: main.startswith(f"{p}/") or 10 * n >= 7 * total for p, n in sizes.items()}


def _tokens(html: str | None) -> list[dict]:
    """Each element and text with its number of occurrences; parts with a telling name also with their path."""
    blocks, opened, links = read_page(html)
    holds, menus = _holders(blocks, opened), _menus(blocks, links)
    texts = Counter(_text_token(p, b) for p, b in blocks if _named_parts(p) is not None)
    return [{"token": t, "times": n, "fills": True, "path": None, "holds": None} for t, n in texts.items()] + [
        {"token": _text_token(p, ""), "times": n, "fills": p in menus, "path": p if p in holds else None, "holds": holds.get(p)} for p, n in opened.items()
    ]


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, shared, open, closed) of each host. ``pages`` has host, page_id and html.

    shared has the tokens of fixed texts and of menus; open and closed the paths of parts with a telling name that
    do and do not hold the main text.
    """
    tokens = F.pandas_udf(
        lambda html: pd.Series([_tokens(h) for h in html], dtype=object),
        "array<struct<token:bigint,times:int,fills:boolean,path:string,holds:boolean>>",
    )
    sizes = pages.groupBy("host").agg(F.count("*").alias("pages"))
    found = (
        pages.select("host", "page_id", F.explode(tokens("html")).alias("t")).select("host", "page_id", "t.*")
        .groupBy("host", "token").agg(
            F.sum(F.xxhash64("page_id", "times").cast("decimal(38,0)")).alias("vector"), F.count("*").alias("seen"),
            F.count_if("fills").alias("fills"), F.max("path").alias("path"), F.count_if("holds").alias("holds"),
        )
        .where((F.col("seen") >= SUPPORT) | F.col("path").isNotNull())
    )
    # At most two tokens per element and text of a page are left for each host.
    most = found.join(sizes, "host").where("2 * seen > pages")
    template = (F.col("fills") >= SUPPORT) & F.expr("5 * fills >= 4 * pages")
    classes = most.groupBy("host", "vector").agg(
        F.count("*").alias("size"), F.collect_list(F.when(template, F.col("token"))).alias("shared"),
        F.collect_list(F.when(F.expr("2 * holds > seen"), F.col("path"))).alias("open"),
        F.collect_list(F.when(F.expr("2 * holds <= seen"), F.col("path"))).alias("closed"),
    )
    shared = F.when(F.col("size") > 1, F.col("shared")).otherwise(F.array().cast("array<bigint>"))
    return classes.groupBy("host").agg(
        F.flatten(F.collect_list(shared)).alias("shared"), F.flatten(F.collect_list("open")).alias("open"), F.flatten(F.collect_list("closed")).alias("closed")
    )


def main_text(html: str | None, shared: Collection[int] = (), open_parts: Collection[str] = (), closed_parts: Collection[str] = ()) -> str:
    """Blocks of the page's articles, or of all of it, without template text and parts for other ends.

    Parts that the host's other pages do not have are judged by the page itself.
    """
    blocks, opened, _ = read_page(html)
    known = set(shared)
    holds = _holders(blocks, opened) | dict.fromkeys(closed_parts, False) | dict.fromkeys(open_parts, True)
    readable = [
        (p, b) for p, b in blocks
        if (parts := _named_parts(p)) is not None and all(holds[x] for x in parts) and known.isdisjoint(_element_tokens(p))
    ]
    readable = [(p, b) for p, b in readable if ARTICLE.search(p)] or readable
    own = [b for p, b in readable if _text_token(p, b) not in known]
    # With less than a tenth of its own, the page is a copy.
    whole = 10 * sum(map(len, own)) < sum(len(b) for _, b in readable)
    return "\n".join([b for _, b in readable] if whole else own)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``main_text`` to pages with page_id, url and html."""
    host = F.coalesce(split_url(F.col("url"))[0], F.lit(""))
    name, part, template, large, parts = unused_names(pages.columns, "_host", "_part", "_template", "_large", "_parts")
    sizes = pages.groupBy(host.alias(large)).agg(F.count("*").alias("n"))
    total = sizes.agg(F.sum("n").alias("total"))
    # Fewer than SPREAD hosts can have more than that part of all pages, so the list is small at every size.
    hot = sizes.join(F.broadcast(total), F.col("n") * SPREAD > F.col("total")).select(large, F.ceil(F.col("n") * SPREAD / F.col("total")).cast("int").alias(parts))
    found = host_templates(pages.select(host.alias("host"), "page_id", "html")).join(F.broadcast(hot), F.col("host") == F.col(large), "left")
    templates = found.select(
        F.col("host").alias(name), F.struct("shared", "open", "closed").alias(template),
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col(parts), F.lit(1)) - 1)).alias(part),
    )

    @F.pandas_udf("string")
    def extract(html: pd.Series, shared: pd.Series, open_parts: pd.Series, closed_parts: pd.Series) -> pd.Series:
        rows = zip(html, shared, open_parts, closed_parts)
        return pd.Series([main_text(h, *[x if x is not None else () for x in lists]) for h, *lists in rows], dtype=object)

    spread = pages.join(F.broadcast(hot), host == F.col(large), "left")
    own_part = F.pmod(F.xxhash64("page_id", "url"), F.coalesce(F.col(parts), F.lit(1)))
    joined = spread.join(templates, (host == F.col(name)) & (own_part == F.col(part)), "left")
    text = extract.asNondeterministic()("html", f"{template}.shared", f"{template}.open", f"{template}.closed")
    return joined.select(*[F.col(f"`{c}`") for c in pages.columns if c != "main_text"], text.alias("main_text"))
