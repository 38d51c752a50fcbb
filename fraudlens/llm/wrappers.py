"""Main text of web pages by wrappers that are inferred from each host's pages.

A wrapper is a union-free regular expression over a page's elements and text slots. Pages of one
host are aligned one after another: equal neighbours fold into a repeated group, parts that some
pages lack become optional, and differing text becomes a slot. Each slot keeps the amount of
text that it held. The wrapper tells which parts of a host's pages are furniture: by their tag, their
name, or, beside the element with most of the text, their share of links. All other text is kept.
"""

from __future__ import annotations

import html as markup
import json
import re
from collections.abc import Iterator, Set
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A comment, tag or declaration. In a tag, a quote opens a value only after an equals sign.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is not shown as text: up to the next end tag whatever stands there, or with elements inside.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style", "noscript", "textarea", "title", "iframe")}
HIDDEN = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("template", "svg")}
#: Elements that form a page's structure, and those that only separate blocks of text.
STRUCTURE = {"html", "body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form", "ul", "ol", "table", "dialog", "menu"}
BLOCKS = STRUCTURE | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dl", "dt", "dd", "tr", "td", "th", "blockquote", "pre", "figure", "figcaption", "br", "hr"}
FURNITURE = {"nav", "footer", "aside", "form", "dialog", "menu"}
FURNITURE_NAMES = (r"(?:ads?|advert\w*|banner|sponsor\w*|sidebar|menu|nav\w*|breadcrumbs?|footer|cookies?|consent|notices?|comments?|disqus"
                   r"|share|social|related|promo\w*|newsletter|subscribe|popup|modal|login|signup|search|toolbar|pagination)")
#: A name that says what an element is, and one that may only say what is inside or beside it, such as "has-sidebar".
WHOLE_NAME = re.compile(rf"(?:^|\s){FURNITURE_NAMES}(?:$|\s)", re.I)
PART_OF_NAME = re.compile(rf"(?:^|[\s_-]){FURNITURE_NAMES}(?:$|[\s_-])", re.I)
#: Share of a part's text in links from which it is a menu, and of an element's text in one part from which that part is the main one.
MENU_LINKS, MAIN_PART = 0.6, 0.8


def _events(page: str) -> Iterator[tuple[str, str, str]]:
    """Text and structural tags of a page: ("text", ..), ("open", tag, names), ("close", tag, "").

    The head needs no end tag: what it may hold is not text, and anything else belongs to the body.
    """
    at, skip = 0, ""
    while m := _TOKEN.search(page, at):
        if m.start() > at and not skip:
            yield "text", page[at:m.start()], ""
        at, tag = m.end(), (m[2] or "").lower()
        opens = tag and not m[1] and not m[3].endswith("/")
        if tag in RAW:
            if opens:  # the content may look like tags
                end = RAW[tag].search(page, at)
                at = end.start() if end else len(page)
        elif skip:
            skip = "" if m[1] and tag == skip else skip
        elif tag in HIDDEN:
            skip = tag if opens and HIDDEN[tag].search(page, at) else ""
        elif tag:
            names = " ".join(filter(None, (x for n in _NAMES.findall(m[3]) for x in n))) if not m[1] and tag in STRUCTURE else ""
            yield ("close" if m[1] else "open"), tag, names
    if at < len(page) and not skip:
        yield "text", page[at:], ""


#: Stands between the keys of a path.
PATH = "\x1f"


def _key(tag: str, names: str) -> str:
    """An element's name in a wrapper: its tag, and names without digits."""
    return f"{tag}.{re.sub('[0-9]+', '', names)}" if names else tag


# A node of a wrapper: [key, text characters, of these in links, optional, repeated, children].

def outline(page: str) -> list:
    """A page as a wrapper of its own, with repeated neighbours folded."""
    root: list = ["", 0, 0, False, False, []]
    stack, links = [root], 0
    for kind, value, names in _events(page):
        if kind == "text":
            if n := len(value.strip()):
                stack[-1][1] += n
                stack[-1][2] += n if links else 0
        elif value == "a":
            links = int(kind == "open")
        elif value in STRUCTURE and kind == "open":
            node = [_key(value, names), 0, 0, False, False, []]
            stack[-1][5].append(node)
            stack.append(node)
        elif value in STRUCTURE:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0].partition(".")[0] == value:
                    del stack[k:]
                    break
    return _folded(root)


def _folded(node: list) -> list:
    children: list = []
    for child in map(_folded, node[5]):
        if children and children[-1][0] == child[0]:
            children[-1] = [*align(children[-1], child)[:4], True, children[-1][5]]
        else:
            children.append(child)
    return [*node[:5], children]


def align(a: list, b: list) -> list:
    """The wrapper of all pages that either wrapper describes; both have the same key."""
    left, right = [c[0] for c in a[5]], [c[0] for c in b[5]]
    children: list = []
    if left == right:
        children = [align(x, y) for x, y in zip(a[5], b[5], strict=True)]
    else:
        for kind, i, j, k, n in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
            if kind == "equal":
                children += [align(x, y) for x, y in zip(a[5][i:j], b[5][k:n], strict=True)]
            else:
                children += [[*c[:3], True, *c[4:]] for c in a[5][i:j] + b[5][k:n]]
    return [a[0], a[1] + b[1], a[2] + b[2], a[3] or b[3], a[4] or b[4], children]


def _size(node: list) -> int:
    """Characters of text in a node and below it."""
    return node[1] + sum(map(_size, node[5]))


def _is_furniture(node: list, inside_text: bool, whole: int) -> bool:
    """By tag or name. An element with half of the `whole` text or more needs a name that is a word of its own."""
    tag, _, names = node[0].partition(".")
    if tag in FURNITURE or (tag == "header" and not inside_text):
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    return bool(WHOLE_NAME.search(names)) or (bool(PART_OF_NAME.search(names)) and 2 * _size(node) < whole)


def _volume(node: list, whole: int) -> tuple[int, int]:
    """Characters of text below a node and those of them in links, without furniture."""
    parts = [(node[1], node[2]), *(_volume(c, whole) for c in node[5] if not _is_furniture(c, False, whole))]
    return sum(p[0] for p in parts), sum(p[1] for p in parts)


def text_element(wrapper: list) -> list[str]:
    """Path of the element that carries most of the text of a host's pages."""
    path, node, every = [], wrapper, _size(wrapper)
    while node[0].partition(".")[0] not in ("article", "main"):
        whole = _volume(node, every)[0]
        parts = [(v[0], c) for c in node[5] if not _is_furniture(c, False, every) and (v := _volume(c, every))[1] <= MENU_LINKS * v[0]]
        size, best = max(parts, key=lambda p: p[0], default=(0, None))
        marked = [c for _, c in parts if c[0].partition(".")[0] in ("article", "main")]
        if not marked and (best is None or size < MAIN_PART * whole or best[4]):
            break
        node = marked[0] if marked else best
        path.append(node[0])
    return path


def furniture(wrapper: list) -> tuple[list[str], list[str]]:
    """Paths of a host's parts that are furniture by tag or name, and of those that are menus by their links.

    Headers and lists of links are furniture only outside articles and the element with most of the text.
    """
    element, every = text_element(wrapper), _size(wrapper)
    named: set[str] = set()
    volumes: dict[str, list[int]] = {}

    def visit(node: list, path: list[str], within: bool) -> None:
        within = within or path == element or node[0].partition(".")[0] in ("article", "main")
        for child in node[5]:
            below = [*path, child[0]]
            if _is_furniture(child, within, every):
                named.add(PATH.join(below))
                continue
            if not within and below != element[:len(below)] and child[0].partition(".")[0] not in ("article", "main"):
                sums = volumes.setdefault(PATH.join(below), [0, 0])
                sums[:] = (x + y for x, y in zip(sums, _volume(child, every), strict=True))
            visit(child, below, within)

    visit(wrapper, [], False)
    return sorted(named), sorted(p for p, (size, links) in volumes.items() if links > MENU_LINKS * size)


def main_text(page: str, named: Set[str], menus: Set[str]) -> str:
    """Blocks of a page's text outside its furniture, one per line.

    A part in `menus` is left out if it is mostly links on this page too, and other text remains.
    """
    blocks: list[str] = []
    in_menu: list[bool] = []
    # Path, furniture, and for a menu its first block and the text and linked text before it.
    stack: list[tuple[str, bool, tuple[int, int, int] | None]] = [("", False, None)]
    words: list[str] = []
    size = linked = links = 0

    def flush() -> None:
        if block := " ".join(markup.unescape("".join(words)).split()):
            blocks.append(block)
            in_menu.append(False)
        words.clear()

    def close(k: int) -> None:
        for _, _, menu in reversed(stack[k:]):
            if menu and linked - menu[2] > MENU_LINKS * (size - menu[1]):
                in_menu[menu[0]:] = [True] * (len(blocks) - menu[0])
        del stack[k:]

    for kind, value, names in _events(page):
        if kind == "text":
            if not stack[-1][1]:
                words.append(value)
                size += (n := len(value.strip()))
                linked += n * links
            continue
        if value == "a":
            links = int(kind == "open")
        if value not in BLOCKS:
            continue
        if words:
            flush()
        if value in STRUCTURE and kind == "open":
            path = f"{stack[-1][0]}{PATH}{_key(value, names)}" if len(stack) > 1 else _key(value, names)
            stack.append((path, stack[-1][1] or path in named, (len(blocks), size, linked) if path in menus else None))
        elif value in STRUCTURE:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0].rpartition(PATH)[2].partition(".")[0] == value:
                    close(k)
                    break
    flush()
    close(1)
    return "\n".join([b for b, menu in zip(blocks, in_menu, strict=True) if not menu] or blocks)


def _merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper for each host of a batch, from pages or from wrappers."""
    for frame in frames:
        found: dict[str, list] = {}
        for host, own in zip(frame["host"], frame["html"] if "html" in frame else frame["wrapper"], strict=True):
            new = outline(own or "") if "html" in frame else json.loads(own)
            found[host] = align(found[host], new) if host in found else new
        yield pd.DataFrame({"host": [*found], "wrapper": [json.dumps(w) for w in found.values()]})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """A wrapper (JSON) and the paths of furniture and menus for each host of `pages` (host, html).

    Every task first aligns its own pages, so a host adds one small row for each batch, and these
    are aligned in two steps: no group holds a host's pages.
    """
    schema = "host string, wrapper string"
    parts = pages.select("host", "html").mapInPandas(_merged, schema)
    merge = lambda frame: next(_merged(iter([frame.sort_values("wrapper")])))
    parts = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64)).alias("part")).applyInPandas(lambda f: merge(f[["host", "wrapper"]]), schema)

    def final(frame: pd.DataFrame) -> pd.DataFrame:
        out = merge(frame)
        out["named"], out["menus"] = zip(*[furniture(json.loads(w)) for w in out["wrapper"]], strict=True)
        return out

    return parts.groupBy("host").applyInPandas(final, f"{schema}, named array<string>, menus array<string>")


def host_of(url: Column) -> Column:
    """Host of a URL in lower case; empty if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def extract(pages: DataFrame) -> DataFrame:
    """`pages` (url, html) with `text`, the main text of each page, replacing a column of this name.

    Blocks are joined by newlines, with character references decoded and white space collapsed. A null
    or empty page, and one without text, gives an empty text. Pages without a host form one host; a
    host with one page is its own wrapper; repeated pages change nothing.
    """
    hosted = pages.withColumn("_host", host_of(F.col("url")))
    known = infer_wrappers(hosted.select(F.col("_host").alias("host"), "html")).select(F.col("host").alias("_of"), F.struct("named", "menus").alias("_furniture"))

    @F.pandas_udf("string")
    def text(html: pd.Series, parts: pd.DataFrame) -> pd.Series:
        return pd.Series([main_text(h or "", frozenset(named), frozenset(menus))
                          for h, named, menus in zip(html, parts["named"], parts["menus"], strict=True)], dtype=object)

    return (hosted.join(known, F.col("_host") == F.col("_of"), "left").withColumn("text", text("html", "_furniture"))
            .drop("_host", "_of", "_furniture"))
