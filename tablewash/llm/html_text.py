"""Main text of web pages by the best-scoring stretch of words and tags.

A page is read as a sequence of words and tags.  Words score positive, tags
negative, with weights learnt from pages that label their content themselves;
words inside menus, adverts and other side matter count against.  One linear
scan finds the contiguous stretch with the highest sum, and the element that
holds this stretch gives the text.
"""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|template)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attrs>(?>[^>"']+|"[^"]*"|'[^']*'|["'])*+)>"""
    r"|(?P<text>[^<]+|<)", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
#: Blocks of text rather than containers of blocks.
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption caption td th tr tbody thead ul ol dl "
                  "table figure".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold side matter, and words in names of elements that do.
SIDE_ELEMENTS = set("head nav footer aside form button select dialog menu object svg canvas audio video".split())
SIDE_NAMES = set("ad ads advert advertisement advertising sponsor sponsored promo promotion banner nav navbar "
                 "navigation menu breadcrumb breadcrumbs sidebar footer masthead toolbar pagination pager cookie "
                 "cookies consent gdpr notice popup modal overlay newsletter subscribe subscription signup login "
                 "share sharing social related recommended recommendations comment comments disqus respond "
                 "discussion copyright contentinfo complementary search dialog alert widget skip".split())
PAGE_HEADER = {"header"}
CONTENT = {"article", "main"}
LABELLED_SAMPLE = 2000
#: Elements nested deeper are read as siblings, as browsers do.
MAX_DEPTH = 512


@dataclass
class Chunk:
    """A stretch of text: its block, score and the containers around it."""

    text: str
    block: int
    score: float
    side: bool
    heading: bool
    path: tuple
    labelled: bool
    marked: tuple  # elements around it that only their name, or being a form, marks as side matter


@dataclass
class Weights:
    """Score of a word, and of tags by name; other tags score ``tag``."""

    word: float = 1.0
    tag: float = -0.5
    tags: dict[str, float] = field(default_factory=dict)


def _is_side(name: str, attrs: str, inside_content: bool) -> bool:
    if name in SIDE_ELEMENTS or name in PAGE_HEADER and not inside_content:
        return True
    if name in ("html", "body", "main") or "=" not in attrs:
        return False
    words = {w.lower() for m in NAMES.finditer(attrs) for w in NAME_PARTS.findall(m[1] or m[2] or m[3] or "")}
    return bool(words & SIDE_NAMES) or bool(words & PAGE_HEADER) and not inside_content


def _by_name_only(name: str) -> bool:
    """Whether side matter of this kind may as well be a wrapper around the whole page."""
    return name == "form" or name not in SIDE_ELEMENTS and name not in PAGE_HEADER


def read_page(page: str, weights: Weights, wrappers: frozenset = frozenset()):
    """Yield chunks of text, and tag names with their score, in page order.

    ``wrappers`` has the numbers of elements that are not side matter, whatever their names say.
    """
    stack, block, number = [], 0, 0  # of open elements: name, id, side matter, content, marked by name only
    begun = over = False  # what follows the end of a page that has text is side matter
    for token in TOKEN.finditer(page):
        text, name = token["text"], token["name"]
        if text is not None:
            words = len(text.split())
            top = stack[-1] if stack else ("", 0, False, False, ())
            side = top[2] or over
            begun = begun or words > 0 and not side
            yield Chunk(text, block, words * (-weights.word if side else weights.word), side,
                        any(e[0] in HEADINGS for e in stack[-3:]),
                        _containers(stack), top[3], top[4])
        elif name is not None:
            name = name.lower()
            if name == "br":
                yield Chunk(" ", block, 0.0, bool(stack and stack[-1][2]), False, _containers(stack), False, ())
                continue
            if name not in INLINE:
                block += 1
            yield name, weights.tags.get(name, weights.tag), bool(stack and stack[-1][3])
            if token["end"]:
                over = over or begun and name == "html"
                if any(e[0] == name for e in stack):
                    while stack.pop()[0] != name:
                        pass
            elif name not in VOID and not token["attrs"].endswith("/"):
                if name not in INLINE:  # a paragraph, and styles left open in it, end where a new block starts
                    at = next((i for i, e in enumerate(stack) if e[0] == "p"), None)
                    if at is not None and all(e[0] in INLINE for e in stack[at + 1:]):
                        del stack[at:]
                if len(stack) == MAX_DEPTH:
                    stack.pop()
                number += 1
                side, content, marked = stack[-1][2:] if stack else (False, False, ())
                own = number not in wrappers and _is_side(name, token["attrs"], content)
                if own and _by_name_only(name):
                    marked += (number,)
                stack.append((name, number, side or own, content or name in CONTENT, marked))
        elif token["raw"] is None:
            continue


def _containers(stack: list) -> tuple:
    return tuple(e[1] for e in stack if e[0] not in TEXT_BLOCKS and e[0] not in INLINE)


def _wrappers(tokens: list) -> frozenset:
    """Elements that look like side matter but hold the page's content.

    That is the first ``article`` or ``main`` or, on pages with nothing but side
    matter, over half of all words.
    """
    texts = [t for t in tokens if isinstance(t, Chunk) and t.text.strip()]
    first = next((t for t in texts if t.labelled), None)
    if first is not None:
        return frozenset(first.marked)
    if any(not t.side for t in texts):
        return frozenset()
    held: dict[int, int] = {}
    for t in texts:
        for number in t.marked:
            held[number] = held.get(number, 0) + len(t.text.split())
    half = sum(len(t.text.split()) for t in texts) / 2
    return frozenset(number for number, words in held.items() if words > half)


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end (exclusive) of the contiguous stretch with the highest sum; empty if none is positive."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str | None, weights: Weights) -> str:
    """Blocks of the main text, joined by empty lines; empty if there is none."""
    tokens = list(read_page(page or "", weights))
    wrappers = _wrappers(tokens)
    if wrappers:
        tokens = list(read_page(page or "", weights, wrappers))
    start, end = best_stretch([t.score if isinstance(t, Chunk) else t[1] for t in tokens])
    inside = [t for t in tokens[start:end] if isinstance(t, Chunk) and t.text.strip() and not t.side]
    if not inside:
        return ""
    shared = 0
    for a, b in zip(inside[0].path, min((t.path for t in inside), key=lambda p: _common(inside[0].path, p))):
        if a != b:
            break
        shared += 1
    holder = inside[0].path[:shared]
    if len(holder) > 2:  # more than html and body hold it: all of that element is text
        chosen = [t for t in tokens if isinstance(t, Chunk) and not t.side
                  and t.path[:shared] == holder]
    else:
        while start and (not isinstance(tokens[start - 1], Chunk) or tokens[start - 1].heading
                         or not tokens[start - 1].text.strip()):
            start -= 1
        chosen = [t for t in tokens[start:end] if isinstance(t, Chunk) and not t.side]
    blocks: dict[int, list[str]] = {}
    for t in chosen:
        blocks.setdefault(t.block, []).append(t.text)
    texts = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(t for t in texts if t)


def _common(a: tuple, b: tuple) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def fit_weights(pages: DataFrame, html_col: str = "html", sample: int = LABELLED_SAMPLE) -> Weights:
    """Learn the scores from pages that mark their content as ``article`` or ``main``.

    A word scores by how much likelier it is inside the content than outside,
    a tag by how much less likely it is there than words are.  About
    ``sample`` labelled pages, drawn by hash, are read; without any, the
    default weights hold.
    """
    labelled = pages.select(pages[html_col].cast("string").alias("html")) \
        .where(F.col("html").rlike(r"(?i)<(article|main)\b"))
    n = labelled.count()
    if not n:
        return Weights()
    drawn = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < 1_000_000 * sample / n)

    def count(batches):
        seen: dict[str, list[int]] = {}
        for batch in batches:
            for page in batch.column(0).to_pylist():
                for t in read_page(page, Weights()):
                    name, times, inside = (" ", len(t.text.split()), t.labelled and not t.side) \
                        if isinstance(t, Chunk) else (t[0], 1, t[2])
                    seen.setdefault(name, [0, 0])[inside] += times
        yield pa.record_batch([pa.array(list(seen), pa.string()), pa.array([v[1] for v in seen.values()], pa.int64()),
                               pa.array([v[0] for v in seen.values()], pa.int64())], ["name", "inside", "outside"])

    counts = drawn.mapInArrow(count, "name string, inside long, outside long").groupBy("name") \
        .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()
    odds = {r.name: math.log((r.inside + 1) / (r.outside + 1)) for r in counts}
    word = min(max(odds.pop(" ", 1.0), 0.5), 5.0)
    return Weights(word, -word, {name: min(max(odd - word, -5 * word), -0.1) for name, odd in odds.items()})


def extracted_text(weights: Weights, page: Column) -> Column:
    """Main text of every page; empty for null pages and pages without any."""
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, weights) for p in pages], dtype=object)

    return F.pandas_udf(extract, "string")(page)
