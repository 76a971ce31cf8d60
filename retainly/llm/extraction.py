"""The main text of web pages by tag-path ratios.

Text belongs to the path of block elements from the root to it. Over all nodes
of a path, the length and the punctuation of its text tell prose from menus and
labels: both are averaged per node, smoothed over paths that are neighbours in
the page, and multiplied. A third factor is what markup declares: paths through
elements that say they are something else, such as navigation or reader comments,
keep a small share of their score. Every path over a share of the best one's score
is article text, wherever it stands. So are the headings, lists and short remarks
around such text: what shares its element, and what stands in the element that
holds all of it, save for rows of links and parts declared aside.
"""

from __future__ import annotations

import html
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.1  # of the best path's score
DECLARED = 0.005  # share of its score that a path through a part declared aside keeps
ASIDE_MARK = " <aside>"  # ends the step of such a part; no class can hold it
TOKEN = regex.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?>"[^"<]*"|'[^'<]*'|[^'"<>])*)(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)([^>]*)(?:>|\Z)""", regex.S)
NAMES = regex.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", regex.I)
# Elements whose content is never shown as text.
RAW = {"script", "style", "title", "textarea", "template", "noscript", "iframe", "svg", "annotation", "annotation-xml", "object", "video", "audio", "canvas", "select", "button"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
# Formulas are part of the sentence around them.
INLINE |= set("math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# An opening tag closes an open element of its own kind, up to the nearest holder.
SIBLINGS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "blockquote", "pre", "td", "th", "figcaption", "caption"}
LISTS = {"ul", "ol", "dl", "tr", "thead", "tbody", "table"}
PARTS = TEXT_BLOCKS | LISTS | {"section", "header", "figure"}
ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu"}
# A name says so only as a whole: "related-posts" does, "related-work" does not.
ASIDE_WORDS = r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|popup|promo|promotions?|related|replies|respond|share|sharing|sidebar|social|sponsor(?:s|ed)?|subscribe|toolbar|widget)"
BESIDE_WORDS = r"(?:area|articles?|bar|block|bottom|box|buttons?|container|content|form|global|header|icons?|info|inner|items?|left|links?|list|main|media|notices?|outer|page|policy|posts?|primary|right|secondary|section|signup|site|slot|top|unit|wrap|wrapper|\d+)"
ASIDE_NAMES = regex.compile(rf"(?<!\S)(?:{BESIDE_WORDS}[_-]+)*+{ASIDE_WORDS}(?:[_-]+(?:{ASIDE_WORDS}|{BESIDE_WORDS}))*+(?!\S)", regex.I)
# Their ids are mostly made from the words of a heading.
TITLED = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}
MARKS = regex.compile(r"[.,;:!?。，、！？；：]")

Path = tuple[str, ...]  # tags from the root on, each with its classes
Block = tuple[Path, tuple[int, ...], str, int]  # path, numbers of its elements, text, characters of it in links


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order."""
    out: list[Block] = []
    stack: list[tuple[str, str, int]] = []  # tag, tag with classes, number
    text: list[str] = []
    links = linked = at = 0

    def flush() -> None:
        nonlocal linked
        if text:
            found = " ".join("".join(text).split())
            if found:
                out.append((tuple(s[1] for s in stack), tuple(s[2] for s in stack), found, linked))
            text.clear()
        linked = 0

    def say(raw: str) -> None:
        nonlocal linked
        if raw:
            text.append(html.unescape(raw) if "&" in raw else raw)
            linked += len(text[-1]) if links else 0

    while token := TOKEN.search(page, at):
        say(page[at : token.start()])
        at = token.end()
        closes, tag, rest = token.group(1, 2, 3) if token[2] else token.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "head":  # may end unsaid, and all that belongs in it is skipped anyway
            continue
        if tag in INLINE:
            if tag == "a":
                links = max(0, links - 1) if closes else 1
        elif tag == "br":
            text.append(" ")
        elif closes:
            if any(s[0] == tag for s in stack):
                flush()
                while stack.pop()[0] != tag:
                    pass
        elif tag in RAW:
            end = regex.compile(rf"</{regex.escape(tag)}\b[^>]*(?:>|\Z)", regex.I).search(page, at)
            at = end.end() if end else len(page)
        else:
            flush()
            if stack and stack[-1][0] == "p":
                stack.pop()
            if tag in SIBLINGS:
                for depth in range(len(stack) - 1, -1, -1):
                    if stack[depth][0] in SIBLINGS[tag]:
                        break
                    if stack[depth][0] == tag or {stack[depth][0], tag} <= {"td", "th"} or {stack[depth][0], tag} == {"dt", "dd"}:
                        del stack[depth:]
                        break
            if tag not in VOID and not rest.endswith("/"):
                names = {k.lower(): "".join(v) for k, *v in NAMES.findall(rest)} if rest else {}
                # The heading of an article may stand in a header of its own.
                aside = tag in ASIDE or tag == "header" and not any(s[0] in ("article", "main") for s in stack)
                # A form right in the body may hold the whole page.
                aside = aside and not (tag == "form" and all(s[0] in ("html", "body") for s in stack))
                told = " ".join(v for k, v in names.items() if k != "id" or tag not in TITLED)
                aside = aside or tag not in ("html", "body", "article", "main") and bool(told and ASIDE_NAMES.search(told))
                stack.append((tag, f"{tag} {names.get('class', '')}".strip() + ASIDE_MARK * aside, at))
    say(page[at:])
    flush()
    return out


def declared_aside(path: Path) -> bool:
    return any(step.endswith(ASIDE_MARK) for step in path)


def path_scores(found: list[Block]) -> tuple[dict[Path, float], Path]:
    """The score per node of each path, and the path that leads when the amount
    of its text counts too."""
    sums: dict[Path, list[float]] = {}
    for path, _, text, linked in found:
        s = sums.setdefault(path, [0, 0, 0])
        s[0] += 1
        s[1] += len(text) - min(linked, len(text))
        s[2] += len(MARKS.findall(text)) if linked < len(text) / 2 else 0
    smooth = lambda v: [(v[max(i - 1, 0)] + 6 * v[i] + v[min(i + 1, len(v) - 1)]) / 8 for i in range(len(v))]
    lengths = smooth([chars / n for n, chars, _ in sums.values()])
    marks = smooth([m / n for n, _, m in sums.values()])
    scores = {p: length * (0.1 + m) * (DECLARED if declared_aside(p) else 1) for p, length, m in zip(sums, lengths, marks)}
    return scores, max(scores, key=lambda p: scores[p] * sums[p][1] ** 0.5)


def tag_of(step: str) -> str:
    return step.split(" ", 1)[0]


def around(found: list[Block]) -> tuple[int, ...]:
    """The innermost element around all these blocks, as the numbers of the
    elements from the root to it. Paragraphs, lists and tables do not count."""
    inner = []
    for path, nodes, _, _ in found:
        depth = len(path)
        while depth and tag_of(path[depth - 1]) in TEXT_BLOCKS | LISTS:
            depth -= 1
        inner.append(nodes[:depth])
    return commonprefix(inner)


def main_text(page: str) -> str:
    """The blocks of the article, one a line."""
    found = blocks(page)
    if not found:
        return ""
    scores, best = path_scores(found)
    prose = [b for b in found if scores[b[0]] >= THRESHOLD * scores[best]]
    # Elements with article text of their own, and the one that holds the article.
    holders = {around([b]) for b in prose}
    path, nodes = next(b[:2] for b in found if b[0] == best)
    holder = around(prose)
    if all(tag_of(s) in ("html", "body") for s in path[: len(holder)]):
        holder = around([b for b in found if b[0] == best])
    named = [i for i, s in enumerate(path[: len(holder)], 1) if tag_of(s) in ("article", "main")]
    holder = nodes[: named[-1]] if named else holder

    def belongs(block: Block) -> bool:
        path, nodes, text, linked = block
        if scores[path] >= THRESHOLD * scores[best]:
            return True
        if declared_aside(path):
            return False
        if nodes[: len(holder)] == holder and linked < len(text) / 2:
            return True
        for depth in range(len(path), -1, -1):
            if nodes[:depth] in holders:
                return True
            if depth and tag_of(path[depth - 1]) not in PARTS:
                break
        # A title may stand before the element that holds the article.
        title = path and holder and tag_of(path[-1]) in ("h1", "h2") and linked < len(text) / 2
        return bool(title) and nodes[:-1] == holder[: len(nodes) - 1] and nodes[-1] < holder[-1]

    return "\n".join(b[2] for b in found if belongs(b))


def with_main_text(df: DataFrame, page: str = "html", out: str = "text") -> DataFrame:
    """Adds column ``out``, the main text of the markup in ``page``.

    Character references are decoded, white space in a block becomes one space,
    and blocks are joined by line breaks. A null or empty page, and one without
    shown text, gives an empty text; text without any markup is kept whole.
    Other columns are kept; an existing column named ``out`` is replaced.
    """
    kept = df.drop(out) if out != page else df

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py() or "") for p in batch.column(page)], pa.string())
            held = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n != out]
            yield pa.RecordBatch.from_arrays([*[c for _, c in held], texts], names=[*[n for n, _ in held], out])

    return kept.mapInArrow(run, kept.drop(out).withColumn(out, F.lit("")).schema)
