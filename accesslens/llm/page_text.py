"""The main text of web pages, without what a site repeats on its pages.

Spark counts, for every host, on how many pages each element subtree occurs.
Subtrees that recur across many of them are the site's template and go, along
with elements that their tag, role, class or id names as menus, notices,
adverts, comments and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.arrays import in_slices
from accesslens.session import fresh_dir

OPENING = re.compile(r"<(?:(/?)([a-z][a-z0-9:-]*+)|[!?])", re.IGNORECASE)
#: The rest of a tag: a ">" inside quotes does not end it.
ATTRIBUTES = re.compile(r"((?:\"[^\"]*+\"|'[^']*+'|[^'\">]++)*+)>")
#: Elements whose content is no markup, or no part of the page's text.
UNREAD = {tag: re.compile(rf"</{tag}\s*+>", re.IGNORECASE) for tag in "script style title textarea noscript template iframe svg".split()}
NAMED = re.compile(r"(?<![\w-])(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img br".split())
#: Elements, roles and whole names of class or id that never hold the article's text.
DROPPED_TAGS = set("head nav footer aside menu dialog button select object audio video canvas".split())
DROPPED_ROLES = set("navigation banner contentinfo complementary search dialog alert".split())
DROPPED_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices "
    "newsletter subscribe subscription signup login popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination "
    "footer comment comments disqus replies related recommended share sharing social "
    "ad-banner ad-container ad-slot ad-unit cookie-banner cookie-bar cookie-consent cookie-notice newsletter-signup main-menu main-nav site-nav "
    "nav-menu site-footer page-footer comment-list comments-area comment-body comment-form related-articles related-posts share-buttons "
    "share-links social-links social-share".split()
)
#: Names that are dropped outside articles only.
HEADERS = {"header", "site-header"}
#: What a text is part of: nothing marked, an article inside a dropped element, the main part of the page, or an article.
UNMARKED, HIDDEN, MAIN, ARTICLE = range(4)
#: How an element is dropped: an article inside it may still count, or not.
UNLESS_ARTICLE, WHOLLY = 1, 2


def _names(attributes: str) -> tuple[set[str], set[str]]:
    """Roles (with ``itemprop``) and the names of class and id, in lower case."""
    roles, names = set(), set()
    for kind, *values in NAMED.findall(attributes):
        value = "".join(values).lower()
        if kind.lower() in ("role", "itemprop"):
            roles.update(value.split())
        else:
            names.update(value.replace("_", "-").split())
    return roles, names


#: Elements that hold one piece of text.  Inside articles they stay, even if many pages have the same.
SINGLE = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd tr td th caption pre blockquote figcaption".split())


def markup(html: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """The markup of a page in order: start, end, tag in lower case, whether it closes the element, attributes.

    Comments, declarations and elements that are not read have an empty tag.  The
    page is passed over once, however broken: where quotes do not pair up to the
    end, they no longer count, and behind the last ">" no tag is looked for.
    """
    at, paired = 0, True
    while found := OPENING.search(html, at):
        start, at = found.span()
        if html.startswith("<!--", start):
            at = html.find("-->", start + 4) + 3
            if at == 2:
                at = len(html)
            yield start, at, "", False, ""
            continue
        whole = ATTRIBUTES.match(html, at) if paired and found[2] else None
        end = whole.end() if whole else html.find(">", at) + 1
        paired &= whole is not None or not found[2]
        if not end:
            start = html.find("<!--", at)
            if start >= 0:
                yield start, len(html), "", False, ""
            return
        tag, attributes, at = (found[2] or "").lower(), html[at : end - 1], end
        if tag in UNREAD and not found[1]:
            if tag != "svg" or not attributes.endswith("/"):
                closing = UNREAD[tag].search(html, at)
                at = closing.end() if closing else len(html)
            tag = ""
        yield start, at, tag, bool(found[1]), attributes


class _Open:
    """An element that is still open: its tag, the parts of its subtree, and where its blocks begin."""

    __slots__ = ("tag", "parts", "first", "dropped", "article", "around")

    def __init__(self, tag: str, first: int, dropped: int, article: int):
        self.tag, self.parts, self.first, self.dropped, self.article = tag, [], first, dropped, article
        self.around = False  # whether an article lies inside


def read_page(html: str, template: frozenset[int] | set[int] = frozenset()) -> tuple[list[str], set[int]]:
    """The text blocks of a page, and a hash for each of its block-level subtrees.

    Subtrees whose hash is in ``template`` lose their text, unless they are or hold
    the article, or are a single heading, paragraph, list item or row inside it.  Where a page marks an article that has text, only that counts.  An
    article inside an element with a dropped name counts if there is no other,
    and beside a main part that has less text.
    """
    blocks: list[tuple[int, str]] = []
    hashes: set[int] = set()
    stack = [_Open("", 0, 0, UNMARKED)]
    still_open: Counter[str] = Counter()
    text: list[str] = []

    def flush() -> None:
        if line := " ".join(unescape("".join(text)).split()):
            blocks.append((stack[-1].article, line))
        text.clear()

    def close() -> None:
        if stack[-1].tag not in INLINE:
            flush()
        top = stack.pop()
        still_open[top.tag] -= 1
        digest = blake2b("\x00".join([top.tag, *top.parts]).encode("utf-8", "replace"), digest_size=8).digest()
        stack[-1].parts.append(digest.hex())
        stack[-1].around |= top.around or top.article > stack[-1].article
        if top.tag not in INLINE and top.tag not in ("html", "body"):
            number = int.from_bytes(digest, "little", signed=True)
            hashes.add(number)
            said = top.tag in SINGLE and top.article > UNMARKED
            if number in template and not said and not top.around and top.article <= stack[-1].article:
                del blocks[top.first :]

    def add(piece: str) -> None:
        if piece:
            stack[-1].parts.append(" ".join(piece.split()))
            if not stack[-1].dropped:
                text.append(piece)

    at = 0
    for start, end, tag, ending, attributes in markup(html):
        add(html[at:start])
        at = end
        if not tag:
            continue
        if ending:
            if still_open[tag]:
                while stack[-1].tag != tag:
                    close()
                close()
            elif tag not in INLINE:
                flush()
            continue
        if tag in ("br", "hr", "img", "input"):
            text.append(" ")
        if tag not in INLINE:
            flush()
        if tag in VOID:
            continue
        if tag == "body":
            while len(stack) > 1 and stack[-1].tag != "html":
                close()
        elif tag in ("p", "li", "tr", "td", "th", "dd", "dt", "option") and stack[-1].tag == tag:
            close()
        roles, names = _names(attributes) if "=" in attributes else (set(), set())
        top = stack[-1]
        dropped, article = top.dropped, top.article
        if tag in DROPPED_TAGS or roles & DROPPED_ROLES:
            dropped = WHOLLY
        elif tag == "form" or "form" in roles or names & DROPPED_NAMES and tag not in ("html", "body") or not article and (tag == "header" or names & HEADERS):
            dropped = max(dropped, UNLESS_ARTICLE)
        marked = ARTICLE if tag == "article" or roles & {"article", "articlebody"} else MAIN if tag == "main" or "main" in roles else UNMARKED
        if marked and dropped == UNLESS_ARTICLE:
            dropped, article = 0, HIDDEN
        elif not dropped and article != HIDDEN:
            article = max(article, marked)
        stack.append(_Open(tag, len(blocks), dropped, article))
        still_open[tag] += 1
    add(html[at:])
    while len(stack) > 1:
        close()
    flush()
    sizes = [0] * 4
    for article, line in blocks:
        sizes[article] += len(line)
    if sizes[ARTICLE] or sizes[MAIN] > sizes[HIDDEN]:
        least = MAIN
    else:
        least = HIDDEN if sizes[MAIN] else UNMARKED
    return [line for article, line in blocks if article >= least], hashes


def site_templates(pages: DataFrame, least_pages: int = 5, least_share: float = 0.2) -> DataFrame:
    """For every host the subtrees on at least ``least_pages`` and ``least_share`` of its pages.

    Pages with the same text count as one, so that copies of a page do not turn
    its article into a template.
    Returns ``host`` and ``template``, an array of hashes.  A host's array has at
    most (subtrees a page) / ``least_share`` entries, however many pages it has;
    rarer subtrees are left out before it is built.  The counts are stored once
    under the session's shared folder.
    """

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_slices(whole, 1)):
            found = [read_page(h or "") for h in batch.column(1).to_pylist()]
            contents = [blake2b("\n".join(blocks).encode("utf-8", "replace"), digest_size=16).digest() for blocks, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(contents, pa.binary()), pa.array([sorted(hashes) for _, hashes in found], pa.list_(pa.int64()))],
                ["host", "content", "subtrees"],
            )

    found = pages.select("host", "html").filter("host is not null").mapInArrow(subtrees, "host string, content binary, subtrees array<long>")
    found = found.dropDuplicates(["host", "content"])
    # A null subtree stands for the page itself.
    counts = found.select("host", F.explode(F.concat(F.array(F.lit(None).cast("long")), "subtrees")).alias("subtree")).groupBy("host", "subtree").count()
    path = fresh_dir(pages.sparkSession, "subtree-counts")
    counts.filter(F.col("subtree").isNull() | (F.col("count") >= least_pages)).write.parquet(path)
    often = pages.sparkSession.read.schema("host string, subtree long, count long").parquet(path)
    totals = often.filter("subtree is null").select("host", F.col("count").alias("pages"))
    shared = often.filter("subtree is not null").join(totals, "host").filter(F.col("count") >= least_share * F.col("pages"))
    return shared.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def extract_page_text(pages: DataFrame) -> DataFrame:
    """The main text of every page row: ``page_id``, ``url``, ``text``, ``n_chars``.

    Blocks are joined by one line feed; white space inside a block is one blank.
    Null and empty pages, and pages of menus alone, have the empty text.  Pages
    whose address names no host have no site template.  Other columns are left out.

    Templates are stored before they meet the pages.  So Spark knows their size and
    sends small ones to all tasks, and the pages of a large host stay spread.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_slices(whole, 2)):
            found = [
                "\n".join(read_page(html or "", frozenset(template or ()))[0]).encode("utf-8", "replace").decode()
                for html, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    with_host = pages.select("page_id", "url", "html", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"))
    path = fresh_dir(pages.sparkSession, "templates")
    site_templates(with_host).write.parquet(path)
    templates = pages.sparkSession.read.schema("host string, template array<long>").parquet(path)
    joined = with_host.join(templates, "host", "left").select("page_id", "url", "html", "template")
    return joined.mapInArrow(texts, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
