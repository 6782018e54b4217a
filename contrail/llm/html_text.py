"""Main text of web pages, by wrappers inferred from the pages of the same host.

Pages of one site share templates. The containers, headings and texts of a
page form a stream; streams of pages with the same kinds of container are
aligned one after another into a wrapper. What repeats becomes a repeated group,
what only some pages have becomes optional, and texts become slots. Tasks align
the pages they see, and their wrappers are aligned in turn.

Each page is then read from the container that its wrapper has on every page and
whose slots hold the text. All text in it belongs to the article, however often
it comes again elsewhere, except in elements that are marked as menus, adverts
and the like. A page without its container is read by a wrapper of its own.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from hashlib import blake2b
from html import unescape
from itertools import accumulate, groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.rows import free_name
from contrail.session import bounded_broadcast, cut_lineage
from contrail.sources.tables import read_table

# Share of a host's text that its main container has to hold.
MAIN_SHARE = 0.8
LONGEST_GROUP = 8
# Wrappers longer than this forget what is optional. Of so many partial ones each, larger ones are made.
LONGEST_WRAPPER = 2000
MERGED_AT_ONCE = 64

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<hidden>script|style|noscript|template|svg|iframe|select|textarea)\b.*?(?:</(?P=hidden)\s*>|\Z)"
    # What is left of a head without these has no text, so a head needs no end tag.
    r"|<title\b.*?(?:</title\s*>|(?=</head\b|<body\b)|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][\w:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>"
    r"|<[!?/][^>]*+>|<[!?/a-z][^>]*+\Z",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = set("body main article section div td center".split())
HEADINGS = {"h1", "h2", "h3"}
NEVER_ASIDE = {"html", "head", "body", "h1", "h2", "h3", "h4", "h5", "h6"}
# Elements, and words in class, id or role, that mark what is not the article.
ASIDE_ONLY = set("nav footer aside button dialog menu".split())
ASIDE_TAGS = ASIDE_ONLY | {"form"}
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form masthead menu modal nav navbar navigation newsletter notice "
    "popup promo promoted related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that say nothing about what an element holds.
PLAIN_WORDS = set(
    "area bar block bottom box btn container content current fixed for global group head header holder icons inner item "
    "items left link links list lower main of outer page panel post posts primary right row secondary section site small "
    "sticky the top upper wide with wrap wrapper".split()
)
TEXT = "#text"
# Tokens with whether every page has them. A token can be a repeated group, as ``("+", tokens)``.
Wrapper = list[tuple[object, bool]]
PARTIAL = "host string, kind long, token string, wrapper string, held long, headed long, depth long"


def digest(text: str) -> int:
    """64 bits that stand for ``text``, the same in every process."""
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def names_in(attributes: str) -> str:
    """Class, id and role, with numbers as 0: they often count pages or posts."""
    return re.sub(r"\d+", "0", " ".join("".join(m) for m in NAMES.findall(attributes)).lower())


@lru_cache(100_000)
def names_aside(names: str) -> bool:
    """Whether one of an element's names marks it as something beside the
    article: ``site-footer`` does, ``search-algorithms`` names a subject."""
    for name in names.split():
        words = {w for w in re.split(r"[\W\d_]+", name) if w}
        if words & ASIDE_WORDS and words <= ASIDE_WORDS | PLAIN_WORDS:
            return True
    return False


def token_of(name: str, words: str) -> str:
    return f"{name}.{words}" if words else name


@dataclass(eq=False)
class Element:
    """Where an element stands among the tokens, and how much text comes before its start and its end."""

    name: str
    apart: bool
    start: int
    before: int
    end: int = 0
    through: int = 0


def asides(elements: list[Element], headings: list[tuple[int, list[Element]]], size: int) -> list[Element]:
    """The elements that are not the article. A form, or an element with such a
    word in its names, is part of it when it holds the page's main heading or
    most of its text, unless that heading has an article of its own elsewhere."""
    ranked = [
        (around[-1].name, sum(e.apart for e in around), place, around)
        for place, around in headings
        if 2 * around[-1].before <= size and ASIDE_ONLY.isdisjoint(e.name for e in around)
    ]
    around = min(ranked, key=lambda heading: heading[:3])[3] if ranked else []
    article = next((e for e in reversed(around) if e.name in ("article", "main")), None)

    def needed(e: Element) -> bool:
        apart = article and (e.end <= article.start or e.start >= article.end)
        return e in around or (2 * (e.through - e.before) > size and not apart)

    return [e for e in elements if e.apart and (e.name in ASIDE_ONLY or not needed(e))]


def read(html: str) -> list[tuple[str, str, bool]]:
    """``(token, value, aside)``: texts with their characters decoded, and tags
    such as ``div.main`` or ``/div``. ``aside`` says that it begins, or stands
    in, something that is not the article."""
    tokens: list[tuple[str, str]] = []
    elements: list[Element] = []
    open_tags: list[Element] = []
    headings: list[tuple[int, list[Element]]] = []
    at = size = 0
    for mark in MARKUP.finditer(html):
        if mark.start() > at:
            tokens.append((TEXT, unescape(html[at : mark.start()])))
            size += len(tokens[-1][1].strip())
        at = mark.end()
        if not mark["name"]:
            continue
        name = mark["name"].lower()
        if not mark["end"]:
            words = names_in(mark["attributes"])
            if name not in EMPTY:
                apart = name in ASIDE_TAGS or (name not in NEVER_ASIDE and names_aside(words))
                open_tags.append(Element(name, apart, len(tokens), size))
                elements.append(open_tags[-1])
                if name in HEADINGS and all(name != e.name for e in open_tags[:-1]):
                    headings.append((len(tokens), list(open_tags)))
            tokens.append((token_of(name, words), name))
        elif any(name == e.name for e in open_tags):
            while True:  # what was left open inside ends here too
                ended = open_tags.pop()
                ended.end, ended.through = len(tokens), size
                tokens.append((f"/{ended.name}", ended.name))
                if ended.name == name:
                    break
    if at < len(html):
        tokens.append((TEXT, unescape(html[at:])))
        size += len(tokens[-1][1].strip())
    for e in open_tags:
        e.end, e.through = len(tokens), size
    steps = [0] * (len(tokens) + 1)
    for e in asides(elements, headings, size):
        steps[e.start] += 1
        steps[e.end] -= 1
    return [(token, value, depth > 0) for (token, value), depth in zip(tokens, accumulate(steps))]


def fold(tokens: list) -> list:
    """``tokens`` with every run of a repeated group written once, as ``("+", group)``."""
    folded: list = []
    for token in tokens:
        folded.append(token)
        for size in range(1, min(LONGEST_GROUP, len(folded)) + 1):
            group, before = folded[-size:], folded[-2 * size : -size]
            if len(folded) > size and folded[-size - 1] == ("+", tuple(group)):
                del folded[-size:]
                break
            if group == before:
                folded[-2 * size :] = [("+", tuple(group))]
                break
    return folded


def stream(tokens: list[tuple[str, str, bool]]) -> Wrapper:
    """A page's containers, headings and texts, as a wrapper that fits this page alone."""
    seen: list[str] = []
    for token, value, _ in tokens:
        if value in CONTAINERS or value in HEADINGS:
            seen.append(token)
        elif token == TEXT and seen[-1:] != [TEXT] and not value.isspace():
            seen.append(TEXT)
    return [(token, True) for token in fold(seen)]


def align(one: Wrapper, two: Wrapper) -> Wrapper:
    """A wrapper for the pages of both: what only one of them has becomes optional."""
    merged: Wrapper = []
    for kind, a, b, c, d in SequenceMatcher(None, [t for t, _ in one], [t for t, _ in two], autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [(t, always and also) for (t, always), (_, also) in zip(one[a:b], two[c:d])]
        else:
            merged += [(t, False) for t, _ in one[a:b] + two[c:d]]
    return merged if len(merged) <= LONGEST_WRAPPER else [part for part in merged if part[1]]


def infer_wrapper(wrappers: Iterable[Wrapper]) -> Wrapper:
    """Align ``wrappers`` one after another; equal ones count once."""
    distinct = {json.dumps(w): w for w in wrappers}
    return reduce(align, [distinct[key] for key in sorted(distinct)])


def shown(wrapper: Wrapper) -> str:
    """The wrapper as an expression: ``( )+`` repeats, ``( )?`` is optional."""

    def group(token) -> str:
        return token if isinstance(token, str) else f"({' '.join(map(group, token[1]))})+"

    parts = []
    for always, some in groupby(wrapper, key=lambda part: part[1]):
        text = " ".join(group(token) for token, _ in some)
        parts.append(text if always else f"({text})?")
    return " ".join(parts)


def on_every_page(wrapper: Wrapper) -> set[str]:
    """Tokens that are neither optional nor in a repeated group."""
    return {token for token, always in wrapper if always and isinstance(token, str)}


def measure(tokens: list[tuple[str, str, bool]]) -> tuple[Counter, Counter, dict[str, int]]:
    """What a page says about its containers: the text in each (in all under
    ``TEXT``), which of them hold the first heading, and how deep each stands."""
    held, headed, depth = Counter(), Counter(), {}
    inside: list[tuple[str, str]] = []
    for token, value, aside in tokens:
        if token == TEXT:
            size = 0 if aside else len(value.strip())
            held.update(dict.fromkeys([TEXT, *(t for t, _ in inside)], size))
        elif token[0] == "/":
            if inside and inside[-1][1] == value:
                inside.pop()
        elif value in HEADINGS and not (aside or headed):
            headed.update({TEXT, *(t for t, _ in inside)})
        elif value in CONTAINERS:
            inside.append((token, value))
            if not aside:
                depth[token] = max(depth.get(token, 0), len(inside))
    return held, headed, depth


def choose(always: Iterable[str], held: dict, headed: dict, depth: dict) -> str:
    """The container among ``always`` that holds the text: an article or main
    element if there is one, otherwise the innermost with the first heading.
    Empty if there is none."""
    fitting = sorted(t for t in always if held[t] >= MAIN_SHARE * held[TEXT])
    named = [t for t in fitting if t.split(".")[0] in ("article", "main")]
    most = max((headed[t] for t in depth), default=0)
    whole = [t for t in fitting if headed[t] == most]
    return min(named, key=depth.get) if named else max(whole, key=depth.get, default="")


def main_container(pages: list[str]) -> str:
    """The container that every page has and that holds their text."""
    read_pages = [read(page) for page in pages]
    always = on_every_page(infer_wrapper(map(stream, read_pages)))
    held, headed, depth = Counter(), Counter(), {}
    for text, heading, deep in map(measure, read_pages):
        held.update(text)
        headed.update(heading)
        depth |= {t: max(n, depth.get(t, 0)) for t, n in deep.items()}
    return choose(always & depth.keys(), held, headed, depth)


def blocks(tokens: list[tuple[str, str, bool]], container: str = "") -> Iterator[str]:
    """The blocks of text inside ``container``, or in the page if it is empty."""
    block, inside = [], 0
    for token, value, aside in [*tokens, ("/", "/", False)]:
        if token == TEXT:
            if not aside and (inside or not container):
                block.append(value)
            continue
        if value == "br":
            block.append(" ")
        elif value not in INLINE:
            if text := " ".join("".join(block).split()):
                yield text
            block = []
        if inside:  # count elements of the same name, to see where the container ends
            inside += value == container.split(".")[0] and (-1 if token[0] == "/" else 1)
        elif container and token == container and not aside:
            inside = 1


def main_text(html: str, container: str) -> str:
    """Blocks of text inside ``container``, one a line; everything if it is empty."""
    tokens = read(html)
    if container and not any(token == container and not aside for token, _, aside in tokens):
        return main_text(html, main_container([html]))
    return "\n".join(blocks(tokens, container))


def structure(html: str) -> str:
    """The kinds of container in a page, which tell the templates of a host apart."""
    tags = (m for m in MARKUP.finditer(html) if m["name"] and not m["end"] and m["name"].lower() in CONTAINERS)
    return " ".join(sorted({token_of(m["name"].lower(), names_in(m["attributes"])) for m in tags}))


def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each host and structure in a task, the wrapper of its pages, and what
    they say about every container."""
    for batch in batches:
        wrappers: dict[tuple, dict[str, Wrapper]] = {}
        found: dict[tuple, list] = {}
        for host, kind, html in batch.itertuples(index=False):
            tokens = read(html)
            page = stream(tokens)
            wrappers.setdefault((host, kind), {})[json.dumps(page)] = page
            held, headed, depth = measure(tokens)
            for token in (TEXT, *depth):
                sums = found.setdefault((host, kind, token, None), [0, 0, 0])
                sums[0] += held[token]
                sums[1] += headed[token]
                sums[2] = max(sums[2], depth.get(token, 0))
        rows = [(*key, *sums) for key, sums in found.items()]
        rows += [(*key, "", json.dumps(infer_wrapper(pages.values())), 0, 0, 0) for key, pages in wrappers.items()]
        yield pd.DataFrame(rows, columns=PARTIAL.replace(",", "").split()[::2])


def parsed(wrapper: str) -> Wrapper:
    """A wrapper from its JSON text, which writes groups as lists."""
    token_from = lambda t: t if isinstance(t, str) else (t[0], tuple(map(token_from, t[1])))
    return [(token_from(token), always) for token, always in json.loads(wrapper)]


def merge(wrappers: pd.Series) -> pd.Series:
    """One wrapper from each list of partial ones."""
    return pd.Series([json.dumps(infer_wrapper(map(parsed, partial))) for partial in wrappers], dtype=object)


def container_of(wrappers: pd.Series, containers: pd.Series) -> pd.Series:
    """The container chosen by each wrapper, given a list of ``(token, held, headed, depth)``."""
    chosen = []
    for wrapper, measured in zip(wrappers, containers):
        held, headed, depth = ({row["token"]: row[k] for row in measured} for k in ("held", "headed", "depth"))
        del depth[TEXT]
        chosen.append(choose(on_every_page(parsed(wrapper)) & depth.keys(), held, headed, depth))
    return pd.Series(chosen, dtype=object)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, kind, container`` from ``host, kind, html``.

    Equal partial wrappers are kept once, and the others are aligned in groups
    first, so that no task gets those of all tasks."""
    partial = cut_lineage(pages.mapInPandas(learn, PARTIAL))
    merged = partial.where("token = ''").select("host", "kind", "wrapper").distinct()
    for group in (F.pmod(F.xxhash64("wrapper"), F.lit(MERGED_AT_ONCE)), F.lit(0)):
        merged = (
            merged.groupBy("host", "kind", group.alias("part"))
            .agg(F.collect_list("wrapper").alias("wrappers"))
            .select("host", "kind", F.pandas_udf(merge, "string")("wrappers").alias("wrapper"))
        )
    measured = (
        partial.where("token != ''")
        .groupBy("host", "kind", "token")
        .agg(F.sum("held").alias("held"), F.sum("headed").alias("headed"), F.max("depth").alias("depth"))
        .groupBy("host", "kind")
        .agg(F.collect_list(F.struct("token", "held", "headed", "depth")).alias("containers"))
    )
    container = F.pandas_udf(container_of, "string")("wrapper", "containers")
    return merged.join(measured, ["host", "kind"]).select("host", "kind", container.alias("container"))


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` (``url, html``) with a column ``text``, which replaces one of that name.

    The host is the part of the URL between the slashes; pages with a NULL or
    other URL count as one more host. A NULL or empty page has an empty text,
    repeated rows each get theirs, and an empty table stays empty."""
    pages = pages.drop("text")
    host, kind, container = (free_name(pages, n) for n in ("host", "kind", "container"))

    @F.pandas_udf("long")
    def kind_of(html: pd.Series) -> pd.Series:
        return html.map(lambda h: digest(structure(h or "")))

    hosted = pages.withColumn(
        host, F.coalesce(F.lower(F.regexp_extract("url", "//([^/?#]+)", 1)), F.lit(""))
    ).withColumn(kind, kind_of("html"))
    wrappers = infer_wrappers(hosted.where("html != ''").select(F.col(host).alias("host"), F.col(kind).alias("kind"), "html"))

    @F.pandas_udf("string")
    def text(html: pd.Series, containers: pd.Series) -> pd.Series:
        return pd.Series([main_text(h or "", c or "") for h, c in zip(html, containers)], dtype=object)

    return (
        hosted.join(bounded_broadcast(cut_lineage(wrappers.toDF(host, kind, container))), [host, kind], "left")
        .withColumn("text", text("html", container))
        .select(*[F.col(f"`{c}`") for c in pages.columns], "text")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = extract(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", F.explode(F.array("text")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
