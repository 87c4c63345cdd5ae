"""Extract the main text of web pages.

A page becomes a tree of elements.  Gradient-boosted trees judge every element by how
dense the text below it is, the words that name it, its depth, what stands beside it
and what stands above it.  The judgements are then made consistent: of all choices in which
nothing is kept below something dropped, the one with the highest total is taken.

The model learns from pages that mark their article with an element of its own, and from a
few written pages, which say of each part whether it belongs to the article.  What the names
of elements tell is learned as well.  Every example is also shown with its sectioning
elements hidden, so that the trees learn to do without them.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlink.llm.text import text_slices
from ledgerlink.session import checkpoint_root

# As in browsers, a quote starts a string only after "=", and a tag without an end takes the rest
# of the page.  Nothing is read twice, so time follows the length of a page.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|"""
                  r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=(?:\s*+(?:"[^"]*+"|'[^']*+'))?+)*+)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""(?<![^\s"'>/=])([^\s"'>/=]++)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)""")
_TOKEN = re.compile(r"[a-z]+")
#: Elements without content, and those whose content is not markup.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe".split())
#: Elements that flow inside a line; all others start and end a block.
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img input ins kbd label mark q s samp "
                   "small span strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Attributes that name the part of the page that an element is; others hold addresses and data.
NAMING = frozenset("class id role".split())
#: Elements that hold what surrounds an article, those that hold the article, and those of both
#: kinds that only divide a page.
AROUND_TAGS = frozenset("nav footer aside form head button select menu dialog".split()) | RAW
ARTICLE_TAGS = frozenset("article main".split())
SECTION_TAGS = frozenset("nav footer aside menu dialog header article main".split())
#: An open element that a new one of the same kind closes, unless one of ``_SCOPE`` lies between.
_CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
_SCOPE = frozenset("article aside body div dl footer form header html main menu nav ol section table ul".split())


@dataclass
class Page:
    """Elements in page order, each after its parent, and pieces of text with their element."""
    parent: list[int] = field(default_factory=lambda: [-1])
    tag: list[str] = field(default_factory=lambda: ["#page"])
    #: For each element the words that name it, with their weights.
    words: list[dict[str, float]] = field(default_factory=lambda: [{}])
    #: (element, text); a piece of text None is the edge of a block.
    pieces: list[tuple[int, str | None]] = field(default_factory=list)


def naming_words(tag: str, attributes: str) -> dict[str, float]:
    """Words that name a part of the page.  The last word of a name says what the part is and
    counts in full, the others half: a "form-factor" is no form.  Headings and elements inside a
    line have none: their names tell what they speak of, and they belong to the text that they
    stand in."""
    found: dict[str, float] = {}
    if "=" not in attributes or tag in INLINE or tag in HEADINGS:
        return found
    for attribute, value in _ATTRIBUTE.findall(attributes):
        for name in value.lower().split() if attribute.lower() in NAMING else ():
            words = _TOKEN.findall(name)
            for place, word in enumerate(words, 1):
                found[word] = max(found.get(word, 0), 1.0 if place == len(words) else 0.5)
    return found


def parse_page(source: str) -> Page:
    """Read HTML as browsers do in the main: unknown ends are ignored, missing ones implied."""
    page, open_, at = Page(), [0], 0
    opened: Counter = Counter()

    def close(i: int) -> None:
        opened.subtract(page.tag[element] for element in open_[i:])
        del open_[i:]

    while at < len(source):
        m = _TAG.search(source, at)
        if m is None:
            page.pieces.append((open_[-1], source[at:]))
            break
        if m.start() > at:
            page.pieces.append((open_[-1], source[at:m.start()]))
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if tag not in INLINE:
            page.pieces.append((open_[-1], None))
        elif tag == "br":
            page.pieces.append((open_[-1], " "))
        if m[1]:
            if opened[tag] > 0:
                close(next(i for i in range(len(open_) - 1, 0, -1) if page.tag[open_[i]] == tag))
            continue
        if tag in _CLOSES_ITSELF and opened[tag] > 0:
            for i in range(len(open_) - 1, 0, -1):
                if page.tag[open_[i]] == tag:
                    close(i)
                    break
                if page.tag[open_[i]] in _SCOPE:
                    break
        page.parent.append(open_[-1])
        page.tag.append(tag)
        page.words.append(naming_words(tag, m[3]))
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.I).search(source, at)
            at = end.start() if end else len(source)
        if tag not in VOID and not m[3].endswith("/"):
            open_.append(len(page.tag) - 1)
            opened[tag] += 1
    return page


FEATURES = ("around tag", "article tag", "names", "lowest names above", "highest names above", "depth",
            "characters below", "share of page", "share in links", "characters per element", "siblings",
            "siblings alike", "place", "around above", "article above", "own characters")
LOWEST_NAMES, IN_LINKS = FEATURES.index("lowest names above"), FEATURES.index("share in links")


def in_line(page: Page) -> np.ndarray:
    """Elements inside a line: they stay or go with the block that they stand in."""
    return np.array([tag in INLINE for tag in page.tag])


def element_features(page: Page, odds: dict[str, float], sections: bool = True) -> np.ndarray:
    """One row for each element, with the columns of ``FEATURES``.  ``odds`` tells for each word
    in names how much it speaks for an article; without ``sections``, elements that only divide
    a page tell nothing."""
    n = len(page.tag)
    own, linked, block = np.zeros(n), np.zeros(n), list(range(n))
    out = np.zeros((n, len(FEATURES)))
    depth, in_link = [0] * n, [False] * n
    children: list[list[int]] = [[] for _ in range(n)]
    for i in range(1, n):
        up, tag = page.parent[i], page.tag[i]
        children[up].append(i)
        if tag in INLINE:
            block[i] = block[up]
        depth[i], in_link[i] = depth[up] + 1, in_link[up] or tag == "a"
        if sections or tag not in SECTION_TAGS:
            inside = out[up, 14] > 0
            out[i, :2] = tag in AROUND_TAGS or (tag == "header" and not inside), tag in ARTICLE_TAGS
        names = sum(odds.get(word, 0.0) * weight for word, weight in page.words[i].items())
        out[i, 2:5] = names, min(out[up, 3], names), max(out[up, 4], names)
        out[i, 13:15] = out[up, 13:15] + out[i, :2]
    for element, text in page.pieces:
        if text and page.tag[element] not in RAW:
            length = len(text.strip())
            own[block[element]] += length
            linked[block[element]] += length * in_link[element]
    below, size = own.copy(), np.ones(n)
    for i in range(n - 1, 0, -1):
        up = page.parent[i]
        below[up] += below[i]
        linked[up] += linked[i]
        size[up] += size[i]
    for group in children:
        alike = Counter(page.tag[i] for i in group)
        for place, i in enumerate(group, 1):
            out[i, 10:13] = len(group), alike[page.tag[i]] / len(group), place / len(group)
    out[:, 5], out[:, 6], out[:, 7] = depth, np.log1p(below), below / max(1.0, below[0])
    out[:, 8], out[:, 9], out[:, 15] = linked / np.maximum(1, below), below / size, np.log1p(own)
    return out


def _leading_to(page: Page, wanted: Callable[[int, str], bool]) -> np.ndarray:
    """Elements with wanted text in or below them."""
    found = np.zeros(len(page.tag), bool)
    for element, text in page.pieces:
        if text and not text.isspace() and page.tag[element] not in RAW and wanted(element, text):
            while element >= 0 and not found[element]:
                found[element] = True
                element = page.parent[element]
    return found


def known_content(page: Page, written: bool) -> tuple[np.ndarray, np.ndarray]:
    """Elements known to lead to text of the article or not to, and which of them do.

    Written pages mark the texts around the article.  Other pages are examples if an element
    marks their article: text outside it surrounds it.  Named parts inside it may be either
    and teach nothing."""
    n = len(page.tag)
    block = ~in_line(page) & _leading_to(page, lambda element, text: True)
    if written:
        return block, _leading_to(page, lambda element, text: AROUND_MARK not in text)
    inside, dropped, open_ = np.zeros(n, bool), np.zeros(n, bool), np.zeros(n, bool)
    for i in range(1, n):
        up, tag = page.parent[i], page.tag[i]
        inside[i] = inside[up] or tag in ARTICLE_TAGS
        dropped[i] = dropped[up] or tag in AROUND_TAGS or (tag == "header" and not inside[up])
        open_[i] = open_[up] or (inside[up] and bool(page.words[i]))
    return block & ~open_ & inside.any(), _leading_to(page, lambda i, text: inside[i] and not dropped[i])


#: Ends every text that surrounds the article of a written page.
AROUND_MARK = "~"
#: Names that the written pages give to what surrounds an article, to articles, and to either.
AROUND_NAMES = ("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                "disqus footer form header login masthead menu nav navbar navigation newsletter notice pagination popup "
                "promo related replies share sharing sidebar signup social sponsored subscribe tags toolbar widget").split()
ARTICLE_NAMES = "article body content entry main post story text".split()
OTHER_NAMES = "block box center col container factor group inner item left list page right row section wrapper".split()


def written_pages(count: int = 600) -> list[str]:
    """Pages written as examples, in which each part that may surround an article occurs."""
    draw = random.Random(3)
    said, beside = "This sentence belongs to the story that the page was made for. ", "Something that others wrote here. "
    link, short = '<a href="/x">More about this</a>', "<a href=/x>News</a>"

    def around(name: str | None) -> str:
        inner = draw.choice([f"<p>{beside * draw.randint(1, 12)}</p>" * draw.randint(1, 3), beside * draw.randint(1, 3),
                             f"{draw.choice([link, short])} " * draw.randint(2, 8),
                             f"<ul>{f'<li>{short}</li>' * draw.randint(2, 8)}</ul>", f"<p>{beside}{link}</p>"])
        if name is None:  # without a name, only lists of links and the owner's line are told from an article
            inner = draw.choice([f"{draw.choice([link, short])} " * draw.randint(2, 8), f"{short} | {short} | {short}",
                                 f"<ul>{f'<li>{short}</li>' * draw.randint(2, 8)}</ul>"])
            tag, names = draw.choice(["div", "div", "nav"]), ""
        else:
            tag = draw.choice(["div", "div", "section", "aside", "ul" if "<li>" in inner else "div"])
            names = f' {draw.choice(["class", "id"])}="' + draw.choice(
                [name, name, f"{draw.choice(ARTICLE_NAMES + OTHER_NAMES)}-{name}", f"{name} {draw.choice(OTHER_NAMES)}"]) + '"'
        return re.sub(r"([^<>])(?=<)", rf"\1{AROUND_MARK}", f"<{tag}{names}>{inner}</{tag}>")

    def mentions() -> str:
        names = [f"<a href=/x>{said[:draw.randint(2, 20)]}</a>" for _ in range(draw.randint(1, 5))]
        return f"<p>{', '.join(names)} {said[:draw.randint(4, 40)]}</p>"

    def story() -> str:
        part = said[:draw.randint(3, len(said) - 1)]
        text = draw.choice([
            f"<p>{part}</p>", f"<p>{part}{short} {said[:draw.randint(3, 30)]}</p>", mentions(),
            f"<p>{said * draw.randint(1, 8)}</p>", f"<p>{said}{link} and more.</p>", f"<p>{said}</p>" * draw.randint(2, 6),
            f"<p>{said}</p>{mentions()}",
            f"<ul><li>{said}</li><li>One {link} thing</li></ul>", f"<blockquote>{said}</blockquote>", "<p>Short.</p>",
            f"<h2>Next</h2><div>{said * 4}</div>", f"<table><tr><td>Name</td><td>{said}</td></tr></table>"])
        if draw.random() < 0.3:
            name = draw.choice([draw.choice(ARTICLE_NAMES), draw.choice(OTHER_NAMES),
                                f"{draw.choice(ARTICLE_NAMES)} {draw.choice(AROUND_NAMES)}-{draw.choice(OTHER_NAMES)}"])
            return f'<div class="{name}">{text}<p>{said * 2}</p></div>'
        return text

    pages = [f"<p>{said}</p>", said, f"<html><body><h1>Title</h1><p>{said * 3}</p></body></html>"]
    for i in range(count):
        tag, name = draw.choice(["article", "main", "div", "div", "section"]), draw.choice(ARTICLE_NAMES + [""] * 4)
        parts = [around(AROUND_NAMES[i % len(AROUND_NAMES)]), around(None), around(draw.choice(AROUND_NAMES))]
        inner = around(draw.choice(AROUND_NAMES)) if i % 3 == 0 else ""
        body = "".join(story() for _ in range(draw.randint(1, 7)))
        start, end = (f"<{tag} class='{name}'>", f"</{tag}>") if i % 5 else ("", "")  # or right in the page
        title = "<header><h1>Title</h1></header>" if start and tag in ARTICLE_TAGS and i % 2 else "<h1>Title</h1>"
        if i % 20 == 0:
            pages.append(body)
            continue
        top = draw.choice(["", "<header><h2>Site name~</h2></header>", "<header><p>Site name~</p></header>",
                           f"<aside>{beside}~</aside>"]).replace("~", AROUND_MARK)
        pages.append(f"<html><head><title>Title</title></head><body>{top}{''.join(parts[:i % 4])}{start}{title}{body}{inner}"
                     f"{end}{''.join(parts[i % 4:])}<footer>Site name{AROUND_MARK}</footer></body></html>")
    return pages


@dataclass
class TreeModel:
    """Boosted trees as arrays: for each tree its weight and, by node, the feature (-1 for a
    leaf), threshold, left and right node, and value.  ``odds`` tells what words in names say."""
    trees: list[tuple[float, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    odds: dict[str, float]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for weight, feature, threshold, left, right, value in self.trees:
            node = np.zeros(len(rows), np.int64)
            while (inner := feature[node] >= 0).any():
                at = node[inner]
                node[inner] = np.where(rows[inner, feature[at]] <= threshold[at], left[at], right[at])
            total += weight * value[node]
        return total


def _as_arrays(root) -> tuple[np.ndarray, ...]:
    rows: list[list[float]] = []

    def visit(node) -> int:
        i = len(rows)
        rows.append([-1, 0.0, 0, 0, node.prediction()])
        if node.subtreeDepth() > 0:
            rows[i][:2] = node.split().featureIndex(), node.split().threshold()
            rows[i][2] = visit(node.leftChild())
            rows[i][3] = visit(node.rightChild())
        return i

    visit(root)
    feature, threshold, left, right, value = (np.array(c) for c in zip(*rows))
    return feature.astype(np.int64), threshold, left.astype(np.int64), right.astype(np.int64), value


def _name_odds(examples: DataFrame, text: str, max_words: int) -> dict[str, float]:
    """How much each word in names speaks for an article: the logarithm of its odds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches, text):
            seen: Counter = Counter()
            for source, written in zip(*(rows.column(i).to_pylist() for i in range(2))):
                page = parse_page(source or "")
                known, content = known_content(page, written)
                seen.update((word, bool(content[i])) for i in np.flatnonzero(known)
                            for word, weight in page.words[i].items() if weight == 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in seen], pa.string()), pa.array([int(c) for _, c in seen], pa.int64()),
                 pa.array(list(seen.values()), pa.int64())], ["word", "content", "n"])

    counts = (examples.mapInArrow(count, "word string, content long, n long").groupBy("word")
              .agg(F.sum(F.col("content") * F.col("n")).alias("content"), F.sum("n").alias("n"))
              .where("n >= 3").orderBy(F.desc("n"), "word").limit(max_words))
    return {r["word"]: float(np.clip(np.log((r["content"] + 1) / (r["n"] - r["content"] + 1)), -3, 3))
            for r in counts.collect()}


def train_extractor(pages: DataFrame, id_col: str = "page_id", text: str = "html", max_pages: int = 400,
                    rounds: int = 20, depth: int = 5, max_words: int = 10_000) -> TreeModel:
    """Learn which elements hold content, from about ``max_pages`` pages drawn by a hash of
    their ids and from a few written ones, with their ``max_words`` most frequent names."""
    spark = pages.sparkSession
    checkpoint_root(spark)
    share = min(1.0, max_pages / max(1, pages.count()))
    drawn = pages.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(share * (1 << 30)))
    examples = (drawn.select(F.col(text).alias("source"), F.lit(False).alias("written"))
                .unionByName(spark.createDataFrame([(s, True) for s in written_pages()], "source string, written boolean"))
                .repartition(4).checkpoint())
    odds = _name_odds(examples, "source", max_words)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches, "source"):
            for source, written in zip(*(rows.column(i).to_pylist() for i in range(2))):
                page = parse_page(source or "")
                known, content = known_content(page, written)
                shown, hidden = (element_features(page, odds, sections) for sections in (True, False))
                # Without its element, plain text is told from an article only by names or links.
                told = known & (content | (hidden[:, LOWEST_NAMES] < 0) | (hidden[:, IN_LINKS] > 0.5))
                x = np.concatenate([shown[known], hidden[told]])
                y = np.concatenate([content[known], content[told]]).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(x.tolist(), pa.list_(pa.float64())), pa.array(y)], ["x", "label"])

    rows = (examples.mapInArrow(extract, "x array<double>, label double")
            .checkpoint().select(array_to_vector("x").alias("features"), "label"))
    model = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=11).fit(rows)
    return TreeModel([(w, *_as_arrays(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees)], odds)


def consistent_choice(parent: list[int], score: np.ndarray, follows: np.ndarray | None = None) -> np.ndarray:
    """The elements to keep so that their scores add up to most while the parent of every
    kept element is kept.  Elements that ``follows`` marks have no score and stay with their parent."""
    follows = np.zeros(len(parent), bool) if follows is None else follows
    gain, keep = np.where(follows, 0.0, score), np.zeros(len(parent), bool)
    for i in range(len(parent) - 1, 0, -1):
        if gain[i] > 0:
            gain[parent[i]] += gain[i]
    keep[0] = True
    for i in range(1, len(parent)):
        keep[i] = (gain[i] > 0 or follows[i]) and keep[parent[i]]
    return keep


def page_text(page: Page, keep: np.ndarray) -> str:
    """Text of the kept elements: one line for each block, white space runs as one space."""
    blocks, block = [], []
    for element, text in [*page.pieces, (0, None)]:
        if text is not None:
            if keep[element] and page.tag[element] not in RAW:
                block.append(text)
            continue
        if block:
            line = " ".join(html.unescape("".join(block)).split())
            if line:
                blocks.append(line)
            block = []
    return "\n".join(blocks)


def with_main_text(pages: DataFrame, model: TreeModel, source: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of every page.  A page that is null, empty or all surroundings has
    an empty text."""
    kept = [f for f in pages.schema.fields if f.name != text]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches, source):
            parsed = [parse_page(s or "") for s in rows.column(rows.schema.get_field_index(source)).to_pylist()]
            score = model(np.concatenate([element_features(p, model.odds) for p in parsed]))
            cut = np.cumsum([0] + [len(p.tag) for p in parsed])
            texts = [page_text(p, consistent_choice(p.parent, score[a:b], in_line(p))) for p, a, b in zip(parsed, cut, cut[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column(rows.schema.get_field_index(f.name)) for f in kept] + [pa.array(texts, pa.string())],
                [f.name for f in kept] + [text])

    return pages.mapInArrow(extract, StructType(kept + [StructField(text, StringType())]))
