"""Main text of web pages by a graphical model over the element tree.

Every block element is content or not.  Its own tag, names and text speak for
one or the other, and so does its parent, through a potential for each pair of
states.  Messages up and down the tree give exact marginals, both for
extracting and for the likelihood gradient in training.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.dom import Block, read_page
from feedlens.sources.tables import read_table

#: Elements that carry page furniture, and those that carry the article.
FURNITURE, ARTICLE = ("nav", "header", "footer", "aside", "form", "dialog"), ("article", "main")
_TAGS = [*FURNITURE, *ARTICLE, "section", "div", "p", "ul", "ol", "li", "table", "td", "blockquote",
         "pre", "figure", "h1", "h2", "h3", "body"]
#: Words in class, id and role that tell what an element is for.
HINTS = {
    "article": "article|articlebody|content|entry|main|post|prose|story",
    "menu": "breadcrumbs?|menu|nav|navbar|navigation|pagination|tabs|toc",
    "edge": "contentinfo|copyright|footer|header|masthead|topbar",
    "aside": "aside|complementary|recommended|related|rail|sidebar|widget",
    "advert": "ad|ads|advert|advertisement|banner|promo|sponsor|sponsored",
    "notice": "alert|consent|cookie|cookies|gdpr|modal|newsletter|notice|paywall|popup|subscribe",
    "comments": "comment|comments|discussion|disqus|replies|reply|respond",
    "form": "form|login|search|signup|share|social",
}
_HINTS = [re.compile(rf"(?<![a-z])(?:{words})(?![a-z])") for words in HINTS.values()]
_N = len(_TAGS) + len(HINTS) + 5
_HINT_AT = len(_TAGS)
#: Weights and pair potentials learned from pages that mark their article,
#: for tables where no page does; in the order of ``features``.
_LEARNED = ([-0.1749, 0.0, -1.0768, -2.8404, 0.0, 0.0, 4.0197, 0.0, -1.2217, -0.4263, 0.6445, -0.1401,
             0.0, -1.3468, 0.0, 0.0, 0.0, 0.0, 0.0, 3.7523, 4.0231, -1.46, -0.8583, 5.8012,
             -0.068, -0.7557, -6.6333, -6.5608, -6.4729, -6.4138, 0.0, -2.4316, 1.6652, 0.5276, -1.3468, -0.0861],
            [[1.3452, -2.5407], [-1.1462, 2.7939]])


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block: tag, name hints, amount and kind of its own text."""
    x = np.zeros((len(blocks), _N), np.float32)
    for row, b in zip(x, blocks):
        if b.tag in _TAGS:
            row[_TAGS.index(b.tag)] = 1
        if b.names:
            for k, hint in enumerate(_HINTS, _HINT_AT):
                row[k] = hint.search(b.names) is not None
        if b.chars:
            row[-4:] = (1, min(np.log2(b.chars) / 8, 1.5), b.link_chars / b.chars,
                        min(b.stops * 40 / b.chars, 1))
    x[:, -5] = 1
    return x


def _join(a: np.ndarray) -> np.ndarray:
    """log(exp(a[..., 0]) + exp(a[..., 1]))"""
    return np.logaddexp(a[..., 0], a[..., 1])


def tree_marginals(unary: np.ndarray, pair: np.ndarray, parent: np.ndarray,
                   depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum-product over a forest.

    ``unary[i, s]`` and ``pair[s_parent, s_child]`` are log potentials.
    Returns the chance of state 1 for each node, and the joint chances
    ``[i, s_parent, s_child]`` of each node with its parent (0 for roots).
    """
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    below, up = unary.astype(float), np.zeros((len(unary), 2))
    for nodes in levels[:0:-1]:
        up[nodes] = _join(below[nodes, None, :] + pair)
        np.add.at(below, parent[nodes], up[nodes])
    full, joint = below.copy(), np.zeros((len(unary), 2, 2))
    for nodes in levels[1:]:
        rest = (full[parent[nodes]] - up[nodes])[:, :, None] + pair
        full[nodes] += _join(rest.transpose(0, 2, 1))
        both = rest + below[nodes, None, :]
        both -= _join(_join(both))[:, None, None]
        joint[nodes] = np.exp(both)
    return 1 / (1 + np.exp(np.clip(full[:, 0] - full[:, 1], -700, 700))), joint


class TextModel:
    def __init__(self, weights: np.ndarray, pair: np.ndarray):
        self.weights, self.pair = weights, pair

    def chances(self, x: np.ndarray, parent: np.ndarray, depth: np.ndarray):
        unary = np.stack([np.zeros(len(x)), x @ self.weights], 1)
        return tree_marginals(unary, self.pair, parent, depth)

    def extract(self, pages: list[str | None]) -> list[str]:
        """Main text of each page: the runs of its content blocks."""
        trees = [read_page(html or "") for html in pages]
        x, parent, depth, roots = _forest([blocks for blocks, _ in trees])
        content = self.chances(x, parent, depth)[0] >= 0.5
        return [" ".join(text for block, text in runs if content[root + block])
                for root, (_, runs) in zip(roots, trees)]


def _forest(trees: list[list[Block]]):
    sizes = [len(t) for t in trees]
    roots = np.cumsum([0, *sizes[:-1]])
    blocks = [b for t in trees for b in t]
    parent = np.array([b.parent for b in blocks]) + np.repeat(roots, sizes)
    return features(blocks), parent, np.array([b.depth for b in blocks]), roots


def landmark_labels(blocks: list[Block]) -> list[int] | None:
    """Label a page that marks its article: blocks inside it are content, but
    for furniture within.  None when it has no such mark."""
    labels = []
    for b in blocks:
        furniture = b.tag in FURNITURE or any(h.search(b.names) for h in _HINTS[1:])
        inside = b.parent >= 0 and labels[b.parent] != 0
        labels.append(int(not furniture and (b.tag in ARTICLE or inside)) if b.parent >= 0 else 0)
    return labels if any(labels) else None


#: Names that the same element has in other layouts; "" is an element without one.
_RENAMED = {"nav": ["menu", "navbar", "breadcrumb"], "header": ["header", "masthead"],
            "footer": ["footer", "copyright"], "aside": ["sidebar", "related"], "form": ["search"],
            "dialog": ["popup"], "article": ["content", "post", "story", "", ""], "main": ["main", ""]}


def _varied(trees: list[list[Block]], labels: list[list[int]], rng: np.random.Generator):
    """The pages in other layouts: landmarks become plain elements with or
    without a telling name, and text-rich furniture (comments, notices, side
    columns) is added from another page's paragraphs, inside the article or
    beside it."""
    for tree, own in zip(trees, labels):
        copy = [Block(b.tag, b.names, b.parent, b.depth) for b in tree]
        for new, b in zip(copy, tree):
            new.chars, new.link_chars, new.stops = b.chars, b.link_chars, b.stops
            if b.tag in _RENAMED and rng.random() < 0.8:
                new.tag, new.names = str(rng.choice(["div", "div", "section"])), str(rng.choice(_RENAMED[b.tag]))
            elif b.tag == "h1":
                new.tag = str(rng.choice(["h1", "h2", "h3"]))
        marks = [i for i, y in enumerate(own) if y and not own[tree[i].parent]]
        for name in rng.choice(["comments", "notice", "sidebar", "advert"], 2, replace=False):
            host = marks[0] if rng.random() < 0.5 else tree[marks[0]].parent
            copy.append(Block(str(rng.choice(["div", "section", "aside"])), str(name), host,
                              copy[host].depth + 1))
            box = len(copy) - 1
            other = trees[rng.integers(len(trees))]
            for b in [b for b in other if b.tag in ("h1", "p") and b.chars][:rng.integers(1, 6)]:
                copy.append(Block("h3" if b.tag == "h1" else "p", "", box, copy[box].depth + 1))
                copy[-1].chars, copy[-1].link_chars, copy[-1].stops = b.chars, b.link_chars, b.stops
        yield copy, own + [0] * (len(copy) - len(tree))


def train(trees: list[list[Block]], labels: list[list[int]], steps: int = 250, rate: float = 0.1,
          penalty: float = 1e-4, seed: int = 5) -> TextModel:
    """Maximum likelihood of the labelled pages and their other layouts."""
    rng = np.random.default_rng(seed)
    varied = [v for _ in range(3) for v in _varied(trees, labels, rng)]
    x, parent, depth, _ = _forest(trees + [t for t, _ in varied])
    y = np.array([v for own in [*labels, *[own for _, own in varied]] for v in own])
    inner = depth > 0
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[parent[inner]], y[inner]), 1)
    model = TextModel(np.zeros(_N), np.zeros((2, 2)))
    moments = np.zeros((2, _N + 4))
    for step in range(1, steps + 1):  # Adam
        chance, joint = model.chances(x, parent, depth)
        slope = np.concatenate([x.T @ (y - chance), (seen - joint.sum(0)).ravel()]) / len(x)
        slope -= penalty * np.concatenate([model.weights, model.pair.ravel()])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope ** 2
        move = rate * moments[0] / (1 - 0.9 ** step) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        model = TextModel(model.weights + move[:_N], model.pair + move[_N:].reshape(2, 2))
    return model


def train_on_pages(pages: DataFrame, max_pages: int = 250) -> TextModel:
    """Train on up to ``max_pages`` different pages (html) that mark their own
    article.  Where none does, the model is one learned earlier from others."""
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]"))
    # Every task sends its best rows to the driver, so all but about 8 * max_pages are left out before.
    share = min(1.0, 8 * max_pages / max(1, marked.count()))
    place = F.pmod(F.xxhash64(*pages.columns), F.lit(1_000_000_000))
    some = marked.where(place < int(share * 1_000_000_000)).select("html").distinct()
    rows = some.orderBy(F.xxhash64("html")).limit(max_pages).collect()
    trees = [read_page(r["html"])[0] for r in rows]
    known = [(t, y) for t in trees if (y := landmark_labels(t))]
    if not known:
        return TextModel(*map(np.array, _LEARNED))
    return train([t for t, _ in known], [y for _, y in known])


def extract_main_text(pages: DataFrame, model: TextModel, batch: int = 200) -> DataFrame:
    """page_id, url, text and n_chars of every page (page_id, url, html).

    A null or empty html, or one without content, gives an empty text.
    """
    def extract(batches):
        for rows in batches:
            for begin in range(0, rows.num_rows, batch):
                part = rows.slice(begin, batch)
                texts = model.extract(part.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()),
                     pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select(pages["page_id"].cast("long"), pages["url"].cast("string"), pages["html"]).mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, by a model trained on some of the same pages."""
    pages = read_table(spark, root, "pages")
    return extract_main_text(pages, train_on_pages(pages))
