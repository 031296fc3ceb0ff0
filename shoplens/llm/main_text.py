"""The main text of web pages, found by a linear-chain conditional random field.

The field labels a page's text blocks in order as main text or not.  It weighs
the tags and class words around a block, its length, links and punctuation, and how
often one label follows the other; Viterbi decoding finds the best labelling of
the whole page.  It is trained on pages whose main text is known: real
articles, laid out in many ways.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.page_blocks import Block, laid_out, page_blocks

# What class words and ids say about a block.
WORDS = {
    "main": "article content entry post story main body text",
    "menu": "nav navigation menu breadcrumb breadcrumbs toc pager pagination",
    "edge": "header footer masthead banner topbar bottom copyright legal",
    "side": "sidebar side aside widget related recommended popular more",
    "ad": "ad ads advert advertisement sponsor sponsored promo promotion",
    "notice": "cookie cookies notice consent gdpr popup modal overlay alert newsletter subscribe",
    "talk": "comment comments reply replies respond discussion disqus",
    "form": "form search login signup share social",
}
KINDS = {word: kind for kind, words in WORDS.items() for word in words.split()}
TAGS = "article main nav header footer aside form ul ol li table section h1 h2 h3 h4 p div blockquote pre address figure".split()
FEATURES = {
    name: i
    for i, name in enumerate(
        [
            "always",
            *(f"tag {t}" for t in TAGS),
            *(f"word {k}" for k in WORDS),
            *(f"length {n}" for n in range(8)),
            *(f"linked {n}" for n in range(4)),
            "ends a sentence",
            "names rights",
            "header in article",
        ]
    )
}
SAMPLE_PAGES = 200
SAMPLE_CHARS = 50_000


def features(block: Block) -> list[int]:
    """The features that hold for a block."""
    names = ["always", f"length {min(7, len(block.text).bit_length() // 2)}", f"linked {min(3, 4 * block.linked // len(block.text))}"]
    names += [f"tag {t}" for t in block.tags if f"tag {t}" in FEATURES]
    names += {f"word {KINDS[w]}" for w in block.words if w in KINDS}
    if block.text[-1] in ".!?\"'”»…":
        names.append("ends a sentence")
    if "©" in block.text:
        names.append("names rights")
    if "header" in block.tags and ("article" in block.tags or "main" in block.tags):
        names.append("header in article")
    return [FEATURES[n] for n in names]


def train(pages: list[tuple[list[list[int]], list[bool]]], steps: int = 150, rate: float = 0.2, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field to labelled pages: weights of features for main text, and of one label after another.

    Maximises the likelihood of the labels, with gradients from the forward and
    backward sums of all pages at once.
    """
    n, longest = len(pages), max(len(labels) for _, labels in pages)
    x = np.zeros((n, longest, len(FEATURES)))
    y = np.zeros((n, longest), int)
    lengths = np.array([len(labels) for _, labels in pages])
    for i, (blocks, labels) in enumerate(pages):
        y[i, : len(labels)] = labels
        for j, held in enumerate(blocks):
            x[i, j, held] = 1
    there = np.arange(longest) < lengths[:, None]
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (y[:, :-1][there[:, 1:]], y[:, 1:][there[:, 1:]]), 1)
    weights, follow = np.zeros(len(FEATURES)), np.zeros((2, 2))
    moments = [np.zeros(len(FEATURES) + 4) for _ in range(2)]
    for step in range(1, steps + 1):
        scores = np.stack([np.zeros((n, longest)), x @ weights], 2)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + follow, 1)
        for t in range(longest - 2, -1, -1):
            after = np.logaddexp.reduce(follow + (scores[:, t + 1] + backward[:, t + 1])[:, None], 2)
            backward[:, t] = np.where(there[:, t + 1, None], after, 0)
        total = np.logaddexp.reduce(forward[np.arange(n), lengths - 1], 1)
        main = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None]) * there
        joint = forward[:, :-1, :, None] + follow + (scores + backward)[:, 1:, None] - total[:, None, None, None]
        expected = (np.exp(np.where(there[:, 1:, None, None], joint, -np.inf))).sum((0, 1))
        gradient = np.concatenate([np.einsum("nt,ntf->f", y * there - main, x), (pairs - expected).ravel()]) / n
        gradient -= decay * np.concatenate([weights, follow.ravel()])
        for k, moment in enumerate(moments):
            moment += (0.1, 0.01)[k] * (gradient ** (k + 1) - moment)
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, follow = weights + move[:-4], follow + move[-4:].reshape(2, 2)
    return weights, follow


def decode(blocks: list[list[int]], weights: np.ndarray, follow: np.ndarray) -> list[bool]:
    """The most likely labels of a page's blocks (Viterbi)."""
    (stay_out, enter), (leave, stay_in) = follow.tolist()
    out, into, back = 0.0, 0.0, []
    for i, held in enumerate(blocks):
        score = float(sum(weights[f] for f in held))
        if i:
            back.append((into + leave > out + stay_out, into + stay_in >= out + enter))
            out, into = max(out + stay_out, into + leave), max(out + enter, into + stay_in)
        into += score
    labels = [into > out] if blocks else []
    for steps in reversed(back):
        labels.append(steps[labels[-1]])
    return labels[::-1]


def labelled_pages(pages: DataFrame, count: int = SAMPLE_PAGES) -> list[tuple[str, list[bool]]]:
    """Pages with known main text, from at most ``count`` real ones of at most 50,000 characters.

    Texts of real pages, paragraphs and all others, are laid out anew, four
    layouts for each.  Which pages are drawn depends on their ids alone: the
    smallest hashes are found first, so only the drawn pages leave their tasks.
    """
    short = pages.where(F.length("html") <= SAMPLE_CHARS).select(F.xxhash64("page_id").alias("hash"), "html")
    last = short.select("hash").orderBy("hash").limit(count).agg(F.max("hash")).first()[0]
    drawn = short.where(F.col("hash") <= F.lit(last)).orderBy("hash").limit(count)
    texts = [[b.text for b in page_blocks(row.html) if "p" in b.tags] for row in drawn.select("html").collect()]
    texts = [t for t in texts if t] or [["A first line of text.", "It goes on here, with more words.", "And it ends."]]
    made = []
    for i, body in enumerate(texts):
        other = texts[(i + 1) % len(texts)]
        for k in range(4):
            made.append(laid_out(7 * i + 5 * k, body[0][:80], body[: 1 + (i + k) % 12], other))
    return made


def fit(pages: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A field trained on the texts of a bounded sample of ``pages`` (``page_id``, ``html``)."""
    return train([([features(b) for b in page_blocks(html)], labels) for html, labels in labelled_pages(pages)])


def extract(html: str | None, weights: np.ndarray, follow: np.ndarray) -> str:
    """A page's main text: its blocks in order, joined by blanks."""
    blocks = page_blocks(html)
    labels = decode([features(b) for b in blocks], weights, follow)
    return " ".join(b.text for b, main in zip(blocks, labels) if main)


def with_main_text(pages: DataFrame, model: tuple[np.ndarray, np.ndarray], name: str = "main_text") -> DataFrame:
    """``pages`` with the main text of ``html``; empty where there is none, as for null and empty pages."""
    weights, follow = model[0].tolist(), model[1]

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(lambda h: extract(h, weights, follow)).astype(object)

    return pages.withColumn(name, main_text("html"))
