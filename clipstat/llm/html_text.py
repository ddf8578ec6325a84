"""Extracts a web page's main text with a conditional random field over its leaf blocks.

A page is cut into blocks of text at its block-level tags. Tags, classes and
ids of a block's ancestors and the look of its text are its features; a
linear-chain model, trained on labelled pages, finds the likeliest sequence of
"main text" and "other" over the whole page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.llm.page_layouts import labelled_pages
from clipstat.sources.tables import read_table

#: Tags that run on within a line of text; all others start and end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr br".split())
#: Tags without content or end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is not text of the page.
HIDDEN = ("script", "style", "template", "noscript", "iframe", "svg", "textarea", "title")
#: An open element of these tags ends where another one of the same row starts.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}
#: What a tag holds. A "<" outside quotes starts another tag, so unclosed tags are not searched to the page's end.
_inside = r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""
#: An svg tag may close itself; one that is never closed hides nothing but itself.
_svg = rf"<svg(?=[\s/>]){_inside}(?:(?<=/)>|>(?:.*?</svg\s*>)?)"
_token = re.compile(rf"<!--.*?(?:-->|\Z)|{_svg}|<({'|'.join(HIDDEN)})(?=[\s/>]){_inside}>.*?(?:</\1\s*>|\Z)|"
                    rf"<(/?)([a-zA-Z][^\s/<>]*)({_inside})>|<[!?][^<>]*>", re.S | re.I)
_names = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_word = re.compile("[a-z]+")


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    features: list[str] = field(default_factory=list)


def _open(stack: list[tuple[str, list[str]]], tag: str, attributes: str) -> None:
    if tag not in INLINE:  # a paragraph ends where the next block starts
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] == "p" or stack[i][0] in SIBLINGS.get(tag, ()):
                del stack[i:]
                break
            if stack[i][0] not in INLINE:
                break
    names = [w for found in _names.findall(attributes) for w in _word.findall("".join(found).lower())]
    stack.append((tag, [f"tag:{tag}", *(f"name:{n}" for n in names)]))


def leaf_blocks(page: str) -> list[Block]:
    """The page's non-empty blocks in order, white space runs turned into single blanks."""
    blocks, stack, parts, linked, at = [], [], [], 0, 0

    def end() -> None:
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, [*dict.fromkeys(x for _, f in stack for x in f), *_look(text, linked)]))
        parts, linked = [], 0

    for m in _token.finditer(page):
        text = page[at:m.start()]
        at = m.end()
        if text:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text) if any(tag == "a" for tag, _ in stack) else 0
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end()
        if m[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if tag in INLINE and stack[i][0] not in INLINE:
                    break
        elif tag in VOID:
            parts += " " if tag == "br" else ""
        else:
            _open(stack, tag, m[4] or "")
    parts.append(html.unescape(page[at:]))
    end()
    return blocks


def _look(text: str, linked: int) -> list[str]:
    return [f"length:{min(5, len(text).bit_length() // 2)}", f"linked:{min(4, 4 * linked // len(text))}",
            f"sentence:{text[-1] in '.!?…。'}"]


@dataclass
class PageModel:
    """Weights of the features for "main text" against "other", and of the steps between the two."""

    weights: dict[str, float]
    steps: np.ndarray

    def _scores(self, blocks: Sequence[Block]) -> np.ndarray:
        main = [sum(self.weights.get(f, 0.0) for f in b.features) for b in blocks]
        return np.stack([np.zeros(len(blocks)), np.array(main)], axis=1)

    def decode(self, blocks: Sequence[Block]) -> list[bool]:
        """The likeliest labels (Viterbi)."""
        if not blocks:
            return []
        scores, back = self._scores(blocks).tolist(), []
        steps = self.steps.tolist()
        other, main = scores[0]
        for a, b in scores[1:]:
            to_other, to_main = (other + steps[0][0], main + steps[1][0]), (other + steps[0][1], main + steps[1][1])
            back.append((to_other[1] > to_other[0], to_main[1] >= to_main[0]))
            other, main = max(to_other) + a, max(to_main) + b
        label = main >= other
        out = [label]
        for came in reversed(back):
            label = came[label]
            out.append(label)
        return out[::-1]


def train(pages: Iterable[tuple[Sequence[Block], Sequence[bool]]], epochs: int = 12, rate: float = 0.2,
          decay: float = 1e-4) -> PageModel:
    """Fits the model by stochastic gradient steps on the log likelihood of each page's labels."""
    model, pages = PageModel({}, np.zeros((2, 2))), [p for p in pages if p[0]]
    order = np.random.default_rng(0)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for i in order.permutation(len(pages)):
            blocks, labels = pages[i]
            scores, n = model._scores(blocks), len(blocks)
            forward, backward = np.zeros((n, 2)), np.zeros((n, 2))
            forward[0] = scores[0]
            for k in range(1, n):
                forward[k] = scores[k] + np.logaddexp.reduce(forward[k - 1][:, None] + model.steps, axis=0)
            for k in range(n - 2, -1, -1):
                backward[k] = np.logaddexp.reduce(model.steps + scores[k + 1] + backward[k + 1], axis=1)
            total = np.logaddexp.reduce(forward[-1])
            likely = np.exp(forward + backward - total)[:, 1]
            for k, b in enumerate(blocks):
                push = step * (labels[k] - likely[k])
                for f in b.features:
                    old = model.weights.get(f, 0.0)
                    model.weights[f] = old + push - step * decay * old
            if n > 1:
                pairs = np.exp(forward[:-1, :, None] + model.steps + (scores + backward)[1:, None, :] - total)
                seen = np.zeros((2, 2))
                np.add.at(seen, (np.array(labels[:-1], int), np.array(labels[1:], int)), 1)
                model.steps = model.steps + step * (seen - pairs.sum(axis=0)) / n
    return model


def layout_model(pages: int = 900) -> PageModel:
    """The model trained on labelled pages of many layouts."""
    def labelled() -> Iterator[tuple[list[Block], list[bool]]]:
        for page, main in labelled_pages(pages):
            blocks = leaf_blocks(page)
            yield blocks, [b.text in main for b in blocks]

    return train(labelled())


def main_text(page: str | None, model: PageModel) -> str:
    """The blocks of the page's main text, joined by line feeds; empty for a null page or one without any."""
    blocks = leaf_blocks(page or "")
    return "\n".join(b.text for b, main in zip(blocks, model.decode(blocks)) if main)


def extract_main_text(pages: DataFrame, model: PageModel | None = None, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` in place of the page source; columns of these names are replaced."""
    shared = pages.sparkSession.sparkContext.broadcast(model or layout_model())
    kept = pages.drop(*{"text", "n_chars"} - {html_col})

    def extract(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, shared.value) for page in batch.pop(html_col)]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    schema = kept.drop(html_col).withColumn("text", F.lit("")).withColumn("n_chars", F.lit(0).cast("long")).schema
    return kept.mapInPandas(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
