"""Main text of web pages: a recurrent labeller reads all blocks of a page."""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.llm import lstm
from telemark.llm.html_blocks import Block, blocks

TRAINING_PAGES = 240
HIDDEN = 12
_PATH, _WORDS = 96, 16
_INPUTS = _PATH + _WORDS + 3
_PAGES = 256

# Names that page authors give to the parts of a page.
CONTENT = ("article", "main", ".article", ".content", ".entry", ".post", ".story", ".body", ".text")
SURROUNDINGS = (
    "nav", "header", "footer", "aside", "form", "menu", "dialog", ".ad", ".ads", ".advert", ".advertisement", ".banner", ".breadcrumb",
    ".comment", ".comments", ".consent", ".cookie", ".disclaimer", ".footer", ".form", ".header", ".login", ".menu", ".nav",
    ".navigation", ".newsletter", ".notice", ".pagination", ".popup", ".promo", ".related", ".reply", ".search", ".share",
    ".sidebar", ".social", ".sponsored", ".subscribe", ".toolbar", ".widget")
_CONTENT, _SURROUNDINGS = frozenset(CONTENT), frozenset(SURROUNDINGS)


def marked_content(path: tuple[str, ...]) -> bool:
    """Label for training: the innermost telling name around a block is one of content."""
    return next((name in _CONTENT for name in reversed(path) if name in _CONTENT or name in _SURROUNDINGS), False)


@lru_cache(200_000)
def _word_slot(word: str) -> int:
    return crc32(word.encode()) % _WORDS


@lru_cache(50_000)
def _path_slots(path: tuple[str, ...]) -> tuple[int, ...]:
    """Slots of the names around a block; telling names, inner ones and others are kept apart."""
    telling = {name: i for i, name in enumerate((*CONTENT, *SURROUNDINGS))}
    rest = _PATH - len(telling)
    return tuple({telling.get(name, len(telling) + crc32(name.encode()) % rest) for name in path})


def inputs(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """``(steps, pages, features)`` and a mask of the steps that are blocks."""
    steps = max(map(len, pages), default=0)
    x, mask = np.zeros((steps, len(pages), _INPUTS)), np.zeros((steps, len(pages)))
    for k, page in enumerate(pages):
        for t, block in enumerate(page):
            row = x[t, k]
            row[list(_path_slots(block.path))] = 1
            words = block.text.split()
            row[_PATH:_PATH + _WORDS] = np.bincount([_word_slot(w) for w in words], minlength=_WORDS) / len(words)
            row[-3:] = np.log1p(len(words)) / 4, min(1.0, block.linked / len(block.text)), 1
        mask[:len(page), k] = 1
    return x, mask


def varied(page: list[Block], rng: random.Random) -> list[Block]:
    """The page as another author might mark it up: other names for its parts,
    and surroundings such as reader comments between or inside the content."""
    content, around = rng.choice(CONTENT), rng.choice(SURROUNDINGS)
    out = []
    for block in page:
        if rng.random() < 0.05:
            outer = block.path if rng.random() < 0.5 else ("html", "body")
            out.append(Block(block.text, (*outer, "div", rng.choice(SURROUNDINGS), "p"), rng.choice((0, len(block.text)))))
        swap = lambda name: content if name in _CONTENT else around if name in _SURROUNDINGS else name
        out.append(Block(block.text, tuple(map(swap, block.path)), block.linked))
    return out


def train_labeller(pages: DataFrame, count: int = TRAINING_PAGES, seed: int = 11) -> lstm.Weights | None:
    """Fit the labeller to ``count`` pages, taken in the order of a hash of the
    page; labels come from :func:`marked_content`.  None if no page has text."""
    rows = pages.select("html").orderBy(F.xxhash64("html"), "html").limit(count).collect()
    rng = random.Random(seed)
    sample = [page[:120] for page in (blocks(row["html"] or "") for row in rows) if page]
    if not sample:
        return None
    sample = sorted([*sample, *(varied(page, rng) for page in sample for _ in range(3))], key=len)
    batches = []
    for part in (sample[i:i + 48] for i in range(0, len(sample), 48)):
        x, mask = inputs(part)
        target = np.zeros_like(mask)
        for k, page in enumerate(part):
            target[:len(page), k] = [marked_content(block.path) for block in page]
        batches.append((x, mask, target))
    rng.shuffle(batches)
    return lstm.train(batches, HIDDEN, rounds=12)


def main_text(pages: list[str], weights: lstm.Weights) -> list[str]:
    """Text of each page's content blocks, joined by line feeds."""
    cut = [blocks(html) for html in pages]
    order = sorted(range(len(cut)), key=lambda k: len(cut[k]))
    texts = [""] * len(cut)
    for group in (order[i:i + 64] for i in range(0, len(order), 64)):
        x, mask = inputs([cut[k] for k in group])
        if len(x):
            chosen = lstm.scores(x, mask, weights) >= 0.5
            for column, k in enumerate(group):
                texts[k] = "\n".join(block.text for t, block in enumerate(cut[k]) if chosen[t, column])
    return texts


def extract(pages: DataFrame, weights: lstm.Weights | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (page_id, url, html).

    Without ``weights`` the labeller is trained on a sample of the pages first.
    NULL and empty pages, and pages without content, have an empty text.
    """
    weights = weights or train_labeller(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (b.slice(i, _PAGES) for b in batches for i in range(0, b.num_rows, _PAGES)):
            html = rows["html"].to_pylist()
            texts = main_text(html, weights) if weights else [""] * len(html)
            yield pa.RecordBatch.from_arrays(
                [rows["page_id"], rows["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))
