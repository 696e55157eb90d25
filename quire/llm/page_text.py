"""Main text of web pages by a recurrent block labeller.

A page is a sequence of text blocks. Each block is a vector made of its element path, its hashed
words, its length and its share of link text. A bidirectional LSTM reads the whole sequence both
ways, so the label of a block depends on the page around it, and marks the blocks of the article.

The labeller is trained when it is needed, on pages composed from the text of a bounded sample
of the given pages: articles in various containers, amid menus, notices, adverts, forms, side
bars, comments and footers, whose labels are known because the page was put together so.
"""

from __future__ import annotations

import random
import re
from html import escape
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.arrow import map_slices
from quire.llm.page_blocks import Block, read_blocks

PATH_BUCKETS, WORD_BUCKETS, EMBEDDED, HIDDEN = 1024, 512, 12, 16
NUMBERS = 4
#: Pages labelled together, and pages composed for training.
BATCH, COMPOSED = 128, 1200
#: Blocks of pages read together, with the padding of shorter pages.
PADDED_BLOCKS = 60_000

CONTAINERS = ("<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>",
              '<div class="content">{}</div>', '<div id="content"><div class="post">{}</div></div>',
              '<article class="post entry">{}</article>', '<div class="article-body">{}</div>',
              '<section class="main-content"><article>{}</article></section>', "{}", "<div>{}</div>",
              '<div class="{{any}}">{}</div>', '<div class="{{any}}"><div class="{{any}}">{}</div></div>')
BEFORE = ('<nav><ul>{links}</ul></nav>', '<header><h1>{short}</h1></header>',
          '<header class="site-header"><p>{short}</p><nav>{links}</nav></header>',
          '<div class="ad">{line}</div>', '<div class="menu"><ul>{links}</ul></div>',
          '<div class="cookie-notice"><p>{line}</p><button>{short}</button></div>',
          '<div id="banner">{line}</div>', '<form class="search"><label>{short}</label></form>',
          '<div class="breadcrumb">{links}</div>', '<div class="notice">{line}</div>')
AFTER = ('<footer>&copy; {short} &middot; {line}</footer>', '<footer><p>{line}</p></footer>',
         '<aside><h3>{short}</h3><ul>{links}</ul></aside>', '<aside class="sidebar"><p>{line}</p></aside>',
         '<div class="sidebar"><h2>{short}</h2><p>{line}</p></div>', '<div class="ad">{line}</div>',
         '<section class="comments"><h2>{short}</h2><div class="comment"><p>{line}</p></div>'
         '<div class="comment"><p>{line}</p></div></section>',
         '<div id="comments"><ul><li>{line}</li><li>{line}</li></ul></div>',
         '<form><label>{short}</label><select><option>{short}</option></select></form>',
         '<div class="related"><ul>{links}</ul></div>', '<div class="newsletter"><p>{line}</p></div>',
         '<div class="share">{links}</div>', '<div class="advert"><p>{line}</p></div>')
INSIDE = ('<div class="ad">{line}</div>', '<aside>{line}</aside>', '<form><label>{short}</label></form>',
          '<div class="share">{links}</div>', '<figure class="advert"><p>{line}</p></figure>')
#: Other names that sites give to the same parts, used in a share of the training pages.
OTHER_NAMES = {
    "ad": ("promo", "sponsored", "ads", "promotion"), "advert": ("promo", "sponsor", "advertisement"),
    "comments": ("disqus", "responses", "replies", "discussion", "comment-list"),
    "comment": ("reply", "response", "disqus-post"), "sidebar": ("side", "rail", "widget"),
    "related": ("recommended", "more-stories", "read-next"), "newsletter": ("signup", "subscribe"),
    "share": ("social", "share-bar"), "notice": ("alert", "message"), "menu": ("navigation", "nav-bar"),
    "content": ("text", "page-content", "story"), "post": ("entry-content", "blog-post"),
    "article-body": ("story-body", "post-body", "body-text"), "cookie-notice": ("consent", "gdpr"),
}


def compose_page(texts: list[str], rng: random.Random) -> tuple[list[Block], list[bool]]:
    """A training page from given texts, as blocks with their labels."""
    def fill(template: str) -> str:
        links = "".join(f'<li><a href="#">{_words(texts, rng, 1, 3)}</a></li>'
                        for _ in range(rng.randint(2, 8)))
        return _renamed(template, rng).format(links=links, short=_words(texts, rng, 1, 5),
                                              line=_line(texts, rng))

    body = []
    if rng.random() < 0.8:
        body.append(f"<h1>{MARK}{_words(texts, rng, 2, 14)}</h1>")
    for _ in range(rng.choice((1, 2, 3, 5, 8, 13, 30))):
        kind = rng.random()
        text = MARK + (_words(texts, rng, 1, 6) if kind < 0.25 else _line(texts, rng))
        body.append(f"<h2>{text}</h2>" if kind < 0.05 else f"<ul><li>{text}</li></ul>" if kind > 0.95
                    else f"<blockquote>{text}</blockquote>" if kind > 0.93
                    else f"<figure><figcaption>{text}</figcaption></figure>" if kind > 0.91
                    else f"<table><tr><td>{text}</td><td>{text}</td></tr></table>" if kind > 0.89
                    else f"<p>{text}</p>")
        if rng.random() < 0.04:
            body.append(fill(rng.choice(INSIDE)))
    before = [fill(x) for x in rng.sample(BEFORE, rng.randint(0, 4))]
    after = [fill(x) for x in rng.sample(AFTER, rng.randint(0, 5))]
    head = f"<head><title>{_words(texts, rng, 2, 12)}</title></head>" if rng.random() < 0.9 else ""
    container = _renamed(rng.choice(CONTAINERS), rng)
    container = container.replace("{{any}}", f"n{rng.randrange(10**6):x}".translate(LETTERS))
    page = (f"<html>{head}<body>{''.join(before)}{container.format(''.join(body))}"
            f"{''.join(after)}</body></html>")
    blocks = read_blocks(page)
    return ([b._replace(text=b.text.removeprefix(MARK)) for b in blocks],
            [b.text.startswith(MARK) for b in blocks])


#: Turns digits into letters, for names that say nothing about a part.
LETTERS = str.maketrans("0123456789", "ghijklmopq")
#: Stands before article text while a training page is composed.
MARK = "\ue000"


def _renamed(template: str, rng: random.Random) -> str:
    """The template, in a third of all cases with other class names and ids."""
    if rng.random() > 0.33:
        return template
    return re.sub(r'(class|id)="([^"]*)"', lambda found: '{}="{}"'.format(rng.choice(("class", "id")), " ".join(
        rng.choice(OTHER_NAMES.get(name, (name,))) for name in found[2].split())), template)


def _words(texts: list[str], rng: random.Random, least: int, most: int) -> str:
    words = rng.choice(texts).split()
    start = rng.randrange(len(words))
    return escape(" ".join(words[start:start + rng.randint(least, most)]))


def _line(texts: list[str], rng: random.Random) -> str:
    return _words(texts, rng, 3, rng.choice((8, 20, 60, 150)))


def block_inputs(pages: list[list[Block]]) -> tuple[np.ndarray, ...]:
    """Hashed path parts and words of all blocks in a row with where each block's begin, and the
    numbers of each block."""
    paths, words, path_cuts, word_cuts, numbers = [], [], [0], [0], []
    for blocks in pages:
        for i, block in enumerate(blocks):
            paths += _path_buckets(block.path)
            found = [crc32(word.encode()) % WORD_BUCKETS for word in block.text.lower().split()]
            words += found
            path_cuts.append(len(paths))
            word_cuts.append(len(words))
            numbers.append((np.log1p(len(found)) / 5, block.linked / max(1, len(block.text)),
                            float(i == 0), 1.0))
    return (np.array(paths, dtype=np.int64), np.array(path_cuts), np.array(words, dtype=np.int64),
            np.array(word_cuts), np.array(numbers, dtype=np.float32).reshape(-1, NUMBERS))


_buckets: dict[tuple[str, ...], list[int]] = {}


def _path_buckets(path: tuple[str, ...]) -> list[int]:
    if path not in _buckets:
        if len(_buckets) > 50_000:
            _buckets.clear()
        parts = {part for name in path for part in name.split()} | {f"in {path[-1]}" if path else ""}
        _buckets[path] = sorted(crc32(part.encode()) % PATH_BUCKETS for part in parts)
    return _buckets[path]


class BlockLabeller:
    """The bidirectional LSTM. ``weights`` are named arrays; all work is in numpy."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        wide = 2 * EMBEDDED + NUMBERS + HIDDEN
        self.weights = {
            "path": rng.normal(0, 0.3, (PATH_BUCKETS, EMBEDDED)),
            "word": rng.normal(0, 0.05, (WORD_BUCKETS, EMBEDDED)),
            "ahead": rng.normal(0, wide**-0.5, (wide, 4 * HIDDEN)),
            "back": rng.normal(0, wide**-0.5, (wide, 4 * HIDDEN)),
            "out": rng.normal(0, 0.2, (2 * HIDDEN + 2 * EMBEDDED + NUMBERS, 1)),
        }
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}

    def _vectors(self, inputs: tuple[np.ndarray, ...]) -> np.ndarray:
        paths, path_cuts, words, word_cuts, numbers = inputs
        counts = np.diff(word_cuts)[:, None]
        return np.concatenate([_sums(self.weights["path"][paths], path_cuts),
                               _sums(self.weights["word"][words], word_cuts) / np.maximum(counts, 1),
                               numbers], axis=1)

    @staticmethod
    def _lstm(x: np.ndarray, weights: np.ndarray, mask: np.ndarray, trace: list | None) -> np.ndarray:
        """Hidden states for sequences ``x`` (step, page, value); masked steps change nothing."""
        steps, pages, _ = x.shape
        hidden, cell = np.zeros((2, pages, HIDDEN), dtype=np.float32)
        fed = x @ weights[:-HIDDEN]
        out = np.empty((steps, pages, HIDDEN), dtype=np.float32)
        for t in range(steps):
            gates = fed[t] + hidden @ weights[-HIDDEN:]
            gates[:, :3 * HIDDEN] = 1 / (1 + np.exp(-gates[:, :3 * HIDDEN]))
            gates[:, 3 * HIDDEN:] = np.tanh(gates[:, 3 * HIDDEN:])
            take, keep, show, new = np.split(gates, 4, axis=1)
            on = mask[t][:, None]
            before, cell = cell, np.where(on, keep * cell + take * new, cell)
            if trace is not None:
                trace.append((hidden, before, cell, gates))
            hidden = np.where(on, show * np.tanh(cell), hidden)
            out[t] = hidden
        return out

    @staticmethod
    def _lstm_slopes(slopes: np.ndarray, x: np.ndarray, weights: np.ndarray, mask: np.ndarray,
                     trace: list) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of the loss for the weights and for ``x``, from those for the hidden states."""
        own, back = np.zeros_like(weights), np.empty_like(x)
        hidden, cell = np.zeros((2, x.shape[1], HIDDEN), dtype=np.float32)
        for t in range(len(x) - 1, -1, -1):
            before_hidden, before, after, gates = trace[t]
            take, keep, show, new = np.split(gates, 4, axis=1)
            on = mask[t][:, None]
            hidden = hidden + slopes[t]
            bent = np.tanh(after)
            cell_here = np.where(on, cell + hidden * show * (1 - bent**2), 0)
            out = np.concatenate([cell_here * new * take * (1 - take),
                                  cell_here * before * keep * (1 - keep),
                                  np.where(on, hidden * bent, 0) * show * (1 - show),
                                  cell_here * take * (1 - new**2)], axis=1)
            own += np.concatenate([x[t], before_hidden], axis=1).T @ out
            back[t] = out @ weights[:-HIDDEN].T
            hidden = np.where(on, 0, hidden) + out @ weights[-HIDDEN:].T
            cell = np.where(on, cell_here * keep, cell)
        return own, back

    def _run(self, pages: list[list[Block]], traces: tuple[list, list] | None = None) -> tuple:
        """Scores of all blocks in a row, and what the training step needs."""
        inputs = block_inputs(pages)
        vectors = self._vectors(inputs).astype(np.float32)
        sizes = np.array([len(blocks) for blocks in pages])
        page = np.repeat(np.arange(len(pages)), sizes)
        step = np.arange(len(vectors)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        x = np.zeros((sizes.max(), len(pages), vectors.shape[1]), dtype=np.float32)
        x[step, page] = vectors
        mask = np.arange(sizes.max())[:, None] < sizes
        ahead = self._lstm(x, self.weights["ahead"], mask, traces and traces[0])
        back = self._lstm(x[::-1], self.weights["back"], mask[::-1], traces and traces[1])[::-1]
        joined = np.concatenate([ahead[step, page], back[step, page], vectors], axis=1)
        scores = 1 / (1 + np.exp(-np.clip(joined @ self.weights["out"], -30, 30)[:, 0]))
        return scores, (inputs, x, mask, step, page, joined)

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which blocks belong to the main text. Pages of like length are read
        together."""
        out = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        while order:
            size = 1
            while size < min(BATCH, len(order)) and (size + 1) * len(pages[order[size]]) <= PADDED_BLOCKS:
                size += 1
            some, order = order[:size], order[size:]
            scores, _ = self._run([pages[i] for i in some])
            cuts = np.cumsum([len(pages[i]) for i in some])[:-1]
            for i, found in zip(some, np.split(scores > 0.5, cuts), strict=True):
                out[i] = found
        return out

    def slopes(self, pages: list[list[Block]], wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss for all weights."""
        traces: tuple[list, list] = ([], [])
        scores, (inputs, x, mask, step, page, joined) = self._run(pages, traces)
        miss = ((scores - wanted) / len(scores)).astype(np.float32)[:, None]
        out = {"out": joined.T @ miss}
        through = miss @ self.weights["out"].T
        spread = np.zeros((*x.shape[:2], 2 * HIDDEN), dtype=np.float32)
        spread[step, page] = through[:, :2 * HIDDEN]
        out["ahead"], one = self._lstm_slopes(spread[:, :, :HIDDEN], x, self.weights["ahead"], mask,
                                              traces[0])
        out["back"], two = self._lstm_slopes(spread[::-1, :, HIDDEN:], x[::-1], self.weights["back"],
                                             mask[::-1], traces[1])
        vectors = through[:, 2 * HIDDEN:] + one[step, page] + two[::-1][step, page]
        paths, path_cuts, words, word_cuts, _ = inputs
        counts = np.diff(word_cuts)
        out["path"], out["word"] = (np.zeros_like(self.weights[name]) for name in ("path", "word"))
        np.add.at(out["path"], paths, np.repeat(vectors[:, :EMBEDDED], np.diff(path_cuts), axis=0))
        each = vectors[:, EMBEDDED:2 * EMBEDDED] / np.maximum(counts, 1)[:, None]
        np.add.at(out["word"], words, np.repeat(each, counts, axis=0))
        return out


def _sums(rows: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sums of the rows between neighbouring cuts."""
    out = np.zeros((len(cuts) - 1, rows.shape[1]), dtype=np.float32)
    full = np.diff(cuts) > 0
    if full.any():
        out[full] = np.add.reduceat(rows, cuts[:-1][full], axis=0)
    return out


def train_labeller(texts: list[str], passes: int = 6, rate: float = 0.01, seed: int = 1
                   ) -> BlockLabeller:
    """Train on pages composed from ``texts``; reruns on the same texts agree."""
    rng = random.Random(seed)
    texts = [text for text in texts if text.split()] or ["text"]
    pages = sorted((compose_page(texts, rng) for _ in range(COMPOSED)), key=lambda p: len(p[0]))
    batches = [pages[i:i + 24] for i in range(0, len(pages), 24)]
    model = BlockLabeller(seed)
    mean = {name: np.zeros_like(value) for name, value in model.weights.items()}
    square = {name: np.zeros_like(value) for name, value in model.weights.items()}
    count = 0
    for turn in range(passes):
        rng.shuffle(batches)
        for batch in batches:
            count += 1
            wanted = np.concatenate([labels for _, labels in batch]).astype(np.float32)
            for name, slope in model.slopes([blocks for blocks, _ in batch], wanted).items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope**2 - square[name])
                model.weights[name] -= (rate * 0.6**turn * mean[name] / (1 - 0.9**count)
                                        / (np.sqrt(square[name] / (1 - 0.99**count)) + 1e-7))
    return model


def extract_main_text(pages: DataFrame, sample_pages: int = 200,
                      sample_chars: int = 20_000) -> DataFrame:
    """The article of every page, without menus, notices, adverts, forms and comments.

    Needs ``page_id``, ``url`` and ``html``. Returns one row per input row: ``page_id``, ``url``,
    ``text`` (the article's blocks, one a line; empty if there is none) and ``n_chars``. A null
    or empty page has no text. The text of at most ``sample_pages`` pages, drawn by a hash of
    page_id, reaches the driver to train the labeller, the first ``sample_chars`` characters of
    each; the article itself is taken from the whole page.
    """
    sample = (pages.where("page_id is not null and html is not null")
              .orderBy(F.xxhash64("page_id"), "page_id", "html").limit(sample_pages))
    drawn = sorted(row[0] for row in map_slices(
        sample.select(F.col("html").cast("binary")),
        lambda columns: [[" ".join(b.text for b in read_blocks(x.decode()))[:sample_chars]
                          for x in columns[0]]], "text string", 0).collect())
    shared = pages.sparkSession.sparkContext.broadcast(train_labeller(drawn))

    def extract(columns):
        ids, urls, htmls = columns
        blocks = [read_blocks((html or b"").decode()) for html in htmls]
        texts = ["\n".join(block.text for block, main in zip(page, labels, strict=True) if main)
                 for page, labels in zip(blocks, shared.value.label(blocks), strict=True)]
        return ids, urls, texts, [len(text) for text in texts]

    return map_slices(pages.select("page_id", "url", F.col("html").cast("binary")), extract,
                      "page_id long, url string, text string, n_chars long", 2)
