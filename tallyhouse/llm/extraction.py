"""Main text extraction from web pages using a conditional random field (CRF) over the DOM tree.

Each node has one of three states: boilerplate, article content, or the frame around the article.
Node features provide unary scores, and parent-child potentials add context, so a long paragraph
in the comments is still boilerplate and a one-word line in the article is still content.
Sum-product belief propagation, with an upward and a downward pass, computes each text block's
exact content probability as well as the gradient for training.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import map_text_batches
from tallyhouse.llm.page_tree import Node, parse_page
from tallyhouse.llm.starter.pages import generate_labelled_pages
from tallyhouse.llm.training import bounded_sample, minimise
from tallyhouse.session import repartition_if_few_splits

BOILERPLATE, CONTENT, FRAME = STATES = range(3)

_MIN_CONTENT_PROBABILITY = 0.05


class Forest:
    """A batch of page trees stored as arrays, to vectorise message passing by tree level."""

    def __init__(
        self, pages: Sequence[Sequence[Node]], vocabulary: Mapping[str, int]
    ) -> None:
        nodes = [node for page in pages for node in page]
        sizes = [len(page) for page in pages]
        self.roots = np.cumsum([0, *sizes[:-1]])
        self.parents = np.repeat(self.roots, sizes) + [node.parent for node in nodes]
        depths = np.array([node.depth for node in nodes])
        self.levels = np.split(np.argsort(depths), np.cumsum(np.bincount(depths)))[1:-1]

        # One entry per (node, feature) pair. Out-of-vocabulary features map to index 0.
        self.owners = np.repeat(
            np.arange(len(nodes)), [len(node.features) for node in nodes]
        )
        self.features = np.array(
            [vocabulary.get(f, 0) for node in nodes for f in node.features]
        )

    def marginals(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-node state probabilities and expected counts of parent-child state pairs."""
        subtree_scores = _sum_by(self.owners, weights[self.features], len(self.parents))
        conditionals = []
        for level in reversed(self.levels):
            joint = transitions + subtree_scores[level, None, :]
            messages = np.logaddexp.reduce(joint, axis=2)
            np.add.at(subtree_scores, self.parents[level], messages)
            conditionals.append(np.exp(joint - messages[:, :, None]))

        beliefs = np.exp(
            subtree_scores - np.logaddexp.reduce(subtree_scores, axis=1, keepdims=True)
        )
        expected_pairs = np.zeros_like(transitions)
        for level, conditional in zip(self.levels, reversed(conditionals)):
            edge_marginals = beliefs[self.parents[level], :, None] * conditional
            beliefs[level] = edge_marginals.sum(axis=1)
            expected_pairs += edge_marginals.sum(axis=0)
        return beliefs, expected_pairs


@dataclass(frozen=True)
class PageModel:
    """Tree CRF with feature-state ``weights`` and parent-child transition scores (``links``)."""

    vocabulary: Mapping[str, int]
    weights: np.ndarray
    links: np.ndarray

    def __call__(self, html_docs: list[str]) -> list[str]:
        pages = [parse_page(html) for html in html_docs]
        forest = Forest(pages, self.vocabulary)
        content_probs = forest.marginals(self.weights, self.links)[0][:, CONTENT]
        return list(
            map(_select_main_text, pages, np.split(content_probs, forest.roots[1:]))
        )


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """Extract the main text of ``(page_id, html)`` rows, adding or replacing the ``text`` column.

    The output has one content block per line, in page order, with character references decoded
    and ASCII whitespace collapsed to single spaces. ``<br>`` ends a block. ``model`` predicts each
    block's content probability and defaults to :func:`starter_model`.

    Null or empty HTML yields an empty string. Pages may be malformed and of any length or depth.
    Duplicate rows are processed independently, and empty input returns no rows.
    """
    text = map_text_batches(model or starter_model(), "string", "html")
    return repartition_if_few_splits(pages, "page_id").withColumn("text", text)


def train_page_model(labelled_df: DataFrame, max_pages: int = 2000) -> PageModel:
    """Train a model on up to ``max_pages`` rows of ``html`` and expected ``text``."""
    examples = labelled_df.select("html", "text").dropna()
    return fit_pages(bounded_sample(examples, "html", max_pages).collect())


@cache
def starter_model() -> PageModel:
    """Return the default model, trained on first use on synthetic pages with common layouts."""
    return fit_pages(generate_labelled_pages(900))


def fit_pages(
    examples: Iterable[tuple[str, str]], steps: int = 120, penalty: float = 0.1
) -> PageModel:
    """Fit a model to ``(html, text)`` examples by maximum likelihood with an L2 ``penalty``."""
    pages, states = [], []
    for html, text in examples:
        pages.append(parse_page(html))
        states += _label(pages[-1], text.split("\n"))
    if not pages:
        raise ValueError("there are no labelled pages to learn from")

    features = sorted(
        {name for page in pages for node in page for name in node.features}
    )
    vocabulary = {name: idx for idx, name in enumerate(features, 1)}
    forest = Forest(pages, vocabulary)
    observed = np.eye(len(STATES))[states]
    children = np.delete(np.arange(len(states)), forest.roots)
    observed_pairs = observed[forest.parents[children]].T @ observed[children]
    weights = np.zeros((len(features) + 1, len(STATES)))
    transitions = np.zeros_like(observed_pairs)

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        beliefs, expected_pairs = forest.marginals(weights, transitions)
        weight_grad = _sum_by(
            forest.features, (beliefs - observed)[forest.owners], len(weights)
        )
        return (
            weight_grad + penalty * weights,
            expected_pairs - observed_pairs + penalty * transitions,
        )

    minimise([weights, transitions], compute_gradients, steps, rate=0.3)
    return PageModel(vocabulary, weights, transitions)


def _select_main_text(page: Sequence[Node], chances: np.ndarray) -> str:
    """Join the blocks whose content probability exceeds half the page maximum.

    A relative threshold finds short articles on boilerplate-heavy pages. Its lower bound excludes
    pages that are unlikely to contain an article.
    """
    blocks = [
        (node.text, prob) for node, prob in zip(page, chances.tolist()) if node.text
    ]
    max_prob = max([_MIN_CONTENT_PROBABILITY, *(prob for _, prob in blocks)])
    return "\n".join(text for text, prob in blocks if prob > max_prob / 2)


def _label(page: Sequence[Node], lines: list[str]) -> list[int]:
    """Assign a state to each node, given the expected content ``lines`` in page order.

    The article root is the smallest element that contains all of them and is not just a single
    block's own element.
    """
    text_indices = [i for i, node in enumerate(page) if node.text]
    matcher = SequenceMatcher(
        None, [page[i].text for i in text_indices], lines, autojunk=False
    )
    match_counts = [0] * len(page)
    height = [0] * len(page)
    for start, _, count in matcher.get_matching_blocks():
        for i in text_indices[start : start + count]:
            match_counts[i] = 1
    for i in reversed(range(1, len(page))):
        if match_counts[i]:
            match_counts[parent := page[i].parent] += match_counts[i]
            height[parent] = max(height[parent], height[i] + 1)

    states = [CONTENT if count else BOILERPLATE for count in match_counts]
    for i in range(1, len(page)):
        if match_counts[i] == match_counts[0] and height[i] > 1:
            states[page[i].parent] = FRAME
    return states


def _sum_by(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, n_groups) for column in values.T], axis=1
    )
