"""Extract the main content of web pages with a graphical model over each page's DOM tree.

Each node is labelled as content or boilerplate. Node features and a pairwise parent-child potential give a marginal
probability for each text block, and blocks above 0.5 are extracted. As a result, a short or link-heavy line is kept
when it is surrounded by content, and a long notice is dropped when there is no content near it.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from skyweave.llm import html_tree as cues
from skyweave.llm.corpus import sample_distinct_rows
from skyweave.llm.html_tree import PageTree
from skyweave.llm.tasks import Columns, text_of, with_computed_columns
from skyweave.llm.texts import to_list_array, sizes_to_bounds, owners
from skyweave.llm.tree_model import Forest, TreeModel

# Prior feature weights for text blocks. Element nodes use half of each weight.
_PRIOR_WEIGHTS = {
    "bias": -2.0,
    "in_furniture": -14.0,
    "in_header": -10.0,
    "in_declared": 3.0,
    "beside_declared": -3.0,
    "in_densest": 3.0,
    "under_headline": 2.0,
    "headline": 8.0,
    "in_link_list": -6.0,
    "link_share": -3.0,
    "running_text": 0.5,
    "length": 1.0,
    "ends_sentence": 0.5,
    "notice_words": -4.5,
}
_PRIOR = np.array(list(_PRIOR_WEIGHTS.values()))
DEFAULT_MODEL = TreeModel(np.concatenate([_PRIOR, _PRIOR / 2]), np.eye(2))

# Phrases typical of legal notices, ads and newsletter prompts.
_NOTICE_PATTERN = r"(?i)©|all rights reserved|uses? cookies|privacy policy|terms of (use|service)|our newsletter|^advertisement"
_MAX_NOTICE_LENGTH = 300
_PARAGRAPH_CHARACTERS = 80
_MAX_TRAINING_PAGE_BYTES = 200_000


class ParsedPages:
    """A batch of parsed pages, stored as a forest with one tree per page."""

    def __init__(self, html_docs: list[str]) -> None:
        trees = [PageTree(html) for html in html_docs]
        self.bounds = sizes_to_bounds([len(tree.nodes) for tree in trees])
        parents, self.depths, self.cues, self.characters, self.linked = np.concatenate(
            [t.nodes for t in trees]
        ).T
        self.texts = pa.array(
            [text for tree in trees for text in tree.texts], pa.string()
        )
        self.forest = Forest(parents + self.bounds[owners(self.bounds)], self.depths)
        self.is_block = self.characters > 0

    def marked(self, cue: int) -> np.ndarray:
        """Return a mask of the nodes whose own markup sets any of the ``cue`` flags."""
        return self.cues & cue > 0

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the text blocks selected by ``mask`` into one newline-separated string per page."""
        blocks = np.flatnonzero(mask & self.is_block)
        return pc.binary_join(
            to_list_array(
                self.texts.take(blocks), np.searchsorted(blocks, self.bounds)
            ),
            "\n",
        )

    def furniture(self) -> np.ndarray:
        """Return a mask of the nodes inside boilerplate. A form or similar element wrapping the article is exempt."""
        forest = self.forest
        non_link_chars = self.characters - self.linked
        has_most_text = (
            forest.subtree_sums(non_link_chars) > forest.tree_sums(non_link_chars) / 2
        )
        wraps_article = has_most_text & (
            forest.subtree_sums(self.marked(cues.HEADLINE | cues.MAIN)) > 0
        )
        return forest.inherited(self.marked(cues.FURNITURE) & ~wraps_article)

    def features(self) -> np.ndarray:
        """Build the node feature matrix. Text blocks use the first half of the columns and elements the second."""
        forest = self.forest
        in_boilerplate = self.furniture()
        in_header = forest.inherited(self.marked(cues.HEADER))
        in_h1 = forest.inherited(self.marked(cues.HEADLINE))
        node_chars = (self.characters - self.linked) * ~(
            in_boilerplate | in_header | in_h1
        )
        subtree_chars = forest.subtree_sums(node_chars)

        # An <h1> in the page header is the site name, whereas one in the content's header is the article title.
        in_content = forest.inherited(
            self.marked(cues.ARTICLE | cues.MAIN | cues.NAMED_CONTENT)
        )
        is_candidate = (
            self.marked(cues.HEADLINE) & ~in_boilerplate & (in_content | ~in_header)
        )
        headline = forest.best(
            is_candidate * forest.subtree_sums(self.characters) * (1 + 3 * in_content)
        )
        has_headline = forest.subtree_sums(headline) > 0
        has_enough_text = subtree_chars >= np.minimum(
            _PARAGRAPH_CHARACTERS, forest.tree_sums(node_chars) / 4
        )
        under_headline = forest.inherited(
            forest.best((has_headline & has_enough_text) * (self.depths + 1))
        )
        in_article = self._declared(subtree_chars, has_headline, in_boilerplate)
        headline = forest.inherited(headline)

        link_density = forest.subtree_sums(self.linked) / np.maximum(
            forest.subtree_sums(self.characters), 1
        )
        is_link_list = (
            (link_density > 0.8)
            & (forest.subtree_sums(self.is_block) > 2)
            & (subtree_chars < _PARAGRAPH_CHARACTERS)
        )
        short_texts = pc.if_else(self.characters < _MAX_NOTICE_LENGTH, self.texts, "")
        columns = {
            "bias": np.ones(len(subtree_chars)),
            "in_furniture": in_boilerplate,
            "in_header": in_header & ~headline,
            "in_declared": in_article,
            "beside_declared": (forest.tree_sums(in_article) > 0) & ~in_article,
            "in_densest": self._densest(node_chars, under_headline),
            "under_headline": under_headline,
            "headline": headline,
            "in_link_list": forest.inherited(is_link_list & ~has_headline),
            "link_share": link_density,
            "running_text": forest.inherited(self.marked(cues.RUNNING_TEXT)),
            "length": np.minimum(np.log1p(subtree_chars) / np.log(1000), 1),
            "ends_sentence": np.logical_or.reduce(
                [pc.ends_with(self.texts, mark) for mark in ".!?。"]
            ),
            "notice_words": pc.match_substring_regex(short_texts, _NOTICE_PATTERN),
        }
        matrix = np.column_stack([columns[name] for name in _PRIOR_WEIGHTS]).astype(
            np.float32
        )
        return np.hstack(
            [matrix * self.is_block[:, None], matrix * ~self.is_block[:, None]]
        )

    def _declared(
        self,
        subtree_chars: np.ndarray,
        has_headline: np.ndarray,
        in_boilerplate: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the nodes inside the most likely article container according to the markup."""
        text_ratio = subtree_chars / np.maximum(
            subtree_chars[self.forest.roots][self.forest.tree], 1
        )
        cue_score = np.select(
            [self.marked(cue) for cue in (cues.ARTICLE, cues.MAIN, cues.NAMED_CONTENT)],
            [6, 4, 2],
        )
        is_candidate = (
            (cue_score > 0)
            & ~in_boilerplate
            & ~self.marked(cues.HEADER | cues.RUNNING_TEXT)
        )
        is_candidate &= (has_headline & (subtree_chars > 0)) | (text_ratio >= 0.25)
        return self.forest.inherited(
            self.forest.best(is_candidate * (8 * has_headline + cue_score + text_ratio))
        )

    def _densest(
        self, node_chars: np.ndarray, under_headline: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the nodes inside the container with the most body text, discounted by nesting depth."""
        forest = self.forest
        scores = node_chars * (1.0 + 2 * under_headline)
        is_text_node = self.is_block | self.marked(cues.RUNNING_TEXT)
        for nodes in reversed(forest.levels):
            np.add.at(
                scores,
                forest.parents[nodes],
                scores[nodes] * np.where(is_text_node[nodes], 1, 0.6),
            )
        return forest.inherited(forest.best(scores * ~is_text_node))


def label_by_markup(pages: DataFrame, max_pages: int = 400) -> DataFrame:
    """Generate weak labels by sampling up to ``max_pages`` pages and keeping those with exactly one article element.

    ``main_text`` is the text of that element, excluding any nested boilerplate.
    """

    def label_batch(html_docs: pa.Array) -> Columns:
        parsed = ParsedPages(html_docs.to_pylist())
        in_boilerplate = parsed.furniture()
        is_article = parsed.marked(cues.ARTICLE) & ~in_boilerplate
        main_text = parsed.joined(parsed.forest.inherited(is_article) & ~in_boilerplate)
        return {
            "main_text": pc.if_else(
                np.bincount(parsed.forest.tree, is_article) == 1, main_text, ""
            )
        }

    sample_df = sample_distinct_rows(
        pages.select("html").filter(octet_length("html") <= _MAX_TRAINING_PAGE_BYTES),
        max_pages,
    )
    return with_computed_columns(
        sample_df, "html", "main_text string", label_batch
    ).filter("main_text <> ''")


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = 400, regularization: float = 0.01
) -> TreeModel:
    """Train an extractor on at most ``max_pages`` rows of ``html`` and ``main_text``.

    A block is labelled as content if it matches a line of ``main_text``. ``regularization`` shrinks the weights towards
    ``DEFAULT_MODEL``, which is returned if there are no usable rows. Rows with a null or over 200 kB of HTML are ignored.
    """
    valid_df = (
        labelled_df.select("html", "main_text")
        .dropna()
        .filter(octet_length("html") <= _MAX_TRAINING_PAGE_BYTES)
    )
    sample = (
        sample_distinct_rows(valid_df, max_pages)
        .select(text_of("html"), text_of("main_text"))
        .collect()
    )
    if not sample:
        return DEFAULT_MODEL
    pages = ParsedPages([html for html, _ in sample])
    content_lines = [
        {" ".join(line.split()) for line in main_text.split("\n")}
        for _, main_text in sample
    ]
    is_content = [
        text in content_lines[page]
        for text, page in zip(pages.texts.to_pylist(), pages.forest.tree)
    ]
    return DEFAULT_MODEL.trained(
        pages.forest,
        pages.features(),
        np.where(is_content, 1, -1) * pages.is_block,
        regularization,
    )


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add or replace the ``text`` column with the main content of each row's full ``html``. Duplicate rows are kept.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in document
    order; ``<br>`` ends a block. A page that is null, empty or entirely boilerplate yields an empty string.
    """

    def extract_batch(html_docs: pa.Array) -> Columns:
        parsed = ParsedPages(html_docs.to_pylist())
        return {
            "text": parsed.joined(
                model.marginals(parsed.forest, parsed.features()) > 0.5
            )
        }

    return with_computed_columns(pages, "html", "text string", extract_batch)
