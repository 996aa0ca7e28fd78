"""Extract the main text of web pages using a graphical model over each page's DOM tree.

Each node has a binary content label. Parent-child potentials model where content starts, continues and ends,
and sum-product message passing computes the marginal probability that each text run is content.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from corpusmill.core.ragged import (
    list_array_to_matrix,
    lengths_to_offsets,
    matrix_to_list_array,
)
from corpusmill.core.scratch import materialize
from corpusmill.llm.dom import BLOCK_TAGS, HEADING_TAGS, PROSE_TAGS, Node, parse_html
from corpusmill.llm.element_names import ADVERT_WORDS, NAME_BUCKETS
from corpusmill.llm.random_field import Forest, fit_weights
from corpusmill.llm.words import sanitize_text, text_slices

# Each feature's prior contribution to the log odds of content, given a (non-content parent, content parent).
PRIOR_ODDS = {
    "share of the page": (0.0, 0.0),
    "element": (-5.0, 3.0),
    "text run": (-4.0, 6.0),
    "prose element": (1.0, 2.0),
    "log length": (0.5, 1.0),
    "link density": (-3.0, -2.0),
    "link list": (-3.0, -6.0),
    "share of own text": (2.0, 1.0),
    "core of the text": (9.0, 2.0),
    "around the core": (-4.0, 0.0),
    "headline": (7.0, 2.0),
    "named as content": (1.5, 0.5),
    "name with a suspect word": (-1.0, -0.5),
    "landmark": (9.0, 2.0),
    "outside the landmarks": (-9.0, -6.0),
    "in boilerplate": (-16.0, -16.0),
}
# Score multiplier for text next to a headline when selecting the densest element.
_HEADLINE_BONUS = 5


@dataclass(frozen=True)
class ContentModel:
    """Parameters of the parent-child potentials.

    ``odds`` holds the coefficients in ``PRIOR_ODDS`` order, followed by those for hashed element name tokens.
    ``weights`` add evidence that also propagates from a node up to its parent.
    """

    odds: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls) -> "ContentModel":
        """Create a model that uses only the prior log odds."""
        return cls(
            np.vstack([*PRIOR_ODDS.values(), np.zeros((NAME_BUCKETS, 2))]),
            np.zeros((len(PRIOR_ODDS), 3)),
        )

    def potentials(self, features: np.ndarray, name_hashes: np.ndarray) -> np.ndarray:
        """Compute parent-child log potentials, normalized so that child count alone does not bias a parent."""
        start_logits, continue_logits = (
            _append_name_features(features, name_hashes) @ self.odds.astype(np.float32)
        ).T
        end_potentials = np.logaddexp(0, start_logits) - np.logaddexp(
            0, continue_logits
        )
        return (
            np.column_stack(
                [start_logits, end_potentials, end_potentials + continue_logits]
            )
            + _weight_by_text_share(features) @ self.weights
        )

    def main_text(self, html: Column | str) -> Column:
        """Extract a full page's blocks with a content probability of at least 0.5, one per line in document order.

        Character references are decoded, and whitespace within a block, including ``<br>``, collapses to one space.
        Scripts, styles, controls and hidden elements are excluded. Null pages and pages without content return an
        empty string; malformed markup is parsed on a best-effort basis. Each page is classified from its own markup
        only, so duplicate rows, keys and other columns do not affect the result.
        """

        @arrow_udf("string")
        def extract_main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for pages in batches:
                texts = [
                    text
                    for rows in text_slices(pages)
                    for text in self._extract(pages[rows])
                ]
                yield pa.array(texts, pa.string())

        return extract_main_text(sanitize_text(html))

    def _extract(self, pages: pa.Array) -> Iterator[str]:
        trees = [parse_html(page) for page in pages.to_pylist()]
        offsets = lengths_to_offsets([*map(len, trees)])
        features = np.array(
            [row for nodes in trees for row in _PageLayout(nodes).features()],
            np.float32,
        )
        parents, depths = np.array(
            [(node.parent, node.depth) for nodes in trees for node in nodes]
        ).T
        forest = Forest(
            np.where(
                parents < 0, -1, parents + np.repeat(offsets[:-1], np.diff(offsets))
            ),
            depths,
        )
        name_hashes = np.array([node.names.hashed for nodes in trees for node in nodes])
        is_content = forest.marginals(self.potentials(features, name_hashes)) >= 0.5
        for nodes, start in zip(trees, offsets):
            content_nodes = (
                node
                for node, keep in zip(nodes, is_content[start : start + len(nodes)])
                if keep
            )
            yield "\n".join(_extract_block_texts(content_nodes).values())


def fit_content_model(
    pages: DataFrame,
    html: str = "html",
    main_text: str | None = None,
    max_pages: int = 2_000,
    max_nodes: int = 200_000,
    precision: float = 0.5,
) -> ContentModel:
    """Train on up to ``max_pages`` distinct labelled pages, sampled by hash and capped at ``max_nodes`` nodes in total.

    The ``main_text`` column holds each page's content blocks, one per line; null means unlabelled. Without this
    column, labels are derived from pages with an ``article`` or ``main`` element. Element names and landmarks are
    masked for about half of the pages, so that the model also learns from layout alone. Returns the untrained model
    if there are no labelled pages.
    """
    label = col(main_text) if main_text else lit(None).cast("string")
    examples = pages.select(sanitize_text(html).alias("html"), label.alias("main_text"))
    is_labelled = (
        col("main_text").isNotNull()
        if main_text
        else col("html").rlike(r"(?i)<(article|main)\b")
    )
    examples = examples.filter(is_labelled).withColumn(
        "lot", xxhash64("html", "main_text")
    )
    hash_cutoff = (
        examples.select("lot")
        .distinct()
        .orderBy("lot")
        .limit(max_pages)
        .agg(F.max("lot"))
        .first()[0]
    )
    sample = examples.filter(col("lot") <= hash_cutoff).dropDuplicates(["lot"])
    schema = "lot long, node long, parent long, depth long, content boolean, names long, features array<float>"
    nodes = materialize(sample.mapInArrow(_extract_labelled_nodes, schema), "nodes")
    table = nodes.orderBy("lot", "node").limit(max_nodes).toArrow()
    return _fit_weights(table, precision) if len(table) else ContentModel.untrained()


def _fit_weights(table: pa.Table, precision: float) -> ContentModel:
    """Fit the log odds for each parent state by logistic regression, then fit the weights on full trees."""
    node_ids, parents, depths, labels = (
        table[name].to_numpy() for name in ("node", "parent", "depth", "content")
    )
    forest = Forest(
        np.where(parents < 0, -1, np.arange(len(table)) - node_ids + parents), depths
    )
    features = list_array_to_matrix(table["features"])
    name_hashes = table["names"].to_numpy()
    model = ContentModel.untrained()
    for parent_state, log_odds in enumerate(model.odds.T):
        mask = np.append(labels, False)[forest.parents] == parent_state
        inputs = _append_name_features(features[mask], name_hashes[mask])
        edgeless_forest = Forest.of_chains(np.zeros(mask.sum()))
        log_odds += fit_weights(
            edgeless_forest,
            inputs,
            labels[mask],
            precision,
            (inputs @ log_odds)[:, None],
        )[:, 0]
    base_potentials = model.potentials(features, name_hashes)
    return ContentModel(
        model.odds,
        fit_weights(
            forest, _weight_by_text_share(features), labels, precision, base_potentials
        ),
    )


def _append_name_features(features: np.ndarray, name_hashes: np.ndarray) -> np.ndarray:
    flags = np.unpackbits(
        name_hashes.astype("<i8").view(np.uint8).reshape(-1, 8),
        1,
        NAME_BUCKETS,
        "little",
    )
    return np.hstack([features, flags])


def _weight_by_text_share(features: np.ndarray) -> np.ndarray:
    """Scale features by each node's share of the text, so many tiny cells cannot dominate their table's label."""
    return features * features[:, :1]


class _PageLayout:
    """Text and structural features of a page's nodes; ``hints=False`` ignores element names and landmarks."""

    def __init__(self, nodes: Sequence[Node], hints: bool = True):
        self._nodes, self._hints = nodes, hints
        self.chars = self._totals(node.n_chars for node in nodes)
        self._link_chars = self._totals(node.n_link_chars for node in nodes)
        self._in_sentence, self._separators = self._within_lines()
        self.boilerplate = self._inherited(
            self._without_frames([*self._boilerplate_marks()])
        )
        self._clean = self._totals(
            (n.n_chars - n.n_link_chars) * (not b)
            for n, b in zip(nodes, self.boilerplate)
        )
        self._landmarks = self._innermost_landmarks()
        self.in_landmark = self._inherited(self._landmarks)

    def features(self) -> Iterator[tuple[float, ...]]:
        """Yield each node's feature values in ``PRIOR_ODDS`` order."""
        nodes = self._nodes
        total_clean_chars = max(self._clean[0], 1)
        n_runs = self._totals(node.n_chars > 0 for node in nodes)
        direct_chars = self._own_text()
        content_root = self._core(direct_chars)
        content_ancestors = set(self._path(content_root)) - {content_root}
        has_landmark = any(self._landmarks)
        for i, node in enumerate(nodes):
            is_text_run = node.tag == "#text" or i in self._in_sentence
            link_density = self._link_chars[i] / max(self.chars[i], 1)
            yield (
                self.chars[i] / max(self.chars[0], 1),
                not is_text_run,
                is_text_run,
                node.tag in PROSE_TAGS,
                min(self.chars[i].bit_length(), 10) / 10,
                link_density * (not is_text_run),
                link_density > 0.7 and n_runs[i] > 1,
                direct_chars[i] / total_clean_chars,
                i == content_root,
                i in content_ancestors,
                node.tag == "h1" and link_density < 0.5,
                self._hints and node.names.is_content,
                self._hints and bool(node.names.suspect),
                self._landmarks[i],
                has_landmark and not self.in_landmark[i],
                self.boilerplate[i],
            )

    def content_region(self, is_content_run: Sequence[bool]) -> list[bool]:
        """Flag the nodes that contain content, at or below the lowest element that contains all of it."""
        content_counts = self._totals(is_content_run)
        common_ancestor = max(
            i
            for i, node in enumerate(self._nodes)
            if content_counts[i] == content_counts[0] and node.tag != "#text"
        )
        return [
            count > 0 and i >= common_ancestor for i, count in enumerate(content_counts)
        ]

    def _within_lines(self) -> tuple[set[int], set[int]]:
        """Find named non-advert inline elements within plain text, and separators in lines with no plain words."""
        nodes = self._nodes
        text_runs = [(i, node) for i, node in enumerate(nodes) if node.n_chars]
        inline_runs = {
            i: run
            for i, run in text_runs
            if run.parent and nodes[run.parent].tag not in BLOCK_TAGS
        }
        blocks_with_inline = {run.block for run in inline_runs.values()}
        plain_runs = {
            i: run
            for i, run in text_runs
            if run.block in blocks_with_inline and i not in inline_runs
        }
        blocks_with_words = {
            run.block
            for run in plain_runs.values()
            if any(map(str.isalnum, "".join(run.pieces)))
        }
        in_sentence = {
            run.parent for run in inline_runs.values() if run.block in blocks_with_words
        }
        return (
            {i for i in in_sentence if nodes[i].names.suspect.isdisjoint(ADVERT_WORDS)},
            {i for i, run in plain_runs.items() if run.block not in blocks_with_words},
        )

    def _boilerplate_marks(self) -> Iterator[bool]:
        """Flag nodes as boilerplate by name, tag or heading, unless their position or content overrides it."""
        nodes = self._nodes
        structural_boilerplate = self._announced() | self._separators
        n_mains = self._totals(n.tag == "main" for n in nodes)
        n_headlines = self._totals(n.tag == "h1" for n in nodes)
        n_paragraphs = self._totals(n.tag == "p" for n in nodes)
        in_article = self._inherited(n.landmark for n in nodes)
        n_headings = self._totals(n.tag in HEADING_TAGS for n in nodes)
        article_containers = {node.parent for node in nodes if node.tag == "h1"} & {
            n.parent for n in nodes if n.tag == "p"
        }

        def is_article_content(i: int, node: Node) -> bool:
            if n_mains[i] or i in self._in_sentence:
                return True
            if n_headlines[i]:
                return in_article[i] or (
                    n_paragraphs[i] and 2 * self.chars[i] > self.chars[0]
                )
            in_container = (
                in_article[i]
                or node.parent in article_containers
                or nodes[node.parent].tag == "section"
            )
            if node.tag == "header" or node.names.suspect == {"header"}:
                return node.tag in ("tr", "th") or (in_container and n_headings[i])
            is_prose = (n_paragraphs[i] or n_headings[i]) and 2 * self._link_chars[
                i
            ] < self.chars[i]
            return not node.named_boilerplate and in_container and is_prose

        for i, node in enumerate(nodes):
            has_boilerplate_name = node.named_boilerplate or (
                node.names.suspect and node.tag not in HEADING_TAGS
            )
            yield self._hints and (
                i in structural_boilerplate
                or bool(has_boilerplate_name and not is_article_content(i, node))
            )

    def _announced(self) -> set[int]:
        """Find headings such as "3 Comments" and their following siblings, up to a heading of equal or higher rank.

        A bare "Comments" could also title an article or one of its sections, so it counts only as the last of several.
        """
        boilerplate_nodes, open_sections = set(), {}
        for i, node in enumerate(self._nodes):
            section = open_sections.get(node.parent)
            if (
                section
                and node.tag in HEADING_TAGS
                and node.tag <= self._nodes[section[0]].tag
            ):
                boilerplate_nodes.update(
                    section
                    if self._nodes[section[0]].announces_clearly or node.announces
                    else ()
                )
                del open_sections[node.parent]
            elif section:
                section.append(i)
            if node.announces_clearly or (node.announces and node.parent != i - 1):
                open_sections.setdefault(node.parent, [i])
        return boilerplate_nodes.union(*open_sections.values())

    def _without_frames(self, flags: list[bool]) -> Iterator[bool]:
        """Clear the boilerplate flag on ``form`` and ``div`` page wrappers, which would otherwise leave no content.

        A wrapper contains other flagged elements, plus either a landmark or all of the page's text.
        """
        nodes = self._nodes
        n_flagged = self._totals(flags)
        # A node's region id is the index of the nearest flagged element at or above it, or of the root.
        regions = [0] * len(nodes)
        for i in range(1, len(nodes)):
            regions[i] = i if flags[i] else regions[nodes[i].parent]
        landmark_regions = {
            region for region, node in zip(regions, nodes) if node.landmark
        }
        content_regions = landmark_regions | {
            region
            for region, node in zip(regions, nodes)
            if node.n_chars > node.n_link_chars
        }
        empty_regions = {0} - content_regions
        for i, node in enumerate(nodes):
            wraps_content = (
                flags[i]
                and n_flagged[i] > 1
                and (i in landmark_regions or self.chars[i] == self.chars[0])
            )
            is_wrapper = (
                wraps_content
                and node.tag in ("div", "form")
                and regions[node.parent] in empty_regions
            )
            if is_wrapper and i not in content_regions:
                empty_regions.add(i)
            yield flags[i] and not is_wrapper

    def _innermost_landmarks(self) -> list[bool]:
        """Flag landmarks with over 20% of the page's clean text, unless a nested landmark holds most of theirs."""
        has_enough_text = [
            5 * clean_chars > self._clean[0] for clean_chars in self._clean
        ]
        is_candidate = [
            self._hints and node.landmark and enough_text
            for node, enough_text in zip(self._nodes, has_enough_text)
        ]
        max_nested_chars = [0] * len(is_candidate)
        for i in range(len(is_candidate) - 1, 0, -1):
            parent = self._nodes[i].parent
            max_nested_chars[parent] = max(
                max_nested_chars[parent],
                self._clean[i] if is_candidate[i] else max_nested_chars[i],
            )
        return [
            flag and 2 * nested_chars <= clean_chars
            for flag, nested_chars, clean_chars in zip(
                is_candidate, max_nested_chars, self._clean
            )
        ]

    def _own_text(self) -> list[int]:
        """Count the non-boilerplate, non-link characters in each element's direct text and prose children."""
        direct_chars = [0] * len(self._nodes)
        for i, node in enumerate(self._nodes[1:], 1):
            if node.tag == "#text" or node.tag in PROSE_TAGS:
                direct_chars[node.parent] += self._clean[i]
        return direct_chars

    def _core(self, direct_chars: list[int]) -> int:
        """Find the lowest element containing the densest text and either its headline or most of the page's text."""
        nodes, clean_chars = self._nodes, self._clean
        n_headlines = self._totals(
            node.tag == "h1" and size > 0 for node, size in zip(nodes, clean_chars)
        )
        headline_parents = {
            node.parent
            for node, size in zip(nodes, clean_chars)
            if node.tag == "h1" and 0 < size < direct_chars[node.parent]
        }
        containers = (i for i, node in enumerate(nodes) if node.tag not in PROSE_TAGS)
        densest = max(
            containers,
            key=lambda i: direct_chars[i]
            * (_HEADLINE_BONUS if i in headline_parents else 1),
        )
        for i in self._path(densest):
            if n_headlines[i] or (
                3 * clean_chars[i] > 2 * clean_chars[0]
                and not n_headlines[nodes[i].parent]
            ):
                return i
        return 0

    def _path(self, node: int) -> Iterator[int]:
        while node >= 0:
            yield node
            node = self._nodes[node].parent

    def _totals(self, values: Iterable[int]) -> list[int]:
        totals = list(map(int, values))
        for i in range(len(totals) - 1, 0, -1):
            totals[self._nodes[i].parent] += totals[i]
        return totals

    def _inherited(self, flags: Iterable[bool]) -> list[bool]:
        inherited = list(map(bool, flags))
        for i in range(1, len(inherited)):
            inherited[i] |= inherited[self._nodes[i].parent]
        return inherited


def _extract_block_texts(nodes: Iterable[Node]) -> dict[int, str]:
    """Concatenate text runs by block, normalizing whitespace and dropping empty blocks."""
    runs_by_block = groupby(
        (node for node in nodes if node.pieces), lambda node: node.block
    )
    joined = (
        (block, "".join(piece for run in runs for piece in run.pieces))
        for block, runs in runs_by_block
    )
    normalized = ((block, " ".join(text.split())) for block, text in joined)
    return {block: text for block, text in normalized if text}


def _extract_labelled_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for page in (page for batch in batches for page in batch.to_pylist()):
        nodes = parse_html(page["html"])
        layout = _PageLayout(nodes)
        if page["main_text"] is None:
            node_flags = zip(nodes, layout.in_landmark, layout.boilerplate)
            is_content_run = [
                node.n_chars > 0 and in_landmark and not is_boilerplate
                for node, in_landmark, is_boilerplate in node_flags
            ]
            if not any(is_content_run):
                continue
        else:
            content_lines, block_texts = set(
                page["main_text"].split("\n")
            ), _extract_block_texts(nodes)
            is_content_run = [
                block_texts.get(node.block) in content_lines for node in nodes
            ]
        training_layout = layout if page["lot"] % 2 else _PageLayout(nodes, hints=False)
        yield pa.record_batch(
            {
                "lot": [page["lot"]] * len(nodes),
                "node": np.arange(len(nodes)),
                "parent": [node.parent for node in nodes],
                "depth": [node.depth for node in nodes],
                "content": layout.content_region(is_content_run),
                "names": [
                    node.names.hashed * (training_layout is layout) for node in nodes
                ],
                "features": matrix_to_list_array(
                    np.array([*training_layout.features()], np.float32)
                ),
            }
        )
