"""Per-node features for the content model: markup, text statistics, and position in the page.

No feature depends on the meaning of words, so the model is language-independent.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np

from recordlake.llm.arrays import (
    segment_bounds,
    segment_ids,
    duplicate_mask,
    run_start_mask,
)
from recordlake.llm.page_tree import INSERT, TEXT, Page, block_text
from recordlake.llm.tree_model import Forest

# Tags grouped by role. Each group shares a single one-hot feature.
_TAGS_BY_KIND = {
    "text": [TEXT],
    "insert": [INSERT],
    "paragraph": ["p"],
    "title": ["h1"],
    "heading": ["h2", "h3", "h4", "h5", "h6"],
    "quote": ["blockquote", "pre", "figure", "figcaption"],
    "list": ["ul", "ol", "dl", "li", "dt", "dd"],
    "table": ["table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"],
    "box": ["div", "section"],
    "article": ["article"],
    "main": ["main"],
    "body": ["body"],
    "clutter": ["aside", "dialog", "footer", "form", "header", "menu", "nav"],
}
_KIND_INDEX_BY_TAG = {
    tag: index for index, tags in enumerate(_TAGS_BY_KIND.values()) for tag in tags
}


class PageNodes:
    """The concatenated nodes of one or more pages. Page `i` starts at offset `bounds[i]`."""

    def __init__(self, pages: Sequence[Page]):
        sizes = np.array([len(page.nodes) for page in pages])
        (
            parents,
            depths,
            tags,
            classes,
            boilerplate,
            content,
            texts,
            link_density,
            id_words,
            fragments,
        ) = zip(*chain.from_iterable(page.nodes for page in pages))
        self.bounds = segment_bounds(sizes)
        self.page_of = segment_ids(sizes)
        self.texts = texts
        self._roots = self.bounds[self.page_of]
        self._parents = np.array(parents) + self._roots
        self._depths = np.array(depths)
        self._below_roots = Forest(self._parents, self._depths, np.zeros(0)).levels[1:]
        self.pieces = fragments
        self._titles = [page.title for page in pages]

        kinds = np.array([_KIND_INDEX_BY_TAG.get(tag, -1) for tag in tags])
        self.kind = {name: kinds == index for index, name in enumerate(_TAGS_BY_KIND)}
        self._blocks_before = np.cumsum(self.kind["text"]) - self.kind["text"]
        self._has_class = np.array(list(map(bool, classes)))
        self._family = np.array(
            list(map(hash, zip(self._parents.tolist(), tags, classes)))
        )
        self._like_sibling = duplicate_mask(self._family)
        self._is_section = np.array([tag == "section" for tag in tags])
        self._is_form = np.array([tag == "form" for tag in tags])
        self._content_name = np.array(content)
        self._is_frame = self.kind["article"] | self.kind["main"] | self._content_name
        self.anchored = self._anchors(id_words)
        has_boilerplate_name = (
            np.array(boilerplate) | np.array(list(map(bool, id_words))) & ~self.anchored
        )
        self.suspect = (has_boilerplate_name | self.kind["clutter"]) & ~self.kind[
            "body"
        ]
        self.chars = np.array(list(map(len, texts)))
        self._prose = self.chars * (1 - np.array(link_density))
        self._blocks, self._all_chars = map(
            self.sum_below, (self.kind["text"], self.chars)
        )
        self._link_share = 1 - self.sum_below(self._prose) / np.maximum(
            self._all_chars, 1
        )
        self._compound = self._blocks > 1

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        sums = values.astype(np.float64)
        for level in reversed(self._below_roots):
            np.add.at(sums, self._parents[level], sums[level])
        return sums

    def sum_above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        sums = values.astype(np.float64)
        for level in self._below_roots:
            sums[level] += sums[self._parents[level]]
        return sums

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes in `mask` and their descendants."""
        return self.sum_above(mask) > 0

    def holding(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes in `mask` and their ancestors."""
        return self.sum_below(mask) > 0

    def shown(self, block: int, selected: np.ndarray) -> str:
        """Return a block's text, including only the inline inserts marked in `selected`."""
        if not (fragments := self.pieces[block]):
            return self.texts[block]
        indexed = enumerate(fragments, 1)
        return block_text(
            fragment for i, fragment in indexed if i % 2 or selected[block + i // 2]
        )

    def forest(self) -> Forest:
        features = np.array(
            [*self._own_features(), *self._placed_features()], np.float32
        )
        return Forest(self._parents, self._depths, features.T.copy())

    def _own_features(self) -> list[np.ndarray]:
        """Compute each node's local features, which do not depend on the overall page layout."""
        kind = self.kind
        parent_kinds = ("paragraph", "box", "body")
        return [
            np.ones(len(self.chars)),
            *kind.values(),
            *(kind["text"] & kind[name][self._parents] for name in parent_kinds),
            self._blocks == 0,
            self._compound,
            np.log1p(self._all_chars / np.maximum(self._blocks, 1)) / 4,
            self._link_share,
            self._content_name,
            self._like_sibling & ~self._compound,
        ]

    def _placed_features(self) -> list[np.ndarray]:
        """Compute positional features relative to the page's headline, core, story and article.

        The core is the element with the most prose directly below it, after down-weighting likely
        boilerplate. The story is the lowest common ancestor of the core and the headline.
        """
        roots, compound, (has_byline, is_comment) = (
            self._roots,
            self._compound,
            self._comments(),
        )
        headline = self._headlines()
        has_headline = self.holding(headline)
        headlines_seen = np.cumsum(headline)
        is_headline = has_headline & ~compound
        page_has_headline = has_headline[roots]
        before_headline = (
            page_has_headline
            & (headlines_seen == headlines_seen[roots])
            & ~has_headline
        )

        # Count the multi-block nodes on the path up from the headline and then down to each node.
        shared_depth = self.sum_above(has_headline & compound)
        steps_up = self.sum_below(headline * shared_depth)[roots] - shared_depth
        steps_down = self.sum_above(compound & ~has_headline) * page_has_headline
        penalty = self.sum_above(7 * (self.suspect & ~has_headline) + 3 * is_comment)
        penalty += 2 * (before_headline + steps_up) + steps_down / 2
        prose_score = self.sum_below(
            np.sqrt(self._prose) * 0.5 ** np.minimum(penalty, 50)
        )
        core = self._cores(prose_score) | ~compound[roots] & (self._blocks > 0) & (
            penalty == 0
        )
        has_core = self.holding(core)
        in_core = self.within(core)

        is_wrapper = has_core | has_headline
        has_story = has_core & (has_headline | ~page_has_headline)
        in_story = in_core | self.within(
            self._best_per_page(has_story * (self._depths + 1))
        )
        main_article = self.kind["article"] & is_wrapper
        in_article = self.within(main_article)
        boilerplate = self.suspect & ~has_core & ~is_headline
        in_boilerplate = self.within(boilerplate)
        matches_core = self._like_core(has_core)
        comment_chars = self.sum_below(
            self.chars * self.within(is_comment & ~matches_core)
        )
        in_thread = self.within((comment_chars > 0.8 * self._all_chars) & ~is_wrapper)
        return [
            *(has_headline, is_headline, before_headline, has_core),
            *(
                mask & ~in_boilerplate & ~in_thread
                for mask in (in_core, in_story, in_article)
            ),
            prose_score / np.maximum(prose_score[roots], 1e-30),
            self.within(matches_core & ~has_core),
            # Features for nodes outside the story.
            ~in_story & ~is_wrapper,
            ~in_story & ~is_wrapper & page_has_headline,
            ~in_article & ~is_wrapper & self.holding(main_article)[roots],
            np.minimum(steps_down, 3) * ~in_core * ~has_core,
            # Features for markup or structure that suggests boilerplate.
            boilerplate & ~has_headline,
            in_boilerplate & ~has_headline,
            in_boilerplate & has_headline & ~in_article,
            self.within((self._link_share > 0.6) & compound & ~is_wrapper),
            self._link_share * ~(is_wrapper | in_core),
            self._has_class & self.kind["box"] & ~is_wrapper & ~self._like_sibling,
            self.within(is_comment),
            self.within(self.holding(self.kind["article"]) & ~is_wrapper),
            self.within(has_byline & self._has_class & ~is_wrapper & ~matches_core),
            in_thread,
            self.within(self.anchored & ~is_wrapper),
            *self._without_article(has_core, has_headline),
        ]

    def _without_article(
        self, has_core: np.ndarray, has_headline: np.ndarray
    ) -> list[np.ndarray]:
        """Return masks for boilerplate that contains the core, and for boilerplate-only pages.

        Even a page with no article has a core. A boilerplate element around it is treated as a
        wrapper only if it is a form, or contains the headline or an element marked as content.
        """
        is_story_container = (
            has_headline & ~self.kind["clutter"] | self._is_form & self._compound
        )
        has_content_container = self.holding(
            self._is_frame & ~self.suspect & ~self.kind["article"]
        )
        is_wrapper = has_core & (is_story_container | has_content_container)
        is_content_header = has_headline & self.within(self._is_frame)
        in_boilerplate = self.within(self.suspect & ~is_wrapper & ~is_content_header)
        is_candidate = self.kind["text"] & ~in_boilerplate & (self._link_share < 0.6)
        return [
            in_boilerplate & self.within(self.suspect & has_core),
            ~self.holding(is_candidate)[self._roots],
        ]

    def _anchors(self, id_words: Sequence[str]) -> np.ndarray:
        """Return a mask of nodes whose boilerplate-like id is likely a section anchor.

        An id qualifies if it is on a section or heading, or matches the node's leading heading.
        """
        in_heading = self.within(self.kind["heading"] | self.kind["title"])
        first_blocks = np.append(np.flatnonzero(self.kind["text"]), 0)[
            self._blocks_before
        ]
        mask = np.array(list(map(bool, id_words)))
        for node in np.flatnonzero(mask & ~in_heading & ~self._is_section).tolist():
            block = first_blocks[node]
            mask[node] = (
                in_heading[block] and id_words[node] in self.texts[block].lower()
            )
        return mask

    def _cores(self, prose_score: np.ndarray) -> np.ndarray:
        is_paragraph = ~self._compound | self.kind["paragraph"]
        child_score = np.bincount(
            self._parents, prose_score * is_paragraph, len(prose_score)
        )
        return self._best_per_page(child_score * ~is_paragraph)

    def _like_core(self, has_core: np.ndarray) -> np.ndarray:
        """Return a mask of sibling sections or same-class containers, one of which has the core."""
        return np.isin(
            self._family, self._family[has_core & (self._has_class | self._is_section)]
        )

    def _comments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for containers with a byline (a short first line), and for likely comments.

        Likely comments are repeated sibling containers with a byline, and nested articles.
        """
        kind, parents = self.kind, self._parents
        first_block_chars = np.append(self.chars[kind["text"]], 0)[self._blocks_before]
        has_byline = (
            self._compound & (first_block_chars < 40) & ~self.holding(kind["heading"])
        )
        has_byline &= kind["box"] | kind["article"] | kind["list"] & self._has_class
        is_candidate = has_byline & self._like_sibling
        is_repeated = np.bincount(parents, is_candidate, len(parents))[parents] > 1
        return has_byline, is_candidate & is_repeated | kind["article"] & (
            self.sum_above(kind["article"]) > 1
        )

    def _headlines(self) -> np.ndarray:
        """Return a mask of the text node most likely to be each page's headline, if any."""
        in_title = self.within(self.kind["title"])
        in_heading = self.within(self.kind["heading"])
        title_match = np.zeros(len(self.chars))
        chars = self._all_chars
        for node in np.flatnonzero(
            self.kind["text"] & (in_title | in_heading)
        ).tolist():
            text = self.texts[node]
            title = self._titles[self.page_of[node]]
            if title and (text in title or title in text):
                title_match[node] = 1 + min(len(text) / len(title), 1)
        is_content = self.kind["article"] | self.kind["main"] | self._content_name
        content_starts = self._blocks_before[is_content & ~self.suspect & (chars > 0)]
        score = (
            2 * in_title
            + title_match
            + 0.3 * (in_heading & np.isin(self._blocks_before, content_starts))
        )
        # A heading in a small page-level header is the site name, so exclude it.
        site_boilerplate = (
            self.suspect & ~self.within(is_content) & (2 * chars < chars[self._roots])
        )
        penalty = np.minimum(self.sum_above(self.suspect), 3) + self._link_share
        return self._best_per_page(
            self.kind["text"] * ~self.within(site_boilerplate) * score * 0.7**penalty
        )

    def _best_per_page(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of each page's first top-scoring node, if its score is positive."""
        max_scores = np.maximum.reduceat(scores, self.bounds[:-1])[self.page_of]
        best_nodes = np.flatnonzero((scores == max_scores) & (scores > 0))
        mask = np.zeros(len(scores), bool)
        mask[best_nodes[run_start_mask(self.page_of[best_nodes])]] = True
        return mask
