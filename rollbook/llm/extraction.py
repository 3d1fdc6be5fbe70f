"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Based on Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). Labelled pages are used to estimate the probability p that a token belongs to
the main text. A word scores p and a tag scores log p, so words always raise a region's score and
tags lower it, and a single scan finds the highest-scoring region. A token's features are its
location in the page, its element and that element's class. Boilerplate within the region, such as
an advert, is penalized as a single tag and contributes no text.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from rollbook.llm.execution import Columns, make_batch_udf, map_batches, text_or_empty
from rollbook.llm.html_tokens import INLINE_TAGS, Token, iter_text_blocks, tokenize
from rollbook.llm.rows import draw, with_struct_fields

# Prior probabilities by location and token type, and the prior's weight as a pseudocount.
_TOKEN_TYPES = ("word", "linked word", "prose tag", "layout tag")
_PRIOR_PROBABILITIES = {
    "inside": (0.95, 0.95, 0.95, 0.95),
    "outside": (0.01, 0.01, 0.01, 0.01),
    "dense": (0.9, 0.1, 0.9, 0.7),
    "sparse": (0.05, 0.01, 0.3, 0.02),
}
_PRIOR_TOKENS = 5

# Tags that make up body text.
_PROSE_TAGS = INLINE_TAGS | set("blockquote br em h1 h2 h3 h4 h5 h6 p pre".split())

# Maps each token feature to (count in the main text, total count).
TokenCounts = Mapping[str, tuple[int, int]]


def label_by_markup(pages: DataFrame, max_pages: int = 20_000) -> DataFrame:
    """Return ``html`` and ``content`` for pages that mark their text with ``article`` or ``main``.

    These pages serve as training data when no manual labels exist. About ``max_pages`` pages are
    examined, sampled by the hash of ``page_id`` and ``url``.
    """

    def label_batch(batch: pa.Array) -> Iterator[Columns]:
        contents = []
        for tokens in map(tokenize, batch.to_pylist()):
            article_tokens = [
                token
                for token in _filter_visible_tokens(tokens)
                if token.element.zone == "inside"
            ]
            contents.append(
                "\n".join(text for _, _, text in iter_text_blocks(article_tokens))
            )
        yield {"html": batch, "content": contents}

    sampled_pages = pages.filter(draw("page_id", "url") * pages.count() < max_pages)
    schema = "html string, content string"
    return map_batches(
        sampled_pages.select(text_or_empty("html")), label_batch, schema
    ).filter("content != ''")


def learn_weights(labelled_pages: DataFrame, max_features: int = 50_000) -> TokenCounts:
    """Count token features, in the main text and overall, in pages with ``html`` and ``content``.

    ``content`` has one block per line. Pages that contain none of those lines are skipped.
    The ``max_features`` most frequent features are kept; rarer ones back off to a coarser feature.
    """

    def count_features(htmls: pa.Array, contents: pa.Array) -> Iterator[Columns]:
        content_counts = Counter()
        total_counts = Counter()
        for tokens, content in zip(
            map(tokenize, htmls.to_pylist()), contents.to_pylist()
        ):
            visible_tokens = _filter_visible_tokens(tokens)
            region = _find_labelled_region(visible_tokens, content)
            # Known boilerplate provides negative examples for pages that do not mark theirs.
            examples = [
                *visible_tokens,
                *(token for token in tokens if not token.is_shown),
            ]
            for position, token in enumerate(examples if region else ()):
                element = token.element
                count = 1 if token.tag else token.words
                for location in filter(
                    None, [element.density, token.is_shown and element.zone]
                ):
                    for feature in _get_token_features(token, location):
                        total_counts[feature] += count
                        content_counts[feature] += count * (position in region)
        yield {
            "kind": list(total_counts),
            "inside": list(content_counts.values()),
            "seen": list(total_counts.values()),
        }

    training_df = labelled_pages.select(text_or_empty("html"), text_or_empty("content"))
    partial_counts = map_batches(
        training_df, count_features, "kind string, inside long, seen long"
    )
    counts = partial_counts.groupBy("kind").agg(
        *(F.sum(name).alias(name) for name in ("inside", "seen"))
    )
    top_features = counts.orderBy(desc("seen"), "kind").take(max_features)
    return {
        feature: (n_content, n_total) for feature, n_content, n_total in top_features
    }


def extract_text(pages: DataFrame, weights: TokenCounts) -> DataFrame:
    """Add a ``text`` column with each page's main text, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed. Pages with null or
    empty ``html``, or with only boilerplate, produce an empty string. Score ties go to the first
    region, and duplicate rows get the same text. Empty ``weights`` fall back to the priors. An
    existing ``text`` column is overwritten and all others are preserved. Empty input returns an
    empty DataFrame.
    """
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(weights)

    def extract_batch(batch: pa.Array) -> Columns:
        return {
            "text": [
                extract_main_text(html, broadcast_weights.value)
                for html in batch.to_pylist()
            ]
        }

    return with_struct_fields(
        pages, make_batch_udf(extract_batch, "text string")(text_or_empty("html"))
    )


def extract_main_text(html: str, weights: TokenCounts) -> str:
    """Return the full text of every block that overlaps the page's highest-scoring region."""
    tokens = _filter_visible_tokens(tokenize(html))
    region = find_best_region(_score_token(token, weights) for token in tokens)
    return "\n".join(
        text
        for start, end, text in iter_text_blocks(tokens)
        if start < region.stop and end > region.start
    )


def find_best_region(scores: Iterable[float]) -> range:
    """Return the range of the first maximum-sum subarray (Kadane's algorithm). It may be empty."""
    best_region = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = range(start, position + 1)
            best_sum = running_sum
    return best_region


def _find_labelled_region(tokens: list[Token], content: str) -> range:
    """Return the token range from the first to the last block of a page's labelled text."""
    lines = {" ".join(line.split()) for line in content.split("\n")}
    blocks = list(iter_text_blocks(tokens))
    block_range = find_best_region(
        len(text) if text in lines else -1 for _, _, text in blocks
    )
    return (
        range(blocks[block_range[0]][0], blocks[block_range[-1]][1])
        if block_range
        else block_range
    )


def _filter_visible_tokens(tokens: list[Token]) -> list[Token]:
    return [token for token in tokens if token.is_shown]


def _get_token_type(token: Token) -> str:
    if token.tag:
        return "prose tag" if token.tag.lstrip("/") in _PROSE_TAGS else "layout tag"
    return "linked word" if token.element.in_link else "word"


def _get_token_features(token: Token, location: str) -> list[str]:
    """Return a token's features, ordered from least to most specific."""
    type_feature = f"{location} {_get_token_type(token)}"
    tag_feature = f"{type_feature} {(token.tag or token.element.block)[:40]}"
    return [type_feature, tag_feature, f"{tag_feature} .{token.element.style_class}"]


def _score_token(token: Token, weights: TokenCounts) -> float:
    """Score a token, smoothing each feature's counts towards the coarser feature's probability."""
    location = token.element.zone or token.element.density
    probability = _PRIOR_PROBABILITIES[location][
        _TOKEN_TYPES.index(_get_token_type(token))
    ]
    for feature in _get_token_features(token, location):
        n_content, n_total = weights.get(feature, (0, 0))
        probability = (n_content + _PRIOR_TOKENS * probability) / (
            n_total + _PRIOR_TOKENS
        )
    probability = min(max(probability, 0.001), 0.999)
    return math.log(probability) if token.tag else probability * token.words
