"""Exact nearest-neighbour search by cosine similarity, using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Vectors
are partitioned into blocks, and each term's posting list stores its maximum weight per block. These
maxima give an upper bound on a query's score in each block. Blocks are scanned in descending order
of upper bound, and the search stops when no remaining block can reach the k-th best score.
"""

import numpy as np

from rollbook.llm.arrays import SparseRows, counts_to_offsets, concat_ranges

BLOCK_SIZE = 64

# Number of queries per vectorized batch. Each query needs one upper bound per block.
_QUERY_BATCH_SIZE = 512


class BlockMaxIndex:
    """Inverted index over non-negative unit vectors. Similar vectors should be adjacent."""

    def __init__(
        self, vectors: SparseRows, n_terms: int, block_size: int = BLOCK_SIZE
    ) -> None:
        self.block_size = block_size
        self.n_blocks = -(-len(vectors) // block_size)
        blocks, slots = np.divmod(vectors.owners(), block_size)
        term_block_keys = vectors.columns * self.n_blocks + blocks
        order = np.argsort(term_block_keys, kind="stable")
        self.slots = slots[order].astype(np.int32)
        self.weights = vectors.values[order]
        self.starts = counts_to_offsets(
            np.bincount(term_block_keys, minlength=n_terms * self.n_blocks)
        )
        self.maxima = np.zeros((n_terms, self.n_blocks))
        np.maximum.at(self.maxima, (vectors.columns, blocks), vectors.values)

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` vector indices and cosine similarities per query, highest first.

        Ties are broken by lowest index. Vectors that share no terms with the query are excluded;
        results with fewer than ``k`` neighbours are padded with index -1 and similarity 0.
        """
        query_indices = np.arange(len(queries))
        batches = np.split(
            query_indices, query_indices[_QUERY_BATCH_SIZE::_QUERY_BATCH_SIZE]
        )
        indices, scores = zip(
            *(self._search(queries.take(batch), k) for batch in batches)
        )
        return np.vstack(indices), np.vstack(scores)

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        upper_bounds = self._bounds(queries)
        top_indices = np.full((len(queries), k), -1)
        top_scores = np.zeros((len(queries), k))
        active_rows = np.arange(len(queries))
        for next_blocks in np.argsort(-upper_bounds, axis=1).T:
            block_bounds = upper_bounds[active_rows, next_blocks[active_rows]]
            active_rows = active_rows[
                (block_bounds > 0) & (block_bounds >= top_scores[active_rows, -1])
            ]
            if not len(active_rows):
                break
            scores = self._cosines(queries.take(active_rows), next_blocks[active_rows])
            has_candidates = scores.max(axis=1) >= top_scores[active_rows, -1]
            rows = active_rows[has_candidates]
            indices = next_blocks[rows, None] * self.block_size + np.arange(
                self.block_size
            )
            indices = np.hstack([top_indices[rows], indices])
            scores = np.hstack([top_scores[rows], scores[has_candidates]])
            top_k_order = np.lexsort((indices, -scores), axis=1)[:, :k]
            top_indices[rows] = np.take_along_axis(indices, top_k_order, axis=1)
            top_scores[rows] = np.take_along_axis(scores, top_k_order, axis=1)
        return top_indices, top_scores

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        """Compute score upper bounds per query and block, with a margin for rounding error."""
        terms, term_indices = np.unique(queries.columns, return_inverse=True)
        dense_queries = np.zeros((len(queries), len(terms)))
        dense_queries[queries.owners(), term_indices] = queries.values
        return dense_queries @ self.maxima[terms] * (1 + 1e-9)

    def _cosines(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute each query's cosine similarity to every vector in its block from the postings."""
        query_indices = queries.owners()
        term_block_keys = queries.columns * self.n_blocks + blocks[query_indices]
        counts = self.starts[term_block_keys + 1] - self.starts[term_block_keys]
        postings = concat_ranges(self.starts[term_block_keys], counts)
        products = np.repeat(queries.values, counts) * self.weights[postings]
        score_indices = (
            np.repeat(query_indices, counts) * self.block_size + self.slots[postings]
        )
        scores = np.bincount(
            score_indices, products, minlength=len(queries) * self.block_size
        )
        return scores.reshape(len(queries), self.block_size)
