"""Token counts that follow edits without encoding a document again.

Each document keeps a segment tree over its pre-tokens (words between white
space, which the vocabulary never joins): leaves hold the characters and tokens
of a few dozen words, inner nodes their sums.  An edit finds its leaves from
the sums, encodes again only the words that it touches, and updates the sums
above them.

The trees are stored with the documents, so each run starts from those of the
run before::

    with_token_trees(docs).write.parquet(first)
    count_after_edits(spark.read.parquet(first).join(edits, "doc_id", "left")).write.parquet(second)
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketry.llm.packing import WordTokenizer, read_vocabulary

LEAF_WORDS = 32
_BREAKS = " \n\t"


class TokenTree:
    """Sums of characters and tokens over the leaves of one text.

    The nodes lie in two arrays as a complete binary tree: node ``i`` has the
    children ``2 i`` and ``2 i + 1``, and the leaves are the second half.
    """

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def build(cls, text: str, tokenizer: WordTokenizer) -> TokenTree:
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        ids = tokenizer.ids
        tokens = np.fromiter((len(ids[w]) for w in words), np.int64, len(words)) // 4
        chars = np.fromiter(map(len, words), np.int64, len(words)) + 1
        chars[-1] -= 1
        starts = np.arange(0, len(words), LEAF_WORDS)
        size = 1 << (len(starts) - 1).bit_length()
        tree = cls(np.zeros(2 * size, np.int64), np.zeros(2 * size, np.int64))
        for sums, values in ((tree.chars, chars), (tree.tokens, tokens)):
            sums[size:size + len(starts)] = np.add.reduceat(values, starts)
            level = size
            while level > 1:
                sums[level // 2:level] = sums[level:2 * level].reshape(-1, 2).sum(axis=1)
                level //= 2
        return tree

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def leaf_at(self, position: int) -> int:
        """The leaf that holds the character at ``position``."""
        node = 1
        while node < self.leaves:
            node *= 2
            if position >= self.chars[node] and self.chars[node + 1]:
                position -= int(self.chars[node])
                node += 1
        return node

    def add(self, leaf: int, chars: int, tokens: int) -> None:
        while leaf:
            self.chars[leaf] += chars
            self.tokens[leaf] += tokens
            leaf //= 2


def _count_words(text: str, tree: TokenTree, position: int, sign: int, tokenizer: WordTokenizer) -> None:
    """Add or take away each word's tokens at the leaf where the word starts."""
    for word in text.replace("\n", " ").replace("\t", " ").split(" "):
        if word:
            tree.add(tree.leaf_at(position), 0, sign * (len(tokenizer.ids[word]) // 4))
        position += len(word) + 1


def apply_edit(text: str, tree: TokenTree, start: int, end: int, new: str, tokenizer: WordTokenizer) -> tuple[str, int]:
    """Replace ``text[start:end]`` by ``new`` and update ``tree``; returns the text and the characters encoded again."""
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    # The words that touch the edit: from the break before it to the break after it.
    left = 1 + max(text.rfind(b, 0, start) for b in _BREAKS)
    right = min((p for b in _BREAKS if (p := text.find(b, end)) >= 0), default=len(text))
    _count_words(text[left:right], tree, left, -1, tokenizer)
    gone = []
    position = start
    while position < end:
        leaf = tree.leaf_at(position)
        stop = min(end, _leaf_end(tree, leaf))
        gone.append((leaf, stop - position))
        position = stop
    for leaf, chars in gone:
        tree.add(leaf, -chars, 0)
    tree.add(tree.leaf_at(start), len(new), 0)
    renewed = text[left:start] + new + text[end:right]
    _count_words(renewed, tree, left, 1, tokenizer)
    return text[:start] + new + text[end:], len(renewed)


def _leaf_end(tree: TokenTree, leaf: int) -> int:
    """The position just after the leaf's last character."""
    end = int(tree.chars[leaf])
    while leaf > 1:
        if leaf % 2:
            end += int(tree.chars[leaf - 1])
        leaf //= 2
    return end


def with_token_trees(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with the tree of each ``text`` as ``tree_chars`` and ``tree_tokens``.

    Entry 1 of either array is the text's total.  A null text is empty.
    """
    vocabulary = read_vocabulary(tokenizer_dir)

    @F.pandas_udf("chars array<bigint>, tokens array<bigint>")
    def grown(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(vocabulary)
        for texts in batches:
            trees = []
            for text in texts:
                tokenizer.trim()
                trees.append(TokenTree.build(text or "", tokenizer))
            yield pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    tree = grown("text")
    return docs.withColumns({"tree_chars": tree["chars"], "tree_tokens": tree["tokens"]})


def count_after_edits(docs: DataFrame, edits: str = "edits", tokenizer_dir: str | None = None) -> DataFrame:
    """Apply each document's edits to its ``text`` and its stored tree (``tree_chars, tree_tokens``).

    ``edits`` names an array column of ``start, end, replacement`` (code points),
    applied in order, each to the text that the one before it left.  Returns
    ``docs`` without that column, with text and tree as they are after the edits,
    and ``n_tokens, n_tokens_after, chars_encoded_again``.  Only words that an
    edit touches are encoded; a document whose tree is null is new and encoded
    whole.  A null text is empty, and stays null where nothing is edited; null
    edits, or null parts of one, change nothing; places outside the text move to
    its ends.  Each row is counted by itself, so repeated rows and null ids do
    no harm.
    """
    vocabulary = read_vocabulary(tokenizer_dir)
    columns = ["text", "tree_chars", "tree_tokens", "n_tokens", "n_tokens_after", "chars_encoded_again"]

    @F.pandas_udf("text string, tree_chars array<bigint>, tree_tokens array<bigint>, "
                  "n_tokens bigint, n_tokens_after bigint, chars_encoded_again bigint")
    def edited(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(vocabulary)
        for batch in batches:
            rows = []
            for text, chars, tokens, changes in zip(*batch):
                tokenizer.trim()
                again = 0
                if chars is None or tokens is None:
                    tree, again = TokenTree.build(text or "", tokenizer), len(text or "")
                else:
                    tree = TokenTree(np.array(chars, np.int64), np.array(tokens, np.int64))
                before = tree.total
                for change in changes if changes is not None else ():
                    if change is None or any(change[k] is None for k in ("start", "end", "replacement")):
                        continue
                    text, encoded = apply_edit(text or "", tree, change["start"], change["end"], change["replacement"], tokenizer)
                    again += encoded
                rows.append((text, tree.chars, tree.tokens, before, tree.total, again))
            yield pd.DataFrame(rows, columns=columns)

    found = edited("text", "tree_chars", "tree_tokens", edits)
    return docs.withColumns({c: found[c] for c in columns}).drop(edits)
