"""Brute-force reference implementations of the corpus operators, written directly from their definitions."""

import itertools
import math
import re
from collections import Counter, defaultdict

from tests.llm.corpus import split_words


def quality_counts(text):
    """Count words, word characters, symbols, duplicate lines, and words in repeated trigrams."""
    words = split_words(text, lower=False)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def is_similar(left, right, threshold):
    """Return whether Jaccard similarity meets the threshold, rounded to a whole percent. Empty sets never match."""
    n_common = len(left & right)
    return n_common > 0 and 100 * n_common >= round(100 * threshold) * (
        len(left) + len(right) - n_common
    )


def shingles(text):
    """Return the distinct five-word shingles. A text of one to four words yields a single shingle."""
    words = split_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def near_duplicates(rows, threshold):
    """Return (ID, shingle count, component ID, kept flag) for each document. IDs must be unique."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b], threshold)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots(shingle_sets, edges).items()
    ]


def deduplicated_lines(rows, threshold):
    """Return (ID, remaining text, non-blank line count, removed line numbers) per document. IDs must be unique."""
    seen_sets, result = [], []
    for doc_id, text in sorted(rows):
        lines, removed = (text or "").split("\n"), []
        word_sets = {
            line_number: set(split_words(line))
            for line_number, line in enumerate(lines)
            if split_words(line)
        }
        for line_number, words in word_sets.items():
            if any(
                is_similar(words, other, threshold)
                for other in seen_sets
                if len(other) >= threshold * len(words) - 1
            ):
                removed.append(line_number)
            seen_sets.append(words)
        remaining_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        result.append((doc_id, text and remaining_text, len(word_sets), removed))
    return result


def contamination(texts, items, window=10):
    """Return (word count, matched word count, sorted IDs of matching benchmark items) for each text."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(split_words(text))
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)

    result = []
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length, start in itertools.product(
            {len(ngram) for ngram in item_ids_by_ngram}, range(len(words))
        ):
            if (
                start + length <= len(words)
                and (ngram := tuple(words[start : start + length])) in item_ids_by_ngram
            ):
                matched_positions.update(range(start, start + length))
                matched_ids.update(item_ids_by_ngram[ngram])
        result.append(
            (len(words), len(matched_positions), sorted(map(str, matched_ids - {None})))
        )
    return result


START, END = ("start",), ("end",)


def _count_ngrams(sequences, n):
    return Counter(
        tuple(tokens[i : i + n])
        for tokens in sequences
        for i in range(len(tokens) - n + 1)
    )


class KneserNey:
    """Dictionary-based n-gram model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        sequences = [[START, *split_words(text), END] for text in texts]
        self.unigrams = Counter(
            token for sequence in sequences for token in sequence[1:]
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for k in range(1, order + 1):
            raw_counts, continuation_counts = _count_ngrams(sequences, k), Counter(
                ngram[1:] for ngram in _count_ngrams(sequences, k + 1)
            )
            counts = {
                g: n if k == order or g[0] == START else continuation_counts[g]
                for g, n in raw_counts.items()
                if g != (START,)
            }
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[k] = [0, 0.5, 1, 1.5]
            if all(n[i] for i in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
                self.discounts[k] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[k]
                )
        self.totals = {
            context: (
                sum(token_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)]
                    for n in token_counts.values()
                ),
            )
            for context, token_counts in self.followers.items()
        }

    def probability(self, context, token):
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.unigrams) + 1)
        )
        if context not in self.totals:
            return lower_order_prob
        (total, discount_mass), count = self.totals[context], self.followers[
            context
        ].get(token, 0)
        return (
            count
            - self.discounts[len(context) + 1][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def score(self, text):
        """Return the token count, in-vocabulary count, and add-one unigram and Kneser-Ney log10 probabilities."""
        sequence = [START, *split_words(text), END]
        denominator = self.unigrams.total() + len(self.unigrams) + 1
        contexts = [
            tuple(sequence[max(0, i - self.order + 1) : i])
            for i in range(1, len(sequence))
        ]
        return (
            len(contexts),
            sum(token in self.unigrams for token in sequence[1:]),
            sum(
                math.log10((self.unigrams[token] + 1) / denominator)
                for token in sequence[1:]
            ),
            sum(map(math.log10, map(self.probability, contexts, sequence[1:]))),
        )
