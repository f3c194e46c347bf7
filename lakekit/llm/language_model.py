"""Character n-gram language model with modified Kneser-Ney smoothing.

Text is read as UTF-16 units in lower case, so that the letters of every script count for
themselves and an n-gram of order 4 is one 64-bit number.  Spark counts the n-grams over all
documents and the driver smooths them.  N-grams and their log probabilities are kept in sorted
arrays, one pair per order, which grow with the wording of the corpus, and are looked up by binary
search with back-off.
"""

from __future__ import annotations

import numpy as np

ORDER = 4
SYMBOL_BITS = 16
SYMBOLS = 1 << SYMBOL_BITS
SPACE = 32
#: The n-gram of spaces only.
SPACES = 0x0020_0020_0020_0020
#: Texts are read in pieces of this many units, which bounds memory for very long ones.
PIECE_UNITS = 1 << 22


def _symbol_table() -> np.ndarray:
    """Symbol of each UTF-16 unit: its lower case if that is one unit, and the space for white space."""
    table = np.arange(SYMBOLS, dtype=np.uint64)
    for unit in range(SYMBOLS):
        lower = chr(unit).lower()
        if len(lower) == 1:
            table[unit] = ord(lower)
    table[9:14] = SPACE
    return table


SYMBOL_OF = _symbol_table()


def gram_codes(text: str):
    """Packed codes of the n-grams that end at each unit of a text, in pieces; it starts after spaces."""
    units = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), "<u2")
    before = np.full(ORDER - 1, SPACE, np.uint64)
    for start in range(0, len(units), PIECE_UNITS):
        symbols = np.concatenate([before, SYMBOL_OF[units[start : start + PIECE_UNITS]]])
        before = symbols[1 - ORDER :]
        n = len(symbols) - ORDER + 1
        codes = symbols[:n]
        for i in range(1, ORDER):
            codes = (codes << SYMBOL_BITS) | symbols[i : i + n]
        yield codes


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts of n-grams seen once, twice, and three times or more (index 0 is unused)."""
    n1, n2, n3, n4 = (max(1, int((counts == k).sum())) for k in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    found = np.array([0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.85])


class KneserNeyModel:
    """Sorted arrays of n-gram codes with log10 probabilities, and of contexts with back-off weights."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        order = np.argsort(codes)
        by_order = {ORDER: (codes[order], counts[order])}
        for n in range(ORDER - 1, 0, -1):  # below the top, the number of distinct symbols to the left
            by_order[n] = np.unique(by_order[n + 1][0] & ((1 << (n * SYMBOL_BITS)) - 1), return_counts=True)
        self.grams, self.log_p, self.contexts, self.log_backoff = {}, {}, {}, {}
        below_codes, below_p = np.zeros(1, np.uint64), np.full(1, 1 / SYMBOLS)
        for n in range(1, ORDER + 1):
            grams, seen = by_order[n]
            discounts = _discounts(seen)
            taken = discounts[np.minimum(seen, 3)]
            contexts, at = np.unique(grams >> SYMBOL_BITS, return_inverse=True)
            total = np.bincount(at, weights=seen)
            backoff = np.maximum(np.bincount(at, weights=taken) / total, 1e-9)
            suffix = grams & ((1 << ((n - 1) * SYMBOL_BITS)) - 1)
            p = (seen - taken) / total[at] + backoff[at] * below_p[np.searchsorted(below_codes, suffix)]
            self.grams[n], self.log_p[n] = grams, np.log10(p).astype(np.float32)
            self.contexts[n], self.log_backoff[n] = contexts, np.log10(backoff).astype(np.float32)
            below_codes, below_p = grams, p

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log10 probability of the last symbol of each n-gram, backing off where it was never seen."""
        found = np.zeros(len(codes))
        open_at = np.arange(len(codes))
        for n in range(ORDER, 0, -1):
            codes = codes & ((1 << (n * SYMBOL_BITS)) - 1)
            at = np.minimum(np.searchsorted(self.grams[n], codes), len(self.grams[n]) - 1)
            hit = self.grams[n][at] == codes
            found[open_at[hit]] += self.log_p[n][at[hit]]
            codes, open_at = codes[~hit], open_at[~hit]
            if not len(codes):
                return found
            context = codes >> SYMBOL_BITS
            at = np.minimum(np.searchsorted(self.contexts[n], context), len(self.contexts[n]) - 1)
            known = self.contexts[n][at] == context
            found[open_at[known]] += self.log_backoff[n][at[known]]
        found[open_at] -= np.log10(SYMBOLS)
        return found

    def text_log10(self, text: str) -> tuple[float, int]:
        """Log10 probability of a whole text, and its number of units."""
        sums = [(float(self.log10(codes).sum()), len(codes)) for codes in gram_codes(text)]
        return sum(s for s, _ in sums), sum(n for _, n in sums)

    def perplexities(self, text: str) -> list[float]:
        """Log10 perplexity of the first 1, 2, 4, ... words of a text, and of all of it in place of the last."""
        total, words, units, found = 0.0, 0, 0, []
        for codes in gram_codes(text):
            sums = np.cumsum(self.log10(codes))
            symbols = codes & (SYMBOLS - 1)
            starts = np.flatnonzero((symbols != SPACE) & ((codes >> SYMBOL_BITS) & (SYMBOLS - 1) == SPACE))
            while (place := (1 << len(found)) - words) < len(starts):
                end = int(starts[place])
                found.append(-(total + (float(sums[end - 1]) if end else 0)) / (units + end))
            total, words, units = total + float(sums[-1]), words + len(starts), units + len(codes)
        return [*found[: length_class(words)], -total / units] if units else []


def length_class(words: int) -> int:
    """Texts of 1, 2 to 3, 4 to 7, ... words are of class 0, 1, 2, ..."""
    return max(words, 1).bit_length() - 1
