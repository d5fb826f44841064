"""Rules for matching a document region against a benchmark item. Words are represented by their hashes."""

from dataclasses import dataclass

from patronage.llm.latent import STRIDE

# Match types. WEAK matches are reported but do not count as contamination.
COPY = "copy"
PARAPHRASE = "paraphrase"
EXCERPT = "excerpt"
WEAK = "weak"

# Each column of the LCS table is split into bit vectors of at most this many bits, which bounds the match mask size.
BAND_WORDS = 16_384


def lcs_length(a: list[int], b: list[int]) -> int:
    """Return the longest common subsequence (LCS) length, using bit-parallel dynamic programming over columns."""
    shorter, longer = sorted([a, b], key=len)
    longer = list(filter(set(shorter).__contains__, longer))
    length, carries = 0, [0] * len(longer)
    for band in (
        shorter[start : start + BAND_WORDS]
        for start in range(0, len(shorter), BAND_WORDS)
    ):
        match_masks: dict[int, int] = {}
        for i, word in enumerate(band):
            match_masks[word] = match_masks.get(word, 0) | 1 << i
        column = full_mask = (1 << len(band)) - 1
        for i, word in enumerate(longer):
            if (matched := column & match_masks.get(word, 0)) or carries[i]:
                total = column + matched + carries[i]
                column, carries[i] = (
                    total | column - matched
                ) & full_mask, total >> len(band)
        length += len(band) - column.bit_count()
    return length


def _contains_sequence(region: list[int], pattern: list[int]) -> bool:
    return any(
        region[start : start + len(pattern)] == pattern
        for start, word in enumerate(region)
        if word == pattern[0]
    )


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a document contains an item. The same rule applies to items of any length.

    ``overlap`` is the fraction of the item's words that appear in order in a document region. A match is a copy if it
    reaches ``copy_overlap``, a paraphrase if it reaches ``paraphrase_overlap`` and includes the answer, and an excerpt
    at any overlap if ``excerpt_words`` consecutive words match. Shorter items must appear verbatim and in full.

    Items under both ``min_words`` words and ``min_bytes`` bytes can match by chance. They count only as weak matches,
    unless they make up at least half of the document's words.

    If the benchmark provides no answer, the item's last ``answer_words`` words are used as a fallback. These may be
    paraphrased too, so matching half of them in order is enough, provided they end a window that reaches
    ``paraphrase_overlap``. The window is capped at ``paraphrase_length`` times the item's length, because in longer
    windows common words reach the threshold by chance.
    """

    copy_overlap: float = 0.75
    paraphrase_overlap: float = 0.5
    paraphrase_length: float = 1.5
    excerpt_words: int = 13
    answer_words: int = 4
    min_words: int = 5
    min_bytes: int = 16

    @staticmethod
    def grid(item_words: int, answer_words: int) -> tuple[int, int]:
        """Return the step between an item's regions and the margin on either side, both in words."""
        return STRIDE * max(item_words // (4 * STRIDE), 1), item_words + answer_words

    @classmethod
    def region(cls, word: int, item_words: int, answer_words: int) -> tuple[int, int]:
        """Return the word range to compare with an item found at offset ``word``. Nearby hits share a region."""
        step, margin = cls.grid(item_words, answer_words)
        start = word // step * step
        return max(start - margin, 0), start + step + STRIDE + margin

    def check(
        self, item: list[int], answer: list[int], region: list[int], is_quoted: bool
    ) -> tuple[float, bool, str] | None:
        """Return (overlap, whether the answer is present, match type), or None if the region does not match."""
        if not is_quoted and len(item) < self.excerpt_words:
            return None
        overlap = lcs_length(item, region) / len(item)
        is_similar = overlap >= self.paraphrase_overlap
        has_answer = _contains_sequence(region, answer or item[-self.answer_words :])
        has_answer = has_answer or (
            is_similar and not answer and self._closes_paraphrase(item, region)
        )
        conditions = {
            COPY: overlap >= self.copy_overlap,
            PARAPHRASE: is_similar and has_answer,
            EXCERPT: is_quoted,
        }
        return next(
            (
                (overlap, has_answer, match_type)
                for match_type, is_met in conditions.items()
                if is_met
            ),
            None,
        )

    def _closes_paraphrase(self, item: list[int], region: list[int]) -> bool:
        """Check for a paraphrase that ends with at least half of the fallback answer, in order and close together."""
        answer = item[-self.answer_words :]
        window_size = int(self.paraphrase_length * len(item))
        min_end = 0
        for end in (end for end, word in enumerate(region, 1) if word in answer):
            suffix = region[max(end - min(2 * len(answer), window_size), 0) : end]
            if end >= min_end and 2 * lcs_length(answer, suffix) >= len(answer):
                n_common = lcs_length(item, region[max(end - window_size, 0) : end])
                if n_common / len(item) >= self.paraphrase_overlap:
                    return True
                # Skip ahead, since each additional word extends the LCS by at most one.
                min_end = end + int(self.paraphrase_overlap * len(item)) - n_common
        return False
