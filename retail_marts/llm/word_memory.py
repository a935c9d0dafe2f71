"""Per-worker cache of tokenized words."""

MOST_WORDS = 1_350_000
MAX_WORD_BYTES = 32


class WordTokenCache(dict):
    """Cache of packed token ids keyed by word, limited to about 200 MB.

    Frequent words tend to be seen first, so the newer half is evicted when the cache is full.
    """

    def keep(self, word: str | bytes, ids: bytes) -> bytes:
        if len(word) <= MAX_WORD_BYTES:
            if len(self) >= MOST_WORDS:
                for _ in range(MOST_WORDS // 2):
                    self.popitem()
            self[word] = ids
        return ids
