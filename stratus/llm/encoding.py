"""Token ids of whole texts, encoded word by word with a bounded memory of known words."""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a Python worker remembers before it starts afresh.
KNOWN_WORDS = 1_000_000
#: Words handed to the tokenizer in one call.
WORDS_PER_CALL = 500
#: Bytes of text encoded at once; the larger, the fewer times a word has to be looked up.
ENCODED_BYTES = 8 << 20


def default_tokenizer() -> str:
    """The word-level BPE file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and never joins words across it.

    It must also keep letters and punctuation apart, as word-level tokenizers do.
    Words repeat far more often than texts, so each distinct word goes to the tokenizer once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._mark_id, mark = next(iter(self._tokenizer.get_added_tokens_decoder().items()))
        self._mark = f" {mark.content} "
        self._known: dict[str, bytes] = {}
        suffix = json.loads(self._tokenizer.to_str())["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=np.int32) for e in encoded]

    def _learn(self, words: list[str]) -> None:
        # A run of letters gives at least one id that ends a word. If a call gives as many as it had
        # words, each ends one of them; other words are told apart by marks between them.
        plain = [w for w in words if w.isalpha()]
        marked = [w for w in words if not w.isalpha()]
        for start in range(0, len(plain), WORDS_PER_CALL):
            some = plain[start : start + WORDS_PER_CALL]
            ids = self._ids([" ".join(some)])[0]
            ends = np.flatnonzero(self._ends[ids]) + 1
            if len(ends) == len(some) and ends[-1] == len(ids):
                self._known.update((w, ids[a:b].tobytes()) for w, a, b in zip(some, np.r_[0, ends[:-1]], ends, strict=True))
            else:
                marked += some
        for start in range(0, len(marked), WORDS_PER_CALL):
            some = marked[start : start + WORDS_PER_CALL]
            ids = self._ids([self._mark.join(some)])[0]
            marks = np.flatnonzero(ids == self._mark_id)
            if len(marks) == len(some) - 1:
                begin, end = np.r_[0, marks + 1], np.r_[marks, len(ids)]
                self._known.update((w, ids[a:b].tobytes()) for w, a, b in zip(some, begin, end, strict=True))
            else:  # a word spells out the mark itself
                self._known.update((w, x.tobytes()) for w, x in zip(some, self._ids(some), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text begins there; null is empty."""
        # A letter ends its pre-token before punctuation, so both can stand alone. Brackets and bars
        # stay, as the tokenizer's own marks may hold them.
        texts = pc.replace_substring_regex(texts.fill_null(""), r"(\pL)([!-'*-/:;?])", r"\1 \2")
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) + len(distinct) > KNOWN_WORDS:
            self._known.clear()
        self._learn([w for w in distinct if w not in self._known])
        ids = pa.array(map(self._known.__getitem__, distinct), pa.large_binary()).take(words.indices)
        table, ends = (np.frombuffer(x or b"", dtype=t) for x, t in zip(ids.buffers()[:0:-1], (np.int32, np.int64), strict=True))
        first = np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy())]
        return table, ends[first] // 4 if len(ids) else first

    def forget(self) -> None:
        """Free the remembered words, as a worker may live on without encoding again."""
        self._known.clear()


@cache
def encoder(path: str) -> WordEncoder:
    """This Python worker's encoder for a tokenizer file."""
    return WordEncoder(path)


def encode_documents(texts: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every text with `end_id` after each, and where each text begins."""
    ids, first = encoder(path).encode(texts)
    first = first + np.arange(len(first))
    out = np.full(first[-1], end_id, dtype=np.int32)
    inner = np.ones(len(out), dtype=bool)
    inner[first[1:] - 1] = False
    out[inner] = ids
    return out, first
