"""Counting the tokens of texts of any length.

A long text is encoded in overlapping chunks. Two neighbouring encodings are
spliced at a place where both have a token boundary and the text changes from
a word to white space, since no token of a word-splitting tokenizer crosses
such a place and nothing before it can alter what follows. If the overlap has
no such place it is doubled and the chunk encoded again, so that a text
without white space ends up encoded as a whole.

Shorter texts need no chunks. They are encoded in runs between spaces, each
different run once, for the same reason.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField, StructType
from tokenizers import Tokenizer

from audience.llm.batches import map_texts

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
MEMO_RUNS = 2_000_000
_STABLE = re.compile(r"(?<=[^\s])[ \n](?=[^\s])")

FIELDS = StructType(
    [StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())]
)


class TokenCounter:
    """Counts tokens as one call of the tokenizer for the whole text would."""

    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.runs: dict[str, int] = {}

    def _offsets(self, text: str) -> list[tuple[int, int]]:
        return self.tokenizer.encode(text, add_special_tokens=False).offsets

    def long_text(self, text: str) -> int:
        """Tokens of a text, encoded chunk by chunk."""
        total, start = 0, 0
        while True:
            overlap = self.overlap
            stop = start + self.chunk + overlap
            left = self._offsets(text[start:stop])
            while stop < len(text):
                begin = stop - overlap
                right = self._offsets(text[begin : begin + overlap + 1])
                cut = self._splice(text, start, left, begin, right, stop)
                if cut is not None:
                    break
                overlap *= 2
                stop = start + self.chunk + overlap
                left = self._offsets(text[start:stop])
            else:
                return total + len(left)
            total += sum(end <= cut - start for _, end in left)
            start = cut

    @staticmethod
    def _splice(text: str, start: int, left: list, begin: int, right: list, stop: int) -> int | None:
        """The last place in the overlap that is stable and a boundary of both encodings."""
        crossed = [range(start + a + 1, start + b) for a, b in left if start + b > begin]
        crossed += [range(begin + a + 1, begin + b) for a, b in right]
        inner = {i for r in crossed for i in r}
        stable = [m.start() for m in _STABLE.finditer(text, begin + 1, stop)]
        return next((i for i in reversed(stable) if i not in inner), None)

    def count(self, texts: Sequence[str]) -> list[int]:
        """Tokens of each text."""
        if len(self.runs) > MEMO_RUNS:
            self.runs.clear()
        cut = [None if len(t) > self.chunk else t.split(" ") for t in texts]
        fresh = list({run for runs in cut if runs for run in runs if run not in self.runs})
        for i in range(0, len(fresh), 10_000):
            part = fresh[i : i + 10_000]
            found = self.tokenizer.encode_batch(part, add_special_tokens=False)
            self.runs.update(zip(part, map(len, found), strict=True))
        known = self.runs.__getitem__
        return [self.long_text(t) if runs is None else sum(map(known, runs)) for t, runs in zip(texts, cut, strict=True)]


def count_tokens(
    rows: DataFrame,
    tokenizer: str,
    text: str = "text",
    limit: int = 2048,
    output: str = "tokens",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``rows`` with a struct of each text's UTF-8 bytes, tokens, and whether they pass ``limit``.

    ``tokenizer`` is the path of a JSON file for the ``tokenizers`` library,
    present on every worker; its words must end at white space. Special
    strings inside a text count as that library counts them, and none are
    added. Null and empty texts have no bytes and no tokens. Every row is
    returned, repeated ones as often as they occur.
    """

    def start():
        counter = TokenCounter(tokenizer)

        def work(texts: pa.Array) -> dict:
            texts = pc.fill_null(texts, "")
            counts = counter.count(texts.to_pylist())
            return {"n_bytes": pc.binary_length(texts).to_pylist(), "n_tokens": counts, "over_limit": [n > limit for n in counts]}

        return work

    return map_texts(rows, text, output, FIELDS, start, keep)
