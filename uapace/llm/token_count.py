"""How many tokens a unigram tokenizer makes of each text, without making them.

The best segmentation of a text under piece scores is found by dynamic programming that carries
a score and a number of pieces, nothing else. An Aho-Corasick automaton finds all pieces that end
at a character in one pass. Ties go to the piece that begins first, as in the tokenizers.
Blanks stand only at the start of pieces, so each word is segmented on its own and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uapace.llm.common import once_a_worker, send
from uapace.llm.tokens import Memo

BLANK = "▁"  # stands for a blank in pieces
UNKNOWN_PENALTY = 10.0
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


def load_pieces(model_file: str) -> dict[str, float]:
    """Ordinary pieces and their scores from a SentencePiece model file.

    Control, unknown and byte pieces match no text. Characters without a piece fall back to bytes.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    own = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {model.id_to_piece(i): model.get_score(i) for i in own}


class PieceCounter:
    """Counts the pieces of texts under ``pieces`` with byte fallback."""

    def __init__(self, pieces: dict[str, float]) -> None:
        if any(BLANK in p.lstrip(BLANK) for p in pieces):
            raise ValueError("a piece holds a blank after other characters; words can't be counted alone")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.words = Memo(self._word)

    def _word(self, word: str) -> int:
        """Pieces of the best segmentation of ``word``."""
        n = len(word)
        scores, counts = [0.0] + [None] * n, [0] * (n + 1)
        found: list[list] = [[] for _ in range(n + 1)]
        for last, match in self.automaton.iter(word):
            found[last + 1].append(match)
        for end in range(1, n + 1):
            best, single = None, False
            for length, score in found[end]:  # the longest, which begins first, comes first
                single |= length == 1
                total = scores[end - length] + score
                if best is None or total > best:
                    best, count = total, counts[end - length] + 1
            if not single:  # no piece for this character: its bytes
                total = scores[end - 1] + self.unknown
                if best is None or total > best:
                    best, count = total, counts[end - 1] + len(word[end - 1].encode())
            scores[end], counts[end] = best, count
        return counts[n]

    def count(self, text: str) -> int:
        """Pieces of ``text`` with a blank put before it; none for an empty text."""
        if not text:
            return 0
        if "  " in text or BLANK in text or text[0] == " " or text[-1] == " ":
            return sum(map(self.words.__getitem__, WORD.findall(BLANK + text.replace(" ", BLANK))))
        return sum(self.words[BLANK + w] for w in text.split(" "))


def count_tokens(
    docs: DataFrame, pieces: dict[str, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col`` and ``n_tokens`` of every row of ``docs``; null and empty texts have none.

    Rows that repeat an id are counted each. Other columns are ignored.
    """
    PieceCounter(pieces)  # refuses unsuitable pieces here rather than on the workers
    sent = send(docs.sparkSession, pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = once_a_worker(sent, PieceCounter)
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64())], ["_id", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"_id {kind}, n_tokens bigint").withColumnRenamed("_id", id_col)
