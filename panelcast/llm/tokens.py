"""Token counts of whole texts with a SentencePiece model.

No piece of these models has a space after another character, so a text can be
cut before any run of spaces without changing its tokens.  The parts repeat
often.  Each new part is encoded once, in batches of similar bytes, and only
its length is kept.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.common import read_corpus_table

TOKEN_LIMIT = 4096
#: Texts are handled, and new parts encoded, in batches of about this many characters.
BATCH_CHARS = 1 << 20
#: Lengths of parts that a worker remembers at once.
REMEMBERED_PARTS = 400_000

SPACED_PART = re.compile(r" *[^ ]+(?: +\Z)?")


def text_parts(text: str) -> list[str]:
    """Cut a text so that the tokens of the parts, each encoded alone, are the tokens of the text.

    The library puts a space before what it encodes, so each part leaves out one leading space.
    """
    text = text.replace("▁", " ")  # the library's own sign for a space
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [part[1:] for part in SPACED_PART.findall(" " + text)] or [text]
    return text.split(" ")


class PartLengths:
    """Token counts of text parts, remembered within one worker."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = (self.processor.id_to_piece(i) for i in range(len(self.processor)))
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("a piece of this model spans a word boundary; texts can't be cut at spaces")
        self.known: dict[str, int] = {}

    def learn(self, parts: set[str]) -> None:
        batch, chars = [], 0
        for part in parts:
            batch.append(part)
            chars += len(part)
            if chars >= BATCH_CHARS:
                self._encode(batch)
                batch, chars = [], 0
        self._encode(batch)

    def _encode(self, batch: list[str]) -> None:
        self.known.update(zip(batch, map(len, self.processor.encode(batch, num_threads=1))))

    def count(self, texts: list[str]) -> list[int]:
        split = [text_parts(text) for text in texts]
        if len(self.known) > REMEMBERED_PARTS:
            self.known.clear()
        self.learn(set().union(*split) - self.known.keys())
        return [sum(map(self.known.__getitem__, parts)) for parts in split]


def by_size(texts: list[str], chars: int = BATCH_CHARS):
    """Slices of a list that hold about ``chars`` characters each."""
    batch, held = [], 0
    for text in texts:
        batch.append(text)
        held += len(text)
        if held >= chars:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


def count_tokens(docs: DataFrame, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every text; null texts are empty, other columns are left out."""
    def count(batches):
        lengths = PartLengths(model)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tokens = [n for part in by_size(texts) for n in lengths.count(part)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the 32,000-piece model in ``tokenizer_dir``.

    The folder defaults to the one that ``TOKENIZER_DIR`` names.  The model file (half a megabyte)
    travels with the task.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return count_tokens(read_corpus_table(spark, root, "documents"), model)
