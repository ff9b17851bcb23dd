"""Token counts of whole texts under a piece model, without encoding every text.

No piece of the vocabulary spans a space, so a text's tokens are those of its
space-separated words.  Words that the library itself encodes as one token are
listed once per worker and counted by lookup; only the other words are merged.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tabrisk.llm.words import slices
from tabrisk.session import read_table

SPACE = "▁"
# Merged words that a worker remembers; beyond it, words are merged anew.
REMEMBERED = 300_000


class PieceCounter:
    """Counts the tokens of texts exactly as ``SentencePieceProcessor.encode`` gives them."""

    def __init__(self, model: bytes, remembered: int = REMEMBERED) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        apart = self.library.encode(["a", "b"], num_threads=1)
        self.by_words = not any(SPACE in p.lstrip(SPACE) for p in pieces) and self.library.encode("a b") == apart[0] + apart[1]
        words = [p[1:] for p in pieces if p.startswith(SPACE) and len(p) > 1 and SPACE not in p[1:]]
        whole = [w for w, ids in zip(words, self.library.encode(words, num_threads=1)) if len(ids) == 1]
        self.known = dict.fromkeys(whole, 1)
        self.remembered = remembered + len(whole)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; texts with runs of spaces are encoded whole."""
        known, counts = self.known, []
        for text in texts:
            if not text:
                counts.append(0)
            elif not self.by_words or "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
                counts.append(len(self.library.encode(text)))
            else:
                words = text.split(" ")
                new = list(set(words).difference(known))
                if len(known) + len(new) > self.remembered:
                    merged = dict(zip(new, map(len, self.library.encode(new, num_threads=1))))
                    counts.append(sum(known.get(w) or merged[w] for w in words))
                    continue
                known.update(zip(new, map(len, self.library.encode(new, num_threads=1))))
                counts.append(sum(map(known.__getitem__, words)))
        return counts


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every row's whole ``text`` (null counts as empty).

    Returns the other columns of ``docs`` (those named like a result are
    replaced), ``n_bytes``, ``n_tokens`` and
    ``over_limit``.  The model file is read on the driver and sent to the
    executors.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    others = [f for f in docs.schema if f.name not in ("text", "n_bytes", "n_tokens", "over_limit")]

    def run(batches):
        counter = PieceCounter(model.value)
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").fill_null("")
                tokens = np.array(counter.count(texts.to_pylist()), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in others), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens), pa.array(tokens > limit)],
                    [*(f.name for f in others), "n_bytes", "n_tokens", "over_limit"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return docs.select(*(f"`{f.name}`" for f in others), "text").mapInArrow(
        run, fields + "n_bytes bigint, n_tokens bigint, over_limit boolean")


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, to budget training runs and find over-long texts."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, os.path.join(folder, "piece_bpe_32k.model"))
