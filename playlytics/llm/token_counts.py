"""Count the tokens a unigram tokenizer makes of each text, without making them.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character
of a word. Dynamic programming keeps, for every position, only the best score
and the number of pieces that give it. Equal scores are settled as the tokenizer
settles them: the longer last piece stays. Words repeat a lot, so each different
word of a batch is worked out once.

For vocabularies of merges, ``count_merged_tokens`` counts what their own tokenizer makes.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.llm.tables import documents, words

#: What a character outside the vocabulary scores below the least likely piece.
UNKNOWN_PENALTY = 10.0
#: Stands for the blank before each word.
WORD_MARK = "▁"
#: Different parts of texts whose counts a task remembers at least.
KNOWN_PARTS = 200_000


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model that can stand in a text, with scores for
    a unigram tokenizer; the first entry stands for unknown characters.

    The scores of a BPE model are the order of its merges, most frequent first, and
    not logarithms of probabilities. By Zipf's law a piece is about as likely as its
    place in that order is small, which gives such logarithms.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    usual = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    usual.sort(key=lambda i: -model.get_score(i))
    total = math.log(sum(1 / (place + 1) for place in range(len(usual))))
    scores = [(model.id_to_piece(i), -math.log(place + 1) - total) for place, i in enumerate(usual)]
    return [(model.id_to_piece(model.unk_id()), scores[-1][1]), *scores]


def word_counter(vocabulary: list[tuple[str, float]], unknown_id: int = 0):
    """A function from a word to its number of tokens. Neighbouring characters
    outside the vocabulary are one token."""
    import ahocorasick

    pieces = ahocorasick.Automaton()
    for i, (piece, score) in enumerate(vocabulary):
        if i != unknown_id:
            pieces.add_word(piece, (len(piece), score))
    pieces.make_automaton()
    unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def count(word: str) -> int:
        word = WORD_MARK + word
        n = len(word)
        scores, counts, strange = [0.0] + [None] * n, [0] * (n + 1), [False] * (n + 1)
        at, single = 0, False

        def close(upto: int) -> None:
            # A character that is no piece by itself can always stand alone.
            nonlocal at, single
            while at < upto:
                if not single:
                    score = scores[at] + unknown
                    if scores[at + 1] is None or score > scores[at + 1]:
                        scores[at + 1], strange[at + 1] = score, True
                        counts[at + 1] = counts[at] + (not strange[at])
                at, single = at + 1, False

        for last, (length, score) in pieces.iter(word):
            close(last)
            start = last + 1 - length
            score += scores[start]
            if scores[last + 1] is None or score > scores[last + 1]:
                scores[last + 1], strange[last + 1] = score, False
                counts[last + 1] = counts[start] + 1
            single |= length == 1
        close(n)
        return counts[n]

    return count


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], unknown_id: int = 0, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens``, replacing an input column of that name.

    Words are separated by ASCII blanks, and each is tokenized by itself with a
    mark before it. Null and blank texts have no tokens.
    """
    docs = docs.drop("n_tokens")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("long")
    def total(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = word_counter(shared.value, unknown_id)
        for batch in batches:
            coded = pc.dictionary_encode(batch.flatten())
            each = np.array([count(word) for word in coded.dictionary.to_pylist()] + [0], np.int64)
            sums = np.r_[0, np.cumsum(each[coded.indices.to_numpy()])]
            ends = np.cumsum(batch.value_lengths().to_numpy(zero_copy_only=False))
            yield pa.array(np.diff(sums[np.r_[0, ends]]))

    return docs.withColumn("n_tokens", total(words(F.col(text_column))))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens per document under the 32,000 pieces of the shared vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = read_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
    return count_tokens(documents(spark, tables_dir).select("doc_id", "text"), vocabulary).select("doc_id", "n_tokens")


def count_merged_tokens(docs: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """Add ``tokens``: how many tokens a SentencePiece file makes of each text as it
    stands. An empty text has none, and a null text a null count.

    No piece of a vocabulary has a blank after another character, so nothing is
    joined across the start of a run of blanks. Texts are cut there, and each
    different part of a batch is tokenized once. Files that do have such pieces are
    rejected.
    """
    import sentencepiece

    with open(model_file, "rb") as f:
        model = f.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    for i in range(pieces.get_piece_size()):
        if WORD_MARK in pieces.id_to_piece(i).lstrip(WORD_MARK):
            raise ValueError(f"piece {pieces.id_to_piece(i)!r} has a blank after another character")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("long")
    def total(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = sentencepiece.SentencePieceProcessor(model_proto=shared.value).encode
        known: dict[str, int] = {}
        for batch in batches:
            coded = pc.dictionary_encode(batch.flatten())
            if len(known) > KNOWN_PARTS:
                known.clear()
            each = np.zeros(len(coded.dictionary) + 1, np.int64)
            for i, part in enumerate(coded.dictionary.to_pylist()):
                if part not in known:
                    # The tokenizer puts a blank before every text that is not empty.
                    known[part] = len(encode(part[1:])) if len(part) > 1 else 1
                each[i] = known[part]
            sums = np.r_[0, np.cumsum(each[coded.indices.to_numpy()])]
            ends = np.cumsum(batch.value_lengths().to_numpy(zero_copy_only=False))
            yield pa.array(np.diff(sums[np.r_[0, ends]]))

    text = F.col(text_column)
    # The mark for a blank is read like a blank, here as in the tokenizer.
    parts = F.split(F.concat(F.lit(" "), F.translate(F.coalesce(text, F.lit("")), WORD_MARK, " ")), "(?<=[^ ])(?= )")
    return docs.drop("tokens").withColumn("tokens", F.when(text == "", 0).when(text.isNotNull(), total(parts)))


def merged_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens per document as the shared vocabulary's own tokenizer makes them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return count_merged_tokens(docs, os.path.join(folder, "piece_bpe_32k.model")).select("doc_id", "tokens")
