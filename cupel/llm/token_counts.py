"""Count BPE tokens without building each document's token sequence.

The pre-tokens of a batch's uncached words are stored in one ragged array. Merges are vectorized
across all pre-tokens, each applying its own lowest-ranked pair, and the remaining symbols are
counted.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.arrays import MEGABYTE, BatchCache, apply_to_texts, sum_segments
from cupel.llm.frames import sanitize_text
from cupel.llm.vocabulary import Vocabulary, split_at_spaces


class TokenCounter:
    """Callable that counts the tokens in each text of a batch."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary, self._of_words = vocabulary, BatchCache(self._count_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = split_at_spaces(texts)
        return pa.array(sum_segments(self._of_words(words).to_numpy(), text_offsets))

    def _count_words(self, words: pa.Array) -> pa.Array:
        vocabulary = self._vocabulary
        chars, offsets, word_offsets = vocabulary.pre_tokeniser.letters(words)
        _, merged_offsets = vocabulary.merges.merge(
            vocabulary.symbols(chars, offsets), offsets
        )
        return pa.array(np.diff(merged_offsets[word_offsets]))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 2048
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` flag.

    Counts match the tokenizers library without BOS/EOS tokens, truncation or padding. A special
    token's string counts as that token. Null and empty texts have zero bytes and tokens. Rows with
    null or duplicate ids are preserved, other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(TokenCounter(vocabulary))
    n_tokens = apply_to_texts(
        lambda texts: counter_bc.value(texts), "text", "long", 4 * MEGABYTE
    )
    n_bytes = F.octet_length(sanitize_text()).cast("long")
    counts = docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
